"""Reference SQL (DuckDB dialect) for the streaming queries, as batch computations
over the whole reports table (a stream run to completion must equal them)."""

from __future__ import annotations

from blocklens.catalog import SMELLS
from blocklens.plans.reference_sql import RISK_ALERTS_SQL

_SMELL_VALUES = ", ".join(f"('{s}')" for s in SMELLS)
_CUR = "cur AS (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY _id ORDER BY analyzed_at DESC) = 1)"

REPORT_STREAM_INGEST_SQL = f"WITH {_CUR} SELECT _id, {', '.join(SMELLS)}, analyzed_at FROM cur"

STREAMING_PREVALENCE_SQL = f"""WITH {_CUR}, smells(smell) AS (VALUES {_SMELL_VALUES}),
a AS (SELECT s.smell,
        count(*) FILTER (WHERE CASE s.smell {' '.join(f"WHEN '{x}' THEN c.{x} IS NOT NULL" for x in SMELLS)} END) AS n_reports,
        count(*) FILTER (WHERE CASE s.smell {' '.join(f"WHEN '{x}' THEN c.{x}.count > 0" for x in SMELLS)} END) AS n_found
      FROM smells s CROSS JOIN cur c GROUP BY s.smell)
SELECT s.smell, coalesce(a.n_reports, 0)::BIGINT AS n_reports, coalesce(a.n_found, 0)::BIGINT AS n_found,
       100e0 * a.n_found / nullif(a.n_reports, 0) AS pct
FROM smells s LEFT JOIN a ON a.smell = s.smell"""

HOURLY_ANALYSIS_COUNTS_SQL = """WITH runs AS (SELECT DISTINCT _id, analyzed_at FROM reports)
SELECT time_bucket(INTERVAL 1 HOUR, analyzed_at) AS window_start, count(*)::BIGINT AS n_runs, count(DISTINCT _id)::BIGINT AS n_projects
FROM runs GROUP BY 1"""

LATE_REPORT_AUDIT_SQL = """WITH r AS (SELECT _id, analyzed_at, row_number() OVER () AS rn FROM reports),
m AS (SELECT _id, analyzed_at, max(analyzed_at) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT _id, analyzed_at, epoch(prior) - epoch(analyzed_at) AS lag_seconds FROM m WHERE epoch(prior) - epoch(analyzed_at) > 3600"""

STREAMS_SQL: dict[str, str] = {
    "report_stream_ingest": REPORT_STREAM_INGEST_SQL,
    "streaming_prevalence": STREAMING_PREVALENCE_SQL,
    "hourly_analysis_counts": HOURLY_ANALYSIS_COUNTS_SQL,
    "late_report_audit": LATE_REPORT_AUDIT_SQL,
    "risk_alerts": RISK_ALERTS_SQL,
}
