"""Reference SQL (DuckDB dialect) for the audit, snapshot and activity queries."""

from __future__ import annotations

_CUR_META = "cm AS (SELECT * FROM project_metadata QUALIFY row_number() OVER (PARTITION BY _id ORDER BY crawled_at DESC) = 1)"

DATA_QUALITY_AUDIT_SQL = """
WITH m AS (SELECT * FROM project_metadata),
ids AS (SELECT DISTINCT _id FROM project_metadata),
checks AS (
  SELECT 'project_metadata' AS t, 'rows' AS c, (SELECT count(*) FROM m) AS n
  UNION ALL SELECT 'project_metadata', 'distinct_ids', (SELECT count(DISTINCT _id) FROM m)
  UNION ALL SELECT 'project_metadata', 'repeated_rows', (SELECT count(*) FROM m) - (SELECT count(*) FROM (SELECT DISTINCT * FROM m))
  UNION ALL SELECT 'project_metadata', 'null_creator', (SELECT count(*) FROM m WHERE creator IS NULL)
  UNION ALL SELECT 'project_metadata', 'unknown_creator', (SELECT count(*) FROM m WHERE creator IS NOT NULL AND creator NOT IN (SELECT _id FROM creators WHERE _id IS NOT NULL))
  UNION ALL SELECT 'project_metadata', 'null_original', (SELECT count(*) FROM m WHERE original IS NULL)
  UNION ALL SELECT 'project_metadata', 'dangling_original', (SELECT count(*) FROM m WHERE original IS NOT NULL AND original <> _id AND original NOT IN (SELECT _id FROM ids))
  UNION ALL SELECT 'reports', 'rows', (SELECT count(*) FROM reports)
  UNION ALL SELECT 'reports', 'distinct_ids', (SELECT count(DISTINCT _id) FROM reports)
  UNION ALL SELECT 'reports', 'repeated_rows', (SELECT count(*) FROM reports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reports))
  UNION ALL SELECT 'reports', 'orphan_ids', (SELECT count(DISTINCT _id) FROM reports WHERE _id NOT IN (SELECT _id FROM ids))
  UNION ALL SELECT 'metrics', 'rows', (SELECT count(*) FROM metrics)
  UNION ALL SELECT 'metrics', 'distinct_ids', (SELECT count(DISTINCT _id) FROM metrics)
  UNION ALL SELECT 'metrics', 'repeated_rows', (SELECT count(*) FROM metrics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM metrics))
  UNION ALL SELECT 'metrics', 'orphan_ids', (SELECT count(DISTINCT _id) FROM metrics WHERE _id NOT IN (SELECT _id FROM ids))
  UNION ALL SELECT 'metrics', 'nan_bloc', (SELECT count(*) FILTER (WHERE isnan(PS.bloc)) FROM metrics)
  UNION ALL SELECT 'metrics', 'null_bloc', (SELECT count(*) FROM metrics WHERE PS IS NULL OR PS.bloc IS NULL)
  UNION ALL SELECT 'creators', 'rows', (SELECT count(*) FROM creators)
  UNION ALL SELECT 'creators', 'null_total', (SELECT count(*) FROM creators WHERE mastery IS NULL OR mastery.total IS NULL)
  UNION ALL SELECT 'creators', 'total_over_21', (SELECT count(*) FROM creators WHERE mastery.total > 21)
)
SELECT t AS table_name, c AS check_name, n::BIGINT AS n_rows FROM checks"""

ORPHAN_REPORTS_SQL = """
WITH ids AS (SELECT DISTINCT _id FROM reports UNION SELECT DISTINCT _id FROM metrics)
SELECT i._id, i._id IN (SELECT _id FROM reports) AS in_reports, i._id IN (SELECT _id FROM metrics) AS in_metrics
FROM ids i WHERE i._id NOT IN (SELECT _id FROM project_metadata)"""

MISSING_COLLECTIONS_SQL = f"""
WITH {_CUR_META},
f AS (SELECT _id, _id IN (SELECT _id FROM reports) AS has_report, _id IN (SELECT _id FROM metrics) AS has_metrics,
             coalesce(creator IN (SELECT _id FROM creators WHERE _id IS NOT NULL), false) AS has_creator FROM cm)
SELECT * FROM f WHERE NOT (has_report AND has_metrics AND has_creator)"""

METRICS_CONSISTENCY_CHECK_SQL = """
WITH m AS (SELECT * FROM metrics QUALIFY row_number() OVER (PARTITION BY _id ORDER BY analyzed_at DESC) = 1),
r AS (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY _id ORDER BY analyzed_at DESC) = 1),
c AS (
  SELECT _id, 'script_count' AS check_name, PS.script::DOUBLE AS stated, len(PS.blocPerScript)::DOUBLE AS computed FROM m
  UNION ALL SELECT _id, 'bloc_sum', PS.bloc, coalesce(list_sum(PS.blocPerScript), CASE WHEN PS.blocPerScript IS NOT NULL THEN 0 END)::DOUBLE FROM m
  UNION ALL SELECT _id, 'sprite_sum', coalesce(list_sum(PS.blocPerSprite), CASE WHEN PS.blocPerSprite IS NOT NULL THEN 0 END)::DOUBLE,
                   coalesce(list_sum(PS.blocPerScript), CASE WHEN PS.blocPerScript IS NOT NULL THEN 0 END)::DOUBLE FROM m
  UNION ALL SELECT _id, 'sprite_count', PS.sprite::DOUBLE, len(PS.blocPerSprite)::DOUBLE FROM m
  UNION ALL SELECT _id, 'clone_sum', DC.count::DOUBLE, (DC.sameSpriteClone + DC.interSpriteClone)::DOUBLE FROM r
)
SELECT * FROM c WHERE stated IS NOT NULL AND computed IS NOT NULL AND (stated <> computed OR (isnan(stated) <> isnan(computed)))"""

CREATOR_ACTIVITY_SQL = f"""
WITH {_CUR_META}
SELECT creator, count(*)::BIGINT AS n_projects, count(*) FILTER (WHERE original = _id)::BIGINT AS n_originals,
       count(*) FILTER (WHERE original IS NOT NULL AND original <> _id)::BIGINT AS n_remixes,
       min(created) AS first_created, max(created) AS last_created
FROM cm WHERE creator IS NOT NULL GROUP BY creator"""

CREATOR_MASTERY_DISTRIBUTION_SQL = """
SELECT CAST(ceil(mastery.total / 7e0) AS INTEGER) AS mastery_level, count(*)::BIGINT AS n_creators,
       count(*) FILTER (WHERE mastery.abstraction IS NOT NULL AND mastery.parallelism IS NOT NULL AND mastery.logic IS NOT NULL
                        AND mastery.synchronization IS NOT NULL AND mastery.flowControl IS NOT NULL
                        AND mastery.userInteractivity IS NOT NULL AND mastery.dataRepresentation IS NOT NULL
                        AND mastery.abstraction + mastery.parallelism + mastery.logic + mastery.synchronization
                            + mastery.flowControl + mastery.userInteractivity + mastery.dataRepresentation <> mastery.total)::BIGINT AS n_inconsistent
FROM creators GROUP BY 1"""

METADATA_SNAPSHOT_SQL = f"WITH {_CUR_META} SELECT _id, creator, original, title, created, modified, shared, crawled_at FROM cm"

QUALITY_SQL: dict[str, str] = {
    "data_quality_audit": DATA_QUALITY_AUDIT_SQL,
    "orphan_reports": ORPHAN_REPORTS_SQL,
    "missing_collections": MISSING_COLLECTIONS_SQL,
    "metrics_consistency_check": METRICS_CONSISTENCY_CHECK_SQL,
    "creator_activity": CREATOR_ACTIVITY_SQL,
    "creator_mastery_distribution": CREATOR_MASTERY_DISTRIBUTION_SQL,
    "metadata_snapshot": METADATA_SNAPSHOT_SQL,
}
