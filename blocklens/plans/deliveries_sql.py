"""Reference SQL (DuckDB dialect) of the delivery queries."""

DELIVERY_APPEND_SQL = """
WITH rows AS (
  SELECT DISTINCT 'reports' AS collection, _id, analyzed_at FROM reports
  UNION ALL SELECT DISTINCT 'metrics', _id, analyzed_at FROM metrics
),
kinds AS (
  SELECT d.collection, d.batch_no, r._id IS NULL AS missing,
         row_number() OVER (PARTITION BY d.collection, d._id, d.analyzed_at ORDER BY d.batch_no, d.landing_file, d.file_row) = 1 AS first
  FROM deliveries d LEFT JOIN rows r USING (collection, _id, analyzed_at) WHERE d.collection IN ('reports', 'metrics')
),
counts AS (
  SELECT collection, batch_no, count(*) AS n_delivered, count(*) FILTER (WHERE NOT missing AND first) AS n_new,
         count(*) FILTER (WHERE NOT missing AND NOT first) AS n_repeated, count(*) FILTER (WHERE missing) AS n_missing
  FROM kinds GROUP BY ALL
)
SELECT *, CAST(sum(n_new) OVER (PARTITION BY collection ORDER BY batch_no) AS BIGINT) AS n_total FROM counts"""

STREAM_RESTART_AUDIT_SQL = """
WITH log AS (SELECT * FROM deliveries WHERE collection = 'reports'),
batches AS (SELECT batch_no, count(*) AS n_delivered FROM log GROUP BY batch_no),
latest AS (
  SELECT b.batch_no, l._id, max(l.analyzed_at) AS latest, max(l.analyzed_at) FILTER (WHERE l.batch_no < b.batch_no) AS earlier
  FROM batches b JOIN log l ON l.batch_no <= b.batch_no
  WHERE EXISTS (SELECT 1 FROM reports r WHERE r._id = l._id AND r.analyzed_at = l.analyzed_at) GROUP BY ALL
)
SELECT batch_no, n_delivered, count(*) FILTER (WHERE latest > earlier OR (_id IS NOT NULL AND earlier IS NULL)) AS n_changed,
       count(_id) AS n_projects, 0::BIGINT AS n_different
FROM batches LEFT JOIN latest USING (batch_no) GROUP BY batch_no, n_delivered"""

DELIVERIES_SQL: dict[str, str] = {
}
