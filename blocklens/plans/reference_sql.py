"""Reference SQL (DuckDB dialect) stating what the study queries return.

Each constant is a complete query over the input tables registered as views under
their own names (project_metadata, reports, metrics, creators, smell_catalog).
They are written independently of the DataFrame plans, with window-function
deduplication and plain joins, and serve as the test oracle for those plans.
"""

from __future__ import annotations

from blocklens.catalog import DENSITY_SMELLS, SMELLS

_SMELL_VALUES = ", ".join(f"('{s}')" for s in SMELLS)


def _measure(s: str) -> str:
    if s in DENSITY_SMELLS:
        return f"CASE WHEN coalesce({s}, 0) = 0 THEN 0e0 ELSE {s} / bloc END AS {s}"
    return f"{s}"


def _case_value(prefix: str = "") -> str:
    arms = " ".join(f"WHEN '{s}' THEN {prefix}{s}::DOUBLE" for s in SMELLS)
    return f"CASE smell {arms} END"


_N_SMELLS = " + ".join(f"(CASE WHEN {s} > 0 THEN 1 ELSE 0 END)" for s in SMELLS)

# Shared CTEs: current rows, assembly, levels, analysed projects with measures,
# originals and the proficient cohort.
STUDY_CTES = f"""
smells(smell) AS (VALUES {_SMELL_VALUES}),
meta AS (SELECT * FROM project_metadata QUALIFY row_number() OVER (PARTITION BY _id ORDER BY crawled_at DESC) = 1),
rep AS (SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY _id ORDER BY analyzed_at DESC) = 1),
met AS (SELECT * FROM metrics QUALIFY row_number() OVER (PARTITION BY _id ORDER BY analyzed_at DESC) = 1),
asm AS (
  SELECT m._id, m.creator, m.original, c.mastery.total AS total, x.PS.script AS script, x.PS.bloc AS bloc,
         x.PE.varCount AS var_count, x.PE.customBlockCount AS custom_block_count, x.SO.avg AS so_avg,
         {", ".join(f"r.{s}.count AS {s}" for s in SMELLS)},
         r.DC.sameSpriteClone AS DC_same, r.DC.interSpriteClone AS DC_inter,
         x.PS.blocPerScript AS bps, x.SO.purity_vals AS pv, m.created
  FROM meta m JOIN rep r ON r._id = m._id JOIN met x ON x._id = m._id JOIN creators c ON c._id = m.creator
),
lev AS (
  SELECT *, CAST(ceil(total / 7e0) AS INTEGER) AS mastery_level,
         CASE WHEN bloc IS NULL OR isnan(bloc) THEN NULL WHEN bloc < 300 THEN 'small'
              WHEN bloc > 300 AND bloc < 1000 THEN 'medium' ELSE 'large' END AS size_level
  FROM asm
),
ana0 AS (SELECT * FROM lev WHERE script > 0 AND bloc > 0 AND NOT isnan(bloc) AND mastery_level > 0),
ana1 AS (
  SELECT _id, creator, original, mastery_level, size_level, script, bloc, var_count, custom_block_count, so_avg,
         total, bps, pv, created,
         {", ".join(_measure(s) for s in SMELLS)},
         CASE WHEN coalesce(DC_same, 0) = 0 THEN 0e0 ELSE DC_same / bloc END AS DC_same,
         CASE WHEN coalesce(DC_inter, 0) = 0 THEN 0e0 ELSE DC_inter / bloc END AS DC_inter
  FROM ana0
),
ana AS (SELECT *, CAST({_N_SMELLS} AS INTEGER) AS n_smells FROM ana1),
ori AS (SELECT * FROM ana WHERE _id = original),
pro AS (SELECT * FROM ori WHERE mastery_level = 3)
"""

ANALYSED_COLS = "_id, creator, original, mastery_level, size_level, script, bloc, var_count, custom_block_count, so_avg"

PROJECT_ASSEMBLY_SQL = f"WITH {STUDY_CTES} SELECT _id, creator, original, total, script, bloc, var_count, custom_block_count, so_avg FROM asm"

CREATOR_SCORES_SQL = "SELECT _id AS creator, mastery.total AS total FROM creators"

PROJECT_LEVELS_SQL = f"WITH {STUDY_CTES} SELECT _id, total, bloc, mastery_level, size_level FROM lev"

ANALYSED_PROJECTS_SQL = f"WITH {STUDY_CTES} SELECT {ANALYSED_COLS} FROM ana"

ORIGINAL_PROJECTS_SQL = f"WITH {STUDY_CTES} SELECT {ANALYSED_COLS} FROM ori"

REMIX_PROJECTS_SQL = f"WITH {STUDY_CTES} SELECT {ANALYSED_COLS} FROM ana WHERE original IS NOT NULL AND original <> _id"

PROJECTS_WITH_VARIABLES_SQL = f"WITH {STUDY_CTES} SELECT {ANALYSED_COLS} FROM ana WHERE var_count > 0"

PROFICIENT_WEIGHTS_SQL = f"""WITH {STUDY_CTES}
SELECT _id, bloc, sum(bloc) OVER () AS total_bloc, bloc / sum(bloc) OVER () AS weight_share FROM pro"""

SMELL_MEASURES_SQL = f"WITH {STUDY_CTES} SELECT _id, {', '.join(SMELLS)}, DC_same, DC_inter FROM ana"

DISTINCT_SMELL_COUNTS_SQL = f"WITH {STUDY_CTES} SELECT _id, n_smells FROM ana"

DATASET_SUMMARY_SQL = f"""WITH {STUDY_CTES},
c AS (
  SELECT (SELECT count(DISTINCT _id) FROM project_metadata) AS collected,
         (SELECT count(*) FROM asm) AS joined,
         (SELECT count(*) FROM asm WHERE script = 0) AS zero_script,
         (SELECT count(*) FROM ana) AS analysed,
         (SELECT count(DISTINCT creator) FROM ana) AS n_creators,
         (SELECT count(*) FROM ori) AS originals,
         (SELECT count(*) FROM ana WHERE original IS NOT NULL AND original <> _id) AS remixes,
         (SELECT count(*) FROM ana) - (SELECT count(*) FROM ana WHERE var_count = 0) AS with_variables,
         (SELECT count(*) FROM ana) - (SELECT count(*) FROM ana WHERE custom_block_count = 0) AS with_custom_blocks,
         (SELECT count(*) FROM pro) AS proficient
)
SELECT collected::BIGINT AS collected, joined::BIGINT AS joined, zero_script::BIGINT AS zero_script,
       analysed::BIGINT AS analysed, n_creators::BIGINT AS n_creators, originals::BIGINT AS originals,
       remixes::BIGINT AS remixes, with_variables::BIGINT AS with_variables,
       with_custom_blocks::BIGINT AS with_custom_blocks, proficient::BIGINT AS proficient,
       100e0 * zero_script / nullif(analysed, 0) AS zero_script_pct,
       100e0 * originals / nullif(analysed, 0) AS originals_pct,
       100e0 * remixes / nullif(analysed, 0) AS remixes_pct,
       100e0 * with_variables / nullif(analysed, 0) AS with_variables_pct,
       100e0 * with_custom_blocks / nullif(analysed, 0) AS with_custom_blocks_pct
FROM c"""

# Long layout of the originals: one row per (project, smell) with the measure as a double.
_LONG = f"lng AS (SELECT o.*, s.smell, {_case_value('o.')} AS v FROM ori o CROSS JOIN smells s)"
_LONG_PRO = f"lngp AS (SELECT o.*, s.smell, {_case_value('o.')} AS v FROM pro o CROSS JOIN smells s)"

SMELL_PREVALENCE_SQL = f"""WITH {STUDY_CTES}, {_LONG},
a AS (SELECT smell, count(*) FILTER (WHERE v > 0) AS n_found FROM lng GROUP BY smell),
n AS (SELECT count(*) AS n FROM ori)
SELECT s.smell, coalesce(a.n_found, 0)::BIGINT AS n_found, n.n::BIGINT AS n,
       100e0 * coalesce(a.n_found, 0) / nullif(n.n, 0) AS pct
FROM smells s CROSS JOIN n LEFT JOIN a ON a.smell = s.smell"""

WEIGHTED_HISTOGRAM_SQL = f"""WITH {STUDY_CTES}, {_LONG_PRO},
t AS (SELECT sum(bloc) AS total FROM pro)
SELECT smell, v AS measure_value, sum(bloc) AS weight, sum(bloc) / (SELECT total FROM t) AS share
FROM lngp WHERE v IS NOT NULL GROUP BY smell, v"""

# Integer weights w(v) = floor(10^6 * B(v) / T) with exact integer arithmetic
# (block counts are whole numbers), then the smallest v whose running weight
# reaches the percentile index.
_THRESH = """
w AS (
  SELECT {g}smell, v, (CAST(sum(bloc) AS HUGEINT) * 1000000) // CAST(max(tot) AS HUGEINT) AS w
  FROM (SELECT *, sum(bloc) OVER (PARTITION BY {gp}smell) AS tot FROM {src}) q
  WHERE v IS NOT NULL GROUP BY {g}smell, v
),
c AS (
  SELECT {g}smell, v, sum(w) OVER (PARTITION BY {gp}smell ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cw,
         sum(w) OVER (PARTITION BY {gp}smell) AS nw
  FROM w WHERE w > 0
),
pcts(percent) AS (VALUES (70), (80), (90)),
th AS (
  SELECT {g}smell, percent, min(v) AS threshold FROM c CROSS JOIN pcts
  WHERE 100 * (cw - 1) >= percent * (nw - 1) GROUP BY {g}smell, percent
)"""

SMELL_THRESHOLDS_SQL = f"""WITH {STUDY_CTES}, {_LONG_PRO}, {_THRESH.format(g='', gp='', src='lngp')}
SELECT s.smell, p.percent::INTEGER AS percent, th.threshold
FROM smells s CROSS JOIN pcts p LEFT JOIN th ON th.smell = s.smell AND th.percent = p.percent"""

SMELL_RISK_SQL = f"""WITH {STUDY_CTES}, {_LONG}, {_LONG_PRO}, {_THRESH.format(g='', gp='', src='lngp')},
tt AS (SELECT s.smell, p.percent, th.threshold FROM smells s CROSS JOIN pcts p LEFT JOIN th ON th.smell = s.smell AND th.percent = p.percent),
nn AS (SELECT s.smell, count(l.v) AS n FROM smells s LEFT JOIN lng l ON l.smell = s.smell GROUP BY s.smell),
ab AS (SELECT tt.smell, tt.percent, count(*) FILTER (WHERE l.v > tt.threshold) AS n_above
       FROM tt LEFT JOIN lng l ON l.smell = tt.smell GROUP BY tt.smell, tt.percent)
SELECT tt.smell, tt.percent::INTEGER AS percent, tt.threshold,
       CASE WHEN tt.threshold IS NULL THEN NULL ELSE ab.n_above END::BIGINT AS n_above,
       nn.n::BIGINT AS n,
       CASE WHEN tt.threshold IS NULL THEN NULL ELSE 100e0 * ab.n_above / nullif(nn.n, 0) END AS pct
FROM tt JOIN nn ON nn.smell = tt.smell JOIN ab ON ab.smell = tt.smell AND ab.percent = tt.percent"""

RISK_TABLE_SQL = f"""WITH r AS ({SMELL_RISK_SQL})
SELECT smell,
  max(threshold) FILTER (WHERE percent = 70) AS t70, max(threshold) FILTER (WHERE percent = 80) AS t80,
  max(threshold) FILTER (WHERE percent = 90) AS t90,
  max(pct) FILTER (WHERE percent = 70) AS pct70, max(pct) FILTER (WHERE percent = 80) AS pct80,
  max(pct) FILTER (WHERE percent = 90) AS pct90,
  printf('%.2f%%', round_even(max(pct) FILTER (WHERE percent = 70), 2)) AS label70,
  printf('%.2f%%', round_even(max(pct) FILTER (WHERE percent = 80), 2)) AS label80,
  printf('%.2f%%', round_even(max(pct) FILTER (WHERE percent = 90), 2)) AS label90
FROM r GROUP BY smell"""


def _segment_means(cols: list[str], names: list[str] | None = None) -> str:
    names = names or cols
    avgs = ", ".join(f"avg({c}) AS {n}" for c, n in zip(cols, names))
    return f"WITH {STUDY_CTES} SELECT size_level, mastery_level, count(*)::BIGINT AS n_projects, {avgs} FROM ori GROUP BY size_level, mastery_level"


DEAD_CODE_MEANS_SQL = _segment_means(["US", "UV", "UCB"])
DUPLICATION_MEANS_SQL = _segment_means(["DC", "DV", "HCMS"])
CLONE_COMPARISON_SQL = _segment_means(["DC", "DC_same", "DC_inter"])
READABILITY_MEANS_SQL = _segment_means(["TLS", "UN", "TFGS"])
COMPLEXITY_MEANS_SQL = _segment_means(["BCW", "UBC", "BVS"])
PURITY_MEANS_SQL = _segment_means(["so_avg"], ["purity"])

LOW_PURITY_SHARE_SQL = f"""WITH {STUDY_CTES}
SELECT count(*) FILTER (WHERE so_avg < 0.5)::BIGINT AS n_low, count(*)::BIGINT AS n,
       100e0 * count(*) FILTER (WHERE so_avg < 0.5) / nullif(count(*), 0) AS pct FROM ori"""


def _pooled(array_col: str, percents: tuple[int, ...]) -> str:
    rows = ", ".join(f"({i + 1}, {p})" for i, p in enumerate(percents))
    fracs = ", ".join(f"{p / 100}" for p in percents)
    return f"""WITH {STUDY_CTES},
e AS (SELECT unnest({array_col}) AS x FROM pro),
ev AS (SELECT x FROM e WHERE x IS NOT NULL),
q AS (SELECT quantile_cont(x::DOUBLE, [{fracs}]) AS qs, count(*) AS n FROM ev),
p(i, percent) AS (VALUES {rows})
SELECT p.percent::INTEGER AS percent, CASE WHEN q.n > 0 THEN q.qs[p.i] END AS value, q.n::BIGINT AS n
FROM p CROSS JOIN q"""


SCRIPT_LENGTH_PERCENTILES_SQL = _pooled("bps", (70, 80, 90))
PURITY_PERCENTILES_SQL = _pooled("pv", (10, 20, 30))

SCRIPT_LENGTH_BY_LEVEL_SQL = f"""WITH {STUDY_CTES},
e AS (SELECT mastery_level, unnest(bps) AS x FROM ori),
ev AS (SELECT mastery_level, x FROM e WHERE x IS NOT NULL),
lv AS (SELECT DISTINCT mastery_level FROM ori),
p(percent) AS (VALUES (70), (80), (90)),
q AS (SELECT mastery_level, count(*) AS n,
             quantile_cont(x::DOUBLE, 0.7) AS q70, quantile_cont(x::DOUBLE, 0.8) AS q80, quantile_cont(x::DOUBLE, 0.9) AS q90
      FROM ev GROUP BY mastery_level)
SELECT lv.mastery_level, p.percent::INTEGER AS percent,
       CASE p.percent WHEN 70 THEN q.q70 WHEN 80 THEN q.q80 ELSE q.q90 END AS value,
       coalesce(q.n, 0)::BIGINT AS n
FROM lv CROSS JOIN p LEFT JOIN q ON q.mastery_level = lv.mastery_level"""

_LONG_ORI_LEVEL = f"lngl AS (SELECT o.*, s.smell, {_case_value('o.')} AS v FROM ori o CROSS JOIN smells s)"

THRESHOLDS_BY_MASTERY_LEVEL_SQL = f"""WITH {STUDY_CTES}, {_LONG_ORI_LEVEL}, {_THRESH.format(g='mastery_level, ', gp='mastery_level, ', src='lngl')},
lv AS (SELECT DISTINCT mastery_level FROM ori)
SELECT lv.mastery_level, s.smell, p.percent::INTEGER AS percent, th.threshold
FROM lv CROSS JOIN smells s CROSS JOIN pcts p
LEFT JOIN th ON th.mastery_level = lv.mastery_level AND th.smell = s.smell AND th.percent = p.percent"""

PREVALENCE_BY_YEAR_SQL = f"""WITH {STUDY_CTES},
d AS (SELECT *, CAST(year(created AT TIME ZONE 'UTC') AS INTEGER) AS created_year FROM ori WHERE created IS NOT NULL),
dl AS (SELECT d.*, s.smell, {_case_value('d.')} AS v FROM d CROSS JOIN smells s)
SELECT created_year, smell, count(*) FILTER (WHERE v > 0)::BIGINT AS n_found, count(*)::BIGINT AS n,
       100e0 * count(*) FILTER (WHERE v > 0) / count(*) AS pct
FROM dl GROUP BY created_year, smell"""

CREATOR_SMELL_TREND_SQL = f"""WITH {STUDY_CTES},
d AS (SELECT creator, created, DC + DV + TFGS + TLS AS density, epoch_us(created) / (365.25 * 86400e6) AS years FROM ori WHERE created IS NOT NULL),
t AS (
  SELECT creator, count(*)::BIGINT AS n_originals, min(created) AS first_created, max(created) AS last_created,
         avg(density) AS mean_density, round(regr_slope(density, years), 9) AS slope_per_year
  FROM d GROUP BY creator HAVING count(*) >= 3 AND min(created) < max(created)
)
SELECT *, slope_per_year < 0 AS falling FROM t"""

SMELL_PROFILE_BY_CREATOR_SQL = f"""WITH {STUDY_CTES}, {_LONG}, {_LONG_PRO}, {_THRESH.format(g='', gp='', src='lngp')},
fl AS (
  SELECT l._id, bool_or(coalesce(l.v > th.threshold, false)) AS above
  FROM lng l LEFT JOIN th ON th.smell = l.smell AND th.percent = 90 GROUP BY l._id
)
SELECT o.creator, count(*)::BIGINT AS n_originals, sum(o.bloc) AS total_bloc, avg(o.n_smells) AS mean_smells,
       count(*) FILTER (WHERE fl.above)::BIGINT AS n_above_90,
       count(*) FILTER (WHERE fl.above) / count(*) AS share_above_90
FROM ori o JOIN fl ON fl._id = o._id GROUP BY o.creator"""

REMIX_VS_ORIGINAL_SMELLS_SQL = f"""WITH {STUDY_CTES},
pairs AS (
  SELECT s.smell, {_case_value('c.').replace('CASE smell', 'CASE s.smell')} AS cv, {_case_value('p.').replace('CASE smell', 'CASE s.smell')} AS pv
  FROM ana c JOIN ana p ON p._id = c.original CROSS JOIN smells s
  WHERE c.original IS NOT NULL AND c.original <> c._id
),
a AS (
  SELECT smell, count(*) FILTER (WHERE cv IS NOT NULL AND pv IS NOT NULL) AS n_pairs,
         avg(cv - pv) AS mean_delta, count(*) FILTER (WHERE cv > pv) AS n_higher, count(*) FILTER (WHERE cv < pv) AS n_lower
  FROM pairs GROUP BY smell
)
SELECT s.smell, coalesce(a.n_pairs, 0)::BIGINT AS n_pairs, a.mean_delta,
       coalesce(a.n_higher, 0)::BIGINT AS n_higher, coalesce(a.n_lower, 0)::BIGINT AS n_lower
FROM smells s LEFT JOIN a ON a.smell = s.smell"""

REMIX_SMELL_INHERITANCE_SQL = f"""WITH {STUDY_CTES},
pairs AS (
  SELECT s.smell, {_case_value('c.').replace('CASE smell', 'CASE s.smell')} AS cv, {_case_value('p.').replace('CASE smell', 'CASE s.smell')} AS pv
  FROM ana c JOIN ana p ON p._id = c.original CROSS JOIN smells s
  WHERE c.original IS NOT NULL AND c.original <> c._id
),
n AS (SELECT count(*) AS n FROM ana c JOIN ana p ON p._id = c.original WHERE c.original IS NOT NULL AND c.original <> c._id),
a AS (SELECT smell, count(*) FILTER (WHERE pv > 0) AS p, count(*) FILTER (WHERE pv > 0 AND cv > 0) AS k,
             count(*) FILTER (WHERE coalesce(pv > 0, false) = false AND cv > 0) AS g FROM pairs GROUP BY smell)
SELECT s.smell, n.n::BIGINT AS n_pairs, coalesce(a.p, 0)::BIGINT AS n_parent_has, coalesce(a.k, 0)::BIGINT AS n_kept,
       coalesce(a.k, 0)::DOUBLE / nullif(coalesce(a.p, 0), 0) AS kept_share,
       coalesce(a.g, 0)::DOUBLE / nullif(n.n - coalesce(a.p, 0), 0) AS gained_share
FROM smells s CROSS JOIN n LEFT JOIN a ON a.smell = s.smell"""

PROJECT_STANDING_SQL = f"""WITH {STUDY_CTES},
known AS (SELECT _id, size_level, mastery_level, smell, v FROM (
  SELECT o._id, o.size_level, o.mastery_level, s.smell, {_case_value("o.")} AS v FROM ori o CROSS JOIN smells s) WHERE v IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY size_level, mastery_level, smell) AS n_peers,
         rank() OVER (PARTITION BY size_level, mastery_level, smell ORDER BY v) - 1 AS n_lower FROM known
)
SELECT _id, smell, size_level, mastery_level, v AS measure, n_peers, n_lower, 100e0 * n_lower / n_peers AS pct_lower FROM ranked"""

SIZE_MASTERY_CUBE_SQL = f"""WITH {STUDY_CTES}
SELECT size_level, mastery_level, count(*)::BIGINT AS n_projects, avg(n_smells) AS mean_smells, avg(bloc) AS mean_bloc
FROM ori GROUP BY CUBE (size_level, mastery_level)"""

TOP_SMELLY_ORIGINALS_SQL = f"""WITH {STUDY_CTES},
r AS (SELECT size_level, row_number() OVER (PARTITION BY size_level ORDER BY n_smells DESC, bloc DESC, _id ASC) AS place,
             _id, creator, n_smells, bloc FROM ori)
SELECT size_level, place::INTEGER AS place, _id, creator, n_smells, bloc FROM r WHERE place <= 10"""

SMELL_COOCCURRENCE_SQL = f"""WITH {STUDY_CTES}, {_LONG},
pr AS (SELECT _id, smell FROM lng WHERE v > 0),
cnt AS (SELECT smell, count(*) AS n FROM pr GROUP BY smell),
both_ AS (SELECT a.smell AS smell_a, b.smell AS smell_b, count(*) AS n_both FROM pr a JOIN pr b ON a._id = b._id AND a.smell < b.smell GROUP BY 1, 2),
pairs AS (SELECT a.smell AS smell_a, b.smell AS smell_b FROM smells a JOIN smells b ON a.smell < b.smell)
SELECT p.smell_a, p.smell_b, coalesce(ca.n, 0)::BIGINT AS n_a, coalesce(cb.n, 0)::BIGINT AS n_b,
       coalesce(bo.n_both, 0)::BIGINT AS n_both,
       coalesce(bo.n_both, 0)::DOUBLE / nullif(coalesce(ca.n, 0) + coalesce(cb.n, 0) - coalesce(bo.n_both, 0), 0) AS jaccard
FROM pairs p LEFT JOIN cnt ca ON ca.smell = p.smell_a LEFT JOIN cnt cb ON cb.smell = p.smell_b
LEFT JOIN both_ bo ON bo.smell_a = p.smell_a AND bo.smell_b = p.smell_b"""

MASTERY_SMELL_CORRELATION_SQL = f"""WITH {STUDY_CTES}, {_LONG},
a AS (SELECT smell, count(v) FILTER (WHERE total IS NOT NULL) AS n,
             corr(total::DOUBLE, v) FILTER (WHERE v IS NOT NULL AND total IS NOT NULL) AS r,
             var_pop(v) FILTER (WHERE v IS NOT NULL AND total IS NOT NULL) AS vy,
             var_pop(total::DOUBLE) FILTER (WHERE v IS NOT NULL AND total IS NOT NULL) AS vx
      FROM lng GROUP BY smell)
SELECT s.smell, coalesce(a.n, 0)::BIGINT AS n,
       CASE WHEN a.n >= 2 AND a.vx > 0 AND a.vy > 0 THEN greatest(-1e0, least(1e0, a.r)) END AS pearson
FROM smells s LEFT JOIN a ON a.smell = s.smell"""

SEGMENT_RISK_SQL = f"""WITH {STUDY_CTES}, {_LONG}, {_LONG_PRO}, {_THRESH.format(g='', gp='', src='lngp')},
seg AS (SELECT DISTINCT size_level, mastery_level FROM ori),
t9 AS (SELECT s.smell, th.threshold FROM smells s LEFT JOIN th ON th.smell = s.smell AND th.percent = 90),
a AS (SELECT size_level, mastery_level, smell, count(v) AS n FROM lng GROUP BY ALL),
b AS (SELECT l.size_level, l.mastery_level, l.smell, count(*) FILTER (WHERE l.v > t9.threshold) AS n_above
      FROM lng l JOIN t9 ON t9.smell = l.smell GROUP BY ALL)
SELECT seg.size_level, seg.mastery_level, s.smell, coalesce(a.n, 0)::BIGINT AS n,
       CASE WHEN t9.threshold IS NULL THEN NULL ELSE coalesce(b.n_above, 0) END::BIGINT AS n_above,
       CASE WHEN t9.threshold IS NULL THEN NULL ELSE 100e0 * coalesce(b.n_above, 0) / nullif(a.n, 0) END AS pct
FROM seg CROSS JOIN smells s JOIN t9 ON t9.smell = s.smell
LEFT JOIN a ON a.size_level = seg.size_level AND a.mastery_level = seg.mastery_level AND a.smell = s.smell
LEFT JOIN b ON b.size_level = seg.size_level AND b.mastery_level = seg.mastery_level AND b.smell = s.smell"""

SMELL_DENSITY_REGRESSION_SQL = f"""WITH {STUDY_CTES},
d AS (SELECT s.smell, ln(o.bloc) AS x1, o.mastery_level::DOUBLE AS x2,
             CASE s.smell WHEN 'DC' THEN o.DC WHEN 'DV' THEN o.DV WHEN 'TFGS' THEN o.TFGS ELSE o.TLS END AS y
      FROM ori o CROSS JOIN (VALUES ('DC'), ('DV'), ('TFGS'), ('TLS')) s(smell)),
m AS (SELECT smell, count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
             var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
             covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, var_pop(y) AS syy FROM d GROUP BY smell),
k AS (SELECT *, s11 * s22 - s12 * s12 AS det FROM m),
b AS (SELECT *, CASE WHEN n >= 3 AND s11 * s22 > 0 AND det > 1e-12 * s11 * s22 THEN (s22 * s1y - s12 * s2y) / det END AS b1,
                CASE WHEN n >= 3 AND s11 * s22 > 0 AND det > 1e-12 * s11 * s22 THEN (s11 * s2y - s12 * s1y) / det END AS b2 FROM k)
SELECT smell, n::BIGINT AS n_rows, my - b1 * m1 - b2 * m2 AS intercept, b1 AS coef_log_bloc, b2 AS coef_mastery,
       CASE WHEN b1 IS NOT NULL AND syy > 0 THEN 1 - (syy - (b1 * s1y + b2 * s2y)) / syy END AS r_squared
FROM b"""

SMELL_MEASURE_CATALOG_SQL = f"""WITH {STUDY_CTES}
SELECT CAST(row_number() OVER (ORDER BY s.smell) AS INTEGER) AS ordinal, s.smell,
       CASE WHEN s.smell IN ('DC', 'DV', 'TFGS', 'TLS') THEN 'density' ELSE 'count' END AS measure,
       c.category, c.name
FROM smells s LEFT JOIN smell_catalog c ON c.code = s.smell"""

RISK_ALERTS_SQL = f"""WITH {STUDY_CTES}, {_LONG}, {_LONG_PRO}, {_THRESH.format(g='', gp='', src='lngp')}
SELECT l._id, l.smell, l.v AS measure, th.threshold
FROM lng l JOIN th ON th.smell = l.smell AND th.percent = 90 WHERE l.v > th.threshold"""

# Query name -> reference SQL.
STUDY_SQL: dict[str, str] = {
    "project_assembly": PROJECT_ASSEMBLY_SQL,
    "creator_scores": CREATOR_SCORES_SQL,
    "project_levels": PROJECT_LEVELS_SQL,
    "analysed_projects": ANALYSED_PROJECTS_SQL,
    "original_projects": ORIGINAL_PROJECTS_SQL,
    "remix_projects": REMIX_PROJECTS_SQL,
    "projects_with_variables": PROJECTS_WITH_VARIABLES_SQL,
    "proficient_weights": PROFICIENT_WEIGHTS_SQL,
    "smell_measures": SMELL_MEASURES_SQL,
    "distinct_smell_counts": DISTINCT_SMELL_COUNTS_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "smell_prevalence": SMELL_PREVALENCE_SQL,
    "weighted_histogram": WEIGHTED_HISTOGRAM_SQL,
    "smell_thresholds": SMELL_THRESHOLDS_SQL,
    "smell_risk": SMELL_RISK_SQL,
    "risk_table": RISK_TABLE_SQL,
    "dead_code_means": DEAD_CODE_MEANS_SQL,
    "duplication_means": DUPLICATION_MEANS_SQL,
    "clone_comparison": CLONE_COMPARISON_SQL,
    "readability_means": READABILITY_MEANS_SQL,
    "complexity_means": COMPLEXITY_MEANS_SQL,
    "purity_means": PURITY_MEANS_SQL,
    "low_purity_share": LOW_PURITY_SHARE_SQL,
    "script_length_percentiles": SCRIPT_LENGTH_PERCENTILES_SQL,
    "purity_percentiles": PURITY_PERCENTILES_SQL,
    "script_length_by_level": SCRIPT_LENGTH_BY_LEVEL_SQL,
    "thresholds_by_mastery_level": THRESHOLDS_BY_MASTERY_LEVEL_SQL,
    "prevalence_by_year": PREVALENCE_BY_YEAR_SQL,
    "creator_smell_trend": CREATOR_SMELL_TREND_SQL,
    "smell_profile_by_creator": SMELL_PROFILE_BY_CREATOR_SQL,
    "remix_vs_original_smells": REMIX_VS_ORIGINAL_SMELLS_SQL,
    "size_mastery_cube": SIZE_MASTERY_CUBE_SQL,
    "remix_smell_inheritance": REMIX_SMELL_INHERITANCE_SQL,
    "top_smelly_originals": TOP_SMELLY_ORIGINALS_SQL,
    "smell_cooccurrence": SMELL_COOCCURRENCE_SQL,
    "mastery_smell_correlation": MASTERY_SMELL_CORRELATION_SQL,
    "segment_risk": SEGMENT_RISK_SQL,
    "smell_density_regression": SMELL_DENSITY_REGRESSION_SQL,
    "smell_measure_catalog": SMELL_MEASURE_CATALOG_SQL,
    "smell_study_report": RISK_TABLE_SQL,
    "project_standing": PROJECT_STANDING_SQL,
}
