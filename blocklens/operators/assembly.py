"""Assembly of the four collections into one row per project, and its populations.

The three ``_id``-keyed collections are each reduced to their current row with a
hash aggregate on ``_id``; the joins between them then reuse that hash
partitioning, so the only further shuffle is the many-to-one join to creators on
the creator name.  That join is left to Spark: it broadcasts creators when their
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
sort-merges, with AQE splitting the partitions of very busy creators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.catalog import smell_columns
from blocklens.functions.scalars import mastery_level, size_level
from blocklens.operators.current import latest_per_key
from blocklens.sources.collections import StudyInputs

ASSEMBLY_COLUMNS = (
    "_id", "creator", "original", "total", "script", "bloc", "var_count", "custom_block_count", "so_avg",
)
ANALYSED_COLUMNS = (
    "_id", "creator", "original", "mastery_level", "size_level", "script", "bloc",
    "var_count", "custom_block_count", "so_avg",
)


def creator_scores(creators: DataFrame) -> DataFrame:
    """creator = the user name unchanged, total = mastery.total (null when absent)."""
    return creators.select(F.col("_id").alias("creator"), F.col("mastery.total").alias("total"))


def current_metadata(metadata: DataFrame, columns: tuple[str, ...] = ("creator", "original")) -> DataFrame:
    """Latest crawl of each project, carrying only ``columns``."""
    return latest_per_key(metadata, "_id", "crawled_at", ["_id", *columns])


def current_report_counts(reports: DataFrame) -> DataFrame:
    """Latest report of each project reduced to its smell counts and clone parts."""
    narrow = smell_counts(reports)
    return latest_per_key(narrow, "_id", "analyzed_at", [c for c in narrow.columns if c != "analyzed_at"])


def smell_counts(reports: DataFrame) -> DataFrame:
    """Every report reduced to the counts of all smells that its schema holds, and the clone parts."""
    return reports.select(
        "_id",
        "analyzed_at",
        *[F.col(f"`{s}`.count").alias(s) for s in smell_columns(reports.schema)],
        F.col("DC.sameSpriteClone").alias("DC_same"),
        F.col("DC.interSpriteClone").alias("DC_inter"),
    )


def current_metric_values(metrics: DataFrame, arrays: bool = False) -> DataFrame:
    """Latest metrics of each project as flat columns; ``arrays`` adds the per-script
    block counts and per-sprite purities."""
    narrow = metric_values(metrics, arrays)
    return latest_per_key(narrow, "_id", "analyzed_at", [c for c in narrow.columns if c != "analyzed_at"])


def metric_values(metrics: DataFrame, arrays: bool = False) -> DataFrame:
    """Every metrics row as flat columns."""
    cols = [
        F.col("_id"),
        F.col("analyzed_at"),
        F.col("PS.script").alias("script"),
        F.col("PS.bloc").alias("bloc"),
        F.col("PE.varCount").alias("var_count"),
        F.col("PE.customBlockCount").alias("custom_block_count"),
        F.col("SO.avg").alias("so_avg"),
    ]
    if arrays:
        cols += [F.col("PS.blocPerScript").alias("bloc_per_script"), F.col("SO.purity_vals").alias("purity_vals")]
    return metrics.select(*cols)


def assemble(
    inputs: StudyInputs,
    with_arrays: bool = False,
    with_created: bool = False,
    with_counts: bool = True,
) -> DataFrame:
    """One row per project present in all four collections.

    Columns: the project_assembly columns, plus the current report's smell counts
    (``with_counts``), the metric arrays (``with_arrays``) and the creation time of
    the current metadata row (``with_created``).
    """
    meta_cols = ("creator", "original", "created") if with_created else ("creator", "original")
    meta = current_metadata(inputs.metadata, meta_cols)
    reports = current_report_counts(inputs.reports) if with_counts else latest_per_key(
        inputs.reports.select("_id", "analyzed_at"), "_id", "analyzed_at", ["_id"]
    )
    return joined_by_project(meta, reports, current_metric_values(inputs.metrics, arrays=with_arrays), inputs.creators)


def joined_by_project(meta: DataFrame, reports: DataFrame, metrics: DataFrame, creators: DataFrame) -> DataFrame:
    """Join flat rows of the four collections; a project that lacks one of them goes."""
    scores = creator_scores(creators).where(F.col("creator").isNotNull())
    joined = meta.join(reports, "_id", "inner").join(metrics, "_id", "inner").join(scores, "creator", "inner")
    front = [c for c in ASSEMBLY_COLUMNS]
    rest = [c for c in joined.columns if c not in front]
    return joined.select(*front, *rest)


def with_levels(df: DataFrame) -> DataFrame:
    """Add mastery_level (from total) and size_level (from bloc)."""
    return df.withColumns({"mastery_level": mastery_level("total"), "size_level": size_level("bloc")})


def analysed(df: DataFrame) -> DataFrame:
    """Drop trivial projects: keep script > 0, bloc > 0 (not NaN) and mastery level > 0.
    A null in any test drops the row."""
    if "mastery_level" not in df.columns:
        df = with_levels(df)
    return df.where(
        (F.col("script") > 0) & (F.col("bloc") > 0) & ~F.isnan("bloc") & (F.col("mastery_level") > 0)
    )


def originals(df: DataFrame) -> DataFrame:
    """Projects that are their own original; a null original is neither kind."""
    return df.where(F.col("_id") == F.col("original"))


def remixes(df: DataFrame) -> DataFrame:
    """Projects remixed from another project (original known and different)."""
    return df.where(F.col("original").isNotNull() & (F.col("_id") != F.col("original")))


def with_variables(df: DataFrame) -> DataFrame:
    """Projects that declare at least one variable (a null count is left out)."""
    return df.where(F.col("var_count") > 0)


def cohort(df: DataFrame, level: int = 3) -> DataFrame:
    """Projects at one mastery level (the proficient cohort by default)."""
    return df.where(F.col("mastery_level") == level)


def with_weight_share(df: DataFrame, weight: str = "bloc") -> DataFrame:
    """Add total_<weight> (over the whole frame) and weight_share = weight / total.

    The total is a one-row aggregate cross-joined back: its size is fixed at one
    row, so it is broadcast and the plan stays lazy.
    """
    total = df.agg(F.sum(weight).alias(f"total_{weight}"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        "weight_share", F.try_divide(F.col(weight), F.col(f"total_{weight}"))
    )
