"""Data-quality audits of the raw collections: duplicates, orphans, dangling
references, nulls, impossible values and internal inconsistencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.functions.scalars import mastery_level
from blocklens.operators.current import latest_per_key
from blocklens.schemas import SUB_SCORES


def _ids(df: DataFrame, name: str = "_id") -> DataFrame:
    return df.select(F.col("_id").alias(name)).distinct()


def _checks(table: str, row: DataFrame, names: list[str]) -> DataFrame:
    """Lay a one-row frame of counts out as (table_name, check_name, n_rows) rows."""
    entries = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("n_rows")) for n in names])
    return row.select(F.lit(table).alias("table_name"), F.explode(entries).alias("_e")).select("table_name", "_e.*")


def _basic(df: DataFrame) -> DataFrame:
    """rows, distinct_ids and repeated_rows (rows minus distinct rows) of a collection."""
    rows = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_id").alias("distinct_ids"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    return rows.crossJoin(distinct_rows).withColumn("repeated_rows", F.col("rows") - F.col("_distinct_rows"))


def data_quality_audit(metadata: DataFrame, reports: DataFrame, metrics: DataFrame, creators: DataFrame) -> DataFrame:
    """One row per (table_name, check_name) with the number of offending rows."""
    meta_ids = _ids(metadata)
    creator_ids = creators.select(F.col("_id").alias("creator"))

    # Anti joins need no distinct right side, and without one Spark can split hot keys.
    unknown = metadata.where(F.col("creator").isNotNull()).join(creator_ids, "creator", "left_anti")
    dangling = (
        metadata.where(F.col("original").isNotNull() & (F.col("original") != F.col("_id")))
        .join(metadata.select(F.col("_id").alias("original")), "original", "left_anti")
    )
    meta_row = (
        _basic(metadata)
        .crossJoin(metadata.agg(F.count_if(F.col("creator").isNull()).alias("null_creator"), F.count_if(F.col("original").isNull()).alias("null_original")))
        .crossJoin(unknown.agg(F.count(F.lit(1)).alias("unknown_creator")))
        .crossJoin(dangling.agg(F.count(F.lit(1)).alias("dangling_original")))
    )
    parts = [
        _checks(
            "project_metadata",
            meta_row,
            ["rows", "distinct_ids", "repeated_rows", "null_creator", "unknown_creator", "null_original", "dangling_original"],
        )
    ]
    for name, df in (("reports", reports), ("metrics", metrics)):
        orphans = _ids(df).join(meta_ids, "_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_ids"))
        row = _basic(df).crossJoin(orphans)
        names = ["rows", "distinct_ids", "repeated_rows", "orphan_ids"]
        if name == "metrics":
            row = row.crossJoin(
                df.agg(
                    F.count_if(F.isnan("PS.bloc")).alias("nan_bloc"),
                    F.count_if(F.col("PS").isNull() | F.col("PS.bloc").isNull()).alias("null_bloc"),
                )
            )
            names += ["nan_bloc", "null_bloc"]
        parts.append(_checks(name, row, names))
    creator_row = creators.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("mastery").isNull() | F.col("mastery.total").isNull()).alias("null_total"),
        F.count_if(F.col("mastery.total") > 21).alias("total_over_21"),
    )
    parts.append(_checks("creators", creator_row, ["rows", "null_total", "total_over_21"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reports(metadata: DataFrame, reports: DataFrame, metrics: DataFrame) -> DataFrame:
    """Project ids found in reports or metrics but absent from the metadata."""
    r = _ids(reports).withColumn("in_reports", F.lit(True))
    m = _ids(metrics).withColumn("in_metrics", F.lit(True))
    both = r.join(m, "_id", "full_outer").join(_ids(metadata), "_id", "left_anti")
    return both.select("_id", F.coalesce("in_reports", F.lit(False)).alias("in_reports"), F.coalesce("in_metrics", F.lit(False)).alias("in_metrics"))


def missing_collections(metadata: DataFrame, reports: DataFrame, metrics: DataFrame, creators: DataFrame) -> DataFrame:
    """Collected projects (latest crawl) lacking a report, metrics or a known creator."""
    current = latest_per_key(metadata, "_id", "crawled_at", ["_id", "creator"])
    r = _ids(reports).withColumn("has_report", F.lit(True))
    m = _ids(metrics).withColumn("has_metrics", F.lit(True))
    # Creators hold one row per user, so the join with the busy ones stays a plain one.
    c = creators.select(F.col("_id").alias("creator"), F.lit(True).alias("has_creator"))
    flagged = current.join(r, "_id", "left").join(m, "_id", "left").join(c, "creator", "left")
    out = flagged.select(
        "_id",
        F.coalesce("has_report", F.lit(False)).alias("has_report"),
        F.coalesce("has_metrics", F.lit(False)).alias("has_metrics"),
        F.coalesce("has_creator", F.lit(False)).alias("has_creator"),
    )
    return out.where(~(F.col("has_report") & F.col("has_metrics") & F.col("has_creator")))


def _array_sum(c: str) -> F.Column:
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.aggregate(F.col(c), F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0))))


def _array_len(c: str) -> F.Column:
    return F.when(F.col(c).isNull(), F.lit(None)).otherwise(F.size(F.col(c)))


def metrics_consistency_check(metrics: DataFrame, reports: DataFrame) -> DataFrame:
    """Projects whose stated counts disagree with their own detail, one row per failed check."""
    m = latest_per_key(
        metrics.select(
            "_id", "analyzed_at",
            F.col("PS.script").alias("script"), F.col("PS.bloc").alias("bloc"), F.col("PS.sprite").alias("sprite"),
            F.col("PS.blocPerScript").alias("bps"), F.col("PS.blocPerSprite").alias("bpsp"),
        ),
        "_id", "analyzed_at", ["_id", "script", "bloc", "sprite", "bps", "bpsp"],
    )
    checks = {
        "script_count": (F.col("script"), _array_len("bps")),
        "bloc_sum": (F.col("bloc"), _array_sum("bps")),
        "sprite_sum": (_array_sum("bpsp"), _array_sum("bps")),
        "sprite_count": (F.col("sprite"), _array_len("bpsp")),
    }
    entries = F.array(
        *[F.struct(F.lit(k).alias("check_name"), s.cast("double").alias("stated"), c.cast("double").alias("computed")) for k, (s, c) in checks.items()]
    )
    metric_fails = m.select("_id", F.explode(entries).alias("_e")).select("_id", "_e.*")
    r = latest_per_key(
        reports.select("_id", "analyzed_at", F.col("DC.count").alias("c"), (F.col("DC.sameSpriteClone") + F.col("DC.interSpriteClone")).alias("parts")),
        "_id", "analyzed_at", ["_id", "c", "parts"],
    )
    clone_fails = r.select("_id", F.lit("clone_sum").alias("check_name"), F.col("c").cast("double").alias("stated"), F.col("parts").cast("double").alias("computed"))
    both = metric_fails.unionByName(clone_fails)
    return both.where(F.col("stated").isNotNull() & F.col("computed").isNotNull() & (F.col("stated") != F.col("computed")))


def creator_activity(metadata: DataFrame) -> DataFrame:
    """Per creator (exact name): projects, originals, remixes and the creation period,
    from the latest crawl of each project."""
    current = latest_per_key(metadata, "_id", "crawled_at", ["_id", "creator", "original", "created"])
    return (
        current.where(F.col("creator").isNotNull())
        .groupBy("creator")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_projects"),
            F.count_if(F.col("original") == F.col("_id")).cast("bigint").alias("n_originals"),
            F.count_if(F.col("original").isNotNull() & (F.col("original") != F.col("_id"))).cast("bigint").alias("n_remixes"),
            F.min("created").alias("first_created"),
            F.max("created").alias("last_created"),
        )
    )


def creator_mastery_distribution(creators: DataFrame) -> DataFrame:
    """Creators per mastery level (null level for a null score), and how many have
    seven known sub-scores whose sum differs from the total."""
    subs = [F.col(f"mastery.{s}") for s in SUB_SCORES]
    all_known = F.lit(True)
    total = F.lit(0).cast("bigint")
    for s in subs:
        all_known = all_known & s.isNotNull()
        total = total + s
    inconsistent = all_known & F.coalesce(total != F.col("mastery.total"), F.lit(False))
    return (
        creators.withColumn("mastery_level", mastery_level("mastery.total"))
        .groupBy("mastery_level")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_creators"), F.count_if(inconsistent).cast("bigint").alias("n_inconsistent"))
    )
