"""Ingest jobs: typed current tables from the raw collections, with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.operators.current import latest_per_key
from blocklens.schemas import schema_of
from blocklens.session import work_location
from blocklens.sources.collections import read_table

# The time column that decides which row of an id is current.
CURRENT_BY = {"project_metadata": "crawled_at", "reports": "analyzed_at", "metrics": "analyzed_at"}
COLLECTIONS = ("project_metadata", "reports", "metrics", "creators")


def metrics_rejections(metrics: DataFrame) -> DataFrame:
    """Metrics rows that fail validation, with the reason: a NaN or negative bloc."""
    reason = F.when(F.isnan("PS.bloc"), F.lit("bloc is NaN")).when(F.col("PS.bloc") < 0, F.lit("bloc is negative"))
    return metrics.withColumn("reason", reason).where(F.col("reason").isNotNull())


def snapshot(metadata: DataFrame) -> DataFrame:
    """The latest crawl of each project, all columns unchanged."""
    return latest_per_key(metadata, "_id", "crawled_at")


def write_snapshot(metadata: DataFrame, path: str) -> None:
    """Write the metadata snapshot table, replacing an earlier one."""
    snapshot(metadata).write.mode("overwrite").parquet(path)


def ingest_collections(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Load the four collections into ``target/<name>`` as typed current tables.

    Reads with declared schemas, quarantines rejected metrics rows under
    ``target/quarantine/metrics`` with their reason, keeps the current row per _id
    (creators as they are), and replaces any earlier load.  Returns one row per
    collection: rows_read, rejected, written, duplicates.
    """
    stats = []
    for name in COLLECTIONS:
        raw = read_table(spark, source, name, fmt)
        valid = raw
        rejected_n = F.lit(0).cast("bigint")
        if name == "metrics":
            bad = metrics_rejections(raw)
            bad.write.mode("overwrite").parquet(f"{target}/quarantine/{name}")
            valid = raw.where(~(F.coalesce(F.isnan("PS.bloc") | (F.col("PS.bloc") < 0), F.lit(False))))
        current = latest_per_key(valid, "_id", CURRENT_BY[name]) if name in CURRENT_BY else valid
        current.select(*raw.columns).write.mode("overwrite").parquet(f"{target}/{name}")
        stored = spark.read.schema(schema_of(name)).parquet(f"{target}/{name}")
        read_n = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        if name == "metrics":
            q = spark.read.parquet(f"{target}/quarantine/{name}")
            rejected = q.agg(F.count(F.lit(1)).alias("rejected"))
        else:
            rejected = spark.range(1).select(rejected_n.alias("rejected"))
        written = stored.agg(F.count(F.lit(1)).alias("written"))
        row = read_n.crossJoin(rejected).crossJoin(written).select(
            F.lit(name).alias("collection"),
            F.col("rows_read").cast("bigint"),
            F.col("rejected").cast("bigint"),
            F.col("written").cast("bigint"),
            (F.col("rows_read") - F.col("rejected") - F.col("written")).cast("bigint").alias("duplicates"),
        )
        stats.append(row)
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def metadata_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Write the metadata snapshot to a fresh work folder and return it read back."""
    path = work_location(spark, "metadata_snapshot")
    write_snapshot(read_table(spark, location, "project_metadata"), path)
    return spark.read.schema(schema_of("project_metadata")).parquet(path)


def collection_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the four collections of ``location`` into a fresh work folder."""
    return ingest_collections(spark, location, work_location(spark, "collection_ingest"))
