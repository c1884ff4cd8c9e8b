"""Replay delivered reports as a stream that stops and restarts after every batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.operators.current import latest_per_key
from blocklens.session import written
from blocklens.sources.deliveries import batch_numbers, delivered_rows
from blocklens.streaming import reports as rs


def differing_rows(one: DataFrame, other: DataFrame) -> DataFrame:
    """One row, ``n_different``: how many rows only one of two tables holds.  Nulls are equal."""
    signed = one.withColumn("_side", F.lit(1)).unionByName(other.withColumn("_side", F.lit(-1)))
    return signed.groupBy(*one.columns).agg(F.abs(F.sum("_side")).alias("_n")).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n_different"))


def audit_restarts(reports: DataFrame, deliveries: DataFrame, folder: str, ingest: Callable[[DataFrame, rs.StreamPaths], None] = rs.ingest_report_stream) -> DataFrame:
    """Compare the streamed table of current reports with its batch computation after every batch.

    Each batch lands as new files; ``ingest`` then runs the stream on them from its saved
    progress and stops.  Columns: batch_no, n_delivered, n_changed (projects that are new or
    have a later report), n_projects, n_different (rows that only one of both tables holds).
    """
    spark, paths = reports.sparkSession, rs.StreamPaths(f"{folder}/checkpoint", f"{folder}/sink")
    log = deliveries.where(F.col("collection") == "reports")
    brought = written(delivered_rows(reports, log, "reports"), "brought")
    before = spark.createDataFrame([], "_id long, analyzed_at timestamp")
    for batch in batch_numbers(log):
        brought.where(F.col("batch_no") == batch).select(*rs.REPORT_COLUMNS).write.mode("append").parquet(f"{folder}/landing")
        ingest(rs.report_stream(spark, f"{folder}/landing"), paths)
        streamed = rs.current_reports(spark, paths)
        afresh = latest_per_key(brought.where(F.col("batch_no") <= batch), "_id", "analyzed_at", rs.REPORT_COLUMNS)

        earlier = before.select("_id", F.col("analyzed_at").alias("earlier"))
        later = F.col("earlier").isNull() | (F.col("analyzed_at") > F.col("earlier"))
        sizes = streamed.join(earlier, "_id", "left").agg(F.count_if(later).alias("n_changed"), F.count("*").alias("n_projects"))
        delivered = log.where(F.col("batch_no") == batch).agg(F.lit(batch).cast("long").alias("batch_no"), F.count("*").alias("n_delivered"))
        # Three tables of one row each.
        delivered.crossJoin(sizes).crossJoin(differing_rows(streamed, afresh)).write.mode("append").parquet(f"{folder}/audit")
        before = streamed
    return spark.read.schema("batch_no long, n_delivered long, n_changed long, n_projects long, n_different long").parquet(f"{folder}/audit")
