"""Streaming jobs over a landing folder of smell-report files.

The latest report per project is kept in the sink table, of which each micro-batch
writes a new version.  Run counts per hour are a deduplication followed by a windowed
aggregation; their streaming state lies on disk, as it grows with the stream.  Sinks are
written by ``foreachBatch`` into one folder per micro-batch, overwritten on replay, so a
restart from the checkpoint neither loses nor double-counts a batch; readers reduce the
folders to the current answer.
Late rows are never dropped: no watermark is set unless a bound is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocklens.catalog import SMELLS
from blocklens.functions.scalars import pct
from blocklens.operators.current import latest_per_key
from blocklens.schemas import REPORTS_DDL, parse_ddl

REPORT_COLUMNS = ["_id", *SMELLS, "analyzed_at"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress (checkpoint) and its output (sink)."""

    checkpoint: str
    sink: str


def report_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None, with_order: bool = False) -> DataFrame:
    """Reports arriving as Parquet files in ``folder`` (files matching ``pattern``).

    ``with_order`` adds the arrival position of each row: the file's modification
    time and path and the row's index within the file."""
    reader = spark.readStream.schema(parse_ddl(REPORTS_DDL)).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    if with_order:
        df = df.select(
            *REPORT_COLUMNS,
            F.col("_metadata.file_modification_time").alias("_file_time"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df


def _run(query_builder, paths: StreamPaths, name: str):
    q = query_builder.option("checkpointLocation", f"{paths.checkpoint}/{name}").trigger(availableNow=True).start()
    q.awaitTermination()
    return q


# ---- latest report per project --------------------------------------------

def _merge(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    """Write the sink table's next version: the one before it with the reports of a micro-batch."""
    rows = batch.select(*REPORT_COLUMNS)
    if batch_id:
        rows = rows.unionByName(_version(batch.sparkSession, paths, batch_id - 1))
    latest_per_key(rows, "_id", "analyzed_at", REPORT_COLUMNS).write.mode("overwrite").parquet(f"{paths.sink}/reports/version={batch_id}")


def ingest_report_stream(stream: DataFrame, paths: StreamPaths) -> None:
    """Run the latest-report stream until the available input is consumed.

    The sink is a keyed table: each micro-batch merges its reports into the version of
    the batch before it and writes the next one, with one row per project.  A batch that
    is repeated after a failure writes the same version again.
    """
    _run(stream.writeStream.foreachBatch(lambda batch, batch_id: _merge(batch, batch_id, paths)), paths, "latest")


def _version(spark: SparkSession, paths: StreamPaths, number: int) -> DataFrame:
    return spark.read.schema(parse_ddl(REPORTS_DDL)).parquet(f"{paths.sink}/reports/version={number}").select(*REPORT_COLUMNS)


def current_reports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest version of the sink table: one row per project, its latest report."""
    newest = spark.read.parquet(f"{paths.sink}/reports").agg(F.max("version")).first()[0]
    return _version(spark, paths, newest or 0)


def report_prevalence(current: DataFrame, smells=SMELLS) -> DataFrame:
    """Per smell over current reports: reports with the struct present, with count > 0."""
    aggs = []
    for s in smells:
        aggs += [F.count_if(F.col(s).isNotNull()).alias(f"_r_{s}"), F.count_if(F.col(f"{s}.count") > 0).alias(f"_f_{s}")]
    wide = current.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(s).alias("smell"), F.col(f"_r_{s}").alias("r"), F.col(f"_f_{s}").alias("f")) for s in smells])
    return wide.select(F.explode(entries).alias("_e")).select(
        F.col("_e.smell").alias("smell"),
        F.col("_e.r").cast("bigint").alias("n_reports"),
        F.col("_e.f").cast("bigint").alias("n_found"),
        pct(F.col("_e.f"), F.col("_e.r")).alias("pct"),
    )


# ---- runs per hour --------------------------------------------------------

def hourly_runs(stream: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Streaming aggregate: distinct runs per (hour, project)."""
    runs = stream.select("_id", "analyzed_at")
    if max_lateness:
        runs = runs.withWatermark("analyzed_at", max_lateness)
    runs = runs.dropDuplicates(["_id", "analyzed_at"])
    return runs.groupBy(F.window("analyzed_at", "1 hour").alias("w"), "_id").agg(F.count(F.lit(1)).alias("n_runs")).select(
        F.col("w.start").alias("window_start"), "_id", "n_runs", F.lit(0).alias("_v")
    )


def ingest_hourly_runs(stream: DataFrame, paths: StreamPaths, max_lateness: str | None = None) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_v", F.lit(batch_id)).write.mode("overwrite").parquet(f"{paths.sink}/hourly/batch={batch_id}")

    conf, provider = stream.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(provider)
    conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        _run(hourly_runs(stream, max_lateness).writeStream.outputMode("update").foreachBatch(write), paths, "hourly")
    finally:
        conf.set(provider, before)


def hourly_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per hour: distinct runs and distinct projects, from the latest count of each (hour, project)."""
    rows = spark.read.parquet(f"{paths.sink}/hourly")
    latest = rows.groupBy("window_start", "_id").agg(F.max_by("n_runs", "_v").alias("n_runs"))
    return latest.groupBy("window_start").agg(F.sum("n_runs").cast("bigint").alias("n_runs"), F.count(F.lit(1)).cast("bigint").alias("n_projects"))


# ---- late arrivals --------------------------------------------------------

def late_rows(batch: DataFrame, carried: DataFrame, lag_seconds: float = 3600.0, chunk_rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """Rows of one ordered batch that lag more than ``lag_seconds`` behind the greatest
    analyzed_at stored before them, given ``carried`` (one row, column ``m``: the
    greatest time of all earlier batches, null at the start).

    The running maximum is a two-level scan: rows are cut into chunks of consecutive
    positions, each chunk's maximum is taken, the small table of chunk maxima gives
    every chunk the maximum before it, and the running maximum inside a chunk adds
    that.  Returns (late rows, new carried maximum).
    """
    ordered = batch.withColumn("_chunk", F.floor(F.col("_row") / F.lit(chunk_rows)))
    keys = ["_file_time", "_file", "_chunk"]
    chunk_max = ordered.groupBy(*keys).agg(F.max("analyzed_at").alias("_cm"))
    before = chunk_max.select(
        *keys,
        F.max("_cm").over(Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    ).crossJoin(F.broadcast(carried)).select(*keys, F.greatest(F.col("_before"), F.col("m")).alias("_prior"))
    inner = Window.partitionBy(*keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    scanned = ordered.join(before, keys).withColumn("_prev", F.greatest(F.col("_prior"), F.max("analyzed_at").over(inner)))
    lag = F.col("_prev").cast("double") - F.col("analyzed_at").cast("double")
    late = scanned.where(lag > F.lit(lag_seconds)).select("_id", "analyzed_at", lag.alias("lag_seconds"))
    new_carried = batch.agg(F.max("analyzed_at").alias("_b")).crossJoin(carried).select(F.greatest("_b", "m").alias("m"))
    return late, new_carried


def ingest_late_rows(stream: DataFrame, paths: StreamPaths, lag_seconds: float = 3600.0) -> None:
    """Flag late rows batch by batch, carrying the greatest time seen across batches."""
    spark = stream.sparkSession

    def carried_before(batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.range(1).select(F.lit(None).cast("timestamp").alias("m"))
        return spark.read.parquet(f"{paths.sink}/carried/batch={batch_id - 1}")

    def write(batch: DataFrame, batch_id: int) -> None:
        late, new_carried = late_rows(batch, carried_before(batch_id), lag_seconds)
        late.write.mode("overwrite").parquet(f"{paths.sink}/late/batch={batch_id}")
        new_carried.write.mode("overwrite").parquet(f"{paths.sink}/carried/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), paths, "late")


def late_reports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(f"{paths.sink}/late").select("_id", "analyzed_at", "lag_seconds")


# ---- alerts ---------------------------------------------------------------

def ingest_alerts(stream: DataFrame, paths: StreamPaths, score) -> None:
    """Keep an alert table current as reports are replaced.

    ``score(reports)`` turns latest reports into alert rows (_id, smell, measure,
    threshold) using static tables.  Each batch writes the alerts of every project
    it touched plus a marker row per project, so a newer batch replaces (and can
    withdraw) that project's alerts."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        _merge(batch, batch_id, paths)
        touched = batch.select("_id").distinct()
        latest = _version(spark, paths, batch_id).join(touched, "_id", "left_semi")
        alerts = score(latest).select("_id", "smell", "measure", "threshold")
        markers = touched.select("_id", F.lit(None).cast("string").alias("smell"), F.lit(None).cast("double").alias("measure"), F.lit(None).cast("double").alias("threshold"))
        alerts.unionByName(markers).withColumn("_v", F.lit(batch_id)).write.mode("overwrite").parquet(f"{paths.sink}/alerts/batch={batch_id}")

    _run(stream.writeStream.foreachBatch(write), paths, "alerts")


def current_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rows = spark.read.parquet(f"{paths.sink}/alerts")
    newest = rows.groupBy("_id").agg(F.max("_v").alias("_v"))
    return rows.join(newest, ["_id", "_v"]).where(F.col("smell").isNotNull()).select("_id", "smell", "measure", "threshold")
