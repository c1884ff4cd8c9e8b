"""Streaming queries over the reports table of a folder, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.plans.study import Study
from blocklens.session import table_path, work_location
from blocklens.sources.collections import StudyInputs, load_inputs
from blocklens.streaming import reports as rs


def _paths(spark: SparkSession, name: str) -> rs.StreamPaths:
    root = work_location(spark, name)
    return rs.StreamPaths(checkpoint=f"{root}/checkpoint", sink=f"{root}/sink")


def _stream(spark: SparkSession, location: str, with_order: bool = False) -> DataFrame:
    # The table is one file or a folder of files.  A file stream takes a path for a folder,
    # but a pattern, here of one name, for either.
    return rs.report_stream(spark, table_path(location, "report[s]"), pattern="*", with_order=with_order)


def report_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    paths = _paths(spark, "report-stream")
    rs.ingest_report_stream(_stream(spark, location), paths)
    return rs.current_reports(spark, paths)


def streaming_prevalence(spark: SparkSession, location: str) -> DataFrame:
    paths = _paths(spark, "streaming-prevalence")
    rs.ingest_report_stream(_stream(spark, location), paths)
    return rs.report_prevalence(rs.current_reports(spark, paths))


def hourly_analysis_counts(spark: SparkSession, location: str) -> DataFrame:
    paths = _paths(spark, "hourly-counts")
    rs.ingest_hourly_runs(_stream(spark, location), paths)
    return rs.hourly_counts(spark, paths)


def late_report_audit(spark: SparkSession, location: str) -> DataFrame:
    paths = _paths(spark, "late-reports")
    # The files of a stored table follow each other by name, whenever each was written.
    stored = _stream(spark, location, with_order=True).withColumn("_file_time", F.timestamp_seconds(F.lit(0)))
    rs.ingest_late_rows(stored, paths)
    return rs.late_reports(spark, paths)


def alert_scorer(inputs: StudyInputs):
    """Alerts of latest reports against the static collections and batch thresholds."""
    batch_study = Study(inputs, materialize=True)
    t90 = batch_study.t90_row()

    def score(latest: DataFrame) -> DataFrame:
        study = Study(StudyInputs(metadata=inputs.metadata, reports=latest, metrics=inputs.metrics, creators=inputs.creators))
        study.t90_row = lambda: t90
        return study.risk_alerts()

    return score


def risk_alerts(spark: SparkSession, location: str) -> DataFrame:
    paths = _paths(spark, "risk-alerts")
    rs.ingest_alerts(_stream(spark, location), paths, alert_scorer(load_inputs(spark, location)))
    return rs.current_alerts(spark, paths)
