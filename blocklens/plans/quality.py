"""Audit and approximate queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.catalog import PURITY_PERCENTS, THRESHOLD_PERCENTS
from blocklens.operators import approx as ap
from blocklens.operators import quality as q
from blocklens.operators.aggregates import approx_percentiles, elements
from blocklens.operators.calibration import exact_weighted_quantiles
from blocklens.operators.current import latest_per_key
from blocklens.operators.measures import to_long
from blocklens.plans.study import Study
from blocklens.sources.collections import load_inputs, read_table


def data_quality_audit(spark: SparkSession, location: str) -> DataFrame:
    i = load_inputs(spark, location)
    return q.data_quality_audit(i.metadata, i.reports, i.metrics, i.creators)


def orphan_reports(spark: SparkSession, location: str) -> DataFrame:
    i = load_inputs(spark, location)
    return q.orphan_reports(i.metadata, i.reports, i.metrics)


def missing_collections(spark: SparkSession, location: str) -> DataFrame:
    i = load_inputs(spark, location)
    return q.missing_collections(i.metadata, i.reports, i.metrics, i.creators)


def metrics_consistency_check(spark: SparkSession, location: str) -> DataFrame:
    return q.metrics_consistency_check(read_table(spark, location, "metrics"), read_table(spark, location, "reports"))


def creator_activity(spark: SparkSession, location: str) -> DataFrame:
    return q.creator_activity(read_table(spark, location, "project_metadata"))


def creator_mastery_distribution(spark: SparkSession, location: str) -> DataFrame:
    return q.creator_mastery_distribution(read_table(spark, location, "creators"))


def approx_creator_count(spark: SparkSession, location: str) -> DataFrame:
    study = Study(load_inputs(spark, location))
    return ap.approx_distinct(study.analysed, "creator", name="n_creators_est")


def approx_script_length_percentiles(spark: SparkSession, location: str) -> DataFrame:
    study = Study(load_inputs(spark, location), arrays=True)
    return approx_percentiles(elements(study.proficient, "bloc_per_script"), THRESHOLD_PERCENTS)


def approx_purity_percentiles(spark: SparkSession, location: str) -> DataFrame:
    study = Study(load_inputs(spark, location), arrays=True)
    return approx_percentiles(elements(study.proficient, "purity_vals"), PURITY_PERCENTS)


def approx_smell_thresholds(spark: SparkSession, location: str) -> DataFrame:
    """Weighted quantiles of the continuous bloc-weighted distribution of each smell.

    Computed by a chunked running sum, so they are exact (zero weighted rank error)
    while no task holds more than one value range of one smell."""
    study = Study(load_inputs(spark, location), materialize=True)
    long = to_long(study.proficient, ["bloc"], study.smells)
    return exact_weighted_quantiles(long, ["smell"], study._skeleton()).select("smell", "percent", "threshold")


def approx_top_creators(spark: SparkSession, location: str) -> DataFrame:
    current = latest_per_key(read_table(spark, location, "project_metadata"), "_id", "crawled_at", ["_id", "creator"])
    return ap.heavy_hitters(current, "creator")


def sampled_prevalence(spark: SparkSession, location: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    study = Study(load_inputs(spark, location))
    return ap.sampled_prevalence(study.originals, fraction, seed, study.smells)
