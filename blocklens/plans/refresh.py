"""Refresh the study with later reports and scores, and show what changed."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.plans.creators import creator_dump_job, merge_creators
from blocklens.plans.documents import legacy_import_job, merge_reports
from blocklens.plans.study import Study
from blocklens.session import work_location
from blocklens.sources.collections import load_inputs, read_table
from blocklens.sources.published import new_table, published, stage, switch


@dataclass(frozen=True)
class RefreshTables:
    """Names of the published tables: merged reports and creators, and the comparison of both studies."""

    reports: str = "study_reports"
    creators: str = "study_creators"
    comparison: str = "study_comparison"


def refresh_study(spark: SparkSession, location: str, folder: str, tables: RefreshTables = RefreshTables()) -> DataFrame:
    """Merge imported legacy reports and re-assessed creators into the study's inputs and run it before and after.

    All three tables change in one step, after everything is computed.  Unusable legacy
    lines and malformed creator documents are kept with their reasons under ``folder``.
    Returns the comparison: one row per smell and percent.
    """
    inputs = load_inputs(spark, location)
    imported = legacy_import_job(spark, read_table(spark, location, "report_docs"), f"{folder}/legacy")
    decoded = creator_dump_job(spark, read_table(spark, location, "creator_dump"), f"{folder}/creators")
    reports = stage(merge_reports(inputs.reports, imported, published(spark, tables.reports)), folder)
    creators = stage(merge_creators(inputs.creators, decoded, published(spark, tables.creators)), folder)
    scored = creators.rows.select(F.col("creator").alias("_id"), F.struct(F.col("mastery_total").alias("total")).alias("mastery"))

    before = Study(inputs, materialize=True).smell_risk()
    after = Study(replace(inputs, reports=reports.rows, creators=scored), materialize=True).smell_risk()
    figures = ("threshold", "n", "pct")
    sides = [df.select("smell", "percent", *[F.col(c).alias(f"{c}_{side}") for c in figures]) for df, side in ((before, "before"), (after, "after"))]
    comparison = stage(sides[0].join(sides[1], ["smell", "percent"]), folder)
    switch({tables.reports: reports, tables.creators: creators, tables.comparison: comparison})
    return published(spark, tables.comparison)


def study_refresh(spark: SparkSession, location: str) -> DataFrame:
    names = RefreshTables(*map(new_table, ("reports", "creators", "comparison")))
    return refresh_study(spark, location, work_location(spark, "refresh"), names)
