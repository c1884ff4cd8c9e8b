"""Release the study's collections without ids, names, titles or dates of publication."""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.functions.pseudonyms import replaced_id, replaced_name
from blocklens.plans.study import Study
from blocklens.session import work_location
from blocklens.sources.collections import StudyInputs, load_inputs
from blocklens.sources.published import new_table, publish, published


@dataclass(frozen=True)
class ReleaseTables:
    """Names of the released tables."""

    metadata: str = "released_project_metadata"
    reports: str = "released_reports"
    metrics: str = "released_metrics"
    creators: str = "released_creators"


def anonymised(inputs: StudyInputs, secret: str) -> StudyInputs:
    """Every row of the four collections, with ids and names replaced, titles removed and dates cut to their UTC year."""
    zone = inputs.metadata.sparkSession.conf.get("spark.sql.session.timeZone")

    def year_start(moment: str) -> Column:
        first = F.date_trunc("year", F.to_utc_timestamp(moment, zone))
        return F.from_utc_timestamp(first, zone)

    project = replaced_id(F.col("_id"), secret)
    metadata = inputs.metadata.withColumns(
        {
            "_id": project,
            "original": replaced_id(F.col("original"), secret),
            "creator": replaced_name(F.col("creator"), secret),
            "title": F.lit(None).cast("string"),
            **{moment: year_start(moment) for moment in ("created", "modified", "shared")},
        }
    )
    creators = inputs.creators.withColumn("_id", replaced_name(F.col("_id"), secret))
    return StudyInputs(metadata, inputs.reports.withColumn("_id", project), inputs.metrics.withColumn("_id", project), creators)


def check_distinct(values: DataFrame, replacement: Column) -> None:
    """Raise an error if two different values of the only column share a replacement."""
    value = F.col(values.columns[0])
    shared = values.where(value.isNotNull()).groupBy(replacement.alias("replacement")).agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
    if not shared.where("least <> greatest").isEmpty():
        raise ValueError("different values have the same replacement; choose another secret")


def release_collections(inputs: StudyInputs, secret: str, folder: str, tables: ReleaseTables = ReleaseTables()) -> StudyInputs:
    """Write the released collections under ``folder`` and let the named tables hold them instead of an earlier release."""
    spark = inputs.metadata.sparkSession
    ids = inputs.metadata.select("_id").union(inputs.metadata.select("original")).union(inputs.reports.select("_id")).union(inputs.metrics.select("_id"))
    check_distinct(ids, replaced_id(F.col("_id"), secret))
    check_distinct(inputs.creators.select("_id").union(inputs.metadata.select("creator")), replaced_name(F.col("_id"), secret))
    released = anonymised(inputs, secret)
    publish({getattr(tables, name): getattr(released, name) for name in vars(tables)}, folder)
    return StudyInputs(**{name: published(spark, table) for name, table in vars(tables).items()})


def research_release(spark: SparkSession, location: str, secret: str | None = None) -> DataFrame:
    """The study's risk table, computed from the released collections alone.

    Without a ``secret`` a new one is drawn, so that later releases can't be linked to this one.
    """
    tables = ReleaseTables(*map(new_table, ("released_metadata", "released_reports", "released_metrics", "released_creators")))
    released = release_collections(load_inputs(spark, location), secret or secrets.token_hex(32), work_location(spark, "release"), tables)
    return Study(released, materialize=True).risk_table()
