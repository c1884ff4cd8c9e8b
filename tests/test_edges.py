"""Edge cases of sources and audits: odd JSON, new smells, degenerate fits, hot keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blocklens.operators import quality
from blocklens.operators.aggregates import least_squares_two
from blocklens.plans.study import smell_measure_catalog_query
from blocklens.sources.legacy import import_legacy
from blocklens.sources.templates import is_json_object, template_leaves


# The documents below are malformed on purpose.
@pytest.mark.parametrize(
    ("text", "whole"),
    [('{"a": 1}', True), (' {"a": "x]}"} ', True), ("{}", True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ('{"a":1}] [', False), ('{"a":1}} {', False), ("[]", False), ("null", False), ("", False), (None, False)],
)
def test_only_whole_objects_count(spark, text, whole):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] is whole


def test_legacy_import_quarantines_trailing_text(spark):
    docs = [
        ("f", 1, '{"_id":1,"DC":{"count":2,"groupSize":"NaN"}}'),
        ("f", 2, '{"_id":2} junk'),
        ("f", 3, '{"_id":3}{"_id":4}'),
    ]
    imported, quarantine = import_legacy(spark.createDataFrame(docs, "source_file string, line_no long, doc string"))
    (row,) = imported.collect()
    assert (row["_id"], row.DC["count"], row.DC.groupSize) == (1, 2, None)
    assert sorted(r.line_no for r in quarantine.collect()) == [2, 3]


def test_templates_may_have_line_breaks(spark):
    templates = spark.createDataFrame([("reports", '{\n "_id": 1,\r\n "DC": {\n  "count": 2.5\n }\n}')], "collection string, document string")
    assert [(r.path, r.type) for r in template_leaves(spark, templates).orderBy("ordinal").collect()] == [("DC.count", "double"), ("_id", "bigint")]


def test_a_new_smell_column_is_listed(spark, tiny, tmp_path):
    reports = spark.read.parquet(f"{tiny}/reports.parquet").withColumn("ZZ", F.struct(F.lit(1).cast("long").alias("count")))
    reports.write.parquet(str(tmp_path / "reports.parquet"))
    spark.read.parquet(f"{tiny}/smell_catalog.parquet").write.parquet(str(tmp_path / "smell_catalog.parquet"))
    rows = {r.smell: r for r in smell_measure_catalog_query(spark, str(tmp_path)).collect()}
    assert len(rows) == 14 and rows["ZZ"].measure == "count" and rows["ZZ"].ordinal == 14


def test_fit_with_one_constant_variable(spark):
    df = spark.createDataFrame([(1.0, 1.0, 3.0), (2.0, 2.0, 3.0), (2.5, 3.0, 3.0), (4.0, 4.0, 3.0)], "y double, a double, b double")
    row = least_squares_two(df, ["y"], "a", "b").first()
    assert row.coef_a is None and row.r_squared == pytest.approx(df.selectExpr("corr(y, a)").first()[0] ** 2)


def test_joins_with_hot_creators_are_split(spark):
    """One creator owns most projects; the final plans must cut its join into several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.shuffle.partitions": "20",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        metadata = spark.range(0, 20000, 1, 8).selectExpr("id as _id", "if(id % 10 < 8, 'busy', concat('u', id % 500)) as creator", "id as original", "timestamp_seconds(id) as crawled_at")
        creators = spark.range(500).selectExpr("if(id = 0, 'busy', concat('u', id)) as _id")
        ids = metadata.select("_id")
        missing = quality.missing_collections(metadata, ids, ids, creators)
        missing.collect()
        assert "skew=true" in missing._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
