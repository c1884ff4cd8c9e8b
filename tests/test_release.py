"""Released collections: the same study, and nothing that identifies a project or an author."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import oracle
from blocklens.functions.pseudonyms import replaced_id, replaced_name
from blocklens.plans import release, study
from blocklens.session import work_location
from blocklens.sources.collections import load_inputs
from blocklens.sources.published import new_table


def test_ids_are_permuted(spark):
    edges = [0, 1, -1, 2**31, 2**32 - 1, 2**32, 2**63 - 1, -(2**63), None]
    ids = spark.createDataFrame([(i,) for i in edges], "_id long").union(spark.range(5000).selectExpr("id + 5"))
    got = ids.select("_id", replaced_id(F.col("_id"), "a").alias("a"), replaced_id(F.col("_id"), "a").alias("again"), replaced_id(F.col("_id"), "b").alias("b")).collect()
    assert [r for r in got if r["_id"] is None] == [(None, None, None, None)]
    known = [r for r in got if r["_id"] is not None]
    assert len({r["a"] for r in known}) == len({r["b"] for r in known}) == len(known)
    assert all(r["a"] == r["again"] for r in known) and not {(r["_id"], r["a"]) for r in known} & {(r["_id"], r["b"]) for r in known}


def test_names_compare_exactly(spark):
    names = spark.createDataFrame([("Ann",), ("ann",), (" ann",), ("",), (None,)], "name string")
    got = [r[0] for r in names.select(replaced_name(F.col("name"), "a")).collect()]
    assert got[-1] is None and len(set(got)) == 5


def test_shared_replacements_stop_the_release(spark):
    with pytest.raises(ValueError, match="same replacement"):
        release.check_distinct(spark.range(10), F.col("id") % 7)


def test_release_keeps_the_study(spark, tiny):
    inputs, folder = load_inputs(spark, tiny), work_location(spark, "release")
    tables = release.ReleaseTables(*[new_table("released") for _ in range(4)])
    for secret in ("first", "second"):  # the later release replaces the earlier one
        released = release.release_collections(inputs, secret, folder, tables)
    for name in vars(tables):
        before, after = getattr(inputs, name), getattr(released, name)
        assert after.count() == before.count() and after.schema.names == before.schema.names
        assert after.join(before, "_id", "left_semi").isEmpty()
    rows = released.metadata
    assert rows.where("title is not null").isEmpty() and rows.join(inputs.metadata, "creator", "left_semi").isEmpty()
    assert rows.where("date_trunc('year', created) <> created or date_trunc('year', shared) <> shared").isEmpty()
    years = [df.groupBy(F.year("created").alias("year")).count().toPandas() for df in (rows, inputs.metadata)]
    oracle.assert_same(*years)
    oracle.assert_same(release.research_release(spark, tiny).toPandas(), study.risk_table(spark, tiny).toPandas())
