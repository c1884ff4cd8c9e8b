"""Published tables, merged again and again, and the study before and after a refresh."""

from __future__ import annotations


import pytest

from blocklens.plans import creators, documents, refresh, study
from blocklens.session import table_path, work_location
from blocklens.sources.collections import read_table
from blocklens.sources.published import new_table, publish, published


def test_tables_change_together_or_not_at_all(spark):
    one, two, folder = new_table("one"), new_table("two"), work_location(spark, "published")
    assert published(spark, one) is None
    publish({one: spark.range(3), two: spark.range(4)}, folder)
    broken = spark.range(1).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        publish({one: spark.range(9), two: broken}, folder)
    assert (published(spark, one).count(), published(spark, two).count()) == (3, 4)
    publish({one: published(spark, one).union(spark.range(2)), two: spark.range(0)}, folder)
    assert (published(spark, one).count(), published(spark, two).count()) == (5, 0)


def test_later_merges_keep_what_earlier_ones_stored(spark, tiny):
    reports, table, folder = read_table(spark, tiny, "reports"), new_table("reports"), work_location(spark, "merges")
    halves = [reports.where("_id % 2 = 0"), reports.where("_id % 2 = 1")]
    for half in (*halves, halves[0]):
        got = documents.upsert_reports_job(spark, half, reports.limit(0), table, folder)
    want = documents.merge_reports(reports, reports.limit(0))
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_refresh_compares_both_studies(spark, tiny):
    rows = {(r["smell"], r["percent"]): r for r in refresh.study_refresh(spark, tiny).collect()}
    assert len(rows) == 39
    for r in study.smell_risk(spark, tiny).collect():
        got = rows[r["smell"], r["percent"]]
        assert (got["threshold_before"], got["n_before"], got["pct_before"]) == (r["threshold"], r["n"], r["pct"])
    # The same inputs, replaced by the merged tables, give the later figures.
    merged = work_location(spark, "merged")
    for name in ("project_metadata", "metrics"):
        read_table(spark, tiny, name).write.parquet(table_path(merged, name))
    documents.report_upsert(spark, tiny).write.parquet(table_path(merged, "reports"))
    scores = creators.creator_refresh_merge(spark, tiny).selectExpr("creator AS _id", "named_struct('total', mastery_total) AS mastery", "as_of AS assessed_at")
    scores.write.parquet(table_path(merged, "creators"))
    for r in study.smell_risk(spark, merged).collect():
        got = rows[r["smell"], r["percent"]]
        assert (got["threshold_after"], got["n_after"], got["pct_after"]) == (r["threshold"], r["n"], r["pct"])


def test_nothing_new_changes_nothing(spark, tiny):
    folder = work_location(spark, "unchanged")
    for name in ("project_metadata", "reports", "metrics", "creators"):
        read_table(spark, tiny, name).write.parquet(table_path(folder, name))
    for name in ("report_docs", "creator_dump"):
        read_table(spark, tiny, name).limit(0).write.parquet(table_path(folder, name))
    for r in refresh.study_refresh(spark, folder).collect():
        assert (r["threshold_before"], r["n_before"], r["pct_before"]) == (r["threshold_after"], r["n_after"], r["pct_after"])
