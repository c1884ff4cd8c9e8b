"""Collection and result round trips."""

from __future__ import annotations

import pytest

from blocklens.plans.documents import JSON_TIME_FORMAT
from blocklens.plans.study import Study
from blocklens.schemas import schema_of
from blocklens.sources.collections import (
    load_inputs,
    mongodb_options,
    table_location,
    read_collection,
    read_result,
    read_table,
    to_pairs,
    write_collection,
    write_results,
)


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_collection_roundtrip(spark, tiny, tmp_path, fmt):
    metrics = read_table(spark, tiny, "metrics")
    opts = {"timestampFormat": JSON_TIME_FORMAT} if fmt == "json" else {}
    target = str(tmp_path / fmt)
    write_collection(metrics, target, fmt=fmt, options=opts)
    back = read_collection(spark, target, fmt=fmt, schema=schema_of("metrics"), options=opts)
    assert back.schema == metrics.schema
    assert back.exceptAll(metrics).count() == 0 and metrics.exceptAll(back).count() == 0


def test_empty_and_keyed(spark, tiny, tmp_path):
    metrics = read_table(spark, tiny, "metrics")
    write_collection(metrics.limit(0), str(tmp_path / "empty"), fmt="json")
    assert read_collection(spark, str(tmp_path / "empty"), fmt="json", schema=schema_of("metrics")).count() == 0
    pairs = to_pairs(metrics)
    write_collection(pairs, str(tmp_path / "keyed"), fmt="parquet", key="key")
    keyed = read_collection(spark, str(tmp_path / "keyed"), schema=schema_of("metrics"), keyed=True)
    assert keyed.columns == ["key", "value"] and keyed.count() == metrics.count()


def test_options_override_location():
    opts = mongodb_options("mongodb://host:27017/analysis.reports?readPreference=primary", {"readPreference": "secondary"})
    assert opts == {"connection.uri": "mongodb://host:27017/?readPreference=primary", "database": "analysis", "collection": "reports", "readPreference": "secondary"}
    place = table_location("mongodb://host/study?authSource=admin&replicaSet=a", "metrics", "mongodb")
    assert mongodb_options(place) == {"connection.uri": "mongodb://host/?authSource=admin&replicaSet=a", "database": "study", "collection": "metrics"}


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_results_replace(spark, tiny, tmp_path, fmt):
    prevalence = Study(load_inputs(spark, tiny)).smell_prevalence()
    write_results({"smell_prevalence": prevalence}, str(tmp_path), fmt)
    write_results({"smell_prevalence": prevalence}, str(tmp_path), fmt)
    back = read_result(spark, str(tmp_path), "smell_prevalence", prevalence.schema, fmt)
    assert sorted(back.collect()) == sorted(prevalence.collect())


def test_full_study_run_publishes_every_result(spark, tiny, tmp_path):
    from blocklens.plans import documents, study

    out = str(tmp_path / "results")
    risk = documents.run_study(spark, tiny, out)
    singles = {
        "dataset_summary": study.dataset_summary, "smell_prevalence": study.smell_prevalence,
        "weighted_histogram": study.weighted_histogram_query, "smell_thresholds": study.smell_thresholds,
        "smell_risk": study.smell_risk, "risk_table": study.risk_table, "dead_code_means": study.dead_code_means,
        "duplication_means": study.duplication_means, "clone_comparison": study.clone_comparison,
        "readability_means": study.readability_means, "complexity_means": study.complexity_means,
        "purity_means": study.purity_means, "script_length_percentiles": study.script_length_percentiles,
        "purity_percentiles": study.purity_percentiles, "low_purity_share": study.low_purity_share,
    }
    assert set(singles) == set(documents.REPORT_TABLES)
    for name, fn in singles.items():
        expect = fn(spark, tiny)
        got = read_result(spark, out, name, expect.schema)
        assert sorted(got.collect()) == sorted(expect.collect()), name
    assert sorted(risk.collect()) == sorted(study.risk_table(spark, tiny).collect())
    # A second run replaces the first.
    documents.run_study(spark, tiny, out)
    assert read_result(spark, out, "smell_prevalence", singles["smell_prevalence"](spark, tiny).schema).count() == 13


def test_study_of_a_database_reads_its_collections(spark, tiny, tmp_path, monkeypatch):
    from blocklens.plans import documents, study
    from blocklens.sources import collections

    asked = []

    def connector(session, uri, fmt, schema):
        opts = mongodb_options(uri)
        asked.append((fmt, opts["database"], opts["collection"]))
        return read_collection(session, f"{tiny}/{opts['collection']}.parquet", schema=schema)

    want = study.risk_table(spark, tiny).collect()
    monkeypatch.setattr(collections, "read_collection", connector)
    risk = documents.run_study(spark, "mongodb://host/analysis", str(tmp_path), source_format="mongodb")
    assert sorted(risk.collect()) == sorted(want)
    assert sorted(asked) == [("mongodb", "analysis", name) for name in ("creators", "metrics", "project_metadata", "reports")]


def test_databases_keep_their_documents(spark, tmp_path, monkeypatch):
    saved = []
    writer = type(spark.range(1).write)
    mode = writer.mode
    monkeypatch.setattr(writer, "mode", lambda self, value: saved.append(value) or mode(self, value))
    monkeypatch.setattr(writer, "save", lambda self, *a, **b: None)
    write_collection(spark.range(1), "mongodb://host/analysis.reports", "mongodb")
    write_collection(spark.range(1), "mongodb://host/analysis.reports", "mongodb", mode="overwrite")
    write_collection(spark.range(1), str(tmp_path))
    assert saved == ["append", "overwrite", "overwrite"]
