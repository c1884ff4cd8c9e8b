"""Stated laws of the approximate, ingest, graph and round-trip jobs on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blocklens.operators.current import latest_per_key
from blocklens.plans import creators as C
from blocklens.plans import documents as D
from blocklens.plans import ingest as I
from blocklens.plans import quality as Q
from blocklens.plans import remix as R
from blocklens.plans import study as S
from blocklens.sources.collections import load_inputs, read_table


def test_approximate_creator_count(spark, tiny):
    exact = S.dataset_summary(spark, tiny).first().n_creators
    est = Q.approx_creator_count(spark, tiny).first().n_creators_est
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("column,query", [("bloc_per_script", "approx_script_length_percentiles"), ("purity_vals", "approx_purity_percentiles")])
def test_approximate_percentile_ranks(spark, tiny, column, query):
    study = S.Study(load_inputs(spark, tiny), arrays=True)
    pool = np.array([v for r in study.proficient.select(column).collect() if r[0] for v in r[0] if v is not None], dtype=float)
    rows = sorted(getattr(Q, query)(spark, tiny).collect())
    for r in rows:
        p = r.percent / 100
        assert (pool < r.value).sum() <= (p + 0.01) * len(pool)
        assert (pool <= r.value).sum() >= (p - 0.01) * len(pool)
        assert r.n == len(pool)
    values = [r.value for r in rows]
    assert values == sorted(values)


def test_heavy_hitters(spark, tiny):
    cur = latest_per_key(read_table(spark, tiny, "project_metadata"), "_id", "crawled_at", ["_id", "creator"]).where(F.col("creator").isNotNull())
    counts = {r.creator: r["count"] for r in cur.groupBy("creator").count().collect()}
    n = sum(counts.values())
    top = {r.creator: r.est_projects for r in Q.approx_top_creators(spark, tiny).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(top)
    assert all(counts[c] >= 0.005 * n and abs(top[c] - counts[c]) <= 0.001 * n for c in top)


def test_sampled_prevalence_bound(spark, tiny):
    prev = {r.smell: r for r in S.smell_prevalence(spark, tiny).collect()}
    rows = Q.sampled_prevalence(spark, tiny).collect()
    assert len({r.n_sample for r in rows}) == 1
    for r in rows:
        n, q = prev[r.smell].n, prev[r.smell].pct / 100
        if r.pct_est is not None:
            assert abs(r.pct_est - prev[r.smell].pct) <= 400 * math.sqrt(q * (1 - q) / (0.1 * n)) + 1000 / n
    again = sorted(Q.sampled_prevalence(spark, tiny).collect())
    assert again == sorted(rows)


def test_ingest_counts(spark, tiny):
    stats = {r.collection: r for r in I.collection_ingest(spark, tiny).collect()}
    metrics = read_table(spark, tiny, "metrics")
    valid = metrics.where(~F.coalesce(F.isnan("PS.bloc") | (F.col("PS.bloc") < 0), F.lit(False)))
    assert stats["metrics"].written == valid.select("_id").distinct().count()
    for r in stats.values():
        assert r.duplicates == r.rows_read - r.rejected - r.written
    assert stats["creators"].written == stats["creators"].rows_read


def test_remix_laws(spark, tiny):
    meta_ids = read_table(spark, tiny, "project_metadata").select("_id").distinct().count()
    assert R.remix_depth_histogram(spark, tiny).agg(F.sum("n_projects")).first()[0] == meta_ids
    fam = R.remix_family_sizes(spark, tiny)
    assert fam.where((F.col("direct_remixes") > F.col("descendants")) | (F.col("max_depth") < 1)).count() == 0
    comps = R.creator_remix_components(spark, tiny)
    assert comps.groupBy("component").agg(F.count(F.lit(1)).alias("k"), F.min("size").alias("a"), F.max("size").alias("b")).where(
        (F.col("k") != F.col("a")) | (F.col("a") != F.col("b"))
    ).count() == 0
    assert R.creator_influence_rank(spark, tiny).agg(F.sum("score")).first()[0] == pytest.approx(1.0)


def test_round_trips_and_merges(spark, tiny):
    creators = read_table(spark, tiny, "creators")
    dump = C.decode_creator_dump(read_table(spark, tiny, "creator_dump"))[0]
    names = creators.select(F.col("_id").alias("c")).unionByName(dump.select(F.col("creator").alias("c"))).distinct().count()
    assert C.creator_refresh_merge(spark, tiny).count() == names
    back = C.bson_export_roundtrip(spark, tiny)
    expect = creators.withColumn("assessed_at", F.date_trunc("millisecond", "assessed_at"))
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0
    metrics = read_table(spark, tiny, "metrics")
    col = D.collection_roundtrip(spark, tiny)
    assert col.exceptAll(metrics).count() == 0 and metrics.exceptAll(col).count() == 0
    assert D.keyed_collection_scan(spark, tiny).count() == metrics.count()
