"""Hand-computed expectations on thirteen made-up projects."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import cases
from blocklens.operators.aggregates import pooled_percentiles
from blocklens.plans import study as S


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return cases.write_collections(spark, str(tmp_path_factory.mktemp("cases")))


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def test_census(spark, folder):
    r = S.dataset_summary(spark, folder).first()
    assert (r.collected, r.joined, r.zero_script, r.analysed, r.n_creators) == (13, 11, 1, 8, 4)
    assert (r.originals, r.remixes, r.with_variables, r.with_custom_blocks, r.proficient) == (6, 1, 6, 2, 4)
    assert r.zero_script_pct == pytest.approx(100 / 8)
    assert r.originals + r.remixes <= r.analysed <= r.joined <= r.collected


def test_assembly_takes_current_rows(spark, folder):
    a = rows_by(S.project_assembly(spark, folder), "_id")
    assert set(a) == {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 12}
    assert a[1].original == 1 and a[1].creator == "a"  # the later crawl wins
    assert a[8].original is None


def test_levels(spark, folder):
    lv = rows_by(S.project_levels(spark, folder), "_id")
    assert lv[2].size_level == "large"  # exactly 300 is large
    assert lv[6].size_level == "small"
    assert lv[3].size_level == "medium"
    assert lv[5].size_level == "large"
    assert (lv[1].mastery_level, lv[3].mastery_level, lv[5].mastery_level, lv[6].mastery_level, lv[10].mastery_level) == (3, 3, 2, 1, 0)


def test_populations(spark, folder):
    assert {r._id for r in S.analysed_projects(spark, folder).collect()} == {1, 2, 3, 4, 5, 6, 7, 8}
    assert {r._id for r in S.original_projects(spark, folder).collect()} == {1, 2, 3, 4, 5, 6}
    assert {r._id for r in S.remix_projects(spark, folder).collect()} == {7}
    assert {r._id for r in S.projects_with_variables(spark, folder).collect()} == {2, 3, 5, 7, 8}


def test_measures(spark, folder):
    m = rows_by(S.smell_measures(spark, folder), "_id")
    assert m[3].DC == 0.0  # a null DC struct is a zero density
    assert m[4].US is None  # a null count stays null
    assert m[2].DC == pytest.approx(6 / 300)
    assert m[2].US == 2


def test_prevalence(spark, folder):
    p = rows_by(S.smell_prevalence(spark, folder), "smell")
    assert len(p) == 13
    assert (p["US"].n_found, p["US"].n) == (4, 6)
    assert (p["DC"].n_found, p["DC"].n) == (3, 6)
    assert p["BCW"].n_found == 0


def test_thresholds_and_risk(spark, folder):
    t = {(r.smell, r.percent): r.threshold for r in S.smell_thresholds(spark, folder).collect()}
    assert [t[("US", p)] for p in (70, 80, 90)] == [2, 2, 2]
    assert [t[("DC", p)] for p in (70, 80, 90)] == pytest.approx([0.02, 0.02, 0.04])
    r = {(x.smell, x.percent): x for x in S.smell_risk(spark, folder).collect()}
    assert [(r[("US", p)].n_above, r[("US", p)].n) for p in (70, 80, 90)] == [(2, 5)] * 3
    assert [(r[("DC", p)].n_above, r[("DC", p)].n) for p in (70, 80, 90)] == [(1, 6), (1, 6), (0, 6)]


def test_risk_table_labels(spark, folder):
    t = rows_by(S.risk_table(spark, folder), "smell")
    assert t["US"].label70 == "40.00%"
    assert t["DC"].label90 == "0.00%"
    assert len(t) == 13


def test_segment_means(spark, folder):
    dead = {(r.size_level, r.mastery_level): r.US for r in S.dead_code_means(spark, folder).collect()}
    purity = {(r.size_level, r.mastery_level): r.purity for r in S.purity_means(spark, folder).collect()}
    expected = {("small", 1): (3, 1.0), ("small", 3): (0, 0.75), ("medium", 3): (1, 0.5), ("large", 2): (5, 0.125), ("large", 3): (2, 0.25)}
    assert set(dead) == set(expected)
    for k, (us, pur) in expected.items():
        assert dead[k] == pytest.approx(us)
        assert purity[k] == pytest.approx(pur)


def test_low_purity(spark, folder):
    r = S.low_purity_share(spark, folder).first()
    assert (r.n_low, r.n) == (2, 6)


def test_pooled_percentile_examples(spark):
    v = spark.createDataFrame([(float(x),) for x in [40, 60, 300, 100, 400, 100]], "value double")
    got = {r.percent: r.value for r in pooled_percentiles(v, (70, 80, 90)).collect()}
    assert [got[p] for p in (70, 80, 90)] == pytest.approx([200, 300, 350])
    v = spark.createDataFrame([(x,) for x in [1.0, 0.5, 0.25, 0.5]], "value double")
    got = {r.percent: r.value for r in pooled_percentiles(v, (10, 20, 30)).collect()}
    assert [got[p] for p in (10, 20, 30)] == pytest.approx([0.325, 0.4, 0.475])
    empty = spark.createDataFrame([], "value double")
    got = pooled_percentiles(empty, (70,)).collect()
    assert got[0].value is None and got[0].n == 0


def test_more_edge_cases(spark, tmp_path):
    """A score of 22, a null score, a NaN bloc, a DC total that differs from its parts."""
    projects = list(cases.PROJECTS) + [
        (20, "big", 20, 1, 50.0, 1, 0, 1, 1, 1.0),
        (21, "nul", 21, 1, 50.0, 1, 0, 1, 1, 1.0),
        (22, "a", 22, 1, math.nan, 1, 0, 1, 1, 1.0),
    ]
    creators = list(cases.CREATORS) + [("big", 22), ("nul", None)]
    folder = cases.write_collections(spark, str(tmp_path), projects=projects, creators=creators)
    lv = rows_by(S.project_levels(spark, folder), "_id")
    assert lv[20].mastery_level == 4
    assert lv[21].mastery_level is None
    assert lv[22].size_level is None
    analysed = {r._id for r in S.analysed_projects(spark, folder).collect()}
    assert 20 in analysed and 21 not in analysed and 22 not in analysed


def test_empty_cohort(spark, tmp_path):
    """With no proficient project every threshold is null and risk is null."""
    projects = [p for p in cases.PROJECTS if p[1] not in ("a", "b")]
    folder = cases.write_collections(spark, str(tmp_path), projects=projects)
    t = S.smell_thresholds(spark, folder).collect()
    assert len(t) == 39 and all(r.threshold is None for r in t)
    r = S.smell_risk(spark, folder).collect()
    assert all(x.n_above is None and x.pct is None for x in r)
    assert S.proficient_weights(spark, folder).count() == 0


def test_tiny_weights_vanish(spark):
    """A value holding less than a millionth of the weight gets no integer weight."""
    from blocklens.operators.calibration import weighted_thresholds

    rows = [("X", 0.0, 999_999.0), ("X", 5.0, 0.5)]
    long = spark.createDataFrame(rows, "smell string, value double, bloc double")
    skeleton = long.select("smell").distinct()
    t = {r.percent: r.threshold for r in weighted_thresholds(long, ["smell"], skeleton).collect()}
    assert t == {70: 0.0, 80: 0.0, 90: 0.0}


def test_clone_parts(spark, tmp_path):
    from blocklens.operators.measures import with_measures

    df = spark.createDataFrame([(1, 100.0, 10, 4, 2)], "_id long, bloc double, DC long, DC_same long, DC_inter long")
    r = with_measures(df.withColumns({s: F.lit(None).cast("long") for s in ("BCW",)}), ("DC",)).first()
    assert (r.DC, r.DC_same, r.DC_inter) == pytest.approx((0.1, 0.04, 0.02))
