"""Weighted thresholds against the expanded list they stand for."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blocklens.operators.calibration import exact_weighted_quantiles, weighted_thresholds


def expanded_rule(values, weights, p, resolution=10**6):
    """The sorted list repeating each value floor(resolution * B(v) / T) times, indexed at ceil(p/100 (N-1))."""
    total = sum(weights)
    by_value = {}
    for v, w in zip(values, weights):
        if v is not None:
            by_value[v] = by_value.get(v, 0) + w
    listing = []
    for v in sorted(by_value):
        listing += [v] * int((resolution * by_value[v]) // total)
    if not listing:
        return None
    return float(np.percentile(listing, p, method="higher"))


cases = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 6).map(float)), st.integers(1, 400)),
    min_size=1,
    max_size=25,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cases)
def test_matches_expanded_list(spark, rows):
    df = spark.createDataFrame([("S", v, float(w)) for v, w in rows], "smell string, value double, bloc double")
    got = {r.percent: r.threshold for r in weighted_thresholds(df, ["smell"], df.select("smell")).collect()}
    vals, ws = [v for v, _ in rows], [w for _, w in rows]
    for p in (70, 80, 90):
        assert got[p] == expanded_rule(vals, ws, p)
    known = [got[p] for p in (70, 80, 90) if got[p] is not None]
    assert known == sorted(known)


def test_boundary_example(spark):
    df = spark.createDataFrame([("S", 0.0, 6.0), ("S", 2.0, 3.0), ("S", 4.0, 1.0)], "smell string, value double, bloc double")
    got = {r.percent: r.threshold for r in weighted_thresholds(df, ["smell"], df.select("smell")).collect()}
    assert got[90] == 4.0


def test_partitioning_does_not_matter(spark):
    rows = [("S", float(i % 7), float(1 + (i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "smell string, value double, bloc double")
    a = sorted(weighted_thresholds(df.repartition(1), ["smell"], df.select("smell")).collect())
    b = sorted(weighted_thresholds(df.repartition(7), ["smell"], df.select("smell")).collect())
    assert a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.floats(0, 1, allow_nan=False), st.integers(1, 50)), min_size=1, max_size=40))
def test_continuous_quantiles_bound(spark, rows):
    df = spark.createDataFrame([("S", v, float(w)) for v, w in rows], "smell string, value double, bloc double")
    got = {r.percent: r.threshold for r in exact_weighted_quantiles(df, ["smell"], df.select("smell"), chunks=4).collect()}
    total = sum(w for _, w in rows)
    for p in (70, 80, 90):
        t = got[p]
        below = sum(w for v, w in rows if v < t) / total
        at_or_below = sum(w for v, w in rows if v <= t) / total
        assert below <= p / 100 + 0.01 + 1e-12
        assert at_or_below >= p / 100 - 0.01 - 1e-12
        assert any(math.isclose(t, v) for v, _ in rows)
