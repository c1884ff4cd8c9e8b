"""Thresholds without each group of authors, against a study of the cohort that is left."""

from __future__ import annotations

import math
import os
import zlib

import pytest
from pyspark.sql import functions as F

import oracle
from blocklens.operators.calibration import weighted_thresholds
from blocklens.operators.measures import to_long
from blocklens.operators.stability import threshold_stability
from blocklens.plans import study

SMELLS = ("US", "DC")


def recomputed(cohort, smells, names) -> dict:
    """Thresholds of the projects of the named authors."""
    left = to_long(cohort.where(F.col("creator").isin(list(names))), ["bloc"], smells)
    keys = cohort.sparkSession.createDataFrame([(s,) for s in smells], "smell string")
    return {(r["smell"], r["percent"]): r["threshold"] for r in weighted_thresholds(left, ["smell"], keys).collect()}


def check(cohort, smells, groups: int) -> None:
    names = {r[0] for r in cohort.select("creator").distinct().collect()}
    group = {name: zlib.crc32(name.encode()) % groups for name in names}
    whole = recomputed(cohort, smells, names)
    without = [recomputed(cohort, smells, {n for n in names if group[n] != g}) for g in sorted(set(group.values()))]
    rows = threshold_stability(cohort, smells, groups).collect()
    assert len(rows) == 3 * len(smells)
    for r in rows:
        key = r["smell"], r["percent"]
        every = [t[key] for t in without]
        known = [t for t in every if t is not None]
        assert (r["threshold"], r["n_groups"], r["n_changed"]) == (whole[key], len(every), sum(t != whole[key] for t in every))
        assert (r["t_min"], r["t_max"]) == ((min(known), max(known)) if known else (None, None))
        if len(known) < 2:
            assert r["std_error"] is None
        else:
            mean = math.fsum(known) / len(known)
            spread = math.fsum((t - mean) ** 2 for t in known)
            assert r["std_error"] == pytest.approx(math.sqrt((len(known) - 1) / len(known) * spread), rel=1e-9, abs=1e-12)


def test_made_up_cohorts(spark):
    # Names and figures are made up.
    rows = [(f"author {i % 9}é", float(10 + 37 * i % 400), i % 5 if i % 4 else None, (i % 11) / 100) for i in range(200)]
    cohort = spark.createDataFrame(rows, "creator string, bloc double, US long, DC double")
    check(cohort, SMELLS, 5)
    check(cohort.where("creator = 'author 1é'"), SMELLS, 5)
    check(cohort.limit(0), SMELLS, 5)


def test_whole_cohort(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    whole = study._study(spark, location, materialize=True)
    check(whole.proficient, whole.smells, 4)
    got = study.threshold_stability(spark, location)
    oracle.assert_same(got.select("smell", "percent", "threshold").toPandas(), study.smell_thresholds(spark, location).toPandas())
