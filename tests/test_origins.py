"""Smells traced to the ancestors that introduced them, against following every chain by hand."""

from __future__ import annotations

import os

import pytest

from blocklens.operators.origins import smell_origins
from blocklens.plans import study

SCHEMA = "_id long, original long, US long, DC double"


def followed(projects: dict, smells: tuple[str, ...]) -> dict:
    """Each chain walked link by link."""
    found = {}
    for start, row in projects.items():
        if row["original"] is None or row["original"] == start:
            continue
        for smell in smells:
            if not (row[smell] or 0) > 0:
                continue
            at, seen = start, {start}
            while True:
                parent = projects[at]["original"]
                if parent is None or parent == at or parent not in projects or not (projects[parent][smell] or 0) > 0:
                    known = parent == at or parent in projects
                    found[start, smell] = (at, len(seen) - 1, known)
                    break
                if parent in seen:
                    found[start, smell] = (None, None, False)
                    break
                at = parent
                seen.add(at)
    return found


def check(df, projects: dict, smells: tuple[str, ...]) -> int:
    rows = df.collect()
    got = {(r["_id"], r["smell"]): (r["origin_id"], r["n_links"], r["known"]) for r in rows}
    assert len(got) == len(rows) and got == followed(projects, smells)
    return len(got)


def test_chains_circles_and_gaps(spark):
    chain = [(i, i - 1, 1, 0.5 if i % 7 else 0.0) for i in range(2, 60)]
    rows = [(1, 1, 1, 0.0), *chain]
    rows += [(100, 101, 1, 1.0), (101, 102, 1, None), (102, 100, 1, 1.0), (103, 100, 2, 1.0)]  # a circle for US, broken for DC
    rows += [(200, 999, 1, 1.0), (201, 200, 1, 0.0), (202, None, 3, 1.0), (203, 202, 3, 1.0), (204, 1, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    projects = {r["_id"]: r.asDict() for r in df.collect()}
    assert check(smell_origins(df, ("US", "DC")), projects, ("US", "DC")) > 60
    assert smell_origins(df.limit(0), ("US", "DC")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_study(spark, data_root, folder):
    location = os.path.join(data_root, folder)
    if not os.path.isdir(location):
        pytest.skip("no such test folder")
    whole = study._study(spark, location)
    projects = {r["_id"]: r.asDict() for r in whole.analysed.select("_id", "original", *whole.smells).collect()}
    assert check(study.smell_origins(spark, location), projects, whole.smells)
