"""The study plans against their reference SQL on the smallest test tables."""

from __future__ import annotations

import os

import pytest

import oracle
from blocklens.plans import ingest, quality, streams, study
from blocklens.plans.quality_sql import QUALITY_SQL
from blocklens.plans.reference_sql import STUDY_SQL
from blocklens.plans.streams_sql import STREAMS_SQL

ALIASES = {"weighted_histogram": "weighted_histogram_query", "smell_measure_catalog": "smell_measure_catalog_query", "smell_study_report": None}

CASES = [(study, n, STUDY_SQL[n]) for n in STUDY_SQL if ALIASES.get(n, n)]
CASES += [(ingest if n == "metadata_snapshot" else quality, n, QUALITY_SQL[n]) for n in QUALITY_SQL]
CASES += [(streams, n, STREAMS_SQL[n]) for n in STREAMS_SQL]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference(spark, location, module, name, sql):
    if not os.path.isdir(location):
        pytest.skip("no such test folder")
    fn = getattr(module, ALIASES.get(name, name) or name)
    oracle.assert_same(fn(spark, location).toPandas(), oracle.duck(location).execute(sql).df())
