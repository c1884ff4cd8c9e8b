"""The study as of each delivery batch against a study of the rows known by then."""

from __future__ import annotations

import os
from dataclasses import replace

import oracle
import pytest
from pyspark.sql import functions as F

from blocklens.operators.history import study_history
from blocklens.plans.study import Study
from blocklens.sources.collections import load_inputs, read_table


def test_a_batch_without_originals(spark, data_root):
    location = os.path.join(data_root, "sf0.001")
    log = read_table(spark, location, "deliveries").withColumn("_id", F.lit(-1).cast("long"))
    rows = study_history(load_inputs(spark, location), log).collect()
    assert rows and all((r["threshold"], r["n_above"], r["n"], r["pct"]) == (None, None, 0, None) for r in rows)
