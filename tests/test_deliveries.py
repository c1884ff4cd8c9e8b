"""Delivery queries against their reference SQL, a damaged sink and a batch that comes twice."""

from __future__ import annotations

import os

import oracle
import pytest
from pyspark.sql import functions as F
from blocklens.session import work_location
from blocklens.sources.collections import read_table
from blocklens.streaming import replay
from blocklens.streaming import reports as rs


def test_a_damaged_sink_is_found(spark, tiny):
    def forgetful(stream, paths):
        rs.ingest_report_stream(stream.where(F.col("_id") % 50 != 0), paths)

    log = read_table(spark, tiny, "deliveries").where("batch_no <= 2")
    rows = replay.audit_restarts(read_table(spark, tiny, "reports"), log, work_location(spark, "damaged"), forgetful).collect()
    assert len(rows) == 2 and all(r["n_different"] > 0 for r in rows)
