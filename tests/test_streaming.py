"""Streaming jobs: several micro-batches, a stop and restart, and equality with batch."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blocklens.operators.current import latest_per_key
from blocklens.plans import streams
from blocklens.schemas import schema_of
from blocklens.sources.collections import read_table
from blocklens.streaming import reports as rs


def split_reports(spark, tiny, folder, parts=4):
    """Copy the reports table into ``parts`` files in stored order (arrival order)."""
    pdf = read_table(spark, tiny, "reports").toPandas()
    os.makedirs(folder, exist_ok=True)
    size = (len(pdf) + parts - 1) // parts
    chunks = []
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        chunks.append(chunk)
    return pdf, chunks


def land(spark, chunk, folder, i):
    df = spark.createDataFrame(chunk, schema_of("reports")).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/_stage{i}")
    src = [f for f in os.listdir(f"{folder}/_stage{i}") if f.endswith(".parquet")][0]
    target = f"{folder}/in/reports-{i:03d}.parquet"
    os.makedirs(f"{folder}/in", exist_ok=True)
    with open(f"{folder}/_stage{i}/{src}", "rb") as a, open(target, "wb") as b:
        b.write(a.read())
    # Later files must also look later to the file source.
    os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def in_parts(tiny, tmp_path_factory) -> str:
    """The tables with reports as a folder of three files, of which the first was written last."""
    folder = str(tmp_path_factory.mktemp("in-parts"))
    for name in ("project_metadata", "metrics", "creators"):
        shutil.copyfile(f"{tiny}/{name}.parquet", f"{folder}/{name}.parquet")
    os.mkdir(f"{folder}/reports.parquet")
    rows = pq.read_table(f"{tiny}/reports.parquet")
    size = len(rows) // 3 + 1
    for i in range(3):
        file = f"{folder}/reports.parquet/part-{i}.parquet"
        pq.write_table(rows.slice(i * size, size), file)
        os.utime(file, (1_700_000_000 - i, 1_700_000_000 - i))
    return folder


@pytest.mark.parametrize("name", ["hourly_analysis_counts", "late_report_audit", "report_stream_ingest", "risk_alerts", "streaming_prevalence"])
def test_a_table_may_be_a_folder_of_files(spark, tiny, in_parts, name):
    one, many = (getattr(streams, name)(spark, location).collect() for location in (tiny, in_parts))
    assert one and sorted(many, key=str) == sorted(one, key=str)


def test_ingest_survives_restart(spark, tiny, tmp_path):
    folder = str(tmp_path)
    pdf, chunks = split_reports(spark, tiny, folder)
    paths = rs.StreamPaths(checkpoint=f"{folder}/ck", sink=f"{folder}/sink")
    # First run sees two files, one per micro-batch; then the job stops.
    for i in (0, 1):
        land(spark, chunks[i], folder, i)
    rs.ingest_report_stream(rs.report_stream(spark, f"{folder}/in", max_files_per_trigger=1), paths)
    # Restart from the saved progress after more files arrive.
    for i in (2, 3):
        land(spark, chunks[i], folder, i)
    rs.ingest_report_stream(rs.report_stream(spark, f"{folder}/in", max_files_per_trigger=1), paths)
    got = rs.current_reports(spark, paths)
    expect = latest_per_key(read_table(spark, tiny, "reports"), "_id", "analyzed_at")
    assert got.count() == read_table(spark, tiny, "reports").select("_id").distinct().count()
    assert sorted(got.collect()) == sorted(expect.select(*got.columns).collect())
    # The sink table is the only state.
    assert not os.path.exists(f"{folder}/ck/latest/state")
    versions = [d for d in os.listdir(f"{folder}/sink/reports") if d.startswith("version=")]
    assert len(versions) == 4
    stored = spark.read.parquet(f"{folder}/sink/reports/version=3")
    assert stored.count() == stored.select("_id").distinct().count() == got.count()
    # Prevalence over the stream equals the batch computation.
    a = sorted(rs.report_prevalence(got).collect())
    b = sorted(rs.report_prevalence(expect).collect())
    assert a == b


def test_hourly_and_late_over_batches(spark, tiny, tmp_path):
    folder = str(tmp_path)
    pdf, chunks = split_reports(spark, tiny, folder, parts=3)
    for i, c in enumerate(chunks):
        land(spark, c, folder, i)
    paths = rs.StreamPaths(checkpoint=f"{folder}/ck", sink=f"{folder}/sink")
    rs.ingest_hourly_runs(rs.report_stream(spark, f"{folder}/in", max_files_per_trigger=1), paths)
    hourly = rs.hourly_counts(spark, paths)
    runs = read_table(spark, tiny, "reports").select("_id", "analyzed_at").distinct()
    assert hourly.agg(F.sum("n_runs")).first()[0] == runs.count()
    expect = runs.groupBy(F.window("analyzed_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_distinct("_id").alias("n_projects")
    )
    assert sorted(hourly.collect()) == sorted(expect.collect())
    rs.ingest_late_rows(rs.report_stream(spark, f"{folder}/in", max_files_per_trigger=1, with_order=True), paths)
    late = rs.late_reports(spark, paths).collect()
    # Brute force over the stored order.
    prior, flagged = None, []
    for r in pdf.itertuples(index=False):
        t = r.analyzed_at
        if prior is not None and (prior - t).total_seconds() > 3600:
            flagged.append((r._0 if hasattr(r, "_0") else r[0], round((prior - t).total_seconds(), 3)))
        prior = t if prior is None or t > prior else prior
    assert sorted((x._id, round(x.lag_seconds, 3)) for x in late) == sorted(flagged)


def test_alerts_are_withdrawn(spark, tmp_path):
    """A project's alert goes when a later report is below the threshold (made-up reports)."""
    folder = str(tmp_path)
    paths = rs.StreamPaths(checkpoint=f"{folder}/ck", sink=f"{folder}/sink")
    columns = [f.name for f in schema_of("reports").fields]
    for i, counts in enumerate([{1: 9, 2: 9}, {1: 2, 3: 8}]):
        rows = [{"_id": p, "analyzed_at": dt.datetime(2020, 1, 1 + i), "UBC": {"count": n}} for p, n in counts.items()]
        land(spark, [tuple(r.get(c) for c in columns) for r in rows], folder, i)

    def score(reports):
        return reports.where("UBC.count > 5").select("_id", F.lit("UBC").alias("smell"), F.col("UBC.count").cast("double").alias("measure"), F.lit(5.0).alias("threshold"))

    rs.ingest_alerts(rs.report_stream(spark, f"{folder}/in", max_files_per_trigger=1), paths, score)
    assert sorted((r._id, r.measure) for r in rs.current_alerts(spark, paths).collect()) == [(2, 9.0), (3, 8.0)]
