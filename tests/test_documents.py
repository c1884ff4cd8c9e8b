"""Legacy JSON import, template conforming and merges, on made-up documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from blocklens.plans.documents import detector_diff, merge_reports
from blocklens.schemas import schema_of
from blocklens.sources.legacy import import_legacy
from blocklens.sources.templates import conform_documents, leaves, template_schema

# Made-up export lines of an older detector, including junk and broken lines.
LINES = [
    ("a.json", 1, '{"_id": 7, "LS": {"count": 2, "size": 3}, "UW": {"count": 1}, "US": {"count": 5.0}, "analyzedAt": {"$date": "2016-07-08T02:40:15.401Z"}}'),
    ("a.json", 2, '  {"_id": "8", "EFGS": {"count": 1, "size": 1}, "US": {"count": null}, "extra": 1}  '),
    ("a.json", 3, '{"_id": {"$numberLong": "9"}, "DC": {"count": 3, "sameSpriteClone": 2, "interSpriteClone": 1}}'),
    ("a.json", 4, "null"),
    ("a.json", 5, "[]"),
    ("a.json", 6, '{"_id": 10, "US": {"count": 1'),
    ("a.json", 7, '{"_id": 12.5}'),
    ("a.json", 8, '{"_id": "x1"}'),
    ("b.json", 1, '{"_id": 7, "LS": {"count": 9}, "analyzedAt": {"$date": "2016-07-08T02:40:15.401Z"}}'),
    ("a.json", 9, "{}"),
]


def docs(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no bigint, doc string")


def test_legacy_import(spark):
    imported, quarantine = import_legacy(docs(spark))
    got = {r._id: r for r in imported.collect()}
    assert set(got) == {7, 8, 9}
    assert got[7].TLS["count"] == 2 and got[7].TLS.size == 3.0 and got[7].BCW["count"] == 1 and got[7].US["count"] == 5
    assert got[7].analyzed_at == dt.datetime(2016, 7, 8, 2, 40, 15, 401000)
    assert got[8].TFGS["count"] == 1 and got[8].US["count"] is None and got[8].analyzed_at is None
    assert got[9].DC.sameSpriteClone == 2 and got[9].UN is None
    reasons = {(r.source_file, r.line_no) for r in quarantine.collect()}
    assert reasons == {("a.json", n) for n in (4, 5, 6, 7, 8, 9)}


def test_template_conforming(spark):
    templates = spark.createDataFrame([("reports", '{"_id": 1, "US": {"count": 0}, "DC": {"count": 1, "groupSize": 2.5}}')], "collection string, document string")
    schema = template_schema(spark, templates, "reports")
    assert leaves(schema) == [("DC.count", "bigint"), ("DC.groupSize", "double"), ("US.count", "bigint"), ("_id", "bigint")]
    rows = conform_documents(docs(spark), "doc", schema).collect()
    assert len(rows) == 7  # every line that is one JSON object, including {}
    # Only integer ids fit the template's bigint; strings and {"$numberLong": ...} give null.
    assert sorted(r._id for r in rows if r._id is not None) == [7, 7]


def test_merge_prefers_reports_at_equal_time(spark):
    t = dt.datetime(2016, 8, 1)
    cols = schema_of("reports")
    base = {f: None for f in cols.fieldNames()}
    cur = spark.createDataFrame([tuple({**base, "_id": 1, "US": {"count": 1}, "analyzed_at": t}[f] for f in cols.fieldNames())], cols)
    old = spark.createDataFrame(
        [tuple({**base, "_id": 1, "US": {"count": 2}, "analyzed_at": t}[f] for f in cols.fieldNames()),
         tuple({**base, "_id": 2, "US": {"count": 3}, "analyzed_at": None}[f] for f in cols.fieldNames())],
        cols,
    )
    merged = {r._id: r for r in merge_reports(cur, old).collect()}
    assert merged[1].US["count"] == 1 and merged[2].US["count"] == 3
    again = {r._id: r for r in merge_reports(cur, old, merge_reports(cur, old)).collect()}
    assert again == merged
    diff = {r.smell: r for r in detector_diff(cur, old.where(F.col("_id") == 1)).collect()}
    assert (diff["US"].n_pairs, diff["US"].n_equal, diff["US"].mean_diff) == (1, 0, -1.0)


def test_legacy_dates_without_zone_are_utc(spark):
    lines = [("c.json", 1, '{"_id": 1, "analyzedAt": {"$date": "2016-07-08T02:40:15"}}'), ("c.json", 2, '{"_id": 2, "analyzedAt": {"$date": "2016-07-08T02:40:15Z"}}')]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        imported, _ = import_legacy(spark.createDataFrame(lines, "source_file string, line_no bigint, doc string"))
        micros = {r._id: r.m for r in imported.select("_id", F.unix_micros("analyzed_at").alias("m")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = int(dt.datetime(2016, 7, 8, 2, 40, 15, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == {1: expected, 2: expected}


def test_only_standard_json_counts(spark):
    # Made-up lines: a tab before the document, single quotes, a number written as text.
    lines = [("d.json", 1, '\t{"_id": 1, "DC": {"count": 1, "groupSize": "NaN"}}\r\n'), ("d.json", 2, "{'_id': 2}"), ("d.json", 3, '{"_id": 3, "DC": {"count": 1, "groupSize": 4}}')]
    rows = spark.createDataFrame(lines, "source_file string, line_no bigint, doc string")
    got = conform_documents(rows, "doc", T._parse_datatype_string("_id bigint, DC struct<groupSize:double>")).collect()
    assert sorted((r._id, r.DC.groupSize) for r in got if r._id != 1) == [(3, 4.0)]
    assert [r.DC and r.DC.groupSize for r in got if r._id == 1] == [None]
    imported, quarantine = import_legacy(rows)
    assert sorted(r._id for r in imported.collect()) == [1, 3]
    assert [r.line_no for r in quarantine.collect()] == [2]
