"""BSON codec against the specification's bytes, and parallel dump round trips."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blocklens.plans.creators import bson_roundtrip_job, decode_creator_dump
from blocklens.schemas import schema_of
from blocklens.sources.bson import BsonError, Datetime, Int32, decode_document, decode_to_schema, encode_document, read_bson, register
from blocklens.sources.bson_columns import decode_batch, encode_batch

# From the BSON specification: {"hello": "world"} and {"BSON": ["awesome", 5.05, 1986]}.
HELLO = b"\x16\x00\x00\x00\x02hello\x00\x06\x00\x00\x00world\x00\x00"
AWESOME = (
    b"\x31\x00\x00\x00\x04BSON\x00\x26\x00\x00\x00\x020\x00\x08\x00\x00\x00awesome\x00"
    b"\x011\x00\x33\x33\x33\x33\x33\x33\x14\x40\x102\x00\xc2\x07\x00\x00\x00\x00"
)


def test_specification_examples():
    assert encode_document({"hello": "world"}) == HELLO
    assert decode_document(HELLO)["hello"] == "world"
    assert encode_document({"BSON": ["awesome", 5.05, Int32(1986)]}) == AWESOME
    assert decode_document(AWESOME)["BSON"] == ["awesome", 5.05, 1986]


@pytest.mark.parametrize("bad", [HELLO[:-1], HELLO[:10], b"\x05\x00\x00\x00\x01", b"\x16\x00\x00\x00\x99hello\x00" + HELLO[12:]])
def test_malformed(bad):
    with pytest.raises(BsonError):
        decode_document(bad)


def test_datetime_and_null():
    doc = decode_document(encode_document({"t": Datetime(1500000000123), "n": None, "b": True}))
    assert (doc["t"], doc["n"], doc["b"]) == (1500000000123, None, True)


COLUMNS = pa.schema([
    ("_id", pa.int64()), ("name", pa.string()), ("at", pa.timestamp("us", "UTC")), ("ok", pa.bool_()),
    ("s", pa.struct([("a", pa.float64()), ("n", pa.list_(pa.int64())), ("t", pa.list_(pa.string()))])),
])
ROWS = [
    {"_id": 2**60 + 1, "name": "Zoë", "at": dt.datetime(1969, 1, 1, 0, 0, 0, 5000, dt.timezone.utc), "ok": True, "s": {"a": -0.5, "n": list(range(120)), "t": ["x", None, ""]}},
    {"_id": None, "name": None, "at": None, "ok": None, "s": None},
    {"_id": -1, "name": "", "at": dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc), "ok": False, "s": {"a": None, "n": [], "t": None}},
    {"_id": 0, "name": "a" * 300, "at": None, "ok": True, "s": {"a": float("inf"), "n": [None, 7], "t": []}},
]


def test_columns_have_the_bytes_of_single_documents():
    batch = pa.RecordBatch.from_pylist(ROWS, COLUMNS)
    for part, rows in ((batch, ROWS), (batch.slice(1, 2), ROWS[1:3]), (batch.slice(0, 0), [])):
        documents = encode_batch(part)
        assert documents.to_pylist() == [encode_document(row) for row in rows]
        columns, odd = decode_batch(documents, list(COLUMNS))
        assert not odd.any()
        assert pa.RecordBatch.from_arrays(columns, schema=COLUMNS).to_pylist() == rows


def test_a_batch_may_mix_documents_of_any_layout(spark):
    usual = {"_id": "a", "n": 1, "v": [1.5, 2.5], "s": {"x": 1}}
    nothing = {"n": None, "v": None, "s": None}
    cases = [
        (usual, usual),
        ({"s": {"x": 1}, "v": [1.5, 2.5], "n": 1, "_id": "other order"}, usual | {"_id": "other order"}),
        ({"_id": "more fields", "more": [{"n": 5}], "n": 1, "s": {"y": 0, "x": 1}}, usual | {"_id": "more fields", "v": None}),
        ({"_id": "missing fields"}, nothing | {"_id": "missing fields"}),
        ({"_id": "other numbers", "n": 3.0, "v": [Int32(1), 2], "s": {"x": Int32(4)}}, {"_id": "other numbers", "n": 3, "v": [1.0, 2.0], "s": {"x": 4}}),
        ({"_id": "other types", "n": "1", "v": 1.5, "s": [1]}, nothing | {"_id": "other types"}),
        ({"_id": "not whole", "n": 1.5, "s": {"x": float("nan")}}, nothing | {"_id": "not whole", "s": {"x": None}}),
    ]
    whole = encode_document(usual)
    # Made up for the test: cut off, with bytes behind its end, too short, and last with a string that is not UTF-8.
    broken = [whole[:-3], whole + b"\x00", b"", b"\x05\x00", whole.replace(b"\x02\x00\x00\x00a", b"\x02\x00\x00\x00\xff")]
    for bad in (broken[:-1], broken):
        raw = spark.createDataFrame([(encode_document(d),) for d, _ in cases] + [(d,) for d in bad], "document binary").coalesce(1)
        rows = decode_to_schema(raw, T._parse_datatype_string("_id string, n long, v array<double>, s struct<x: long>")).collect()
        good = {r["_id"]: r.asDict(recursive=True) for r in rows if r.error is None}
        assert good == {want["_id"]: want | {"error": None} for _, want in cases}
        assert len(rows) == len(cases) + len(bad)


def test_dump_ingest_quarantines(spark):
    good = encode_document({"_id": "u1", "mastery": {"total": Int32(9), "logic": 2.0}, "updated": Datetime(0), "isTeacher": True})
    not_string = encode_document({"_id": 5})
    truncated = good[:-4]
    raw = spark.createDataFrame([("f", 0, good), ("f", 100, not_string), ("f", 200, truncated)], "dump_file string, byte_offset bigint, document binary")
    rows, quarantine = decode_creator_dump(raw)
    got = rows.collect()
    assert len(got) == 1 and got[0].creator == "u1" and got[0].mastery_total == 9 and got[0].logic == 2 and got[0].is_teacher is True
    assert got[0].updated == dt.datetime(1970, 1, 1)
    assert sorted(r.byte_offset for r in quarantine.collect()) == [100, 200]


def test_export_roundtrip_spans_partitions(spark, tmp_path):
    rows = [
        (f"user{i}", {"total": i % 23, "abstraction": None, "parallelism": 1, "logic": 2, "synchronization": 3, "flowControl": 0, "userInteractivity": 1, "dataRepresentation": 2},
         dt.datetime(2016, 10, 1, 12, 0, 0, 123456) + dt.timedelta(seconds=i))
        for i in range(40)
    ] + [("nobody", None, dt.datetime(2016, 10, 2))]
    df = spark.createDataFrame(rows, schema_of("creators")).repartition(4)
    back = bson_roundtrip_job(spark, df, str(tmp_path / "dump"))
    files = [f for f in os.listdir(tmp_path / "dump") if f.endswith(".bson")]
    assert len(files) >= 4
    expect = df.withColumn("assessed_at", F.date_trunc("millisecond", "assessed_at"))
    assert sorted(back.collect()) == sorted(expect.collect())
    # Concatenated whole documents: every file splits exactly into documents.
    for f in files:
        data = (tmp_path / "dump" / f).read_bytes()
        pos = 0
        while pos < len(data):
            n = int.from_bytes(data[pos:pos + 4], "little")
            decode_document(data[pos:pos + n])
            pos += n
    raw = read_bson(spark, str(tmp_path / "dump"))
    assert raw.count() == 41


def test_empty_export(spark, tmp_path):
    df = spark.createDataFrame([], schema_of("creators"))
    assert bson_roundtrip_job(spark, df, str(tmp_path / "empty")).count() == 0


def test_keyed_scan_and_pair_export(spark, tmp_path):
    from blocklens.sources.bson import read_bson_documents, write_bson
    from blocklens.sources.collections import to_pairs

    rows = [(f"user{i}", {"total": i, "abstraction": 1, "parallelism": 1, "logic": 1, "synchronization": 1, "flowControl": 1, "userInteractivity": 1, "dataRepresentation": 1}, dt.datetime(2016, 1, 1)) for i in range(6)]
    df = spark.createDataFrame(rows, schema_of("creators")).repartition(2)
    write_bson(to_pairs(df), str(tmp_path / "pairs"), key="key")
    keyed = read_bson_documents(spark, str(tmp_path / "pairs"), schema_of("creators"), keyed=True)
    assert keyed.columns == ["key", "value"]
    assert sorted(r.key for r in keyed.collect()) == sorted(r[0] for r in rows)
    assert sorted(r.value.mastery.total for r in keyed.collect()) == list(range(6))


def test_large_integers_stay_exact_next_to_nulls(spark):
    big = 2**60 + 1
    docs = [encode_document({"_id": "a", "n": big}), encode_document({"_id": "b", "n": None})]
    raw = spark.createDataFrame([("f", i, d) for i, d in enumerate(docs)], "dump_file string, byte_offset bigint, document binary").coalesce(1)
    rows = decode_to_schema(raw, T.StructType().add("_id", "string").add("n", T.LongType())).collect()
    assert {r["_id"]: r["n"] for r in rows} == {"a": big, "b": None}


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    docs = [encode_document({"_id": f"user{i}", "n": i}) for i in range(300)]
    (tmp_path / "one.bson").write_bytes(b"".join(docs) + b"\x40\x00\x00\x00cut off")
    register(spark)
    df = spark.read.format("bson").option("splitBytes", "2000").load(str(tmp_path))
    assert df.rdd.getNumPartitions() > 3
    rows = sorted(df.collect(), key=lambda r: r.byte_offset)
    assert [bytes(r.document) for r in rows] == [*docs, b"\x40\x00\x00\x00cut off"]


def test_tasks_find_documents_in_a_large_file(spark, tmp_path):
    # Documents inside a binary value look like documents of the file.
    inner = b"".join(encode_document({"_id": i, "n": None}) for i in range(400))
    docs = [encode_document({"_id": i, "text": "x" * (i * 37 % 900), "copy": inner if i % 50 == 7 else None}) for i in range(400)]
    (tmp_path / "large.bson").write_bytes(b"".join(docs))
    (tmp_path / "broken.bson").write_bytes(b"".join(docs[:100]) + b"\x40\x00\x00\x00cut off")
    (tmp_path / "small.bson").write_bytes(docs[0])
    for size in (5000, 20001, 10**6):
        df = read_bson(spark, str(tmp_path), split_bytes=size)
        assert size > 10**5 or df.rdd.getNumPartitions() > 10
        got = {name: [bytes(r.document) for r in df.where(F.col("dump_file") == name).orderBy("byte_offset").collect()] for name in ("large.bson", "broken.bson", "small.bson")}
        assert got == {"large.bson": docs, "broken.bson": [*docs[:100], b"\x40\x00\x00\x00cut off"], "small.bson": docs[:1]}


def test_study_of_a_dump_equals_the_study(spark, tiny):
    from blocklens.plans import documents, study

    assert sorted(documents.study_from_dump(spark, tiny).collect()) == sorted(study.risk_table(spark, tiny).collect())
