"""BSON dump files: a Python data source for parallel reads and writes, and the
decoding of BSON documents into typed rows.

A dump file is a plain concatenation of BSON documents, as written by standard
tools.  Reading yields one row per document, ``(dump_file, byte_offset, document)``; a
large file is read by many tasks, and other tasks find where documents begin in it.
Writing produces one file per task, or one file in all.  Decoding runs inside tasks on
Arrow batches.

Only the part of the BSON specification that such dumps use is encoded; decoding
accepts every element type of the specification and rejects malformed bytes.
"""

from __future__ import annotations

import datetime as _dt
import json
import struct
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from blocklens.sources import bson_columns
from blocklens.sources.bson_columns import BsonError, decode_batch, encode_batch

RAW_SCHEMA = "dump_file string, byte_offset bigint, document binary"

# The decoder and the data source run inside Python tasks.  Shipping the code of these
# modules with the tasks (by value) means executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(bson_columns)

_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


class Int32(int):
    """Marks an int to be written as BSON int32 rather than int64."""


class Datetime(int):
    """A BSON UTC datetime, in milliseconds since the epoch."""


# ---- decoding -------------------------------------------------------------

def _cstring(buf: bytes, pos: int, end: int) -> tuple[str, int]:
    zero = buf.find(b"\x00", pos, end)
    if zero < 0:
        raise BsonError("unterminated name")
    try:
        return buf[pos:zero].decode("utf-8"), zero + 1
    except UnicodeDecodeError as e:
        raise BsonError("name is not UTF-8") from e


def _string(buf: bytes, pos: int, end: int) -> tuple[str, int]:
    if pos + 4 > end:
        raise BsonError("truncated string length")
    (n,) = struct.unpack_from("<i", buf, pos)
    start, stop = pos + 4, pos + 4 + n
    if n < 1 or stop > end or buf[stop - 1] != 0:
        raise BsonError("bad string length")
    try:
        return buf[start:stop - 1].decode("utf-8"), stop
    except UnicodeDecodeError as e:
        raise BsonError("string is not UTF-8") from e


def _need(pos: int, n: int, end: int) -> None:
    if pos + n > end:
        raise BsonError("truncated value")


def _document(buf: bytes, pos: int, end: int, as_array: bool = False):
    if pos + 5 > end:
        raise BsonError("truncated document")
    (n,) = struct.unpack_from("<i", buf, pos)
    stop = pos + n
    if n < 5 or stop > end or buf[stop - 1] != 0:
        raise BsonError("document length disagrees with its bytes")
    out: dict = {}
    types: dict = {}
    p = pos + 4
    while p < stop - 1:
        t = buf[p]
        name, p = _cstring(buf, p + 1, stop - 1)
        value, p = _value(t, buf, p, stop - 1)
        out[name] = value
        types[name] = t
    if p != stop - 1:
        raise BsonError("elements overrun the document")
    if as_array:
        return [out[k] for k in out], stop
    out["\x00types"] = types
    return out, stop


def _value(t: int, buf: bytes, p: int, end: int):
    if t == 0x01:
        _need(p, 8, end)
        return struct.unpack_from("<d", buf, p)[0], p + 8
    if t in (0x02, 0x0D, 0x0E):
        return _string(buf, p, end)
    if t == 0x03:
        return _document(buf, p, end)
    if t == 0x04:
        return _document(buf, p, end, as_array=True)
    if t == 0x05:
        _need(p, 5, end)
        (n,) = struct.unpack_from("<i", buf, p)
        if n < 0:
            raise BsonError("bad binary length")
        _need(p + 5, n, end)
        return bytes(buf[p + 5:p + 5 + n]), p + 5 + n
    if t in (0x06, 0x0A, 0x7F, 0xFF):
        return None, p
    if t == 0x07:
        _need(p, 12, end)
        return bytes(buf[p:p + 12]).hex(), p + 12
    if t == 0x08:
        _need(p, 1, end)
        if buf[p] not in (0, 1):
            raise BsonError("bad boolean")
        return buf[p] == 1, p + 1
    if t == 0x09:
        _need(p, 8, end)
        return Datetime(struct.unpack_from("<q", buf, p)[0]), p + 8
    if t == 0x0B:
        a, p = _cstring(buf, p, end)
        b, p = _cstring(buf, p, end)
        return f"/{a}/{b}", p
    if t == 0x0C:
        s, p = _string(buf, p, end)
        _need(p, 12, end)
        return s, p + 12
    if t == 0x0F:
        _need(p, 4, end)
        (n,) = struct.unpack_from("<i", buf, p)
        stop = p + n
        if n < 14 or stop > end:
            raise BsonError("bad code-with-scope length")
        s, q = _string(buf, p + 4, stop)
        _, q = _document(buf, q, stop)
        if q != stop:
            raise BsonError("bad code-with-scope body")
        return s, stop
    if t == 0x10:
        _need(p, 4, end)
        return Int32(struct.unpack_from("<i", buf, p)[0]), p + 4
    if t == 0x11:
        _need(p, 8, end)
        return struct.unpack_from("<Q", buf, p)[0], p + 8
    if t == 0x12:
        _need(p, 8, end)
        return struct.unpack_from("<q", buf, p)[0], p + 8
    if t == 0x13:
        _need(p, 16, end)
        return bytes(buf[p:p + 16]).hex(), p + 16
    raise BsonError(f"unknown element type 0x{t:02x}")


def decode_document(data: bytes) -> dict:
    """Decode one whole BSON document; raises BsonError when it is malformed.

    Each embedded document keeps the BSON type code of its elements under the key
    ``"\\x00types"``.
    """
    buf = bytes(data)
    doc, stop = _document(buf, 0, len(buf))
    if stop != len(buf):
        raise BsonError("trailing bytes after the document")
    return doc


# ---- encoding -------------------------------------------------------------

def _e_name(name: str) -> bytes:
    b = name.encode("utf-8")
    if b"\x00" in b:
        raise BsonError("field names cannot contain NUL")
    return b + b"\x00"


def _encode_value(name: str, v) -> bytes:
    key = _e_name(name)
    if v is None:
        return b"\x0a" + key
    if isinstance(v, bool):
        return b"\x08" + key + (b"\x01" if v else b"\x00")
    if isinstance(v, Datetime):
        return b"\x09" + key + struct.pack("<q", int(v))
    if isinstance(v, _dt.datetime):
        aware = v if v.tzinfo else v.replace(tzinfo=_dt.timezone.utc)
        ms = (aware - _EPOCH) // _dt.timedelta(milliseconds=1)
        return b"\x09" + key + struct.pack("<q", ms)
    if isinstance(v, Int32):
        return b"\x10" + key + struct.pack("<i", int(v))
    if isinstance(v, int):
        return b"\x12" + key + struct.pack("<q", v)
    if isinstance(v, float):
        return b"\x01" + key + struct.pack("<d", v)
    if isinstance(v, str):
        b = v.encode("utf-8")
        return b"\x02" + key + struct.pack("<i", len(b) + 1) + b + b"\x00"
    if isinstance(v, (bytes, bytearray)):
        return b"\x05" + key + struct.pack("<i", len(v)) + b"\x00" + bytes(v)
    if isinstance(v, dict):
        return b"\x03" + key + encode_document(v)
    if isinstance(v, (list, tuple)):
        return b"\x04" + key + encode_document({str(i): x for i, x in enumerate(v)})
    raise BsonError(f"cannot encode {type(v).__name__}")


def encode_document(doc: dict) -> bytes:
    """Encode a mapping as a BSON document (int -> int64, Int32 -> int32,
    Datetime or datetime -> UTC datetime, dict -> embedded document, list -> array)."""
    body = b"".join(_encode_value(k, v) for k, v in doc.items() if k != "\x00types")
    return struct.pack("<i", len(body) + 5) + body + b"\x00"


# ---- the data source ------------------------------------------------------

SPLIT_BYTES = 64 << 20
# The greatest document that databases store, and the most that a row of malformed bytes holds.
DOCUMENT_BYTES = 16 << 20
# What a task reads of a file at a time, and hands on as one batch.
PIECE_BYTES = 4 << 20


def _filesystem(path: str):
    import pyarrow.fs as pafs

    fs, root = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}" if path.startswith("/") else path)
    return fs, root


def _qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system; one without a scheme lies in Spark's default file system."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    scheme, _, rest = full.partition(":")
    return full if rest.startswith("//") else f"{scheme}://{rest}"


def _dump_files(fs, root: str, suffix: str = ".bson") -> list:
    """The dump files at a path, which is one of them or a folder, in the order of their names."""
    import pyarrow.fs as pafs

    info = fs.get_file_info(root)
    if info.type == pafs.FileType.File:
        return [info]
    files = fs.get_file_info(pafs.FileSelector(root, recursive=True))
    return sorted((f for f in files if f.type == pafs.FileType.File and f.path.endswith(suffix)), key=lambda f: f.path)


class _FilePartition(InputPartition):
    """Whole documents of one file, from ``begin`` up to ``end``."""

    def __init__(self, path: str, name: str, begin: int, end: int, size: int):
        super().__init__(path)
        self.path = path
        self.name = name
        self.begin, self.end, self.size = begin, end, size


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options.get("path")
        self.suffix = options.get("suffix", ".bson")
        self.split_bytes = int(options.get("splitBytes", 0))
        self.cuts = json.loads(options.get("cuts", "{}"))

    def _cuts(self, fs, path: str, size: int) -> list[int]:
        """Where to divide a file: the document starts in option ``cuts``, or with option
        ``splitBytes`` such starts about so far apart, found by hopping over the length prefixes."""
        if path in self.cuts:
            return [*self.cuts[path], size]
        cuts, at = [0], 0
        if 0 < self.split_bytes < size:
            with fs.open_input_file(path) as fh:
                while at + 4 <= size:
                    (length,) = struct.unpack("<i", fh.read_at(4, at))
                    if length < 5 or at + length > size:
                        break
                    if at - cuts[-1] >= self.split_bytes:
                        cuts.append(at)
                    at += length
        return [*cuts, size]

    def partitions(self):
        fs, root = _filesystem(self.path)
        out = []
        for f in _dump_files(fs, root, self.suffix):
            cuts = self._cuts(fs, f.path, f.size)
            out += [_FilePartition(f.path, f.path[len(root):].lstrip("/") or f.base_name, a, b, f.size) for a, b in zip(cuts, cuts[1:])]
        return out

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        fs, _ = _filesystem(self.path)

        def batch(at: int, data: bytes, ends: list[int]) -> pa.RecordBatch:
            offsets = np.array([0, *ends], np.int32)
            documents = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            return pa.record_batch({"dump_file": pa.array([partition.name] * len(ends)), "byte_offset": pa.array(offsets[:-1].astype(np.int64) + at), "document": documents})

        with fs.open_input_file(partition.path) as source:
            at = partition.begin
            while at < partition.end:
                left = partition.size - at
                data, ends, end = source.read_at(min(PIECE_BYTES, left), at), [], 0
                while at + end < partition.end:
                    length = int.from_bytes(data[end : end + 4], "little", signed=True) if end + 4 <= len(data) else 0
                    if length < 5 or end + length > len(data):
                        break
                    end += length
                    ends.append(end)
                if not ends and 5 <= length <= left:  # a document larger than a piece
                    data, ends, end = source.read_at(length, at), [length], length
                if ends:
                    yield batch(at, data, ends)
                    at += end
                    continue
                # The rest cannot be split into documents: hand it on as malformed rows.
                while at < partition.size:
                    data = source.read_at(min(DOCUMENT_BYTES, partition.size - at), at)
                    yield batch(at, data, [len(data)])
                    at += len(data)


class _Commit(WriterCommitMessage):
    def __init__(self, file: str | None, count: int):
        self.file = file
        self.count = count


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options.get("path")
        self.job = options.get("jobId", uuid.uuid4().hex[:8])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Commit:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        attempt = ctx.attemptNumber() if ctx else 0
        fs, root = _filesystem(self.path)
        fs.create_dir(root, recursive=True)
        name = f"part-{part:05d}-{self.job}.bson"
        tmp = f"{root}/_tmp-{part:05d}-{attempt}-{self.job}"
        count = 0
        with fs.open_output_stream(tmp) as out:
            for batch in iterator:
                # The documents of a batch lie one after the other, as in a file.
                out.write(encode_batch(batch).buffers()[2] or b"")
                count += batch.num_rows
        fs.move(tmp, f"{root}/{name}")
        return _Commit(name, count)

    def commit(self, messages) -> None:
        fs, root = _filesystem(self.path)
        fs.create_dir(root, recursive=True)
        with fs.open_output_stream(f"{root}/_SUCCESS"):
            pass

    def abort(self, messages) -> None:
        """Remove the files that this job's finished tasks have written."""
        fs, root = _filesystem(self.path)
        for message in messages:
            if message is not None and message.file:
                fs.delete_file(f"{root}/{message.file}")


class BsonDumpSource(DataSource):
    """``format("bson")``: read dump files as raw documents, write rows as documents."""

    @classmethod
    def name(cls) -> str:
        return "bson"

    def schema(self) -> str:
        return RAW_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        return _Writer(self.options)


def register(spark: SparkSession) -> None:
    """Make ``format("bson")`` available in this session."""
    spark.dataSource.register(BsonDumpSource)


def _follow(data: bytes, at: int, stop: int, rest: int) -> int | None:
    """The first document start at or after ``stop``, going from document to document; None where they break off.

    ``rest`` bytes of the file are left from the beginning of ``data``.
    """
    while at < stop:
        length = int.from_bytes(data[at : at + 4], "little", signed=True) if at + 4 <= len(data) else 0
        end = at + length
        if length < 5 or end > rest or (end <= len(data) and data[end - 1]):
            return None
        at = end
    return at


def _first_document(data: bytes, stop: int, rest: int) -> tuple[int, int] | None:
    """The first place before ``stop`` from which documents follow each other until there, and where they lead."""
    raw = np.frombuffer(data, np.uint8)
    for low in range(0, stop, 1 << 20):
        part = raw[low : low + (1 << 20) + 4].astype(np.int64)
        lengths = part[:-4] | part[1:-3] << 8 | part[2:-2] << 16 | part[3:-1] << 24
        for at in (np.flatnonzero((lengths >= 5) & (lengths <= DOCUMENT_BYTES) & (part[4:] < 0x80)) + low).tolist():
            end = _follow(data, at, stop, rest) if at < stop else None
            if end is not None:
                return at, end
    return None


def plan_cuts(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> dict[str, list[int]]:
    """Document starts at which large dump files can be divided, per file.

    Tasks look at one range of ``split_bytes`` each.  They can't know where its first
    document begins, so each takes the first place from which documents follow each other
    to the end of the range, and tells where they lead.  A range is right if the one before
    leads to its start; any other is followed again from there.  Two numbers per range reach
    the driver.
    """
    fs, root = _filesystem(path)
    files = {f.path: f.size for f in _dump_files(fs, root) if f.size > split_bytes}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, _ = _filesystem(path)
        for batch in batches:
            for file, begin, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with reader.open_input_file(file) as source:
                    data = source.read_at(min(split_bytes + 4, size - begin), begin)
                stop, rest = min(split_bytes, size - begin), size - begin
                found = _first_document(data, stop, rest) if start < 0 else (start - begin, _follow(data, start - begin, stop, rest))
                start, end = (None, None) if found is None else (found[0] + begin, None if found[1] is None else found[1] + begin)
                yield pa.RecordBatch.from_pylist([{"file": file, "begin": begin, "start": start, "end": end}], schema=out)

    out = pa.schema([("file", pa.string()), ("begin", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def ranges(rows: list[tuple]) -> dict[tuple[str, int], tuple]:
        table = spark.createDataFrame(rows, "file string, begin long, size long, start long").repartition(len(rows), "file", "begin")
        return {(r["file"], r["begin"]): (r["start"], r["end"]) for r in table.mapInArrow(look, "file string, begin long, start long, end long").collect()}

    seen = ranges([(f, b, size, -1 if b else 0) for f, size in files.items() for b in range(0, size, split_bytes)]) if files else {}
    cuts = {}
    for file, size in files.items():
        at, cuts[file] = 0, []
        for begin in range(0, size, split_bytes):
            if at is None or at >= begin + split_bytes:
                continue  # no document begins here
            start, end = seen[file, begin]
            if start != at:
                end = ranges([(file, begin, size, at)])[file, begin][1]
            cuts[file].append(at)
            at = end
    return cuts


def read_bson(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Raw documents of the dump files under ``path``: dump_file, byte_offset, document.

    Files over ``split_bytes`` are read by several tasks.
    """
    register(spark)
    full = _qualified(spark, path)
    return spark.read.format("bson").option("cuts", json.dumps(plan_cuts(spark, full, split_bytes))).load(full)


def read_bson_documents(spark: SparkSession, path: str, schema: T.StructType, keyed: bool = False, key_field: str = "_id", split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Typed documents of the dump files under ``path``; malformed documents are left
    out.  ``keyed=True`` returns (key, value) pairs keyed by the document's ``_id``."""
    decoded = decode_to_schema(read_bson(spark, path, split_bytes), schema, keep=())
    docs = decoded.where(F.col("error").isNull()).select(*[F.col(f"`{f.name}`") for f in schema.fields])
    if not keyed:
        return docs
    return docs.select(F.col(key_field).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("value"))


def write_bson(df: DataFrame, path: str, key: str | None = None) -> None:
    """Export a table as BSON dump files, one file per partition, one document per row.

    Input is bare documents, or (key, value) pairs when ``key`` names the key column;
    a pair's key becomes the document's ``_id``.  Timestamps become
    UTC datetimes (milliseconds); bigint becomes int64, int becomes int32, structs
    embedded documents and nulls BSON null.  Empty input writes no document.
    """
    if key is not None:
        value_fields = [f.name for f in df.schema["value"].dataType.fields]
        cols = [F.coalesce(F.col(key), F.col("value._id")).alias("_id") if "_id" in value_fields else F.col(key).alias("_id")]
        cols += [F.col(f"value.`{c}`").alias(c) for c in value_fields if c != "_id"]
        df = df.select(*cols)
    register(df.sparkSession)
    df.write.format("bson").mode("append").option("path", _qualified(df.sparkSession, path)).option("jobId", uuid.uuid4().hex[:8]).save()


def write_bson_file(df: DataFrame, file: str) -> None:
    """Export a table as one dump file, in place of an earlier one.

    Many tasks encode documents into parts beside the file; one task then joins these, a
    piece at a time, as the bytes of one file have to be written in order.
    """
    spark, full = df.sparkSession, _qualified(df.sparkSession, file)
    parts = f"{full}-{uuid.uuid4().hex[:12]}"
    write_bson(df, parts)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _filesystem(parts)
        _, target = _filesystem(full)
        for batch in batches:
            with fs.open_output_stream(f"{root}/joined") as out:
                for part in _dump_files(fs, root):
                    with fs.open_input_stream(part.path) as source:
                        while piece := source.read(1 << 22):
                            out.write(piece)
            fs.move(f"{root}/joined", target)
            yield batch

    spark.range(0, 1, 1, 1).mapInArrow(join, "id long").collect()
    fs, root = _filesystem(parts)
    for part in _dump_files(fs, root):
        fs.delete_file(part.path)


# ---- typed decoding -------------------------------------------------------

def _convert(value, bson_type: int | None, dtype: T.DataType):
    if value is None:
        return None
    if isinstance(dtype, T.StringType):
        return value if bson_type == 0x02 else None
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        if bson_type in (0x10, 0x12):
            return int(value)
        if bson_type == 0x01 and value == value and float(value).is_integer() and abs(value) < 9.2e18:
            return int(value)
        return None
    if isinstance(dtype, T.DoubleType):
        return float(value) if bson_type in (0x01, 0x10, 0x12) else None
    if isinstance(dtype, T.BooleanType):
        return value if bson_type == 0x08 else None
    if isinstance(dtype, T.TimestampType):
        return pd.Timestamp(int(value), unit="ms", tz="UTC") if bson_type == 0x09 else None
    if isinstance(dtype, T.ArrayType):
        if bson_type != 0x04:
            return None
        return [v for v in value]
    if isinstance(dtype, T.BinaryType):
        return value if bson_type == 0x05 else None
    return None


def _typed(doc: dict, schema: T.StructType) -> dict:
    types, out = doc.get("\x00types", {}), {}
    for f in schema.fields:
        v = doc.get(f.name)
        if isinstance(f.dataType, T.StructType):
            out[f.name] = _typed(v, f.dataType) if isinstance(v, dict) and types.get(f.name) == 0x03 else None
        else:
            out[f.name] = _convert(v, types.get(f.name), f.dataType)
    return out


def decode_to_schema(raw: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ("dump_file", "byte_offset"), required_strings: tuple[str, ...] = ()) -> DataFrame:
    """Decode the ``document`` column into the fields of ``schema``.

    A field takes the document's value when its BSON type fits the Spark type
    (int32, int64 or an integral double for integers; any number for doubles;
    UTC datetime for timestamps), else null; missing fields are null.  Adds
    ``error``: null for a well-formed document, else the reason it is malformed
    (including a field of ``required_strings`` that is not a string).
    """
    kept = [f for f in raw.schema.fields if f.name in keep]
    out_schema = T.StructType([*kept, *schema.fields, T.StructField("error", T.StringType())])

    # Declared Arrow types keep large integers exact where a batch also has nulls.
    arrow_schema, fields = to_arrow_schema(out_schema), list(to_arrow_schema(schema))

    def decode_one(row: dict) -> dict:
        out = {k.name: row[k.name] for k in kept}
        try:
            doc = decode_document(row["document"])
            types = doc.get("\x00types", {})
            for req in required_strings:
                if types.get(req) != 0x02:
                    raise BsonError(f"{req} is not a string")
            return out | _typed(doc, schema) | {"error": None}
        except BsonError as e:
            return out | {"error": str(e)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, odd = decode_batch(batch["document"], fields)
            for req in required_strings:
                odd |= columns[schema.names.index(req)].is_null().to_numpy(zero_copy_only=False) if req in schema.names else True
            whole = [*[batch[k.name] for k in kept], *columns, pa.nulls(len(batch), pa.string())]
            rows = pa.RecordBatch.from_arrays(whole, schema=arrow_schema)
            yield rows.filter(pa.array(~odd)) if odd.any() else rows
            if odd.any():
                yield pa.RecordBatch.from_pylist([decode_one(row) for row in batch.filter(pa.array(odd)).to_pylist()], schema=arrow_schema)

    return raw.select(*[f.name for f in kept], "document").mapInArrow(decode, out_schema)
