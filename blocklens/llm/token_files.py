"""Token ids as ORC files: integer run-length encoding, row indexes and Bloom filters.

Documents are dealt to tasks by ranges of ``doc_id`` and written in ascending order,
so the files in order are one long stream of ids.  A stripe is the unit of reading:
tasks share a file by its stripes, and a filter on ``doc_id`` skips stripes by their
minimum, maximum and Bloom filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blocklens.llm.encoding import Encoder, text_groups
from blocklens.llm.token_counts import read_tokenizer
from blocklens.llm.work import worker_state
from blocklens.session import table_path, work_location

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(32 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int) -> None:
    """Encode every row's whole ``text``, append ``end_id`` and write the ids to ``path``.

    ``spec`` is the text of a tokenizer file.  A null text is encoded as an empty one,
    so each row has at least the end id.  Rows with equal ``doc_id`` are all written,
    ordered by their texts; null ids come first.  Other columns are ignored; an empty
    table gives files without rows.  The files hold doc_id, part and place (the order
    of the rows), n_tokens and ids.
    """
    tables = docs.sparkSession.sparkContext.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("token ids", hash(tables.value)), lambda: Encoder(tables.value))
        end, part, place = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        for batch in batches:
            low = 0
            for group in text_groups(batch.column(1)):
                ids = [b + end for b in encoder.encode(group)]
                n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"), pa.int32())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), values)
                places = pa.array(np.arange(place, place + len(n)), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(n)), pa.array(np.full(len(n), part), pa.int32()), places, pa.array(n, pa.int64()), lists],
                    ["doc_id", "part", "place", "n_tokens", "ids"],
                )
                low, place = low + len(n), place + len(n)

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, f"doc_id {kind}, part int, place long, n_tokens long, ids array<int>").write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files: doc_id, part, place, n_tokens and ids."""
    return spark.read.schema("doc_id long, part int, place long, n_tokens long, ids array<int>").orc(path)


def with_starts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all documents before a row.

    ``rows`` are those of ``files`` or what was computed from them, with part, place and
    n_tokens.  The totals of the parts come from the column of counts alone.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    order = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(parts, "part").withColumn("start", F.col("base") + F.coalesce(F.sum("n_tokens").over(order), F.lit(0))).drop("base")


def token_digests(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of each document's ids, from the rows of token files."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            raw, ends = memoryview(np.asarray(lists.values, "<i4")).cast("B"), (np.asarray(lists.offsets) * 4).tolist()
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], [*batch.schema.names[:-1], "ids_crc32"])

    rows = files.select("doc_id", "part", "place", "n_tokens", "ids").mapInArrow(digest, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    return with_starts(rows, files).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Write the documents table as token files and return what a reader finds in them."""
    path = work_location(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(location, "documents")), path, read_tokenizer("word_bpe_49k.json"), end_id=1)
    return token_digests(read_token_files(spark, path))
