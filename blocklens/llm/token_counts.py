"""Count the tokens of every document without moving its words between machines.

Each task looks words up in two tiers: a broadcast table with the token counts of
frequent words, then a cache in its worker process, which asks the tokenizer only
for words it has not met.  There is no shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm.arrays import text_bytes
from blocklens.llm.encoding import Encoder, frequent_lengths, text_groups
from blocklens.llm.work import worker_state
from blocklens.session import table_path


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, spec: str, limit: int = 1024) -> DataFrame:
    """Size in bytes and tokens of every row's whole ``text``.

    ``spec`` is the text of a tokenizer file; counts equal the library's, without
    added special tokens.  A null text counts as an empty one: 0 bytes, 0 tokens.
    Repeated rows are counted each; other columns are ignored.  Columns: doc_id,
    n_bytes, n_tokens, over_limit (more than ``limit`` tokens).
    """
    tables = docs.sparkSession.sparkContext.broadcast((spec, frequent_lengths(spec)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("token counts", hash(tables.value[0])), lambda: Encoder(*tables.value, lengths=True))
        for batch in batches:
            texts = batch.column(1)
            sizes = [n for group in text_groups(texts) for n in encoder.encode(group)]
            n_bytes = np.diff(text_bytes(texts)[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(sizes, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {ids}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Token counts of the documents table with the 50k byte-level vocabulary."""
    return count_tokens(spark.read.parquet(table_path(location, "documents")), read_tokenizer("byte_bpe_50k.json"))
