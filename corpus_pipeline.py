"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents for the next one; the
folder holds the tables that a stage needs besides documents.  Between stages the
documents are written as Parquet, so a lost executor repeats parts of one stage at most.  A
run that fails as a whole starts again from the raw documents.

Every stage takes null and empty texts, repeated rows and an empty table, as its operator
does; the packed result has at least one token id for each document that is left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm.decontamination import drop_contaminated
from blocklens.llm.near_duplicates import drop_near_duplicates
from blocklens.llm.packing import pack_documents
from blocklens.llm.quality_classifier import keep_good_documents
from blocklens.llm.suffix_merge import drop_repeated_bytes
from blocklens.llm.token_counts import read_tokenizer
from blocklens.llm.work import stored
from blocklens.session import table_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return keep_good_documents(docs, spark.read.parquet(table_path(folder, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the text that earlier ones have; a column n_chars is counted anew."""
    cut = drop_repeated_bytes(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 2048 token ids."""
    return pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
