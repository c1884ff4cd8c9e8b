"""Find groups of near-duplicate documents with SuperMinHash signatures.

Every shingle of a document ranks all slots of the signature in an order of its own,
and a slot keeps the lowest value it gets.  The ranks of one shingle are correlated,
which makes the share of equal slots a better estimate of similarity than independent
hashes, and a document is done as soon as no later rank can lower a slot.

Documents that agree in a band of slots are candidates.  In each band's bucket the
members are first compared with one pivot, not with each other, on their full shingle
sets; links join them into components, which settles large groups of copies.  In the
buckets that still hold several components, members of different ones are compared in
blocks of bounded size, and only links that join components leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm import arrays
from blocklens.llm.work import stored
from blocklens.operators.graph import connected_components
from blocklens.session import table_path

SLOTS = 128
ROWS_PER_BAND = 4
RANK_BITS = np.uint64(48)
BLOCK_ROWS = 500


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` lower-cased words: the text of each and its hash, ordered by text.

    A text with fewer words has its whole word sequence as one shingle.
    """
    data = arrays.LOWER[data]
    starts, ends = arrays.spans(~arrays.SPACE[data], offsets)
    bounds = arrays.per_text(starts, offsets)
    counts = np.diff(bounds)
    words = arrays.span_hash(arrays.running_hash(data), starts, ends)
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    windows = arrays.inner_windows(counts, size)
    text, value = [text_of_word[windows]], [arrays.window_hash(words, size)[windows]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            text.append(short)
            value.append(arrays.window_hash(words, n)[bounds[short]])
    text, value = np.concatenate(text), np.concatenate(value)
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def super_minhash(text: np.ndarray, value: np.ndarray, n: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures of n texts from their distinct shingles; ``slots`` is a power of two.

    The value a shingle gives to the slot it ranks j-th is j and a random fraction.
    Texts whose slots are all below j + 1 after rank j drop out.
    """
    out = np.full(n * slots, np.iinfo(np.uint64).max, np.uint64)
    first, step = arrays.mixed(value ^ np.uint64(0xA5A5A5A5)), arrays.mixed(value + np.uint64(77)) | np.uint64(1)
    for j in range(slots):
        if not len(text):
            break
        slot = (first + np.uint64(j) * step) & np.uint64(slots - 1)
        fraction = arrays.mixed(value + np.uint64((j + 1) * arrays.BASE % (1 << 64))) >> (np.uint64(64) - RANK_BITS)
        np.minimum.at(out, text * slots + slot.astype(np.int64), (np.uint64(j) << RANK_BITS) | fraction)
        waiting = out.reshape(n, slots).max(axis=1) >= np.uint64(j + 1) << RANK_BITS
        left = waiting[text]
        text, value, first, step = text[left], value[left], first[left], step[left]
    return out.reshape(n, slots)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the shingle set, and the keys of the signature's bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            for a, b in arrays.slices(offsets):
                text, value = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], size)
                counts = np.bincount(text, minlength=b - a)
                keys = []
                for salt in (1, 2):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mixed(value * np.uint64(2 * salt + 1)))])
                    ends = np.cumsum(counts)
                    keys.append(pa.array((sums[ends] - sums[ends - counts]).view(np.int64)))
                bands = super_minhash(text, value, b - a).reshape(-1, ROWS_PER_BAND)
                key = np.zeros(len(bands), np.uint64)
                for i in range(ROWS_PER_BAND):
                    key = arrays.mixed(key * np.uint64(arrays.BASE) + bands[:, i])
                key = arrays.mixed(key + np.arange(len(bands), dtype=np.uint64) % np.uint64(SLOTS // ROWS_PER_BAND)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * (SLOTS // ROWS_PER_BAND), pa.int32()), pa.array(key))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(counts, pa.int64()), *keys, lists], ["doc_id", "n_shingles", "k1", "k2", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, k1 long, k2 long, bands array<long>")


def _similar(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b, text_a, text_b) whose full shingle sets overlap by ``percent`` of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [arrays.text_bytes(batch.column(i)) for i in (2, 3)]
            total = sides[0][1] + sides[1][1]
            for low, high in arrays.slices(total):
                found, sizes = [], 0
                for data, offsets in sides:
                    text, value = shingles(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], size)
                    found.append((text, value))
                    sizes = sizes + np.bincount(text, minlength=high - low)
                text, value = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((value, text))
                text, value = text[order], value[order]
                both = np.bincount(text[1:][(text[1:] == text[:-1]) & (value[1:] == value[:-1])], minlength=high - low)
                alike = pa.array((100 * both >= percent * (sizes - both)) & (both > 0))
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(low, high - low).filter(alike) for i in (0, 1)], ["a", "b"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _blocks(members: DataFrame, rows: int) -> DataFrame:
    """Deal the buckets with several components into blocks in which all their pairs meet.

    A bucket's members are those of its smallest component and the others, each cut into
    chunks of about ``rows``.  Chunks of others meet all chunks; those of the smallest
    component, which may be a huge group of copies, only meet others.
    """
    counts = members.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("high"))
    split = members.join(stored(counts.where("main < high").select("bucket", "main"), "open-buckets"), "bucket").withColumn("own", F.col("component") == F.col("main"))
    sizes = split.groupBy("bucket").agg(*(F.greatest(F.ceil(F.count_if(c) / rows), F.lit(1)).cast("int").alias(n) for n, c in (("mains", F.col("own")), ("others", ~F.col("own")))))
    dealt = split.join(stored(sizes, "block-counts"), "bucket")
    at = F.pmod(F.xxhash64("a"), F.when(F.col("own"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    with_main = F.transform(numbers("mains"), lambda i: F.struct(F.lit(True).alias("main"), i.alias("i"), at.alias("j")))
    among = F.when(F.col("others") > 1, F.transform(numbers("others"), lambda k: F.struct(F.lit(False).alias("main"), F.least(k, at).alias("i"), F.greatest(k, at).alias("j"))))
    places = F.when(F.col("own"), F.transform(numbers("others"), lambda j: F.struct(F.lit(True).alias("main"), at.alias("i"), j.alias("j")))).otherwise(
        F.concat(with_main, F.coalesce(among, F.array().cast("array<struct<main:boolean,i:int,j:int>>")))
    )
    return dealt.select("a", "component", F.explode(places).alias("place"), "bucket").select("a", "component", F.xxhash64("bucket", "place").alias("block"))


def _joining_links(blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between components, from all pairs of each block (block, a, component, text)."""

    def compare(table: pa.Table) -> pa.Table:
        ids, group = table["a"].to_numpy(), np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        data, offsets = arrays.text_bytes(table["text"].combine_chunks())
        text, value = shingles(data, offsets, size)
        value = np.unique(value, return_inverse=True)[1]
        sizes = np.bincount(text, minlength=len(ids))
        ends, found = np.cumsum(sizes), []
        has = np.zeros(len(value) + 1, bool)
        for i in range(len(ids) - 1):
            if (group[i + 1 :] == group[i]).all():
                continue
            own = value[ends[i] - sizes[i] : ends[i]]
            has[own] = True
            both = np.add.reduceat(has[value[ends[i] :]], ends[i:-1] - ends[i], dtype=np.int64)
            has[own] = False
            alike = 100 * both >= percent * (sizes[i] + sizes[i + 1 :] - both)
            for j in np.flatnonzero(alike & (group[i + 1 :] != group[i])) + i + 1:
                if group[j] != group[i]:
                    found.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([int(a) for a, _ in found], pa.int64()), "b": pa.array([int(b) for _, b in found], pa.int64())})

    return blocks.select("block", "a", "component", "text").groupBy("block").applyInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 75, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The component of every document under links of at least ``percent`` similarity.

    Similarity is the share of common shingles (``size`` lower-cased words) in the union
    of two sets.  Texts without words, and null texts, have an empty set and link with
    nothing.  Documents with equal sets are one class, represented by its smallest id,
    so that copies are never paired.  A row without an id has no component; rows that
    share an id count as one document.  Other columns are ignored.

    Columns: doc_id, n_shingles, component_id (the smallest id in the component), kept
    (true for that document).
    """
    texts = docs.select(F.col("doc_id").alias("a"), "text").where(F.col("doc_id").isNotNull())
    signed = stored(_signatures(docs, size), "signatures")
    full = signed.where("n_shingles > 0 and doc_id is not null")
    classes = stored(full.groupBy("k1", "k2").agg(F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands")), "shingle-sets")
    rows = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("class_id").alias("b")).where("n > 1").select("bucket", "b")
    members = stored(rows.join(shared, "bucket").select("bucket", F.col("class_id").alias("a"), "b"), "buckets")
    pairs = stored(members.where("a != b").select("a", "b").distinct(), "pairs")
    both = pairs.join(texts.withColumnRenamed("text", "text_a"), "a").join(texts.select(F.col("a").alias("b"), F.col("text").alias("text_b")), "b")
    links = stored(_similar(both, size, percent), "links")

    def labelled(edges: DataFrame) -> DataFrame:
        return stored(connected_components(edges).select(F.col("node").alias("a"), F.col("component").alias("joined")), "components")

    labels = labelled(links)
    members = members.join(labels, "a", "left").select("bucket", "a", F.coalesce("joined", "a").alias("component"))
    more = stored(_joining_links(_blocks(stored(members, "members"), block_rows).join(texts, "a"), size, percent), "more-links")
    if not more.isEmpty():
        labels = labelled(more.unionByName(labels.select("a", F.col("joined").alias("b"))))
    found = signed.join(classes.select("k1", "k2", "class_id"), ["k1", "k2"], "left").join(labels.withColumnRenamed("a", "class_id"), "class_id", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("joined", "class_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without the near duplicates of a document with a smaller id."""
    dropped = near_duplicate_groups(docs, size, percent).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(spark.read.parquet(table_path(location, "documents")))
