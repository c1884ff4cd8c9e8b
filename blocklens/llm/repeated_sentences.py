"""Remove passages that other documents hold already, sentence by sentence.

Around every sentence two short runs of consecutive sentences are hashed: the one that
begins with it and the one that ends with it, each just long enough to hold a given
number of words.  A global count finds runs that occur more than once.  All but the
first occurrence are dropped, so a repeated passage stays in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm import arrays
from blocklens.llm.work import stored
from blocklens.session import table_path

ENDS = np.zeros(256, bool)
ENDS[list(b".!?")] = True

# First code points inside and after the scripts that write words without blanks: Thai to
# Burmese, Khmer, kana, Chinese characters and half-width kana.
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x3040, 0x3100, 0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x32400])
WIDE_ENDS = [ord(c) for c in "。｡．！？"]


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where characters begin or end that count as words, and which bytes begin a full-width sentence end."""
    at, stops = np.flatnonzero(data >= 0xE0), np.zeros(len(data), bool)
    if not len(at):
        return at, stops
    size = np.where(data[at] >= 0xF0, 4, 3)
    code = data[at].astype(np.int64) & np.where(size == 4, 0x07, 0x0F)
    for i in (1, 2):
        code = code << 6 | data[at + i] & 0x3F
    code = np.where(size == 4, code << 6 | data[at + size - 1] & 0x3F, code)
    stop = np.isin(code, WIDE_ENDS)
    stops[at[stop]] = True
    alone = stop | (np.searchsorted(UNSPACED, code, "right") % 2 == 1)
    return np.concatenate([at[alone], (at + size)[alone]]), stops


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word starts and ends, and for every sentence its text, first word and the word after its last.

    A sentence ends with a word that ends in a full stop, exclamation or question mark,
    full-width ones too, with a line, or with the text.  In scripts without blanks between
    words every character counts as a word.
    """
    borders, stops = unspaced(data)
    starts, ends = arrays.spans(~arrays.SPACE[data], np.concatenate([offsets, borders]))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(arrays.per_text(starts, offsets)))
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    last = np.ones(len(starts), bool)
    stop = stops[starts]
    last[:-1] = ENDS[data[ends[:-1] - 1]] | (stop[:-1] & ~stop[1:]) | (lines[starts[1:]] > lines[ends[:-1]]) | (text[1:] != text[:-1])
    after = np.flatnonzero(last) + 1
    first = np.concatenate([[0], after[:-1]]).astype(np.int64)[: len(after)]
    return starts, ends, text[first] if len(first) else text, first, after


def runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Distinct runs of sentences: text, hash, first and last sentence (from 0 in the text), and whether the text has the run before."""
    data = arrays.LOWER[data]
    starts, ends, text, first, after = sentences(data, offsets)
    n = len(first)
    words = arrays.span_hash(arrays.running_hash(data), starts, ends)
    running = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * arrays.powers(arrays.BASE, len(words))[: len(words)], out=running[1:])
    all_ = np.arange(n)
    until = np.searchsorted(after, first + min_words)  # the sentence that completes a run from here
    since = np.searchsorted(first, after - min_words, "right") - 1  # the sentence from which a run reaches here
    pairs = np.concatenate([np.stack([all_, until], 1)[until < n], np.stack([since, all_], 1)[since >= 0]])
    pairs = np.unique(pairs[text[pairs[:, 0]] == text[pairs[:, 1]]], axis=0) if len(pairs) else pairs
    a, b = pairs[:, 0], pairs[:, 1]
    value = arrays.span_hash(running, first[a], after[b]) if len(a) else np.zeros(0, np.uint64)
    key = arrays.mixed(value + text[a].astype(np.uint64) * np.uint64(arrays.BASE)) if len(a) else value
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(a), bool)
    again[order[1:]] = key[order][1:] == key[order][:-1]
    base = np.searchsorted(text, text[a]) if len(a) else a
    return text[a] if len(a) else a, value, a - base, b - base, again


def sentence_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per run of sentences of every whole text: doc_id, run (a hash), first, last, again."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            for low, high in arrays.slices(offsets):
                text, value, first, last, again = runs(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], min_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + low)), pa.array(value.view(np.int64)), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(again)],
                    ["doc_id", "run", "first", "last", "again"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, run long, first int, last int, again boolean")


def drop_repeated_sentences(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """The documents that lose sentences, with what is left of their texts.

    A sentence goes if it lies in a run of at least ``min_words`` words that an earlier
    document has, or the same document further up; documents are ordered by doc_id.
    Characters of scripts without blanks, such as Chinese, count as words.
    Letter case (A to Z) and the white space between words don't count.  Shorter texts,
    null texts and rows without an id are left alone; rows that share an id count as
    one document and don't lose sentences to each other.

    Columns: doc_id, n_sentences, n_removed, copied_from (the earlier documents), text.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = sentence_runs(known, min_words)
    counted = found.groupBy("run").agg(F.min("doc_id").alias("source"), F.count(F.lit(1)).alias("n"))
    repeated = stored(counted.where("n > 1").select("run", "source"), "repeated-runs")
    later = found.join(repeated, "run").where("again or doc_id > source")
    lost = stored(later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"), F.collect_set("source").alias("copied_from")), "repeated-spans")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                raw = np.frombuffer(text.as_py().encode(), np.uint8)
                starts, _, _, first, after = sentences(raw, np.array([0, len(raw)]))
                steps = np.zeros(len(first) + 1, np.int64)
                np.add.at(steps, [s["first"] for s in spans.as_py()], 1)
                np.add.at(steps, [s["last"] + 1 for s in spans.as_py()], -1)
                gone = np.cumsum(steps)[:-1] > 0
                cuts = np.append(starts[first], len(raw))
                cuts[0] = 0
                keep = np.repeat(~gone, np.diff(cuts))
                rows.append((len(first), int(gone.sum()), raw[keep].tobytes().decode()))
            if rows:
                n, removed, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), batch.column(3), pa.array(texts, pa.string())], ["doc_id", "n_sentences", "n_removed", "copied_from", "text"])

    both = known.join(lost, "doc_id").select("doc_id", "text", "spans", "copied_from")
    return both.mapInArrow(shorten, "doc_id long, n_sentences long, n_removed long, copied_from array<long>, text string")


def document_repeated_sentences(spark: SparkSession, location: str) -> DataFrame:
    """Documents of the documents table that repeat passages of earlier ones."""
    return drop_repeated_sentences(spark.read.parquet(table_path(location, "documents")))
