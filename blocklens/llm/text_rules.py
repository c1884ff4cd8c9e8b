"""Counts behind quality rules, for every whole text of a batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blocklens.llm import arrays
from blocklens.llm.arrays import SPACE

SYMBOLS = b"#*$%&|<>"

# What text_counts measures, in this order; all are numbers of things in one text.
COUNTS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # characters of # * $ % & | < >
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in three-word windows found twice or more
    "n_lines",  # lines with a word
    "n_upper",  # capital letters A to Z
    "n_digits",
    "n_marks",  # ASCII characters that are neither letters, digits nor white space
    "n_distinct_words",
    "n_repeated_words",  # words equal to the word before them
    "n_long_words",  # words of more than 20 bytes
)


def _members(*codes: int | range) -> np.ndarray:
    table = np.zeros(256, np.int8)
    for c in codes:
        table[list(c) if isinstance(c, range) else c] = 1
    return table


SYMBOL = _members(*SYMBOLS)
UPPER = _members(range(65, 91))
DIGIT = _members(range(48, 58))
MARK = _members(range(33, 48), range(58, 65), range(91, 97), range(123, 127))


def _repeats(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text holds the value more than once, and whether it is the first there."""
    key = arrays.mixed(value + text.astype(np.uint64) * np.uint64(arrays.BASE))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    many, later = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    many[order[1:]] = same
    many[order[:-1]] |= same
    return many, ~later


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with the numbers named in COUNTS."""
    n = len(offsets) - 1
    out = np.zeros((n, len(COUNTS)), np.int64)
    if not len(data):
        return out

    def total(inside: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    solid = ~SPACE[data]
    running = arrays.running_hash(data)
    starts, ends = arrays.spans(solid, offsets)
    bounds = arrays.per_text(starts, offsets)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(n), counts)
    words = arrays.span_hash(running, starts, ends)

    line_starts, line_ends = arrays.spans(data != 10, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    first_line = _repeats(line_text, arrays.span_hash(running, line_starts, line_ends))[1]

    windows = arrays.inner_windows(counts, 3)
    repeated = np.zeros(len(words), bool)
    if len(windows):
        many = windows[_repeats(text[windows], arrays.window_hash(words, 3)[windows])[0]]
        for i in range(3):
            repeated[many + i] = True
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text[flags], minlength=n)

    columns = (
        counts,
        total(solid & ((data & 0xC0) != 0x80)),
        total(SYMBOL[data]),
        np.bincount(line_text[~first_line], minlength=n),
        of_words(repeated),
        np.bincount(line_text, minlength=n),
        total(UPPER[data]),
        total(DIGIT[data]),
        total(MARK[data]),
        of_words(_repeats(text, words)[1]),
        of_words(again),
        of_words(ends - starts > 20),
    )
    return np.stack(columns, axis=1)


def document_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the numbers named in COUNTS for every row's whole text; a null text has none of anything."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.text_bytes(batch.column(1))
            parts = [text_counts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in arrays.slices(offsets)]
            if parts:
                values = np.concatenate(parts)
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(values[:, i]) for i in range(len(COUNTS)))], ["doc_id", *COUNTS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def shape(counts: np.ndarray) -> np.ndarray:
    """Scale-free measures of texts from their counts: shares and means, and the logarithm of the length."""
    c = {name: counts[:, i].astype(float) for i, name in enumerate(COUNTS)}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.stack(
        [
            np.log1p(c["n_words"]),
            chars / words,
            c["n_symbols"] / chars,
            c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words,
            words / lines,
            c["n_upper"] / chars,
            c["n_digits"] / chars,
            c["n_marks"] / chars,
            c["n_distinct_words"] / words ** 0.8,
            c["n_repeated_words"] / words,
            c["n_long_words"] / words,
        ],
        axis=1,
    )
