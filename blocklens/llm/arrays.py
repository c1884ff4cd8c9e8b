"""Words, lines and hashes of many texts at once, as numpy arrays.

A batch of texts is one array of UTF-8 bytes and the offsets where its texts begin.
Every function works on whole arrays; no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blocklens.llm.work import worker_state

SLICE_BYTES = 500_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n + 1 offsets; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes; a longer text is a range of its own."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, min(high, n)
        low = min(high, n)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, none of which crosses a text's border."""
    n = len(inside)
    border = np.zeros(n + 1, bool)
    border[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | border[1:n]
    last[:-1] &= ~inside[1:] | border[1:n]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """n + 1 offsets into ``starts``: where each text's spans begin."""
    return np.searchsorted(starts, offsets)


def powers(base: int, n: int) -> np.ndarray:
    """At least n powers of ``base`` modulo 2^64."""
    size = max(SLICE_BYTES, 1 << int(n).bit_length())

    def build() -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return worker_state(("powers", base, size), build)


def running_hash(data: np.ndarray) -> np.ndarray:
    """n + 1 running sums from which ``span_hash`` takes the hash of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))[: len(data)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal bytes wherever they stand."""
    value = (running[ends] - running[starts]) * powers(INVERSE, len(running))[starts]
    return mixed(value + (ends - starts).astype(np.uint64))


def window_hash(values: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive values (over text borders too)."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(BASE) + values[i : i + n]
    return mixed(out)


def inner_windows(counts: np.ndarray, size: int) -> np.ndarray:
    """First places of the windows of ``size`` items that lie within one text, from the texts' item counts."""
    starts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    full = np.maximum(counts - size + 1, 0)
    shift = np.repeat(starts - (np.cumsum(full) - full), full)
    return np.arange(int(full.sum())) + shift
