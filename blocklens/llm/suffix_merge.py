"""Remove text that documents with smaller ids hold already, byte by byte.

A byte goes if a string of MATCH bytes around it also stands in an earlier document.
Finding such strings means sorting the suffixes of all texts, of which most are unique
after a few bytes.  The sort is therefore built like a distributed string merge sort:

1.  Every string of MATCH bytes is represented by an anchor inside it, its prefix of
    PREFIX bytes with the lowest hash, so that about one suffix in fourteen takes part.
2.  Sorted runs of prefix fingerprints are exchanged.  A suffix whose prefix no other
    document has can match nothing and is dropped.
3.  The rest are sorted within packs of documents, front-coded and exchanged.  Suffixes
    with equal prefixes meet in one task, where a loser tree merges the runs.  The tree
    knows how many bytes each candidate shares with the last suffix that left it, and
    compares only what comes after them.
4.  Each pack is told which of its suffixes an earlier document has, and cuts its texts.

Packs send each distinct suffix once, so that many copies of a passage cost the merge no
more than one per pack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm import arrays
from blocklens.llm.work import stored
from blocklens.session import table_path

MATCH, PREFIX = 50, 24
BEFORE = MATCH - PREFIX  # the most bytes of a string before its anchor
WIDTH = 80  # bytes after and before an anchor, their numbers, and padding
UNIT = 8  # common prefixes are counted in units of so many bytes
PACK_BYTES = 2_000_000
BUCKET_BYTES = 4_000_000
PLACE_BITS = np.uint64(32)
EARLIER = np.uint32(1 << 31)


def _packed(values: np.ndarray) -> bytes:
    """Compress an array by its byte planes: of sorted numbers, the leading bytes hardly change."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(blob: bytes, kind: str, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(blob, n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).reshape(n)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The anchors of all strings of MATCH bytes: fingerprint, place, first and last string that begins there for it."""
    n = len(data) - MATCH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    places = np.arange(len(data) - PREFIX + 1)
    prints = arrays.span_hash(arrays.running_hash(data), places, places + PREFIX)
    low = prints >> PLACE_BITS << PLACE_BITS | places.astype(np.uint64)
    span = 1
    while 2 * span <= BEFORE + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = BEFORE + 1 - span
    low = np.minimum(low[: len(low) - rest], low[rest:])
    place = (low & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    long = np.diff(offsets) >= MATCH
    steps = np.zeros(n + 1, np.int8)
    steps[offsets[:-1][long]] += 1
    steps[offsets[1:][long] - MATCH + 1] -= 1
    valid = np.cumsum(steps[:-1], dtype=np.int8) > 0
    change = np.ones(n + 1, bool)
    change[1:-1] = (place[1:] != place[:-1]) | (valid[1:] != valid[:-1])
    first, last = np.flatnonzero(valid & change[:-1]), np.flatnonzero(valid & change[1:])
    # Anchors have low hashes, so these are mixed again to spread them evenly over buckets.
    # 48 bits tell prefixes apart; a chance match only sends a suffix in vain.
    return arrays.mixed(prints[place[first]]) >> np.uint64(16) << np.uint64(16), place[first], first, last


class Pack:
    """The documents of a pack and their anchors."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.batch = batch
        ids, texts = (batch.column(batch.schema.get_field_index(c)) for c in ("doc_id", "text"))
        self.data, self.offsets = arrays.text_bytes(texts)
        known = np.asarray(ids.is_valid())
        self.ids = np.asarray(ids.fill_null(0), np.int64)
        parts = []
        for a, b in arrays.slices(self.offsets):
            prints, *where = anchors(self.data[self.offsets[a] : self.offsets[b]], self.offsets[a : b + 1] - self.offsets[a])
            parts.append((prints, *(w + self.offsets[a] for w in where)))
        self.prints, self.place, self.first, self.last = map(np.concatenate, zip(*parts))
        self.text = np.searchsorted(self.offsets, self.place, "right") - 1
        self._keep(known[self.text])
        self.distinct, self.which = np.unique(self.prints, return_inverse=True)

    def _keep(self, chosen: np.ndarray) -> None:
        for name in ("prints", "place", "first", "last", "text"):
            setattr(self, name, getattr(self, name)[chosen])

    def fingerprints(self) -> np.ndarray:
        """Sorted fingerprints; one that several documents of the pack have is listed twice."""
        pairs = np.unique(self.which * np.int64(len(self.ids)) + self.text)
        texts = np.bincount(pairs // len(self.ids), minlength=len(self.distinct))
        return np.repeat(self.distinct, np.minimum(texts, 2))

    def sort(self, shared: np.ndarray, bits: int) -> None:
        """Keep anchors with shared fingerprints; sort their suffixes by bucket and content, equal ones once."""
        self._keep(shared[self.which])
        padded = np.concatenate([self.data, np.zeros(MATCH, np.uint8)])
        rows = np.ones((len(self.place), WIDTH), np.uint8)
        after, before = self.last + MATCH - self.place, self.place - self.first
        for column, width, begin, length in ((0, MATCH, self.place, after), (MATCH, BEFORE, self.first, before)):
            part = sliding_window_view(padded, width)[begin]
            part[np.arange(width) >= length[:, None]] = 0
            rows[:, column : column + width] = part
            rows[:, MATCH + BEFORE + (column > 0)] = length + 1
        bucket = self.prints >> np.uint64(64 - bits)
        order = np.argsort(rows.view(f"S{WIDTH}").reshape(-1), kind="stable")
        order = order[np.argsort(bucket[order], kind="stable")]
        rows = rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        self.item = np.zeros(len(rows), np.int64)
        self.item[order] = np.cumsum(new) - 1
        self.rows, self.bucket = rows[new], bucket[order][new]
        self.owner = np.minimum.reduceat(self.ids[self.text[order]], np.flatnonzero(new)) if len(rows) else np.zeros(0, np.int64)

    def removed(self, answers: np.ndarray) -> np.ndarray:
        """Which bytes go, from the answer to each distinct suffix."""
        steps = np.zeros(len(self.data) + 1, np.int32)
        answer = answers[self.item]
        whole = (answer >= EARLIER) | (self.ids[self.text] > self.owner[self.item])
        np.add.at(steps, self.first[whole], 1)
        np.add.at(steps, self.last[whole] + MATCH, -1)
        for i in range(BEFORE + 1):
            some = self.first[~whole & ((answer >> np.uint32(i)) & 1).astype(bool)] + i
            np.add.at(steps, some, 1)
            np.add.at(steps, some + MATCH, -1)
        return np.cumsum(steps[:-1]) > 0


def front_coded(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """For each sorted row the bytes it shares with the one before it, and all other bytes."""
    common = np.zeros(len(rows), np.uint8)
    common[1:] = (rows[1:] != rows[:-1]).argmax(axis=1)
    return common, rows[np.arange(WIDTH) >= common[:, None]].tobytes()


def restored(common: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The rows behind ``front_coded``."""
    rows = np.zeros((len(common), WIDTH), np.uint8)
    own = np.arange(WIDTH) >= common[:, None]
    rows[own] = rest
    source = np.arange(len(common))
    for c in range(int(common.max(initial=0))):
        rows[:, c] = rows[np.maximum.accumulate(np.where(own[:, c], source, 0)), c]
    return rows


def merge_runs(runs: list[list[bytes]], common: list[list[int]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs with a loser tree that skips known common prefixes.

    ``common`` tells how many units each string shares with the one before it in its
    run.  Returns, in sorted order, the run of each string and the units it shares with
    the string before it in the result.

    ``known[r]`` is what run r's next string shares with the last result.  Of two
    strings, the one that shares more is smaller; only on a tie are they compared, from
    there on.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    known = [0 if r < len(runs) and runs[r] else -1 for r in range(size)]
    current = [runs[r][0] if known[r] == 0 else b"" for r in range(size)]
    at, losers, units = [0] * size, [0] * size, WIDTH // UNIT

    def play(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser between two runs."""
        h = known[a]
        if h != known[b]:
            return (a, b) if h > known[b] else (b, a)
        if h < 0:
            return a, b
        x, y = current[a], current[b]
        while h < units:
            p, q = x[h * UNIT : h * UNIT + UNIT], y[h * UNIT : h * UNIT + UNIT]
            if p != q:
                if p > q:
                    a, b = b, a
                break
            h += 1
        known[b] = h
        return a, b

    winners = list(range(size))
    node = size
    while len(winners) > 1:
        node //= 2
        played = [play(winners[i], winners[i + 1]) for i in range(0, len(winners), 2)]
        losers[node : 2 * node] = [b for _, b in played]
        winners = [a for a, _ in played]
    r, order, shared = winners[0], [], []
    while known[r] >= 0:
        order.append(r)
        shared.append(known[r])
        at[r] += 1
        if at[r] < len(runs[r]):
            current[r], known[r] = runs[r][at[r]], common[r][at[r]]
        else:
            known[r] = -1
        node = (r + size) >> 1
        while node:
            other = losers[node]
            if known[other] > known[r]:
                losers[node], r = r, other
            elif known[other] == known[r]:
                r, losers[node] = play(r, other)
            node >>= 1
    return order, shared


def _common_strings(rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each suffix with its surroundings, which strings a smaller document has in other ones.

    Equal strings have their anchor at the same place, so they are compared place by place.
    """
    after, before = rows[:, MATCH + BEFORE].astype(np.int64) - 1, rows[:, MATCH + BEFORE + 1].astype(np.int64) - 1
    values = np.zeros((len(rows), BEFORE + 1), np.uint64)
    for low in range(0, len(rows), 10_000):
        part = slice(low, low + 10_000)
        text = np.concatenate([rows[part, MATCH : MATCH + BEFORE], rows[part, :MATCH]], axis=1)
        inside = np.concatenate([np.arange(BEFORE) < before[part, None], np.arange(MATCH) < after[part, None]], axis=1)
        sizes = before[part] + after[part]
        places = arrays.inner_windows(sizes, MATCH)
        of = np.repeat(np.arange(len(sizes)), sizes - MATCH + 1)
        anchor = (np.cumsum(sizes) - sizes + before[part])[of]
        values[low + of, anchor - places] = arrays.span_hash(arrays.running_hash(text[inside]), places, places + MATCH)
    out = np.zeros(len(rows), np.uint32)
    for ahead in range(BEFORE + 1):
        has = np.flatnonzero(values[:, ahead])
        by = has[np.argsort(values[has, ahead], kind="stable")]
        if len(by):
            begin = np.concatenate([[True], values[by[1:], ahead] != values[by[:-1], ahead]])
            lowest = np.minimum.reduceat(owner[by], np.flatnonzero(begin))[np.cumsum(begin) - 1]
            out[by] |= (lowest < owner[by]).astype(np.uint32) << (before[by] - ahead).astype(np.uint32)
    return out


def answer_runs(rows: list[np.ndarray], common: list[np.ndarray], owners: list[np.ndarray]) -> list[np.ndarray]:
    """For each suffix of each run: EARLIER if a smaller document has it, else the strings around it that one has.

    Bit i stands for the string that begins i bytes after the first one.
    """
    names = [r.view(f"S{WIDTH}").reshape(-1).tolist() for r in rows]
    order, shared = merge_runs(names, [(c // UNIT).tolist() for c in common])
    del names
    to = np.argsort(np.array(order), kind="stable")  # the merged place of each suffix, run by run
    every, owner, shared = np.concatenate(rows), np.concatenate(owners), np.array(shared)
    merged, owned = np.empty_like(every), np.empty_like(owner)
    merged[to], owned[to] = every, owner
    first = np.flatnonzero(shared < WIDTH // UNIT)
    item = np.cumsum(shared < WIDTH // UNIT) - 1
    least, distinct = np.minimum.reduceat(owned, first), merged[first]
    # Different surroundings of one prefix may still have strings in common.
    group = np.cumsum(shared[first] * UNIT < PREFIX)
    mixed = np.flatnonzero(np.bincount(group)[group] > 1)
    masks = np.zeros(len(first), np.uint32)
    masks[mixed] = _common_strings(distinct[mixed], least[mixed])
    answers = np.where(owned > least[item], EARLIER, masks[item]).astype(np.uint32)[to]
    return np.split(answers, np.cumsum([len(r) for r in rows])[:-1])


def _packs(docs: DataFrame) -> DataFrame:
    """Documents in compressed packs of about PACK_BYTES of text: pack, size, rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index("text"))), 0)
            offsets = np.concatenate([[0], np.cumsum(np.asarray(sizes, np.int64))])
            for a, b in arrays.slices(offsets, PACK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([int(offsets[b] - offsets[a])]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["pack", "size", "rows"])
                number += 1

    return docs.mapInArrow(gather, "pack long, size long, rows binary")


def _opened(rows: pa.Scalar) -> Pack:
    table = pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks()
    return Pack(table.to_batches()[0])


def _pieces(values: pa.Scalar) -> list[dict]:
    return sorted(values.as_py() or [], key=lambda p: p["bucket"])


def _shared(pack: Pack, marks: pa.Scalar, bits: int) -> np.ndarray:
    """Which of the pack's distinct fingerprints other documents have."""
    sizes = np.unique(pack.distinct >> np.uint64(64 - bits), return_counts=True)[1]
    flags = [np.unpackbits(np.frombuffer(m["data"], np.uint8), count=n) for m, n in zip(_pieces(marks), sizes)]
    return np.concatenate([np.zeros(0, np.uint8), *flags]).astype(bool)


PIECE = "pack long, bucket long, n long, data binary"


def _with(packs: DataFrame, pieces: DataFrame, name: str) -> DataFrame:
    gathered = pieces.groupBy("pack").agg(F.collect_list(F.struct("bucket", "data")).alias(name))
    return packs.join(gathered, "pack", "left")


def cut_repeats(docs: DataFrame, finish: Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch], schema: str) -> DataFrame:
    """Find what earlier documents have and give it to ``finish``, pack by pack.

    ``finish`` gets a batch of documents, the bytes of their texts, the texts' offsets
    and, for every byte, whether it goes; it returns rows of ``schema``.  Null texts are
    empty.  Rows without an id neither lose text nor count as a source; rows that share
    an id don't take from each other.
    """
    packs = stored(_packs(docs), "packs")
    total = packs.agg(F.sum("size")).first()[0] or 0
    bits = max(6, (total // BUCKET_BYTES).bit_length())

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column(0), batch.column(1)):
                prints = _opened(rows).fingerprints()
                buckets, begins = np.unique(prints >> np.uint64(64 - bits), return_index=True)
                parts = np.split(prints, begins[1:]) if len(buckets) else []
                yield _rows(number, buckets, [len(p) for p in parts], [_packed(p) for p in parts])

    def compare(table: pa.Table) -> pa.Table:
        runs = [_unpacked(d.as_py(), "<u8", n.as_py()) for d, n in zip(table["data"], table["n"])]
        value, count = np.unique(np.concatenate(runs), return_counts=True)
        own = [np.unique(r) for r in runs]
        marks = [np.packbits(count[np.searchsorted(value, r)] > 1).tobytes() for r in own]
        return pa.table({"pack": table["pack"], "bucket": table["bucket"], "n": pa.array([len(r) for r in own], pa.int64()), "data": pa.array(marks, pa.binary())})

    prints = packs.select("pack", "rows").mapInArrow(fingerprints, PIECE)
    marks = stored(prints.groupBy("bucket").applyInArrow(compare, PIECE), "shared-prefixes")

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows, mark in zip(*batch.columns):
                pack = _opened(rows)
                pack.sort(_shared(pack, mark, bits), bits)
                buckets, begins = np.unique(pack.bucket, return_index=True)
                ends = [*begins[1:], len(pack.bucket)]
                data = []
                for a, b in zip(begins, ends):
                    common, rest = front_coded(pack.rows[a:b])
                    data.append(_run(common, rest, pack.owner[a:b]))
                yield _rows(number, buckets, [int(b - a) for a, b in zip(begins, ends)], data)

    def merge(table: pa.Table) -> pa.Table:
        rows, common, owners = zip(*(_read_run(d.as_py(), n.as_py()) for d, n in zip(table["data"], table["n"])))
        answers = [_packed(a) for a in answer_runs(list(rows), list(common), list(owners))]
        return pa.table({"pack": table["pack"], "bucket": table["bucket"], "n": table["n"], "data": pa.array(answers, pa.binary())})

    runs = _with(packs.select("pack", "rows"), marks, "marks").select("pack", "rows", "marks").mapInArrow(suffixes, PIECE)
    answers = stored(runs.groupBy("bucket").applyInArrow(merge, PIECE), "repeated-suffixes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, mark, answer in zip(*batch.columns):
                pack = _opened(rows)
                pack.sort(_shared(pack, mark, bits), bits)
                sizes = np.unique(pack.bucket, return_counts=True)[1].tolist()
                values = [_unpacked(a["data"], "<u4", n) for a, n in zip(_pieces(answer), sizes)]
                yield finish(pack.batch, pack.data, pack.offsets, pack.removed(np.concatenate([np.zeros(0, np.uint32), *values])))

    return _with(_with(packs.select("pack", "rows"), marks, "marks"), answers, "answers").select("rows", "marks", "answers").mapInArrow(cut, schema)


def _rows(number: pa.Scalar, buckets: np.ndarray, n: list[int], data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([number.as_py()] * len(n), pa.int64()), pa.array(buckets.astype(np.int64)), pa.array(n, pa.int64()), pa.array(data, pa.binary())],
        ["pack", "bucket", "n", "data"],
    )


def _run(common: np.ndarray, rest: bytes, owners: np.ndarray) -> bytes:
    """A front-coded run and the smallest document of each suffix, as one compressed string."""
    return pa.compress(common.tobytes() + owners.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() + rest, codec="zstd", asbytes=True)


def _read_run(blob: bytes, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(blob), "zstd").read(), np.uint8)
    common = raw[:n]
    owners = np.ascontiguousarray(raw[n : 9 * n].reshape(8, n).T).view("<i8").reshape(n)
    return restored(common, raw[9 * n :]), common, owners


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per document, the byte ranges that earlier documents have and what is left.

    Columns: doc_id, n_bytes, removed (ranges of start and end, in order), kept (the
    other bytes; a cut may fall within a character).  See ``cut_repeats`` for odd rows.
    """

    def report(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
        starts, ends = arrays.spans(gone, offsets)
        bounds = arrays.per_text(starts, offsets)
        base = np.repeat(offsets[:-1], np.diff(bounds))
        spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
        left = np.concatenate([[0], np.cumsum(~gone)])[offsets]
        kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone])])
        columns = [batch.column(batch.schema.get_field_index("doc_id")), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), kept.cast(pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    return cut_repeats(docs.select("doc_id", "text"), report, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without the text that earlier documents have; split characters go whole."""
    names = docs.columns

    def shorten(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.RecordBatch:
        place = batch.schema.get_field_index("text")
        texts = [data[a:b][~gone[a:b]].tobytes().decode(errors="ignore") if v else None for a, b, v in zip(offsets, offsets[1:], batch.column(place).is_valid().to_pylist())]
        return pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == place else c for i, c in enumerate(batch.columns)], names)

    return cut_repeats(docs, shorten, docs.schema)


def document_repeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """What the documents table loses to repeated text: sizes, spans and a digest of the rest."""
    found = repeated_bytes(spark.read.parquet(table_path(location, "documents")))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
