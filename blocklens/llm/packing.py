"""Pack documents into as few fixed-length sequences as possible, with proof.

Pieces of documents are dealt into groups and packed by best-fit decreasing.  Bounds
from dual feasible functions tell how many sequences a group needs at least; a group that
meets its bound with all but one sequence full gives up that one alone.  Other groups
give up half their pieces: the emptiest sequences, and small pieces that can fill gaps.
What is given up is dealt and packed again, in half as many groups, until one is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.llm.encoding import Encoder, text_groups
from blocklens.llm.token_counts import read_tokenizer
from blocklens.llm.work import stored, worker_state
from blocklens.session import table_path

PIECES_PER_GROUP = 50_000


def document_pieces(docs: DataFrame, spec: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than ``capacity``.

    A null text counts as an empty one and gives a piece of one id.  Columns: doc_id,
    piece (from 0), start, length, ids_crc32.
    """
    tables = docs.sparkSession.sparkContext.broadcast(spec)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_state(("token ids", hash(tables.value)), lambda: Encoder(tables.value))
        end, size = np.array([end_id], "<u4").tobytes(), capacity * 4
        for batch in batches:
            rows: list[tuple] = []
            low = 0
            for group in text_groups(batch.column(1)):
                for i, ids in enumerate(encoder.encode(group), low):
                    ids += end
                    rows.extend((i, at // size, at // 4, min(size, len(ids) - at) // 4, zlib.crc32(ids[at : at + size])) for at in range(0, len(ids), size))
                low += len(group)
            if rows:
                at, piece, start, length, crc = map(np.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that still has room."""
    out = np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    levels, bins = 0, 0  # bit r of levels: some bin has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fit = levels >> size
        if fit:
            free = size + (fit & -fit).bit_length() - 1
            chosen = room[free].pop()
            if not room[free]:
                levels ^= 1 << free
        else:
            free, chosen, bins = capacity, bins, bins + 1
        left = free - size
        if left:
            room[left].append(chosen)
            levels |= 1 << left
        out[i] = chosen
    return out


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs.

    A dual feasible function changes lengths so that what fits a bin still does; the
    changed total over the capacity is then a bound.  Two families are tried: one
    drops small items and counts large ones as whole bins, the other rounds lengths
    to multiples of 1/k of a bin.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    sizes = np.arange(capacity + 1)
    total, number = np.cumsum(counts * sizes), np.cumsum(counts)
    best = -(-int(total[-1]) // capacity)
    small = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - small]
    best = max(best, int((large + -(-(total[capacity - small] - total[small - 1]) // capacity)).max()))
    for k in range(1, 101):
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (capacity * k)))
    return best


def pack(pieces: DataFrame, capacity: int, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Add sequence_id and offset to pieces of 1 to ``capacity`` ids.

    Groups hold about ``per_group`` pieces whatever the size of the corpus, so no task
    sees more.  Each round packs what the groups of the last one gave up, at most half of
    it, and keeps the earlier packing of a group that it can't improve.
    """

    def given_up(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Whether each sequence of a group shall be packed again with those of other groups."""
        used, pieces = np.bincount(bins, lengths), np.bincount(bins)
        if len(used) == fewest_bins(lengths, capacity) and (used < capacity).sum() < 2:
            return used < capacity
        order = np.argsort(used - pieces * (capacity / 10), kind="stable")
        out = np.zeros(len(used), bool)
        out[order[np.cumsum(pieces[order]) <= len(lengths) / 2]] = True
        return out

    def fill(table: pa.Table) -> pa.Table:
        lengths, earlier = table["length"].to_numpy(), table["sequence_id"].to_numpy()
        bins = best_fit_decreasing(lengths, capacity)
        if earlier[0] >= 0:
            before = np.unique(earlier, return_inverse=True)[1]
            bins = bins if bins.max() <= before.max() else before
        order = np.argsort(bins, kind="stable")
        table, lengths, bins = table.take(pa.array(order)), lengths[order], bins[order]
        begins = np.cumsum(lengths) - lengths
        first = np.searchsorted(bins, bins)
        number = (int(table["turn"][0].as_py()) << 56) + (int(table["group"][0].as_py()) << 28)
        new = {"sequence_id": number + bins, "offset": begins - begins[first], "open": given_up(lengths, bins)[bins] & (not table["last"][0].as_py())}
        for name, values in new.items():
            table = table.set_column(table.column_names.index(name), name, pa.array(values))
        return table

    columns = pieces.columns
    rest = pieces.withColumns({"sequence_id": F.lit(-1).cast("long"), "offset": F.lit(0).cast("long"), "open": F.lit(True)})
    done, turn, n = None, 0, rest.count()
    while n:
        groups = max(1, round(n / per_group))
        # Pieces of one sequence stay together, so that an earlier packing can be kept.
        key = F.when(F.col("sequence_id") >= 0, F.xxhash64("sequence_id")).otherwise(F.xxhash64(*columns))
        dealt = rest.withColumns({"turn": F.lit(turn).cast("long"), "group": F.pmod(key, F.lit(groups)), "last": F.lit(groups == 1)})
        packed = stored(dealt.groupBy("group").applyInArrow(fill, dealt.schema), "packing")
        final = packed.where(~F.col("open"))
        done = final if done is None else done.unionByName(final)
        rest, turn = packed.where("open"), turn + 1
        n = rest.count()
    done = rest if done is None else done
    return done.select(*columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, spec: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document with its place in a sequence of ``capacity`` ids.

    Only documents longer than a sequence are cut.  Columns: doc_id, piece, start,
    length, ids_crc32, sequence_id, offset.  Repeated rows are packed each; an empty
    table gives no rows.
    """
    return pack(stored(document_pieces(docs, spec, end_id, capacity), "pieces"), capacity)


def document_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Pack the documents table into sequences of 2048 ids."""
    return pack_documents(spark.read.parquet(table_path(location, "documents")), read_tokenizer("word_bpe_49k.json"))
