"""Count how much conversations share: a trie over the sequences of their first turns.

Every distinct sequence of first turns is a node.  Digests chained over the turns of a
conversation name its nodes, so texts move once.  Tasks then take conversations in
shards: a minimal perfect hash gives the distinct digests of a shard dense slots, counts
are scattered into flat arrays by slot, and sums over subtrees run through an array of
parent slots, deepest nodes first.  Shards that know the same node add up their parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blocklens.llm.arrays import mixed
from blocklens.llm.work import stored

SHARD_ROWS = 500_000
PATH_COLUMNS = "conv_id long, depth long, hi long, lo long, parent_hi long, parent_lo long, bytes long, last boolean"
PART_COLUMNS = "hi long, lo long, parent_hi long, parent_lo long, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


class SlotTable:
    """A minimal perfect hash: distinct 128-bit keys to the slots 0 to n - 1.

    Each level hashes the keys left over into twice as many places; those alone in
    their place stay there.  A slot is the number of taken places before it.
    """

    def __init__(self, hi: np.ndarray, lo: np.ndarray) -> None:
        order = np.lexsort((lo, hi))
        hi, lo = hi[order], lo[order]
        first = np.ones(len(hi), bool)
        first[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
        self.hi, self.lo = hi[first], lo[first]
        self.levels: list[np.ndarray] = []
        self.before = [0]
        left_hi, left_lo = self.hi, self.lo
        while len(left_hi):
            place = self._places(left_hi, left_lo, len(self.levels), 2 * len(left_hi))
            alone = np.bincount(place, minlength=2 * len(left_hi)) == 1
            self.levels.append(np.cumsum(alone) * alone)
            self.before.append(self.before[-1] + int(alone.sum()))
            left_hi, left_lo = left_hi[~alone[place]], left_lo[~alone[place]]
        slots = self._find(self.hi, self.lo)
        self.hi[slots], self.lo[slots] = self.hi.copy(), self.lo.copy()

    def __len__(self) -> int:
        return len(self.hi)

    @staticmethod
    def _places(hi: np.ndarray, lo: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(hi ^ mixed(lo + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    def _find(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        out, rest = np.full(len(hi), -1), np.arange(len(hi))
        for level, ranks in enumerate(self.levels):
            rank = ranks[self._places(hi[rest], lo[rest], level, len(ranks))]
            out[rest[rank > 0]] = rank[rank > 0] - 1 + self.before[level]
            rest = rest[rank == 0]
        return out

    def slots(self, hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
        """The slot of each key, compared with the key that owns it; -1 for an unknown key."""
        out = self._find(hi, lo)
        if len(self):
            out[(self.hi[out] != hi) | (self.lo[out] != lo)] = -1
        return out


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, from 0: the node they lead to.

    ``hi`` and ``lo`` are a digest of these turns, ``parent_hi`` and ``parent_lo`` that of
    all but the last one, whose text has ``bytes``; ``last`` marks the whole conversation.
    """

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None  # conversation, depth, digest, earlier digest and size of the row that isn't sent yet
        for batch in batches:
            rows = []
            for conv, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or conv != now[0]:
                    rows += [] if now is None else [(*now, True)]
                    now = (conv, 0, bytes(16), bytes(16), 0)
                if is_turn:
                    rows.append((*now, False))
                    role, text = role.encode(), text.encode()
                    now = (conv, now[1] + 1, blake2b(b"%b%d %b%b" % (now[2], len(role), role, text), digest_size=16).digest(), now[2], len(text))
            yield path_rows(rows)
        if now is not None:
            yield path_rows([(*now, True)])

    def path_rows(rows: list[tuple]) -> pa.RecordBatch:
        conv, depth, digest, parent, size, last = zip(*rows) if rows else ((),) * 6
        words = [pa.array(np.frombuffer(b"".join(d), "<i8")[i::2]) for d in (digest, parent) for i in (0, 1)]
        columns = [pa.array(conv, pa.int64()), pa.array(depth, pa.int64()), *words, pa.array(size, pa.int64()), pa.array(last, pa.bool_())]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PATH_COLUMNS.split(", ")])

    empty = F.lit("")
    rows = turns.select("conv_id", F.lit(True).alias("is_turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"), "turn")
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id", F.lit(False).alias("is_turn"), empty.alias("role"), empty.alias("text"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    order = ["conv_id", "is_turn", "turn", "role", "text"]
    dealt = rows.where(F.col("conv_id").isNotNull()).repartition("conv_id").sortWithinPartitions(*order)
    return dealt.select("conv_id", "is_turn", "role", "text").mapInArrow(chain, PATH_COLUMNS)


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Runs of whole conversations, or parts of one that is longer than ``most`` rows, and whether the last one goes on."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= most:
            table = pa.Table.from_batches(held)
            convs = table["conv_id"].to_numpy()
            cut = int(np.flatnonzero(convs != convs[-1])[-1]) + 1 if convs[0] != convs[-1] else 0
            yield (table.slice(0, cut), False) if cut else (table, True)
            held = table.slice(cut).to_batches() if cut else []
    if held:
        yield pa.Table.from_batches(held), False


def _parts(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """What the conversations of each shard add to every node on their paths.

    Rows come by conversation, deepest first.  Each node is ``owned`` by its smallest
    member, which alone counts it as a child or leaf; the others save its text.
    """
    carried = (None, False, 0, 0)  # a conversation that goes on: was its last node owned, and its leaves and savings so far
    for table, goes_on in _shards(batches, most):
        conv, depth, size = (table[c].to_numpy() for c in ("conv_id", "depth", "bytes"))
        owned, leaf = (table[c].to_numpy(zero_copy_only=False) for c in ("owned", "leaf"))
        hi, lo, *above = (table[c].to_numpy().view(np.uint64) for c in ("hi", "lo", "parent_hi", "parent_lo"))
        nodes = SlotTable(hi, lo)
        slot, n = nodes.slots(hi, lo), len(nodes)

        same = np.concatenate([[conv[0] == carried[0]], conv[1:] == conv[:-1]])
        below = same & np.concatenate([[carried[1]], owned[:-1]])
        leaves, saved = leaf.astype(np.int64), np.where(owned, 0, size)
        if same[0]:
            leaves[0] += carried[2]
            saved[0] += carried[3]
        carried = (conv[-1], owned[-1], int(leaves.sum()), int(saved.sum())) if goes_on else (None, False, 0, 0)

        def scattered(values: np.ndarray) -> np.ndarray:
            out = np.zeros(n, np.int64)
            np.add.at(out, slot, values)
            return out

        def by_slot(values: np.ndarray) -> np.ndarray:
            out = np.zeros(n, np.int64)
            out[slot] = values.view(np.int64)
            return out

        counts, children, leaves, saved = scattered(np.ones(len(slot), np.int64)), scattered(below), scattered(leaves), scattered(saved)
        level, parent, least = by_slot(depth), by_slot(np.where(depth > 0, nodes.slots(*above), -1)), np.full(n, np.iinfo(np.int64).max)
        np.minimum.at(least, slot, conv)
        order = np.argsort(-level, kind="stable")
        for these in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
            these = these[parent[these] >= 0]
            np.add.at(leaves, parent[these], leaves[these])
            np.add.at(saved, parent[these], saved[these])

        values = [nodes.hi.view(np.int64), nodes.lo.view(np.int64), *map(by_slot, above), level, least, counts, children, leaves, saved]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in values], [c.split()[0] for c in PART_COLUMNS.split(", ")])


def member_digests(ends: DataFrame) -> DataFrame:
    """hi, lo and the SHA-256 of the ids of the conversations that end at a node, ascending and comma-joined.

    Ids are joined to long strings in ranges first, as many may end at one node.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hi, lo, conv = (c.to_numpy() for c in batch.columns)
            cuts = np.concatenate([[0], np.flatnonzero((hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])) + 1, [len(hi)]])
            texts = [",".join(map(str, conv[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
            at = pa.array(cuts[:-1])
            yield pa.RecordBatch.from_arrays([*(c.take(at) for c in batch.columns), pa.array(texts, pa.string())], ["hi", "lo", "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def found(rows: list[tuple]) -> pa.RecordBatch:
            hi, lo, text = zip(*rows) if rows else ((),) * 3
            return pa.RecordBatch.from_arrays([pa.array(hi, pa.int64()), pa.array(lo, pa.int64()), pa.array(text, pa.string())], ["hi", "lo", "ends_sha256"])

        for batch in batches:
            rows = []
            for hi, lo, ids in zip(*(batch.column(c).to_pylist() for c in (0, 1, 3))):
                if (hi, lo) == node:
                    state.update(b"," + ids.encode())
                else:
                    rows += [] if node is None else [(*node, state.hexdigest())]
                    node, state = (hi, lo), sha256(ids.encode())
            yield found(rows)
        if node is not None:
            yield found([(*node, state.hexdigest())])

    key = ["hi", "lo", "conv_id"]
    joined = ends.select(*key).repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(runs, "hi long, lo long, conv_id long, ids string")
    return joined.repartition("hi", "lo").sortWithinPartitions(*key).mapInArrow(digest, "hi long, lo long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of conversations.

    Turns are ordered by ``turn``, null first, then role and text; a null role or text is
    an empty one.  Repeated rows are turns of their own.  Rows without a ``conv_id`` belong
    to no conversation.  ``ids`` may name conversations that have no turns.  Other columns
    are ignored, and no conversations give no rows.

    Columns: conv_id (the smallest member), depth (number of turns), parent_conv_id,
    n_convs (conversations that begin with these turns), n_children, n_leaves (nodes
    without children at or below this one), saved_tokens (text bytes that repeat at or
    below this node, at one token a byte), ends_sha256 (of the ids of the conversations
    that hold nothing else, ascending and comma-joined).
    """
    paths = stored(conversation_paths(turns, ids), "paths")
    owners = paths.groupBy("hi", "lo").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.every("last").alias("leaf"))
    marked = paths.join(owners.select("conv_id", "depth", "leaf"), ["conv_id", "depth"], "left")
    rows = marked.select("conv_id", "depth", "hi", "lo", "parent_hi", "parent_lo", "bytes", F.col("leaf").isNotNull().alias("owned"), F.coalesce("leaf", F.lit(False)).alias("leaf"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    parts = dealt.mapInArrow(lambda batches: _parts(batches, shard_rows), PART_COLUMNS)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = stored(parts.groupBy("hi", "lo").agg(F.first("parent_hi").alias("parent_hi"), F.first("parent_lo").alias("parent_lo"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums), "nodes")
    above = nodes.select(F.col("hi").alias("parent_hi"), F.col("lo").alias("parent_lo"), F.col("conv_id").alias("parent_conv_id"))
    digests = member_digests(paths.where("last"))
    out = nodes.join(above, ["parent_hi", "parent_lo"], "left").join(digests, ["hi", "lo"], "left")
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return out.select("conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
