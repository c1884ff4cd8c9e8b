"""Bring a table of documents into shards of equal size while moving as few bytes as possible.

The table's present files are its old shards.  Their rows form blocks, runs of
consecutive rows of one file.  A minimum-cost flow from the old shards to the room in the
new ones says how many bytes each sends to each; blocks are dealt accordingly and move
whole.  Only files with blocks that move are written again, by the tasks that read them:
no text is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.session import table_path, work_location

BLOCKS_PER_SHARD = 1000
ROW_BYTES = 16


def cheapest_transfers(held: np.ndarray, room: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Bytes to send from each source to each target, at the least total cost.

    Both totals are equal.  Each step sends what it can along the cheapest path that is
    left, which may also take back earlier transfers.
    """
    sources, targets = len(held), len(room)
    sent = np.zeros((sources, targets), np.int64)
    held, room = held.astype(np.int64), room.astype(np.int64)
    while held.any():
        far = np.where(held > 0, 0, np.inf)
        via_source, via_target = np.full(sources, -1), np.full(targets, -1)
        near = np.full(targets, np.inf)
        while True:
            there = far[:, None] + cost
            best = there.min(axis=0)
            closer = best < near
            near[closer], via_target[closer] = best[closer], there.argmin(axis=0)[closer]
            back = np.where(sent > 0, near[None, :] - cost, np.inf)
            best = back.min(axis=1)
            closer = best < far
            if not closer.any():
                break
            far[closer], via_source[closer] = best[closer], back.argmin(axis=1)[closer]
        end = target = int(np.where(room > 0, near, np.inf).argmin())
        path = []
        while target >= 0:
            source = int(via_target[target])
            path.append((source, target, int(via_source[source])))
            target = int(via_source[source])
        amount = min(int(held[source]), int(room[end]), *(int(sent[s, back]) for s, _, back in path if back >= 0))
        for s, t, taken_back in path:
            sent[s, t] += amount
            if taken_back >= 0:
                sent[s, taken_back] -= amount
        held[source] -= amount
        room[end] -= amount
    return sent


def even_room(held: np.ndarray, total: int, slack: float) -> np.ndarray:
    """Bytes that each shard shall hold, ``total`` in all: an even share, or up to ``slack`` of it more or less where that saves moves."""
    even = np.diff(np.arange(len(held) + 1) * total // len(held))
    room = np.clip(held, np.ceil(even * (1 - slack)), np.floor(even * (1 + slack))).astype(np.int64)
    # Shards with the most space to their even share make up for the difference.
    lacking = total - int(room.sum())
    for i in np.argsort(np.sign(lacking) * (room - even), kind="stable"):
        change = int(np.clip(even[i] - room[i], min(lacking, 0), max(lacking, 0)))
        room[i] += change
        lacking -= change
    return room


def deal_blocks(home: np.ndarray, size: np.ndarray, shards: int, slack: float = 0.0) -> np.ndarray:
    """The new shard of each block, given its bytes and its old shard.

    Old shards 0 to ``shards`` - 1 live on, other numbers have to be emptied.  A block
    larger than an even share gets a shard for itself.
    """
    home = np.where((home >= 0) & (home < shards), home, shards)
    out, order = np.full(len(size), -1), np.argsort(-size, kind="stable")
    free, rest, present = np.ones(shards, bool), int(size.sum()), np.bincount(home, size, shards + 1)
    for i in order:
        if free.sum() < 2 or size[i] * free.sum() <= rest:
            break
        old = home[i]
        out[i] = old if old < shards and free[old] else np.where(free, present[:shards], np.inf).argmin()
        free[out[i]], rest = False, rest - int(size[i])
    left = order[out[order] < 0]
    held, room = np.bincount(home[left], size[left], shards + 1).astype(np.int64), np.zeros(shards, np.int64)
    room[free] = even_room(held[:shards][free], rest, slack)
    cost = np.ones((shards + 1, shards), np.int64)
    np.fill_diagonal(cost, 0)
    sent = cheapest_transfers(held, room, cost)

    stay, load = np.append(np.diag(sent), 0), np.zeros(shards, np.int64)
    for i in left:
        if size[i] <= stay[home[i]]:
            out[i] = home[i]
            stay[home[i]] -= size[i]
            load[out[i]] += size[i]
    # The others go where the flow sends them, largest first; the last few go where there is space.
    for i in left[out[left] < 0]:
        space = room - load
        out[i] = np.where((sent[home[i]] > 0) & (space >= size[i]), space + room.max(), space).argmax()
        load[out[i]] += size[i]
    return out


def plan_shards(docs: DataFrame, shards: int, held: str | None = None, slack: float = 0.0) -> pd.DataFrame:
    """One row per block: its file, number, first row in the file, old and new shard, and first slot there.

    A file and a block have a row each at most: about ``BLOCKS_PER_SHARD`` blocks per
    shard and one more per file, whatever the number of documents.
    """
    rows = docs.select(*_place(docs), _size().alias("size"), (F.col(held) if held else F.lit(None)).cast("long").alias("old"))
    every = -(-docs.count() // (BLOCKS_PER_SHARD * shards)) or 1
    found = rows.groupBy("file", F.floor(F.col("row") / every).alias("block")).agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.min("row").alias("first"), F.first("old").alias("old"))
    blocks = found.toPandas().sort_values(["file", "block"], ignore_index=True)
    if held is None:
        # The largest files live on, as this leaves the most bytes where they are.
        files = blocks.groupby("file")["size"].sum().sort_index().sort_values(ascending=False, kind="stable")
        blocks["old"] = blocks["file"].map({f: i for i, f in enumerate(files.index)})
    blocks["old"] = blocks["old"].fillna(-1).astype("int64")
    blocks["shard"] = deal_blocks(blocks["old"].to_numpy(), blocks["size"].to_numpy(), shards, slack)
    blocks["start"] = blocks.groupby("shard")["n"].cumsum() - blocks["n"]
    return blocks.assign(every=every, moves=(blocks["old"] != blocks["shard"]).groupby(blocks["file"]).transform("any"))


def _place(docs: DataFrame) -> list[Column]:
    """File and row of a document, which Spark knows for tables read from files."""
    about = docs.metadataColumn("_metadata")
    return [about["file_path"].alias("file"), about["row_index"].alias("row")]


def _size() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES


def reshard(docs: DataFrame, path: str, shards: int, held: str | None = None, slack: float = 0.0) -> DataFrame:
    """Deal documents to ``shards`` shards of near equal size; returns them with ``shard`` and ``slot``.

    ``docs`` must be read straight from Parquet files.  These are the old shards, or
    ``held`` names a column with each file's shard number, as in a table that this
    function wrote.  Files with rows that move are written to ``path``, partitioned by
    shard; others are read where they are.  With a ``slack`` of 0.01 old shards may stay 1 %
    larger or smaller than the rest.

    A document counts with the bytes of its text (null: none) and 16 more.  Slots number
    the rows of a shard from 0.  Repeated rows are documents of their own; ids may be null
    or repeated.  Earlier columns shard and slot are replaced.  An empty table gives no rows.
    """
    spark, plan = docs.sparkSession, plan_shards(docs, shards, held, slack)
    if plan.empty:
        return docs.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    every, columns = int(plan["every"][0]), [c for c in docs.columns if c not in ("shard", "slot")]
    places = spark.createDataFrame(plan[["file", "block", "first", "start", "shard", "moves"]], "file string, block long, first long, start long, shard int, moves boolean")
    file, row = _place(docs)
    rows = docs.select(*columns, file, row).withColumn("block", F.floor(F.col("row") / every))
    dealt = rows.join(F.broadcast(places), ["file", "block"]).withColumn("slot", F.col("start") + F.col("row") - F.col("first"))
    dealt.where("moves").select(*columns, "shard", "slot").write.partitionBy("shard").parquet(path)
    written = spark.read.schema(dealt.select(*columns, "slot", "shard").schema).parquet(path).select(*columns, "shard", "slot")
    return written if plan["moves"].all() else written.unionByName(dealt.where(~F.col("moves")).select(*columns, "shard", "slot"))


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write the documents table in 40 shards of equal size and return what a reader finds in them."""
    placed = reshard(spark.read.parquet(table_path(location, "documents")), work_location(spark, "shards"), 40)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", _size().alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
