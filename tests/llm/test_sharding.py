"""Shards of equal size: whole contents, dense slots, and the fewest bytes moved."""

from __future__ import annotations

import itertools

import numpy as np
from rows import TEXTS, documents, prose

from blocklens.llm.sharding import cheapest_transfers, deal_blocks, reshard
from blocklens.session import work_location


def table(spark, rows, files=3):
    path = work_location(spark, "test-shards")
    rows.repartition(files).write.parquet(path)
    return spark.read.parquet(path)


def contents(rows):
    return sorted((tuple(r[c] for c in ("doc_id", "text", "kept", "n_words")) for r in rows), key=str)


def test_whole_table_in_even_shards(spark):
    texts = TEXTS[:19] + [prose(i, 5 + i % 90) for i in range(400)]
    docs = table(spark, documents(spark, texts).unionByName(documents(spark, [None, "again", "again"])))
    rows = reshard(docs, work_location(spark, "shards"), 5).collect()
    assert contents(rows) == contents(docs.collect())
    sizes = np.zeros(5, int)
    for shard in range(5):
        mine = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
        sizes[shard] = sum(len((r["text"] or "").encode()) + 16 for r in mine)
    assert sizes.max() - sizes.min() < 100


def test_even_shards_are_left_alone(spark):
    path = work_location(spark, "shards")
    first = reshard(table(spark, documents(spark, [prose(i, 40) for i in range(300)])), path, 4)
    again = work_location(spark, "shards")
    rows = reshard(spark.read.parquet(path), again, 4, held="shard", slack=0.02)
    assert {(r["doc_id"], r["shard"]) for r in rows.collect()} == {(r["doc_id"], r["shard"]) for r in first.collect()}
    assert spark.read.schema("doc_id long").parquet(again).count() == 0


def test_empty_table(spark):
    assert reshard(table(spark, documents(spark, [])), work_location(spark, "shards"), 4).count() == 0


def test_transfers_cost_the_least():
    random = np.random.default_rng(4)
    for _ in range(40):
        held, cost = random.integers(0, 4, 3), random.integers(0, 5, (3, 3))
        room = np.bincount(random.integers(0, 3, held.sum()), minlength=3)
        sent = cheapest_transfers(held, room, cost)
        assert (sent >= 0).all() and (sent.sum(1) == held).all() and (sent.sum(0) == room).all()
        units, places = np.repeat(np.arange(3), held), np.repeat(np.arange(3), room)
        least = min((cost[units, list(p)].sum() for p in set(itertools.permutations(places.tolist()))), default=0) if len(units) < 8 else None
        assert least is None or (sent * cost).sum() == least


def test_few_bytes_move():
    random = np.random.default_rng(5)
    size, old = random.integers(20, 2000, 9000), np.sort(random.integers(0, 6, 9000))
    new = deal_blocks(old, size, 8)
    load, even = np.bincount(new, size, 8), size.sum() / 8
    assert load.max() - load.min() < 100
    fewest = size.sum() - np.minimum(np.bincount(old, size, 8), even).sum()
    assert size[new != old].sum() < fewest + 1000
    # One block larger than an even share stays alone, the others share the rest.
    load = np.bincount(deal_blocks(np.zeros(50, int), np.array([10_000] + [10] * 49), 4), minlength=4)
    assert sorted(load.tolist()) == [1, 16, 16, 17]
