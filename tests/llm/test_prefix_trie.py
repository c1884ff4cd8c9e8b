"""The conversation prefix trie against one built of Python dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from blocklens.llm.prefix_trie import SlotTable, prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
        ends[tuple(turns)].append(conv)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"")
        if node:
            children[node[:-1]].append(node)
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


# Chat turns made up for the test.
OPENINGS = [[("system", "Be brief.")], [("system", "Be brief."), ("user", "¿Qué tal?")], []]


def made_up(seed: int) -> dict[int, list[tuple]]:
    pick = random.Random(seed)
    return {c: pick.choice(OPENINGS) + [(pick.choice(["user", ""]), pick.choice(["yes", "no", "", "why?"])) for _ in range(pick.randint(0, 4))] for c in pick.sample(range(500), 60)}


@pytest.mark.parametrize("shard_rows", [2, 500_000])
def test_equals_plain_trie(spark, shard_rows):
    conversations = made_up(1) | {900: [("user", "again")] * 30, 901: [("user", "again")] * 31}
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, COLUMNS).repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids, shard_rows).collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_odd_rows(spark):
    # Equal turn numbers are ordered by role and text; rows without an id are left out.
    turns = spark.createDataFrame([(1, 0, "b", "x", None), (1, 0, "a", "y", None), (1, 0, "a", "y", None), (None, 0, "a", "y", None)], COLUMNS)
    assert sorted(map(tuple, prefix_trie(turns).collect()), key=str) == sorted(plain_trie({1: [("a", "y"), ("a", "y"), ("b", "x")]}), key=str)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_slots_are_minimal_and_perfect():
    keys = np.random.default_rng(3).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    keys[0, :50] = 7
    table = SlotTable(*np.concatenate([keys, keys], axis=1))
    assert sorted(table.slots(*keys)) == list(range(5000))
    assert (table.slots(keys[0], keys[1] + np.uint64(1)) == -1).all()
    assert len(SlotTable(keys[0, :0], keys[1, :0])) == 0
