"""Fill-in-middle texts against regular expressions and an exact round trip."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F
from rows import TEXTS, by_id, documents

from blocklens.llm.fill_in_middle import Borders, fill_in_middle, restored

UNITS = re.compile("[A-Za-z]+|[^A-Za-z]")


def plain_version(doc_id: int, text: str) -> tuple:
    units = UNITS.findall(text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version(spark):
    texts = [*TEXTS, "a <M> b", "<P", "P> <S", "😀é漢字 x"] * 3
    got = by_id(fill_in_middle(documents(spark, texts)))
    assert {r["form"] for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        assert tuple(got[i * 7 % 1000])[1:] == plain_version(i * 7 % 1000, text or "")


def test_texts_come_back(spark):
    out = fill_in_middle(documents(spark), seed=5, changed=100, suffix_first=50)
    got = by_id(out.select("doc_id", restored(F.col("text"), F.col("form")).alias("text")))
    assert [got[i * 7]["text"] for i in range(len(TEXTS))] == [t or "" for t in TEXTS]
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "one two three")] * 2 + [(4, "one two three")], "doc_id long, text string")
    first, second = fill_in_middle(rows).where("doc_id is null").collect()
    assert first == second


def test_every_container_finds_borders():
    pick = random.Random(6)
    parts = ["a" * 300, "é", " ", "." * 9000, "ab " * 30_000, "漢字", "word, " * 2000]
    seen = set()
    for _ in range(60):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 8)))
        units, borders = UNITS.findall(text), Borders(text.encode())
        seen |= {type(c).__name__ for c in borders.containers}
        assert len(borders) == len(units)
        for k in (0, len(units), pick.randint(0, len(units))):
            assert borders.after(k) == len("".join(units[:k]).encode())
    assert seen == {"Places", "Runs", "Bits"}
