"""Documents made up for the tests: ordinary, copied, changed, junk and odd ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "river stone paper morning window garden letter silver market bridge winter music answer forest candle island mirror story".split()


def prose(seed: int, words: int) -> str:
    """Sentences of random words; the same seed gives the same text."""
    pick = random.Random(seed)
    out = []
    while words > 0:
        n = min(words, pick.randint(4, 12))
        sentence = " ".join(pick.choice(WORDS) + str(pick.randint(0, 99)) for _ in range(n))
        out.append(sentence.capitalize() + ".")
        words -= n
    return " ".join(out)


def changed(text: str, every: int) -> str:
    words = text.split()
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(words))


PASSAGE = prose(900, 70)

TEXTS: list[str | None] = [
    prose(1, 300),
    prose(2, 120),
    prose(1, 300),  # an exact copy
    changed(prose(1, 300), 60),  # a near copy
    changed(prose(1, 300), 7),  # too different
    prose(3, 60) + "\n" + PASSAGE + "\n" + prose(4, 60),
    prose(5, 60) + "\n" + PASSAGE + "\n" + prose(6, 60),
    None,
    "",
    " \n\t ",
    "one",
    "One two\tTHREE",
    "one two three",
    "line of text\nline of text\n\nline of text",
    "a b c a b c a b c",
    "Überraschung für die Straße – naïve café",
    "漢字 と かな 漢字 と かな",
    "x<|endoftext|>y  z \n\n end ",
    "junk### words*** here$$$ " * 40,
    prose(7, 6000),  # a very long text
    "w " * 3000,
]


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    """Rows with ids out of order, over several partitions, with columns named like results."""
    texts = TEXTS if texts is None else texts
    rows = [(i * 7 % 1000, t, "kept?", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(3)


def by_id(df: DataFrame) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
