"""Near duplicates, repeated text and repeated sentences against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from rows import PASSAGE, TEXTS, by_id, changed, documents, prose

from blocklens.llm import near_duplicates, repeated_sentences, suffix_merge

WORD = re.compile("[^\x20\x09-\x0d]+")


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest connected id of each document, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = set(zip(*(words[k:] for k in range(5)))) if len(words) >= 5 else {tuple(words)} - {()}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_duplicates(spark):
    chain = prose(50, 400)
    texts = [*TEXTS, chain]
    for k in range(1, 6):  # each close to the one before, the last far from the first
        words = texts[-1].split()
        texts.append(" ".join("new%d" % k if 70 * (k - 1) + 3 < i < 70 * (k - 1) + 40 else w for i, w in enumerate(words)))
    texts += [changed(prose(60, 200), n) for n in range(90, 130)]  # a large group of near copies
    got = by_id(near_duplicates.near_duplicate_groups(documents(spark, texts), block_rows=3))
    want = components({i * 7 % 1000: t for i, t in enumerate(texts)})
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    left = near_duplicates.drop_near_duplicates(documents(spark, texts))
    assert left.columns == documents(spark).columns and {r["doc_id"] for r in left.collect()} == {i for i, (_, c) in want.items() if i == c}


def test_signature_estimates_similarity():
    values = np.random.default_rng(4).integers(0, 2**63, 600).astype(np.uint64)
    text = np.repeat([0, 1], 400)
    signed = near_duplicates.super_minhash(text, np.concatenate([values[:400], values[200:]]), 2)
    assert abs((signed[0] == signed[1]).mean() - 1 / 3) < 0.13
    one = near_duplicates.super_minhash(np.zeros(1, int), values[:1], 1)
    assert (one < np.iinfo(np.uint64).max).all()


def expected_cut(texts: dict[int, str | None]) -> dict[int, bytes]:
    size, first, gone = 50, {}, {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        for s in range(len(raw) - size + 1):
            first.setdefault(raw[s : s + size], i)
    for i, text in texts.items():
        raw = (text or "").encode()
        mask = bytearray(len(raw))
        for s in range(len(raw) - size + 1):
            if first[raw[s : s + size]] < i:
                mask[s : s + size] = b"\1" * size
        gone[i] = bytes(mask)
    return gone


def random_copies(seed: int) -> list[str | None]:
    """Texts glued together from shared parts, so that repeats meet, overlap and nest."""
    pick = random.Random(seed)
    letters = "ab" if seed % 3 == 0 else "abcdefg é\n"
    parts = ["".join(pick.choice(letters) for _ in range(n)) for n in (30, 49, 50, 51, 60, 120, 400)]
    return ["".join(pick.choice(parts)[pick.randrange(30) :] for _ in range(pick.randrange(6))) or None for _ in range(30)]


def test_repeated_bytes(spark):
    for texts in (TEXTS, random_copies(3), random_copies(4)):
        ids = {i * 7 % 1000: t for i, t in enumerate(texts)}
        want, got = expected_cut(ids), by_id(suffix_merge.repeated_bytes(documents(spark, texts)))
        for i, mask in want.items():
            raw = (ids[i] or "").encode()
            assert [(s["start"], s["end"]) for s in got[i]["removed"]] == [m.span() for m in re.finditer(b"\1+", mask)]
            assert bytes(got[i]["kept"]) == bytes(c for c, m in zip(raw, mask) if not m) and got[i]["n_bytes"] == len(raw)


def test_repeated_bytes_keep_other_columns(spark):
    left = by_id(suffix_merge.drop_repeated_bytes(documents(spark)))
    assert left[49]["text"] is None and left[0]["text"] == TEXTS[0] and left[14]["text"] == "" and left[0]["kept"] == "kept?"
    assert suffix_merge.drop_repeated_bytes(documents(spark, [])).count() == 0


def test_merge_never_looks_at_known_prefixes():
    pick = random.Random(5)
    rows = [sorted({("x" * pick.randrange(60)).ljust(79, pick.choice("abc")).encode() + b"1" for _ in range(20)}) for _ in range(7)]
    common = [[0, *(next((k for k in range(80) if a[k] != b[k]), 80) // 8 for a, b in zip(r, r[1:]))] for r in rows]
    order, shared = suffix_merge.merge_runs(rows, common)
    left = [iter(r) for r in rows]
    merged = [next(left[r]) for r in order]
    assert merged == sorted(x for r in rows for x in r)
    assert shared[1:] == [next((k for k in range(80) if a[k] != b[k]), 80) // 8 for a, b in zip(merged, merged[1:])]


def test_repeated_sentences(spark):
    got = by_id(repeated_sentences.drop_repeated_sentences(documents(spark)))
    assert PASSAGE not in got[42]["text"] and got[42]["copied_from"] == [35]
    assert got[42]["text"].replace("\n", " ").split() == (prose(5, 60) + " " + prose(6, 60)).split()
    assert got[14]["text"] == "" and got[14]["n_removed"] == got[14]["n_sentences"]
    assert 0 not in got and 35 not in got and 7 not in got and 70 not in got
    assert repeated_sentences.drop_repeated_sentences(documents(spark, [])).count() == 0


def test_repeated_sentences_without_blanks(spark):
    pick = random.Random(8)
    # Random characters, made up for the test.
    text = lambda first, last, n: "".join("".join(chr(pick.randint(first, last)) for _ in range(12)) + "。！？"[i % 3] for i in range(n))
    for script in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x20000, 0x2A6DF)):
        passage, (a, b, c, d) = text(*script, 4), (text(*script, 3) for _ in range(4))
        got = by_id(repeated_sentences.drop_repeated_sentences(documents(spark, [a + passage + b, c + passage + d])))
        assert {i: (r["text"], r["n_sentences"], r["n_removed"]) for i, r in got.items()} == {7: (c + d, 10, 4)}
