"""Token counts, token files and packed sequences against the tokenizers library."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest
from rows import TEXTS, by_id, documents
from tokenizers import Tokenizer

from blocklens.llm import packing, token_counts, token_files
from blocklens.llm.encoding import Encoder
from blocklens.session import work_location

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def library_ids(spec: str, text: str | None) -> list[int]:
    return Tokenizer.from_str(spec).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_encoder_equals_library(name):
    spec = token_counts.read_tokenizer(name)
    odd = ["  a", "a ", "a \n b", "\n\n a", "don't I'LL 's", "İstanbul ŉ", "¼ ½a ²", "a b", "tab\tb", "12345 6", "ª º ß ẞ", "é é"]
    texts = TEXTS[:18] + odd
    assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(spec).encode(texts)] == [library_ids(spec, t) for t in texts]


def test_counts(spark):
    spec = token_counts.read_tokenizer(BYTES)
    got = by_id(token_counts.count_tokens(documents(spark), spec, limit=100))
    for i, text in enumerate(TEXTS):
        n = len(library_ids(spec, text))
        assert tuple(got[i * 7]) == (i * 7, len((text or "").encode()), n, n > 100)
    assert token_counts.count_tokens(documents(spark, []), spec).count() == 0


def test_token_files_round_trip(spark):
    spec, path = token_counts.read_tokenizer(WORDS), work_location(spark, "test-tokens")
    token_files.write_token_files(documents(spark), path, spec, end_id=1)
    got = by_id(token_files.token_digests(token_files.read_token_files(spark, path)))
    start = 0
    for i, text in sorted((i * 7 % 1000, t) for i, t in enumerate(TEXTS)):
        ids = np.array([*library_ids(spec, text), 1], "<u4")
        assert tuple(got[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing(spark):
    spec, capacity = token_counts.read_tokenizer(WORDS), 256
    rows = packing.pack_documents(documents(spark), spec, 0, capacity).collect()
    whole = {i * 7 % 1000: np.array([*library_ids(spec, t), 0], "<u4") for i, t in enumerate(TEXTS)}
    for r in rows:
        part = whole[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == r["piece"] * capacity and len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
    assert sum(r["length"] for r in rows) == sum(map(len, whole.values()))
    check_places(rows, capacity)


def check_places(rows, capacity):
    end = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(end.values()) <= capacity
    return len(end)


def test_groups_exchange_until_nothing_is_saved(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 900)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    rows = packing.pack(pieces, 100, per_group=60).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(900))
    used, bound = check_places(rows, 100), packing.fewest_bins(lengths, 100)
    assert bound >= math.ceil(lengths.sum() / 100) and used <= 1.02 * bound


def test_bound_never_exceeds_a_packing():
    random = np.random.default_rng(2)
    for _ in range(60):
        lengths = random.integers(1, 31, random.integers(1, 40))
        assert packing.fewest_bins(lengths, 30) <= packing.best_fit_decreasing(lengths, 30).max() + 1
    assert packing.fewest_bins(np.full(7, 16), 30) == 7
