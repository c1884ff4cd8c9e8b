"""The corpus pipeline, stage by stage, on a small corpus with junk, copies and benchmark passages."""

from __future__ import annotations

import re

import corpus_pipeline
from tokenizers import Tokenizer

from blocklens.llm.token_counts import read_tokenizer
from blocklens.session import table_path


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_stages_in_order(spark, tiny):
    docs = spark.read.parquet(table_path(tiny, "documents"))
    good = {r["doc_id"] for r in spark.read.parquet(table_path(tiny, "labels")).where("quality = 1").collect()}
    benchmark = [words(r["text"], r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") for r in spark.read.parquet(table_path(tiny, "benchmark")).collect()]
    windows = {tuple(item[i : i + 10]) for item in benchmark if item for i in range(max(1, len(item) - 9))}
    sizes = {len(w) for w in windows}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = corpus_pipeline.stored(stage(spark, docs, tiny), f"test-{name}")
        assert out.columns == docs.columns
        after = {r["doc_id"]: r["text"] for r in out.collect()}
        assert after and set(after) <= set(before)
        if name == "quality":
            assert len(before) > len(after) and len(good & set(after)) >= 0.95 * len(good)
        elif name == "near_duplicates":
            # Every text that goes has a near copy with a smaller id; exact copies never stay.
            kept = [" ".join(words(t)) for t in after.values() if words(t)]
            assert len(kept) == len(set(kept)) and len(before) > len(after)
        elif name == "repeated_text":
            assert set(after) == set(before) and all(len(after[i] or "") <= len(before[i] or "") for i in after)
        else:
            for text in after.values():
                found = words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
                assert not any(tuple(found[i : i + n]) in windows for n in sizes for i in range(len(found) - n + 1))
        docs, before = out, after
    tokenizer = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, tiny).collect()
    assert {r["doc_id"] for r in rows} == set(before)
    assert sum(r["length"] for r in rows) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in before.values())
