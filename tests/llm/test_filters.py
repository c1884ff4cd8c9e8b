"""Quality rules, the classifier, licences and benchmark passages."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from rows import TEXTS, by_id, documents, prose

from blocklens.llm import decontamination, license_scan, quality_classifier, quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")


def rule_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words, seen, repeated = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(inside)


def corpus(spark):
    """Good prose and junk (invented here), with labels for most of it."""
    random = np.random.default_rng(3)
    texts = [prose(i, 150) if i % 5 else " ".join(w + random.choice(["###", "$$$", "***"]) for w in prose(i, 150).split()) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400) if i % 3], "doc_id long, quality int")
    return docs, labels


def test_rule_counts(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    got = by_id(quality_rules.apply_quality_rules(documents(spark), none))
    for i, text in enumerate(TEXTS):
        row, want = got[i * 7 % 1000], rule_counts(text)
        assert tuple(row)[1:6] == want
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0]) and row["kept"] == (not row["base_failed"])


def test_forest_drops_unusual_documents(spark):
    docs, labels = corpus(spark)
    kept = {r["doc_id"] for r in quality_rules.apply_quality_rules(docs, labels).where("kept").collect()}
    good = {i for i in range(400) if i % 5}
    assert len(kept & good) >= 0.98 * len(good) and len(kept - good) <= 4


def test_forests_drop_capitals_and_digits(spark):
    docs, labels = corpus(spark)
    usual = prose(1000, 150)
    # Junk made up for the test, of usual word lengths and marks; no label has its like.
    junk = spark.createDataFrame([(1000, usual), (1001, usual.upper()), (1002, re.sub("[A-Za-z]", "7", usual))], "doc_id long, text string")
    got = by_id(quality_rules.apply_quality_rules(docs.union(junk), labels))
    assert [(got[i]["base_failed"], got[i]["kept"]) for i in (1000, 1001, 1002)] == [(False, True), (False, False), (False, False)]


def test_classifier_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    rows = quality_classifier.score_quality(docs, labels).collect()
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 400]
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 > 0) for r in held]) >= 0.95
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_held_out_labels_are_not_used(spark):
    docs, labels = corpus(spark)
    held = quality_classifier.held_out_fold()
    other = labels.selectExpr("doc_id", "quality").withColumn("quality", quality_classifier.F.when(held, 1 - quality_classifier.F.col("quality")).otherwise(quality_classifier.F.col("quality")))
    one, two = (by_id(quality_classifier.score_quality(docs, x)) for x in (labels, other))
    assert all(abs(one[i]["score"] - two[i]["score"]) < 1e-9 for i in one)


@pytest.mark.parametrize("broadcast_bytes", [100_000_000, -1])
def test_contamination(spark, monkeypatch, request, broadcast_bytes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold"))
    words = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [(1, " ".join(TEXTS[0].split()[20:45])), (2, "One, TWO three!"), (3, None), (4, "..."), (10, " ".join(TEXTS[0].split()[40:52])), (5, "naïve café"), (6, "never found")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: words.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    got = by_id(decontamination.find_contamination(documents(spark), benchmark))
    for i, text in enumerate(TEXTS):
        have, hit, found = split(text), set(), set()
        for item, passage in items:
            want = split(passage)
            n = min(10, len(want))
            windows = {tuple(want[k : k + n]) for k in range(len(want) - n + 1)} if n else set()
            for k in range(len(have) - n + 1):
                if tuple(have[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[i * 7 % 1000])[1:6] == (len(have), len(hit), len(found), digest, bool(hit))
    left = decontamination.drop_contaminated(documents(spark), benchmark)
    assert left.columns == documents(spark).columns and {r["doc_id"] for r in left.collect()} == {i for i, r in got.items() if not r["contaminated"]}
    assert not any(r["contaminated"] for r in decontamination.find_contamination(documents(spark), benchmark.limit(0)).collect())


def test_contamination_plan_has_no_python(spark):
    benchmark = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    plan = decontamination.find_contamination(spark.range(5).selectExpr("id as doc_id", "'x' as text"), benchmark)._jdf.queryExecution().executedPlan().toString()
    assert "Scan" in plan or "Range" in plan
    assert not re.search("Python|Pandas|Arrow", plan)


def test_licenses(spark):
    texts = {
        1: "Some text. Licensed under the Apache License, Version 2.0.\nMore text.",
        2: "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at\n\n http://www.apache.org/licenses/LICENSE-2.0",
        3: "Released under the MIT Licence\nand CC BY-NC 4.0 is not named as a notice",
        4: "We talked about the MIT License at length.",
        5: "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n1. Keep this.\nNeither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        6: None,
        7: "",
    }
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {i: r["licenses"] for i, r in got.items()} == {1: ["Apache-2.0"], 2: ["Apache-2.0"], 3: ["MIT"], 4: [], 5: ["BSD-3-Clause"], 6: [], 7: []}


GPL = """This program is free software%s you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation%s either version %d of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""

# Usual notices, line by line as they stand in files.
NOTICES = [
    ("GPL-3.0-or-later", GPL % (":", ",", 3)),
    ("GPL-3.0-or-later", GPL % (";", ";", 3)),
    ("GPL-2.0-or-later", GPL % (";", ";", 2)),
    ("GPL-2.0-or-later", GPL % (":", ",", 2)),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    https://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this file except in compliance with the License. You may obtain a copy of
the License at https://www.apache.org/licenses/LICENSE-2.0"""),
]


def found_licenses(spark, texts: list[str]) -> list[list[str]]:
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    return [got[i]["licenses"] for i in range(len(texts))]


def test_usual_notices(spark):
    assert found_licenses(spark, [text for _, text in NOTICES]) == [[name] for name, _ in NOTICES]


MIT = """MIT License

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def test_notices_in_source_comments(spark):
    notices = [*NOTICES, ("MIT", MIT)]
    for first, mark, last in (("/*", " *", " */"), ("#!/bin/sh", "#", "#"), ("", "//", "")):
        # The copyright lines are made up for the test.
        texts = ["\n".join([first, f"{mark} Copyright 2020 Example Authors", mark, *(f"{mark} {line}".rstrip() for line in text.split("\n")), last, "run()"]) for _, text in notices]
        assert found_licenses(spark, texts) == [[name] for name, _ in notices]


def test_line_in_another_script_is_no_empty_line(spark):
    assert found_licenses(spark, ["Released under\n漢字\nthe MIT License.", "Released under\n--\nthe MIT License."]) == [["MIT"], []]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
%s"""
ENDORSEMENT = """3. Neither the name of %s nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_endorsement_clause_names_any_owner(spark):
    owners = ["the copyright holder", "the University", "Example Inc.", "St. Example's College", "the\n   Example Project"]  # made up
    assert found_licenses(spark, [BSD % (ENDORSEMENT % owner) for owner in owners]) == [["BSD-3-Clause"]] * len(owners)
    assert found_licenses(spark, [BSD % ""]) == [["BSD-2-Clause"]]


GNU = """This %s is free software; you can redistribute it and/or
modify it under the terms of the GNU %s General Public
License as published by the Free Software Foundation; either
version %s of the License, or (at your option) any later version.

This %s is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
%s General Public License for more details."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted%s.

THE SOFTWARE IS PROVIDED "AS IS"."""

MORE_NOTICES = [
    ("LGPL-2.1-or-later", GNU % ("library", "Lesser", "2.1", "library", "Lesser")),
    ("LGPL-3.0-or-later", GNU % ("program", "Lesser", "3", "program", "Lesser")),
    ("LGPL-2.0-or-later", GNU % ("library", "Library", "2", "library", "Library")),
    ("AGPL-3.0-or-later", GNU % ("program", "Affero", "3", "program", "Affero")),
    ("ISC", ISC % """, provided that the above
copyright notice and this permission notice appear in all copies"""),
    ("0BSD", ISC % ""),
    ("Unlicense", "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it."),
    ("EPL-2.0", """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty.

Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:"""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file LICENSE_1_0.txt)"),
]


def test_more_licenses(spark):
    assert found_licenses(spark, [text for _, text in MORE_NOTICES]) == [[name] for name, _ in MORE_NOTICES]


def test_every_notice_of_a_text_is_found(spark):
    notices = dict([*NOTICES, *MORE_NOTICES, ("MIT", MIT), ("BSD-3-Clause", BSD % (ENDORSEMENT % "the owner")), ("BSD-2-Clause", BSD % "")])
    pairs = [(a, b) for a in notices for b in notices if a != b]
    texts = [f"{notices[a]}\n\nThe other part:\n\n{notices[b]}" for a, b in pairs]
    wrong = [(pair, got) for pair, got in zip(pairs, found_licenses(spark, texts)) if got != sorted(pair)]
    assert wrong == []


def test_tags(spark):
    tags = {
        "// SPDX-License-Identifier: MIT\n#include <stdio.h>": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0 */": ["GPL-2.0-only"],
        "# SPDX-License-Identifier: GPL-2.0+\nimport os": ["GPL-2.0-or-later"],
        "<!-- SPDX-License-Identifier: (Apache-2.0 OR MIT) AND LGPL-2.1-only -->": ["Apache-2.0", "LGPL-2.1-only", "MIT"],
        "; SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: Unheard-of-1.0": [],
        "SPDX-License-Identifier:": [],
        "The tag SPDX-License-Identifier: MIT is explained here.": [],
    }
    assert found_licenses(spark, list(tags)) == list(tags.values())


def test_known_wordings_are_whole_sentences():
    wordings = [w for ways in license_scan.SENTENCES.values() for w in ways]
    assert [w for w in wordings if len(re.split(license_scan.SENTENCE_END, w)) > 1] == []
