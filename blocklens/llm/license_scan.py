"""Recognise licences by the sentences of their notices.

Sentences are normalised and looked up in a table of known licence sentences; the
sequence of the identifiers found in a document is then matched against licence rules,
each of which lists the sentences of a notice in order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blocklens.session import table_path

# What notices of the GNU licences call the work.
GNU_WORKS = ("program", "library", "software")


def _gnu_grant(name: str, version: str) -> tuple[str, ...]:
    """The grant of a GNU licence, alone or after the words that some notices end with a colon."""
    grant = f"you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version"
    return (grant, *(f"This {work} is free software; {grant}" for work in GNU_WORKS))


# Identifiers of licence sentences and their wordings.  "licence" and other spellings
# are folded by normalised().  Every wording is one sentence by the rule for documents
# (SENTENCE_END): a notice that the rule cuts stands here in the parts it is cut into.
SENTENCES = {
    "mit-short": ("Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"),
    "mit-name": ("The MIT License", "MIT License", "The MIT License (MIT)"),
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    ),
    "mit-notice": ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",),
    "apache-short": ("Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0", "This project is licensed under the Apache License, Version 2.0"),
    "apache-header": ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License',),
    "apache-copy": (
        "You may obtain a copy of the License at",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl3-short": ("This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3", "Released under the GNU General Public License, version 3"),
    "gpl2-short": ("This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2"),
    "gpl3-grant": _gnu_grant("General Public License", "3"),
    "gpl2-grant": _gnu_grant("General Public License", "2"),
    "lgpl3-grant": _gnu_grant("Lesser General Public License", "3"),
    "lgpl21-grant": _gnu_grant("Lesser General Public License", "2.1"),
    "lgpl2-grant": _gnu_grant("Library General Public License", "2"),
    "agpl3-grant": _gnu_grant("Affero General Public License", "3"),
    "gnu-warranty": tuple(
        f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"
        for work in GNU_WORKS
    ),
    "bsd-grant": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",),
    "bsd-endorse": ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",),
    "mpl-form": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "epl2": tuple(
        f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {name} available at {address}"
        for name in ("2.0 which is", "v2.0 which accompanies this distribution, and is", "v. 2.0 which is")
        for address in ("https://www.eclipse.org/legal/epl-2.0", "http://www.eclipse.org/legal/epl-2.0")
    ),
    "isc-grant": tuple(
        f"Permission to use, copy, modify, {link} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
        for link in ("and/or", "and")
    ),
    "zero-bsd": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    ),
    "boost": ("Distributed under the Boost Software License, Version 1.0",),
    "cc-by": ("Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc0": ("Licensed under CC0 1.0", "This work is dedicated to the public domain under CC0 1.0"),
}

# Licence rules: the SPDX identifier and the sentences of a notice in their order.
RULES = (
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("GPL-3.0-or-later", ("gpl3-grant", "gnu-warranty")),
    ("GPL-2.0-only", ("gpl2-short",)),
    ("GPL-2.0-or-later", ("gpl2-grant", "gnu-warranty")),
    ("LGPL-3.0-or-later", ("lgpl3-grant", "gnu-warranty")),
    ("LGPL-2.1-or-later", ("lgpl21-grant", "gnu-warranty")),
    ("LGPL-2.0-or-later", ("lgpl2-grant", "gnu-warranty")),
    ("AGPL-3.0-or-later", ("agpl3-grant", "gnu-warranty")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("MPL-2.0", ("mpl-form",)),
    ("EPL-2.0", ("epl2",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("zero-bsd",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC0-1.0", ("cc0",)),
)

# A tag names licences by their identifiers, one or several.  Each name makes a sentence of
# its own.  These are known beside the licences of the rules; the short names of the GNU
# licences are older spellings.
TAG = "SPDX-License-Identifier:"
TAG_PARTS = r"[()]|\s+(?:AND|OR)\s+|\s+WITH\s+\S+"
TAG_NAMES = {
    **{name: name for name, _ in RULES},
    **{f"{name}-only": f"{name}-only" for name in ("LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "AGPL-3.0")},
    **{name: f"{name}-only" for name in ("GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "AGPL-3.0")},
}

# A sentence ends at a full stop, colon, exclamation or question mark before white
# space, or at a line without letters or digits (empty, or the bare mark of a source
# comment), but not within a version such as "v. 2.0" or after the name of a tag.  Single line breaks may fall
# within a sentence.
WRAPPED_END = rf"(?<=[.:!?])(?<!{TAG})(?!(?<=\bv\.)\W+\d)\s+|\n[\W_]*\n"
SENTENCE_END = WRAPPED_END + r"|\n"

# An endorsement clause may name any owner ("Neither the name of the University nor ...");
# what stands before its fixed part is dropped.
FIXED_PART = "nor the names of its contributors "
OWNER = r"^.*\bnor the names of (?:its |their )?contributors "


def normalised(sentence: Column) -> Column:
    """Lower-cased letters and digits, single blanks, one spelling of 'license', and no owner in an endorsement clause."""
    plain = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(F.regexp_replace(plain, r"\blicenc", "licens"), OWNER, FIXED_PART)


def _normalised_text(sentence: str) -> str:
    plain = re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()
    return re.sub(OWNER, FIXED_PART, re.sub(r"\blicenc", "licens", plain))


def _in_order(sentences: tuple[str, ...], tight: bool = False) -> str:
    """A pattern for sentences that follow each other; a tight one starts at the last possible first sentence."""
    first, *others = map(re.escape, sentences)
    gap = rf"(?:(?!{first} )\S+ )*?" if tight else r"(?:\S+ )*?"
    return f" {first} " + "".join(f"{gap}{other} " for other in others)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences whose notices stand in each whole text.

    Notices are recognised whether their sentences stand on lines of their own or run
    over several lines.  A rule matches if its sentences follow each other among the
    licence sentences of the document, whatever text is between them.  Sentences that a
    longer rule has matched don't count for a shorter one again, so a text has both
    licences only if it has both notices.  Null and empty texts have no licence; repeated
    rows are reported each; other columns are ignored.

    Columns: doc_id, licenses (sorted SPDX identifiers), sentence_ids (in order).
    """
    spark = docs.sparkSession
    table = {_normalised_text(w): key for key, wordings in SENTENCES.items() for w in wordings}
    table |= {_normalised_text(f"{TAG} {name}"): f"tag:{meant}" for name, meant in TAG_NAMES.items()}
    # Only sentences that begin with the first two words of a known one are normalised, and
    # endorsement clauses, which may begin with anything.
    opening = "(?i)^\\W*(" + "|".join(sorted({" ".join(s.split()[:2]) for s in table})).replace(" ", r"\W+") + r")|\bnor\W+the\W+names\W+of\b"
    opening = opening.replace("licens", "licen[cs]")
    known = F.broadcast(spark.createDataFrame(sorted(table.items()), "sentence string, id string"))

    def opened(part: Column, i: Column) -> Column:
        """A part of the text as a whole and line by line, each with its place."""
        whole = F.array(F.struct(i.alias("part"), F.lit(0).alias("line"), part.alias("sentence")))
        lines = F.transform(F.split(part, "\n"), lambda s, j: F.struct(i.alias("part"), j.alias("line"), s.alias("sentence")))
        return F.filter(F.concat(whole, lines), lambda s: s["sentence"].rlike(opening))

    parts = F.split(F.coalesce("text", F.lit("")), "(?U)" + WRAPPED_END)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.flatten(F.transform(parts, opened)).alias("parts"))
    rows = texts.select("doc_id", "row", F.inline_outer("parts"))
    tagged = F.regexp_extract("sentence", rf"(?s)^\W*{TAG}\s*(.*)$", 1)
    names = F.transform(F.split(F.regexp_replace(tagged, r"(\d)\+", "$1-or-later"), TAG_PARTS), lambda name: F.concat(F.lit(f"{TAG} "), name))
    single = rows.select("doc_id", "row", "part", "line", F.explode_outer(F.when(tagged != "", names).otherwise(F.array("sentence"))).alias("sentence"))
    hit = F.when(F.col("id").isNotNull(), F.struct("part", "line", "id"))
    found = single.withColumn("sentence", normalised(F.col("sentence"))).join(known, "sentence", "left").groupBy("row", "doc_id").agg(F.sort_array(F.collect_set(hit)).alias("hits"))

    # Identifiers are joined into one string, in which a rule is a pattern.
    ids = found.select("doc_id", F.transform("hits", lambda h: h["id"]).alias("ids"))
    sequence = F.concat(F.lit(" "), F.array_join("ids", " "), F.lit(" "))
    named = [F.transform(F.filter("ids", lambda i: i.startswith("tag:")), lambda i: F.substring(i, 5, 100))]
    for name, rule in RULES:
        left = sequence
        for _, longer in RULES:
            if set(rule) < set(longer):
                left = F.regexp_replace(left, _in_order(longer, tight=True), " ")
        named.append(F.when(left.rlike(_in_order(rule)), F.array(F.lit(name))).otherwise(F.array().cast("array<string>")))
    licenses = F.when(F.size("ids") > 0, F.array_sort(F.array_distinct(F.concat(*named)))).otherwise(F.array().cast("array<string>"))
    return ids.select("doc_id", licenses.alias("licenses"), F.col("ids").alias("sentence_ids"))


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Licences named in the documents table."""
    return scan_licenses(spark.read.parquet(table_path(location, "documents")))
