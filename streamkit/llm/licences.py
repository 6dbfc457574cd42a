"""Find licence notices in texts.

A notice rarely stands alone: it is a line or paragraph among others, or a few
words within one, set in its own way.  Each line, each paragraph of several
lines, and each run of words about as long as a template is normalised to
lower-case words and compared to licence templates by the Dice coefficient of
their sets of word pairs: twice the shared pairs over the pairs of both.  Since
that can't reach the threshold when too few pairs of a template occur, most
texts are passed over by one search for a few of them, and runs are only
compared where they start with a pair of their template.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.columns import let

#: The least Dice coefficient at which a passage is a licence's notice.
LEAST = 0.8

_GAP = r"[^\p{L}\p{N}]+"
_BLANK_LINE = r"\n[^\S\n]*\n"
_MARK = "\x00"

#: Notices by licence (SPDX identifiers where there are any), as projects commonly print them.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related rights to this work.",),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "All rights reserved": ("All rights reserved.",),
}


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), _GAP), "")


def _excerpt(text: str, start: str, end: str) -> Column:
    """``text`` from its word number ``start`` to the one after number ``end``, as it is written."""
    words, gaps = F.array_remove(F.split(text, _GAP), ""), F.split(text, r"[\p{L}\p{N}]+")
    length = F.col(end) - F.col(start) + 2
    parts = F.arrays_zip(F.slice(gaps, F.col(start) + 1, length).alias("gap"), F.slice(words, F.col(start) + 1, length).alias("word"))
    return F.array_join(F.transform(parts, lambda p, i: F.when(i == 0, p["word"]).otherwise(F.concat(p["gap"], p["word"]))), "")


def _pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words; ``words`` is referred to for each pair."""
    later = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.transform(later, lambda w, i: F.concat(F.get(words, i), F.lit(" "), w)))


def _passages(text: Column) -> Column:
    """A text's lines, and its paragraphs of more than one line."""
    several = F.filter(F.split(text, _BLANK_LINE), lambda p: F.contains(F.trim(p), F.lit("\n")))
    return F.concat(F.split(text, "\n"), several)


def _templates(spark, notices: Mapping[str, Sequence[str]]) -> list[tuple[str, list[str], int]]:
    """Each notice's licence, distinct word pairs and length in pairs, normalised as texts are."""
    rows = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts], "name string, text string")
    words = _words(F.col("text"))
    found = rows.select("name", let(words, _pairs).alias("pairs"), (F.size(words) - 1).alias("length")).collect()
    return [(r.name, r.pairs, r.length) for r in found if r.pairs]


def _hint(known: list[tuple[str, list[str], int]], reach: float) -> str:
    """A pattern that occurs in every lower-case text with a notice.

    A notice has at least ``1 / reach`` of a template's pairs, so of any few
    more than may be missing one is there; long pairs are the rarest.
    """
    after: dict[str, set[str]] = {}
    for _, pairs, _ in known:
        may_miss = len(pairs) - math.ceil(len(pairs) / reach - 1e-9)
        for pair in sorted(pairs, key=len, reverse=True)[: may_miss + 1]:
            first, second = pair.split(" ")
            after.setdefault(first, set()).add(second)
    either = "|".join(f"{first}{_GAP}(?:{'|'.join(sorted(seconds))})" for first, seconds in sorted(after.items()))
    return rf"(?<![\p{{L}}\p{{N}}])(?:{either})(?![\p{{L}}\p{{N}}])"


def _windows(pairs: Column, templates: Column, all_pairs: list[str], reach: float, least: float) -> Column:
    """The runs of ``pairs`` that are notices, of overlapping ones the most similar.

    A run starts at a pair of its template and is as long as the template, or
    longer up to ``reach`` times and then ends at such a pair.  Shorter runs
    would drop the words that tell versions apart; only the text's end cuts one.
    """

    def of(known_at: Column, t: Column) -> Column:
        places = F.filter(known_at, lambda i: F.array_contains(t["pairs"], F.get(pairs, i)))
        needed = F.ceil(t["size"] / reach - 1e-9).cast("int")

        def from_each(places: Column) -> Column:
            def to_each(start: Column) -> Column:
                full = F.least(start + t["length"], F.size(pairs)) - 1
                last = start + F.floor(t["length"] * reach).cast("int") - 1
                near = F.filter(places, lambda i: i.between(start, last))
                ends = F.array_distinct(F.transform(near, lambda i: F.greatest(i, full)))

                def run(end: Column) -> Column:
                    def scored(own: Column) -> Column:
                        similarity = 2 * F.size(F.array_intersect(own, t["pairs"])) / (F.size(own) + t["size"])
                        return F.struct(
                            similarity.alias("similarity"), t["name"].alias("licence"), (-start).alias("back"), start.alias("start"), end.alias("end")
                        )

                    return let(F.array_distinct(F.slice(pairs, start + 1, end - start + 1)), scored)

                return F.when(F.size(near) >= needed, F.transform(ends, run))

            runs = F.filter(F.transform(places, to_each), lambda r: r.isNotNull())
            return F.filter(F.flatten(runs), lambda r: r["similarity"] >= least)

        return F.when(F.size(places) >= needed, let(places, from_each))

    def apart(runs: Column) -> Column:
        def add(kept: Column, run: Column) -> Column:
            meets = F.exists(kept, lambda k: (k["start"] <= run["end"] + 1) & (run["start"] <= k["end"] + 1))
            return F.when(meets, kept).otherwise(F.array_append(kept, run))

        return F.aggregate(F.reverse(F.array_sort(runs)), F.slice(runs, 1, 0), add)

    def search(known_at: Column) -> Column:
        found = F.filter(F.transform(templates, lambda t: of(known_at, t)), lambda r: r.isNotNull())
        return let(F.flatten(found), apart)

    places = F.sequence(F.lit(0), F.size(pairs) - 1)
    return F.when(F.size(pairs) > 0, let(F.filter(places, lambda i: F.get(pairs, i).isin(all_pairs)), search))


def find_licences(docs: DataFrame, notices: Mapping[str, Sequence[str]] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """``(doc_id, licence, similarity, passage)`` for each passage of ``docs`` that is a licence's notice.

    A passage is a line, a paragraph, or a run of words among others; a run in
    a line or paragraph that is a notice as a whole counts only if it names
    another licence.  ``notices`` gives the known notices by licence; of those
    at ``least`` or more the most similar one names the licence, the later name
    if two are equally so.  ``docs`` needs ``doc_id`` and ``text``, and repeated
    rows are each searched.  Null, empty and one-word texts hold no notice.
    """
    known = _templates(docs.sparkSession, notices)
    sizes = [len(pairs) for _, pairs, _ in known]
    templates = F.array(
        *(
            F.struct(F.lit(name).alias("name"), F.lit(pairs).alias("pairs"), F.lit(len(pairs)).alias("size"), F.lit(length).alias("length"))
            for name, pairs, length in known
        )
    )
    reach = (2 - least) / least  # one set may be this many times larger than the other

    def best(pairs: Column) -> Column:
        near = F.filter(templates, lambda t: t["size"].between(F.size(pairs) / reach, F.size(pairs) * reach))

        def similarity(t: Column) -> Column:
            shared = F.size(F.array_intersect(pairs, t["pairs"]))
            return F.struct((2 * shared / (F.size(pairs) + t["size"])).alias("similarity"), t["name"].alias("licence"))

        return F.array_max(F.transform(near, similarity))

    def whole(passage: Column) -> Column:
        def of(words: Column) -> Column:
            return F.when(F.size(words) > min(sizes) / reach, let(_pairs(words), best))

        return let(_words(passage), of)

    hinted = docs.where(F.lower("text").rlike(_hint(known, reach))).select("doc_id", "text")
    passages = hinted.select("doc_id", F.explode(_passages(F.col("text"))).alias("passage"))
    found = passages.withColumn("best", whole(F.col("passage"))).where(F.col("best.similarity") >= least)
    found = found.select("doc_id", "best.licence", "best.similarity", "passage")

    def marked(passage: Column, otherwise: Column) -> Column:
        return F.when(whole(passage)["similarity"] >= least, F.concat(F.lit(_MARK), passage, F.lit(_MARK))).otherwise(otherwise)

    def by_line(paragraph: Column) -> Column:
        lines = F.array_join(F.transform(F.split(paragraph, "\n"), lambda line: marked(line, line)), "\n")
        return F.when(F.contains(F.trim(paragraph), F.lit("\n")), marked(paragraph, lines)).otherwise(lines)

    paragraphs = F.split(F.translate("text", _MARK, " "), _BLANK_LINE)
    pieces = F.split(F.array_join(F.transform(paragraphs, by_line), "\n\n"), _MARK)  # every second one was marked
    pieces = hinted.select("doc_id", F.posexplode(pieces).alias("place", "piece"))
    pieces = pieces.where(F.lower("piece").rlike(_hint(known, reach)))
    all_pairs = sorted({pair for _, pairs, _ in known for pair in pairs})

    def runs(words: Column) -> Column:
        later = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
        pairs = F.transform(later, lambda w, i: F.concat(F.get(words, i), F.lit(" "), w))
        return let(pairs, lambda p: _windows(p, templates, all_pairs, reach, least))

    within = pieces.select("doc_id", "place", "piece", F.explode(let(_words(F.col("piece")), runs)).alias("run"))
    named = F.when(F.col("place") % 2 == 1, whole(F.col("piece"))["licence"])
    within = within.where(~F.col("run.licence").eqNullSafe(named))
    return found.unionByName(within.select("doc_id", "run.licence", "run.similarity", _excerpt("piece", "run.start", "run.end").alias("passage")))


def document_licences(spark, folder: str) -> DataFrame:
    """The licence notices in the stored documents."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
