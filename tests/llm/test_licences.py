"""Licence notices against a plain comparison with every template."""

from __future__ import annotations

import re

from odd_rows import odd_documents

from streamkit.llm.licences import TEMPLATES, find_licences


def pairs(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return {*zip(words, words[1:])}


def best(text):
    own, found = pairs(text), (0, "")
    for name, notices in TEMPLATES.items():
        for known in map(pairs, notices):
            found = max(found, (2 * len(own & known) / max(1, len(own) + len(known)), name))
    return found


def test_notices_are_found_in_any_setting(spark):
    notices = [n for texts in TEMPLATES.values() for n in texts]
    texts = [f"Some text.\n{n.upper()}\nMore text" for n in notices]
    texts += ["\n\n".join(["intro", "\n   ".join(re.findall(r".{1,40}(?:\s|$)", n)), "end"]) for n in notices if len(n) > 100]
    texts += ["Released under the BSD License.", "rights reserved", "All right reserved.", "licensed", "Licensed under CC BY-NC 3.0."]
    docs = odd_documents(spark, *texts)
    expected = set()
    for r in docs.collect():
        passages = (r.text or "").split("\n") + [p for p in re.split(r"\n[^\S\n]*\n", r.text or "") if "\n" in p.strip(" ")]
        for p in passages:
            score, name = best(p)
            if score >= 0.8:
                expected.add((r.doc_id, name, round(score, 9), p))
    got = find_licences(docs).collect()
    assert {(r.doc_id, r.licence, round(r.similarity, 9), r.passage) for r in got} == expected
    assert len(expected) > len(notices)
    assert find_licences(docs.where("false")).count() == 0



def test_notices_are_found_among_other_words(spark):
    warranty = "The software is provided as is, without warranty of any kind, express or implied, including but not limited to fitness for a purpose."
    header = "\n#\n".join(["# Copyright (c) 2023 Example", *(re.sub(r"(.{1,60})(?:\s|$)", r"# \1\n", n).strip() for n in TEMPLATES["MIT"][2:]), f"# {warranty}"])
    texts = {
        "Copyright 2023 Example Ltd. All rights reserved.": [("All rights reserved", "All rights reserved")],
        "This article is licensed under CC BY 4.0.": [("CC-BY-4.0", "licensed under CC BY 4.0")],
        "We wrote this last year. Released under\nthe MIT License. Enjoy it.": [("MIT", "Released under\nthe MIT License")],
        "Ours, licensed under CC BY-NC 4.0. All rights reserved. Really.": [
            ("All rights reserved", "All rights reserved"),
            ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
        ],
        f"All rights reserved. {TEMPLATES['Apache-2.0'][2]}": [("All rights reserved", "All rights reserved")],
        "This text is licensed under CC BY-NC 3.0, not a later one.": [],
        "She said that all the rights were reserved for the heirs.": [],
    }
    docs = spark.createDataFrame([*enumerate(texts), (99, header)], "doc_id long, text string")
    got = find_licences(docs).collect()
    for i, (text, expected) in enumerate(texts.items()):
        assert sorted((r.licence, r.passage) for r in got if r.doc_id == i and r.passage != text) == expected
    assert [(r.licence, r.passage.split()[0]) for r in got if r.doc_id == 99] == [("MIT", "Permission"), ("MIT", "The")]


def test_own_notices_and_threshold(spark):
    docs = odd_documents(spark, "house rules apply to this text", "house rules apply")
    found = find_licences(docs, {"House": ["House rules apply to all text"]}, least=0.5).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(100, "House"), (101, "House")}
