"""Benchmark passages found in documents, against a plain search of every window."""

from __future__ import annotations

import random
import re

from odd_rows import odd_documents

from streamkit.llm import decontaminate
from streamkit.llm.decontaminate import find_leaks, without_leaks

ITEMS = "item_id long, text string, source string"


def plain(text, items, size):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, names = split(text), set(), set()
    for item_id, item in items:
        parts = split(item)
        for i in range(max(1, len(parts) - size + 1)) if parts else ():
            window = parts[i : i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    names.add(item_id)
    return len(words), len(hit), sorted(names - {None})


def test_matches_equal_a_plain_search(spark, monkeypatch):
    random.seed(2)
    vocabulary = ["a", "b", "ab", "é1", "Zoë", "x"]
    texts = [random.choice([" ", "-", "\n", "? "]).join(random.choices(vocabulary, k=random.randint(1, 60))) for _ in range(150)]
    items = [(i, " ".join(random.choices(vocabulary, k=random.randint(1, 9)))) for i in range(12)]
    items += [(3, "ab x a b"), (90, None), (91, "!?"), (92, ""), (None, "b b b b b")]
    docs, benchmark = odd_documents(spark, *texts), spark.createDataFrame([(*i, "s") for i in items], ITEMS)
    for size in (4, 7):
        got = find_leaks(docs, benchmark, size).select("doc_id", "n_words", "n_hit", "items").collect()
        expected = [(r.doc_id, *plain(r.text, items, size)) for r in docs.collect()]
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_spans_give_the_original_text(spark):
    text = "Ünlike — Intro: WHAT is\nthe capital, of   France? Paris! the end"
    docs = odd_documents(spark, text)
    benchmark = spark.createDataFrame([(1, "what is the capital of france", "s"), (2, "the capital of france paris", "s")], ITEMS)
    row = find_leaks(docs, benchmark, 5).where("doc_id = 100").first()
    assert [text[s.start : s.end] for s in row.spans] == ["WHAT is\nthe capital, of   France? Paris"]
    assert row["items"] == [1, 2] and row.n_hit == 7
    kept = without_leaks(docs, benchmark, 5)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1


def test_no_benchmark_and_no_documents(spark):
    docs, none = odd_documents(spark), spark.createDataFrame([], ITEMS)
    assert find_leaks(docs, none).where("n_hit > 0").count() == 0
    assert find_leaks(docs.where("false"), none).count() == 0
    assert without_leaks(docs, none).count() == docs.count()


def test_windows_are_spread_over_automata_of_bounded_size(monkeypatch):
    monkeypatch.setattr(decontaminate, "AUTOMATON_WINDOWS", 2)
    parts = list(decontaminate._automata([(1, "a b c d"), (2, "c d e")], 2))
    assert len(parts) == 2 and decontaminate._scan(b"x c d e", parts)[:3] == (4, 3, [1, 2])
