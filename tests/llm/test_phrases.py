"""Phrase counts and scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from odd_rows import odd_documents
from pyspark.sql import functions as F

from streamkit.llm import phrases as module
from streamkit.llm import trie
from streamkit.llm.phrases import collocations, document_collocations, frequent_phrases
from streamkit.llm.trie import HatTrie


def plain_counts(docs, longest=4):
    """``{lang: Counter of word tuples}``."""
    counts = defaultdict(Counter)
    for row in docs:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            for n in range(1, longest + 1):
                counts[row.lang or "und"].update(zip(*(words[i:] for i in range(n)), strict=False))
    return counts


def plain_collocations(docs, min_count, top):
    out = []
    for lang, counts in plain_counts(docs).items():
        n = sum(c for p, c in counts.items() if len(p) == 1)
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            around = [b for q, b in found.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if not any(100 * b >= 80 * a for b in around):
                cuts = [(2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def prose(seed, rows):
    random.seed(seed)
    words = ["the", "The", "red", "fox", "runs", "New York", "as well as", "end.", "so,", "é", "\tx  y", "a\nb", "of of of"]
    return [" ".join(random.choices(words, range(len(words), 0, -1), k=random.randint(0, 60))) for _ in range(rows)]


def test_a_trie_counts_whatever_is_taken_out(monkeypatch):
    monkeypatch.setattr(trie, "BURST", 5)
    random.seed(1)
    for length in range(1, 5):
        counted, expected, got = HatTrie(length), Counter(), Counter()
        for left in (10**6, 100, 10**6, 50, 0):
            rows = [[random.choice([2, 3, 4, 5, 2**21 - 1]) for _ in range(length)] for _ in range(200)]
            expected.update(map(tuple, rows))
            counted.add(np.array(rows))
            for part, counts in counted.take(left):
                for row, count in zip(part.tolist(), counts.tolist(), strict=True):
                    got[tuple(row)] += count
            assert len(counted) <= left
        assert got == expected


def test_frequent_phrases_have_exact_counts(spark):
    docs = odd_documents(spark, *prose(2, 300)).withColumn("lang", F.expr("if(doc_id % 4 = 0, null, lang)")).repartition(3)
    phrases, words = frequent_phrases(docs, min_count=5)
    plain = plain_counts(docs.collect())
    expected = {(g, " ".join(p), len(p), c) for g, counts in plain.items() for p, c in counts.items() if c >= 5}
    assert {tuple(r) for r in phrases.collect()} == expected and len(expected) > 200
    assert dict(words.collect()) == {g: sum(c for p, c in counts.items() if len(p) == 1) for g, counts in plain.items() if counts}


def test_small_memory_gives_the_same_counts():
    texts = [t.encode() for t in prose(3, 80)]

    def counted(most):
        found = Counter()
        old, module._MOST = module._MOST, most
        try:
            counter = module._PhraseCounter(2, np.full(1 << 24, 255, np.uint8))
            for text in texts:
                for batch in counter.add("en", [text]):
                    for row in batch.to_pylist():
                        found[row["phrase"]] += row["count"]
            for batch in counter.runs():
                assert batch["phrase"].to_pylist() == sorted(batch["phrase"].to_pylist())
                for row in batch.to_pylist():
                    found[row["phrase"]] += row["count"]
        finally:
            module._MOST = old
        return found

    assert counted(20) == counted(10**6)


def test_collocations_match_plain_scores(spark):
    docs = odd_documents(spark, *prose(4, 300))
    for top in (7, 2000):
        got = sorted(tuple(r) for r in collocations(docs, min_count=6, top=top).collect())
        assert got == plain_collocations(docs.collect(), 6, top)


def test_no_documents_and_stored_ones(spark, data_dir):
    assert collocations(odd_documents(spark).where("false")).count() == 0
    got = document_collocations(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(docs, 30, 2000)
