"""MinHash fingerprints against exact similarities, and groups against all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from odd_rows import odd_documents
from test_simhash import groups

from streamkit.llm import minhash
from streamkit.llm.minhash import jaccard, likeness, near_duplicates, shingle_hashes, signature, signature_column


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def edited(text, n):
    words = text.split()
    for _ in range(n):
        words[random.randrange(len(words))] = f"new{random.random()}"
    return " ".join(words)


def test_agreement_estimates_similarity():
    random.seed(6)
    for n in (0, 3, 10, 40):
        a = " ".join(random.choices([f"w{i}" for i in range(900)], k=300))
        b = edited(a, n)
        assert abs(jaccard(a, b) - plain(a, b)) < 1e-9
        agree = np.mean(np.frombuffer(signature(a), "<u2") == np.frombuffer(signature(b), "<u2"))
        assert abs(agree - plain(a, b)) < 0.16


def test_long_texts_hash_alike_in_blocks(monkeypatch):
    text = " ".join(str(i * i % 1009) for i in range(3000))
    whole = shingle_hashes(text)
    monkeypatch.setattr(minhash, "_BLOCK", 700)
    assert (shingle_hashes(text) == whole).all() and len(set(whole.tolist())) == len(shingles(text))


def test_groups_are_those_of_all_pairs(spark):
    random.seed(8)
    base = [" ".join(random.choices([f"w{i}" for i in range(900)], k=120)) for _ in range(4)]
    docs = odd_documents(spark, *base, *(edited(b, random.randint(0, 4)) for b in base for _ in range(9)))
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    root = groups(rows, [(a, b) for a, b in combinations(rows, 2) if plain(rows[a], rows[b]) >= 0.8])
    got = near_duplicates(docs)
    assert {tuple(r) for r in got.collect()} == set(root.items())
    assert got.count() == docs.where("doc_id is not null").count()
    assert near_duplicates(docs.where("false")).count() == 0


def test_odd_texts_have_fingerprints(spark):
    docs = odd_documents(spark).select("doc_id", signature_column(odd_documents(spark), "text").alias("mark"))
    marks = {r.doc_id: bytes(r.mark) for r in docs.collect()}
    assert marks[1] == marks[2] and marks[3] == marks[4] == marks[5] != marks[6]
    same = docs.select(likeness("mark", "mark").alias("l")).distinct().collect()
    assert [r.l for r in same] == [1.0]
