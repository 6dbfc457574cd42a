"""SimHash fingerprints and groups against every pair compared."""

from __future__ import annotations

import random
from itertools import combinations

import xxhash
from odd_rows import odd_documents

from streamkit.llm.graph import components
from streamkit.llm.simhash import covering_masks, fingerprint, near_duplicates, near_fingerprints, one_of_each


def groups(nodes, links):
    """The smallest node reachable from each node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for mark in "\t\n\x0b\x0c\r":
        words = words.replace(mark, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_leave_out_any_positions_within_the_radius():
    for radius in (1, 2):
        masks = covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for places in combinations(range(64), radius):
            assert any(not any(m >> p & 1 for p in places) for m in masks)


def test_near_fingerprints_connect_exactly_the_close_ones(spark):
    random.seed(5)
    for radius in range(4):
        seeds = [random.getrandbits(63) for _ in range(12)]
        values = {s ^ sum(1 << b for b in random.sample(range(63), random.randint(0, 6))) for s in seeds for _ in range(12)}
        close = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= radius]
        found = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius)
        links = [tuple(r) for r in found.collect()]
        assert all((a ^ b).bit_count() <= radius for a, b in links)
        assert groups(values, links) == groups(values, close)


def test_documents_get_the_groups_of_all_pairs(spark):
    random.seed(1)
    base = [" ".join(random.choices([f"w{i}" for i in range(500)], k=300)) for _ in range(4)]
    edited = [b.replace(f"w{i} ", f"v{i} ", 1) for b in base for i in range(0, 60, 4)]
    docs = odd_documents(spark, *base, *edited)
    expected = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    marks = {m for _, m in expected}
    root = groups(marks, [(a, b) for a, b in combinations(marks, 2) if (a ^ b).bit_count() <= 2])
    least = {}
    for doc_id, mark in expected:
        if doc_id is not None:
            least[root[mark]] = min(doc_id, least.get(root[mark], doc_id))
    got = [(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(((i, m, least.get(root[m])) for i, m in expected), key=str)
    assert len({c for _, _, c in got}) < len(got) - 10  # some did link


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = odd_documents(spark)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 3, 6, 7, 8, 9] and ids.count(None) == 2


def test_different_texts_under_one_id_are_kept(spark):
    texts = ["one text about the harbour and its ships", "another text, on gardens and their walls", "another text, on gardens and their walls"]
    docs = odd_documents(spark).limit(0).select("doc_id", "text").union(spark.createDataFrame([(5, t) for t in texts] + [(6, texts[0])]))
    assert sorted(tuple(r) for r in one_of_each(docs).collect()) == [(5, texts[1]), (5, texts[0])]


def test_empty_tables_and_long_chains(spark):
    assert near_duplicates(odd_documents(spark).where("false")).count() == 0
    chain = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(200, 201), (5, 5), (None, 7)], "a long, b long")
    got = {tuple(r) for r in components(chain, "a", "b").collect()}
    assert got == {(i, 0) for i in range(71)} | {(200, 200), (201, 200)}


def test_a_long_text_is_counted_in_blocks():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text) == plain_fingerprint(text)
