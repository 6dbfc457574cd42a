"""Repeated lines against every pair of lines compared."""

from __future__ import annotations

import random
import time
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import odd_documents
from test_simhash import groups

from streamkit.llm.lines import MIN_CHARS, near_lines, within_edits, without_repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(st.text("abc", max_size=9), st.text("abc", max_size=9), st.integers(1, 3))
def test_banded_distance(a, b, most):
    assert within_edits(a, b, most) == (distance(a, b) <= most)


def variants(line, n):
    """``line`` with up to two characters changed, added or dropped."""
    for _ in range(n):
        new = line
        for _ in range(random.randint(1, 2)):
            at = random.randrange(len(new))
            new = new[:at] + random.choice(["", "x", "é", new[at] + "y"]) + new[at + 1 :]
        yield new


def test_near_lines_connect_as_all_pairs_do(spark):
    random.seed(3)
    texts = ["".join(random.choices("abcdef ", k=random.randint(22, 60))) for _ in range(6)]
    lines = sorted({*texts, *(v for t in texts for v in variants(t, 70))})
    found = near_lines(spark.createDataFrame(list(enumerate(lines)), "id long, line string")).collect()
    close = [(i, j) for (i, a), (j, b) in combinations(enumerate(lines), 2) if distance(a, b) <= 1]
    assert {(min(p), max(p)) for p in map(tuple, found)} == set(close)


def test_the_earliest_line_of_each_group_stays(spark):
    random.seed(4)
    shared = ["This notice appears on each and every page.", "short", "", "Another line, number 1, of some length"]
    texts = ["\n".join(random.choice([*shared, *variants(shared[0], 1), *variants(shared[3], 1), f"own {i}"]) for _ in range(6)) for i in range(40)]
    docs = odd_documents(spark, *texts)
    rows = [r for r in docs.dropDuplicates(["doc_id", "text"]).collect() if r.doc_id is not None and r.text]
    placed = sorted((r.doc_id, i, line) for r in rows for i, line in enumerate(r.text.split("\n")) if line)
    lines = {line for _, _, line in placed}
    root = groups(lines, [(a, b) for a, b in combinations(lines, 2) if min(len(a), len(b)) >= MIN_CHARS and abs(len(a) - len(b)) < 2 and distance(a, b) < 2])
    seen, removed = set(), set()
    for doc_id, i, line in placed:
        removed |= {(doc_id, i)} if root[line] in seen else set()
        seen.add(root[line])
    result = without_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"] and result.count() == docs.count()
    original = {(r.doc_id, r.text) for r in docs.collect() if r.doc_id is None}
    for r in result.collect():
        if r.doc_id is None:
            assert (None, r.text) in original and r.n_removed == 0
        elif r.doc_id >= 100:
            left = [line for i, line in enumerate(texts[r.doc_id - 100].split("\n")) if (r.doc_id, i) not in removed]
            assert r.text == "\n".join(left) and r.n_removed == 6 - len(left)
    assert without_repeated_lines(docs.where("false")).count() == 0


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    docs = spark.createDataFrame([(1, "a\nb\na"), (1, "c\nd\ne"), (2, "e\nf")], "doc_id long, text string")
    assert sorted(r.text for r in without_repeated_lines(docs).collect()) == ["a\nb", "c\nd\ne", "f"]


def test_a_document_of_many_lines_takes_seconds(spark):
    own = [f"{random.getrandbits(200):x}" for _ in range(50_000)]
    lines = [line for one in own for line in ("the same words again and again", one)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    started = time.monotonic()
    row = without_repeated_lines(docs).first()
    assert row.n_lines == 100_000 and row.n_removed == 49_999 and row.text == "\n".join([lines[0], *own])
    assert time.monotonic() - started < 120
