"""Hard negatives against every pair of rows compared."""

from __future__ import annotations

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamkit.llm.negatives import hard_negatives
from streamkit.llm.rtree import RTree, tiles

SCHEMA = "vec_id long, embedding array<float>, label int, score string, slab string, row int"


def plain_negatives(rows, every, positives=5, negatives=5):
    """The result by comparing each anchor with all rows."""
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [float(np.float32(x)) for x in vector])
            usable[vec_id] = min(row, usable.get(vec_id, row))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    out = []
    for anchor, (label, vector) in whole.items():
        if anchor % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i) for i, (_, v) in whole.items() if i != anchor)
            for p, positive in [s for s in scores if whole[s[1]][0] == label][:positives]:
                hard = [(n, i) for n, i in scores if whole[i][0] != label and 80 * -p <= 100 * -n <= 100 * -p]
                out.extend((anchor, positive, r, i, -p, -n) for r, (n, i) in enumerate(hard[:negatives], 1))
    return sorted(out)


def vectors(seed, count, width=6):
    random.seed(seed)
    return [[random.gauss(0, 0.3) for _ in range(width)] for _ in range(count)]


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 9), st.sampled_from([3, 1000, 2**40]))
def test_the_tree_finds_what_a_full_scan_does(seed, count, width, largest):
    random.seed(seed)
    values = np.array([[random.randint(-largest, largest) for _ in range(width)] for _ in range(count)], float)
    assert sorted(tiles(values, 8).tolist()) == list(range(count))
    labels = np.array([random.randrange(3) for _ in range(count)])
    tree = RTree(np.arange(count), labels, values, leaf=8)
    query = values[random.randrange(count)]
    scores = [sum(int(a) * int(b) for a, b in zip(query, row, strict=True)) for row in values]
    middle = sorted(scores)[count // 2]
    ranges = [(-math.inf, math.inf), (middle, math.inf), (-math.inf, middle), (middle, middle)]
    for same in (True, False):
        expected = [
            sorted(((s, i) for i, s in enumerate(scores) if (labels[i] == 1) == same and i != 0 and a <= s <= b), key=lambda x: (-x[0], x[1]))[:4]
            for a, b in ranges
        ]
        assert tree.best(query, 1, same, 0, ranges, 4) == expected


def test_negatives_match_all_pairs(spark):
    rows = [(i, v, i % 3, "x", "y", 0) for i, v in enumerate(vectors(1, 400))]
    rows += [(1000 + i, rows[5][1], i % 2, "x", "y", 0) for i in range(120)]  # one common vector
    odd = [
        (None, [1.0], 1), (600, None, 1), (601, [1.0], None), (602, [None, 1.0], 1), (603, [float("nan")] * 6, 1),
        (604, [float("inf")] * 6, 1), (700, [], 0), (701, [0.5], 1), (702, [0.0] * 6, 2), (703, [3e5] * 6, 2), (710, [2e5] * 6, 1),
        (40, rows[40][1], 0), (40, rows[40][1], rows[40][2]),
    ]
    rows += [(*r, "x", "y", 0) for r in odd]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows, 10)
    assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) > 500


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(i, v, i % 2, "", "", 0) for i, v in enumerate(vectors(2, 9))], SCHEMA)
    assert hard_negatives(rows.where("false"), F.col("vec_id") == 1).count() == 0
    assert hard_negatives(rows, F.col("vec_id") == 99).count() == 0
