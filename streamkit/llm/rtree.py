"""An R-tree over vectors that finds the rows with the highest inner products within given ranges."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np

#: Rows in a leaf, and children of an inner node.
LEAF, FANOUT = 256, 16


def tiles(vectors: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """An order of the rows in which each run of ``leaf`` lies close together.

    Sort-tile-recursive: rows are sorted by one coordinate and cut into slices of
    whole leaves, then each slice by the next coordinate, the widest spread first.
    """
    coordinates = np.argsort(-np.ptp(vectors, axis=0), kind="stable") if len(vectors) else []

    def order(rows: np.ndarray, used: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or used == len(coordinates):
            return [rows]
        left = min(len(coordinates) - used, int(math.log2(leaves)))  # two slices a coordinate at least
        slices = math.ceil(leaves ** (1 / left))
        size = -(-leaves // slices) * leaf
        rows = rows[np.argsort(vectors[rows, coordinates[used]], kind="stable")]
        return [part for i in range(0, len(rows), size) for part in order(rows[i : i + size], used + 1)]

    return np.concatenate(order(np.arange(len(vectors)), 0))


class RTree:
    """Rows of whole numbers with an id and a label each, packed into leaves with bounding boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order = tiles(vectors, leaf)
        self._ids, self._labels, self._vectors, self._leaf = ids[order], labels[order], vectors[order], leaf
        self._largest = np.abs(vectors).max(initial=0)
        starts = np.arange(0, len(ids), leaf)
        #: Boxes of the leaves, then of each level above them up to a single root.
        self._boxes = [(np.minimum.reduceat(self._vectors, starts), np.maximum.reduceat(self._vectors, starts))]
        while len(self._boxes[-1][0]) > 1:
            low, high = self._boxes[-1]
            starts = np.arange(0, len(low), FANOUT)
            self._boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def _exactly(self, vector: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both as floats where all sums of products are exact in them, else as Python's integers."""
        if self._largest * np.abs(vector).max(initial=0) * len(vector) < 2**53:
            return vector, values
        whole = np.frompyfunc(int, 1, 1)
        return whole(vector), whole(values)

    def _between(self, vector: np.ndarray, level: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the highest inner product that a row in each box can have."""
        low, high = (box[start:end] for box in self._boxes[level])
        vector, low = self._exactly(vector, low)
        _, high = self._exactly(vector, high)
        rising, falling = np.maximum(vector, 0), np.minimum(vector, 0)
        return low @ rising + high @ falling, high @ rising + low @ falling

    def best(
        self, vector: np.ndarray, label: int, same: bool, other_than: int, ranges: Sequence[tuple[float, float]], most: int
    ) -> list[list[tuple[int, int]]]:
        """For each range of scores, the ``most`` rows with the highest ones: ``(score, id)``, ties by smaller id.

        Only rows with ``label`` count if ``same``, else only those with another
        one; the row ``other_than`` never does.  Boxes are opened in the order of
        the highest score possible in them, and only while one range may gain.
        """
        width = self._vectors.shape[1]
        vector = np.pad(vector, (0, max(0, width - len(vector))))[:width]
        found: list[list[tuple[int, int]]] = [[] for _ in ranges]
        least = [low for low, _ in ranges]  # what a score must reach: the range's start, later the last one kept
        top = len(self._boxes)
        queue = [(-math.inf, top, 0)]
        while queue and -queue[0][0] >= min(least):
            _, level, at = heapq.heappop(queue)
            if level:
                start = at * FANOUT if level < top else 0
                lows, highs = self._between(vector, level - 1, start, start + FANOUT)
                for i, (low, high) in enumerate(zip(lows.tolist(), highs.tolist(), strict=True)):
                    if any(high >= need and low <= end for need, (_, end) in zip(least, ranges, strict=True)):
                        heapq.heappush(queue, (-high, level - 1, start + i))
                continue
            rows = slice(at * self._leaf, (at + 1) * self._leaf)
            query, vectors = self._exactly(vector, self._vectors[rows])
            ids, scores = self._ids[rows], vectors @ query
            fits = ((self._labels[rows] == label) == same) & (ids != other_than) & (scores >= min(least))
            ids, scores = ids[fits], scores[fits]
            for i, (_, end) in enumerate(ranges):
                among = (scores >= least[i]) & (scores <= end)
                if among.any():
                    new = zip((-scores[among]).tolist(), ids[among].tolist(), strict=True)
                    found[i] = heapq.nsmallest(most, [*found[i], *new])
                    if len(found[i]) == most:
                        least[i] = -found[i][-1][0]
        return [[(int(-score), row) for score, row in kept] for kept in found]
