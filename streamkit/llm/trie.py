"""A trie of word ids that counts phrases in bounded memory."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np

#: Bits of a word id; as many words may be numbered at a time.
WORD_BITS = 21
#: Phrases in a container before it bursts into one for each next word.
BURST = 1 << 14

Node = Counter | dict[int, "Node"]


class HatTrie:
    """Counts phrases of ``length`` (1 to 4) word ids.

    Leading words choose the way through shallow nodes; at its end, a hash
    container counts the rest of the phrase, packed into one integer.  A
    container that grows large bursts into a node with a container for each next
    word.
    """

    def __init__(self, length: int):
        self._length, self._top = length, {}

    def add(self, phrases: np.ndarray) -> None:
        """Count each row of ``phrases``, an array of ``length`` columns."""
        if self._length == 1:
            self._top.setdefault(0, Counter()).update(phrases[:, 0].tolist())
        else:
            self._add(self._top, phrases)

    def _add(self, node: dict[int, Node], phrases: np.ndarray) -> None:
        phrases = phrases[np.argsort(phrases[:, 0], kind="stable")]
        words, starts = np.unique(phrases[:, 0], return_index=True)
        rests, ends = phrases[:, 1:], [*starts[1:].tolist(), len(phrases)]
        packed = _pack(rests).tolist()
        for word, start, end in zip(words.tolist(), starts.tolist(), ends, strict=True):
            below = node.get(word)
            if below is None:
                below = node[word] = Counter()
            if isinstance(below, Counter):
                below.update(packed[start:end])
                if len(below) > BURST and rests.shape[1] > 1:
                    node[word] = _burst(below, rests.shape[1])
            else:
                self._add(below, rests[start:end])

    def __len__(self) -> int:
        return sum(_size(node) for node in self._top.values())

    def take(self, most: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Remove whole subtrees, the largest first, until at most ``most`` phrases are left.

        Gives their phrases, one per row, with their counts.
        """
        left = len(self)
        found: dict[int, list[tuple[list[int], Counter]]] = {}
        for word in sorted(self._top, key=lambda w: -_size(self._top[w])):
            if left <= most:
                break
            below = self._top.pop(word)
            left -= _size(below)
            for path, counts in _containers(below, [word] if self._length > 1 else []):
                found.setdefault(len(path), []).append((path, counts))
        for depth, containers in found.items():
            sizes = [len(counts) for _, counts in containers]
            heads = np.repeat(np.array([path for path, _ in containers], np.int64).reshape(len(sizes), depth), sizes, axis=0)
            packed = np.fromiter(chain.from_iterable(counts for _, counts in containers), np.int64, sum(sizes))
            counted = np.fromiter(chain.from_iterable(c.values() for _, c in containers), np.int64, sum(sizes))
            yield np.hstack([heads, _unpack(packed, self._length - depth)]), counted


def _pack(rests: np.ndarray) -> np.ndarray:
    packed = np.zeros(len(rests), np.int64)
    for column in rests.T:
        packed = packed << WORD_BITS | column
    return packed


def _unpack(packed: np.ndarray, words: int) -> np.ndarray:
    shifts = np.arange(words - 1, -1, -1) * WORD_BITS
    return packed[:, None] >> shifts & (1 << WORD_BITS) - 1


def _burst(counts: Counter, words: int) -> dict[int, Node]:
    shift = (words - 1) * WORD_BITS
    node: dict[int, Node] = {}
    for packed, count in counts.items():
        node.setdefault(packed >> shift, Counter())[packed & (1 << shift) - 1] = count
    return node


def _size(node: Node) -> int:
    return len(node) if isinstance(node, Counter) else sum(_size(below) for below in node.values())


def _containers(node: Node, path: list[int]) -> Iterator[tuple[list[int], Counter]]:
    if isinstance(node, Counter):
        yield path, node
    else:
        for word, below in node.items():
            yield from _containers(below, [*path, word])
