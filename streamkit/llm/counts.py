"""Token counts that follow edits without encoding whole texts again.

A document's text is cut at spaces into pieces, whose lengths and token counts
are the leaves of a segment tree; each node above holds the sums of its two
children.  An edit finds the pieces it touches by walking down the tree, encodes
those and the ones beside them (an edit at a piece's border can join words), and
updates the sums above.  The tree is stored beside the text as two columns, so a
later run goes on where the last one ended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from streamkit.llm.encoder import encoder
from streamkit.session import ship_package

#: A piece ends at the first space after this many characters.
PIECE = 256

_KINDS = {
    "string": (T.StringType(), pa.string()),
    "long": (T.LongType(), pa.int64()),
    "ints": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),
}


def pieces(text: str) -> list[str]:
    """``text`` cut before spaces, which no token spans."""
    found, at = [], 0
    while at < len(text):
        end = text.find(" ", at + PIECE)
        end = len(text) if end < 0 else end
        found.append(text[at:end])
        at = end
    return found


class TokenTree:
    """Sums of characters and tokens over a text's pieces.

    ``chars`` and ``tokens`` are arrays of twice the number of leaves, a power of
    two: node ``i`` sums nodes ``2 i`` and ``2 i + 1``, node 1 is the whole text.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        """The tree over ``(characters, tokens)`` of each piece."""
        size = 1 << max(0, len(leaves) - 1).bit_length()
        sums = []
        for side in (0, 1):
            nodes = [0] * size + [leaf[side] for leaf in leaves] + [0] * (size - len(leaves))
            for i in range(size - 1, 0, -1):
                nodes[i] = nodes[2 * i] + nodes[2 * i + 1]
            sums.append(nodes)
        return cls(*sums)

    def leaf(self, place: int) -> tuple[int, int]:
        """The piece that holds character ``place`` (the last one if the text ends before), and where it starts."""
        node, size, start = 1, len(self.chars) // 2, 0
        place = min(place, self.chars[1] - 1)
        while node < size:
            node *= 2
            if place >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - size, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> TokenTree:
        """The tree with pieces ``first`` to ``last`` replaced; only sums above them change if as many take their place."""
        size = len(self.chars) // 2
        if len(leaves) > last - first + 1:
            old = list(zip(self.chars[size:], self.tokens[size:], strict=True))
            return TokenTree.of([leaf for leaf in old[:first] + leaves + old[last + 1 :] if leaf[0]])
        touched = {first + size + i for i in range(last - first + 1)}
        for node in touched:
            i = node - size - first
            self.chars[node], self.tokens[node] = leaves[i] if i < len(leaves) else (0, 0)
        while touched := {node // 2 for node in touched if node > 1}:
            for node in touched:
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
        return self


def edit_text(text: str, tree: TokenTree, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, TokenTree, int]:
    """Replace characters ``start`` to ``end`` by ``new``: the text, its tree, and how many characters were encoded."""
    start = max(0, min(start, len(text)))
    end = max(start, min(end, len(text)))
    if not text:
        first, last, begin, stop = 0, 0, 0, 0
    else:
        first, begin = tree.leaf(max(0, start - 1))
        last, stop = tree.leaf(end)
        stop += tree.chars[len(tree.chars) // 2 + last]
    region = text[begin:start] + new + text[end:stop]
    leaves = [(len(piece), count(piece)) for piece in pieces(region)]
    return text[:begin] + region + text[stop:], tree.replace(first, last, leaves), len(region)


def _counter(tokenizer_json: str) -> Callable[[str], int]:
    encode = encoder(tokenizer_json).encode
    return lambda text: len(encode(text))


def _with(df: DataFrame, new: dict[str, str], tokenizer_file: str, step: Callable) -> DataFrame:
    """``df`` with columns ``new`` that ``step(count, row)`` gives; columns of those names are replaced."""
    ship_package(df.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = df.sparkSession.sparkContext.broadcast(f.read())  # a few MB, whatever the input
    kept = [c for c in df.columns if c not in new]
    schema = T.StructType([df.schema[c] for c in kept])
    for name, kind in new.items():
        schema = schema.add(name, _KINDS[kind][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer.value)
        for batch in batches:
            rows = [step(count, row) for row in batch.to_pylist()]
            added = [pa.array([row[i] for row in rows], _KINDS[kind][1]) for i, kind in enumerate(new.values())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=[*kept, *new])

    return df.mapInArrow(run, schema)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_tokens`` of ``text`` and the tree behind it, ``tree_chars`` and ``tree_tokens``.

    Null and empty texts have no tokens.  Every row is counted, repeated or not.
    """

    def step(count: Callable[[str], int], row: dict) -> tuple:
        tree = TokenTree.of([(len(piece), count(piece)) for piece in pieces(row["text"] or "")])
        return tree.tokens[1], tree.chars, tree.tokens

    return _with(docs, {"n_tokens": "long", "tree_chars": "ints", "tree_tokens": "ints"}, tokenizer_file, step)


def count_edited(counted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply ``edits`` to rows of :func:`count_tokens` and bring their counts up to date.

    ``edits`` is an array of structs ``start``, ``end``, ``text``: characters
    ``start`` up to ``end`` are replaced by ``text``, one edit after another,
    each in the text that the one before left.  Places beyond the text are moved to
    its end; a null edit, or one with a null place, changes nothing.  ``text``,
    ``n_tokens`` and the tree are replaced; ``n_tokens_before`` keeps the old
    count and ``n_encoded`` tells how many characters were encoded for the new one.
    """

    def step(count: Callable[[str], int], row: dict) -> tuple:
        text, tree, encoded = row["text"], TokenTree(row["tree_chars"], row["tree_tokens"]), 0
        for edit in row["edits"] or ():
            if edit and edit["start"] is not None and edit["end"] is not None:
                text, tree, n = edit_text(text or "", tree, edit["start"], edit["end"], edit["text"] or "", count)
                encoded += n
        return text, tree.tokens[1], tree.chars, tree.tokens, row["n_tokens"], encoded

    new = {"text": "string", "n_tokens": "long", "tree_chars": "ints", "tree_tokens": "ints", "n_tokens_before": "long", "n_encoded": "long"}
    return _with(counted, new, tokenizer_file, step).drop("edits")
