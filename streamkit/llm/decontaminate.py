"""Find benchmark questions and answers that leaked into documents.

All benchmark texts are cut into windows of consecutive words, and the windows
become one Aho-Corasick automaton.  Each document is normalised and scanned
once, whatever the number of windows; every match is mapped back to the words
it covers and to its place in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.session import ship_package

WINDOW_WORDS = 10
#: Most windows in one automaton, which takes a few KB of memory for each; more windows make more automata.
AUTOMATON_WINDOWS = 100_000
#: Most characters of benchmark text that are sent to every executor.
BENCHMARK_CHARS = 200_000_000

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
#: Lower-cases A-Z and puts a space for every byte that is in no word.
_PLAIN = bytes(b if _WORD.fullmatch(bytes([b])) else 32 for b in range(256)).lower()


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _windows(words: list[bytes], size: int) -> set[bytes]:
    """Each run of ``size`` words, or all of them if they are fewer, with a space around every word."""
    return {b" %s " % b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _automata(benchmark: list[tuple[int | None, str | None]], size: int) -> Iterator[ahocorasick.Automaton]:
    """The windows of all items in automata of bounded size; a match gives its length and item ids."""
    items = defaultdict(set)
    for item_id, text in benchmark:
        for window in _windows(_bytes(text).translate(_PLAIN).split(), size):
            items[window].add(item_id)
    left = iter(sorted(items.items(), key=lambda x: x[0]))
    while part := list(islice(left, AUTOMATON_WINDOWS)):
        automaton = ahocorasick.Automaton()
        for window, ids in part:
            automaton.add_word(window.decode("latin-1"), (len(window), ids))
        automaton.make_automaton()
        yield automaton


def _scan(text: bytes, automata: list[ahocorasick.Automaton]) -> tuple[int, int, list, list]:
    """A text's number of words, how many are in matches, the items matched, and the stretches of original bytes."""
    words = text.translate(_PLAIN).split()
    line = b" %s " % b" ".join(words)
    found = [(end, *match) for automaton in automata for end, match in automaton.iter(line.decode("latin-1"))]
    if not found:
        return len(words), 0, [], []
    borders = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)  # word i lies between borders i and i + 1
    ends = np.array([end for end, _, _ in found])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, np.searchsorted(borders, ends + 1 - [n for _, n, _ in found]), 1)
    np.add.at(change, np.searchsorted(borders, ends), -1)
    hit = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    places = [m.span() for m in _WORD.finditer(text)]
    spans = [(places[a][0], places[b - 1][1]) for a, b in edges.reshape(-1, 2)]
    return len(words), int(hit.sum()), sorted(set().union(*(ids for _, _, ids in found)) - {None}), spans


_READY: dict[tuple, list[ahocorasick.Automaton]] = {}


def find_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``items`` and ``spans`` in place of its other columns than ``doc_id``.

    A window is ``window_words`` consecutive words of an item, or the whole item
    if it has fewer.  ``n_hit`` counts the document's words inside any occurrence
    of a window, ``items`` lists the ``item_id`` of every item with an occurring
    window, and ``spans`` are the stretches of the original text that the hit
    words cover, as ``start`` and ``end`` in characters.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Each row of ``docs`` gives one row,
    repeated or not.  Null and empty texts have no words; items without words
    match nothing, and items without an id count as hits but are not listed.
    Every executor gets the benchmark, so more than :data:`BENCHMARK_CHARS`
    characters of it are refused: split it and run each part.
    """
    ship_package(docs.sparkSession)
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; at most {BENCHMARK_CHARS} are matched at a time")
    rows = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in benchmark.select("item_id", "text").collect()])
    key = (docs.sparkSession.sparkContext.applicationId, rows._jbroadcast.id(), window_words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _READY:
            _READY.clear()
            _READY[key] = list(_automata(rows.value, window_words))
        for batch in batches:
            texts = [_bytes(text.as_py()) for text in batch.column(1)]
            found = [_scan(text, _READY[key]) for text in texts]
            spans = [
                [{"start": len(t[:a].decode("utf-8", "replace")), "end": len(t[:b].decode("utf-8", "replace"))} for a, b in f[3]]
                for t, f in zip(texts, found, strict=True)
            ]
            counts = [pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)]
            items = pa.array([f[2] for f in found], pa.list_(pa.int64()))
            places = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, items, places], names=["doc_id", "n_words", "n_hit", "items", "spans"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_hit long, items array<long>, spans array<struct<start: long, end: long>>"
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold any window of the benchmark; all columns stay.

    Rows that share a ``doc_id`` go together; rows without one stay only if no such row is hit.
    """
    leaks = find_leaks(docs, benchmark, window_words).where("n_hit > 0").select(F.col("doc_id").alias("__leaked")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("__leaked")), "left_anti")


def document_leaks(spark, folder: str) -> DataFrame:
    """What each stored document holds of the stored benchmark, in windows of ten words."""
    read = spark.read.parquet
    found = find_leaks(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
