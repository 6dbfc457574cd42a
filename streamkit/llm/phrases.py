"""Phrases whose words belong together, found by exact counts over a whole corpus.

Phrases are counted length by length.  Each task counts its share in a trie of
word ids and hands over whole subtrees as sorted runs whenever the trie is full;
Spark then cuts all runs into ranges of the sorted phrases, so that a frequent
first word spreads over as many tasks as it needs, and adds up each range.  A
phrase can only be frequent if both phrases that lack its first or last word
are, so the next pass skips all others by a bit table of fixed size.  Where the
table is crowded it skips less; the counts stay exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm.stored import stored
from streamkit.llm.trie import WORD_BITS, HatTrie
from streamkit.session import ship_package

LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one makes up this share of its occurrences, in percent.
COVERED = 80
TOP = 2000
UNKNOWN_LANG = "und"

#: Bytes of text that a task cuts into words at a time, and phrases that it holds.
_STRETCH, _MOST = 1 << 22, 1_000_000
#: Bits of the table of frequent phrases, 16 MB, and of one of Spark's bitmaps.
_BITS, _BITMAP = 27, 1 << 15
_LOWER = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9
)
_GAP, _BREAK = 0, 1
_RUN = "lang string, phrase string, count long"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # spreads hashes over all bits


class _Numbers(dict):
    """Numbers words as they first appear, after the empty word and the mark between two pieces."""

    def __init__(self):
        super().__init__({b"": _GAP, b"\n": _BREAK})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _hashes(words: Iterator[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)


def _places(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase whose word hashes stand side by side in ``words``."""
    found = np.full(len(words[0]), xxhash.xxh64_intdigest(lang), np.uint64)
    for column in words:
        found = (found ^ column) * _FACTOR
        found ^= found >> np.uint64(32)
    return found >> np.uint64(64 - _BITS)


class _PhraseCounter:
    """Counts phrases of one length in the texts of a task."""

    def __init__(self, length: int, frequent: np.ndarray | None):
        self._length, self._frequent = length, frequent
        self._forget()

    def _forget(self) -> None:
        self._numbers, self._hashed = _Numbers(), np.empty(0, np.uint64)
        self._tries: dict[str, HatTrie] = {}

    def add(self, lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of ``texts``; gives runs if that takes too much memory."""
        parts = b"\n".join(texts).translate(_LOWER).replace(b"\n", b" \n ").split(b" ")
        ids = np.fromiter(map(self._numbers.__getitem__, parts), np.int64, len(parts))
        ids = ids[ids != _GAP]
        starts = np.flatnonzero(self._worth(lang, ids))
        if len(starts):
            trie = self._tries.setdefault(lang, HatTrie(self._length))
            trie.add(ids[starts[:, None] + np.arange(self._length)])
        if len(self._numbers) > 1 << WORD_BITS - 1:
            yield from self.runs()
            self._forget()
        elif sum(map(len, self._tries.values())) > _MOST:
            yield from self.runs(_MOST // 2 // len(self._tries))

    def _worth(self, lang: str, ids: np.ndarray) -> np.ndarray:
        """Where a phrase begins that may be frequent."""
        n = self._length - 1
        if not n or len(ids) <= n:
            return (ids != _BREAK) if not n else np.zeros(0, bool)
        fresh = islice(self._numbers, len(self._hashed), None)
        self._hashed = np.concatenate([self._hashed, _hashes(fresh)])
        hashed, count = self._hashed[ids], len(ids) - n + 1
        places = _places(lang, [hashed[i : i + count] for i in range(n)])
        known = self._frequent[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1
        whole = ids != _BREAK
        for i in range(n):
            known &= whole[i : i + count]
        return known[:-1] & known[1:]

    def runs(self, most: int = 0) -> Iterator[pa.RecordBatch]:
        """Hand over subtrees as sorted runs until each language has at most ``most`` phrases left."""
        words = pa.array(self._numbers, pa.binary())
        ranks = np.empty(len(words), np.int64)
        ranks[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        for lang, trie in self._tries.items():
            taken = list(trie.take(most))
            if taken:
                ids, counts = (np.concatenate(part) for part in zip(*taken, strict=True))
                order = np.lexsort(ranks[ids].T[::-1])
                columns = [words.take(pa.array(column)) for column in ids[order].T]
                phrases = pc.binary_join_element_wise(*columns, b" ") if len(columns) > 1 else columns[0]
                langs = pa.DictionaryArray.from_arrays(np.zeros(len(ids), np.int32), [lang]).cast(pa.string())
                run = pa.table({"lang": langs, "phrase": phrases.cast(pa.string()), "count": counts[order]})
                yield from run.to_batches(max_chunksize=100_000)


def _counted(length: int, frequent: Callable[[], np.ndarray | None]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _PhraseCounter(length, frequent())
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
                held.setdefault(lang, []).append(text.as_py())
                sizes[lang] = sizes.get(lang, 0) + len(held[lang][-1])
                if sizes[lang] > _STRETCH:
                    yield from counter.add(lang, held.pop(lang))
                    del sizes[lang]
        for lang, texts in held.items():
            yield from counter.add(lang, texts)
        yield from counter.runs()

    return count


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """The bits of all ``phrases`` (``lang``, ``phrase``), 16 MB however many there are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                int(_places(lang, [_hashes([word]) for word in phrase.encode().split(b" ")])[0])
                for lang, phrase in zip(*(column.to_pylist() for column in batch.columns), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["place"])

    bits = phrases.select("lang", "phrase").mapInArrow(places, "place long")
    part = F.expr(f"place div {_BITMAP}").alias("part")
    maps = bits.groupBy(part).agg(F.bitmap_construct_agg(F.col("place") % _BITMAP).alias("bits"))
    table = np.zeros((1 << _BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():
        at = row["part"] * _BITMAP // 8
        table[at : at + _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return table


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Count all phrases of up to ``longest`` (at most 4) words that occur ``min_count`` times in their language.

    ``docs`` has ``text`` and ``lang``; null texts are empty, null languages are
    ``und``, repeated rows count each.  A-Z are lower-cased, the marks ``.,;:!?`` and line breaks end a piece,
    spaces and tabs part its words.  Overlapping occurrences count.  Returns
    ``(lang, phrase, length, count)`` and ``(lang, n)``, all words of a language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found, words, table = [], None, None
    for length in range(1, longest + 1):
        count = _counted(length, (lambda: None) if table is None else (lambda table=table: table.value))
        runs = stored(texts.mapInArrow(count, _RUN), "phrase-runs")
        words = words or runs.groupBy("lang").agg(F.sum("count").alias("n"))
        ranges = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase")
        merged = ranges.agg(F.sum("count").alias("count")).where(F.col("count") >= min_count)
        found.append(stored(merged.select("lang", "phrase", F.lit(length).alias("length"), "count"), "phrases"))
        if length < longest:
            table = spark.sparkContext.broadcast(_bit_table(found[-1]))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return phrases, words


def collocations(
    docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, covered: int = COVERED, top: int = TOP
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together rather than apart.

    Phrases are counted as in :func:`frequent_phrases`.  A phrase cut in two
    scores ``floor(2000000 * a / (l + r))``, where ``a``, ``l`` and ``r`` count
    the phrase, its first and its second part; its weakest cut counts, the first
    of equal ones.  A phrase goes if one longer phrase around it makes up
    ``covered`` percent of its occurrences.  Returns ``(lang, rank, phrase, a,
    l, r, n, score)``, ties by more occurrences, then by the phrase's bytes.
    """
    phrases, words = frequent_phrases(docs, longest, min_count)
    candidates = phrases.where("length > 1").withColumnRenamed("count", "a")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, length - 1)")))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("second", F.expr("substring_index(phrase, ' ', k - length)"))
    firsts = phrases.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    seconds = phrases.select("lang", F.col("phrase").alias("second"), F.col("count").alias("r"))
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)").alias("score")
    cuts = cuts.join(firsts, ["lang", "first"]).join(seconds, ["lang", "second"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = candidates.where("length > 2").withColumn("words", F.split("phrase", " "))
    inner = inner.withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, length - size + 1)")))
    inner = inner.select("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    is_covered = F.expr(f"100 * cast(around AS decimal(20, 0)) >= {covered} * cast(a AS decimal(20, 0))")
    free = scored.join(around, ["lang", "phrase"], "left").where(~F.coalesce(is_covered, F.lit(False)))

    free = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # the best of each share first, so that the last ranking gets few rows however many phrases there are
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in ((F.col("lang"), share), (F.col("lang"),)):
        free = free.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    ranked = free.join(F.broadcast(words), "lang")  # a row for each language
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the stored documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
