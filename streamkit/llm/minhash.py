"""Document fingerprints whose agreement estimates how much two texts share.

A text's shingles (runs of words) are hashed, and each of many universal hash
functions keeps the smallest value it gives any of them.  The chance that two
texts agree on one such value is the Jaccard similarity of their shingle sets.
Near duplicates are found by bands: texts that agree on all values of a band
meet in Spark, and the similarity of their shingle sets is then computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.graph import components
from streamkit.llm.stored import stored
from streamkit.session import ship_package

HASHES = 128
SHINGLE_WORDS = 5
#: Values in a band.  With 32 bands of 4, texts that are 0.8 alike miss each other once in ten million times.
BAND = 4
SIMILAR = 0.8

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SCALE, _SHIFT = np.random.default_rng(7).integers(0, 1 << 64, (2, HASHES, 1), np.uint64)
_SCALE |= np.uint64(1)
#: Shingles that are hashed, and that meet all hash functions, at a time.
_BLOCK, _FEW = 1 << 15, 1 << 10


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit hashes of a text's shingles, in order.

    ``A-Z`` are lower-cased and words lie between ASCII white space.  A text of
    fewer words is one shingle; null and empty texts have none.  A shingle's
    hash is a polynomial of its bytes, taken from running sums over the text.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line = np.frombuffer(b" ".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = min(shingle_words, len(words)) - 1
    starts, ends = np.concatenate(([0], ends[:-1] + 1))[: len(words) - last], ends[last:]
    found = []
    for i in range(0, len(starts), _BLOCK):
        s, e = starts[i : i + _BLOCK], ends[i : i + _BLOCK]
        part = line[s[0] : e[-1]].astype(np.uint64) + np.uint64(1)
        back = np.cumprod(np.full(len(part), _BACK, np.uint64))
        sums = np.concatenate(([np.uint64(0)], np.cumsum(part * back)))
        ahead = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(part), _BASE, np.uint64))))
        value = (sums[e - s[0]] - sums[s - s[0]]) * ahead[e - s[0]]
        value = (value ^ value >> np.uint64(32)) * _MIX
        found.append(value ^ value >> np.uint64(32))
    return np.concatenate(found)


def signature(text: str | None) -> bytes:
    """The fingerprint of a text: :data:`HASHES` values, of which two bytes each are kept."""
    shingles = shingle_hashes(text)
    least = np.full(HASHES, (1 << 32) - 1, np.uint64)
    for i in range(0, len(shingles), _FEW):
        least = np.minimum(least, ((_SCALE * shingles[i : i + _FEW] + _SHIFT) >> np.uint64(32)).min(axis=1))
    return least.astype("<u2").tobytes()


def signature_column(docs: DataFrame, text: Column | str) -> Column:
    """:func:`signature` of a column of ``docs``, as binary."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(signature)

    return of(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of values, 0 to 1, on which two fingerprints agree; null if either is."""

    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        both = [None if x is None or y is None else float(np.mean(np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2"))) for x, y in zip(a, b)]
        return pd.Series(both, dtype="float64")

    return of(a, b)


def jaccard(a: str | None, b: str | None) -> float:
    """The similarity of two texts' shingle sets; 1 if neither has any."""
    x, y = np.unique(shingle_hashes(a)), np.unique(shingle_hashes(b))
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return shared / (len(x) + len(y) - shared) if len(x) + len(y) else 1.0


def _alike(a: str, b: str, least: float) -> Column:
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([jaccard(x, y) >= least for x, y in zip(a, b, strict=True)], dtype=bool)

    return alike(a, b)


def near_duplicates(docs: DataFrame, least: float = SIMILAR) -> DataFrame:
    """``(doc_id, component_id)``: documents linked by shingle sets at least ``least`` alike, named by the smallest id.

    Texts that agree on a band are compared to the first of them; those that
    differ from it are then compared to the first of the rest, and so on until
    every text has met one that it resembles or is such a first text itself.
    Equal fingerprints are compared once.  ``docs`` needs ``doc_id`` and
    ``text``; rows without ``doc_id`` are left out, and null texts count as empty.
    """
    known = docs.where("doc_id is not null").select("doc_id", "text")
    marks = stored(known.select("doc_id", signature_column(docs, "text").alias("mark")), "minhash")
    firsts = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("id")), "minhash")
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)), lambda i: F.xxhash64(i, F.substr("mark", i * 2 * BAND + 1, F.lit(2 * BAND))))
    open_ = firsts.select("id", F.explode(bands).alias("band"))
    texts = known.join(firsts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = None
    while True:
        centres = stored(open_.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n"), "minhash")
        met = stored(open_.join(centres, "band").where("id != centre"), "minhash")
        if met.isEmpty():
            break
        pairs = met.select("id", "centre").distinct()
        both = pairs.join(texts.toDF("id", "a"), "id").join(texts.toDF("centre", "b"), "centre")
        found = stored(both.where(_alike("a", "b", least)).select("id", "centre"), "minhash")
        links = found if links is None else links.union(found)
        open_ = met.join(found, ["id", "centre"], "left_anti").select("id", "band")
    named = firsts.withColumn("component_id", F.col("id"))
    if links is not None:
        groups = components(links, "id", "centre")
        named = firsts.join(groups, F.col("id") == F.col("node"), "left").withColumn("component_id", F.coalesce("component", "id"))
    return marks.join(stored(named.select("mark", "component_id"), "minhash"), "mark").select("doc_id", "component_id")
