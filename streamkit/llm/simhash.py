"""Near-duplicate texts by SimHash fingerprints and covering bit masks.

A text's 64-bit fingerprint takes, for each bit, the majority over the hashes
of its word shingles, so similar texts differ in few bits.  To find all
fingerprints within ``r`` bits of each other, every bit position gets a
non-zero vector of ``r + 1`` bits, and each of the ``2**(r+1) - 1`` non-zero
vectors ``v`` gives one mask: the positions whose vector has an odd product
with ``v``.  For any ``r`` positions some ``v`` is orthogonal to all of their
vectors, so two fingerprints that differ only there agree under that mask and
meet in its table.  Nothing within the radius is missed.

Within a table's bucket, fingerprints are not compared pair by pair.  Each one
names the values reachable from it by flipping free bits, half the radius
away, and those that name the same value are linked to one of them.  This
yields the same groups as all pairs, with work in proportion to the rows.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.graph import components
from streamkit.llm.stored import stored
from streamkit.session import ship_package

BITS = 64
HASH_SEED = 42
#: Hashes whose bits are counted at a time; bounds the memory a long text takes.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text.

    ``A-Z`` are lower-cased, words are what lies between ASCII white space, and
    shingles are runs of ``shingle_words`` words joined by one space, counted
    as often as they occur.  A text with fewer words is one shingle; a text
    without words, like a null, has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    cuts = list(zip(starts[: len(words) - last].tolist(), ends[last:].tolist(), strict=True))
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for i in range(0, len(cuts), _BLOCK):
        part = cuts[i : i + _BLOCK]
        hashes = np.fromiter((digest(line[s:e], HASH_SEED) for s, e in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(cuts)).tolist())


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` as a bigint column (the same 64 bits, signed)."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(fingerprint(t, shingle_words)) for t in texts], dtype="int64")

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are all left out by at least one of them."""
    n = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if ((i % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _flips(mask: int, most: int) -> list[int]:
    """Every way to flip up to ``most`` of the bits that ``mask`` leaves free."""
    free = [1 << i for i in range(BITS) if not mask >> i & 1]
    return [sum(c) for k in range(most + 1) for c in combinations(free, k)]


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(fingerprint, centre)`` that connect all fingerprints within ``max_bits`` of each other.

    ``fingerprints`` has one bigint column ``fingerprint`` without repeats.
    Every link joins two fingerprints at most ``max_bits`` apart, and any two
    that close are joined directly or through a third.  ``max_bits`` is 0 to 4;
    the values named per fingerprint grow with its half as an exponent.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4")
    masks, near, far = covering_masks(max_bits), max_bits // 2, max_bits - max_bits // 2
    keys = F.array(
        *(F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks))
    )
    tables = fingerprints.select("fingerprint", F.inline(keys))
    shared = (
        tables.groupBy("t", "key")
        .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("a != b")
        .select("t", "key")
    )
    met = tables.join(shared, ["t", "key"], "left_semi")
    flips = F.array(*(F.lit([_signed(x) for x in _flips(m, far)]) for m in masks))
    named = met.select("fingerprint", F.explode(F.element_at(flips, F.col("t") + 1)).alias("flip"))
    values = named.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")).agg(
        F.min(F.when(F.bit_count("flip") <= near, F.col("fingerprint"))).alias("centre"),
        F.collect_set("fingerprint").alias("all"),  # each is a few flips from the value, so there are few
    )
    return (
        values.where(F.size("all") > 1)
        .select(F.explode("all").alias("fingerprint"), "centre")
        .where("fingerprint != centre")
        .distinct()
    )


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Each row's columns but ``text``, with its ``fingerprint``, its group as ``component`` and the group's smallest ``doc_id``."""
    ship_package(docs.sparkSession)
    others = [c for c in docs.columns if c != "text"]
    marks = stored(docs.select(*others, fingerprint_column("text", shingle_words).alias("fingerprint")), "simhash")
    distinct = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = near_fingerprints(distinct.select("fingerprint"), max_bits)
    groups = components(links, "fingerprint", "centre").select(F.col("node").alias("fingerprint"), "component")
    named = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = stored(named.join(least, "component").select("fingerprint", "component", "component_id"), "simhash")
    return marks.join(ids, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents link when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored.  Null and empty texts have fingerprint 0 and link like
    any other.  Repeated rows are each returned.  A null ``doc_id`` names no
    component: such a row gets its group's smallest known id, or null.
    """
    return _grouped(docs.select("doc_id", "text"), shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest ``doc_id`` stays.

    All columns are kept.  Different texts under one ``doc_id`` are documents of
    their own, and of rows that repeat both, one stays.  Rows without a
    ``doc_id`` can't be told apart and stay as they are.
    """
    text_key = F.xxhash64("text").alias("__text")
    known = docs.where("doc_id is not null")
    groups = _grouped(known.select("doc_id", text_key, "text"), shingle_words, max_bits)
    first = groups.where("doc_id = component_id").groupBy("component", "doc_id").agg(F.min("__text").alias("__text"))
    kept = known.select("*", text_key).join(first, ["doc_id", "__text"], "left_semi").dropDuplicates(["doc_id", "__text"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents: three-word shingles, two bits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
