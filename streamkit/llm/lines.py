"""Remove lines that repeat across documents, exactly or but for one character.

Boilerplate comes back with small changes: a page number, a date, a typo.
Lines count as the same when one edit (a character added, dropped or replaced)
turns one into the other.  Such lines are found by their segments: cut a line
into one more segment than edits are allowed, and at least one segment is left
untouched.  So lines are indexed by length and segment, a line probes the index
for its own length and for one less, and only lines that meet there are
compared, by a banded bit-parallel edit distance.

Where many lines share a segment, say thousands of variants of one paragraph,
the part that need not match is cut in two again, and one of those parts must
match as well.  This repeats until few lines are left together, so no group is
ever compared pair by pair as a whole.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.columns import let
from streamkit.llm.graph import components
from streamkit.llm.sieve import may_match
from streamkit.llm.stored import stored
from streamkit.session import ship_package

MAX_EDITS = 1
#: Shorter lines are the same only if they are equal: in them, one character makes another line.
MIN_CHARS = 20
#: Larger groups are cut further before their lines are compared.
GROUP = 16


def within_edits(a: str, b: str, most: int = MAX_EDITS) -> bool:
    """Whether at most ``most`` edits turn ``a`` into ``b``.

    Bit ``d`` of ``reached[e]`` says that the first ``t - most + d`` characters
    of ``a`` turn into the first ``t`` of ``b`` with ``e`` edits or fewer; only
    lengths that differ by ``most`` or less are followed.
    """
    if abs(len(a) - len(b)) > most:
        return False
    places: dict[str, int] = {}
    for i, mark in enumerate(a):
        places[mark] = places.get(mark, 0) | 1 << (i + most)
    band = (1 << 2 * most + 1) - 1
    reached = [band & (1 << most + e + 1) - (1 << most) for e in range(most + 1)]
    for t, mark in enumerate(b):
        same = places.get(mark, 0) >> t & band
        before, reached = reached, [reached[0] & same]
        for e in range(1, most + 1):
            reached.append((before[e] & same | before[e - 1] | before[e - 1] >> 1 | reached[-1] << 1) & band)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + most) & 1)


def _close(a: str, b: str) -> Column:
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([within_edits(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    return close(a, b)


def _parts(size: str, head: str, tail: str) -> Column:
    """Of a line's part that need not match yet, the first or else the second half now must."""
    free = f"({size} - {head} - {tail})"
    first, second = f"{head} + {free} div 2", f"{tail} + {free} - {free} div 2"
    return F.expr(f"array(struct(int({first}) AS head, {tail} AS tail), struct({head} AS head, int({second}) AS tail))")


def _key() -> Column:
    return F.xxhash64("size", "head", "tail", F.expr("left(line, head)"), F.expr("right(line, tail)"))


def _segments(lines: DataFrame) -> DataFrame:
    """Each line under its own length and one less, with the first half or the second as its matching part."""
    sizes = F.explode(F.array(F.length("line"), F.length("line") - 1))
    cut = lines.withColumn("size", sizes).withColumns({"head": F.lit(0), "tail": F.lit(0)})
    return _halved(cut)


def _halved(cut: DataFrame) -> DataFrame:
    rest = [c for c in cut.columns if c not in ("head", "tail", "key")]
    return cut.select(*rest, F.inline(_parts("size", "head", "tail"))).withColumn("key", _key())


def near_lines(lines: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between the ids of all lines that one edit turns into each other.

    ``lines`` holds distinct texts ``line`` under bigint ids ``id``.
    """
    open_, links = _segments(lines), None
    while True:
        count = open_.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        groups = stored(open_.join(stored(count, "line-groups"), "key"), "line-groups")
        ready = f"n <= {GROUP} OR size - head - tail <= 1"  # the latter differ in two characters at most
        few = groups.where(ready).select("key", "size", "id", "line")
        one, other = few.where("length(line) = size").alias("a"), few.alias("b")
        pairs = one.join(other, F.expr("a.key = b.key AND a.size = b.size AND (length(b.line) > b.size OR a.id < b.id)"))
        found = pairs.where(_close("a.line", "b.line")).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
        links = found if links is None else links.union(found)
        crowded = groups.where(f"NOT ({ready})").drop("n")
        if crowded.isEmpty():
            return links
        open_ = _halved(crowded)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, places)``: for each document with such lines, the numbers of those that an earlier line repeats.

    Different texts under one ``doc_id`` are documents of their own, told apart
    by ``text_key``, the ``xxhash64`` of the text.  Lines are numbered from 0;
    earlier is a smaller ``doc_id``, then ``text_key``, then number.  Lines link when equal, or within one edit at :data:`MIN_CHARS`
    characters or more, and of all lines reachable over links the earliest
    stays.  Empty lines and rows without ``doc_id`` take no part.
    """
    ship_package(docs.sparkSession)
    every = docs.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    every = every.where("line != ''").withColumn("mark", F.unhex(F.md5("line")))
    long = every.where(F.length("line") >= MIN_CHARS).select("mark", "line")

    keys = _segments(long).select("key", "mark")
    shared = keys.groupBy("key").agg(F.min("mark").alias("a"), F.max("mark").alias("b")).where("a != b").select("key")
    shared = stored(shared, "line-keys")
    met = stored(may_match(keys, shared, "key").join(shared, "key", "left_semi").select("mark").distinct(), "line-marks")
    texts = may_match(long, met, "mark").join(met, "mark", "left_semi").groupBy("mark").agg(F.first("line").alias("line"))
    lines = stored(texts.withColumn("id", F.monotonically_increasing_id()), "lines")
    near = components(near_lines(lines.select("id", "line")), "a", "b")
    classes = stored(lines.join(near, F.col("id") == F.col("node")).select("mark", "component"), "line-classes")

    place = ("doc_id", "text_key", "place")
    placed = every.select(*place, "mark").join(classes, "mark", "left")
    placed = placed.select(*place, F.coalesce(F.col("component").cast("string").cast("binary"), "mark").alias("class"))
    first = placed.groupBy("class").agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"), "line-firsts")
    later = placed.join(first, "class").where(F.struct(*place) != F.col("first"))
    return later.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("place")).alias("places"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; ``n_lines`` and ``n_removed`` count the lines before and the cut ones.

    See :func:`repeated_lines` for what repeats.  All rows stay, also those that
    lose every line and those without text or ``doc_id``; other columns are
    kept, but for ones named like the two new columns.
    """
    repeats = repeated_lines(docs).toDF("__doc_id", "__text_key", "__places")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places"))
    text = let(lines, lambda cut: F.array_join(F.transform(kept, lambda i: F.get(cut, i)), "\n"))  # the text is split once
    joined = docs.join(repeats, (F.col("doc_id") == F.col("__doc_id")) & (F.xxhash64("text") == F.col("__text_key")), "left")
    changed = joined.withColumns(
        {
            "n_lines": F.coalesce(F.when(F.col("text").isNotNull(), F.size(lines)), F.lit(0)),
            "n_removed": F.coalesce(F.when(F.col("__places").isNotNull(), F.size("__places")), F.lit(0)),
            "text": F.when(F.col("__places").isNull(), F.col("text")).otherwise(text),
        }
    )
    return changed.select(*(c for c in docs.columns if c not in ("n_lines", "n_removed")), "n_lines", "n_removed")


def deduplicated_lines(spark, folder: str) -> DataFrame:
    """The stored documents without lines that repeat an earlier one."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
