"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkit.llm.stored import stored


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link; a component's name is its smallest node.

    ``links`` holds one pair of bigint nodes per row, in any direction, repeats
    and self-links allowed; rows with a null node are no links.  Alternates two
    steps until nothing changes: each node's larger neighbours move to its
    smallest neighbour, then its smaller ones do.  The number of passes grows
    with the logarithm of the longest chain, and every pass only groups and
    joins pairs, so no component is ever gathered in one place.
    """
    now = stored(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    seen = _fingerprint(now)
    while seen[0]:
        both = now.select(F.col("high").alias("node"), F.col("low").alias("other")).union(now.select("low", "high"))
        least = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = (
            both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("m").alias("low"))
        ).distinct()
        root = larger.groupBy("high").agg(F.min("low").alias("m"))
        smaller = larger.join(root, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        now = stored(smaller.union(root).distinct(), "links")
        before, seen = seen, _fingerprint(now)
        if seen == before:
            break
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select("low", "low").distinct()
    )
