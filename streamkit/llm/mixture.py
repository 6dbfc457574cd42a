"""Mix document sources to target weights by Poisson replication.

A source that should make up more of the training data than it does is
repeated, one that should make up less is thinned.  Each document is copied
``k`` times, with ``k`` drawn from a Poisson distribution whose mean is its
source's repetition rate.  The draw inverts the distribution at a number hashed
from the document and a seed, so it needs no state, and a repeated or resumed
run makes the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.llm.columns import let
from streamkit.llm.stored import stored

#: Larger rates are drawn in parts: from about 745 on, ``exp(-rate)`` is 0 and nothing is left to invert.
MOST_RATE = 500


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A number from 0 up to but not including 1, hashed from ``columns``; 52 bits are even."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) / F.lit(float(1 << 52))


def poisson(rate: Column, u: Column) -> Column:
    """The smallest ``k`` at which a Poisson distribution of mean ``rate`` reaches more than ``u``.

    ``rate`` may be up to 700, see :func:`draw` for more; null gives 0.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")  # beyond it lies less than a double can tell from 0
    start = F.struct(F.exp(-rate).alias("p"), F.exp(-rate).alias("reached"), F.lit(0).alias("k"))

    def step(at: Column, k: Column) -> Column:
        p = at.p * rate / k
        more = F.struct(p.alias("p"), (at.reached + p).alias("reached"), k.alias("k"))
        return F.when(at.reached > u, at).otherwise(more)

    return F.coalesce(F.aggregate(F.sequence(F.lit(1), most), start, step, lambda at: at.k), F.lit(0))



def draw(rate: Column, *columns: Column | str, seed: int = 0) -> Column:
    """A Poisson number of mean ``rate``, however large, hashed from ``columns``; null gives 0.

    The sum of independent Poisson numbers is one too, and its mean is the sum
    of theirs, so a large rate is drawn in equal parts.
    """
    parts = F.greatest(F.ceil(rate / MOST_RATE), F.lit(1)).cast("int")

    def total(part_rate: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + poisson(part_rate, uniform(part, *columns, seed=seed))
        )

    return let(rate / parts, total)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5) -> DataFrame:
    """``(source, rate)``: how often each source's documents repeat on average.

    ``weights`` gives each source's share of the mixed characters, in any unit;
    sources that it doesn't name are left out.  Without it, a source's share is
    its size to the power ``temperature``, which lifts small sources and lowers
    large ones.  The mix is about as long as the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(float(temperature))))
    else:
        given = F.coalesce(*(F.when(F.col("source") == k, float(w)) for k, w in weights.items()), F.lit(0.0))
        shares = sizes.withColumn("weight", given)
    size, weight = shares.agg(F.sum("size"), F.sum("weight")).first()
    rate = F.lit(float(size or 0)) * F.col("weight") / (F.lit(float(weight or 1)) * F.nullif("size", F.lit(0)))
    return shares.select("source", F.coalesce(rate, F.lit(0.0)).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5, seed: int = 0
) -> DataFrame:
    """``docs``, each row repeated as its source's rate asks, in random order; ``copy`` counts a row's repeats from 1.

    See :func:`repetition_rates` for ``weights`` and ``temperature``.  ``docs``
    needs ``doc_id``, ``source`` and ``text`` and keeps all columns; one named
    ``copy`` is replaced.  Rows without a source are a source of their own,
    which ``weights`` can't name.  Rows equal in ``doc_id`` and text are copied
    equally often.  A source of empty texts only has no length to weigh and is
    left out.
    """
    # stored, so that Spark knows how small it is and doesn't move all texts by source to join it
    rates = stored(repetition_rates(docs, weights, temperature).toDF("__source", "__rate"), "source-rates")
    drawn = docs.join(rates, F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), draw(F.col("__rate"), "doc_id", "text", seed=seed)))
    )
    place = uniform("doc_id", "copy", seed=seed + 1)
    mixed = drawn.where("copy > 0").withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
    return mixed.select(*(c for c in docs.columns if c != "copy"), "copy")


def mixed_documents(spark, folder: str) -> DataFrame:
    """The stored documents with their sources evened out: shares follow the square root of a source's size."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
