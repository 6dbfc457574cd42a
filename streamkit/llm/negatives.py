"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives do.

All rows are cut into slabs by their first coordinate, and anchors into blocks.
Every block meets every slab once, in a task that holds just these two and
searches the slab's R-tree, so neither memory nor a broadcast grows with the
data.  Only each slab's best few rows for an anchor travel on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkit.llm.rtree import RTree
from streamkit.llm.stored import stored
from streamkit.session import ship_package

POSITIVES = NEGATIVES = 5
#: Scores that count as hard, in percent of the positive's score.
LOWEST, HIGHEST = 80, 100
#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256
#: Rows in a slab and anchors in a block, at most on average.
SLAB, BLOCK = 1 << 17, 1 << 14


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of whole numbers; shorter vectors end in zeros."""
    rows = column.combine_chunks()
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(rows), sizes.max(initial=0)))
    values[np.arange(values.shape[1]) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    return np.floor(values * SCALE)


def _searched(rows: DataFrame, anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
    """``search(tree, anchor, vector)`` for every anchor in the tree of every slab."""
    slabs, blocks = rows.agg(F.max("slab")).first()[0], anchors.count() // BLOCK
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks))))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks + 1)).cast("int")
    anchors = anchors.withColumn("block", block).withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs or 0))))
    names = [field.split()[0] for field in schema.split(", ")]

    def meet(slab: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(slab) and len(asking):
            tree = RTree(slab["vec_id"].to_numpy(), slab["label"].to_numpy(), _vectors(slab["embedding"]))
            vectors = _vectors(asking["embedding"])
            for anchor, vector in zip(asking.drop_columns("embedding").to_pylist(), vectors, strict=True):
                found.extend(search(tree, anchor, vector))
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.table({name: pa.array(list(column), pa.int64()) for name, column in zip(names, columns, strict=True)})

    return rows.groupBy("slab", "block").cogroup(anchors.groupBy("slab", "block")).applyInArrow(meet, schema)


def _first(rows: DataFrame, most: int, keys: list[str], score: str, row: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
) -> DataFrame:
    """The hardest ``negatives`` for each of an anchor's first ``positives``.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Rows with a null in
    them or a component that isn't finite take no part; of rows that repeat a
    ``vec_id``, the one with the least label and vector does.  A shorter vector
    counts as if it ended in zeros.  Scores are inner products of components
    times 256, rounded down; they must fit 64 bits.  Higher scores come first,
    ties by smaller ``vec_id``.  An anchor's positives are the other rows of its
    label; a positive's negatives have another label and between ``lowest`` and
    ``highest`` percent of its score.  Returns ``(anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score)``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    usable = usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    usable = usable.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding")
    usable = stored(usable, "vectors")
    slabs = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-usable.count() // SLAB))
    cut = usable.repartitionByRange(slabs, F.get("embedding", F.lit(0)), "vec_id")  # equal vectors spread by id
    cut = stored(cut.withColumn("slab", F.spark_partition_id()), "slabs")
    anchors = usable.where(is_anchor)

    def alike(tree: RTree, anchor: dict, vector: np.ndarray) -> list[tuple]:
        everything = [(-float("inf"), float("inf"))]
        (best,) = tree.best(vector, anchor["label"], True, anchor["vec_id"], everything, positives)
        return [(anchor["vec_id"], row, score) for score, row in best]

    def others(tree: RTree, anchor: dict, vector: np.ndarray) -> list[tuple]:
        wanted = anchor["positives"]
        ranges = [(-(-lowest * p["score"] // 100), highest * p["score"] // 100) for p in wanted]
        best = tree.best(vector, anchor["label"], False, anchor["vec_id"], ranges, negatives)
        return [
            (anchor["vec_id"], p["row"], p["score"], row, score)
            for p, found in zip(wanted, best, strict=True)
            for score, row in found
        ]

    near = _searched(cut, anchors, alike, "vec_id long, row long, score long")
    near = _first(near, positives, ["vec_id"], "score", "row")
    near = near.groupBy("vec_id").agg(F.collect_list(F.struct("row", "score")).alias("positives"))  # a few rows each
    asking = stored(anchors.join(near, "vec_id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _searched(cut, asking, others, schema)
    hard = _first(hard, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
