"""Texts as files of token ids, and the way back.

A folder of token files holds the ids of whole documents, in ascending
``doc_id`` order unless another is asked for.  Files are Parquet, so any storage that Spark reaches can
hold them and a lost task leaves no half-written file.  Each row is a run of
documents: ``file`` and ``first`` place it (its file's number, and the ids
before it in that file), ``doc_ids`` and ``lengths`` describe its documents,
and ``data`` with ``block_starts`` are their ids in packed blocks (see
:mod:`streamkit.llm.blocks`).
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamkit.llm import blocks
from streamkit.llm.encoder import encoder
from streamkit.session import fresh_dir, ship_package

END_ID = 1
#: By id; rows that repeat one are ordered by text.
BY_ID = ("doc_id", "text")
#: A run of documents is closed once it has this many ids.
RUN_IDS = 1 << 19
_RUN = "file int, first long, doc_ids array<long>, lengths array<int>, block_starts array<long>, data binary"


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, order: Sequence[Column | str] = BY_ID
) -> None:
    """Encode ``text`` of every row of ``docs`` and write the ids to a new folder ``path``.

    ``end_id`` follows each document.  Null texts count as empty.  Documents lie
    in ascending ``order``, nulls first, and rows that repeat a ``doc_id`` are
    written each.  Files are cut by the first column of ``order``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())  # a few MB, whatever the input

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, first = encoder(tokenizer.value).encode, TaskContext.get().partitionId(), 0
        ids, held, end = [], [], np.array([end_id], "<u2")

        def run() -> pa.RecordBatch:
            data, starts = blocks.pack(np.concatenate([x for pair in ids for x in (pair, end)]))
            row = [file, first, held, [len(x) + 1 for x in ids], starts, data]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
            names = ["file", "first", "doc_ids", "lengths", "block_starts", "data"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(encode(text.as_py()))
                held.append(doc_id)
                size += len(ids[-1]) + 1
                if size >= RUN_IDS:
                    yield run()
                    first, size = first + size, 0
                    ids, held = [], []
        if held:
            yield run()

    ordered = docs.repartitionByRange(order[0]).sortWithinPartitions(*order).select("doc_id", "text")
    ordered.mapInArrow(runs, _RUN).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for each document in the token files of ``path``.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids`` are its ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.schema(_RUN).parquet(path)
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = files.groupBy("file").agg(F.sum(lengths).alias("size"))  # a row for each file
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = blocks.unpack(row["data"], row["block_starts"])
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["file"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first"]),
                        pa.array(row["lengths"], pa.int64()),
                        pa.array([ids[s:e].tobytes() for s, e in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["file", "doc_id", "start", "n_tokens", "ids"],
                )

    found = files.mapInArrow(documents, "file int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids"
    )


def token_index(docs: DataFrame, tokenizer_file: str, order: Sequence[Column | str] = BY_ID) -> DataFrame:
    """Write ``docs`` as token files in the shared folder, and describe each document as read back.

    See :func:`write_tokens` for ``order``.  Returns ``(doc_id, start, n_tokens, ids_crc32)``; the last is the unsigned
    CRC-32 of the document's ids as little-endian unsigned 32-bit integers.
    """
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file, order=order)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents as token files, by the tokenizer ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return token_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
