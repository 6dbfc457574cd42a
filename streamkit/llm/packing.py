"""Pack documents into token sequences of a fixed size with little padding.

Every task packs its own documents, a few million ids at a time, so no text or
id moves to be packed.  Documents longer than a sequence are first cut into full
ones; what is left of them, and all shorter documents, are placed by best-fit
decreasing: the longest first, each where it leaves the least room.  Where that
leaves more than :data:`SLACK` ids free, the emptiest sequences are taken apart
to fill the others, so each batch leaves at most one sequence partly filled.  It
goes on with the next batch, and the last ones of all tasks are packed together.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.llm.byte_encoder import process_encoder
from streamkit.session import fresh_dir, ship_package

SIZE = 2048
END_ID = 1
#: Ids that a sequence may lack before a document is cut to fill it: under one in a hundred.
SLACK = 16
#: Ids that a task packs at a time.
BATCH_IDS = 1 << 22
#: Tasks whose last sequences are packed together by one task.
_TOGETHER = 1000
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary, task int"


class Piece(NamedTuple):
    """Ids ``start`` and on of a document of ``doc_tokens`` ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Sequence:
    """Pieces that lie one after another, and the ids for which there is room behind them."""

    def __init__(self, size: int):
        self.room, self.pieces = size, []

    def put(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids)


class OpenSequences:
    """Sequences by their room: a segment tree whose nodes count the sequences below them."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._held: list[list[Sequence]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += by
            node >>= 1

    def add(self, sequence: Sequence) -> None:
        self._held[sequence.room].append(sequence)
        self._change(sequence.room, 1)

    def take(self, length: int) -> Sequence | None:
        """Remove and return a sequence with the least room that is at least ``length``."""
        node = self._leaves + length
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._held[room].pop()

    def all(self) -> list[Sequence]:
        """Every sequence, those with the least room first."""
        return [sequence for held in self._held for sequence in held]


def pack(pieces: Iterable[Piece], size: int = SIZE, slack: int = SLACK) -> tuple[list[Sequence], list[Piece]]:
    """``pieces`` in sequences that lack at most ``slack`` ids, and the pieces that are too few to fill another."""
    done, short = [], []
    for piece in pieces:
        while len(piece.ids) >= size:
            full, piece = piece.cut(size)
            done.append(Sequence(size))
            done[-1].put(full)
        if len(piece.ids):
            short.append(piece)
    open_ones = OpenSequences(size)
    for piece in sorted(short, key=lambda p: -len(p.ids)):
        sequence = open_ones.take(len(piece.ids)) or Sequence(size)
        sequence.put(piece)
        open_ones.add(sequence)
    partly = open_ones.all()
    fullest = 0
    spare: list[Piece] = []
    while fullest < len(partly):
        sequence = partly[fullest]
        while sequence.room > slack and (spare or fullest < len(partly) - 1):
            if not spare:
                spare = partly.pop().pieces
            piece = spare.pop()
            if len(piece.ids) > sequence.room:
                piece, rest = piece.cut(sequence.room)
                spare.append(rest)
            sequence.put(piece)
        if sequence.room > slack:
            return done + partly[:fullest], sequence.pieces
        fullest += 1
    return done + partly, spare


def _rows(sequences: list[Sequence], first_id: int | None, task: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(8)]
    for i, sequence in enumerate(sequences):
        offset = 0
        for p in sequence.pieces:
            place = None if first_id is None else first_id + i
            row = (p.doc_id, p.start, len(p.ids), p.doc_tokens, place, offset, p.ids.astype("<u4").tobytes(), task)
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            offset += len(p.ids)
    kinds = [pa.int64()] * 6 + [pa.binary(), pa.int32()]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "task"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _packed(pieces: Iterable[Piece], size: int, slack: int, first_id: int, keep_last: bool) -> Iterator[pa.RecordBatch]:
    """Rows of one task.  Its last, partly filled sequence gets an id only if ``keep_last``."""
    task = TaskContext.get().partitionId()
    following = first_id + (task << 36)
    held: list[Piece] = []
    ids = 0
    for piece in pieces:
        held.append(piece)
        ids += len(piece.ids)
        if ids >= BATCH_IDS:
            sequences, held = pack(held, size, slack)
            yield _rows(sequences, following, task)
            following += len(sequences)
            ids = sum(len(p.ids) for p in held)
    sequences, held = pack(held, size, slack)
    yield _rows(sequences, following, task)
    if held:
        last = Sequence(size)
        for piece in held:
            last.put(piece)
        yield _rows([last], following + len(sequences) if keep_last else None, task)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, size: int = SIZE, end_id: int = END_ID, slack: int = SLACK
) -> DataFrame:
    """Encode ``text`` of every row of ``docs`` and pack the ids into sequences of at most ``size``.

    ``end_id`` follows each document; null texts count as empty, and rows that
    repeat a ``doc_id`` are packed each.  Returns a row for each piece of a
    document: ``doc_id``, ``start`` (the document's ids before it), ``length``,
    ``doc_tokens`` (all the document's ids), ``sequence_id``, ``offset`` (where
    it lies in the sequence) and ``ids`` (little-endian unsigned 32-bit
    integers).  All sequences but one for every thousand tasks lack at most
    ``slack`` ids.  The pieces are written to the shared folder once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = fresh_dir(spark, "packed")
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())  # a few MB, whatever the input

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = process_encoder(tokenizer.value, path).encode, np.array([end_id], "<u2")

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    ids = np.concatenate([encode(text.as_py()), end])
                    yield Piece(doc_id, 0, len(ids), ids)

        return _packed(pieces(), size, slack, 0, keep_last=False)

    def repacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield Piece(row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], "<u4"))

        return _packed(pieces(), size, slack, 1 << 62, keep_last=True)

    docs.select("doc_id", "text").mapInArrow(encoded, PIECE).write.option("compression", "zstd").parquet(path)
    written = spark.read.schema(PIECE).parquet(path)
    last = written.where("sequence_id IS NULL").repartition(F.expr(f"task div {_TOGETHER}"))
    last = last.sortWithinPartitions("task", "offset").mapInArrow(repacked, PIECE)
    return written.where("sequence_id IS NOT NULL").union(last).drop("task")


def sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the pieces of each sequence joined, as a training job reads them."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # a sequence's few pieces
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the stored documents lies, by the tokenizer ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = F.crc32("ids").alias("ids_crc32")
    return packed.select("doc_id", "start", "length", ids, "doc_tokens", "sequence_id", "offset")
