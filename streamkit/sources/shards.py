"""Lines of growing shard files, rebuilt from the byte chunks appended to them.

A shard's file is its chunks' bytes in ``seq`` order.  Chunk borders fall
anywhere, also inside a line or a multi-byte character, so the job works on
bytes and decodes only whole lines:

1. Each chunk is cut at ``\\n`` into pieces with their offsets in the chunk
   (a vectorised pandas UDF; the only Python in the job).
2. A skew-safe running sum per shard over ``seq`` gives every chunk its byte
   offset in the file and the number of line breaks before it, so a piece
   knows its absolute offset and its line number.
3. Pieces strictly inside a chunk are whole lines already.  Only the first
   and last piece of a chunk can belong to a line that crosses a chunk
   border; just those are grouped by ``(shard, line number)`` and their
   bytes concatenated in order.
4. Complete lines are decoded as UTF-8 with one ``\\r`` before the ``\\n``
   removed.  Bytes after a file's last ``\\n`` stay pending.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamkit.operators.ordered import running, source_bounds

CUT = T.StructType(
    [
        T.StructField("pieces", T.ArrayType(T.BinaryType())),
        T.StructField("starts", T.ArrayType(T.LongType())),
    ]
)


@F.pandas_udf(CUT)
def cut_at_breaks(data: pd.Series) -> pd.DataFrame:
    """Cut each chunk at ``\\n``: k line breaks give k + 1 pieces (the last may
    be empty), each with its byte offset inside the chunk."""
    pieces, starts = [], []
    for chunk in data:
        parts = bytes(chunk).split(b"\n")
        offsets, at = [], 0
        for part in parts:
            offsets.append(at)
            at += len(part) + 1
        pieces.append(parts)
        starts.append(offsets)
    return pd.DataFrame({"pieces": pieces, "starts": starts})


def chunk_pieces(chunks: DataFrame, shard: str = "shard", seq: str = "seq", data: str = "data", bounds=None) -> DataFrame:
    """One row per piece: ``shard, seq, idx, last_idx, piece, start, line_no``.

    ``start`` is the piece's byte offset in the file and ``line_no`` the
    number of line breaks before it.  A piece with ``idx < last_idx`` ends at
    a line break.
    """
    cut = chunks.select(
        F.col(shard).alias("shard"),
        F.col(seq).alias("seq"),
        cut_at_breaks(F.col(data)).alias("cut"),
        F.octet_length(F.col(data)).cast("bigint").alias("len"),
    ).withColumn("breaks", (F.size("cut.pieces") - 1).cast("bigint"))
    placed = running(
        cut,
        ["shard"],
        ["seq"],
        [("bytes_before", "sum", F.col("len")), ("breaks_before", "sum", F.col("breaks"))],
        exclusive=True,
        bounds=bounds,
    )
    exploded = placed.select(
        "shard",
        "seq",
        "bytes_before",
        "breaks_before",
        F.col("breaks").alias("last_idx"),
        F.posexplode(F.arrays_zip(F.col("cut.pieces").alias("piece"), F.col("cut.starts").alias("at"))).alias("idx", "p"),
    )
    return exploded.select(
        "shard",
        "seq",
        "idx",
        "last_idx",
        F.col("p.piece").alias("piece"),
        (F.col("bytes_before") + F.col("p.at")).alias("start"),
        (F.col("breaks_before") + F.col("idx")).alias("line_no"),
    )


def line_text(raw: Column) -> Column:
    """UTF-8 text of a line's bytes without one trailing ``\\r``; invalid
    bytes become U+FFFD."""
    return F.regexp_replace(F.make_valid_utf8(raw.cast("string")), "\r\\z", "")


def complete_lines(chunks: DataFrame, shard: str = "shard", seq: str = "seq", data: str = "data", bounds=None) -> DataFrame:
    """One row per complete line: ``shard, offset, value, end``.

    ``end`` is the byte position just after the line's ``\\n``.
    """
    if bounds is None:
        bounds = source_bounds(chunks, seq)
    pieces = chunk_pieces(chunks, shard, seq, data, bounds)
    inner = pieces.filter((F.col("idx") > 0) & (F.col("idx") < F.col("last_idx"))).select(
        "shard",
        F.col("start").alias("offset"),
        F.col("piece").alias("raw"),
        (F.col("start") + F.octet_length("piece") + 1).alias("end"),
    )
    edges = pieces.filter((F.col("idx") == 0) | (F.col("idx") == F.col("last_idx")))
    grouped = edges.groupBy("shard", "line_no").agg(
        F.min("start").alias("offset"),
        F.sort_array(F.collect_list(F.struct("seq", "idx", "piece"))).alias("parts"),
        F.max((F.col("idx") < F.col("last_idx")).cast("int")).alias("ended"),
        F.max(F.col("start") + F.octet_length("piece")).alias("break_at"),
    )
    crossing = grouped.filter(F.col("ended") == 1).select(
        "shard",
        "offset",
        F.aggregate("parts", F.lit(b"").cast("binary"), lambda acc, p: F.concat(acc, p["piece"])).alias("raw"),
        (F.col("break_at") + 1).alias("end"),
    )
    lines = inner.unionByName(crossing)
    return lines.select("shard", "offset", line_text(F.col("raw")).alias("value"), "end")


def file_lengths(chunks: DataFrame, shard: str = "shard", data: str = "data") -> DataFrame:
    """Per shard: total bytes written so far."""
    return chunks.groupBy(F.col(shard).alias("shard")).agg(
        F.sum(F.octet_length(F.col(data)).cast("bigint")).alias("file_bytes")
    )
