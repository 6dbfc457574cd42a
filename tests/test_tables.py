"""Each job over the stored tables against its reference SQL (DuckDB), on the
smallest scale and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from streamkit.plans import  quality, shards

TABLES = [
    "timed_lines", "word_lines", "pair_lines", "number_lines", "position_lines",
    "activity_messages", "activity_mapping", "geo_replies", "shard_chunks",
]

SQL_NAMES = {
    "activity_records": "ACTIVITY_NAME_ENRICHMENT_SQL",
    "global_count_window_stream": "GLOBAL_COUNT_WINDOW_STREAM_SQL",
    "activity_name_enrichment": "ACTIVITY_NAME_ENRICHMENT_STREAM_SQL",
}


def _normalise(df: pd.DataFrame) -> list[tuple]:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(lambda v: pd.Timestamp(v) if type(v).__name__ == "date" else v)
    df = df.astype(object).where(pd.notnull(df), None)
    out = [tuple(round(x, 9) if isinstance(x, float) and not np.isnan(x) else x for x in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _expected(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).df()


def test_shard_jobs_agree_with_line_rebuild(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    chunks = spark.read.parquet(f"{folder}/shard_chunks.parquet").toPandas().sort_values(["shard", "seq"])
    lines, stats = [], {}
    for shard, part in chunks.groupby("shard"):
        data = b"".join(bytes(x) for x in part["data"])
        end = data.rfind(b"\n") + 1
        at, n, empty, marker = 0, 0, 0, 0
        for raw in data[:end].split(b"\n")[:-1]:
            text = raw.decode("utf-8", "replace")
            text = text[:-1] if text.endswith("\r") else text
            lines.append((shard, at, text))
            at += len(raw) + 1
            n, empty, marker = n + 1, empty + (text == ""), marker + text.startswith("halt")
        stats[shard] = (n, empty, marker, end, len(data) - end)
    assert sorted(tuple(r) for r in shards.shard_lines(spark, folder).collect()) == sorted(lines)
    got = {r["shard"]: tuple(r)[1:] for r in shards.shard_line_counts(spark, folder).collect()}
    assert got == stats
    words_expected: dict[str, int] = {}
    for _, _, text in lines:
        stripped = text.rstrip(" ")
        tokens = [""] if text == "" else ([] if stripped == "" else stripped.split(" "))
        for tok in tokens:
            words_expected[tok] = words_expected.get(tok, 0) + 1
    assert {r["word"]: r["count"] for r in shards.tail_word_count(spark, folder).collect()} == words_expected
