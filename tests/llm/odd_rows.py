"""Odd document rows, made up for the tests: nulls, empty and long texts, repeats, clashing extra columns."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, rate string, m string, t int"


def odd_documents(spark, *texts):
    """``texts`` as documents from id 100 on, after a fixed set of odd rows."""
    fixed = [
        (1, "the quick brown fox jumps over the lazy dog near the old river bank today"),
        (2, "the quick brown fox jumps over the lazy dog near the old river bank today"),
        (3, None),
        (4, ""),
        (5, " \n\t "),
        (6, "é"),
        (7, "word " * 30_000),
        (8, "THE quick\tbrown\nfox"),
        (8, "THE quick\tbrown\nfox"),
        (9, "\u0000 odd   marks 日本語 👍🏽 ﬁ <|endoftext|> é İ"),
        (None, "no id"),
        (None, None),
    ]
    rows = [*fixed, *((100 + i, t) for i, t in enumerate(texts))]
    return spark.createDataFrame(
        [(i, t, None if i == 3 else "en", None if i == 4 else f"s{(i or 0) % 2}", None, "x", "y", "z", 0) for i, t in rows], SCHEMA
    )
