"""Small helpers shared by the tests."""

from __future__ import annotations


def rows(df, *cols):
    """Collected rows as sorted plain tuples."""
    picked = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in picked.collect())
