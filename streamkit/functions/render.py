"""Render records as text lines in the layouts that downstream readers expect.

Each template is applied with ``format_string``; a null field is written as
``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four record layouts, in the order: word/count pair, word record,
# activity record, location record (coordinates are not printed).
PAIR = "(%s,%s)"
WORD_RECORD = "B( %s, %s )"
ACTIVITY = "ActivityBean( userId = %s, actName = %s, actTime = %s )"
LOCATION = "ActivityBean( userId = %s, location = %s)"


def render(template: str, *cols: Column | str) -> Column:
    """Fill ``template`` with the given columns, nulls written as ``null``."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(None)) for c in cols]
    args = [F.coalesce(p.cast("string"), F.lit("null")) for p in parts]
    return F.format_string(template, *args)
