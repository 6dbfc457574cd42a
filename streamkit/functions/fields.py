"""Column rules for turning raw text lines into typed fields.

All rules are plain Column expressions, so they run inside whole-stage
code generation and never leave the JVM.

Splitting follows ``java.lang.String.split`` on a one-character separator:
every separator splits, inner and leading empty fields are kept, trailing
empty fields are dropped, an empty line gives one empty field and a line made
only of separators gives none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional sign and ASCII digits, nothing else (no padding, no
# decimal point).  ``\z`` anchors at the very end, so a trailing newline fails.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# Decimal text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, sep: str) -> Column:
    """Split on every ``sep`` with Java's rule for trailing empty fields."""
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    v = _col(value)
    stripped = F.rtrim(v, F.lit(sep))
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def field(fields: Column, i: int) -> Column:
    """The ``i``-th field (0-based) of a split array, or null when shorter."""
    return F.get(fields, i)


def trimmed(value: Column | str, sep: str) -> Column:
    """The line without trailing separators (Java drops those empty fields)."""
    return F.rtrim(_col(value), F.lit(sep))


def has_fields(value: Column | str, sep: str, n: int) -> Column:
    """True when the line splits into at least ``n`` fields (Java rule).

    After trailing separators are removed, ``n`` fields need ``n - 1``
    separators; an empty line is one field.  ``substring_index`` returns the
    whole text exactly when it has fewer separators than asked for, so no
    array is built and the check is cheap to evaluate more than once.
    """
    v = _col(value)
    if n <= 0:
        return F.lit(True)
    s = trimmed(v, sep)
    if n == 1:
        return (v == "") | (s != "")
    return F.substring_index(s, sep, n - 1) != s


def nth_field(value: Column | str, sep: str, i: int) -> Column:
    """Field ``i`` (0-based) of the line, assuming it has more than ``i``
    fields (check with :func:`has_fields`).  No array is built."""
    s = trimmed(value, sep)
    head = F.substring_index(s, sep, i + 1)
    return head if i == 0 else F.substring_index(head, sep, -1)


def is_int32(text: Column) -> Column:
    """True when ``text`` is an integer literal within the 32-bit range."""
    return text.rlike(INT_PATTERN) & text.try_cast("int").isNotNull()


def is_int64(text: Column) -> Column:
    """True when ``text`` is an integer literal within the 64-bit range."""
    return text.rlike(INT_PATTERN) & text.try_cast("bigint").isNotNull()


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a plain decimal number such as ``-39.90``."""
    return text.rlike(DECIMAL_PATTERN)


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8; null when the bytes are not valid UTF-8."""
    raw = _col(data).cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def is_utf8(data: Column | str) -> Column:
    """True for null or valid UTF-8 bytes."""
    d = _col(data)
    return d.isNull() | F.is_valid_utf8(d.cast("string"))


def time_of(epoch_ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp; null beyond what a timestamp can hold."""
    c = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    most = (2**63 - 1) // 1000
    return F.when(c.between(-most, most), F.timestamp_millis(c))
