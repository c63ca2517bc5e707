"""Typed values from text cells of the serving tables.

Serving tables travel as CSV, so every cell arrives as text. These rules turn cells into
typed values. Malformed text never fails a job: it becomes a stated default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.expressions import col, is_finite, strip

# Decimal text with optional sign, fraction and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nullable_number_from(text: str | Column) -> Column:
    """The trimmed text as a finite double; NULL when blank, malformed or not finite."""
    t = strip(col(text))
    parsed = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
    return F.when(is_finite(parsed), parsed)


def number_from(text: str | Column, default: float = 0.0) -> Column:
    """As ``nullable_number_from``, with ``default`` instead of NULL."""
    return F.coalesce(nullable_number_from(text), F.lit(default))


def tier_from(text: str | Column) -> Column:
    """A credit tier: the number truncated to an integer; outside 1 to 4 (or unreadable), 4."""
    t = F.floor(number_from(text, 4.0)).cast("int")
    return F.when((t >= 1) & (t <= 4), t).otherwise(F.lit(4))


def boolean_from(text: str | Column) -> Column:
    """True exactly when the trimmed text is 'true' in any case."""
    return F.coalesce(F.lower(strip(col(text))) == F.lit("true"), F.lit(False))


def sources_from(text: str | Column) -> Column:
    """A comma-separated list: items trimmed, empty items dropped, order kept."""
    parts = F.split(F.coalesce(col(text), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda x: strip(x)), lambda x: x != "")


def text_from(text: str | Column, default: str | None = None) -> Column:
    """Trimmed text; empty text counts as absent."""
    t = strip(col(text))
    value = F.when(t != "", t)
    return value if default is None else F.coalesce(value, F.lit(default))
