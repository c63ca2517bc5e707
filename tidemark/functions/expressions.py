"""Column expressions shared by every stage.

All helpers return JVM-side Column expressions, so they stay inside whole-stage
codegen. Session ANSI mode makes ``/`` throw on a zero divisor, hence ``try_divide``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F



def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# All characters that Unicode counts as white space, and the byte order mark.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"


def strip(text: str | Column) -> Column:
    """Text without white space at both ends."""
    return F.trim(col(text), F.lit(WHITE_SPACE))


def div0(a: str | Column, b: str | Column) -> Column:
    """a / b, and 0 where the quotient is undefined (zero or NULL divisor)."""
    return F.coalesce(F.try_divide(col(a), col(b)), F.lit(0.0))


def clip(x: str | Column, lo: float, hi: float) -> Column:
    """min(max(x, lo), hi); NULL stays NULL (``greatest`` alone would skip it)."""
    x = col(x)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def is_finite(x: str | Column) -> Column:
    x = col(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def nan_to_null(x: str | Column) -> Column:
    x = col(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def finite_or(x: str | Column, default: float = 0.0) -> Column:
    x = col(x)
    return F.when(is_finite(x), x).otherwise(F.lit(default))


def round2_half_even(x: str | Column) -> Column:
    """Two decimals, halves to even, on the double value (NumPy ``round`` semantics)."""
    return F.rint(col(x) * F.lit(100.0)) / F.lit(100.0)


def round_cents_half_up(x: str | Column) -> Column:
    """Two decimals, halves upwards: floor(x * 100 + 0.5) / 100."""
    return F.floor(col(x) * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def relative_change(now: str | Column, before: str | Column, lo: float = -1.0, hi: float = 3.0) -> Column:
    """now / before - 1, 0 when ``before`` is missing or 0, then clipped to [lo, hi]."""
    now, before = col(now), col(before)
    raw = F.when(before.isNull() | (before == 0) | now.isNull(), F.lit(0.0)).otherwise(
        F.try_divide(now, before) - F.lit(1.0)
    )
    return clip(F.coalesce(raw, F.lit(0.0)), lo, hi)


def bucket_score(
    x: str | Column,
    edges: Sequence[float],
    scores: Sequence[float],
    default: float,
    higher_is_better: bool = True,
) -> Column:
    """Score of the first edge the value meets (>= edge, or <= edge); ``default`` otherwise.

    A NULL value meets no edge and takes the default.
    """
    x = nan_to_null(x)
    expr = None
    for edge, score in zip(edges, scores):
        cond = x >= F.lit(edge) if higher_is_better else x <= F.lit(edge)
        expr = F.when(cond, F.lit(float(score))) if expr is None else expr.when(cond, F.lit(float(score)))
    return expr.otherwise(F.lit(float(default)))


def money_cents(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times a two-decimal price, exactly, as whole cents (a 64-bit integer).

    Integer cents keep every sum exact and stay on the fast primitive path of codegen;
    ANSI mode turns an overflow into an error instead of a wrong value.
    """
    return col(quantity).cast("long") * F.round(col(price) * F.lit(100.0)).cast("long")


def cents_to_amount(cents: str | Column) -> Column:
    """Cents as a double amount: the nearest double to the exact decimal value."""
    return col(cents).cast("double") / F.lit(100.0)


# A week rule names the weekday on which weeks end.
WEEK_RULES = ["W-SUN", "W-MON", "W-TUE", "W-WED", "W-THU", "W-FRI", "W-SAT"]
MONDAY_WEEKS = "W-SUN"


def week_start(ts: str | Column, week_rule: str = MONDAY_WEEKS) -> Column:
    """Date of the first day of the week that ``ts`` lies in; by default a Monday."""
    if week_rule not in WEEK_RULES:
        raise ValueError(f"unknown week rule {week_rule!r}, expected one of {WEEK_RULES}")
    shift = WEEK_RULES.index(week_rule)  # days from Monday to the first day of such weeks
    day = F.to_date(col(ts))
    return F.date_add(F.trunc(F.date_sub(day, shift), "week"), shift) if shift else F.trunc(day, "week")


def blank_to_null(x: str | Column) -> Column:
    """Empty text counts as absent."""
    x = col(x)
    return F.when(x == F.lit(""), F.lit(None).cast("string")).otherwise(x)
