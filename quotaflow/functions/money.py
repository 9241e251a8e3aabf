"""Exact money arithmetic.

Sales are split evenly among at most three owners, so every share is a
multiple of one sixth.  Sums of shares are kept exact by summing
``amount * (6 / n)`` (an integer factor) and dividing by six once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.text import col_

# Least common multiple of the possible owner counts 1, 2 and 3.
SHARE_DENOMINATOR = 6

LAKH = 100000


def share_weight(n: str | Column) -> Column:
    """Integer weight of one owner's share, in sixths of the amount."""
    return (F.lit(SHARE_DENOMINATOR) / col_(n)).cast("int")


def dec(c: str | Column, scale: int = 4, precision: int = 38) -> Column:
    """Round half-up to ``scale`` places and cast to decimal(precision, scale)."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def from_sixths(sum6: str | Column, scale: int = 4) -> Column:
    """A sum kept in sixths, back to currency, rounded half-up; null as 0."""
    exact = F.coalesce(col_(sum6), F.lit(0)).cast("decimal(38,4)") / F.lit(SHARE_DENOMINATOR)
    return dec(exact, scale)


def sum0(c: str | Column) -> Column:
    """Sum with nulls ignored and an all-null sum as 0."""
    return F.coalesce(F.sum(col_(c)), F.lit(0))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double, null when den is null or 0."""
    d = col_(den).cast("double")
    return F.when(d != 0, F.lit(100.0) * col_(num).cast("double") / d)
