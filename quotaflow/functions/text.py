"""Blank handling.  Trimming removes spaces only, as SQL ``trim`` does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    return F.trim(col_(c))


def is_blank(c: str | Column) -> Column:
    """True when null, empty or only spaces."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed value, or null when it is empty."""
    return F.nullif(F.trim(col_(c)), F.lit(""))


def null_to_empty(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def clean_text(c: str | Column) -> Column:
    """Null to empty string, then trimmed."""
    return F.trim(F.coalesce(col_(c), F.lit("")))
