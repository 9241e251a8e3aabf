"""Expressions over workbook cells.

A workbook row is an array of ``struct<text string, kind string>`` cells,
where kind is number, text, date, bool, empty (empty cells have null text) or
unreadable (a cell that made no sense; its raw text).
Keeping the kind matters: the amount fallbacks accept only true numeric cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "yyyy-M-d"
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def text(c: Column) -> Column:
    """Trimmed text of a cell, '' for an empty cell."""
    return F.coalesce(F.trim(c["text"]), F.lit(""))


def number(c: Column) -> Column:
    """Value of a numeric cell, null for any other kind."""
    return F.when(c["kind"] == F.lit("number"), c["text"].try_cast("double"))


def is_nonzero_number(c: Column) -> Column:
    return F.coalesce((c["kind"] == F.lit("number")) & (c["text"].try_cast("double") != F.lit(0.0)), F.lit(False))


def is_positive_number(c: Column) -> Column:
    return F.coalesce((c["kind"] == F.lit("number")) & (c["text"].try_cast("double") > F.lit(0.0)), F.lit(False))


def is_blank(c: Column) -> Column:
    """Empty, '' or the number 0: what a spreadsheet row-skip treats as nothing."""
    return (
        (c["kind"] == F.lit("empty"))
        | c["text"].isNull()
        | (c["text"] == F.lit(""))
        | F.coalesce((c["kind"] == F.lit("number")) & (c["text"].try_cast("double") == F.lit(0.0)), F.lit(False))
    )


def falsy_text(c: Column) -> Column:
    """Cell read as trimmed text with an empty cell or numeric zero as ''."""
    zero = F.coalesce((c["kind"] == F.lit("number")) & (c["text"].try_cast("double") == F.lit(0.0)), F.lit(False))
    return F.when(zero, F.lit("")).otherwise(text(c))


def bill_date(c: Column) -> Column:
    """A date cell as its date; other non-empty cells parsed from their first 10 characters as year-month-day."""
    head = F.substring(F.trim(c["text"]), 1, 10)
    return F.when(c.isNull() | c["text"].isNull() | (F.trim(c["text"]) == F.lit("")), F.lit(None).cast("date")).otherwise(
        F.try_to_date(head, DATE_PATTERN)
    )


def parse_number(s: Column, strip_commas: bool) -> Column:
    """Text as a double, null unless it is a decimal number (a cast alone also reads '12d' and 'NaN')."""
    s = F.replace(s, F.lit(","), F.lit("")) if strip_commas else s
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def header_index(headers: Column, match) -> Column:
    """1-based position of the leftmost header satisfying ``match(lower_header)``, 0 when none."""
    return F.array_position(F.transform(headers, lambda h: match(F.lower(h))), True)


def contains_any(words):
    def match(h: Column) -> Column:
        out = None
        for w in words:
            cond = h.contains(w)
            out = cond if out is None else out | cond
        return out

    return match


def cell_at(cells: Column, idx: Column) -> Column:
    """Cell at a 1-based position, null when the position is 0 or past the end."""
    return F.when(idx > 0, F.get(cells, idx - 1))
