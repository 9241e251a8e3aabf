"""The April-March fiscal calendar.

Fiscal month 1 is April and the fiscal year is the calendar year it starts in,
so 2027-01-15 is (2026, 10).  Stored targets carry the calendar year instead,
which differs for fiscal months 10-12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotaflow.functions.text import col_

FISCAL_START_MONTH = 4

# Month tokens of the target workbook headers, fiscal order (April first).
MONTH_TOKENS = ("april", "may", "june", "july", "aug", "sep", "oct", "nov", "dec", "jan", "feb", "march")


def fiscal_year(date: str | Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.year(F.add_months(col_(date), -(start_month - 1)))


def fiscal_month(date: str | Column, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.month(F.add_months(col_(date), -(start_month - 1)))


def calendar_year(fy: str | Column, month_num: str | Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Calendar year of a fiscal period (fiscal months past December move on a year)."""
    return F.when(col_(month_num) > 13 - start_month, col_(fy) + 1).otherwise(col_(fy))


def fiscal_year_of_calendar(year: str | Column, month_num: str | Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year of a (calendar year, fiscal month) pair, as stored targets hold them."""
    return F.when(col_(month_num) > 13 - start_month, col_(year) - 1).otherwise(col_(year))


def period_start(fy: str | Column, month_num: str | Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """First day of a fiscal period."""
    return F.add_months(F.make_date(col_(fy), F.lit(start_month), F.lit(1)), col_(month_num) - 1)


def period_label(fy: str | Column, month_num: str | Column, style: str = "month") -> Column:
    """Label of a fiscal period.

    ``month``: 'Apr-25', the calendar month and two-digit calendar year.
    ``fiscal``: 'FY2025 Apr', the fiscal year and the calendar month.
    """
    start = period_start(fy, month_num)
    if style == "month":
        return F.date_format(start, "MMM-yy")
    if style == "fiscal":
        return F.concat(F.lit("FY"), col_(fy).cast("string"), F.lit(" "), F.date_format(start, "MMM"))
    raise ValueError(f"unknown label style {style!r}")


def upload_minute(ts: str | Column) -> Column:
    """Upload group of a stamp: its UTC minute as 'yyyy-MM-dd HH:mm', whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), "yyyy-MM-dd HH:mm")
