"""Workbook ingest on made-up sheets, with the rows each policy should read from them written out."""

import datetime as dt
import os

import pytest

from quotaflow.operators import ingest as operators
from quotaflow.plans import ingest
from tests.conftest import DATA_ROOT

GRID = "file string, file_seq int, sheet string, row_no int, cells array<struct<text:string,kind:string>>"


def cell(value):
    """Dates, numbers and nothing keep their kind; everything else is text."""
    if value is None:
        return (None, "empty")
    return (str(value), {dt.date: "date", int: "number", float: "number"}.get(type(value), "text"))


def sheet(number, *lines):
    return [(f"{number}.xlsx", number, "Sheet1", place, None if line is None else [cell(value) for value in line]) for place, line in enumerate(lines, 1)]


APRIL, MARCH = dt.date(2026, 4, 9), dt.date(2027, 3, 31)
SHEETS = [
    # a title above the header, and a tax column after the amount
    *sheet(
        1,
        ["Sales of the made-up company"],
        ["Bill Date ", "Stockist Code", "Stockist Name", "HQ", "HQ Code", "Distributor Code", "Net Value", "Tax"],
        [APRIL, " S1 ", "Asha Stores", "North", "H1", "D1", "1,250.50", 9],
        [MARCH, "S2", "Bela Stores", "South", "H2", "D2", "n/a", 7.5],
        [None, "", 0, None, None, "D3", 5, 5],
        ["soon", "S4", "Chand Stores", "North", "H1", "D1", 5, 5],
        ["2026-4-30 10:00", "S5", "Dev Stores"],
        None,
        [APRIL, "S6", "Esha Stores", "North", "H1", "D1", 0, 0],
        ["2026-4-30", "S7", "Fazil Stores", "North", "H1", None, -20, 1],
    ),
    # no header among the first ten rows
    *sheet(2, *[["nothing", "here"]] * 10, ["Bill Date", "Stockist Code", "Amount"], [APRIL, "S8", 4]),
    # a damaged file
    *sheet(3, None),
    # two amount columns: the left one counts
    *sheet(4, ["Amount", "Date", "Gross Value", "Stockist Code"], [3, APRIL, 4, "S9"]),
]


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame(SHEETS, GRID)


def rows(df):
    return sorted(tuple(row) for row in df.collect())


def test_ingested_rows(sheets):
    assert rows(operators.ingest_sales_workbooks(sheets)) == [
        (1, 3, "1.xlsx", APRIL, 2026, 1, "S1", "Asha Stores", "H1", "North", "D1", 1250.5, False),
        (1, 4, "1.xlsx", MARCH, 2026, 12, "S2", "Bela Stores", "H2", "South", "D2", 7.5, True),
        (1, 9, "1.xlsx", APRIL, 2026, 1, "S6", "Esha Stores", "H1", "North", "D1", 0.0, False),
        (1, 10, "1.xlsx", dt.date(2026, 4, 30), 2026, 1, "S7", "Fazil Stores", "H1", "North", "", -20.0, False),
        (4, 2, "4.xlsx", APRIL, 2026, 1, "S9", "", "", "", "", 3.0, False),
    ]


def test_counted_rows(sheets):
    columns = ("file_seq", "status", "header_row", "processed_rows", "blank_rows", "skipped_rows", "fallback_rows")
    found = {row.file_seq: tuple(row[name] for name in columns[1:]) for row in operators.ingest_stats(sheets).select(*columns).collect()}
    assert found == {1: ("ok", 2, 4, 1, 3, 1), 2: ("no_header", None, 0, 0, 0, 0), 3: ("unreadable", None, 0, 0, 0, 0), 4: ("ok", 1, 1, 0, 0, 0)}


def test_found_headers(sheets):
    found = {row.file_seq: row.headers for row in operators.detect_header(sheets).collect()}
    assert found.pop(1)[:4] == ["Bill Date", "Stockist Code", "Stockist Name", "HQ"]
    assert found == {2: None, 3: None, 4: ["Amount", "Date", "Gross Value", "Stockist Code"]}


#: Sale amounts written in different ways: code, Amount, Net Value.
AMOUNT_ROWS = [("S1", 5, 7), ("S2", 0, "1,250.50"), ("S3", None, "12d"), ("S4", None, "NaN"), ("S5", "8.25", "-"), ("S6", None, -3)]


@pytest.fixture(scope="module")
def amounts(spark):
    return spark.createDataFrame(sheet(1, ["Bill Date", "Stockist Code", "Amount", "Net Value"], *([APRIL, *row] for row in AMOUNT_ROWS)), GRID)


def by_code(df):
    return {r.stockist_code: r.amount for r in df.collect()}


def test_amounts_by_keyword(amounts):
    assert by_code(operators.workbook_amounts_by_keyword(amounts)) == {"S1": 7.0, "S5": 8.25, "S6": -3.0}


def test_amounts_first_parsable(amounts):
    assert by_code(operators.workbook_amounts_first_parsable(amounts)) == {"S1": 5.0, "S2": 1250.5, "S5": 8.25, "S6": -3.0}


def test_amounts_by_position(spark):
    def wide(code, *amount):
        return [APRIL, code, *["x"] * 47, *amount]

    lines = [wide("Stockist Code"), wide("S1", 12.5), wide("S2", None, 8), wide("S3"), wide("S4", " 7 "), wide("S5", "1,000")]
    lines[0][0] = "Bill Date"
    found = operators.workbook_amounts_by_position(spark.createDataFrame(sheet(1, *lines), GRID))
    assert rows(found) == [(1, 2, 2026, 1, "S1", 12.5), (1, 3, 2026, 1, "S2", 0.0), (1, 5, 2026, 1, "S4", 7.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_workbook_totals_reconcile(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    gap = {(r.period_year, r.period_month): r for r in ingest.workbook_mapping_gap(spark, base).collect()}
    vs = {(r.period_year, r.period_month): r for r in ingest.workbook_vs_stored_totals(spark, base).collect()}
    total = gap.pop((None, None))
    assert total.total_amount == pytest.approx(sum(r.total_amount for r in gap.values()))
    for k, r in gap.items():
        assert vs[k].workbook_amount == pytest.approx(r.total_amount)
        assert r.matched_amount + r.gap_amount == pytest.approx(r.total_amount)
