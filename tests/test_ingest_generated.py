"""Workbook ingest on generated, made-up grids against the SQL that states its result."""

import tempfile

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from quotaflow.plans import ingest
from tests.oracle import assert_same
from tests.test_ingest import GRID

HEADERS = ["Sr No", "Stockist Code", "Stockist", "Stockist Name", "Bill Date", "Date", "HQ", "HQ Code",
           "Distributor Code", "Scheme", "Gross Value", "Net Value", "Net Amt", "Amount", "Tax", "BillNo"]
TEXTS = ["", " ", "1,200", "-", "12.5", "abc", "S001", "2026-4-3", "03/04/2026", "2026-02-30", "2026-04-03 10:00",
         "2027-01-15", " 7 ", "0"]

cell = st.one_of(
    st.tuples(st.sampled_from(TEXTS), st.just("text")),
    st.tuples(st.sampled_from(["0", "5", "-3.5", "120.25", "1e3"]), st.just("number")),
    st.tuples(st.sampled_from(["2026-04-03", "2027-02-28"]), st.just("date")),
    st.tuples(st.sampled_from(["TRUE", "FALSE"]), st.just("bool")),
    st.just((None, "empty")),
)
header = st.lists(st.sampled_from(HEADERS), min_size=3, max_size=8)
data_row = st.one_of(st.none(), st.lists(cell, min_size=0, max_size=9))
workbook = st.tuples(st.integers(min_value=1, max_value=4), header, st.lists(data_row, min_size=0, max_size=6))


def grid_rows(books):
    out = []
    for seq, (header_row, names, body) in enumerate(books):
        rows_ = [[("Made-up title", "text")]] * (header_row - 1) + [[(h, "text") for h in names]] + body
        for i, cells in enumerate(rows_, start=1):
            out.append(("f%d.xlsx" % seq, seq, "Sheet1", i,
                        None if cells is None else [{"text": t, "kind": k} for t, k in cells]))
    return out


@settings(max_examples=2, deadline=None, derandomize=True, phases=[Phase.generate], suppress_health_check=list(HealthCheck))
@given(books=st.lists(workbook, min_size=12, max_size=15))
def test_generated_sheets_match_result_sql(spark, books):
    base = tempfile.mkdtemp(prefix="generated-sheets-")
    spark.createDataFrame(grid_rows(books), GRID).coalesce(1).write.parquet(f"{base}/sheet_rows.parquet")
    assert_same(ingest.ingest_stats(spark, base), base, ingest.INGEST_STATS_SQL)
    assert_same(ingest.ingest_sales_workbooks(spark, base), base, ingest.INGEST_SALES_WORKBOOKS_SQL)
