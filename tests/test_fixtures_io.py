"""Hand-computed ingest, repair and storage cases on small made-up rows built in the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from quotaflow.operators import ingest, repair
from quotaflow.plans import storage
from quotaflow.sources import store as st
from quotaflow.sources.tables import table_path
from tests.test_fixtures import SALES_SCHEMA

GRID_SCHEMA = "file string, file_seq int, sheet string, row_no int, cells array<struct<text:string,kind:string>>"
HEADER = ["Sr No", "Distributor Code", "Stockist Code", "Stockist Name", "HQ Code", "Bill Date", "HQ",
          "Gross Value", "Net Value", "Tax"]


def t(x):
    return (x, "text")


def n(x):
    return (str(x), "number")


def e():
    return (None, "empty")


def body(date_cell, gross, net, tax, code="S1"):
    return [t("1"), t("D1"), t(code), t("Shop"), t("H1"), date_cell, t("HILL"), gross, net, tax]


def grid(spark):
    rows = []
    header = [t(x) for x in HEADER]
    f0 = [[t("Made-up sales report")], [t("Period: April")], header,
          body(("2026-04-03", "date"), n(110), n(100), n(10)),
          body(t("2026-4-3"), n(0), n(100), n(10)),
          body(t("2026-04-05 10:30"), e(), t("1,200"), n(10)),
          body(("2026-04-06", "date"), e(), e(), n(-5)),
          body(t("03/04/2026"), n(1), n(1), n(1)),
          body(t("2026-02-30"), n(1), n(1), n(1)),
          [e(), e(), e(), n(0), t("")] + [n(7)] * 5,
          header,
          [t("Grand Total"), e(), e(), e(), e(), e(), e(), n(500), n(500), n(50)]]
    for i, cells in enumerate(f0, start=1):
        rows.append(("a.xlsx", 0, "Sheet1", i, cells))
    f1 = [[t("Title")], [t("x")], [t("y")], header, body(("2027-01-15", "date"), n(5), n(4), n(1))]
    for i, cells in enumerate(f1, start=1):
        rows.append(("b.xlsx", 1, "Sheet1", i, cells))
    for i in range(1, 13):
        rows.append(("c.xlsx", 2, "Sheet1", i, [t("no header here")]))
    rows.append(("d.xlsx", 3, None, 0, None))
    return spark.createDataFrame(rows, GRID_SCHEMA)


def amounts(df):
    return {r.row_no: r.amount for r in df.where("file_seq = 0").collect()}


def test_header_detection(spark):
    h = {r.file_seq: (r.status, r.header_row) for r in ingest.detect_header(grid(spark)).collect()}
    assert h == {0: ("ok", 3), 1: ("ok", 4), 2: ("no_header", None), 3: ("unreadable", None)}


def test_amount_policies(spark):
    g = grid(spark)
    assert amounts(ingest.ingest_sales_workbooks(g)) == {4: 110, 5: 0, 6: 10, 7: -5}
    assert amounts(ingest.workbook_amounts_by_keyword(g)) == {4: 100, 5: 100, 6: 10, 7: -5}
    assert amounts(ingest.workbook_amounts_first_parsable(g)) == {4: 110, 5: 100, 6: 1200}
    periods = {(r.file_seq, r.period_year, r.period_month) for r in ingest.ingest_sales_workbooks(g).collect()}
    assert periods == {(0, 2026, 1), (1, 2026, 10)}


def test_ingest_stats_and_short_rows(spark):
    stats = {r.file_seq: r for r in ingest.ingest_stats(grid(spark)).collect()}
    s0 = stats[0]
    assert (s0.processed_rows, s0.blank_rows, s0.skipped_rows, s0.fallback_rows) == (4, 1, 4, 2)
    assert stats[3].status == "unreadable" and stats[3].processed_rows == 0
    assert ingest.workbook_amounts_by_position(grid(spark)).count() == 0


def test_master_resolution(spark):
    cells = ("distributor_code", "distributor_name", "distributor_city", "stockist_code", "stockist_name", "gst_no",
             "place_of_supply", "hq_code", "hq_name", "be_id_1", "be_id_2", "be_id_3", "be_name_1", "be_name_2",
             "be_name_3", "asm_emp_id", "asm_name", "asm_hq_code", "asm_hq", "rsm_code", "area_name", "region_name",
             "zone_name", "zm_code", "vp_code")
    schema = "row_no bigint, " + ", ".join(f"{c} string" for c in cells)

    def row(no, code, hq, rep):
        vals = {c: "" for c in cells}
        vals.update(stockist_code=code, hq_code=hq, hq_name="NORTH", be_id_1=rep, distributor_code="D1")
        return (no, *[vals[c] for c in cells])

    master = spark.createDataFrame([row(1, "C1", "H1", "B1"), row(2, "C2", "H1", "B2"), row(3, "C1", "H1", "B3")], schema)
    missing = spark.createDataFrame(
        [("C1", "one", "H1", "N", "D1", Decimal(1), 1), ("C7", "seven", "H1", "N", "D1", Decimal(1), 1),
         ("C8", "eight", "H9", "N", "D1", Decimal(1), 1)],
        "stockist_code string, stockist_name string, hq_code string, hq_name string, distributor_code string, "
        "total_amount decimal(38,4), lines bigint")
    got = {r.stockist_code: (r.resolution, r.be_emp_id_1) for r in repair.propose_mappings(missing, master).collect()}
    assert got == {"C1": ("master_row", "B3"), "C7": ("hq_context", "B1"), "C8": ("unresolved", None)}


def test_delete_upload_minute(spark):
    stamp = [dt.datetime(2025, 5, 1, 10, 0, 5), dt.datetime(2025, 5, 1, 10, 0, 50), dt.datetime(2025, 5, 1, 10, 1, 0)]
    rows = [(i + 1, 2025, p, dt.date(2025, 4, 2), "D1", "C1", "S", "H1", "N", None, None, None, None, None, None,
             Decimal(1), Decimal(10), stamp[i], "EM1") for i, p in enumerate((1, 2, 1))]
    store = tempfile.mkdtemp(prefix="quotaflow-store-")
    path = table_path(store, "billing_lines")
    st.write_table(spark.createDataFrame(rows, SALES_SCHEMA), path, st.SALES_PARTITIONS)
    assert storage.delete_upload_batch(spark, store, "2025-05-01 10:00").select("id").collect() == [(3,)]
    assert sorted(os.listdir(os.path.join(path, "period_year=2025"))) == ["period_month=1"]
    assert storage.delete_upload_batch(spark, store, "2025-05-01 10:00").select("id").collect() == [(3,)]


def test_delete_upload_minute_of_one_period(spark):
    stamp = dt.datetime(2025, 5, 1, 10, 0, 5)
    rows = [(i, 2025, i, None, "D1", "C1", "S", "H1", "N", None, None, None, None, None, None, Decimal(1), Decimal(10), stamp, "EM1") for i in (1, 2)]
    store = tempfile.mkdtemp(prefix="quotaflow-store-")
    st.write_table(spark.createDataFrame(rows, SALES_SCHEMA), table_path(store, "billing_lines"), st.SALES_PARTITIONS)
    assert storage.delete_upload_batch(spark, store, "2025-05-01 10:00", (2025, 1)).select("id").collect() == [(2,)]
