"""What a task holds and passes on stays bounded as the tables grow."""

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark import TaskContext

from quotaflow.operators import ingest, reports, uploads
from quotaflow.plans import storage
from quotaflow.session import run_dir
from quotaflow.sources import store as st
from quotaflow.sources.tables import table_path
from quotaflow.sources.versions import VersionedTable

SALES_SCHEMA = """id bigint, period_year int, period_month int, bill_date date, distributor_code string, stockist_code string,
    stockist_name string, hq_code string, hq_name string, mr_emp_id string, mr_name string, raw_product_code string,
    raw_product_name string, brand string, canonical_product_code string, quantity decimal(18,4), amount decimal(18,4),
    uploaded_at timestamp, uploaded_by string"""
MAPPING_SCHEMA = "id bigint, stockist_code string, " + ", ".join(
    f"{c} string" for c in ("be_emp_id_1", "be_emp_id_2", "be_emp_id_3", "asm_emp_id", "rsm_emp_id", "zm_emp_id", "vp_emp_id")
)


def sale(number, month=1, minute=0, code="S1", amount=6):
    """A made-up sales line."""
    texts = ["D", code, "Name", "H", "Place", "M", "Rep", "P1", "Pill", "Brand", "P1"]
    return (number, 2025, month, dt.date(2025, 4, 1), *texts, Decimal(1), Decimal(amount), dt.datetime(2025, 5, 1, 10, minute), "E1")


def plan(table):
    return table._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_keep_a_file_open_for_each_partition_instead_of_sorting(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"

    def settings(batches):
        for rows in batches:
            yield pd.DataFrame({"part": rows["id"], "open": int(TaskContext.get().getLocalProperty(name) or 0)})

    before = spark.conf.get(name, None)
    path = f"{run_dir(spark, 'open-files')}/table.parquet"
    rows = spark.range(3).mapInPandas(settings, "part int, open int")
    st.write_table(rows, path, ("part",))
    VersionedTable(spark, path, ("part",)).append(rows)
    st.overwrite_partitions(rows, f"{path}.copy", ("part",))
    assert {r.open for r in VersionedTable(spark, path, ("part",)).read().collect()} == {st.OPEN_FILES}
    assert {r.open for r in spark.read.parquet(f"{path}.copy").collect()} == {st.OPEN_FILES}
    assert spark.conf.get(name, None) == before


def test_deleting_an_upload_does_not_gather_periods(spark, monkeypatch):
    store = run_dir(spark, "delete-upload")
    rows = [sale(1), sale(2, minute=1), sale(3, month=2), sale(4, month=3, minute=1)]
    st.write_table(spark.createDataFrame(rows, SALES_SCHEMA), table_path(store, "billing_lines"), st.SALES_PARTITIONS)
    plans, replace = [], VersionedTable.replace

    def watched(table, kept, partitions):
        plans.append(plan(kept))
        replace(table, kept, partitions)

    monkeypatch.setattr(VersionedTable, "replace", watched)
    group = spark.createDataFrame(rows[:1], SALES_SCHEMA).select(storage.upload_minute("uploaded_at")).first()[0]
    assert {r.id for r in storage.delete_upload_batch(spark, store, group).collect()} == {2, 4}
    assert len(plans) == 1 and "Join" not in plans[0]


def test_stockist_sums_are_handed_up_without_another_grouping(spark):
    mapping = [(1, "S1", "E3", "E4", None, None, None, None, None), (2, "S1", "E3", None, None, None, None, None, None)]
    clubbing = spark.createDataFrame([], "raw_product_code string, canonical_brand string, canonical_product_code string")
    chain = [("E1", "E1"), ("E1", "E3"), ("E1", "E4"), ("E3", "E3"), ("E4", "E4")]
    found = reports.primary_sales(
        spark.createDataFrame([sale(1), sale(2, amount=12), sale(3, code="S2")], SALES_SCHEMA),
        spark.createDataFrame(mapping, MAPPING_SCHEMA), clubbing, spark.createDataFrame(chain, "ancestor_id string, emp_id string"),
    )
    assert {(r.scope_emp_id, r.stockist_code, int(r.primary_value)) for r in found.collect()} == {("E1", "S1", 36), ("E3", "S1", 27), ("E4", "S1", 9)}
    assert plan(found).index("Join") < plan(found).index("Aggregate")


def test_repeated_uploads_are_found_without_passing_on_whole_lines(spark):
    rows = [sale(1), sale(2), sale(3, minute=1), sale(4, minute=1, code=None), sale(5, minute=2, code=None), sale(6, minute=2, code="null")]
    found = uploads.duplicate_upload_detection(spark.createDataFrame(rows, SALES_SCHEMA))
    assert sorted((r.lines, r.repeat_lines, int(r.repeat_amount)) for r in found.collect()) == [(2, 1, 6), (2, 1, 6)]
    grouped = [line for line in plan(found).splitlines() if "Aggregate" in line]
    assert grouped and not any("stockist_name" in line for line in grouped)


def test_sheet_rows_stay_where_they_are_read(spark):
    # a made-up sheet of a header and one sale
    sheet = [("a.xlsx", 1, "S", 1, [("Stockist Code", "text"), ("Bill Date", "text"), ("Net Value", "text")]), ("a.xlsx", 1, "S", 2, [("S1", "text"), ("2026-04-03", "date"), ("5", "number")])]
    grid = spark.createDataFrame(sheet, "file string, file_seq int, sheet string, row_no int, cells array<struct<text:string,kind:string>>")
    found = ingest.ingest_sales_workbooks(grid)
    assert [(r.stockist_code, r.amount) for r in found.collect()] == [("S1", 5)]
    assert "rightHint=(strategy=broadcast)" in plan(found)
