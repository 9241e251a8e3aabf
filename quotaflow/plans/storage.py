"""Jobs that change stored tables: uploads, period reloads, batch deletes, target refreshes, mapping appends.

Each job takes the folder of the source tables (workbooks, target sheet,
master) and a store folder holding the stored tables it changes, and returns
the changed table as stored afterwards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions.fiscal import upload_minute
from quotaflow.operators import attribution, audits, hierarchy, ingest, repair, rollups, targets
from quotaflow.session import run_dir
from quotaflow.sources import files, store as st
from quotaflow.sources.tables import Tables, table_path
from quotaflow.sources.versions import VersionedTable

SALES_COLUMNS = (
    "id", "period_year", "period_month", "bill_date", "distributor_code", "stockist_code", "stockist_name", "hq_code",
    "hq_name", "mr_emp_id", "mr_name", "raw_product_code", "raw_product_name", "brand", "canonical_product_code",
    "quantity", "amount", "uploaded_at", "uploaded_by",
)
TARGET_COLUMNS = (
    "id", "emp_id", "hq_code", "hq_name", "brand", "product_code", "state", "region", "no_of_be", "month_num",
    "month_name", "year", "val_target_total", "unit_target_total", "val_target_per_be", "unit_target_per_be",
)
MAPPING_COLUMNS = ("id", *repair.MAPPING_COLUMNS)
CLOSE_PERIOD = (2026, 1)
UPLOAD_STAMP = dt.datetime(2027, 1, 10, 10, 0, 0, tzinfo=dt.timezone.utc)
UPLOADER = "EM00000002"


def sales_batch(workbooks: DataFrame, period: tuple[int, int], uploaded_at: dt.datetime, uploaded_by: str) -> DataFrame:
    """Ingested workbook rows of one fiscal period shaped as stored sales lines (without ids)."""
    rows = ingest.ingest_sales_workbooks(workbooks).where(
        (F.col("period_year") == F.lit(period[0])) & (F.col("period_month") == F.lit(period[1]))
    )
    typed = {c: F.lit(None).cast("string") for c in SALES_COLUMNS}
    typed.update(
        period_year=F.lit(period[0]), period_month=F.lit(period[1]), bill_date=F.col("bill_date"),
        distributor_code=F.col("distributor_code"), stockist_code=F.col("stockist_code"),
        stockist_name=F.col("stockist_name"), hq_code=F.col("hq_code"), hq_name=F.col("hq_name"),
        quantity=F.lit(None).cast("decimal(18,4)"),
        amount=F.round(F.col("amount"), 4).cast("decimal(18,4)"),
        uploaded_at=F.lit(uploaded_at).cast("timestamp"), uploaded_by=F.lit(uploaded_by),
    )
    return rows.select(*[typed[c].alias(c) for c in SALES_COLUMNS if c != "id"])


def _sales(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, table_path(store, "billing_lines"), st.SALES_PARTITIONS)


def _stored_sales(spark: SparkSession, store: str) -> DataFrame:
    return _sales(spark, store).read().select(*SALES_COLUMNS)


def _mapping(spark: SparkSession, store: str) -> VersionedTable:
    return VersionedTable(spark, table_path(store, "stockist_mapping"))


def append_sales_batch(
    spark: SparkSession, workbooks_base: str, store: str, period: tuple[int, int] = CLOSE_PERIOD,
    uploaded_at: dt.datetime = UPLOAD_STAMP, uploaded_by: str = UPLOADER,
) -> DataFrame:
    """Append one ingested upload to the stored sales lines; a repeated load is added again."""
    current = _stored_sales(spark, store)
    batch = sales_batch(Tables(spark, workbooks_base).sheet_rows, period, uploaded_at, uploaded_by)
    _sales(spark, store).append(repair.with_new_ids(current, batch, SALES_COLUMNS[1:]))
    return _stored_sales(spark, store)


def replace_sales_period(
    spark: SparkSession, workbooks_base: str, store: str, period: tuple[int, int] = CLOSE_PERIOD,
    uploaded_at: dt.datetime = UPLOAD_STAMP, uploaded_by: str = UPLOADER,
) -> DataFrame:
    """Replace one fiscal period of stored sales with a new upload; other periods' files stay untouched."""
    current = _stored_sales(spark, store)
    batch = sales_batch(Tables(spark, workbooks_base).sheet_rows, period, uploaded_at, uploaded_by)
    _sales(spark, store).replace(repair.with_new_ids(current, batch, SALES_COLUMNS[1:]), [period])
    return _stored_sales(spark, store)


def earliest_upload(sales: DataFrame, period: tuple[int, int]) -> str | None:
    """The upload minute in which the first stored lines of a period came."""
    first = sales.where((F.col("period_year") == F.lit(period[0])) & (F.col("period_month") == F.lit(period[1])))
    return first.agg(upload_minute(F.min("uploaded_at"))).first()[0]


def delete_upload_batch(spark: SparkSession, store: str, group: str, period: tuple[int, int] | None = None) -> DataFrame:
    """Remove the stored lines stamped within one upload minute, such as '2026-05-01 10:00' (UTC).

    Without ``period`` these go from all periods, and of all uploaders.  The
    list of uploads has one entry for each minute and period; pass its period
    to remove that entry alone.  A repeated call removes nothing more.
    Only the periods holding such lines are rewritten; one left empty is
    dropped from disk.
    """
    current = _stored_sales(spark, store)
    start = F.from_utc_timestamp(F.to_timestamp(F.lit(group), "yyyy-MM-dd HH:mm"), F.current_timezone())
    in_group = F.col("uploaded_at").isNotNull() & (F.col("uploaded_at") >= start) & (F.col("uploaded_at") < start + F.expr("interval 1 minute"))
    if period:
        in_group &= (F.col("period_year") == F.lit(period[0])) & (F.col("period_month") == F.lit(period[1]))
    touched = [tuple(r) for r in current.where(in_group).select(*st.SALES_PARTITIONS).distinct().collect()]
    if not touched:
        return current
    in_touched = reduce(or_, (F.col("period_year").eqNullSafe(F.lit(year)) & F.col("period_month").eqNullSafe(F.lit(month)) for year, month in touched))
    kept = current.where(in_touched & ~in_group)
    _sales(spark, store).replace(kept, touched)
    return _stored_sales(spark, store)


def close_period(
    spark: SparkSession, workbooks_base: str, store: str, period: tuple[int, int] = CLOSE_PERIOD,
    uploaded_at: dt.datetime = UPLOAD_STAMP, uploaded_by: str = UPLOADER,
) -> DataFrame:
    """Monthly close: reload a period from its workbooks, re-attribute it and refresh its team totals.

    Every step overwrites the period's partitions, so a restart after a stop
    repeats the steps without double counting.
    """
    replace_sales_period(spark, workbooks_base, store, period, uploaded_at, uploaded_by)
    mapping = _mapping(spark, store).read()
    in_period = (F.col("period_year") == F.lit(period[0])) & (F.col("period_month") == F.lit(period[1]))
    sales = _stored_sales(spark, store).where(in_period)
    closure = hierarchy.hierarchy_closure(st.read_stored(spark, store, "employees"))
    team_path = table_path(store, "team_sales")
    with st.Staging(spark) as stage:
        attributed = stage(attribution.attribute_sales(sales, mapping), "attributed")
        st.replace_partitions(spark, attributed, table_path(store, "sales_attributed"), st.SALES_PARTITIONS, [period])
        team = stage(rollups.team_sales_by_month(sales, mapping, closure), "team_sales")
        st.replace_partitions(spark, team, team_path, st.SALES_PARTITIONS, [period])
        schema = team.schema
    if not st.table_exists(spark, team_path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(team_path).where(in_period).select("emp_id", "period_year", "period_month", "amount", "quantity")


def refresh_targets(spark: SparkSession, sheet_base: str, store: str, fiscal_year: int = 2026) -> DataFrame:
    """Replace one fiscal year of stored targets with a rebuilt allocation; other years keep their files."""
    t = Tables(spark, sheet_base)
    stored = VersionedTable(spark, table_path(store, "targets"), st.TARGET_PARTITIONS)
    current = stored.read().select(*TARGET_COLUMNS)
    rebuilt = targets.allocate_targets(t.target_sheet, t.employees, fiscal_year).select(
        *[c for c in targets.ALLOCATION_COLUMNS]
    )
    typed = rebuilt.select(
        "emp_id", "hq_code", "hq_name", "brand", "product_code", "state", "region",
        F.col("no_of_be").cast("decimal(18,4)").alias("no_of_be"), "month_num", "month_name", "year",
        F.round("val_target_total", 4).cast("decimal(18,4)").alias("val_target_total"),
        F.round("unit_target_total", 4).cast("decimal(18,4)").alias("unit_target_total"),
        F.round("val_target_per_be", 15).cast("decimal(29,15)").alias("val_target_per_be"),
        F.round("unit_target_per_be", 15).cast("decimal(29,15)").alias("unit_target_per_be"),
    )
    year_parts = [(fiscal_year if m <= 9 else fiscal_year + 1, m) for m in range(1, 13)]
    stored.replace(repair.with_new_ids(current, typed, TARGET_COLUMNS[1:]), year_parts)
    return stored.read().select(*TARGET_COLUMNS)


def _proposals(t: Tables) -> DataFrame:
    return repair.propose_mappings(audits.missing_stockists(t.billing_lines, t.stockist_mapping), t.mapping_master)


def append_mappings(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Append the resolved mapping proposals to the stored mapping, without any duplicate check."""
    t = Tables(spark, base)
    stored = _mapping(spark, store)
    new = _proposals(t).where(F.col("resolution") != F.lit("unresolved")).select(*repair.MAPPING_COLUMNS)
    stored.append(repair.with_new_ids(stored.read(), new, repair.MAPPING_COLUMNS))
    return stored.read().select(*MAPPING_COLUMNS)


def apply_mapping_updates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Write the mapping table with its stale rows brought up to date with the mapping master, and return it as written."""
    t = Tables(spark, base)
    path = table_path(out_dir or run_dir(spark, "apply_mapping_updates"), "stockist_mapping")
    st.write_table(repair.apply_mapping_updates(t.stockist_mapping.select(*MAPPING_COLUMNS), t.mapping_master), path)
    return spark.read.parquet(path)


def repair_stockist_mappings(spark: SparkSession, base: str, store: str, out_dir: str | None = None) -> DataFrame:
    """Propose mappings for unmapped stockists, append the resolvable ones and report the gap before and after.

    The proposals, with their resolution tag, and the gap report are written
    to ``out_dir``; the report is returned as written.
    """
    t = Tables(spark, base)
    out_dir = out_dir or run_dir(spark, "repair_stockist_mappings")
    with st.Staging(spark) as stage:
        proposals = stage(_proposals(t), "proposals")
        files.write_json_report(proposals, f"{out_dir}/proposals")
        stored = _mapping(spark, store)
        before = stored.read()
        gap_before = stage(
            audits.mapping_gap(t.billing_lines, before).select(
                "period_year", "period_month", "total_amount", F.col("gap_amount").alias("gap_before")),
            "gap_before",
        )
        new = proposals.where(F.col("resolution") != F.lit("unresolved")).select(*repair.MAPPING_COLUMNS)
        stored.append(repair.with_new_ids(before, new, repair.MAPPING_COLUMNS))
        gap_after = audits.mapping_gap(t.billing_lines, stored.read()).select(
            F.col("period_year").alias("_y"), F.col("period_month").alias("_m"), F.col("gap_amount").alias("gap_after"))
        report = gap_before.join(
            gap_after,
            gap_before["period_year"].eqNullSafe(gap_after["_y"]) & gap_before["period_month"].eqNullSafe(gap_after["_m"]),
            "left",
        ).select("period_year", "period_month", "total_amount", "gap_before", "gap_after")
        report.write.parquet(f"{out_dir}/gap_report")
    return spark.read.parquet(f"{out_dir}/gap_report")
