"""Ingest of raw monthly sales workbooks from the cell grid.

The grid has one row per sheet row: ``(file, file_seq, sheet, row_no,
cells)``.  A corrupt file is one row with null cells.  Per file, a header row
is found among the first rows; its names bind fields to cell positions, once
per file.  The per-file header table is small (one row per file), so joining
it back to the grid broadcasts it, and every data row is then parsed
independently with array expressions: no Python runs on the executors and no
file is read by a single task.

Four amount policies exist, because the audits disagreed on how to read an
amount; ``ingest_sales_workbooks`` uses the header policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.functions import cells as C
from quotaflow.functions.fiscal import fiscal_month, fiscal_year

HEADER_KEYWORDS = ("stockist", "bill date", "billno")
FIRST_PARSABLE_HEADER_KEYWORDS = ("stockist", "bill date", "distributor code")
HEADER_SEARCH_ROWS = 10
AMOUNT_SYNONYMS = ("net value", "net amt", "net_value", "amount", "value")
# Keyword order of the keyword policy; the first keyword with a parsable cell wins.
AMOUNT_KEYWORDS = ("net value", "net amt", "amount", "value", "net")
POSITION_AMOUNT_INDEX = 49


def _field_index(name: str, headers: Column) -> Column:
    rules = {
        "bill_date": C.contains_any(("bill date", "date")),
        "stockist_code": C.contains_any(("stockist code",)),
        "stockist_name": C.contains_any(("stockist name",)),
        "hq_code": C.contains_any(("hq code",)),
        "hq_name": lambda h: h.contains("hq name") | (h == F.lit("hq")),
        "distributor_code": C.contains_any(("distributor code",)),
        "amount": C.contains_any(AMOUNT_SYNONYMS),
    }
    return C.header_index(headers, rules[name])


def detect_header(grid: DataFrame, keywords: tuple[str, ...] = HEADER_KEYWORDS, max_row: int = HEADER_SEARCH_ROWS) -> DataFrame:
    """Per file: status ('ok', 'no_header', 'unreadable'), header row and trimmed header names.

    A file is unreadable when none of its rows has cells (a corrupt file is
    one row with null cells); single rows with null cells are passed over.
    """
    files = grid.groupBy("file_seq").agg(
        F.min("file").alias("file"), F.min(F.col("cells").isNull().cast("int")).alias("_corrupt")
    )
    match = C.contains_any(keywords)
    cand = (
        grid.where(F.col("cells").isNotNull() & F.col("row_no").between(1, max_row))
        .where(F.exists("cells", lambda c: match(F.lower(F.trim(c["text"])))))
        .groupBy("file_seq")
        .agg(F.min("row_no").alias("header_row"), F.min_by("cells", "row_no").alias("_hcells"))
    )
    j = files.join(cand, "file_seq", "left")
    status = (
        F.when(F.col("_corrupt") == 1, F.lit("unreadable"))
        .when(F.col("header_row").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("no_header"))
    )
    ok = status == F.lit("ok")
    return j.select(
        "file_seq", "file", status.alias("status"),
        F.when(ok, F.col("header_row")).cast("int").alias("header_row"),
        F.when(ok, F.transform("_hcells", C.text)).alias("headers"),
    )


def _rows_after_header(grid: DataFrame, headers: DataFrame, bindings: dict[str, Column] | None = None) -> DataFrame:
    """Rows after each file's header row, with ``bindings`` (column positions) computed once per file.

    The headers, one row for each file, go to the sheet rows, so that these are neither passed on nor sorted.
    """
    bound = [expr.alias(name) for name, expr in (bindings or {}).items()]
    ok = headers.where(F.col("status") == F.lit("ok")).select("file_seq", "header_row", "headers", *bound)
    rows = grid.select("file_seq", "row_no", "file", "cells")
    return (
        rows.join(F.broadcast(ok), "file_seq")
        .where(F.col("row_no") > F.col("header_row"))
        .withColumn("_blank", F.coalesce(F.forall(F.slice("cells", 1, 5), C.is_blank), F.lit(False)))
    )


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period_year", fiscal_year("bill_date")).withColumn("period_month", fiscal_month("bill_date"))


def _header_policy_rows(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Every row after the header with its parsed fields and flags (blank, dated, amount, fallback)."""
    h = F.col("headers")
    fields = ("stockist_code", "stockist_name", "hq_code", "hq_name", "distributor_code")
    bindings = {f"_i_{f}": _field_index(f, h) for f in (*fields, "bill_date", "amount")}
    rows = _rows_after_header(grid, headers, bindings)
    direct = C.parse_number(C.text(C.cell_at(F.col("cells"), F.col("_i_amount"))), strip_commas=True)
    fallback = C.number(F.try_element_at(F.filter("cells", C.is_nonzero_number), F.lit(-1)))
    out = rows.select(
        "file_seq", "row_no", "file", "_blank",
        C.bill_date(C.cell_at(F.col("cells"), F.col("_i_bill_date"))).alias("bill_date"),
        *[F.coalesce(C.text(C.cell_at(F.col("cells"), F.col(f"_i_{f}"))), F.lit("")).alias(f) for f in fields],
        direct.alias("_direct"), fallback.alias("_fallback"),
    )
    return out.select(
        "*",
        F.coalesce("_direct", "_fallback").alias("amount"),
        (F.col("_direct").isNull() & F.col("_fallback").isNotNull()).alias("used_fallback"),
    ).withColumn(
        "_kept", ~F.col("_blank") & F.col("bill_date").isNotNull() & F.col("amount").isNotNull()
    )


INGEST_COLUMNS = (
    "file_seq", "row_no", "file", "bill_date", "period_year", "period_month", "stockist_code", "stockist_name",
    "hq_code", "hq_name", "distributor_code", "amount", "used_fallback",
)


def ingest_sales_workbooks(grid: DataFrame) -> DataFrame:
    """Typed sale rows with fiscal period, stockist, HQ, distributor and amount (header policy)."""
    rows = _header_policy_rows(grid, detect_header(grid)).where("_kept")
    return _with_period(rows).select(*INGEST_COLUMNS)


def ingest_stats(grid: DataFrame) -> DataFrame:
    """Per file: rows ingested, blank, skipped and using the amount fallback."""
    headers = detect_header(grid)
    rows = _header_policy_rows(grid, headers)
    counts = rows.groupBy("file_seq").agg(
        F.count_if("_kept").alias("processed_rows"),
        F.count_if("_blank").alias("blank_rows"),
        F.count_if(~F.col("_blank") & ~F.col("_kept")).alias("skipped_rows"),
        F.count_if(F.col("_kept") & F.col("used_fallback")).alias("fallback_rows"),
    )
    j = headers.join(counts, "file_seq", "left")
    return j.select(
        "file_seq", "file", "status", "header_row",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("processed_rows", "blank_rows", "skipped_rows", "fallback_rows")],
    )


def _dict_positions(headers: Column) -> Column:
    """Distinct header names in order of first appearance, each bound to its last column (1-based)."""
    n = F.size(headers)
    named = F.transform(headers, lambda h, i: F.struct(
        h.alias("name"),
        F.lower(h).alias("h"),
        (i + 1).alias("first"),
        (n - F.array_position(F.reverse(headers), h) + 1).alias("last"),
    ))
    return F.filter(named, lambda s: F.array_position(headers, s["name"]) == s["first"])


def workbook_amounts_by_keyword(grid: DataFrame) -> DataFrame:
    """Amounts under the keyword policy: keyword order, then columns; no comma removal; zero skipped."""
    pos = _dict_positions(F.col("headers"))

    def columns_for(keyword: str) -> Column:
        return F.transform(F.filter(pos, lambda s: s["h"].contains(keyword)), lambda s: s["last"])

    code_pos = F.try_element_at(
        F.transform(F.filter(pos, lambda s: F.trim(s["h"]) == F.lit("stockist code")), lambda s: s["last"]), F.lit(1)
    )
    bindings = {
        "_order": F.flatten(F.array(*[columns_for(k) for k in AMOUNT_KEYWORDS])),
        "_i_code": F.coalesce(code_pos, F.lit(0)),
        "_i_date": _field_index("bill_date", F.col("headers")),
    }
    rows = _rows_after_header(grid, detect_header(grid), bindings).where(~F.col("_blank"))
    tried = F.transform("_order", lambda i: C.parse_number(C.falsy_text(F.get(F.col("cells"), i - 1)), strip_commas=False))
    direct = F.try_element_at(F.filter(tried, lambda x: x.isNotNull()), F.lit(1))
    fallback = C.number(F.try_element_at(F.filter("cells", C.is_nonzero_number), F.lit(-1)))
    out = rows.select(
        "file_seq", "row_no",
        C.bill_date(C.cell_at(F.col("cells"), F.col("_i_date"))).alias("bill_date"),
        F.coalesce(C.falsy_text(C.cell_at(F.col("cells"), F.col("_i_code"))), F.lit("")).alias("stockist_code"),
        F.coalesce(direct, fallback).alias("amount"),
    ).where(F.col("bill_date").isNotNull() & F.col("amount").isNotNull())
    return _with_period(out).select("file_seq", "row_no", "period_year", "period_month", "stockist_code", "amount")


def workbook_amounts_first_parsable(grid: DataFrame) -> DataFrame:
    """Amounts under the first-parsable policy: leftmost amount-like cell that parses, else the last positive number."""
    headers = detect_header(grid, FIRST_PARSABLE_HEADER_KEYWORDS)
    h = F.col("headers")
    bindings = {
        "_i_date": C.header_index(h, lambda x: x.contains("bill date") | (x == F.lit("date"))),
        "_i_code": C.header_index(h, C.contains_any(("stockist code",))),
        "_amount_cols": F.filter(
            F.transform(h, lambda x, i: F.when(C.contains_any(AMOUNT_KEYWORDS)(F.lower(x)), i + 1)), lambda i: i.isNotNull()
        ),
    }
    rows = _rows_after_header(grid, headers, bindings).where(~F.col("_blank"))
    date_idx, code_idx, idxs = F.col("_i_date"), F.col("_i_code"), F.col("_amount_cols")

    def value(i):
        c = F.get(F.col("cells"), i - 1)
        as_number = F.when(C.is_nonzero_number(c), C.number(c))
        as_text = F.when(
            (c["kind"] != F.lit("number")) & c["text"].isNotNull() & (c["text"] != F.lit("")),
            C.parse_number(F.trim(c["text"]), strip_commas=True),
        )
        return F.coalesce(as_number, as_text)

    direct = F.try_element_at(F.filter(F.transform(idxs, value), lambda x: x.isNotNull()), F.lit(1))
    fallback = C.number(F.try_element_at(F.filter("cells", C.is_positive_number), F.lit(-1)))
    out = rows.select(
        "file_seq", "row_no",
        C.bill_date(C.cell_at(F.col("cells"), date_idx)).alias("bill_date"),
        F.coalesce(C.text(C.cell_at(F.col("cells"), code_idx)), F.lit("")).alias("stockist_code"),
        F.coalesce(direct, fallback).alias("amount"),
    ).where(F.col("bill_date").isNotNull() & F.col("amount").isNotNull())
    return _with_period(out).select("file_seq", "row_no", "period_year", "period_month", "stockist_code", "amount")


def workbook_amounts_by_position(grid: DataFrame, position: int = POSITION_AMOUNT_INDEX) -> DataFrame:
    """Amounts from a fixed zero-based cell position, blank as 0, as the no-rep sales audit reads them."""
    h = F.col("headers")
    bindings = {
        "_i_date": C.header_index(h, C.contains_any(("bill date",))),
        "_i_code": C.header_index(h, C.contains_any(("stockist code",))),
    }
    rows = _rows_after_header(grid, detect_header(grid), bindings).where(~F.col("_blank"))
    date_idx, code_idx = F.col("_i_date"), F.col("_i_code")
    cell = F.get(F.col("cells"), F.lit(position))
    empty = (cell["kind"] == F.lit("empty")) | cell["text"].isNull() | (cell["text"] == F.lit(""))
    amount = (
        F.when(empty, F.lit(0.0))
        .when(cell["kind"] == F.lit("number"), C.number(cell))
        .otherwise(C.parse_number(F.trim(cell["text"]), strip_commas=False))
    )
    out = rows.where((F.size("cells") > position) & (code_idx > 0)).select(
        "file_seq", "row_no",
        C.bill_date(C.cell_at(F.col("cells"), date_idx)).alias("bill_date"),
        C.text(C.cell_at(F.col("cells"), code_idx)).alias("stockist_code"),
        amount.alias("amount"),
    ).where(F.col("bill_date").isNotNull() & F.col("amount").isNotNull())
    return _with_period(out).select("file_seq", "row_no", "period_year", "period_month", "stockist_code", "amount")


def profile_workbooks(grid: DataFrame, rows: int = HEADER_SEARCH_ROWS, cols: int = 15, width: int = 30) -> DataFrame:
    """Sheet and leading cells of each file, to see the layouts before ingesting."""
    status = grid.groupBy("file_seq").agg(F.min(F.col("cells").isNull().cast("int")).alias("_corrupt"))
    readable = grid.join(status.where("_corrupt = 0"), "file_seq", "left_semi").where(F.col("row_no").between(1, rows)).select(
        "file_seq", "file", "sheet", "row_no",
        F.transform(
            F.slice("cells", 1, cols),
            lambda c: F.when(c["kind"] == F.lit("empty"), F.lit(None).cast("string")).otherwise(F.substring(c["text"], 1, width)),
        ).alias("cells"),
    )
    corrupt = grid.join(status.where("_corrupt = 1"), "file_seq", "left_semi").groupBy("file_seq").agg(
        F.min("file").alias("file")
    ).select(
        "file_seq", "file", F.lit(None).cast("string").alias("sheet"), F.lit(0).alias("row_no"),
        F.lit(None).cast("array<string>").alias("cells"),
    )
    return readable.unionByName(corrupt)


def workbook_gap(ingested: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per fiscal month of the workbooks: total, matched and unmapped value, plus a grand total."""
    from quotaflow.operators.audits import mapped_codes

    per = (
        ingested.groupBy(F.col("stockist_code").alias("code"), "period_year", "period_month")
        .agg(F.sum("amount").alias("amount"))
        .join(mapped_codes(mapping).select("code", F.lit(True).alias("mapped")), "code", "left")
        .withColumn("is_gap", (F.col("code") != F.lit("")) & F.col("mapped").isNull())
    )
    measures = [
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum(F.when(F.col("is_gap"), F.col("amount"))), F.lit(0.0)).alias("gap_amount"),
    ]
    by_period = per.groupBy("period_year", "period_month").agg(*measures)
    total = by_period.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum("gap_amount"), F.lit(0.0)).alias("gap_amount"),
    ).select(
        F.lit(None).cast("int").alias("period_year"), F.lit(None).cast("int").alias("period_month"), "*"
    )
    both = by_period.unionByName(total)
    return both.select(
        "period_year", "period_month", "total_amount",
        (F.col("total_amount") - F.col("gap_amount")).alias("matched_amount"), "gap_amount",
        F.when(F.col("total_amount") != 0, F.lit(100.0) * F.col("gap_amount") / F.col("total_amount"))
        .otherwise(F.lit(0.0)).alias("gap_pct"),
    )


def workbook_vs_stored_totals(ingested: DataFrame, sales: DataFrame) -> DataFrame:
    """Workbook totals against stored sales per fiscal period."""
    wb = ingested.groupBy("period_year", "period_month").agg(
        F.count(F.lit(1)).alias("workbook_rows"), F.sum("amount").alias("workbook_amount")
    )
    st = sales.groupBy("period_year", "period_month").agg(
        F.count(F.lit(1)).alias("stored_lines"), F.coalesce(F.sum("amount"), F.lit(0)).alias("stored_amount")
    )
    j = wb.join(st, ["period_year", "period_month"], "full")
    return j.select(
        "period_year", "period_month",
        F.coalesce("workbook_rows", F.lit(0)).cast("long").alias("workbook_rows"),
        F.coalesce("workbook_amount", F.lit(0.0)).alias("workbook_amount"),
        F.coalesce("stored_lines", F.lit(0)).cast("long").alias("stored_lines"),
        F.coalesce("stored_amount", F.lit(0)).cast("decimal(38,4)").alias("stored_amount"),
    ).withColumn("difference", F.col("stored_amount").cast("double") - F.col("workbook_amount"))


def workbook_missing_stockists(ingested: DataFrame, mapping: DataFrame) -> DataFrame:
    """Workbook stockists missing from the mapping: first-seen attributes and totals, largest first."""
    from quotaflow.operators.audits import mapped_codes

    rows = ingested.where(F.col("stockist_code") != F.lit(""))
    per = rows.groupBy("stockist_code").agg(
        F.min_by(F.struct("stockist_name", "hq_code", "hq_name", "distributor_code"), F.struct("file_seq", "row_no")).alias("f"),
        F.sum("amount").alias("total_amount"),
    )
    codes = mapped_codes(mapping).withColumnRenamed("code", "stockist_code")
    return (
        per.join(codes, "stockist_code", "left_anti")
        .select("stockist_code", "f.*", "total_amount")
        .orderBy(F.col("total_amount").desc(), "stockist_code")
    )


def workbook_missing_timeline(ingested: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per workbook stockist missing from the mapping, its fiscal months with a positive amount."""
    from quotaflow.functions.fiscal import period_label
    from quotaflow.operators.audits import mapped_codes

    codes = mapped_codes(mapping).withColumnRenamed("code", "stockist_code")
    per = (
        ingested.where(F.col("stockist_code") != F.lit(""))
        .groupBy("stockist_code", "period_year", "period_month").agg(F.sum("amount").alias("amount"))
        .where(F.col("amount") > 0)
        .join(codes, "stockist_code", "left_anti")
        .groupBy("stockist_code").agg(F.sort_array(F.collect_list(F.struct("period_year", "period_month"))).alias("p"))
    )
    months = F.transform("p", lambda x: period_label(x["period_year"], x["period_month"]))
    return per.select("stockist_code", months.alias("months")).withColumn("months_text", F.array_join("months", ", "))
