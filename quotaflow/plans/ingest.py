"""Jobs over the raw sales workbooks (the cell grid of ``sheet_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators import ingest
from quotaflow.session import run_dir
from quotaflow.sources import files, store
from quotaflow.sources.tables import Tables


def detect_header(spark: SparkSession, base: str) -> DataFrame:
    """The header row and names of every sales workbook, or why none was found."""
    return ingest.detect_header(Tables(spark, base).sheet_rows)


def ingest_sales_workbooks(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Typed sale rows from the raw workbooks, written partitioned by fiscal period.

    Also writes the per-file row counts and the list of unreadable files and
    files without a header.  Typed rows replace the periods they cover, so a
    restart rewrites those periods instead of adding rows twice.
    """
    grid = Tables(spark, base).sheet_rows
    out_dir = out_dir or run_dir(spark, "ingest_sales_workbooks")
    with store.Staging(spark) as stage:
        stats = stage(ingest.ingest_stats(grid), "ingest_stats")
        files.write_json_report(stats, f"{out_dir}/ingest_stats")
        files.write_json_report(stats.where(F.col("status") != F.lit("ok")).select("file_seq", "file", "status"),
                                f"{out_dir}/problem_files")
    path = f"{out_dir}/typed_sales"
    typed = ingest.ingest_sales_workbooks(grid)
    store.overwrite_partitions(typed, path, store.SALES_PARTITIONS)
    return store.read_back(spark, path, typed)


def ingest_stats(spark: SparkSession, base: str) -> DataFrame:
    """Rows ingested, blank, skipped and using the amount fallback, per workbook."""
    return ingest.ingest_stats(Tables(spark, base).sheet_rows)


def workbook_amounts_by_keyword(spark: SparkSession, base: str) -> DataFrame:
    """Workbook amounts under the keyword policy."""
    return ingest.workbook_amounts_by_keyword(Tables(spark, base).sheet_rows)


def workbook_amounts_first_parsable(spark: SparkSession, base: str) -> DataFrame:
    """Workbook amounts under the first-parsable policy."""
    return ingest.workbook_amounts_first_parsable(Tables(spark, base).sheet_rows)


def workbook_amounts_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Workbook amounts from the fixed amount position."""
    return ingest.workbook_amounts_by_position(Tables(spark, base).sheet_rows)


def profile_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Sheet and leading cells of every workbook in the landing folder."""
    return ingest.profile_workbooks(Tables(spark, base).sheet_rows)


def workbook_mapping_gap(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Unmapped sales value per fiscal month of the raw workbooks, with a grand total.

    Also writes the missing stockists (first-seen attributes, largest total
    first) and each one's months with a positive amount, as JSON reports.
    """
    t = Tables(spark, base)
    out_dir = out_dir or run_dir(spark, "workbook_mapping_gap")
    with store.Staging(spark) as stage:
        rows = stage(ingest.ingest_sales_workbooks(t.sheet_rows), "ingested")
        files.write_json_report(ingest.workbook_missing_stockists(rows, t.stockist_mapping), f"{out_dir}/missing_stockists")
        files.write_json_report(ingest.workbook_missing_timeline(rows, t.stockist_mapping), f"{out_dir}/missing_timeline")
        gap = ingest.workbook_gap(rows, t.stockist_mapping)
        gap.write.parquet(f"{out_dir}/gap")
    return spark.read.parquet(f"{out_dir}/gap")


def workbook_vs_stored_totals(spark: SparkSession, base: str) -> DataFrame:
    """Raw workbook totals against stored sales per fiscal period."""
    t = Tables(spark, base)
    return ingest.workbook_vs_stored_totals(ingest.ingest_sales_workbooks(t.sheet_rows), t.billing_lines)


def _num(expr: str) -> str:
    return f"(CASE WHEN contains({expr}, '_') THEN NULL ELSE TRY_CAST({expr} AS DOUBLE) END)"


def _has(h: str, words: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"contains(lower({h}), '{w}')" for w in words) + ")"


_DATE_HEAD = "substr(trim({c}.text), 1, 10)"
_BILL_DATE = (
    "(CASE WHEN {c} IS NULL OR {c}.text IS NULL OR trim({c}.text) = '' THEN NULL "
    "WHEN regexp_matches(" + _DATE_HEAD + ", '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
    "THEN CAST(try_strptime(" + _DATE_HEAD + ", '%Y-%m-%d') AS DATE) END)"
)
_ZERO = "coalesce(x.kind = 'number' AND " + _num("x.text") + " = 0, false)"
_BLANK = f"(x.kind = 'empty' OR x.text IS NULL OR x.text = '' OR {_ZERO})"

# Header rows, field positions and parsed rows of the header policy.
WORKBOOK_CTE = f"""
files AS (SELECT file_seq, min(file) AS file, bool_and(cells IS NULL) AS corrupt FROM sheet_rows GROUP BY file_seq),
cand AS (SELECT file_seq, min(row_no) AS header_row, arg_min(cells, row_no) AS hcells FROM sheet_rows
         WHERE cells IS NOT NULL AND row_no BETWEEN 1 AND 10
           AND list_bool_or(list_transform(cells, lambda x: coalesce({_has('trim(x.text)', ingest.HEADER_KEYWORDS)}, false)))
         GROUP BY file_seq),
hdr AS (SELECT f.file_seq, f.file,
               CASE WHEN f.corrupt THEN 'unreadable' WHEN c.header_row IS NOT NULL THEN 'ok' ELSE 'no_header' END AS status,
               CASE WHEN NOT f.corrupt THEN c.header_row END AS header_row,
               CASE WHEN NOT f.corrupt AND c.header_row IS NOT NULL
                    THEN list_transform(c.hcells, lambda x: coalesce(trim(x.text), '')) END AS headers
        FROM files f LEFT JOIN cand c USING (file_seq)),
bound AS (SELECT file_seq, header_row,
                 list_position(list_transform(headers, lambda h: {_has('h', ('bill date', 'date'))}), true) AS i_date,
                 list_position(list_transform(headers, lambda h: {_has('h', ('stockist code',))}), true) AS i_code,
                 list_position(list_transform(headers, lambda h: {_has('h', ('stockist name',))}), true) AS i_name,
                 list_position(list_transform(headers, lambda h: {_has('h', ('hq code',))}), true) AS i_hq,
                 list_position(list_transform(headers, lambda h: {_has('h', ('hq name',))} OR lower(h) = 'hq'), true)
                   AS i_hqn,
                 list_position(list_transform(headers, lambda h: {_has('h', ('distributor code',))}), true) AS i_dist,
                 list_position(list_transform(headers, lambda h: {_has('h', ingest.AMOUNT_SYNONYMS)}), true) AS i_amt
          FROM hdr WHERE status = 'ok'),
parsed AS (
  SELECT g.file_seq, g.row_no, g.file,
         coalesce(list_bool_and(list_transform(g.cells[1:5], lambda x: {_BLANK})), g.cells IS NOT NULL) AS blank,
         {_BILL_DATE.format(c='g.cells[b.i_date]')} AS bill_date,
         coalesce(trim(g.cells[b.i_code].text), '') AS stockist_code,
         coalesce(trim(g.cells[b.i_name].text), '') AS stockist_name,
         coalesce(trim(g.cells[b.i_hq].text), '') AS hq_code,
         coalesce(trim(g.cells[b.i_hqn].text), '') AS hq_name,
         coalesce(trim(g.cells[b.i_dist].text), '') AS distributor_code,
         {_num("replace(coalesce(trim(g.cells[b.i_amt].text), ''), ',', '')")} AS direct,
         {_num("list_filter(g.cells, lambda x: x.kind = 'number' AND " + _num('x.text') + " <> 0)[-1].text")} AS fallback
  FROM sheet_rows g JOIN bound b USING (file_seq) WHERE g.row_no > b.header_row),
typed AS (
  SELECT *, coalesce(direct, fallback) AS amount, direct IS NULL AND fallback IS NOT NULL AS used_fallback,
         NOT blank AND bill_date IS NOT NULL AND coalesce(direct, fallback) IS NOT NULL AS kept
  FROM parsed)
"""

_FISCAL = ("CAST(year(bill_date) - CASE WHEN month(bill_date) < 4 THEN 1 ELSE 0 END AS INTEGER) AS period_year, "
           "CAST(CASE WHEN month(bill_date) >= 4 THEN month(bill_date) - 3 ELSE month(bill_date) + 9 END AS INTEGER) "
           "AS period_month")

DETECT_HEADER_SQL = f"WITH {WORKBOOK_CTE} SELECT file_seq, file, status, header_row, headers FROM hdr"

INGEST_SALES_WORKBOOKS_SQL = f"""
WITH {WORKBOOK_CTE}
SELECT file_seq, row_no, file, bill_date, {_FISCAL}, stockist_code, stockist_name, hq_code, hq_name, distributor_code,
       amount, used_fallback
FROM typed WHERE kept
"""

INGEST_STATS_SQL = f"""
WITH {WORKBOOK_CTE},
c AS (SELECT file_seq, count(*) FILTER (WHERE kept) AS p, count(*) FILTER (WHERE blank) AS b,
             count(*) FILTER (WHERE NOT blank AND NOT kept) AS s, count(*) FILTER (WHERE kept AND used_fallback) AS f
      FROM typed GROUP BY file_seq)
SELECT h.file_seq, h.file, h.status, h.header_row, coalesce(c.p, 0) AS processed_rows, coalesce(c.b, 0) AS blank_rows,
       coalesce(c.s, 0) AS skipped_rows, coalesce(c.f, 0) AS fallback_rows
FROM hdr h LEFT JOIN c USING (file_seq)
"""

WORKBOOK_VS_STORED_TOTALS_SQL = f"""
WITH {WORKBOOK_CTE},
w AS (SELECT {_FISCAL}, count(*) AS n, sum(amount) AS a FROM typed WHERE kept GROUP BY ALL),
s AS (SELECT period_year, period_month, count(*) AS n, coalesce(sum(amount), 0) AS a FROM billing_lines GROUP BY ALL)
SELECT coalesce(w.period_year, s.period_year) AS period_year, coalesce(w.period_month, s.period_month) AS period_month,
       coalesce(w.n, 0) AS workbook_rows, coalesce(w.a, 0.0) AS workbook_amount, coalesce(s.n, 0) AS stored_lines,
       CAST(coalesce(s.a, 0) AS DECIMAL(38,4)) AS stored_amount,
       CAST(coalesce(s.a, 0) AS DOUBLE) - coalesce(w.a, 0.0) AS difference
FROM w FULL JOIN s ON w.period_year = s.period_year AND w.period_month = s.period_month
"""

WORKBOOK_MAPPING_GAP_SQL = f"""
WITH {WORKBOOK_CTE},
codes AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping WHERE stockist_code IS NOT NULL),
r AS (SELECT {_FISCAL}, amount, stockist_code <> '' AND stockist_code NOT IN (SELECT code FROM codes) AS is_gap
      FROM typed WHERE kept),
g AS (SELECT period_year, period_month, coalesce(sum(amount), 0.0) AS total,
             coalesce(sum(amount) FILTER (WHERE is_gap), 0.0) AS gap
      FROM r GROUP BY GROUPING SETS ((period_year, period_month), ()))
SELECT period_year, period_month, total AS total_amount, total - gap AS matched_amount, gap AS gap_amount,
       CASE WHEN total <> 0 THEN 100.0 * gap / total ELSE 0.0 END AS gap_pct
FROM g
"""

WORKBOOK_AMOUNTS_BY_POSITION_SQL = f"""
WITH {WORKBOOK_CTE},
b2 AS (SELECT file_seq, header_row,
              list_position(list_transform(headers, lambda h: contains(lower(h), 'bill date')), true) AS i_date,
              list_position(list_transform(headers, lambda h: contains(lower(h), 'stockist code')), true) AS i_code
       FROM hdr WHERE status = 'ok'),
p AS (SELECT g.file_seq, g.row_no,
             {_BILL_DATE.format(c='g.cells[b2.i_date]')} AS bill_date,
             coalesce(trim(g.cells[b2.i_code].text), '') AS stockist_code,
             CASE WHEN g.cells[50].kind = 'empty' OR g.cells[50].text IS NULL OR g.cells[50].text = '' THEN 0.0
                  ELSE {_num('trim(g.cells[50].text)')} END AS amount
      FROM sheet_rows g JOIN b2 USING (file_seq)
      WHERE g.row_no > b2.header_row AND g.cells IS NOT NULL AND len(g.cells) >= 50 AND b2.i_code IS NOT NULL
        AND NOT coalesce(list_bool_and(list_transform(g.cells[1:5], lambda x: {_BLANK})), false))
SELECT file_seq, row_no, {_FISCAL}, stockist_code, amount FROM p WHERE bill_date IS NOT NULL AND amount IS NOT NULL
"""

PROFILE_WORKBOOKS_SQL = """
WITH st AS (SELECT file_seq, bool_and(cells IS NULL) AS corrupt, min(file) AS file FROM sheet_rows GROUP BY file_seq)
SELECT g.file_seq, g.file, g.sheet, g.row_no,
       list_transform(g.cells[1:15], lambda x: CASE WHEN x.kind = 'empty' THEN NULL ELSE substr(x.text, 1, 30) END) AS cells
FROM sheet_rows g JOIN st USING (file_seq) WHERE NOT st.corrupt AND g.row_no BETWEEN 1 AND 10
UNION ALL
SELECT file_seq, file, NULL, 0, NULL FROM st WHERE corrupt
"""


def workbook_missing_stockists(spark: SparkSession, base: str) -> DataFrame:
    """Workbook stockists missing from the mapping: first-seen name, HQ and distributor, total; largest first."""
    t = Tables(spark, base)
    return ingest.workbook_missing_stockists(ingest.ingest_sales_workbooks(t.sheet_rows), t.stockist_mapping)


_WB_MISSING_CTE = """
codes AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping WHERE stockist_code IS NOT NULL),
wm AS (SELECT * FROM typed WHERE kept AND stockist_code <> '' AND stockist_code NOT IN (SELECT code FROM codes))
"""

WORKBOOK_MISSING_STOCKISTS_SQL = f"""
WITH {WORKBOOK_CTE}, {_WB_MISSING_CTE}
SELECT stockist_code,
       arg_min(stockist_name, (file_seq, row_no)) AS stockist_name, arg_min(hq_code, (file_seq, row_no)) AS hq_code,
       arg_min(hq_name, (file_seq, row_no)) AS hq_name, arg_min(distributor_code, (file_seq, row_no)) AS distributor_code,
       sum(amount) AS total_amount
FROM wm GROUP BY stockist_code ORDER BY total_amount DESC, stockist_code
"""


def workbook_missing_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per workbook stockist missing from the mapping, its fiscal months with a positive amount."""
    t = Tables(spark, base)
    return ingest.workbook_missing_timeline(ingest.ingest_sales_workbooks(t.sheet_rows), t.stockist_mapping)


WORKBOOK_MISSING_TIMELINE_SQL = f"""
WITH {WORKBOOK_CTE}, {_WB_MISSING_CTE},
p AS (SELECT stockist_code, {_FISCAL}, sum(amount) AS a FROM wm GROUP BY ALL HAVING sum(amount) > 0),
l AS (SELECT stockist_code,
             list(strftime(make_date(period_year, 4, 1) + to_months(period_month - 1), '%b-%y')
                  ORDER BY period_year, period_month) AS months
      FROM p GROUP BY stockist_code)
SELECT stockist_code, months, array_to_string(months, ', ') AS months_text FROM l
"""


_FALSY = "(CASE WHEN {c}.kind = 'number' AND " + _num("{c}.text") + " = 0 THEN '' ELSE coalesce(trim({c}.text), '') END)"
_KEYWORD_LISTS = ", ".join(
    f"[x.last FOR x IN pos IF contains(x.h, '{k}')]" for k in ingest.AMOUNT_KEYWORDS
)

WORKBOOK_AMOUNTS_BY_KEYWORD_SQL = f"""
WITH {WORKBOOK_CTE},
p0 AS (SELECT file_seq, header_row, headers,
              [{{'h': lower(headers[i]), 'name': headers[i],
                 'last': len(headers) - list_position(list_reverse(headers), headers[i]) + 1}}
               FOR i IN range(1, len(headers) + 1) IF list_position(headers, headers[i]) = i] AS pos
       FROM hdr WHERE status = 'ok'),
p1 AS (SELECT file_seq, header_row, flatten([{_KEYWORD_LISTS}]) AS ord,
              coalesce([x.last FOR x IN pos IF trim(x.h) = 'stockist code'][1], 0) AS i_code,
              list_position(list_transform(headers, lambda h: {_has('h', ('bill date', 'date'))}), true) AS i_date
       FROM p0),
r AS (SELECT g.file_seq, g.row_no,
             {_BILL_DATE.format(c='g.cells[p1.i_date]')} AS bill_date,
             CASE WHEN p1.i_code > 0 AND g.cells[p1.i_code] IS NOT NULL THEN {_FALSY.format(c='g.cells[p1.i_code]')}
                  ELSE '' END AS stockist_code,
             coalesce(
               list_filter(list_transform(p1.ord, lambda i: CASE WHEN g.cells[i] IS NULL THEN NULL
                                                            ELSE {_num(_FALSY.format(c='g.cells[i]'))} END),
                           lambda v: v IS NOT NULL)[1],
               {_num("list_filter(g.cells, lambda x: x.kind = 'number' AND " + _num('x.text') + " <> 0)[-1].text")}
             ) AS amount
      FROM sheet_rows g JOIN p1 USING (file_seq)
      WHERE g.row_no > p1.header_row AND g.cells IS NOT NULL
        AND NOT coalesce(list_bool_and(list_transform(g.cells[1:5], lambda x: {_BLANK})), false))
SELECT file_seq, row_no, {_FISCAL}, stockist_code, amount FROM r WHERE bill_date IS NOT NULL AND amount IS NOT NULL
"""

_FIRST_PARSABLE_CTE = WORKBOOK_CTE.replace(
    _has("trim(x.text)", ingest.HEADER_KEYWORDS), _has("trim(x.text)", ingest.FIRST_PARSABLE_HEADER_KEYWORDS)
)
_FP_VALUE = (
    "(CASE WHEN {c}.kind = 'number' THEN (CASE WHEN " + _num("{c}.text") + " <> 0 THEN " + _num("{c}.text") + " END) "
    "WHEN {c}.text IS NOT NULL AND {c}.text <> '' THEN " + _num("replace(trim({c}.text), ',', '')") + " END)"
)

WORKBOOK_AMOUNTS_FIRST_PARSABLE_SQL = f"""
WITH {_FIRST_PARSABLE_CTE},
b AS (SELECT file_seq, header_row,
             list_position(list_transform(headers, lambda h: contains(lower(h), 'bill date') OR lower(h) = 'date'), true)
               AS i_date,
             list_position(list_transform(headers, lambda h: contains(lower(h), 'stockist code')), true) AS i_code,
             [i FOR i IN range(1, len(headers) + 1) IF {_has('headers[i]', ingest.AMOUNT_KEYWORDS)}] AS cols
      FROM hdr WHERE status = 'ok'),
r AS (SELECT g.file_seq, g.row_no,
             {_BILL_DATE.format(c='g.cells[b.i_date]')} AS bill_date,
             coalesce(trim(g.cells[b.i_code].text), '') AS stockist_code,
             coalesce(
               list_filter(list_transform(b.cols, lambda i: {_FP_VALUE.format(c='g.cells[i]')}),
                           lambda v: v IS NOT NULL)[1],
               {_num("list_filter(g.cells, lambda x: x.kind = 'number' AND " + _num('x.text') + " > 0)[-1].text")}
             ) AS amount
      FROM sheet_rows g JOIN b USING (file_seq)
      WHERE g.row_no > b.header_row AND g.cells IS NOT NULL
        AND NOT coalesce(list_bool_and(list_transform(g.cells[1:5], lambda x: {_BLANK})), false))
SELECT file_seq, row_no, {_FISCAL}, stockist_code, amount FROM r WHERE bill_date IS NOT NULL AND amount IS NOT NULL
"""
