"""Jobs of the reconciliation audits: what falls through the stockist mapping and masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import audits
from quotaflow.sources.tables import Tables

HQ_SEARCH_PATTERN = "pur"


def mapping_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per stored period: total, matched and unmapped sales, plus a grand total."""
    t = Tables(spark, base)
    return audits.mapping_gap(t.billing_lines, t.stockist_mapping)


_GAP_SELECT = """
SELECT period_year, period_month, CAST(total AS DECIMAL(38,4)) AS total_amount,
       CAST(total - gap AS DECIMAL(38,4)) AS matched_amount, CAST(gap AS DECIMAL(38,4)) AS gap_amount,
       CASE WHEN {cond} THEN 100.0 * CAST(gap AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS gap_pct
FROM g
"""

MAPPING_GAP_SQL = """
WITH codes AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping WHERE stockist_code IS NOT NULL),
l AS (SELECT period_year, period_month, amount,
             (coalesce(trim(stockist_code), '') <> '' AND trim(stockist_code) NOT IN (SELECT code FROM codes)) AS is_gap
      FROM billing_lines),
g AS (SELECT period_year, period_month, coalesce(sum(amount), 0) AS total,
             coalesce(sum(amount) FILTER (WHERE is_gap), 0) AS gap
      FROM l GROUP BY GROUPING SETS ((period_year, period_month), ()))
""" + _GAP_SELECT.format(cond="total <> 0")


def mapping_gap_with_blanks(spark: SparkSession, base: str) -> DataFrame:
    """The CSV variant of the gap report: blank codes are gaps, zero months are hidden."""
    t = Tables(spark, base)
    return audits.mapping_gap_with_blanks(t.billing_lines, t.stockist_mapping)


MAPPING_GAP_WITH_BLANKS_SQL = """
WITH codes AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping WHERE stockist_code IS NOT NULL),
l AS (SELECT period_year, period_month, amount,
             trim(coalesce(stockist_code, '')) NOT IN (SELECT code FROM codes) AS is_gap
      FROM billing_lines),
g0 AS (SELECT period_year, period_month, coalesce(sum(amount), 0) AS total,
              coalesce(sum(amount) FILTER (WHERE is_gap), 0) AS gap
       FROM l GROUP BY GROUPING SETS ((period_year, period_month), ())),
g AS (SELECT * FROM g0 WHERE period_year IS NULL OR total <> 0)
""" + _GAP_SELECT.format(cond="total > 0")


def missing_stockists(spark: SparkSession, base: str) -> DataFrame:
    """Billed stockists absent from the mapping, largest first."""
    t = Tables(spark, base)
    return audits.missing_stockists(t.billing_lines, t.stockist_mapping)


MISSING_STOCKISTS_SQL = """
WITH codes AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping WHERE stockist_code IS NOT NULL),
l AS (SELECT *, trim(stockist_code) AS code FROM billing_lines WHERE trim(stockist_code) <> ''),
agg AS (SELECT code, arg_min({'n': stockist_name, 'h': hq_code, 'hn': hq_name, 'd': distributor_code},
                             {'u': uploaded_at, 'i': id}) AS f,
               coalesce(sum(amount), 0) AS total, count(*) AS lines
        FROM l GROUP BY code)
SELECT code AS stockist_code, f.n AS stockist_name, f.h AS hq_code, f.hn AS hq_name, f.d AS distributor_code,
       CAST(total AS DECIMAL(38,4)) AS total_amount, lines
FROM agg WHERE code NOT IN (SELECT code FROM codes)
ORDER BY total_amount DESC, stockist_code
"""


def missing_stockists_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Unmapped sales per stored period and stockist code, largest first within a period."""
    t = Tables(spark, base)
    return audits.missing_stockists_by_month(t.billing_lines, t.stockist_mapping)


MISSING_STOCKISTS_BY_MONTH_SQL = """
WITH codes AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping WHERE stockist_code IS NOT NULL)
SELECT period_year, period_month, trim(coalesce(stockist_code, '')) AS stockist_code,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS amount
FROM billing_lines
WHERE trim(coalesce(stockist_code, '')) NOT IN (SELECT code FROM codes)
GROUP BY ALL
ORDER BY period_year, period_month, amount DESC, stockist_code
"""


def missing_stockist_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Per unmapped stockist, the ordered fiscal months with a positive billed amount."""
    t = Tables(spark, base)
    return audits.missing_stockist_timeline(t.billing_lines, t.stockist_mapping)


MISSING_STOCKIST_TIMELINE_SQL = """
WITH codes AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping WHERE stockist_code IS NOT NULL),
p AS (SELECT trim(stockist_code) AS code, period_year, period_month, coalesce(sum(amount), 0) AS amt
      FROM billing_lines WHERE trim(stockist_code) <> '' AND trim(stockist_code) NOT IN (SELECT code FROM codes)
      GROUP BY ALL HAVING coalesce(sum(amount), 0) > 0),
lab AS (SELECT code, period_year, period_month,
               strftime(make_date(period_year, 4, 1) + to_months(period_month - 1), '%b-%y') AS label FROM p),
a AS (SELECT code, list(label ORDER BY period_year, period_month) AS months FROM lab GROUP BY code)
SELECT code AS stockist_code, months, array_to_string(months, ', ') AS months_text,
       months[1] AS first_period, months[-1] AS last_period
FROM a
"""


def stockists_without_rep(spark: SparkSession, base: str) -> DataFrame:
    """Stockists having a mapping row with all three rep slots blank."""
    return audits.stockists_without_rep(Tables(spark, base).stockist_mapping)


NO_REP_CTE = """
nr AS (SELECT * FROM stockist_mapping
       WHERE coalesce(trim(be_emp_id_1), '') = '' AND coalesce(trim(be_emp_id_2), '') = ''
         AND coalesce(trim(be_emp_id_3), '') = ''),
swr AS (SELECT trim(stockist_code) AS stockist_code,
               arg_max(stockist_name, id) AS stockist_name, arg_max(hq_code, id) AS hq_code,
               count(*) AS no_rep_rows,
               arg_max(coalesce(nullif(trim(asm_emp_id), ''), nullif(trim(rsm_emp_id), ''),
                                nullif(trim(zm_emp_id), ''), nullif(trim(vp_emp_id), '')), id) AS fallback_owner
        FROM nr GROUP BY trim(stockist_code))
"""

STOCKISTS_WITHOUT_REP_SQL = f"WITH {NO_REP_CTE} SELECT * FROM swr"


def sales_without_rep(spark: SparkSession, base: str) -> DataFrame:
    """Sales of no-rep stockists per period and stockist, with subtotals and a grand total."""
    t = Tables(spark, base)
    return audits.sales_without_rep(t.billing_lines, t.stockist_mapping)


SALES_WITHOUT_REP_SQL = f"""
WITH {NO_REP_CTE},
l AS (SELECT period_year, period_month, trim(stockist_code) AS stockist_code, amount FROM billing_lines
      WHERE trim(stockist_code) IN (SELECT stockist_code FROM swr))
SELECT 'stockist' AS level, period_year, period_month, stockist_code,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS amount, count(*) AS lines
FROM l GROUP BY ALL
UNION ALL
SELECT 'period', period_year, period_month, NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)), count(*)
FROM l GROUP BY period_year, period_month
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)), count(*) FROM l
"""


def active_stockists_without_rep(spark: SparkSession, base: str) -> DataFrame:
    """No-rep stockists with positive net sales: the list to fix first."""
    t = Tables(spark, base)
    return audits.active_stockists_without_rep(t.billing_lines, t.stockist_mapping)


ACTIVE_STOCKISTS_WITHOUT_REP_SQL = f"""
WITH {NO_REP_CTE},
net AS (SELECT trim(stockist_code) AS stockist_code, coalesce(sum(amount), 0) AS net_amount FROM billing_lines
        WHERE trim(stockist_code) IN (SELECT stockist_code FROM swr) GROUP BY 1)
SELECT s.stockist_code, s.stockist_name, s.hq_code, CAST(n.net_amount AS DECIMAL(38,4)) AS net_amount
FROM net n JOIN swr s USING (stockist_code) WHERE n.net_amount > 0
ORDER BY net_amount DESC, stockist_code
"""


def stockist_profile(spark: SparkSession, base: str) -> DataFrame:
    """First-seen attributes and totals of mapped stockists whose mapping rows name no owner."""
    t = Tables(spark, base)
    return audits.stockist_profile(t.billing_lines, t.stockist_mapping)


STOCKIST_PROFILE_SQL = """
WITH w AS (SELECT DISTINCT trim(stockist_code) AS code FROM stockist_mapping
           WHERE coalesce(trim(be_emp_id_1), '') = '' AND coalesce(trim(be_emp_id_2), '') = ''
             AND coalesce(trim(be_emp_id_3), '') = '' AND coalesce(trim(asm_emp_id), '') = ''
             AND coalesce(trim(rsm_emp_id), '') = '' AND coalesce(trim(zm_emp_id), '') = ''
             AND coalesce(trim(vp_emp_id), '') = ''),
a AS (SELECT trim(stockist_code) AS code,
             arg_min({'n': stockist_name, 'h': hq_code, 'hn': hq_name, 'd': distributor_code},
                     {'u': uploaded_at, 'i': id}) AS f,
             coalesce(sum(amount), 0) AS total, count(*) AS lines, min(bill_date) AS fb, max(bill_date) AS lb
      FROM billing_lines WHERE trim(stockist_code) IN (SELECT code FROM w) GROUP BY 1)
SELECT code AS stockist_code, f.n AS stockist_name, f.h AS hq_code, f.hn AS hq_name, f.d AS distributor_code,
       CAST(total AS DECIMAL(38,4)) AS total_amount, lines, fb AS first_bill_date, lb AS last_bill_date
FROM a
"""


def multi_rep_hqs(spark: SparkSession, base: str) -> DataFrame:
    """HQ names with more than one rep, with sorted rep ids."""
    return audits.multi_rep_hqs(Tables(spark, base).employees)


MULTI_REP_HQS_SQL = """
SELECT hq_name, list_sort(list(emp_id)) AS emp_ids, count(*) AS reps
FROM employees WHERE designation = 'BE' GROUP BY hq_name HAVING count(*) > 1
"""


def multi_rep_hq_mappings(spark: SparkSession, base: str) -> DataFrame:
    """The distinct rep triples mapped in each multi-rep HQ name."""
    t = Tables(spark, base)
    return audits.multi_rep_hq_mappings(t.employees, t.stockist_mapping)


MULTI_REP_HQ_MAPPINGS_SQL = f"""
WITH h AS (SELECT hq_name FROM ({MULTI_REP_HQS_SQL}) WHERE hq_name IS NOT NULL AND hq_name <> ''),
tr AS (SELECT hq_name, be_emp_id_1, be_emp_id_2, be_emp_id_3, count(*) AS mapping_rows
       FROM stockist_mapping GROUP BY ALL)
SELECT h.hq_name, tr.be_emp_id_1, tr.be_emp_id_2, tr.be_emp_id_3, coalesce(tr.mapping_rows, 0) AS mapping_rows
FROM h LEFT JOIN tr ON tr.hq_name = h.hq_name
"""


def search_hq_names(spark: SparkSession, base: str, pattern: str = HQ_SEARCH_PATTERN) -> DataFrame:
    """HQ codes and names matching a text pattern across targets, employees and the mapping."""
    t = Tables(spark, base)
    return audits.search_hq_names(t.targets, t.employees, t.stockist_mapping, pattern)


SEARCH_HQ_NAMES_SQL = f"""
SELECT DISTINCT 'targets' AS source, hq_code, hq_name FROM targets WHERE contains(lower(hq_name), '{HQ_SEARCH_PATTERN}')
UNION ALL
SELECT DISTINCT 'employees', hq_code, hq_name FROM employees WHERE contains(lower(hq_name), '{HQ_SEARCH_PATTERN}')
UNION ALL
SELECT DISTINCT 'stockist_mapping', hq_code, hq_name FROM stockist_mapping
WHERE contains(lower(hq_name), '{HQ_SEARCH_PATTERN}')
"""


def hq_name_code_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """HQ codes with several names and names with several codes."""
    t = Tables(spark, base)
    return audits.hq_name_code_conflicts(t.employees, t.stockist_mapping)


HQ_NAME_CODE_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT trim(hq_code) AS code, upper(trim(hq_name)) AS name
           FROM (SELECT hq_code, hq_name FROM employees UNION ALL SELECT hq_code, hq_name FROM stockist_mapping)
           WHERE trim(hq_code) <> '' AND trim(hq_name) <> ''),
x AS (SELECT 'code' AS kind, code AS value, list_sort(list(name)) AS variants FROM p GROUP BY code
      UNION ALL
      SELECT 'name', name, list_sort(list(code)) FROM p GROUP BY name)
SELECT kind, value, variants, CAST(len(variants) AS BIGINT) AS variant_count FROM x WHERE len(variants) >= 2
"""


def reps_without_stockists(spark: SparkSession, base: str) -> DataFrame:
    """Active reps who cover no stockist in the mapping."""
    t = Tables(spark, base)
    return audits.reps_without_stockists(t.employees, t.stockist_mapping)


REPS_WITHOUT_STOCKISTS_SQL = """
WITH cov AS (SELECT trim(be_emp_id_1) AS r FROM stockist_mapping UNION SELECT trim(be_emp_id_2) FROM stockist_mapping
             UNION SELECT trim(be_emp_id_3) FROM stockist_mapping),
hq AS (SELECT trim(hq_code) AS h, count(DISTINCT trim(stockist_code)) AS n FROM stockist_mapping GROUP BY 1)
SELECT e.emp_id, e.name, e.hq_code, e.hq_name, CAST(coalesce(hq.n, 0) AS BIGINT) AS stockists_in_hq
FROM employees e LEFT JOIN hq ON hq.h = trim(e.hq_code)
WHERE upper(trim(e.designation)) = 'BE' AND coalesce(e.active, true)
  AND NOT EXISTS (SELECT 1 FROM cov WHERE cov.r = trim(e.emp_id))
"""
