"""Jobs of the attributed-sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import hierarchy, reports, rollups
from quotaflow.plans.sales import (
    ATTAINMENT_CTE, TEAM_SALES_CTE, TEAM_TARGETS_CTE,
)
from quotaflow.plans.sqlparts import CLOSURE_CTE, OWNED_SIXTHS_CTE, OWNERS_CTE, from_sixths as sql6
from quotaflow.sources.tables import Tables


def club_products(spark: SparkSession, base: str) -> DataFrame:
    """Each billing line relabelled with its canonical brand and product code."""
    t = Tables(spark, base)
    return reports.club_products(t.billing_lines, t.product_clubbing).select(
        "id", "raw_product_code", "brand", "canonical_product_code", "clubbed"
    )


CLUB_PRODUCTS_SQL = """
SELECT s.id, s.raw_product_code,
       CASE WHEN c.raw_product_code IS NOT NULL THEN c.canonical_brand ELSE s.brand END AS brand,
       CASE WHEN c.raw_product_code IS NOT NULL THEN c.canonical_product_code ELSE s.raw_product_code END
         AS canonical_product_code,
       c.raw_product_code IS NOT NULL AS clubbed
FROM billing_lines s LEFT JOIN product_clubbing c ON c.raw_product_code = s.raw_product_code
"""

CLUBBED_OWNED_CTE = """
owned_c AS (
  SELECT w.*, CASE WHEN c.raw_product_code IS NOT NULL THEN c.canonical_brand ELSE w.brand END AS cbrand,
         CASE WHEN c.raw_product_code IS NOT NULL THEN c.canonical_product_code ELSE w.raw_product_code END AS cprod
  FROM owned w LEFT JOIN product_clubbing c ON c.raw_product_code = w.raw_product_code)
"""


def brand_team_sales(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's team sales per fiscal period and canonical brand."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    return reports.brand_team_sales(t.billing_lines, t.stockist_mapping, t.product_clubbing, closure)


BRAND_TEAM_SALES_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}, {CLUBBED_OWNED_CTE}
SELECT c.ancestor_id AS emp_id, w.period_year, w.period_month, upper(trim(w.cbrand)) AS brand,
       {sql6('sum(w.a6)')} AS amount, {sql6('sum(w.q6)')} AS quantity
FROM owned_c w JOIN closure c ON c.emp_id = w.be_emp_id
GROUP BY ALL
"""


def primary_sales(spark: SparkSession, base: str) -> DataFrame:
    """Units and value billed in each employee's scope per period, stockist and product."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    return reports.primary_sales(t.billing_lines, t.stockist_mapping, t.product_clubbing, closure)


PRIMARY_SALES_CTE = f"""
ps AS (
  SELECT c.ancestor_id AS scope_emp_id, w.period_year, w.period_month, w.stockist_code, w.cprod AS product_code,
         {sql6('sum(w.q6)')} AS primary_units, {sql6('sum(w.a6)')} AS primary_value
  FROM owned_c w JOIN closure c ON c.emp_id = w.be_emp_id
  GROUP BY ALL)
"""

PRIMARY_SALES_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}, {CLUBBED_OWNED_CTE}, {PRIMARY_SALES_CTE}
SELECT * FROM ps
"""


def top_stockists_per_manager(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's five largest stockists by team attributed sales per fiscal year."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    return reports.top_stockists_per_manager(t.billing_lines, t.stockist_mapping, closure)


TOP_STOCKISTS_PER_MANAGER_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE},
a AS (SELECT c.ancestor_id AS emp_id, w.period_year, w.stockist_code, {sql6('sum(w.a6)')} AS amount
      FROM owned w JOIN closure c ON c.emp_id = w.be_emp_id WHERE w.stockist_code IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY emp_id, period_year ORDER BY amount DESC, stockist_code) AS rn FROM a)
SELECT emp_id, period_year, CAST(rn AS INTEGER) AS rank_no, stockist_code, amount FROM r WHERE rn <= 5
"""


def approx_active_stockists(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct billed stockists in each employee's downline per period."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    return reports.approx_active_stockists(t.billing_lines, t.stockist_mapping, closure)


APPROX_ACTIVE_STOCKISTS_EXACT_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}
SELECT c.ancestor_id AS emp_id, w.period_year, w.period_month, count(DISTINCT w.stockist_code) AS active_stockists
FROM owned w JOIN closure c ON c.emp_id = w.be_emp_id
GROUP BY ALL
"""


def manager_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One dashboard row per employee and fiscal period."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    sales = rollups.team_sales_by_month(t.billing_lines, t.stockist_mapping, closure)
    tgts = rollups.team_targets_by_month(t.targets, closure)
    attainment = rollups.target_attainment(sales, tgts)
    active = reports.active_stockists(t.billing_lines, t.stockist_mapping, closure)
    return reports.manager_scorecard(t.employees, attainment, sales, closure, active)


MANAGER_SCORECARD_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}, {TEAM_SALES_CTE}, {TEAM_TARGETS_CTE}, {ATTAINMENT_CTE},
act AS (SELECT emp_id, period_year, period_month, count(*) AS n FROM (
          SELECT c.ancestor_id AS emp_id, w.period_year, w.period_month, w.stockist_code
          FROM owned w JOIN closure c ON c.emp_id = w.be_emp_id WHERE w.stockist_code IS NOT NULL
          GROUP BY ALL HAVING sum(w.a6) > 0) GROUP BY ALL),
sz AS (SELECT ancestor_id AS emp_id, count(*) - 1 AS team_size FROM closure GROUP BY 1)
SELECT ta.emp_id, e.name, e.designation, ta.period_year, ta.period_month, CAST(sz.team_size AS BIGINT) AS team_size,
       ta.sales_amount AS team_sales, ta.target_value,
       CASE WHEN ta.target_value <> 0 THEN 100.0 * CAST(ta.sales_amount AS DOUBLE) / CAST(ta.target_value AS DOUBLE) END
         AS attainment_pct,
       p.amount AS prior_sales,
       CASE WHEN p.amount <> 0 THEN 100.0 * CAST(ta.sales_amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END
         AS growth_pct,
       CAST(coalesce(act.n, 0) AS BIGINT) AS active_stockists
FROM ta LEFT JOIN ts p ON p.emp_id = ta.emp_id AND p.period_year = ta.period_year - 1
                       AND p.period_month = ta.period_month
LEFT JOIN sz ON sz.emp_id = ta.emp_id
LEFT JOIN employees e ON e.emp_id = ta.emp_id
LEFT JOIN act ON act.emp_id = ta.emp_id AND act.period_year = ta.period_year AND act.period_month = ta.period_month
"""


def mr_code_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """How each sales-report rep code maps onto the owners its sales are attributed to."""
    t = Tables(spark, base)
    return reports.mr_code_crosswalk(t.billing_lines, t.stockist_mapping)


_ALL_SIXTHS_CTE = """
mo AS (SELECT m.stockist_code, o.emp_id, o.n FROM stockist_mapping m LEFT JOIN owners o ON o.mapping_id = m.id),
allatt AS (SELECT s.*, mo.emp_id AS be_emp_id, s.amount * (6 // coalesce(mo.n, 1)) AS a6
           FROM billing_lines s LEFT JOIN mo ON s.stockist_code = mo.stockist_code)
"""

MR_CODE_CROSSWALK_SQL = f"""
WITH {OWNERS_CTE}, {_ALL_SIXTHS_CTE},
p AS (SELECT trim(mr_emp_id) AS mr_emp_id, be_emp_id, sum(a6) AS a6 FROM allatt
      WHERE trim(mr_emp_id) <> '' GROUP BY ALL)
SELECT mr_emp_id, be_emp_id, {sql6('a6')} AS amount,
       CASE WHEN coalesce(sum(a6) OVER (PARTITION BY mr_emp_id), 0) <> 0
            THEN CAST(coalesce(a6, 0) AS DOUBLE) / CAST(sum(a6) OVER (PARTITION BY mr_emp_id) AS DOUBLE) END AS share
FROM p
"""


def orphan_sales_owners(spark: SparkSession, base: str) -> DataFrame:
    """Sales attributed to owner ids that are not employees, per owner and period."""
    t = Tables(spark, base)
    return reports.orphan_sales_owners(t.billing_lines, t.stockist_mapping, t.employees)


ORPHAN_SALES_OWNERS_SQL = f"""
WITH {OWNERS_CTE}, {OWNED_SIXTHS_CTE}
SELECT be_emp_id, period_year, period_month, count(*) AS lines, {sql6('sum(a6)')} AS amount
FROM owned WHERE be_emp_id NOT IN (SELECT emp_id FROM employees WHERE emp_id IS NOT NULL)
GROUP BY ALL
"""


def attribution_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per stored period: billed, attributed, matched, unowned and excess sales."""
    t = Tables(spark, base)
    return reports.attribution_reconciliation(t.billing_lines, t.stockist_mapping)


ATTRIBUTION_RECONCILIATION_SQL = f"""
WITH {OWNERS_CTE}, {_ALL_SIXTHS_CTE},
b AS (SELECT period_year, period_month, coalesce(sum(amount), 0) AS billed FROM billing_lines
      GROUP BY GROUPING SETS ((period_year, period_month), ())),
a AS (SELECT period_year, period_month, coalesce(sum(a6), 0) AS att6,
             coalesce(sum(a6) FILTER (WHERE be_emp_id IS NOT NULL), 0) AS m6,
             coalesce(sum(a6) FILTER (WHERE be_emp_id IS NULL), 0) AS n6
      FROM allatt GROUP BY GROUPING SETS ((period_year, period_month), ()))
SELECT b.period_year, b.period_month, CAST(b.billed AS DECIMAL(38,4)) AS billed_amount,
       {sql6('a.att6')} AS attributed_amount, {sql6('a.m6')} AS matched_amount, {sql6('a.n6')} AS null_owner_amount,
       {sql6('a.att6 - b.billed * 6')} AS excess_amount
FROM b JOIN a ON b.period_year IS NOT DISTINCT FROM a.period_year AND b.period_month IS NOT DISTINCT FROM a.period_month
"""


def duplicate_mapping_impact(spark: SparkSession, base: str) -> DataFrame:
    """Stockist codes with several mapping rows and their over-attributed sales."""
    t = Tables(spark, base)
    return reports.duplicate_mapping_impact(t.billing_lines, t.stockist_mapping)


DUPLICATE_MAPPING_IMPACT_SQL = f"""
WITH {OWNERS_CTE}, {_ALL_SIXTHS_CTE},
d AS (SELECT stockist_code, count(*) AS mapping_rows,
             count(DISTINCT (distributor_code, distributor_name, distributor_city, stockist_name, hq_code, hq_name,
                             area, region, zone, be_emp_id_1, be_emp_id_2, be_emp_id_3, asm_emp_id, rsm_emp_id,
                             zm_emp_id, vp_emp_id)) AS variants
      FROM stockist_mapping WHERE stockist_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
b AS (SELECT stockist_code, sum(amount) AS billed FROM billing_lines GROUP BY 1),
a AS (SELECT stockist_code, sum(a6) AS att6 FROM allatt GROUP BY 1)
SELECT d.stockist_code, d.mapping_rows, d.variants = 1 AS identical_rows,
       CAST(coalesce(b.billed, 0) AS DECIMAL(38,4)) AS billed_amount, {sql6('a.att6')} AS attributed_amount,
       {sql6('coalesce(a.att6, 0) - coalesce(b.billed, 0) * 6')} AS over_attributed
FROM d LEFT JOIN b USING (stockist_code) LEFT JOIN a USING (stockist_code)
"""


def brand_sales_growth_over_last_year(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's team sales per canonical brand against the same fiscal month a year earlier."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    brands = reports.brand_team_sales(t.billing_lines, t.stockist_mapping, t.product_clubbing, closure)
    return rollups.growth_over_last_year(brands, ("emp_id", "brand"))


BRAND_SALES_GROWTH_OVER_LAST_YEAR_SQL = f"""
WITH b AS ({BRAND_TEAM_SALES_SQL})
SELECT a.emp_id, a.brand, a.period_year, a.period_month, a.amount, p.amount AS prior_amount,
       CASE WHEN p.amount <> 0 THEN 100.0 * CAST(a.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END
         AS growth_pct
FROM b a LEFT JOIN b p ON p.emp_id = a.emp_id AND p.brand IS NOT DISTINCT FROM a.brand
                       AND p.period_year = a.period_year - 1 AND p.period_month = a.period_month
"""


def hq_growth_over_last_year(spark: SparkSession, base: str) -> DataFrame:
    """Billed sales per territory against the same fiscal month a year earlier, whoever covers it."""
    return rollups.growth_over_last_year(rollups.hq_sales_by_month(Tables(spark, base).billing_lines), ("hq_code",))


HQ_GROWTH_OVER_LAST_YEAR_SQL = """
WITH h AS (SELECT trim(hq_code) AS hq_code, period_year, period_month,
                  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS amount
           FROM billing_lines WHERE trim(hq_code) <> '' GROUP BY ALL)
SELECT a.hq_code, a.period_year, a.period_month, a.amount, p.amount AS prior_amount,
       CASE WHEN p.amount <> 0 THEN 100.0 * CAST(a.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END
         AS growth_pct
FROM h a LEFT JOIN h p ON p.hq_code = a.hq_code AND p.period_year = a.period_year - 1
                       AND p.period_month = a.period_month
"""
