"""Jobs over attributed sales: attribution, hierarchy and team roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import attribution, hierarchy, rollups
from quotaflow.plans.sqlparts import CLOSURE_CTE, OWNED_SIXTHS_CTE, OWNERS_CTE, from_sixths as sql6
from quotaflow.session import run_dir
from quotaflow.sources import store
from quotaflow.sources.tables import Tables

# Default roots and periods of the packaged reports.
TOP_ROOT = "EM00000001"
ZONE_ROOT = "EM00000004"


def resolve_owners(spark: SparkSession, base: str) -> DataFrame:
    """Owners of every stockist mapping row, reps first with a manager fallback."""
    return attribution.resolve_owners(Tables(spark, base).stockist_mapping)


RESOLVE_OWNERS_SQL = f"WITH {OWNERS_CTE} SELECT mapping_id, slot, stockist_code, emp_id, n FROM owners"


def attribute_sales(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every stored sale split among its stockist's owners; unowned sales keep a null owner.

    The attributed rows are written partitioned by period (replacing those
    periods on a rerun) and returned as stored.
    """
    t = Tables(spark, base)
    rows = attribution.attribute_sales(t.billing_lines, t.stockist_mapping)
    path = f"{out_dir or run_dir(spark, 'attribute_sales')}/sales_attributed"
    store.overwrite_partitions(rows, path, store.SALES_PARTITIONS)
    return store.read_back(spark, path, rows)


ATTRIBUTE_SALES_SQL = f"""
WITH {OWNERS_CTE},
mo AS (SELECT m.stockist_code, o.emp_id, o.n FROM stockist_mapping m LEFT JOIN owners o ON o.mapping_id = m.id)
SELECT s.id AS sale_id, s.period_year, s.period_month, s.bill_date, s.stockist_code, s.hq_code, s.hq_name,
       s.brand, s.canonical_product_code, mo.emp_id AS be_emp_id,
       CAST(round(s.quantity / coalesce(mo.n, 1), 6) AS DECIMAL(38,6)) AS quantity,
       CAST(round(s.amount / coalesce(mo.n, 1), 6) AS DECIMAL(38,6)) AS amount
FROM billing_lines s LEFT JOIN mo ON s.stockist_code = mo.stockist_code
"""


def attribute_sales_matched(spark: SparkSession, base: str) -> DataFrame:
    """The original view: mapped, owned sales only, split among owners."""
    t = Tables(spark, base)
    return attribution.attribute_sales_matched(t.billing_lines, t.stockist_mapping)


ATTRIBUTE_SALES_MATCHED_SQL = f"""
WITH {OWNERS_CTE}
SELECT s.id AS sale_id, s.period_year, s.period_month, s.bill_date, s.stockist_code, s.hq_code, s.hq_name,
       s.brand, s.canonical_product_code, o.emp_id AS be_emp_id,
       CAST(round(s.quantity / o.n, 6) AS DECIMAL(38,6)) AS quantity,
       CAST(round(s.amount / o.n, 6) AS DECIMAL(38,6)) AS amount
FROM billing_lines s JOIN owners o ON s.stockist_code = o.stockist_code
"""


def hierarchy_closure(spark: SparkSession, base: str) -> DataFrame:
    """Every (ancestor, employee, depth) pair of the reporting forest."""
    return hierarchy.hierarchy_closure(Tables(spark, base).employees)


HIERARCHY_CLOSURE_SQL = f"WITH {CLOSURE_CTE} SELECT ancestor_id, emp_id, CAST(depth AS INTEGER) AS depth FROM closure"


def downline(spark: SparkSession, base: str, root: str = TOP_ROOT) -> DataFrame:
    """One manager and everyone reporting to them, with depth."""
    return hierarchy.downline(Tables(spark, base).employees, root)


DOWNLINE_SQL = f"""
WITH {CLOSURE_CTE}
SELECT emp_id, CAST(depth AS INTEGER) AS depth FROM closure WHERE ancestor_id = '{TOP_ROOT}'
"""


def hierarchy_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Employees whose manager chain loops back to themselves."""
    return hierarchy.hierarchy_cycles(Tables(spark, base).employees)


def org_levels(spark: SparkSession, base: str) -> DataFrame:
    """Root, depth, path, direct reports and downline size of every employee."""
    return hierarchy.org_levels(Tables(spark, base).employees)


ORG_LEVELS_SQL = f"""
WITH {CLOSURE_CTE},
pe AS (SELECT emp_id, arg_max(ancestor_id, depth) AS root_id, max(depth) AS depth,
              list(ancestor_id ORDER BY depth DESC) AS path FROM closure GROUP BY emp_id),
pa AS (SELECT ancestor_id AS emp_id, count(*) FILTER (WHERE depth = 1) AS direct_reports,
              count(*) AS downline_size FROM closure GROUP BY ancestor_id)
SELECT pe.emp_id, root_id, CAST(depth AS INTEGER) AS depth, path,
       CAST(direct_reports AS BIGINT) AS direct_reports, CAST(downline_size AS BIGINT) AS downline_size
FROM pe JOIN pa USING (emp_id)
"""


def scope_to_downline(spark: SparkSession, base: str, root: str = ZONE_ROOT) -> DataFrame:
    """The attributed sales visible to one manager: rows owned within their downline."""
    t = Tables(spark, base)
    members = hierarchy.downline(t.employees, root)
    return hierarchy.scope_to_downline(attribution.attribute_sales(t.billing_lines, t.stockist_mapping), members)


SCOPE_TO_DOWNLINE_SQL = f"""
WITH {CLOSURE_CTE},
att AS ({ATTRIBUTE_SALES_SQL})
SELECT * FROM att WHERE be_emp_id IN (SELECT emp_id FROM closure WHERE ancestor_id = '{ZONE_ROOT}')
"""


def team_sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's team sales per fiscal period: what a manager sees on the dashboard."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    return rollups.team_sales_by_month(t.billing_lines, t.stockist_mapping, closure)


TEAM_SALES_BY_MONTH_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}
SELECT c.ancestor_id AS emp_id, w.period_year, w.period_month,
       {sql6('sum(w.a6)')} AS amount, {sql6('sum(w.q6)')} AS quantity
FROM owned w JOIN closure c ON c.emp_id = w.be_emp_id
GROUP BY c.ancestor_id, w.period_year, w.period_month
"""


def team_targets_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's per-holder value and unit targets including their downline, per fiscal period."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    return rollups.team_targets_by_month(t.targets, closure)


TEAM_TARGETS_CTE = f"""
tt AS (
  SELECT c.ancestor_id AS emp_id,
         CASE WHEN t.month_num >= 10 THEN t.year - 1 ELSE t.year END AS period_year,
         t.month_num AS period_month,
         CAST(coalesce(sum(t.val_target_per_be), 0) AS DECIMAL(38,15)) AS val_target,
         CAST(coalesce(sum(t.unit_target_per_be), 0) AS DECIMAL(38,15)) AS unit_target
  FROM targets t JOIN closure c ON c.emp_id = t.emp_id
  GROUP BY ALL)
"""

TEAM_TARGETS_BY_MONTH_SQL = f"WITH {CLOSURE_CTE}, {TEAM_TARGETS_CTE} SELECT * FROM tt"


def _team_sales_and_targets(t: Tables):
    closure = hierarchy.hierarchy_closure(t.employees)
    sales = rollups.team_sales_by_month(t.billing_lines, t.stockist_mapping, closure)
    targets = rollups.team_targets_by_month(t.targets, closure)
    return closure, sales, targets


def target_attainment(spark: SparkSession, base: str) -> DataFrame:
    """Team sales as a percentage of team value target, per employee and fiscal period."""
    _, sales, targets = _team_sales_and_targets(Tables(spark, base))
    return rollups.target_attainment(sales, targets)


TEAM_SALES_CTE = f"""
ts AS (
  SELECT c.ancestor_id AS emp_id, w.period_year, w.period_month,
         {sql6('sum(w.a6)')} AS amount, {sql6('sum(w.q6)')} AS quantity
  FROM owned w JOIN closure c ON c.emp_id = w.be_emp_id
  GROUP BY c.ancestor_id, w.period_year, w.period_month)
"""

ATTAINMENT_CTE = """
ta AS (
  SELECT coalesce(ts.emp_id, tg.emp_id) AS emp_id,
         coalesce(ts.period_year, tg.period_year) AS period_year,
         coalesce(ts.period_month, tg.period_month) AS period_month,
         CAST(coalesce(ts.amount, 0) AS DECIMAL(38,4)) AS sales_amount,
         CAST(round(tg.val_target * 100000, 4) AS DECIMAL(38,4)) AS target_value
  FROM ts FULL JOIN tt tg
    ON ts.emp_id = tg.emp_id AND ts.period_year = tg.period_year AND ts.period_month = tg.period_month)
"""

TARGET_ATTAINMENT_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}, {TEAM_SALES_CTE}, {TEAM_TARGETS_CTE}, {ATTAINMENT_CTE}
SELECT *, CASE WHEN target_value <> 0 THEN 100.0 * CAST(sales_amount AS DOUBLE) / CAST(target_value AS DOUBLE) END
          AS attainment_pct
FROM ta
"""


def sales_growth_over_last_year(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's team sales against the same fiscal month a year earlier."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    return rollups.growth_over_last_year(rollups.team_sales_by_month(t.billing_lines, t.stockist_mapping, closure))


SALES_GROWTH_OVER_LAST_YEAR_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}, {TEAM_SALES_CTE}
SELECT a.emp_id, a.period_year, a.period_month, a.amount, p.amount AS prior_amount,
       CASE WHEN p.amount <> 0 THEN 100.0 * CAST(a.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END
         AS growth_pct
FROM ts a LEFT JOIN ts p ON p.emp_id = a.emp_id AND p.period_year = a.period_year - 1
                         AND p.period_month = a.period_month
"""


def derive_hierarchy(spark: SparkSession, base: str, top: str = TOP_ROOT) -> DataFrame:
    """Reporting edges rebuilt from the target sheet and the stockist mapping, the rest under the top."""
    t = Tables(spark, base)
    return hierarchy.derive_hierarchy(t.target_sheet, t.stockist_mapping, t.employees, top)


HIERARCHY_CYCLES_SQL = """
WITH RECURSIVE w(start, cur, path) AS (
  SELECT emp_id, emp_id, [emp_id] FROM employees WHERE emp_id IS NOT NULL
  UNION ALL
  SELECT w.start, m.emp_id, list_append(w.path, m.emp_id)
  FROM w JOIN employees a ON a.emp_id = w.cur JOIN employees m ON m.emp_id = a.manager_emp_id
  WHERE NOT list_contains(w.path, m.emp_id)),
closing AS (SELECT w.start, w.path FROM w JOIN employees a ON a.emp_id = w.cur WHERE a.manager_emp_id = w.start)
SELECT start AS emp_id, list_min(path) AS cycle_id, CAST(len(path) AS INTEGER) AS cycle_length FROM closing
"""
