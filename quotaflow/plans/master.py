"""Jobs over uploads, master-data corrections, integrity rules and stock statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotaflow.operators import hierarchy, master_data, reports, rollups, stock, uploads
from quotaflow.plans.reports import PRIMARY_SALES_CTE, CLUBBED_OWNED_CTE
from quotaflow.plans.sales import TEAM_SALES_CTE
from quotaflow.plans.sqlparts import CLOSURE_CTE, OWNED_SIXTHS_CTE, OWNERS_CTE
from quotaflow.session import run_dir
from quotaflow.sources import store
from quotaflow.sources.tables import Tables, table_path

_MINUTE = "strftime(uploaded_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M')"


def list_upload_batches(spark: SparkSession, base: str) -> DataFrame:
    """Stored uploads as batches per upload minute and period, newest first."""
    return uploads.list_upload_batches(Tables(spark, base).billing_lines)


LIST_UPLOAD_BATCHES_SQL = f"""
SELECT {_MINUTE} AS upload_group_id, period_year, period_month, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(38,4)) AS total_amount, min(uploaded_at) AS uploaded_at,
       min(uploaded_by COLLATE "C") AS uploaded_by
FROM billing_lines GROUP BY ALL ORDER BY uploaded_at DESC
"""


def duplicate_upload_detection(spark: SparkSession, base: str) -> DataFrame:
    """Upload batches that re-load lines already uploaded in an earlier batch."""
    return uploads.duplicate_upload_detection(Tables(spark, base).billing_lines)


DUPLICATE_UPLOAD_DETECTION_SQL = f"""
WITH l AS (SELECT *, {_MINUTE} AS grp FROM billing_lines),
f AS (SELECT *, grp > min(grp) OVER (PARTITION BY period_year, period_month, bill_date, distributor_code,
          stockist_code, stockist_name, hq_code, hq_name, mr_emp_id, mr_name, raw_product_code, raw_product_name,
          brand, canonical_product_code, quantity, amount) AS rep FROM l)
SELECT grp AS upload_group_id, period_year, period_month, count(*) AS lines, count(*) FILTER (WHERE rep) AS repeat_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE rep), 0) AS DECIMAL(38,4)) AS repeat_amount,
       count(*) FILTER (WHERE rep) / count(*) AS repeat_share
FROM f GROUP BY ALL HAVING count(*) FILTER (WHERE rep) > 0
"""


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows that break the declared key, not-null, unique and foreign-key rules."""
    t = Tables(spark, base)
    return master_data.constraint_violations(
        t.employees, t.product_clubbing, t.stockist_mapping, t.targets, t.billing_lines, t.stock_statements,
        t.stock_statement_items,
    )


def _pk_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS table_name, 'primary_key' AS rule, CAST({col} AS VARCHAR) AS key_value, count(*) AS row_count
FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) >= 2
UNION ALL
SELECT '{table}', 'primary_key', '', count(*) FROM {table} WHERE {col} IS NULL HAVING count(*) > 0"""


def _nn_sql(table: str, col: str) -> str:
    return f"SELECT '{table}', 'not_null', '{col}', count(*) FROM {table} WHERE {col} IS NULL HAVING count(*) > 0"


def _uq_sql(table: str, cols: tuple[str, ...]) -> str:
    key = " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return (f"SELECT '{table}', 'unique', {key}, count(*) FROM {table} "
            f"GROUP BY {', '.join(cols)} HAVING count(*) >= 2")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [_pk_sql(t, c) for t, c in (
        ("employees", "emp_id"), ("product_clubbing", "raw_product_code"), ("stockist_mapping", "id"),
        ("targets", "id"), ("billing_lines", "id"), ("stock_statements", "id"), ("stock_statement_items", "id"))]
    + ["""SELECT 'employees', 'foreign_key', manager_emp_id, count(*) FROM employees e
WHERE manager_emp_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.emp_id = e.manager_emp_id)
GROUP BY manager_emp_id"""]
    + [_nn_sql("stock_statements", c) for c in master_data.STATEMENT_KEY]
    + [_nn_sql("stock_statement_items", c) for c in master_data.ITEM_KEY]
    + [_uq_sql("stock_statements", master_data.STATEMENT_KEY), _uq_sql("stock_statement_items", master_data.ITEM_KEY),
       _uq_sql("stockist_mapping", ("stockist_code",))]
)


def upsert_employees(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The employee master with uploaded corrections applied, written as a new employee table."""
    t = Tables(spark, base)
    path = table_path(out_dir or run_dir(spark, "upsert_employees"), "employees")
    master_data.upsert_employees(t.employees, t.employee_updates).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


UPSERT_EMPLOYEES_SQL = """
WITH u AS (SELECT * FROM employee_updates
           QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY updated_at DESC,
             name COLLATE "C" DESC NULLS LAST, designation COLLATE "C" DESC NULLS LAST,
             hq_code COLLATE "C" DESC NULLS LAST, hq_name COLLATE "C" DESC NULLS LAST,
             manager_emp_id COLLATE "C" DESC NULLS LAST, state COLLATE "C" DESC NULLS LAST,
             region COLLATE "C" DESC NULLS LAST, active DESC NULLS LAST) = 1)
SELECT coalesce(e.emp_id, u.emp_id) AS emp_id,
       CASE WHEN u.emp_id IS NOT NULL THEN u.name ELSE e.name END AS name,
       CASE WHEN u.emp_id IS NOT NULL THEN u.designation ELSE e.designation END AS designation,
       CASE WHEN u.emp_id IS NOT NULL THEN u.hq_code ELSE e.hq_code END AS hq_code,
       CASE WHEN u.emp_id IS NOT NULL THEN u.hq_name ELSE e.hq_name END AS hq_name,
       CASE WHEN u.emp_id IS NOT NULL THEN u.manager_emp_id ELSE e.manager_emp_id END AS manager_emp_id,
       CASE WHEN u.emp_id IS NOT NULL THEN u.state ELSE e.state END AS state,
       CASE WHEN u.emp_id IS NOT NULL THEN u.region ELSE e.region END AS region,
       CASE WHEN e.emp_id IS NOT NULL THEN e.is_admin ELSE false END AS is_admin,
       CASE WHEN u.emp_id IS NOT NULL THEN u.active ELSE e.active END AS active
FROM employees e FULL JOIN u ON u.emp_id = e.emp_id
"""


def upsert_stock_statements(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One current stock statement per scope and period, the latest correction winning.

    Writes the current statements and, by the same rule, the current
    statement items (keyed by scope, period, stockist and product).
    """
    t = Tables(spark, base)
    out_dir = out_dir or run_dir(spark, "upsert_stock_statements")
    items = master_data.upsert_statements(t.stock_statement_items, master_data.ITEM_KEY)
    items.write.mode("overwrite").partitionBy(*store.SALES_PARTITIONS).parquet(table_path(out_dir, "stock_statement_items"))
    path = table_path(out_dir, "stock_statements")
    current = master_data.upsert_statements(t.stock_statements, master_data.STATEMENT_KEY)
    current.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


UPSERT_STOCK_STATEMENTS_SQL = """
SELECT * FROM stock_statements
QUALIFY row_number() OVER (PARTITION BY scope_emp_id, period_year, period_month ORDER BY updated_at DESC, id DESC) = 1
"""


def stock_statement_items_report(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Item-level stock and sales statement per scope, period, stockist and product, written partitioned by period."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    primary = reports.primary_sales(t.billing_lines, t.stockist_mapping, t.product_clubbing, closure, wanted=t.stock_statement_items)
    statement = stock.stock_statement_items_report(t.stock_statement_items, primary)
    path = f"{out_dir or run_dir(spark, 'stock_statement_items_report')}/stock_statement_items_report"
    statement.sortWithinPartitions(*master_data.ITEM_KEY).write.mode("overwrite").partitionBy(
        *store.SALES_PARTITIONS).parquet(path)
    return store.read_back(spark, path, statement)


STOCK_STATEMENT_ITEMS_REPORT_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}, {CLUBBED_OWNED_CTE}, {PRIMARY_SALES_CTE},
cur AS (SELECT * FROM stock_statement_items QUALIFY row_number() OVER (
          PARTITION BY scope_emp_id, period_year, period_month, stockist_code, product_code
          ORDER BY updated_at DESC, id DESC) = 1),
j AS (SELECT c.*, coalesce(p.primary_units, 0) AS pu, coalesce(p.primary_value, 0) AS pv
      FROM cur c LEFT JOIN ps p USING (scope_emp_id, period_year, period_month, stockist_code, product_code))
SELECT scope_emp_id, period_year, period_month, stockist_code, product_code,
       CAST(opening_units AS DECIMAL(38,4)) AS opening_units, CAST(pu AS DECIMAL(38,4)) AS primary_units,
       CAST(pv AS DECIMAL(38,4)) AS primary_value,
       CASE WHEN pu <> 0 THEN CAST(pv AS DOUBLE) / CAST(pu AS DOUBLE) END AS sale_rate,
       CAST(coalesce(opening_units, 0) + pu AS DECIMAL(38,4)) AS total_units,
       CAST(secondary_units AS DECIMAL(38,4)) AS secondary_units, CAST(secondary_value AS DECIMAL(38,4)) AS secondary_value,
       CAST(coalesce(opening_units, 0) + pu - coalesce(secondary_units, 0) AS DECIMAL(38,4)) AS closing_units,
       CAST(coalesce(opening_units, 0) + pu - coalesce(secondary_units, 0) AS DOUBLE)
         * CASE WHEN pu <> 0 THEN CAST(pv AS DOUBLE) / CAST(pu AS DOUBLE) END AS closing_value
FROM j
"""


def stock_statement_scope(spark: SparkSession, base: str) -> DataFrame:
    """Scope-level stock statement per manager and month."""
    t = Tables(spark, base)
    closure = hierarchy.hierarchy_closure(t.employees)
    team = rollups.team_sales_by_month(t.billing_lines, t.stockist_mapping, closure)
    return stock.stock_statement_scope(t.stock_statements, team)


STOCK_STATEMENT_SCOPE_SQL = f"""
WITH {OWNERS_CTE}, {CLOSURE_CTE}, {OWNED_SIXTHS_CTE}, {TEAM_SALES_CTE},
cur AS ({UPSERT_STOCK_STATEMENTS_SQL}),
j AS (SELECT c.*, coalesce(ts.quantity, 0) AS pu FROM cur c
      LEFT JOIN ts ON ts.emp_id = c.scope_emp_id AND ts.period_year = c.period_year AND ts.period_month = c.period_month)
SELECT scope_emp_id, period_year, period_month, CAST(opening_units AS DECIMAL(38,4)) AS opening_units,
       CAST(pu AS DECIMAL(38,4)) AS primary_units, CAST(coalesce(opening_units, 0) + pu AS DECIMAL(38,4)) AS total_units,
       CAST(secondary_units AS DECIMAL(38,4)) AS secondary_units,
       CAST(coalesce(opening_units, 0) + pu - coalesce(secondary_units, 0) AS DECIMAL(38,4)) AS closing_units,
       updated_at
FROM j
"""
