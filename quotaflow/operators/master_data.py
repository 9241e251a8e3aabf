"""Keyed corrections and integrity rules of the stored master and statement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMPLOYEE_COLUMNS = ("emp_id", "name", "designation", "hq_code", "hq_name", "manager_emp_id", "state", "region", "is_admin", "active")
UPDATE_COLUMNS = ("name", "designation", "hq_code", "hq_name", "manager_emp_id", "state", "region", "active")
STATEMENT_KEY = ("scope_emp_id", "period_year", "period_month")
ITEM_KEY = (*STATEMENT_KEY, "stockist_code", "product_code")


def latest_per_key(df: DataFrame, keys: tuple[str, ...], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns, compared in turn, nulls lowest.

    A ``max_by`` aggregation, so a key with very many rows is reduced
    map-side before the shuffle instead of being ranked in one task.
    """
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert_employees(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply employee corrections by emp_id: latest record wins, new joiners join with is_admin false.

    Among records with the same latest ``updated_at`` the greatest, comparing
    the corrected columns in order with nulls lowest, wins, so the result
    does not depend on upload order and re-running it changes nothing.
    """
    latest = latest_per_key(updates, ("emp_id",), ["updated_at", *UPDATE_COLUMNS]).select(
        "emp_id", F.lit(True).alias("_upd"), *[F.col(c).alias(f"u_{c}") for c in UPDATE_COLUMNS]
    )
    j = employees.withColumn("_known", F.lit(True)).join(latest, "emp_id", "full")
    cols = [F.col("emp_id")]
    for c in EMPLOYEE_COLUMNS[1:]:
        if c == "is_admin":
            cols.append(F.when(F.col("_known").isNotNull(), F.col("is_admin")).otherwise(F.lit(False)).alias(c))
        else:
            cols.append(F.when(F.col("_upd").isNotNull(), F.col(f"u_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*cols)


def upsert_rows(current: DataFrame, changes: DataFrame, keys: tuple[str, ...], order: list[str]) -> DataFrame:
    """Keyed corrections: the latest change per key (greatest ``order`` columns) replaces the current row or is added.

    Rows of ``current`` whose key has no change stay as they are.  Keys
    compare exactly (null keys match nothing, as in a join).
    """
    latest = latest_per_key(changes, keys, order).select(*current.columns)
    return current.join(latest.select(*keys), list(keys), "left_anti").unionByName(latest)


def upsert_statements(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Fold uploads into one current row per key: largest updated_at, ties to the largest id."""
    return latest_per_key(df, keys, ["updated_at", "id"])


def constraint_violations(
    employees: DataFrame,
    clubbing: DataFrame,
    mapping: DataFrame,
    targets: DataFrame,
    sales: DataFrame,
    statements: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Rows breaking the declared primary-key, foreign-key, not-null and unique rules."""

    def key_text(cols):
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    def repeats(df, table, rule, cols):
        g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") >= 2)
        return g.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key_text(cols).alias("key_value"), "row_count")

    def primary_key(df, table, col):
        g = df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count")).where((F.col("row_count") >= 2) | F.col(col).isNull())
        return g.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), key_text([col]).alias("key_value"), "row_count")

    def nulls(df, table, cols):
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        each = F.inline(F.array(*[F.struct(F.lit(c).alias("key_value"), F.col(c).alias("row_count")) for c in cols]))
        return counts.select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), each).where(F.col("row_count") > 0)

    parts = []
    for df, table, col in (
        (employees, "employees", "emp_id"), (clubbing, "product_clubbing", "raw_product_code"),
        (mapping, "stockist_mapping", "id"), (targets, "targets", "id"), (sales, "billing_lines", "id"),
        (statements, "stock_statements", "id"), (items, "stock_statement_items", "id"),
    ):
        parts.append(primary_key(df, table, col))
    ids = employees.select(F.col("emp_id").alias("_m")).distinct()
    orphans = employees.where(F.col("manager_emp_id").isNotNull()).join(
        ids, F.col("manager_emp_id") == F.col("_m"), "left_anti")
    parts.append(
        orphans.groupBy("manager_emp_id").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("employees").alias("table_name"), F.lit("foreign_key").alias("rule"),
            F.col("manager_emp_id").alias("key_value"), "row_count")
    )
    parts.append(nulls(statements, "stock_statements", STATEMENT_KEY))
    parts.append(nulls(items, "stock_statement_items", ITEM_KEY))
    parts.append(repeats(statements, "stock_statements", "unique", list(STATEMENT_KEY)))
    parts.append(repeats(items, "stock_statement_items", "unique", list(ITEM_KEY)))
    parts.append(repeats(mapping, "stockist_mapping", "unique", ["stockist_code"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "key_value", F.col("row_count").cast("long"))
