"""Stock and sales statements.

Uploaded inputs give opening and secondary (sold-on) units per scope; primary
units and value come from attributed billing.  Our formula: total = opening +
primary, closing = total - secondary, sale rate = primary value / primary
units, closing value = closing units x rate.  Null units count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.operators.master_data import ITEM_KEY, STATEMENT_KEY, upsert_statements

D4 = "decimal(38,4)"


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast(D4)


def stock_statement_items_report(items: DataFrame, primary: DataFrame) -> DataFrame:
    """Item-level statement per scope, period, stockist and product."""
    cur = upsert_statements(items, ITEM_KEY)
    j = cur.join(primary, list(ITEM_KEY), "left")
    total = _z("opening_units") + _z("primary_units")
    closing = total - _z("secondary_units")
    rate = F.when(_z("primary_units") != 0, F.col("primary_value").cast("double") / F.col("primary_units").cast("double"))
    out = j.select(
        *ITEM_KEY,
        F.col("opening_units").cast(D4).alias("opening_units"),
        _z("primary_units").alias("primary_units"),
        _z("primary_value").alias("primary_value"),
        rate.alias("sale_rate"),
        total.cast(D4).alias("total_units"),
        F.col("secondary_units").cast(D4).alias("secondary_units"),
        F.col("secondary_value").cast(D4).alias("secondary_value"),
        closing.cast(D4).alias("closing_units"),
    )
    return out.withColumn("closing_value", F.col("closing_units").cast("double") * F.col("sale_rate"))


def stock_statement_scope(statements: DataFrame, team_sales: DataFrame) -> DataFrame:
    """Scope-level statement per manager and month; primary units are the team's billed quantity."""
    cur = upsert_statements(statements, STATEMENT_KEY)
    prim = team_sales.select(F.col("emp_id").alias("scope_emp_id"), "period_year", "period_month",
                             F.col("quantity").alias("primary_units"))
    j = cur.join(prim, list(STATEMENT_KEY), "left")
    total = _z("opening_units") + _z("primary_units")
    return j.select(
        *STATEMENT_KEY,
        F.col("opening_units").cast(D4).alias("opening_units"),
        _z("primary_units").alias("primary_units"),
        total.cast(D4).alias("total_units"),
        F.col("secondary_units").cast(D4).alias("secondary_units"),
        (total - _z("secondary_units")).cast(D4).alias("closing_units"),
        "updated_at",
    )
