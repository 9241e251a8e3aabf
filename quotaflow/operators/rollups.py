"""Roll-ups of sales and targets up the reporting forest.

Facts are aggregated per owner and period first, then joined to the closure
and aggregated per ancestor, so the fan-out of the closure applies to totals,
not to lines, and the top of the forest is never a hot key for raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.fiscal import fiscal_year_of_calendar
from quotaflow.functions.money import LAKH, dec, from_sixths, pct
from quotaflow.operators.attribution import owner_shares, owner_totals

PERIOD = ("period_year", "period_month")


def rollup_owner_totals(totals: DataFrame, closure: DataFrame, keys: tuple[str, ...], value_cols: tuple[str, ...]) -> DataFrame:
    """Sum per-owner totals into every ancestor of the owner.

    ``totals`` has ``be_emp_id``, ``keys`` and ``value_cols``; owners that are
    null or not employees match no closure row and count for nobody.
    """
    anc = closure.select("ancestor_id", F.col("emp_id").alias("be_emp_id"))
    return (
        totals.join(anc, "be_emp_id", "inner")
        .groupBy(F.col("ancestor_id").alias("emp_id"), *keys)
        .agg(*[F.sum(c).alias(c) for c in value_cols])
    )


def team_sales(sales: DataFrame, mapping: DataFrame, closure: DataFrame, keys: tuple[str, ...] = PERIOD) -> DataFrame:
    """Team sales per employee and ``keys`` in sixths (amount6, quantity6), exact."""
    totals = owner_totals(sales, mapping, keys)
    return rollup_owner_totals(totals, closure, keys, ("amount6", "quantity6"))


def rollup_code_sums(per_code: DataFrame, mapping: DataFrame, closure: DataFrame, values: tuple[str, ...] = ("amount", "quantity")) -> DataFrame:
    """Sums per stockist code and keys, handed up to every employee whose team owns a share: ``emp_id`` and each value in sixths.

    The shares of a stockist that a team owns are added up first, on the
    mapping.  So each sum meets each employee once, and the rows, which are
    many times the sums, need no further grouping.
    """
    anc = closure.select(F.col("ancestor_id").alias("emp_id"), F.col("emp_id").alias("be_emp_id"))
    shares = owner_shares(mapping).join(anc, "be_emp_id").groupBy("stockist_code", "emp_id").agg(F.sum("weight").alias("_weight"))
    keys = [c for c in per_code.columns if c not in ("amount", "quantity", "lines")]
    return per_code.join(shares, "stockist_code").select("emp_id", *keys, *[(F.col(c) * F.col("_weight")).alias(f"{c}6") for c in values])


def from_team_sixths(t: DataFrame) -> DataFrame:
    """Team sums kept in sixths, as rounded amount and quantity."""
    return t.select(
        "emp_id", "period_year", "period_month",
        from_sixths("amount6").alias("amount"), from_sixths("quantity6").alias("quantity"),
    )


def team_sales_by_month(sales: DataFrame, mapping: DataFrame, closure: DataFrame) -> DataFrame:
    """Each employee's sales including everyone below them, per stored fiscal period."""
    return from_team_sixths(team_sales(sales, mapping, closure))


def targets_fiscal(targets: DataFrame) -> DataFrame:
    """Stored target rows with their fiscal period (calendar year moved back for Jan-Mar)."""
    return targets.withColumn("period_year", fiscal_year_of_calendar("year", "month_num")).withColumn(
        "period_month", F.col("month_num")
    )


def team_targets_by_month(targets: DataFrame, closure: DataFrame) -> DataFrame:
    """Each employee's per-holder value and unit targets including their downline, per fiscal period."""
    per_holder = (
        targets_fiscal(targets)
        .where(F.col("emp_id").isNotNull())
        .groupBy(F.col("emp_id").alias("be_emp_id"), *PERIOD)
        .agg(F.sum("val_target_per_be").alias("val_target"), F.sum("unit_target_per_be").alias("unit_target"),
             F.count(F.lit(1)).alias("rows"))
    )
    t = rollup_owner_totals(per_holder, closure, PERIOD, ("val_target", "unit_target"))
    return t.select(
        "emp_id", *PERIOD,
        F.coalesce(F.col("val_target"), F.lit(0)).cast("decimal(38,15)").alias("val_target"),
        F.coalesce(F.col("unit_target"), F.lit(0)).cast("decimal(38,15)").alias("unit_target"),
    )


def target_attainment(team_sales_df: DataFrame, team_targets_df: DataFrame, target_scale: int = LAKH) -> DataFrame:
    """Team sales as a percentage of team value target, per employee and fiscal period."""
    s = team_sales_df.select("emp_id", *PERIOD, F.col("amount").alias("sales_amount"))
    t = team_targets_df.select(
        "emp_id", *PERIOD, dec(F.col("val_target") * F.lit(target_scale), 4).alias("target_value")
    )
    j = s.join(t, ["emp_id", *PERIOD], "full")
    return j.select(
        "emp_id", *PERIOD,
        F.coalesce(F.col("sales_amount"), F.lit(0).cast("decimal(38,4)")).cast("decimal(38,4)").alias("sales_amount"),
        F.col("target_value").cast("decimal(38,4)"),
    ).withColumn("attainment_pct", pct("sales_amount", "target_value"))


def hq_sales_by_month(sales: DataFrame) -> DataFrame:
    """Billed sales per territory (trimmed code; lines without one are left out) and stored fiscal period."""
    lines = sales.select(F.trim("hq_code").alias("hq_code"), *PERIOD, "amount").where(F.col("hq_code") != F.lit(""))
    return lines.groupBy("hq_code", *PERIOD).agg(dec(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"))


def growth_over_last_year(team_sales_df: DataFrame, keys: tuple[str, ...] = ("emp_id",)) -> DataFrame:
    """Amounts against the same fiscal month one year earlier, per ``keys``.

    A self-join on year - 1, not a lag: a missing year is never bridged by an
    earlier one.  Null keys (such as an unknown brand) match each other.
    """
    cur = team_sales_df.select(*keys, *PERIOD, "amount")
    prior = team_sales_df.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys], (F.col("period_year") + 1).alias("_p_year"),
        F.col("period_month").alias("_p_month"), F.col("amount").alias("prior_amount"),
    )
    cond = (F.col("period_year") == F.col("_p_year")) & (F.col("period_month") == F.col("_p_month"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_p_{k}"))
    j = cur.join(prior, cond, "left")
    growth = F.when(
        F.col("prior_amount") != 0,
        F.lit(100.0) * (F.col("amount") - F.col("prior_amount")).cast("double") / F.col("prior_amount").cast("double"),
    )
    return j.select(*keys, *PERIOD, "amount", "prior_amount", growth.alias("growth_pct"))
