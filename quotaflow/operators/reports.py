"""Reports on attributed sales: brands, products, top stockists, scorecards, reconciliation.

All of them start from per-owner totals kept exact in sixths
(``attribution.owner_totals``), so billing lines are aggregated once per
stockist and key before any join, and the closure join fans out totals only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.functions.money import SHARE_DENOMINATOR, dec, from_sixths
from quotaflow.operators.attribution import code_sums, owner_totals
from quotaflow.operators.rollups import PERIOD, rollup_code_sums, rollup_owner_totals


def club_products(sales: DataFrame, clubbing: DataFrame) -> DataFrame:
    """Each billing line with the canonical brand and code of its raw product code (exact match)."""
    c = clubbing.select(
        F.col("raw_product_code").alias("_raw"), F.col("canonical_brand").alias("_brand"),
        F.col("canonical_product_code").alias("_code"), F.lit(True).alias("clubbed"),
    )
    j = sales.join(c, sales["raw_product_code"] == c["_raw"], "left")
    known = F.col("clubbed").isNotNull()
    return j.select(
        *[F.col(x) for x in sales.columns if x not in ("brand", "canonical_product_code")],
        F.when(known, F.col("_brand")).otherwise(F.col("brand")).alias("brand"),
        F.when(known, F.col("_code")).otherwise(F.col("raw_product_code")).alias("canonical_product_code"),
        F.coalesce("clubbed", F.lit(False)).alias("clubbed"),
    )


def brand_team_sales(sales: DataFrame, mapping: DataFrame, clubbing: DataFrame, closure: DataFrame) -> DataFrame:
    """Team sales per employee, fiscal period and canonical brand (trimmed, upper-cased)."""
    clubbed = club_products(sales, clubbing).withColumn("brand_key", F.upper(F.trim("brand")))
    totals = owner_totals(clubbed, mapping, (*PERIOD, "brand_key"))
    t = rollup_owner_totals(totals, closure, (*PERIOD, "brand_key"), ("amount6", "quantity6"))
    return t.select(
        "emp_id", *PERIOD, F.col("brand_key").alias("brand"),
        from_sixths("amount6").alias("amount"), from_sixths("quantity6").alias("quantity"),
    )


def primary_sales(sales: DataFrame, mapping: DataFrame, clubbing: DataFrame, closure: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Units and value billed in each employee's scope per period, stockist and canonical product.

    With ``wanted``, only for the periods, stockists and products it names; the
    others are left out before totals are handed up to every manager.
    """
    clubbed = club_products(sales, clubbing).withColumn("product_code", F.col("canonical_product_code"))
    totals = code_sums(clubbed, (*PERIOD, "product_code"))
    if wanted is not None:
        keys = ["stockist_code", *PERIOD, "product_code"]
        totals = totals.join(wanted.select(*keys).distinct(), keys, "left_semi")
    t = rollup_code_sums(totals, mapping, closure)
    return t.select(
        F.col("emp_id").alias("scope_emp_id"), *PERIOD, "stockist_code", "product_code",
        from_sixths("quantity6").alias("primary_units"), from_sixths("amount6").alias("primary_value"),
    )


def top_k(df: DataFrame, group: tuple[str, ...], order: list, k: int) -> DataFrame:
    """The exact top k rows of each group, with their ``rank_no``.

    Spark ranks within each task first and shuffles at most k rows a group from
    each, so a group with millions of rows (the head of the forest) is no burden.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank_no", F.row_number().over(window)).where(F.col("rank_no") <= k)


def top_stockists_per_manager(sales: DataFrame, mapping: DataFrame, closure: DataFrame, k: int = 5) -> DataFrame:
    """Each employee's k largest stockists by team attributed sales per fiscal year."""
    t = rollup_code_sums(code_sums(sales, ("period_year",)), mapping, closure, ("amount",))
    amounts = t.where(F.col("stockist_code").isNotNull()).select(
        "emp_id", "period_year", "stockist_code", from_sixths("amount6").alias("amount")
    )
    ranked = top_k(amounts, ("emp_id", "period_year"), [F.col("amount").desc(), F.col("stockist_code")], k)
    return ranked.select("emp_id", "period_year", F.col("rank_no").cast("int"), "stockist_code", "amount")


def approx_active_stockists(sales: DataFrame, mapping: DataFrame, closure: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct billed stockists in each employee's downline per period.

    One HLL sketch per owner and period over its stockist codes; the sketches
    are unioned up the closure, so the fan-out applies to fixed-size sketches
    instead of code lists.
    """
    per_code = sales.where(F.col("stockist_code").isNotNull()).select("stockist_code", *PERIOD).distinct()
    from quotaflow.operators.attribution import owner_shares

    owners = owner_shares(mapping).where(F.col("be_emp_id").isNotNull()).select("stockist_code", "be_emp_id").distinct()
    per_owner = (
        per_code.join(owners, "stockist_code")
        .groupBy("be_emp_id", *PERIOD)
        .agg(F.hll_sketch_agg("stockist_code", lg_config_k).alias("sketch"))
    )
    anc = closure.select("ancestor_id", F.col("emp_id").alias("be_emp_id"))
    return (
        per_owner.join(anc, "be_emp_id")
        .groupBy(F.col("ancestor_id").alias("emp_id"), *PERIOD)
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("emp_id", *PERIOD, F.hll_sketch_estimate("sketch").cast("long").alias("active_stockists"))
    )


def active_stockists(sales: DataFrame, mapping: DataFrame, closure: DataFrame) -> DataFrame:
    """Exact count per employee and period of stockists whose team amount is positive."""
    t = rollup_code_sums(code_sums(sales, PERIOD), mapping, closure, ("amount",))
    return (
        t.where(F.col("stockist_code").isNotNull() & (F.col("amount6") > 0))
        .groupBy("emp_id", *PERIOD).agg(F.count(F.lit(1)).alias("active_stockists"))
    )


def manager_scorecard(
    employees: DataFrame, attainment: DataFrame, team_sales_df: DataFrame, closure: DataFrame, active: DataFrame
) -> DataFrame:
    """One dashboard row per employee and period: team size, sales, target, attainment, growth."""
    prior = team_sales_df.select(
        "emp_id", (F.col("period_year") + 1).alias("period_year"), "period_month", F.col("amount").alias("prior_sales")
    )
    size = closure.groupBy(F.col("ancestor_id").alias("emp_id")).agg((F.count(F.lit(1)) - 1).alias("team_size"))
    names = employees.select("emp_id", "name", "designation")
    j = (
        attainment.join(prior, ["emp_id", *PERIOD], "left")
        .join(size, "emp_id", "left")
        .join(names, "emp_id", "left")
        .join(active, ["emp_id", *PERIOD], "left")
    )
    growth = F.when(
        F.col("prior_sales") != 0,
        F.lit(100.0) * (F.col("sales_amount") - F.col("prior_sales")).cast("double") / F.col("prior_sales").cast("double"),
    )
    return j.select(
        "emp_id", "name", "designation", *PERIOD,
        F.col("team_size").cast("long"),
        F.col("sales_amount").alias("team_sales"),
        "target_value", "attainment_pct", "prior_sales", growth.alias("growth_pct"),
        F.coalesce("active_stockists", F.lit(0)).cast("long").alias("active_stockists"),
    )


def mr_code_crosswalk(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """How each sales-report rep code spreads over the owners its sales are attributed to."""
    lines = sales.withColumn("mr_emp_id", F.trim("mr_emp_id")).where(F.col("mr_emp_id") != F.lit(""))
    totals = owner_totals(lines, mapping, ("mr_emp_id",), keep_unowned=True)
    per_mr = Window.partitionBy("mr_emp_id")
    total6 = F.sum("amount6").over(per_mr)
    return totals.select(
        "mr_emp_id", "be_emp_id", from_sixths("amount6").alias("amount"),
        F.when(F.coalesce(total6, F.lit(0)) != 0,
               F.coalesce(F.col("amount6"), F.lit(0)).cast("double") / total6.cast("double")).alias("share"),
    )


def orphan_sales_owners(sales: DataFrame, mapping: DataFrame, employees: DataFrame) -> DataFrame:
    """Attributed sales whose owner id is no employee, per owner and period."""
    totals = owner_totals(sales, mapping, PERIOD).where(F.col("be_emp_id").isNotNull())
    ids = employees.select(F.col("emp_id").alias("be_emp_id")).distinct()
    return totals.join(ids, "be_emp_id", "left_anti").select(
        "be_emp_id", *PERIOD, F.col("lines").cast("long"), from_sixths("amount6").alias("amount")
    )


def attribution_reconciliation(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per stored period and in total: billed against attributed, unowned and excess sales."""
    billed = sales.groupBy(*PERIOD).agg(F.sum("amount").alias("billed"))
    att = owner_totals(sales, mapping, PERIOD, keep_unowned=True).groupBy(*PERIOD).agg(
        F.sum("amount6").alias("att6"),
        F.sum(F.when(F.col("be_emp_id").isNotNull(), F.col("amount6"))).alias("matched6"),
        F.sum(F.when(F.col("be_emp_id").isNull(), F.col("amount6"))).alias("null6"),
    )
    per = billed.join(att, list(PERIOD), "full").select(
        *PERIOD,
        F.coalesce("billed", F.lit(0)).cast("decimal(38,4)").alias("billed"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(38,4)").alias(c) for c in ("att6", "matched6", "null6")],
    )
    total = per.agg(*[F.sum(c).alias(c) for c in ("billed", "att6", "matched6", "null6")]).select(
        F.lit(None).cast("int").alias("period_year"), F.lit(None).cast("int").alias("period_month"), "*"
    )
    both = per.unionByName(total)
    return both.select(
        *PERIOD,
        dec(F.coalesce("billed", F.lit(0))).alias("billed_amount"),
        from_sixths("att6").alias("attributed_amount"),
        from_sixths("matched6").alias("matched_amount"),
        from_sixths("null6").alias("null_owner_amount"),
        from_sixths(F.col("att6") - F.coalesce("billed", F.lit(0)) * F.lit(SHARE_DENOMINATOR)).alias("excess_amount"),
    )


def duplicate_mapping_impact(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Codes with several mapping rows and how much their sales are over-attributed."""
    content = [c for c in mapping.columns if c != "id"]
    dup = (
        mapping.where(F.col("stockist_code").isNotNull())
        .groupBy("stockist_code")
        .agg(F.count(F.lit(1)).alias("mapping_rows"), F.size(F.collect_set(F.struct(*content))).alias("variants"))
        .where(F.col("mapping_rows") >= 2)
    )
    billed = sales.groupBy("stockist_code").agg(F.sum("amount").alias("billed"))
    att = owner_totals(sales, mapping, (), keep_unowned=True, keep_code=True).groupBy("stockist_code").agg(F.sum("amount6").alias("att6"))
    return (
        dup.join(billed, "stockist_code", "left").join(att, "stockist_code", "left")
        .select(
            "stockist_code", F.col("mapping_rows").cast("long"), (F.col("variants") == 1).alias("identical_rows"),
            dec(F.coalesce("billed", F.lit(0))).alias("billed_amount"),
            from_sixths("att6").alias("attributed_amount"),
            from_sixths(F.coalesce("att6", F.lit(0)) - F.coalesce("billed", F.lit(0)) * F.lit(SHARE_DENOMINATOR)).alias("over_attributed"),
        )
    )
