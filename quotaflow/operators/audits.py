"""Reconciliation audits: sales and targets that fall through the master data.

Every audit over billing lines first aggregates the lines per trimmed
stockist code (and period where needed) with map-side partial aggregation, and
only then joins the mapping codes.  A hot stockist therefore reaches the join
as one row per period, and the join side sizes are bounded by the number of
distinct codes, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.money import dec, sum0
from quotaflow.functions.text import is_blank
from quotaflow.operators.attribution import MANAGER_SLOTS, REP_SLOTS

PERIOD = ("period_year", "period_month")
FIRST_SEEN = ("stockist_name", "hq_code", "hq_name", "distributor_code")


def filter_period(df: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Rows of one fiscal year (and month) from a text export.

    Periods and amounts may arrive as text: a row whose period or amount does
    not parse is skipped, and a blank amount counts as 0.
    """
    py = F.col("period_year").cast("string").try_cast("int")
    pm = F.col("period_month").cast("string").try_cast("int")
    raw = F.trim(F.col("amount").cast("string"))
    amount = F.when(F.coalesce(raw, F.lit("")) == F.lit(""), F.lit(0).cast("decimal(18,4)")).otherwise(
        raw.try_cast("decimal(18,4)"))
    out = df.withColumns({"period_year": py, "period_month": pm, "amount": amount}).where(
        F.col("period_year").isNotNull() & F.col("period_month").isNotNull() & F.col("amount").isNotNull()
        & (F.col("period_year") == F.lit(year))
    )
    return out if month is None else out.where(F.col("period_month") == F.lit(month))


def mapped_codes(mapping: DataFrame) -> DataFrame:
    """The set of trimmed mapping stockist codes (repeated rows do not multiply)."""
    return mapping.select(F.trim("stockist_code").alias("code")).where(F.col("code").isNotNull()).distinct()


def _with_total_row(per_period: DataFrame, total: DataFrame) -> DataFrame:
    return per_period.unionByName(
        total.select(F.lit(None).cast("int").alias("period_year"), F.lit(None).cast("int").alias("period_month"), "*")
    )


def _gap_report(lines: DataFrame, codes: DataFrame, gap_flag, hide_zero: bool) -> DataFrame:
    per = (
        lines.groupBy("code", *PERIOD).agg(F.sum("amount").alias("amount"))
        .join(codes.select("code", F.lit(True).alias("mapped")), "code", "left")
        .withColumn("is_gap", gap_flag(F.col("code"), F.col("mapped").isNotNull()))
    )
    measures = [
        sum0("amount").alias("total_amount"),
        sum0(F.when(F.col("is_gap"), F.col("amount"))).alias("gap_amount"),
    ]
    all_periods = per.groupBy(*PERIOD).agg(*measures)
    # The grand total covers every line, also those of periods hidden for a zero total.
    total = all_periods.agg(sum0("total_amount").alias("total_amount"), sum0("gap_amount").alias("gap_amount"))
    by_period = all_periods.where(F.col("total_amount") != 0) if hide_zero else all_periods
    report = _with_total_row(by_period, total)
    return report.select(
        *PERIOD,
        dec("total_amount").alias("total_amount"),
        dec(F.col("total_amount") - F.col("gap_amount")).alias("matched_amount"),
        dec("gap_amount").alias("gap_amount"),
        (
            F.when(F.col("total_amount") > 0 if hide_zero else F.col("total_amount") != 0,
                   F.lit(100.0) * F.col("gap_amount").cast("double") / F.col("total_amount").cast("double"))
            .otherwise(F.lit(0.0))
        ).alias("gap_pct"),
    )


def gap_report_from_code_sums(per_code: DataFrame, mapping: DataFrame) -> DataFrame:
    """The gap report from amounts already summed per trimmed code (``code``) and period."""
    return _gap_report(
        per_code, mapped_codes(mapping),
        lambda code, mapped: F.coalesce(code != F.lit(""), F.lit(False)) & ~mapped, hide_zero=False,
    )


def mapping_gap(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per stored period: total, matched, gap and gap % (blank codes are not gaps), plus a grand total."""
    lines = sales.select(F.trim("stockist_code").alias("code"), *PERIOD, "amount")
    return _gap_report(
        lines, mapped_codes(mapping),
        lambda code, mapped: F.coalesce(code != F.lit(""), F.lit(False)) & ~mapped, hide_zero=False,
    )


def mapping_gap_with_blanks(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """The CSV variant: a blank code is a gap unless a mapping code is blank; zero months hidden."""
    lines = sales.select(F.trim(F.coalesce("stockist_code", F.lit(""))).alias("code"), *PERIOD, "amount")
    return _gap_report(lines, mapped_codes(mapping), lambda code, mapped: ~mapped, hide_zero=True)


def missing_stockists(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Billed stockists absent from the mapping: first-seen attributes and totals, largest first."""
    per_code = (
        sales.withColumn("code", F.trim("stockist_code")).where(F.col("code") != F.lit(""))
        .groupBy("code").agg(
            F.min_by(F.struct(*FIRST_SEEN), F.struct("uploaded_at", "id")).alias("first"),
            sum0("amount").alias("total_amount"),
            F.count(F.lit(1)).alias("lines"),
        )
    )
    missing = per_code.join(mapped_codes(mapping), "code", "left_anti")
    return missing.select(
        F.col("code").alias("stockist_code"), *[F.col(f"first.{c}").alias(c) for c in FIRST_SEEN],
        dec("total_amount").alias("total_amount"), "lines",
    ).orderBy(F.col("total_amount").desc(), F.col("stockist_code"))


def missing_stockists_by_month(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Unmapped amount per stored period and code (blank codes included), largest first per period."""
    per = (
        sales.select(F.trim(F.coalesce("stockist_code", F.lit(""))).alias("code"), *PERIOD, "amount")
        .groupBy(*PERIOD, "code").agg(sum0("amount").alias("amount"))
    )
    return (
        per.join(mapped_codes(mapping), "code", "left_anti")
        .select(*PERIOD, F.col("code").alias("stockist_code"), dec("amount").alias("amount"))
        .orderBy(*PERIOD, F.col("amount").desc(), F.col("stockist_code"))
    )


def missing_stockist_timeline(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per unmapped stockist, its fiscal months with a positive billed amount, in order."""
    from quotaflow.functions.fiscal import period_label

    per = (
        sales.select(F.trim("stockist_code").alias("code"), *PERIOD, "amount").where(F.col("code") != F.lit(""))
        .groupBy("code", *PERIOD).agg(sum0("amount").alias("amount"))
        .where(F.col("amount") > 0)
        .join(mapped_codes(mapping), "code", "left_anti")
        .groupBy("code").agg(F.sort_array(F.collect_list(F.struct(*PERIOD))).alias("periods"))
    )
    months = F.transform("periods", lambda p: period_label(p["period_year"], p["period_month"]))
    return per.select(F.col("code").alias("stockist_code"), months.alias("months")).select(
        "stockist_code", "months",
        F.array_join("months", ", ").alias("months_text"),
        F.element_at("months", 1).alias("first_period"),
        F.element_at("months", -1).alias("last_period"),
    )


def _no_rep(mapping: DataFrame) -> DataFrame:
    return mapping.where(is_blank(REP_SLOTS[0]) & is_blank(REP_SLOTS[1]) & is_blank(REP_SLOTS[2]))


def stockists_without_rep(mapping: DataFrame) -> DataFrame:
    """Stockists with a mapping row whose three rep slots are blank, and who their sales fall to."""
    fallback = F.coalesce(*[F.nullif(F.trim(c), F.lit("")) for c in MANAGER_SLOTS])
    return (
        _no_rep(mapping)
        .groupBy(F.trim("stockist_code").alias("stockist_code"))
        .agg(
            F.max_by(F.struct("stockist_name", "hq_code", fallback.alias("fallback_owner")), "id").alias("last"),
            F.count(F.lit(1)).alias("no_rep_rows"),
        )
        .select("stockist_code", "last.stockist_name", "last.hq_code", "no_rep_rows", "last.fallback_owner")
    )


def sales_without_rep(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sales of no-rep stockists per period and stockist, with period subtotals and a grand total."""
    codes = stockists_without_rep(mapping).select(F.col("stockist_code").alias("code"))
    per = (
        sales.select(F.trim("stockist_code").alias("code"), *PERIOD, "amount")
        .groupBy(*PERIOD, "code").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines"))
        .join(codes, "code", "left_semi")
    )
    agg = [sum0("amount").alias("amount"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines")]
    stockist = per.select(F.lit("stockist").alias("level"), *PERIOD, F.col("code").alias("stockist_code"),
                          F.coalesce("amount", F.lit(0)).alias("amount"), "lines")
    per_period = per.groupBy(*PERIOD).agg(*agg)
    period = per_period.select(
        F.lit("period").alias("level"), *PERIOD, F.lit(None).cast("string").alias("stockist_code"), "amount", "lines")
    total = per_period.agg(*agg).select(
        F.lit("total").alias("level"), F.lit(None).cast("int").alias("period_year"),
        F.lit(None).cast("int").alias("period_month"), F.lit(None).cast("string").alias("stockist_code"),
        "amount", "lines")
    out = stockist.unionByName(period).unionByName(total)
    return out.select("level", *PERIOD, "stockist_code", dec("amount").alias("amount"),
                      F.col("lines").cast("long").alias("lines"))


def active_stockists_without_rep(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """No-rep stockists with positive net sales over all periods, largest first."""
    swr = stockists_without_rep(mapping)
    net = (
        sales.groupBy(F.trim("stockist_code").alias("stockist_code")).agg(sum0("amount").alias("net_amount"))
        .where(F.col("net_amount") > 0)
    )
    return (
        net.join(swr, "stockist_code")
        .select("stockist_code", "stockist_name", "hq_code", dec("net_amount").alias("net_amount"))
        .orderBy(F.col("net_amount").desc(), "stockist_code")
    )


def stockist_profile(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """First-seen attributes and totals of mapped stockists whose rows name no owner at all."""
    all_blank = None
    for c in (*REP_SLOTS, *MANAGER_SLOTS):
        all_blank = is_blank(c) if all_blank is None else all_blank & is_blank(c)
    watch = mapping.where(all_blank).select(F.trim("stockist_code").alias("code")).distinct()
    per = (
        sales.groupBy(F.trim("stockist_code").alias("code")).agg(
            F.min_by(F.struct(*FIRST_SEEN), F.struct("uploaded_at", "id")).alias("first"),
            sum0("amount").alias("total_amount"),
            F.count(F.lit(1)).alias("lines"),
            F.min("bill_date").alias("first_bill_date"),
            F.max("bill_date").alias("last_bill_date"),
        )
        .join(watch, "code", "left_semi")
    )
    return per.select(
        F.col("code").alias("stockist_code"), *[F.col(f"first.{c}").alias(c) for c in FIRST_SEEN],
        dec("total_amount").alias("total_amount"), "lines", "first_bill_date", "last_bill_date",
    )


def multi_rep_hqs(employees: DataFrame) -> DataFrame:
    """HQ names (as stored) with more than one employee designated exactly 'BE'."""
    return (
        employees.where(F.col("designation") == F.lit("BE"))
        .groupBy("hq_name")
        .agg(F.sort_array(F.collect_list("emp_id")).alias("emp_ids"), F.count(F.lit(1)).alias("reps"))
        .where(F.col("reps") > 1)
    )


def multi_rep_hq_mappings(employees: DataFrame, mapping: DataFrame) -> DataFrame:
    """Distinct rep triples mapped in each multi-rep HQ name; an HQ without mapping rows shows once."""
    names = multi_rep_hqs(employees).where(F.coalesce(F.col("hq_name") != F.lit(""), F.lit(False))).select("hq_name")
    triples = mapping.groupBy("hq_name", *REP_SLOTS).agg(F.count(F.lit(1)).alias("mapping_rows"))
    j = names.join(triples, "hq_name", "left")
    return j.select("hq_name", *REP_SLOTS, F.coalesce("mapping_rows", F.lit(0)).alias("mapping_rows"))


def search_hq_names(targets: DataFrame, employees: DataFrame, mapping: DataFrame, pattern: str) -> DataFrame:
    """Distinct (source, hq_code, hq_name) whose name contains ``pattern``, ignoring case."""
    needle = pattern.lower()
    parts = []
    for source, df in (("targets", targets), ("employees", employees), ("stockist_mapping", mapping)):
        parts.append(
            df.where(F.lower("hq_name").contains(needle))
            .select(F.lit(source).alias("source"), "hq_code", "hq_name").distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hq_name_code_conflicts(employees: DataFrame, mapping: DataFrame) -> DataFrame:
    """HQ codes with several names and names with several codes (trimmed, names upper-cased)."""
    pairs = (
        employees.select("hq_code", "hq_name").unionByName(mapping.select("hq_code", "hq_name"))
        .select(F.trim("hq_code").alias("code"), F.upper(F.trim("hq_name")).alias("name"))
        .where((F.col("code") != F.lit("")) & (F.col("name") != F.lit("")))
        .distinct()
    )
    by_code = pairs.groupBy("code").agg(F.sort_array(F.collect_list("name")).alias("variants")).select(
        F.lit("code").alias("kind"), F.col("code").alias("value"), "variants")
    by_name = pairs.groupBy("name").agg(F.sort_array(F.collect_list("code")).alias("variants")).select(
        F.lit("name").alias("kind"), F.col("name").alias("value"), "variants")
    out = by_code.unionByName(by_name)
    return out.withColumn("variant_count", F.size("variants").cast("long")).where(F.col("variant_count") >= 2)


def reps_without_stockists(employees: DataFrame, mapping: DataFrame) -> DataFrame:
    """Active reps covering no stockist, with the number of stockists mapped in their HQ."""
    reps = employees.where(
        (F.upper(F.trim("designation")) == F.lit("BE")) & F.coalesce(F.col("active"), F.lit(True))
    )
    covered = mapping.select(F.explode(F.array(*[F.trim(c) for c in REP_SLOTS])).alias("rep")).where(
        F.col("rep").isNotNull()).distinct()
    idle = reps.join(covered, F.trim(reps["emp_id"]) == covered["rep"], "left_anti")
    per_hq = mapping.groupBy(F.trim("hq_code").alias("hq")).agg(
        F.count_distinct(F.trim("stockist_code")).alias("stockists_in_hq"))
    j = idle.join(per_hq, F.trim(idle["hq_code"]) == per_hq["hq"], "left")
    return j.select("emp_id", "name", "hq_code", "hq_name",
                    F.coalesce("stockists_in_hq", F.lit(0)).cast("long").alias("stockists_in_hq"))
