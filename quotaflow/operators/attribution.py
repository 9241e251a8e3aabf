"""Sales attribution: who owns each sale.

A stockist mapping row names up to three reps and four managers.  Its owners
are the reps if any rep slot is filled, otherwise the first manager named from
the lowest level up.  A sale matching a mapping row is split evenly among that
row's owners.  The stockist code of a sale must equal the mapping code exactly;
duplicate mapping rows of one code each take a full set of shares.

Plans resolve owners once on the mapping (the small side) instead of per sale,
and the roll-ups aggregate sales per stockist and period *before* joining the
owners, so the hot super-stockist contributes one partial sum per map task
rather than a skewed join key.  The line-level attributions cannot aggregate
first; there Spark broadcasts the mapping if it is small, and otherwise splits
the hot stockist's partition, as nothing above the join needs it whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.money import dec, share_weight

REP_SLOTS = ("be_emp_id_1", "be_emp_id_2", "be_emp_id_3")
# Manager fallback order, lowest level first.
MANAGER_SLOTS = ("asm_emp_id", "rsm_emp_id", "zm_emp_id", "vp_emp_id")

ATTRIBUTED_COLUMNS = (
    "sale_id", "period_year", "period_month", "bill_date", "stockist_code", "hq_code",
    "hq_name", "brand", "canonical_product_code", "be_emp_id", "quantity", "amount",
)


def _owner_array():
    """Array of (slot, emp_id) owners of one mapping row."""
    has_rep = F.exists(
        F.array(*[F.trim(F.col(c)) for c in REP_SLOTS]), lambda x: F.coalesce(x != F.lit(""), F.lit(False))
    )
    reps = F.filter(
        F.array(*[F.struct(F.lit(i + 1).alias("slot"), F.col(c).alias("emp_id")) for i, c in enumerate(REP_SLOTS)]),
        lambda s: s["emp_id"].isNotNull() & (s["emp_id"] != F.lit("")),
    )
    managers = F.filter(
        F.array(
            *[
                F.struct(F.lit(len(REP_SLOTS) + i + 1).alias("slot"), F.trim(F.col(c)).alias("emp_id"))
                for i, c in enumerate(MANAGER_SLOTS)
            ]
        ),
        lambda s: s["emp_id"].isNotNull() & (s["emp_id"] != F.lit("")),
    )
    fallback = F.slice(managers, 1, 1)
    return F.when(has_rep, reps).otherwise(fallback)


def resolve_owners(mapping: DataFrame) -> DataFrame:
    """One row per mapping row and owner slot: (mapping_id, slot, stockist_code, emp_id, n).

    Rep slots count when neither null nor '' (untrimmed, so a slot of spaces
    next to a real rep is an owner and a rep named twice owns twice).  Without
    a rep, the first non-blank manager slot, trimmed, is the single owner.
    ``n`` counts owners within the row.  Rows without any owner give nothing.
    """
    owners = mapping.select(
        F.col("id").alias("mapping_id"), "stockist_code", _owner_array().alias("owners")
    ).withColumn("n", F.size("owners"))
    return owners.select(
        "mapping_id", F.inline("owners"), "stockist_code", F.col("n").cast("int").alias("n")
    ).select("mapping_id", "slot", "stockist_code", "emp_id", "n")


def owner_shares(mapping: DataFrame) -> DataFrame:
    """Per mapping row: its code, the owner (null when it has none) and n (null then).

    Every mapping row appears at least once, so a join on stockist_code gives
    one row per sale, mapping row and owner, and a null owner where the row has
    none.  ``weight`` is the owner's share in sixths.
    """
    rows = mapping.select(F.col("id").alias("mapping_id"), "stockist_code", _owner_array().alias("owners"))
    return rows.select(
        "mapping_id",
        "stockist_code",
        F.explode_outer(F.transform("owners", lambda s: s["emp_id"])).alias("be_emp_id"),
        F.when(F.size("owners") > 0, F.size("owners")).alias("n"),
    ).withColumn("weight", F.coalesce(share_weight("n"), F.lit(6)))


def _sales_side(sales: DataFrame) -> DataFrame:
    return sales.select(
        F.col("id").alias("sale_id"), "period_year", "period_month", "bill_date", "stockist_code",
        "hq_code", "hq_name", "brand", "canonical_product_code", "quantity", "amount",
    )


def _split(joined: DataFrame) -> DataFrame:
    n = F.coalesce(F.col("n"), F.lit(1))
    return joined.select(
        "sale_id", "period_year", "period_month", "bill_date", "stockist_code", "hq_code", "hq_name",
        "brand", "canonical_product_code", "be_emp_id",
        dec(F.col("quantity") / n, 6).alias("quantity"),
        dec(F.col("amount") / n, 6).alias("amount"),
    )


def attribute_sales(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every sale split among its owners; unmapped or ownerless sales keep a null owner.

    One row per sale, matching mapping row and owner, with quantity/n and
    amount/n exact to 6 places.  A sale without a matching row, and each
    matching row without an owner, gives one row with a null owner and the
    full amounts.
    """
    owners = owner_shares(mapping).select("stockist_code", "be_emp_id", "n")
    return _split(_sales_side(sales).join(owners, "stockist_code", "left"))


def attribute_sales_matched(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Only sale, mapping row and owner combinations; unmapped and ownerless sales drop out."""
    owners = resolve_owners(mapping).select("stockist_code", F.col("emp_id").alias("be_emp_id"), "n")
    return _split(_sales_side(sales).join(owners, "stockist_code"))


def code_sums(sales: DataFrame, keys: tuple[str, ...], keep_unowned: bool = False) -> DataFrame:
    """Sales summed per stockist code and ``keys`` (amount, quantity, lines).

    Partial aggregation happens map-side, so a hot stockist reaches the
    shuffle as one row per task and key instead of all of its lines.
    """
    lines = sales if keep_unowned else sales.where(F.col("stockist_code").isNotNull())
    return lines.groupBy("stockist_code", *keys).agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")
    )


def weigh_code_sums(
    per_code: DataFrame,
    mapping: DataFrame,
    keys: tuple[str, ...],
    keep_unowned: bool = False,
    keep_code: bool = False,
) -> DataFrame:
    """Per-code sums split among owners, kept exact in sixths, and summed per owner and ``keys``."""
    owners = owner_shares(mapping).select("stockist_code", "be_emp_id", "weight")
    how = "left" if keep_unowned else "inner"
    weight = F.coalesce(F.col("weight"), F.lit(6))
    code = ("stockist_code",) if keep_code else ()
    weighted = per_code.join(owners, "stockist_code", how).select(
        "be_emp_id", *code, *keys,
        (F.col("amount") * weight).alias("amount6"),
        (F.col("quantity") * weight).alias("quantity6"),
        "lines",
    )
    return weighted.groupBy("be_emp_id", *code, *keys).agg(
        F.sum("amount6").alias("amount6"), F.sum("quantity6").alias("quantity6"), F.sum("lines").alias("lines")
    )


def owner_totals(
    sales: DataFrame,
    mapping: DataFrame,
    keys: tuple[str, ...] = ("period_year", "period_month"),
    keep_unowned: bool = False,
    keep_code: bool = False,
) -> DataFrame:
    """Attributed totals per owner and ``keys``, kept exact in sixths.

    Output: be_emp_id, ``keys`` (and stockist_code with ``keep_code``),
    amount6 and quantity6 (sums in sixths) and lines (attributed rows).  With
    ``keep_unowned`` unmapped sales and ownerless mapping rows stay, under a
    null owner with the full amount.
    """
    per_code = code_sums(sales, keys, keep_unowned)
    return weigh_code_sums(per_code, mapping, keys, keep_unowned, keep_code)
