"""Target allocation from the HQ-wise, month-wise target sheet.

Each sheet row holds one HQ and product, up to three rep slots, a declared
rep count and 24 month columns (value in lakhs and units).  Slots are blank,
vacant ('VACANT' in any case) or filled.  ``slots = max(declared, filled +
vacant)``; every filled slot gets ``total / slots`` each month, and every
vacant slot is held by the HQ's manager under a '(Vacant BE)' label.  When a
row declares more slots than it lists, the difference is never allocated.

The sheet is unpivoted and exploded row-locally (no shuffle); only the rep
attributes come from a join against the employee master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.fiscal import MONTH_TOKENS
from quotaflow.functions.text import blank_to_null, clean_text

SLOT_COLUMNS = ("emp_id_1", "emp_id_2", "emp_id_3")
VACANT = "VACANT"
VACANCY_SUFFIX = " (Vacant BE)"
NO_TARGETS_NOTE = "No source target rows exist in the HQ wise target workbook for this HQ."


def classify_slots(sheet: DataFrame) -> DataFrame:
    """Kept sheet rows with their slot lists and counts.

    Drops rows with a null hq_code and rows with no slot at all.  Adds
    ``filled`` (array of trimmed rep ids), ``vacant_count``, ``declared``
    (truncated no_of_bes, null as 0) and ``slots``.
    """
    slots = F.array(*[F.trim(F.col(c)) for c in SLOT_COLUMNS])
    nonblank = F.filter(slots, lambda s: s.isNotNull() & (s != F.lit("")))
    filled = F.filter(nonblank, lambda s: F.upper(s) != F.lit(VACANT))
    vacant = F.size(F.filter(nonblank, lambda s: F.upper(s) == F.lit(VACANT)))
    declared = F.coalesce(F.col("no_of_bes").cast("int"), F.lit(0))
    return (
        sheet.where(F.col("hq_code").isNotNull())
        .withColumn("filled", filled)
        .withColumn("vacant_count", vacant)
        .withColumn("declared", declared)
        .withColumn("slots", F.greatest(F.col("declared"), F.size("filled") + F.col("vacant_count")))
        .where(F.col("slots") > 0)
    )


def _months():
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("month_num"),
                F.lit(tok.upper()).alias("month_name"),
                F.coalesce(F.col(f"{tok}_val_tgt"), F.lit(0.0)).alias("val_total"),
                F.coalesce(F.col(f"{tok}_unit_tgt"), F.lit(0.0)).alias("unit_total"),
            )
            for i, tok in enumerate(MONTH_TOKENS)
        ]
    )


def unpivot_targets(sheet: DataFrame) -> DataFrame:
    """Kept rows x 12 fiscal months with that month's value and unit totals (null as 0)."""
    kept = classify_slots(sheet)
    return kept.select("*", F.inline(_months()))


def _slot_rows(kept: DataFrame) -> DataFrame:
    """One row per kept sheet row and listed slot: filled slots first, then vacancies."""
    vac = F.col("vacant_count")
    filled = F.transform("filled", lambda e: F.struct(e.alias("emp_id"), F.lit(False).alias("vacant"), F.lit(0).alias("k")))
    vacant = F.transform(
        F.array_repeat(F.lit(0), vac), lambda _, i: F.struct(F.col("mgr").alias("emp_id"), F.lit(True).alias("vacant"), (i + 1).alias("k"))
    )
    return kept.withColumn("mgr", F.trim("manager_emp_id")).select("*", F.inline(F.concat(filled, vacant)))


def allocate_targets(sheet: DataFrame, employees: DataFrame, fiscal_year: int) -> DataFrame:
    """One row per kept sheet row, listed slot and fiscal month with totals and per-slot shares.

    Filled slots take HQ name, state and region from the 'BE' employee with
    that trimmed id (the sheet's where missing or empty); vacant slots go to
    the manager with a '(Vacant BE)' label.  Also carries ``row_no``,
    ``vacant`` and the vacancy number ``k`` for a stable output order.
    """
    texts = ["hq_code", "hq_name", "brand", "product_code", "manager_emp_id", "state", "region"]
    cleaned = sheet.select(
        "row_no", "no_of_bes", *SLOT_COLUMNS,
        *[F.trim(c).alias(c) if c != "hq_code" else F.col(c) for c in texts],
        *[c for c in sheet.columns if c.endswith("_tgt")],
    )
    kept = classify_slots(cleaned).withColumn("hq_code", F.trim("hq_code"))
    rows = _slot_rows(kept)
    reps = (
        employees.where(F.upper("designation") == F.lit("BE"))
        .select(
            F.trim("emp_id").alias("rep_id"),
            F.struct(
                blank_to_null("hq_name").alias("hq_name"),
                blank_to_null("state").alias("state"),
                blank_to_null("region").alias("region"),
                F.trim("emp_id").alias("id"),
            ).alias("rep"),
        )
        .groupBy("rep_id").agg(F.min("rep").alias("rep"))
    )
    j = rows.join(reps, (~F.col("vacant")) & (F.col("emp_id") == F.col("rep_id")), "left")
    label = F.when(
        F.col("vacant_count") > 1, F.concat(F.col("hq_name"), F.lit(" (Vacant BE "), F.col("k").cast("string"), F.lit(")"))
    ).otherwise(F.concat(F.col("hq_name"), F.lit(VACANCY_SUFFIX)))
    hq_name = F.when(F.col("vacant"), label).otherwise(F.coalesce(F.col("rep.hq_name"), F.col("hq_name")))
    state = F.when(F.col("vacant"), F.col("state")).otherwise(F.coalesce(F.col("rep.state"), F.col("state")))
    region = F.when(F.col("vacant"), F.col("region")).otherwise(F.coalesce(F.col("rep.region"), F.col("region")))
    slotted = j.select(
        "row_no", "k", "vacant", "emp_id", "hq_code", hq_name.alias("hq_name"), "brand", "product_code",
        state.alias("state"), region.alias("region"), F.col("slots").alias("no_of_be"),
        *[c for c in cleaned.columns if c.endswith("_tgt")],
    )
    out = slotted.select("*", F.inline(_months()))
    return out.select(
        "emp_id", "hq_code", "hq_name", "brand", "product_code", "state", "region",
        F.col("no_of_be").cast("int").alias("no_of_be"), F.col("month_num").cast("int").alias("month_num"),
        "month_name",
        F.when(F.col("month_num") <= 9, F.lit(fiscal_year)).otherwise(F.lit(fiscal_year + 1)).alias("year"),
        F.col("val_total").alias("val_target_total"), F.col("unit_total").alias("unit_target_total"),
        (F.col("val_total") / F.col("no_of_be")).alias("val_target_per_be"),
        (F.col("unit_total") / F.col("no_of_be")).alias("unit_target_per_be"),
        "row_no", "vacant", "k",
    )


ALLOCATION_COLUMNS = (
    "emp_id", "hq_code", "hq_name", "brand", "product_code", "state", "region", "no_of_be", "month_num",
    "month_name", "year", "val_target_total", "unit_target_total", "val_target_per_be", "unit_target_per_be",
)


def slot_mismatches(sheet: DataFrame) -> DataFrame:
    """HQs whose sheet lists more slots than it declares, from the last such row."""
    kept = classify_slots(sheet).where(F.col("declared") != F.col("slots"))
    return (
        kept.groupBy(F.trim("hq_code").alias("hq_code"))
        .agg(F.max_by(F.struct("declared", "slots", "row_no"), "row_no").alias("last"))
        .select(
            "hq_code",
            F.col("last.declared").cast("int").alias("source_no_of_be"),
            F.col("last.slots").cast("int").alias("effective_slots"),
            F.col("last.row_no").alias("row_no"),
        )
    )


def target_leak_report(sheet: DataFrame) -> DataFrame:
    """Rows declaring more slots than they list, with the value and unit targets nobody receives."""
    kept = unpivot_targets(sheet).withColumn("listed", F.size("filled") + F.col("vacant_count"))
    leak = kept.where(F.col("listed") < F.col("slots"))
    share = (F.col("slots") - F.col("listed")) / F.col("slots")
    return leak.groupBy("row_no").agg(
        F.first(F.trim("hq_code")).alias("hq_code"),
        F.first("product_code").alias("product_code"),
        F.first("slots").cast("int").alias("declared"),
        F.first("listed").cast("int").alias("listed"),
        F.sum(F.col("val_total") * share).alias("val_unallocated"),
        F.sum(F.col("unit_total") * share).alias("unit_unallocated"),
    )


def field_reps(employees: DataFrame) -> DataFrame:
    """Employees designated exactly 'BE' once upper-cased; nulls as '', and all but the name trimmed."""
    return employees.where(F.upper("designation") == F.lit("BE")).select(
        *[clean_text(c).alias(c) for c in ("emp_id", "hq_code", "hq_name", "state", "region")], F.coalesce("name", F.lit("")).alias("name")
    )


def hqs_without_targets(employees: DataFrame, sheet: DataFrame) -> DataFrame:
    """HQs with reps but no row in the target sheet, ordered by hq_code."""
    reps = field_reps(employees)
    sheet_hqs = sheet.where(F.col("hq_code").isNotNull()).select(F.trim("hq_code").alias("hq_code")).distinct()
    uncovered = reps.join(sheet_hqs, "hq_code", "left_anti")
    ordered = F.sort_array(F.collect_list(F.struct("emp_id", "name")))
    return (
        uncovered.groupBy("hq_code")
        .agg(F.min_by(F.struct("hq_name", "state", "region"), "emp_id").alias("first"), ordered.alias("reps"))
        .select(
            "hq_code", "first.hq_name", "first.state", "first.region",
            F.array_join(F.transform("reps", lambda r: r["emp_id"]), ", ").alias("emp_ids"),
            F.array_join(F.transform("reps", lambda r: r["name"]), ", ").alias("emp_names"),
            F.lit(NO_TARGETS_NOTE).alias("note"),
        )
        .orderBy("hq_code")
    )


def allocation_summary(sheet: DataFrame, allocated: DataFrame, uncovered: DataFrame) -> DataFrame:
    """The run counters of one allocation, mismatches per HQ and the unallocated value (lakhs)."""
    kept = classify_slots(sheet)
    source = sheet.where(F.col("hq_code").isNotNull()).agg(F.count(F.lit(1)).alias("source_rows"))
    mism = slot_mismatches(sheet).agg(
        F.map_from_entries(
            F.collect_list(F.struct("hq_code", F.struct("source_no_of_be", "effective_slots")))
        ).alias("hq_count_mismatches")
    )
    leak = target_leak_report(sheet).agg(F.coalesce(F.sum("val_unallocated"), F.lit(0.0)).alias("unallocated_val_target"))
    vac = kept.agg(
        F.count_if(F.col("vacant_count") > 0).alias("vacancy_source_rows"),
        (F.coalesce(F.sum("vacant_count"), F.lit(0)) * 12).cast("long").alias("manager_allocations"),
    )
    out = allocated.agg(
        F.count(F.lit(1)).alias("output_rows"), F.count_distinct("emp_id").alias("unique_output_emp_ids")
    )
    unm = uncovered.agg(F.count(F.lit(1)).alias("unmapped_hq_count"))

    def one(df: DataFrame, name: str):
        return df.select(name).scalar()

    return source.select(
        F.col("source_rows").cast("long").alias("source_rows"),
        F.col("source_rows").cast("long").alias("generated_source_rows"),
        one(out, "output_rows").cast("long").alias("output_rows"),
        one(out, "unique_output_emp_ids").cast("long").alias("unique_output_emp_ids"),
        one(vac, "vacancy_source_rows").cast("long").alias("vacancy_source_rows"),
        one(vac, "manager_allocations").alias("manager_allocations"),
        one(unm, "unmapped_hq_count").cast("long").alias("unmapped_hq_count"),
        one(mism, "hq_count_mismatches").alias("hq_count_mismatches"),
        one(leak, "unallocated_val_target").alias("unallocated_val_target"),
    )
