"""Mapping repair: look unmapped stockists up in the mapping master and propose rows.

The master is the distributor-stockist-HQ workbook, one row per sheet row
(``row_no`` is sheet order), every cell text.  A stockist's current master row
is its last; an HQ's context row is its first.  Watch lists are DataFrames
(normally the missing-stockist audit), never hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions.text import blank_to_null
from quotaflow.operators.attribution import REP_SLOTS
from quotaflow.operators.reports import top_k

MASTER_TO_MAPPING = (
    ("distributor_code", "distributor_code"),
    ("distributor_name", "distributor_name"),
    ("distributor_city", "distributor_city"),
    ("stockist_code", "stockist_code"),
    ("stockist_name", "stockist_name"),
    ("hq_code", "hq_code"),
    ("hq_name", "hq_name"),
    ("area", "area_name"),
    ("region", "region_name"),
    ("zone", "zone_name"),
    ("be_emp_id_1", "be_id_1"),
    ("be_emp_id_2", "be_id_2"),
    ("be_emp_id_3", "be_id_3"),
    ("asm_emp_id", "asm_emp_id"),
    ("rsm_emp_id", "rsm_code"),
    ("zm_emp_id", "zm_code"),
    ("vp_emp_id", "vp_code"),
)
MAPPING_COLUMNS = tuple(m for m, _ in MASTER_TO_MAPPING)
HQ_CONTEXT_COLUMNS = (
    "distributor_code", "distributor_name", "distributor_city", "be_id_1", "be_id_2", "be_id_3", "asm_emp_id",
    "rsm_code", "zm_code", "vp_code", "area_name", "region_name", "zone_name",
)
PATTERN_COLUMNS = ("be_id_1", "be_id_2", "be_id_3", "asm_emp_id", "rsm_code")


def _master_cells(master: DataFrame) -> list[str]:
    return [c for c in master.columns if c != "row_no"]


def clean_master(master: DataFrame) -> DataFrame:
    """Master cells trimmed, empty as null; ``row_no`` kept."""
    return master.select("row_no", *[blank_to_null(c).alias(c) for c in _master_cells(master)])


def current_master_rows(master: DataFrame) -> DataFrame:
    """Each stockist's last master row (largest row_no), keyed by trimmed code, cells cleaned."""
    cells = _master_cells(master)
    clean = clean_master(master).where(F.col("stockist_code").isNotNull())
    return (
        clean.groupBy(F.col("stockist_code").alias("code"))
        .agg(F.max_by(F.struct("row_no", *cells), "row_no").alias("r"))
        .select("code", "r.*")
    )


def lookup_in_master(codes: DataFrame, master: DataFrame) -> DataFrame:
    """The current master row of each watch-list code, with its non-empty attributes as a map."""
    cells = _master_cells(master)
    cur = current_master_rows(master).join(codes.select(F.col("stockist_code").alias("code")).distinct(), "code", "left_semi")
    attrs = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(c) for c in cells]), F.array(*[F.col(c) for c in cells])),
        lambda k, v: v.isNotNull(),
    )
    return cur.select(
        F.col("code").alias("stockist_code"), "row_no", "stockist_name", "hq_code", "be_id_1", "asm_emp_id",
        "rsm_code", "zm_code", "vp_code", attrs.alias("attributes"),
    )


def not_in_master(missing: DataFrame, master: DataFrame) -> DataFrame:
    """Watch-list codes the master does not know either."""
    known = master.select(F.trim("stockist_code").alias("stockist_code")).distinct()
    return missing.join(known, "stockist_code", "left_anti").select("stockist_code", "hq_code", "hq_name", "total_amount")


def _hq_first_rows(missing: DataFrame, master: DataFrame) -> DataFrame:
    hqs = missing.select(F.trim("hq_code").alias("hq_code")).where(F.col("hq_code") != F.lit("")).distinct()
    cells = [c for c in _master_cells(master) if c != "hq_code"]
    clean = clean_master(master).where(F.col("hq_code").isNotNull())
    first = (
        clean.join(hqs, "hq_code", "left_semi")
        .groupBy("hq_code").agg(F.min_by(F.struct("row_no", *cells), "row_no").alias("r"))
    )
    return first.select("hq_code", "r.*")


def hq_context(missing: DataFrame, master: DataFrame) -> DataFrame:
    """The first master row of each HQ where watch-list stockists bill."""
    return _hq_first_rows(missing, master).select("hq_code", "row_no", *HQ_CONTEXT_COLUMNS)


def hq_assignment_patterns(missing: DataFrame, master: DataFrame, k: int = 5) -> DataFrame:
    """Up to k distinct (reps, ASM, RSM) patterns per HQ of the watch list, in binary order, with counts."""
    hqs = missing.select(F.trim("hq_code").alias("hq_code")).where(F.col("hq_code") != F.lit("")).distinct()
    trimmed = master.select(F.trim("hq_code").alias("hq_code"), *[F.trim(c).alias(c) for c in PATTERN_COLUMNS])
    pats = (
        trimmed.join(hqs, "hq_code", "left_semi")
        .groupBy("hq_code", *PATTERN_COLUMNS).agg(F.count(F.lit(1)).alias("rows_with_pattern"))
    )
    order = [F.col(c).asc_nulls_first() for c in PATTERN_COLUMNS]
    return top_k(pats, ("hq_code",), order, k).select(
        "hq_code", F.col("rank_no").cast("int"), *PATTERN_COLUMNS, "rows_with_pattern"
    )


def propose_mappings(missing: DataFrame, master: DataFrame) -> DataFrame:
    """A proposed mapping row per watch-list code: its own master row, else its HQ's first row, else unresolved."""
    own = current_master_rows(master).select(
        F.col("code").alias("stockist_code"),
        F.struct(*[F.col(src).alias(dst) for dst, src in MASTER_TO_MAPPING]).alias("own"),
    )
    first = _hq_first_rows(missing, master)
    ctx = first.select(F.col("hq_code").alias("_hq"), F.struct(*[F.col(c) for c in first.columns]).alias("ctx"))
    base = missing.select("stockist_code", "stockist_name", "hq_code", "hq_name", "distributor_code")
    j = base.join(own, "stockist_code", "left").join(ctx, F.trim(base["hq_code"]) == ctx["_hq"], "left")
    resolution = (
        F.when(F.col("own").isNotNull(), F.lit("master_row"))
        .when(F.col("ctx").isNotNull(), F.lit("hq_context"))
        .otherwise(F.lit("unresolved"))
    )
    from_ctx = {
        "distributor_code": F.col("ctx.distributor_code"),
        "distributor_name": F.col("ctx.distributor_name"),
        "distributor_city": F.col("ctx.distributor_city"),
        "stockist_code": F.col("stockist_code"),
        "stockist_name": F.col("stockist_name"),
        "hq_code": F.col("ctx.hq_code"),
        "hq_name": F.col("ctx.hq_name"),
        "area": F.col("ctx.area_name"),
        "region": F.col("ctx.region_name"),
        "zone": F.col("ctx.zone_name"),
        "be_emp_id_1": F.col("ctx.be_id_1"),
        "be_emp_id_2": F.col("ctx.be_id_2"),
        "be_emp_id_3": F.col("ctx.be_id_3"),
        "asm_emp_id": F.col("ctx.asm_emp_id"),
        "rsm_emp_id": F.col("ctx.rsm_code"),
        "zm_emp_id": F.col("ctx.zm_code"),
        "vp_emp_id": F.col("ctx.vp_code"),
    }
    unresolved = {c: F.lit(None).cast("string") for c in MAPPING_COLUMNS}
    for c in ("stockist_code", "stockist_name", "hq_code", "hq_name", "distributor_code"):
        unresolved[c] = F.col(c)
    cols = []
    for c in MAPPING_COLUMNS:
        cols.append(
            F.when(F.col("own").isNotNull(), F.col(f"own.{c}"))
            .when(F.col("ctx").isNotNull(), from_ctx[c])
            .otherwise(unresolved[c])
            .alias(c)
        )
    return j.select(*cols, resolution.alias("resolution"))


def _norm(c):
    return F.coalesce(F.trim(c), F.lit(""))


def mapping_drift(mapping: DataFrame, master: DataFrame) -> DataFrame:
    """Mapping rows whose reps or ASM differ from the stockist's current master row."""
    cur = (
        master.where(F.col("stockist_code").isNotNull())
        .groupBy(F.trim("stockist_code").alias("code"))
        .agg(F.max_by(F.struct("row_no", *PATTERN_COLUMNS[:4]), "row_no").alias("r"))
    )
    m = mapping.select(
        F.col("id").alias("mapping_id"), F.trim("stockist_code").alias("code"),
        F.array(*[_norm(c) for c in REP_SLOTS]).alias("mapping_reps"), _norm("asm_emp_id").alias("mapping_asm"),
    )
    j = m.join(cur, "code").select(
        "mapping_id", F.col("code").alias("stockist_code"), "mapping_reps",
        F.array(*[_norm(F.col(f"r.be_id_{i}")) for i in (1, 2, 3)]).alias("master_reps"),
        "mapping_asm", _norm(F.col("r.asm_emp_id")).alias("master_asm"), F.col("r.row_no").alias("master_row_no"),
    )
    return j.where((F.col("mapping_reps") != F.col("master_reps")) | (F.col("mapping_asm") != F.col("master_asm")))


def apply_mapping_updates(mapping: DataFrame, master: DataFrame) -> DataFrame:
    """The mapping with every drifted row brought up to its stockist's current master row.

    A drifted row keeps its id and stockist code as stored; all else comes
    from the master, also where that is empty.  Other rows stay as they are.
    """
    taken = [(dst, src) for dst, src in MASTER_TO_MAPPING if dst != "stockist_code"]
    current = current_master_rows(master).select("code", F.struct(*[F.col(src).alias(dst) for dst, src in taken]).alias("_new"))
    drifted = mapping_drift(mapping, master).select(F.col("mapping_id").alias("id"), F.col("stockist_code").alias("code")).distinct()
    updates = drifted.join(current, "code").select("id", "_new")
    fresh = {dst: F.when(F.col("_new").isNotNull(), F.col(f"_new.{dst}")).otherwise(F.col(dst)) for dst, _ in taken}
    return mapping.join(updates, "id", "left").select(*[fresh.get(c, F.col(c)).alias(c) for c in mapping.columns])


def with_new_ids(table: DataFrame, new_rows: DataFrame, columns: tuple[str, ...], id_col: str = "id") -> DataFrame:
    """``new_rows`` with fresh ids, all above the table's largest id.

    The offset is one scalar aggregate of the table; within the batch, ids
    come from ``monotonically_increasing_id`` so no task sees the whole batch.
    Ids are unique but not dense.
    """
    top = table.select(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).scalar()
    return new_rows.select((top + F.lit(1) + F.monotonically_increasing_id()).cast("long").alias(id_col), *columns)
