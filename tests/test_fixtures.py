"""Hand-computed cases on small made-up tables built in the tests (no real people or businesses)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quotaflow.operators import attribution, audits, hierarchy, rollups, targets

EMP_SCHEMA = ("emp_id string, name string, designation string, hq_code string, hq_name string, "
              "manager_emp_id string, state string, region string, is_admin boolean, active boolean")
MAP_COLS = ("distributor_code", "distributor_name", "distributor_city", "stockist_code", "stockist_name", "hq_code",
            "hq_name", "area", "region", "zone", "be_emp_id_1", "be_emp_id_2", "be_emp_id_3", "asm_emp_id",
            "rsm_emp_id", "zm_emp_id", "vp_emp_id")
MAP_SCHEMA = "id bigint, " + ", ".join(f"{c} string" for c in MAP_COLS)
SALES_SCHEMA = ("id bigint, period_year int, period_month int, bill_date date, distributor_code string, "
                "stockist_code string, stockist_name string, hq_code string, hq_name string, mr_emp_id string, "
                "mr_name string, raw_product_code string, raw_product_name string, brand string, "
                "canonical_product_code string, quantity decimal(18,4), amount decimal(18,4), "
                "uploaded_at timestamp, uploaded_by string")


def employees(spark, v1_manager="X0"):
    rows = [
        ("V1", "Vee", "VP", "H0", "CENTRE", v1_manager),
        ("AD", "Desk", "ADMIN", "H0", "CENTRE", None),
        ("R1", "Arr", "RSM", "H1", "NORTH POOL", "V1"),
        ("A1", "Ay", "ASM", "H1", "NORTH POOL", "R1"),
        ("B1", "Bee One", "BE", "H1", "NORTH POOL", "A1"),
        ("B2", "Bee Two", "BE", "H1", "NORTH POOL", "A1"),
        ("B3", "Bee Three", "BE", "H2", "LAKE", "R1"),
        ("B4", "Bee Four", "BE", "H3", "HILL", "A1"),
    ]
    return spark.createDataFrame([(*r, "S", "R", False, True) for r in rows], EMP_SCHEMA)


def mapping(spark):
    def row(i, code, reps, asm=None, vp=None):
        reps = list(reps) + [None] * (3 - len(reps))
        return (i, "D1", "Dist", "Town", code, f"Stockist {code}", "H1", "NORTH POOL", "Area", "Reg", "Zone",
                *reps, asm, None, None, vp)

    rows = [
        row(1, "C1", ["B1"], "A1", "V1"),
        row(2, "C2", ["B1", "B2"], "A1", "V1"),
        row(3, "C3", ["B1", "B2", "B3"], "A1", "V1"),
        row(4, "C4", [], "A1", "V1"),
        row(5, "C5", [], None, " V1"),
        row(6, "C6", [], None, None),
        row(7, "C7", ["B1", ""], "A1", "V1"),
        row(8, "C8", ["B1", " "], "A1", "V1"),
        row(9, "C9", ["B1"], "A1", "V1"),
        row(10, "C9", ["B2"], "A1", "V1"),
    ]
    return spark.createDataFrame(rows, MAP_SCHEMA)


def sales(spark):
    stamp = dt.datetime(2026, 5, 2, 10, 0, 0)
    rows = [(i, 2026, 1, dt.date(2026, 4, 10), "D1", f"C{i}", f"Stockist C{i}", "H1", "NORTH POOL", "M1", "MR",
             "P1", "Product", "BRAND", None, Decimal("1.0000"), Decimal("120.0000"), stamp, "EM1") for i in range(10)]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def by_owner(df):
    out = {}
    for r in df.groupBy("be_emp_id").agg(F.sum("amount").alias("a")).collect():
        out[r.be_emp_id] = r.a
    return out


def test_closure_and_downlines(spark):
    closure = hierarchy.hierarchy_closure(employees(spark))
    assert closure.count() == 22
    sizes = {r.ancestor_id: r["count"] for r in closure.groupBy("ancestor_id").count().collect()}
    assert sizes["V1"] == 7 and sizes["AD"] == 1 and sizes["R1"] == 6 and sizes["A1"] == 4
    assert hierarchy.downline(employees(spark), "X0").count() == 0
    assert {r.emp_id for r in hierarchy.downline(employees(spark), "A1").collect()} == {"A1", "B1", "B2", "B4"}


def test_cycle_fails_and_is_reported(spark):
    emps = employees(spark, v1_manager="B1")
    with pytest.raises(hierarchy.HierarchyCycleError):
        hierarchy.hierarchy_closure(emps)
    with pytest.raises(hierarchy.HierarchyCycleError):
        hierarchy.downline(emps, "V1")
    cyc = {r.emp_id: (r.cycle_id, r.cycle_length) for r in hierarchy.hierarchy_cycles(emps).collect()}
    assert cyc == {e: ("A1", 4) for e in ("V1", "R1", "A1", "B1")}
    assert hierarchy.hierarchy_cycles(employees(spark)).count() == 0


def test_multi_rep_hq(spark):
    rows = audits.multi_rep_hqs(employees(spark)).collect()
    assert [(r.hq_name, r.emp_ids, r.reps) for r in rows] == [("NORTH POOL", ["B1", "B2"], 2)]


def test_attribution_splits(spark):
    att = attribution.attribute_sales(sales(spark), mapping(spark))
    assert att.count() == 15
    assert by_owner(att) == {"B1": 520, "B2": 220, "B3": 40, "A1": 120, "V1": 120, " ": 60, None: 240}
    matched = attribution.attribute_sales_matched(sales(spark), mapping(spark))
    assert matched.count() == 13
    assert sum(r.amount for r in matched.collect()) == 1080


def test_team_rollup(spark):
    closure = hierarchy.hierarchy_closure(employees(spark))
    team = {r.emp_id: r.amount for r in rollups.team_sales_by_month(sales(spark), mapping(spark), closure).collect()}
    assert team["A1"] == 860 and team["R1"] == 900 and team["V1"] == 1020
    assert " " not in team and "AD" not in team


def test_gap_and_no_rep(spark):
    gap = {(r.period_year, r.period_month): r for r in audits.mapping_gap(sales(spark), mapping(spark)).collect()}
    total = gap[(None, None)]
    assert (total.total_amount, total.matched_amount, total.gap_amount, total.gap_pct) == (1200, 1080, 120, 10.0)
    swr = {r.stockist_code for r in audits.stockists_without_rep(mapping(spark)).collect()}
    assert swr == {"C4", "C5", "C6"}
    total_rows = [r for r in audits.sales_without_rep(sales(spark), mapping(spark)).collect() if r.level == "total"]
    assert total_rows[0].amount == 360


def target_sheet(spark):
    cols = ["row_no bigint", "hq_code string", "hq_name string", "brand string", "product_code string",
            "no_of_bes double", "emp_id_1 string", "emp_id_2 string", "emp_id_3 string", "manager_emp_id string",
            "manager_name string", "state string", "region string"]
    tokens = ("april", "may", "june", "july", "aug", "sep", "oct", "nov", "dec", "jan", "feb", "march")
    cols += [f"{t}_{k}_tgt double" for t in tokens for k in ("val", "unit")]

    def row(n, hq, name, prod, declared, slots, mgr, april):
        slots = list(slots) + [None] * (3 - len(slots))
        months = [april, april * 100] + [None] * 22
        return (n, hq, name, "BR", prod, declared, *slots, mgr, "Boss", "S", "R", *months)

    rows = [
        row(1, "H1", "NORTH POOL", "P1", 1.0, ["B1", "B2"], "A1", 6.0),
        row(2, "H2", "LAKE", "P1", 3.0, ["B3", "VACANT", "vacant"], "R1", 9.0),
        row(3, "H1", "NORTH POOL", "P2", 3.0, ["B1", "Vacant"], "A1", 12.0),
        row(4, "H4", "PLAIN", "P1", None, [], "A1", 5.0),
        row(5, "H5", "COAST", "P1", 1.0, ["Z9"], "A1", 2.0),
        row(6, None, "NOWHERE", "P1", 1.0, ["B1"], "A1", 7.0),
    ]
    return spark.createDataFrame(rows, ", ".join(cols))


def test_target_allocation(spark):
    sheet, emps = target_sheet(spark), employees(spark)
    alloc = targets.allocate_targets(sheet, emps, 2026).select(*targets.ALLOCATION_COLUMNS)
    assert alloc.count() == 96
    april = alloc.where("month_num = 1")
    assert sum(r.val_target_total for r in april.collect()) == pytest.approx(65)
    assert sum(r.val_target_per_be for r in april.collect()) == pytest.approx(25)
    labels = {r.hq_name for r in april.where("emp_id = 'R1'").collect()}
    assert labels == {"LAKE (Vacant BE 1)", "LAKE (Vacant BE 2)"}
    assert {r.hq_name for r in april.where("emp_id = 'A1'").collect()} == {"NORTH POOL (Vacant BE)"}
    assert {r.year for r in alloc.where("month_num >= 10").collect()} == {2027}
    uncovered = targets.hqs_without_targets(emps, sheet)
    summary = targets.allocation_summary(sheet, alloc, uncovered).first()
    assert (summary.source_rows, summary.output_rows, summary.unique_output_emp_ids, summary.vacancy_source_rows,
            summary.manager_allocations, summary.unmapped_hq_count) == (5, 96, 6, 2, 36, 1)
    assert summary.hq_count_mismatches == {"H1": (1, 2)}
    assert summary.unallocated_val_target == pytest.approx(4.0)
    assert [r.hq_code for r in uncovered.collect()] == ["H3"]


def test_derived_hierarchy(spark):
    """Each source, and each way in which two of them can disagree."""
    sheet = spark.createDataFrame([
        ("B1", "B2", None, "A2"), ("B1", None, None, "A1"), ("B1", " ", "", "A1"),  # A1 on more rows
        (None, "B2", "VACANT", "A1"),  # a tie with A2: the smaller id
        (" B3 ", " vacant ", None, " A2 "),  # spaces
        ("A1", None, None, "R9"),  # the sheet, against two mapping rows
        ("B4", None, None, "B4"), ("B5", None, None, ""), ("B5", None, None, None),  # nobody else named
    ], "emp_id_1 string, emp_id_2 string, emp_id_3 string, manager_emp_id string")
    mapping = spark.createDataFrame([
        ("A1", "R1", "Z1"), ("A1", "R1", "Z1"), ("A2", "R1", "Z2"), ("A2", " R2", None), ("A2", "R2 ", ""), ("", "R2", "R2"), (None, None, "Z1"),
    ], "asm_emp_id string, rsm_emp_id string, zm_emp_id string")
    staff = spark.createDataFrame([(i,) for i in ("TOP", "B1", "B4", "B5", "A1", "R2", "Z1", "Z1 ", "NEW")], "emp_id string")
    edges = {r.emp_id: (r.manager_emp_id, r.source, r.rows) for r in hierarchy.derive_hierarchy(sheet, mapping, staff, "TOP").collect()}
    assert edges == {
        "B1": ("A1", "target_sheet", 2), "B2": ("A1", "target_sheet", 1), "B3": ("A2", "target_sheet", 1), "A1": ("R9", "target_sheet", 1),
        "A2": ("R2", "stockist_mapping", 2), "R1": ("Z1", "stockist_mapping", 2),
        **{i: ("TOP", "top", 0) for i in ("B4", "B5", "R2", "Z1", "NEW")},
    }
