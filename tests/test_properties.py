"""Laws of attribution, roll-up and gap reports on generated, made-up mappings and sales."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotaflow.operators import attribution, audits, hierarchy, rollups
from tests.test_fixtures import MAP_SCHEMA, SALES_SCHEMA, employees

CODES = ["C1", "C2", "C3", "C4", " C1", ""]
REPS = [None, "", " ", "B1", "B2", "B3", "B4", "Z9"]
MANAGERS = [None, "", " A1", "R1", "V1 "]

mapping_rows = st.lists(
    st.tuples(st.sampled_from(CODES), st.sampled_from(REPS), st.sampled_from(REPS), st.sampled_from(REPS),
              st.sampled_from(MANAGERS), st.sampled_from(MANAGERS)),
    min_size=0, max_size=8,
)
sale_rows = st.lists(
    st.tuples(st.sampled_from(CODES + [None]), st.sampled_from([1, 2]),
              st.one_of(st.none(), st.decimals(min_value=-500, max_value=5000, places=4, allow_nan=False))),
    min_size=1, max_size=12,
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def build(spark, maps, sales):
    m = spark.createDataFrame(
        [(i, "D", "N", "T", code, "S", "H1", "HQ", "A", "R", "Z", b1, b2, b3, asm, None, None, vp)
         for i, (code, b1, b2, b3, asm, vp) in enumerate(maps, start=1)],
        MAP_SCHEMA,
    )
    stamp = dt.datetime(2026, 5, 1, 9, 0)
    s = spark.createDataFrame(
        [(i, 2026, month, dt.date(2026, 3 + month, 1), "D", code, "S", "H1", "HQ", "M", "MR", "P", "PN", "BR", None,
          Decimal(1), amount, stamp, "EM") for i, (code, month, amount) in enumerate(sales, start=1)],
        SALES_SCHEMA,
    )
    return m, s


@SETTINGS
@given(maps=mapping_rows, sales=sale_rows)
def test_attribution_conserves_each_matching_row(spark, maps, sales):
    m, s = build(spark, maps, sales)
    att = attribution.attribute_sales(s, m)
    matched = attribution.attribute_sales_matched(s, m)
    per_code = {}
    for code, *_ in maps:
        per_code[code] = per_code.get(code, 0) + 1
    expected = sum((amount or 0) * max(per_code.get(code, 0), 1) for code, _, amount in sales)
    got = att.agg(F.sum("amount")).first()[0] or 0
    assert abs(got - expected) <= Decimal("0.00001") * max(att.count(), 1)
    assert att.count() == matched.count() + att.where(F.col("be_emp_id").isNull()).count()


@SETTINGS
@given(maps=mapping_rows, sales=sale_rows)
def test_manager_total_is_own_plus_direct_reports(spark, maps, sales):
    m, s = build(spark, maps, sales)
    emps = employees(spark)
    closure = hierarchy.hierarchy_closure(emps)
    team = rollups.team_sales(s, m, closure).collect()
    own = attribution.owner_totals(s, m).collect()
    team_of = {(r.emp_id, r.period_month): r.amount6 or 0 for r in team}
    own_of = {(r.be_emp_id, r.period_month): r.amount6 or 0 for r in own}
    reports_of = {}
    for r in emps.collect():
        reports_of.setdefault(r.manager_emp_id, []).append(r.emp_id)
    for (emp, month), total in team_of.items():
        below = sum(team_of.get((e, month), 0) for e in reports_of.get(emp, []))
        assert total == own_of.get((emp, month), 0) + below


@SETTINGS
@given(maps=mapping_rows, sales=sale_rows)
def test_gap_is_the_missing_stockists_total(spark, maps, sales):
    m, s = build(spark, maps, sales)
    total = [r for r in audits.mapping_gap(s, m).collect() if r.period_year is None][0]
    missing = audits.missing_stockists(s, m).agg(F.sum("total_amount")).first()[0] or 0
    assert total.gap_amount == missing
    assert total.matched_amount + total.gap_amount == total.total_amount
