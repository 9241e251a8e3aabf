import pytest

from quotaflow.plans import sales
from tests.oracle import assert_same

CASES = [
    ("resolve_owners", sales.resolve_owners, sales.RESOLVE_OWNERS_SQL),
    ("attribute_sales", sales.attribute_sales, sales.ATTRIBUTE_SALES_SQL),
    ("attribute_sales_matched", sales.attribute_sales_matched, sales.ATTRIBUTE_SALES_MATCHED_SQL),
    ("hierarchy_closure", sales.hierarchy_closure, sales.HIERARCHY_CLOSURE_SQL),
    ("hierarchy_cycles", sales.hierarchy_cycles, sales.HIERARCHY_CYCLES_SQL),
    ("downline", sales.downline, sales.DOWNLINE_SQL),
    ("org_levels", sales.org_levels, sales.ORG_LEVELS_SQL),
    ("scope_to_downline", sales.scope_to_downline, sales.SCOPE_TO_DOWNLINE_SQL),
    ("team_sales_by_month", sales.team_sales_by_month, sales.TEAM_SALES_BY_MONTH_SQL),
    ("team_targets_by_month", sales.team_targets_by_month, sales.TEAM_TARGETS_BY_MONTH_SQL),
    ("target_attainment", sales.target_attainment, sales.TARGET_ATTAINMENT_SQL),
    ("sales_growth_over_last_year", sales.sales_growth_over_last_year, sales.SALES_GROWTH_OVER_LAST_YEAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf01, name, job, sql):
    assert_same(job(spark, sf01), sf01, sql)
