import os

import pytest

from quotaflow.plans import reports
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same, duck

CASES = [
    ("club_products", reports.club_products, reports.CLUB_PRODUCTS_SQL),
    ("brand_team_sales", reports.brand_team_sales, reports.BRAND_TEAM_SALES_SQL),
    ("primary_sales", reports.primary_sales, reports.PRIMARY_SALES_SQL),
    ("top_stockists_per_manager", reports.top_stockists_per_manager, reports.TOP_STOCKISTS_PER_MANAGER_SQL),
    ("manager_scorecard", reports.manager_scorecard, reports.MANAGER_SCORECARD_SQL),
    ("mr_code_crosswalk", reports.mr_code_crosswalk, reports.MR_CODE_CROSSWALK_SQL),
    ("orphan_sales_owners", reports.orphan_sales_owners, reports.ORPHAN_SALES_OWNERS_SQL),
    ("attribution_reconciliation", reports.attribution_reconciliation, reports.ATTRIBUTION_RECONCILIATION_SQL),
    ("duplicate_mapping_impact", reports.duplicate_mapping_impact, reports.DUPLICATE_MAPPING_IMPACT_SQL),
    ("brand_sales_growth_over_last_year", reports.brand_sales_growth_over_last_year,
     reports.BRAND_SALES_GROWTH_OVER_LAST_YEAR_SQL),
    ("hq_growth_over_last_year", reports.hq_growth_over_last_year, reports.HQ_GROWTH_OVER_LAST_YEAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, job, sql, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_active_stockists_error_bound(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    got = {(r[0], r[1], r[2]): r[3] for r in reports.approx_active_stockists(spark, base).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in duck(base).execute(reports.APPROX_ACTIVE_STOCKISTS_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
