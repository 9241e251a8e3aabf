import pytest

from quotaflow.plans import audits
from tests.oracle import assert_same

CASES = [
    ("mapping_gap", audits.mapping_gap, audits.MAPPING_GAP_SQL, False),
    ("mapping_gap_with_blanks", audits.mapping_gap_with_blanks, audits.MAPPING_GAP_WITH_BLANKS_SQL, False),
    ("missing_stockists", audits.missing_stockists, audits.MISSING_STOCKISTS_SQL, True),
    ("missing_stockists_by_month", audits.missing_stockists_by_month, audits.MISSING_STOCKISTS_BY_MONTH_SQL, True),
    ("missing_stockist_timeline", audits.missing_stockist_timeline, audits.MISSING_STOCKIST_TIMELINE_SQL, False),
    ("stockists_without_rep", audits.stockists_without_rep, audits.STOCKISTS_WITHOUT_REP_SQL, False),
    ("sales_without_rep", audits.sales_without_rep, audits.SALES_WITHOUT_REP_SQL, False),
    ("active_stockists_without_rep", audits.active_stockists_without_rep,
     audits.ACTIVE_STOCKISTS_WITHOUT_REP_SQL, True),
    ("stockist_profile", audits.stockist_profile, audits.STOCKIST_PROFILE_SQL, False),
    ("multi_rep_hqs", audits.multi_rep_hqs, audits.MULTI_REP_HQS_SQL, False),
    ("multi_rep_hq_mappings", audits.multi_rep_hq_mappings, audits.MULTI_REP_HQ_MAPPINGS_SQL, False),
    ("search_hq_names", audits.search_hq_names, audits.SEARCH_HQ_NAMES_SQL, False),
    ("hq_name_code_conflicts", audits.hq_name_code_conflicts, audits.HQ_NAME_CODE_CONFLICTS_SQL, False),
    ("reps_without_stockists", audits.reps_without_stockists, audits.REPS_WITHOUT_STOCKISTS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, job, sql, ordered, scale):
    import os
    from tests.conftest import DATA_ROOT
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, sql, ordered=ordered)
