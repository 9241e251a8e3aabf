import os

import pytest

from quotaflow.plans import ingest
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same

CASES = [
    ("detect_header", ingest.detect_header, ingest.DETECT_HEADER_SQL),
    ("ingest_sales_workbooks", ingest.ingest_sales_workbooks, ingest.INGEST_SALES_WORKBOOKS_SQL),
    ("ingest_stats", ingest.ingest_stats, ingest.INGEST_STATS_SQL),
    ("workbook_vs_stored_totals", ingest.workbook_vs_stored_totals, ingest.WORKBOOK_VS_STORED_TOTALS_SQL),
    ("workbook_mapping_gap", ingest.workbook_mapping_gap, ingest.WORKBOOK_MAPPING_GAP_SQL),
    ("workbook_amounts_by_position", ingest.workbook_amounts_by_position, ingest.WORKBOOK_AMOUNTS_BY_POSITION_SQL),
    ("profile_workbooks", ingest.profile_workbooks, ingest.PROFILE_WORKBOOKS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, job, sql, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_workbook_missing_lists(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(ingest.workbook_missing_stockists(spark, base), base, ingest.WORKBOOK_MISSING_STOCKISTS_SQL, ordered=True)
    assert_same(ingest.workbook_missing_timeline(spark, base), base, ingest.WORKBOOK_MISSING_TIMELINE_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyword_policy_sql(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(ingest.workbook_amounts_by_keyword(spark, base), base, ingest.WORKBOOK_AMOUNTS_BY_KEYWORD_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_parsable_policy_sql(spark, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(ingest.workbook_amounts_first_parsable(spark, base), base, ingest.WORKBOOK_AMOUNTS_FIRST_PARSABLE_SQL)
