import os

import pytest

from quotaflow.plans import master
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same

CASES = [
    ("list_upload_batches", master.list_upload_batches, master.LIST_UPLOAD_BATCHES_SQL),
    ("duplicate_upload_detection", master.duplicate_upload_detection, master.DUPLICATE_UPLOAD_DETECTION_SQL),
    ("constraint_violations", master.constraint_violations, master.CONSTRAINT_VIOLATIONS_SQL),
    ("upsert_employees", master.upsert_employees, master.UPSERT_EMPLOYEES_SQL),
    ("upsert_stock_statements", master.upsert_stock_statements, master.UPSERT_STOCK_STATEMENTS_SQL),
    ("stock_statement_items_report", master.stock_statement_items_report, master.STOCK_STATEMENT_ITEMS_REPORT_SQL),
    ("stock_statement_scope", master.stock_statement_scope, master.STOCK_STATEMENT_SCOPE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, job, sql, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, sql)
