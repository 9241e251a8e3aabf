import os

import pytest

from quotaflow.operators.repair import apply_mapping_updates, mapping_drift
from quotaflow.plans import repair, storage
from quotaflow.sources.tables import Tables
from tests.conftest import DATA_ROOT
from tests.oracle import assert_same

CASES = [
    ("lookup_in_master", repair.lookup_in_master, repair.LOOKUP_IN_MASTER_SQL),
    ("not_in_master", repair.not_in_master, repair.NOT_IN_MASTER_SQL),
    ("hq_context", repair.hq_context, repair.HQ_CONTEXT_SQL),
    ("hq_assignment_patterns", repair.hq_assignment_patterns, repair.HQ_ASSIGNMENT_PATTERNS_SQL),
    ("propose_mappings", repair.propose_mappings, repair.PROPOSE_MAPPINGS_SQL),
    ("mapping_drift", repair.mapping_drift, repair.MAPPING_DRIFT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_result_sql(spark, name, job, sql, scale):
    base = os.path.join(DATA_ROOT, scale)
    assert_same(job(spark, base), base, sql)


def test_mapping_updates_leave_no_drift_and_touch_nothing_else(spark):
    base = os.path.join(DATA_ROOT, "sf0.01")
    t = Tables(spark, base)
    before = t.stockist_mapping.select(*storage.MAPPING_COLUMNS)
    after = storage.apply_mapping_updates(spark, base)
    drifted = {row.mapping_id for row in mapping_drift(before, t.mapping_master).collect()}
    changed = {row.id for row in after.exceptAll(before).collect()}
    assert drifted and changed == drifted
    assert after.count() == before.count()
    assert mapping_drift(after, t.mapping_master).isEmpty()
    assert apply_mapping_updates(after, t.mapping_master).exceptAll(after).isEmpty()
