"""Laws that tie the target jobs together, on the given tables."""

import os

import pytest
from pyspark.sql import functions as F

from quotaflow.functions.fiscal import MONTH_TOKENS
from quotaflow.operators import targets
from quotaflow.sources.tables import Tables
from tests.conftest import DATA_ROOT


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(DATA_ROOT, request.param)


def test_allocated_plus_unallocated_is_the_source(spark, base):
    t = Tables(spark, base)
    kept = targets.classify_slots(t.target_sheet)
    source = kept.select(sum(F.coalesce(F.col(f"{m}_val_tgt"), F.lit(0.0)) for m in MONTH_TOKENS).alias("v")).agg(
        F.sum("v")).first()[0] or 0.0
    alloc = targets.allocate_targets(t.target_sheet, t.employees, 2026)
    allocated = alloc.agg(F.sum("val_target_per_be")).first()[0] or 0.0
    leak = targets.target_leak_report(t.target_sheet).agg(F.sum("val_unallocated")).first()[0] or 0.0
    assert allocated + leak == pytest.approx(source)
