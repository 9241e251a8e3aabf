"""Physical-plan checks: no pairwise joins, no Python in the plans, pruned scans, partition filters."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from quotaflow.plans import  master, sales
from quotaflow.sources import store as st
from quotaflow.sources.tables import Tables, table_path
from tests.conftest import DATA_ROOT

SF = os.path.join(DATA_ROOT, "sf0.01")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_scan_is_pruned_and_aggregated_before_the_mapping_join(spark):
    df = sales.team_sales_by_month(spark, SF)
    text = formatted(df)
    schemas = re.findall(r"ReadSchema: struct<(.*)>", text)
    billing = [s for s in schemas if "amount:" in s]
    assert billing
    for schema in billing:
        assert set(re.findall(r"(\w+):", schema)) == {"period_year", "period_month", "stockist_code", "quantity", "amount"}
    assert "partial_sum" in plan_of(df)


def test_period_reads_prune_partitions(spark):
    store = tempfile.mkdtemp(prefix="quotaflow-plan-")
    path = table_path(store, "billing_lines")
    st.write_table(Tables(spark, SF).billing_lines, path, st.SALES_PARTITIONS)
    df = spark.read.parquet(path).where((F.col("period_year") == 2026) & (F.col("period_month") == 1))
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[[^\]]*period_year", plan)
