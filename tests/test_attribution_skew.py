"""Line-level attribution gives the same rows whether or not the mapping is broadcast."""

import os

from quotaflow.operators import attribution
from quotaflow.sources.tables import Tables
from tests.conftest import DATA_ROOT
from tests.oracle import rows_of_spark

#: No broadcast, and limits low enough for the small test table to count as skewed.
SHUFFLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


def test_hot_stockist_is_split(spark):
    t = Tables(spark, os.path.join(DATA_ROOT, "sf0.01"))
    plain = rows_of_spark(attribution.attribute_sales(t.billing_lines, t.stockist_mapping))
    before = {key: spark.conf.get(key, None) for key in SHUFFLED}
    for key, value in SHUFFLED.items():
        spark.conf.set(key, value)
    try:
        shuffled = attribution.attribute_sales(t.billing_lines.repartition(8), t.stockist_mapping)
        assert rows_of_spark(shuffled) == plain
        assert "skew=true" in shuffled._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
