"""Loading the stored tables.

Each stored table is a Parquet dataset named after the table inside one base
folder, ``<base>/<table>.parquet``.  Readers are lazy: Catalyst prunes columns
and pushes filters (periods, codes) into the scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "employees",
    "employee_updates",
    "stockist_mapping",
    "mapping_master",
    "product_clubbing",
    "billing_lines",
    "sheet_rows",
    "target_sheet",
    "targets",
    "stock_statements",
    "stock_statement_items",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One stored table from ``base``."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the stored tables of one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str], num_partitions: int = 64
) -> DataFrame:
    """A stored table read from the dashboard's relational database in parallel key ranges.

    The key range comes from one ``min``/``max`` query; Spark then issues one
    range query per partition.  The caller supplies the login in
    ``properties`` (user, password, driver).
    """
    bounds = (
        spark.read.jdbc(url, f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) b", properties=properties)
        .first()
    )
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=properties,
    )
