"""Versioned tables: changes that are stopped at each of their steps leave the old table or the new one."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from quotaflow.session import run_dir
from quotaflow.sources.store import write_table
from quotaflow.sources.versions import VersionedTable

SCHEMA = "id int, year int, month int"
OLD = {(1, 2025, 1), (2, 2025, 2), (3, 2025, 2)}
CHANGES = {
    "append": (lambda table, rows: table.append(rows), {(7, 2025, 2), (8, 2026, 1)}, OLD | {(7, 2025, 2), (8, 2026, 1)}),
    "reload": (lambda table, rows: table.replace(rows, [(2025, 2)]), {(7, 2025, 2)}, {(1, 2025, 1), (7, 2025, 2)}),
    "delete": (lambda table, rows: table.replace(rows, [(2025, 1), (2025, 2)]), {(3, 2025, 2)}, {(3, 2025, 2)}),
}


class Stopped(Exception):
    pass


def table_of(spark, rows=OLD):
    path = f"{run_dir(spark, 'versions')}/lines.parquet"
    write_table(spark.createDataFrame(sorted(rows), SCHEMA), path, ("year", "month"))
    return VersionedTable(spark, path, ("year", "month"))


def content(table):
    rows = [tuple(row) for row in VersionedTable(table.spark, table.path, table.partition_cols).read().select("id", "year", "month").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("change", CHANGES)
@pytest.mark.parametrize(("step", "after"), [("_write", False), ("_write", True), ("_publish", False), ("_publish", True), ("_clear", False), ("_clear", True)])
def test_a_stop_leaves_the_old_or_the_new_table(spark, monkeypatch, change, step, after):
    apply, rows, new = CHANGES[change]
    table, real = table_of(spark), getattr(VersionedTable, step)

    def stop(*arguments):
        if after:
            real(*arguments)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, step, stop)
        with pytest.raises(Stopped):
            apply(table, spark.createDataFrame(sorted(rows), SCHEMA))
    published = step == "_clear" or (step, after) == ("_publish", True)
    assert content(table) == (new if published else OLD)
    if not published:
        apply(table, spark.createDataFrame(sorted(rows), SCHEMA))
        assert content(table) == new


def test_rows_that_fail_midway_are_not_read(spark):
    table = table_of(spark)
    rows = spark.range(0, 4, 1, 4).select(F.when(F.col("id") == 3, F.raise_error(F.lit("stopped")).cast("int")).otherwise(F.col("id").cast("int")).alias("id"), F.lit(2025).alias("year"), F.lit(1).alias("month"))
    with pytest.raises(Exception, match="stopped"):
        table.append(rows)
    assert content(table) == OLD


def test_changes_follow_each_other(spark):
    table = table_of(spark)
    rows = lambda *ids, month=2: spark.createDataFrame([(i, 2025, month) for i in ids], SCHEMA)
    table.append(rows(4))
    table.replace(table.read().where("year = 2025 and month = 2 and id <> 2"), [(2025, 2)])
    assert content(table) == {(1, 2025, 1), (3, 2025, 2), (4, 2025, 2)}
    table.append(rows(5, month=1))
    assert content(table) == {(1, 2025, 1), (5, 2025, 1), (3, 2025, 2), (4, 2025, 2)}
    assert spark.read.parquet(table.path).where("month = 2").count() == 0, "what the second change replaced is cleared by the third"
    table.replace(rows(6).limit(0), [(2025, 2)])
    assert content(table) == {(1, 2025, 1), (5, 2025, 1)}
    left = table.spark.read.parquet(table.loads).where("month = 2")
    assert left.count() == 0, "nothing of an emptied partition stays on disk"


def test_the_later_of_two_changes_at_once_fails(spark):
    table = table_of(spark)
    version = table._version() | {"number": 1}
    table.append(spark.createDataFrame([(4, 2025, 1)], SCHEMA))
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        table._publish(version)
    assert content(table) == OLD | {(4, 2025, 1)}


def test_period_filters_reach_both_scans(spark):
    table = table_of(spark)
    table.append(spark.createDataFrame([(4, 2026, 1)], SCHEMA))
    plan = table.read().where("year = 2026")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [") == 2 and "PartitionFilters: []" not in plan
    assert [row.id for row in table.read().where("year = 2026").collect()] == [4]


def test_table_without_partitions(spark):
    path = f"{run_dir(spark, 'versions')}/lines.parquet"
    write_table(spark.createDataFrame(sorted(OLD), SCHEMA), path)
    table = VersionedTable(spark, path)
    table.append(spark.createDataFrame([(4, None, None)], SCHEMA))
    assert content(table) == OLD | {(4, None, None)}
    table.replace(spark.createDataFrame([(5, 2025, 1)], SCHEMA), [()])
    assert content(table) == {(5, 2025, 1)}
