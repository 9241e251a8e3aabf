"""Stored tables as partitioned Parquet datasets, changed only through Spark writes.

A store is a folder holding one dataset per table, ``<store>/<table>.parquet``,
laid out like the input tables.  Facts are partitioned by period so that a
period reload or a batch delete rewrites only the partitions it touches:

* tables that users change (sales lines, targets, mappings) go through
  ``versions.VersionedTable``, which publishes each change as a whole;
* reports that can be made again are written directly;
* reloads use dynamic partition overwrite (only partitions present in the
  new rows are replaced);
* a partition left without rows is overwritten with no rows through a
  static partition spec, which makes Spark drop it from disk.

Rows computed from a table are staged in the shared folder before they are
written back to it, since Spark cannot overwrite a path it is reading.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotaflow.session import run_dir
from quotaflow.sources.tables import table_path

SALES_PARTITIONS = ("period_year", "period_month")
TARGET_PARTITIONS = ("year", "month_num")
OPEN_FILES = 64


def read_stored(spark: SparkSession, store: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """A stored table; ``columns`` restores the table's column order (partition columns read last)."""
    df = spark.read.parquet(table_path(store, name))
    return df.select(*columns) if columns else df


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Let each task keep a file open for every partition it writes.

    Spark otherwise sorts the rows of a task by partition first, which takes
    several times their size in memory and then on disk.  It still does so for
    the rows left when a task meets more than ``OPEN_FILES`` partitions.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_cols: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    with open_partitions(df.sparkSession):
        writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: tuple[str, ...]) -> None:
    """Replace exactly the partitions that ``df`` has rows for."""
    with open_partitions(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def stage(df: DataFrame, name: str, made: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back (cuts lineage to its sources).

    The new folder is added to ``made`` so the job can remove it when done.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "staging")
    df.write.parquet(f"{folder}/{name}")
    if made is not None:
        made.append(folder)
    return spark.read.parquet(f"{folder}/{name}")


class Staging:
    """Staging folders of one job run, removed when the run's writes are done.

    Only folders this run created are removed; results handed back must not
    read from them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.made: list[str] = []

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        return stage(df, name, self.made)

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, failure: type[BaseException] | None, *_: object) -> None:
        if failure:  # the staged rows may be the only copy left
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in self.made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        self.made.clear()


def _literal(value: int | str | None) -> str:
    """A partition value in SQL; texts are ids without quotes."""
    return "NULL" if value is None else f"'{value}'" if isinstance(value, str) else str(int(value))


def clear_partitions(
    spark: SparkSession, path: str, schema: StructType, partition_cols: tuple[str, ...], partitions: list[tuple]
) -> None:
    """Overwrite each listed partition with no rows, so Spark removes it from disk."""
    if not partitions:
        return
    name = f"quotaflow_store_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name not in partition_cols]
    part_fields = [schema[c] for c in partition_cols]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*data_cols, *part_fields])
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'"
    )
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
        for values in partitions:
            spec = ", ".join(f"{c} = {_literal(v)}" for c, v in zip(partition_cols, values))
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec})")
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def replace_partitions(
    spark: SparkSession, df: DataFrame, path: str, partition_cols: tuple[str, ...], expected: list[tuple],
) -> None:
    """Make the ``expected`` partitions hold exactly the rows of ``df`` (which must be staged).

    Partitions with rows are overwritten; expected partitions without rows
    are dropped from disk.  Other partitions are not touched.
    """
    filled = {tuple(r) for r in df.select(*partition_cols).distinct().collect()}
    if filled:
        overwrite_partitions(df, path, partition_cols)
    empty = [p for p in expected if tuple(p) not in filled]
    if empty and table_exists(spark, path):
        clear_partitions(spark, path, spark.read.parquet(path).schema, partition_cols, empty)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """What was written at ``path``, in the columns and types of ``like``; empty when nothing was written."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
