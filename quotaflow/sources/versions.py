"""Stored tables that change as a whole: a reader finds all of a change or nothing of it.

A table is a Parquet dataset at ``<table>.parquet``, as first written, and next to
it a folder of later loads, ``<table>.loads/load=<id>/<partitions>``.  Rows are always
written to a load of their own, and no file is ever changed.  What belongs to the
table is named by its latest version, a small file that lists the partitions of
each live load and the replaced partitions of the first dataset.  A change writes
its rows, then publishes the next version by renaming one file.  A stop before that
leaves the old table, a stop after it the new one, and the files of a stopped change
are never read.  Of two changes at once, the one that publishes later fails.

Replaced partitions stay on disk until the next change, for the sake of readers that
began earlier.  Only a partition of which nothing is left is cleared at once.

The storage must rename single files atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quotaflow.sources.store import clear_partitions, table_exists, write_table

_LOAD = "load"
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _with_load(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(_LOAD, StringType())])


def _key(*columns: str) -> Column:
    return F.concat_ws("/", *(F.coalesce(F.col(column).cast("string"), F.lit(_NO_VALUE)) for column in columns))


def _joined(values: Iterable[Any]) -> str:
    return "/".join(_NO_VALUE if value is None else str(value) for value in values)


class VersionedTable:
    """One stored table; ``partition_cols`` are its partition columns, whole numbers such as years and months."""

    def __init__(self, spark: SparkSession, path: str, partition_cols: tuple[str, ...] = ()):
        self.spark, self.path, self.partition_cols = spark, path.rstrip("/"), partition_cols
        self.loads = f"{self.path.removesuffix('.parquet')}.loads"

    def read(self) -> DataFrame:
        """The rows of the latest version, in the columns of the first dataset."""
        first = self.spark.read.parquet(self.path)
        version = self._version()
        if version["replaced"]:
            first = first.where(~_key(*self.partition_cols).isin([_joined(values) for values in version["replaced"]]))
        if not version["live"]:
            return first
        # the schema of the first dataset, so that loads of a few periods have the same types
        loads = self.spark.read.schema(_with_load(first.schema)).parquet(self.loads)
        live = loads.where(_key(_LOAD, *self.partition_cols).isin([_joined(part) for part in version["live"]]))
        return first.unionByName(live.select(first.columns))

    def append(self, rows: DataFrame) -> None:
        """Add rows; existing files stay as they are."""
        self._change(rows, [])

    def replace(self, rows: DataFrame, partitions: list[tuple]) -> None:
        """Make the partitions hold exactly these rows, which must belong to them; the rows may be read from the table."""
        self._change(rows, [list(values) for values in partitions])

    def _change(self, rows: DataFrame, partitions: list[list]) -> None:
        version = self._version()
        load = f"l{uuid.uuid4().hex}"
        written = self._write(rows, load)
        kept = [part for part in version["live"] if part[1:] not in partitions]
        replaced = version["replaced"] + [values for values in partitions if values not in version["replaced"]]
        live = kept + [[load, *values] for values in written]
        left = [part for part in version["live"] if part not in kept]
        own = [[None, *values] for values in replaced if values not in version["replaced"]]
        emptied = [part for part in left + own if part[1:] not in written]
        later = [part for part in left + own if part not in emptied]
        self._publish({"number": version["number"] + 1, "live": live, "replaced": replaced, "unused": later})
        self._clear(version["unused"] + emptied)

    def _write(self, rows: DataFrame, load: str) -> list[list]:
        """Write the rows as a load and give its partitions."""
        folder = f"{self.loads}/{_LOAD}={load}"
        write_table(rows, folder, self.partition_cols)
        if not self.partition_cols:
            return [[]]
        return [list(row) for row in self.spark.read.schema(rows.schema).parquet(folder).select(*self.partition_cols).distinct().collect()]

    def _clear(self, parts: list[list]) -> None:
        """Have Spark overwrite partitions that no version needs with no rows, which removes them from disk."""
        if not self.partition_cols:
            return
        schema = self.spark.read.parquet(self.path).schema if parts else None
        first = [tuple(values) for load, *values in parts if load is None]
        later = [tuple(part) for part in parts if part[0] is not None]
        if first:
            clear_partitions(self.spark, self.path, schema, self.partition_cols, first)
        if later:
            clear_partitions(self.spark, self.loads, _with_load(schema), (_LOAD, *self.partition_cols), later)

    def _hadoop(self, path: str) -> tuple[Any, Any]:
        context = self.spark.sparkContext
        found = context._jvm.org.apache.hadoop.fs.Path(path)
        return found, found.getFileSystem(context._jsc.hadoopConfiguration())

    def _version(self) -> dict:
        """The latest version: live parts as [load, *partition], replaced partitions, and parts for the next change to clear."""
        folder = f"{self.loads}/_versions"
        if not table_exists(self.spark, folder):
            return {"number": 0, "live": [], "replaced": [], "unused": []}
        path, files = self._hadoop(folder)
        latest = max((status.getPath() for status in files.listStatus(path) if status.getPath().getName().endswith(".json")), key=lambda file: file.getName(), default=None)
        if latest is None:
            return {"number": 0, "live": [], "replaced": [], "unused": []}
        stream = files.open(latest)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, version: dict) -> None:
        """Write the version beside the others, then rename it into their order; fails if there is one of its number."""
        context = self.spark.sparkContext
        draft, files = self._hadoop(f"{self.loads}/_versions/{uuid.uuid4().hex}.draft")
        stream = files.create(draft)
        stream.write(json.dumps(version).encode())
        stream.close()
        final, _ = self._hadoop(f"{self.loads}/_versions/{version['number']:08d}.json")
        hadoop = context._jvm.org.apache.hadoop.fs
        no_overwrite = context._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        hadoop.FileContext.getFileContext(files.getUri(), context._jsc.hadoopConfiguration()).rename(draft, final, no_overwrite)
