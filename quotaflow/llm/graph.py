"""Connected components of large graphs, and tables staged between steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.session import run_dir


def staged(table: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """The table, written once to the shared folder and read from there, so that lost executors cost no earlier step.

    ``rows_per_file`` limits the rows of each file, for tables of few but large rows.
    """
    path = run_dir(table.sparkSession, job)
    table.write.option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def staged_by(key: str, table: DataFrame, job: str) -> DataFrame:
    """The table, staged in buckets of ``key``: joins by it then read these rows where they are, instead of shuffling them.

    There are as many buckets as shuffle partitions.  The catalog knows the table only until it has been opened.
    """
    spark, name = table.sparkSession, f"quotaflow_staged_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.write.option("compression", "zstd").option("path", run_dir(spark, job)).format("parquet").bucketBy(buckets, key).saveAsTable(name)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b), as (node, component): the smallest node it reaches.

    In each round every node joins its smallest neighbour, and the edges that then still lead from one node to another
    are kept for the next round.  At least every second node with an edge disappears over two rounds.  A node with very
    many edges is met as partial minima and in joins with one row for each node, which Spark can split.
    """
    edges = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    joined = []
    while not edges.isEmpty():
        both = edges.unionAll(edges.select("b", "a"))
        parents = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("parent")), "parents")
        joined.append(parents)
        for side in ("a", "b"):
            edges = edges.join(parents.withColumnRenamed("node", side), side).drop(side).withColumnRenamed("parent", side)
        edges = staged(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = joined[0].withColumnRenamed("parent", "component")
    for parents in joined[1:]:
        later = parents.select(F.col("node").alias("component"), "parent")
        found = found.join(later, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
    return found
