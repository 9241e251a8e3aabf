"""Groups of vectors that point the same way (cosine at or above a threshold).

Vectors are scaled to length 1 and turned to their principal axes, fitted on
all of them.  Equal vectors are compared once, with their number.  The vectors
are cut along the first axis into tiles of about ``TILE`` rows; as close vectors
are close on every axis, a tile meets only the tiles within reach.  Two tiles
are compared by adding up products a few axes at a time, leading axes first.
What the remaining axes can add is at most the product of the two vectors'
remaining lengths: a pair that cannot reach the threshold is out, and a
comparison ends when no pair is left.

The result is exact.  Its work still grows with the square of the number of
different vectors within reach of each other; memory and disk do not.

Vectors only link with vectors of as many components, so each length has axes
and tiles of its own.  Vectors that are null, empty, zero, or hold null or
non-finite components link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.graph import connected_components, staged

THRESHOLD = 0.9
TILE = 4096
#: Longer vectors make smaller tiles.
TILE_BYTES = 32 << 20
#: Vectors of more components keep the axes they have, as the fit takes the square of their number.
FITTED_AXES = 2048
_STRIP = 512
_AXES = 16


def _unit_vectors(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """Usable vectors at length 1, as packed doubles."""
    values = F.col(column).cast("array<double>")
    usable = (F.size(column) > 0) & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(values, lambda x: x != 0)

    def pack(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in columns:
            yield pd.Series([(row / np.abs(row).max() / np.linalg.norm(row / np.abs(row).max())).tobytes() for row in rows], dtype=object)

    return vectors.where(usable).select(F.col(id_column).alias("id"), F.pandas_udf(pack, "binary")(values).alias("unit"))


def _principal_axes(units: DataFrame, size: int) -> np.ndarray:
    """The axes in order of the length they carry, from the sum of outer products of all vectors."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist())).reshape(-1, size)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["at", "value"])

    sums = units.select("unit").mapInArrow(gather, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    moments = np.zeros(size * size)
    moments[sums["at"]] = sums["value"]
    return np.linalg.eigh(moments.reshape(size, size))[1][:, ::-1]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs of unit vectors at or above the threshold, a strip of ``a`` at a time."""
    left_b = np.sqrt(np.maximum(np.cumsum((b * b)[:, ::-1], 1)[:, ::-1], 0))
    for low in range(0, len(a), _STRIP):
        strip = a[low : low + _STRIP]
        left = np.sqrt(np.maximum(np.cumsum((strip * strip)[:, ::-1], 1)[:, ::-1], 0))
        rows, columns = np.arange(len(strip)), np.arange(len(b))
        total = np.zeros((len(strip), len(b)))
        for axis in range(0, a.shape[1], _AXES):
            upto = axis + _AXES
            total += strip[rows, axis:upto] @ b[columns, axis:upto].T
            rest = np.outer(left[rows, upto], left_b[columns, upto]) if upto < a.shape[1] else 0.0
            possible = total + rest >= threshold - 1e-12 * (upto < a.shape[1])
            keep_rows, keep_columns = possible.any(1), possible.any(0)
            if not keep_rows.any():
                break
            rows, columns, total = rows[keep_rows], columns[keep_columns], total[np.ix_(keep_rows, keep_columns)]
        else:
            x, y = np.nonzero(total >= threshold)
            yield rows[x] + low, columns[y]


def link_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """Each vector's number of links and the smallest id it reaches through links, as (id, n_links, component)."""
    units = staged(_unit_vectors(vectors, id_column, column), "unit-vectors")
    everyone = vectors.select(F.col(id_column).alias("id"))
    # a vector alone with its length has nothing to link with
    lengths = units.groupBy(F.octet_length("unit").alias("size")).count().where("count > 1").orderBy("size").collect()
    if not lengths:
        return everyone.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    linked = [_link_units(units.where(F.octet_length("unit") == row["size"]), row["size"] // 8, threshold) for row in lengths]
    linked = reduce(DataFrame.unionAll, linked).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return everyone.join(linked, "id", "left").select("id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component", "id").alias("component"))


def _link_units(units: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links and components of unit vectors of one length, as (id, n_links, component)."""
    axes = units.sparkSession.sparkContext.broadcast(_principal_axes(units, size) if size <= FITTED_AXES else None)

    def turn(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in columns:
            turned = np.frombuffer(b"".join(rows)).reshape(-1, size)
            turned = turned if axes.value is None else turned @ axes.value
            yield pd.DataFrame({"lead": turned[:, 0], "turned": [row.tobytes() for row in turned]})

    different = units.groupBy("unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    turned = different.withColumn("turned", F.pandas_udf(turn, "lead double, turned binary")("unit"))
    turned = staged(turned.select("unit", "id", "copies", "turned.*"), "turned-vectors")
    tiles = max(1, round(turned.count() / max(1, min(TILE, TILE_BYTES // (8 * size)))))
    edges = np.array(turned.approxQuantile("lead", [i / tiles for i in range(1, tiles)], 0.1 / tiles) if tiles > 1 else [])
    # the farthest tile below that a vector of each tile can be close to
    apart = np.sqrt(2 - 2 * threshold) + 1e-9
    reach = np.searchsorted(edges, np.concatenate([[-np.inf], edges]) - apart, "right").tolist()

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        blobs = [rows["id"].to_numpy(np.int64).tobytes(), rows["copies"].to_numpy(np.int64).tobytes(), b"".join(rows["turned"])]
        return pd.DataFrame([[key[0], reach[key[0]], *blobs]], columns=["tile", "reach", "ids", "copies", "rows"])

    def place(lead: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, lead, "right").astype(np.int32))

    schema = "tile int, reach int, ids binary, copies binary, rows binary"
    placed = turned.withColumn("tile", F.pandas_udf(place, "int")("lead"))
    # one tile a file, so that Spark can deal them evenly to the tasks that compare them
    packed = staged(placed.select("tile", "id", "copies", "turned").groupBy("tile").applyInPandas(pack, schema), "vector-tiles", rows_per_file=1)
    others = packed.select(*(F.col(name).alias(f"other_{name}") for name in packed.columns))
    ahead = F.col("tile") >= F.col("other_tile")
    close = F.when(ahead, F.col("other_tile") >= F.col("reach")).otherwise(F.col("tile") >= F.col("other_reach"))
    # each two tiles meet once, in either order, so that all tasks have as much to do
    once = ahead == ((F.col("tile") + F.col("other_tile")) % 2 == 0)
    # every task reads its two shares of the tiles from storage: an exchange would write each tile again for each it meets
    meetings = packed.hint("shuffle_replicate_nl").join(others, close & once).drop("reach", "other_reach")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for meeting in batch.to_pylist():
                yield _links(meeting, size, threshold)

    found = staged(meetings.mapInArrow(compare, "id bigint, n bigint, linked bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.where("linked is not null").select(F.col("id").alias("a"), F.col("linked").alias("b")))
    classes = turned.select("unit", "id", "copies").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
    classes = classes.select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return units.join(classes, "unit").select("id", "n_links", "component")


def _links(meeting: dict, size: int, threshold: float) -> pa.RecordBatch:
    """For two tiles, each vector's number of links to the other tile, and one link that joins it to its group."""
    ids, others = (np.frombuffer(meeting[name], np.int64) for name in ("ids", "other_ids"))
    copies, other_copies = (np.frombuffer(meeting[name], np.int64) for name in ("copies", "other_copies"))
    a, b = (np.frombuffer(meeting[name]).reshape(-1, size) for name in ("rows", "other_rows"))
    same = meeting["tile"] == meeting["other_tile"]
    counts, other_counts = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    joined = []
    group = np.arange(len(a) + len(b))  # groups found so far; links inside one are not reported again
    for x, y in close_pairs(a, b, threshold):
        if same:
            x, y = x[x != y], y[x != y]
        np.add.at(counts, x, other_copies[y])
        if not same:
            np.add.at(other_counts, y, copies[x])
        left, right = x, y if same else y + len(a)
        while True:
            open_ = group[left] != group[right]
            left, right = left[open_], right[open_]
            if not len(left):
                break
            high, low = np.maximum(group[left], group[right]), np.minimum(group[left], group[right])
            _, one = np.unique(high, return_index=True)
            joined.append(np.stack([left[one], right[one]]))
            group[high[one]] = low[one]
            while (group[group] != group).any():
                group = group[group]
    names = np.concatenate([ids, others]) if not same else ids
    pairs = np.concatenate(joined, 1) if joined else np.zeros((2, 0), np.int64)
    x, y = np.flatnonzero(counts), np.flatnonzero(other_counts)
    id_ = np.concatenate([ids[x], others[y], names[pairs[0]]])
    n = np.concatenate([counts[x], other_counts[y], np.zeros(pairs.shape[1], np.int64)])
    linked = pa.array([None] * (len(x) + len(y)) + names[pairs[1]].tolist(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(id_), pa.array(n), linked], names=["id", "n", "linked"])
