"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Scores are inner products of whole numbers (components times ``SCALE``, rounded
down), so they are exact and ties are real.  An anchor's positives are its best
``COUNT`` other rows of the same label.  For each positive, the best ``COUNT`` rows of
other labels are returned that score at least ``LEAST_PERCENT`` per cent as much as
the positive, and no more.  Higher scores come first, equal ones by id.

All rows are packed into tiles.  The anchors are packed into groups, and those of a
group are joined to spanning trees by their shortest distances.  Where a row's score
with an anchor is known, its score with a child of that anchor can differ by no more
than the length of the edge times that of the row.  Only rows whose bounds reach into
the window of scores that the child looks for are scored again; others hand their
bounds down.  A window narrows as soon as it has enough rows.

A tile meets each group once in each of two passes, first for positives, then for
negatives.  Both are of bounded size, and what a meeting returns is bounded by the
anchors.  The number of meetings grows with the number of anchors times that of rows.
How many rows are scored again depends on how close the anchors are to each other:
few if they form clusters, nearly all if they point anywhere.

Rows with a null label, a null or empty vector, or a null or non-finite component take
no part, and neither do those too long for exact scores (a length of 2**26 or more, as
whole numbers).  Vectors of different sizes don't meet.  Of rows that repeat an id with
vectors of one size, the one of the smallest label, then vector, counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotaflow.llm.graph import staged

SCALE = 256
COUNT = 5
LEAST_PERCENT = 80
_TILE_BYTES = 8 << 20
_TREE = 512
_STRIP = 4096

_TILE = "size int, tile int, ids binary, labels binary, vectors binary, anchors binary"
_GROUP = "size int, group int, ids binary, labels binary, vectors binary, parents binary, edges binary"


def whole_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, anchor, vector) as (size, id, label, anchor, packed whole numbers), without those that take no part."""
    for batch in batches:
        vectors = batch.column("vector").cast(pa.list_(pa.float64()))
        sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        whole = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        with np.errstate(over="ignore", invalid="ignore"):
            squares = np.where(np.isfinite(whole), whole * whole, np.inf)
        ends = np.cumsum(sizes)
        good = [size > 0 and squares[end - size : end].sum() < 2.0**52 for size, end in zip(sizes.tolist(), ends.tolist(), strict=True)]
        packed = [whole[end - size : end].astype(np.int32).tobytes() for size, end, fine in zip(sizes.tolist(), ends.tolist(), good, strict=True) if fine]
        rest = batch.select(["id", "label", "anchor"]).filter(pa.array(good, pa.bool_()))
        yield pa.RecordBatch.from_arrays([pa.array(sizes[np.array(good, bool)], pa.int32()), *rest.columns, pa.array(packed, pa.binary())], names=["size", "id", "label", "anchor", "vector"])


def _pack_tile(key: tuple, rows: pa.Table) -> pa.Table:
    rows = rows.take(pc.sort_indices(rows, sort_keys=[(name, "ascending") for name in ("id", "label", "vector")]))
    ids = rows["id"].to_numpy()
    first = np.append(True, ids[1:] != ids[:-1])
    rows = rows.filter(pa.array(first))
    anchors = pc.fill_null(rows["anchor"], False).to_numpy()
    blobs = [ids[first].tobytes(), rows["label"].to_numpy().tobytes(), b"".join(rows["vector"].to_pylist()), anchors.astype(bool).tobytes()]
    return pa.table([pa.array([x.as_py()], pa.int32()) for x in key] + [pa.array([x], pa.binary()) for x in blobs], names=["size", "tile", "ids", "labels", "vectors", "anchors"])


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's parent (-1 for the first) and the distance to it, in the tree of least total distance."""
    squares = (vectors * vectors).sum(1)
    apart = squares[:, None] + squares - 2 * vectors @ vectors.T
    parents = np.zeros(len(vectors), np.int32)
    parents[0] = -1
    nearest = apart[0].copy()
    edges = np.zeros(len(vectors))
    outside = np.ones(len(vectors), bool)
    outside[0] = False
    for _ in range(len(vectors) - 1):
        joined = int(np.argmin(np.where(outside, nearest, np.inf)))
        outside[joined] = False
        edges[joined] = np.sqrt(nearest[joined])
        closer = outside & (apart[joined] < nearest)
        nearest[closer] = apart[joined][closer]
        parents[closer] = joined
    return parents, edges


def _pack_group(key: tuple, parts: pa.Table) -> pa.Table:
    """The anchors of some tiles, by label so that trees have short edges, with the trees of each ``_TREE`` of them."""
    size = key[0].as_py()
    chosen = np.concatenate([np.frombuffer(blob, bool) for blob in parts["anchors"].to_pylist()])
    ids, labels = (np.concatenate([np.frombuffer(blob, np.int64) for blob in parts[name].to_pylist()])[chosen] for name in ("ids", "labels"))
    vectors = np.concatenate([np.frombuffer(blob, np.int32).reshape(-1, size) for blob in parts["vectors"].to_pylist()])[chosen]
    order = np.lexsort((ids, labels))
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    trees = [spanning_tree(vectors[low : low + _TREE].astype(np.float64)) for low in range(0, len(ids), _TREE)]
    parents, edges = (b"".join(part.tobytes() for part in side) for side in zip(*trees, strict=True)) if trees else (b"", b"")
    blobs = [ids.tobytes(), labels.tobytes(), vectors.tobytes(), parents, edges]
    return pa.table([pa.array([x.as_py()], pa.int32()) for x in key] + [pa.array([x], pa.binary()) for x in blobs], names=["size", "group", "ids", "labels", "vectors", "parents", "edges"])


class Found(NamedTuple):
    """Rows found for windows: window number, row id and score."""

    windows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def best(self) -> tuple[Found, np.ndarray]:
        """The first ``COUNT`` rows of each window, and the places of the last of them in full windows."""
        order = np.lexsort((self.ids, -self.scores, self.windows))
        windows = self.windows[order]
        rank = np.arange(len(order)) - np.searchsorted(windows, windows)
        kept = Found(*(values[order[rank < COUNT]] for values in self))
        return kept, np.flatnonzero(rank[rank < COUNT] == COUNT - 1)


def search(rows: dict, anchors: dict, low: np.ndarray, high: np.ndarray, same_label: bool) -> Found:
    """The best rows of a tile for each window of each anchor of one tree, by the bounds along the tree.

    ``rows`` and ``anchors`` hold ids, labels and vectors, ``anchors`` also parents and edges.  Anchor i has the windows
    ``low[i], high[i]``, numbered from ``i * len(low[i])``; one whose low end is above its high end finds nothing.
    """
    per_anchor = low.shape[1]
    low = low.copy()
    parents = anchors["parents"]
    levels = [np.flatnonzero(parents < 0)]
    while len(below := np.flatnonzero(np.isin(parents, levels[-1]))):
        levels.append(below)
    best = Found(*(np.zeros(0, kind) for kind in (np.int64, np.int64, np.float64)))
    for start in range(0, len(rows["ids"]), _STRIP):
        ids, labels, vectors = (rows[name][start : start + _STRIP] for name in ("ids", "labels", "vectors"))
        lengths = np.sqrt((vectors * vectors).sum(1))
        least, most = (np.full((len(low), len(ids)), end) for end in (-np.inf, np.inf))
        found = [best]
        for nodes in levels:
            if parents[nodes[0]] >= 0:
                # one more than the bound, which is more than rounding can add
                reach = np.outer(anchors["edges"][nodes], lengths) * (1 + 1e-9) + 1
                least[nodes], most[nodes] = least[parents[nodes]] - reach, most[parents[nodes]] + reach
            open_ = low[nodes] <= high[nodes]
            lowest = np.where(open_, low[nodes], np.inf).min(1)[:, None]
            highest = np.where(open_, high[nodes], -np.inf).max(1)[:, None]
            possible = (most[nodes] >= lowest) & (least[nodes] <= highest)
            again = np.flatnonzero(possible.any(0))
            if not len(again):
                continue
            scores = anchors["vectors"][nodes] @ vectors[again].T
            least[np.ix_(nodes, again)] = most[np.ix_(nodes, again)] = scores
            wanted = (scores >= lowest) & (scores <= highest) & ((anchors["labels"][nodes][:, None] == labels[again]) == same_label)
            x, y = np.nonzero(wanted)
            node, row, score = nodes[x], again[y], scores[x, y]
            other = ids[row] != anchors["ids"][node]
            node, row, score = node[other], row[other], score[other]
            for window in range(per_anchor):
                inside = (score >= low[node, window]) & (score <= high[node, window])
                found.append(Found(node[inside] * per_anchor + window, ids[row[inside]], score[inside]))
        best, last = Found(*(np.concatenate(values) for values in zip(*found, strict=True))).best()
        low[np.divmod(best.windows[last], per_anchor)] = best.scores[last]
    return best


def _meetings(batches: Iterator[pa.RecordBatch], negatives: bool) -> Iterator[pa.RecordBatch]:
    """The best positives of each anchor of a group in a tile, or the best negatives for each known positive."""
    for batch in batches:
        for meeting in batch.to_pylist():
            size = meeting["size"]
            rows = {"ids": np.frombuffer(meeting["ids"], np.int64), "labels": np.frombuffer(meeting["labels"], np.int64)}
            rows["vectors"] = np.frombuffer(meeting["vectors"], np.int32).reshape(-1, size).astype(np.float64)
            anchors = {name: np.frombuffer(meeting[f"anchor_{name}"], kind) for name, kind in _ANCHOR_KINDS.items()}
            anchors["vectors"] = anchors["vectors"].reshape(-1, size).astype(np.float64)
            count = len(anchors["ids"])
            per_anchor = COUNT if negatives else 1
            low, high = np.full(count * per_anchor, -np.inf), np.full(count * per_anchor, np.inf)
            partners, partner_scores = np.zeros((2, count * per_anchor), np.int64)
            if negatives:
                known = np.frombuffer(meeting["known"], np.int64).reshape(-1, 3)
                partners[known[:, 0]], partner_scores[known[:, 0]] = known[:, 1], known[:, 2]
                low[:], high[:] = np.inf, -np.inf
                low[known[:, 0]], high[known[:, 0]] = -(-LEAST_PERCENT * known[:, 2] // 100), known[:, 2]
            low, high = low.reshape(-1, per_anchor), high.reshape(-1, per_anchor)
            for start in range(0, count, _TREE):
                tree = {name: values[start : start + _TREE] for name, values in anchors.items()}
                found = search(rows, tree, low[start : start + _TREE], high[start : start + _TREE], not negatives)
                windows = found.windows + start * per_anchor
                places = windows // per_anchor
                columns = [np.full(len(places), size), np.full(len(places), meeting["group"]), places, anchors["ids"][places]]
                columns += [partners[windows], partner_scores[windows]] if negatives else []
                columns += [found.ids, found.scores.astype(np.int64)]
                names = (_NEGATIVES if negatives else _POSITIVES).replace(" bigint", "").split(", ")
                yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns], names=names)


_ANCHOR_KINDS = {"ids": np.int64, "vectors": np.int32, "labels": np.int64, "parents": np.int32, "edges": np.float64}
_POSITIVES = "size bigint, group bigint, place bigint, anchor bigint, positive bigint, positive_score bigint"
_NEGATIVES = f"{_POSITIVES}, negative bigint, negative_score bigint"


def _pack_known(key: tuple, rows: pa.Table) -> pa.Table:
    known = np.stack([rows[name].to_numpy() for name in ("window", "positive", "positive_score")], 1)
    return pa.table([pa.array([x.as_py()], pa.int32()) for x in key] + [pa.array([known.astype(np.int64).tobytes()], pa.binary())], names=["size", "group", "known"])


def _first_rows(found: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The first ``COUNT`` rows for each key, ranked from 1; Spark drops later ones before it shuffles."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{name}_score"), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COUNT)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, id_column: str = "vec_id", column: str = "embedding", label: str = "label") -> DataFrame:
    """For each row that ``anchor`` is true for and each of its positives, the best negatives.

    Gives (anchor, positive, rank, negative, positive_score, negative_score) with ranks from 1.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), anchor.alias("anchor"), F.col(column).alias("vector"), F.col(label).isNotNull().alias("labelled"))
    rows = rows.where("labelled and vector is not null").drop("labelled")
    sizes = rows.agg(F.sum(F.size("vector")).alias("rows"), F.sum(F.when(F.col("anchor"), F.size("vector"))).alias("anchors")).first()
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tiles = max(partitions, -(-4 * (sizes["rows"] or 0) // _TILE_BYTES))
    n_groups = max(1, -(-4 * (sizes["anchors"] or 0) // _TILE_BYTES))

    packed = rows.mapInArrow(whole_vectors, "size int, id bigint, label bigint, anchor boolean, vector binary")
    packed = packed.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(n_tiles)).cast("int"))
    tiles = staged(packed.groupBy("size", "tile").applyInArrow(_pack_tile, _TILE), "vector-tiles")
    groups = tiles.withColumn("group", F.col("tile") % n_groups).groupBy("size", "group").applyInArrow(_pack_group, _GROUP)
    names = [F.col(name).alias(f"anchor_{name}") for name in _ANCHOR_KINDS]
    groups = staged(groups.select("size", "group", *names), "anchor-groups")
    parts = tiles.drop("anchors").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))

    def meet(groups: DataFrame, negatives: bool) -> DataFrame:
        # one meeting for each task: a few of them in one Arrow batch would be enough to fill a worker's memory
        meetings = parts.join(groups, ["size", "group"]).repartition(n_tiles * n_groups)
        return meetings.mapInArrow(lambda batches: _meetings(batches, negatives), _NEGATIVES if negatives else _POSITIVES)

    positives = _first_rows(meet(groups, negatives=False), ["size", "group", "place", "anchor"], "positive")
    windows = positives.select(F.col("size").cast("int"), F.col("group").cast("int"), (F.col("place") * COUNT + F.col("rank") - 1).alias("window"), "positive", "positive_score")
    known = staged(windows.groupBy("size", "group").applyInArrow(_pack_known, "size int, group int, known binary"), "anchor-positives")
    negatives = _first_rows(meet(groups.join(known, ["size", "group"]), negatives=True), ["size", "anchor", "positive"], "negative")
    return negatives.select("anchor", "positive", "rank", "negative", "positive_score", "negative_score")
