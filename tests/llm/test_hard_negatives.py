"""Hard negatives against all scores, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaflow.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows, is_anchor):
    usable = {i: (label, np.floor(256 * np.array(x, np.float32).astype(float)).astype(int)) for i, x, label in rows if x and label is not None and None not in x and np.isfinite(x).all()}
    found = set()
    for anchor, (own, vector) in usable.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-int(vector @ x), i, label) for i, (label, x) in usable.items() if i != anchor and len(x) == len(vector))
        for score, positive, _ in [row for row in ranked if row[2] == own][:5]:
            hard = [(i, -s) for s, i, label in ranked if label != own and -80 * score <= -100 * s <= -100 * score][:5]
            found |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(hard, 1)}
    return found


def mined(spark, rows, every):
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    assert len(found) == len({tuple(row) for row in found})
    return {tuple(row) for row in found}


def random_rows(seed, count, clusters, spread):
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 1, (clusters, 8))
    chosen = draw.integers(0, clusters, count)
    vectors = np.round(centres[chosen] + draw.normal(0, spread, (count, 8)), 1)
    return [(i, vectors[i].tolist(), int(draw.integers(0, 3))) for i in range(count)]


@pytest.mark.parametrize(("clusters", "spread"), [(1, 1.0), (12, 0.1), (40, 0.0)])
def test_equals_all_scores(spark, clusters, spread):
    rows = random_rows(clusters, 400, clusters, spread)
    assert mined(spark, rows, 9) == expected(rows, lambda i: i % 9 == 0)


def test_odd_rows(spark):
    odd = [(900, None, 1), (909, [1.0, 2.0], 0), (918, [2.0, 2.0], 0), (919, [2.0, 2.0], 1), (920, [], 1), (927, [float("nan")] * 8, 1), (936, [None] * 8, 1), (945, [1.0] * 8, None)]
    rows = random_rows(3, 60, 2, 0.2) + odd
    assert mined(spark, rows, 9) == expected(rows, lambda i: i % 9 == 0)
    assert mined(spark, rows + rows, 9) == expected(rows, lambda i: i % 9 == 0)
    assert mined(spark, [], 9) == set()


def test_rows_out_of_reach_are_not_scored():
    """Anchors in tight clusters: a row far from a cluster is scored with the first anchor only."""
    draw = np.random.default_rng(0)
    anchors = np.round(1000 * np.eye(4)[0] + draw.normal(0, 2, (50, 4)))
    rows = np.concatenate([np.round(1000 * np.eye(4)[1] + draw.normal(0, 2, (500, 4))), anchors + 1])
    scored = 0

    class Counted(np.ndarray):
        def __matmul__(self, other):
            nonlocal scored
            scored += self.shape[0] * other.shape[1]
            return np.asarray(self) @ np.asarray(other)

    parents, edges = hard_negatives.spanning_tree(anchors)
    tree = {"ids": np.arange(50), "labels": np.zeros(50, int), "vectors": anchors.view(Counted), "parents": parents, "edges": edges}
    table = {"ids": np.arange(100, 650), "labels": np.ones(550, int), "vectors": rows}
    found = hard_negatives.search(table, tree, np.full((50, 1), 9e5), np.full((50, 1), 2e6), same_label=False)
    assert len(found.ids) == 250 and found.ids.min() >= 600
    assert scored <= 550 + 50 * 50
