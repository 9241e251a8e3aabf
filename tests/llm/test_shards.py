"""Counts over all shards of a corpus."""

import time

import numpy as np

from quotaflow.llm import suffix_tree
from quotaflow.llm.shards import Shard, build_shards, total_counts, with_totals
from quotaflow.llm.words import BETWEEN_SPACES


def test_rounded_totals_match_the_keys_and_take_two_bytes_each(spark):
    texts = spark.createDataFrame([(i, f"own{i} shared") for i in range(40)], "doc_id long, text string").repartition(4)
    shards = build_shards(texts, BETWEEN_SPACES)
    totals = total_counts(shards, lambda shard: (shard.vocabulary, np.full(len(shard.vocabulary), 30000)), exact=False)
    found = [np.frombuffer(b"".join(row.totals), np.float16).astype(int).tolist() for row in with_totals(shards, totals).collect()]
    assert len(found) == 4 and sum(map(len, found)) == 44
    # four times 30000 is more than half precision holds
    assert all(sorted(row) == [30000] * (len(row) - 1) + [65504] for row in found)


def test_exact_totals_hold_for_keys_at_the_edges_of_buckets(spark):
    shards = build_shards(spark.createDataFrame([(i, f"own{i}") for i in range(3)], "doc_id long, text string").repartition(3), BETWEEN_SPACES)
    half = 1 << 63
    keys = np.array([0, 1, half - 1, half, half + 1, (1 << 64) - 1], np.uint64)
    totals = total_counts(shards, lambda shard: (keys, np.arange(6) + (1 << 30)))
    found = [np.frombuffer(b"".join(row.totals), np.int64).tolist() for row in with_totals(shards, totals).collect()]
    assert found == [[n * (i + (1 << 30)) for i in range(6)] for n in [len(found)] * len(found)]


def _cpu_seconds(work) -> float:
    """The least of five runs, so that other work on the machine hardly matters."""
    taken = []
    for _ in range(5):
        start = time.process_time()
        work()
        taken.append(time.process_time() - start)
    return min(taken)


def test_counting_runs_takes_about_as_long_as_sorting_them(spark):
    words = np.random.default_rng(1).integers(0, 200_000, 400_000)
    shard = Shard(build_shards(spark.createDataFrame([(1, " ".join(map(str, words)))], "doc_id long, text string"), BETWEEN_SPACES).first().asDict())
    shard.seen = None
    hashes = suffix_tree.Tokens(shard).words
    assert _cpu_seconds(lambda: suffix_tree._run_counts(1)(shard)) < 3 * _cpu_seconds(lambda: np.argsort(hashes))
