"""A probabilistic suffix tree over words, and text probabilities under it.

A context is the last one to ``DEPTH`` words before a token; the end of a text
counts as a word, and also stands before its first.  Every context that occurs at
least ``LEAST`` times has a distribution of the next word: its counts, smoothed by
the distribution of its own suffix, and at the root by add-one.  It becomes a
state of the tree if the two differ enough: their divergence, times how often the
context occurs, must reach ``DIVERGENCE``.  Each token is scored by the longest
suffix of what comes before it that is a state.

All limits are fixed numbers, so the tree grows with the corpus.  It is never in
one place: counts and divergences are added up in buckets of contexts and runs,
and each shard of texts gets those of its own.  Runs are counted by length, since
a run can only go on from a context that occurs often enough.  What a shard has
learned about each of its tokens is kept for every length, so no length is counted
twice, and a worker looks at one length at a time.

Texts that are null or empty are just their end.  Without training texts every
token has probability 1 divided by 1, so all scores are 0.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.graph import staged, staged_by
from quotaflow.llm.shards import Shard, build_shards, pack, read_shards, total_counts, unpack, with_totals
from quotaflow.llm.words import BETWEEN_SPACES

LEAST = 4
DEPTH = 4
DIVERGENCE = 20.0
_SMOOTHING = 5.0
_END = np.uint64(0)
_STEP = np.uint64(0x9E3779B97F4A7C15)

_KEPT = "shard string, counts binary"
_SCORED = "id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


class Tokens:
    """The tokens of a shard: the words of each text, then its end."""

    def __init__(self, shard: Shard):
        lengths = np.diff(shard.bounds)
        self.bounds = shard.bounds + np.arange(len(shard.bounds))
        last = np.zeros(self.bounds[-1], bool)
        last[self.bounds[1:] - 1] = True
        self.first = np.roll(last, 1)
        self.learned = np.repeat(~shard.marks, lengths + 1)
        self.places = np.zeros(len(last), np.int32)
        self.places[~last] = shard.words + 1
        self.distinct = np.append(_END, shard.vocabulary)
        self.words = self.distinct[self.places]
        self.packed = shard.seen or []

    def seen(self, length: int) -> np.ndarray:
        """How often the run of this length that ends at each token occurs in all training texts; 0 where there is none."""
        return self._counts(self.packed[length - 1], length)

    def _counts(self, packed: bytes, length: int) -> np.ndarray:
        counts = unpack(packed, len(self.distinct if length == 1 else self.words), np.int64).astype(np.float64)
        return counts[self.places] if length == 1 else counts

    def longer(self, runs: np.ndarray) -> np.ndarray:
        """The runs of one word more."""
        return np.roll(runs, 1) * _STEP + self.words

    def going_on(self, seen: np.ndarray, length: int) -> np.ndarray:
        """The tokens with a run of one word more than ``length``, as what stands before them occurs often enough."""
        inside = np.roll(seen, 1) >= LEAST
        if length > 1:
            inside &= ~self.first  # only the end itself stands before a text
        return np.flatnonzero(inside)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The tokens with a run of this length, and these runs; the last counts kept must be those of the length before."""
        if length == 1:
            return np.arange(len(self.words)), self.words
        runs = self.words
        for _ in range(length - 1):
            runs = self.longer(runs)
        tokens = self.going_on(self._counts(self.packed[-1], length - 1), length - 1)
        return tokens, runs[tokens]


def _run_counts(length: int) -> Callable[[Shard], tuple[np.ndarray, np.ndarray]]:
    """The distinct runs of a length in a shard, and how often its training texts have them."""

    def count(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        texts = Tokens(shard)
        tokens, runs = texts.runs(length)
        distinct, _ = np.unique(runs, return_counts=True)  # without counts, numpy hashes them, which takes far longer than sorting
        learned = np.sort(runs[texts.learned[tokens]])
        return distinct, np.diff(np.searchsorted(learned, distinct), append=len(learned))

    return count


def _keep_counts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For shards with the totals of their runs of a length: each token's total, or for single words that of each distinct one."""

    def keep(shard: Shard) -> pa.RecordBatch:
        seen = shard.totals
        if length > 1:
            texts = Tokens(shard)
            tokens, runs = texts.runs(length)
            seen = np.zeros(len(texts.words), np.int64)
            seen[tokens] = shard.totals[np.unique(runs, return_inverse=True)[1]]
        return pa.RecordBatch.from_arrays([pa.array([shard.name]), pa.array([pack(seen)], pa.binary())], names=["shard", "counts"])

    return lambda batches: map(keep, read_shards(batches))


class Level(NamedTuple):
    """The tokens with a context of some length, and the distinct contexts.

    For each token: its context's place, how often that occurs, how often the token follows it, and the chance of the
    token after the context and after the context's own suffix.
    """

    tokens: np.ndarray
    contexts: np.ndarray
    places: np.ndarray
    often: np.ndarray
    follows: np.ndarray
    own: np.ndarray
    suffix: np.ndarray


def _levels(texts: Tokens, chance: np.ndarray, lengths: range = range(1, DEPTH + 1)) -> Iterator[Level]:
    """The contexts of these lengths, from the chance of each token without any, which is brought up to date on the way.

    The length comes first in the name of a context, so that names are sorted over all levels.
    """
    runs, seen = texts.words, texts.seen(1)
    for length in range(1, lengths.stop):
        tokens = texts.going_on(seen, length)
        often = np.roll(seen, 1)[tokens]
        seen = texts.seen(length + 1)
        follows, suffix = seen[tokens], chance[tokens]
        own = (follows + _SMOOTHING * suffix) / (often + _SMOOTHING)
        chance[tokens] = own
        if length in lengths:
            names = np.roll(runs, 1)[tokens] // np.uint64(DEPTH) + np.uint64((length - 1) * ((1 << 64) // DEPTH))
            contexts, places = np.unique(names, return_inverse=True)
            yield Level(tokens, contexts, places, often, follows, own, suffix)
        runs = texts.longer(runs)


def _divergences(n_tokens: int, n_words: int, lengths: range) -> Callable[[Shard], tuple[np.ndarray, np.ndarray]]:
    """The distinct contexts of these lengths in a shard, and what its training texts add to the divergence of each."""

    def add(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        texts = Tokens(shard)
        contexts, sums = [], []
        for level in _levels(texts, (texts.seen(1) + 1) / (n_tokens + n_words + 1), lengths):
            # each word after a context adds its part once, spread over its occurrences
            spare = _SMOOTHING / (level.often + _SMOOTHING)
            part = level.often * (level.own * np.log(level.own / level.suffix) - spare * np.log(spare) * level.suffix) / np.maximum(level.follows, 1)
            contexts.append(level.contexts)
            sums.append(np.bincount(level.places, part * texts.learned[level.tokens], len(level.contexts)))
        return np.concatenate(contexts), np.concatenate(sums)

    return add


def _score(n_tokens: int, n_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For shards with all counts and the divergences of their contexts: each text's scores."""

    def score(shard: Shard) -> pa.RecordBatch:
        texts = Tokens(shard)
        known = texts.seen(1)
        base = (known + 1) / (n_tokens + n_words + 1)
        chance, low = base.copy(), 0
        for level in _levels(texts, base.copy()):
            spare = _SMOOTHING / (level.often + _SMOOTHING)
            state = shard.totals[low:][level.places] + level.often * spare * np.log(spare) >= DIVERGENCE
            chance[level.tokens[state]] = level.own[state]
            low += len(level.contexts)
        values = ((known > 0).astype(np.int64), np.log10(base), np.log10(chance))
        sums = [np.add.reduceat(x, texts.bounds[:-1]) for x in values] if len(texts.bounds) > 1 else [[], [], []]
        columns = [shard.ids, shard.marks, np.diff(texts.bounds), *sums]
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=[field.split()[0] for field in _SCORED.split(", ")])

    return lambda batches: map(score, read_shards(batches, np.float32))


def score_texts(texts: DataFrame, held_out: str, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """Learn from the texts that aren't held out, then score all of them.

    Gives (id, held_out, n_tokens, n_known, base_score, score, train_tokens).  ``score`` is the tree's log10 probability
    of the text; ``base_score`` is that of single words with add-one smoothing, with one class for unknown words.
    """
    by_shard = partial(staged_by, "shard")
    shards = build_shards(texts, BETWEEN_SPACES, id_column, column, mark=held_out, stage=by_shard)
    learned = F.filter(F.arrays_zip("sizes", "marks"), lambda text: ~text["marks"])
    n_tokens = shards.select(F.aggregate(learned, F.lit(0).cast("bigint"), lambda total, text: total + text["sizes"] + 1).alias("n")).agg(F.sum("n")).first()[0] or 0
    totals = staged(total_counts(shards, _run_counts(1)), "word-totals")
    n_words = totals.agg(F.sum("known")).first()[0] or 0
    kept = [by_shard(with_totals(shards, totals).mapInArrow(_keep_counts(1), _KEPT), "token-counts")]
    _free_shuffled(texts)

    def informed(kept: list[DataFrame]) -> DataFrame:
        """The shards with counts of their tokens, shortest runs first."""
        names = [f"counts_{number}" for number in range(len(kept))]
        parts = [part.select("shard", F.col("counts").alias(name)) for part, name in zip(kept, names, strict=True)]
        return reduce(lambda known, part: known.join(part, "shard"), parts, shards).withColumn("seen", F.array(*names)).drop(*names)

    for length in range(2, DEPTH + 2):
        before = informed(kept[-1:])
        counted = with_totals(before, _staged_totals(before, _run_counts(length)))
        kept.append(by_shard(counted.mapInArrow(_keep_counts(length), _KEPT), "token-counts"))
        del before, counted
        _free_shuffled(texts)
    everything = informed(kept)
    # short and long contexts one after the other, so that only part of them lies on the disks at once
    halves = (range(1, DEPTH // 2 + 1), range(DEPTH // 2 + 1, DEPTH + 1))
    divergences = reduce(DataFrame.unionAll, [_staged_totals(everything, _divergences(n_tokens, n_words, lengths), np.float32) for lengths in halves])
    return with_totals(everything, divergences).mapInArrow(_score(n_tokens, n_words), _SCORED).withColumn("train_tokens", F.lit(n_tokens).cast("bigint"))


def _staged_totals(shards: DataFrame, keys: Callable[[Shard], tuple[np.ndarray, np.ndarray]], values: type = np.int32) -> DataFrame:
    """The totals of all keys, staged; what was shuffled for them is freed."""
    totals = staged(total_counts(shards, keys, values=values), "run-totals")
    _free_shuffled(shards)
    return totals


def _free_shuffled(table: DataFrame) -> None:
    """Let Spark remove what was shuffled for tables that are written by now, which it does once their plans are collected."""
    gc.collect()
    for _ in range(2):  # some handles are only let go by the first collection
        table.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.3)
