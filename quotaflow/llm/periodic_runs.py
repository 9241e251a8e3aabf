"""Stretches of words that repeat with a period, found by recompression.

A run is a stretch of consecutive words in which words ``period`` apart are
identical, for its smallest such period, that can't go on to either side.  Only
runs of at least ``LEAST_PERIODS`` periods and ``LEAST_WORDS`` words are of interest.

The words of some whole texts are compressed level by level: first each stretch of
one symbol becomes a block, then neighbours of two kinds, drawn anew for each
level, become a pair.  Equal stretches are compressed alike but for their ends, so
the levels form a grammar that tells how far two places agree: while both places
are at the start of a node, go up and compare nodes; where nodes differ, go down.
This takes a few steps for each level, and a block is one step however long it is.

A run of period p with four periods holds a stretch of 3p places whose words agree
with those p later.  So for each p it is enough to look at every 3p-th place, which
is a harmonic sum over all p, and to ask the grammar how far the agreement goes
both ways where the two words are equal.

Texts are independent of each other; a symbol that occurs once stands between them.
A worker needs about 200 bytes for each word of its texts, of which it takes about
``_GROUP_BYTES`` at a time, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.words import BETWEEN_SPACES, mix, slices, text_bytes, words_of

LEAST_WORDS = 6
LEAST_PERIODS = 4
_GROUP_BYTES = 1 << 20
_CANDIDATES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level(NamedTuple):
    """One level of the grammar, seen in one direction.

    ``ahead`` counts the equal symbols from a node on, ``opens`` tells whether a node is the first of its parent,
    ``parent`` gives its parent on the next level and ``first`` its own first node on the level below.
    """

    symbols: np.ndarray
    ahead: np.ndarray
    opens: np.ndarray
    parent: np.ndarray
    first: np.ndarray


def _group(symbols: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Which symbols open a node of the next level, and the symbols of these nodes: blocks on even levels, else pairs."""
    if number % 2 == 0:
        opens = np.append(True, symbols[1:] != symbols[:-1])
        heads = np.flatnonzero(opens)
        sizes = np.diff(heads, append=len(symbols)).astype(np.uint64)
        return opens, np.where(sizes > 1, mix(symbols[heads] + sizes * _STEP), symbols[heads])
    left = mix(symbols + np.uint64(number)) & np.uint64(1) == 0
    joined = np.append(left[:-1] & ~left[1:], False)
    opens = np.append(True, ~joined[:-1])
    heads = np.flatnonzero(opens)
    following = symbols[np.minimum(heads + 1, len(symbols) - 1)]
    return opens, np.where(joined[heads], mix(mix(symbols[heads]) + following * _STEP), symbols[heads])


def compress(symbols: np.ndarray, least: int) -> list[Level]:
    """The levels of the grammar of a sequence, up to one of at most ``least`` nodes."""
    levels, first = [], np.zeros(0, np.int32)
    while True:
        opens, above = _group(symbols, len(levels))
        heads = np.flatnonzero(opens).astype(np.int32)
        parent = np.cumsum(opens, dtype=np.int32) - 1
        ahead = np.append(heads[1:], len(symbols))[parent] - np.arange(len(symbols), dtype=np.int32) if len(levels) % 2 == 0 else np.ones(len(symbols), np.int32)
        levels.append(Level(symbols, ahead, opens, parent, first))
        if len(symbols) <= least:
            return levels
        symbols, first = above, heads


def mirrored(levels: list[Level]) -> list[Level]:
    """The same grammar, read from the end."""
    turned, first = [], levels[0].first
    for number, level in enumerate(levels):
        if number:
            below = len(levels[number - 1].symbols)
            first = (below - np.append(level.first[1:], below))[::-1]
        closes = np.append(level.opens[1:], True)
        behind = np.arange(1, len(level.symbols) + 1, dtype=np.int32) - np.flatnonzero(level.opens).astype(np.int32)[level.parent]
        ahead = behind[::-1] if number % 2 == 0 else level.ahead
        turned.append(Level(level.symbols[::-1], ahead, closes[::-1], (level.parent[-1] - level.parent)[::-1], first))
    return turned


def agreement(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each two different places, how many symbols from there on are the same.

    The sequence has to end in a symbol that occurs nowhere else.
    """
    origin, query = x, np.arange(len(x))
    apart = []
    for number, level in enumerate(levels):
        while True:
            same = level.symbols[x] == level.symbols[y]
            inside = same & ~(level.opens[x] & level.opens[y]) if number + 1 < len(levels) else same
            if not inside.any():
                break
            step = np.where(inside, np.minimum(level.ahead[x], level.ahead[y]), 0)
            x, y = x + step, y + step
        apart.append((query[~same], x[~same], y[~same]))
        query, x, y = query[same], level.parent[x[same]], level.parent[y[same]]
    found = np.empty(len(origin), np.int64)
    query, x, y = apart[-1]
    for number in range(len(levels) - 1, -1, -1):
        level = levels[number]
        while True:
            same = level.symbols[x] == level.symbols[y]
            if not same.any():
                break
            step = np.where(same, np.minimum(level.ahead[x], level.ahead[y]), 0)
            x, y = x + step, y + step
        if number:
            x, y = level.first[x], level.first[y]
            query, x, y = (np.concatenate(both) for both in zip((query, x, y), apart[number - 1], strict=True))
    found[query] = x - origin[query]
    return found


def _grid(size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, some at a time: every multiple of 3p for each period p that fits into the longest text."""
    low, most = 1, longest // LEAST_PERIODS
    while low <= most:
        high = min(most + 1, low + max(1, _CANDIDATES * 3 * low // size))
        periods = np.arange(low, high)
        steps = (LEAST_PERIODS - 1) * periods
        counts = np.maximum(size - periods - 1, 0) // steps + 1
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        yield number * np.repeat(steps, counts), np.repeat(periods, counts)
        low = high


def runs_of(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The runs of many texts as rows (start among all words, length, period), by start, then period.

    Text i has the symbols ``symbols[bounds[i]:bounds[i + 1]]``.
    """
    texts = len(bounds) - 1
    longest = int(np.diff(bounds).max(initial=0))
    if longest < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    # word w of text t stands at w + t + 1, between symbols that occur once
    line = np.empty(len(symbols) + texts + 1, np.uint64)
    between = bounds + np.arange(texts + 1)
    line[between] = mix(np.arange(texts + 1, dtype=np.uint64) + (np.uint64(1) << np.uint64(63)))
    words = np.ones(len(line), bool)
    words[between] = False
    line[words] = symbols
    levels = compress(line, 2 * texts + 1)
    backward = mirrored(levels)
    found = [np.zeros((0, 3), np.int64)]
    for places, periods in _grid(len(line), longest):
        equal = line[places] == line[places + periods]
        places, periods = places[equal], periods[equal]
        ends = places + periods + agreement(levels, places, places + periods)
        turned = len(line) - 1 - places
        starts = places + 1 - agreement(backward, turned - periods, turned)
        long_enough = ends - starts >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
        found.append(np.unique(np.stack([starts, ends, periods], 1)[long_enough], axis=0))
    runs = np.concatenate(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    # of the periods of a stretch, the smallest counts; the others are its multiples
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))] if len(runs) else runs
    starts = runs[:, 0] - np.searchsorted(between, runs[:, 0])
    runs = np.stack([starts, runs[:, 1] - runs[:, 0], runs[:, 2]], 1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without repeats of a run's first period, joined by single spaces."""
    data, ends = text_bytes(texts)
    words = words_of(texts, BETWEEN_SPACES, fold_case=False)
    runs = runs_of(words.hashes, words.bounds)
    n_words = len(words.hashes)
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    inside = BETWEEN_SPACES[data]
    sizes = np.add.reduceat(inside, words.starts, dtype=np.int64) if n_words else np.zeros(0, np.int64)
    chosen = np.zeros(len(data), bool)
    chosen[inside] = np.repeat(kept, sizes)
    # a kept word before another kept one of its text takes the white space after it along, as one space
    number = np.flatnonzero(kept)
    holder = np.searchsorted(words.bounds, number, "right")
    spaces = (words.starts + sizes)[number[:-1][holder[1:] == holder[:-1]]]
    chosen[spaces] = True
    joined = data.copy()
    joined[spaces] = 0x20
    lengths = np.concatenate([[0], np.cumsum([np.count_nonzero(chosen[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)])]).astype(np.int64)
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(lengths), pa.py_buffer(joined[chosen])])
    holder = np.searchsorted(words.bounds, runs[:, 0], "right") - 1
    offsets = np.searchsorted(holder, np.arange(len(texts) + 1)).astype(np.int32)
    columns = [pa.array(values, pa.int64()) for values in (runs[:, 0] - words.bounds[holder], runs[:, 1], runs[:, 2])]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(RUN_TYPE))), collapsed


def collapse_runs(texts: DataFrame, column: str = "text", into: str = "repeats") -> DataFrame:
    """Add a struct of each text's periodic runs and of the text without their repeats; all other columns stay.

    ``runs`` lists (start, length, period) by start, then period; starts count words from 0.  ``collapsed`` has the words
    outside runs and the first period of each run, joined by single spaces.  Words are what stands between white space, in
    their own letter case.  Null texts count as empty: no runs, an empty text.
    """

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in columns:
            batch = pa.RecordBatch.from_arrays([values], names=["text"])
            parts = [_collapse(part.column("text")) for part in slices([batch], "text", _GROUP_BYTES)] or [_collapse(values)]
            runs, collapsed = (pa.concat_arrays(column) for column in zip(*parts, strict=True))
            yield pa.StructArray.from_arrays([runs, collapsed.cast(pa.string())], names=["runs", "collapsed"])

    return texts.withColumn(into, F.arrow_udf(work, "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")(F.col(column)))
