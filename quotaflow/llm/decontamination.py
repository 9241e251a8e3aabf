"""Find passages of test items in training texts through a positional inverted index.

``build_index`` cuts the corpus into segments of whole texts.  A segment is one
row: its texts' ids and word counts, its distinct terms in order, and for each
term the sorted places where it stands.  ``find_passages`` sends the test
items, a bounded block at a time, to every segment.  An item is searched by its
windows of ``size`` consecutive words (one window if it has fewer).  A window
starts from the places of its rarest term in the segment, and the lists of the
other terms, moved by their offset in the window, are intersected rarest first.
With ``slack`` above 0, terms may stand up to that many words off their place
(a proximity match).

Terms are words of letters and digits, with A to Z as a to z.  Null and empty
texts have no words: they stay in the index with 0 words and match nothing;
items without words match nothing.  Repeated ids are kept as separate rows,
told apart by ``segment`` and ``row``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.graph import staged
from quotaflow.llm.words import LETTERS_AND_DIGITS, slices, words_of

WINDOW_WORDS = 10
SEGMENT_BYTES = 8 << 20
#: Characters of test items sent to the segments at once.
ITEM_BLOCK_CHARS = 32 << 20
_CANDIDATES = 1 << 21

_INDEX = "segment string, ids array<bigint>, n_words array<int>, terms binary, counts binary, steps binary"
_FOUND = "segment string, row int, id bigint, item_id bigint, start int, end int, gap int"


def build_index(texts: DataFrame, id_column: str = "doc_id", column: str = "text") -> DataFrame:
    """The index of a corpus, one row for each segment; write it before searching it more than once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, column, SEGMENT_BYTES)):
            hashes, bounds, _ = words_of(batch.column(column), LETTERS_AND_DIGITS)
            order = np.argsort(hashes, kind="stable")
            terms, counts = np.unique(hashes, return_counts=True)
            columns = [[f"{task}-{number}"], [batch.column(id_column)], [np.diff(bounds)]]
            # places are kept as steps from the one before, which compress well
            columns += [[x.tobytes()] for x in (terms, counts.astype(np.int32), np.diff(order, prepend=0).astype(np.int32))]
            types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=_names(_INDEX))

    return texts.select(F.col(id_column).cast("bigint").alias(id_column), F.col(column)).mapInArrow(index, _INDEX)


def store_index(index: DataFrame) -> DataFrame:
    """The index, written once to the shared folder and read from there."""
    return staged(index, "passage-index")


def find_passages(
    index: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text", size: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Where windows of the items occur: one row for each run of overlapping windows of an item in a text.

    ``start`` and ``end`` count words of the text, end exclusive.  ``gap`` is 0 for an exact phrase, else how many
    words the farthest term stands off its place; exact and near runs are separate rows.
    """
    found = []
    for ids, texts in _item_blocks(items.select(F.col(item_id).cast("bigint"), item_text)):
        windows = index.sparkSession.sparkContext.broadcast(_windows(ids, texts, size))
        found.append(index.mapInArrow(lambda batches, windows=windows: _search(batches, windows.value, slack), _FOUND))
    return reduce(DataFrame.unionAll, found) if found else index.sparkSession.createDataFrame([], _FOUND)


def contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """For each indexed text its word count, the words inside exact passages and the items these are from."""
    exact = passages.where("gap = 0")
    hits = exact.select("segment", "row", F.explode(F.sequence("start", F.col("end") - 1)).alias("word"))
    hits = hits.distinct().groupBy("segment", "row").agg(F.count("*").alias("n_hit"))
    items = exact.groupBy("segment", "row").agg(F.collect_set("item_id").alias("items"))
    texts = index.select("segment", F.posexplode(F.arrays_zip("ids", "n_words")).alias("row", "text"))
    return (
        texts.select("segment", "row", F.col("text.ids").alias("id"), F.col("text.n_words").cast("bigint").alias("n_words"))
        .join(hits.join(items, ["segment", "row"]), ["segment", "row"], "left")
        .select("id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"), F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))
    )


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _item_blocks(items: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """The items in blocks of bounded size, so that the driver never holds more than one and its windows."""
    ids, texts, size = [], [], 0
    for key, text in items.toLocalIterator():
        ids.append(key)
        texts.append(text)
        size += len(text or "")
        if size >= ITEM_BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _windows(ids: list[int], texts: list[str], size: int) -> tuple[np.ndarray, np.ma.MaskedArray, np.ndarray]:
    """The item of each window (by place in ids), the window's terms, and the ids; short windows are masked at the end."""
    hashes, bounds, _ = words_of(pa.array(texts, pa.string()), LETTERS_AND_DIGITS)
    lengths = np.diff(bounds)
    per_item = np.where(lengths > 0, np.maximum(lengths - size, 0) + 1, 0)
    item = np.repeat(np.arange(len(ids)), per_item)
    first = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item) + bounds[item]
    at = first[:, None] + np.arange(size)
    outside = at >= bounds[item + 1][:, None]
    terms = hashes[np.where(outside, first[:, None], at)] if len(item) else np.zeros((0, size), np.uint64)
    keys = np.ma.masked_array([key or 0 for key in ids], [key is None for key in ids], np.int64)
    return item, np.ma.masked_array(terms, outside), keys


def _search(batches: Iterator[pa.RecordBatch], windows: tuple, slack: int) -> Iterator[pa.RecordBatch]:
    item, terms, keys = windows
    for batch in batches:
        for segment in (batch.slice(i, 1) for i in range(batch.num_rows)):
            ids, n_words, known, counts, steps = (segment.column(i)[0] for i in range(1, 6))
            bounds = np.concatenate([[0], np.cumsum(n_words.values.to_numpy())])
            known, counts, steps = np.frombuffer(known.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.int32), np.frombuffer(steps.as_py(), np.int32)
            if not len(known) or not len(item):
                continue
            lists = Postings(known, counts, np.cumsum(steps, dtype=np.int64), bounds)
            window, start, gap = lists.match(terms, slack)
            row = np.searchsorted(bounds, start, "right") - 1
            runs = _runs(row, item[window], start - bounds[row], (~np.ma.getmaskarray(terms)).sum(1)[window], gap)
            row, found, start, end, gap = runs
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([segment.column(0)[0].as_py()] * len(row), pa.string()),
                    pa.array(row, pa.int32()),
                    ids.values.take(pa.array(row)),
                    pa.array(keys.data[found], pa.int64(), mask=np.ma.getmaskarray(keys)[found]),
                    *(pa.array(x, pa.int32()) for x in (start, end, gap)),
                ],
                names=_names(_FOUND),
            )


class Postings:
    """The sorted places of each term of one segment."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, places: np.ndarray, bounds: np.ndarray):
        self.terms, self.counts, self.places, self.bounds = terms, counts.astype(np.int64), places, bounds
        self.heads = np.cumsum(self.counts) - self.counts
        self.total = len(places)
        # one sorted list for all terms: a term's places are shifted past those of the terms before it
        self.keys = np.repeat(np.arange(len(terms)) * (2 * self.total), counts) + places

    def match(self, windows: np.ma.MaskedArray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, first word and largest gap of every match; matches stay inside one text."""
        absent = np.ma.getmaskarray(windows)
        term = np.minimum(np.searchsorted(self.terms, windows.data), len(self.terms) - 1)
        usable = np.flatnonzero(((self.terms[term] == windows.data) | absent).all(1))
        term, absent = term[usable], absent[usable]
        rarest = np.argsort(np.where(absent, self.total + 1, self.counts[term]), axis=1, kind="stable")
        lengths = (~absent).sum(1)
        seeds = np.cumsum(self.counts[term[np.arange(len(usable)), rarest[:, 0]]]) if len(usable) else np.zeros(0, np.int64)
        found, low = [], 0
        while low < len(usable):
            high = max(low + 1, int(np.searchsorted(seeds, (seeds[low - 1] if low else 0) + _CANDIDATES, "right")))
            found.append(self._intersect(usable[low:high], term[low:high], rarest[low:high], lengths[low:high], slack))
            low = high
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3

    def _intersect(self, window, term, rarest, lengths, slack):
        own = np.arange(len(window))
        seed = term[own, rarest[:, 0]]
        count = self.counts[seed]
        own = np.repeat(own, count)
        place = self.places[np.repeat(self.heads[seed] - np.cumsum(count) + count, count) + np.arange(len(own))]
        start = place - rarest[own, 0]
        gap = np.zeros(len(own), np.int64)
        text = np.searchsorted(self.bounds, place, "right") - 1
        keep = (start >= self.bounds[text]) & (start + lengths[own] <= self.bounds[text + 1])
        for k in range(1, rarest.shape[1]):
            own, start, gap = own[keep], start[keep], gap[keep]
            wanted = term[own, rarest[own, k]] * (2 * self.total) + start + rarest[own, k]
            at = np.searchsorted(self.keys, wanted)
            off = np.minimum(np.abs(self.keys[np.minimum(at, self.total - 1)] - wanted), np.abs(self.keys[np.maximum(at - 1, 0)] - wanted))
            off[lengths[own] <= k] = 0
            gap = np.maximum(gap, off)
            keep = gap <= slack
        return window[own[keep]], start[keep], gap[keep]


def _runs(row, item, start, length, gap):
    """Join overlapping windows of an item in a text; exact and near ones apart."""
    near = gap > 0
    order = np.lexsort((start, near, item, row))
    row, item, near, start, gap, end = row[order], item[order], near[order], start[order], gap[order], (start + length)[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (near[1:] != near[:-1]) | (start[1:] > end[:-1])
    heads = np.flatnonzero(new)
    if not len(heads):
        return row, item, start, end, gap
    return row[heads], item[heads], start[heads], np.maximum.reduceat(end, heads), np.maximum.reduceat(gap, heads)
