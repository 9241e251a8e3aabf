"""Link documents whose sets of word shingles are alike, by token-group matrices.

A document's set holds its distinct runs of five words (its whole text as one
run if it has fewer).  Two documents link if their sets' intersection is at
least ``percent`` of their union.  The join is exact:

1. Every shingle's document count is added up over the corpus.  A document with
   too few shingles that occur elsewhere can link with nothing and is settled.
2. Shingles are ordered from rare to common.  Linked sets must share one of
   their first few shingles, so documents connected by such shingles form
   families, and no link leads out of a family.
3. A family is cut into groups of similar sets.  Each group's matrix column is
   the union of its members' shingles.  How much of a set lies in that union
   bounds its overlap with every member; only groups whose bound suffices are
   opened, and only for members that aren't yet connected with the set.

Families larger than ``BLOCK`` sets are compared in pairs of blocks, one task for
each pair.  Equal sets are compared once.  Documents without words have an
empty set and link with nothing.  Repeated ids are separate documents with the
same id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.graph import connected_components, staged
from quotaflow.llm.shards import ROUNDED_TOTALS, Shard, build_shards, read_shards, total_counts, with_totals
from quotaflow.llm.words import BETWEEN_SPACES, mix

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK = 8192
GROUP = 64
_STRIP = 256

_SETS = "id bigint, n_shingles bigint, set_key bigint, prefix array<bigint>, n_first int, shingles binary"


class ShingleSets:
    """The shingle sets of a shard's texts: text i has hashes[bounds[i]:bounds[i + 1]], in order."""

    def __init__(self, shard: Shard, size: int):
        words, lengths = shard.vocabulary[shard.words], np.diff(shard.bounds)
        text = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(words)) - shard.bounds[text]
        hashes = np.zeros(len(words), np.uint64)
        for k in range(size):
            following = np.where(place + k < lengths[text], np.roll(words, -k), np.uint64(k))
            hashes += mix(following + np.uint64(k)) * np.uint64(2 * k + 1)
        whole = (place + size <= lengths[text]) | (place == 0)
        hashes, text = mix(hashes[whole]), text[whole]
        order = np.argsort(hashes)
        order = order[np.argsort(text[order].astype(np.uint16 if len(lengths) < 1 << 16 else np.int64), kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.sizes = np.bincount(self.text, minlength=len(lengths))
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])

    def keys(self) -> np.ndarray:
        """One hash for each set, the same for equal sets."""
        sums = np.zeros(len(self.sizes), np.uint64)
        filled = self.sizes > 0
        sums[filled] = np.add.reduceat(mix(self.hashes + np.uint64(7)), self.bounds[:-1][filled]) if filled.any() else 0
        return mix(sums + self.sizes.astype(np.uint64))


def _prefix(size: np.ndarray, least: np.ndarray) -> np.ndarray:
    """How many shingles a set of the given size must show if any two sets that overlap in ``least`` shall meet."""
    return size - least + 1


def shingle_sets(texts: DataFrame, id_column: str, column: str, size: int, percent: int) -> DataFrame:
    """Every document's set; shared shingles, from rare to common, only where it can link with others."""
    shards = build_shards(texts, BETWEEN_SPACES, id_column, column)

    def count(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(ShingleSets(shard, size).hashes, return_counts=True)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in read_shards(batches, ROUNDED_TOTALS):
            sets = ShingleSets(shard, size)
            _, places = np.unique(sets.hashes, return_inverse=True)
            frequency = shard.totals[places]
            shared = np.bincount(sets.text, frequency > 1, len(sets.sizes)).astype(np.int64)
            open_ = (100 * shared >= percent * sets.sizes) & (sets.sizes > 0)
            prefixes, firsts, blobs = [], [], []
            # any partner needs percent of the set; one that is no smaller needs more
            reach = _prefix(sets.sizes, -(-percent * sets.sizes // 100)) - (sets.sizes - shared)
            reach_first = _prefix(sets.sizes, -(-2 * percent * sets.sizes // (100 + percent))) - (sets.sizes - shared)
            for i in range(len(sets.sizes)):
                if not open_[i]:
                    prefixes.append(None)
                    firsts.append(None)
                    blobs.append(None)
                    continue
                own = slice(sets.bounds[i], sets.bounds[i + 1])
                hashes, often = sets.hashes[own], frequency[own]
                hashes = hashes[often > 1][np.argsort(often[often > 1], kind="stable")]
                prefixes.append(hashes[: reach[i]].view(np.int64))
                firsts.append(max(0, int(reach_first[i])))
                blobs.append(hashes.tobytes())
            columns = [shard.ids, sets.sizes, sets.keys().view(np.int64), prefixes, firsts, blobs]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=[field.split()[0] for field in _SETS.split(", ")])

    return staged(with_totals(shards, total_counts(shards, count, exact=False)).mapInArrow(describe, _SETS), "shingle-sets")


def _families(sets: DataFrame) -> DataFrame:
    """Sets connected by shingles of their prefixes, as (set_key, family, n_blocks)."""
    tokens = sets.select("set_key", "n_first", F.posexplode("prefix").alias("place", "token"))
    leaders = tokens.groupBy("token").agg(F.min("set_key").alias("leader"), F.max(F.col("place") < F.col("n_first")).alias("first"))
    edges = tokens.join(leaders.where("first"), "token").where("set_key <> leader")
    families = connected_components(edges.select(F.col("set_key").alias("a"), F.col("leader").alias("b")))
    families = staged(families.select(F.col("node").alias("set_key"), F.col("component").alias("family")), "families")
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    return families.join(sizes, "family")


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different sets that connect all sets which links connect."""
    open_ = staged(sets.where("shingles is not null").dropDuplicates(["set_key"]).select("set_key", "n_shingles", "n_first", "prefix", "shingles"), "open-sets")
    placed = open_.select("set_key", "n_shingles", "shingles").join(_families(open_), "set_key")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("set_key"), "n_blocks").cast("int"))
    meetings = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = _open_groups(rows, percent)
        return pd.DataFrame({"a": a, "b": b})

    return meetings.select("family", *pair, "block", "set_key", "n_shingles", "shingles").groupBy("family", "low", "high").applyInPandas(link, "a bigint, b bigint")


def _open_groups(rows: pd.DataFrame, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the sets of one family, or between two of its blocks, that join all that links join."""
    sizes = rows["n_shingles"].to_numpy(np.int64)
    lengths = np.array([len(blob) // 8 for blob in rows["shingles"]], np.int64)
    # sets with few shingles of their own are the likeliest to link, so they come first; then similar sizes meet
    order = np.lexsort((rows["set_key"], sizes, (sizes - lengths) * 8 // np.maximum(sizes, 1)))
    rows, sizes, lengths = rows.iloc[order], sizes[order], lengths[order]
    keys, blocks = rows["set_key"].to_numpy(np.int64), rows["block"].to_numpy()
    _, tokens = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    component = np.arange(len(keys))
    links: list[tuple[int, int]] = []
    two_blocks = blocks.min() != blocks.max()
    column = np.full(tokens.max() + 1, -1)
    for low in range(0, len(keys), GROUP):
        members = np.arange(low, min(low + GROUP, len(keys)))
        union = np.unique(tokens[bounds[low] : bounds[members[-1] + 1]])
        column[union] = np.arange(len(union))
        held = column[tokens] >= 0
        overlap = np.add.reduceat(held.astype(np.int64), bounds[:-1])
        # an overlap of percent of the union of two sets is percent / (100 + percent) of their sizes together
        enough = (100 + percent) * overlap >= percent * (sizes + sizes[members].min())
        enough &= (100 * sizes >= percent * sizes[members].min()) & (100 * sizes[members].max() >= percent * sizes)
        queries = np.flatnonzero(enough[low:]) + low
        matrix = _matrix(members, bounds, tokens, column, len(union))
        for start in range(0, len(queries), _STRIP):
            strip = queries[start : start + _STRIP]
            strip = strip[(component[strip][:, None] != component[members]).any(1)]
            if not len(strip):
                continue
            common = _matrix(strip, bounds, tokens, column, len(union)) @ matrix.T
            linked = (100 + percent) * common.astype(np.int64) >= percent * (sizes[strip][:, None] + sizes[members])
            if two_blocks:
                linked &= blocks[strip][:, None] != blocks[members]
            for x, y in zip(*np.nonzero(linked & (component[strip][:, None] != component[members])), strict=True):
                one, other = component[strip[x]], component[members[y]]
                if one != other:
                    component[component == max(one, other)] = min(one, other)
                    links.append((keys[strip[x]], keys[members[y]]))
        column[union] = -1
    found = np.array(links, np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _matrix(chosen: np.ndarray, bounds: np.ndarray, tokens: np.ndarray, column: np.ndarray, width: int) -> np.ndarray:
    """Which of a group's shingles each chosen set holds."""
    matrix = np.zeros((len(chosen), width), np.float32)
    for row, i in enumerate(chosen):
        at = column[tokens[bounds[i] : bounds[i + 1]]]
        matrix[row, at[at >= 0]] = 1
    return matrix


def link_documents(texts: DataFrame, id_column: str = "doc_id", column: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Each document's set size and the smallest id it reaches through links, as (id, n_shingles, component)."""
    sets = shingle_sets(texts, id_column, column, size, percent)
    components = connected_components(link_sets(sets, percent))
    classes = sets.where("n_shingles > 0").select("set_key", "id").groupBy("set_key").agg(F.min("id").alias("first"))
    classes = classes.join(components.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("smallest"))
    named = classes.join(smallest, "component").select("set_key", "smallest")
    documents = sets.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    return documents.join(named, "set_key", "left").select("id", "n_shingles", F.coalesce("smallest", "id").alias("component"))
