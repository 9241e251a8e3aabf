"""Texts as shards of word numbers, and counts over all shards.

A shard is one row that holds some whole texts: its distinct words (as hashes,
frequent ones first) and, for each text, its words as places among them.  Work on a shard
runs in numpy.

Totals over the corpus, such as how often each word or word group occurs, need
all shards.  A shard asks for the totals of its distinct keys once each, with
its own counts, so a key that is everywhere costs one entry for each shard.
Keys are dealt to buckets by range; each bucket adds up and answers every
shard in the order in which it asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.graph import staged
from quotaflow.llm.words import slices, words_of

SHARD_BYTES = 5 << 20
EXACT_TOTALS, ROUNDED_TOTALS = np.int64, np.float16
_SCHEMA = "shard string, ids array<bigint>, marks array<boolean>, sizes array<int>, vocabulary binary, words binary"


class Shard:
    """Some texts: text i has the words ``words[bounds[i]:bounds[i + 1]]``, which are places in ``vocabulary``."""

    def __init__(self, row: dict):
        self.name, self.ids, self.marks = row["shard"], row["ids"], np.array(row["marks"], bool)
        self.bounds = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
        by_frequency = np.frombuffer(row["vocabulary"], np.uint64)
        order = np.argsort(by_frequency)
        self.vocabulary = by_frequency[order]
        places = np.empty(len(order), np.int32)
        places[order] = np.arange(len(order), dtype=np.int32)
        self.words = places[unpack(row["words"], int(self.bounds[-1]), np.uint32)]


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The bytes of whole numbers, first bytes first: these compress far better than the numbers as they are."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)


def _from_planes(planes: np.ndarray, kind: type) -> np.ndarray:
    numbers = np.zeros(planes.shape[1], kind)
    places = numbers.view(np.uint8).reshape(-1, numbers.itemsize)
    for at, plane in enumerate(planes):
        if plane.any():  # the high bytes are mostly 0
            places[:, at] = plane
    return numbers


def pack(numbers: np.ndarray) -> bytes:
    """Small whole numbers compressed, which takes far less space than Spark's own compression of them."""
    return pa.compress(_planes(numbers), "zstd", asbytes=True)


def unpack(packed: bytes, count: int, kind: type) -> np.ndarray:
    """So many numbers of the kind that was packed."""
    size = np.dtype(kind).itemsize
    return _from_planes(np.frombuffer(pa.decompress(packed, size * count, "zstd", asbytes=True), np.uint8).reshape(size, -1), kind)


def _pack_sorted(numbers: np.ndarray) -> bytes:
    """Rising numbers as their differences, first bytes first: these are mostly 0, which Spark's compression needs no space for."""
    return _planes(np.diff(numbers, prepend=numbers.dtype.type(0))).tobytes()


def _unpack_sorted(packed: bytes, kind: np.dtype) -> np.ndarray:
    return np.cumsum(_from_planes(np.frombuffer(packed, np.uint8).reshape(kind.itemsize, -1), kind), dtype=kind)


def build_shards(texts: DataFrame, word_bytes: np.ndarray, id_column: str = "doc_id", column: str = "text", mark: str | None = None, stage: Callable[[DataFrame, str], DataFrame] = staged) -> DataFrame:
    """All texts as shards, staged; ``mark`` names a boolean column to keep for each text (null counts as false)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", SHARD_BYTES)):
            words = words_of(batch.column("text"), word_bytes)
            vocabulary, places, counts = np.unique(words.hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            values = [f"{task}-{number}", batch.column("id"), batch.column("mark"), np.diff(words.bounds), vocabulary[order].tobytes(), pack(rank[places])]
            types = [pa.string(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, types, strict=True)], names=["shard", "ids", "marks", "sizes", "vocabulary", "words"])

    chosen = F.coalesce(F.col(mark), F.lit(False)) if mark else F.lit(False)
    rows = texts.select(F.col(id_column).cast("bigint").alias("id"), F.col(column).alias("text"), chosen.alias("mark"))
    return stage(rows.mapInArrow(build, _SCHEMA), "text-shards")


def total_counts(shards: DataFrame, keys: Callable[[Shard], tuple[np.ndarray, np.ndarray]], exact: bool = True, values: type = np.int32) -> DataFrame:
    """For each shard, the totals over all shards of the sorted distinct keys that ``keys`` finds in it with their counts.

    Gives rows (shard, bucket, totals, known).  A shard's totals, joined in the order of their buckets, match its keys.
    One row of each bucket also has ``known``, how many keys have a total above 0.  The number of buckets follows
    ``spark.sql.shuffle.partitions``.  Unless ``exact``, keys are told apart by about 40 bits, which now and then adds up
    two keys, and totals are rounded to half-precision floats, at most their largest, which takes a quarter of the space.  ``values`` is the type of
    what is added up; if that is a kind of float, exact totals are of the same kind.
    """
    buckets = 4 * int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    kind = np.dtype(np.uint64 if exact else np.uint32)
    # of a key's place in its bucket, the first 32 bits keep the order of the keys
    spare = np.uint64(0 if exact else max(0, (-(-(1 << 64) // buckets)).bit_length() - 32))
    total_kind = ROUNDED_TOTALS if not exact else values if issubclass(values, np.floating) else EXACT_TOTALS

    def ask(shard: Shard) -> pa.RecordBatch:
        found, counts = keys(shard)
        cuts = np.append(np.searchsorted(found, edges), len(found))
        parts = list(zip(edges, cuts[:-1], cuts[1:], strict=True))
        columns = [
            pa.array(np.arange(buckets), pa.int32()),
            pa.array([shard.name] * buckets),
            pa.array([_pack_sorted(((found[a:b] - edge) >> spare).astype(kind)) for edge, a, b in parts], pa.binary()),
            pa.array([counts[a:b].astype(values).tobytes() for _, a, b in parts], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["bucket", "shard", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        blobs = asked["keys"].to_pylist()
        distinct, places = np.unique(np.concatenate([_unpack_sorted(blob, kind) for blob in blobs]), return_inverse=True)
        sums = np.bincount(places, np.frombuffer(b"".join(asked["counts"].to_pylist()), values), len(distinct))
        ends = np.cumsum([len(blob) // kind.itemsize for blob in blobs])
        rounded = sums.astype(total_kind) if exact else np.minimum(sums, np.finfo(total_kind).max).astype(total_kind)
        totals = [part.tobytes() for part in np.split(rounded[places], ends[:-1])]
        columns = [asked["shard"], asked["bucket"], totals, [int((sums > 0).sum()), *[None] * (len(blobs) - 1)]]
        types = [pa.string(), pa.int32(), pa.binary(), pa.int64()]
        return pa.table([x if isinstance(x, pa.ChunkedArray) else pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=["shard", "bucket", "totals", "known"])

    requests = shards.mapInArrow(lambda batches: map(ask, read_shards(batches)), "bucket int, shard string, keys binary, counts binary")
    return requests.groupBy("bucket").applyInArrow(answer, "shard string, bucket int, totals binary, known bigint")


def with_totals(shards: DataFrame, totals: DataFrame) -> DataFrame:
    """The shards, each with its totals in order."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("bucket", "totals"))), lambda part: part["totals"])
    return shards.join(totals.groupBy("shard").agg(ordered.alias("totals")), "shard")


def read_shards(batches: Iterator[pa.RecordBatch], total_kind: type = EXACT_TOTALS) -> Iterator[Shard]:
    """The shards of some rows, with their totals, and with what an operator keeps in a column ``seen``, if they have these.

    None is held here once the next is asked for; with ``map``, a worker has only one of them in memory.
    """

    def read(row: dict) -> Shard:
        shard = Shard(row)
        shard.seen = row.get("seen")
        if "totals" in row:
            shard.totals = np.frombuffer(b"".join(row["totals"]), total_kind)
        return shard

    for batch in batches:
        for at in range(batch.num_rows):
            yield read(*batch.slice(at, 1).to_pylist())
