"""Document quality by attention over passages.

A document is a bag of passages, runs of ``PASSAGE_BYTES`` bytes.  Each passage
is encoded as how often each kind of character and each pair of neighbouring
kinds occurs in it, and how many of its words repeat the word before or any
word of the passage.  Labels exist for documents only: a gated attention layer
learns which passages decide them, and the label is predicted from the
attention-weighted mean passage.

The model is fitted on the session's driver from at most ``SAMPLE_DOCUMENTS``
labelled texts (those with the smallest hash of their id, so the sample is the
same on every run); scoring covers every passage of every text.  Null and empty
texts are one empty passage.  Rows without a label are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.words import BETWEEN_SPACES, mix, slices, text_bytes, words_of

PASSAGE_BYTES = 512
SAMPLE_DOCUMENTS = 12_000
_HIDDEN = 16
_STEPS = 1200
_BATCH = 256
_GROUP_BYTES = 1 << 20

#: Kinds of bytes: one for each ASCII mark, then digits, small and capital letters, spaces, line ends, other controls, the rest.
_KIND = np.zeros(256, np.int64)
_MARKS = [byte for byte in range(0x21, 0x7F) if not chr(byte).isalnum()]
_KIND[_MARKS] = np.arange(len(_MARKS))
for _number, _bytes in enumerate((b"0123456789", bytes(range(0x61, 0x7B)), bytes(range(0x41, 0x5B)), b" \t", b"\n\r", bytes(range(0x80, 0x100)))):
    _KIND[list(_bytes)] = len(_MARKS) + _number
_KIND[[byte for byte in range(0x20) if byte not in b"\t\n\r"] + [0x7F]] = len(_MARKS) + 6
_KINDS = len(_MARKS) + 7
#: Coarser kinds for pairs: marks, then the others as above.
_COARSE = np.maximum(_KIND - len(_MARKS) + 1, 0)
_PAIRS = 8 * 8
FEATURES = _KINDS + _PAIRS + 2


class Bags(NamedTuple):
    """Encoded passages; document i has the passages bounds[i] to bounds[i + 1]."""

    passages: np.ndarray
    bounds: np.ndarray


def encode_passages(texts: pa.Array) -> Bags:
    """Every passage of every text as frequencies on a square-root scale."""
    data, ends = text_bytes(texts)
    lengths = np.diff(ends)
    per_text = np.maximum(-(-lengths // PASSAGE_BYTES), 1)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(lengths)), lengths)
    passage = bounds[text] + (np.arange(len(data)) - ends[text]) // PASSAGE_BYTES
    counts = np.bincount(passage * _KINDS + _KIND[data], minlength=bounds[-1] * _KINDS).reshape(-1, _KINDS)
    coarse = _COARSE[data]
    inside = passage[1:] == passage[:-1]
    pairs = np.bincount((passage[1:] * _PAIRS + coarse[:-1] * 8 + coarse[1:])[inside], minlength=bounds[-1] * _PAIRS).reshape(-1, _PAIRS)
    size = np.maximum(counts.sum(1, keepdims=True), 1)
    words = words_of(texts, BETWEEN_SPACES)
    holder = passage[words.starts]
    n_words = np.bincount(holder, minlength=bounds[-1])
    again = np.bincount(holder[1:][(words.hashes[1:] == words.hashes[:-1]) & (holder[1:] == holder[:-1])], minlength=bounds[-1])
    # a word and its passage as one key, sorted so that repeats meet
    keys = np.sort(mix(words.hashes ^ mix(holder.astype(np.uint64))) << np.uint64(20) | holder.astype(np.uint64) & np.uint64(0xFFFFF))
    repeated = np.bincount((keys[1:][keys[1:] == keys[:-1]] & np.uint64(0xFFFFF)).astype(np.int64), minlength=bounds[-1])
    repeats = np.stack([again, repeated], 1) / np.maximum(n_words, 1)[:, None]
    return Bags(np.hstack([np.sqrt(np.hstack([counts, pairs]) / size), repeats]).astype(np.float32), bounds)


class AttentionModel:
    """Gated attention over passages and a logistic score of their weighted mean."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        scale = FEATURES**-0.5
        self.weights = {
            "tanh": draw.normal(0, scale, (FEATURES, _HIDDEN)),
            "gate": draw.normal(0, scale, (FEATURES, _HIDDEN)),
            "attention": draw.normal(0, _HIDDEN**-0.5, _HIDDEN),
            "score": np.zeros(FEATURES),
            "bias": np.zeros(1),
        }

    def _forward(self, bags: Bags):
        w, heads = self.weights, bags.bounds[:-1]
        per_bag = np.diff(bags.bounds)
        tanh = np.tanh(bags.passages @ w["tanh"])
        gate = _sigmoid(bags.passages @ w["gate"])
        logits = (tanh * gate) @ w["attention"]
        shares = np.exp(logits - np.repeat(np.maximum.reduceat(logits, heads), per_bag))
        shares /= np.repeat(np.add.reduceat(shares, heads), per_bag)
        pooled = np.add.reduceat(bags.passages * shares[:, None], heads)
        return tanh, gate, shares, pooled, _sigmoid(pooled @ w["score"] + w["bias"])

    def score(self, bags: Bags) -> np.ndarray:
        """The chance of label 1 for each document."""
        return self._forward(bags)[-1] if len(bags.bounds) > 1 else np.zeros(0)

    def _gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, per_bag = self.weights, np.diff(bags.bounds)
        tanh, gate, shares, pooled, chance = self._forward(bags)
        error = (chance - labels) / len(labels)
        along = (bags.passages @ w["score"]) * np.repeat(error, per_bag)
        mean = np.repeat(np.add.reduceat(shares * along, bags.bounds[:-1]), per_bag)
        logits = (shares * (along - mean))[:, None] * w["attention"]
        return {
            "tanh": bags.passages.T @ (logits * gate * (1 - tanh**2)),
            "gate": bags.passages.T @ (logits * tanh * gate * (1 - gate)),
            "attention": (tanh * gate).T @ (shares * (along - mean)),
            "score": pooled.T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: Bags, labels: np.ndarray, seed: int = 0) -> AttentionModel:
        """Adam on the logistic loss."""
        draw = np.random.default_rng(seed)
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, _STEPS + 1):
            chosen = draw.integers(0, len(labels), _BATCH)
            pace = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in self._gradients(_take(bags, chosen), labels[chosen]).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.001 * (slope**2 - second[name])
                self.weights[name] -= pace * first[name] / (np.sqrt(second[name]) + 1e-8)
        return self


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _take(bags: Bags, chosen: np.ndarray) -> Bags:
    per_bag = np.diff(bags.bounds)[chosen]
    bounds = np.concatenate([[0], np.cumsum(per_bag)])
    return Bags(bags.passages[np.repeat(bags.bounds[chosen] - bounds[:-1], per_bag) + np.arange(bounds[-1])], bounds)


def fit_quality(texts: DataFrame, labels: DataFrame, id_column: str = "doc_id", column: str = "text", label: str = "quality", sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """A model from texts and their labels 0 and 1; without any label every text scores one half."""
    known = labels.where(F.col(label).isin(0, 1)).select(id_column, F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64(id_column), id_column, "label").limit(sample)  # at most sample short rows, so broadcast

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _GROUP_BYTES):
            bags = encode_passages(batch.column("text"))
            blobs = [bags.passages[a:b].tobytes() for a, b in zip(bags.bounds[:-1], bags.bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(blobs, pa.binary())], names=["label", "passages"])

    sampled = texts.select(id_column, F.col(column).alias("text")).join(F.broadcast(chosen), id_column).select("label", "text")
    rows = sampled.mapInArrow(encode, "label int, passages binary").toPandas()
    if rows.empty:
        return AttentionModel()
    bags = [np.frombuffer(blob, np.float32).reshape(-1, FEATURES) for blob in rows["passages"]]
    together = Bags(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(bag) for bag in bags])]))
    return AttentionModel().fit(together, rows["label"].to_numpy(np.float64))


def score_quality(texts: DataFrame, model: AttentionModel, column: str = "text", into: str = "score") -> DataFrame:
    """Add each text's chance of label 1; all other columns stay."""

    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            array = pa.array(column, pa.large_string())
            _, ends = text_bytes(array)
            cuts = np.unique(np.concatenate([np.searchsorted(ends, np.arange(0, ends[-1], _GROUP_BYTES)), [len(array)]])) if len(array) else []
            scores = [model.score(encode_passages(array[a:b])) for a, b in zip(np.concatenate([[0], cuts[:-1]]), cuts, strict=True) if b > a]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=np.float64)

    return texts.withColumn(into, F.pandas_udf(score, "double")(F.col(column)))
