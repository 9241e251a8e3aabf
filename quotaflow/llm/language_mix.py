"""The languages of a text and their shares.

Each language is a distribution over byte trigrams (hashed to ``GRAMS``
values), counted over all texts of known language.  A text is a mixture of
languages: expectation-maximisation estimates their shares from the likelihood
of its trigrams, first for its likeliest language alone, then for the two
largest, and so on; the set with the best likelihood after a penalty for each
further language is kept.

Case of A to Z, digits, marks and spacing don't count.  A text that is null or
has no letter gets no languages.  Texts whose language is null are not learned
from; if none is known, no text gets a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.words import LETTERS_AND_DIGITS, slices, text_bytes

GRAMS = 1 << 15
_ROUNDS = 8
_GROUP_BYTES = 1 << 20
_PENALTY = 3.0

_FOLD = np.where(LETTERS_AND_DIGITS, np.arange(256), 0x20).astype(np.uint32)
_FOLD[0x41:0x5B] += 0x20
_FOLD[0x30:0x3A] = 0x20


def count_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, trigram and count of every distinct trigram around a letter; a space stands before and after each text."""
    data, ends = text_bytes(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(ends))
    folded = np.full(len(data) + len(texts) + 1, 0x20, np.uint32)
    folded[np.arange(len(data)) + text + 1] = _FOLD[data]
    (at,) = np.nonzero(folded != 0x20)
    key = folded[at - 1] << 16 | folded[at] << 8 | folded[at + 1]
    gram = (key * np.uint32(0x9E3779B1) >> np.uint32(17)).astype(np.int64)
    text = text[_FOLD[data] != 0x20]
    # 32 bits sort faster, where they can hold text and trigram
    keys = (text * GRAMS + gram).astype(np.uint32 if len(texts) < (1 << 32) // GRAMS else np.int64)
    pairs, counts = np.unique(keys, return_counts=True)
    return (pairs // GRAMS).astype(np.int64), pairs % GRAMS, counts


class LanguageModel:
    """Log chances of trigrams by language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.languages = sorted(counts)
        table = np.array([counts[name] for name in self.languages], np.float64).reshape(-1, GRAMS) + 0.05
        self.chances = (table / table.sum(1, keepdims=True)).T.astype(np.float32)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Each text's share of each language; languages outside the chosen set have 0."""
        text, gram, counts = count_grams(texts)
        result = np.zeros((len(texts), len(self.languages)))
        if not len(text) or not self.languages:
            return result
        doc, grams = np.unique(text, return_counts=True)
        bags = _Bags(self.chances[gram], counts.astype(np.float32), grams)
        alone = np.add.reduceat(bags.counts[:, None] * np.log(bags.chances), bags.heads).astype(np.float64)
        chosen, best = np.eye(len(self.languages))[alone.argmax(1)], alone.max(1)
        everything, likelihood = bags.maximise(np.full(chosen.shape, 1 / len(self.languages), np.float32))
        # no set is likelier than all languages together, so most texts are settled here
        open_ = np.flatnonzero(likelihood - _PENALTY * np.log(bags.total + 1) > best)
        order = np.argsort(np.argsort(-everything[open_], axis=1, kind="stable"), axis=1)
        bags = bags.take(open_)
        for size in range(2, len(self.languages) + 1 if len(open_) else 0):
            mixed, likelihood = bags.maximise(np.where(order < size, 1 / size, 0).astype(np.float32))
            likelihood -= _PENALTY * (size - 1) * np.log(bags.total + 1)
            better = likelihood > best[open_]
            chosen[open_[better]], best[open_[better]] = mixed[better], likelihood[better]
        result[doc] = chosen
        return result


class _Bags:
    """Trigrams of several texts: their chances by language, their counts, and how many distinct ones each text has."""

    def __init__(self, chances: np.ndarray, counts: np.ndarray, grams: np.ndarray):
        self.chances, self.counts, self.grams = chances, counts, grams
        self.heads = np.cumsum(grams) - grams
        self.text = np.repeat(np.arange(len(grams)), grams)
        self.total = np.add.reduceat(counts, self.heads) if len(grams) else np.zeros(0, np.float32)

    def take(self, chosen: np.ndarray) -> _Bags:
        inside = np.zeros(len(self.grams), bool)
        inside[chosen] = True
        return _Bags(self.chances[inside[self.text]], self.counts[inside[self.text]], self.grams[chosen])

    def maximise(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares after some rounds of expectation-maximisation, and the log likelihood under them."""
        for _ in range(_ROUNDS):
            scale = self.counts / np.einsum("ij,ij->i", self.chances, weights[self.text])
            weights = weights * np.add.reduceat(self.chances * scale[:, None], self.heads) / self.total[:, None]
        chance = np.einsum("ij,ij->i", self.chances, weights[self.text])
        return weights, np.add.reduceat(self.counts * np.log(chance), self.heads).astype(np.float64)


def fit_languages(texts: DataFrame, column: str = "text", language: str = "lang") -> LanguageModel:
    """Count the trigrams of every text by its language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", _GROUP_BYTES):
            text, gram, counts = count_grams(batch.column("text"))
            codes = batch.column("language").dictionary_encode()
            of = codes.indices.to_numpy()[text]
            for code, name in enumerate(codes.dictionary.to_pylist()):
                mine = of == code
                sums[name] = sums.get(name, 0) + np.bincount(gram[mine], counts[mine], GRAMS)
        for name, total in sums.items():
            (gram,) = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(gram)), pa.array(gram), pa.array(total[gram].astype(np.int64))], names=["language", "gram", "n"])

    known = texts.select(F.col(column).alias("text"), F.col(language).alias("language")).where("language is not null")
    rows = known.mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = {name: np.bincount(own["gram"], own["n"], GRAMS) for name, own in rows.groupby("language")}
    return LanguageModel(counts)


def infer_languages(texts: DataFrame, model: LanguageModel, column: str = "text", into: str = "languages") -> DataFrame:
    """Add each text's languages as an array of (language, share), largest share first; all other columns stay."""
    names = model.languages

    def infer(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in columns:
            batch = pa.RecordBatch.from_arrays([pa.array(values, pa.large_string())], names=["text"])
            found = []
            for part in slices(iter([batch]), "text", _GROUP_BYTES):
                for shares in model.shares(part.column(0)).tolist():
                    found.append(sorted(((share, name) for share, name in zip(shares, names, strict=True) if share > 0), reverse=True))
            yield pd.Series([[{"language": name, "share": min(share, 1.0)} for share, name in row] for row in found], dtype=object)

    inferred = F.pandas_udf(infer, "array<struct<language:string,share:double>>")(F.col(column))
    return texts.withColumn(into, F.when(F.col(column).rlike(r"\p{L}"), inferred).otherwise(F.array().cast("array<struct<language:string,share:double>>")))
