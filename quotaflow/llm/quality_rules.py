"""Quality rules whose limits follow the texts of each language and source.

Every text is measured: words, characters in words, symbols, repeated lines,
repeated passages, capitals.  Two rules are the same for all texts: too few words,
and too large a share of words in passages that repeat.  All other limits are
learned.  For each language and source, a quantile sketch of each rate is built
where the texts are and merged on the way, so a source of any size costs one
sketch a task.  A rate is out of bounds if it lies beyond the quartiles by more
than ``REACH`` times their distance.  Where a source has fewer than
``LEAST_TEXTS`` texts of a language, the merged sketches of the language decide,
or those of all texts.  The limits are then joined to the texts.

A sketch holds up to about ``ACCURACY`` values exactly; beyond that its quantiles
are off by some thousandths, so that two runs can differ in texts right at a limit.

Null texts count as empty.  Texts without a language or source form groups of
their own.  Repeated rows are measured and judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.graph import staged
from quotaflow.llm.words import BETWEEN_LINE_FEEDS, BETWEEN_SPACES, mix, slices, text_bytes, words_of

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_TEXTS = 100
ACCURACY = 1000
REACH = 3.0
_WINDOW = 5
_GROUP_BYTES = 1 << 20

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
_CONTINUED = np.arange(256) & 0xC0 == 0x80  # bytes of a character after its first

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

#: The rules that are the same for all texts.
FIXED_RULES = ("few_words", "repeated_words")

#: What is held against learned limits: numerator, denominator, and the least distance between the quartiles.  The last
#: keeps a text from being odd for one symbol or repeated line where nearly all others have none, or for a few long words.
RATES = {
    "word_length": ("word_chars", "n_words", 1.5),
    "symbols": ("n_symbols", "n_words", 0.05),
    "capitals": ("n_capitals", "word_chars", 0.05),
    "dup_lines": ("n_dup_lines", "n_lines", 0.15),
}


def measure(texts: pa.Array) -> pa.StructArray:
    """The measures of each text.

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an earlier one, and ``n_repeat_words`` the words
    inside any five words in a row that the text has at least twice.
    """
    data, ends = text_bytes(texts)
    words, lines = (words_of(texts, kind, fold_case=False) for kind in (BETWEEN_SPACES, BETWEEN_LINE_FEEDS))
    holder = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    own = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))  # keeps the words of different texts apart

    def bytes_in(*classes: np.ndarray) -> list[int]:
        chosen = np.logical_and.reduce(classes)
        return [int(np.count_nonzero(chosen[data[a:b]])) for a, b in pairwise(ends)]

    starts = np.arange(max(len(holder) - _WINDOW + 1, 0))
    starts = starts[holder[starts] == holder[starts + _WINDOW - 1]]
    windows = own[holder[starts]]
    for place in range(_WINDOW):
        windows = mix(windows + words.hashes[starts + place])
    repeated = np.zeros(len(holder), bool)
    for place in range(_WINDOW):
        repeated[starts[_counts(windows) > 1] + place] = True

    with_words = np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(data)))) > 0
    line_holder = np.repeat(np.arange(len(texts)), np.diff(lines.bounds))[with_words]
    _, first = np.unique(mix(lines.hashes[with_words] + own[line_holder]), return_index=True)
    n_lines = np.bincount(line_holder, minlength=len(texts))
    columns = {
        "n_words": np.diff(words.bounds),
        "word_chars": bytes_in(BETWEEN_SPACES, ~_CONTINUED),
        "n_symbols": bytes_in(_SYMBOLS),
        "n_capitals": bytes_in(_CAPITALS),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_holder[first], minlength=len(texts)),
        "n_repeat_words": np.bincount(holder[repeated], minlength=len(texts)),
    }
    return pa.StructArray.from_arrays([pa.array(columns[name], pa.int64()) for name in MEASURES], names=list(MEASURES))


def _counts(values: np.ndarray) -> np.ndarray:
    """How often each value occurs among all."""
    _, places, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[places]


def measured(texts: DataFrame, column: str = "text", into: str = "measures") -> DataFrame:
    """Add each text's measures as a struct; all other columns stay."""

    def work(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in columns:
            batch = pa.RecordBatch.from_arrays([values], names=["text"])
            parts = [measure(part.column("text")) for part in slices([batch], "text", _GROUP_BYTES)]
            yield pa.concat_arrays(parts) if parts else measure(values)

    schema = "struct<" + ", ".join(f"{name}: bigint" for name in MEASURES) + ">"
    return texts.withColumn(into, F.arrow_udf(work, schema)(F.col(column)))


def _rate(measures: Column, name: str) -> Column:
    part, whole, _ = RATES[name]
    return F.try_divide(measures[part].cast("double"), measures[whole])


def learn_limits(texts: DataFrame, language: str = "lang", source: str = "source", measures: str = "measures") -> DataFrame:
    """The bounds of each rate for each language and source, as (language, source, limits) with [low, high] for each rate."""
    groups = [F.col(language).alias("language"), F.col(source).alias("source")]
    sketch = [F.kll_sketch_agg_double(_rate(F.col(measures), name), ACCURACY).alias(name) for name in RATES]
    sketches = staged(texts.where(F.col(measures)["n_words"] > 0).groupBy(*groups).agg(F.count("*").alias("texts"), *sketch), "quality-sketches")
    merge = [F.kll_merge_agg_double(name).alias(name) for name in RATES]
    levels = [sketches]
    levels += [sketches.groupBy(*keys).agg(F.sum("texts").alias("texts"), *merge) for keys in (["language"], [])]
    limits = [F.struct(*(_bounds(name) for name in RATES)).alias("limits")]
    own, by_language, overall = (level.select(*(c for c in ("language", "source") if c in level.columns), "texts", *limits) for level in levels)
    joined = own.alias("own").join(by_language.alias("wider"), F.col("own.language").eqNullSafe(F.col("wider.language")))
    chosen = F.when(F.col("own.texts") >= LEAST_TEXTS, F.col("own.limits")).when(F.col("wider.texts") >= LEAST_TEXTS, F.col("wider.limits"))
    return joined.select("own.language", "own.source", F.coalesce(chosen, overall.select("limits").scalar()).alias("limits"))


def _bounds(name: str) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(name, F.lit(share)) for share in (0.25, 0.75))
    reach = REACH * F.greatest(high - low, F.lit(RATES[name][2]))
    return F.array(low - reach, high + reach).alias(name)


def judge(texts: DataFrame, limits: DataFrame, language: str = "lang", source: str = "source", measures: str = "measures", into: str = "faults") -> DataFrame:
    """Add the names of the rules that each text breaks; a text without any is good.  All other columns stay."""
    own = texts[measures]
    fixed = (own["n_words"] < LEAST_WORDS, 100 * own["n_repeat_words"] > MOST_REPEATED_PERCENT * own["n_words"])
    rules = dict(zip(FIXED_RULES, fixed, strict=True))
    rules |= {name: ~_rate(own, name).between(limits["limits"][name][0], limits["limits"][name][1]) for name in RATES}
    faults = F.filter(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())), lambda name: name.isNotNull())
    same = texts[language].eqNullSafe(limits["language"]) & texts[source].eqNullSafe(limits["source"])
    return texts.join(limits, same, "left").select(*(texts[name] for name in texts.columns if name != into), faults.alias(into))
