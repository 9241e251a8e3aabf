"""Periodic runs against a direct reading of their definition, on made-up words."""

import random

import pyarrow as pa
import pytest

from quotaflow.llm import periodic_runs


def expected_runs(words):
    """Every stretch that agrees with itself a period later, checked place by place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def expected_collapse(words):
    repeats = {place for start, length, period in expected_runs(words) for place in range(start + period, start + length)}
    return " ".join(word for place, word in enumerate(words) if place not in repeats)


def random_words(draw):
    letters = "abcde"[: draw.choice([1, 2, 3, 5])]
    words = draw.choices(letters, k=draw.randint(0, 50))
    for _ in range(draw.randint(0, 3)):
        unit, at = draw.choices(letters, k=draw.randint(1, 7)), draw.randint(0, len(words))
        words[at:at] = (unit * 10)[: draw.randint(3 * len(unit), 8 * len(unit))]
    return words


@pytest.mark.parametrize("seed", range(40))
def test_runs_and_collapsed_texts_of_random_words(seed):
    draw = random.Random(seed)
    texts = [random_words(draw) for _ in range(draw.randint(1, 9))]
    runs, collapsed = periodic_runs._collapse(pa.array([draw.choice(["", " \n"]) + draw.choice([" ", "\n", "\t "]).join(words) for words in texts], pa.string()))
    assert [[tuple(run.values()) for run in own] for own in runs.to_pylist()] == [expected_runs(words) for words in texts]
    assert collapsed.to_pylist() == [expected_collapse(words) for words in texts]


def test_odd_texts_and_clashing_columns(spark):
    texts = [None, "", " \n", "Ja ja Ja ja Ja ja", "é " * 6, "é " * 5, "x y " * 60_000, "x y " * 60_000]
    rows = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "runs int, text string, collapsed string")
    found = {row.runs: row for row in periodic_runs.collapse_runs(rows).collect()}
    assert all(row.collapsed == "own" for row in found.values()) and len(found) == len(texts)
    assert [len(found[i].repeats.runs) for i in range(6)] == [0, 0, 0, 0, 1, 0]
    assert [found[i].repeats.collapsed for i in range(6)] == ["", "", "", "Ja ja Ja ja Ja ja", "é", "é é é é é"]
    assert all(tuple(found[i].repeats.runs[0]) == (0, 120_000, 2) and found[i].repeats.collapsed == "x y" for i in (6, 7))


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "text string")).collect() == []
