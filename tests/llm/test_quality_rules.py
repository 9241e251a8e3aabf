"""Quality rules on made-up texts: measures against plain Python, and limits that follow each source."""

import random
import re
from collections import Counter

import pyarrow as pa

from quotaflow.llm import quality_rules

SCHEMA = "id int, text string, lang string, source string"


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_measures_of_random_texts():
    draw = random.Random(4)
    texts = [None, "", "\n", " \r", "a b c d e a b c d e", "a b c d e A b c d e", "x\nx\n x\nx"]
    texts += ["".join(draw.choices("aaB é#|\n\n 漢 ", k=draw.randint(0, 80))) for _ in range(400)]
    assert quality_rules.measure(pa.array(texts, pa.string())).to_pylist() == [expected_measures(text) for text in texts]


def prose(draw, symbols=0):
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 8))) for _ in range(60)]
    return " ".join(word + "#" * (place < symbols) for place, word in enumerate(words))


def judged(spark, rows, schema=SCHEMA):
    texts = quality_rules.measured(spark.createDataFrame(rows, schema))
    return quality_rules.judge(texts, quality_rules.learn_limits(texts))


def test_limits_follow_each_source(spark):
    draw = random.Random(7)
    rows = [(i, prose(draw), "en", "news") for i in range(300)]
    rows += [(1000 + i, prose(draw, symbols=draw.randint(15, 25)), "en", "code") for i in range(300)]
    rows += [(901, prose(draw, symbols=20), "en", "news"), (903, prose(draw), None, None), (904, "too short", "en", "news"), (905, "one two three four five " * 8, "en", "news")]
    rows += rows[-1:]
    found = judged(spark, rows).collect()
    assert len(found) == len(rows)
    faults = {(row.id, row.source): row.faults for row in found}
    assert [faults[1000 + i, "code"] for i in range(300)] == [[]] * 300
    assert faults[200, "news"] == [] and faults[903, None] == []
    assert "few_words" in faults[904, "news"] and "repeated_words" in faults[905, "news"]
    assert Counter(row.source for row in found if "symbols" in row.faults)["news"] == 1


def test_odd_tables(spark):
    assert judged(spark, []).collect() == []
    rows = [(None, None, None, None), (1, "", "en", None), (1, "", "en", None)]
    assert [row.faults for row in judged(spark, rows).collect()] == [["few_words"]] * 3


def test_clashing_columns_stay(spark):
    schema = SCHEMA + ", limits string, language string, symbols int"
    rows = judged(spark, [(1, "a b " * 9, "en", "web", "mine", "too", 3)] * 2, schema).collect()
    assert [(row.limits, row.language, row.symbols) for row in rows] == [("mine", "too", 3)] * 2
