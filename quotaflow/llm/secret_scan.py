"""Find credentials in texts: known forms by pattern, unknown ones by entropy.

Known forms are ``assign`` (a value given to a name such as password or
token), ``access`` (access key ids) and ``hex`` (long runs of lower-case hex
digits).  Beyond these, a window slides over every long unbroken string; where
the Shannon entropy of the window reaches the limit of the string's character
class, the string hides a random value, unless it matches an allowed form
(identifiers, placeholders).  The window keeps a count for each character of the
string, which changes only for the one that enters and the one that leaves.

Spans count characters from 0, end exclusive.  Null and empty texts have none.
Everything is a column expression, so a scan needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
#: Bits a character that a window must reach, by the characters a string is made of; 99 % of random windows do.
ENTROPY_LIMITS = {r"^[0-9]+$": 2.5, r"^[0-9a-fA-F]+$": 2.9, r"^[0-9A-Z]+$": 3.4, r"^[0-9a-z]+$": 3.4, r"^[a-zA-Z]+$": 3.55, r"": 3.6}
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", r"(?i)example|placeholder|changeme|dummy")

KINDS = ("assign", "access", "hex", "entropy")
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, kind: str, keep) -> Column:
    """Spans of the pattern's matches from left to right, of those whose value passes ``keep``."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # what stands between matches, with the matches' lengths, gives their places in one pass
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("before"), values.alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.char_length(step["before"])
        end = start + F.coalesce(F.char_length(step["value"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(keep(step["value"]), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(steps, nothing, add, lambda state: state["spans"])
    return F.when(F.exists(values, keep), found).otherwise(F.array().cast(_SPANS))


def _weight(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def _random_part(candidate: Column, window: int) -> Column:
    """From the first to the last window of high entropy, as places in the candidate's characters; null if there is none."""
    codes, symbols = candidate["codes"], F.size(candidate["symbols"])

    def reach(counts: Column, total: Column, last: Column, low: Column, high: Column) -> Column:
        enough = F.log2(F.lit(float(window))) - total / window >= candidate["limit"]
        return F.struct(
            counts.alias("counts"), total.alias("total"), F.when(low.isNull() & enough, last - window).otherwise(low).alias("low"), F.when(enough, last).otherwise(high).alias("high")
        )

    def slide(state: Column, last: Column) -> Column:
        leaving, entering = F.element_at(codes, last - window), F.element_at(codes, last)
        left, entered = F.element_at(state["counts"], leaving), F.element_at(state["counts"], entering)
        total = state["total"] - _weight(left) + _weight(left - 1) - _weight(entered) + _weight(entered + 1)
        counts = F.transform(state["counts"], lambda n, place: n + F.when(place + 1 == entering, 1.0).otherwise(0.0) - F.when(place + 1 == leaving, 1.0).otherwise(0.0))
        same = leaving == entering
        return reach(F.when(same, state["counts"]).otherwise(counts), F.when(same, state["total"]).otherwise(total), last, state["low"], state["high"])

    head = F.slice(codes, 1, window)
    counts = F.transform(F.sequence(F.lit(1), symbols), lambda code: F.size(F.filter(head, lambda other: other == code)).cast("double"))
    total = F.aggregate(counts, F.lit(0.0), lambda sum_, n: sum_ + _weight(n))
    none = F.lit(None).cast("int")
    later = F.when(F.size(codes) > window, F.sequence(F.lit(window + 1), F.size(codes))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(later, reach(counts, total, F.lit(window), none, none), slide)


def _entropy_spans(text: Column, allowed: tuple[str, ...], window: int) -> Column:
    def suspect(value: Column) -> Column:
        held = value.isNotNull()
        for pattern in allowed:
            held &= ~value.rlike(pattern)
        return held

    def limit(value: Column) -> Column:
        return F.coalesce(*(F.when(value.rlike(pattern), F.lit(bits)) for pattern, bits in ENTROPY_LIMITS.items()))

    candidates = F.transform(
        _matches(text, CANDIDATE, "entropy", suspect),
        lambda span: F.struct(span["start"].alias("start"), span["value"].alias("value"), F.split(span["value"], "").alias("chars"), limit(span["value"]).alias("limit")),
    )
    candidates = F.transform(candidates, lambda c: c.withField("symbols", F.array_distinct(c["chars"])))
    candidates = F.transform(candidates, lambda c: c.withField("codes", F.transform(c["chars"], lambda char: F.array_position(c["symbols"], char).cast("int"))))
    parts = F.transform(candidates, lambda c: F.struct(c["start"].alias("start"), c["value"].alias("value"), _random_part(c, window).alias("part")))
    random = F.filter(parts, lambda c: c["part"]["low"].isNotNull())
    return F.transform(
        random,
        lambda c: F.struct(
            (c["start"] + c["part"]["low"]).alias("start"),
            F.lit(KINDS.index("entropy")).alias("kind"),
            (c["start"] + c["part"]["high"]).alias("end"),
            F.substring(c["value"], c["part"]["low"] + 1, c["part"]["high"] - c["part"]["low"]).alias("value"),
        ),
    )


def find_secrets(texts: DataFrame, column: str = "text", into: str = "secrets", allowed: tuple[str, ...] = ALLOWED, window: int = WINDOW) -> DataFrame:
    """Add an array of (start, kind, end, value), ordered by start and kind; ``kind`` is a place in KINDS."""
    text = F.coalesce(F.col(column), F.lit(""))
    found = F.concat(
        _matches(text, ASSIGN, "assign", lambda value: F.char_length(F.regexp_extract(value, ASSIGN, 2)) >= ASSIGN_LENGTH),
        _matches(text, ACCESS, "access", lambda value: value.isNotNull()),
        _matches(text, HEX, "hex", lambda value: value.isNotNull()),
        _entropy_spans(text, allowed, window),
    )
    return texts.withColumn(into, F.array_sort(found))


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(kinds, span["kind"]), span["start"], span["end"])), ",")
