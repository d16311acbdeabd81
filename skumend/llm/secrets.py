"""Find secrets in texts, with Spark expressions only.

Three kinds have a known form: values assigned to names like ``password``,
access keys, and long hexadecimal strings.  Other keys are found by their
randomness.  Every long run of key characters, without the signs that part its
groups, gets an encoding by the letters it uses; under that encoding three tests
ask whether the characters could be
drawn at random: a chi-squared test of equal frequencies, a runs test, and a
test of the correlation between neighbours.  Where the encoding has all letters,
a fourth asks whether those common in words prevail.  Their combined p-value is near 0
for most words and paths, and spread evenly for random keys.  How low it may be
for a string to count as a secret is set for each encoding and class of lengths
from all strings of the corpus, so that at most ``FALSE_SHARE`` of the
reported ones are expected to be ordinary text.

Positions are code points, the end exclusive.  NULL texts are empty and hold
no secrets.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log
from statistics import fmean, pstdev

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

FALSE_SHARE = 0.05
#: Lower ends of the length classes.
LENGTHS = (20, 32, 64)
#: Weight of the assumption, before any string is seen, that candidates with digits are random keys.
#: Those of letters alone count as words unless the corpus shows otherwise.
PRIOR_STRINGS = 20

#: Signs that part groups of a key or belong to its encoding; the tests leave them out.
SEPARATORS = r"[+/_-]+"
#: With fewer letters and digits than this the tests say nothing.
LEAST_TESTED = 12

_DIGITS, _UPPER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings by the first form that fits: pattern and alphabet in order.  Together they take all letters and digits.
ENCODINGS = (
    (r"^[0-9]+$", _DIGITS),
    (r"^[0-9a-f]+$", _DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^[A-Z]+$", _UPPER),
    (r"^[A-Z2-7]+$", _UPPER + "234567"),
    (r"^[A-Z0-9]+$", _UPPER + _DIGITS),
    (r"^[a-z]+$", _UPPER.lower()),
    (r"^[a-z0-9]+$", _UPPER.lower() + _DIGITS),
    (r"^[A-Za-z]+$", _UPPER + _UPPER.lower()),
    (r"^[A-Za-z0-9]+$", _UPPER + _UPPER.lower() + _DIGITS),
)
#: Share of each letter a-z in English text, in per cent; the common letters are much the same in other Latin scripts.
_SHARES = (
    8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4,
    6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07,
)
_LOGS = [log(x) for x in _SHARES]
#: How much each letter speaks for a word: mean 0 and variance 1 over random letters; first the 0 of all other characters.
WORDLIKE = [0.0, *((x - fmean(_LOGS)) / pstdev(_LOGS) for x in _LOGS)]
_SPAN = "array<struct<start:int,rank:int,end:int,value:string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches as spans ``(start, rank, end, value)``."""
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.struct(F.lit(0).alias("at"), F.lit(None).cast(_SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), pair["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(F.coalesce(state["spans"], F.array().cast(_SPAN)), F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    spans = F.aggregate(pairs, empty, step)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.transform(F.array(value), use)[0]


def _tail(z: Column) -> Column:
    """P(Z >= z) of the standard normal distribution, to seven digits."""

    def upper(x: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(x["z"]))
        series = _bound(t, lambda t: t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))))
        part = F.exp(-x["z"] * x["z"] / 2) * 0.3989422804014327 * series
        return _bound(part, lambda p: F.when(x["z"] >= 0, p).otherwise(1 - p))

    return _bound(F.struct(z.alias("z")), upper)


def tested(value: Column) -> Column:
    """The part of a candidate that is tested: its longest group if that could be a key alone, else all groups joined."""
    groups = F.transform(F.split(value, SEPARATORS), lambda g: F.struct(F.length(g).alias("n"), g.alias("group")))
    joined = F.regexp_replace(value, SEPARATORS, "")
    return _bound(F.array_max(groups), lambda g: F.when(g["n"] >= LENGTHS[0], g["group"]).otherwise(joined))


def _by_encoding(value: Column, results: list[Column]) -> Column:
    found = results[-1]
    for (pattern, _), result in reversed(list(zip(ENCODINGS[:-1], results[:-1], strict=True))):
        found = F.when(value.rlike(pattern), result).otherwise(found)
    return found


def randomness(value: Column) -> Column:
    """Combined p-value of the tests for a ``tested`` part; 0 if it is too short for them."""
    zero = F.lit(0.0)

    def tests(s: Column) -> Column:
        v, k = s["codes"], s["k"].cast("double")
        n = F.size(v).cast("double")
        squares = F.aggregate(F.array_distinct(v), zero, lambda a, x: a + F.pow(F.size(F.filter(v, lambda y: y == x)), 2.0))
        uniform = _tail((k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
        pairs = F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        high = F.size(F.filter(v, lambda x: x >= k / 2)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] >= k / 2) != (p["b"] >= k / 2)))
        expected = 2 * high * (n - high) / n + 1
        spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-3))
        in_runs = 2 * _tail(F.abs(runs - expected) / F.sqrt(spread))
        # Sums over all characters first: a mean inside a lambda would be computed again for each of them.
        mean = F.aggregate(v, zero, lambda a, x: a + x) / n
        total = F.greatest(F.aggregate(v, zero, lambda a, x: a + x * x) - n * mean * mean, F.lit(1e-3))
        products = F.aggregate(pairs, zero, lambda a, p: a + p["a"] * p["b"])
        ends = F.get(v, 0) + F.element_at(v, -1)
        along = (products - mean * (2 * n * mean - ends) + (n - 1) * mean * mean) / total
        serial = 2 * _tail(F.abs(along + 1 / n) * F.sqrt(n))
        letters = F.greatest(F.size(F.filter(s["words"], lambda w: w != 0)), F.lit(1))
        wordlike = _tail(F.aggregate(s["words"], zero, lambda a, w: a + w) / F.sqrt(letters))
        return 1 - F.pow(1 - F.least(uniform, in_runs, serial, F.when(k > 16, wordlike), F.lit(1.0)), F.when(k > 16, 4.0).otherwise(3.0))

    def inputs(x: Column) -> Column:
        codes = F.transform(F.split(x["value"], ""), lambda c: F.call_function("instr", x["alphabet"], c) - 1)
        weights = F.array(*[F.lit(w) for w in WORDLIKE])
        words = F.transform(F.split(F.lower(x["value"]), ""), lambda c: F.get(weights, F.call_function("instr", F.lit(_UPPER.lower()), c)))
        return _bound(F.struct(codes.alias("codes"), words.alias("words"), F.length(x["alphabet"]).alias("k")), tests)

    def encoded(v: Column) -> Column:
        alphabet = _by_encoding(v, [F.lit(letters) for _, letters in ENCODINGS])
        return F.when(F.length(v) < LEAST_TESTED, 0.0).otherwise(_bound(F.struct(v.alias("value"), alphabet.alias("alphabet")), inputs))

    return _bound(value, encoded)


def _class(value: Column) -> Column:
    """Number of the class of a ``tested`` part, by encoding and length."""
    longer = sum((F.length(value) >= n).cast("int") for n in LENGTHS[1:])
    return _by_encoding(value, [F.lit(i * len(LENGTHS)) for i in range(len(ENCODINGS))]) + longer


def calibrate(docs: DataFrame) -> list[float]:
    """Smallest p-value that counts as random, for each encoding and class of lengths, from all strings in ``docs``.

    Random keys have evenly spread p-values, so those above one half tell how
    many there are.  What exceeds that number above a threshold is taken for
    ordinary text.
    """
    text = F.coalesce("text", F.lit(""))
    values = docs.select(F.explode(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))).alias("value")).select(tested(F.col("value")).alias("value"))
    bins = values.groupBy(_class(F.col("value")).alias("c"), F.floor(randomness(F.col("value")) * 100).alias("bin")).count()
    counts = [[0.0] * 101 for _ in range(len(ENCODINGS) * len(LENGTHS))]
    for row in bins.collect():  # at most 101 rows for each class
        counts[row["c"]][min(100, max(0, row["bin"]))] += row["count"]
    found = []
    for i, row in enumerate(counts):
        prior = 0 if ENCODINGS[i // len(LENGTHS)][1].isalpha() else PRIOR_STRINGS
        random = 2 * sum(row[50:]) + prior
        good = (b for b in range(1, 100) if random and random * (1 - b / 100) >= (1 - FALSE_SHARE) * (sum(row[b:]) + prior * (1 - b / 100)))
        found.append(next(good, 100) / 100)
    return found


def with_secrets(docs: DataFrame, thresholds: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(start, rank, end, value)`` in order; rank is the place in ``KINDS``."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= 6)
    docs = docs.withColumn("secrets", F.concat(assigned, matches(text, ACCESS, "access"), matches(text, HEX, "hex")))
    docs = docs.withColumn("_candidates", matches(text, CANDIDATE, "random"))
    least = F.array(*[F.lit(t) for t in thresholds])
    free = F.filter(
        "_candidates", lambda s: ~F.exists("secrets", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    parts = F.transform(free, lambda s: F.struct(s.alias("span"), tested(s["value"]).alias("part")))
    random = F.transform(F.filter(parts, lambda s: randomness(s["part"]) >= F.get(least, _class(s["part"]))), lambda s: s["span"])
    return docs.withColumn("secrets", F.array_sort(F.concat("secrets", random))).drop("_candidates")


def redacted(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs(.., text, secrets)`` with every secret in ``text`` replaced by ``mask``; overlapping ones become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    return docs.withColumn("text", F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, finish)).otherwise(F.col("text")))
