"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

The texts are dealt into shards that are scanned in turn, over and over.  Single
words are counted from the first scan on.  A longer phrase joins as soon as the
counts so far show that both phrases one word shorter (without its last and
without its first word) have reached the threshold, and leaves once every shard
was scanned with it.  Lengths are so counted side by side, and phrases with a
rare part are never counted at all.

Which phrases have reached the threshold is kept in a table of fixed size,
``SLOTS`` bytes, that every task gets.  Two phrases may share its slots; then one
of them is counted earlier than need be, or in vain, but none is missed.  The
scans count hashed codes of phrases; a last scan counts the phrases found by
their words, so the results are exact.  It picks them with a finer table, of one
bit for each of ``BITS`` slots, that holds the frequent phrases alone.

Defined results: a NULL text is empty and a NULL language is ``und``; other
columns are ignored; equal rows count each; an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skumend.llm.storage import stored, stored_in_parts
from skumend.llm.words import hashed_words, mix, slices, text_bytes

SHARDS = 2
SLOTS = 1 << 24
BITS = 1 << 27
#: Phrase codes that are added up in a task before they leave it.
BUFFER = 1 << 22
#: Size of the names that are held in a task.
NAME_BYTES = 64 << 20
_NEVER = 255
#: Phrases have codes of 59 bits; the scan a phrase started with fits above them.
_CODE_BITS = np.uint64(59)
_CODE = (np.uint64(1) << _CODE_BITS) - np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)

# Signs between which no phrase runs on become line feeds; words end there and at blanks.
_BREAK = np.arange(256, dtype=np.uint8)
_BREAK[list(b".,;:!?\x0b\x0c\r")] = 10


class Words:
    """The words of a run of texts: places in ``raw``, codes by language, and the codes of the phrases they begin."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, langs: np.ndarray):
        self.raw = _BREAK[data[ends[0] : ends[-1]]]
        words, bounds, self.starts, self.stops = hashed_words(self.raw, ends - ends[0], places=True)
        self.text = np.repeat(np.arange(len(langs)), np.diff(bounds))
        # Both parts only grow, so two words have the same sum only within one piece of one text.
        self.piece = np.cumsum(self.raw == 10)[self.starts] + self.text if len(words) else self.text
        self.codes = mix(words + langs[self.text]) & _CODE

    def longer(self, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the phrases of ``length`` words, from ``codes`` of those one word shorter, and which lie in one piece."""
        whole = self.piece[: len(self.piece) - length + 1] == self.piece[length - 1 :]
        return mix(codes[:-1] * _ODD + self.codes[length - 1 :]) & _CODE, whole


def slots(codes: np.ndarray, size: int = SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each code in a table of ``size`` slots."""
    return (codes % np.uint64(size)).astype(np.int64), ((codes >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def _slots_of(code: Column, size: int) -> Column:
    """One row for each of the two slots of a code."""
    places = (code.bitwiseAND(size - 1), F.shiftrightunsigned(code, 32).bitwiseAND(size - 1))
    return F.explode(F.array(*[p.cast("int") for p in places]))


def reached(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """After which scan each phrase had reached the threshold, or ``_NEVER``; at times earlier than true, never later."""
    first, second = slots(codes)
    return np.maximum(table[first], table[second])


def frequent_bits(codes: DataFrame) -> np.ndarray:
    """The table of single bits with both slots of every ``code`` set; at most ``BITS / 64`` numbers reach the driver."""
    slot = codes.select(_slots_of(F.col("code"), BITS).alias("slot"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").bitwiseAND(63))
    rows = slot.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, "<i8")
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def is_frequent(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which phrases have both slots set: all frequent ones, and few others."""
    first, second = slots(codes, BITS)
    return (bits[first >> 3] >> (first & 7) & bits[second >> 3] >> (second & 7) & 1).astype(bool)


def _languages(column: pa.Array) -> np.ndarray:
    data, ends = text_bytes(column)
    raw = data.tobytes()
    known = {}
    out = np.empty(len(ends) - 1, np.uint64)
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        name = raw[a:b]
        if name not in known:
            known[name] = hash_bytes(name)
        out[i] = known[name]
    return mix(out)


def hash_bytes(name: bytes) -> int:
    """A 64-bit polynomial hash, the same in every process."""
    value = len(name)
    for byte in name:
        value = (value * 0x9E3779B97F4A7C15 + byte + 1) % (1 << 64)
    return value


def _added(codes: list[np.ndarray]) -> pa.RecordBatch:
    """Sums of codes that hold the scan they started with in their top bits: plain numbers sort fastest."""
    both, count = np.unique(np.concatenate(codes), return_counts=True)
    code, start = (both & _CODE).view(np.int64), (both >> _CODE_BITS).astype(np.int16)
    return pa.RecordBatch.from_arrays([pa.array(code), pa.array(start), pa.array(count)], ["code", "start", "n"])


def _scan(scan: int, longest: int, table: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count, in one shard, all phrases that take part in this scan."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, codes, held = table(), [], 0
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            langs = _languages(batch["lang"])
            for a, b in slices(ends):
                words = Words(data, ends[a : b + 1], langs[a:b])
                part = words.codes
                if scan < SHARDS:
                    codes.append(part)
                    held += len(part)
                for length in range(2, longest + 1):
                    if len(part) < 2:
                        break
                    since = reached(known, part)
                    start = np.maximum(since[:-1], since[1:]).astype(np.uint64) + np.uint64(1)
                    part, whole = words.longer(part, length)
                    due = whole & (start <= scan) & (scan < start + SHARDS)
                    codes.append(part[due] | start[due] << _CODE_BITS)
                    held += len(codes[-1])
                if held > BUFFER:
                    yield _added(codes)
                    codes, held = [], 0
        if codes:
            yield _added(codes)

    return run


class _Tally:
    """Counts of named phrases in compact arrays: names and counts as they came, and their places by code."""

    def __init__(self) -> None:
        self.codes, self.places, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.names: list[pa.Array] = []

    def add(self, codes: np.ndarray, counts: np.ndarray, names: Callable[[np.ndarray], pa.Array]) -> None:
        """Add different phrases; ``names`` spells those at the given places and is only asked for new ones."""
        at = np.searchsorted(self.codes, codes)
        old = at < len(self.codes)
        old[old] = self.codes[at[old]] == codes[old]
        self.counts[self.places[at[old]]] += counts[old]
        new = np.flatnonzero(~old)
        self.names.append(names(new))
        order = np.argsort(np.r_[self.codes, codes[new]], kind="stable")  # merges two sorted runs
        self.codes = np.r_[self.codes, codes[new]][order]
        self.places = np.r_[self.places, len(self.counts) + np.arange(len(new))][order]
        self.counts = np.r_[self.counts, counts[new]]

    def full(self) -> bool:
        return len(self.codes) > BUFFER // 4 or sum(n.nbytes for n in self.names) > NAME_BYTES

    def rows(self) -> pa.RecordBatch:
        names = pa.concat_arrays(self.names).cast(pa.large_string()).cast(pa.string())
        return pa.RecordBatch.from_arrays([names, pa.array(self.counts)], ["name", "n"])


class _Spelling:
    """Names of the phrases of ``words``: the head of their text, then the words in lower case with one blank between."""

    def __init__(self, words: Words, heads: list[bytes]):
        self.owner, self.heads = words.text, pa.array(heads, pa.large_binary())
        sizes = words.stops - words.starts + 1
        self.begin = np.r_[0, np.cumsum(sizes)]
        lower = np.frombuffer(words.raw.tobytes().lower() + b" ", np.uint8)
        self.text = lower[_ranges(words.starts, sizes)]
        self.text[self.begin[1:] - 1] = 32

    def names(self, first: np.ndarray, length: int) -> pa.Array:
        """Names of the phrases of ``length`` words that begin with the words at ``first``."""
        sizes = self.begin[first + length] - 1 - self.begin[first]
        ends, text = np.r_[0, np.cumsum(sizes)], self.text[_ranges(self.begin[first], sizes)]
        phrases = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(text)])
        heads = self.heads.take(pa.array(self.owner[first]))
        return pc.binary_join_element_wise(heads, phrases, pa.scalar(b"", pa.large_binary()))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _recount(longest: int, table: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases found by their words, each named by language and phrase; the empty phrase stands for all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tally = table(), _Tally()
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            langs, spelled = _languages(batch["lang"]), batch["lang"].to_pylist()
            heads = [lang.encode() + b"\t" for lang in spelled]
            for a, b in slices(ends):
                words = Words(data, ends[a : b + 1], langs[a:b])
                if not len(words.codes):
                    continue
                spelling, part = _Spelling(words, heads[a:b]), words.codes
                own, which = np.unique(np.array(heads[a:b], object), return_inverse=True)
                totals = np.bincount(which, np.bincount(words.text, minlength=b - a)).astype(np.int64)
                codes = np.array([hash_bytes(b"\0" + head) for head in own], np.uint64)
                tally.add(codes, totals, lambda new, own=own: pa.array(own[new].tolist(), pa.large_binary()))
                frequent = is_frequent(known, part)
                for length in range(1, longest + 1):
                    if length > 1:
                        if len(part) < 2:
                            break
                        # Every part of a frequent phrase is frequent.
                        frequent = frequent[:-1] & frequent[1:]
                        part, whole = words.longer(part, length)
                        frequent &= whole
                        frequent[frequent] = is_frequent(known, part[frequent])
                    at = np.flatnonzero(frequent)
                    code, first, count = np.unique(part[at], return_index=True, return_counts=True)
                    tally.add(code, count, lambda new, first=at[first], length=length: spelling.names(first[new], length))
                if tally.full():
                    yield tally.rows()
                    tally = _Tally()
        if len(tally.codes):
            yield tally.rows()

    return run


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``(lang, phrase, n)``: all phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    The empty phrase of each language counts all its words.
    """
    if SHARDS * longest > 32:
        raise ValueError("the scans of phrases this long don't fit into their codes")
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = stored_in_parts(texts.withColumn("shard", (F.monotonically_increasing_id() % SHARDS).cast("int")), "shards", "shard")
    table = np.full(SLOTS, _NEVER, np.uint8)
    counts, complete = None, []
    # Phrases of each length start at the latest when those one word shorter are complete.
    for scan in range(SHARDS * longest):
        shared = spark.sparkContext.broadcast(table)
        shard = texts.where(F.col("shard") == scan % SHARDS).select("lang", "text")
        new = shard.mapInArrow(_scan(scan, longest, lambda shared=shared: shared.value), "code long, start short, n long")
        both = new if counts is None else new.unionByName(counts.where(F.col("start") > scan - SHARDS))
        added = both.groupBy("code", "start").agg(F.sum("n").alias("n"))
        # Of complete phrases only the frequent ones are of use.
        counts = stored(added.where((F.col("n") >= least) | (F.col("start") > scan - SHARDS + 1)), "counts")
        complete.append(counts.where((F.col("n") >= least) & (F.col("start") <= scan - SHARDS + 1)).select("code"))
        # At most as many different slots as the table has.
        found = counts.where(F.col("n") >= least).select(_slots_of(F.col("code"), SLOTS).alias("slot")).distinct()
        slot = found.toArrow()["slot"].to_numpy()
        table = table.copy()
        table[slot[table[slot] == _NEVER]] = scan
    shared = spark.sparkContext.broadcast(frequent_bits(reduce(DataFrame.unionByName, complete)))
    exact = texts.select("lang", "text").mapInArrow(_recount(longest, lambda: shared.value), "name string, n long")
    exact = exact.groupBy("name").agg(F.sum("n").alias("n"))
    # The language ends at the last tab: phrases hold none.
    lang, phrase = F.regexp_extract("name", "(?s)^(.*)\t", 1), F.substring_index("name", "\t", -1)
    return exact.select(lang.alias("lang"), phrase.alias("phrase"), "n").where((F.col("n") >= least) | (F.col("phrase") == ""))


def _part(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language by how much their words belong together.

    ``docs`` needs ``lang`` and ``text``; A-Z are lower-cased.  A phrase is cut
    where its parts are least bound: ``score`` is a million times ``a * a / (l * r)``,
    rounded down, with ``a``, ``l`` and ``r`` the occurrences of the phrase and of
    its two parts.  A phrase is left out if a longer frequent one around it has
    at least ``share`` per cent of its occurrences.  Columns: ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.
    """
    found = stored(frequent_phrases(docs, least, longest), "phrases")
    words = F.split("phrase", " ")
    candidates = found.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    inner = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")
    around = candidates.where(F.size("words") > 2).select("lang", "words", "a", inner)
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start")
    around = around.select("lang", "words", "a", "length", start)
    around = around.groupBy("lang", _part(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = candidates.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    cut = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "a", "k",
        _part(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals, as the products may pass 64 bits; div is exact.
    wide = cut.select("*", *[F.col(c).cast("decimal(19,0)").alias(f"_{c}") for c in ("a", "l", "r")])
    scored = wide.withColumn("score", F.expr("(_a * _a * 1000000) div (_l * _r)"))
    least_bound = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least_bound.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(order))
    total = found.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= top).join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
