"""Find benchmark items inside documents, with Spark expressions only.

Only places where a document shares a five-word shingle with an item can hold
a copy of it.  From each such place a *window* as long as the item is cut, at
the offset where the item would have to start.  Each window gets a 64-bit
SimHash fingerprint of its words and is matched with those of the items it was
cut for, the ones of its length:
fingerprints within ``RADIUS`` bits of each other differ in at most
``RADIUS // BLOCKS`` bits of at least one of ``BLOCKS`` blocks, so an index of
all such block values misses none.  A match counts if the word shingles,
weighted by how often they occur, have a similarity of 0.8 or more.

Words are runs of letters and digits in lower case, so changed punctuation
and capitals don't hide a copy.  In scripts written without spaces each
character is a word.

Defined results: NULL texts and items are empty, and empty items never match;
an item with fewer than five words is one shingle, so only its exact words in
a row match, which may be chance (``n_words`` tells); documents or items
without an id are left out; rows that share an id count as one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumend.llm.storage import MAX_BROADCAST_ROWS, small, stored

SHINGLE = 5
BLOCKS, RADIUS = 8, 15

_BLOCK_BITS = 64 // BLOCKS
_FLIPS = [
    sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(_BLOCK_BITS), n)
]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once although ``body`` uses it for every element of a loop."""
    return F.transform(F.array(value), body)[0]


#: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
_UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def words(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _UNSPACED, " $0 ")
    return F.regexp_extract_all(spaced, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(word: Column, size: int = SHINGLE) -> Column:
    """Hashes of all shingles of ``size`` words in order; none if there are fewer words."""
    hashed = F.transform(word, lambda w, i: F.xxhash64(w, *(F.get(word, i + k) for k in range(1, size))))
    return F.slice(hashed, 1, F.greatest(F.size(word) - (size - 1), F.lit(0)))


def item_shingles(word: Column) -> Column:
    """The five-word shingles of a text with that many words, else its whole sequence as one."""
    found = F.when(F.size(word) >= SHINGLE, shingles(word))
    for size in range(1, SHINGLE):
        found = found.when(F.size(word) == size, shingles(word, size))
    return found.otherwise(F.array().cast("array<bigint>"))


def counted(values: Column) -> Column:
    """A multiset as a set: the n-th occurrence of a value becomes an element of its own."""
    return _with(
        F.array_sort(values),
        lambda ordered: F.transform(ordered, lambda v, i: F.xxhash64(v, i - F.array_position(ordered, v))),
    )


def simhash(word: Column) -> Column:
    """64-bit fingerprint: bit b is set if most word hashes have it set.

    Two bits are counted at a time, 32 bits apart in one long.
    """
    lanes = F.lit(0x0000000100000001)

    def bit(count: Column, place: Column) -> Column:
        return F.call_function("shiftleft", (count * 2 > F.size(word)).cast("long"), place)

    def pair(hashes: Column, shift: Column) -> Column:
        counts = F.aggregate(
            hashes, F.lit(0).cast("long"), lambda total, h: total + F.call_function("shiftrightunsigned", h, shift).bitwiseAND(lanes)
        )
        return _with(
            counts,
            lambda c: bit(c.bitwiseAND(F.lit(0xFFFFFFFF)), shift).bitwiseOR(bit(F.call_function("shiftrightunsigned", c, F.lit(32)), shift + 32)),
        )

    return _with(
        F.transform(word, lambda w: F.xxhash64(w)),
        lambda hashes: F.aggregate(
            F.sequence(F.lit(0), F.lit(31)), F.lit(0).cast("long"), lambda bits, s: bits.bitwiseOR(pair(hashes, s))
        ),
    )


def _block(fingerprint: Column, number: Column) -> Column:
    shifted = F.call_function("shiftrightunsigned", fingerprint, (number * _BLOCK_BITS).cast("int"))
    return shifted.bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))


def benchmark_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, similarity, first_word, n_words)``: the best copy of each item in each document.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and
    ``text``.  Documents without a copy don't appear.
    """
    docs = docs.where("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))
    items = (
        items.where("item_id is not null")
        .select("item_id", words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.size("words").alias("n_words"))
    )
    places = items.select("n_words", F.posexplode(item_shingles(F.col("words"))).alias("at", "shingle")).distinct()
    short = [r["n_words"] for r in items.where(F.col("n_words") < SHINGLE).select("n_words").distinct().collect()]
    parts = [docs.select("doc_id", F.posexplode(shingles(F.col("words"), n)).alias("place", "shingle")) for n in (SHINGLE, *short)]
    hits = reduce(DataFrame.unionByName, parts).join(small(places), "shingle")
    starts = hits.select("doc_id", (F.col("place") - F.col("at")).alias("first"), "n_words").distinct()
    windows = docs.join(small(stored(starts, "windows")), "doc_id")
    first = F.greatest("first", F.lit(0))
    cut = F.slice("words", first + 1, F.least("first", F.lit(0)) + F.col("n_words"))
    windows = windows.select("doc_id", "n_words", first.alias("first_word"), cut.alias("cut"))
    windows = windows.select("*", simhash(F.col("cut")).alias("print"), counted(item_shingles(F.col("cut"))).alias("shingles"))
    numbers = F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    windows = windows.select("*", F.explode(numbers).alias("block")).withColumn("value", _block(F.col("print"), F.col("block")))

    index = items.select("item_id", "n_words", simhash(F.col("words")).alias("item_print")).select("*", F.explode(numbers).alias("block"))
    flips = F.explode(F.array(*[F.lit(x).cast("long") for x in _FLIPS])).alias("flip")
    index = index.select("*", flips).withColumn("value", _block(F.col("item_print"), F.col("block")).bitwiseXOR(F.col("flip")))

    apart = F.col("print").bitwiseXOR(F.col("item_print"))
    agreeing = F.transform(numbers, lambda b: F.bit_count(_block(apart, b)) <= RADIUS // BLOCKS)
    # A pair can meet in several blocks; the first of them counts.
    near = windows.join(small(index.drop("flip")), ["n_words", "block", "value"]).where(
        (F.bit_count(apart) <= RADIUS) & (F.array_position(agreeing, F.lit(True)) == F.col("block") + 1)
    )
    wanted = items.select("item_id", counted(item_shingles(F.col("words"))).alias("item_shingles"))
    n_shingles = items.agg(F.sum("n_words")).first()[0] or 0
    near = near.join(F.broadcast(wanted) if n_shingles <= MAX_BROADCAST_ROWS else wanted, "item_id")
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    near = near.withColumn("similarity", common / (F.size("shingles") + F.size("item_shingles") - common))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("first"), F.size("cut").alias("n_words"))).alias("best")
    return (
        near.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.first")).alias("first_word"), "best.n_words")
    )
