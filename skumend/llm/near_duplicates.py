"""Near-duplicate documents: MinHash bands, odd sketches, and exact confirmation.

1. Every text becomes its set of distinct word shingles.  Texts with equal
   sets are one *node* (the smallest id of them), so exact copies cost nothing
   further on.
2. A node has ``BANDS * ROWS`` MinHash samples.  Nodes that agree in all rows
   of a band meet in a bucket.  There the samples folded into a parity bitmap
   (an odd sketch) estimate their similarity: the number of differing bits of
   two bitmaps tells how many samples differ.
3. Nodes with an estimate close to the threshold or above form *clusters*.
   Only clusters bring the full shingle sets together, and a link counts only
   if the sets confirm it.

Within a bucket or cluster all members are compared by matrix products, but
only a spanning forest of their links leaves the task, so output grows with
the members and not with their pairs.  Groups beyond ``BLOCK`` members are
split into blocks, and every pair of blocks is a task of its own: one group
can hold a third of all documents without landing in one task or losing links.

Defined results: NULL, empty or blank texts have no shingles and are linked
with nothing; a document without an id is never linked; rows that share an id
count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumend.llm.components import components
from skumend.llm.storage import small, stored
from skumend.llm.words import mix, shingle_sets, slices, text_bytes

BANDS, ROWS = 25, 5
SKETCH_BITS = 512
#: How far below the threshold an estimate may lie for the pair to be confirmed on full sets:
#: over four standard deviations of the estimate.
SLACK = 0.2
#: Members of a group compared in one task.
BLOCK = 256

_rng = np.random.default_rng(9)
_FACTOR = _rng.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None] | np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty shingle set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(least, (short[i : i + 4096] * _FACTOR + _SHIFT).min(axis=1), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and row of ``samples`` (documents x samples)."""
    parts = samples.astype(np.uint64).reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        key = mix(key * np.uint64(31) + parts[:, :, i])
    return key.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps: a bit is set if an odd number of samples hash to it."""
    n, k = samples.shape
    place = mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flat = place.astype(np.int64) + np.arange(n)[:, None] * SKETCH_BITS
    bits = np.bincount(flat.ravel(), minlength=n * SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8).reshape(n, SKETCH_BITS), axis=1)


def differing_bits(similarity: float) -> float:
    """Expected number of bits in which the sketches of two sets of this similarity differ."""
    return SKETCH_BITS * (1 - np.exp(-4 * BANDS * ROWS * (1 - similarity) / SKETCH_BITS)) / 2


_FEATURES = "doc_id long, n_shingles long, low long, high long, bands array<long>, sketch binary"


def _features(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            for first, last in slices(ends):
                counts, sums, samples = [], [], []
                for s in shingle_sets(data, ends[first : last + 1], size):
                    counts.append(len(s))
                    sums.append((s.sum(), mix(s).sum()))
                    samples.append(minhash(s) if len(s) else np.zeros(BANDS * ROWS, np.uint32))
                samples, sums = np.array(samples), np.array(sums, np.uint64).view(np.int64)
                keys, sketches = band_keys(samples), odd_sketches(samples)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][first:last].cast(pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(sums[:, 0]),
                        pa.array(sums[:, 1]),
                        pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()),
                        pa.array([row.tobytes() for row in sketches], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "low", "high", "bands", "sketch"],
                )

    return run


def _sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            for first, last in slices(ends):
                sets = [s.tobytes() for s in shingle_sets(data, ends[first : last + 1], size)]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part["cluster"], part["node"], pa.array(sets, pa.binary())], ["cluster", "node", "payload"]
                )

    return run


def spanning_links(close: np.ndarray) -> Iterator[tuple[int, int]]:
    """A spanning forest of the graph with this symmetric boolean matrix, as (root, member) pairs."""
    left = np.ones(len(close), bool)
    for root in range(len(close)):
        if not left[root]:
            continue
        left[root] = False
        front = close[root] & left
        while front.any():
            left &= ~front
            for member in np.flatnonzero(front):
                yield root, int(member)
            front = close[front].any(axis=0) & left


def close_sketches(payload: list[bytes], similarity: float) -> np.ndarray:
    """Which pairs of odd sketches have an estimated similarity of at least ``similarity``."""
    bits = np.unpackbits(np.frombuffer(b"".join(payload), np.uint8).reshape(len(payload), -1), axis=1)
    bits = bits.astype(np.float32)
    ones = bits.sum(axis=1)
    return ones[:, None] + ones[None, :] - 2 * (bits @ bits.T) <= differing_bits(similarity)


def close_sets(payload: list[bytes], percent: int) -> np.ndarray:
    """Which pairs of shingle sets have 100 * intersection >= percent * union, counted exactly."""
    sets = [np.frombuffer(p, np.uint64) for p in payload]
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _links(close: Callable[[list[bytes]], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for group in batch["members"]:
                members = sorted((m["node"].as_py(), m["payload"].as_py()) for m in group)
                nodes = [m[0] for m in members]
                links += [(nodes[a], nodes[b]) for a, b in spanning_links(close([m[1] for m in members]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"]
            )

    return run


def _linked(members: DataFrame, key: str, close: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that connect what ``close`` finds alike among the members of each ``key``.

    ``members`` has ``key``, ``node`` and ``payload``.  A group is dealt into
    blocks of about ``BLOCK`` members; a task gets two blocks of a group.
    """
    sizes = members.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("node"), blocks)
    other = F.explode(F.when(blocks <= 2, F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    tiles = (
        members.join(sizes, key)
        .select(key, "node", "payload", block.alias("block"), other.alias("other"), blocks.alias("blocks"))
        .where("blocks <= 2 or block != other")
        .groupBy(
            key,
            F.when(F.col("blocks") <= 2, 0).otherwise(F.least("block", "other")).alias("i"),
            F.when(F.col("blocks") <= 2, 0).otherwise(F.greatest("block", "other")).alias("j"),
        )
        .agg(F.collect_list(F.struct("node", "payload")).alias("members"))
    )
    return tiles.select("members").mapInArrow(_links(close), "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest
    doc_id reachable over links, itself included) and ``kept`` (whether it is
    that document).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = stored(docs.mapInArrow(_features(words), _FEATURES), "shingles")
    same = ["n_shingles", "low", "high"]
    full = features.where("n_shingles > 0 and doc_id is not null")
    nodes = full.groupBy(*same).agg(F.min("doc_id").alias("node"), F.min(F.struct("bands", "sketch")).alias("f"))
    buckets = nodes.select("node", F.col("f.sketch").alias("payload"), F.explode("f.bands").alias("bucket"))
    near = (percent / 100) - SLACK
    clusters = components(_linked(buckets, "bucket", lambda p: close_sketches(p, near)))
    clusters = clusters.select("node", F.col("component").alias("cluster"))
    # While the clusters are small enough to be sent to every task, the texts needn't be shuffled.
    sets = docs.join(small(clusters), docs["doc_id"] == clusters["node"]).select("cluster", "node", "text")
    sets = sets.mapInArrow(_sets(words), "cluster long, node long, payload binary")
    confirmed = _linked(sets, "cluster", lambda p: close_sets(p, percent))
    copies = full.join(nodes.select("node", *same), same).where("doc_id != node")
    groups = components(confirmed.unionByName(copies.select(F.col("node").alias("a"), F.col("doc_id").alias("b"))))
    found = features.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
