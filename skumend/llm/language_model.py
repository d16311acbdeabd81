"""Score texts with a Katz back-off model of word pairs learned from the corpus.

A pair seen in training has its count discounted by Good and Turing's rule.
What that frees is spread over the words not seen after the same word, in
proportion to their own chance, which in turn leaves room for unknown words.
Each token is looked up that way: pair, else word, else unknown.  The back-off
weight of every word is computed from all its successors, so the chances after
any word add up to one.

Neither words nor pairs fit into one process, so the counts live in tables of
*buckets*.  Texts are packed into batches of a few MB with a dictionary of
their own.  Each batch sends every bucket one row with the distinct entries it
needs counted there; a bucket adds the counts of all batches up and answers
each of them.  That moves each distinct entry of a batch once, not each token.
A word that starts a large share of all pairs is spread over several buckets.

Words are compared by 64-bit hashes.  Defined results: NULL texts are empty
and consist of the end token; without training text every token is unknown
and certain (score 0).  If no word is rare enough for a discount, one token is
set aside for unknown words, so every text has a finite score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumend.llm.storage import stored, stored_by
from skumend.llm.words import hashed_words, mix, slices, text_bytes

#: Counts up to this one are discounted by the number of entries seen once more often.
GOOD_TURING = 5
BATCH_BYTES = 4 << 20
#: Tokens for each bucket.
BUCKET_TOKENS = 1_000_000
END, BEGIN = np.uint64(1), np.uint64(2)

_BATCHES = "batch long, doc_id binary, train binary, ends binary, dictionary binary, codes binary, n_tokens long"
_WORDS = "bucket long, batch long, words binary, counts binary"
_PAIRS = "bucket long, batch long, first binary, runs binary, second binary, counts binary, singles binary, split binary"
_ANSWER = "bucket long, batch long, counts binary, followers binary, seen array<long>"


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as codes of a dictionary of hashed words, each closed with the end token."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, ends = text_bytes(batch["text"])
        train = batch["train"].to_numpy(zero_copy_only=False).astype(np.uint8)
        for a, b in slices(ends, BATCH_BYTES):
            parts = [hashed_words(data, ends[a + i : a + j + 1]) for i, j in slices(ends[a : b + 1])]
            lengths = np.concatenate([np.diff(bounds) for _, bounds in parts])
            tokens = np.insert(np.concatenate([words for words, _ in parts]), np.cumsum(lengths), END)
            dictionary, codes = np.unique(tokens, return_inverse=True)
            stops = np.cumsum(lengths + 1)
            row = [batch["row"].to_numpy()[a:b], train[a:b], stops, dictionary, codes.astype(np.uint32)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), *(_packed([x]) for x in row), pa.array([len(tokens)])],
                ["batch", "doc_id", "train", "ends", "dictionary", "codes", "n_tokens"],
            )
            number += 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    """The packed rows one by one; memory freed by the last one is given back before the next."""
    for batch in batches:
        for row in range(len(batch)):
            yield {c: batch[c][row] for c in batch.schema.names}
            pa.default_memory_pool().release_unused()


def _packed(arrays: list[np.ndarray]) -> pa.Array:
    """Each array as compressed bytes, all lowest bytes first: the higher bytes of counts and codes are mostly equal."""
    press = zstandard.ZstdCompressor(level=1)
    planes = (np.ascontiguousarray(x).reshape(-1).view(np.uint8).reshape(-1, x.itemsize).T for x in arrays)
    return pa.array([press.compress(np.ascontiguousarray(x)) for x in planes], pa.binary())


def _numbers(value: pa.Scalar, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(value.as_buffer()), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


@dataclass(frozen=True)
class Discounts:
    """What is left of a count, by count, the number of tokens and of different entries, and the chance of all others."""

    factor: np.ndarray
    total: int = 0
    distinct: int = 0
    spare: int = 0
    unknown: float = 1.0

    @classmethod
    def of(cls, seen: list[int]) -> Discounts:
        """``seen``: tokens, entries, and entries seen once, twice, .. ``GOOD_TURING + 1`` times.

        Where too few entries make the rule fail, half a token is taken off instead.
        """
        total, distinct, *n = seen
        factor = np.ones(GOOD_TURING + 2)
        rest = (GOOD_TURING + 1) * n[GOOD_TURING] / max(1, n[0])
        for r in range(1, GOOD_TURING + 1):
            turing = (r + 1) * n[r] / (r * n[r - 1]) if n[r - 1] else 0
            factor[r] = (turing - rest) / (1 - rest) if rest < 1 else 0
            if not 0 < factor[r] < 1:
                factor[r] = 1 - 0.5 / r
        low = np.arange(1, GOOD_TURING + 1) * np.array(n[:GOOD_TURING], float)
        freed = float(low.sum() - low @ factor[1 : GOOD_TURING + 1])
        spare = int(total > 0 and freed <= 0)  # nothing was discounted: set one token aside
        return cls(factor, total, distinct, spare, (freed + spare) / (total + spare) if total else 1.0)

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return self.factor[np.minimum(counts, GOOD_TURING + 1)]


def _summary(counts: np.ndarray) -> list[int]:
    some = counts[counts > 0]
    return [int(some.sum()), len(some), *(int((some == r).sum()) for r in range(1, GOOD_TURING + 2))]


def _chances(counts: np.ndarray, words: Discounts) -> np.ndarray:
    return np.where(counts > 0, words(counts) * counts / max(1, words.total + words.spare), words.unknown)


def _ask_words(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            dictionary, codes = _numbers(part["dictionary"], np.uint64), _numbers(part["codes"], np.uint32)
            lengths = np.diff(_numbers(part["ends"], np.int64), prepend=0)
            counts = np.bincount(codes[np.repeat(_numbers(part["train"], np.uint8) > 0, lengths)], minlength=len(dictionary))
            yield _by_bucket(dictionary % np.uint64(buckets), part["batch"].as_py(), {"words": dictionary, "counts": counts.astype(np.uint32)})

    return run


def _by_bucket(bucket: np.ndarray, batch: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]
    arrays = {k: v[order] for k, v in columns.items()}
    packed = [_packed([v[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]) for v in arrays.values()]
    return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(np.full(len(names), batch)), *packed], ["bucket", "batch", *arrays])


def _count_words(table: pa.Table) -> pa.Table:
    """Add up one bucket of words and answer every batch."""
    asked = [_numbers(x, np.uint64) for x in table["words"]]
    counts = np.concatenate([_numbers(x, np.uint32) for x in table["counts"]])
    _, place = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(place, counts).astype(np.int64)
    parts = np.split(total[place], np.cumsum([len(x) for x in asked])[:-1])
    seen = [_summary(total)] + [None] * (len(table) - 1)
    return pa.table(
        [table["bucket"], table["batch"], _packed(parts), pa.nulls(len(table), pa.binary()), pa.array(seen, pa.list_(pa.int64()))],
        ["bucket", "batch", "counts", "followers", "seen"],
    )


class _Pairs:
    """The distinct pairs of neighbouring tokens of a batch and where each of them is counted."""

    def __init__(self, part: dict[str, pa.Scalar], words: Discounts, buckets: int):
        self.dictionary, codes = _numbers(part["dictionary"], np.uint64), _numbers(part["codes"], np.uint32).astype(np.int64)
        self.ends = _numbers(part["ends"], np.int64)
        answers = sorted(((a["bucket"].as_py(), a["counts"]) for a in part["word_counts"]), key=lambda a: a[0])
        home = np.argsort(self.dictionary % np.uint64(buckets), kind="stable")
        self.counts = np.zeros(len(self.dictionary), np.int64)
        self.counts[home] = np.concatenate([_numbers(a, np.int64) for _, a in answers])
        self.codes, self.chance = codes, _chances(self.counts, words)
        before = np.r_[len(self.dictionary), codes[:-1]]
        before[self.ends[:-1]] = len(self.dictionary)  # the beginning of a text
        pair, self.place = np.unique(before * (len(self.dictionary) + 1) + codes, return_inverse=True)
        first, self.second = np.divmod(pair, len(self.dictionary) + 1)
        train = np.repeat(_numbers(part["train"], np.uint8) > 0, np.diff(self.ends, prepend=0))
        self.trained = np.bincount(self.place[train], minlength=len(pair)).astype(np.uint32)
        # A frequent first word is split by the second one; every batch finds the same split.
        # Texts begin as often as they end.
        often = np.r_[self.counts, self.counts[np.searchsorted(self.dictionary, END)]]
        split = 1 + often * buckets // max(1, words.total)
        self.first = np.r_[self.dictionary, BEGIN][first]
        self.split = split[first].astype(np.uint32)
        self.bucket = (mix(self.first) + mix(self.dictionary[self.second]) % self.split.astype(np.uint64)) % np.uint64(buckets)


def _ask_pairs(words: Discounts, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            p = _Pairs(part, words, buckets)
            out = _by_bucket(
                p.bucket,
                part["batch"].as_py(),
                {"first": p.first, "second": _short(p.dictionary[p.second]), "counts": p.trained, "singles": p.counts[p.second], "split": p.split},
            )
            runs = [_runs(_numbers(x, np.uint64), _numbers(y, np.uint32)) for x, y in zip(out["first"], out["split"], strict=True)]
            packed = {k: _packed([r[i] for r in runs]) for i, k in enumerate(("first", "runs", "split"))}
            yield pa.RecordBatch.from_arrays(
                [out["bucket"], out["batch"], packed["first"], packed["runs"], out["second"], out["counts"], out["singles"], packed["split"]],
                ["bucket", "batch", "first", "runs", "second", "counts", "singles", "split"],
            )

    return run


def _short(words: np.ndarray) -> np.ndarray:
    """The low six bytes of each hash: enough to tell the successors of one word apart."""
    return words.view(np.uint8).reshape(-1, 8)[:, :6]


def _long(short: np.ndarray) -> np.ndarray:
    words = np.zeros((len(short) // 6, 8), np.uint8)
    words[:, :6] = short.reshape(-1, 6)
    return words.view(np.uint64).ravel()


def _runs(first: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
    return first[starts], np.diff(np.r_[starts, len(first)]).astype(np.uint32), split[starts]


#: Facts about the successors of a word: how many were seen 1 .. GOOD_TURING times, the tokens of the others, and their chance as words.
_FACTS = GOOD_TURING + 2


def _count_pairs(words: Discounts) -> Callable[[pa.Table], pa.Table]:
    """Add up one bucket of pairs; answer every batch with their counts and the facts about each first word."""

    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind: [_numbers(x, kind) for x in table[name]]
        firsts, runs, seconds = column("first", np.uint64), column("runs", np.uint32), [_long(x) for x in column("second", np.uint8)]
        first, second = np.repeat(np.concatenate(firsts), np.concatenate(runs)), np.concatenate(seconds)
        _, at, place = np.unique(mix(first * np.uint64(3) + second), return_index=True, return_inverse=True)
        total = np.bincount(place, np.concatenate(column("counts", np.uint32))).astype(np.int64)
        chance = _chances(np.concatenate(column("singles", np.int64))[at], words)
        names, owner = np.unique(first[at], return_inverse=True)
        facts = np.zeros((len(names), _FACTS))
        for r in range(1, GOOD_TURING + 1):
            facts[:, r - 1] = np.bincount(owner, total == r, len(names))
        facts[:, GOOD_TURING] = np.bincount(owner, np.where(total > GOOD_TURING, total, 0), len(names))
        facts[:, GOOD_TURING + 1] = np.bincount(owner, np.where(total > 0, chance, 0), len(names))
        answers = np.split(total[place], np.cumsum([len(x) for x in seconds])[:-1])
        # Column by column, in which small counts compress well; only words that are split have large ones.
        about = [facts[np.searchsorted(names, x)].astype(np.float32).T for x in firsts]
        # Words that are split get their facts added up over all buckets; they are listed under batch -1.
        split = np.unique(np.concatenate(firsts)[np.concatenate(column("split", np.uint32)) > 1])
        seen = [_summary(total)] + [None] * len(table)
        return pa.table(
            [
                pa.array([*table["bucket"].to_pylist(), table["bucket"][0].as_py()], pa.int64()),
                pa.array([*table["batch"].to_pylist(), -1], pa.int64()),
                _packed([*answers, split]),
                _packed([*about, facts[np.searchsorted(names, split)]]),
                pa.array(seen, pa.list_(pa.int64())),
            ],
            ["bucket", "batch", "counts", "followers", "seen"],
        )

    return run


def back_off(facts: np.ndarray, pairs: Discounts) -> tuple[np.ndarray, np.ndarray]:
    """For each word the number its pair counts are divided by, and its back-off weight.

    A word without successors in training backs off with weight 1.  If none
    of its counts is discounted, one token is set aside for other successors.
    """
    each = facts[:, :GOOD_TURING] * np.arange(1, GOOD_TURING + 1)
    total = each.sum(axis=1) + facts[:, GOOD_TURING]
    kept = each @ pairs.factor[1 : GOOD_TURING + 1] + facts[:, GOOD_TURING]
    total = total + (total - kept < 1e-9)
    return total, np.where(kept > 0, (1 - kept / total) / np.maximum(1 - facts[:, GOOD_TURING + 1], 1e-12), 1.0)


def _score(words: Discounts, pairs: Discounts, split: dict[int, np.ndarray], buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _rows(batches):
            p = _Pairs(part, words, buckets)
            answers = sorted(((a["bucket"].as_py(), a["counts"], a["followers"]) for a in part["pair_counts"]), key=lambda a: a[0])
            home = np.argsort(p.bucket, kind="stable")
            counts = np.concatenate([_numbers(a[1], np.int64) for a in answers])
            facts = np.concatenate([_numbers(a[2], np.float32).reshape(_FACTS, -1).T for a in answers]).astype(np.float64)
            first = p.first[home]
            new = np.r_[True, (first[1:] != first[:-1]) | (p.bucket[home][1:] != p.bucket[home][:-1])]
            for i in np.flatnonzero(p.split[home][new] > 1):
                facts[i] = split[int(first[new][i])]
            total, weight = (x[np.cumsum(new) - 1] for x in back_off(facts, pairs))
            chance = np.where(counts > 0, pairs(counts) * counts / total, weight * p.chance[p.second[home]])
            score = np.empty(len(home))
            score[home] = np.log10(chance)
            starts = np.r_[0, p.ends[:-1]]
            add = lambda values: pa.array(np.add.reduceat(values, starts))
            base = np.log10((p.counts + 0.5) / (words.total + 0.5 * (words.distinct + 1)))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_numbers(part["doc_id"], np.int64)),
                    pa.array(np.diff(p.ends, prepend=0)),
                    add((p.counts > 0).astype(np.int64)[p.codes]),
                    add(base[p.codes]),
                    add(score[p.place]),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    return run


def _seen(answers: DataFrame) -> list[int]:
    sums = [F.coalesce(F.sum(F.col("seen")[i]), F.lit(0)) for i in range(GOOD_TURING + 3)]
    return list(answers.where("seen is not null").agg(*sums).first())


def _answered(batches: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    rows = answers.where("batch >= 0").groupBy("batch").agg(F.collect_list(F.struct("bucket", "counts", "followers")).alias(name))
    return batches.join(rows, "batch")


def score_texts(docs: DataFrame, train: Column) -> DataFrame:
    """Base-10 log-probability of every text under a model of the texts where ``train`` holds.

    ``docs`` needs an integer ``doc_id`` and ``text``.  Returns ``doc_id,
    n_tokens, n_known, train_tokens, base_score, score``; ``base_score`` is
    that of single words with half a token added to each count.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING)).alias("row"), "text", F.coalesce(train, F.lit(True)).alias("train"))
    batches = stored_by(rows.mapInArrow(_encoded, _BATCHES), "texts", "batch")
    tokens = batches.agg(F.sum("n_tokens")).first()[0] or 0
    buckets = max(8, tokens // BUCKET_TOKENS)

    counted = stored(batches.mapInArrow(_ask_words(buckets), _WORDS).groupBy("bucket").applyInArrow(_count_words, _ANSWER), "words")
    words = Discounts.of(_seen(counted))
    batches = _answered(batches, counted, "word_counts")

    asked = batches.mapInArrow(_ask_pairs(words, buckets), _PAIRS)
    paired = stored(asked.groupBy("bucket").applyInArrow(_count_pairs(words), _ANSWER), "pairs")
    pairs = Discounts.of(_seen(paired))
    split: dict[int, np.ndarray] = {}
    shared = paired.where("batch = -1").select("counts", "followers").toArrow()  # at most a few words for each bucket
    for names, about in zip(shared["counts"], shared["followers"], strict=True):
        for word, facts in zip(_numbers(names, np.uint64).tolist(), _numbers(about, np.float64).reshape(-1, _FACTS), strict=True):
            split[word] = split.get(word, 0) + facts
    scored = _answered(batches, paired, "pair_counts").mapInArrow(
        _score(words, pairs, split, buckets), "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    doc_id = F.when(F.col("doc_id") != MISSING, F.col("doc_id")).alias("doc_id")
    return scored.select(doc_id, "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")


#: Stands for a missing id inside packed batches.
MISSING = -(1 << 63)
