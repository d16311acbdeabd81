"""Decide by its address whether a page is worth fetching.

Rules for hosts and paths come first.  For all other addresses two character
models decide: one of the addresses the rules allow, one of those they block.
Both are variable-order Markov models: the chance of a character after the
last ``ORDER`` ones leans on the chance after fewer of them where the longer
context is rare.  The difference of the two log-likelihoods, divided by the
length, is compared with a threshold that separates held-out addresses best.

Contexts are counted by their very characters, over all addresses with a rule.
The model keeps each character after a context that makes up at least one in
``DETAIL`` of all characters counted; rarer ones are left to the shorter
contexts.  So it has at most ``DETAIL`` entries for each length of context,
however many pages there are, and no two contexts share a count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skumend.llm.storage import stored
from skumend.llm.words import slices, text_bytes

ORDER = 5
DETAIL = 1 << 17
#: Characters in context that are added up in a task before they leave it.
BUFFER = 1 << 22
#: Weight of the shorter context, in characters seen.
BACK_OFF = 2.0


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), upper, upper.lower())
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text like ``net/``, and its verdict; NULL without one."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _contexts(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """For 0 to ``ORDER`` characters before each one, a number that spells out their count, them and the character.

    The character takes the lowest 8 bits, each one before it 9, with 0 for the start of the address.
    """
    raw = data[ends[0] : ends[-1]].astype(np.int64)
    place = np.arange(len(raw)) - np.repeat(ends[:-1] - ends[0], np.diff(ends))
    context = np.zeros(len(raw), np.int64)
    for order in range(ORDER + 1):
        if order:
            before = np.zeros(len(raw), np.int64)
            before[order:] = raw[:-order] + 1
            before[place < order] = 0
            context = context | before << (9 * order - 9)
        yield (order << 9 * ORDER | context) << 8 | raw


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each character follows each context, in blocked and in allowed addresses; added up as far as memory allows."""

    def added() -> pa.RecordBatch:
        entry, which = np.unique(np.concatenate(seen), return_inverse=True)
        allowed = np.bincount(which, np.concatenate(sides), len(entry)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(entry), pa.array(np.bincount(which) - allowed), pa.array(allowed)], ["entry", "blocked", "allowed"])

    seen, sides, held = [], [], 0
    for batch in batches:
        data, ends = text_bytes(batch["address"])
        allowed = batch["allowed"].to_numpy(zero_copy_only=False)
        for a, b in slices(ends):
            for part in _contexts(data, ends[a : b + 1]):
                seen.append(part)
                sides.append(np.repeat(allowed[a:b], np.diff(ends[a : b + 1])))
                held += len(part)
            if held > BUFFER:
                yield added()
                seen, sides, held = [], [], 0
    if held:
        yield added()


@dataclass(frozen=True)
class UrlModel:
    """Entries of blocked and of allowed addresses, and the least score of an address worth fetching.

    ``entries`` are sorted and closed by one that never occurs.  ``counts`` and
    ``totals`` have a row for each kind: how often the character follows the
    context, and how often any character of the model does.
    """

    entries: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    threshold: float = 0.0

    @classmethod
    def of(cls, entries: np.ndarray, counts: np.ndarray) -> UrlModel:
        order = np.argsort(entries)
        entries, counts = entries[order], counts[:, order]
        _, context = np.unique(entries >> 8, return_inverse=True)
        totals = np.array([np.bincount(context, c)[context] if len(c) else c for c in counts])
        pad = lambda x: np.pad(x, ((0, 0), (0, 1))).astype(np.float64)
        return cls(np.append(entries, np.iinfo(np.int64).max), pad(counts), pad(totals))

    def score(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Mean log-likelihood ratio per character; 0 for empty addresses."""
        chance = np.full((2, int(ends[-1] - ends[0])), 1 / 256)
        for seen in _contexts(data, ends):
            entry, which = np.unique(seen, return_inverse=True)
            at = np.searchsorted(self.entries, entry)
            near = np.searchsorted(self.entries, entry >> 8 << 8)  # the first entry of the same context, if there is one
            same = self.entries[near] >> 8 == entry >> 8
            found = self.entries[at] == entry
            for k in (0, 1):
                count, total = self.counts[k][at] * found, self.totals[k][near] * same
                chance[k] = (count[which] + BACK_OFF * chance[k]) / (total[which] + BACK_OFF)
        ratio = np.concatenate([[0], np.cumsum(np.log(chance[1]) - np.log(chance[0]))])
        places = ends - ends[0]
        return (ratio[places[1:]] - ratio[places[:-1]]) / np.maximum(np.diff(ends), 1)


def _scored(pages: DataFrame, model: UrlModel) -> DataFrame:
    shared = pages.sparkSession.sparkContext.broadcast(model)
    schema = pages.withColumn("url_score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["address"])
            parts = [shared.value.score(data, ends[a : b + 1]) for a, b in slices(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts) if parts else np.zeros(0))], schema.names)

    return pages.mapInArrow(run, schema)


def train(labelled: DataFrame) -> UrlModel:
    """Fit on ``labelled(address, allowed)``; one address in five only serves to set the threshold.

    Without addresses of both kinds the threshold is 0.
    """
    held = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    seen = labelled.where(~held).mapInArrow(_counts, "entry long, blocked long, allowed long")
    counted = stored(seen.groupBy("entry").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")), "contexts")
    both = F.col("blocked") + F.col("allowed")
    # Each character is counted once for every length of context.
    characters = (counted.agg(F.sum(both)).first()[0] or 0) // (ORDER + 1)
    kept = counted.where(both * DETAIL >= characters).toArrow()
    model = UrlModel.of(kept["entry"].to_numpy(), np.array([kept["blocked"].to_numpy(), kept["allowed"].to_numpy()]))
    bins = _scored(labelled.where(held), model).groupBy("allowed", F.round(F.greatest(F.least("url_score", F.lit(5.0)), F.lit(-5.0)), 2).alias("s")).count()
    good, bad = {}, {}
    for row in bins.collect():  # at most 1,001 scores for each kind
        (good if row["allowed"] else bad)[row["s"]] = row["count"]
    if not good or not bad:
        return model
    right = lambda t: sum(n for s, n in good.items() if s >= t) / sum(good.values()) + sum(n for s, n in bad.items() if s < t) / sum(bad.values())
    scores = sorted({*good, *bad})
    best = max(range(len(scores)), key=lambda i: right(scores[i]))
    # Half way to the next lower score.
    return replace(model, threshold=(scores[max(0, best - 1)] + scores[best]) / 2)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, url_score`` for every row of ``pages(page_id, url)``."""
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    pages = pages.select("*", name.alias("rule"), verdict.alias("ruled"), F.concat("host", "path").alias("address"))
    model = train(pages.where("ruled is not null").select("address", (F.col("ruled") == "allow").alias("allowed")))
    judged = F.when(F.col("url_score") >= model.threshold, "allow").otherwise("block")
    return _scored(pages, model).select("page_id", "host", "path", "rule", F.coalesce("ruled", judged).alias("verdict"), "url_score")
