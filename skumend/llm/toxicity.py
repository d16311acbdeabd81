"""Toxicity scores from a support vector machine over a gappy string kernel.

Two words are alike if they share many subsequences of three characters, each
discounted by the characters it skips, so ``idiot``, ``id1iot`` and
``idi-ot`` stay close to each other.  A word is compared with a set of
landmark words (the Nyström method), and a linear support vector machine is
trained on these similarities.

The kernel is an inner product of subsequence weights.  After training, the
landmarks and their coefficients therefore fold into one weight per
subsequence, and scoring a word costs the same however many landmarks there
are.  A document is judged by its most toxic words; a small logistic model on
top, fitted on the labelled documents, turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumend.llm.storage import small, stored
from skumend.llm.words import hashed_words, slices, text_bytes

#: Bound of each class of labelled documents the model is fitted on.
MAX_LABELLED = 4_000
LANDMARKS = 400
MAX_WORDS = 6_000
#: Most frequent words of the labelled documents that are looked at.
MAX_VOCABULARY = 200_000
#: Discount for each skipped character, and the longest stretch of a subsequence.
DECAY, SPAN = 0.5, 5
#: Words judged at once.
CHUNK = 20_000

# Character codes: 1-26 letters, 27 other digits, 28 the edge of a word, 29-63 bytes of other
# alphabets; 0 is dropped (punctuation).  Digits and signs used in place of letters count as those.
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[48:58] = 27
for _sign, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _CODE[_sign] = _letter - 96
_CODE[128:] = 29 + np.arange(128) % 35
_EDGE = 28
_SIZE = 64**3
#: Names of the columns that hold the evidence until it is turned into a score.
TOP, NUMBER = "_toxicity_top", "_toxicity_number"


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of three characters within ``SPAN``: code, discount, and index of the word."""
    data = np.frombuffer(b"".join(words), np.uint8)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    codes = _CODE[data]
    owner, codes = owner[codes > 0], codes[codes > 0]
    # An edge before and after each word that has characters left.
    n = np.bincount(owner, minlength=len(words))
    filled = np.flatnonzero(n)
    before = np.concatenate([[0], np.cumsum(n[filled])])
    codes = np.insert(codes, np.repeat(before, 2)[1:-1], _EDGE) if len(filled) else codes
    owner = np.repeat(filled, n[filled] + 2)
    found = []
    for last in range(2, SPAN):
        same = owner[last:] == owner[:-last]
        for middle in range(1, last):
            code = codes[:-last] * 4096 + codes[middle : middle - last] * 64 + codes[last:]
            found.append((code[same], np.full(int(same.sum()), DECAY ** (last - 2)), owner[:-last][same]))
    code, weight, index = (np.concatenate(x) for x in zip(*found, strict=True))
    return code, weight, index


def _norms(weight: np.ndarray, index: np.ndarray, n: int) -> np.ndarray:
    return np.sqrt(np.maximum(np.bincount(index, weight * weight, n), 1))


def kernel(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Similarity of every left word to every right word."""
    code, weight, index = subsequences(right)
    scaled = weight / _norms(weight, index, len(right))[index]
    codes, column = np.unique(code, return_inverse=True)
    table = np.zeros((len(codes) + 1, len(right)), np.float32)
    np.add.at(table, (column, index), scaled)
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(left), 500):
        part = left[start : start + 500]
        code, weight, index = subsequences(part)
        place = np.searchsorted(codes, code)
        place[(place == len(codes)) | (codes[np.minimum(place, len(codes) - 1)] != code)] = len(codes)
        known = place < len(codes)
        dense = np.zeros((len(part), len(codes) + 1), np.float32)
        np.add.at(dense, (index[known], place[known]), (weight / _norms(weight, index, len(part))[index])[known])
        out[start : start + 500] = dense @ table
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each subsequence and offset for words; coefficients of the document-level model."""

    table: np.ndarray
    offset: float
    top: tuple[float, ...]

    def words(self, words: list[bytes]) -> np.ndarray:
        """Signed distance of each word from the separating plane; above 0 is toxic."""
        code, weight, index = subsequences(words)
        total = np.bincount(index, weight * self.table[code], len(words))
        return total / _norms(weight, index, len(words)) + self.offset

    def evidence(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Per text: the largest word value, and the number of toxic words (logarithm).

        A word spelled with spaces, letter by letter, is judged as one.
        """
        n = len(ends) - 1
        words, bounds, starts, stops = hashed_words(data, ends, places=True)
        out = np.zeros((n, 2))
        out[:, 0] = -1
        if not len(words):
            return out
        _, first, which = np.unique(words, return_index=True, return_inverse=True)
        raw = data[ends[0] : ends[-1]].tobytes()
        value = self.judged(raw, starts[first], stops[first])[which]
        owner = np.repeat(np.arange(n), np.diff(bounds))
        lead = np.frombuffer(raw, np.uint8)[starts]
        letter = stops - starts == 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        begin, end = spelled_out(letter, owner)
        value = np.concatenate([value, self.judged(raw, starts[begin], stops[end])])
        owner = np.concatenate([owner, owner[begin]])
        np.maximum.at(out[:, 0], owner, np.clip(value, -1, 1))
        out[:, 1] = np.log1p(np.bincount(owner[value > 0], minlength=n))
        return out

    def judged(self, raw: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Values of the words at these places, a bounded number at a time."""
        found = [np.zeros(0)]
        for i in range(0, len(starts), CHUNK):
            places = zip(starts[i : i + CHUNK].tolist(), stops[i : i + CHUNK].tolist(), strict=True)
            found.append(self.words([raw[a:b] for a, b in places]))
        return np.concatenate(found)


def spelled_out(single: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of each run of three or more one-letter words within a text."""
    at = np.flatnonzero(single)
    if not len(at):
        return at, at
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(owner[at]) > 0))
    begin, end = at[np.concatenate([[0], breaks + 1])], at[np.concatenate([breaks, [len(at) - 1]])]
    long = end - begin >= 2
    return begin[long], end[long]


def _separate(toxic: list[bytes], clean: list[bytes]) -> tuple[np.ndarray, float]:
    """Train the support vector machine on labelled words; returns subsequence weights and offset."""
    rng = np.random.default_rng(7)
    landmarks = [part[i] for part in (toxic, clean) for i in rng.permutation(len(part))[: LANDMARKS // 2]]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    good = values > 1e-3
    project = vectors[:, good] / np.sqrt(values[good])
    x = np.c_[kernel(toxic + clean, landmarks) @ project, np.ones(len(toxic) + len(clean))]
    y = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    cost = np.where(y > 0, 0.5 / max(1, len(toxic)), 0.5 / max(1, len(clean)))
    # Squared hinge loss, minimised by Newton steps on the rows inside the margin.
    w, ridge = np.zeros(x.shape[1]), 1e-5 * np.eye(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        done = np.allclose(new, w, atol=1e-8)
        w = new
        if done:
            break
    share = project @ w[:-1]
    code, weight, index = subsequences(landmarks)
    table = np.bincount(code, weight / _norms(weight, index, len(landmarks))[index] * share[index], _SIZE)
    return table, float(w[-1])


def fit_words(toxic: list[bytes], clean: list[bytes], rounds: int = 4) -> tuple[np.ndarray, float]:
    """Train on the toxic words against the clean words that are hardest to tell from them.

    ``clean`` is in order of falling frequency.  The first round takes its
    most frequent words; each further round adds those the last one took for toxic.
    """
    used = clean[: MAX_WORDS // 2]
    for _ in range(rounds):
        table, offset = _separate(toxic, used)
        model = ToxicityModel(table, offset, ())
        value = np.concatenate([model.words(clean[i : i + 20_000]) for i in range(0, len(clean), 20_000)] or [np.zeros(0)])
        hard = [clean[i] for i in np.argsort(-value, kind="stable")[: MAX_WORDS // 4] if value[i] > -0.5]
        new = sorted(set(hard) - set(used))
        if not new:
            break
        used = used + new
    return table, offset


def telling(toxic_docs: np.ndarray, clean_docs: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Whether a word is in so many more toxic documents than clean ones that chance is ruled out.

    The likelihood gain over a common rate must exceed the logarithm of the number of words tried.
    """
    a, c = toxic_docs.astype(float), clean_docs.astype(float)
    share = n_toxic / max(1, n_toxic + n_clean)
    rate = a / np.maximum(a + c, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(a > 0, a * np.log(rate / share), 0) + np.where(c > 0, c * np.log((1 - rate) / (1 - share)), 0)
    return (rate > 3 * share / (1 + 2 * share)) & (gain > np.log(len(a) + 1))


def fit_documents(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression from the evidence in labelled documents to their labels."""
    x, w = np.c_[evidence, np.ones(len(evidence))], np.zeros(evidence.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + 1e-4 * np.eye(x.shape[1])
        w -= np.linalg.solve(hessian, x.T @ (p - toxic) / len(x) + 1e-4 * w)
    return tuple(w.tolist())


def _stretched(words: list[bytes]) -> list[bytes]:
    """Two copies of each word with a letter inserted, as writers do to slip past word lists."""
    rng = np.random.default_rng(3)
    out = []
    for word in words:
        for _ in range(2 * (len(word) > 4)):
            at = int(rng.integers(2, len(word) - 1))
            out.append(word[:at] + bytes([int(rng.integers(97, 123))]) + word[at:])
    return out


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct (word, hash of the word before it, label) of the labelled texts."""
    for batch in batches:
        data, ends = text_bytes(batch["text"])
        labels = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.uint64)
        for a, b in slices(ends):
            words, bounds, starts, stops = hashed_words(data, ends[a : b + 1], places=True)
            if not len(words):
                continue
            before = np.r_[np.uint64(0), words[:-1]]
            before[bounds[:-1][bounds[:-1] < len(words)]] = 0
            label = np.repeat(labels[a:b], np.diff(bounds))
            _, first = np.unique(words * np.uint64(3) + before * np.uint64(5) + label, return_index=True)
            raw = data[ends[a] : ends[b]].tobytes()
            text = [raw[i:j].lower() for i, j in zip(starts[first].tolist(), stops[first].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(text, pa.binary()), pa.array(before[first].view(np.int64)), pa.array(label[first].astype(np.int32))],
                ["word", "before", "toxic"],
            )


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``; at most about ``MAX_LABELLED`` documents of each label are used.

    A word counts once for each different word before it, so copies of one
    document don't make its words look telling.  Without toxic or without
    clean documents, or without a telling word, every text scores 0.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.when(F.col("toxic") == 1, min(1.0, MAX_LABELLED / counts.get(1, 1))).otherwise(min(1.0, MAX_LABELLED / counts.get(0, 1)))
    labels = labels.where(chosen < share * 1_000_000)
    labelled = stored(docs.select("doc_id", "text").join(small(labels), "doc_id"), "labelled")
    table = (
        labelled.select("text", "toxic")
        .mapInArrow(_neighbours, "word binary, before long, toxic int")
        .distinct()
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    totals = table.agg(F.sum("toxic"), F.sum("clean")).first()
    words = table.orderBy(F.desc(F.col("toxic") + F.col("clean")), "word").limit(MAX_VOCABULARY).toArrow()
    text, toxic, clean = words["word"].to_pylist(), words["toxic"].to_numpy(), words["clean"].to_numpy()
    told = telling(toxic, clean, totals[0] or 0, totals[1] or 0) if len(text) else np.zeros(0, bool)
    insults = [text[i] for i in np.flatnonzero(told)[:MAX_WORDS]]
    others = [text[i] for i in np.flatnonzero(~told & (clean > 0))]
    if not insults or not others:
        return ToxicityModel(np.zeros(_SIZE), -1.0, (0.0, 0.0, -30.0))
    words_model = ToxicityModel(*fit_words(insults + _stretched(insults), others), ())
    rows = _with_evidence(labelled, words_model).select("toxic", TOP, NUMBER).toArrow()
    evidence = np.c_[rows[TOP].to_numpy(), rows[NUMBER].to_numpy()]
    return ToxicityModel(words_model.table, words_model.offset, fit_documents(evidence, rows["toxic"].to_numpy()))


def _with_evidence(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    names = [c for c in docs.columns if c != "text"]
    schema = docs.select(*names, F.lit(0.0).alias(TOP), F.lit(0.0).alias(NUMBER)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            parts = [shared.value.evidence(data, ends[a : b + 1]) for a, b in slices(ends)]
            found = np.concatenate(parts) if parts else np.zeros((0, 2))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(found[:, 0]), pa.array(found[:, 1])], schema.names)

    return docs.select(*names, "text").mapInArrow(run, schema)


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of each whole text: the columns of ``docs`` but ``text``, then ``toxicity_score`` (0 to 1).

    NULL and empty texts hold no toxic word and score as clean.
    """
    top, number, bias = (F.lit(float(x)) for x in model.top)
    margin = top * F.col(TOP) + number * F.col(NUMBER) + bias
    found = _with_evidence(docs.drop("toxicity_score"), model)
    return found.withColumn("toxicity_score", 1 / (1 + F.exp(-margin))).drop(TOP, NUMBER)
