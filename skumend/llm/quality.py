"""Quality classifier learned from trusted good documents and unlabelled web text.

Positive-unlabelled learning needs no examples of bad text.  The risk of a
classifier over all text is rewritten with trusted positives, unlabelled
documents and the share of good text among them (the class prior); the part
that stands for bad documents is kept from going below zero, which is what
keeps the fit from memorising the positives.

The features of a text are square roots of its byte frequencies and of how
often words repeat the one or two words before, computed over the whole text.
Language, source and ids play no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skumend.llm.storage import small
from skumend.llm.words import hashed_words, slices, text_bytes

#: Bounds of the two samples the classifier is fitted on.
MAX_POSITIVE = MAX_UNLABELLED = 10_000
N_FEATURES = 259


def text_features(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of ``N_FEATURES`` values for each text; an empty text has zeros and a 1 in the last column."""
    n, sizes = len(ends) - 1, np.diff(ends)
    raw = data[ends[0] : ends[-1]]
    counts = np.bincount(np.repeat(np.arange(n) * 256, sizes) + raw, minlength=n * 256).reshape(n, 256)
    words, bounds = hashed_words(data, ends)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    out = np.zeros((n, N_FEATURES), np.float32)
    out[:, :256] = np.sqrt(counts / np.maximum(sizes, 1)[:, None])
    for back in (1, 2):
        again = (words[back:] == words[:-back]) & (owner[back:] == owner[:-back])
        repeats = np.bincount(owner[back:][again], minlength=n)
        out[:, 255 + back] = np.sqrt(repeats / np.maximum(np.diff(bounds), 1))
    out[:, 258] = sizes == 0
    return out


@dataclass(frozen=True)
class QualityModel:
    """A linear model on standardised text features; ``prior`` is the estimated share of good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        margin = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin.astype(np.float64), -30, 30)))


def _descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 800, rate: float = 0.05) -> np.ndarray:
    """Adam with a fixed number of steps."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled rows.

    A classifier of positive against unlabelled rows is fitted on one half.
    On the other half, the score band that holds nearly only positives shows
    the share: the ratio of unlabelled to positive rows above a threshold is
    smallest there (with an allowance for the sampling error).
    """
    p, u = positive[::2], unlabelled[::2]

    def gradient(w: np.ndarray) -> np.ndarray:
        return -p.T @ (1 - _sigmoid(p @ w)) / len(p) + u.T @ _sigmoid(u @ w) / len(u) + 1e-3 * w

    w = _descend(gradient, p.shape[1], steps=200)
    p, u = np.sort(positive[1::2] @ w), np.sort(unlabelled[1::2] @ w)
    if not len(p) or not len(u):
        return 0.5
    above_p = 1 - np.arange(len(p)) / len(p)
    above_u = 1 - np.searchsorted(u, p, side="left") / len(u)
    allowance = np.sqrt(1 / len(p)) + np.sqrt(1 / len(u))
    best = np.argmin((above_u + allowance) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss.

    Without positives or unlabelled rows every text scores the prior, 0.5.
    """
    if not len(positive) or not len(unlabelled):
        zeros = np.zeros(N_FEATURES, np.float32)
        return QualityModel(zeros, zeros + 1, zeros, 0.0, 0.5)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = (np.c_[(x - mean) / scale, np.ones(len(x))].astype(np.float64) for x in (positive, unlabelled))
    prior = estimate_prior(p, u) if prior is None else prior

    def gradient(w: np.ndarray) -> np.ndarray:
        fp, fu = p @ w, u @ w
        bad = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        of_bad = u.T @ _sigmoid(fu) / len(u) - prior * (p.T @ _sigmoid(fp)) / len(p)
        of_good = -prior * (p.T @ (1 - _sigmoid(fp))) / len(p)
        return (of_good + of_bad if bad >= 0 else -of_bad) + 1e-4 * np.r_[w[:-1], 0]

    w = _descend(gradient, p.shape[1])
    return QualityModel(mean, scale, w[:-1].astype(np.float32), float(w[-1]), prior)


def _sample(docs: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` documents (all, if fewer), chosen by a hash of their id."""
    share = limit / max(1, docs.count())
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def _features(docs: DataFrame) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            for a, b in slices(ends):
                rows = [row.tobytes() for row in text_features(data, ends[a : b + 1])]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["f"])

    rows = docs.select("text").mapInArrow(run, "f binary").collect()
    return np.frombuffer(b"".join(r.f for r in rows), np.float32).reshape(-1, N_FEATURES)


def train(docs: DataFrame, trusted: DataFrame) -> QualityModel:
    """Fit on ``docs(doc_id, text)`` as unlabelled text and the documents whose ids are in ``trusted(doc_id)``.

    At most about ``MAX_POSITIVE`` trusted and ``MAX_UNLABELLED`` other
    documents are used.
    """
    positive = docs.join(small(_sample(trusted.distinct(), MAX_POSITIVE)), "doc_id", "left_semi")
    return fit(_features(positive), _features(_sample(docs, MAX_UNLABELLED)))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` (0 to 1) for each whole text; NULL counts as empty."""
    schema = docs.drop("quality_score").withColumn("quality_score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch["text"])
            parts = [model.score(text_features(data, ends[a : b + 1])) for a, b in slices(ends)]
            scores = pa.array(np.concatenate(parts) if parts else np.zeros(0))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return docs.drop("quality_score").mapInArrow(run, schema)
