"""Quality scores from a factorisation machine over words and text structure.

A document is a sparse vector: its hashed distinct words, each weighted by the
inverse root of their number, and one indicator per structure statistic (share
of capitals, symbols, repeated words and lines, length and so on, each cut into
bins). The score adds a weight per feature and a low-rank weight per pair of
features. Pairs cost no more than single features, because

    sum over pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2.

Missing and empty texts have the structure indicators of an empty text and are
scored like any other. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import labelled_sample
from marketlens.llm.words import WordHashes, spaced_words

WORD_BUCKETS = 1 << 16
BINS = 16
_CLASSES = np.zeros((256, 6))
_CLASSES[ord("A") : ord("Z") + 1, 0] = 1
_CLASSES[ord("a") : ord("z") + 1, 1] = 1
_CLASSES[ord("0") : ord("9") + 1, 2] = 1
_CLASSES[list(b".,;:'\"?()-"), 3] = 1
_CLASSES[list(b"!#$%&*+/<=>@[\\]^_`{|}~"), 4] = 1
_CLASSES[0x80:, 5] = 1
STATISTICS = 10


def structure(text: bytes, words: np.ndarray, distinct: int) -> np.ndarray:
    """One bin number for each structure statistic."""
    size, n = max(1, len(text)), max(1, len(words))
    upper, lower, digits, stops, symbols, other = np.bincount(
        np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES
    lines = text.split(b"\n")
    values = np.array([
        upper / max(1.0, upper + lower) * 16,
        digits / size * 40,
        stops / n * 16,
        symbols / n * 12,
        other / size * 24,
        size / n,
        distinct / n * 15.99,
        float(np.count_nonzero(words[1:] == words[:-1])) / n * 60,
        (1 - len(set(lines)) / len(lines)) * 24,
        np.log2(n + 1),
    ])
    return np.minimum(values, BINS - 1).astype(np.int64)


def features(text: bytes | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and their values."""
    text = text or b""
    words = hashes.of(spaced_words(text, lower=True)) % np.uint64(WORD_BUCKETS)
    distinct = np.unique(words).astype(np.int64)
    shape = WORD_BUCKETS + np.arange(STATISTICS) * BINS + structure(text, words, len(distinct))
    values = np.ones(len(distinct) + STATISTICS, np.float32)
    values[: len(distinct)] = 1 / np.sqrt(max(1, len(distinct)))
    return np.concatenate([distinct, shape]), values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, ids: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log odds, with the scaled factors and their sum for the gradient."""
        scaled = self.factors[ids] * values[:, None]
        total = scaled.sum(0)
        pairs = (total @ total - np.einsum("ij,ij->", scaled, scaled)) / 2
        return self.bias + self.weights[ids] @ values + pairs, scaled, total

    def probability(self, ids: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(ids, values)[0], -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, weight: np.ndarray, rank: int = 8, passes: int = 4, rate: float = 0.1,
        shrink: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Weighted logistic loss, one document at a time, with a step size per coordinate."""
    random, hashes = np.random.default_rng(seed), WordHashes()
    size = WORD_BUCKETS + STATISTICS * BINS
    model = FactorisationMachine(0.0, np.zeros(size, np.float32),
                                 random.normal(0, 0.02, (size, rank)).astype(np.float32))
    if not len(texts):
        return FactorisationMachine(0.0, model.weights, np.zeros_like(model.factors))
    rows = [features(text, hashes) for text in texts]
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, rank), 1e-3, np.float32)
    for _ in range(passes):
        for row in random.permutation(len(rows)):
            ids, values = rows[row]
            margin, scaled, total = model.margin(ids, values)
            error = weight[row] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[row])
            step_w = error * values + shrink * model.weights[ids]
            step_v = error * values[:, None] * (total - scaled) + shrink * model.factors[ids]
            seen_w[ids] += step_w**2
            seen_v[ids] += step_v**2
            model.weights[ids] -= rate * step_w / np.sqrt(seen_w[ids])
            model.factors[ids] -= rate * step_v / np.sqrt(seen_v[ids])
            model.bias -= 0.01 * rate * error
    return model


def quality_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                  per_class: int = 5_000, max_chars: int = 200_000) -> FactorisationMachine:
    """Fit on at most `per_class` documents for each value of `labels.quality`, see `labelled_sample`."""
    sample = labelled_sample(documents, labels, "quality", F.lit(True) if usable is None else usable,
                             per_class, max_chars)
    return fit(sample["text"].to_pylist(), sample["label"].to_numpy(), sample["weight"].to_numpy())


def quality_score(text: Column, model: FactorisationMachine) -> Column:
    """Probability from 0 to 1 that a text is of good quality."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            yield pa.array([model.probability(*features(text.as_py(), hashes)) for text in batch], pa.float64())

    return score(text.cast("binary"))
