"""Toxicity scores from sparse logistic regression over hashed word patterns.

A document is the set of its hashed words, word beginnings (first four
characters, which tie the forms of a word together), pairs of neighbouring
words and pairs with one word between. Follow-the-regularised-leader learning
with a rate per coordinate and an L1 penalty keeps most weights at exactly
zero, so a long harmless text gathers no noise and the model that is sent to
the executors stays small. Missing and empty texts have no features and get the
score of the intercept alone. Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.labelled import labelled_sample
from marketlens.llm.words import WordHashes, join_hashes, plain_words

BITS = 20
INTERCEPT = 0


class Beginnings(WordHashes):
    """Word -> hash of its first four characters."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        start = word.decode("utf-8", "replace")[:4].encode()
        value = self[word] = xxhash.xxh3_64_intdigest(start, seed=1)
        return value


def features(text: bytes | None, hashes: WordHashes, beginnings: Beginnings) -> np.ndarray:
    """Distinct feature numbers of a text."""
    split = plain_words(text)
    words = hashes.of(split)
    spread = words[:-2] ^ np.uint64(0x5851F42D4C957F2D)
    every = np.concatenate([words, beginnings.of(split), join_hashes(words[:-1], words[1:]),
                            join_hashes(spread, words[2:])])
    return np.unique((every >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass
class SparseWeights:
    """The non-zero weights by feature number, and the intercept."""

    ids: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.ids] = self.weights
        return table


def fit(texts: list[bytes], labels: np.ndarray, weight: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 3.0, l2: float = 0.1, passes: int = 3, seed: int = 7) -> SparseWeights:
    """Weighted logistic loss, one document at a time."""
    hashes, beginnings = WordHashes(), Beginnings()
    rows = [features(text, hashes, beginnings) for text in texts]
    pulls, squares = np.zeros(1 << BITS), np.zeros(1 << BITS)
    pull, square, intercept = 0.0, 0.0, 0.0

    def weights(pulls: np.ndarray, squares: np.ndarray) -> np.ndarray:
        beyond = np.sign(pulls) * np.maximum(np.abs(pulls) - l1, 0)
        return -beyond / ((beta + np.sqrt(squares)) / alpha + l2)

    random = np.random.default_rng(seed)
    for _ in range(passes if len(rows) else 0):
        for row in random.permutation(len(rows)):
            ids = rows[row]
            seen, current = squares[ids], weights(pulls[ids], squares[ids])
            error = weight[row] * (1 / (1 + np.exp(-np.clip(intercept + current.sum(), -30, 30))) - labels[row])
            pulls[ids] += error - (np.sqrt(seen + error**2) - np.sqrt(seen)) / alpha * current
            squares[ids] = seen + error**2
            pull += error - (np.sqrt(square + error**2) - np.sqrt(square)) / alpha * intercept
            square += error**2
            intercept = -pull / ((beta + np.sqrt(square)) / alpha)
    final = weights(pulls, squares)
    ids = np.flatnonzero(final)
    return SparseWeights(ids.astype(np.int32), final[ids].astype(np.float32), float(intercept))


def toxicity_model(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                   per_class: int = 6_000, max_chars: int = 200_000) -> SparseWeights:
    """Fit on at most `per_class` documents for each value of `labels.toxic`, see `labelled_sample`."""
    sample = labelled_sample(documents, labels, "toxic", F.lit(True) if usable is None else usable,
                             per_class, max_chars)
    return fit(sample["text"].to_pylist(), sample["label"].to_numpy(), sample["weight"].to_numpy())


def toxicity_score(text: Column, model: SparseWeights) -> Column:
    """Probability from 0 to 1 that a text is toxic."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes, beginnings, table = WordHashes(), Beginnings(), model.dense()
        for batch in batches:
            margins = np.array([table[features(text.as_py(), hashes, beginnings)].sum() for text in batch], np.float64)
            yield pa.array(1 / (1 + np.exp(-np.clip(margins + model.intercept, -30, 30))), pa.float64())

    return score(text.cast("binary"))
