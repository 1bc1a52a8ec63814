"""Shared training utilities: bounded sampling of labelled rows and an optimizer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from tallyhouse.llm.frames import sanitize_text


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row is in ``fold``, by CRC-32 of ``doc_id`` as a string. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bounded_sample(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Sample up to ``size`` rows with the lowest key hashes, prefiltering to reduce the shuffle."""
    hash_fraction = shiftrightunsigned(xxhash64(*key_cols), 11) / 2**53
    threshold = (2 * size + 100) / max(df.count(), 1)
    return df.where(hash_fraction <= threshold).orderBy(hash_fraction).limit(size)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` ids, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored. Conflicting labels for an id resolve to 1.
    Only the sampled ids are broadcast, and no text is shuffled.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = valid_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = bounded_sample(valid_labels, max_examples, "doc_id")
    return docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def prior_logit(labels: np.ndarray) -> float:
    """Return the smoothed log odds of the positive class, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


class Adam:
    """Adaptive moment estimation (Kingma and Ba, 2015). Updates the parameters in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
