"""Score text quality with an additive model over features that require no word lists."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.additive_model import AdditiveModel, fit_additive_model
from tallyhouse.llm.frames import sliced_udf, sanitize_text
from tallyhouse.llm.learning import sample_labelled_texts
from tallyhouse.llm.ragged import (
    WHITE_SPACE,
    RaggedArray,
    byte_class,
    hash_shingles,
    hash_words,
)

_BYTE_RATIO_CLASSES = {
    "lower_case": byte_class(string.ascii_lowercase.encode()),
    "upper_case": byte_class(string.ascii_uppercase.encode()),
    "digits": byte_class(string.digits.encode()),
    "white_space": WHITE_SPACE,
    "stops_and_commas": byte_class(b".,;:"),
    "exclamations": byte_class(b"!?"),
    "symbols": byte_class(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "non_ascii": byte_class(bytes(range(128, 256))),
}
_LINE_BREAKS = byte_class(b"\r\n")

FEATURES = (
    *_BYTE_RATIO_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "stuttered_words",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 50_000,
) -> AdditiveModel:
    """Train on at most ``max_examples`` labelled documents, extracting features on the executors.

    The model's tables follow the order of ``FEATURES``. Without labels it scores every text 0.5.
    """
    features_udf = sliced_udf(
        lambda texts: pa.array(list(extract_features(texts))), "array<double>"
    )
    examples = (
        sample_labelled_texts(docs, labels, label_column, max_examples)
        .select("doc_id", "label", features_udf("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_additive_model(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, output: str = "quality"
) -> DataFrame:
    """Add the probability that each document is high quality, based on its full text.

    Null and empty texts are scored with an all-zero feature vector.
    """
    score_udf = sliced_udf(
        lambda texts: pa.array(model.probabilities(extract_features(texts))), "double"
    )
    return docs.withColumn(output, score_udf(sanitize_text()))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    text_bytes = RaggedArray.of_bytes(texts)
    words = hash_words(text_bytes)
    lines = hash_words(text_bytes, _LINE_BREAKS)
    byte_counts = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    is_consecutive_duplicate = (words.values == np.roll(words.values, 1)) & (
        words.places > 0
    )

    def normalize(counts: np.ndarray, units: RaggedArray) -> np.ndarray:
        return counts / np.maximum(units.lengths, 1)

    def duplicate_ratio(units: RaggedArray) -> np.ndarray:
        return normalize(units.lengths - units.distinct().lengths, units)

    features = {
        name: normalize(byte_counts[:, mask].sum(1), text_bytes)
        for name, mask in _BYTE_RATIO_CLASSES.items()
    }
    features |= {
        "log_words": np.log1p(words.lengths),
        "log_word_length": np.log1p(normalize(text_bytes.lengths, words)),
        "log_line_length": np.log1p(normalize(words.lengths, lines)),
        "stuttered_words": normalize(words.sums(is_consecutive_duplicate), words),
        "repeated_words": duplicate_ratio(words),
        "repeated_phrases": duplicate_ratio(hash_shingles(words, 3)),
        "repeated_lines": duplicate_ratio(lines),
    }
    return np.column_stack([features[name] for name in FEATURES])
