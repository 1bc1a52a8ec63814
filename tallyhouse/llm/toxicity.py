"""Score toxicity with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text adds the dot
product of their vectors. This captures interactions, such as a mild insult and a group name that
are toxic together but harmless on their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log

from tallyhouse.llm.frames import sliced_udf, sanitize_text, written
from tallyhouse.llm.learning import Adam, sample_labelled_texts, sigmoid
from tallyhouse.llm.ragged import RaggedArray, byte_class, hash_words

_ASCII_SEPARATORS = byte_class(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Punctuation of the Latin-1, general and East Asian blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PRIOR_LOGIT = -2.0
_SIGNIFICANCE_THRESHOLD = 7.0
_TRAINING_STEPS = 500
_BATCH_SIZE = 512
_LEARNING_RATE = 0.1
_PRIOR_PENALTY = 0.1
_DEVIATION_PENALTY = 0.5
_FACTOR_PENALTY = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights and latent factors for the sorted 32-bit ``terms``. Unknown terms are ignored."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        term_indices = _lookup_term_indices(hash_terms(texts), self.terms)
        return sigmoid(
            self.bias + _forward(term_indices, self.weights, self.factors)[0]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    rank: int = 4,
) -> ToxicityModel:
    """Fit a model with ``rank`` latent factors on at most ``max_examples`` labelled documents.

    Spark hashes the terms, deduplicates the examples and counts term occurrences. Only terms
    significantly associated with toxic texts are collected and given parameters, which includes
    both terms of a toxic pair. Without toxic examples, the model classifies nothing as toxic.
    """
    hash_udf = sliced_udf(lambda texts: hash_terms(texts).to_lists(), "array<int>")
    examples = sample_labelled_texts(docs, labels, label_col, max_examples)
    examples = examples.select("doc_id", "label", hash_udf("text").alias("terms"))
    examples = examples.groupBy("doc_id", "label").agg(F.max("terms").alias("terms"))
    examples = examples.groupBy("label", "terms").agg(F.min("doc_id").alias("doc_id"))
    examples = written(examples, "toxicity-examples")
    toxic_terms = _select_toxic_terms(examples).toArrow().sort_by("term")
    terms = toxic_terms["term"].to_numpy()
    leanings = toxic_terms["leaning"].to_numpy()
    lookup_udf = sliced_udf(
        lambda hashes: _lookup_term_indices(
            RaggedArray.of_lists(hashes), terms
        ).to_lists(),
        "array<int>",
    )
    sample = (
        examples.withColumn("terms", lookup_udf("terms")).toArrow().sort_by("doc_id")
    )
    term_indices = RaggedArray.of_lists(sample["terms"].combine_chunks())
    targets = sample["label"].to_numpy()
    # Scaling terms by their association with toxicity works well for slurs and small training
    # sets, but not for pairs of mild words.
    trust_options = (leanings, np.ones(len(terms)))
    trainers = [
        partial(_fit_factorization_machine, leanings=leanings, trust=trust, rank=rank)
        for trust in trust_options
    ]
    best_trainer = min(
        trainers, key=lambda trainer: _validation_loss(trainer, term_indices, targets)
    )
    return ToxicityModel(terms, *best_trainer(term_indices, targets))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "toxicity"
) -> DataFrame:
    """Add each document's toxicity probability. Null and empty texts are scored by bias alone."""
    return docs.withColumn(output, _predict_probability(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged."""
    return docs.where(_predict_probability(model) < threshold)


def hash_terms(texts: pa.Array) -> RaggedArray:
    """Return the distinct 32-bit hashes of each text's words, lowercased and without punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    hashes = hash_words(RaggedArray.of_bytes(normalized), _ASCII_SEPARATORS)
    return RaggedArray(hashes.values.astype(np.int32), hashes.bounds).distinct()


def _predict_probability(model: ToxicityModel) -> Column:
    return sliced_udf(lambda texts: pa.array(model.probabilities(texts)), "double")(
        sanitize_text()
    )


def _select_toxic_terms(examples: DataFrame) -> DataFrame:
    """Select terms significantly overrepresented in toxic texts, using a likelihood-ratio test.

    ``leaning`` measures the association, from 0 (no more frequent in toxic texts) to 1 (found only
    in toxic texts).
    """
    occurrences = examples.select("label", explode("terms").alias("term"))
    base_rate = lit(
        occurrences.agg((F.sum("label") + 1) / (count("*") + 2)).first()[0] or 0.5
    )
    toxic_rate = (F.sum("label") + base_rate) / (count("*") + 1)
    divergence = toxic_rate * log(toxic_rate / base_rate) + (1 - toxic_rate) * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    return (
        occurrences.groupBy("term")
        .agg(
            ((toxic_rate - base_rate) / (1 - base_rate)).alias("leaning"),
            (2 * (count("*") + 1) * divergence).alias("evidence"),
        )
        .where((col("leaning") > 0) & (col("evidence") >= _SIGNIFICANCE_THRESHOLD))
    )


def _lookup_term_indices(hashes: RaggedArray, terms: np.ndarray) -> RaggedArray:
    """Map each row's hashes to indices in ``terms``, dropping out-of-vocabulary hashes."""
    indices = (
        pc.index_in(pa.array(hashes.values), pa.array(terms)).fill_null(-1).to_numpy()
    )
    return RaggedArray(indices, hashes.bounds).where(indices >= 0)


def _forward(
    present: RaggedArray, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit without the bias, and the sum of its latent vectors.

    ``present`` holds each row's term indices. Pairwise interactions are computed in linear time.
    """
    factor_sums = present.sums(factors[present.values])
    adjusted_weights = weights - 0.5 * (factors**2).sum(1)
    return (
        present.sums(adjusted_weights[present.values]) + 0.5 * (factor_sums**2).sum(1),
        factor_sums,
    )


def _validation_loss(
    trainer: Callable, present: RaggedArray, labels: np.ndarray
) -> float:
    """Hold out every fourth example, train on the rest and return the holdout logistic loss."""
    is_holdout = np.arange(len(labels)) % 4 == 0
    bias, *parameters = trainer(
        present.take(np.flatnonzero(~is_holdout)), labels[~is_holdout]
    )
    logits = bias + _forward(present.take(np.flatnonzero(is_holdout)), *parameters)[0]
    return np.logaddexp(0, np.where(labels[is_holdout], -logits, logits)).sum()


def _fit_factorization_machine(
    present: RaggedArray,
    labels: np.ndarray,
    leanings: np.ndarray,
    trust: np.ndarray,
    rank: int,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimize the logistic loss, regularizing terms with lower ``trust`` more strongly.

    The weights of terms found almost only in toxic texts shrink towards a learned shared weight
    instead of zero. A rare insult therefore keeps a weight even if a more frequent one explains
    all of its examples.
    """
    rng = np.random.default_rng(0)
    num_terms = len(trust)
    bias = np.array([_PRIOR_LOGIT])
    shared_weight = np.zeros(1)
    deviations = np.zeros(num_terms)
    factors = rng.normal(0, 0.05, (num_terms, rank))
    optimizer = Adam([bias, shared_weight, deviations, factors])
    shared_scales = leanings**3
    deviation_scales = trust**3
    for step in range(_TRAINING_STEPS if len(labels) else 0):
        batch_indices = rng.choice(
            len(labels), min(_BATCH_SIZE, len(labels)), replace=False
        )
        batch, scaled_factors = present.take(batch_indices), factors * trust[:, None]
        logits, factor_sums = _forward(
            batch,
            shared_weight * shared_scales + deviations * deviation_scales,
            scaled_factors,
        )
        errors = (
            (sigmoid(bias + logits) - labels[batch_indices])
            * len(labels)
            / len(batch_indices)
        )
        term_grads = np.column_stack(
            [
                np.bincount(
                    batch.values, np.repeat(row_grads, batch.lengths), num_terms
                )
                for row_grads in (errors, *(errors * factor_sums.T))
            ]
        )
        factor_grads = term_grads[:, 1:] - term_grads[:, :1] * scaled_factors
        gradients = [
            errors.sum() + _PRIOR_PENALTY * (bias - _PRIOR_LOGIT),
            term_grads[:, 0] @ shared_scales + _PRIOR_PENALTY * shared_weight,
            term_grads[:, 0] * deviation_scales + _DEVIATION_PENALTY * deviations,
            factor_grads * trust[:, None] + _FACTOR_PENALTY * factors,
        ]
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return (
        float(bias[0]),
        shared_weight * shared_scales + deviations * deviation_scales,
        factors * trust[:, None],
    )
