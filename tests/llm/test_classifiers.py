"""Tests for the quality and toxicity models, covering held-out data and feature interactions."""

import random
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.additive_model import fit_additive_model
from tallyhouse.llm.learning import sample_labelled_texts
from tallyhouse.llm.quality import (
    FEATURES,
    fit_quality,
    extract_features,
    score_quality,
)
from tallyhouse.llm.toxicity import drop_toxic, fit_toxicity, hash_terms, score_toxicity
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


def make_labels_df(spark, labels, label_col):
    rows = [
        label if isinstance(label, tuple) else (i, label)
        for i, label in enumerate(labels)
    ]
    return make_df(spark, rows, f"doc_id bigint, {label_col} int")


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).random((3_000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:])

    pairwise_model = fit_additive_model(features[:2_000], labels[:2_000], pairs=1)
    assert (1, 3) in pairwise_model.tables and compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(fit_additive_model(features[:2_000], labels[:2_000], pairs=0))
        < 0.6
    )


def test_additive_model_learns_non_monotonic_effect():
    features = np.linspace(0, 1, 500)[:, None]
    model = fit_additive_model(features, (abs(features[:, 0] - 0.5) < 0.2).astype(int))
    assert model.probabilities(np.array([[-9], [0.5], [9]])).round().tolist() == [
        0,
        1,
        0,
    ]


def test_extracts_quality_features():
    features, empty_features = (
        dict(zip(FEATURES, row))
        for row in extract_features(pa.array(["a a B!\na a B!", ""]))
    )
    assert features["upper_case"] == features["exclamations"] == 2 / 13
    assert (features["stuttered_words"], features["repeated_words"]) == (2 / 6, 4 / 6)
    assert (features["repeated_phrases"], features["repeated_lines"]) == (1 / 4, 1 / 2)
    assert not any(empty_features.values())


def test_quality_model_detects_spam_at_end_of_long_text(spark):
    rng = random.Random(2)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 40,
    ]
    texts = [generate_text(rng, rng.randrange(30, 300)) for _ in range(400)]
    texts = [
        corruptions[i % 3](text) if i % 2 else text for i, text in enumerate(texts)
    ]
    labels = [1 - i % 2 for i in range(400)]
    trailing_spam_text = generate_text(rng, 2_000) + " SPAM###" * 100_000
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, trailing_spam_text, *EDGE_CASE_TEXTS])
    )
    model = fit_quality(docs_df, make_labels_df(spark, labels[:300], "quality"))
    scores = collect_by_doc_id(score_quality(docs_df, model), "quality")
    assert [round(score) for score in scores[300:401]] == [*labels[300:], 0]
    assert all(0 <= score <= 1 for score in scores) and scores[401] == scores[402]


def test_hash_terms_ignores_case_and_punctuation():
    first, second, empty = hash_terms(
        pa.array(["“Élan”, VITAL!! vital", "élan vital", "…"])
    )
    assert first.tolist() == second.tolist() and len(first) == 2 and not len(empty)


def test_insult_is_toxic_only_with_group_term(spark):
    """Two insults or two group terms are non-toxic, so per-term weights cannot fit the labels."""
    rng = random.Random(3)
    insults = ["grubby", "smelly", "rotten"]
    group_terms = ["elves", "gnomes", "trolls"]
    texts, labels = [], []
    for i in range(1_500):
        toxic_pair = [rng.choice(insults), rng.choice(group_terms)]
        extra_terms = [
            toxic_pair,
            rng.sample(insults, 2),
            rng.sample(group_terms, 2),
            [],
            [],
            [],
        ][i % 6]
        texts.append(" ".join([generate_text(rng, 20), *extra_terms]))
        labels.append(int(extra_terms is toxic_pair))
    long_toxic_text = "smelly " + generate_text(rng, 50_000) + " ELVES!"
    docs_df = with_conflicting_columns(
        documents(spark, [*texts, long_toxic_text, *EDGE_CASE_TEXTS])
    )
    model = fit_toxicity(docs_df, make_labels_df(spark, labels[:1_200], "toxic"))
    predictions = np.round(
        collect_by_doc_id(score_toxicity(docs_df, model), "toxicity")
    )
    assert np.mean(predictions[1_200:1_500] == labels[1_200:]) >= 0.98
    assert predictions[1_500:].tolist() == [1] + [0] * len(EDGE_CASE_TEXTS)
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted_rows(non_toxic_df.select("doc_id")) == [
        (i,) for i in np.flatnonzero(predictions == 0)
    ]


def test_detects_rare_insults_without_cooccurring_common_insult(spark):
    """The common insult explains every training label, leaving no residual signal for rare ones."""
    rng = random.Random(4)
    rare_insults = [f"oaf{i}" for i in range(40)]
    rare_insult_cycle = cycle(rare_insults)
    insults_per_doc = [
        ["nincompoop", *islice(rare_insult_cycle, i % 3)] for i in range(300)
    ] + [[]] * 900
    insults_per_doc += [rng.sample(rare_insults, 2) for _ in range(50)] + [[]] * 50
    docs_df = documents(
        spark,
        [" ".join([generate_text(rng, 30), *insults]) for insults in insults_per_doc],
    )
    model = fit_toxicity(docs_df, make_labels_df(spark, [1] * 300 + [0] * 900, "toxic"))
    predictions = np.round(
        collect_by_doc_id(score_toxicity(docs_df, model), "toxicity")
    )
    assert predictions[1_200:].tolist() == [1] * 50 + [0] * 50


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_always_predicts_that_class(spark, label):
    docs_df = documents(spark, ["some words", "other words", "more", "and more", None])
    labels_df = make_labels_df(spark, [label] * 4, "mark")
    scored_df = score_quality(docs_df, fit_quality(docs_df, labels_df, "mark"))
    scored_df = score_toxicity(scored_df, fit_toxicity(docs_df, labels_df, "mark"))
    assert (
        np.round(collect_sorted_rows(scored_df.select("quality", "toxicity"))) == label
    ).all()


def test_sampling_respects_limit_and_handles_invalid_or_conflicting_labels(spark):
    docs_df = documents(spark, [*"abcdef", (None, "g")])
    labels_df = make_labels_df(
        spark, [0, None, 7, 1, (0, 1), (3, 1), (None, 1), (4, 0)], "mark"
    )
    examples = collect_sorted_rows(sample_labelled_texts(docs_df, labels_df, "mark", 9))
    assert examples == [(0, "a", 1), (3, "d", 1), (4, "e", 0)]
    assert sample_labelled_texts(docs_df, labels_df, "mark", 2).count() == 2
