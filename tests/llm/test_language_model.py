"""Tests for corpus-wide counts and automaton scoring against pure-Python reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.llm.corpus_counts import (
    apply_with_totals,
    compress_texts,
    count_hashes,
    partition_into_blocks,
)
from tallyhouse.llm.language_model import score_texts
from tallyhouse.llm.ragged import hash_lowercase_words
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    split_on_whitespace,
    with_conflicting_columns,
    words,
)


class ReferenceModel:
    """Recursive implementation of the n-gram smoothing formula. None is the start and end token."""

    def __init__(self, texts, order):
        self.order = order
        longest_ngrams = (ngram for text in texts for ngram in self.grams(text))
        self.counts = Counter(
            ngram[start:] for ngram in longest_ngrams for start in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.mass = sum(unigram_counts) + len(unigram_counts) + 1

    def grams(self, text):
        tokens = [None, *split_on_whitespace(text), None]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.mass
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        weight = 16 * context_count**0.75
        return (
            (self.counts[ngram] + weight * backoff_prob) / (context_count + weight)
            if context_count
            else backoff_prob
        )

    def row(self, text):
        ngrams = self.grams(text)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        n_known = sum(ngram[-1:] in self.counts for ngram in ngrams)
        return (
            len(ngrams),
            n_known,
            self.tokens,
            pytest.approx(base_score),
            pytest.approx(score),
        )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    lengths = [*range(60), *range(60), 5_000]
    return [
        *EDGE_CASE_TEXTS,
        *(" ".join(words(rng, length, vocabulary=200)) for length in lengths),
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model_across_blocks(spark, texts, order):
    rows = [*enumerate(texts), (20, texts[20]), (21, texts[21])]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id % 3] + ["null id"], order
    )
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "null id")]))
    scored = score_texts(docs, col("doc_id") % 3 == 0, order, block_bytes=4_000)
    expected = [
        (doc_id, doc_id % 3 == 0, *model.row(text)) for doc_id, text in sorted(rows)
    ]
    assert collect_sorted_rows(scored) == [
        (None, False, *model.row("null id")),
        *expected,
    ]


def test_reference_probabilities_sum_to_one(texts):
    model = ReferenceModel(texts, 3)
    vocabulary = [ngram[0] for ngram in model.counts if len(ngram) == 1] + [b"unseen"]
    for history in [(None,), (b"beba", b"beba"), (None, b"beba"), (b"unseen", b"biba")]:
        assert sum(
            model.probability((*history, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_handles_empty_training_data(spark):
    untrained_scores = score_texts(documents(spark, ["a b", None]), lit(True))
    assert collect_sorted_rows(untrained_scores) == [
        (0, True, 3, 0, 0, 0.0, 0.0),
        (1, True, 1, 0, 0, 0.0, 0.0),
    ]
    null_text_scores = score_texts(documents(spark, [None]), lit(False))
    assert collect_sorted_rows(null_text_scores) == [
        (0, False, *ReferenceModel([None], 3).row(None))
    ]


@pytest.mark.parametrize("fan_out", [3, 1_024])
def test_each_block_receives_corpus_totals_regardless_of_fan_out(spark, texts, fan_out):
    def count_word_hashes(block):
        yield np.unique(
            hash_lowercase_words(block["text"].combine_chunks()).values,
            return_counts=True,
        )

    def build_totals_table(block, totals):
        return pa.table(
            {
                "hash": next(count_word_hashes(block))[0].view(np.int64),
                "total": totals(0),
            }
        )

    blocks = partition_into_blocks(
        compress_texts(documents(spark, texts)), "doc_id", block_bytes=4_000
    )
    hash_counts = count_hashes(blocks, count_word_hashes, fan_out)
    expected = Counter(
        hash_lowercase_words(pa.array([t or "" for t in texts])).values.view(np.int64)
    )
    actual = collect_sorted_rows(
        apply_with_totals(
            blocks, hash_counts, build_totals_table, "hash long, total long"
        )
    )
    assert blocks.count > 9 and set(actual) == set(expected.items())
    sums = hash_counts.agg(F.sum("uses"), F.sum("kinds")).first()
    assert tuple(sums) == (expected.total(), pytest.approx(len(expected)))
