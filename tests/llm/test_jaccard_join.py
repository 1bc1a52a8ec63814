"""Tests for prefix signatures, similar pairs and connected components against brute force."""

import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard_join
from tallyhouse.llm.frames import SLICE_SIZE, slices
from tallyhouse.llm.jaccard_join import (
    count_links,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from tallyhouse.llm.prefix_signatures import prefix_signatures
from tallyhouse.llm.ragged import RaggedArray
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
    words,
)


def shingles(text, width):
    tokens = split_on_whitespace(text)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[i : i + width]) for i in starts}


def brute_force_similar_pairs(token_sets, threshold_percent):
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(token_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]


def get_candidate_pairs(token_sets, threshold_percent, class_limits):
    """Return pairs that share a signature whose overlap upper bound meets the threshold."""
    token_counts = Counter(token for tokens in token_sets for token in tokens)
    flat_tokens = [token for tokens in token_sets for token in sorted(tokens)]
    ragged = RaggedArray.of_lengths(
        np.array(flat_tokens, np.uint64), np.array([len(s) for s in token_sets])
    )
    frequencies = np.array([token_counts[token] for token in flat_tokens])
    buckets = defaultdict(list)
    signatures = prefix_signatures(ragged, frequencies, threshold_percent, class_limits)
    for row, signature, overlap_bound in zip(*signatures):
        buckets[signature].append((int(row), int(overlap_bound)))
    return {
        (a, b)
        for members in buckets.values()
        for (a, bound_a), (b, bound_b) in combinations(members, 2)
        if min(bound_a, bound_b) * (100 + threshold_percent)
        >= threshold_percent * (len(token_sets[a]) + len(token_sets[b]))
    }


@pytest.mark.parametrize("class_limits", [(), (1, 1), (3, 12), (1, 999), (2, 5, 9)])
@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_similar_sets_always_share_a_signature(percent, class_limits):
    rng = random.Random(percent)
    tokens = [rng.getrandbits(64) for _ in range(400)]
    token_sets = [set()]
    for size in (1, 2, 3, 5, 7, 8, 15, 17, 31, 33, 64, 130):
        base_tokens = rng.sample(tokens, size)
        for _ in range(8):
            num_removed, num_added = (
                rng.randrange(size * (100 - percent) // 130 + 2) for _ in "ab"
            )
            token_sets.append(
                {
                    *rng.sample(base_tokens, size - num_removed),
                    *rng.sample(tokens, num_added),
                }
            )
    similar_pairs = {
        (a, b) for a, b, _ in brute_force_similar_pairs(token_sets, percent)
    }
    assert similar_pairs and similar_pairs <= get_candidate_pairs(
        token_sets, percent, class_limits
    )


def test_frequent_token_combinations_prune_most_candidates():
    rng = random.Random(13)
    tokens = [rng.getrandbits(64) for _ in range(1_000)]
    token_sets = [set(rng.sample(tokens, 60)) for _ in range(400)]
    assert 20 * len(get_candidate_pairs(token_sets, 85, (1, 10))) < len(
        get_candidate_pairs(token_sets, 85, ())
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(14)
    corpus = [*EDGE_CASE_TEXTS, "ONE", "two\twords", "É", "é"]
    shared_passage = generate_text(rng, 150)
    mutated_text = generate_text(rng, 200)
    for _ in range(12):
        corpus.append(mutated_text := replace_random_words(rng, mutated_text, 3))
    for _ in range(15):
        base_text = generate_text(rng, rng.randrange(20, 200))
        corpus += [
            replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(4)
        ]
    corpus += [
        f"{shared_passage} {generate_text(rng, rng.randrange(40))}" for _ in range(60)
    ]
    return corpus + [
        " ".join(words(rng, rng.randrange(60), vocabulary=3)) for _ in range(60)
    ]


def test_connected_components_match_brute_force(spark, texts):
    shingle_sets, component_ids = [shingles(text, 4) for text in texts], list(
        range(len(texts))
    )
    for a, b, _ in brute_force_similar_pairs(shingle_sets, 85):
        merged_ids = {component_ids[a], component_ids[b]}
        component_ids = [
            min(merged_ids) if label in merged_ids else label for label in component_ids
        ]
    components_df = find_similarity_components(
        with_conflicting_columns(documents(spark, texts)), 4, 85
    )
    assert collect_sorted_rows(components_df) == [
        (i, len(shingle_sets[i]), component_ids[i]) for i in range(len(texts))
    ]


@pytest.mark.parametrize("slice_size", [SLICE_SIZE, 200])
def test_similar_pairs_match_brute_force_on_distinct_texts(
    spark, monkeypatch, texts, slice_size
):
    monkeypatch.setattr(jaccard_join, "slices", partial(slices, size=slice_size))
    distinct_texts = sorted({text or "" for text in texts})
    pairs_df = find_similar_pairs(
        documents(spark, distinct_texts * 2), width=3, percent=70, class_limits=(2, 20)
    )
    assert collect_sorted_rows(pairs_df) == brute_force_similar_pairs(
        [shingles(text, 3) for text in distinct_texts], 70
    )


def test_link_counts_include_duplicate_texts_and_rows(spark, texts):
    rows = [*enumerate(texts), *enumerate(texts[:30]), (None, texts[20])]
    edges = brute_force_similar_pairs([shingles(text, 4) for _, text in rows], 85)
    degrees = Counter(node for a, b, _ in edges for node in (a, b))
    link_counts_df = count_links(
        with_conflicting_columns(documents(spark, rows)), 4, 85
    )
    expected = ((doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows))
    assert Counter(collect_sorted_rows(link_counts_df)) == Counter(expected)


def test_empty_input_has_no_link_counts(spark):
    assert collect_sorted_rows(count_links(documents(spark, []))) == []


def test_near_duplicate_clusters_need_about_one_verification_per_document(
    spark, monkeypatch
):
    rng = random.Random(15)
    verified_pair_counts = []
    original_written = jaccard_join.written

    def written_spy(df, purpose, within=None):
        materialized_df = original_written(df, purpose, within)
        verified_pair_counts.append(
            materialized_df.count() if purpose == "verified-pairs" else 0
        )
        return materialized_df

    monkeypatch.setattr(jaccard_join, "written", written_spy)
    original_text = generate_text(rng, 300)
    base_texts = [original_text, replace_random_words(rng, original_text, 12)]
    docs_df = documents(
        spark, [replace_random_words(rng, base_texts[i % 2], 1) for i in range(1_200)]
    )
    actual_rows = collect_sorted_rows(
        find_similarity_components(docs_df).select("doc_id", "component_id")
    )
    assert actual_rows == [(i, i % 2) for i in range(1_200)]
    assert 1_198 <= sum(verified_pair_counts) < 5_000


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(random.Random(16), 40_000)
    expected_rows = [(2, text + " end"), (2, "other"), (None, "no id"), (8, "b")]
    expected_rows += [(5, None), (5, None), (6, " ")]
    duplicate_rows = [
        (2, text + " end"),
        (3, text),
        (None, text),
        (None, "NO ID"),
        (9, "b"),
        (None, "b"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*duplicate_rows, *expected_rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    lowercase_exprs = ["doc_id", "lower(text)"]
    expected_df = documents(spark, expected_rows).selectExpr(lowercase_exprs)
    assert collect_sorted_rows(
        deduplicated_df.selectExpr(lowercase_exprs)
    ) == collect_sorted_rows(expected_df)
