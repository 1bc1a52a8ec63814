"""Tests for the Hilbert index and for nearest-neighbour recall against exact search."""

from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import neighbours
from tallyhouse.llm.hilbert import hilbert_index
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def compute_recall(results, matrix, k=5):
    """Return recall@k for query ids divisible by 50, asserting that scores match exact cosines."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = []
    for query_id in range(0, len(matrix), 50):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-cosines, kind="stable")
            if vec_id != query_id
        ][:k]
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, k + 1)) and query_id not in ids
        assert scores == pytest.approx(
            sorted(cosines[list(ids)], reverse=True), abs=1e-12
        )
        hits += [vec_id in ids for vec_id in expected_ids]
    return np.mean(hits)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize(("clustered", "page_rows"), [(True, 16), (False, 32)])
def test_recall_meets_target_for_out_of_sample_queries(
    spark, monkeypatch, clustered, page_rows
):
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(6_000, 24))
    if clustered:
        matrix = (
            0.15 * matrix + rng.normal(size=(300, 24))[rng.integers(300, size=6_000)]
        )
    windows = []
    original_search = neighbours._search_windows

    def search_spy(indexed_df, window, k):
        windows.append(window)
        return original_search(indexed_df, window, k)

    monkeypatch.setattr(neighbours, "_search_windows", search_spy)
    monkeypatch.setattr(neighbours, "_PAGES_PER_LANE", 16)
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries = vectors.where("vec_id % 50 = 0")
    result = find_nearest_neighbours(
        vectors, queries, page_rows=page_rows, sample_queries=40
    )
    assert compute_recall(collect_sorted_rows(result), matrix) >= 0.9
    rows_compared = 8 * (2 * windows[0] + 1) * page_rows
    assert (rows_compared < len(matrix) / 4) == clustered


def test_handles_ties_and_edge_case_vectors(spark):
    duplicates = [(vec_id, [3.0, 4.0]) for vec_id in range(100, 400)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    edge_cases = [
        (10, [1e200, 0.0]),
        (10, [1e200, 0.0]),
        (11, [2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    edge_cases += [(20, [1.0, 0.0, 0.0]), (21, [-1.0, 0.0, 0.0]), (30, [1.0])]
    vectors = with_conflicting_columns(
        make_vectors_df(spark, [*duplicates, *enumerate(invalid_vectors), *edge_cases])
    )
    queries = vectors.where(
        "vec_id <= 10 OR vec_id IN (20, 30, 101, 399) OR vec_id IS NULL"
    )
    actual = collect_sorted_rows(
        find_nearest_neighbours(vectors, queries, k=2, recall=1, page_rows=2)
    )
    expected = [(10, 1, 11, 1), (10, 2, 100, 0.6), (20, 1, 21, -1)]
    expected += [(101, 1, 100, 1), (101, 2, 102, 1), (399, 1, 100, 1), (399, 2, 101, 1)]
    assert actual == [pytest.approx(row) for row in expected]
