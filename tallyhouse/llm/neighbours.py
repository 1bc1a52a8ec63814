"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Vectors and queries are range-partitioned together along each curve, then split into pages. Each
query is compared with a window of pages around its own on every curve, and the candidates are
merged by exact cosine similarity. The window is the smallest that reaches the target recall on a
sample of the queries. Clustered vectors need only a few pages. Unstructured vectors need a fixed
fraction of all pages, which costs about as much as exact search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    floor,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    percentile,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
)

from tallyhouse.llm.frames import sliced_udf, written
from tallyhouse.llm.hilbert import curve_keys
from tallyhouse.llm.learning import bounded_sample
from tallyhouse.llm.ragged import RaggedArray, position_in_run, run_starts
from tallyhouse.operators.joins import lookup_join

_FOUND = "probe_id long, vec_id long, score double"
_QUERIES_AT_ONCE = 64
_PAIRS_AT_ONCE = 4_096
_PAGES_PER_LANE = 64
_ROUNDING = 1e-12


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    n_curves: int = 8,
    page_rows: int = 1_024,
    sample_queries: int = 256,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` neighbours per query.

    Both inputs have ``vec_id`` and ``embedding``. A query never matches its own id, ties go to the
    smaller id, and duplicate ids keep only their best score. Null ids are ignored, as are null,
    empty, zero or non-finite vectors. Only vectors of the same dimension are compared.
    At most ``sample_queries`` queries are collected and searched exactly to calibrate the window.
    """
    if min(k, n_curves, page_rows, sample_queries) < 1 or not 0 < recall <= 1:
        raise ValueError("counts must be at least 1, and recall above 0 and at most 1")
    # Search once per distinct query vector, fetching one extra neighbour to allow for a self-match.
    search_k = k + 1
    queries = _filter_valid_vectors(queries)
    probes = written(
        queries.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")), "probes"
    )
    duplicate_rank = dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    corpus = (
        _filter_valid_vectors(vectors).distinct().withColumn("place", duplicate_rank)
    )
    corpus = written(corpus.where(col("place") <= search_k).drop("place"), "vectors")

    placed = _assign_curve_pages(corpus, probes, n_curves, page_rows)
    sample = bounded_sample(probes, sample_queries, "vec_id").toArrow()
    window = _estimate_search_window(
        placed, _exact_search(corpus, sample, search_k), recall
    )
    neighbours = _select_top_k(
        _search_windows(placed, window, search_k), "probe_id", search_k
    )

    query_probes = lookup_join(
        queries, probes.withColumnRenamed("vec_id", "probe_id"), "embedding"
    )
    matches = lookup_join(
        query_probes.selectExpr("vec_id AS query_id", "probe_id"),
        neighbours,
        "probe_id",
    )
    return _select_top_k(matches.where("vec_id <> query_id"), "query_id", k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < float("inf"), lit(False))

    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    df = vectors.select(col("vec_id").cast("long"), embedding).where(
        "vec_id IS NOT NULL"
    )
    return df.where(
        forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    )


def _assign_curve_pages(
    vectors: DataFrame, probes: DataFrame, n_curves: int, page_rows: int
) -> DataFrame:
    """Sort vectors and probes together along each ``curve`` and assign each a ``page`` per curve."""

    def compute_keys(embeddings: pa.Array) -> pa.Array:
        keys = np.zeros((len(embeddings), n_curves), np.int64)
        for row_idx, matrix in _build_matrices_by_dimension(embeddings).values():
            keys[row_idx] = np.column_stack(
                [curve_keys(matrix, curve_id) for curve_id in range(n_curves)]
            )
        return RaggedArray(keys.ravel(), n_curves * np.arange(len(keys) + 1)).to_lists()

    combined = vectors.withColumn("is_probe", lit(False))
    combined = combined.unionByName(probes.withColumn("is_probe", lit(True)))
    keyed = combined.withColumn(
        "keys", sliced_udf(compute_keys, "array<long>")("embedding")
    )
    keyed = written(keyed, "curve-keys")
    entries = keyed.select(*combined.columns, posexplode("keys").alias("curve", "key"))
    sort_cols = ["curve", size("embedding"), "key", "vec_id"]
    ordered = entries.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols, "is_probe"
    )
    # The generated id stores the row offset in its lower 33 bits and the partition id above them.
    ordered = written(
        ordered.withColumn("serial", monotonically_increasing_id()), "curves"
    )
    partition_id = shiftright("serial", 33).cast("int")
    row_counts = dict(ordered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    position = get(lit(list(offsets)), partition_id) + col("serial") % 2**33
    page = floor(position / page_rows).alias("page")
    return ordered.select("curve", page, "is_probe", "vec_id", "embedding")


def _exact_search(vectors: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_local_neighbours(pa.table(batch), probes, k).to_batches()

    return _select_top_k(vectors.mapInArrow(search_batches, _FOUND), "probe_id", k)


def _estimate_search_window(
    placed: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Return the ``recall`` quantile of true pairs' minimum page distance across curves."""
    pairs = written(ground_truth.where("vec_id <> probe_id"), "true-neighbours")
    probe_pages = placed.where("is_probe").selectExpr(
        "vec_id AS probe_id", "curve", "page AS home"
    )
    pair_lookup = broadcast(probe_pages.join(broadcast(pairs), "probe_id"))
    pair_pages = placed.where("NOT is_probe").join(pair_lookup, ["vec_id", "curve"])
    distances = pair_pages.groupBy("probe_id", "vec_id").agg(
        expr("min(abs(page - home)) AS pages")
    )
    return distances.agg(ceil(percentile("pages", recall))).first()[0] or 0


def _search_windows(placed: DataFrame, window: int, k: int) -> DataFrame:
    """Search the pages in each probe's window. Wide windows replicate pages to spread the load."""
    step = explode(sequence(lit(0), lit(2 * window)))
    probe_pages = placed.where("is_probe").withColumn("step", step)
    probe_pages = probe_pages.withColumns(
        {
            "page": expr(f"page + step - {window}"),
            "lane": expr(f"step DIV {_PAGES_PER_LANE}"),
        }
    )
    lanes = sequence(lit(0).cast("long"), lit(2 * window // _PAGES_PER_LANE))
    vector_pages = placed.where("NOT is_probe").withColumn("lane", explode(lanes))
    group_cols = ["curve", "page", "lane"]
    grouped = [
        df.toDF(*df.columns).groupBy(*group_cols) for df in (vector_pages, probe_pages)
    ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(lambda a, b: _find_local_neighbours(a, b, k), _FOUND)
    )


def _select_top_k(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    best_scores = candidates.groupBy(query_col, "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), "vec_id")
    )
    return best_scores.select(query_col, rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _build_matrices_by_dimension(
    embeddings: pa.Array,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group embeddings by dimension, returning each group's row indices and L2-normalized matrix."""
    dims = pc.list_value_length(embeddings).to_numpy()
    matrices = {}
    for dim in np.unique(dims):
        row_idx = np.flatnonzero(dims == dim)
        matrix = (
            embeddings.take(row_idx)
            .flatten()
            .to_numpy()
            .reshape(-1, dim)
            .astype(np.float64)
        )
        # Scaling by a power of two is exact, and keeps the squares from overflowing.
        matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
        matrices[dim] = row_idx, matrix / np.sqrt((matrix**2).sum(1, keepdims=True))
    return matrices


def _find_local_neighbours(vectors: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each probe's ``k`` nearest neighbours within ``vectors``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    candidates = _build_matrices_by_dimension(vectors["embedding"].combine_chunks())
    for dim, (probe_rows, probe_matrix) in _build_matrices_by_dimension(
        probes["embedding"].combine_chunks()
    ).items():
        if dim not in candidates:
            continue
        vec_rows, matrix = candidates[dim]
        probe_ids = probes["vec_id"].to_numpy()[probe_rows]
        vec_ids = vectors["vec_id"].to_numpy()[vec_rows]
        for start in range(0, len(probe_rows), _QUERIES_AT_ONCE):
            probe_idx, vec_idx, scores = _shortlist_candidates(
                probe_matrix[start : start + _QUERIES_AT_ONCE], matrix, k
            )
            order = np.lexsort((vec_ids[vec_idx], -scores, probe_idx))
            order = order[position_in_run(run_starts(probe_idx[order])) < k]
            results.append(
                (
                    probe_ids[start + probe_idx[order]],
                    vec_ids[vec_idx[order]],
                    scores[order],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["probe_id", "vec_id", "score"]
    )


def _shortlist_candidates(
    probes: np.ndarray, matrix: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the candidate top-``k`` pairs and their cosine similarities.

    Rounding in a matrix product depends on position, so candidates are rescored pair by pair.
    This makes identical vectors tie exactly, regardless of which page they are on.
    """
    approx_scores = probes @ matrix.T
    kth = max(len(matrix) - k, 0)
    threshold = np.partition(approx_scores, kth, axis=1)[:, kth, None]
    probe_idx, vec_idx = np.nonzero(approx_scores >= threshold - _ROUNDING)
    batches = [
        slice(start, start + _PAIRS_AT_ONCE)
        for start in range(0, len(vec_idx), _PAIRS_AT_ONCE)
    ]
    scores = [
        (probes[probe_idx[batch]] * matrix[vec_idx[batch]]).sum(1) for batch in batches
    ]
    return probe_idx, vec_idx, np.concatenate(scores)
