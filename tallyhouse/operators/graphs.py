"""Iterative graph operators. No step collects a node's neighbours, regardless of its degree.

Iterations are checkpointed to shared scratch storage, so executor loss costs at most the work since
the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tallyhouse.operators.joins import (
    ROWS_PER_SHARD,
    explode_shards,
    lookup_join,
    salted_join,
    shard_count,
    assign_shard,
)
from tallyhouse.storage import IterationCheckpointer, cached

_WALK_STEPS_PER_PASS = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (smallest connected node) from edges ``a``, ``b``.

    A component's smallest node gets no row. The large-star/small-star algorithm (Kiveris et al.,
    2014) turns any component, even a long path, into a star in few iterations and never adds edges.
    """
    oriented_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    checkpointer = IterationCheckpointer("components")
    oriented_edges = checkpointer.write(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointer.write(_small_star(_large_star(oriented_edges)))
    return oriented_edges.selectExpr("high AS node", "low AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either a single, smaller neighbour or only larger ones."""
    endpoints = edges.selectExpr("stack(2, high, 1, 0, low, 0, 1) AS (node, down, up)")
    role_counts = endpoints.groupBy("node").agg(expr("sum(down) + max(up) AS roles"))
    return role_counts.where("roles > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined_df = lookup_join(edges, min_neighbours, "low", "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Rewire each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = lookup_join(edges, min_neighbours, "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each ``node``, ``parent`` row.

    A parent without a row of its own is a root. A node that leads into a cycle gets nulls.
    Pointer jumping doubles the distance each iteration, so a billion-edge chain takes thirty.
    """
    initial_df = edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS done"
    )
    checkpointer = IterationCheckpointer("roots")
    nodes = checkpointer.write(initial_df)
    prev_pending_count = None
    # Each iteration resolves the pending node nearest a root, so no progress means only cycles.
    while (pending_count := nodes.where("NOT done").count()) not in (
        0,
        prev_pending_count,
    ):
        ancestors = nodes.toDF("ancestor", "next_ancestor", "next_depth", "next_done")
        updated_df = salted_join(
            nodes.where("NOT done"), ancestors, "ancestor", how="left"
        ).selectExpr(
            "node",
            "coalesce(next_ancestor, ancestor) AS ancestor",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_done, true) AS done",
        )
        nodes = checkpointer.write(updated_df.union(nodes.where("done")))
        prev_pending_count = pending_count
    return nodes.selectExpr(
        "node", "if(done, ancestor, NULL) AS root", "if(done, depth, NULL) AS depth"
    )


def bipartite_pagerank(
    edges: DataFrame,
    num_iterations: int,
    damping: float = 0.85,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run PageRank on distinct undirected ``owner``, ``item`` edges.

    Returns ``item``, ``degree`` and ``score``. All scores start at 1 and update synchronously. The
    final item scores depend only on the previous owner scores, and those only on item scores, so
    each iteration computes a single side. Edges are partitioned once per direction, with
    high-degree nodes split into shards; after that only scores are shuffled.
    """
    directions = [("item", "owner"), ("owner", "item")]
    degrees = [
        edges.groupBy(col(side).alias("node")).agg(count("*").alias("degree"))
        for side, _ in directions
    ]
    num_shards = shard_count(edges, col("degree"), rows_per_shard)

    def partition_edges(direction: int) -> DataFrame:
        hubs = (
            degrees[direction]
            .select("node", num_shards.alias("shards"))
            .where("shards > 1")
        )
        directed_edges = edges.select(*directions[direction]).toDF("node", "target")
        directed_edges = lookup_join(directed_edges, hubs, "node", "left")
        shard = assign_shard("target", coalesce("shards", lit(1))).alias("shard")
        partitioned_df = directed_edges.select("node", shard, "target").repartition(
            "node", "shard"
        )
        return partitioned_df.sortWithinPartitions("node", "shard")

    contribution_cols = [
        explode_shards(num_shards).alias("shard"),
        expr("score / degree AS share"),
    ]
    score = 1 - damping + damping * F.sum("share")
    agg_exprs = [count("*").alias("degree"), score.alias("score")]
    scores = degrees[num_iterations % 2].withColumn("score", lit(1.0))
    checkpointer = IterationCheckpointer("walk")
    with cached(partition_edges(0)) as item_edges, cached(
        partition_edges(1)
    ) as owner_edges:
        for remaining in range(num_iterations, 0, -1):
            out_edges = owner_edges if remaining % 2 else item_edges
            contributions = out_edges.join(
                scores.select("node", *contribution_cols), ["node", "shard"]
            )
            scores = contributions.groupBy(col("target").alias("node")).agg(*agg_exprs)
            if remaining % _WALK_STEPS_PER_PASS == 1:
                scores = checkpointer.write(scores)
    return scores.withColumnRenamed("node", "item")
