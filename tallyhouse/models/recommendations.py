"""Recommend products wished for by users in the same taste cluster.

Clusters are communities in the bipartite wish graph. Users and products are alternately assigned to
the cluster where their edge count most exceeds the count expected by chance (Barber, 2007).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.sequences import with_running_aggregate
from tallyhouse.reports.wish_graph import build_wish_edges
from tallyhouse.session import get_task_slots
from tallyhouse.storage import IterationCheckpointer, materialize

_PRODUCTS_PER_TASTE = 16
# Smoothing prior: a pseudo-count of members per cluster who follow the global wish distribution.
_PRIOR_MEMBERS = 2
_EVERYONE = -1
_RANKS_PER_PAGE = 16
_OFFERS_PER_TASK = 500_000


def recommend(wishes: DataFrame, n: int = 10, turns: int = 10) -> DataFrame:
    """Return the top ``n`` products each user hasn't wished for, or all if there are fewer.

    A product's score is its wish count in the user's cluster plus a small popularity prior. The
    result is the exact top ``n`` over the whole catalog. Regardless of wishlist size, a user's
    candidates are only the first ``n`` new products in each of the cluster ranking and the global
    ranking. The partition count scales with the number of candidates.
    """
    edges = build_wish_edges(wishes)
    users = assign_taste_clusters(edges, turns)
    user_count = users.count()
    wish_counts = edges.groupBy("item").count()
    prior = (_PRIOR_MEMBERS * col("count") / max(user_count, 1)).alias("score")
    global_scores = wish_counts.select("item", prior)
    cluster_wish_counts = edges.join(users, "owner").groupBy("taste", "item").count()
    scores = (
        lookup_join(cluster_wish_counts, global_scores, "item")
        .selectExpr("taste", "item", "count + score AS score")
        .unionByName(global_scores.withColumn("taste", lit(_EVERYONE)))
    )
    ranks = materialize(_rank_products(materialize(scores, "scores")), "ranks")
    candidate_pages = materialize(
        _find_candidate_pages(edges, users, ranks, n), "wanted"
    )
    new_products_sql = "filter(leaders, leader -> getbit(owned, leader.slot) = 0)"
    num_partitions = max(
        get_task_slots(wishes.sparkSession), 2 * n * user_count // _OFFERS_PER_TASK + 1
    )
    # An inner join could broadcast the users, leaving the first global page to a single task.
    candidates = (
        salted_join(candidate_pages, _build_ranked_pages(ranks), "page", how="left")
        .selectExpr("owner", f"inline(slice({new_products_sql}, 1, missing))")
        .repartition(num_partitions, "owner")
        .groupBy("owner", "item")
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_n_per_group(candidates, "owner", n, [desc("score"), "item"])
    return recommendations.toDF("user_id", "place", "product_id", "score")


def assign_taste_clusters(edges: DataFrame, turns: int) -> DataFrame:
    """Return each ``owner``'s cluster (``taste``) and degree (``links``) from materialized edges."""
    edge_count, product_count = edges.agg(count("*"), count_distinct("item")).first()
    initial_cluster = pmod(
        xxhash64("item"), lit(product_count // _PRODUCTS_PER_TASTE + 1)
    )
    assignments = (
        edges.groupBy("item")
        .agg(count("*").alias("links"))
        .withColumn("taste", initial_cluster)
    )
    for degrees in [edges.groupBy(side).count() for side in ("owner", "item")]:
        side = degrees.columns[0]
        edges = lookup_join(edges, degrees.toDF(side, f"{side}_links"), side)
    edges = materialize(edges, "links")
    checkpointer = IterationCheckpointer("tastes")
    fixed_side = "item"
    update_side = "owner"
    for _ in range(2 * turns - 1):
        edge_shares = assignments.groupBy("taste").agg(
            (F.sum("links") / max(edge_count, 1)).alias("share")
        )
        votes = edges.join(assignments.drop("links"), fixed_side)
        votes = votes.groupBy(
            update_side, col(f"{update_side}_links").alias("links"), "taste"
        ).count()
        votes = lookup_join(votes, edge_shares, "taste")
        best_cluster = expr(
            "max_by(taste, struct(count - links * share, taste)) AS taste"
        )
        assignments = checkpointer.write(
            votes.groupBy(update_side, "links").agg(best_cluster)
        )
        fixed_side, update_side = update_side, fixed_side
    return assignments


def _rank_products(scores: DataFrame) -> DataFrame:
    """Rank each cluster's products by descending score, as a zero-based ``page`` and ``slot``."""
    ranked_df = with_running_aggregate(
        scores,
        "rank",
        F.sum,
        lit(1),
        keys=["taste"],
        position=expr("struct(-score, item)"),
        block=expr("struct(-score, shiftright(item, 20))"),
    )
    page_sql = f"(rank - 1) DIV {_RANKS_PER_PAGE}"
    slot_sql = f"int((rank - 1) % {_RANKS_PER_PAGE})"
    return ranked_df.selectExpr(
        "taste", "item", "score", f"{page_sql} AS page", f"{slot_sql} AS slot"
    )


def _build_ranked_pages(ranks: DataFrame) -> DataFrame:
    """Return one row per cluster and ``page``, with its products in rank order as ``leaders``."""
    ranked_products = sort_array(collect_list(struct("slot", "item", "score")))
    return ranks.groupBy(struct("taste", "page").alias("page")).agg(
        ranked_products.alias("leaders")
    )


def _find_candidate_pages(
    edges: DataFrame, users: DataFrame, ranks: DataFrame, n: int
) -> DataFrame:
    """Find the cluster and global ranking pages that contain each user's first ``n`` new products.

    ``owned`` is a bitmask of the page's slots whose products the user has already wished for, and
    ``missing`` is how many of the ``n`` are still needed after the preceding pages.
    """
    # For a user with k wishes, the top k + n products of a ranking include at least n new ones.
    users = users.withColumn(
        "last_page", expr(f"(links + {n - 1}) DIV {_RANKS_PER_PAGE}")
    )
    cluster_and_global = explode(array("taste", lit(_EVERYONE)))
    pages_in_range = users.withColumn("taste", cluster_and_global).selectExpr(
        "owner", "taste", "explode(sequence(0, last_page)) AS page", "0 AS owned"
    )
    user_wishes = edges.join(users, "owner").withColumn("taste", cluster_and_global)
    # Sort-merge join: ranks grow with the wishes and are far larger in memory than on disk.
    owned_masks = (
        lookup_join(user_wishes, ranks.hint("merge"), ["taste", "item"])
        .where("page <= last_page")
        .selectExpr("owner", "taste", "page", "shiftleft(1, slot) AS owned")
    )
    eligible_pages = (
        pages_in_range.unionByName(owned_masks)
        .groupBy("owner", "taste", "page")
        .agg(bit_or("owned").alias("owned"))
        .withColumn("new", _RANKS_PER_PAGE - bit_count("owned"))
        .where("new > 0")
    )
    preceding_window = (
        Window.partitionBy("owner", "taste")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        top_n_per_group(eligible_pages, ["owner", "taste"], n, ["page"])
        .withColumn(
            "missing", n - coalesce(F.sum("new").over(preceding_window), lit(0))
        )
        .where("missing > 0")
        .selectExpr(
            "owner", "struct(taste, page) AS page", "owned", "int(missing) AS missing"
        )
    )
