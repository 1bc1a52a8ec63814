"""Reports on the bipartite user-product graph, whose edges are the distinct wishes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tallyhouse.operators.cooccurrence import find_top_cooccurrences
from tallyhouse.operators.graphs import connected_components, bipartite_pagerank
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.similarity import jaccard_similarity_join
from tallyhouse.storage import materialize


def build_wish_edges(wishes: DataFrame) -> DataFrame:
    """Materialize the distinct wishes as an edge list of ``owner`` (user) and ``item`` (product)."""
    edges = wishes.selectExpr("user_id AS owner", "product_id AS item").distinct()
    return materialize(edges, "links")


def find_co_wished_products(wishes: DataFrame, n: int = 5) -> DataFrame:
    """Return each product's top ``n`` co-wished products by shared users (at least two), with lift."""
    edges = build_wish_edges(wishes)
    users_per_product = edges.groupBy("item").count()
    pairs = lookup_join(
        find_top_cooccurrences(edges, n),
        users_per_product.toDF("item", "wishers"),
        "item",
    )
    pairs = lookup_join(
        pairs, users_per_product.toDF("partner", "partner_wishers"), "partner"
    )
    total_users = edges.select(count_distinct("owner")).scalar()
    lift = (
        expr("double(shared)") * total_users / expr("double(wishers) * partner_wishers")
    )
    return pairs.select(
        col("item").alias("product_id"),
        "place",
        col("partner").alias("other_id"),
        col("shared").alias("shared_users"),
        lift.alias("lift"),
    )


def find_similar_wishlists(
    wishes: DataFrame, threshold: Fraction = Fraction(3, 5), min_products: int = 5
) -> DataFrame:
    """Return user pairs whose wishlists have at least ``min_products`` and meet a Jaccard ``threshold``."""
    pairs = jaccard_similarity_join(build_wish_edges(wishes), threshold, min_products)
    return pairs.toDF("user_a", "user_b", "shared_products", "jaccard")


def find_wish_components(wishes: DataFrame) -> DataFrame:
    """Assign each user and product to a connected component, identified by its smallest product id.

    A user is always in the same component as their products, so the algorithm runs on products
    only: each is linked to the smallest product id of every wishlist that contains it.
    """
    edges = build_wish_edges(wishes)
    min_product_per_user = materialize(
        edges.groupBy("owner").agg(F.min("item").alias("node")), "anchors"
    )
    components = connected_components(
        salted_join(edges, min_product_per_user, "owner").selectExpr(
            "item AS a", "node AS b"
        )
    )
    user_nodes = min_product_per_user.selectExpr(
        "'user' AS node_type", "owner AS node_id", "node"
    )
    product_nodes = (
        edges.select("item").distinct().selectExpr("'product'", "item", "item AS node")
    )
    members = salted_join(
        user_nodes.union(product_nodes), components, "node", how="left"
    )
    members = members.selectExpr(
        "node_type", "node_id", "coalesce(component, node) component_id"
    )
    members = materialize(members, "members")
    component_sizes = members.groupBy("component_id").agg(
        count("*").alias("component_size")
    )
    return salted_join(members, component_sizes, "component_id").select(
        *members.columns, "component_size"
    )


def compute_product_pagerank(wishes: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Score products with bipartite PageRank, splitting each user's weight across their wishlist."""
    return bipartite_pagerank(build_wish_edges(wishes), num_iterations).toDF(
        "product_id", "wishers", "score"
    )
