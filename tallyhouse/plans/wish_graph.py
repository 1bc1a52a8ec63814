"""Queries on the bipartite graph of users and the products they wish for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import inputs
from tallyhouse.reports import wish_graph


def products_wished_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products that most often co-occur with each product in wishlists."""
    return wish_graph.find_co_wished_products(inputs.wishes(spark, data_dir))


def similar_wishlists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with near-duplicate wishlists, such as copied accounts. No pair is missed."""
    return wish_graph.find_similar_wishlists(inputs.wishes(spark, data_dir))


def wish_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users and products, separating niches from the main market."""
    return wish_graph.find_wish_components(inputs.wishes(spark, data_dir))


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products with PageRank, which gives very large wishlists less weight than raw counts do."""
    return wish_graph.compute_product_pagerank(inputs.wishes(spark, data_dir))
