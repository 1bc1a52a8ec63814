"""Find owners with similar item lists using an exact Jaccard self-join with prefix filtering.

With every list sorted by ascending item frequency, two similar lists must share an item in their
prefixes (Bayardo et al., 2007; Xiao et al., 2008). Only prefix items are joined on, so very common
items don't inflate the candidate pairs. Identical lists are deduplicated before the search.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, pmod, struct, when

from tallyhouse.functions.aggregates import set_fingerprint
from tallyhouse.operators.joins import (
    ROWS_PER_SHARD,
    lookup_join,
    salted_many_to_many_join,
)
from tallyhouse.operators.sequences import with_running_aggregate
from tallyhouse.storage import materialize


def jaccard_similarity_join(
    memberships: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` with ``jaccard >= threshold`` and a ``shared`` count.

    ``memberships`` must contain distinct ``owner``, ``item`` rows and should be materialized.
    """
    fingerprints = (
        memberships.groupBy("owner")
        .agg(F.count("*").alias("size"), set_fingerprint("item").alias("content"))
        .where(col("size") >= min_size)
    )
    canonical_lists = fingerprints.groupBy("content", "size").agg(
        F.min("owner").alias("list")
    )
    owners = lookup_join(fingerprints, canonical_lists, ["content", "size"]).drop(
        "content"
    )
    owners = materialize(owners, "similar")

    list_items = memberships.join(owners.where("owner = list"), "owner").drop("owner")
    list_items = materialize(
        _rank_items_by_frequency(list_items, rows_per_shard), "similar"
    )
    candidates = materialize(
        _generate_candidate_pairs(list_items, threshold), "similar"
    )
    similar_pairs = (
        salted_many_to_many_join(
            candidates, list_items.selectExpr("list AS list_a", "item"), "list_a"
        )
        .join(
            list_items.selectExpr("list AS list_b", "item"),
            ["list_b", "item"],
            "left_semi",
        )
        .groupBy("list_a", "list_b", "sizes")
        .agg(F.count("*").alias("shared"))
        .where(_meets_threshold(col("shared"), threshold, expr("sizes - shared")))
    )
    identical_pairs = owners.where("owner <> list").selectExpr(
        "list AS list_a", "list AS list_b", "2 * size AS sizes", "size AS shared"
    )
    pairs = similar_pairs.union(identical_pairs.distinct())
    for side in "ab":
        list_owners = owners.selectExpr(f"list AS list_{side}", f"owner AS {side}")
        pairs = salted_many_to_many_join(
            materialize(pairs, "similar"), list_owners, f"list_{side}"
        )
    return pairs.where("list_a <> list_b OR a < b").selectExpr(
        "least(a, b) AS owner_a",
        "greatest(a, b) AS owner_b",
        "shared",
        "shared / (sizes - shared) AS jaccard",
    )


def _rank_items_by_frequency(list_items: DataFrame, rows_per_shard: int) -> DataFrame:
    """Rank each list's items rarest first and add ``rest``, the suffix length from each item on."""
    item_frequencies = list_items.groupBy("item").agg(F.count("*").alias("holders"))
    bucket = struct("holders", pmod(F.hash("item"), 1024).alias("slot"))
    ranked_df = with_running_aggregate(
        lookup_join(list_items, item_frequencies, "item"),
        "place",
        F.sum,
        lit(1),
        keys=["list"],
        position=struct(bucket.alias("band"), "item"),
        block=when(col("size") > rows_per_shard, bucket),
    )
    shared_items = ranked_df.where("holders > 1")
    return shared_items.selectExpr("list", "size", "item", "size - place + 1 AS rest")


def _generate_candidate_pairs(list_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return list pairs, smaller list first, that pass the prefix and positional filters."""
    min_overlap_ratio = threshold / (1 + threshold)

    def select_prefix(side: str, min_ratio: Fraction) -> DataFrame:
        aliased_cols = (f"{name} AS {name}_{side}" for name in ("list", "size", "rest"))
        prefix_df = list_items.where(
            _meets_threshold(col("rest"), min_ratio, col("size"))
        )
        return prefix_df.selectExpr("item", *aliased_cols)

    combined_size = expr("size_a + size_b")
    return (
        salted_many_to_many_join(
            select_prefix("a", 2 * min_overlap_ratio),
            select_prefix("b", threshold),
            "item",
        )
        .where("size_a < size_b OR (size_a = size_b AND list_a < list_b)")
        .where(
            _meets_threshold(
                least("rest_a", "rest_b"), min_overlap_ratio, combined_size
            )
        )
        .select("list_a", "list_b", combined_size.alias("sizes"))
        .distinct()
    )


def _meets_threshold(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator
