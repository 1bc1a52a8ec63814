"""Find each item's exact top co-occurring items (partners) in owners' lists of any length.

Generating item pairs is quadratic in list length, so only short lists are expanded into pairs. Long
lists rely on three optimizations instead:

* Items in the same long lists are interchangeable and form an equivalence class (``kind``).
  Overlaps are counted between classes, and a few huge lists produce few classes.
* A partner must share two lists, so it always appears in a list other than the class's longest.
  The longest is never expanded, only probed for partners found elsewhere.
* Ties go to the smallest item, so only a class's first few items can rank on long lists alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    max_by,
    struct,
)

from tallyhouse.functions.aggregates import set_fingerprint
from tallyhouse.operators.joins import (
    explode_shards,
    lookup_join,
    shard_count,
    assign_shard,
)
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.storage import materialize

MAX_SHORT_LIST_SIZE = 64


def find_top_cooccurrences(
    memberships: DataFrame, n: int, max_short_list_size: int = MAX_SHORT_LIST_SIZE
) -> DataFrame:
    """Return ``item``, ``place``, ``partner``, ``shared`` from distinct ``owner``, ``item`` rows.

    ``shared`` counts the lists containing both items, and is at least 2. Each item keeps its top
    ``n`` partners, by descending ``shared`` and then ascending ``partner``. ``max_short_list_size``
    affects only performance. ``memberships`` is scanned several times and should be materialized.
    """
    list_sizes = memberships.groupBy("owner").agg(count("*").alias("size"))
    long_list_sizes = materialize(
        list_sizes.where(col("size") > max_short_list_size), "partners"
    )
    short_list_items = lookup_join(memberships, long_list_sizes, "owner", "left_anti")
    long_list_items = memberships.join(long_list_sizes, "owner")

    longest_list = max_by("owner", struct("size", "owner")).alias("longest")
    item_classes = long_list_items.groupBy("item").agg(
        set_fingerprint("owner").alias("kind"), longest_list
    )
    item_classes = materialize(item_classes, "partners")
    representatives = top_n_per_group(item_classes, "kind", n + 1, ["item"])
    class_lists = long_list_items.join(representatives.where("place = 1"), "item")
    overlaps = materialize(
        _count_overlaps_excluding_longest(class_lists, max_short_list_size), "partners"
    )

    def add_longest_list_overlap(pairs: DataFrame) -> DataFrame:
        lookup_df = long_list_items.selectExpr(
            "owner AS longest", "item AS partner", "1 AS held"
        )
        pair_counts = pairs.join(lookup_df, ["longest", "partner"], "left")
        pair_counts = pair_counts.withColumn(
            "shared", expr("shared + coalesce(held, 0)")
        )
        return pair_counts.where("shared > 1")

    rank_order = [desc("shared"), "partner"]
    short_list_pairs = add_longest_list_overlap(
        _count_short_list_pairs(short_list_items)
        .join(item_classes, "item", "left")
        .join(
            item_classes.selectExpr("item AS partner", "kind AS partner_kind"),
            "partner",
            "left",
        )
        .withColumn("kind", _null_safe_kind_key("kind", "item"))
        .withColumn("partner_kind", _null_safe_kind_key("partner_kind", "partner"))
        .join(overlaps.drop("longest"), ["kind", "partner_kind"], "left")
        .selectExpr(
            "item", "partner", "longest", "shared + coalesce(overlap, 0) AS shared"
        )
    )
    class_partners = add_longest_list_overlap(
        overlaps.withColumnRenamed("overlap", "shared").join(
            representatives.selectExpr("kind AS partner_kind", "item AS partner"),
            "partner_kind",
        )
    )
    top_class_partners = top_n_per_group(class_partners, "kind", n + 1, rank_order)
    long_list_pairs = lookup_join(
        item_classes, top_class_partners.select("kind", "partner", "shared"), "kind"
    )

    columns = ["item", "partner", "shared"]
    candidates = short_list_pairs.select(*columns).union(
        long_list_pairs.select(*columns)
    )
    pairs = candidates.where("item <> partner").groupBy("item", "partner")
    return top_n_per_group(
        pairs.agg(F.max("shared").alias("shared")), "item", n, rank_order
    )


def _null_safe_kind_key(kind_col: str, item_col: str) -> Column:
    """Replace a null kind with an item hash to avoid join skew; most items are in no long list."""
    return coalesce(kind_col, expr(f"struct(0L AS high, xxhash64({item_col}) AS low)"))


def _count_short_list_pairs(memberships: DataFrame) -> DataFrame:
    """Count ordered item pairs. List length is bounded, so the cost is linear in the row count."""
    return (
        memberships.groupBy("owner")
        .agg(collect_list("item").alias("items"))
        .selectExpr("explode(items) AS item", "items")
        .selectExpr("item", "explode(array_remove(items, item)) AS partner")
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
    )


def _count_overlaps_excluding_longest(
    class_lists: DataFrame, rows_per_shard: int
) -> DataFrame:
    """Count the long lists each class shares with another, excluding its own longest list."""
    num_shards = shard_count(class_lists, col("size"), rows_per_shard)
    salted_df = class_lists.where("owner <> longest").select(
        "owner", assign_shard("kind", num_shards).alias("shard"), "kind", "longest"
    )
    replicated_df = class_lists.select(
        "owner",
        explode_shards(num_shards).alias("shard"),
        col("kind").alias("partner_kind"),
    )
    return (
        salted_df.join(replicated_df, ["owner", "shard"])
        .groupBy("kind", "longest", "partner_kind")
        .agg(count("*").alias("overlap"))
    )
