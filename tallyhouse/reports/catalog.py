"""Reports on the product CDC feed, and on wishes joined to the catalog built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    unix_millis,
    when,
)
from pyspark.sql.types import IntegerType, StringType, StructType

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.dates import epoch_ms_to_timestamp
from tallyhouse.operators.changelog import (
    get_latest_changes,
    deduplicate_changes,
    with_next_change,
    with_next_match,
    with_previous_change,
)
from tallyhouse.operators.envelopes import decode_envelopes, coalesce_images
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import with_running_aggregate
from tallyhouse.reports.trending import count_known_user_wishes, get_latest_records
from tallyhouse.sources.tables import MESSAGE_ID_COLUMNS
from tallyhouse.storage import materialize

PRODUCT_SCHEMA = (
    StructType()
    .add("id", IntegerType())
    .add("name", StringType())
    .add("quantity", IntegerType())
)
STOCK_STATES = ("in_stock", "sold_out", "delisted", "stock_unknown")
_STOCK_STATE = """CASE WHEN after IS NULL THEN 'delisted' WHEN after.quantity > 0 THEN 'in_stock'
    WHEN after.quantity <= 0 THEN 'sold_out' ELSE 'stock_unknown' END AS state"""
# Limit each window partition to 2^24 ms (under five hours) of a product's events to bound the sort.
_TIME_BLOCK_BITS = 24


def product_changes(messages: DataFrame) -> DataFrame:
    """Decode messages, keep those with an image and an id in each image, and add ``product_id``."""
    return (
        decode_envelopes(messages, PRODUCT_SCHEMA)
        .where("defect IS NULL")
        .where("before IS NULL OR before.id IS NOT NULL")
        .where("after IS NULL OR after.id IS NOT NULL")
        .withColumn("product_id", coalesce_images()["id"])
    )


def flatten_product_changes(changes: DataFrame) -> DataFrame:
    """Flatten each product change into one row of before and after values."""
    return changes.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "kind",
        "product_id",
        "before.name AS before_name",
        "before.quantity AS before_quantity",
        "after.name AS after_name",
        "after.quantity AS after_quantity",
    )


def build_live_catalog(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's current ``id``, ``name`` and ``quantity``.

    Values come from the latest change, falling back to the latest delivered record.
    """
    latest = get_latest_changes(changes, "product_id", "after").withColumnRenamed(
        "product_id", "id"
    )
    return (
        get_latest_records(products, "quantity", "name")
        .join(latest, "id", "full")
        .where("lsn IS NULL OR after IS NOT NULL")
        .selectExpr(
            "id",
            "if(lsn IS NULL, name, after.name) AS name",
            "if(lsn IS NULL, quantity, after.quantity) AS quantity",
        )
    )


def get_trending_in_catalog(
    wishes: DataFrame, users: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the catalog products that known users wished for, with ``total_wished``."""
    return catalog.join(count_known_user_wishes(wishes, users).drop("wishers"), "id")


def count_wishes_by_stock_state(wishes: DataFrame, changes: DataFrame) -> DataFrame:
    """Count each product's wishes by its stock state when the wish arrived."""
    changelog = deduplicate_changes(
        changes, "product_id", "committed_ms", expr(_STOCK_STATE)
    )
    wish_counts = wishes.groupBy("product_id", "file_ts").agg(
        count("*").alias("wishes")
    )
    joined = _join_changes_as_of(
        materialize(wish_counts, "wishes"), materialize(changelog, "stock"), "state"
    )
    state = coalesce("in_force.state", lit("stock_unknown"))
    counts = (
        sum_or_zero(when(state == s, col("wishes"))).alias(s) for s in STOCK_STATES
    )
    return joined.groupBy("product_id").agg(*counts)


def restock_alerts(wishes: DataFrame, stock_changes: DataFrame) -> DataFrame:
    """Return an alert per restock for each user who wished for the product while it was sold out.

    Expects ``wishes`` counted by product, user and ``file_ts``, and ``stock_changes`` with their
    resulting ``quantity``. A restock is the next change with a positive quantity.
    """
    changelog = deduplicate_changes(
        stock_changes, "product_id", "committed_ms", "quantity"
    )
    changelog = with_next_match(
        changelog.where("committed_ms IS NOT NULL"),
        "product_id",
        col("quantity") > 0,
        "committed_ms",
        "quantity",
    )
    changelog = changelog.withColumn("restock", when(col("quantity") <= 0, col("next")))
    restocks = _join_changes_as_of(wishes, changelog, "restock").where(
        "in_force.restock IS NOT NULL"
    )
    restocks = restocks.select("product_id", "at_ms", "in_force.restock.*")
    wish_events = wishes.withColumn("at_ms", unix_millis("file_ts"))
    return (
        lookup_join(wish_events, restocks, ["product_id", "at_ms"])
        .groupBy(
            "user_id",
            "product_id",
            col("lsn").alias("restock_lsn"),
            epoch_ms_to_timestamp(col("committed_ms")).alias("restocked_at"),
            "quantity",
        )
        .agg(F.sum("wishes").alias("wishes"), F.min("file_ts").alias("first_wished_at"))
    )


def find_stockout_periods(changes: DataFrame) -> DataFrame:
    """Return each product's contiguous sold-out periods and the state that ended each one.

    An ongoing period has a null ``next_state``. Timestamps are commit times, where known.
    """
    changelog = deduplicate_changes(
        changes, "product_id", "committed_ms", expr(_STOCK_STATE)
    )
    transitions = with_previous_change(changelog, "product_id", "state").where(
        "NOT previous.state <=> state"
    )
    transitions = materialize(transitions.drop("previous"), "turns")
    return (
        with_next_change(transitions, "product_id", "committed_ms", "state")
        .where("state = 'sold_out'")
        .select(
            "product_id",
            "lsn",
            epoch_ms_to_timestamp(col("committed_ms")).alias("sold_out_at"),
            epoch_ms_to_timestamp(col("next.committed_ms")).alias("ended_at"),
            col("next.state").alias("next_state"),
        )
    )


def _join_changes_as_of(
    wishes: DataFrame, changelog: DataFrame, value_col: str
) -> DataFrame:
    """Sum ``wishes`` per product and ``at_ms``, with the as-of ``value_col`` in ``in_force``.

    The as-of join is implemented as a union and a running aggregate: changes and wishes share one
    timeline per product, and the change with the highest LSN so far is forward-filled.
    """
    change_events = changelog.where("committed_ms IS NOT NULL").selectExpr(
        "product_id", "committed_ms AS at_ms", f"struct(lsn, {value_col}) AS change"
    )
    wish_events = wishes.selectExpr(
        "product_id", "unix_millis(file_ts) AS at_ms", "wishes"
    )
    timeline = (
        change_events.unionByName(wish_events, allowMissingColumns=True)
        .groupBy("product_id", "at_ms")
        .agg(F.max("change").alias("change"), F.sum("wishes").alias("wishes"))
    )
    forward_filled = with_running_aggregate(
        timeline,
        "in_force",
        F.max,
        col("change"),
        keys=["product_id"],
        position=col("at_ms"),
        block=shiftright("at_ms", _TIME_BLOCK_BITS),
    )
    return forward_filled.where("wishes IS NOT NULL")
