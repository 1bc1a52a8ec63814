"""Wishlist trend reports, built from valid user, product and wish records.

Before joining, users and products are aggregated to one row per id, and wishes to one row per
user-product pair. A duplicated id then becomes a weight in a sum instead of causing join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    sequence,
    struct,
    unix_date,
)

from tallyhouse.functions.aggregates import distinct_sketch
from tallyhouse.functions.dates import to_local_date, week_start
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.reports.deliveries import count_records_by_id, count_wishes
from tallyhouse.storage import materialize

WEEK_DAYS = 7


def count_wish_matches(
    wishes: DataFrame, user_counts: DataFrame, product_counts: DataFrame
) -> DataFrame:
    """Count matching (wish, user, product) record combinations per product as ``total_wished``.

    Takes the ``count_records_by_id`` output for users, keyed by ``user_id``, and for products,
    keyed by ``id``. Other product columns are passed through.
    """
    return (
        lookup_join(count_wishes(wishes), user_counts, "user_id")
        .groupBy(col("product_id").alias("id"))
        .agg(expr("sum(wishes * copies) AS total_wished"))
        .join(product_counts, "id")
        .withColumn("total_wished", expr("total_wished * copies"))
        .drop("copies")
    )


def compute_product_trending(
    wishes: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each wished product's match count, with the attributes of its highest-stock record."""
    catalog = products.groupBy("id").agg(
        count("*").alias("copies"), F.max(struct("quantity", "name")).alias("line")
    )
    matches = count_wish_matches(wishes, count_records_by_id(users, "user_id"), catalog)
    return matches.select("id", "line.name", "line.quantity", "total_wished")


def join_wishes_to_users(wishes: DataFrame, users: DataFrame) -> DataFrame:
    """Join wishes to users, returning one row per wish and matching user record."""
    return salted_join(
        wishes.select("user_id", "product_id"),
        users.selectExpr("id AS user_id", "name AS user_name", "age"),
        "user_id",
    ).select("user_id", "user_name", "age", "product_id")


def count_known_user_wishes(wishes: DataFrame, users: DataFrame) -> DataFrame:
    """Count ``wishers`` and ``total_wished`` per product ``id``, for users with a valid record."""
    known_users = users.selectExpr("id AS user_id").distinct()
    return (
        lookup_join(count_wishes(wishes), known_users, "user_id", "left_semi")
        .groupBy(col("product_id").alias("id"))
        .agg(count("*").alias("wishers"), F.sum("wishes").alias("total_wished"))
    )


def get_latest_records(records: DataFrame, *value_cols: str) -> DataFrame:
    """Return the latest ``value_cols`` per ``id`` by ``file_ts``; ties go to the greatest values."""
    latest = records.groupBy("id").agg(
        F.max(struct("file_ts", *value_cols)).alias("last")
    )
    return latest.select("id", *(f"last.{name}" for name in value_cols))


def find_demand_over_stock(
    wishes: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return products wished for by more known users than their latest stock quantity."""
    return (
        count_known_user_wishes(wishes, users)
        .join(get_latest_records(products, "quantity"), "id")
        .where("wishers > quantity")
        .selectExpr("id", "quantity", "wishers", "wishers - quantity AS shortfall")
    )


def trending_by_age_band(
    wishes: DataFrame,
    users: DataFrame,
    products: DataFrame,
    band_years: int = 10,
    n: int = 10,
) -> DataFrame:
    """Return the ``n`` most wished known products per age band, using each user's latest age."""
    age_bands = get_latest_records(users, "age").select(
        col("id").alias("user_id"),
        (col("age") - col("age") % band_years).alias("age_band"),
    )
    counts = (
        lookup_join(count_wishes(wishes), age_bands, "user_id")
        .groupBy("age_band", "product_id")
        .agg(F.sum("wishes").alias("total_wished"))
        .join(
            products.selectExpr("id AS product_id").distinct(),
            "product_id",
            "left_semi",
        )
    )
    return top_n_per_group(counts, "age_band", n, [desc("total_wished"), "product_id"])


def compute_week_over_week(wishes: DataFrame) -> DataFrame:
    """Compare each product's weekly wish count with the previous week's, up to the latest week."""
    week = week_start(to_local_date("file_ts")).alias("week")
    weekly_counts = materialize(wishes.groupBy("product_id", week).count(), "weekly")
    current_and_previous_expr = (
        "stack(2, week, count, 0L, date_add(week, 7), 0L, count)"
    )
    return (
        weekly_counts.selectExpr(
            "product_id", f"{current_and_previous_expr} AS (week_start, now, before)"
        )
        .where(col("week_start") <= weekly_counts.select(F.max("week")).scalar())
        .groupBy("product_id", "week_start")
        .agg(F.sum("now").alias("wishes"), F.sum("before").alias("previous_wishes"))
        .withColumn("growth", expr("wishes - previous_wishes"))
    )


def count_daily_wishes(wishes: DataFrame) -> DataFrame:
    """Count ``wishes`` per ``wish_day`` (the file's UTC arrival date) and ``product_id``."""
    by_day = wishes.groupBy(to_local_date("file_ts").alias("wish_day"), "product_id")
    return by_day.agg(count("*").alias("wishes"))


def get_sliding_week_top_products(
    daily: DataFrame, changed_days: DataFrame, n: int = 20
) -> DataFrame:
    """Return the ``n`` most wished products for each seven-day window containing a changed day."""
    epoch_day = unix_date("wish_day")
    window_starts = explode(sequence(epoch_day - (WEEK_DAYS - 1), epoch_day))
    # At most one row per calendar date, so this is small enough to broadcast.
    affected_windows = (
        changed_days.select("wish_day")
        .distinct()
        .select(window_starts.alias("start"))
        .distinct()
    )
    counts = (
        daily.select(window_starts.alias("start"), "product_id", "wishes")
        .join(broadcast(affected_windows), "start", "left_semi")
        .groupBy(date_from_unix_date("start").alias("window_start"), "product_id")
        .agg(F.sum("wishes").alias("wishes"))
    )
    return top_n_per_group(counts, "window_start", n, [desc("wishes"), "product_id"])


def estimate_product_reach(wishes: DataFrame) -> DataFrame:
    """Compute each product's exact wish count and approximate distinct users in a single shuffle."""
    return wishes.groupBy("product_id").agg(
        count("*").alias("wishes"),
        hll_sketch_estimate(distinct_sketch("user_id")).alias("wishers"),
    )
