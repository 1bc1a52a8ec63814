"""Queries on user wishlist activity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.text_files import report_trending
from tallyhouse.plans import inputs, replays
from tallyhouse.reports import catalog, trending
from tallyhouse.sinks.targets import create_table
from tallyhouse.sources.replay import read_as_text_files, replay_table
from tallyhouse.storage import create_scratch_folder
from tallyhouse.streaming import counts
from tallyhouse.streaming.catalog import CATALOG_LAYOUT, start_catalog
from tallyhouse.streaming.restocks import RESTOCK_ALERTS_LAYOUT, start_restock_alerts


def product_trending_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trending job: validate three sets of text files, join them and count the wishes."""
    files = inputs.read_deliveries(spark, data_dir, read=read_as_text_files)
    return report_trending(files, create_scratch_folder(spark, "trending"))


def user_wish_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each wish to its user's name and age to produce the trending report's detail rows."""
    return trending.join_wishes_to_users(
        inputs.wishes(spark, data_dir), inputs.users(spark, data_dir)
    )


def product_demand_over_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products wished for by more users than there are units in stock."""
    return trending.find_demand_over_stock(
        *inputs.read_trending_inputs(spark, data_dir)
    )


def trending_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by wish count for each ten-year age band."""
    return trending.trending_by_age_band(*inputs.read_trending_inputs(spark, data_dir))


def trending_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in each product's wish count."""
    return trending.compute_week_over_week(inputs.wishes(spark, data_dir))


def product_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's approximate distinct user count and raw wish count."""
    return trending.estimate_product_reach(inputs.wishes(spark, data_dir))


def product_changes_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the product CDC feed using the shared envelope reader and the product row schema."""
    return catalog.flatten_product_changes(inputs.product_changes(spark, data_dir))


def trending_with_live_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wishes against the live catalog: the product files with the CDC feed applied."""
    wishes, users, products = inputs.read_trending_inputs(spark, data_dir)
    live_catalog = catalog.build_live_catalog(
        products, inputs.product_changes(spark, data_dir)
    )
    return catalog.get_trending_in_catalog(wishes, users, live_catalog)


def wishes_while_sold_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's wishes by its stock state at the time, to measure missed demand."""
    changes = inputs.product_changes(spark, data_dir)
    return catalog.count_wishes_by_stock_state(inputs.wishes(spark, data_dir), changes)


def product_stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's stockout periods with their start, end and next stock state."""
    return catalog.find_stockout_periods(inputs.product_changes(spark, data_dir))


def product_catalog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the catalog from the product CDC feed and return the listed products."""
    table = create_table(spark, "catalog", CATALOG_LAYOUT)
    products = inputs.products(spark, data_dir)
    start = partial(start_catalog, products=products, catalog=table)
    replays.replay_unordered(spark, data_dir, "product_topic", start)
    return table.read().where("listed").drop("listed")


def product_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trending counts incrementally as wish files arrive."""
    table = create_table(spark, "trending", counts.TRENDING_COUNTS_LAYOUT)
    users = inputs.users(spark, data_dir)
    products = inputs.products(spark, data_dir)
    start = partial(
        counts.start_trending_counts, users=users, products=products, counts=table
    )
    replays.replay_as_text_files(spark, data_dir, "wish_lines", start)
    return table.read()


def trending_sliding_week_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top 20 products by wish count per 7-day sliding window after each micro-batch."""
    daily_counts = create_table(spark, "daily", counts.DAILY_WISHES_LAYOUT)
    top_products = create_table(spark, "leaders", counts.WEEKLY_TOP_PRODUCTS_LAYOUT)
    start = partial(
        counts.start_weekly_leaders, daily=daily_counts, leaders=top_products
    )
    replays.replay_unordered(spark, data_dir, "wish_lines", start)
    return top_products.read()


def restock_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate restock alerts for users who wished for a product while it was sold out."""
    alerts = create_table(spark, "alerts", RESTOCK_ALERTS_LAYOUT)
    with replay_table(spark, data_dir, "product_topic") as messages:
        start = partial(start_restock_alerts, messages=messages, alerts=alerts)
        replays.replay_unordered(spark, data_dir, "wish_lines", start)
    return alerts.read().select(
        "user_id", "product_id", "restock_lsn", *RESTOCK_ALERTS_LAYOUT.values
    )
