"""Streaming jobs that incrementally update name and wish counts as text files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.delimited import parse_valid_records
from tallyhouse.reports.deliveries import WISH, count_records_by_id
from tallyhouse.reports.names import count_names_with_seen_times
from tallyhouse.reports.trending import (
    WEEK_DAYS,
    count_daily_wishes,
    count_wish_matches,
    get_sliding_week_top_products,
)
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.storage import cached, materialize
from tallyhouse.streaming.runs import Run

NAME_COUNTS_LAYOUT = TableLayout(
    {"hero_name": "string"},
    {"total_number": "bigint", "first_seen": "timestamp", "last_seen": "timestamp"},
)
TRENDING_COUNTS_LAYOUT = TableLayout(
    {"id": "int"}, {"total_wished": "bigint"}, additive=True
)
DAILY_WISHES_LAYOUT = TableLayout(
    {"wish_day": "date", "product_id": "int"},
    {"wishes": "bigint"},
    additive=True,
    partition_key="wish_day",
)
WEEKLY_TOP_PRODUCTS_LAYOUT = TableLayout(
    {"window_start": "date", "place": "int"}, {"product_id": "int", "wishes": "bigint"}
)


def start_name_counts(lines: DataFrame, names: KeyedTable, run: Run) -> StreamingQuery:
    """Maintain a ``NAME_COUNTS_LAYOUT`` table, upserting only the names updated in each batch."""
    return run.write_batches(count_names_with_seen_times(lines), names.merge, "update")


def start_trending_counts(
    wish_lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    counts: KeyedTable,
    run: Run,
) -> StreamingQuery:
    """Count wishes joined to static users and products into a ``TRENDING_COUNTS_LAYOUT`` table."""
    user_counts = materialize(count_records_by_id(users, "user_id"), "users")
    product_counts = materialize(count_records_by_id(products, "id"), "products")

    def write_batch(wishes: DataFrame, label: str) -> bool:
        return counts.merge(
            count_wish_matches(wishes, user_counts, product_counts), label
        )

    return run.write_batches(
        parse_valid_records(wish_lines, WISH).select(*WISH.fields), write_batch
    )


def start_weekly_leaders(
    wish_lines: DataFrame, daily: KeyedTable, leaders: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain a ``WEEKLY_TOP_PRODUCTS_LAYOUT`` table covering every sliding seven-day window.

    Wishes are pre-aggregated by day in a ``DAILY_WISHES_LAYOUT`` table, so each is stored once
    rather than in seven windows. Each batch re-ranks only the windows it affects.
    """

    def write_batch(wishes: DataFrame, label: str) -> bool:
        with cached(count_daily_wishes(wishes)) as batch_counts:
            daily.merge(batch_counts, label)
            min_day, max_day = batch_counts.select(
                F.min("wish_day"), F.max("wish_day")
            ).first()
            in_date_range = col("wish_day").between(
                date_sub(lit(min_day), WEEK_DAYS), date_add(lit(max_day), WEEK_DAYS)
            )
            ranked = get_sliding_week_top_products(
                daily.read().where(in_date_range), batch_counts
            )
            return leaders.merge(ranked, label)

    return run.write_batches(
        parse_valid_records(wish_lines, WISH).select("file_ts", "product_id"),
        write_batch,
    )
