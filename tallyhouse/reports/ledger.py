"""Convert decoded changes to signed ledger entries and aggregate them into customer reports.

There are two ways to book an update. The *net* rule reverses the before image and adds the
after image, so totals match the source table. The *gross* rule adds the after image's revenue
without a reversal; it needs no before image, but overstates revenue with every update.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.dates import to_local_date
from tallyhouse.functions.scalars import MONEY_TOTAL
from tallyhouse.operators.envelopes import explode_images
from tallyhouse.reports.changes import filter_well_formed
from tallyhouse.sources.tables import MESSAGE_COLUMNS, MESSAGE_ID_COLUMNS

REPORT_KEY = ("customer_code", "entry_date")
BUSINESS_ZONE = "+07:00"

_ENTRY_SOURCE_COLUMNS = (*MESSAGE_ID_COLUMNS, "msg_ts", "kind")


def net_entries(changes: DataFrame) -> DataFrame:
    """Return one entry per image: an after image counts 1, a before image -1 with negated amounts."""
    images = explode_images(
        filter_well_formed(changes).where("NOT incomplete"), *_ENTRY_SOURCE_COLUMNS
    )
    return _signed(images, counter="if(image = 'after', 1, -1)")


def gross_entries(changes: DataFrame) -> DataFrame:
    """Return one entry per message, from its main image. An update counts 0 but adds its amounts."""
    images = explode_images(filter_well_formed(changes), *_ENTRY_SOURCE_COLUMNS).where(
        is_main_image()
    )
    counter = "CASE kind WHEN 'insert' THEN 1 WHEN 'delete' THEN -1 ELSE 0 END"
    return _signed(images, counter)


@dataclass(frozen=True)
class BookingRule:
    """A rule that converts each change to either ledger entries or a dead letter."""

    entries: Callable[[DataFrame], DataFrame]
    needs_before_image: bool

    def rejection(self) -> Column:
        """Return a decoded change's rejection reason, or null if it can be booked."""
        missing_required_image = col("incomplete") & lit(self.needs_before_image)
        return coalesce("defect", when(missing_required_image, "incomplete_update"))

    def dead_letters(self, changes: DataFrame) -> DataFrame:
        """Return the rejected messages unchanged, with their rejection ``reason``."""
        messages = changes.select(*MESSAGE_COLUMNS, self.rejection().alias("reason"))
        return messages.where("reason IS NOT NULL")


NET = BookingRule(net_entries, needs_before_image=True)
GROSS = BookingRule(gross_entries, needs_before_image=False)


def is_main_image() -> Column:
    """Return whether a row is its message's main image: before for a delete, otherwise after."""
    return expr("image = 'after' OR kind = 'delete'")


def window_day() -> Column:
    """Return the UTC date of the message timestamp."""
    return to_local_date("msg_ts").alias("window_day")


def totals(entries: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate ``volume`` (net note count) and ``revenue`` (amount excluding VAT) by ``keys``."""
    return entries.groupBy(*keys).agg(
        expr("sum(counter) AS volume"), expr("sum(amount - vat) AS revenue")
    )


def to_ledger_table(entries: DataFrame) -> DataFrame:
    """Convert entries to the ledger table's schema."""
    money_cols = (col(name).cast(MONEY_TOTAL).alias(name) for name in ("amount", "vat"))
    return entries.select(
        *MESSAGE_ID_COLUMNS, "image", window_day(), *REPORT_KEY, "counter", *money_cols
    )


def build_business_day_report(
    entries: DataFrame, zone: str = BUSINESS_ZONE
) -> DataFrame:
    """Aggregate customer totals by message date in the time zone ``zone``."""
    return totals(
        entries, to_local_date("msg_ts", zone).alias("business_day"), *REPORT_KEY
    )


def build_windowed_report(entries: DataFrame, utc_offset_minutes: int = 0) -> DataFrame:
    """Aggregate customer totals by one-day event-time windows, which a watermark can finalize."""
    window = F.window("msg_ts", "1 day", startTime=f"{-utc_offset_minutes} minutes")
    local_start = timestamp_seconds(
        unix_seconds("window.start") + 60 * utc_offset_minutes
    )
    return totals(entries, window, *REPORT_KEY).select(
        to_local_date(local_start).alias("window_day"), *REPORT_KEY, "volume", "revenue"
    )


def compute_restatements(entries: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Compute each entry date's daily deltas and cumulative revenue, by days since that date."""
    days_after = datediff(to_local_date("msg_ts", zone), "entry_date").alias(
        "days_after"
    )
    cumulative_window = Window.partitionBy("entry_date").orderBy("days_after")
    return (
        totals(entries, "entry_date", days_after)
        .withColumnsRenamed({"volume": "volume_change", "revenue": "revenue_change"})
        .withColumn("revenue_so_far", F.sum("revenue_change").over(cumulative_window))
    )


def compute_update_inflation(changes: DataFrame) -> DataFrame:
    """Compute each customer's revenue under the gross rule and how much updates overstate it."""
    revenue = expr("amount - vat")
    signed_revenue = when(col("image") == "after", revenue).otherwise(-revenue)
    is_booked = is_main_image()
    return (
        explode_images(filter_well_formed(changes), "kind")
        .groupBy("customer_code")
        .agg(
            count_if(~is_booked).alias("updates"),
            sum_or_zero(when(is_booked, signed_revenue)).alias("gross_revenue"),
            sum_or_zero(when(~is_booked, revenue)).alias("overstated"),
        )
        .withColumn("net_revenue", expr("gross_revenue - overstated"))
    )


def _signed(images: DataFrame, counter: str) -> DataFrame:
    money_exprs = (
        f"if(image = 'after', {name}, -{name}) AS {name}" for name in ("amount", "vat")
    )
    return images.selectExpr(
        *_ENTRY_SOURCE_COLUMNS,
        "image",
        *REPORT_KEY,
        f"{counter} AS counter",
        *money_exprs,
    )
