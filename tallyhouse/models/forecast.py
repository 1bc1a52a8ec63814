"""Forecast each customer's daily consignment note volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tallyhouse.reports.ledger import REPORT_KEY
from tallyhouse.reports.notes import filter_reportable

# Weight of each week relative to the following week.
_WEEKLY_DECAY = 0.9
# Note count at which customer-level and global weekly seasonality have equal weight.
_SEASONALITY_PRIOR_NOTES = 20


def forecast_volume(
    notes: DataFrame, start: date, weeks: int = 7, days: int = 7
) -> DataFrame:
    """Forecast ``days`` days from ``start``, using only the preceding ``weeks`` weeks of history.

    ``forecast`` is the customer's smoothed weekly volume times the weekday's share of that volume.
    For low-volume customers, the share shrinks towards the global share. The result also includes
    the actual ``volume``.
    """
    reportable = filter_reportable(notes).withColumn(
        "ahead", datediff("entry_date", lit(start))
    )
    day_offset = col("ahead")
    weight = F.pow(lit(_WEEKLY_DECAY), floor((-1 - day_offset) / 7))
    weekday = pmod(day_offset, 7)
    weekday_sums = (
        F.sum(when(weekday == day, weight).otherwise(0.0)) for day in range(7)
    )
    seasonality = struct(
        array(*weekday_sums).alias("by_day"), F.sum(weight).alias("total")
    )
    history = reportable.where(day_offset.between(-7 * weeks, -1))
    customers = history.groupBy("customer_code").agg(seasonality.alias("own"))

    global_share = "everybody.by_day[ahead % 7] / everybody.total"
    weekday_share = expr(
        f"(own.by_day[ahead % 7] + {_SEASONALITY_PRIOR_NOTES} * {global_share})"
        f" / (own.total + {_SEASONALITY_PRIOR_NOTES})"
    )
    weekly_volume = col("own.total") / sum(_WEEKLY_DECAY**week for week in range(weeks))
    forecasts = (
        customers.withColumn("everybody", history.select(seasonality).scalar())
        .withColumn("ahead", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "customer_code",
            date_add(lit(start), day_offset).alias("entry_date"),
            (weekly_volume * weekday_share).alias("forecast"),
        )
    )
    actuals = (
        reportable.where(day_offset.between(0, days - 1)).groupBy(*REPORT_KEY).count()
    )
    return forecasts.join(actuals, list(REPORT_KEY), "left").selectExpr(
        *REPORT_KEY, "coalesce(count, 0) AS volume", "forecast"
    )
