"""The stored customer report: volume and revenue per customer code and entry date."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    struct,
    when,
)

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.dates import month_start
from tallyhouse.functions.statements import MAX_CODE_LENGTH
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.reports.ledger import REPORT_KEY
from tallyhouse.sinks.keyed import TableLayout

CUSTOMER_REPORT = TableLayout(
    keys={"customer_code": f"varchar({MAX_CODE_LENGTH})", "entry_date": "date"},
    values={"volume": "bigint", "revenue": "decimal(38,6)"},
    additive=True,
    date_key="entry_date",
    database_names={
        "customer_code": "ma_khgui",
        "entry_date": "ngay_nhap_may",
        "volume": "san_luong",
        "revenue": "doanh_thu",
    },
)
# The same totals, partitioned by the day on which the changes were sent.
DAILY_REPORT = replace(
    CUSTOMER_REPORT,
    keys={"window_day": "date", **CUSTOMER_REPORT.keys},
    partition_key="window_day",
)


def normalize_report_export(export: DataFrame) -> DataFrame:
    """Rename and cast an export of the database table to the library's schema."""
    renames = {
        db_name: name for name, db_name in CUSTOMER_REPORT.database_names.items()
    }
    return CUSTOMER_REPORT.conform(export.withColumnsRenamed(renames))


def sum_changes_by_key(changes: DataFrame) -> DataFrame:
    """Sum ``changes`` into one net volume and revenue delta per report key."""
    return changes.groupBy(*REPORT_KEY).agg(
        F.sum("volume").alias("volume"), F.sum("revenue").alias("revenue")
    )


def get_top_customers(report: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue per entry date, with that day's total revenue."""
    with_revenue = report.where("revenue IS NOT NULL")
    top_customers = top_n_per_group(
        with_revenue, "entry_date", n, [desc("revenue"), "customer_code"]
    )
    daily_totals = with_revenue.groupBy("entry_date").agg(
        F.sum("revenue").alias("day_revenue")
    )
    return top_customers.join(daily_totals, "entry_date")


def compute_monthly_totals(report: DataFrame) -> DataFrame:
    """Compute each customer's monthly totals and month-over-month revenue change.

    ``revenue_change`` is null if the customer has no rows in the previous calendar month.
    """
    monthly = report.groupBy(
        "customer_code", month_start("entry_date").alias("month_start")
    ).agg(
        count("*").alias("days"),
        count_if(expr("volume IS NULL OR revenue IS NULL")).alias("incomplete_days"),
        sum_or_zero("volume").alias("volume"),
        sum_or_zero("revenue").alias("revenue"),
    )
    window = Window.partitionBy("customer_code").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(window), 1) == col(
        "month_start"
    )
    revenue_change = when(is_consecutive, col("revenue") - lag("revenue").over(window))
    return monthly.withColumn("revenue_change", revenue_change)


def diff_reports(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the keys whose totals differ between two reports, for the dates in ``recomputed``.

    A missing row is treated as zeros. A null stored total is always a mismatch.
    """

    def nest_totals(df: DataFrame, name: str) -> DataFrame:
        values = struct(*CUSTOMER_REPORT.values).alias(name)
        return CUSTOMER_REPORT.conform(df).select(*REPORT_KEY, values)

    # There is only one row per date, so this is small enough to broadcast.
    dates = broadcast(recomputed.select("entry_date").distinct())
    stored_in_scope = stored.join(dates, "entry_date", "left_semi")
    total_exprs = (
        f"if({name} IS NULL, 0, {name}.{metric}) AS {name}_{metric}"
        for metric in CUSTOMER_REPORT.values
        for name in ("stored", "counted")
    )
    return (
        nest_totals(stored_in_scope, "stored")
        .join(nest_totals(recomputed, "counted"), list(REPORT_KEY), "full")
        .selectExpr(*REPORT_KEY, *total_exprs)
        .where(
            "NOT (stored_volume <=> counted_volume AND stored_revenue <=> counted_revenue)"
        )
    )
