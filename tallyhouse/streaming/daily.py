"""Streaming daily customer totals, with different strategies for handling late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.dates import to_local_date, first_open_day
from tallyhouse.reports.changes import decode_changes
from tallyhouse.reports.customer_report import DAILY_REPORT
from tallyhouse.reports.ledger import (
    is_main_image,
    net_entries,
    totals,
    build_windowed_report,
)
from tallyhouse.reports.topics import LATE_ALLOWANCE_SECONDS
from tallyhouse.sinks.files import publish_rejects, read_batches
from tallyhouse.sinks.folder_table import FolderTable
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.streaming.runs import Run

# Per-partition watermarks: from ``since_offset`` onward, days before ``open_day`` are closed.
_WATERMARKS_LAYOUT = TableLayout(
    {"msg_partition": "int", "open_day": "date"}, {"since_offset": "bigint"}
)
_IS_LATE = (
    "exists(closings, c -> c.since_offset <= msg_offset AND c.open_day > window_day)"
)


def start_closed_days(
    messages: DataFrame, output: str, run: Run, utc_offset_minutes: int = 0
) -> StreamingQuery:
    """Append each day's totals to a folder once, when Spark's watermark closes the daily window."""
    entries = net_entries(decode_changes(messages))
    watermarked_entries = entries.withWatermark(
        "msg_ts", f"{LATE_ALLOWANCE_SECONDS} seconds"
    )
    return run.append_to(
        build_windowed_report(watermarked_entries, utc_offset_minutes), output
    )


def start_late_tracking(
    messages: DataFrame,
    report: KeyedTable,
    late_entries: str,
    run: Run,
    *,
    correct: bool,
    zone: str = "UTC",
) -> StreamingQuery:
    """Maintain a ``DAILY_REPORT`` table in time zone ``zone`` and publish all late entries.

    If ``correct`` is true, late entries are also merged into the report; otherwise it omits them.

    A message is late if one at a lower offset in the same partition is at least five minutes past
    the end of its day. Unlike Spark's watermark, this is independent of batch boundaries. Spark
    holds no aggregation state: only the offsets where each partition last closed a day are stored.
    """
    spark = messages.sparkSession
    watermark_table = FolderTable(
        spark, f"{run.checkpoint}/closings", _WATERMARKS_LAYOUT
    )

    def write_batch(changes: DataFrame, label: str) -> None:
        watermark_table.replace(
            _get_batch_watermarks(changes, watermark_table.read(), zone), label
        )
        # Safe to broadcast: the table has at most one row per topic partition and date.
        watermarks = watermark_table.read().groupBy("msg_partition")
        watermarks = watermarks.agg(
            collect_list(struct("open_day", "since_offset")).alias("closings")
        )
        entries = net_entries(changes).withColumn(
            "window_day", to_local_date("msg_ts", zone)
        )
        joined = entries.join(broadcast(watermarks), "msg_partition")
        accepted_entries = entries if correct else joined.where(f"NOT {_IS_LATE}")
        run_concurrently(
            changes.sparkSession,
            lambda: publish_rejects(
                joined.where(_IS_LATE).drop("closings"), late_entries, label
            ),
            lambda: report.merge(totals(accepted_entries, *DAILY_REPORT.keys), label),
        )

    return run.fan_out(
        decode_changes(messages).drop("msg_key", "msg_value"), write_batch
    )


def with_late_messages(
    spark: SparkSession, report: KeyedTable, late_entries: str
) -> DataFrame:
    """Return the daily report with ``late_messages``, counted by each message's main image key."""
    schema = "window_day date, customer_code string, entry_date date, image string, kind string"
    late_messages = read_batches(spark, late_entries, schema).where(is_main_image())
    return (
        report.read()
        .unionByName(
            late_messages.withColumn("late_messages", lit(1)), allowMissingColumns=True
        )
        .groupBy(*DAILY_REPORT.keys)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("volume", "revenue", "late_messages")
            )
        )
    )


def _get_batch_watermarks(
    batch: DataFrame, previous_watermarks: DataFrame, zone: str
) -> DataFrame:
    """Return each partition's watermark at the start of the batch, plus any later advances."""
    open_day = first_open_day("msg_ts", LATE_ALLOWANCE_SECONDS, zone).alias("open_day")
    min_offsets = batch.groupBy("msg_partition", open_day).agg(
        F.min("msg_offset").alias("new_offset")
    )
    partition_window = Window.partitionBy("msg_partition")
    ordered_window = partition_window.orderBy("open_day")
    later_days_window = ordered_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        min_offsets.withColumn("since_offset", col("new_offset"))
        .unionByName(previous_watermarks, allowMissingColumns=True)
        .groupBy(*_WATERMARKS_LAYOUT.keys)
        .agg(*(F.min(name).alias(name) for name in ("since_offset", "new_offset")))
        .withColumn("overtaken_at", F.min("since_offset").over(later_days_window))
        .withColumn("batch_start", F.min("new_offset").over(partition_window))
        .where(
            "overtaken_at IS NULL OR overtaken_at > greatest(since_offset, batch_start)"
        )
    )
