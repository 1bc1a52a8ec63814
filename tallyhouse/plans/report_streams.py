"""Streaming report jobs, each run over a replay of its archived input.

Keyed tables are created in the session's database, or as folders if no database is configured.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import inputs, replays
from tallyhouse.reports.customer_report import CUSTOMER_REPORT, DAILY_REPORT
from tallyhouse.reports.ledger import BUSINESS_ZONE
from tallyhouse.sinks.targets import create_table
from tallyhouse.sources.replay import replay_table
from tallyhouse.storage import create_scratch_folder, temporary_folder
from tallyhouse.streaming import booking, daily
from tallyhouse.streaming.runs import Run
from tallyhouse.streaming.statements import start_statement_writer

_TOPIC = "consignment_topic"


def consignment_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume and revenue per customer, also writing the totals as statements."""
    report = create_table(spark, "daily", DAILY_REPORT)
    output = create_scratch_folder(spark, "report")
    start = partial(booking.start_statement_report, daily_report=report, output=output)
    replays.replay_unordered(spark, data_dir, _TOPIC, start)
    daily_totals = report.read()
    return daily_totals.withColumn(
        "entry_date", daily_totals["entry_date"].cast("string")
    )


def report_statement_apply_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the database writer job, applying each statement file to the stored report once."""
    report = inputs.copy_stored_report(spark, data_dir)
    output = create_scratch_folder(spark, "writer")
    start = partial(start_statement_writer, report=report, output=output)
    replays.replay_as_text_files(spark, data_dir, "statement_lines", start)
    return report.read()


def consignment_report_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored report using two streams chained through a staging folder."""
    report = inputs.copy_stored_report(spark, data_dir)
    output = create_scratch_folder(spark, "handover")
    with (
        replay_table(spark, data_dir, _TOPIC) as messages,
        temporary_folder(spark, "checkpoint") as checkpoint,
    ):
        booking.run_chained(
            messages, output, report, Run(checkpoint.path, until_caught_up=True)
        )
    return report.read()


def report_snapshot_overwrite_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the report table's rows with the running totals after each micro-batch."""
    report = create_table(spark, "report", CUSTOMER_REPORT)
    replays.replay_unordered(
        spark, data_dir, _TOPIC, partial(booking.start_snapshots, report=report)
    )
    return report.read()


def report_direct_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each micro-batch's net changes directly to the stored report as additive upserts."""
    report = inputs.copy_stored_report(spark, data_dir)
    dead_letters = create_scratch_folder(spark, "rejected")
    start = partial(
        booking.start_direct_upsert, report=report, dead_letters=dead_letters
    )
    replays.replay_unordered(spark, data_dir, _TOPIC, start)
    return report.read()


def report_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to the ledger, dead letters and daily totals, then compare them by day."""
    totals_table = create_table(spark, "totals", booking.DAILY_TOTALS_LAYOUT)
    output = create_scratch_folder(spark, "fan-out")
    start = partial(
        booking.start_ledger_fan_out, output=output, daily_totals=totals_table
    )
    replays.replay_unordered(spark, data_dir, _TOPIC, start)
    return booking.summarize_fan_out(spark, output, totals_table)


def daily_report_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each day's customer report once, when its window closes."""
    output = create_scratch_folder(spark, "closed-days")
    replays.replay_in_time_order(
        spark, data_dir, _TOPIC, partial(daily.start_closed_days, output=output)
    )
    return spark.read.schema(DAILY_REPORT.schema).parquet(output)


def business_day_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running customer totals per business day (UTC+7), corrected for late messages."""
    report = create_table(spark, "daily", DAILY_REPORT)
    late_dir = create_scratch_folder(spark, "late")
    start = partial(
        daily.start_late_tracking, report=report, late_entries=late_dir, correct=True
    )
    replays.replay_in_offset_order(
        spark, data_dir, _TOPIC, partial(start, zone=BUSINESS_ZONE)
    )
    return report.read().withColumnRenamed("window_day", "business_day")


def daily_report_late_drop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily customer totals, dropping late messages and counting them separately."""
    report = create_table(spark, "daily", DAILY_REPORT)
    late_dir = create_scratch_folder(spark, "late")
    start = partial(
        daily.start_late_tracking, report=report, late_entries=late_dir, correct=False
    )
    replays.replay_in_offset_order(spark, data_dir, _TOPIC, start)
    totals_with_late_counts = daily.with_late_messages(spark, report, late_dir)
    return totals_with_late_counts.withColumnRenamed(
        "late_messages", "dropped_messages"
    )


def daily_report_late_correction_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute daily customer totals, applying late messages as corrections to closed windows."""
    report = create_table(spark, "daily", DAILY_REPORT)
    late_dir = create_scratch_folder(spark, "late")
    start = partial(
        daily.start_late_tracking, report=report, late_entries=late_dir, correct=True
    )
    replays.replay_in_offset_order(spark, data_dir, _TOPIC, start)
    return report.read()
