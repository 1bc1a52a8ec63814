"""CLI commands for streaming jobs that read from a topic or a folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.batch import read_notes
from tallyhouse.functions.statements import DEFAULT_TABLE
from tallyhouse.operators.delimited import parse_valid_records
from tallyhouse.reports.customer_report import CUSTOMER_REPORT, DAILY_REPORT
from tallyhouse.reports.deliveries import PRODUCT, USER
from tallyhouse.reports.ledger import GROSS, NET
from tallyhouse.reports.replica import NOTE_STATES
from tallyhouse.reports.settlement import PAYMENT_EVENTS, PAYMENT_STATUS
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.sinks.targets import open_table
from tallyhouse.sources.kafka import SCHEME, KafkaTopic
from tallyhouse.sources.tables import TOPIC_SCHEMA, read_archive_stream
from tallyhouse.sources.text import read_lines_stream, read_lines
from tallyhouse.streaming import booking, counts, daily
from tallyhouse.streaming.catalog import CATALOG_LAYOUT, start_catalog
from tallyhouse.streaming.notes import (
    CURRENT_REPORT,
    start_current_report,
    start_deduplication,
    start_payment_watch,
)
from tallyhouse.streaming.restocks import RESTOCK_ALERTS_LAYOUT, start_restock_alerts
from tallyhouse.streaming.runs import Run, await_all
from tallyhouse.streaming.statements import start_statement_writer
from tallyhouse.streaming.tail import start_tail


@dataclass(frozen=True)
class Context:
    """Shared options for streaming commands, with helpers to open sources and sinks by name."""

    spark: SparkSession
    run: Run
    batch_limit: int | None = None

    def messages(self, topic: str) -> DataFrame:
        if topic.startswith(SCHEME):
            return KafkaTopic.from_url(self.spark, topic, self.batch_limit).follow(
                self.spark
            )
        return read_archive_stream(self.spark, topic, TOPIC_SCHEMA, self.batch_limit)

    def lines(self, folder: str) -> DataFrame:
        return read_lines_stream(self.spark, folder, self.batch_limit)

    def table(self, target: str, layout: TableLayout) -> KeyedTable:
        return open_table(self.spark, target, layout)


def report_stream(
    job: Context,
    topic: str,
    output: str,
    *,
    net: bool = False,
    statement_table: str = DEFAULT_TABLE,
) -> None:
    """Aggregate the note feed by customer and day; write upsert statements to OUTPUT/statements.

    An update adds its full new revenue; with --net it also subtracts the previous revenue.
    """
    report_table = job.table(f"{output}/report", DAILY_REPORT)
    rule = NET if net else GROSS
    messages_df = job.messages(topic)
    await_all(
        booking.start_statement_report(
            messages_df, report_table, output, job.run, rule, statement_table
        )
    )


def apply_statements(
    job: Context,
    folder: str,
    table: str,
    output: str,
    *,
    statement_table: str = DEFAULT_TABLE,
) -> None:
    """Stream upsert statements from FOLDER and apply each to the customer report once."""
    report_table = job.table(table, CUSTOMER_REPORT)
    await_all(
        start_statement_writer(
            job.lines(folder), report_table, output, job.run, statement_table
        )
    )


def end_to_end(
    job: Context, topic: str, output: str, table: str, *, net: bool = False
) -> None:
    """Run two chained streams from the note feed to the customer report, staging data in OUTPUT."""
    report_table = job.table(table, CUSTOMER_REPORT)
    booking.run_chained(
        job.messages(topic), output, report_table, job.run, NET if net else GROSS
    )


def snapshot_stream(job: Context, topic: str, table: str, *, net: bool = False) -> None:
    """Overwrite the customer report with the feed's running totals after each micro-batch."""
    report_table = job.table(table, CUSTOMER_REPORT)
    rule = NET if net else GROSS
    await_all(booking.start_snapshots(job.messages(topic), report_table, job.run, rule))


def upsert_stream(job: Context, topic: str, table: str, dead_letters: str) -> None:
    """Upsert each micro-batch's net changes directly into the customer report."""
    report_table = job.table(table, CUSTOMER_REPORT)
    await_all(
        booking.start_direct_upsert(
            job.messages(topic), report_table, dead_letters, job.run
        )
    )


def ledger_stream(job: Context, topic: str, output: str, table: str) -> None:
    """Read TOPIC once and fan out to OUTPUT/ledger, OUTPUT/dead_letters and a daily totals table."""
    totals_table = job.table(table, booking.DAILY_TOTALS_LAYOUT)
    await_all(
        booking.start_ledger_fan_out(job.messages(topic), output, totals_table, job.run)
    )


def closed_days(
    job: Context, topic: str, output: str, *, utc_offset_minutes: int = 0
) -> None:
    """Append each day's customer totals to OUTPUT once, five minutes after the day ends."""
    await_all(
        daily.start_closed_days(
            job.messages(topic), output, job.run, utc_offset_minutes
        )
    )


def running_days(
    job: Context,
    topic: str,
    table: str,
    late: str,
    *,
    drop: bool = False,
    zone: str = "UTC",
) -> None:
    """Maintain daily customer totals; write late entries to LATE and apply them to closed days.

    With --drop, late entries are written to LATE without updating the totals.
    """
    messages_df = job.messages(topic)
    report_table = job.table(table, DAILY_REPORT)
    options = {"correct": not drop, "zone": zone}
    await_all(
        daily.start_late_tracking(messages_df, report_table, late, job.run, **options)
    )


def dedup_stream(job: Context, topic: str, output: str) -> None:
    """Deduplicate changes from the note feed and append them to OUTPUT."""
    await_all(start_deduplication(job.messages(topic), output, job.run))


def current_report(
    job: Context, topic: str, notes: str, states: str, table: str
) -> None:
    """Keep the customer report in sync with the current notes, bootstrapping from an export."""
    tables = job.table(states, NOTE_STATES), job.table(table, CURRENT_REPORT)
    notes_df = read_notes(job.spark, notes)
    await_all(start_current_report(job.messages(topic), notes_df, *tables, job.run))


def payment_watch(job: Context, topic: str, events: str, table: str) -> None:
    """Track whether each new unpaid note is paid or cancelled within 72 hours."""
    tables = job.table(events, PAYMENT_EVENTS), job.table(table, PAYMENT_STATUS)
    await_all(start_payment_watch(job.messages(topic), *tables, job.run))


def trending_stream(
    job: Context, users: str, products: str, wishes: str, table: str
) -> None:
    """Update the trending counts as files arrive in the WISHES folder."""
    static_dfs = (
        parse_valid_records(read_lines(job.spark, users), USER),
        parse_valid_records(read_lines(job.spark, products), PRODUCT),
    )
    counts_table = job.table(table, counts.TRENDING_COUNTS_LAYOUT)
    await_all(
        counts.start_trending_counts(
            job.lines(wishes), *static_dfs, counts_table, job.run
        )
    )


def catalog_stream(job: Context, topic: str, products: str, table: str) -> None:
    """Bootstrap a product catalog from product files and apply changes from the product feed."""
    products_df = parse_valid_records(read_lines(job.spark, products), PRODUCT)
    await_all(
        start_catalog(
            job.messages(topic), products_df, job.table(table, CATALOG_LAYOUT), job.run
        )
    )


def weekly_leaders(job: Context, wishes: str, daily_counts: str, table: str) -> None:
    """Maintain the top 20 products by wish count per seven-day window as wish files arrive."""
    tables = job.table(daily_counts, counts.DAILY_WISHES_LAYOUT), job.table(
        table, counts.WEEKLY_TOP_PRODUCTS_LAYOUT
    )
    await_all(counts.start_weekly_leaders(job.lines(wishes), *tables, job.run))


def restock_alerts(job: Context, wishes: str, topic: str, table: str) -> None:
    """Stream wish files and the product feed, and record which users to notify of a restock."""
    alerts_table = job.table(table, RESTOCK_ALERTS_LAYOUT)
    await_all(
        start_restock_alerts(
            job.lines(wishes), job.messages(topic), alerts_table, job.run
        )
    )


def name_stream(job: Context, folder: str, table: str) -> None:
    """Update the name counts as text files arrive."""
    counts_table = job.table(table, counts.NAME_COUNTS_LAYOUT)
    await_all(counts.start_name_counts(job.lines(folder), counts_table, job.run))


def tail(job: Context, topic: str, output: str) -> None:
    """Append all of a topic's keys and values to OUTPUT as text, and preview each micro-batch."""
    await_all(start_tail(job.messages(topic), output, job.run))


COMMANDS = (
    report_stream,
    apply_statements,
    end_to_end,
    snapshot_stream,
    upsert_stream,
    ledger_stream,
    closed_days,
    running_days,
    dedup_stream,
    current_report,
    payment_watch,
    trending_stream,
    catalog_stream,
    weekly_leaders,
    restock_alerts,
    name_stream,
    tail,
)
