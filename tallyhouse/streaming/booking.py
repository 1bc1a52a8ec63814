"""Streaming jobs that apply the consignment note change feed to the customer report.

All except ``start_snapshots`` are stateless. Each micro-batch is aggregated independently and
merged into a table under its batch label, so late messages are counted normally and retries are
idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.statements import DEFAULT_TABLE
from tallyhouse.reports.changes import decode_changes
from tallyhouse.reports.customer_report import CUSTOMER_REPORT, sum_changes_by_key
from tallyhouse.reports.ledger import (
    GROSS,
    NET,
    REPORT_KEY,
    BookingRule,
    to_ledger_table,
    totals,
    window_day,
)
from tallyhouse.reports.statements import with_statement
from tallyhouse.sinks.console import preview
from tallyhouse.sinks.files import publish_batch, publish_rejects, read_batches
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.sources.tables import read_archive_stream
from tallyhouse.storage import Folder, cached
from tallyhouse.streaming.runs import Run, await_all

DAILY_TOTALS_LAYOUT = TableLayout(
    {"window_day": "date"}, CUSTOMER_REPORT.values, additive=True
)

_PREVIEW_LOOKBACK_DAYS = (0, 31, 100_000)


def start_statement_report(
    messages: DataFrame,
    daily_report: KeyedTable,
    output: str,
    run: Run,
    rule: BookingRule = GROSS,
    target_table: str = DEFAULT_TABLE,
) -> StreamingQuery:
    """Update and preview a ``DAILY_REPORT`` table per batch, and write the batch as statements.

    Under ``output``, ``statements`` holds per-batch deltas (never running totals), ``dead_letters``
    holds invalid messages, and ``set_aside`` holds deltas that cannot be rendered as a statement.
    """

    def update_report(deltas: DataFrame, latest_day: date | None, label: str) -> None:
        daily_report.merge(deltas, label)
        if run.preview_rows and latest_day:
            latest_rows = _get_latest_rows(
                daily_report.read(), latest_day, run.preview_rows
            )
            preview(f"Report after batch {label}", latest_rows, run.preview_rows)

    def write_batch(changes: DataFrame, label: str) -> None:
        dead_letters = rule.dead_letters(changes)
        deltas = totals(rule.entries(changes), window_day(), *REPORT_KEY)
        with cached(with_statement(deltas, target_table)) as rendered_deltas:
            latest_day = rendered_deltas.agg(F.max("window_day")).first()[0]
            statements = rendered_deltas.select("statement").dropna()
            rejected_deltas = rendered_deltas.where("statement IS NULL").drop(
                "statement"
            )
            run_concurrently(
                changes.sparkSession,
                lambda: update_report(rendered_deltas, latest_day, label),
                lambda: publish_batch(
                    statements, f"{output}/statements", label, "text"
                ),
                lambda: publish_rejects(rejected_deltas, f"{output}/set_aside", label),
                lambda: publish_rejects(dead_letters, f"{output}/dead_letters", label),
            )

    return run.fan_out(_decode_messages(messages, rule), write_batch)


def start_direct_upsert(
    messages: DataFrame,
    report: KeyedTable,
    dead_letters: str,
    run: Run,
    rule: BookingRule = NET,
) -> StreamingQuery:
    """Upsert each batch's deltas directly into the customer report."""

    def write_batch(changes: DataFrame, label: str) -> None:
        publish_rejects(rule.dead_letters(changes), dead_letters, label)
        report.merge(totals(rule.entries(changes), *REPORT_KEY), label)

    return run.fan_out(_decode_messages(messages, rule), write_batch)


def start_snapshots(
    messages: DataFrame, report: KeyedTable, run: Run, rule: BookingRule = GROSS
) -> StreamingQuery:
    """Overwrite the report with the running totals after each batch.

    The totals are kept in Spark's state store and rewritten in full on every batch. For a report
    with high key cardinality, ``start_direct_upsert`` is more efficient.
    """
    running_totals = totals(rule.entries(decode_changes(messages)), *REPORT_KEY)
    return run.write_batches(running_totals, report.replace, "complete")


def start_change_publisher(
    messages: DataFrame, output: str, run: Run, rule: BookingRule = GROSS
) -> StreamingQuery:
    """Publish each batch's report ``changes`` and ``dead_letters`` to folders under ``output``."""

    def write_batch(changes: DataFrame, label: str) -> None:
        publish_rejects(rule.dead_letters(changes), f"{output}/dead_letters", label)
        deltas = CUSTOMER_REPORT.conform(totals(rule.entries(changes), *REPORT_KEY))
        publish_batch(deltas, f"{output}/changes", label)

    return run.fan_out(_decode_messages(messages, rule), write_batch)


def start_change_consumer(
    spark: SparkSession, output: str, report: KeyedTable, run: Run
) -> StreamingQuery:
    """Consume the changes written by ``start_change_publisher`` and merge them into the report."""

    def write_batch(changes: DataFrame, label: str) -> bool:
        return report.merge(sum_changes_by_key(changes), label)

    source = Folder(spark, f"{output}/changes")
    source.create()
    return run.write_batches(
        read_archive_stream(spark, source.path, CUSTOMER_REPORT.schema), write_batch
    )


def run_chained(
    messages: DataFrame,
    output: str,
    report: KeyedTable,
    run: Run,
    rule: BookingRule = GROSS,
) -> None:
    """Run the change publisher and consumer until both terminate or either fails.

    The staging folder between them keeps a slow database from blocking ingestion. It uses Parquet,
    which unlike a statement file can represent every customer code.
    """
    publisher = start_change_publisher(messages, output, run.stage("handover"), rule)
    try:
        if run.until_caught_up:
            await_all(publisher)
        spark = messages.sparkSession
        await_all(
            publisher,
            start_change_consumer(spark, output, report, run.stage("takeover")),
        )
    finally:
        publisher.stop()


def start_ledger_fan_out(
    messages: DataFrame, output: str, daily_totals: KeyedTable, run: Run
) -> StreamingQuery:
    """Read the feed once and write each batch to three sinks.

    The sinks are the ``ledger`` and ``dead_letters`` folders under ``output``, and a table with
    ``DAILY_TOTALS_LAYOUT``.
    """

    def write_batch(changes: DataFrame, label: str) -> None:
        ledger = to_ledger_table(NET.entries(changes))
        publish_batch(ledger, f"{output}/ledger", label)
        run_concurrently(
            changes.sparkSession,
            lambda: publish_rejects(
                NET.dead_letters(changes), f"{output}/dead_letters", label
            ),
            lambda: daily_totals.merge(totals(ledger, "window_day"), label),
        )

    return run.fan_out(_decode_messages(messages, NET), write_batch)


def summarize_fan_out(
    spark: SparkSession, output: str, daily_totals: KeyedTable
) -> DataFrame:
    """Return daily row counts and totals across the three sinks of ``start_ledger_fan_out``."""
    dead_letters = read_batches(spark, f"{output}/dead_letters", "msg_ts timestamp")
    entries = read_batches(spark, f"{output}/ledger", "window_day date")
    metric_columns = ("dead_letters", "ledger_entries", "volume", "revenue")
    return (
        dead_letters.select(window_day(), lit(1).alias("dead_letters"))
        .unionByName(
            entries.withColumn("ledger_entries", lit(1)), allowMissingColumns=True
        )
        .unionByName(daily_totals.read(), allowMissingColumns=True)
        .groupBy("window_day")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_columns))
    )


def _get_latest_rows(report: DataFrame, day: date, num_rows: int) -> DataFrame:
    """Return the top ``num_rows`` rows of a daily report, by day and then revenue, descending.

    Days before ``day`` are read only if the more recent days have too few rows.
    """
    for lookback_days in _PREVIEW_LOOKBACK_DAYS:
        recent = report.where(col("window_day") >= date_sub(lit(day), lookback_days))
        top_rows = (
            recent.orderBy(desc("window_day"), desc("revenue"))
            .limit(num_rows)
            .toArrow()
        )
        if len(top_rows) == num_rows:
            break
    return report.sparkSession.createDataFrame(top_rows, report.schema)


def _decode_messages(messages: DataFrame, rule: BookingRule) -> DataFrame:
    """Decode messages, keeping raw bytes only for dead letters to reduce the cached batch size."""
    is_dead_letter = rule.rejection().isNotNull()
    return decode_changes(messages).withColumns(
        {name: when(is_dead_letter, col(name)) for name in ("msg_key", "msg_value")}
    )
