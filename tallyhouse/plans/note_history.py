"""Queries that track individual consignment notes through the CDC feed."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import change_feed
from tallyhouse.plans import inputs, replays
from tallyhouse.reports import history, replica, settlement, timeline
from tallyhouse.reports.notes import compute_note_totals
from tallyhouse.sinks.files import read_batches
from tallyhouse.sinks.targets import create_table
from tallyhouse.storage import create_scratch_folder
from tallyhouse.streaming import notes


def notes_merge_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a replica of the current notes by merging the CDC feed into the export."""
    state_table = create_table(spark, "notes", replica.NOTE_STATES)
    messages = inputs.read_note_messages(spark, data_dir)
    return change_feed.merge_replica(
        inputs.notes(spark, data_dir), messages, state_table
    )


def note_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each note's SCD Type 2 version history for point-in-time reporting."""
    messages = inputs.read_note_messages(spark, data_dir)
    return change_feed.write_history(messages, create_scratch_folder(spark, "history"))


def change_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find before images that don't match the note's previous change, a sign of lost events."""
    return history.find_chain_breaks(inputs.read_decoded_note_messages(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the incrementally maintained report has drifted from the current notes."""
    changes = inputs.read_decoded_note_messages(spark, data_dir)
    return replica.reconcile_ledger(inputs.notes(spark, data_dir), changes)


def notes_needing_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes to resync from the source because their latest change was malformed."""
    return history.find_stale_notes(inputs.read_decoded_note_messages(spark, data_dir))


def customer_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each customer's revenue change since the export by type of note change."""
    changes = inputs.read_decoded_note_messages(spark, data_dir)
    return replica.build_revenue_bridge(inputs.notes(spark, data_dir), changes)


def repaired_change_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drift-free ledger: each change counts once and reverses what was actually booked."""
    return timeline.build_repaired_ledger(_load_timeline(spark, data_dir))


def customer_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer report as of the February month-end close, at local midnight."""
    cutoff = datetime.fromisoformat("2024-02-29T23:59:59.999+07:00")
    return compute_note_totals(
        timeline.get_notes_as_of(_load_timeline(spark, data_dir), cutoff)
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each customer's unpaid balance by note age, as of the end of 24 March."""
    cutoff = datetime.fromisoformat("2024-03-24T23:59:59.999+07:00")
    notes_at_cutoff = timeline.get_notes_as_of(_load_timeline(spark, data_dir), cutoff)
    return timeline.bucket_unpaid_by_age(notes_at_cutoff, cutoff.date())


def changes_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream, including events redelivered days later."""
    output = create_scratch_folder(spark, "changes")
    start = partial(notes.start_deduplication, output=output)
    replays.replay_in_time_order(spark, data_dir, "consignment_topic", start)
    return read_batches(spark, output, notes.DISTINCT_CHANGES)


def report_from_note_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the customer report from the latest state of each note."""
    state_table = create_table(spark, "notes", replica.NOTE_STATES)
    report = create_table(spark, "report", notes.CURRENT_REPORT)
    snapshot = inputs.notes(spark, data_dir)
    start = partial(
        notes.start_current_report, notes=snapshot, states=state_table, report=report
    )
    replays.replay_unordered(spark, data_dir, "consignment_topic", start)
    return report.read()


def unpaid_notes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track notes created unpaid and flag those neither paid nor cancelled within 72 hours."""
    events_table = create_table(spark, "events", settlement.PAYMENT_EVENTS)
    status_table = create_table(spark, "status", settlement.PAYMENT_STATUS)
    start = partial(notes.start_payment_watch, events=events_table, status=status_table)
    replays.replay_unordered(spark, data_dir, "consignment_topic", start)
    return settlement.classify_unpaid_notes(status_table.read())


def _load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = inputs.notes(spark, data_dir)
    messages = inputs.read_note_messages(spark, data_dir)
    return timeline.build_note_timeline(snapshot, messages)
