"""Batch jobs on an archived change feed. Each returns the table that it wrote.

Jobs that partition by day overwrite every partition their input covers, so the input must contain
complete days.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.reports import history, ledger, replica, seeding, topics
from tallyhouse.reports.changes import flatten_changes, decode_changes
from tallyhouse.sinks.files import overwrite_day_partitions, overwrite_table
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.storage import cached


def write_changes(messages: DataFrame, output: str) -> DataFrame:
    """Write typed change records, partitioned by message date."""
    changes = flatten_changes(decode_changes(messages)).select("*", ledger.window_day())
    return overwrite_day_partitions(changes, output, "window_day")


def write_dead_letters(messages: DataFrame, output: str) -> DataFrame:
    """Write the messages that the ledger rejects, unchanged, with the rejection reason."""
    return overwrite_table(ledger.NET.dead_letters(decode_changes(messages)), output)


def write_ledger(messages: DataFrame, output: str) -> DataFrame:
    """Write signed ledger entries, partitioned by message date."""
    entries = ledger.net_entries(decode_changes(messages))
    return overwrite_day_partitions(
        ledger.to_ledger_table(entries), output, "window_day"
    )


def backfill_report(
    messages: DataFrame, output: str, zone: str = ledger.BUSINESS_ZONE
) -> DataFrame:
    """Backfill the daily customer report, partitioned by business day in time zone ``zone``."""
    entries = ledger.net_entries(decode_changes(messages))
    return overwrite_day_partitions(
        ledger.build_business_day_report(entries, zone), output, "business_day"
    )


def write_history(messages: DataFrame, output: str) -> DataFrame:
    """Write the version history of every note. ``messages`` must contain the entire feed."""
    return overwrite_table(
        history.build_version_history(decode_changes(messages)), output
    )


def compact_topic(messages: DataFrame, output: str) -> DataFrame:
    """Write the latest message for each non-deleted key as a replayable archive."""
    return overwrite_table(topics.get_latest_per_key(messages), output)


def publish_snapshot(notes: DataFrame, output: str, sent_at: datetime) -> DataFrame:
    """Write exported notes as snapshot read events, overwriting any previous archive."""
    return overwrite_table(
        seeding.build_snapshot_messages(notes, sent_at, "notes_snapshot"), output
    )


def merge_replica(
    notes: DataFrame, messages: DataFrame, states: KeyedTable
) -> DataFrame:
    """Merge changes into ``NOTE_STATES``, seeding it from the exported ``notes`` on the first run.

    Only changes that supersede the stored state are written, so replaying messages is idempotent.
    """
    states.replace(replica.get_initial_states(notes), "export")
    with cached(replica.get_latest_states(decode_changes(messages))) as incoming:
        stored = states.read(matching=incoming.select("note_id"))
        states.merge(replica.transitions(stored, incoming).select("after.*"))
    return replica.current_notes(states.read())
