"""Streaming jobs that maintain state per consignment note."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.changelog import first_by_arrival, filter_identifiable_changes
from tallyhouse.operators.envelopes import coalesce_images
from tallyhouse.reports import replica
from tallyhouse.reports.changes import decode_changes, get_note_changes, net_revenue
from tallyhouse.reports.customer_report import CUSTOMER_REPORT
from tallyhouse.reports.notes import compute_note_totals, filter_reportable
from tallyhouse.reports.settlement import extract_payment_events, compute_payment_status
from tallyhouse.sinks.files import publish_batch
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.storage import cached
from tallyhouse.streaming.runs import Run

DISTINCT_CHANGES = (
    "note_id bigint, lsn bigint, kind string, customer_code string, entry_date date, "
    "revenue decimal(38,6)"
)
CURRENT_REPORT = replace(CUSTOMER_REPORT, remove_at_zero="volume")


def start_deduplication(messages: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Deduplicate changes and publish each first occurrence with the ``DISTINCT_CHANGES`` schema.

    Duplicates are dropped however late they arrive. ``dropDuplicates`` would keep an arbitrary
    copy within a batch, so an aggregation selects the first. A change is new if its earliest and
    latest batch times are equal.
    """
    image = coalesce_images()
    first_values = first_by_arrival(
        "kind",
        image["customer_code"].alias("customer_code"),
        image["entry_date"].alias("entry_date"),
        net_revenue(image).alias("revenue"),
    )
    new_changes = (
        filter_identifiable_changes(
            get_note_changes(decode_changes(messages)), "note_id"
        )
        # In a stream this is the batch timestamp, which is checkpointed and stable across retries.
        .withColumn("batch_time", current_timestamp())
        .groupBy("note_id", "lsn")
        .agg(
            first_values.alias("first"),
            expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .where("is_new")
        .select("note_id", "lsn", "first.*")
    )

    def write_batch(changes: DataFrame, label: str) -> bool:
        return publish_batch(changes, output, label)

    return run.write_batches(new_changes, write_batch, "update")


def start_current_report(
    messages: DataFrame,
    notes: DataFrame,
    states: KeyedTable,
    report: KeyedTable,
    run: Run,
) -> StreamingQuery:
    """Maintain a ``CURRENT_REPORT`` table with totals over the current state of all notes.

    Both tables are initialized once from the exported ``notes``. Each change retracts the note's
    stored state rather than its own before image, so missing, duplicate or out-of-order messages
    cause no drift.
    """
    run_concurrently(
        notes.sparkSession,
        lambda: states.replace(replica.get_initial_states(notes), "export"),
        lambda: report.replace(compute_note_totals(filter_reportable(notes)), "export"),
    )

    def write_batch(changes: DataFrame, label: str) -> bool:
        with cached(replica.get_latest_states(changes)) as incoming_states:
            stored_states = states.read(matching=incoming_states.select("note_id"))
            with cached(
                replica.transitions(stored_states, incoming_states)
            ) as transitions:
                # Merge the report first: deltas cannot be recomputed once the states are updated.
                report.merge(replica.compute_report_deltas(transitions), label)
                return states.merge(transitions.select("after.*"), label)

    return run.write_batches(
        decode_changes(messages).drop("msg_key", "msg_value"), write_batch
    )


def start_payment_watch(
    messages: DataFrame, events: KeyedTable, status: KeyedTable, run: Run
) -> StreamingQuery:
    """Maintain the ``PAYMENT_EVENTS`` and ``PAYMENT_STATUS`` tables.

    Each batch recomputes the affected notes from their full event history, so late or out-of-order
    changes update the outcome. Read the status table with ``classify_unpaid_notes``.
    """

    def write_batch(batch_events: DataFrame, label: str) -> None:
        events.merge(batch_events, label)
        affected_ids = batch_events.select("note_id").distinct()
        status.merge(compute_payment_status(events.read(matching=affected_ids)), label)

    return run.fan_out(extract_payment_events(messages), write_batch)
