"""Settlement status of consignment notes within three days of creation: paid, cancelled or neither."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    struct,
    try_add,
    when,
)

from tallyhouse.functions.dates import epoch_ms_to_timestamp
from tallyhouse.operators.changelog import (
    filter_identifiable_changes,
    deduplicate_changes,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reports.changes import PAID_FIELD, decode_changes, get_note_changes
from tallyhouse.sinks.keyed import TableLayout

SETTLEMENT_MS = 72 * 3_600_000

PAYMENT_EVENTS = TableLayout(
    keys={"note_id": "bigint", "msg_partition": "int", "msg_offset": "bigint"},
    values={
        "msg_ts": "timestamp",
        "lsn": "bigint",
        "committed_ms": "bigint",
        "customer_code": "string",
        "event": "string",
    },
    append_only=True,
    lookup_key="note_id",
)
PAYMENT_STATUS = TableLayout(
    keys={"note_id": "bigint"},
    values={
        "created_unpaid": "boolean",
        "customer_code": "string",
        "created_ms": "bigint",
        "settlement": "string",
        "settled_ms": "bigint",
        "last_commit_ms": "bigint",
    },
)


def settlement_deadline(created_ms: Column | str) -> Column:
    """Return the inclusive settlement deadline for a creation time, in epoch milliseconds."""
    return try_add(created_ms, lit(SETTLEMENT_MS))


def extract_payment_events(messages: DataFrame) -> DataFrame:
    """Map each change to a payment event, without deduplicating."""
    event_type = expr(
        f"CASE WHEN after IS NULL THEN 'cancelled' WHEN after.{PAID_FIELD.name} = 1 THEN 'paid' "
        f"WHEN after.{PAID_FIELD.name} = 0 AND op = 'c' THEN 'created_unpaid' ELSE 'other' END"
    )
    changes = filter_identifiable_changes(
        get_note_changes(decode_changes(messages, (PAID_FIELD,))), "note_id"
    )
    customer_code = expr("coalesce(after, before).customer_code")
    return PAYMENT_EVENTS.conform(
        changes.withColumns({"event": event_type, "customer_code": customer_code})
    )


def compute_payment_status(events: DataFrame) -> DataFrame:
    """Aggregate all events into one row per note, with its initial state and any on-time settlement."""
    unique_events = deduplicate_changes(
        events, "note_id", "committed_ms", "customer_code", "event"
    )
    unique_events = unique_events.where("committed_ms IS NOT NULL")
    initial_state = struct(
        expr("event = 'created_unpaid' AS created_unpaid"),
        "customer_code",
        col("committed_ms").alias("created_ms"),
    )
    first_events = unique_events.groupBy("note_id").agg(
        min_by(initial_state, "lsn").alias("first")
    )
    within_deadline = col("committed_ms") <= settlement_deadline("first.created_ms")
    settlement_lsn = when(
        col("event").isin("paid", "cancelled") & within_deadline, col("lsn")
    )
    return (
        lookup_join(unique_events, first_events, "note_id")
        .groupBy("note_id", "first")
        .agg(
            coalesce(min_by("event", settlement_lsn), lit("none")).alias("settlement"),
            min_by("committed_ms", settlement_lsn).alias("settled_ms"),
            F.max("committed_ms").alias("last_commit_ms"),
        )
        .select("note_id", "first.*", "settlement", "settled_ms", "last_commit_ms")
    )


def classify_unpaid_notes(status: DataFrame) -> DataFrame:
    """Classify notes created unpaid as ``paid``, ``cancelled``, ``overdue`` or ``pending``.

    Uses event time: a note is overdue once any change in the feed is committed after its deadline.
    Deriving this at read time avoids rewriting stored rows just because time has advanced.
    """
    latest_commit_ms = status.select(F.max("last_commit_ms")).scalar()
    outcome = (
        when(col("settled_ms").isNotNull(), col("settlement"))
        .when(latest_commit_ms > settlement_deadline("created_ms"), "overdue")
        .otherwise("pending")
    )
    return status.where("created_unpaid").select(
        "note_id",
        "customer_code",
        epoch_ms_to_timestamp(col("created_ms")).alias("created_at"),
        outcome.alias("outcome"),
        epoch_ms_to_timestamp(col("settled_ms")).alias("settled_at"),
    )
