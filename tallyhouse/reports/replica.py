"""Current consignment notes: a table snapshot with the CDC feed applied.

A note's *state* is its values plus the metadata of the change that set them. Deleted notes are
kept as soft deletes, flagged ``deleted``, so a late-arriving older change can't restore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.operators.changelog import (
    ARRIVAL_ORDER,
    get_latest_changes,
    precedence_sort_key,
)
from tallyhouse.operators.envelopes import explode_images
from tallyhouse.reports.changes import get_note_changes
from tallyhouse.reports.ledger import REPORT_KEY, net_entries, totals
from tallyhouse.reports.notes import filter_reportable
from tallyhouse.sinks.keyed import TableLayout
from tallyhouse.storage import materialize

NOTE_STATES = TableLayout(
    keys={"note_id": "bigint"},
    values={
        "customer_code": "string",
        "entry_date": "date",
        "amount": "decimal(38,6)",
        "vat": "decimal(38,6)",
        "deleted": "boolean",
        "lsn": "bigint",
        "msg_ts": "timestamp",
        "msg_partition": "int",
        "msg_offset": "bigint",
    },
    lookup_key="note_id",
)
_NOTE_VALUES = (*REPORT_KEY, "amount", "vat")


def get_initial_states(notes: DataFrame) -> DataFrame:
    """Return the state of each reportable note before any changes are applied."""
    null_change_cols = (f"NULL AS {name}" for name in ("lsn", *ARRIVAL_ORDER))
    return NOTE_STATES.conform(
        filter_reportable(notes).selectExpr("*", "false AS deleted", *null_change_cols)
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return the state of each note after its latest logged change."""
    value_cols = (
        expr(f"coalesce(after, before).{name} AS {name}") for name in _NOTE_VALUES
    )
    is_deleted = expr("after IS NULL AS deleted")
    latest = get_latest_changes(
        get_note_changes(changes), "note_id", *value_cols, is_deleted, *ARRIVAL_ORDER
    )
    return NOTE_STATES.conform(latest)


def transitions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Pair each incoming state that takes precedence (``after``) with the stored one (``before``)."""

    def to_ranked_image(states: DataFrame, image: str) -> DataFrame:
        rank = when(col("lsn").isNotNull(), precedence_sort_key()).alias(
            f"{image}_rank"
        )
        return states.select("note_id", struct(*states.columns).alias(image), rank)

    return (
        to_ranked_image(incoming, "after")
        .join(to_ranked_image(stored, "before"), "note_id", "left")
        .where("before_rank IS NULL OR after_rank < before_rank")
        .select("before", "after")
    )


def compute_report_deltas(state_transitions: DataFrame) -> DataFrame:
    """Aggregate the output of ``transitions`` into deltas for the customer report."""
    sign = "if(image = 'after', 1, -1)"
    entries = (
        explode_images(state_transitions)
        .where("NOT deleted")
        .selectExpr(
            *REPORT_KEY,
            f"{sign} AS counter",
            f"{sign} * amount AS amount",
            f"{sign} * vat AS vat",
        )
    )
    return totals(entries, *REPORT_KEY)


def current_notes(states: DataFrame) -> DataFrame:
    """Return the non-deleted notes with ``last_lsn``, which is null if a note never changed."""
    return states.where("NOT deleted").selectExpr(
        "note_id", *_NOTE_VALUES, "lsn AS last_lsn"
    )


def reconcile_ledger(notes: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the keys where the snapshot plus the net ledger differs from the current notes."""
    decoded = get_note_changes(changes).drop("msg_key", "msg_value", "note_id")
    decoded = materialize(decoded, "changes")
    snapshot = get_initial_states(notes)
    latest = get_latest_states(decoded)
    current = snapshot.join(latest, "note_id", "left_anti").union(
        latest.where("NOT deleted")
    )

    def select_side_metrics(
        side: str, df: DataFrame, volume_expr: str = "1"
    ) -> DataFrame:
        exprs = (
            f"'{side}' AS side",
            f"{volume_expr} AS volume",
            "amount - vat AS revenue",
        )
        return df.selectExpr(*REPORT_KEY, *exprs)

    aggregates = (
        sum_or_zero(when(col("side") == side, col(metric))).alias(f"{side}_{metric}")
        for metric in ("volume", "revenue")
        for side in ("booked", "actual")
    )
    return (
        select_side_metrics("booked", snapshot)
        .union(select_side_metrics("booked", net_entries(decoded), "counter"))
        .union(select_side_metrics("actual", current))
        .groupBy(*REPORT_KEY)
        .agg(*aggregates)
        .where("booked_volume <> actual_volume OR booked_revenue <> actual_revenue")
    )


def build_revenue_bridge(notes: DataFrame, changes: DataFrame) -> DataFrame:
    """Break down each customer's revenue change between the snapshot and the current notes.

    ``closing = opening + added + moved_in + repriced - removed - moved_out``. A reassigned note is
    transferred at its opening revenue, and any repricing is attributed to its final customer.
    """
    note_struct = "struct(customer_code, amount - vat AS revenue)"
    snapshot = get_initial_states(notes).selectExpr("note_id", f"{note_struct} AS old")
    latest = get_latest_states(changes).selectExpr(
        "note_id", "deleted", f"{note_struct} AS new"
    )
    note_versions = snapshot.join(latest, "note_id", "full").selectExpr(
        "old", "CASE WHEN deleted IS NULL THEN old WHEN NOT deleted THEN new END AS new"
    )
    customer_changed = "old.customer_code <> new.customer_code"
    bridge_components = {
        "opening": ("is_old", "old.revenue"),
        "added": ("old IS NULL", "new.revenue"),
        "removed": ("new IS NULL", "old.revenue"),
        "moved_in": (f"NOT is_old AND {customer_changed}", "old.revenue"),
        "moved_out": (f"is_old AND {customer_changed}", "old.revenue"),
        "repriced": ("NOT is_old", "new.revenue - old.revenue"),
        "closing": ("NOT is_old", "new.revenue"),
    }
    aggregates = (
        sum_or_zero(when(expr(condition), expr(amount))).alias(name)
        for name, (condition, amount) in bridge_components.items()
    )
    unpivot_expr = "stack(2, true, old.customer_code, false, new.customer_code) AS (is_old, customer_code)"
    customer_notes = note_versions.selectExpr("*", unpivot_expr).where(
        "customer_code IS NOT NULL"
    )
    return customer_notes.groupBy("customer_code").agg(*aggregates)
