"""The full history of each consignment note: its snapshot row, followed by its logged changes.

These reports use a note's previous version rather than the message's before image, so they
tolerate redelivered messages, out-of-order messages and missing before images.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from tallyhouse.functions.aggregates import sum_or_zero
from tallyhouse.functions.scalars import MONEY_TOTAL
from tallyhouse.operators.changelog import deduplicate_changes, with_previous_change
from tallyhouse.operators.envelopes import IMAGES, explode_images
from tallyhouse.reports.changes import PAID_FIELD, decode_changes, get_note_changes
from tallyhouse.reports.ledger import REPORT_KEY
from tallyhouse.reports.notes import filter_reportable

_NOTE_TYPE = (
    "struct<customer_code string, entry_date date, amount decimal(28,6), vat decimal(28,6), "
    "paid int>"
)
# Sentinel LSN and commit time for snapshot rows, so they sort before every change.
_MIN_LONG = -(2**63)


def build_note_timeline(notes: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``note_id``, ``lsn``, ``committed_ms``, ``before`` and ``after`` per note version."""

    def conform_image(image: str) -> Column:
        return col(image).dropFields("note_id").cast(_NOTE_TYPE).alias(image)

    changes = get_note_changes(decode_changes(messages, (PAID_FIELD,)))
    unique_changes = deduplicate_changes(
        changes, "note_id", "committed_ms", *map(conform_image, IMAGES)
    )
    snapshot = filter_reportable(notes).select(
        "note_id",
        lit(_MIN_LONG).alias("lsn"),
        lit(_MIN_LONG).alias("committed_ms"),
        struct(*REPORT_KEY, "amount", "vat", "paid").cast(_NOTE_TYPE).alias("after"),
    )
    return unique_changes.unionByName(snapshot, allowMissingColumns=True)


def get_notes_as_of(timeline: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time view of the notes, including all commits at or before ``as_of``."""
    if as_of.tzinfo is None:
        raise ValueError(f"{as_of} needs a time zone")
    return (
        timeline.where(col("committed_ms") <= unix_millis(lit(as_of)))
        .groupBy("note_id")
        .agg(max_by("after", "lsn").alias("note"))
        .where("note IS NOT NULL")
        .select("note_id", "note.*")
    )


def build_repaired_ledger(timeline: DataFrame) -> DataFrame:
    """Build signed ledger entries in which each change reverses the note's last known values.

    Adding them to the snapshot gives exactly the totals of the current notes. ``repaired`` flags
    changes whose before image was missing or did not match those values.
    """
    changes = (
        with_previous_change(timeline, "note_id", "after")
        .where(col("lsn") > _MIN_LONG)
        .selectExpr(
            "note_id", "lsn", "before AS claimed", "previous.after AS before", "after"
        )
    )
    reported_before, expected_before = (
        col(name).dropFields("paid") for name in ("claimed", "before")
    )
    flagged_changes = changes.withColumn(
        "repaired", ~reported_before.eqNullSafe(expected_before)
    )
    sign = expr("if(image = 'after', 1, -1)")
    return explode_images(flagged_changes, "note_id", "lsn", "repaired").select(
        "note_id",
        "lsn",
        "image",
        *REPORT_KEY,
        sign.alias("counter"),
        (sign * expr("amount - vat")).cast(MONEY_TOTAL).alias("revenue"),
        "repaired",
    )


def bucket_unpaid_by_age(
    notes: DataFrame, as_of_date: date, limits: Sequence[int] = (7, 30, 60)
) -> DataFrame:
    """Summarize each customer's unpaid notes, with amounts in aging buckets by days since entry."""
    age_days = datediff(lit(as_of_date), "entry_date")
    bucket_index = sum((age_days > limit).cast("int") for limit in limits)
    bucket_names = [*(f"up_to_{limit}_days" for limit in limits), "older"]
    bucket_totals = (
        sum_or_zero(when(bucket_index == index, col("amount")))
        .cast(MONEY_TOTAL)
        .alias(name)
        for index, name in enumerate(bucket_names)
    )
    return (
        notes.where("paid = 0")
        .groupBy("customer_code")
        .agg(
            count("*").alias("unpaid_notes"),
            F.min("entry_date").alias("oldest_date"),
            *bucket_totals,
        )
    )
