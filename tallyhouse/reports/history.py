"""Version history and changelog integrity checks for consignment notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.dates import epoch_ms_to_timestamp
from tallyhouse.functions.scalars import utf8_text
from tallyhouse.operators.changelog import (
    ARRIVAL_ORDER,
    filter_identifiable_changes,
    deduplicate_changes,
    with_next_change,
    with_previous_change,
)
from tallyhouse.operators.envelopes import IMAGES, coalesce_images
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reports.changes import NOTE_ID_FIELD, get_note_changes, net_revenue
from tallyhouse.storage import materialize


def build_version_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with each version valid from its commit until the note's next."""
    changelog = deduplicate_changes(
        get_note_changes(changes), "note_id", "after", "committed_ms"
    )
    return (
        with_next_change(changelog, "note_id", "committed_ms")
        .where("after IS NOT NULL")
        .select(
            "note_id",
            "lsn",
            "after.customer_code",
            "after.entry_date",
            net_revenue(col("after")).alias("revenue"),
            epoch_ms_to_timestamp(col("committed_ms")).alias("valid_from"),
            epoch_ms_to_timestamp(col("next.committed_ms")).alias("valid_to"),
            col("next").isNull().alias("is_current"),
        )
    )


def find_chain_breaks(changes: DataFrame) -> DataFrame:
    """Find changes whose before image differs from the note's previous after image.

    A mismatch means that a change was lost.
    """
    images = (col(image).dropFields("note_id").alias(image) for image in IMAGES)
    changelog = deduplicate_changes(get_note_changes(changes), "note_id", *images)
    problem = (
        when(col("before").isNull(), "missing_before")
        .when(col("previous.after").isNull(), "missing_insert")
        .otherwise("mismatch")
    )
    return (
        with_previous_change(changelog, "note_id", "after")
        .where("previous IS NOT NULL AND NOT previous.after <=> before")
        .withColumn("problem", problem)
        .selectExpr("note_id", "lsn", "previous.lsn AS previous_lsn", "problem")
    )


def find_stale_notes(changes: DataFrame) -> DataFrame:
    """Find notes whose latest change is malformed, so only the source table has current values.

    Most malformed changes are superseded by a valid copy or a later change and need no repair.
    For invalid JSON, the note id and LSN are extracted from the raw text. A message without an LSN
    is only superseded by a valid change whose first copy arrives after it.

    ``dead_letters`` counts a note's unresolved messages, and ``reason`` is the last one's defect.
    Messages without a note id are counted in one row with a null ``note_id``. Tombstones are
    ignored.
    """
    keyed_changes = changes.where("NOT defect <=> 'tombstone'").select(
        coalesce(
            coalesce_images()["note_id"], _salvage_integer(NOTE_ID_FIELD.name)
        ).alias("note_id"),
        coalesce("lsn", _salvage_integer("lsn")).alias("lsn"),
        struct(*ARRIVAL_ORDER).alias("arrival"),
        "defect",
    )
    keyed_changes = materialize(keyed_changes, "placed-changes")
    latest_valid = (
        filter_identifiable_changes(keyed_changes.where("defect IS NULL"), "note_id")
        .groupBy("note_id", "lsn")
        .agg(F.min("arrival").alias("arrival"))
        .groupBy("note_id")
        .agg(
            F.max("lsn").alias("last_good_lsn"),
            F.max("arrival").alias("last_good_arrival"),
        )
    )
    return (
        lookup_join(
            keyed_changes.where("defect IS NOT NULL"), latest_valid, "note_id", "left"
        )
        .where("coalesce(lsn > last_good_lsn, arrival > last_good_arrival, true)")
        .groupBy("note_id")
        .agg(
            F.max("lsn").alias("damaged_lsn"),
            max_by("defect", "arrival").alias("reason"),
            F.max("last_good_lsn").alias("last_good_lsn"),
            count("*").alias("dead_letters"),
        )
    )


def _salvage_integer(field: str) -> Column:
    """Extract the last integer value of ``field`` from invalid JSON, ignoring truncated values."""
    pattern = rf'"{field}"\s*:\s*"?([+-]?[0-9]+)["\s,}}]'
    matches = regexp_extract_all(utf8_text(col("msg_value")), lit(pattern))
    last_match = try_element_at(matches, lit(-1))
    return when(col("defect") == "not_json", last_match.try_cast("bigint"))
