"""Order and deduplicate CDC changes by source log position, regardless of arrival order.

A *logged change* has a row id and an ``lsn`` (log sequence number). Messages that match on both are
duplicates, and only the first by timestamp, partition and offset is kept. Deduplication uses
aggregation, so any number of duplicates is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, min_by, shiftright, struct, when

from tallyhouse.operators.sequences import with_running_aggregate

ARRIVAL_ORDER = ("msg_ts", "msg_partition", "msg_offset")
# Limit each window partition to a row's changes within 2^22 log positions, to bound the sort.
_LOG_BLOCK_BITS = 22


def filter_identifiable_changes(changes: DataFrame, row_id: str) -> DataFrame:
    """Return the changes with a non-null ``row_id`` and ``lsn``."""
    return changes.where(f"{row_id} IS NOT NULL AND lsn IS NOT NULL")


def first_by_arrival(*value_cols: Column | str) -> Column:
    """Aggregate a group of duplicates to a struct of ``value_cols`` from the earliest arrival."""
    return min_by(struct(*value_cols), struct(*ARRIVAL_ORDER))


def precedence_sort_key() -> Column:
    """Return a sort key that puts the latest change first: highest lsn, then earliest arrival."""
    return struct(bitwise_not("lsn").alias("lsn"), *ARRIVAL_ORDER)


def deduplicate_changes(
    changes: DataFrame, row_id: str, *value_cols: Column | str
) -> DataFrame:
    """Return one row per ``row_id`` and ``lsn``, with ``value_cols`` from the earliest arrival."""
    return (
        filter_identifiable_changes(changes, row_id)
        .groupBy(row_id, "lsn")
        .agg(first_by_arrival(*value_cols).alias("_first"))
        .select(row_id, "lsn", "_first.*")
    )


def get_latest_changes(
    changes: DataFrame, row_id: str, *value_cols: Column | str
) -> DataFrame:
    """Return the ``lsn`` and ``value_cols`` of the latest change for each ``row_id``."""
    return (
        filter_identifiable_changes(changes, row_id)
        .groupBy(row_id)
        .agg(min_by(struct("lsn", *value_cols), precedence_sort_key()).alias("_latest"))
        .select(row_id, "_latest.*")
    )


def with_previous_change(
    changelog: DataFrame, row_id: str, *value_cols: str
) -> DataFrame:
    """Add ``previous``: the ``lsn`` and ``value_cols`` of the row's preceding change, or null."""
    return _with_adjacent_change(changelog, "previous", row_id, col("lsn"), value_cols)


def with_next_change(changelog: DataFrame, row_id: str, *value_cols: str) -> DataFrame:
    """Add ``next``: the ``lsn`` and ``value_cols`` of the row's following change, or null."""
    return _with_adjacent_change(
        changelog, "next", row_id, bitwise_not("lsn"), value_cols
    )


def with_next_match(
    changelog: DataFrame, row_id: str, condition: Column, *value_cols: str
) -> DataFrame:
    """Like ``with_next_change``, but skip changes that don't satisfy ``condition``."""
    return _with_adjacent_change(
        changelog, "next", row_id, bitwise_not("lsn"), value_cols, condition
    )


def _with_adjacent_change(
    changelog: DataFrame,
    output_col: str,
    row_id: str,
    position: Column,
    value_cols: tuple[str, ...],
    condition: Column | None = None,
) -> DataFrame:
    change = struct(position.alias("position"), "lsn", *value_cols)
    return with_running_aggregate(
        changelog,
        output_col,
        F.max,
        change if condition is None else when(condition, change),
        keys=[row_id],
        position=position,
        block=shiftright(position, _LOG_BLOCK_BITS),
        include_current=False,
    )
