"""The keyed table interface shared by the database and folder backends."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
)

MAX_LABEL_LENGTH = 128

_MAX_KEY_RANGES = 64
_BITS_PER_COARSENING = 4


@dataclass(frozen=True)
class TableLayout:
    """The schema and merge semantics of a keyed table.

    Attributes:
        keys: Primary key columns and their SQL types.
        values: Non-key columns and their SQL types.
        additive: If True, add incoming values to the stored ones; a null total stays null.
            Otherwise the incoming row replaces the stored one.
        append_only: The caller guarantees that merges only add new keys, making reads cheaper.
        remove_at_zero: An additive count column. A row is removed when its count reaches 0.
        date_key: The key column that ``replace_dates`` uses to select rows to overwrite.
        partition_key: A date key that reads filter on. Folder tables are partitioned by it.
        lookup_key: An integer key used for lookups. Folder tables sort their files by it; in
            a database it should be the first column of the primary key.
        database_names: Database column names, for columns that are named differently there.
    """

    keys: Mapping[str, str]
    values: Mapping[str, str]
    additive: bool = False
    append_only: bool = False
    remove_at_zero: str | None = None
    date_key: str | None = None
    partition_key: str | None = None
    lookup_key: str | None = None
    database_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        return {**self.keys, **self.values}

    @property
    def spark_types(self) -> dict[str, str]:
        return {
            name: re.sub(r"varchar\(\d+\)", "string", t)
            for name, t in self.columns.items()
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.spark_types.items()
        )

    def combines_like(self, other: TableLayout) -> bool:
        """Return whether both layouts have the same keys, values and ``additive`` setting."""
        return (self.keys, self.values, self.additive) == (
            other.keys,
            other.values,
            other.additive,
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the layout's columns from ``df`` in order and cast them to its types."""
        return df.selectExpr(
            *(f"cast({n} AS {t}) AS {n}" for n, t in self.spark_types.items())
        )


class KeyedTable(Protocol):
    """A table with one row per key, written by one job at a time.

    Keys must be unique within a write. Each write is committed atomically with its ``label``,
    which acts as an idempotency key: if it is already committed, the write is a no-op and
    returns False, so retries are safe. A write without a label is always applied.
    """

    layout: TableLayout

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined with ``matching`` on its (key) columns.

        If those include the layout's ``lookup_key``, only key ranges covering the requested keys
        are scanned. ``matching`` is then evaluated three times and should be cached.
        """

    def merge(self, df: DataFrame, label: str | None = None) -> bool:
        """Upsert ``df``, adding to or replacing existing values according to the layout."""

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        """Overwrite all rows with ``df``, preserving the table definition."""

    def replace_dates(self, df: DataFrame, label: str | None = None) -> bool:
        """Overwrite all rows for the dates present in ``df``."""


def compute_key_ranges(
    layout: TableLayout, matching: DataFrame | None
) -> list[tuple[int, int]] | None:
    """Return up to a few dozen tight ranges covering the lookup key values in ``matching``.

    Return None if the read does not filter on the lookup key.
    """
    key = layout.lookup_key
    if matching is None or key not in matching.columns:
        return None
    keys_df = matching.select(col(key).cast("bigint")).dropna()
    shift = explode(sequence(lit(0), lit(63), lit(_BITS_PER_COARSENING))).alias("shift")
    num_buckets = approx_count_distinct(expr(f"shiftright({key}, shift)"))
    counts = keys_df.select(key, shift).groupBy("shift").agg(num_buckets).collect()
    min_shift = min(
        (shift for shift, count in counts if count <= _MAX_KEY_RANGES), default=63
    )
    bounds = (
        keys_df.groupBy(shiftright(key, min_shift))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return sorted((low, high) for _, low, high in bounds)


def build_range_predicate(column: str, ranges: list[tuple[int, int]]) -> str:
    """Build a predicate matching any of the ranges, valid in both Spark and database SQL."""
    return (
        " OR ".join(f"{column} BETWEEN {low} AND {high}" for low, high in ranges)
        or "1 = 0"
    )


def validate_label(label: str | None) -> str:
    """Return the label after checking it is safe in paths and SQL, or generate one if None."""
    if label is None:
        return uuid.uuid4().hex
    if not re.fullmatch(
        rf"[A-Za-z0-9][A-Za-z0-9_.-]{{0,{MAX_LABEL_LENGTH - 1}}}", label
    ):
        raise ValueError(
            f"a label takes only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label
