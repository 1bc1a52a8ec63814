"""A keyed table stored as a folder of Parquet batches."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, max_by, struct

from tallyhouse.functions.aggregates import strict_sum
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sinks.files import create_empty_df, publish_batch
from tallyhouse.sinks.keyed import (
    TableLayout,
    validate_label,
    compute_key_ranges,
    build_range_predicate,
)
from tallyhouse.storage import Folder

_LAYOUT_FILE = "_layout.json"
# Parquet skips data at page granularity, so a point lookup reads this many rows.
_LOOKUP_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


class _Batch(NamedTuple):
    """A subfolder named ``<number>.<kind>.<label>``.

    A rollup's label is the number of the first batch it supersedes.
    """

    number: str
    kind: str
    label: str

    @property
    def name(self) -> str:
        return ".".join(self)


class FolderTable:
    """A merge-on-read ``KeyedTable`` whose write cost scales with batch size, not table size.

    Each write publishes one numbered batch, and reads merge the batches since the last snapshot
    by key. Once there are more than ``compact_after`` active batches, the newest are compacted
    into one; a large batch is rewritten only when later batches add up to at least its size.
    Batches are never deleted; a retention job can find old ones with ``list_superseded_batches``.

    The layout is stored in the folder. Opening it with an incompatible layout raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        compact_after: int = 24,
    ) -> None:
        self.layout = layout
        self._spark = spark
        self._folder = Folder(spark, path)
        self._compact_after = compact_after
        stored_layout = _read_layout(self._folder)
        if stored_layout and not stored_layout.combines_like(layout):
            raise ValueError(f"{path} holds a table of another layout: {stored_layout}")

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> FolderTable:
        """Open an existing table using the layout stored by its first write."""
        layout = _read_layout(Folder(spark, path))
        if layout is None:
            raise ValueError(f"{path} holds no keyed table")
        return cls(spark, path, layout)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        active_batches = _filter_active_batches(_list_batches(self._folder))
        if not active_batches:
            return create_empty_df(self._spark, self.layout.schema)
        df = self._combined(active_batches, matching)
        if self.layout.remove_at_zero:
            df = df.where(f"NOT {self.layout.remove_at_zero} <=> 0")
        return self.layout.conform(df)

    def merge(self, df: DataFrame, label: str | None = None) -> bool:
        return self._commit(df, "merge", label)

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        return self._commit(df, "snapshot", label)

    def replace_dates(self, df: DataFrame, label: str | None = None) -> bool:
        if not self.layout.date_key:
            raise ValueError("the table's layout names no date key")
        return self._commit(df, "dates", label)

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> bool:
        label = validate_label(label)
        batches = _list_batches(self._folder)
        if any(batch.label == label and batch.kind != "rollup" for batch in batches):
            return False
        if not self._folder.child(_LAYOUT_FILE).exists():
            self._folder.write_text(
                _LAYOUT_FILE, json.dumps(asdict(self.layout), indent=2)
            )
        active_batches = _filter_active_batches(
            [*batches, self._publish(df, batches, kind, label)]
        )
        if len(active_batches) > self._compact_after:
            self._compact(active_batches)
        return True

    def _publish(
        self, df: DataFrame, prior_batches: list[_Batch], kind: str, label: str
    ) -> _Batch:
        batch_number = int(prior_batches[-1].number) + 1 if prior_batches else 0
        batch = _Batch(f"{batch_number:012d}", kind, label)
        df = self.layout.conform(df).selectExpr("*", f"{batch_number}L AS _batch")
        partition_key = self.layout.partition_key
        lookup_key = self.layout.lookup_key
        if partition_key:
            df = df.hint("rebalance", partition_key)
        elif lookup_key:
            df = df if kind == "merge" else df.repartitionByRange(lookup_key)
            df = df.sortWithinPartitions(lookup_key)
        options = _LOOKUP_PAGE_OPTIONS if lookup_key else {}
        publish_batch(
            df, self._folder.path, batch.name, partitionBy=partition_key, **options
        )
        return batch

    def _compact(self, active_batches: list[_Batch]) -> None:
        sizes = [self._folder.child(batch.name).size() for batch in active_batches]
        eligible_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        to_compact = active_batches[next(eligible_indices, -2) :]
        if to_compact == active_batches or any(
            batch.kind == "dates" for batch in to_compact
        ):
            self.replace(self.read())
        else:
            self._publish(
                self._combined(to_compact),
                active_batches,
                "rollup",
                to_compact[0].number,
            )

    def _combined(
        self, batches: list[_Batch], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._without_replaced_dates(self._scan(batches), batches)
        if (ranges := compute_key_ranges(self.layout, matching)) is not None:
            df = df.where(build_range_predicate(self.layout.lookup_key, ranges))
        if matching is not None:
            df = lookup_join(df, matching, matching.columns, "left_semi")
        may_have_duplicates = any(
            batch.kind in ("merge", "rollup") for batch in batches[1:]
        )
        return (
            self._one_per_key(df)
            if may_have_duplicates and not self.layout.append_only
            else df
        )

    def _scan(self, batches: list[_Batch]) -> DataFrame:
        reader = self._spark.read.schema(f"{self.layout.schema}, _batch bigint")
        # Each batch has its own date partition directories.
        reader = reader.options(ignoreInvalidPartitionPaths=True)
        return reader.parquet(*_get_batch_paths(self._folder, batches))

    def _without_replaced_dates(
        self, df: DataFrame, active_batches: list[_Batch]
    ) -> DataFrame:
        overwrite_batches = [batch for batch in active_batches if batch.kind == "dates"]
        if not overwrite_batches:
            return df
        date_key = self.layout.date_key
        # There is only one row per date, so this is small enough to broadcast.
        cutoff_df = (
            self._scan(overwrite_batches)
            .groupBy(date_key)
            .agg(F.max("_batch").alias("_since"))
        )
        return df.join(broadcast(cutoff_df), date_key, "left").where(
            "_batch >= coalesce(_since, 0)"
        )

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*self.layout.keys)
        value_columns = self.layout.values
        if self.layout.additive:
            return grouped.agg(
                *(strict_sum(name).alias(name) for name in value_columns)
            )
        latest_values = max_by(struct(*value_columns), "_batch").alias("_last")
        return grouped.agg(latest_values).select(*self.layout.keys, "_last.*")


def list_superseded_batches(spark: SparkSession, path: str) -> list[str]:
    """Return paths of batches no longer read. Deleting one lets its label be committed again."""
    folder = Folder(spark, path)
    batches = _list_batches(folder)
    return _get_batch_paths(
        folder, sorted(set(batches) - set(_filter_active_batches(batches)))
    )


def _read_layout(folder: Folder) -> TableLayout | None:
    layout_json = folder.read_text(_LAYOUT_FILE)
    return TableLayout(**json.loads(layout_json)) if layout_json else None


def _list_batches(folder: Folder) -> list[_Batch]:
    return [_Batch(*name.split(".", 2)) for name in folder.entries()]


def _filter_active_batches(batches: list[_Batch]) -> list[_Batch]:
    active_batches: list[_Batch] = []
    for batch in batches:
        if batch.kind == "snapshot":
            active_batches = []
        elif batch.kind == "rollup":
            active_batches = [
                prior for prior in active_batches if prior.number < batch.label
            ]
        active_batches.append(batch)
    return active_batches


def _get_batch_paths(folder: Folder, batches: list[_Batch]) -> list[str]:
    return [f"{folder.path}/{batch.name}" for batch in batches]
