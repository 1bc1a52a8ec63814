"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)

from tallyhouse.llm.ragged import run_starts
from tallyhouse.operators.joins import salted_join
from tallyhouse.storage import Folder, materialize

SLICE_SIZE = 1 << 20
MAX_BROADCAST_ROWS = 200_000

_ROW_OVERHEAD = 128
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def text_key(column: str = "text") -> Column:
    """Return a 16-byte content hash of the text. Unlike an id, it is never null or ambiguous."""
    text = coalesce(col(column).cast("string"), lit(""))
    return unhex(substring(sha2(text, 256), 1, 32))


def temp_column_name() -> str:
    """Generate a unique temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each job ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_value)


def written(rows: DataFrame, purpose: str, within: Folder | None = None) -> DataFrame:
    """Run ``materialize`` with shuffle cleanup enabled, so only the table remains on disk."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, purpose, within)


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether a materialized table is within the broadcast row limit. Assumes narrow rows."""
    return table.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count allows; otherwise leave the table to be shuffled."""
    return broadcast(table) if is_broadcastable(table) else table


def join_by_text_key(
    docs: DataFrame, text_attributes: DataFrame, name: str
) -> DataFrame:
    """Left join ``text_attributes`` on ``text_key``, adding the match as struct column ``name``.

    ``text_attributes`` must be materialized and have at most one row per key. If it is too large
    to broadcast, heavily duplicated texts are detected first and salted to avoid skew.
    """
    join_key = temp_column_name()
    keyed_docs = docs.withColumn(join_key, text_key())
    lookup = text_attributes.selectExpr(
        f"text_key AS {join_key}", f"struct(*) AS {name}"
    )
    if is_broadcastable(text_attributes):
        return keyed_docs.join(broadcast(lookup), join_key, "left").drop(join_key)
    return salted_join(keyed_docs, lookup, join_key, how="left", spread_by=()).drop(
        join_key
    )


def slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split texts or lists on row boundaries into slices of about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    row_sizes = (
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    starts = np.flatnonzero(run_starts(np.cumsum(row_sizes) // size))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def release_memory() -> None:
    """Release unused memory to the OS so idle Python workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, size: int = SLICE_SIZE
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to each batch in slices.

    The kernel's peak memory depends on ``size`` and the longest row rather than the batch size.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, slices(batch, size))
            release_memory()

    return arrow_udf(apply_to_slices, result_type)
