"""Running aggregates over ordered rows, for keys with too many rows to sort in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    position: Column,
    block: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add ``output_col``: the running ``agg_func`` of ``value`` per key, ordered by ``position``.

    A plain window would send all rows of a key to one task. This window is also partitioned by
    ``block``, and each block is seeded with one row that aggregates all preceding blocks. The
    result is independent of the choice of blocks, provided that:

    * ``agg_func`` can merge its own partial results, like ``max``, ``min`` and ``sum``;
    * ``position`` is non-null and unique within a key;
    * ``block`` is non-decreasing in ``position``.

    ``df`` is read twice, so it should be cheap to scan or come directly from a shuffle.
    """
    blocked_df = df.withColumns(
        {"_position": position, "_block": block, output_col: value}
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(output_col, agg_func(output_col).over(preceding_window))
        .where(col(output_col).isNotNull())
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        blocked_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(block_window))
        .where("_position IS NOT NULL")
        .drop("_position", "_block")
    )
