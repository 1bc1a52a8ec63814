"""Evaluate expensive column expressions exactly once per row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def with_pushdown_barrier(
    df: DataFrame, columns: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Select the ``keep`` columns and add ``columns`` behind a predicate pushdown barrier.

    Spark pushes a filter through a projection by inlining the projection's expressions, which would
    re-parse a line or document for each condition. It can't do that through a generator, so the new
    columns are wrapped in one that yields a single row.
    """
    new_cols_sql = ", ".join(f"`{name}`" for name in columns)
    keep_cols = (f"`{name}`" for name in keep)
    return df.withColumns(dict(columns)).selectExpr(
        *keep_cols, f"inline(array(struct({new_cols_sql})))"
    )
