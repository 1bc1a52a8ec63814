"""Top-n operators. The ordering must be total, or ties make the result nondeterministic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_by: str | Sequence[str],
    n: int,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank as ``place``.

    Spark applies a row number limit both before and after the shuffle, so even the largest group
    shuffles at most ``n`` rows from each task.
    """
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("place"), *other_cols).where(col("place") <= n)
