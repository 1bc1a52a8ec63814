"""Categorical feature encodings, stored as lookup tables to support unbounded cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, to_json

from tallyhouse.storage import materialize


@dataclass(frozen=True)
class CategoryTable:
    """Statistics for each combination of values in ``columns``. Null counts as a distinct value."""

    columns: Sequence[str]
    rows: DataFrame

    @classmethod
    def learn(
        cls, train_df: DataFrame, columns: Sequence[str], **stats: Column
    ) -> CategoryTable:
        """Compute the named aggregates in ``stats`` for each category in the training data."""
        aggregates = (expr.alias(name) for name, expr in stats.items())
        stats_df = train_df.groupBy(_category(columns)).agg(*aggregates)
        return cls(columns, materialize(stats_df, "categories"))

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to its category's statistics, using 0 for categories unseen in training."""
        joined = df.select("*", _category(self.columns)).join(
            self.rows, "_category", "left"
        )
        return joined.fillna(0.0, self.rows.columns[1:]).drop("_category")


def _category(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns)).alias("_category")
