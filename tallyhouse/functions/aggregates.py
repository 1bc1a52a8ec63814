"""Custom aggregate functions composed from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    hll_sketch_agg,
    lit,
    struct,
    when,
    xxhash64,
)


def strict_sum(col_name: str) -> Column:
    """Sum a column, propagating nulls like SQL ``+``: any null input makes the result null."""
    return when(count(col_name) == count("*"), F.sum(col_name))


def sum_or_zero(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def set_fingerprint(col_name: str) -> Column:
    """Compute a 128-bit fingerprint of a group of distinct values without collecting them."""
    return struct(
        bit_xor(xxhash64(lit(1), col_name)).alias("high"),
        bit_xor(xxhash64(lit(2), col_name)).alias("low"),
    )


def distinct_sketch(col_name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a non-null column, with standard error under 1%.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(xxhash64(col_name), 14)
