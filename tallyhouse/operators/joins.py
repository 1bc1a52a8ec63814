"""Equi-joins for skewed data, where a few hot keys may hold most of the left side's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.storage import materialize

ROWS_PER_SHARD = 20_000
PAIRS_PER_SHARD = 200_000
MAX_HOT_KEYS = 1_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup_df`` so that AQE can split skewed partitions.

    Spark splits a skewed partition only if both sides come directly from a shuffle, which isn't the
    case for a side just grouped by the join key. Also joining on the key's hash forces a shuffle of
    that smaller side. It also stops a downstream aggregation from reusing the join's partitioning,
    which would prevent the split. A small lookup table is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(*join_keys).alias("_route")
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*join_keys, "_route"], how
    )
    return joined_df.drop("_route")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    rows_per_shard: int = ROWS_PER_SHARD,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a salted inner or left join for rows that can't be pre-aggregated, such as detail rows.

    Each hot key is salted across several shards, and only those keys' lookup rows are replicated.
    At most ``MAX_HOT_KEYS`` keys are broadcast; any key beyond that limit holds under a thousandth
    of the rows and is joined unsalted. A row's shard is derived from its input partition and the
    ``spread_by`` columns, which default to all columns.
    """
    shard_col = f"_{key}_shard"
    num_shards_col = f"_{key}_shards"
    hot_keys = (
        df.groupBy(key)
        .count()
        .where(col("count") > rows_per_shard)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key, shard_count(df, col("count"), rows_per_shard).alias(num_shards_col)
        )
    )
    num_shards = coalesce(num_shards_col, lit(1))
    # The partition id spreads identical rows and, unlike a random salt, is stable across retries.
    salt = struct(
        spark_partition_id(), *(df.columns if spread_by is None else spread_by)
    )
    salted_df = df.join(broadcast(hot_keys), key, "left")
    salted_df = salted_df.withColumn(shard_col, assign_shard(salt, num_shards))
    replicated_df = lookup_df.join(broadcast(hot_keys), key, "left")
    replicated_df = replicated_df.withColumn(shard_col, explode_shards(num_shards))
    return salted_df.join(replicated_df, [key, shard_col], how).drop(
        shard_col, num_shards_col
    )


def salted_many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, pairs_per_shard: int = PAIRS_PER_SHARD
) -> DataFrame:
    """Run a many-to-many inner join, salting each key according to its output row count.

    AQE sees only the join's input sizes, and would coalesce its small partitions rather than split
    them. Instead, each key's larger side is salted, the other side is replicated, and the partition
    count is fixed. Both sides are read twice and should be materialized.
    """
    key_counts = left.groupBy(key).count().toDF(key, "left_rows")
    key_counts = key_counts.join(
        right.groupBy(key).count().toDF(key, "right_rows"), key
    )
    required_shards = shard_count(
        left, expr("double(left_rows) * right_rows"), pairs_per_shard
    )
    hot_keys = key_counts.select(
        key, required_shards.alias("_shards"), expr("left_rows > right_rows AS _left")
    )
    hot_keys = materialize(hot_keys.where("_shards > 1"), "hot-keys")
    num_shards = coalesce("_shards", lit(1))

    def shard_side(df: DataFrame, is_salted: Column) -> DataFrame:
        assigned_shard = array(assign_shard(struct(*df.columns), num_shards))
        shard_ids = when(is_salted, assigned_shard).otherwise(
            sequence(lit(0), num_shards - 1)
        )
        sharded_df = df.join(hot_keys, key, "left")
        sharded_df = sharded_df.select(*df.columns, explode(shard_ids).alias("_shard"))
        return sharded_df.repartition(_get_shuffle_partitions(df), key, "_shard")

    joined_df = shard_side(left, col("_left")).join(
        shard_side(right, ~col("_left")), [key, "_shard"]
    )
    return joined_df.drop("_shard")


def shard_count(
    df: DataFrame, size: Column, rows_per_shard: int = ROWS_PER_SHARD
) -> Column:
    """Return the shard count for ``size`` rows, capped where more shards add no parallelism."""
    return least(
        ceil(size / rows_per_shard), lit(4 * _get_shuffle_partitions(df))
    ).cast("int")


def assign_shard(salt: Column | str, num_shards: Column) -> Column:
    """Hash ``salt`` to a shard id for a row on the salted side of a join."""
    return pmod(F.hash(salt), num_shards)


def explode_shards(num_shards: Column) -> Column:
    """Return a generator that replicates a row on the unsalted side to every shard."""
    return explode(sequence(lit(0), num_shards - 1))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
