"""Views and audits of any topic's message log that don't parse the payloads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    shiftright,
)

from tallyhouse.functions.dates import to_local_date, first_open_day
from tallyhouse.functions.scalars import utf8_text
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.sequences import with_running_aggregate
from tallyhouse.sources.tables import MESSAGE_ID_COLUMNS

LATE_ALLOWANCE_SECONDS = 5 * 60
# A task sorts at most 2^13 consecutive offsets of a partition at a time.
_OFFSET_BLOCK_BITS = 13


def decode_as_text(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value as UTF-8 text, without truncation."""
    return messages.select(
        *MESSAGE_ID_COLUMNS,
        "msg_ts",
        utf8_text(col("msg_key")).alias("key_text"),
        utf8_text(col("msg_value")).alias("value_text"),
    )


def audit_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report message counts, offset range and offset gaps for each topic partition."""
    partition_cols = ["source", "msg_partition"]
    with_previous_offset = with_running_aggregate(
        _combined(topics).selectExpr(
            *partition_cols, "msg_offset", "msg_value IS NULL AS tombstone"
        ),
        "previous",
        F.max,
        col("msg_offset"),
        keys=partition_cols,
        position=col("msg_offset"),
        block=shiftright("msg_offset", _OFFSET_BLOCK_BITS),
        include_current=False,
    )
    gap = expr("coalesce(msg_offset - previous - 1, 0)")
    return with_previous_offset.groupBy(*partition_cols).agg(
        count("*").alias("messages"),
        count_if("tombstone").alias("tombstones"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(gap > 0).alias("gaps"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("largest_gap"),
    )


def audit_lateness(
    messages: DataFrame, allowed_lateness_seconds: int = LATE_ALLOWANCE_SECONDS
) -> DataFrame:
    """Report, per day, how far messages lag behind their partition's running maximum timestamp."""
    with_max_ts = with_running_aggregate(
        messages.select(*MESSAGE_ID_COLUMNS, "msg_ts"),
        "high_mark",
        F.max,
        col("msg_ts"),
        keys=["msg_partition"],
        position=col("msg_offset"),
        block=shiftright("msg_offset", _OFFSET_BLOCK_BITS),
    )
    lag_micros = expr("unix_micros(high_mark) - unix_micros(msg_ts)")
    is_window_closed = to_local_date("msg_ts") < first_open_day(
        "high_mark", allowed_lateness_seconds
    )
    return with_max_ts.groupBy(to_local_date("msg_ts").alias("window_day")).agg(
        count("*").alias("messages"),
        count_if(lag_micros > allowed_lateness_seconds * 1_000_000).alias(
            "late_messages"
        ),
        count_if(is_window_closed).alias("past_window"),
        call_function("div", F.max(lag_micros), lit(1000)).alias("max_lag_ms"),
    )


def find_hot_keys(topics: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """Return the ``n`` most frequent keys in each partition, with their ``share`` of its messages.

    Keys that aren't valid UTF-8 are hex-encoded. Null keys count only toward the partition total.
    """
    partition_cols = ["source", "msg_partition"]
    messages = _combined(topics)
    key_counts = (
        messages.where("msg_key IS NOT NULL")
        .groupBy(*partition_cols, "msg_key")
        .count()
    )
    partition_counts = messages.groupBy(*partition_cols).agg(count("*").alias("load"))
    return (
        top_n_per_group(key_counts, partition_cols, n, [desc("count"), "msg_key"])
        .join(partition_counts, partition_cols)
        .selectExpr(
            *partition_cols,
            "place",
            "coalesce(try_validate_utf8(string(msg_key)), hex(msg_key)) AS key_text",
            "count AS messages",
            "count / load AS share",
        )
    )


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest message for each key in each partition, unless it is a tombstone.

    ``superseded`` counts the key's earlier messages. The latest messages are identified from keys
    and offsets alone, to avoid sorting the payloads.
    """
    latest_offsets = (
        messages.where("msg_key IS NOT NULL")
        .groupBy("msg_partition", "msg_key")
        .agg(
            F.max("msg_offset").alias("msg_offset"),
            (count("*") - 1).alias("superseded"),
        )
        .drop("msg_key")
    )
    latest_messages = messages.where("msg_value IS NOT NULL").join(
        latest_offsets, list(MESSAGE_ID_COLUMNS)
    )
    return latest_messages.select(*messages.columns, "superseded")


def _combined(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union the messages of all topics, adding the topic name as ``source``."""
    topic_dfs = (
        messages.withColumn("source", lit(name)) for name, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)
