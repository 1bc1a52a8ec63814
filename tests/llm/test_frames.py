"""Tests for joining a lookup table to documents by text key, with and without a broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.llm import frames
from tallyhouse.llm.frames import join_by_text_key, text_key
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpora import documents

NO_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def make_text_lengths_df(spark, texts):
    return documents(spark, texts).select(
        text_key().alias("text_key"), expr("length(text) AS n")
    )


@pytest.mark.parametrize("limit", [0, frames.MAX_BROADCAST_ROWS])
def test_join_preserves_all_rows_and_columns(spark, monkeypatch, limit):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit)
    docs_df = documents(spark, ["abc", (0, "abc"), None, "other"])
    docs_df = docs_df.selectExpr(
        "*", "map(1, 2) AS `a.b`", "1 AS _shard", "2 AS _shards", "3 AS count"
    )
    joined_df = join_by_text_key(
        docs_df, make_text_lengths_df(spark, ["abc", ""]), "fact"
    )
    assert joined_df.columns == [*docs_df.columns, "fact"]
    assert collect_sorted_rows(joined_df.select("doc_id", "fact.n")) == [
        (0, 3),
        (0, 3),
        (2, 0),
        (3, None),
    ]


def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    docs_df = spark.range(0, 400_000, 1, 32).selectExpr(
        "string(if(id % 4 = 0, id, 0)) AS text"
    )
    with settings(spark, NO_OPTIMIZATIONS_CONF):
        joined_df = join_by_text_key(
            docs_df, make_text_lengths_df(spark, ["0"]), "fact"
        )
        counts_df = joined_df.groupBy(spark_partition_id()).agg(F.count("fact"))
        partition_counts = [count for _, count in counts_df.collect()]
    assert (
        sum(partition_counts) == 300_001
        and max(partition_counts) < sum(partition_counts) / 2
    )
