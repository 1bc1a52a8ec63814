"""Check the physical plan properties needed to scale to large, skewed data."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyhouse.models import recommendations
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.similarity import jaccard_similarity_join
from tallyhouse.plans import feed, inputs, ledger, names, note_history, notes
from tallyhouse.reports.history import build_version_history
from tallyhouse.sources.tables import read_table, repartition_messages
from tallyhouse.storage import Folder, IterationCheckpointer
from tests.helpers import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def executed_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final plan after AQE."""

    def execute_and_explain(df):
        df.collect()
        capsys.readouterr()
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


@pytest.mark.parametrize(
    "query",
    [
        ledger.report_restatements,
        ledger.update_inflation_audit,
        feed.varscale_decimal_decode,
        feed.image_field_profile,
        note_history.change_chain_breaks,
        lambda spark, data_dir: build_version_history(
            inputs.read_decoded_note_messages(spark, data_dir)
        ),
    ],
)
def test_messages_are_parsed_once(spark, awkward_dir, executed_plan, query):
    plan = executed_plan(query(spark, awkward_dir))
    assert plan.count("columnNameOfCorruptRecord") == 1
    assert "Python" not in plan


def test_scans_prune_unused_columns(spark, awkward_dir, executed_plan):
    def get_scanned_columns(query):
        schemas = re.findall(
            r"ReadSchema: struct<(.*)>", executed_plan(query(spark, awkward_dir))
        )
        return set(re.findall(r"(\w+):", ",".join(schemas)))

    assert get_scanned_columns(feed.late_message_audit) == {
        "msg_partition",
        "msg_offset",
        "msg_ts",
    }
    assert get_scanned_columns(notes.net_revenue_by_day) == {
        "ngay_nhap_may",
        "tong_tien",
        "tong_vat",
    }
    assert get_scanned_columns(names.name_frequency_top20) == {"line_text"}


def test_top_n_limits_are_applied_before_shuffle(spark, awkward_dir, executed_plan):
    assert "TakeOrderedAndProject" in executed_plan(
        names.name_frequency_top20(spark, awkward_dir)
    )
    daily_plan = executed_plan(ledger.top_customers_by_day(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", daily_plan)


def test_repartition_is_skipped_when_scan_has_enough_partitions(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "product_topic")
    unioned_df = messages_df.union(messages_df).union(messages_df)
    assert repartition_messages(unioned_df) is unioned_df
    assert repartition_messages(messages_df) is not messages_df


def make_skewed_df(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id % 97, 0) AS key", "id"
    )


def test_lookup_join_to_aggregate_splits_skewed_partition(spark, executed_plan):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        skewed_df = make_skewed_df(spark)
        counts_df = skewed_df.groupBy("key").count()
        assert "skew=true" not in executed_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in executed_plan(lookup_join(skewed_df, counts_df, "key"))
        regrouped_df = (
            lookup_join(skewed_df, counts_df, "key").groupBy("key").agg(F.max("id"))
        )
        assert "skew=true" in executed_plan(regrouped_df)


def test_salting_distributes_hot_key_across_partitions(spark):
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            make_skewed_df(spark),
            spark.range(97).toDF("key"),
            "key",
            rows_per_shard=1000,
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


def test_jaccard_join_distributes_identical_set_pairs_across_partitions(spark):
    memberships_df = spark.range(3_000 * 5).selectExpr(
        "id DIV 5 AS owner", "id % 5 AS item"
    )
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "16"}):
        pairs_df = jaccard_similarity_join(memberships_df, Fraction(3, 5))
        partition_sizes = [
            row["count"]
            for row in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 3_000 * 2_999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def make_wish_lists_df(spark, users, wishes_per_user):
    return spark.range(users * wishes_per_user).selectExpr(
        f"int(id DIV {wishes_per_user}) AS user_id", "int(id % 199) AS product_id"
    )


def get_max_operator_rows(plan):
    rows_metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_max_rows = (
        get_max_operator_rows(children.apply(i)) for i in range(children.size())
    )
    return max(
        [rows_metric.get().value() if rows_metric.isDefined() else 0, *child_max_rows]
    )


def test_long_wish_lists_have_bounded_candidates_and_users_are_not_broadcast(
    spark, executed_plan
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        recs_df = recommendations.recommend(
            make_wish_lists_df(spark, 1_000, 60), n=10, turns=1
        )
        plan = executed_plan(recs_df)
    assert (
        10_000
        <= get_max_operator_rows(recs_df._jdf.queryExecution().executedPlan())
        <= 20_000
    )
    assert "BuildLeft" not in plan


def test_ranking_parallelism_scales_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_OFFERS_PER_TASK", 4_000, raising=False)
    recs_df = recommendations.recommend(
        make_wish_lists_df(spark, 4_000, 3), n=10, turns=1
    )
    partition_sizes = [
        row["count"] for row in recs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 4_000


def test_previous_checkpoint_is_deleted_after_next_write(spark):
    checkpointer = IterationCheckpointer("test")
    first_df = checkpointer.write(spark.range(3))
    files = [Folder(spark, path) for path in first_df.inputFiles()]
    assert checkpointer.write(first_df.where("id > 0")).count() == 2
    assert files and not any(file.exists() for file in files)
