"""Frequency reports for quoted names in lines of text. Names are compared exactly."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.aggregates import distinct_sketch, sum_or_zero
from tallyhouse.functions.dates import to_local_date
from tallyhouse.functions.names import fold_name, quoted_name
from tallyhouse.operators.evaluation import with_pushdown_barrier
from tallyhouse.operators.ranking import top_n

_SKETCH_BRANCHES = 512


def named_lines(lines: DataFrame) -> DataFrame:
    """Extract each line's quoted name as ``hero_name``, dropping lines without one."""
    return lines.withColumn("hero_name", quoted_name("line_text")).where(
        "hero_name <> ''"
    )


def name_counts(lines: DataFrame) -> DataFrame:
    """Count the lines per ``hero_name`` as ``total_number``."""
    return named_lines(lines).groupBy("hero_name").agg(count("*").alias("total_number"))


def count_names_with_seen_times(lines: DataFrame) -> DataFrame:
    """Return ``name_counts`` with the arrival times of the first and last file with each name."""
    return (
        named_lines(lines)
        .groupBy("hero_name")
        .agg(
            count("*").alias("total_number"),
            F.min("file_ts").alias("first_seen"),
            F.max("file_ts").alias("last_seen"),
        )
    )


def get_top_names(counts: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` of ``name_counts`` with their rank as ``place``, breaking ties by name."""
    return top_n(counts, n, [desc("total_number"), "hero_name"])


def compute_control_totals(lines: DataFrame) -> DataFrame:
    """Return one row with counts of distinct names and of lines with and without a name."""
    counts = lines.groupBy(quoted_name("line_text").alias("name")).count()
    has_name = col("name") != ""
    return counts.agg(
        count_if(has_name).alias("distinct_names"),
        sum_or_zero(when(has_name, col("count"))).alias("named_lines"),
        sum_or_zero(when(~has_name, col("count"))).alias("dropped_lines"),
    )


def find_spelling_variants(counts: DataFrame) -> DataFrame:
    """Find normalized names with several spellings in ``name_counts``, and the most common one.

    Normalization runs in Python, so it is applied after aggregation, once per spelling.
    """
    normalized = with_pushdown_barrier(
        counts, {"folded_name": fold_name("hero_name")}, keep=counts.columns
    )
    frequency_order = struct(-col("total_number"), "hero_name")
    return (
        normalized.where("folded_name <> ''")
        .groupBy("folded_name")
        .agg(
            count("*").alias("spellings"),
            F.sum("total_number").alias("total_number"),
            min_by("hero_name", frequency_order).alias("usual_spelling"),
        )
        .where("spellings > 1")
    )


def build_daily_name_sketches(lines: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of names per ``file_day``, a few kilobytes at any cardinality."""
    by_day = named_lines(lines).groupBy(to_local_date("file_ts").alias("file_day"))
    return by_day.agg(distinct_sketch("hero_name").alias("sketch"))


def estimate_distinct_names_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct name counts using only the daily sketches."""
    cumulative_window = Window.orderBy("file_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "file_day",
        hll_sketch_estimate("sketch").alias("day_names"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "names_so_far"
        ),
    )


def find_heavy_hitters(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Find every name on at least ``share`` of the named lines, and none below half that share.

    Each task builds one fixed-size frequent-items sketch. The sketches are merged in two stages
    so that no task has to read them all. With 100 / ``share`` counters, the estimation error is
    below ``share`` / 20.
    """
    num_counters = math.ceil(100 / share)
    top_k = math.ceil(2 / share)
    sketch_expr = f"approx_top_k_accumulate(hero_name, {num_counters})"
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        named_lines(lines)
        .withColumn("branch", spark_partition_id() % _SKETCH_BRANCHES)
        .groupBy("branch")
        .agg(expr(sketch_expr).alias("sketch"), count("*").alias("lines"))
        # Without a grouping key, a task that has no rows would fail on its empty sketch.
        .groupBy(lit(True))
        .agg(expr(top_k_expr).alias("leaders"), F.sum("lines").alias("lines"))
        .select(inline("leaders"), "lines")
        .where(col("count") >= 0.75 * share * col("lines"))
        .selectExpr("item AS hero_name", "count AS estimated_number")
    )
