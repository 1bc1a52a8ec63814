"""Queries on the quoted names in ``name_lines``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.text_files import NAME_REPORT, report_names
from tallyhouse.plans import replays
from tallyhouse.reports import names
from tallyhouse.sinks.files import overwrite_day_partitions
from tallyhouse.sinks.targets import create_table
from tallyhouse.sources.replay import read_as_text_files
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import create_scratch_folder
from tallyhouse.streaming.counts import NAME_COUNTS_LAYOUT, start_name_counts


def name_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that counts names in text files and overwrites the report table."""
    report_table = create_table(spark, "names", NAME_REPORT)
    report_names(read_as_text_files(spark, data_dir, "name_lines"), report_table)
    return report_table.read()


def name_frequency_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent names in rank order."""
    return names.get_top_names(
        names.name_counts(read_table(spark, data_dir, "name_lines")), 20
    )


def distinct_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the name job's control totals: distinct names, retained lines and dropped lines."""
    return names.compute_control_totals(read_table(spark, data_dir, "name_lines"))


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names counted separately that differ only in case, whitespace or Unicode composition."""
    return names.find_spelling_variants(
        names.name_counts(read_table(spark, data_dir, "name_lines"))
    )


def distinct_names_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct name counts from one stored sketch per day."""
    sketches = names.build_daily_name_sketches(
        read_table(spark, data_dir, "name_lines")
    )
    stored_sketches = overwrite_day_partitions(
        sketches, create_scratch_folder(spark, "sketches"), "file_day"
    )
    return names.estimate_distinct_names_by_day(stored_sketches)


def name_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that account for at least 1% of the lines with a name, using bounded memory."""
    return names.find_heavy_hitters(
        read_table(spark, data_dir, "name_lines"), share=0.01
    )


def name_frequency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming name counts with first-seen and last-seen timestamps."""
    counts_table = create_table(spark, "names", NAME_COUNTS_LAYOUT)
    replays.replay_unordered(
        spark, data_dir, "name_lines", partial(start_name_counts, names=counts_table)
    )
    return counts_table.read()
