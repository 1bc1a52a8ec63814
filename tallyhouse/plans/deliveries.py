"""Queries that load and audit the user, product and wish files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import text_files
from tallyhouse.plans import inputs
from tallyhouse.reports import deliveries
from tallyhouse.sinks.targets import create_table
from tallyhouse.sources.replay import read_as_text_files
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import create_scratch_folder


def users_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed user table from text files, excluding invalid lines."""
    lines = read_as_text_files(spark, data_dir, "user_lines")
    return text_files.load_records(
        lines, deliveries.USER, create_scratch_folder(spark, "users")
    )


def products_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed product table from text files, excluding invalid lines."""
    lines = read_as_text_files(spark, data_dir, "product_lines")
    return text_files.load_records(
        lines, deliveries.PRODUCT, create_scratch_folder(spark, "products")
    )


def wishes_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed wish table, partitioned by file arrival date."""
    lines = read_table(spark, data_dir, "wish_lines")
    return text_files.load_wishes(lines, create_scratch_folder(spark, "wishes"))


def csv_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with its rejection reason, so it can be fixed upstream."""
    raw_deliveries = inputs.read_deliveries(spark, data_dir)
    return text_files.write_rejected_lines(
        raw_deliveries, create_scratch_folder(spark, "rejected")
    )


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, rejected and duplicate lines in each delivered file."""
    return deliveries.compute_file_quality(inputs.read_deliveries(spark, data_dir))


def orphan_wishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wishes that the trending report drops because their user or product is unknown."""
    return deliveries.orphan_wishes(*inputs.read_trending_inputs(spark, data_dir))


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user and product IDs, which inflate trending counts through join fan-out."""
    return deliveries.find_duplicate_ids(*inputs.read_trending_inputs(spark, data_dir))


def users_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users and return the most recently delivered record for each."""
    users_table = create_table(spark, "users", text_files.USERS)
    text_files.upsert_users(read_table(spark, data_dir, "user_lines"), users_table)
    return users_table.read()
