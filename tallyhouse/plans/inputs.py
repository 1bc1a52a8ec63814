"""Readers that load the named queries' shared inputs from a directory of archived tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.concurrency import run_concurrently
from tallyhouse.operators.delimited import parse_valid_records
from tallyhouse.reports import catalog
from tallyhouse.reports.changes import decode_changes
from tallyhouse.reports.customer_report import CUSTOMER_REPORT, normalize_report_export
from tallyhouse.reports.deliveries import PRODUCT, USER, WISH, Deliveries
from tallyhouse.reports.notes import normalize_note_export
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.sinks.targets import create_table
from tallyhouse.sources.tables import read_messages, read_table


def read_deliveries(
    spark: SparkSession,
    data_dir: str,
    read: Callable[[SparkSession, str, str], DataFrame] = read_table,
) -> Deliveries:
    """Read the raw user, product and wish lines."""
    table_names = ("user_lines", "product_lines", "wish_lines")
    return Deliveries(
        *run_concurrently(
            spark, *(partial(read, spark, data_dir, name) for name in table_names)
        )
    )


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid user records."""
    return parse_valid_records(read_table(spark, data_dir, "user_lines"), USER)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid product records."""
    return parse_valid_records(read_table(spark, data_dir, "product_lines"), PRODUCT)


def wishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid wish records."""
    return parse_valid_records(read_table(spark, data_dir, "wish_lines"), WISH)


def read_trending_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Read wishes, users and products, in the argument order the trending reports expect."""
    return wishes(spark, data_dir), users(spark, data_dir), products(spark, data_dir)


def product_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed changes from the product feed."""
    return catalog.product_changes(read_messages(spark, data_dir, "product_topic"))


def notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the consignment note export."""
    return normalize_note_export(read_table(spark, data_dir, "consignment_notes"))


def read_note_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages from the consignment note feed."""
    return read_messages(spark, data_dir, "consignment_topic")


def read_decoded_note_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode every note feed message, adding its validation result."""
    return decode_changes(read_note_messages(spark, data_dir))


def read_stored_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalize the archived customer report."""
    return normalize_report_export(read_table(spark, data_dir, "customer_report"))


def copy_stored_report(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Create a keyed table initialized from the archived customer report."""
    report_table = create_table(spark, "report", CUSTOMER_REPORT)
    report_table.replace(read_stored_report(spark, data_dir))
    return report_table
