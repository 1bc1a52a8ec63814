"""Queries on the exported table of consignment notes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.change_feed import publish_snapshot
from tallyhouse.plans import inputs
from tallyhouse.reports import notes, seeding
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import create_scratch_folder


def net_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate note count, amount, VAT and revenue by entry date."""
    return notes.compute_revenue_by_day(inputs.notes(spark, data_dir))


def vat_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notes whose VAT or amount is inconsistent with their freight, surcharge and VAT rate."""
    return notes.find_vat_inconsistencies(inputs.notes(spark, data_dir))


def active_customers_rolling_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per entry date and over trailing 7- and 28-day windows."""
    return notes.estimate_active_customers(inputs.notes(spark, data_dir))


def revenue_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of revenue per note, by service and month."""
    return notes.estimate_revenue_quantiles(inputs.notes(spark, data_dir))


def linked_note_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each note to the root of its chain, so a multi-leg shipment is counted once."""
    return notes.resolve_note_chains(inputs.notes(spark, data_dir))


def notes_snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the report streams by publishing each exported note as a snapshot read message."""
    snapshot = read_table(spark, data_dir, "consignment_notes")
    feed_start = datetime.fromisoformat("2024-02-26T00:00+07:00")
    messages = publish_snapshot(
        snapshot, create_scratch_folder(spark, "snapshot"), feed_start
    )
    return seeding.summarize_published_notes(messages)
