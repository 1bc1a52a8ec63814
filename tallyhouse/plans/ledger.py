"""Batch queries on the signed ledger and the stored customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import change_feed, report_upkeep
from tallyhouse.plans import inputs
from tallyhouse.reports import customer_report, ledger, statements
from tallyhouse.reports.notes import compute_note_totals, filter_reportable
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import create_scratch_folder


def signed_change_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert changes to signed ledger entries that can be summed by any key."""
    messages = inputs.read_note_messages(spark, data_dir)
    return change_feed.write_ledger(messages, create_scratch_folder(spark, "ledger"))


def business_day_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily customer report from the full topic, splitting days at local midnight."""
    messages = inputs.read_note_messages(spark, data_dir)
    return change_feed.backfill_report(
        messages, create_scratch_folder(spark, "backfill")
    )


def update_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much applying the gross rule to updates overstates each customer's revenue."""
    return ledger.compute_update_inflation(
        inputs.read_decoded_note_messages(spark, data_dir)
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track later restatements of each entry date's totals to help decide when to publish them."""
    return ledger.compute_restatements(
        ledger.net_entries(inputs.read_decoded_note_messages(spark, data_dir))
    )


def report_additive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report after additively upserting a backlog of changes in one commit."""
    report_table = inputs.copy_stored_report(spark, data_dir)
    return report_upkeep.merge_backlog(
        inputs.read_note_messages(spark, data_dir), report_table, "backlog"
    )


def stored_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored report against the note export to show what a rebuild would change."""
    source_totals = compute_note_totals(
        filter_reportable(inputs.notes(spark, data_dir))
    )
    return customer_report.diff_reports(
        inputs.read_stored_report(spark, data_dir), source_totals
    )


def report_rebuild_from_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report after recomputing the dates covered by the note export."""
    report_table = inputs.copy_stored_report(spark, data_dir)
    return report_upkeep.recompute_report_dates(
        inputs.notes(spark, data_dir), report_table
    )


def report_statement_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored report as safely quoted upsert statements."""
    report = inputs.read_stored_report(spark, data_dir)
    return report_upkeep.export_statements(
        report, create_scratch_folder(spark, "export")
    )


def statement_backlog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a backlog of statement files into one delta per key."""
    lines = read_table(spark, data_dir, "statement_lines")
    return report_upkeep.compact_statements(
        lines, create_scratch_folder(spark, "compacted")
    )


def statement_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement line that the database writer rejects, with its rejection reason."""
    validated_lines = statements.validate_statements(
        read_table(spark, data_dir, "statement_lines")
    )
    return statements.rejected(validated_lines).drop("file_ts")


def top_customers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each entry date."""
    return customer_report.get_top_customers(inputs.read_stored_report(spark, data_dir))


def customer_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored report by customer and month, with month-over-month revenue change."""
    return customer_report.compute_monthly_totals(
        inputs.read_stored_report(spark, data_dir)
    )
