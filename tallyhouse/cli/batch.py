"""CLI commands for batch jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.statements import DEFAULT_TABLE
from tallyhouse.jobs import change_feed, report_upkeep, text_files
from tallyhouse.plans.catalogue import get_queries_by_name
from tallyhouse.reports.customer_report import CUSTOMER_REPORT
from tallyhouse.reports.deliveries import PRODUCT, USER, Deliveries
from tallyhouse.reports.ledger import BUSINESS_ZONE
from tallyhouse.reports.notes import normalize_note_export, compute_note_totals
from tallyhouse.reports.replica import NOTE_STATES
from tallyhouse.reports.settlement import PAYMENT_STATUS, classify_unpaid_notes
from tallyhouse.reports.timeline import build_note_timeline, get_notes_as_of
from tallyhouse.sinks.console import preview
from tallyhouse.sinks.files import overwrite_table
from tallyhouse.sinks.folder_table import FolderTable, list_superseded_batches
from tallyhouse.sinks.targets import open_table
from tallyhouse.sources.tables import NOTES_SCHEMA, TOPIC_SCHEMA, repartition_messages
from tallyhouse.sources.text import read_lines
from tallyhouse.storage import create_scratch_folder


def query(
    spark: SparkSession, query_name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a named query on the tables in DATA_DIR; preview the result or write it to a folder."""
    queries = get_queries_by_name()
    if query_name not in queries:
        raise SystemExit(
            f"there is no query {query_name!r}; 'tallyhouse list' names them"
        )
    _show_or_write(query_name, queries[query_name](spark, data_dir), output)


def name_report(spark: SparkSession, files: str, table: str) -> None:
    """Count the quoted names in text files and overwrite TABLE with the counts."""
    report_table = open_table(spark, table, text_files.NAME_REPORT)
    text_files.report_names(read_lines(spark, files), report_table)


def trending(
    spark: SparkSession,
    users: str,
    products: str,
    wishes: str,
    *,
    output: str | None = None,
) -> None:
    """Validate user, product and wish files, and count wishes per product."""
    deliveries = _read_deliveries(spark, users, products, wishes)
    text_files.report_trending(
        deliveries, output or create_scratch_folder(spark, "trending")
    )


def load_users(spark: SparkSession, files: str, output: str) -> None:
    """Load user files into OUTPUT/valid and OUTPUT/rejected, overwriting both."""
    text_files.load_records(read_lines(spark, files), USER, output)


def load_products(spark: SparkSession, files: str, output: str) -> None:
    """Load product files into OUTPUT/valid and OUTPUT/rejected, overwriting both."""
    text_files.load_records(read_lines(spark, files), PRODUCT, output)


def load_wishes(spark: SparkSession, files: str, output: str) -> None:
    """Load wish files into OUTPUT/valid and OUTPUT/rejected, overwriting by delivery date."""
    text_files.load_wishes(read_lines(spark, files), output)


def rejected_lines(
    spark: SparkSession, users: str, products: str, wishes: str, output: str
) -> None:
    """Overwrite OUTPUT with every rejected user, product and wish line and its rejection reason."""
    text_files.write_rejected_lines(
        _read_deliveries(spark, users, products, wishes), output
    )


def upsert_users(spark: SparkSession, files: str, table: str) -> None:
    """Upsert user files into TABLE, keeping the most recently delivered record per user."""
    text_files.upsert_users(
        read_lines(spark, files), open_table(spark, table, text_files.USERS)
    )


def decode_changes(spark: SparkSession, archive: str, output: str) -> None:
    """Write typed change records from an archived feed, overwriting the dates it covers."""
    change_feed.write_changes(_read_archived_messages(spark, archive), output)


def dead_letters(spark: SparkSession, archive: str, output: str) -> None:
    """Overwrite OUTPUT with the archived feed messages that the ledger cannot process."""
    change_feed.write_dead_letters(_read_archived_messages(spark, archive), output)


def ledger(spark: SparkSession, archive: str, output: str) -> None:
    """Write signed ledger entries from an archived feed, overwriting the dates it covers."""
    change_feed.write_ledger(_read_archived_messages(spark, archive), output)


def backfill(
    spark: SparkSession, archive: str, output: str, *, zone: str = BUSINESS_ZONE
) -> None:
    """Recompute the daily customer report for the business days that an archived feed covers."""
    change_feed.backfill_report(_read_archived_messages(spark, archive), output, zone)


def note_history(spark: SparkSession, archive: str, output: str) -> None:
    """Overwrite OUTPUT with the version history of every note in an archived feed."""
    change_feed.write_history(_read_archived_messages(spark, archive), output)


def report_as_of(
    spark: SparkSession, notes: str, archive: str, instant: str, output: str
) -> None:
    """Overwrite OUTPUT with the customer report as of INSTANT, e.g. 2024-03-01T00:00Z."""
    timeline = build_note_timeline(
        read_notes(spark, notes), _read_archived_messages(spark, archive)
    )
    overwrite_table(
        compute_note_totals(get_notes_as_of(timeline, _parse_timestamp(instant))),
        output,
    )


def publish_snapshot(
    spark: SparkSession, notes: str, instant: str, output: str
) -> None:
    """Overwrite the archive OUTPUT with one snapshot message per note, timestamped at INSTANT."""
    change_feed.publish_snapshot(
        spark.read.schema(NOTES_SCHEMA).parquet(notes),
        output,
        _parse_timestamp(instant),
    )


def compact_topic(spark: SparkSession, archive: str, output: str) -> None:
    """Overwrite OUTPUT with the latest message for each non-deleted key in an archived topic."""
    change_feed.compact_topic(spark.read.schema(TOPIC_SCHEMA).parquet(archive), output)


def merge_replica(spark: SparkSession, notes: str, archive: str, table: str) -> None:
    """Merge an archived feed into a notes replica bootstrapped from an export."""
    state_table = open_table(spark, table, NOTE_STATES)
    change_feed.merge_replica(
        read_notes(spark, notes), _read_archived_messages(spark, archive), state_table
    )


def merge_backlog(spark: SparkSession, archive: str, table: str, label: str) -> None:
    """Merge an archived change backlog into the customer report; LABEL is the idempotency key."""
    report_table = open_table(spark, table, CUSTOMER_REPORT)
    merged_df = report_upkeep.merge_backlog(
        _read_archived_messages(spark, archive), report_table, label
    )
    preview("Report rows", merged_df.groupBy("action").count())


def rebuild_report(spark: SparkSession, notes: str, table: str) -> None:
    """Recompute the customer report for the entry dates covered by a notes export."""
    report_upkeep.recompute_report_dates(
        read_notes(spark, notes), open_table(spark, table, CUSTOMER_REPORT)
    )


def export_statements(
    spark: SparkSession,
    table: str,
    output: str,
    *,
    statement_table: str = DEFAULT_TABLE,
) -> None:
    """Export the customer report as upsert statements, overwriting OUTPUT/statements."""
    report_table = open_table(spark, table, CUSTOMER_REPORT)
    report_upkeep.export_statements(report_table.read(), output, statement_table)


def compact_statements(
    spark: SparkSession,
    files: str,
    output: str,
    *,
    statement_table: str = DEFAULT_TABLE,
) -> None:
    """Compact statement files into one change per key, overwriting OUTPUT/changes."""
    report_upkeep.compact_statements(read_lines(spark, files), output, statement_table)


def read_table(spark: SparkSession, folder: str, *, output: str | None = None) -> None:
    """Show the current rows of a folder table, or write them to a new folder as plain Parquet."""
    _show_or_write(folder, FolderTable.existing(spark, folder).read(), output)


def unpaid_notes(spark: SparkSession, table: str, *, output: str | None = None) -> None:
    """Show or write the current outcome of each unpaid note in the payment-watch status table."""
    status_df = open_table(spark, table, PAYMENT_STATUS).read()
    _show_or_write("Notes created unpaid", classify_unpaid_notes(status_df), output)


def superseded(spark: SparkSession, folder: str) -> None:
    """Print a folder table's superseded paths for a retention job to delete."""
    for path in list_superseded_batches(spark, folder):
        print(path)


def read_notes(spark: SparkSession, export_path: str) -> DataFrame:
    """Read and normalize consignment notes from a Parquet export of the source table."""
    return normalize_note_export(spark.read.schema(NOTES_SCHEMA).parquet(export_path))


def _show_or_write(title: str, df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        preview(title, df)


def _parse_timestamp(instant: str) -> datetime:
    return datetime.fromisoformat(instant.replace("Z", "+00:00"))


def _read_archived_messages(spark: SparkSession, archive: str) -> DataFrame:
    return repartition_messages(spark.read.schema(TOPIC_SCHEMA).parquet(archive))


def _read_deliveries(spark: SparkSession, *paths: str) -> Deliveries:
    return Deliveries(*(read_lines(spark, path) for path in paths))


COMMANDS = (
    query,
    name_report,
    trending,
    load_users,
    load_products,
    load_wishes,
    rejected_lines,
    upsert_users,
    decode_changes,
    dead_letters,
    ledger,
    backfill,
    note_history,
    report_as_of,
    publish_snapshot,
    compact_topic,
    merge_replica,
    merge_backlog,
    rebuild_report,
    export_statements,
    compact_statements,
    read_table,
    unpaid_notes,
    superseded,
)
