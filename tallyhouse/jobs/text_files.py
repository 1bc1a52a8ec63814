"""Batch jobs on incoming text files: the name report, the trending report and typed table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.dates import to_local_date
from tallyhouse.operators.delimited import (
    RecordFormat,
    get_invalid_lines,
    parse_valid_records,
)
from tallyhouse.reports.deliveries import (
    USER,
    WISH,
    Deliveries,
    get_latest_users,
    rejected_lines,
)
from tallyhouse.reports.names import get_top_names, name_counts
from tallyhouse.reports.trending import compute_product_trending
from tallyhouse.sinks.console import PREVIEW_ROWS, preview
from tallyhouse.sinks.files import (
    read_with_schema_of,
    overwrite_day_partitions_across_tables,
    overwrite_table,
)
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.storage import cached

NAME_REPORT = TableLayout({"hero_name": "string"}, {"total_number": "bigint"})
USERS = TableLayout(
    {"id": "int"},
    {
        "name": "string",
        "age": "int",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
)


def report_names(
    lines: DataFrame, report: KeyedTable, preview_rows: int = PREVIEW_ROWS
) -> int:
    """Overwrite a ``NAME_REPORT``, preview the top names and return the distinct name count."""
    with cached(name_counts(lines)) as counts:
        report.replace(counts)
        preview(
            "Most frequent names", get_top_names(counts, preview_rows), preview_rows
        )
        distinct_count = counts.count()
    print(f"Distinct names: {distinct_count}")
    return distinct_count


def report_trending(
    files: Deliveries, output: str, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the three parsed sources, then write, preview and return the trending report."""
    for source, (lines, record_format) in files.by_source().items():
        parsed = parse_valid_records(lines, record_format).select(*record_format.fields)
        preview(f"Valid {source}", parsed, preview_rows)
    report = overwrite_table(
        compute_product_trending(files.wishes, files.users, files.products), output
    )
    sorted_report = report.orderBy(report["total_wished"].desc(), "id")
    preview("Trending products", sorted_report, preview_rows)
    return report


def load_records(
    lines: DataFrame, record_format: RecordFormat, output: str
) -> DataFrame:
    """Overwrite the ``valid`` and ``rejected`` tables under ``output``, and return ``valid``."""
    parsed = parse_valid_records(lines, record_format).select(*record_format.fields)
    valid, _ = run_concurrently(
        lines.sparkSession,
        lambda: overwrite_table(parsed, f"{output}/valid"),
        lambda: overwrite_table(
            get_invalid_lines(lines, record_format), f"{output}/rejected"
        ),
    )
    return valid


def load_wishes(lines: DataFrame, output: str) -> DataFrame:
    """Load wishes like ``load_records``, overwriting only the input's ``wish_day`` partitions."""
    dated_lines = lines.withColumn("wish_day", to_local_date("file_ts"))
    valid = parse_valid_records(dated_lines, WISH).select("wish_day", *WISH.fields)
    outputs = {
        f"{output}/valid": valid,
        f"{output}/rejected": get_invalid_lines(dated_lines, WISH),
    }
    overwrite_day_partitions_across_tables(outputs, "wish_day")
    return read_with_schema_of(valid, f"{output}/valid")


def write_rejected_lines(files: Deliveries, output: str) -> DataFrame:
    """Overwrite and return the table of all rejected lines, partitioned by source."""
    return overwrite_table(rejected_lines(files), output, "source")


def upsert_users(lines: DataFrame, users: KeyedTable) -> None:
    """Upsert one or more deliveries into ``USERS``. Only ids present in the input are written."""
    incoming = parse_valid_records(lines, USER)
    users.merge(
        get_latest_users(
            incoming, users.read(matching=incoming.select("id").distinct())
        )
    )
