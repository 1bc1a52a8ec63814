"""Streaming database writer that applies incoming statement files to the customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.statements import DEFAULT_TABLE
from tallyhouse.reports.customer_report import sum_changes_by_key
from tallyhouse.reports.statements import (
    filter_valid_statements,
    validate_statements,
    rejected,
)
from tallyhouse.sinks.console import preview
from tallyhouse.sinks.files import publish_batch, publish_rejects
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.streaming.runs import Run


def start_statement_writer(
    lines: DataFrame,
    report: KeyedTable,
    output: str,
    run: Run,
    target_table: str = DEFAULT_TABLE,
) -> StreamingQuery:
    """Apply each valid statement to ``report`` exactly once, using one transaction per batch.

    Statements are parsed, summed by key and merged; they are never executed. Under ``output``,
    ``rejected`` holds the invalid lines and ``echo`` holds a copy of every input line.
    """

    def write_batch(validated_lines: DataFrame, label: str) -> None:
        raw_lines = validated_lines.select("line_text")
        publish_batch(raw_lines, f"{output}/echo", label, "text")
        run_concurrently(
            validated_lines.sparkSession,
            lambda: publish_rejects(
                rejected(validated_lines), f"{output}/rejected", label
            ),
            lambda: report.merge(
                sum_changes_by_key(filter_valid_statements(validated_lines)), label
            ),
            lambda: preview(f"Lines of batch {label}", raw_lines, run.preview_rows),
        )

    return run.fan_out(validate_statements(lines, target_table), write_batch)
