"""Batch jobs that update, recompute and export the stored customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, every, lit, some, struct, when

from tallyhouse.concurrency import run_concurrently
from tallyhouse.functions.aggregates import strict_sum
from tallyhouse.functions.statements import DEFAULT_TABLE
from tallyhouse.reports.changes import decode_changes
from tallyhouse.reports.ledger import REPORT_KEY, net_entries
from tallyhouse.reports.notes import compute_note_totals, filter_reportable
from tallyhouse.reports.statements import (
    filter_valid_statements,
    validate_statements,
    compact_backlog,
    rejected,
    with_statement,
)
from tallyhouse.sinks.files import overwrite_table
from tallyhouse.sinks.keyed import KeyedTable
from tallyhouse.storage import materialize


def merge_backlog(messages: DataFrame, report: KeyedTable, label: str) -> DataFrame:
    """Merge a backlog's net changes into the report, unless its ``label`` was already merged.

    Returns the full report with an ``action`` column recording what this call did to each row:
    ``inserted``, ``updated`` or ``kept``.
    """
    entries = net_entries(decode_changes(messages))
    deltas = entries.selectExpr(
        *REPORT_KEY, "counter AS volume", "amount - vat AS revenue", "true"
    )
    combined = report.read().withColumn("is_new", lit(False)).union(deltas)
    value_cols = report.layout.values
    is_new = col("is_new")
    action = (
        when(every(is_new), "inserted").when(some(is_new), "updated").otherwise("kept")
    )
    delta_sums = (F.sum(when(is_new, col(name))).alias(name) for name in value_cols)
    merged = combined.groupBy(*REPORT_KEY).agg(
        *(strict_sum(name).alias(name) for name in value_cols),
        action.alias("action"),
        struct(*delta_sums).alias("added"),
    )
    merged = materialize(merged, "backlog")
    if report.merge(
        merged.where("action <> 'kept'").select(*REPORT_KEY, "added.*"), label
    ):
        return merged.drop("added")
    return report.read().withColumn("action", lit("kept"))


def recompute_report_dates(notes: DataFrame, report: KeyedTable) -> DataFrame:
    """Recompute each entry date in ``notes`` and return the full report with a ``rebuilt`` flag."""
    reportable = filter_reportable(notes)
    report.replace_dates(compute_note_totals(reportable))
    # Safe to broadcast: there is only one row per date.
    rebuilt_dates = broadcast(
        reportable.selectExpr("entry_date", "true AS rebuilt").distinct()
    )
    result = (
        report.read()
        .join(rebuilt_dates, "entry_date", "left")
        .fillna({"rebuilt": False})
    )
    return result.select(*report.layout.columns, "rebuilt")


def export_statements(
    report: DataFrame, output: str, target_table: str = DEFAULT_TABLE
) -> DataFrame:
    """Overwrite the ``statements`` text directory under ``output``; return its lines with keys.

    Rows that can't be rendered as upsert statements go to the sibling ``set_aside`` table.
    """
    rendered = with_statement(report, target_table)
    statements = rendered.where("statement IS NOT NULL").select(
        *REPORT_KEY, "statement"
    )
    unrenderable = rendered.where("statement IS NULL").drop("statement")
    run_concurrently(
        report.sparkSession,
        lambda: statements.select("statement")
        .write.mode("overwrite")
        .text(f"{output}/statements"),
        lambda: overwrite_table(unrenderable, f"{output}/set_aside"),
    )
    return statements


def compact_statements(
    lines: DataFrame, output: str, target_table: str = DEFAULT_TABLE
) -> DataFrame:
    """Validate and compact upsert statements, and return the compacted changes.

    Overwrites the ``changes`` and ``rejected`` tables under ``output``.
    """
    validated = validate_statements(lines, target_table)
    changes, _ = run_concurrently(
        lines.sparkSession,
        lambda: overwrite_table(
            compact_backlog(filter_valid_statements(validated)), f"{output}/changes"
        ),
        lambda: overwrite_table(rejected(validated), f"{output}/rejected"),
    )
    return changes
