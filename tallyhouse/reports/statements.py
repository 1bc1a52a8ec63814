"""Convert report deltas to and from files of upsert statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tallyhouse.functions.scalars import MONEY_TOTAL
from tallyhouse.functions.statements import (
    DEFAULT_TABLE,
    can_render,
    parse_values,
    render_statement,
    split_values,
    extract_values_clause,
)
from tallyhouse.operators.evaluation import with_pushdown_barrier
from tallyhouse.reports.ledger import REPORT_KEY

_REJECT_REASON = """CASE WHEN NOT _is_statement THEN 'not_a_statement'
    WHEN customer_code IS NULL THEN 'bad_customer' WHEN entry_date IS NULL THEN 'bad_date'
    WHEN volume IS NULL THEN 'bad_volume' WHEN revenue IS NULL THEN 'bad_revenue' END AS reason"""


def with_statement(report: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Add each report row's upsert ``statement``, or null if its values can't be rendered."""
    value_cols = [col(name) for name in (*REPORT_KEY, "volume", "revenue")]
    statement = when(can_render(*value_cols), render_statement(*value_cols, table))
    return report.withColumn("statement", statement)


def validate_statements(lines: DataFrame, table: str = DEFAULT_TABLE) -> DataFrame:
    """Parse the four statement values of each line and add a rejection ``reason``, null if valid."""
    with_clause = lines.withColumn(
        "_values", extract_values_clause(col("line_text"), table)
    )
    tokenized = with_clause.withColumn("_texts", split_values(col("_values")))
    value_cols = parse_values(col("_texts"))
    columns = {**value_cols, "_is_statement": col("_texts").isNotNull()}
    parsed = with_pushdown_barrier(tokenized, columns, keep=lines.columns)
    return parsed.selectExpr(*lines.columns, *value_cols, _REJECT_REASON)


def filter_valid_statements(validated_lines: DataFrame) -> DataFrame:
    """Return the statements that passed validation."""
    return validated_lines.where("reason IS NULL").drop("reason")


def rejected(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their source file and rejection reason."""
    return validated_lines.where("reason IS NOT NULL").select(
        "file_name", "file_ts", "line_text", "reason"
    )


def compact_backlog(statements: DataFrame) -> DataFrame:
    """Aggregate valid statements into one delta per key, with statement and source file counts."""
    return statements.groupBy(*REPORT_KEY).agg(
        F.sum("volume").alias("volume"),
        F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
        count("*").alias("statements"),
        count_distinct("file_name").alias("files"),
    )
