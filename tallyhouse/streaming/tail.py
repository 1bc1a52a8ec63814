"""Streaming job that tails a topic so its messages can be inspected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.reports.topics import decode_as_text
from tallyhouse.sinks.console import preview
from tallyhouse.sinks.files import publish_batch, read_with_schema_of
from tallyhouse.streaming.runs import Run


def start_tail(messages: DataFrame, output: str, run: Run) -> StreamingQuery:
    """Decode messages as text, publish each batch under ``output`` and preview its first rows."""

    def write_batch(batch: DataFrame, label: str) -> bool:
        is_new = publish_batch(batch, output, label)
        published_batch = read_with_schema_of(batch, f"{output}/{label}")
        preview(f"Messages of batch {label}", published_batch, run.preview_rows)
        return is_new

    return run.write_batches(decode_as_text(messages), write_batch)
