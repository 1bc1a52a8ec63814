"""Run a streaming job from a fresh checkpoint until it has processed an entire archived table.

``start`` is a job's start function with all arguments bound except the input stream and ``run``.
The checkpoint and any copy of the table are removed afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources import replay
from tallyhouse.sources.tables import read_table
from tallyhouse.storage import temporary_folder
from tallyhouse.streaming.runs import Run, await_all

QueryStarter = Callable[..., StreamingQuery]


def replay_unordered(
    spark: SparkSession, data_dir: str, table: str, start: QueryStarter
) -> None:
    """Replay the table's files in several micro-batches."""
    with replay.replay_table(spark, data_dir, table) as stream:
        _run_until_caught_up(stream, start)


def replay_as_text_files(
    spark: SparkSession, data_dir: str, table: str, start: QueryStarter
) -> None:
    """Replay a table of lines as a folder of text files."""
    with replay.replay_text_files(spark, data_dir, table) as lines:
        _run_until_caught_up(lines, start)


def replay_in_time_order(
    spark: SparkSession, data_dir: str, topic: str, start: QueryStarter
) -> None:
    """Replay a topic in timestamp order, so no message arrives late."""
    _replay_batches(replay.portions_by_time(read_table(spark, data_dir, topic)), start)


def replay_in_offset_order(
    spark: SparkSession, data_dir: str, topic: str, start: QueryStarter
) -> None:
    """Replay a topic in offset order, as a live consumer would read it, including late messages."""
    _replay_batches(
        replay.portions_by_offset(read_table(spark, data_dir, topic)), start
    )


def _run_until_caught_up(stream: DataFrame, start: QueryStarter) -> None:
    with temporary_folder(stream.sparkSession, "checkpoint") as checkpoint:
        await_all(start(stream, run=Run(checkpoint.path, until_caught_up=True)))


def _replay_batches(batched_messages: DataFrame, start: QueryStarter) -> None:
    with temporary_folder(batched_messages.sparkSession, "checkpoint") as checkpoint:
        replay.replay_in_order(
            batched_messages, partial(start, run=Run(checkpoint.path))
        )
