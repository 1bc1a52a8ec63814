"""Replay archived rows to the jobs, unchanged, in their original file or stream form."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    size,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import get_task_slots, get_max_tasks_per_batch
from tallyhouse.sources.tables import (
    SCHEMAS,
    create_file_stream_reader,
    read_archive_stream,
    read_table,
    repartition_messages,
    table_path,
)
from tallyhouse.sources.text import read_lines_stream, read_lines
from tallyhouse.storage import materialize, create_scratch_folder, temporary_folder

# Target number of micro-batches per replay; large archives need more.
NUM_BATCHES = 3
# Below this row count, task startup overhead dominates.
_MIN_ROWS_PER_TASK = 3_000
# monotonically_increasing_id() starts each partition's IDs at a multiple of this.
_ROW_IDS_PER_TASK = 2**33
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@contextmanager
def replay_table(spark: SparkSession, data_dir: str, name: str) -> Iterator[DataFrame]:
    """Replay an archived table as a stream, in no particular order.

    The file source reads whole files. An archive with enough files is read in place; one with
    too few is first split into more files in a temporary folder.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    num_files = len(df.inputFiles())
    with temporary_folder(spark, "replay") as temp_dir:
        if num_files < NUM_BATCHES:
            writer = df.write.mode("append").option(
                "maxRecordsPerFile", _get_rows_per_file(df)
            )
            writer.parquet(temp_dir.path)
            path, num_files = temp_dir.path, len(temp_dir.entries())
        yield read_archive_stream(
            spark, path, SCHEMAS[name], _get_files_per_batch(spark, num_files)
        )


@contextmanager
def replay_text_files(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[DataFrame]:
    """Replay an archived table of lines as a stream of text files."""
    lines_df = read_table(spark, data_dir, name)
    with temporary_folder(spark, "text") as temp_dir:
        _write_text_files(lines_df, temp_dir.path, _get_rows_per_file(lines_df))
        files_per_batch = _get_files_per_batch(spark, len(temp_dir.entries()))
        yield read_lines_stream(spark, temp_dir.path, files_per_batch, line_end="\n")


def read_as_text_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write an archived table of lines to text files and read them back as a batch job would."""
    folder = create_scratch_folder(spark, "text")
    _write_text_files(read_table(spark, data_dir, name), folder, _ROW_IDS_PER_TASK)
    return read_lines(spark, folder, line_end="\n")


def replay_in_order(
    chunked_df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Run the query created by ``start_query``, feeding it message chunks in ``portion`` order.

    Spark does not guarantee the order of files discovered together. All chunks are staged in one
    pass, then each is moved to the input folder, as one micro-batch, once the query has caught up.
    """
    spark = chunked_df.sparkSession
    with temporary_folder(spark, "waiting") as staging_dir, temporary_folder(
        spark, "inbox"
    ) as input_dir:
        chunked_df.write.mode("append").partitionBy("portion").parquet(staging_dir.path)
        reader = create_file_stream_reader(spark).schema(
            chunked_df.drop("portion").schema
        )
        query = start_query(reader.parquet(input_dir.path))
        try:
            for name in sorted(
                staging_dir.entries(), key=lambda name: int(name.partition("=")[2])
            ):
                staging_dir.child(name).rename_to(input_dir.child(name))
                query.processAllAvailable()
        finally:
            query.stop()


def portions_by_time(messages: DataFrame) -> DataFrame:
    """Add a ``portion`` index that splits messages into similarly sized chunks by ``msg_ts``."""
    bounds = lit(_get_chunk_boundaries(messages)).cast("array<bigint>")
    return repartition_messages(messages).withColumn(
        "portion", _get_chunk_index(bounds, unix_seconds("msg_ts"))
    )


def portions_by_offset(messages: DataFrame) -> DataFrame:
    """Add a ``portion`` index that chunks messages in the order a live consumer read them.

    Chunks follow offset order and are time-aligned across partitions, so late data stays late.
    """
    epoch_seconds = unix_seconds("msg_ts")
    offset = col("msg_offset")
    start_offsets = array(
        *(
            F.min(when(epoch_seconds >= bound, offset))
            for bound in _get_chunk_boundaries(messages)
        )
    )
    bounds_df = messages.groupBy("msg_partition").agg(
        start_offsets.cast("array<bigint>").alias("_cuts")
    )
    return (
        repartition_messages(messages)
        .join(materialize(bounds_df, "cuts"), "msg_partition")
        .withColumn("portion", _get_chunk_index(col("_cuts"), offset))
        .select(*messages.columns, "portion")
    )


def _get_chunk_boundaries(messages: DataFrame) -> list[float]:
    """Return the start time, in epoch seconds, of each chunk after the first."""
    num_files = len(messages.inputFiles())
    spark = messages.sparkSession
    num_chunks = max(NUM_BATCHES, math.ceil(num_files / get_max_tasks_per_batch(spark)))
    seconds_df = messages.select(unix_seconds("msg_ts").alias("second"))
    return seconds_df.approxQuantile(
        "second", [i / num_chunks for i in range(1, num_chunks)], 0.03 / num_chunks
    )


def _get_chunk_index(bounds: Column, position: Column) -> Column:
    return size(F.filter(bounds, lambda bound: bound <= position))


def _write_text_files(lines_df: DataFrame, folder: str, lines_per_file: int) -> None:
    # The reader strips a file's leading BOM, so add an extra one if the first line has its own.
    is_first_line = (
        monotonically_increasing_id() % _ROW_IDS_PER_TASK % lines_per_file == 0
    )
    needs_bom = is_first_line & col("line_text").startswith(_BYTE_ORDER_MARK)
    output_df = lines_df.select(
        concat_ws("", when(needs_bom, _BYTE_ORDER_MARK), "line_text")
    )
    output_df.write.mode("append").option("maxRecordsPerFile", lines_per_file).text(
        folder
    )


def _get_files_per_batch(spark: SparkSession, num_files: int) -> int:
    return min(math.ceil(num_files / NUM_BATCHES), get_max_tasks_per_batch(spark))


def _get_rows_per_file(df: DataFrame) -> int:
    """Return a per-file row limit that yields enough files for every batch without a shuffle."""
    rows_per_batch = max(1, math.ceil(df.count() / NUM_BATCHES))
    num_tasks = min(
        get_task_slots(df.sparkSession), math.ceil(rows_per_batch / _MIN_ROWS_PER_TASK)
    )
    return math.ceil(rows_per_batch / num_tasks)
