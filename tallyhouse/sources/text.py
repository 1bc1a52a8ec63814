"""Read text files as rows of ``file_name``, ``file_ts`` (the arrival time) and ``line_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallyhouse.session import get_max_tasks_per_batch
from tallyhouse.sources.tables import create_file_stream_reader


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read lines from a file or recursively from a folder, accepting any line ending by default."""
    return _select_line_columns(
        spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
    )


def read_lines_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Stream lines from existing and new files in a folder, recursively."""
    max_files = files_per_batch or get_max_tasks_per_batch(spark)
    reader = create_file_stream_reader(spark).options(maxFilesPerTrigger=max_files)
    return _select_line_columns(reader.text(folder, lineSep=line_end))


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        # Spark URI-encodes the file name. Escape literal "+" so it isn't decoded as a space.
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        col("_metadata.file_modification_time").alias("file_ts"),
        col("value").alias("line_text"),
    )
