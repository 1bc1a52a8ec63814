"""File sinks: directories of atomically appended batches, and tables partitioned by day."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyhouse.concurrency import run_concurrently
from tallyhouse.storage import Folder


def publish_batch(
    rows: DataFrame,
    base_path: str,
    batch_name: str,
    file_format: str = "parquet",
    **options: object,
) -> bool:
    """Write ``rows`` to the ``batch_name`` subdirectory; return False if it already exists.

    Files are written in parallel to a hidden staging directory and committed with a single rename.
    Readers, including other streams, therefore never see a partial or duplicate batch. Like
    Spark's own checkpoints, this requires a file system with atomic renames.
    """
    base_dir = Folder(rows.sparkSession, base_path)
    target_dir = base_dir.child(batch_name)
    if target_dir.exists():
        return False
    staging_dir = base_dir.child(f"_pending-{uuid.uuid4().hex}")
    rows.write.format(file_format).save(staging_dir.path, **options)
    staging_dir.rename_to(target_dir)
    return True


def publish_rejects(rows: DataFrame, base_path: str, batch_name: str) -> bool:
    """Write rejected rows with ``publish_batch``, rebalancing to avoid one small file per task."""
    return publish_batch(rows.hint("rebalance"), base_path, batch_name)


def read_batches(
    spark: SparkSession, base_path: str, schema: StructType | str
) -> DataFrame:
    """Read all Parquet batches published under ``base_path`` so far."""
    if not Folder(spark, base_path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(base_path, recursiveFileLookup=True)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in fields)
    return spark.range(1).select(*null_cols).limit(0)


def overwrite_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet table, and return a scan of it."""
    rows.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    return read_with_schema_of(rows, path)


def overwrite_day_partitions(rows: DataFrame, path: str, day: str) -> DataFrame:
    """Overwrite only the day partitions present in ``rows``, and return a scan of the whole table.

    Rows are rebalanced by day first: a small partition becomes one file, and a large one is split.
    """
    _write_day_partitions(rows, path, day)
    return read_with_schema_of(rows, path)


def overwrite_day_partitions_across_tables(
    outputs: Mapping[str, DataFrame], day: str
) -> None:
    """Like ``overwrite_day_partitions``, for several tables split from one input and keyed by path.

    A day present in any output is overwritten in every table. For example, if a reloaded day has
    no rejected lines, the rejects from its earlier load are cleared.
    """
    spark = next(iter(outputs.values())).sparkSession
    existing_entries = {path: set(Folder(spark, path).entries()) for path in outputs}
    run_concurrently(
        spark,
        *(
            partial(_write_day_partitions, rows, path, day)
            for path, rows in outputs.items()
        ),
    )
    if any(existing_entries.values()):
        written_partitions = {
            path: _get_day_partition_dirs(rows, day) for path, rows in outputs.items()
        }
        affected_partitions = set().union(*written_partitions.values())
        for path, rows in outputs.items():
            for stale_partition in (
                existing_entries[path] & affected_partitions
            ) - written_partitions[path]:
                rows.drop(day).limit(0).write.parquet(
                    f"{path}/{stale_partition}", mode="overwrite"
                )


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read a Parquet table using the schema of ``rows``, even if the table has no data files."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _write_day_partitions(rows: DataFrame, path: str, day: str) -> None:
    writer = rows.hint("rebalance", day).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(day).parquet(path, mode="overwrite")


def _get_day_partition_dirs(rows: DataFrame, day: str) -> set[str]:
    return {f"{day}={row[day]}" for row in rows.select(day).distinct().collect()}
