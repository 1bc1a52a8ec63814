"""Select the storage backend for a keyed table."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tallyhouse.sinks.folder_table import FolderTable
from tallyhouse.sinks.jdbc_table import SETTINGS_PREFIX, Database, JdbcTable
from tallyhouse.sinks.keyed import KeyedTable, TableLayout
from tallyhouse.storage import create_scratch_folder

DATABASE_PREFIX = "db:"


def open_table(spark: SparkSession, target: str, layout: TableLayout) -> KeyedTable:
    """Open ``db:NAME`` as a table in the session's database, or any other target as a folder."""
    if not target.startswith(DATABASE_PREFIX):
        return FolderTable(spark, target, layout)
    database = Database.from_session(spark)
    if database is None:
        raise ValueError(f"{target} needs the setting {SETTINGS_PREFIX}url")
    return JdbcTable(database, target.removeprefix(DATABASE_PREFIX), layout)


def create_table(
    spark: SparkSession, name_prefix: str, layout: TableLayout
) -> KeyedTable:
    """Create a uniquely named empty table in the session's database, or else a scratch folder."""
    if database := Database.from_session(spark):
        return JdbcTable(database, f"{name_prefix}_{uuid.uuid4().hex[:12]}", layout)
    return FolderTable(spark, create_scratch_folder(spark, name_prefix), layout)
