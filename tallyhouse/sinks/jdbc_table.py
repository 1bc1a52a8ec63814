"""A keyed table stored in a database and accessed over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_settings_by_prefix
from tallyhouse.sinks.jdbc_sql import get_table_sql
from tallyhouse.sinks.keyed import (
    MAX_LABEL_LENGTH,
    TableLayout,
    validate_label,
    compute_key_ranges,
    build_range_predicate,
)

SETTINGS_PREFIX = "spark.tallyhouse.jdbc."
# SQLSTATE codes for a missing table in PostgreSQL and Derby.
_TABLE_NOT_FOUND_SQLSTATES = ("42P01", "42X05")
_ROWS_PER_ROUND_TRIP = "10000"
_ORDERED_TYPES = ("date", "int", "bigint")


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties and the maximum number of concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database | None:
        """The database named by ``spark.tallyhouse.jdbc.url``, if that is set.

        ``connections`` and any connection property (``user``, ``password``) take the same prefix.
        """
        if not spark.conf.get(f"{SETTINGS_PREFIX}url", None):
            return None
        settings = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        max_connections = int(settings.pop("connections", cls.connections))
        return cls(spark, settings.pop("url"), settings, max_connections)

    @property
    def product(self) -> str:
        return self.url.split(":")[1]

    def spark_options(self) -> dict[str, str]:
        return {
            "url": self.url,
            "numPartitions": str(self.connections),
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "fetchsize": _ROWS_PER_ROUND_TRIP,
            **self.properties,
        }

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._transaction() as jdbc_statement:
            for sql in statements:
                jdbc_statement.execute(sql)

    def value_of(self, query: str) -> str | None:
        """Return the result of a scalar query as a string, or None if there are no rows."""
        return next(iter(self.values_of(query)), None)

    def values_of(self, query: str) -> list[str]:
        """Return a query's first column as strings. Intended for small result sets."""
        with self._transaction() as jdbc_statement:
            result_set = jdbc_statement.executeQuery(query)
            return [result_set.getString(1) for _ in iter(result_set.next, False)]

    def has_table(self, table: str) -> bool:
        try:
            self.value_of(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES:
                return False
            raise
        return True

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        # DriverManager only finds a driver loaded with --jars after Spark has registered it.
        if driver_class := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class JdbcTable:
    """A database-backed ``KeyedTable``, created with its schema and primary key if missing.

    On each write, executors load a staging table in parallel. A single transaction then records
    the label in ``<table>_commits`` and applies the staged rows with a few set-based statements.
    """

    def __init__(self, database: Database, name: str, layout: TableLayout) -> None:
        self.layout = layout
        self._database = database
        self._name = name
        self._commits = f"{name}_commits"
        self._sql = get_table_sql(database.product, name, layout)
        if not database.has_table(name):
            database.execute(self._sql.create_table())
        if not database.has_table(self._commits):
            label_ddl = f"label varchar({MAX_LABEL_LENGTH}) NOT NULL PRIMARY KEY"
            database.execute(f"CREATE TABLE {self._commits} ({label_ddl})")

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        options = self._database.spark_options()
        url = options.pop("url")
        subquery = f"({self._sql.select()}) t"
        predicates = self._parts_of(compute_key_ranges(self.layout, matching))
        raw_df = self._database.spark.read.jdbc(
            url, subquery, predicates=predicates, properties=options
        )
        df = self.layout.conform(raw_df.toDF(*self.layout.columns))
        if matching is None:
            return df
        return lookup_join(df, matching, matching.columns, "left_semi").select(
            *df.columns
        )

    def merge(self, df: DataFrame, label: str | None = None) -> bool:
        return self._commit(df, self._sql.merge, label)

    def replace(self, df: DataFrame, label: str | None = None) -> bool:
        return self._commit(df, self._sql.replace, label)

    def replace_dates(self, df: DataFrame, label: str | None = None) -> bool:
        return self._commit(df, self._sql.replace_dates, label)

    def _commit(
        self, df: DataFrame, build_sql: Callable[[str], list[str]], label: str | None
    ) -> bool:
        database = self._database
        label = validate_label(label)
        if database.value_of(f"SELECT 1 FROM {self._commits} WHERE label = '{label}'"):
            return False
        # A unique staging table isolates this attempt from zombie tasks of earlier attempts.
        staging_table = f"{self._name}_{uuid.uuid4().hex[:12]}"
        statements = [
            f"INSERT INTO {self._commits} VALUES ('{label}')",
            *build_sql(staging_table),
        ]
        staging_df = self.layout.conform(df).withColumnsRenamed(
            dict(self.layout.database_names)
        )
        database.execute(self._sql.create_stage(staging_table))
        try:
            # Without a shuffle, the connection limit would also cap upstream parallelism.
            key_columns = staging_df.columns[: len(self.layout.keys)]
            writer = staging_df.repartition(
                database.connections, *key_columns
            ).write.format("jdbc")
            writer.options(**database.spark_options()).save(
                mode="append", dbtable=staging_table
            )
            database.execute(*statements)
        finally:
            database.execute(f"DROP TABLE {staging_table}")
        return True

    def _parts_of(self, ranges: list[tuple[int, int]] | None) -> list[str]:
        """Build one predicate per JDBC partition, covering ``ranges`` or the full table if None."""
        if ranges is None:
            return self._even_parts()
        column = self._sql.column(self.layout.lookup_key)
        num_partitions = min(self._database.connections, len(ranges) or 1)
        return [
            build_range_predicate(column, ranges[i::num_partitions])
            for i in range(num_partitions)
        ]

    def _even_parts(self) -> list[str]:
        """Partition on quantiles of the first date or integer key to avoid skew from outliers."""
        candidate_keys = (
            name for name, dtype in self.layout.keys.items() if dtype in _ORDERED_TYPES
        )
        bounds = []
        if key := next(candidate_keys, None):
            row_count = int(
                self._database.value_of(f"SELECT count(*) FROM {self._name}")
            )
            step = row_count // self._database.connections + 1
            bounds = list(
                dict.fromkeys(self._database.values_of(self._sql.every_nth(key, step)))
            )
        if not bounds:
            return ["1 = 1"]
        column = self._sql.column(key)
        bounds = [
            f"'{bound}'" if self.layout.keys[key] == "date" else bound
            for bound in bounds
        ]
        inner_predicates = (
            f"{column} > {low} AND {column} <= {high}"
            for low, high in zip(bounds, bounds[1:])
        )
        return [
            f"{column} <= {bounds[0]}",
            *inner_predicates,
            f"{column} > {bounds[-1]}",
        ]
