"""Set-based SQL for loading staged rows into a keyed database table.

Row values are never interpolated into SQL. A retried task may stage duplicate rows, so the
staging table is always read with ``DISTINCT``.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from typing import ClassVar

from tallyhouse.sinks.keyed import TableLayout


class TableSql(ABC):
    """SQL statement builder for one table. Subclasses implement dialect-specific behavior."""

    # Maps Spark type names to the dialect's equivalents where they differ.
    type_names: ClassVar[dict[str, str]]

    def __init__(self, table: str, layout: TableLayout) -> None:
        if not re.fullmatch(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", table, re.ASCII):
            raise ValueError(f"not a plain table name: {table!r}")
        self._table = table
        self._layout = layout
        self._columns = self._list(layout.columns)
        self._keys = list(layout.keys)
        self._types = {
            name: self.type_names.get(t, t) for name, t in layout.columns.items()
        }

    def column(self, name: str) -> str:
        return f'"{self._layout.database_names.get(name, name)}"'

    def select(self) -> str:
        return f"SELECT {self._columns} FROM {self._table}"

    def every_nth(self, name: str, step: int) -> str:
        """Build a query that selects every ``step``-th value of a column in sorted order."""
        ordered_query = (
            f"SELECT {self.column(name)} AS cut FROM {self._table} ORDER BY 1"
        )
        numbered_query = (
            f"SELECT cut, row_number() OVER () AS place FROM ({ordered_query}) o"
        )
        return f"SELECT cut FROM ({numbered_query}) n WHERE mod(place, {step}) = 0 ORDER BY cut"

    def create_table(self) -> str:
        primary_key = f"PRIMARY KEY ({self._list(self._keys)})"
        return f"CREATE TABLE {self._table} ({self._definitions(self._types)}, {primary_key})"

    def create_stage(self, staging_table: str) -> str:
        return f"CREATE TABLE {staging_table} ({self._definitions(self._types)})"

    def replace(self, staging_table: str) -> list[str]:
        return [f"DELETE FROM {self._table}", self._insert(staging_table)]

    def replace_dates(self, staging_table: str) -> list[str]:
        if not self._layout.date_key:
            raise ValueError("the table's layout names no date key")
        date_column = self.column(self._layout.date_key)
        predicate = (
            f"{date_column} IN (SELECT DISTINCT {date_column} FROM {staging_table})"
        )
        return [
            f"DELETE FROM {self._table} WHERE {predicate}",
            self._insert(staging_table),
        ]

    def merge(self, staging_table: str) -> list[str]:
        statements = self._upsert(staging_table)
        if self._layout.remove_at_zero:
            predicate = f"t.{self.column(self._layout.remove_at_zero)} = 0 AND {self._staged(staging_table)}"
            statements.append(f"DELETE FROM {self._table} t WHERE {predicate}")
        return statements

    @abstractmethod
    def _upsert(self, staging_table: str) -> list[str]:
        """Build statements that insert staged rows with new keys and update existing ones."""

    def _assignments(self, source_expr: Callable[[str], str]) -> str:
        def build_assignment(name: str) -> str:
            additive_prefix = (
                f"t.{self.column(name)} + " if self._layout.additive else ""
            )
            return f"{self.column(name)} = {additive_prefix}{source_expr(name)}"

        return ", ".join(map(build_assignment, self._layout.values))

    def _staged_rows(self, staging_table: str) -> str:
        return f"SELECT DISTINCT {self._columns} FROM {staging_table}"

    def _insert(self, staging_table: str) -> str:
        return f"INSERT INTO {self._table} ({self._columns}) {self._staged_rows(staging_table)}"

    def _staged(self, staging_table: str) -> str:
        return f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {self._same_key()})"

    def _same_key(self) -> str:
        return " AND ".join(
            f"s.{key} = t.{key}" for key in map(self.column, self._keys)
        )

    def _definitions(self, column_types: Mapping[str, str]) -> str:
        return ", ".join(
            f"{self.column(name)} {sql_type}{' NOT NULL' if name in self._keys else ''}"
            for name, sql_type in column_types.items()
        )

    def _list(self, names: Iterable[str]) -> str:
        return ", ".join(map(self.column, names))


class PostgresSql(TableSql):
    """PostgreSQL dialect, which upserts in a single statement."""

    type_names = {"string": "text", "timestamp": "timestamptz"}

    def _upsert(self, staging_table: str) -> list[str]:
        assignments = self._assignments(lambda name: f"EXCLUDED.{self.column(name)}")
        return [
            f"INSERT INTO {self._table} AS t ({self._columns}) {self._staged_rows(staging_table)} "
            f"ON CONFLICT ({self._list(self._keys)}) DO UPDATE SET {assignments}"
        ]


class DerbySql(TableSql):
    """Apache Derby dialect. Derby ships with Spark, so it is convenient for local testing."""

    type_names = {"string": "varchar(32672)", "decimal(38,6)": "decimal(31,6)"}

    def __init__(self, table: str, layout: TableLayout) -> None:
        super().__init__(table, layout)
        self._texts = {
            name for name, dtype in layout.spark_types.items() if dtype == "string"
        }
        # Derby ignores trailing spaces in comparisons, but "A" and "A " must be distinct keys.
        for key in sorted(self._texts.intersection(layout.keys)):
            self._keys.append(f"{key}_length")
            self._types[f"{key}_length"] = (
                f"int GENERATED ALWAYS AS (length({self.column(key)}))"
            )

    def create_stage(self, staging_table: str) -> str:
        # Spark writes null strings to Derby as null CLOBs, which only CLOB columns accept.
        clob_types = dict.fromkeys(
            self._texts.intersection(self._layout.values), "clob"
        )
        return f"CREATE TABLE {staging_table} ({self._definitions(self._types | clob_types)})"

    def _upsert(self, staging_table: str) -> list[str]:
        def build_subquery(name: str) -> str:
            return f"(SELECT DISTINCT {self._from_stage(name)} FROM {staging_table} s WHERE {join_condition})"

        join_condition = self._same_key()
        exists_in_target = (
            f"EXISTS (SELECT 1 FROM {self._table} t WHERE {join_condition})"
        )
        return [
            f"CREATE INDEX {staging_table}_key ON {staging_table} ({self._list(self._keys)})",
            f"UPDATE {self._table} t SET {self._assignments(build_subquery)} WHERE {self._staged(staging_table)}",
            f"{self._insert(staging_table)} WHERE NOT {exists_in_target}",
        ]

    def _staged_rows(self, staging_table: str) -> str:
        select_list = ", ".join(map(self._from_stage, self._types))
        return f"SELECT {self._columns} FROM (SELECT DISTINCT {select_list} FROM {staging_table} s) s"

    def _from_stage(self, name: str) -> str:
        column = self.column(name)
        if name in self._texts:
            return f"cast(s.{column} AS {self._types[name]}) AS {column}"
        return f"s.{column}"


_DIALECTS = {"postgresql": PostgresSql, "derby": DerbySql}


def get_table_sql(dialect: str, table: str, layout: TableLayout) -> TableSql:
    """Return a table's SQL builder for the dialect named in the JDBC URL."""
    if dialect not in _DIALECTS:
        raise ValueError(
            f"unsupported database {dialect!r}; use one of {sorted(_DIALECTS)}"
        )
    return _DIALECTS[dialect](table, layout)
