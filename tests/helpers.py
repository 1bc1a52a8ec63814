"""Helpers for comparing results and building inputs. All test codes and names are synthetic."""

from __future__ import annotations

import base64
import importlib
import importlib.util
import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import LINES_SCHEMA, SCHEMAS, TOPIC_SCHEMA, table_path

START_TIME = datetime(2024, 3, 9, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(28,6)": pa.decimal128(28, 6),
    "decimal(38,6)": pa.decimal128(38, 6),
}


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts and a flat Spark DDL schema."""
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    arrow_types = {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    return pa.Table.from_pylist(records, pa.schema(arrow_types))


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


def assert_results_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, comparing doubles with a relative tolerance."""
    assert actual_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in _get_spark_schema(expected)
    ]
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = collect_sorted_rows(expected)
    if "double" in dict(actual_df.dtypes).values():
        assert actual_rows == [tuple(map(_loosened, row)) for row in expected_rows]
    else:
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra and not missing
        ), f"extra {list(extra)[:4]}, missing {list(missing)[:4]}"


def _get_spark_schema(table: pa.Table) -> StructType:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=False)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    scans = (node for node in nodes if "parquet" in node.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def _loosened(value: object) -> object:
    return pytest.approx(value, rel=1e-10) if isinstance(value, float) else value


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def at(**elapsed: float) -> datetime:
    return START_TIME + timedelta(**elapsed)


def epoch_ms(**elapsed: float) -> int:
    return round(at(**elapsed).timestamp() * 1000)


def lines(spark: SparkSession, *texts: str, day: int = 0) -> DataFrame:
    return make_df(
        spark, [(f"file-{day}", at(days=day), text) for text in texts], LINES_SCHEMA
    )


def encoded(unscaled: int, scale: int = 0, width: int = 0) -> dict:
    """Encode a variable-scale decimal using at least ``width`` bytes."""
    num_bytes = max(width, (unscaled + (unscaled < 0)).bit_length() // 8 + 1)
    raw_bytes = unscaled.to_bytes(num_bytes, "big", signed=True)
    return {"scale": scale, "value": base64.b64encode(raw_bytes).decode()}


def note(
    note_id=1, customer="A", amount=110, vat=10, day="2024-03-01", **fields
) -> dict:
    """Build a CDC row image for a consignment note."""
    return {
        "id_phieugui": note_id,
        "ma_khgui": customer,
        "ngay_nhap_may": f"{day} 09:30:00.000",
        "tong_tien": amount,
        "tong_vat": encoded(vat),
        **fields,
    }


def make_envelope(
    before=None, after=None, lsn=None, op=None, committed_ms=None
) -> bytes:
    op = op or ("c" if before is None else "d" if after is None else "u")
    source = {"lsn": lsn, "ts_ms": committed_ms}
    payload = {"before": before, "after": after, "source": source, "op": op}
    return json.dumps({"payload": payload}, ensure_ascii=False).encode()


def make_message(
    value, offset: int, timestamp: datetime = START_TIME, partition: int = 0, key=None
) -> tuple:
    return (key, value, "notes", partition, offset, timestamp, 0)


def topic(spark: SparkSession, *values: bytes | None) -> DataFrame:
    """Build a DataFrame of Kafka messages in one topic partition, with offsets starting at 0."""
    return make_df(
        spark,
        [make_message(value, offset) for offset, value in enumerate(values)],
        TOPIC_SCHEMA,
    )
