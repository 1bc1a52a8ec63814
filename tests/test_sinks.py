"""Tests for keyed tables and file sinks. JDBC tests use Derby, embedded in the test JVM."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tallyhouse.reports.customer_report import CUSTOMER_REPORT
from tallyhouse.sinks.files import publish_batch, read_batches, overwrite_day_partitions
from tallyhouse.sinks.folder_table import FolderTable, list_superseded_batches
from tallyhouse.sinks.jdbc_sql import get_table_sql
from tallyhouse.sinks.jdbc_table import Database, JdbcTable
from tallyhouse.sinks.keyed import TableLayout
from tallyhouse.sinks.targets import create_table, open_table
from tests.helpers import make_df, collect_sorted_rows, count_scanned_rows, settings

MON, TUE = date(2024, 3, 4), date(2024, 3, 5)
ID_LOOKUP_LAYOUT = TableLayout({"id": "bigint"}, {"amount": "int"}, lookup_key="id")


@pytest.fixture
def report(spark):
    return lambda *rows: make_df(spark, list(rows), CUSTOMER_REPORT.schema)


def inject_failure(df):
    return df.withColumn("volume", raise_error(lit("made-up failure")).cast("bigint"))


def test_merge_sums_existing_keys_inserts_new_keys_and_preserves_nulls(
    keyed_table, report
):
    table = keyed_table(CUSTOMER_REPORT)
    assert collect_sorted_rows(table.read()) == []
    table.replace(report(("A", MON, 1, 10), ("a", MON, None, 5), ("O'B", TUE, 2, None)))
    table.merge(
        report(("A", MON, -1, Decimal("0.000001")), ("a", MON, 1, 1), ("", TUE, 3, -3))
    )
    assert collect_sorted_rows(table.read()) == [
        ("", TUE, 3, -3),
        ("A", MON, 0, Decimal("10.000001")),
        ("O'B", TUE, 2, None),
        ("a", MON, None, 6),
    ]


def test_keys_differing_only_in_trailing_spaces_are_distinct(keyed_table, report):
    table = keyed_table(CUSTOMER_REPORT)
    table.replace(report(("A", MON, 1, 10), ("A ", MON, 1, 10)))
    table.merge(report(("A ", MON, 1, 1), ("A  ", MON, 1, 1)))
    assert collect_sorted_rows(table.read()) == [
        ("A", MON, 1, 10),
        ("A ", MON, 2, 11),
        ("A  ", MON, 1, 1),
    ]


def test_writes_are_idempotent_per_label(keyed_table, report):
    table = keyed_table(CUSTOMER_REPORT)
    df = report(("A", MON, 1, 10))
    assert [table.merge(df, label) for label in ("b.1", "b.2", "b.1")] == [
        True,
        True,
        False,
    ]
    assert not table.replace(report(), "b.2")
    assert collect_sorted_rows(table.read()) == [("A", MON, 2, 20)]
    with pytest.raises(ValueError, match="label"):
        table.merge(df, "../x'")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(keyed_table, report):
    table = keyed_table(CUSTOMER_REPORT)
    table.replace(report(("A", MON, 1, 10)))
    df = report(("B", MON, 1, 10))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(df.union(inject_failure(df.repartition(2))), "batch")
    assert collect_sorted_rows(table.read()) == [("A", MON, 1, 10)]
    assert table.replace(df, "batch")
    assert collect_sorted_rows(table.read()) == [("B", MON, 1, 10)]


def test_non_additive_merge_overwrites_existing_rows(keyed_table, report):
    table = keyed_table(replace(CUSTOMER_REPORT, additive=False))
    table.merge(report(("A", MON, 9, 90), ("B", MON, 1, 10)))
    table.merge(report(("A", MON, 2, None)))
    assert collect_sorted_rows(table.read()) == [("A", MON, 2, None), ("B", MON, 1, 10)]
    keys_df = report(("A", TUE, 0, 0), ("A", MON, 0, 0)).select("customer_code")
    assert collect_sorted_rows(table.read(matching=keys_df)) == [("A", MON, 2, None)]


def test_zero_volume_keys_are_deleted_and_can_be_reinserted(keyed_table, report):
    table = keyed_table(replace(CUSTOMER_REPORT, remove_at_zero="volume"))
    table.merge(report(("A", MON, 1, 10), ("B", MON, 1, 10)))
    table.merge(report(("A", MON, -1, -10), ("B", MON, 0, 5)))
    assert collect_sorted_rows(table.read()) == [("B", MON, 1, 15)]
    table.merge(report(("A", MON, 1, 7)))
    assert collect_sorted_rows(table.read()) == [("A", MON, 1, 7), ("B", MON, 1, 15)]


def test_replace_dates_preserves_other_dates(keyed_table, report):
    table = keyed_table(CUSTOMER_REPORT)
    table.replace(report(("A", MON, 1, 10), ("B", MON, 1, 10), ("B", TUE, None, 4)))
    table.replace_dates(report(("A", MON, 5, 50)))
    table.merge(report(("A", MON, 1, 1)))
    assert collect_sorted_rows(table.read()) == [("A", MON, 6, 51), ("B", TUE, None, 4)]


def test_compaction_preserves_totals_and_labels(spark, tmp_path, report):
    table = FolderTable(spark, str(tmp_path), CUSTOMER_REPORT, compact_after=2)
    for batch_id in range(4):
        table.merge(report(("A", MON, 1, 10)), f"batch-{batch_id}")
    assert not table.merge(report(("A", MON, 1, 10)), "batch-0")
    assert collect_sorted_rows(table.read()) == [("A", MON, 4, 40)]
    superseded = {
        Path(path).name for path in list_superseded_batches(spark, str(tmp_path))
    }
    assert len(superseded) == 3
    assert not superseded & {
        Path(file).parent.name for file in table.read().inputFiles()
    }


def test_compacts_small_batches_without_rewriting_large_snapshot(
    spark, tmp_path, report
):
    layout = replace(CUSTOMER_REPORT, remove_at_zero="volume")
    table = FolderTable(spark, str(tmp_path), layout, compact_after=3)
    filler_rows = [
        (f"{code * 7919 % 10007:x}-{code}", MON, 1, code) for code in range(20_000)
    ]
    table.replace(report(("A", MON, 1, 10), *filler_rows), "large")
    for batch_id in range(6):
        table.merge(
            report(("A", MON, 0, 5), ("B", MON, (-1) ** batch_id, 0)),
            f"small-{batch_id}",
        )
    active_batches = {
        Path(file).parent.name.split(".", 1)[1] for file in table.read().inputFiles()
    }
    assert "snapshot.large" in active_batches and len(active_batches) <= 3
    assert not table.merge(report(), "small-1")
    assert collect_sorted_rows(table.read()) == sorted(
        [("A", MON, 1, 40), *filler_rows]
    )


def test_lookup_scan_stays_bounded_as_table_grows(spark, folder_table):
    keys_df = make_df(spark, [(2_500 * i + 7,) for i in range(10)], "id bigint")

    def measure_lookup_scan(size):
        table = folder_table(ID_LOOKUP_LAYOUT)
        table.replace(
            spark.range(size).selectExpr(f"id * 7919 % {size} AS id", "1 AS amount")
        )
        table.merge(keys_df.selectExpr("id", "2 AS amount"))
        assert collect_sorted_rows(table.read(keys_df)) == collect_sorted_rows(
            keys_df.selectExpr("id", "2")
        )
        return count_scanned_rows(table.read(keys_df))

    assert max(measure_lookup_scan(30_000), measure_lookup_scan(3_000_000)) <= 10_010


def test_jdbc_read_balances_partitions_despite_outlier_and_pushes_down_lookup(
    spark, database
):
    table = JdbcTable(replace(database, connections=4), "amounts", ID_LOOKUP_LAYOUT)
    id_expr = "if(id = 0, 1e15, id * 7 % 401) AS id"
    table.replace(spark.range(400).selectExpr(id_expr, "1 AS amount"))
    partition_sizes = collect_sorted_rows(
        table.read().groupBy(spark_partition_id()).count().select("count")
    )
    assert partition_sizes == [(97,), (101,), (101,), (101,)]
    assert collect_sorted_rows(
        table.read(make_df(spark, [(7,), (999,)], "id bigint"))
    ) == [(7, 1)]
    assert collect_sorted_rows(table.read(make_df(spark, [], "id bigint"))) == []


def test_date_filter_prunes_partitions(folder_table, report):
    table = folder_table(replace(CUSTOMER_REPORT, partition_key="entry_date"))
    for rows in (
        [("A", MON, 1, 1), ("B", MON, 1, 1), ("A", TUE, 1, 1)],
        [],
        [("A", TUE, 1, 2)],
    ):
        table.merge(report(*rows))
    filtered_df = table.read().where(col("entry_date") >= TUE)
    assert (
        collect_sorted_rows(filtered_df) == [("A", TUE, 2, 3)]
        and count_scanned_rows(filtered_df) == 2
    )


def test_folder_table_persists_layout(spark, tmp_path, report):
    with pytest.raises(ValueError, match="no keyed table"):
        FolderTable.existing(spark, str(tmp_path))
    FolderTable(spark, str(tmp_path), CUSTOMER_REPORT).merge(report(("A", MON, 1, 10)))
    assert FolderTable.existing(spark, str(tmp_path)).layout == CUSTOMER_REPORT
    with pytest.raises(ValueError, match="another layout"):
        FolderTable(spark, str(tmp_path), replace(CUSTOMER_REPORT, additive=False))


def test_jdbc_table_preserves_primary_key(database, report):
    table = JdbcTable(database, "report", CUSTOMER_REPORT)
    table.replace(report(("A", MON, 1, 10)))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        table.replace(report(("B", MON, 1, 10), ("B", MON, 2, 20)), "clash")
    assert collect_sorted_rows(
        JdbcTable(database, "report", CUSTOMER_REPORT).read()
    ) == [("A", MON, 1, 10)]
    assert (
        database.value_of("SELECT count(*) FROM report_commits WHERE label = 'clash'")
        == "0"
    )
    assert (
        database.value_of("SELECT count(*) FROM sys.systables WHERE tabletype = 'T'")
        == "2"
    )


def test_merge_deduplicates_rows_staged_by_retried_task(database, report):
    table = JdbcTable(database, "report", CUSTOMER_REPORT)
    table.replace(report(("A", MON, 1, 10)))
    table.merge(report(*[("A", MON, 1, 10), ("B", MON, 1, 10)] * 2))
    assert collect_sorted_rows(table.read()) == [("A", MON, 2, 20), ("B", MON, 1, 10)]


def test_postgresql_upsert_on_syntax_compatible_duckdb():
    sql = get_table_sql(
        "postgresql", "report", replace(CUSTOMER_REPORT, remove_at_zero="volume")
    )
    existing = [("A", MON, 1, 10), ("B", MON, 1, None), ("C", MON, 1, 5)]
    staged = [("A", MON, 2, 1)] * 2 + [
        ("B", MON, 1, 1),
        ("C", MON, -1, -5),
        ("D", TUE, 1, 1),
    ]
    with duckdb.connect() as connection:
        connection.execute(sql.create_table()).execute(sql.create_stage("stage"))
        connection.executemany("INSERT INTO report VALUES (?, ?, ?, ?)", existing)
        connection.executemany("INSERT INTO stage VALUES (?, ?, ?, ?)", staged)
        for statement in sql.merge("stage"):
            connection.execute(statement)
        actual = sorted(connection.execute(sql.select()).fetchall())
    assert actual == [("A", MON, 3, 11), ("B", MON, 2, None), ("D", TUE, 1, 1)]


def test_rejects_invalid_table_name_and_unsupported_dialect():
    with pytest.raises(ValueError, match="table name"):
        get_table_sql("postgresql", "report; SELECT 1", CUSTOMER_REPORT)
    with pytest.raises(ValueError, match="unsupported"):
        get_table_sql("other", "report", CUSTOMER_REPORT)


def test_database_is_resolved_from_session_config(spark, database, tmp_path):
    assert isinstance(create_table(spark, "report", CUSTOMER_REPORT), FolderTable)
    with pytest.raises(ValueError, match="jdbc.url"):
        open_table(spark, "db:report", CUSTOMER_REPORT)
    jdbc_conf = {
        "spark.tallyhouse.jdbc.url": database.url,
        "spark.tallyhouse.jdbc.connections": "3",
    }
    with settings(spark, jdbc_conf):
        assert Database.from_session(spark).connections == 3
        assert isinstance(create_table(spark, "report", CUSTOMER_REPORT), JdbcTable)
        assert isinstance(open_table(spark, "db:report", CUSTOMER_REPORT), JdbcTable)
        assert isinstance(
            open_table(spark, str(tmp_path), CUSTOMER_REPORT), FolderTable
        )


def test_publish_batch_is_idempotent_and_atomic(spark, tmp_path, report):
    folder = str(tmp_path / "batches")
    df = report(("A", MON, 1, 10))
    assert (
        collect_sorted_rows(read_batches(spark, folder, CUSTOMER_REPORT.schema)) == []
    )
    df.write.parquet(f"{folder}/_pending-left-by-a-crash")
    assert [publish_batch(df, folder, label) for label in ("x", "x", "y")] == [
        True,
        False,
        True,
    ]
    assert (
        collect_sorted_rows(read_batches(spark, folder, CUSTOMER_REPORT.schema))
        == [("A", MON, 1, 10)] * 2
    )


def test_overwrites_only_day_partitions_present_in_input(tmp_path, report):
    overwrite_day_partitions(
        report(("A", MON, 1, 1), ("A", TUE, 2, 2)), str(tmp_path), "entry_date"
    )
    result_df = overwrite_day_partitions(
        report(("B", TUE, 3, 3)), str(tmp_path), "entry_date"
    )
    assert collect_sorted_rows(result_df) == [("A", MON, 1, 1), ("B", TUE, 3, 3)]
