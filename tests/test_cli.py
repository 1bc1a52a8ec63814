"""End-to-end tests for every CLI command."""

import pytest

from tallyhouse.cli import batch, main, streams
from tallyhouse.jobs.text_files import NAME_REPORT
from tallyhouse.plans.note_history_sql import UNPAID_NOTES_STREAM
from tallyhouse.plans.report_streams_sql import REPORT_SNAPSHOT_OVERWRITE_STREAM
from tallyhouse.reports.customer_report import CUSTOMER_REPORT
from tallyhouse.sinks.folder_table import FolderTable
from tallyhouse.sinks.jdbc_table import JdbcTable
from tallyhouse.sources.tables import read_table, table_path
from tests.awkward_tables import statement
from tests.helpers import (
    assert_results_equal,
    run_duckdb_sql,
    collect_sorted_rows,
    settings,
)

# All input lines, both valid and invalid, are synthetic.
FILES = {
    "users": "1,Ann,25\n2,   Bo  ,12\n3,Cy,40,\n,,,\n4,,\n,No Id,\n,,9",
    "products": "1,Kettle,10\n2,  Lamp,3\n3,Mug  ,2,\n4,Unwished,1\n,,,\n5,,",
    "wishes": "1,1\n1,2\n2,2\n2,2\n3,3\n4,1\n1,5\n,,\n1,\n,2\n",
    "names": '1 "Zed"\n2 "Yva"\n3 "Zed"\n4\n',
    "statements": statement("'A', '2024-03-01', 1, 2") + "\nnot a statement",
}
BATCH_USAGE = [
    "query net_revenue_by_day {data} --output {out}",
    "name-report {names} {out}",
    "trending {users} {products} {wishes} --output {out}",
    "load-users {users} {out}",
    "load-products {products} {out}",
    "load-wishes {wishes} {out}",
    "rejected-lines {users} {products} {wishes} {out}",
    "upsert-users {users} {out}",
    "decode-changes {topic} {out}",
    "dead-letters {topic} {out}",
    "ledger {topic} {out}",
    "backfill {topic} {out} --zone Europe/Oslo",
    "note-history {topic} {out}",
    "report-as-of {notes} {topic} 2024-03-10T00:00Z {out}",
    "publish-snapshot {notes} 2024-03-10T00:00Z {out}",
    "compact-topic {topic} {out}",
    "merge-replica {notes} {topic} {out}",
    "merge-backlog {topic} {out} week-1",
    "rebuild-report {notes} {out}",
    "export-statements {other} {out}",
    "compact-statements {statements} {out}",
]
READING_USAGE = ["read-table {out}", "unpaid-notes {out}", "superseded {out}"]
STREAM_USAGE = [
    "report-stream {topic} {out} --net --statement-table report",
    "apply-statements {statements} {out} {other}",
    "end-to-end {topic} {other} {out}",
    "snapshot-stream {topic} {out}",
    "upsert-stream {topic} {out} {other}",
    "ledger-stream {topic} {other} {out}",
    "closed-days {topic} {out} --utc-offset-minutes -300",
    "running-days {topic} {out} {other} --drop --zone Europe/Oslo",
    "dedup-stream {topic} {out}",
    "current-report {topic} {notes} {other} {out}",
    "payment-watch {topic} {other} {out}",
    "trending-stream {users} {products} {wishes} {out}",
    "catalog-stream {topic} {products} {out}",
    "weekly-leaders {wishes} {other} {out}",
    "restock-alerts {wishes} {topic} {out}",
    "name-stream {names} {out} --batch-limit 1",
    "tail {topic} {out}",
]
CATCH_UP_ARGS = " --until-caught-up --checkpoint {checkpoint}"


@pytest.fixture
def command(spark, tmp_path, awkward_dir):
    """Return a CLI runner that replaces ``{name}`` placeholders with input or output paths."""
    paths = {
        name: tmp_path / name
        for name in (*FILES, "topic", "out", "other", "checkpoint")
    }
    for name, text in FILES.items():
        paths[name].mkdir()
        (paths[name] / "part.txt").write_text(text)
    read_table(spark, awkward_dir, "consignment_topic").write.parquet(
        str(paths["topic"])
    )
    paths |= {
        "data": awkward_dir,
        "notes": table_path(awkward_dir, "consignment_notes"),
    }
    return lambda usage: main([arg.format(**paths) for arg in usage.split()])


def test_usage_examples_cover_all_commands():
    usages = [*BATCH_USAGE, *READING_USAGE, *STREAM_USAGE]
    covered_commands = [usage.split()[0].replace("-", "_") for usage in usages]
    assert covered_commands == [
        command.__name__ for command in (*batch.COMMANDS, *streams.COMMANDS)
    ]


@pytest.mark.parametrize(
    "usage",
    BATCH_USAGE + [usage + CATCH_UP_ARGS for usage in STREAM_USAGE],
    ids=lambda u: u.split()[0],
)
def test_command_writes_output(command, tmp_path, usage):
    command(usage)
    assert list((tmp_path / "out").rglob("part-*"))


def test_trending_from_dirty_files(spark, command, tmp_path, capsys):
    command("trending {users} {products} {wishes} --output {out}")
    report = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert report == [(1, "Kettle", 10, 1), (2, "Lamp", 3, 3), (3, "Mug", 2, 1)]
    stdout = capsys.readouterr().out
    for text in ("Valid users", "Unwished", "Valid wishes", "total_wished"):
        assert text in stdout


def test_name_report_writes_to_jdbc_table(spark, command, database):
    with settings(spark, {"spark.tallyhouse.jdbc.url": database.url}):
        command("name-report {names} db:name_report")
    report = JdbcTable(database, "name_report", NAME_REPORT)
    assert collect_sorted_rows(report.read()) == [("Yva", 1), ("Zed", 2)]


def test_apply_statements_consumes_report_stream_output(
    spark, command, tmp_path, awkward_dir
):
    command("report-stream {topic} {other}" + CATCH_UP_ARGS + "/report")
    command(
        "apply-statements {other}/statements {out} {other}" + CATCH_UP_ARGS + "/writer"
    )
    report_table = FolderTable(spark, f"{tmp_path}/out", CUSTOMER_REPORT)
    quarantined = spark.read.parquet(
        f"{tmp_path}/other/set_aside", recursiveFileLookup=True
    )
    quarantined_totals = quarantined.groupBy("customer_code", "entry_date").sum()
    report_table.merge(quarantined_totals.toDF(*CUSTOMER_REPORT.columns))
    assert collect_sorted_rows(report_table.read()) == collect_sorted_rows(
        run_duckdb_sql(awkward_dir, REPORT_SNAPSHOT_OVERWRITE_STREAM)
    )


def test_read_table_reads_only_latest_snapshot(command, tmp_path, capsys):
    for _ in range(2):
        command("name-report {names} {out}")
    capsys.readouterr()
    command("read-table {out}")
    assert capsys.readouterr().out.count("Zed") == 1
    command("superseded {out}")
    old_snapshot, _ = sorted((tmp_path / "out").glob("*.snapshot.*"))
    assert capsys.readouterr().out.split() == [str(old_snapshot)]


def test_unpaid_notes_reads_payment_watch_output(spark, command, tmp_path, awkward_dir):
    command("payment-watch {topic} {other}/events {other}/status" + CATCH_UP_ARGS)
    command("unpaid-notes {other}/status --output {out}")
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        run_duckdb_sql(awkward_dir, UNPAID_NOTES_STREAM),
    )


def test_lists_queries_and_rejects_unknown_query(command, capsys):
    command("list")
    assert "product_trending_report" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        command("query nothing {data}")
