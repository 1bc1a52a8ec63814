"""Test rerun behavior and idempotency of batch jobs."""

from datetime import date
from decimal import Decimal

from tallyhouse.jobs import change_feed, report_upkeep, text_files
from tallyhouse.plans import inputs
from tallyhouse.reports.customer_report import CUSTOMER_REPORT
from tallyhouse.reports.deliveries import USER
from tallyhouse.reports.replica import NOTE_STATES
from tallyhouse.sources.tables import MESSAGE_COLUMNS, read_table
from tallyhouse.sources.text import read_lines
from tests.helpers import (
    at,
    make_envelope,
    make_df,
    lines,
    note,
    collect_sorted_rows,
    topic,
)

ENTRY_DATE = date(2024, 3, 1)


def test_name_report_overwrites_table(spark, keyed_table, capsys):
    report_table = keyed_table(text_files.NAME_REPORT)
    text_files.report_names(lines(spark, '1 "Gone"'), report_table)
    assert (
        text_files.report_names(
            lines(spark, '1 "Zed"', '2 "Zed"', '3 "zed"', "4"), report_table
        )
        == 2
    )
    assert collect_sorted_rows(report_table.read()) == [("Zed", 2), ("zed", 1)]
    assert "Distinct names: 2" in capsys.readouterr().out


def test_reload_overwrites_valid_and_rejected_outputs(spark, tmp_path):
    text_files.load_records(lines(spark, "1,Old,1", "old"), USER, str(tmp_path))
    valid_df = text_files.load_records(
        lines(spark, "2,Ann,30", " bad, "), USER, str(tmp_path)
    )
    assert collect_sorted_rows(valid_df) == [(2, "Ann", 30)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected").select("line_text")
    ) == [(" bad, ",)]


def test_reloading_corrected_partition_clears_its_rejected_lines(spark, tmp_path):
    two_days_df = lines(spark, "1,1", "bad").union(lines(spark, "2,2", "2;3", day=1))
    text_files.load_wishes(two_days_df, str(tmp_path))
    valid_df = text_files.load_wishes(lines(spark, "2,2", "2,3", day=1), str(tmp_path))
    first_day = at().date()
    second_day = at(days=1).date()
    assert collect_sorted_rows(valid_df) == [
        (first_day, 1, 1),
        (second_day, 2, 2),
        (second_day, 2, 3),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "wish_day", "line_text"
    )
    assert collect_sorted_rows(rejected_df) == [(first_day, "bad")]


def test_user_upsert_is_idempotent_and_order_independent(spark, keyed_table):
    users_table = keyed_table(text_files.USERS)
    newer_df = lines(spark, "1,New,31", "2,,0", day=7)
    older_df = lines(spark, "1,Old,30", "2,Bo,9")
    for batch_df in (newer_df, older_df, newer_df):
        text_files.upsert_users(batch_df, users_table)
    older_ts, newer_ts = (at(days=days).replace(tzinfo=None) for days in (0, 7))
    assert collect_sorted_rows(users_table.read()) == [
        (1, "New", 31, older_ts, newer_ts),
        (2, "Bo", 9, older_ts, older_ts),
    ]


def test_backlog_merge_is_idempotent(spark, keyed_table):
    report_table = keyed_table(CUSTOMER_REPORT)
    existing_rows = [("A", ENTRY_DATE, 1, None), ("K", ENTRY_DATE, 1, 1)]
    report_table.replace(make_df(spark, existing_rows, CUSTOMER_REPORT.schema))
    backlog_df = topic(spark, make_envelope(note(), note(customer="B")))
    merged_rows = collect_sorted_rows(
        report_upkeep.merge_backlog(backlog_df, report_table, "week-9")
    )
    assert merged_rows == [
        ("A", ENTRY_DATE, 0, None, "updated"),
        ("B", ENTRY_DATE, 1, 100, "inserted"),
        ("K", ENTRY_DATE, 1, 1, "kept"),
    ]
    rerun_rows = collect_sorted_rows(
        report_upkeep.merge_backlog(backlog_df, report_table, "week-9")
    )
    assert rerun_rows == [(*row[:-1], "kept") for row in merged_rows]


def test_incremental_replica_merge_matches_single_batch(
    spark, awkward_dir, folder_table
):
    notes_df = inputs.notes(spark, awkward_dir)
    messages_df = inputs.read_note_messages(spark, awkward_dir)
    single_batch_df = change_feed.merge_replica(
        notes_df, messages_df, folder_table(NOTE_STATES)
    )
    state_table = folder_table(NOTE_STATES)
    for partition in (2, 0, 1, 2):
        batch_df = messages_df.where(messages_df["msg_partition"] == partition)
        incremental_df = change_feed.merge_replica(notes_df, batch_df, state_table)
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(single_batch_df)


def test_report_round_trips_through_exported_statements(spark, awkward_dir, tmp_path):
    report_df = inputs.read_stored_report(spark, awkward_dir)
    overflow_df = make_df(
        spark, [("Z", ENTRY_DATE, 2**31, Decimal(1))], CUSTOMER_REPORT.schema
    )
    report_upkeep.export_statements(report_df.union(overflow_df), f"{tmp_path}/export")
    statements_df = read_lines(spark, f"{tmp_path}/export/statements")
    compacted_df = report_upkeep.compact_statements(
        statements_df, f"{tmp_path}/compacted"
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/export/set_aside")
    restored_df = compacted_df.select(*report_df.columns).union(rejected_df)
    assert collect_sorted_rows(restored_df) == collect_sorted_rows(
        report_df.union(overflow_df)
    )


def test_topic_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "product_topic")
    compacted_df = change_feed.compact_topic(messages_df, f"{tmp_path}/1").select(
        *MESSAGE_COLUMNS
    )
    recompacted_df = change_feed.compact_topic(compacted_df, f"{tmp_path}/2").select(
        *MESSAGE_COLUMNS
    )
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(recompacted_df)
    assert compacted_df.exceptAll(messages_df).isEmpty()


def test_ledger_rewrite_creates_no_duplicates(spark, tmp_path):
    messages_df = topic(spark, make_envelope(note(), note()))
    for _ in range(2):
        ledger_df = change_feed.write_ledger(messages_df, str(tmp_path))
    entries = collect_sorted_rows(ledger_df.select("image", "counter", "amount"))
    assert entries == [("after", 1, 110), ("before", -1, -110)]
