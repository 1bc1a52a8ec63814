"""Tests for streaming query restarts, crash recovery and late data handling."""

import logging
import os
import random
import re
import time
from collections import Counter
from datetime import date, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.delimited import parse_valid_records
from tallyhouse.plans.report_streams import daily_report_late_drop_stream
from tallyhouse.reports import settlement
from tallyhouse.reports.customer_report import CUSTOMER_REPORT, DAILY_REPORT
from tallyhouse.reports.deliveries import PRODUCT, USER
from tallyhouse.reports.notes import normalize_note_export
from tallyhouse.reports.replica import NOTE_STATES
from tallyhouse.sinks.files import publish_batch, read_batches
from tallyhouse.sources.tables import (
    LINES_SCHEMA,
    NOTES_SCHEMA,
    TOPIC_SCHEMA,
    read_archive_stream,
)
from tallyhouse.sources.text import read_lines_stream, read_lines
from tallyhouse.streaming import booking, counts, daily, notes
from tallyhouse.streaming.catalog import CATALOG_LAYOUT, start_catalog
from tallyhouse.streaming.restocks import RESTOCK_ALERTS_LAYOUT, start_restock_alerts
from tallyhouse.streaming.runs import Run, await_all
from tallyhouse.streaming.statements import start_statement_writer
from tallyhouse.streaming.tail import start_tail
from tests.awkward_tables import statement
from tests.helpers import (
    START_TIME,
    make_arrow_table,
    at,
    make_envelope,
    epoch_ms,
    make_df,
    lines,
    make_message,
    note,
    collect_sorted_rows,
)

ENTRY_DATE = date(2024, 3, 1)
DAY_0, DAY_1 = at().date(), at(days=1).date()
INSERT = make_envelope(after=note())


class FileStreamSource:
    """A streaming source backed by files the test writes, read one file per micro-batch."""

    def __init__(self, spark, folder, schema=TOPIC_SCHEMA):
        folder.mkdir()
        self.stream = read_archive_stream(spark, str(folder), schema, files_per_batch=1)
        self._folder = folder
        self._schema = schema
        self._numbers = count()

    def add(self, *rows):
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(list(rows), self._schema), path)

    def send(self, *values, sent=START_TIME):
        self.add(*(make_message(value, next(self._numbers), sent) for value in values))


class CrashingTable:
    """A keyed table wrapper whose given write method raises just before or after committing."""

    def __init__(self, table, method="merge", after_commit=True):
        self._table = table
        self._method = method
        self._after_commit = after_commit

    def __getattr__(self, name):
        def crash(*args):
            if self._after_commit:
                getattr(self._table, name)(*args)
            raise RuntimeError("made-up crash")

        return crash if name == self._method else getattr(self._table, name)


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "feed")


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), until_caught_up=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def expect_crash(query):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        await_all(query)


@pytest.mark.parametrize("after_commit", [False, True])
def test_direct_upsert_is_exactly_once_after_crash(
    spark, feed, run, output, keyed_table, after_commit
):
    report = keyed_table(CUSTOMER_REPORT)
    feed.send(INSERT, None)
    crashing_table = CrashingTable(report, after_commit=after_commit)
    expect_crash(booking.start_direct_upsert(feed.stream, crashing_table, output, run))
    feed.send(make_envelope(note(), note(amount=160)))
    await_all(booking.start_direct_upsert(feed.stream, report, output, run))
    assert collect_sorted_rows(report.read()) == [("A", ENTRY_DATE, 1, 150)]
    assert collect_sorted_rows(read_batches(spark, output, "reason string")) == [
        ("tombstone",)
    ]


def test_new_checkpoint_uses_new_batch_labels(feed, run, output, folder_table):
    report = folder_table(CUSTOMER_REPORT)
    feed.send(INSERT)
    for name in ("first", "second"):
        await_all(
            booking.start_direct_upsert(feed.stream, report, output, run.stage(name))
        )
    assert collect_sorted_rows(report.read()) == [("A", ENTRY_DATE, 2, 200)]


def test_replaying_statements_rebuilds_report(
    spark, feed, run, output, keyed_table, capsys
):
    daily_report = keyed_table(DAILY_REPORT)
    report = keyed_table(CUSTOMER_REPORT)
    # Synthetic codes: a SQL injection attempt, and a newline that a one-line statement can't hold.
    feed.send(
        INSERT,
        *(make_envelope(after=note(customer=code)) for code in ("O'B'); --", "a\nb")),
    )
    expect_crash(
        booking.start_statement_report(
            feed.stream, CrashingTable(daily_report), output, run
        )
    )
    feed.send(INSERT, sent=at(days=1))
    await_all(booking.start_statement_report(feed.stream, daily_report, output, run))
    assert "O'B'); --" in capsys.readouterr().out

    statements = read_lines_stream(spark, f"{output}/statements")
    await_all(start_statement_writer(statements, report, output, run.stage("writer")))
    assert collect_sorted_rows(report.read()) == [
        ("A", ENTRY_DATE, 2, 200),
        ("O'B'); --", ENTRY_DATE, 1, 100),
    ]
    quarantined_df = read_batches(spark, f"{output}/set_aside", "customer_code string")
    assert collect_sorted_rows(quarantined_df) == [("a\nb",)]
    assert [row[3] for row in collect_sorted_rows(daily_report.read())] == [1] * 4


def test_statement_writer_applies_duplicate_lines_but_skips_committed_batches(
    spark, tmp_path, run, output, keyed_table
):
    report = keyed_table(CUSTOMER_REPORT)
    folder = tmp_path / "statements"
    valid_sql = statement("'A', '2024-03-01', 1, 2.5")
    # A synthetic SQL injection attempt.
    invalid_sql = statement("'A', '2024-03-01', 1, 1", "; DELETE FROM test")
    folder.mkdir()
    (folder / "1.txt").write_text(f"{valid_sql}\n{invalid_sql}\r\n{valid_sql}")
    stream = read_lines_stream(spark, str(folder))
    expect_crash(start_statement_writer(stream, CrashingTable(report), output, run))
    (folder / "2.txt").write_text(valid_sql)
    await_all(start_statement_writer(stream, report, output, run))
    assert collect_sorted_rows(report.read()) == [("A", ENTRY_DATE, 3, 7.5)]
    assert collect_sorted_rows(
        read_batches(spark, f"{output}/rejected", "line_text string")
    ) == [(invalid_sql,)]
    assert read_lines(spark, f"{output}/echo").count() == 4


def test_chained_streams_fail_together_and_resume(
    spark, feed, run, output, keyed_table
):
    report = keyed_table(CUSTOMER_REPORT)
    feed.send(INSERT)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        booking.run_chained(
            feed.stream, output, CrashingTable(report), Run(run.checkpoint)
        )
    assert spark.streams.active == []
    feed.send(INSERT)
    booking.run_chained(feed.stream, output, report, run)
    assert collect_sorted_rows(report.read()) == [("A", ENTRY_DATE, 2, 200)]


def test_snapshots_preserve_totals_when_committed_batch_is_retried(
    feed, run, keyed_table
):
    report = keyed_table(CUSTOMER_REPORT)
    feed.send(INSERT, make_envelope(before=note(customer="B")))
    expect_crash(
        booking.start_snapshots(feed.stream, CrashingTable(report, "replace"), run)
    )
    feed.send(INSERT)
    await_all(booking.start_snapshots(feed.stream, report, run))
    assert collect_sorted_rows(report.read()) == [
        ("A", ENTRY_DATE, 2, 200),
        ("B", ENTRY_DATE, -1, -100),
    ]


def test_fan_out_retry_after_partial_write_produces_no_duplicates(
    spark, feed, run, output, folder_table
):
    totals = folder_table(booking.DAILY_TOTALS_LAYOUT)
    feed.send(INSERT, make_envelope(note(), note(amount=210)), b"junk")
    crashing_table = CrashingTable(totals, after_commit=False)
    expect_crash(booking.start_ledger_fan_out(feed.stream, output, crashing_table, run))
    query = booking.start_ledger_fan_out(feed.stream, output, totals, run)
    await_all(query)
    assert collect_sorted_rows(booking.summarize_fan_out(spark, output, totals)) == [
        (DAY_0, 1, 3, 1, 200)
    ]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_daily_window_is_emitted_once_after_five_minute_watermark_delay(
    spark, feed, run, output
):
    def send_and_collect(*values, sent):
        feed.send(*values, sent=sent)
        query = daily.start_closed_days(feed.stream, output, run)
        await_all(query)
        num_state_rows = query.lastProgress.stateOperators[0].numRowsTotal
        return (
            collect_sorted_rows(spark.read.schema(DAILY_REPORT.schema).parquet(output)),
            num_state_rows,
        )

    assert send_and_collect(INSERT, sent=at()) == ([], 1)
    assert send_and_collect(INSERT, sent=at(days=1, minutes=5, microseconds=-1)) == (
        [],
        2,
    )
    assert send_and_collect(b"junk", sent=at(days=9)) == ([], 2)
    finalized_rows = [(DAY_0, "A", ENTRY_DATE, 1, 100)]
    assert send_and_collect(INSERT, sent=at(days=1, minutes=5)) == (finalized_rows, 1)
    assert send_and_collect(INSERT, sent=at(hours=1)) == (finalized_rows, 1)


@pytest.mark.parametrize("correct", [False, True])
@pytest.mark.parametrize(
    ("zone", "midnight"), [("UTC", at(days=1)), ("+07:00", at(hours=17))]
)
def test_daily_window_closes_five_minutes_after_midnight_despite_crash(
    spark, feed, run, output, folder_table, zone, midnight, correct
):
    report = folder_table(DAILY_REPORT)

    def start_query(table):
        options = {"correct": correct, "zone": zone}
        return daily.start_late_tracking(feed.stream, table, output, run, **options)

    def make_messages(*specs):
        return (
            make_message(INSERT, offset, midnight + timedelta(seconds=s), p)
            for p, offset, s in specs
        )

    feed.add(
        *make_messages((0, 1, 0), (0, 2, 299), (0, 3, -1), (0, 4, 300), (0, 5, -1))
    )
    expect_crash(start_query(CrashingTable(report, after_commit=correct)))
    feed.add(*make_messages((0, 6, -1), (1, 7, -1)))
    await_all(start_query(report))
    expected_volume = 4 if correct else 2
    assert collect_sorted_rows(daily.with_late_messages(spark, report, output)) == [
        (DAY_0, "A", ENTRY_DATE, expected_volume, 100 * expected_volume, 2),
        (DAY_1, "A", ENTRY_DATE, 3, 300, 0),
    ]


@pytest.mark.parametrize("files", [1, 200])
def test_dropped_late_messages_match_offset_order_replay(spark, tmp_path, files):
    rng, rows = random.Random(3), []
    volumes = Counter()
    dropped = Counter()
    max_event_times = {}
    for offset in range(1_000):
        partition = rng.randrange(3)
        is_malformed = rng.random() < 0.1
        sent = at(minutes=10 * offset - rng.choice([0, 0, 0, 7, 60, 3_000]))
        rows.append(
            make_message(b"junk" if is_malformed else INSERT, offset, sent, partition)
        )
        max_event_times[partition] = max(max_event_times.get(partition, sent), sent)
        is_late = (
            max_event_times[partition] - timedelta(minutes=5)
        ).date() > sent.date()
        if not is_malformed:
            volumes[sent.date()] += not is_late
            dropped[sent.date()] += is_late
    archive = FileStreamSource(spark, tmp_path / "consignment_topic.parquet")
    for file_index in range(files):
        archive.add(*rows[file_index::files])
    assert dropped.total() > 100
    assert collect_sorted_rows(daily_report_late_drop_stream(spark, str(tmp_path))) == [
        (day, "A", ENTRY_DATE, n, 100 * n, dropped[day])
        for day, n in sorted(volumes.items())
    ]


def test_month_old_file_is_processed_exactly_once(
    spark, tmp_path, feed, run, folder_table
):
    users_df = parse_valid_records(lines(spark, "1,Ann,30"), USER)
    products_df = parse_valid_records(lines(spark, "7,Lamp,1"), PRODUCT)
    statement_report = folder_table(CUSTOMER_REPORT)
    upsert_report = folder_table(CUSTOMER_REPORT)
    name_counts = folder_table(counts.NAME_COUNTS_LAYOUT)
    trending = folder_table(counts.TRENDING_COUNTS_LAYOUT)
    daily_wishes = folder_table(counts.DAILY_WISHES_LAYOUT)
    top_products = folder_table(counts.WEEKLY_TOP_PRODUCTS_LAYOUT)
    folder = tmp_path / "text"
    output = str(tmp_path / "output")
    folder.mkdir()
    text_stream = read_lines_stream(spark, str(folder))
    for age_days in (0, 30):
        existing_files = {*folder.iterdir(), *(tmp_path / "feed").iterdir()}
        content = ["1,7", '1 "Zed"', statement("'A', '2024-03-01', 1, 100")]
        (folder / f"{age_days}.txt").write_text("\n".join(content))
        feed.send(INSERT)
        for file in {
            *folder.iterdir(),
            *(tmp_path / "feed").iterdir(),
        } - existing_files:
            os.utime(file, (time.time() - age_days * 86_400,) * 2)
        await_all(
            start_statement_writer(
                text_stream, statement_report, output, run.stage("writer")
            ),
            booking.start_direct_upsert(
                feed.stream, upsert_report, output, run.stage("topic")
            ),
            counts.start_name_counts(text_stream, name_counts, run.stage("names")),
            counts.start_trending_counts(
                text_stream, users_df, products_df, trending, run.stage("trending")
            ),
            counts.start_weekly_leaders(
                text_stream, daily_wishes, top_products, run.stage("weekly")
            ),
        )
    assert (
        collect_sorted_rows(statement_report.read())
        == collect_sorted_rows(upsert_report.read())
        == [("A", ENTRY_DATE, 2, 200)]
    )
    assert collect_sorted_rows(
        name_counts.read().select("hero_name", "total_number")
    ) == [("Zed", 2)]
    assert collect_sorted_rows(trending.read()) == [(7, 2)]
    assert (
        collect_sorted_rows(top_products.read().drop("window_start"))
        == [(1, 7, 1)] * 14
    )


def test_alerts_are_inserted_updated_and_retracted(
    spark, tmp_path, feed, run, folder_table
):
    alerts = folder_table(RESTOCK_ALERTS_LAYOUT)
    wishes = FileStreamSource(spark, tmp_path / "wishes", LINES_SCHEMA)

    def make_stock_change(lsn, quantity, hours):
        product = {"id": 7, "quantity": quantity}
        return make_envelope(after=product, lsn=lsn, committed_ms=epoch_ms(hours=hours))

    def send_and_collect(*changes):
        feed.send(*changes)
        await_all(start_restock_alerts(wishes.stream, feed.stream, alerts, run))
        return collect_sorted_rows(
            alerts.read().select("user_id", "restock_lsn", "quantity", "wishes")
        )

    wishes.add(
        ("a", at(hours=2), "1,7"), ("a", at(hours=2), "1,7"), ("a", at(hours=-1), "2,7")
    )
    expect_crash(
        start_restock_alerts(wishes.stream, feed.stream, CrashingTable(alerts), run)
    )
    assert send_and_collect(
        make_stock_change(10, 0, hours=0), make_stock_change(50, 9, hours=9)
    ) == [(1, 50, 9, 2)]
    assert send_and_collect(make_stock_change(40, 3, hours=5)) == [(1, 40, 3, 2)]
    assert send_and_collect(make_stock_change(20, 1, hours=2)) == []


def test_deduplication_keeps_first_record_after_crash(
    spark, feed, run, output, monkeypatch
):
    def make_insert(lsn, customer):
        return make_envelope(after=note(customer=customer), lsn=lsn)

    def publish_and_crash(*args):
        publish_batch(*args)
        raise RuntimeError("made-up crash")

    feed.add(
        make_message(make_insert(1, "second"), 5, at(seconds=1)),
        make_message(make_insert(1, "first"), 6, at()),
    )
    with monkeypatch.context() as patch:
        patch.setattr(notes, "publish_batch", publish_and_crash)
        expect_crash(notes.start_deduplication(feed.stream, output, run))
    feed.send(
        make_insert(1, "third"),
        make_insert(2, "new"),
        make_insert(None, "unplaced"),
        sent=at(days=400),
    )
    await_all(notes.start_deduplication(feed.stream, output, run))
    deduplicated_df = read_batches(spark, output, "lsn bigint, customer_code string")
    assert collect_sorted_rows(deduplicated_df) == [(1, "first"), (2, "new")]


@pytest.mark.parametrize("crash_in", ["report", "states"])
def test_current_report_ignores_stale_changes(spark, feed, run, folder_table, crash_in):
    entry_ts = at(days=-8).replace(tzinfo=None)
    export_rows = [
        {"id_phieugui": 1, "ma_khgui": "Old", "ngay_nhap_may": entry_ts, "tong_tien": 5}
    ]
    export_df = normalize_note_export(make_df(spark, export_rows, NOTES_SCHEMA))
    tables = {
        "states": folder_table(NOTE_STATES),
        "report": folder_table(notes.CURRENT_REPORT),
    }

    def start_query(**overrides):
        return notes.start_current_report(
            feed.stream, export_df, run=run, **(tables | overrides)
        )

    deletion = make_envelope(before=note(1), lsn=9)
    duplicate = make_envelope(after=note(2, "Copy"), lsn=4)
    feed.send(deletion, duplicate, sent=at(days=1))
    expect_crash(start_query(**{crash_in: CrashingTable(tables[crash_in])}))
    feed.send(
        make_envelope(after=note(1, "Stale"), lsn=8),
        make_envelope(after=note(2, "First"), lsn=4),
    )
    await_all(start_query())
    assert collect_sorted_rows(tables["report"].read()) == [
        ("First", ENTRY_DATE, 1, 100)
    ]


def test_late_change_updates_payment_outcome(feed, run, folder_table):
    events, status = map(
        folder_table, (settlement.PAYMENT_EVENTS, settlement.PAYMENT_STATUS)
    )
    unpaid = note(da_thanh_toan=0)
    paid = note(da_thanh_toan=1)

    def send_and_collect(before, after, lsn, **elapsed):
        feed.send(make_envelope(before, after, lsn, committed_ms=epoch_ms(**elapsed)))
        await_all(notes.start_payment_watch(feed.stream, events, status, run))
        return [
            row.outcome
            for row in settlement.classify_unpaid_notes(status.read()).collect()
        ]

    assert send_and_collect(None, unpaid, 10) == ["pending"]
    assert send_and_collect(None, note(2), 50, hours=72) == ["pending"]
    assert send_and_collect(unpaid, paid, 60, hours=72, milliseconds=1) == ["overdue"]
    assert send_and_collect(unpaid, None, 30, hours=72) == ["cancelled"]
    assert send_and_collect(unpaid, paid, 20, hours=1) == ["paid"]
    assert send_and_collect(unpaid, unpaid, 5) == []


def test_trending_counts_read_only_new_files_after_restart(
    spark, tmp_path, run, keyed_table
):
    table = keyed_table(counts.TRENDING_COUNTS_LAYOUT)
    folder = tmp_path / "wishes"
    users_df = parse_valid_records(
        lines(spark, "1,Ann,30", "1,Ann,31", "2,Bo,40"), USER
    )
    products_df = parse_valid_records(lines(spark, "7,Lamp,1", "8,Mug,1"), PRODUCT)
    folder.mkdir()
    for name, text in {"a.csv": "1,7\n2,7\n3,7\n2,9", "b.csv": "2,7\n2,8\nx"}.items():
        (folder / name).write_text(text)
        wishes = read_lines_stream(spark, str(folder))
        await_all(
            counts.start_trending_counts(wishes, users_df, products_df, table, run)
        )
    assert collect_sorted_rows(table.read()) == [(7, 4), (8, 1)]


def test_name_counts_recover_after_crash(spark, tmp_path, run, keyed_table):
    table = keyed_table(counts.NAME_COUNTS_LAYOUT)
    source = FileStreamSource(spark, tmp_path / "names", LINES_SCHEMA)
    source.add(("a", at(days=2), '1 "Zed"'), ("a", at(days=2), '2 "Yva"'))
    expect_crash(counts.start_name_counts(source.stream, CrashingTable(table), run))
    source.add(("b", at(), '3 "Zed"'))
    await_all(counts.start_name_counts(source.stream, table, run))
    min_ts, max_ts = (at(days=days).replace(tzinfo=None) for days in (0, 2))
    assert collect_sorted_rows(table.read()) == [
        ("Yva", 1, max_ts, max_ts),
        ("Zed", 2, min_ts, max_ts),
    ]


def test_late_wishes_rerank_only_affected_windows(spark, tmp_path, run, folder_table):
    daily_wishes = folder_table(counts.DAILY_WISHES_LAYOUT)
    top_products = folder_table(counts.WEEKLY_TOP_PRODUCTS_LAYOUT)
    source = FileStreamSource(spark, tmp_path / "wishes", LINES_SCHEMA)
    source.add(("a", at(days=6), "1,7"))
    expect_crash(
        counts.start_weekly_leaders(
            source.stream, CrashingTable(daily_wishes), top_products, run
        )
    )
    source.add(("b", at(), "1,8"), ("b", at(), "2,8"))
    await_all(
        counts.start_weekly_leaders(source.stream, daily_wishes, top_products, run)
    )
    top_ranked = collect_sorted_rows(
        top_products.read().where("place = 1").select("window_start", "product_id")
    )
    assert top_ranked == [
        (at(days=day).date(), 8 if day <= 0 else 7) for day in range(-6, 7)
    ]
    assert collect_sorted_rows(top_products.read().where("place = 2")) == [
        (DAY_0, 2, 7, 1)
    ]


def test_catalog_keeps_latest_change_after_crash(spark, feed, run, keyed_table):
    table = keyed_table(CATALOG_LAYOUT)
    products_df = parse_valid_records(lines(spark, "1,Mug,2", "2,Pot,4"), PRODUCT)
    mug = {"id": 1, "name": "Mug", "quantity": 9}
    feed.send(make_envelope(before=mug, lsn=8))
    expect_crash(start_catalog(feed.stream, products_df, CrashingTable(table), run))
    feed.send(make_envelope(after=mug, lsn=7), make_envelope(after={"id": 3}, lsn=9))
    await_all(start_catalog(feed.stream, products_df, table, run))
    assert collect_sorted_rows(table.read()) == [
        (1, None, None, False),
        (2, "Pot", 4, True),
        (3, None, None, True),
    ]


def test_each_batch_is_logged_once(feed, run, output, caplog):
    feed.send(INSERT, INSERT)
    feed.send(INSERT)
    with caplog.at_level(logging.INFO, "tallyhouse"):
        await_all(start_tail(feed.stream, output, run))
    assert sorted(re.findall(r" rows=(\d+)", caplog.text)) == ["1", "2"]


def test_tail_outputs_each_message_once(spark, feed, run, output, capsys):
    for values in ([None, *[b""] * 30], [b"caf\xc3\xa9 \xff"]):
        feed.send(*values)
        await_all(start_tail(feed.stream, output, run))
    expected = [(None,), *[("",)] * 30, ("caf\xe9 \N{REPLACEMENT CHARACTER}",)]
    assert (
        collect_sorted_rows(read_batches(spark, output, "value_text string"))
        == expected
    )
    assert "caf\xe9" in capsys.readouterr().out
