"""Tests for reports built from each note's exported snapshot row and subsequent CDC events."""

from datetime import date, datetime

import pytest

from tallyhouse.plans import inputs
from tallyhouse.plans.note_history_sql import REPORT_FROM_NOTE_STATE_STREAM
from tallyhouse.reports.customer_report import sum_changes_by_key
from tallyhouse.reports.notes import (
    normalize_note_export,
    compute_note_totals,
    filter_reportable,
)
from tallyhouse.reports.timeline import (
    build_note_timeline,
    get_notes_as_of,
    build_repaired_ledger,
    bucket_unpaid_by_age,
)
from tallyhouse.sources.tables import NOTES_SCHEMA
from tests.helpers import (
    assert_results_equal,
    at,
    run_duckdb_sql,
    make_envelope,
    epoch_ms,
    make_df,
    note,
    collect_sorted_rows,
    topic,
)


@pytest.fixture
def timeline(spark):
    """Build note 1's timeline: an export row, a duplicated update with no before image, a delete."""
    entry_ts = datetime(2024, 3, 1)
    export_rows = [
        {"id_phieugui": 1, "ma_khgui": "A", "ngay_nhap_may": entry_ts, "tong_tien": 50}
    ]
    update = make_envelope(None, note(customer="B"), 1, "u", epoch_ms(hours=1))
    delete = make_envelope(note(customer="B"), None, 2, "d", epoch_ms(hours=2))
    notes_df = normalize_note_export(make_df(spark, export_rows, NOTES_SCHEMA))
    return build_note_timeline(notes_df, topic(spark, delete, update, update))


def test_change_takes_effect_at_commit_time(timeline):
    def get_customers_as_of(**elapsed):
        return [
            row.customer_code
            for row in get_notes_as_of(timeline, at(**elapsed)).collect()
        ]

    assert get_customers_as_of(hours=1, microseconds=-1) == ["A"]
    assert get_customers_as_of(hours=1) == ["B"]
    assert get_customers_as_of(hours=2) == []
    with pytest.raises(ValueError, match="time zone"):
        get_notes_as_of(timeline, datetime(2024, 3, 9))


def test_update_without_before_image_retracts_exported_values(timeline):
    assert collect_sorted_rows(
        build_repaired_ledger(timeline).drop("note_id", "entry_date")
    ) == [
        (1, "after", "B", 1, 100, True),
        (1, "before", "A", -1, -50, True),
        (2, "before", "B", -1, -100, False),
    ]


def test_export_plus_repaired_ledger_equals_current_report(spark, awkward_dir):
    notes_df = inputs.notes(spark, awkward_dir)
    ledger_df = build_repaired_ledger(
        build_note_timeline(notes_df, inputs.read_note_messages(spark, awkward_dir))
    )
    entries_df = ledger_df.select("customer_code", "entry_date", "counter", "revenue")
    totals_df = sum_changes_by_key(
        compute_note_totals(filter_reportable(notes_df)).union(entries_df)
    )
    expected = run_duckdb_sql(awkward_dir, REPORT_FROM_NOTE_STATE_STREAM)
    assert_results_equal(totals_df.where("volume <> 0 OR revenue <> 0"), expected)


def test_age_bucket_upper_bound_is_inclusive(spark):
    rows = [("A", date(2024, 3, day), day, 0) for day in (1, 2, 5, 6, 30)]
    rows += [("A", date(2024, 1, 1), 99, 1), ("B", date(2024, 3, 1), 99, None)]
    notes_df = make_df(
        spark, rows, "customer_code string, entry_date date, amount int, paid int"
    )
    aging_df = bucket_unpaid_by_age(notes_df, date(2024, 3, 9), limits=(3, 7))
    assert aging_df.columns[3:] == ["up_to_3_days", "up_to_7_days", "older"]
    assert collect_sorted_rows(aging_df) == [("A", 5, date(2024, 3, 1), 36, 7, 1)]
