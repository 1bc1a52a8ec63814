"""Test named queries on small datasets with hand-computed results. Malformed rows are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.catalogue import get_queries_by_name
from tallyhouse.reports.changes import decode_changes
from tallyhouse.reports.ledger import NET, totals
from tests import awkward_tables
from tests.helpers import (
    at,
    encoded,
    make_envelope,
    epoch_ms,
    make_message,
    note,
    collect_sorted_rows,
    topic,
)

SATURDAY = at().date()
SUNDAY = at(days=1).date()
ENTERED = date(2024, 3, 1)


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a named query on the given tables; all others are empty."""

    def run_query(query_name, **tables):
        return collect_sorted_rows(
            get_queries_by_name()[query_name](
                spark, awkward_tables.write(tmp_path, tables)
            )
        )

    return run_query


def file(*lines, day=0):
    return [(f"day-{day}", at(days=day), line) for line in lines]


def feed(*values):
    """Build messages with sequential offsets from values or (value, send timestamp) pairs."""
    timestamped_values = (
        value if isinstance(value, tuple) else (value, at()) for value in values
    )
    return [
        make_message(value, offset, sent_at)
        for offset, (value, sent_at) in enumerate(timestamped_values)
    ]


def stock(product_id, lsn, quantity, hours=0, deleted=False):
    row = {"id": product_id, "name": "Fed", "quantity": quantity}
    images = (row, None) if deleted else (None, row)
    return make_envelope(
        *images, lsn, committed_ms=None if hours is None else epoch_ms(hours=hours)
    )


def exported(
    note_id, customer="A", amount=110, vat=10, entered=datetime(2024, 3, 1), **fields
):
    row = {"id_phieugui": note_id, "ma_khgui": customer, "ngay_nhap_may": entered}
    return row | {"tong_tien": amount, "tong_vat": vat, **fields}


def make_naive_timestamp(**elapsed):
    return at(**elapsed).replace(tzinfo=None)


def test_distinct_name_count(result_of):
    lines = file('1 "Zed"', '1 "Zed"', '2 "zed', '3 "" "Yva"', "4 Yva", "")
    assert result_of("distinct_name_count", name_lines=lines) == [(2, 3, 3)]


def test_name_spelling_variants(result_of):
    spellings = [
        "ZO\xcb  X",
        "zoe\u0308\tx ",
        "zoe\u0308\tx ",
        "bo",
        "Bo",
        "Alone",
        " ",
        "  ",
    ]
    lines = file(*(f'1 "{name}"' for name in spellings))
    assert result_of("name_spelling_variants", name_lines=lines) == [
        ("bo", 2, 2, "Bo"),
        ("zo\xeb x", 2, 3, "zoe\u0308\tx "),
    ]


def test_csv_file_quality(result_of):
    users = file("1,Ann,30", " +01 ,Ann,030,extra", "1,ann,30", "", "id,name,age")
    assert result_of(
        "csv_file_quality", user_lines=users, wish_lines=file("0,1", day=1)
    ) == [
        ("users", "day-0", 5, 3, 2, 1),
        ("wishes", "day-1", 1, 0, 1, 0),
    ]


INPUT_FILES = {
    "user_lines": file("1,Ann,19", "2,Bo,120", "3,Cy,0", "4,Di,29")
    + file("1,Ann,20", day=1),
    "product_lines": file("7,Lamp,9", "8,Mug,1", "8,Mug,1", "9,,1")
    + file("7,Lamp,2", day=1),
    "wish_lines": file("1,7", "1,7", "2,7", "4,7", "4,8", "3,7", "1,9", "1,09", "5,6"),
}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("product_trending_report", [(7, "Lamp", 9, 12), (8, "Mug", 1, 2)]),
        ("orphan_wishes", [(1, 9, "product", 2), (3, 7, "user", 1), (5, 6, "both", 1)]),
        (
            "duplicate_id_audit",
            [("products", 7, 2, 2, 5), ("products", 8, 2, 1, 1), ("users", 1, 2, 2, 4)],
        ),
        ("product_demand_over_stock", [(7, 2, 3, 1)]),
        ("trending_by_age_band", [(20, 1, 7, 3), (20, 2, 8, 1), (120, 1, 7, 1)]),
    ],
)
def test_reports_with_duplicate_and_rejected_ids(result_of, name, expected):
    assert result_of(name, **INPUT_FILES) == expected


def test_trending_with_padded_lines_and_duplicate_wishes(result_of):
    users = [f"{n},  User {n} ,{20 + n}" for n in range(1, 11)] + [
        ",,",
        "11,,",
        ",No Id,",
        ",,5",
    ]
    products = [
        "1,Desk,10",
        "2,Fan,3",
        "3,Rug,10",
        "4,  Vase,12",
        "5,Clock   ,2,",
        "6,,",
        ",,,",
    ]
    users_by_product = {
        1: [1, 2, 3, 4, 5],
        2: [1, 2, 6, 6, 7, 8],
        3: [8, 9, 10],
        4: [1, 3, 5, 7, 9],
    }
    users_by_product |= {5: [2, 4, 4, 6, 10], 6: [1]}
    wishes = [
        f"{user_id},{product_id}"
        for product_id, user_ids in users_by_product.items()
        for user_id in user_ids
    ]
    tables = {
        "user_lines": users,
        "product_lines": products,
        "wish_lines": [*wishes, "1,", ",2"],
    }
    assert result_of(
        "product_trending_report", **{k: file(*v) for k, v in tables.items()}
    ) == [
        (1, "Desk", 10, 5),
        (2, "Fan", 3, 6),
        (3, "Rug", 10, 3),
        (4, "Vase", 12, 5),
        (5, "Clock", 2, 5),
    ]


def test_trending_week_over_week(result_of):
    wishes = file("1,7", "1,7", "1,8", day=1) + file("2,7", day=2) + file("x,7", day=30)
    first_week = date(2024, 3, 4)
    second_week = date(2024, 3, 11)
    assert result_of("trending_week_over_week", wish_lines=wishes) == [
        (7, first_week, 2, 0, 2),
        (7, second_week, 1, 2, -1),
        (8, first_week, 1, 0, 1),
        (8, second_week, 0, 1, -1),
    ]


def test_trending_with_live_catalog(result_of):
    delete_event = stock(8, 5, 1, deleted=True)
    changes = feed(delete_event, stock(8, 4, 3), stock(9, 1, None), stock(7, None, 0))
    actual = result_of(
        "trending_with_live_catalog", product_topic=changes, **INPUT_FILES
    )
    assert actual == [(7, "Lamp", 2, 4), (9, "Fed", None, 2)]


STOCK_HISTORY = feed(
    stock(7, 1, 5, hours=0),
    stock(7, 2, 0, hours=24),
    stock(7, 3, -1, hours=30),
    stock(7, 4, 9, hours=None),
    stock(7, 5, 9, hours=72, deleted=True),
    stock(7, 6, 0, hours=200),
)


def test_wishes_while_sold_out(result_of):
    wishes = [line for day in (-1, 0, 1, 2, 3) for line in file("1,7", day=day)] + file(
        "1,8"
    )
    actual = result_of(
        "wishes_while_sold_out", product_topic=STOCK_HISTORY, wish_lines=wishes
    )
    assert actual == [(7, 1, 2, 1, 1), (8, 0, 0, 0, 1)]


def test_product_stockout_periods(result_of):
    assert result_of("product_stockout_periods", product_topic=STOCK_HISTORY) == [
        (7, 2, make_naive_timestamp(hours=24), None, "in_stock"),
        (7, 6, make_naive_timestamp(hours=200), None, None),
    ]


def test_change_kind_counts(result_of):
    incomplete_update = make_envelope(after=note(amount="n/a"), op="u")
    messages = feed(
        incomplete_update,
        incomplete_update,
        None,
        b"{",
        (b'{"payload":{"op":"t"}}', at(days=1)),
    )
    assert result_of("change_kind_counts", consignment_topic=messages) == [
        (SATURDAY, "insert", "u", 2),
        (SATURDAY, "none", "missing", 2),
        (SUNDAY, "none", "t", 1),
    ]


def test_topic_offset_audit(result_of):
    notes = [
        make_message(b"" if offset % 2 else None, offset)
        for offset in (3, 4, 6, 20_006)
    ]
    products = [make_message(b"", 9)]
    assert result_of(
        "topic_offset_audit", consignment_topic=notes, product_topic=products
    ) == [
        ("consignment_topic", 0, 4, 3, 3, 20_006, 2, 20_000, 19_999),
        ("product_topic", 0, 1, 0, 9, 9, 0, 0, 0),
    ]


def test_late_message_audit(result_of):
    timestamps = [
        at(days=1, minutes=4),
        at(hours=23, minutes=59),
        at(days=1, minutes=5),
        at(hours=23),
    ]
    messages = [
        *feed(*((None, sent_at) for sent_at in timestamps)),
        make_message(None, 9, at(), partition=1),
    ]
    assert result_of("late_message_audit", consignment_topic=messages) == [
        (SATURDAY, 3, 1, 1, 65 * 60_000),
        (SUNDAY, 2, 0, 0, 0),
    ]


def test_commit_delay_audit_ignores_redelivered_messages(result_of):
    change, change_without_lsn = (
        make_envelope(None, note(), lsn, committed_ms=epoch_ms()) for lsn in (1, None)
    )
    messages = feed(
        (change, at(days=2)),
        (change, at(seconds=1)),
        (change_without_lsn, at(seconds=2)),
        (change_without_lsn, at(minutes=2)),
        make_envelope(after=note(), lsn=2),
    )
    actual = result_of("commit_delay_audit", consignment_topic=messages)
    assert actual == [(SATURDAY, 3, 2, 1, 0, 120_000, 1)]


def test_topic_hot_keys(result_of):
    keys = [b"\xff", b"\xff", b"c", b"b", b"a", None, None, None]
    messages = [make_message(b"", offset, key=key) for offset, key in enumerate(keys)]
    assert [row[2:] for row in result_of("topic_hot_keys", product_topic=messages)] == [
        (1, "FF", 2, 0.25),
        (2, "a", 1, 0.125),
        (3, "b", 1, 0.125),
    ]


BOOKINGS = feed(
    (make_envelope(None, note()), at(hours=17, microseconds=-1)),
    (make_envelope(note(), note(customer="B", amount=310)), at(hours=17)),
    (make_envelope(None, note(2, amount=15), op="u"), at(hours=20)),
    (make_envelope(note(3, amount=30), None), at()),
)


@pytest.mark.parametrize(
    "name", ["business_day_report_backfill", "business_day_report_stream"]
)
def test_business_day_rolls_over_at_5pm_and_includes_late_messages(result_of, name):
    assert result_of(name, consignment_topic=BOOKINGS) == [
        (SATURDAY, "A", ENTERED, 0, 80),
        (SUNDAY, "A", ENTERED, -1, -100),
        (SUNDAY, "B", ENTERED, 1, 300),
    ]


def test_update_inflation_audit(result_of):
    actual = result_of("update_inflation_audit", consignment_topic=BOOKINGS)
    assert actual == [("A", 1, 85, 100, -15), ("B", 0, 300, 0, 300)]


def test_report_restatements(result_of):
    actual = result_of("report_restatements", consignment_topic=BOOKINGS)
    assert actual == [(ENTERED, 8, 0, 80, 80), (ENTERED, 9, 0, 200, 280)]


def test_stored_report_audit(result_of):
    report_rows = [
        ("A", ENTERED, 1, 100),
        ("B", ENTERED, 1, None),
        ("Z", ENTERED, 0, 0),
    ]
    report_rows += [("Gone", ENTERED, 2, 5), ("A", SATURDAY, 9, 9)]
    notes = [exported(1), exported(2, "B"), exported(3, "New")]
    assert result_of(
        "stored_report_audit", customer_report=report_rows, consignment_notes=notes
    ) == [
        ("B", ENTERED, 1, 1, None, 100),
        ("Gone", ENTERED, 2, 0, 5, 0),
        ("New", ENTERED, 0, 1, 0, 100),
    ]


def test_top_customers_by_day(result_of):
    report_rows = [(code, ENTERED, None, 5) for code in "aBCDEFGHIJK"]
    report_rows += [("Unknown", SATURDAY, 1, None), ("Credit", SATURDAY, 1, -3)]
    assert result_of("top_customers_by_day", customer_report=report_rows) == [
        *(
            (ENTERED, rank, code, None, 5, 55)
            for rank, code in enumerate("BCDEFGHIJK", 1)
        ),
        (SATURDAY, 1, "Credit", 1, -3, -3),
    ]


def test_customer_monthly_totals(result_of):
    report_rows = [("A", date(2023, 12, 31), 1, 10), ("A", date(2024, 1, 1), None, 4)]
    report_rows += [("A", date(2024, 1, 31), 2, None), ("A", ENTERED, None, None)]
    assert result_of("customer_monthly_totals", customer_report=report_rows) == [
        ("A", date(2023, 12, 1), 1, 0, 1, 10, None),
        ("A", date(2024, 1, 1), 2, 2, 2, 4, -6),
        ("A", ENTERED, 1, 1, 0, 0, None),
    ]


def test_net_revenue_by_day(result_of):
    notes = [exported(1), exported(2, None, -30, None, datetime(2024, 3, 1, 23, 59))]
    notes += [exported(3, amount=None), exported(4, entered=None)]
    actual = result_of("net_revenue_by_day", consignment_notes=notes)
    assert actual == [("2024-03-01", 2, 80, 10, 70)]


def test_vat_consistency_check(result_of):
    tariff = {"tong_cuoc_vnd": 90, "phu_phi": 10, "thue_suat_vat": 10}
    notes = [
        exported(1, amount=112, vat=11, **tariff),
        exported(2, amount=100, vat=None, **tariff),
    ]
    notes += [
        exported(3, amount=108, **tariff),
        exported(4, amount=1, tong_cuoc_vnd=90),
    ]
    assert result_of("vat_consistency_check", consignment_notes=notes) == [
        (2, -10, 0),
        (3, 0, -2),
    ]


def test_note_version_history(result_of):
    def make_change(before, after, lsn):
        return make_envelope(before, after, lsn, committed_ms=epoch_ms(hours=lsn))

    changes = [
        make_change(None, note(amount=50), 9),
        make_change(None, note(), 1),
        make_change(note(), None, 4),
    ]
    assert result_of(
        "note_version_history", consignment_topic=feed(*changes, changes[1])
    ) == [
        (
            1,
            1,
            "A",
            ENTERED,
            100,
            make_naive_timestamp(hours=1),
            make_naive_timestamp(hours=4),
            False,
        ),
        (1, 9, "A", ENTERED, 40, make_naive_timestamp(hours=9), None, True),
    ]


def test_change_chain_breaks(result_of):
    same_vat = note(tong_vat=encoded(1000, 2))
    other_customer = note(customer="a")
    image_pairs = [
        (note(), note()),
        (same_vat, note()),
        (other_customer, None),
        (note(), note()),
        (None, note()),
    ]
    messages = feed(
        *(make_envelope(*images, lsn) for lsn, images in enumerate(image_pairs, 1))
    )
    assert result_of("change_chain_breaks", consignment_topic=messages) == [
        (1, 3, 2, "mismatch"),
        (1, 4, 3, "missing_insert"),
        (1, 5, 4, "missing_before"),
    ]


def test_ledger_reconciliation(result_of):
    duplicate_insert = make_envelope(after=note(3, "Twice"), lsn=1)
    incomplete_update = make_envelope(after=note(1, amount=150), lsn=2, op="u")
    messages = feed(
        duplicate_insert,
        duplicate_insert,
        incomplete_update,
        make_envelope(note(2, "Fine"), None, 3),
    )
    notes = [exported(1), exported(2, "Fine")]
    actual = result_of(
        "ledger_reconciliation", consignment_topic=messages, consignment_notes=notes
    )
    assert actual == [
        ("A", ENTERED, 1, 1, 100, 140),
        ("Twice", ENTERED, 2, 1, 200, 100),
    ]


def test_notes_need_resync_when_latest_change_is_malformed_or_truncated(result_of):
    def make_change(note_id, lsn, **fields):
        return make_envelope(after=note(note_id, **fields), lsn=lsn)

    def truncate_after(value, marker):
        return value[: value.index(marker) + len(marker)]

    messages = feed(
        *(make_change(note_id, 5) for note_id in (1, 2, 3, 4)),
        truncate_after(make_change(1, 6), b"tong_tien"),
        make_change(1, 5),
        truncate_after(make_change(2, 6), b"tong_tien"),
        make_change(2, 7),
        truncate_after(make_change(3, 4), b"ts_ms"),
        make_change(4, 8, amount="n/a"),
        truncate_after(make_change(4, 9), b"ts_ms"),
        truncate_after(make_change(31, 9), b'"id_phieugui": 3'),
        b"\xff",
        None,
    )
    assert result_of("notes_needing_resync", consignment_topic=messages) == [
        (None, None, "not_json", None, 2),
        (1, None, "not_json", 5, 1),
        (4, 9, "not_json", 5, 2),
    ]


def test_customer_revenue_bridge(result_of):
    notes = [
        exported(1),
        exported(2, amount=30),
        exported(3, amount=13),
        exported(4, None),
    ]
    messages = feed(
        make_envelope(note(1), note(1, "B", 150), 1),
        make_envelope(note(2), None, 2),
        make_envelope(None, note(4, "B", 17), 3, op="u"),
        make_envelope(note(5, "Never"), None, 4),
    )
    actual = result_of(
        "customer_revenue_bridge", consignment_topic=messages, consignment_notes=notes
    )
    assert actual == [("A", 123, 0, 20, 0, 100, 0, 3), ("B", 0, 7, 0, 100, 0, 40, 147)]


def test_published_snapshot_matches_cdc_encoding(spark, result_of):
    decimal_cases = [
        (0, 0),
        (2000, 0),
        (127, 0),
        (128, 0),
        (-128, 0),
        (-129, 1),
        (-1, 6),
        (2**48, 0),
    ]
    decimal_cases += [(10**28 - 1, 6), (1 - 10**28, 6)]
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 120_999)
    text = 'a\n"\\é'
    notes = [
        exported(
            note_id,
            entered=dst_gap_timestamp,
            noi_dung=text,
            tong_cuoc_vnd=Decimal(f"{unscaled}e-{scale}"),
        )
        for note_id, (unscaled, scale) in enumerate(decimal_cases)
    ]
    notes.append({"id_phieugui": 99})
    *actual, id_only_row = result_of("notes_snapshot_publish", consignment_notes=notes)
    assert [row[5:] for row in actual] == [
        tuple(encoded(*case).values()) for case in decimal_cases
    ]
    assert id_only_row[:2] + id_only_row[3:] == (99, *[None] * 5)
    payload = json.loads(actual[0][2])["payload"]
    assert (actual[0][1], payload["op"], payload["source"]) == (
        '{"ma_khgui":"A"}',
        "r",
        {"lsn": 0},
    )
    published_values = [
        payload["after"][name] for name in ("ngay_nhap_may", "noi_dung", "thu_ho")
    ]
    assert (
        published_values == ["2024-03-10 02:30:00.120", text, None]
        and payload["before"] is None
    )
    entries_df = NET.entries(
        decode_changes(topic(spark, *(row[2].encode() for row in actual)))
    )
    assert collect_sorted_rows(totals(entries_df, "customer_code")) == [
        ("A", 10, 1_000)
    ]
