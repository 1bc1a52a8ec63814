"""Small edge-case tables. All rows, valid or malformed, are synthetic test data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.plans.inputs_sql import STATEMENT_HEAD, STATEMENT_TAIL
from tallyhouse.sources.tables import SCHEMAS, table_path
from tests.helpers import (
    make_arrow_table,
    at,
    encoded,
    make_envelope,
    epoch_ms,
    make_message,
    note,
)

CODES = [
    "A",
    "A",
    "A",
    "a",
    "A ",
    " A",
    "",
    "O'B",
    "null",
    "Đ\U0001f69a",
    "x" * 36,
    "two\nlines",
]
DAYS = [
    "2024-03-01",
    "2024-03-01",
    "2024-02-29",
    "2023-12-31",
    "1500-01-01",
    "9999-12-01",
]
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
HIGH_CODE_POINT_CHARS = ["\N{HALFWIDTH WHITE CIRCLE}", "\U0001f600"]
BAD_NUMBERS = [
    "",
    "0",
    "-1",
    "-0",
    "1.0",
    "3e1",
    "x",
    "2147483648",
    "\xa04",
    "٣",
    "1 2",
    '"5"',
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"[]",
    b"7",
    b"{oops",
    b"\x00\xfe\x02",
    b"{}",
    b'{"payload":null}',
    b'{"payload":[1]}',
    b'{"payload":{"op":"t"}}',
    b'{"payload":{"op":7,"before":"x","after":[]}}',
    b'{"payload":{"after":{}}}',
    b"{'payload':{}}",
    b"[" + make_envelope(after=note(id=1)) + b"]",
    make_envelope(after=note(id=1)) + b" x",
    make_envelope(after=note(id=1)) * 2,
    make_envelope(after=note(id=1))[:-1],
    make_envelope(after=note(id=1, customer="é")).replace("é".encode(), b"\xe9"),
]
EDGE_CASE_NOTE_FIELDS = [
    {"id_phieugui": None},
    {"id_phieugui": "007"},
    {"id_phieugui": 2**63},
    {"ma_khgui": None},
    {"ma_khgui": "y" * 37},
    {"ma_khgui": 12},
    {"ma_khgui": True},
    {"ma_khgui": "[1]"},
    {"ma_khgui": [1]},
    {"ngay_nhap_may": "2023-02-29"},
    {"ngay_nhap_may": "2024-3-1 09:30"},
    {"ngay_nhap_may": "2024-03-02T"},
    {"ngay_nhap_may": 19783},
    {"tong_tien": None},
    {"tong_tien": "1,000"},
    {"tong_tien": "-12.0000005"},
    {"tong_tien": 27500.75},
    {"tong_tien": "1.5E3"},
    {"tong_tien": 10**20},
    {"tong_tien": 10**20 - 1},
    {"tong_vat": None},
    {"tong_vat": 5},
    {"tong_vat": {}},
    {"tong_vat": {"scale": 0, "value": "Q="}},
    {"tong_vat": {"scale": 0, "value": ""}},
    {"tong_vat": {"scale": 2.5, "value": "AQ=="}},
    {"tong_vat": {"value": "Cg==", "scale": "0"}},
    {"tong_vat": encoded(1000, 2)},
    {"tong_vat": encoded(-15, 7)},
    {"tong_vat": encoded(3, -2)},
    {"tong_vat": encoded(10**38 - 1, 34)},
    {"tong_vat": encoded(10**38, 34)},
    {"tong_cuoc_vnd": encoded(-129, 1, width=20)},
    {"tong_cuoc_vnd": encoded(1, 2**31 - 1)},
    {"da_thanh_toan": "1"},
    {"da_thanh_toan": None},
    {"tags": [1, {"a": None}, "x"]},
    {"tags": ["1", {}, "x"]},
    {"tags": []},
    {"tags": "[]"},
    {"odd.name": "", "": None},
]


def statement(values: str, suffix: str = " ") -> str:
    return f"{STATEMENT_HEAD}{values}{STATEMENT_TAIL}{suffix}"


def build(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)

    def generate_number(max_value: int) -> str:
        if rng.random() < 0.06:
            return rng.choice(BAD_NUMBERS)
        value = rng.choice(
            [
                1,
                rng.randint(1, max_value),
                rng.randint(1, max_value),
                rng.randint(1, max_value),
            ]
        )
        return rng.choice(["{}", "{}", "{}", " {} ", "+{}", "00{}", "\t{}\x01"]).format(
            value
        )

    def generate_csv_line(max_id: int, max_value: int) -> str:
        name = rng.choice(
            ["Ann", "ann", " Bo  Bo ", "", "\xa0", '"C"', *HIGH_CODE_POINT_CHARS]
        )
        return (
            f"{generate_number(max_id)},{name},{generate_number(max_value)}"
            + rng.choice(["", "", ",", ",extra"])
        )

    edge_case_lines = [
        "",
        ",,,",
        "7",
        "7,",
        "id,name,age",
        "2147483647,2147483647,2147483647",
    ]
    identical_wishlists = [
        f"{user},{product}" for user in (50, 51, 52) for product in range(1, 9)
    ]
    path_edges = [
        f"{100 + step},{100 + step + offset}" for step in range(12) for offset in (0, 1)
    ]
    name_variants = [
        "Zoë",
        "Zoe\N{COMBINING DIAERESIS}",
        "ZOË",
        " zoë\t",
        "A  B",
        "a\tb",
        " ",
        "\t",
    ]
    name_variants += ["İ", "İ".lower()]
    name_variants += [
        "ΟΔΟΣ",
        "οδος",
        *HIGH_CODE_POINT_CHARS,
        "x" * 3000,
        *"abcdefghijklmnop",
    ]
    line_templates = ['1 "{}"', '1 "{}"', '"{}', '2 "{}"x"', '"" {}', "{}", ""]
    return {
        "user_lines": _add_file_metadata(
            rng, edge_case_lines + [generate_csv_line(25, 60) for _ in range(70)]
        ),
        "product_lines": _add_file_metadata(
            rng, edge_case_lines + [generate_csv_line(25, 6) for _ in range(70)]
        ),
        "wish_lines": _add_file_metadata(
            rng,
            edge_case_lines
            + identical_wishlists
            + path_edges
            + [f"{generate_number(30)},{generate_number(30)}" for _ in range(700)],
        ),
        "name_lines": _add_file_metadata(
            rng,
            [
                rng.choice(line_templates).format(rng.choice(name_variants))
                for _ in range(400)
            ],
        ),
        "statement_lines": _add_file_metadata(rng, _generate_statements(rng)),
        "consignment_topic": _generate_topic_messages(rng, _generate_note_image),
        "product_topic": _generate_topic_messages(rng, _generate_product_image),
        "consignment_notes": [
            _generate_exported_note(rng, note_id) for note_id in range(20, 140)
        ],
        "customer_report": _generate_stored_report(rng),
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables to ``output_dir`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_path(output_dir, name)
        )
    return str(output_dir)


def _add_file_metadata(rng: random.Random, lines: list[str]) -> list[tuple]:
    arrival_times = [
        at(),
        at(microseconds=-1),
        at(days=2),
        at(days=2, hours=7),
        at(days=23, hours=23),
    ]
    return [
        (rng.choice(["a.csv", "A.csv", "b/c d"]), rng.choice(arrival_times), line)
        for line in lines
    ]


def _generate_statements(rng: random.Random) -> list[str]:
    codes = [code.replace("'", "''") for code in CODES if "\n" not in code]
    sql_injection = "x', '2024-03-01', 1, 1); DROP TABLE test; --"
    codes += ["''" * 36, "y" * 37, "O'B", sql_injection, "a'', ''b"]
    volumes = ["1", "1", "-3", "+007", "0", "2147483647", "2147483648", "null", "1.0"]
    revenues = [
        "10.5",
        "10.5",
        "0E-18",
        "-0.0000005",
        "1e3",
        "9" * 20,
        "1" + "0" * 20,
        "null",
        ".",
    ]
    statements = [
        "",
        STATEMENT_HEAD,
        statement(""),
        " " + statement("'A', '2024-03-01', 1, 1"),
    ]
    for _ in range(400):
        day = rng.choice([*DAYS, "2023-02-29", "null"])
        values = f"'{rng.choice(codes)}', '{day}', {rng.choice(volumes)}, {rng.choice(revenues)}"
        statements.append(
            statement(
                values, rng.choice([" ", " ", " ", "", "   ", "\t", " ; SELECT 1"])
            )
        )
    return statements + statements[:40]


def _generate_note_image(
    rng: random.Random, row_id: int, previous: dict | None
) -> dict:
    code = rng.choice(CODES)
    amount = rng.randint(-50, 500)
    vat = rng.randint(0, 40)
    image = note(row_id, code, amount, vat, rng.choice(DAYS))
    if previous and rng.random() < 0.5:
        image = dict(previous)
    image["da_thanh_toan"] = int(rng.random() < 0.2)
    return image | (rng.choice(EDGE_CASE_NOTE_FIELDS) if rng.random() < 0.25 else {})


def _generate_product_image(
    rng: random.Random, row_id: int, _previous: dict | None
) -> dict:
    return {
        "id": rng.choice([row_id] * 12 + [str(row_id), None, 2**31, 1.5]),
        "name": rng.choice(["Kettle", " lamp ", "", None, 12, {"en": "x"}]),
        "quantity": rng.choice([3, 9, 0, -1, None, "4", "many", 2.5]),
    }


def _generate_topic_messages(rng: random.Random, generate_image) -> list[tuple]:
    """Generate CDC messages with gaps, conflicting redeliveries, and late or out-of-order events."""
    state: dict[int, dict | None] = {}
    events = [
        (at(hours=rng.randint(0, 200)), value, None) for value in MALFORMED_MESSAGES * 2
    ]
    for step in range(600):
        row_id = rng.choice([1, rng.randint(2, 30), rng.randint(2, 30 + step // 3)])
        before = state.get(row_id)
        after = (
            None
            if before and rng.random() < 0.25
            else generate_image(rng, row_id, before)
        )
        state[row_id] = after
        hours = step // 3
        lsn = (step - 20) * rng.choice([3_000_000, 3_000_001])
        committed_ms = rng.choice(
            [epoch_ms(hours=hours)] * 8 + [epoch_ms(hours=hours - 80), None]
        )
        if before and after and rng.random() < 0.1:
            value = make_envelope(None, after, lsn, "u", committed_ms)
        else:
            value = make_envelope(
                before, after, lsn if step % 41 else None, None, committed_ms
            )
        key = rng.choice([b"%d" % row_id] * 8 + [b"", b"\xff", None])
        if rng.random() > 0.03:
            events.append((at(hours=hours, minutes=rng.choice([0, 0, 5])), value, key))
        if rng.random() < 0.1:
            conflicting_value = make_envelope(
                before, generate_image(rng, row_id, None), lsn, None, committed_ms
            )
            redelivered_at = at(hours=hours + rng.choice([0, 1, 90]))
            events.append((redelivered_at, rng.choice([value, conflicting_value]), key))
        if after is None:
            events.append((at(hours=hours), None, key))
    events.sort(
        key=lambda event: event[0] + timedelta(hours=rng.choice([0] * 8 + [1, 100]))
    )
    offsets, messages = [0, 8100, 2**40], []
    for timestamp, value, key in events:
        partition = rng.choice([0, 1, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 20_000])
        messages.append(
            make_message(value, offsets[partition], timestamp, partition, key)
        )
    rng.shuffle(messages)
    return messages


def _generate_exported_note(rng: random.Random, note_id: int) -> dict:
    freight = Decimal(rng.choice(["100", "100.000005", "-100", "0", "2500.5"]))
    entry_date = datetime.fromisoformat(
        rng.choice([*DAYS, "2024-01-01", "2024-02-18", "2024-02-19"])
    )
    fields = {
        "ma_phieugui": f"N{rng.choice([note_id] * 9 + [25])}",
        "ma_phieu_ketnoi": f"N{rng.choice([note_id - 1] * 6 + [note_id, note_id + 1, 25, 999])}",
        "ma_khgui": rng.choice([*CODES, "y" * 37]),
        "ma_dv": rng.choice(["S1", "S2", ""]),
        "ma_buucuc_goc": rng.choice(["O1", "O2"]),
        "ma_buucuc_phat": f"O{note_id}",
        "ma_vung_phat": rng.choice(["V1", "V2"]),
        "ngay_nhap_may": entry_date + timedelta(seconds=rng.choice([0, 86_399])),
        "tong_tien": rng.choice([110, 111, 112, -110, 2**31 - 1, -(2**31)]),
        "phu_phi": rng.choice([0, 0, 5]),
        "thu_ho": rng.choice([0, -5, 900]),
        "tong_vat": Decimal(
            rng.choice(["10", "11", "11.000001", "12345678901234567.000001"])
        ),
        "tong_cuoc_vnd": freight,
        "thue_suat_vat": rng.choice([10, 10, 8, 0]),
        "trong_luong": rng.choice([100, 2500, 0, -1]),
    }
    return {
        "id_phieugui": note_id,
        **{k: v for k, v in fields.items() if rng.random() > 0.08},
    }


def _generate_stored_report(rng: random.Random) -> list[tuple]:
    days = sorted(
        {date.fromisoformat(day) for day in [*DAYS, "2024-01-31", "2024-05-01"]}
    )
    revenues = [
        None,
        *map(Decimal, ["0", "5", "5", "-0.000001", "1E20", "99999999999999999999.5"]),
    ]
    return [
        (code, day, rng.choice([None, 0, -2, 7, 2**31 - 1]), rng.choice(revenues))
        for code in sorted({*CODES, "y" * 37, "c\rr", "B", "C", "D", "E"})
        for day in days
        if rng.random() < 0.85
    ]
