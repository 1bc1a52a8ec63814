"""Tests for decoding CDC messages and deriving ledger entries. Malformed messages are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from tallyhouse.functions.documents import parse_typed, extract_regular_value
from tallyhouse.operators.envelopes import (
    parse_images_as_maps,
    decode_envelopes,
    envelope_schema,
    deduplicate_map_keys,
)
from tallyhouse.reports.changes import NOTE_SCHEMA, decode_changes
from tallyhouse.reports.feed_content import count_changed_fields, profile_fields
from tallyhouse.reports.ledger import GROSS, NET, REPORT_KEY, totals
from tests.helpers import START_TIME, make_envelope, note, collect_sorted_rows, topic

MARCH_1 = date(2024, 3, 1)


def collect_by_offset(df, *columns):
    return [
        row[1:] for row in collect_sorted_rows(df.selectExpr("msg_offset", *columns))
    ]


def make_insert_with_literal(field: str, literal: str) -> bytes:
    """Build an insert message with ``field`` set to the raw JSON text ``literal``."""
    return make_envelope(after=note(**{field: "?"})).replace(b'"?"', literal.encode())


def test_only_well_formed_objects_pass_json_validation(spark):
    rng = random.Random(11)
    valid_message = make_envelope(
        note(customer="Đ\n"), note(tags=[1.5, {"a": None}]), lsn=5
    )
    values = [valid_message[:length] for length in range(len(valid_message) + 1)]
    suffixes = (b" \n", b"]", b"}", b",", b",{}", b",null", b"\x00", b"//")
    suffixes += (
        b'],"x":[1',
        b'],"end":true} junk',
        b',{"end":true}]}',
        b'],"items":[{}',
    )
    values += [valid_message + suffix for suffix in suffixes]
    for _ in range(3000):
        position = rng.randrange(len(valid_message))
        inserted = bytes(rng.choices(b"{}[]\",:'\\ 0-.eN\n\xc3", k=rng.randint(0, 2)))
        values.append(
            valid_message[:position]
            + inserted
            + valid_message[position + rng.randint(0, 2) :]
        )

    def is_json_object(value):
        try:
            return isinstance(json.loads(value.decode()), dict)
        except ValueError:
            return False

    actual = collect_by_offset(
        decode_changes(topic(spark, *values)), "NOT defect <=> 'not_json'"
    )
    assert [
        value
        for value, (is_json,) in zip(values, actual)
        if is_json != is_json_object(value)
    ] == []


def test_dead_letters_report_first_matching_reason(spark):
    cases = [
        (None, "tombstone"),
        (b"", "not_json"),
        (b'{"payload":{"after":{"tong_tien":NaN}}}', "not_json"),
        (b'{"payload":{"after":"x"}}', "no_image"),
        (make_envelope(note(amount=None), note(customer="y" * 37)), "bad_customer"),
        (make_envelope(note(day="2023-02-29"), note(amount="n/a")), "bad_date"),
        (make_envelope(note(tong_vat=5), note(amount=[1])), "bad_amount"),
        (make_envelope(after=note(tong_vat=""), op="u"), "bad_vat"),
        (make_envelope(after=note(tong_vat='{"scale":0,"value":"AQ=="}')), "bad_vat"),
        (
            make_envelope(after=note(tong_vat={"scale": 2.0, "value": "AQ=="})),
            "bad_vat",
        ),
        (make_envelope(after=note(), op="u"), "incomplete_update"),
    ]
    changes = decode_changes(
        topic(spark, *(value for value, _ in cases), make_envelope(after=note()))
    )
    assert collect_by_offset(NET.dead_letters(changes), "msg_value", "reason") == cases
    assert (
        collect_by_offset(GROSS.dead_letters(changes), "msg_value", "reason")
        == cases[:-1]
    )


def test_unquoted_numbers_are_parsed_from_raw_text(spark):
    amounts = [
        "12345678901234567.891",
        "0.00000049999999999999999999",
        "1.25e2",
        '"7.5"',
        "1e999",
    ]
    amounts += [
        "-0.0000005",
        '"1,000"',
        '"٣"',
        '" 5"',
        "1e999999999",
        "1e-999999999",
        "1e20",
    ]
    amounts += ["99999999999999999999.9999999"]
    values = [make_insert_with_literal("tong_tien", text) for text in amounts]
    values += [
        make_insert_with_literal("tong_tien", '"1,0"').replace(
            b"g_tien", b"g\\" + b"u005ftien"
        )
    ]
    changes = decode_changes(topic(spark, *values))
    expected = [Decimal("12345678901234567.891"), 0, 125, Decimal("7.5"), None]
    expected += [Decimal("-0.000001"), None, None, None, None, 0, None, 10**20, None]
    assert collect_by_offset(changes, "after.amount") == [
        (amount,) for amount in expected
    ]

    codes = {
        "1.50": "1.50",
        "1e999": "1e999",
        '"1.50"': "1.50",
        "-0": "-0",
        "true": "true",
    }
    codes |= {'"{}"': "{}", "{}": None, '"="': "="}
    changes = decode_changes(
        topic(spark, *(make_insert_with_literal("ma_khgui", text) for text in codes))
    )
    assert collect_by_offset(changes, "after.customer_code") == [
        (code,) for code in codes.values()
    ]


def test_fractional_and_quoted_amounts_parse_in_one_pass(spark):
    amounts = ["110.5", '"110.5"', "1.105E+2"]
    messages = topic(
        spark, *(make_insert_with_literal("tong_tien", text) for text in amounts)
    )
    schema = envelope_schema(NOTE_SCHEMA)
    parsed = extract_regular_value(
        parse_typed(messages["msg_value"].cast("string"), schema), schema
    )
    assert (
        collect_sorted_rows(messages.select(parsed["payload"]["after"]["tong_tien"]))
        == [(110.5,)] * 3
    )


def test_decoding_ignores_json_formatting_and_unknown_fields(spark):
    envelope = json.loads(make_envelope(after=note(), lsn=9))
    padded_envelope = {"schema": {"fields": [{"payload": 1}] * 50}, **envelope}
    padded_envelope["payload"]["after"]["text"] = "z" * 100_000
    values = (
        make_envelope(after=note(), lsn=9),
        json.dumps(padded_envelope, indent=3, sort_keys=True).encode(),
    )
    first, second = collect_by_offset(
        decode_changes(topic(spark, *values)), "after.*", "lsn", "kind"
    )
    assert first == second == (1, "A", MARCH_1, 110, 10, 9, "insert")


def test_decodes_custom_row_schema(spark):
    place_schema = StructType().add("city", StringType()).add("zip code", LongType())
    schema = (
        StructType()
        .add("open", BooleanType())
        .add("area", DoubleType())
        .add("place", place_schema)
    )
    row = {"open": True, "area": 1.25, "place": {"city": "Ys", "zip code": "x"}}
    decoded = decode_envelopes(topic(spark, make_envelope(before=row)), schema)
    actual = collect_by_offset(
        decoded, "kind", "before.open", "before.area", "before.place.*"
    )
    assert actual == [("delete", True, 1.25, "Ys", None)]


def test_net_and_gross_rules_handle_inserts_updates_and_deletes(spark):
    original = note(amount=110, vat=10)
    updated = note(customer="B", amount=330, vat=30)
    no_vat = {
        name: value for name, value in note(customer="C").items() if name != "tong_vat"
    }
    values = [
        make_envelope(None, original),
        make_envelope(original, updated),
        make_envelope(no_vat, None),
    ]
    changes = decode_changes(
        topic(spark, *values, make_envelope(None, note(customer="D"), op="u"))
    )

    def collect_customer_totals(rule):
        return collect_sorted_rows(totals(rule.entries(changes), "customer_code"))

    assert collect_customer_totals(NET) == [("A", 0, 0), ("B", 1, 300), ("C", -1, -110)]
    assert collect_customer_totals(GROSS) == [
        ("A", 1, 100),
        ("B", 0, 300),
        ("C", -1, -110),
        ("D", 1, 100),
    ]


def test_net_ledger_totals_match_final_snapshot(spark):
    rng, table, values = random.Random(2), {}, []
    for _ in range(400):
        note_id = rng.randrange(40)
        before = table.pop(note_id, None)
        if before is None or rng.random() < 0.7:
            day = f"2024-03-0{rng.randint(1, 3)}"
            code = rng.choice("ABC")
            amount = rng.randint(-9, 999)
            vat = rng.randint(0, 9)
            table[note_id] = note(note_id, code, amount, vat, day)
        values.append(make_envelope(before, table.get(note_id)))
    ledger_totals = totals(
        NET.entries(decode_changes(topic(spark, *values))), *REPORT_KEY
    )
    snapshot_inserts = topic(
        spark, *(make_envelope(after=row) for row in table.values())
    )
    snapshot_totals = totals(NET.entries(decode_changes(snapshot_inserts)), *REPORT_KEY)
    assert collect_sorted_rows(
        ledger_totals.where("volume <> 0 OR revenue <> 0")
    ) == collect_sorted_rows(snapshot_totals)


def test_fields_are_compared_by_text_and_structure(spark):
    pairs = {
        "quoted": ("5", '"5"'),
        "escaped": (r'"a\/b"', '"a/b"'),
        "reordered": ('{"a":1,"b":[true]}', '{"c":null,"b":["true"],"a":"1"}'),
        "respelled": ("1.5", "1.50"),
        "lookalike": ('"[]"', "[]"),
        "text_order": (r'"{\"a\":1,\"b\":2}"', r'"{\"b\":2,\"a\":1}"'),
        "emptied": ('""', "null"),
    }
    values = [
        make_envelope(note(**{field: "<"}), note(**{field: ">"}))
        .replace(b'"<"', old.encode())
        .replace(b'">"', new.encode())
        for field, (old, new) in pairs.items()
    ]
    actual = collect_sorted_rows(count_changed_fields(topic(spark, *values)))
    assert actual == [
        (field, 1, 1) for field in ("emptied", "lookalike", "respelled", "text_order")
    ]


def test_detects_changed_fields_regardless_of_json_formatting(spark):
    update = make_envelope(note(sizes=[1, 1.5]), note(sizes=[1, "?"])).replace(
        b'"?"', b"1.50"
    )
    spaced = update.replace(b'"before": ', b'"before"\r\n\t:\n')
    escaped = update.replace(b'"after"', b'"aft\\' + b'u0065r"')
    assert collect_sorted_rows(
        count_changed_fields(topic(spark, update, spaced, escaped))
    ) == [("sizes", 3, 3)]


def test_duplicate_json_keys_keep_last_value(spark):
    values = (
        b'{"payload":{"after":{"a":1,"b":2,"a":null}}}',
        b'{"payload":{"after":{}}}',
    )
    messages = topic(spark, *values)
    after = deduplicate_map_keys(
        parse_images_as_maps(messages["msg_value"].cast("string"))["after"]
    )
    assert messages.orderBy("msg_offset").select(after).first()[0] == {
        "a": None,
        "b": "2",
    }
    day = START_TIME.date()
    assert collect_sorted_rows(profile_fields(messages)) == [
        (day, "a", 0, 1, 1),
        (day, "b", 1, 0, 1),
    ]
