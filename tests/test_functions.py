"""Check column functions against plain Python. The malformed inputs are synthetic."""

import base64
import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit, split, struct, unix_millis

from tallyhouse.functions.dates import (
    to_local_date,
    first_open_day,
    epoch_ms_to_timestamp,
    week_start,
)
from tallyhouse.functions.decimals import (
    HIGH_SCALE_DECIMAL,
    decode_decimal,
    decode_decimal_as_written,
)
from tallyhouse.functions.documents import comparable, tag_if_needed, tag_scalars
from tallyhouse.functions.names import fold_name, quoted_name
from tallyhouse.functions.scalars import (
    MONEY,
    parse_date,
    parse_integer,
    parse_money,
    plain_money,
    trim_blanks,
    utf8_text,
)
from tests.helpers import encoded, make_df, settings

EXACT_DECIMAL_CONTEXT = Context(
    prec=200, rounding=ROUND_HALF_UP, Emin=-(10**12), Emax=10**12
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    """Apply a column function to values, with and without ANSI mode."""

    def evaluate(column_fn, values, sql_type="string"):
        df = make_df(
            spark, [(value,) for value in values], f"value {sql_type}"
        ).repartition(1)
        results = dict(df.select("value", column_fn(col("value"))).collect())
        return {value: results[value] for value in values}

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_quoted_name(apply):
    cases = {
        '1 "A B"': "A B",
        '2 ""': "",
        "3": "",
        "": "",
        '"" "x"': "",
        '4 "never closed': "never closed",
        '6 "P"Q"': "P",
        '7 " "': " ",
        '8 "a\x85b"': "a\x85b",
    }
    assert apply(quoted_name, cases) == cases


def test_fold_name(apply):
    cases = {
        " ZOE\N{COMBINING DIAERESIS} \t X\t": "zo\xeb x",
        " \t": "",
        "a\xa0": "a\xa0",
    }
    assert apply(fold_name, cases) == cases


def test_trim_strips_control_characters_but_not_non_breaking_spaces(apply):
    cases = {" \t\x00a b\r\x1f ": "a b", "\xa0a\xa0": "\xa0a\xa0", " \t": ""}
    assert apply(trim_blanks, cases) == cases


def test_parse_integer(apply):
    cases = {"+5": 5, "007": 7, "-0": 0, "-2147483648": -(2**31), "0" * 50 + "1": 1}
    cases |= dict.fromkeys(
        ["2147483648", "12.4", "3e1", "", "+", " 1", "1\n", "٣", "1L", None]
    )
    assert apply(parse_integer, cases) == cases


def test_parse_date(apply):
    cases = {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "0001-01-01", "1582-10-10")
    }
    cases |= dict.fromkeys(
        ["2023-02-29", "2024-2-9", "0000-01-01", "2024-02-29 ", "2024", None]
    )
    assert apply(parse_date, cases) == cases


def test_parse_money_and_fast_path(apply):
    valid_cases = {
        "12": "12",
        "-1.0000005": "-1.000001",
        "0.00000049999999999999999999999999999999999999999": "0",
        "3.250000000000000000": "3.25",
        "+.5": "0.5",
        "5.": "5",
        "1.5E3": "1500",
        "0E-18": "0",
        "0E+50": "0",
        "7e-999999999": "0",
        "9" * 20: "9" * 20,
        "9" * 20 + ".9999999": "1E20",
    }
    cases = {text: Decimal(value) for text, value in valid_cases.items()}
    cases |= dict.fromkeys(["1E20", "-1" + "0" * 20, "1e999999999"])
    cases |= dict.fromkeys(["1,000", " 1", "", ".", "NaN", "1e"])
    assert apply(parse_money, cases) == cases
    fast_path_results = apply(plain_money, cases)
    fast_path_results = {
        text: value for text, value in fast_path_results.items() if value is not None
    }
    assert fast_path_results and fast_path_results.items() <= cases.items()


def test_utf8_text_replaces_invalid_bytes_like_python(apply):
    rng = random.Random(5)
    alphabet = b"a\x00\x80\x9f\xa0\xbf\xc0\xc2\xe0\xed\xef\xf0\xf4\xf5\xff"
    values = [bytes(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(2000)]
    cases = {value: value.decode(errors="replace") for value in values} | {None: None}
    assert apply(utf8_text, cases, "binary") == cases


def expected_decimal(raw: bytes, scale: int, result_scale: int) -> Decimal | None:
    unscaled = int.from_bytes(raw, "big", signed=True)
    number = EXACT_DECIMAL_CONTEXT.scaleb(Decimal(unscaled), -scale)
    if abs(unscaled) >= 10**38 or EXACT_DECIMAL_CONTEXT.abs(number) >= 10**20:
        return None
    return EXACT_DECIMAL_CONTEXT.quantize(number, Decimal(1).scaleb(-result_scale))


def adapt_decoder_to_text(decoder, result_type):
    """Adapt a decoder to text of the form ``scale|value``."""

    def decode_text(text):
        parts = split(text, r"\|")
        decimal_struct = struct(
            parts[0].try_cast("int").alias("scale"), parts[1].alias("value")
        )
        return decoder(decimal_struct, result_type)

    return decode_text


@pytest.mark.parametrize("result_type", [MONEY, HIGH_SCALE_DECIMAL], ids=str)
def test_decimals_decode_exactly(apply, result_type):
    rng = random.Random(3)
    boundaries = [0, 5, 127, 128, 2**47, 2**63, 2**64, 10**20, 10**38, 2**127, 2**130]
    integers = [
        sign * (boundary + offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    integers += [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(1, 40)
        for _ in range(3)
    ]
    scales = [
        0,
        1,
        6,
        7,
        18,
        19,
        38,
        39,
        56,
        80,
        -1,
        -19,
        -20,
        -21,
        2**31 - 1,
        -(2**31),
    ]
    cases = {}
    for unscaled in integers:
        for scale in scales:
            value = encoded(unscaled, width=rng.choice([0, 0, 0, 6, 9, 40]))["value"]
            expected = expected_decimal(
                base64.b64decode(value), scale, result_type.scale
            )
            cases[f"{scale}|{value}"] = expected
    malformed = [
        "",
        "a=",
        "AQ",
        "AQ=",
        "A===",
        "====",
        "AQ==AQ==",
        "AQ==\n",
        " AQ=",
        "-_8=",
        "é==",
    ]
    cases |= dict.fromkeys([f"0|{value}" for value in malformed] + ["|AQ==", "|AA=="])
    assert apply(adapt_decoder_to_text(decode_decimal, result_type), cases) == cases


def test_decode_decimal_as_written_skips_base64_decoding(apply):
    texts = ["Q=", "C7g=", "#?!*", "é", "A" * 15, "A" * 16, "z" * 16, "A" * 17]
    cases = {
        f"{scale}|{text}": expected_decimal(text.encode(), scale, 18)
        for text in texts
        for scale in (0, 2, -2, 18, 34)
    }
    cases["0|"] = None
    assert cases["0|Q="] == 20797
    assert (
        apply(
            adapt_decoder_to_text(decode_decimal_as_written, HIGH_SCALE_DECIMAL), cases
        )
        == cases
    )


def test_tag_scalars_preserves_literal_text_and_keys(apply):
    cases = {
        '{"a":1.50,"t1" : [true,null,-2e+3,"x"]}': (
            '{"a":"=1.50","t1" : ["=true",null,"=-2e+3","=x"]}'
        ),
        r'{"q\":":"1, \"f\": $1\\","":""}': r'{"q\":":"=1, \"f\": $1\\","":"="}',
        '{"long":"' + r"\n" * 50_000 + '"}': '{"long":"=' + r"\n" * 50_000 + '"}',
    }
    assert apply(tag_scalars, cases) == cases


def test_only_documents_with_ambiguous_values_are_tagged(apply):
    plain_json = '{"at":"2024-03-01 09:30:00.000","n":-12,"d":{"scale":0}}'
    cases = {
        plain_json: plain_json,
        '{"n1" : 1.0}': '{"n1" : "=1.0"}',
        '{"a":[1,-0]}': '{"a":["=1","=-0"]}',
    }
    assert apply(tag_if_needed, cases) == cases


def test_comparable_ignores_key_order_and_null_fields(apply):
    equivalent = [
        '{"a":"=1","b":{"c":"=,"}}',
        '{"b":{"d":null,"c":"=,"},"z":null,"a":"=1"}',
    ]
    different = ['{"a":"=1","b":{"c":"="}}', '["=1","=2"]', '["=2","=1"]']
    different += ["[null]", "[]", "{}", "=[]"]
    canonical = apply(comparable, equivalent + different)
    assert canonical[equivalent[0]] == canonical[equivalent[1]]
    assert len(set(canonical.values())) == len(different) + 1


def test_date_functions_ignore_session_timezone(spark):
    def get_days_of_month(*datetime_parts):
        timestamp = lit(datetime(*datetime_parts, tzinfo=timezone.utc))
        date_cols = [
            to_local_date(timestamp),
            to_local_date(timestamp, "+07:00"),
            first_open_day(timestamp, 300),
        ]
        return [
            value.day
            for value in spark.range(1)
            .select(*date_cols, week_start(date_cols[0]))
            .first()
        ]

    assert get_days_of_month(2024, 3, 10, 16, 59, 59, 999_999) == [10, 10, 10, 4]
    assert get_days_of_month(2024, 3, 10, 17) == [10, 11, 10, 4]
    assert get_days_of_month(2024, 3, 11, 0, 4, 59, 999_999) == [11, 11, 10, 11]
    assert get_days_of_month(2024, 3, 11, 0, 5) == [11, 11, 11, 11]
    assert get_days_of_month(1969, 12, 31, 23, 59, 59, 500_000) == [31, 1, 31, 29]


def test_out_of_range_commit_timestamps_are_null(apply):
    cases = {1500: 1500, -1: -1, 2**63 - 1: None, None: None}
    assert (
        apply(lambda ms: unix_millis(epoch_ms_to_timestamp(ms)), cases, "bigint")
        == cases
    )
