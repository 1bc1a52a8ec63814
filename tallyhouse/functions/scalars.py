"""Strict parsers for string values. Invalid input returns null instead of raising an error.

Spark's casts are too lenient for validation (they accept padding, ``2024-3-1`` and non-ASCII
digits), so a regex validates the input and the cast only converts it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, make_valid_utf8, when
from pyspark.sql.types import DataType, DecimalType

from tallyhouse.functions.binding import bind

MONEY_DIGITS = 20
MONEY_LIMIT = Decimal(10**MONEY_DIGITS)
# The extra digit allows for values that round up to the limit. Differences and sums of this type
# stay within 38 digits, so Spark never reduces the scale to avoid overflow.
MONEY = DecimalType(MONEY_DIGITS + 1 + 6, 6)
MONEY_TOTAL = DecimalType(38, 6)

_TRIM_CHARS = "".join(map(chr, range(0x21)))
_INTEGER = r"^[+-]?[0-9]+\z"
_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_DECIMAL = rf"^-?[0-9]{{1,{MONEY_DIGITS}}}+(?:\.[0-9]{{1,6}}+0*+)?\z"
_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = rf"^{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})?\z"
# Matches zero with any exponent, or a huge negative exponent. A cast would fully expand either.
_ROUNDS_TO_ZERO = (
    rf"^(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?[0-9]+|{_MANTISSA}[eE]-0*+[0-9]{{6,}})\z"
)
_STARTS_WITH_NINE = r"^[+-]?[0.]*9"


def trim_blanks(text: Column) -> Column:
    """Strip spaces and control characters, but not non-breaking spaces, from both ends."""
    return btrim(text, lit(_TRIM_CHARS))


def parse_integer(text: Column, integer_type: DataType | str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``integer_type``; null if invalid or out of range."""
    return when(text.rlike(_INTEGER), text.try_cast(integer_type))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return when(text.rlike(_DATE), text.try_cast("date"))


def plain_money(text: Column) -> Column:
    """Parse an amount that has no exponent and needs no rounding (fast path for ``parse_money``)."""
    return when(text.rlike(_PLAIN_DECIMAL), text.cast(MONEY))


def parse_money(text: Column) -> Column:
    """Parse a decimal of magnitude below ``MONEY_LIMIT``, rounding half away from zero to scale 6."""

    def null_if_out_of_range(amount: Column) -> Column:
        magnitude = F.abs(amount)
        rounded_up_to_limit = (magnitude == MONEY_LIMIT) & text.rlike(_STARTS_WITH_NINE)
        return when((magnitude < MONEY_LIMIT) | rounded_up_to_limit, amount)

    return coalesce(
        when(text.rlike(_DECIMAL), bind(text.try_cast(MONEY), null_if_out_of_range)),
        when(text.rlike(_ROUNDS_TO_ZERO), lit(0).cast(MONEY)),
    )


def utf8_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))
