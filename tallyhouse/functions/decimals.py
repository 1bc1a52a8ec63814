"""Variable-scale decimals: ``{"scale": S, "value": B}`` represents the integer B times 10^-S.

CDC feeds use this encoding for database columns with unconstrained precision. The unscaled integer
is big-endian two's complement, and its bytes are base64-encoded in JSON.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    btrim,
    call_function,
    concat,
    conv,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    octet_length,
    pmod,
    regexp_replace,
    split,
    struct,
    substring,
    translate,
    try_add,
    try_multiply,
    unbase64,
    unhex,
    when,
)
from pyspark.sql.types import DecimalType, IntegerType, StringType, StructType

from tallyhouse.functions.binding import bind
from tallyhouse.functions.scalars import MONEY_DIGITS

VARIABLE_SCALE_DECIMAL = (
    StructType().add("scale", IntegerType()).add("value", StringType())
)
HIGH_SCALE_DECIMAL = DecimalType(38, 18)

_BASE64 = r"^[A-Za-z0-9+/]++={0,2}\z"
# At most six bytes, with the sign bit of the first byte clear.
_SMALL_BASE64 = r"^[A-Za-f][A-Za-z0-9+/]{1,7}+={0,2}\z"
_WORD_DIGITS = 16
_WORD_RANGE = Decimal(2**64)
# At or above this scale, even a 38-digit value rounds to zero in every Spark decimal type.
_UNDERFLOW_SCALE = 78


def decode_decimal(
    number: Column, result_type: DecimalType = HIGH_SCALE_DECIMAL
) -> Column:
    """Decode the exact value, then round half away from zero to the scale of ``result_type``.

    Return null unless the scale is present, the value is padded standard base64, the unscaled
    integer has at most 38 digits and the absolute value is below 10^20.
    """
    encoded, scale = number["value"], number["scale"]
    raw_bytes = unbase64(encoded)
    result_scale = result_type.scale
    # Fast path: nearly all values are small enough to skip rounding and range checks.
    is_small = encoded.rlike(_SMALL_BASE64) & scale.between(0, result_scale)
    scale_factors = expr(
        f"array({', '.join(f'1E-{exponent}BD' for exponent in range(result_scale + 1))})"
    )
    small_value = conv(F.hex(raw_bytes), 16, 10).cast("bigint").cast(
        DecimalType(15)
    ) * get(scale_factors, scale)
    return (
        when(octet_length(encoded) % 4 != 0, None)
        .when(is_small, small_value.cast(result_type))
        .when(
            encoded.rlike(_BASE64), _decode_scaled_bytes(raw_bytes, scale, result_type)
        )
    )


def decode_decimal_as_written(
    number: Column, result_type: DecimalType = HIGH_SCALE_DECIMAL
) -> Column:
    """Decode a decimal using the string's raw bytes as the integer, skipping base64 decoding.

    This is intentionally incorrect. It exists to trace figures published by consumers with this bug.
    """
    encoded = number["value"]
    return when(
        encoded != "",
        _decode_scaled_bytes(encoded.cast("binary"), number["scale"], result_type),
    )


def encode_decimal(number: Column) -> Column:
    """A decimal(28,6) with the least scale and the fewest bytes that hold it; null stays null."""
    parts = split(number.cast(DecimalType(28, 6)).cast("string"), "[.]")
    fraction = regexp_replace(parts[1], "0+$", "")
    unscaled = concat(parts[0], fraction).cast(DecimalType(30, 0))
    low = pmod(unscaled, lit(2**48))
    high = call_function("div", unscaled - low, lit(2**48))
    hex_digits = concat(
        lpad(F.hex(high), 16, "0"), lpad(F.hex(low.cast("bigint")), 12, "0")
    )
    trimmed_hex = regexp_replace(
        hex_digits, "^(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))", ""
    )
    fields = length(fraction).alias("scale"), base64(unhex(trimmed_hex)).alias("value")
    return when(number.isNotNull(), struct(*fields))


def _decode_scaled_bytes(
    raw_bytes: Column, scale: Column, result_type: DecimalType
) -> Column:
    clamped_scale = least(greatest(scale, lit(-MONEY_DIGITS)), lit(_UNDERFLOW_SCALE))

    def scale_if_in_range(digits: Column) -> Column:
        significant_digits = length(btrim(digits, lit("-")))
        in_range = (digits == "0") | (significant_digits - MONEY_DIGITS <= scale)
        # Casting "<digits>E<exponent>" rounds exactly once; decimal division would round twice.
        scaled = concat(digits, lit("E"), (-clamped_scale).cast("string")).try_cast(
            result_type
        )
        return when(scale.isNotNull() & in_range, scaled)

    without_sign_padding = regexp_replace(
        F.hex(raw_bytes), "^(?:0+(?=[0-7])|F+(?=[89A-F]))", ""
    )
    return bind(bind(without_sign_padding, _hex_to_decimal_string), scale_if_in_range)


def _hex_to_decimal_string(hex_digits: Column) -> Column:
    """Convert two's-complement hex to a base-10 string, or null if it exceeds 38 digits."""
    # Compute a negative x as -(~x + 1) so that no intermediate exceeds the result's magnitude.
    is_negative = hex_digits >= "8"
    inverted = translate(hex_digits, "0123456789ABCDEF", "FEDCBA9876543210")
    padded_hex = lpad(
        when(is_negative, inverted).otherwise(hex_digits), 2 * _WORD_DIGITS, "0"
    )
    high, low = (
        conv(substring(padded_hex, start, _WORD_DIGITS), 16, 10).cast(
            DecimalType(20, 0)
        )
        for start in (1, _WORD_DIGITS + 1)
    )
    magnitude = try_add(
        try_multiply(high, lit(_WORD_RANGE)), low + is_negative.cast("int")
    )
    digits = concat(when(is_negative, "-").otherwise(""), magnitude.cast("string"))
    return when(length(hex_digits) <= 2 * _WORD_DIGITS, digits)
