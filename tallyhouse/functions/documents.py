"""Strict JSON parsing in which an invalid field does not affect the other fields.

Each scalar is parsed from its text, quoted or not, and becomes null if that text is invalid for its
type. There are two parsing paths, which agree whenever both return a result:

* Fast path: in a *regular* document, scalars are formatted as their schema types suggest.
  ``parse_typed`` parses it in a single pass of Spark's parser, and ``extract_regular_value``
  returns null for any document that it cannot verify as regular.
* Fallback: any document can be *tagged* to preserve each scalar's original text, then parsed with
  ``read_tagged``. This takes several passes and is intended for the few irregular documents.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    lit,
    regexp_replace,
    split,
    struct,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.binding import bind
from tallyhouse.functions.scalars import MONEY, MONEY_DIGITS, parse_integer, parse_money

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SCALARS = (StringType, IntegerType, LongType, DoubleType, BooleanType)

# Randomized so that input documents cannot predict the field name.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = rf'"{_STRING_BODY}"'
# Captures the text before the next scalar value, then the value: a string body or unquoted literal.
_NEXT_SCALAR = rf'\G((?:[^"0-9tf-]++|{_STRING}(?=\s*+:))*+)(?:"({_STRING_BODY})"|(true|false|[0-9.eE+-]++))'
_NULL_MEMBER_OR_COMMA = rf"{_STRING}:null|,|({_STRING})"
# For string fields, Spark's parser reformats fractions and -0, and serializes containers as JSON.
_MAY_BE_REFORMATTED = r'^(?:[\[{]|-?[0-9]++\.|0\z|"-?Infinity)'
# Matches a number that would be reformatted, or a string that could be mistaken for a container.
# A colon after a digit is part of a time of day, not the start of a value.
_NEEDS_TAGS = r'[:\[,](?<![0-9]:)\s*+(?:-0|-?[0-9]++[.eE]|"[\[{\\])'


def is_json_object(document: Column) -> Column:
    """Check whether the entire document is a single JSON object in valid UTF-8."""
    parsed = _parse_wrapped(
        document, _build_wrapper_schema(StructType()), _STRICT_JSON_OPTIONS
    )
    return bind(parsed, _unwrap_document).isNotNull()


def parse_typed(document: Column, schema: StructType) -> Column:
    """Parse a document in a single pass. Read the result with ``extract_regular_value``.

    The schema may contain structs, strings, integers, doubles, booleans and decimals. Decimals
    represent monetary amounts, which are regular if written as a number or as plain quoted digits.
    """
    parsed = parse_checked(document, _to_wire_type(schema))
    decimal_fields = sorted(set(_iter_decimal_field_names(schema)))
    return (
        when(~_has_unsafe_decimal(document, decimal_fields), parsed)
        if decimal_fields
        else parsed
    )


def extract_regular_value(parsed: Column, schema: StructType) -> Column:
    """Return the ``parse_typed`` result cast to ``schema``, or null if the document is irregular."""
    is_regular = parsed["error"].isNull()
    for string_col in _iter_string_columns(get(parsed[_SENTINEL_FIELD], 0), schema):
        is_regular &= ~string_col.rlike(_MAY_BE_REFORMATTED).eqNullSafe(True)
    return when(
        is_regular, _unwrap_document(parsed).dropFields(_SENTINEL_FIELD).cast(schema)
    )


def parse_checked(document: Column, schema: StructType) -> Column:
    """Apply ``from_json``, recording whether the document is well-formed and matches the schema."""
    wrapper_schema = _build_wrapper_schema(schema).add("error", "string")
    return _parse_wrapped(
        document,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )


def checked_value(parsed: Column) -> Column:
    """Return the ``parse_checked`` result if it is a JSON object matching the schema, else null."""
    return when(
        parsed["error"].isNull(), _unwrap_document(parsed).dropFields(_SENTINEL_FIELD)
    )


def tag_scalars(document: Column) -> Column:
    """Rewrite valid JSON so that every non-null scalar value becomes the string ``=<its text>``.

    Spark's parsers normalize ``1.50`` to ``1.5`` and cannot distinguish ``"[]"`` from ``[]`` once
    both are strings. Tagged values keep their original text and never resemble objects or arrays.
    """
    return regexp_replace(document, _NEXT_SCALAR, '$1"=$2$3"')


def extract_tagged_members(tagged: Column, names: Iterable[str]) -> Column:
    """Extract the named fields of a tagged object as tagged strings. Non-objects have no fields."""
    return from_json(
        tagged, StructType([StructField(name, StringType()) for name in names])
    )


def read_tagged(tagged: Column, data_type: DataType) -> Column:
    """Convert a tagged value to ``data_type``.

    A struct is null only if the value is missing or null. Any other non-object value produces a
    struct of nulls.
    """
    if isinstance(data_type, StructType):

        def build_struct(members: Column) -> Column:
            fields = (
                read_tagged(members[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
            return struct(*fields)

        return when(
            tagged.isNotNull(),
            bind(extract_tagged_members(tagged, data_type.names), build_struct),
        )
    text = get(split(tagged, "^=", 2), 1)
    if isinstance(data_type, (IntegerType, LongType)):
        return parse_integer(text, data_type)
    if isinstance(data_type, DecimalType):
        return bind(text, parse_money).try_cast(data_type)
    return text.try_cast(data_type)


def tag_if_needed(document: Column) -> Column:
    """Apply ``tag_scalars`` only to the few documents whose values are ambiguous as strings."""
    return when(document.rlike(_NEEDS_TAGS), tag_scalars(document)).otherwise(document)


def json_values_equal(left: Column, right: Column) -> Column:
    """Check whether two fields of one ``tag_if_needed`` document, parsed as strings, are equal."""
    both_containers = left.rlike(r"^[\[{]") & right.rlike(r"^[\[{]")
    containers_equal = both_containers & (
        comparable(tag_scalars(left)) == comparable(tag_scalars(right))
    )
    return left.eqNullSafe(right) | containers_equal.eqNullSafe(True)


def comparable(tagged: Column) -> Column:
    """Canonicalize a tagged value for comparison, ignoring field order and null fields."""
    sorted_json = to_json(try_parse_json(tagged))
    canonical = regexp_replace(sorted_json, _NULL_MEMBER_OR_COMMA, "$1")
    return coalesce(when(~tagged.startswith("="), canonical), tagged)


def _build_wrapper_schema(schema: StructType) -> StructType:
    return StructType().add(
        _SENTINEL_FIELD,
        ArrayType(StructType([*schema]).add(_SENTINEL_FIELD, "boolean")),
    )


def _parse_wrapped(
    document: Column, wrapper_schema: StructType, options: dict[str, str]
) -> Column:
    # ``from_json`` ignores trailing content after the first value, so wrap the document in an array
    # with a sentinel after it. A document that closes the array early cannot forge the sentinel.
    wrapped = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        document,
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    return when(is_valid_utf8(document), from_json(wrapped, wrapper_schema, options))


def _unwrap_document(parsed: Column) -> Column:
    return when(
        get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD],
        get(parsed[_SENTINEL_FIELD], 0),
    )


def _has_unsafe_decimal(document: Column, names: Iterable[str]) -> Column:
    """Check whether any of the named fields may be unsafe for Spark to parse as a decimal.

    Spark accepts commas and non-ASCII digits in quoted values, and fully expands any exponent.
    """
    unsafe_pattern = (
        r'(?:"(?!-?[0-9]{1,20}+(?:\.[0-9]{1,20}+)?")|[0-9.-]++[eE][+-]?[0-9]{3})'
    )
    has_escaped_name = document.contains("\\u00") & document.rlike(r"\\u00[3-7]")
    matches = (
        document.rlike(rf'"\Q{name}\E"\s*+:\s*+{unsafe_pattern}') for name in names
    )
    return reduce(or_, matches, has_escaped_name)


def _iter_decimal_field_names(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, DecimalType):
            yield field.name
        elif isinstance(field.dataType, StructType):
            yield from _iter_decimal_field_names(field.dataType)


def _to_wire_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _to_wire_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, DecimalType):
        return DecimalType(MONEY_DIGITS + MONEY.scale, MONEY.scale)
    if isinstance(data_type, _JSON_SCALARS):
        return data_type
    raise TypeError(
        f"JSON has no {data_type.simpleString()}; declare the field as a string"
    )


def _iter_string_columns(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StringType):
        yield value
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_columns(value[field.name], field.dataType)
