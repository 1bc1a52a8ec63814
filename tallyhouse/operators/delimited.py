"""Validate and parse headerless, unquoted delimited lines into typed records.

Fields are trimmed of spaces and control characters, and extra fields are ignored. A single regex
validates the whole line; its fields are then extracted and cast without further regex matching.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index, when

from tallyhouse.functions.scalars import trim_blanks


@dataclass(frozen=True)
class RecordFormat:
    """The leading fields of ``line_text``. Those not in ``text_fields`` are positive integers."""

    fields: tuple[str, ...]
    text_fields: tuple[str, ...] = ()
    separator: str = ","

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in "+-0123456789":
            raise ValueError(f"can't separate fields by {self.separator!r}")

    @cached_property
    def values(self) -> dict[str, Column]:
        """Typed column expressions by field name. Only meaningful for valid lines."""
        values = {}
        for position, name in enumerate(self.fields, 1):
            line_prefix = substring_index("line_text", self.separator, position)
            text = substring_index(line_prefix, self.separator, -1)
            values[name] = (
                trim_blanks(text) if name in self.text_fields else text.try_cast("int")
            )
        return values

    @cached_property
    def is_valid(self) -> Column:
        """Whether no field is empty and all numbers are positive 32-bit integers. Never null."""
        positive_checks = (number > 0 for number in self._numbers)
        return reduce(
            and_, positive_checks, self._has_shape(check_digits=True)
        ).eqNullSafe(True)

    @cached_property
    def reason(self) -> Column:
        """The reason a line is invalid: ``missing_field``, ``bad_number`` or ``not_positive``."""
        cast_checks = (number.isNotNull() for number in self._numbers)
        return (
            when(~self._has_shape(check_digits=False), "missing_field")
            .when(
                reduce(and_, cast_checks, self._has_shape(check_digits=True)),
                "not_positive",
            )
            .otherwise("bad_number")
        )

    @property
    def _numbers(self) -> list[Column]:
        return [
            value for name, value in self.values.items() if name not in self.text_fields
        ]

    def _has_shape(self, *, check_digits: bool) -> Column:
        separator = rf"\x{{{ord(self.separator):x}}}"
        padding = rf"[\x00-\x20&&[^{separator}]]*+"
        nonempty_re = f"{padding}[^{separator}]++"
        integer_re = f"{padding}[+-]?[0-9]++{padding}"
        number_re = integer_re if check_digits else nonempty_re
        patterns = (
            nonempty_re if name in self.text_fields else number_re
            for name in self.fields
        )
        return col("line_text").rlike(rf"^{separator.join(patterns)}(?:{separator}|\z)")


def parse_valid_records(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return the valid lines with their fields parsed into typed columns."""
    return lines.where(record_format.is_valid).withColumns(record_format.values)


def get_invalid_lines(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return the invalid lines unchanged, with a rejection ``reason`` column."""
    return lines.where(~record_format.is_valid).withColumn(
        "reason", record_format.reason
    )
