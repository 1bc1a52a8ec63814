"""Render and parse customer report changes as upsert statements, one per line.

Each line is valid PostgreSQL, so existing tools can apply it. This library never executes the
statements: it matches the exact template, parses the four values and treats any other line as
malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    rtrim,
    struct,
    substring,
    substring_index,
    when,
    year,
)

from tallyhouse.functions.scalars import (
    MONEY_LIMIT,
    MONEY_TOTAL,
    parse_date,
    parse_integer,
    parse_money,
    plain_money,
)

DEFAULT_TABLE = "test"
MAX_CODE_LENGTH = 36

# The text of a statement before and after its values: 'CODE', 'DATE', VOLUME, REVENUE.
_UPSERT_PREFIX = (
    "INSERT INTO {table} (ma_khgui, ngay_nhap_may, san_luong, doanh_thu) VALUES ("
)
_UPSERT_SUFFIX = (
    ") ON CONFLICT (ma_khgui, ngay_nhap_may) DO UPDATE SET "
    "san_luong = {table}.san_luong + EXCLUDED.san_luong, "
    "doanh_thu = {table}.doanh_thu + EXCLUDED.doanh_thu"
)
_VALUES_PATTERN = r"^'(?:[^']++|'')*+', '[^',]*+', [^,]*+, [^,]*+\z"


def can_render(
    code: Column, entry_date: Column, volume: Column, revenue: Column
) -> Column:
    """Return whether the values can round-trip through a single-line statement. Never null."""
    is_renderable = (
        (length(code) <= MAX_CODE_LENGTH)
        & ~code.rlike("[\r\n]")
        & year(entry_date).between(1, 9999)
        & volume.try_cast("int").isNotNull()
        & (F.abs(revenue) < MONEY_LIMIT)
    )
    return coalesce(is_renderable, lit(False))


def render_statement(
    code: Column,
    entry_date: Column,
    volume: Column,
    revenue: Column,
    table: str = DEFAULT_TABLE,
) -> Column:
    """Build an upsert that adds ``volume`` and ``revenue`` to a key, escaping the customer code."""
    values = concat_ws(
        ", ",
        _quote(replace(code, lit("'"), lit("''"))),
        _quote(entry_date.cast("string")),
        volume.cast("string"),
        revenue.cast(MONEY_TOTAL).cast("string"),
    )
    prefix = _UPSERT_PREFIX.format(table=table)
    suffix = _UPSERT_SUFFIX.format(table=table)
    return concat(lit(prefix), values, lit(suffix + " "))


def extract_values_clause(line: Column, table: str = DEFAULT_TABLE) -> Column:
    """Extract the text inside ``VALUES (...)``, or null if the line doesn't match the template."""
    prefix = _UPSERT_PREFIX.format(table=table)
    suffix = _UPSERT_SUFFIX.format(table=table)
    text = rtrim(line)
    prefix_len = len(prefix.encode())
    template_len = len((prefix + suffix).encode())
    values = substring(
        text.cast("binary"), prefix_len + 1, octet_length(text) - template_len
    )
    return when(line.startswith(prefix) & text.endswith(suffix), values.cast("string"))


def split_values(values: Column) -> Column:
    """Split ``extract_values_clause`` output into a struct of four strings, or null if malformed.

    Only the customer code can contain a comma, so the other fields are indexed from the end.
    """

    def get_field_from_end(position: int) -> Column:
        return substring_index(substring_index(values, ", ", -position), ", ", 1)

    raw_fields = struct(
        regexp_extract(values, "^'((?:[^']++|'')*+)", 1).alias("code"),
        btrim(get_field_from_end(3), lit("'")).alias("day"),
        get_field_from_end(2).alias("volume"),
        get_field_from_end(1).alias("revenue"),
    )
    return when(values.rlike(_VALUES_PATTERN), raw_fields)


def parse_values(raw_fields: Column) -> dict[str, Column]:
    """Parse the ``split_values`` struct into typed columns. Invalid fields become null."""
    code = replace(raw_fields["code"], lit("''"), lit("'"))
    return {
        "customer_code": when(length(code) <= MAX_CODE_LENGTH, code),
        "entry_date": parse_date(raw_fields["day"]),
        "volume": parse_integer(raw_fields["volume"]),
        "revenue": coalesce(
            plain_money(raw_fields["revenue"]), parse_money(raw_fields["revenue"])
        ),
    }


def _quote(text: Column) -> Column:
    return concat(lit("'"), text, lit("'"))
