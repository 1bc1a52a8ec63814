"""Date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_DAY = 86_400
# Inclusive epoch millisecond bounds for years 1 to 9999.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def epoch_ms_to_timestamp(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null outside years 1 to 9999."""
    return timestamp_millis(when(epoch_ms.between(*_EPOCH_MS_RANGE), epoch_ms))


def to_local_date(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return a timestamp's date in ``zone``, a region ID or an offset such as ``+07:00``."""
    local_ts = timestamp if zone == "UTC" else from_utc_timestamp(timestamp, zone)
    return date_from_unix_date(
        floor(unix_seconds(local_ts) / SECONDS_PER_DAY).cast("int")
    )


def first_open_day(
    high_watermark: Column | str, allowed_lateness_seconds: int, zone: str = "UTC"
) -> Column:
    """Return the earliest open day: the date of ``high_watermark`` minus the allowed lateness."""
    return to_local_date(
        timestamp_seconds(unix_seconds(high_watermark) - allowed_lateness_seconds), zone
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(date_col, "month")
