"""Convert the notes snapshot to CDC messages, so streams include notes that predate the feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, pmod, rpad, struct, to_json, when
from pyspark.sql.types import DecimalType, StructField, StructType, TimestampNTZType

from tallyhouse.functions.decimals import VARIABLE_SCALE_DECIMAL, encode_decimal
from tallyhouse.operators.envelopes import decode_envelopes
from tallyhouse.reports.changes import NOTE_ID_FIELD
from tallyhouse.reports.feed_content import DECIMAL_FIELDS

# The source table's customer code column, used as the feed's message key.
_KEY_FIELD = "ma_khgui"
_CREATION_TIME = 0


def build_snapshot_messages(
    snapshot: DataFrame, sent_at: datetime, topic: str, num_partitions: int = 8
) -> DataFrame:
    """Build a full-row message per note, at LSN 0 so that any real change takes precedence.

    The note id is used as the offset, so the same snapshot always produces the same messages.
    """
    note_id = col(NOTE_ID_FIELD.name)
    payload = struct(
        lit(None).cast("string").alias("before"),
        struct(
            *(_encode_field(field).alias(field.name) for field in snapshot.schema)
        ).alias("after"),
        struct(lit(0).alias("lsn")).alias("source"),
        lit("r").alias("op"),
    )
    value = to_json(struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    key = when(col(_KEY_FIELD).isNotNull(), to_json(struct(_KEY_FIELD)))
    return snapshot.select(
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        lit(topic).alias("topic"),
        pmod(note_id, lit(num_partitions)).cast("int").alias("msg_partition"),
        note_id.alias("msg_offset"),
        lit(sent_at).alias("msg_ts"),
        lit(_CREATION_TIME).alias("msg_ts_type"),
    )


def summarize_published_notes(messages: DataFrame) -> DataFrame:
    """Return each message's note id, key and value as text, and the encoding of its two decimals."""
    decimal_fields = [
        StructField(name, VARIABLE_SCALE_DECIMAL) for name in DECIMAL_FIELDS
    ]
    return decode_envelopes(
        messages, StructType([NOTE_ID_FIELD, *decimal_fields])
    ).selectExpr(
        f"after.{NOTE_ID_FIELD.name} AS note_id",
        "string(msg_key) AS key_text",
        "string(msg_value) AS value_text",
        *(
            f"after.{field}.{subfield} AS {prefix}_{subfield}"
            for prefix, field in zip(("vat", "freight"), DECIMAL_FIELDS)
            for subfield in VARIABLE_SCALE_DECIMAL.names
        ),
    )


def _encode_field(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, DecimalType):
        return encode_decimal(value)
    if isinstance(field.dataType, TimestampNTZType):
        # Date formatting would use the session time zone and shift times that fall in a DST gap.
        text = value.cast("string")
        return concat(text.substr(1, 19), lit("."), rpad(text.substr(21, 3), 3, "0"))
    return value
