"""Decoding and validation of the consignment note CDC feed.

A message is *well-formed* if it has an image and each of its images has a customer code, an
entry date, an amount and a VAT. An *incomplete update* has an update ``op`` but no before
image: it is well-formed, but the ledger can't determine which values to reverse.
"""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, length, struct, substring, when
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyhouse.functions.decimals import VARIABLE_SCALE_DECIMAL, decode_decimal
from tallyhouse.functions.scalars import MONEY, MONEY_TOTAL, parse_date
from tallyhouse.functions.statements import MAX_CODE_LENGTH
from tallyhouse.operators.envelopes import IMAGES, decode_envelopes, coalesce_images
from tallyhouse.sources.tables import MESSAGE_ID_COLUMNS

# The source table's columns for note id, customer code, entry time, amount including VAT, and VAT.
NOTE_SCHEMA = (
    StructType()
    .add("id_phieugui", LongType())
    .add("ma_khgui", StringType())
    .add("ngay_nhap_may", StringType())
    .add("tong_tien", MONEY)
    .add("tong_vat", VARIABLE_SCALE_DECIMAL)
)
NOTE_ID_FIELD = NOTE_SCHEMA["id_phieugui"]
# Paid (1) or unpaid (0). Only requested by jobs that track payments.
PAID_FIELD = StructField("da_thanh_toan", IntegerType())


def decode_changes(
    messages: DataFrame, extra_fields: tuple[StructField, ...] = ()
) -> DataFrame:
    """Decode each message's envelope and add validation columns.

    The images hold ``note_id``, ``customer_code``, ``entry_date``, ``amount``, ``vat`` and any
    ``extra_fields``. ``defect`` is the reason a message is malformed, or null if it is well-formed;
    ``incomplete`` flags incomplete updates.
    """
    row_schema = StructType([*NOTE_SCHEMA, *extra_fields])
    return decode_envelopes(
        messages, row_schema, partial(_parse_note_image, extra_fields)
    ).withColumns(
        {
            "defect": _defect_reason(),
            "incomplete": expr("op <=> 'u' AND before IS NULL"),
        }
    )


def filter_well_formed(changes: DataFrame) -> DataFrame:
    """Return the decoded changes that have no defect."""
    return changes.where("defect IS NULL")


def get_note_changes(changes: DataFrame) -> DataFrame:
    """Return well-formed changes with a nullable ``note_id`` taken from the main image."""
    return filter_well_formed(changes).withColumn(
        "note_id", coalesce_images()["note_id"]
    )


def net_revenue(image: Column) -> Column:
    """Return an image's amount excluding VAT."""
    return (image["amount"] - image["vat"]).cast(MONEY_TOTAL)


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Flatten each well-formed message into one row of before and after values."""
    image_cols = (
        column
        for image in IMAGES
        for column in (
            col(f"{image}.customer_code").alias(f"{image}_customer"),
            col(f"{image}.entry_date").alias(f"{image}_date"),
            col(f"{image}.amount").cast(MONEY_TOTAL).alias(f"{image}_amount"),
            col(f"{image}.vat").cast(MONEY_TOTAL).alias(f"{image}_vat"),
        )
    )
    return filter_well_formed(changes).select(
        *MESSAGE_ID_COLUMNS, "msg_ts", "kind", *image_cols
    )


@cache
def _parse_note_image(extra_fields: tuple[StructField, ...], image: str) -> Column:
    raw = col(image)
    code, vat = raw["ma_khgui"], raw["tong_vat"]
    note = struct(
        raw["id_phieugui"].alias("note_id"),
        when(length(code) <= MAX_CODE_LENGTH, code).alias("customer_code"),
        parse_date(substring(raw["ngay_nhap_may"], 1, 10)).alias("entry_date"),
        raw["tong_tien"].alias("amount"),
        when(vat.isNull(), 0).otherwise(decode_decimal(vat, MONEY)).alias("vat"),
        *(raw[field.name].alias(field.name) for field in extra_fields),
    )
    return when(raw.isNotNull(), note)


@cache
def _defect_reason() -> Column:
    def is_missing(field: str) -> Column:
        before, after = (
            col(i).isNotNull() & col(f"{i}.{field}").isNull() for i in IMAGES
        )
        return before | after

    field_defect = (
        when(is_missing("customer_code"), "bad_customer")
        .when(is_missing("entry_date"), "bad_date")
        .when(is_missing("amount"), "bad_amount")
        .when(is_missing("vat"), "bad_vat")
    )
    return coalesce("defect", field_defect)
