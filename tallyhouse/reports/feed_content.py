"""Content audits of the consignment note feed, covering well-formed and malformed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_if,
    expr,
    map_keys,
    posexplode_outer,
    struct,
    try_subtract,
    unix_millis,
    when,
)
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.decimals import (
    VARIABLE_SCALE_DECIMAL,
    decode_decimal,
    decode_decimal_as_written,
)
from tallyhouse.functions.documents import json_values_equal, tag_if_needed
from tallyhouse.operators.changelog import ARRIVAL_ORDER, first_by_arrival
from tallyhouse.operators.envelopes import (
    IMAGES,
    parse_images_as_maps,
    decode_envelopes,
    explode_images,
    deduplicate_map_keys,
    coalesce_images,
    may_have_both_images,
)
from tallyhouse.operators.evaluation import with_pushdown_barrier
from tallyhouse.reports.changes import NOTE_ID_FIELD, decode_changes, filter_well_formed
from tallyhouse.reports.ledger import window_day
from tallyhouse.sources.tables import MESSAGE_ID_COLUMNS

# The source table's columns for VAT and freight.
VAT_FIELD = "tong_vat"
DECIMAL_FIELDS = (VAT_FIELD, "tong_cuoc_vnd")
DELAY_LIMITS_MS = {"over_second": 1_000, "over_minute": 60_000, "over_hour": 3_600_000}


def count_change_kinds(messages: DataFrame) -> DataFrame:
    """Count messages by day, change kind (inferred from the images) and declared operation."""
    return (
        decode_envelopes(messages, StructType())
        .fillna({"kind": "none", "op": "missing"})
        .groupBy(window_day(), "kind", "op")
        .agg(count("*").alias("messages"))
    )


def compute_commit_delays(messages: DataFrame) -> DataFrame:
    """Compute daily statistics on the delay between a change's source commit and first message.

    Includes every envelope with a commit time, regardless of its images. Later duplicates of a
    note id and LSN don't affect the delay; they count as ``resent`` on the first message's day.
    """
    delays = decode_envelopes(messages, StructType([NOTE_ID_FIELD])).select(
        *ARRIVAL_ORDER,
        "lsn",
        coalesce_images()[NOTE_ID_FIELD.name].alias("note_id"),
        try_subtract(unix_millis("msg_ts"), "committed_ms").alias("delay"),
    )
    fallback_key = when(
        expr("note_id IS NULL OR lsn IS NULL"), struct(*MESSAGE_ID_COLUMNS)
    )
    delay = col("first.delay")
    return (
        delays.where("delay IS NOT NULL")
        .groupBy("note_id", "lsn", fallback_key)
        .agg(
            first_by_arrival(window_day(), "delay").alias("first"),
            count("*").alias("copies"),
        )
        .groupBy("first.window_day")
        .agg(
            count("*").alias("changes"),
            *(
                count_if(delay > limit).alias(name)
                for name, limit in DELAY_LIMITS_MS.items()
            ),
            F.max(delay).alias("max_delay_ms"),
            expr("sum(copies - 1) AS resent"),
        )
    )


def decode_decimal_fields(
    messages: DataFrame, fields: tuple[str, ...] = DECIMAL_FIELDS
) -> DataFrame:
    """Decode the variable-scale decimals in every image; ``decoded`` is null if malformed."""
    return (
        explode_images(
            decode_envelopes(messages, _build_decimal_schema(*fields)),
            *MESSAGE_ID_COLUMNS,
        )
        .unpivot([*MESSAGE_ID_COLUMNS, "image"], list(fields), "field", "number")
        .where("number IS NOT NULL")
        .select(
            *MESSAGE_ID_COLUMNS,
            "image",
            "field",
            decode_decimal(col("number")).alias("decoded"),
        )
    )


def compare_raw_and_decoded_vat(messages: DataFrame) -> DataFrame:
    """Return the main image's VAT as read without base64 decoding, and as correctly decoded."""
    vat = col("vat")
    return (
        decode_envelopes(messages, _build_decimal_schema(VAT_FIELD))
        .select(*MESSAGE_ID_COLUMNS, coalesce_images()[VAT_FIELD].alias("vat"))
        .where("vat.scale IS NOT NULL AND vat.value <> ''")
        .select(
            *MESSAGE_ID_COLUMNS,
            decode_decimal_as_written(vat).alias("as_written"),
            decode_decimal(vat).alias("decoded"),
        )
    )


def count_changed_fields(messages: DataFrame) -> DataFrame:
    """Count the well-formed updates that change each field, and those that change no other."""
    document = col("msg_value").cast("string")
    candidates = messages.where(may_have_both_images(document))
    updates = (
        filter_well_formed(decode_changes(candidates))
        .where("kind = 'update'")
        .select(tag_if_needed(document).alias("document"))
        .select(parse_images_as_maps(col("document")).alias("images"))
        .select(
            *(
                deduplicate_map_keys(col(f"images.{image}")).alias(image)
                for image in IMAGES
            )
        )
    )
    before, after = map(col, IMAGES)
    field_names = array_union(map_keys(before), map_keys(after))
    changed_fields = F.filter(
        field_names, lambda name: ~json_values_equal(before[name], after[name])
    )
    return (
        with_pushdown_barrier(updates, {"fields": changed_fields}, keep=[])
        .selectExpr("explode(fields) AS field", "size(fields) = 1 AS alone")
        .groupBy("field")
        .agg(count("*").alias("updates"), count_if("alone").alias("sole_updates"))
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Count the main images in which each field is populated, null or absent, per day."""
    parsed = messages.select(
        window_day(), parse_images_as_maps(col("msg_value").cast("string")).alias("i")
    )
    main_image = deduplicate_map_keys(coalesce("i.after", "i.before"))
    images = with_pushdown_barrier(
        parsed, {"image": main_image}, keep=["window_day"]
    ).where("image IS NOT NULL")
    # Count images by their first exploded row; every image, even an empty one, has exactly one.
    counts = (
        images.select(
            "window_day", posexplode_outer("image").alias("at", "field", "value")
        )
        .groupBy("window_day", "field")
        .agg(
            count("value").alias("filled"),
            count_if(col("value").isNull()).alias("nulls"),
            count_if(expr("coalesce(at, 0) = 0")).alias("images"),
        )
    )
    images_per_day = F.sum("images").over(Window.partitionBy("window_day"))
    return (
        counts.withColumn("absent", images_per_day - col("filled") - col("nulls"))
        .where("field IS NOT NULL")
        .drop("images")
    )


def _build_decimal_schema(*fields: str) -> StructType:
    return StructType([StructField(name, VARIABLE_SCALE_DECIMAL) for name in fields])
