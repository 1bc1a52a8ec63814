"""Parse CDC envelopes: ``{"payload": {"before": ROW, "after": ROW, "source": {...}, "op": ...}}``.

An *image* is a ``before`` or ``after`` value that is a JSON object. The *main image* is the after
image, or the before image for a delete. The row schema is a parameter, and fields outside it are
skipped by the parser.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    expr,
    from_json,
    map_entries,
    map_from_entries,
    map_keys,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.binding import bind
from tallyhouse.functions.documents import (
    checked_value,
    is_json_object,
    parse_checked,
    parse_typed,
    read_tagged,
    extract_regular_value,
    tag_scalars,
    extract_tagged_members,
)
from tallyhouse.operators.evaluation import with_pushdown_barrier

IMAGES = ("before", "after")

_HAS_BEFORE, _HAS_AFTER = (f"_payload.{image} IS NOT NULL" for image in IMAGES)
_DEFECT_SQL = f"""CASE WHEN msg_value IS NULL THEN 'tombstone' WHEN _payload IS NULL THEN 'not_json'
    WHEN NOT ({_HAS_BEFORE} OR {_HAS_AFTER}) THEN 'no_image' END"""
_CHANGE_KIND_SQL = f"""CASE WHEN {_HAS_BEFORE} AND {_HAS_AFTER} THEN 'update'
    WHEN {_HAS_AFTER} THEN 'insert' WHEN {_HAS_BEFORE} THEN 'delete' END"""


def envelope_schema(image_type: DataType) -> StructType:
    """Build the schema of the envelope fields that are read, with images of ``image_type``."""
    payload = (
        StructType()
        .add("before", image_type)
        .add("after", image_type)
        .add("source", StructType().add("lsn", LongType()).add("ts_ms", LongType()))
        .add("op", StringType())
    )
    return StructType().add("payload", payload)


def decode_envelopes(
    messages: DataFrame,
    row_schema: StructType,
    read_image: Callable[[str], Column] = col,
) -> DataFrame:
    """Parse each ``msg_value``. No message is dropped, and none can fail the job.

    Adds these columns:

    * ``defect``: why there is no image, or null. One of ``tombstone``, ``not_json`` (the value
      isn't exactly one UTF-8 JSON object) or ``no_image``.
    * ``kind``: ``insert``, ``update`` or ``delete``, inferred only from the images; null if none.
    * ``before``, ``after``: the images as ``row_schema``, with unparseable fields set to null; or
      the result of calling ``read_image`` with each image's column name.
    * ``op``: the operation declared in the message.
    * ``lsn``, ``committed_ms``: the source log position and the commit timestamp.
    """
    columns = {
        "defect": expr(_DEFECT_SQL),
        "kind": expr(_CHANGE_KIND_SQL),
        **{image: read_image(f"_payload.{image}") for image in IMAGES},
        "op": col("_payload.op"),
        "lsn": col("_payload.source.lsn"),
        "committed_ms": col("_payload.source.ts_ms"),
    }
    first_pass, payload = _build_payload_columns(row_schema)
    parsed_df = messages.withColumn("_parsed", first_pass).withColumn(
        "_payload", payload
    )
    return with_pushdown_barrier(parsed_df, columns, keep=messages.columns)


def may_have_both_images(document: Column) -> Column:
    """Return a prefilter, far cheaper than parsing, that matches all updates and little else."""
    has_before, has_after = (
        document.rlike(rf'"{image}"\s*+:\s*+\{{') for image in IMAGES
    )
    has_escaped_letter = document.rlike(r"\\u00[67]")
    return (has_before & has_after) | has_escaped_letter


def parse_images_as_maps(document: Column) -> Column:
    """Parse an envelope's images as maps of field name to string value, including unknown fields."""
    map_type = MapType(StringType(), StringType())
    schema = StructType().add(
        "payload", StructType([StructField(image, map_type) for image in IMAGES])
    )
    fallback = when(is_json_object(document), from_json(document, schema))
    return coalesce(bind(parse_checked(document, schema), checked_value), fallback)[
        "payload"
    ]


def deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last entry for each key, since Spark's JSON parser preserves duplicate keys."""
    keys = map_keys(map_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    deduplicated = map_from_entries(F.filter(map_entries(map_col), is_last_occurrence))
    return when(has_duplicates, deduplicated).otherwise(map_col)


def coalesce_images() -> Column:
    """Return the after image, falling back to the before image."""
    return coalesce("after", "before")


def explode_images(changes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per image, with ``keep_cols``, ``image`` (its name) and the image's fields."""
    structs_sql = ", ".join(
        f"struct('{image}' AS image, {image} AS _row)" for image in IMAGES
    )
    images = changes.selectExpr(*keep_cols, f"inline(array({structs_sql}))").where(
        "_row IS NOT NULL"
    )
    return images.selectExpr(*keep_cols, "image", "_row.*")


# Building these expressions takes hundreds of JVM calls, so they are cached per row schema.
@cache
def _build_payload_columns(row_schema: StructType) -> tuple[Column, Column]:
    """Return the first-pass parse of ``msg_value`` and the payload that reads it as ``_parsed``."""
    document = col("msg_value").cast("string")
    schema = envelope_schema(row_schema)
    fast_path = extract_regular_value(col("_parsed"), schema)["payload"]
    fallback = when(
        is_json_object(document),
        _parse_payload_lenient(document, schema["payload"].dataType),
    )
    return parse_typed(document, schema), coalesce(fast_path, fallback)


def _parse_payload_lenient(document: Column, payload_type: StructType) -> Column:
    """Parse a JSON object's typed payload, regardless of value formatting. Never returns null."""

    def parse_field(payload: Column, field: StructField) -> Column:
        tagged = payload[field.name]
        if field.name in IMAGES:
            tagged = when(tagged.startswith("{"), tagged)
        return read_tagged(tagged, field.dataType).alias(field.name)

    envelope = extract_tagged_members(tag_scalars(document), ["payload"])
    members = extract_tagged_members(envelope["payload"], payload_type.names)
    return bind(
        members,
        lambda payload: struct(*(parse_field(payload, f) for f in payload_type)),
    )
