"""Queries that decode, inspect and audit the change feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import change_feed
from tallyhouse.plans import inputs, replays
from tallyhouse.reports import feed_content, topics
from tallyhouse.sinks.files import read_batches
from tallyhouse.sources.tables import MESSAGE_ID_COLUMNS, read_table
from tallyhouse.storage import create_scratch_folder
from tallyhouse.streaming.tail import start_tail


def consignment_changes_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed messages into a typed table of changes, classified by kind."""
    messages = inputs.read_note_messages(spark, data_dir)
    return change_feed.write_changes(
        messages, create_scratch_folder(spark, "changes")
    ).drop("window_day")


def change_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message excluded from the ledger, with its rejection reason."""
    messages = inputs.read_note_messages(spark, data_dir)
    dead_letters = change_feed.write_dead_letters(
        messages, create_scratch_folder(spark, "dead-letters")
    )
    return dead_letters.select(*MESSAGE_ID_COLUMNS, "reason")


def change_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily messages by inferred change kind and declared operation to expose mismatches."""
    return feed_content.count_change_kinds(inputs.read_note_messages(spark, data_dir))


def varscale_decimal_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every variable-scale decimal in the feed to its exact value."""
    return feed_content.decode_decimal_fields(
        inputs.read_note_messages(spark, data_dir)
    )


def varscale_decimal_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each message's VAT read without base64 decoding to the correctly decoded value."""
    return feed_content.compare_raw_and_decoded_vat(
        inputs.read_note_messages(spark, data_dir)
    )


def changed_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates that change each field, including fields that no report uses."""
    return feed_content.count_changed_fields(inputs.read_note_messages(spark, data_dir))


def image_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, null and missing values per field and day to detect schema drift."""
    return feed_content.profile_fields(inputs.read_note_messages(spark, data_dir))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit both topics for offset gaps and partition skew."""
    return topics.audit_offsets(_read_topics(spark, data_dir))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure message lateness and how many messages a five-minute watermark would drop."""
    return topics.audit_lateness(read_table(spark, data_dir, "consignment_topic"))


def commit_delay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's lag behind the source database, which limits report freshness."""
    return feed_content.compute_commit_delays(
        inputs.read_note_messages(spark, data_dir)
    )


def topic_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent keys per partition of both topics to diagnose skew."""
    return topics.find_hot_keys(_read_topics(spark, data_dir))


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the product topic to the latest message per key, dropping tombstoned keys."""
    messages = read_table(spark, data_dir, "product_topic")
    compacted = change_feed.compact_topic(
        messages, create_scratch_folder(spark, "compacted")
    )
    return compacted.select(*MESSAGE_ID_COLUMNS, "msg_ts", "superseded")


def topic_tail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the product topic and return every key and value as text."""
    output_dir = create_scratch_folder(spark, "tail")
    replays.replay_unordered(
        spark, data_dir, "product_topic", partial(start_tail, output=output_dir)
    )
    schema = topics.decode_as_text(read_table(spark, data_dir, "product_topic")).schema
    return read_batches(spark, output_dir, schema)


def _read_topics(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    topic_names = ("consignment_topic", "product_topic")
    return {name: read_table(spark, data_dir, name) for name in topic_names}
