"""Streaming source for a live Kafka topic, with the same schema as an archived topic.

Spark's Kafka connector (``org.apache.spark:spark-sql-kafka-0-10_2.13``) must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.session import get_settings_by_prefix, get_max_tasks_per_batch

SCHEME = "kafka://"
SETTINGS_PREFIX = "spark.tallyhouse.topic."

_COLUMN_NAMES = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "msg_ts_type",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A topic's connection settings and its message limits per micro-batch and per task."""

    bootstrap_servers: str
    name: str
    messages_per_batch: int
    messages_per_task: int = 250_000
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_url(
        cls, spark: SparkSession, url: str, messages_per_batch: int | None = None
    ) -> KafkaTopic:
        """Parse a topic URL of the form ``kafka://HOST:PORT[,HOST:PORT...]/NAME``.

        Extra connector options are read from ``spark.tallyhouse.topic.<name>`` session settings.
        """
        servers, _, name = url.removeprefix(SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"expected {SCHEME}HOST:PORT/NAME, not {url!r}")
        limit = (
            messages_per_batch or get_max_tasks_per_batch(spark) * cls.messages_per_task
        )
        return cls(
            servers,
            name,
            limit,
            extra_options=get_settings_by_prefix(spark, SETTINGS_PREFIX),
        )

    def options(self) -> dict[str, str]:
        """Return the connector options. The per-task limit splits a hot partition across tasks."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self.extra_options,
        }

    def follow(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        return to_messages(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def to_messages(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to the message schema used by the jobs."""
    return kafka_df.select(*(col(old).alias(new) for old, new in _COLUMN_NAMES.items()))
