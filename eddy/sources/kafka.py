"""Kafka: reading a topic and decoding its messages.

:func:`read_kafka` builds a ``kafka`` source with the options a consumer
needs. Decoding is separate and works on any DataFrame shaped like Spark's
Kafka source (``key``/``value`` BINARY, ``topic``, ``partition``, ``offset``,
``timestamp``), batch or streaming, so it can be used on a table of captured
messages as well as on a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.codecs import is_valid_utf8, utf8


def kafka_options(
    brokers: str,
    topic: str,
    group: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Source options for one topic.

    Brokers and topic are required. The consumer group becomes Spark's
    ``groupIdPrefix``; an ``auto.offset.reset`` policy becomes
    ``startingOffsets`` (used only when the query has no checkpoint; after a
    restart, offsets come from the checkpoint). Spark decodes nothing itself,
    so no deserializer options are passed.
    """
    if not brokers or not topic:
        raise ValueError("brokers and topic are required")
    if starting_offsets not in ("latest", "earliest") and not starting_offsets.startswith("{"):
        raise ValueError("starting_offsets must be 'latest', 'earliest' or a JSON offset map")
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group:
        opts["groupIdPrefix"] = group
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka(spark: SparkSession, brokers: str, topic: str, group: str | None = None, **kw) -> DataFrame:
    """A streaming DataFrame of the topic's messages (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, topic, group, **kw)).load()


def decode_messages(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages of ``topic`` with key and value decoded as UTF-8 strings.

    Each maximal invalid byte sequence becomes U+FFFD and NULLs stay NULL.
    Columns: ``key, value, topic, partition, offset, timestamp`` and
    ``value_valid`` (whether the value bytes were valid UTF-8).
    """
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df.select(
        utf8("key").alias("key"),
        utf8("value").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        is_valid_utf8("value").alias("value_valid"),
    )
