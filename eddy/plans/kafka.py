"""Sensor messages from Kafka: decoding into readings and per-key running maxima.

The input is Kafka-shaped (see :mod:`eddy.sources.kafka`). A message's value
is a sensor line ``id,timestamp,temperature``; its key is the sensor id as
the producer set it. ``(partition, offset)`` is arrival order within a
partition, and a key always maps to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.parse import keep_where, parse_readings
from eddy.functions.text import labelled
from eddy.operators.asof import join_latest
from eddy.operators.rolling import rolling_latest_max
from eddy.session import read_table
from eddy.sources.kafka import decode_messages

TOPIC = "plant-temperature"
HUMIDITY_TOPIC = "plant-humidity"
KAFKA_LABEL = "kafka"
READING_OUT = ["partition", "offset", "id", "timestamp", "temperature"]


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_feed")


def decoded_readings(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Every message of ``topic`` parsed as a reading, with ``ok`` and a ``reason``.

    ``reason`` is ``tombstone`` for a NULL value, else the parser's reason
    (``fields``, ``timestamp``, ``temperature``). ``value_valid`` tells whether
    the bytes were valid UTF-8 before replacement, and ``sent`` is the message's own time.
    """
    decoded = decode_messages(messages, topic).withColumnRenamed("timestamp", "sent")
    keep = ["partition", "offset", "sent", "key", "value", "value_valid"]
    parsed = parse_readings(decoded, "value", keep)
    reason = F.when(F.col("value").isNull(), F.lit("tombstone")).otherwise(F.col("reason"))
    return parsed.select(
        "partition",
        "offset",
        "sent",
        "key",
        "ok",
        "id",
        "timestamp",
        "temperature",
        reason.alias("reason"),
        "value_valid",
        "value",
    )


def readings_of(decoded: DataFrame) -> DataFrame:
    """The main output: one typed reading per parsed message."""
    return keep_where(decoded, F.col("ok"), READING_OUT)


def rejects_of(decoded: DataFrame) -> DataFrame:
    """The side output: messages set aside, with partition, offset, reason and raw value."""
    return keep_where(decoded, ~F.col("ok"), ["partition", "offset", "reason", "value_valid", "value"])


def decode_kafka_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings from the temperature topic; bad messages are set aside."""
    return readings_of(decoded_readings(feed(spark, folder)))


def decode_kafka_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of the temperature topic that give no reading, with reasons."""
    return rejects_of(decoded_readings(feed(spark, folder)))


def kafka_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and reason, how many messages were set aside and which offsets they span."""
    rejects = rejects_of(decoded_readings(feed(spark, folder)))
    return rejects.groupBy("partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


def plant_climate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every temperature reading with the humidity last measured in the plant at that time.

    Times are those that the sensors report. Any humidity sensor serves all
    temperature sensors, however old its reading.
    """
    humidity = readings_of(decoded_readings(feed(spark, folder), HUMIDITY_TOPIC)).select(
        "partition",
        "offset",
        "timestamp",
        F.col("id").alias("humidity_id"),
        F.col("timestamp").alias("humidity_timestamp"),
        F.col("temperature").alias("humidity"),
    )
    return join_latest(decode_kafka_readings(spark, folder), humidity, "timestamp", ["partition", "offset"])


def latest_max_by_key(decoded: DataFrame) -> DataFrame:
    """Per parsed, keyed message: its key, own timestamp and the key's highest temperature so far.

    Order within a key is (partition, offset).
    """
    return rolling_latest_max(keyed_readings(decoded), "key", ["partition", "offset"], "temperature")


def keyed_readings(decoded: DataFrame) -> DataFrame:
    """The readings of messages that have a key."""
    columns = ["partition", "offset", "key", "timestamp", "temperature"]
    return keep_where(decoded, F.col("ok") & F.col("key").isNotNull(), columns)


def rolling_latest_max_kafka(spark: SparkSession, folder: str) -> DataFrame:
    """Running maximum temperature per message key over the temperature topic."""
    return latest_max_by_key(decoded_readings(feed(spark, folder)))


def kafka_lines(messages: DataFrame, topic: str = TOPIC, label: str = KAFKA_LABEL) -> DataFrame:
    """``(partition, offset, line)``: each value as UTF-8 text after ``label> ``; NULL prints as ``null``."""
    decoded = decode_messages(messages, topic)
    return decoded.select("partition", "offset", labelled(F.coalesce("value", F.lit("null")), label).alias("line"))
