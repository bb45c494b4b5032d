"""Readings from every source in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.routing import union_all
from eddy.plans.kafka import decode_kafka_readings
from eddy.plans.lines import parse_readings
from eddy.plans.sensors import readings

COLUMNS = ["source", "id", "timestamp", "temperature"]


def union_sensor_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the typed table ('table'), the text files ('file') and the Kafka feed ('kafka').

    Duplicates within and across sources are kept; the inputs are checked to
    have the same columns and types before they are combined.
    """
    def labelled(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "id", "timestamp", "temperature")

    return union_all(
        labelled(readings(spark, folder), "table"),
        labelled(parse_readings(spark, folder), "file"),
        labelled(decode_kafka_readings(spark, folder), "kafka"),
    )


def sensor_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's temperatures per UTC day over all sources, with readings sent again counted once.

    A day is that of the reading's own timestamp. Readings without an id, a
    timestamp or a number as temperature are left out.
    """
    t, seconds = F.col("temperature"), F.col("timestamp")
    known = F.col("id").isNotNull() & seconds.isNotNull() & t.isNotNull() & ~F.isnan(t)
    readings_ = union_sensor_sources(spark, folder).select("id", "timestamp", "temperature").where(known).distinct()
    day = F.expr("timestamp div 86400") - (seconds % 86400 < 0).cast("int")
    return readings_.groupBy("id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(t > 30).alias("high_readings"),
        F.min(t).alias("temp_min"),
        F.max(t).alias("temp_max"),
        F.avg(t).alias("temp_mean"),
    )


#: The two weeks that the readings cover, from 2024-01-01 UTC, and the longest silence that is no outage, in seconds.
PERIOD, DAY = (1704067200, 1705276800), 86400


def sensor_outage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of more than a day in which a sensor reported nothing to any source."""
    return outages(union_sensor_sources(spark, folder), PERIOD, DAY)


def outages(readings_: DataFrame, period: tuple[int, int], gap: int) -> DataFrame:
    """The stretches of ``period`` longer than ``gap`` seconds without a reading, for each ``id`` that ever had one.

    A stretch lies between two neighbouring readings or the ends of the period;
    ``ongoing`` says that it lasts to the end. Rows without an id or a timestamp
    do not count.
    """
    start, end = (F.lit(at).cast("long") for at in period)
    times = readings_.where("id is not null and timestamp is not null").select("id", "timestamp").distinct()
    ends = times.select("id").distinct().select("id", F.explode(F.array(start, end)).alias("timestamp"))
    # A sensor has a mark per second of the period at most.
    marks = times.where((F.col("timestamp") > start) & (F.col("timestamp") < end)).union(ends)
    after = F.lead("timestamp").over(Window.partitionBy("id").orderBy("timestamp"))
    stretches = marks.select("id", F.col("timestamp").alias("silent_from"), after.alias("silent_until"))
    return stretches.where(F.col("silent_until") - F.col("silent_from") > gap).withColumn("ongoing", F.col("silent_until") == end)
