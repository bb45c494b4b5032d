"""Jobs that write their outputs and read them back.

Output folders are new folders under the shared root named by
``spark.checkpoint.dir`` (see :func:`eddy.session.fresh_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.routing import tag_by_threshold
from eddy.plans.lines import parse_readings, printed_readings, sensor_log, student_lines, text_outputs
from eddy.plans.sensors import readings
from eddy.session import fresh_dir
from eddy.sinks.text import write_fanout, write_lines, write_partitioned
from eddy.sources.text_files import read_lines

SINK_LABEL = "sensor"


def sink_lines(spark: SparkSession, folder: str, label: str = SINK_LABEL) -> DataFrame:
    """Write each sensor line as ``label> line`` to text files, then read the folder back.

    The returned rows are ``(path, line_no, line)`` of the written files.
    """
    out = write_lines(sensor_log(spark, folder), "value", fresh_dir(spark, "sink_lines"), label)
    return read_lines(spark, out, strip_cr=False).select("path", "line_no", F.col("value").alias("line"))


def sink_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """The three text outputs written into one folder per label from one read; read back as ``(label, line)``."""
    outputs = text_outputs(student_lines(spark, folder)).select(
        F.col("output").alias("label"), F.col("value").alias("line")
    )
    out = write_fanout(outputs, "label", "line", fresh_dir(spark, "sink_fanout"))
    back = spark.read.option("lineSep", "\n").text(out)
    return back.select("label", F.col("value").alias("line"))


def sensor_print_job(spark: SparkSession, folder: str) -> DataFrame:
    """Print every parsed sensor line's high or low reading, merged row and running maximum, each under its label.

    All lines are written in one pass into one folder per label, and read back
    as ``(label, line)``. Lines that do not parse print nothing.
    """
    out = write_fanout(printed_readings(parse_readings(spark, folder)), "label", "line", fresh_dir(spark, "sensor_print"))
    return spark.read.schema("value string, label string").option("lineSep", "\n").text(out).select("label", F.col("value").alias("line"))


def route_and_write(spark: SparkSession, folder: str) -> DataFrame:
    """Readings tagged high or low at 30 degrees, written in one pass to one folder per tag, read back."""
    tagged = tag_by_threshold(readings(spark, folder), "temperature", 30.0)
    out = write_partitioned(tagged, "tag", fresh_dir(spark, "route_and_write"))
    return spark.read.parquet(out).select("seq", "id", "timestamp", "temperature", "tag")
