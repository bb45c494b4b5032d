"""Jobs whose logic is a user-supplied Python function.

Each job passes a plain Python function to a wrapper of
:mod:`eddy.functions.udfs`; the same results are available from built-in
expressions elsewhere in :mod:`eddy.plans`, which is the faster path.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eddy.functions.udfs import filter_values, flat_map, map_values, process, reduce_by_key
from eddy.plans.lines import STUDENT_NEEDLE, student_lines
from eddy.plans.sensors import readings
from eddy.session import read_table


def commas_to_bars(value: str | None) -> str | None:
    """The comma-to-bar rewrite; NULL stays NULL."""
    return None if value is None else value.replace(",", "|")


def space_tokens(line: str | None) -> list[tuple[str, int]]:
    """``(word, 1)`` per word of a line split at single spaces, trailing spaces dropped first."""
    if line is None:
        return []
    if line == "":
        return [("", 1)]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else [(w, 1) for w in trimmed.split(" ")]


def has_needle(value: str | None) -> bool:
    return value is not None and STUDENT_NEEDLE in value


def _is_high(t) -> bool:
    return t is not None and not math.isnan(t) and t > 30.0


def route_reading(row: dict):
    """Emit the reading once: to the main output ('high') above 30 degrees, else to 'low'."""
    yield ("high" if _is_high(row["temperature"]) else "low"), row


def _max_nan_greatest(a, b):
    if a is None:
        return b
    if b is None:
        return a
    if math.isnan(a) or math.isnan(b):
        return math.nan
    return max(a, b)


def latest_max(acc: dict, nxt: dict) -> dict:
    """``(acc, next) -> (acc.id, next.timestamp, max(acc.temperature, next.temperature))``.

    A NULL temperature on either side yields the other; NaN is greater than
    every number. The function is associative, so hot sensors fold in parallel.
    """
    return {
        "id": acc["id"],
        "timestamp": nxt["timestamp"],
        "temperature": _max_nan_greatest(acc["temperature"], nxt["temperature"]),
    }


def udf_map(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with commas rewritten to bars by a Python function."""
    df = student_lines(spark, folder)
    return df.select("path", "line_no", map_values(commas_to_bars, T.StringType())("value").alias("value"))


def udf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Lines tokenized at spaces by a Python function into ``(word, 1)`` rows."""
    lines = read_table(spark, folder, "word_lines").select("line_id", "value")
    out = flat_map(
        lines,
        space_tokens,
        "value",
        ["line_id"],
        [T.StructField("word", T.StringType(), True), T.StructField("one", T.IntegerType(), True)],
    )
    return out.select("line_id", "pos", "word", "one")


def udf_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines for which a Python predicate (contains the needle) returns true."""
    df = student_lines(spark, folder)
    return df.where(filter_values(has_needle)("value"))


def udf_process(spark: SparkSession, folder: str) -> DataFrame:
    """Readings routed by a Python function to the main ('high') or side ('low') output."""
    return process(readings(spark, folder), route_reading)


def udf_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """A per-sensor fold in seq order with :func:`latest_max`, emitting every step."""
    return reduce_by_key(readings(spark, folder), "id", ["seq"], latest_max, associative=True)
