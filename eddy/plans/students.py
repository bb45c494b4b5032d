"""One register of students from files in several layouts and from collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.parse import keep_where, parse_double, parse_int
from eddy.functions.text import split_fields
from eddy.operators.routing import union_all
from eddy.plans.lines import LINE_KEYS, _split_sql, student_lines
from eddy.plans.records import STUDENT_FIELDS, roster

RECORD = [*STUDENT_FIELDS, "amount"]


def recognized(lines: DataFrame) -> DataFrame:
    """Each line as a record of the layout that its number of fields tells, with ``ok`` and a ``reason``.

    Five fields or more are id, name, age, phone and address; four are name,
    age, phone and amount; three are name, age and address. ``reason`` is
    ``fields``, ``age`` or ``amount`` for a line that fits none.
    """
    f = [F.try_element_at("__f", F.lit(i)) for i in range(1, 6)]
    n = F.coalesce("__n", F.lit(0))
    long, middle, short = n >= 5, n == 4, n == 3
    split = lines.select(*LINE_KEYS, split_fields("value", ",").alias("__f"))
    fields = split.select(
        *LINE_KEYS,
        F.size("__f").alias("__n"),
        *[c.alias(f"__{i}") for i, c in enumerate(f, 1)],
    )
    typed = fields.select(
        *LINE_KEYS,
        "__n",
        F.when(long, F.col("__1")).alias("id"),
        F.when(long, F.col("__2")).otherwise(F.col("__1")).alias("name"),
        parse_int(F.when(long, F.col("__3")).otherwise(F.col("__2"))).alias("age"),
        F.when(long, F.col("__4")).when(middle, F.col("__3")).alias("phone"),
        F.when(long, F.col("__5")).when(short, F.col("__3")).alias("address"),
        parse_double(F.when(middle, F.col("__4"))).alias("amount"),
    )
    reason = (
        F.when(n < 3, F.lit("fields"))
        .when(F.col("age").isNull(), F.lit("age"))
        .when(middle & F.col("amount").isNull(), F.lit("amount"))
    )
    reasoned = typed.select(*LINE_KEYS, *RECORD, reason.alias("reason"))
    return reasoned.withColumn("ok", F.col("reason").isNull())


def lines_once(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of student files; those of a file that was read twice count once."""
    return recognized(student_lines(spark, folder).dropDuplicates(LINE_KEYS))


def student_register_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every different record of student files and collections, with the number of its ``copies``.

    Fields that a layout lacks are NULL. Amounts are compared as numbers.
    """
    entries = roster(spark, folder).select(*STUDENT_FIELDS, F.lit(None).cast("double").alias("amount"))
    records = union_all(keep_where(lines_once(spark, folder), F.col("ok"), RECORD), entries)
    return records.groupBy(*RECORD).agg(F.count(F.lit(1)).alias("copies"))


def student_register_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of student files that fit no layout, with the reason."""
    return keep_where(lines_once(spark, folder), ~F.col("ok"), [*LINE_KEYS, "reason"])


# -- Result SQL (DuckDB) ----------------------------------------------------------

_RECOGNIZED = f"""
WITH f AS (SELECT DISTINCT path, line_no, {_split_sql('value', ',')} AS a FROM student_lines),
g AS (SELECT path, line_no, a, coalesce(len(a), 0) AS n, CASE WHEN len(a) >= 5 THEN a[3] ELSE a[2] END AS age0,
             regexp_replace(a[4], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS amount0 FROM f),
h AS (SELECT *, CASE WHEN regexp_full_match(age0, '[+-]?[0-9]+') THEN TRY_CAST(age0 AS INTEGER) END AS age,
             CASE WHEN n = 4 AND regexp_full_match(amount0, '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)')
                  THEN TRY_CAST(amount0 AS DOUBLE) END AS amount FROM g),
p AS (SELECT *, CASE WHEN n < 3 THEN 'fields' WHEN age IS NULL THEN 'age' WHEN n = 4 AND amount IS NULL THEN 'amount' END AS reason
      FROM h)"""

STUDENT_REGISTER_JOB_SQL = f"""{_RECOGNIZED},
records AS (
  SELECT a[1] AS id, a[2] AS name, age, a[4] AS phone, a[5] AS address, NULL::DOUBLE AS amount FROM p WHERE reason IS NULL AND n >= 5
  UNION ALL SELECT NULL, a[1], age, a[3], NULL, amount FROM p WHERE reason IS NULL AND n = 4
  UNION ALL SELECT NULL, a[1], age, NULL, a[3], NULL FROM p WHERE reason IS NULL AND n = 3
  UNION ALL SELECT id, name, age, phone, address, NULL FROM student_roster)
SELECT id, name, age, phone, address, amount, count(*) AS copies FROM records GROUP BY ALL"""

STUDENT_REGISTER_REJECTS_SQL = f"{_RECOGNIZED} SELECT path, line_no, reason FROM p WHERE reason IS NOT NULL"
