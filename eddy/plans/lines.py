"""Line jobs over text files: printing, filtering, rewriting, splitting, parsing.

``student_lines`` and ``sensor_log`` hold the lines of text files as
``(path, line_no, value)``; files ingested twice give their rows twice and
every copy is processed. Each job reads its input once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.parse import keep_where
from eddy.functions.parse import parse_readings as parse_reading_lines
from eddy.functions.parse import parse_students as parse_student_lines
from eddy.functions.text import contains_literal, explode_positions, replace_literal, split_fields
from eddy.functions.render import sensor_reading_text, shortest_double
from eddy.operators.rolling import Max, Sum, rolling, rolling_latest_max
from eddy.operators.routing import above, split_by_filter
from eddy.plans.sensors import HIGH_TEMP_WARNING, NORMAL, high_temp_warnings
from eddy.session import fresh_dir, read_table
from eddy.sinks.text import print_rows, write_partitioned

STUDENT_NEEDLE = "自治区"
LINE_KEYS = ["path", "line_no"]


def student_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "student_lines").select("path", "line_no", "value")


def sensor_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_log").select("path", "line_no", "value")


# -- stateless line transforms ------------------------------------------------------


def file_print_job(spark: SparkSession, folder: str) -> DataFrame:
    """Print every line unchanged and return them as ``(path, line_no, line)``; blank lines stay."""
    lines = student_lines(spark, folder).select("path", "line_no", F.col("value").alias("line"))
    return print_rows(lines, [("", F.col("line"))], "file-print").select(lines.columns)


def filter_contains(spark: SparkSession, folder: str, needle: str = STUDENT_NEEDLE) -> DataFrame:
    """Lines containing ``needle`` as a literal, case-sensitive substring."""
    return student_lines(spark, folder).where(contains_literal("value", needle))


def replace_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with each ``,`` replaced by ``|``."""
    df = student_lines(spark, folder)
    return df.select("path", "line_no", replace_literal("value", ",", "|").alias("value"))


def explode_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comma-separated field: ``(path, line_no, pos, field)``."""
    df = student_lines(spark, folder)
    return explode_positions(df, split_fields("value", ","), "pos", "field", LINE_KEYS)


def text_outputs(df: DataFrame, needle: str = STUDENT_NEEDLE) -> DataFrame:
    """The three outputs of the text job from one projection of each line.

    ``filter``: lines containing ``needle``; ``map``: lines with ``,`` replaced
    by ``|``; ``flatmap``: one row per comma-separated field. Each line builds
    an array of its output rows, which is exploded once, so the input is read
    once for all outputs.
    """
    line = F.col("value")
    one = F.array(
        F.struct(F.lit("filter").alias("output"), F.lit(0).cast("long").alias("pos"), line.alias("value"))
    )
    filtered = F.when(contains_literal(line, needle), one).otherwise(F.array().cast(one_type()))
    mapped = F.array(
        F.struct(
            F.lit("map").alias("output"), F.lit(0).cast("long").alias("pos"), replace_literal(line, ",", "|").alias("value")
        )
    )
    fields = F.transform(
        split_fields(line, ","),
        lambda v, i: F.struct(F.lit("flatmap").alias("output"), i.cast("long").alias("pos"), v.alias("value")),
    )
    rows = F.concat(filtered, mapped, F.coalesce(fields, F.array().cast(one_type())))
    return df.select("path", "line_no", F.explode(rows).alias("r")).select(
        "r.output", "path", "line_no", "r.pos", "r.value"
    )


def one_type() -> str:
    return "array<struct<output:string,pos:bigint,value:string>>"


def text_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Print the lines' needle filter, comma-to-bar rewrite and per-field split, each under its output's name, and return them."""
    outputs = text_outputs(student_lines(spark, folder))
    return print_rows(outputs, [(F.col("output"), F.col("value"))], "text-transform").select(outputs.columns)


# -- parsing --------------------------------------------------------------------------

READING_OUT = ["path", "line_no", "id", "timestamp", "temperature"]
STUDENT_OUT = ["path", "line_no", "id", "name", "age", "phone", "address"]


def parsed_readings(df: DataFrame) -> DataFrame:
    """``path, line_no, ok, id, timestamp, temperature, reason`` for every line."""
    return parse_reading_lines(df, "value", LINE_KEYS)


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor lines that parse, as typed readings; other lines give no row."""
    return keep_where(parsed_readings(sensor_log(spark, folder)), F.col("ok"), READING_OUT)


def parse_readings_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write readings and rejected lines to an output each, in one pass, and return both.

    Every sensor line has ``ok`` and, if it is bad, the first failing check.
    """
    return both_outputs(parsed_readings(sensor_log(spark, folder)), "parsed-readings")


def with_output(parsed: DataFrame) -> DataFrame:
    """Parsed lines or messages, tagged ``readings`` or ``rejects`` in the column ``output``."""
    return parsed.withColumn("output", F.when(F.col("ok"), F.lit("readings")).otherwise(F.lit("rejects")))


def both_outputs(parsed: DataFrame, name: str) -> DataFrame:
    """Write accepted and rejected rows into a folder each, in one pass, and return all as reread."""
    out = write_partitioned(with_output(parsed), "output", fresh_dir(parsed.sparkSession, name))
    return parsed.sparkSession.read.schema(parsed.schema).parquet(out).select(parsed.columns)


def parsed_students(df: DataFrame) -> DataFrame:
    return parse_student_lines(df, "value", LINE_KEYS)


def parse_students(spark: SparkSession, folder: str) -> DataFrame:
    """Student lines that parse, as records; other lines give no row."""
    return keep_where(parsed_students(student_lines(spark, folder)), F.col("ok"), STUDENT_OUT)


def parse_students_with_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write records and rejected lines to an output each, in one pass, and return both.

    Every student line has ``ok`` and, if it is bad, ``fields`` or ``age``.
    """
    out = both_outputs(parsed_students(student_lines(spark, folder)), "parsed-students")
    return out.select(*LINE_KEYS, "ok", "id", "name", "age", "phone", "address", "reason")


# -- sensor file jobs -----------------------------------------------------------------


def file_readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_readings(spark, folder)


def sensor_reduce_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines keyed by id in (path, line_no) order, each with the highest temperature so far.

    Bad lines are left out. The timestamp is the line's own. Each result is
    printed under ``reduceStream``.
    """
    df = rolling_latest_max(file_readings(spark, folder), "id", LINE_KEYS, "temperature")
    return print_rows(df, [("reduceStream", sensor_reading_text())], "sensor-reduce").select(*READING_OUT)


def sensor_side_output_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines routed at 30 degrees and merged into warning and normal rows.

    Each reading is printed under its branch's label, and its merged row under
    ``合流``, in the same pass.
    """
    df = print_rows(file_readings(spark, folder), branch_lines(), "sensor-side-output")
    return high_temp_warnings(df, ["path", "line_no", "id"])


def sensor_threshold_split_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed readings in a 'high' (> 30) and a 'low' (<= 30) branch; NaN is in neither."""
    df = file_readings(spark, folder)
    t = F.col("temperature")
    return split_by_filter(df, {"high": above("temperature", 30.0), "low": (t <= F.lit(30.0)) & ~F.isnan(t)})


def sensor_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file and reason, how many sensor lines were set aside."""
    rejects = keep_where(parsed_readings(sensor_log(spark, folder)), ~F.col("ok"), ["path", "reason"])
    return rejects.groupBy("path", "reason").agg(F.count(F.lit(1)).alias("lines"))


def sensor_alarm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's unbroken runs of readings above 30 degrees, one row per run, in file and line order.

    Lines read twice count once, and bad lines interrupt nothing. All high
    readings with the same number of other readings before them form a run.
    That number is a rolling sum, which splits hot sensors; a run of any length
    is then aggregated where its rows are before they are shuffled.
    """
    lines = sensor_log(spark, folder).distinct()
    df = keep_where(parsed_readings(lines), F.col("ok"), READING_OUT)
    high = above("temperature", 30.0)
    df = rolling(df.withColumn("other", (~high).cast("double")), "id", LINE_KEYS, {"run": Sum("other")})
    runs = df.where(high).groupBy("id", "run").agg(
        F.min(F.struct(*LINE_KEYS, "timestamp")).alias("first"),
        F.max(F.struct(*LINE_KEYS, "timestamp")).alias("last"),
        F.count(F.lit(1)).alias("readings"),
        F.max("temperature").alias("peak"),
    )
    ends = [F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in (*LINE_KEYS, "timestamp")]
    return runs.select("id", *ends, "readings", "peak")


def branch_lines() -> list[tuple[Column, Column]]:
    """Labels and texts that a routed reading prints: itself under its branch, then its merged row."""
    high = above("temperature", 30.0)
    warning = F.concat(F.lit("("), "id", F.lit(","), shortest_double(F.col("temperature")), F.lit(f",{HIGH_TEMP_WARNING})"))
    return [
        (F.when(high, F.lit("high-temp")).otherwise(F.lit("low-temp")), sensor_reading_text()),
        (F.lit("合流"), F.when(high, warning).otherwise(F.concat(F.lit("("), "id", F.lit(f",{NORMAL})")))),
    ]


def printed_readings(df: DataFrame) -> DataFrame:
    """The lines that the sensor jobs print for parsed readings, as ``(label, line)``, three for each.

    They are the reading under ``high-temp`` or ``low-temp``, its merged row
    under ``合流``, and the reading with its sensor's highest temperature so far
    under ``reduceStream``.
    """
    df = rolling(df, "id", LINE_KEYS, {"highest": Max("temperature")})
    texts = [*branch_lines(), (F.lit("reduceStream"), sensor_reading_text("highest"))]
    rows = [F.struct(label.alias("label"), F.concat(label, F.lit("> "), text).alias("line")) for label, text in texts]
    return df.select(F.inline(F.array(*rows)))


# -- Result SQL (DuckDB) ----------------------------------------------------------


def _split_sql(col: str, delim: str) -> str:
    return (
        f"CASE WHEN {col} = '' THEN [''] "
        f"WHEN regexp_replace({col}, '{delim}+$', '') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(regexp_replace({col}, '{delim}+$', ''), '{delim}') END"
    )


FILE_PRINT_JOB_SQL = "SELECT path, line_no, value AS line FROM student_lines"

FILTER_CONTAINS_SQL = "SELECT path, line_no, value FROM student_lines WHERE contains(value, '自治区')"

REPLACE_LITERAL_SQL = "SELECT path, line_no, replace(value, ',', '|') AS value FROM student_lines"

EXPLODE_FIELDS_SQL = f"""
WITH t AS (SELECT path, line_no, {_split_sql('value', ',')} AS a FROM student_lines)
SELECT path, line_no, (generate_subscripts(a, 1) - 1)::BIGINT AS pos, unnest(a) AS field FROM t"""

TEXT_TRANSFORM_JOB_SQL = f"""
WITH t AS (SELECT path, line_no, {_split_sql('value', ',')} AS a FROM student_lines)
SELECT 'filter' AS output, path, line_no, 0::BIGINT AS pos, value FROM student_lines WHERE contains(value, '自治区')
UNION ALL SELECT 'map', path, line_no, 0::BIGINT, replace(value, ',', '|') FROM student_lines
UNION ALL SELECT 'flatmap', path, line_no, (generate_subscripts(a, 1) - 1)::BIGINT, unnest(a) FROM t"""

# Field i of a sensor or student line, after trailing empty fields are dropped.
_READING_PARSE = f"""
WITH f AS (SELECT path, line_no, value, {_split_sql('value', ',')} AS a FROM sensor_log),
g AS (SELECT *, len(a) AS n,
             CASE WHEN regexp_full_match(a[2], '[+-]?[0-9]+') THEN TRY_CAST(a[2] AS BIGINT) END AS ts,
             regexp_replace(a[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t3
      FROM f),
h AS (SELECT *, CASE WHEN regexp_full_match(t3, '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)')
                     THEN TRY_CAST(t3 AS DOUBLE) END AS temp FROM g),
p AS (SELECT path, line_no,
             CASE WHEN n < 3 THEN 'fields' WHEN ts IS NULL THEN 'timestamp' WHEN temp IS NULL THEN 'temperature' END
                 AS reason, a[1] AS id0, ts, temp FROM h)"""

PARSE_READINGS_SQL = f"""{_READING_PARSE}
SELECT path, line_no, id0 AS id, ts AS "timestamp", temp AS temperature FROM p WHERE reason IS NULL"""

PARSE_READINGS_WITH_REJECTS_SQL = f"""{_READING_PARSE}
SELECT path, line_no, reason IS NULL AS ok,
       CASE WHEN reason IS NULL THEN id0 END AS id,
       CASE WHEN reason IS NULL THEN ts END AS "timestamp",
       CASE WHEN reason IS NULL THEN temp END AS temperature, reason
FROM p"""

_STUDENT_PARSE = f"""
WITH f AS (SELECT path, line_no, {_split_sql('value', ',')} AS a FROM student_lines),
g AS (SELECT *, len(a) AS n,
             CASE WHEN regexp_full_match(a[3], '[+-]?[0-9]+') THEN TRY_CAST(a[3] AS INTEGER) END AS age0 FROM f),
p AS (SELECT *, CASE WHEN n < 5 THEN 'fields' WHEN age0 IS NULL THEN 'age' END AS reason FROM g)"""

PARSE_STUDENTS_SQL = f"""{_STUDENT_PARSE}
SELECT path, line_no, a[1] AS id, a[2] AS name, age0 AS age, a[4] AS phone, a[5] AS address
FROM p WHERE reason IS NULL"""

PARSE_STUDENTS_WITH_REJECTS_SQL = f"""{_STUDENT_PARSE}
SELECT path, line_no, reason IS NULL AS ok,
       CASE WHEN reason IS NULL THEN a[1] END AS id, CASE WHEN reason IS NULL THEN a[2] END AS name,
       CASE WHEN reason IS NULL THEN age0 END AS age, CASE WHEN reason IS NULL THEN a[4] END AS phone,
       CASE WHEN reason IS NULL THEN a[5] END AS address, reason
FROM p"""

SENSOR_REDUCE_JOB_SQL = f"""{_READING_PARSE}
SELECT path, line_no, id0 AS id, ts AS "timestamp",
       max(temp) OVER (PARTITION BY id0 ORDER BY path, line_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
FROM p WHERE reason IS NULL"""

SENSOR_SIDE_OUTPUT_JOB_SQL = f"""{_READING_PARSE}
SELECT path, line_no, id0 AS id,
       CASE WHEN temp > 30 AND NOT isnan(temp) THEN temp END AS temperature,
       CASE WHEN temp > 30 AND NOT isnan(temp) THEN 'high temp warning' ELSE 'normal' END AS status
FROM p WHERE reason IS NULL"""

SENSOR_THRESHOLD_SPLIT_JOB_SQL = f"""{_READING_PARSE}
SELECT 'high' AS branch, path, line_no, id0 AS id, ts AS "timestamp", temp AS temperature
FROM p WHERE reason IS NULL AND temp > 30 AND NOT isnan(temp)
UNION ALL
SELECT 'low', path, line_no, id0, ts, temp FROM p WHERE reason IS NULL AND temp <= 30"""


SENSOR_REJECT_REPORT_SQL = f"""{_READING_PARSE}
SELECT path, reason, count(*)::BIGINT AS lines FROM p WHERE reason IS NOT NULL GROUP BY path, reason"""

SENSOR_ALARM_JOB_SQL = f"""{_READING_PARSE},
r AS (SELECT DISTINCT path, line_no, id0 AS id, ts, temp, temp > 30 AND NOT isnan(temp) AS high FROM p WHERE reason IS NULL),
n AS (SELECT *, sum(CASE WHEN high THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY path, line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM r)
SELECT id, arg_min(path, (path, line_no)) AS first_path, arg_min(line_no, (path, line_no)) AS first_line_no,
       arg_min(ts, (path, line_no)) AS first_timestamp, arg_max(path, (path, line_no)) AS last_path,
       arg_max(line_no, (path, line_no)) AS last_line_no, arg_max(ts, (path, line_no)) AS last_timestamp,
       count(*)::BIGINT AS readings, max(temp) AS peak
FROM n WHERE high GROUP BY id, run"""
