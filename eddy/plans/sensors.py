"""Sensor jobs over typed readings: rolling aggregates, keying and routing.

Readings have ``seq`` (arrival order, unique), ``id`` (the sensor; the key,
compared exactly, NULL being a key of its own), ``timestamp`` (epoch seconds
reported by the sensor, never used for ordering) and ``temperature``.
Each function takes the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eddy.operators import rolling as R
from eddy.operators.keyed import key_by
from eddy.operators.routing import above, branch, connect_map, split_by_filter, tag_by_threshold, union_all
from eddy.session import fresh_dir, read_table
from eddy.sinks.text import write_partitioned

KEY = "id"
ORDER = ["seq"]
VALUE = "temperature"
READING_COLUMNS = ["seq", "id", "timestamp", "temperature"]
HIGH_TEMP_WARNING = "high temp warning"
NORMAL = "normal"


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_readings").select(*READING_COLUMNS)


def epoch_seconds(ts: str, dtype: T.DataType) -> F.Column:
    """Whole seconds since 1970-01-01 00:00 UTC, fractions dropped (floor).

    A TIMESTAMP is an instant; a TIMESTAMP_NTZ is read as UTC wall time. The
    session time zone plays no part.
    """
    if isinstance(dtype, T.TimestampNTZType):
        micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{ts}`)")
    else:
        micros = F.unix_micros(F.col(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def events_as_readings(events: DataFrame) -> DataFrame:
    """Read event rows as sensor readings.

    ``seq`` is ``event_id``, ``id`` is ``'sensor_'`` followed by ``user_id``
    (NULL when it is NULL), ``timestamp`` is ``ts`` in epoch seconds and
    ``temperature`` is ``value``. ``ts`` is kept: the order within a key is
    seq, then ts, then value, which settles repeated event ids.
    """
    return events.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        epoch_seconds("ts", events.schema["ts"].dataType).alias("timestamp"),
        F.col("value").alias("temperature"),
        F.col("ts"),
    )


EVENT_ORDER = ["seq", "ts", "temperature"]


def events_readings(spark: SparkSession, folder: str) -> DataFrame:
    return events_as_readings(read_table(spark, folder, "events").select("event_id", "user_id", "ts", "value"))


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's seq, id and temperature; NULLs and NaN are kept."""
    return readings(spark, folder).select("seq", "id", "temperature")


# -- keying ------------------------------------------------------------------


def key_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings placed so that each sensor's rows share a partition, in seq order."""
    return key_by(readings(spark, folder), KEY, ORDER)


# -- single rolling aggregates ----------------------------------------------


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature sum per sensor, carrying the sensor's first timestamp."""
    return R.rolling_sum(readings(spark, folder), KEY, ORDER, VALUE, carry="first")


def rolling_sum_carry_last(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature sum per sensor, keeping each reading's own timestamp."""
    return R.rolling_sum(readings(spark, folder), KEY, ORDER, VALUE, carry="last")


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature maximum per sensor, carrying the first timestamp."""
    return R.rolling_max(readings(spark, folder), KEY, ORDER, VALUE, carry="first")


def rolling_max_carry_last(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature maximum per sensor, keeping each reading's timestamp."""
    return R.rolling_max(readings(spark, folder), KEY, ORDER, VALUE, carry="last")


def rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature minimum per sensor, carrying the first timestamp."""
    return R.rolling_min(readings(spark, folder), KEY, ORDER, VALUE, carry="first")


def rolling_min_carry_last(spark: SparkSession, folder: str) -> DataFrame:
    """Running temperature minimum per sensor, keeping each reading's timestamp."""
    return R.rolling_min(readings(spark, folder), KEY, ORDER, VALUE, carry="last")


def rolling_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the sensor's hottest record so far (earliest on ties)."""
    return R.rolling_max_by(readings(spark, folder), KEY, ORDER, VALUE)


def rolling_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading, the sensor's coldest record so far (earliest on ties)."""
    return R.rolling_min_by(readings(spark, folder), KEY, ORDER, VALUE)


def rolling_latest_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: its id, its own timestamp and the sensor's highest temperature so far.

    This is the fold ``(acc, next) -> (acc.id, next.timestamp, max(acc.t, next.t))``
    of the reduce job, written as a running maximum.
    """
    return R.rolling_latest_max(readings(spark, folder), KEY, ORDER, VALUE)


# -- all aggregates side by side ------------------------------------------------


def all_aggregates(order: list[str], scale: int | None = None, best: str = "seq") -> dict[str, R.RollingAgg]:
    return {
        "first_timestamp": R.First({"t": F.col("timestamp")}),
        "running_sum": R.Sum(VALUE, scale),
        "running_max": R.Max(VALUE),
        "running_min": R.Min(VALUE),
        f"max_by_{best}": R.ArgBest(VALUE, {"b": F.col(best)}, largest=True),
        f"min_by_{best}": R.ArgBest(VALUE, {"b": F.col(best)}, largest=False),
    }


def all_rolling_aggregates(df: DataFrame, order: list[str], scale: int | None = None, best: str = "seq", **kw) -> DataFrame:
    """Running sum, max, min, max-by and min-by of temperature in one window pass.

    All aggregates share one window specification, so Spark plans a single
    exchange, sort and window for them.
    """
    return aggregates_view(R.rolling(df, KEY, order, all_aggregates(order, scale, best), **kw), best)


def aggregates_view(rolled: DataFrame, best: str = "seq") -> DataFrame:
    """Plain columns of the running values of :func:`all_aggregates`."""
    return rolled.select(
        "seq",
        "id",
        "timestamp",
        F.col("first_timestamp").getField("t").alias("first_timestamp"),
        "running_sum",
        "running_max",
        "running_min",
        F.col(f"max_by_{best}").getField("b").alias(f"max_by_{best}"),
        F.col(f"min_by_{best}").getField("b").alias(f"min_by_{best}"),
    )


def rolling_all_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum, max, min and the seq of the max and min holders, per reading."""
    return all_rolling_aggregates(readings(spark, folder), ORDER)


def latest_state(df: DataFrame, scale: int | None = None) -> DataFrame:
    """Each sensor's rolling state after all its readings, as one row per sensor.

    Equal to the last row per key of :func:`all_rolling_aggregates` plus the
    reading count and the last arrival. Computed as a map-side combined GROUP
    BY, so a hot sensor does not serialize the job.
    """
    aggs = {
        "readings": R.Count(),
        "last": R.ArgBest("seq", {"seq": F.col("seq"), "t": F.col("timestamp")}, largest=True),
        "first": R.First({"t": F.col("timestamp")}),
        "temp_sum": R.Sum(VALUE, scale),
        "temp_max": R.Max(VALUE),
        "temp_min": R.Min(VALUE),
        "max_holder": R.ArgBest(VALUE, {"seq": F.col("seq")}, largest=True),
        "min_holder": R.ArgBest(VALUE, {"seq": F.col("seq")}, largest=False),
    }
    out = R.keyed_totals(df, KEY, ORDER, aggs)
    return out.select(
        "id",
        "readings",
        F.col("last").getField("seq").alias("last_seq"),
        F.col("first").getField("t").alias("first_timestamp"),
        F.col("last").getField("t").alias("last_timestamp"),
        "temp_sum",
        "temp_max",
        "temp_min",
        F.col("max_holder").getField("seq").alias("max_by_seq"),
        F.col("min_holder").getField("seq").alias("min_by_seq"),
    )


def latest_state_by_value(df: DataFrame) -> DataFrame:
    """The rows of :func:`latest_state`, faster, for a table where ``seq`` is unique and never null.

    Readings are first combined per sensor and temperature, and then per
    sensor. No two rows of a sensor tie on temperature then, so its holders
    follow from plain numbers, which Spark aggregates by hashing, without a sort.
    """
    total = R.Sum(VALUE)
    parts = {f"_{c.suffix}": c for c in total.components(ORDER)}
    lifted = df.select(*READING_COLUMNS, *[c.lift.alias(name) for name, c in parts.items()])
    per_value = lifted.groupBy("id", VALUE).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("timestamp", "seq").alias("first_timestamp"),
        F.max_by("timestamp", "seq").alias("last_timestamp"),
        *[F.sum(name).alias(name) for name in parts],
    )
    per_id = per_value.groupBy("id").agg(
        F.sum("n").alias("readings"),
        F.max("last_seq").alias("last_seq"),
        F.min_by("first_timestamp", "first_seq").alias("first_timestamp"),
        F.max_by("last_timestamp", "last_seq").alias("last_timestamp"),
        *[F.sum(name).alias(name) for name in parts],
        F.max(VALUE).alias("temp_max"),
        F.min(VALUE).alias("temp_min"),
        F.max_by("first_seq", VALUE).alias("max_by_seq"),
        F.min_by("first_seq", VALUE).alias("min_by_seq"),
    )
    temp_sum = total.result(lambda suffix: F.col(f"_{suffix}")).alias("temp_sum")
    holders = ["temp_max", "temp_min", "max_by_seq", "min_by_seq"]
    return per_id.select("id", "readings", "last_seq", "first_timestamp", "last_timestamp", temp_sum, *holders)


def sensor_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: count, last arrival, first/last timestamps, sum, max, min and holders."""
    return latest_state_by_value(readings(spark, folder))


def sensor_outlier_job(spark: SparkSession, folder: str, limit: float = 3.5) -> DataFrame:
    """Readings far outside what their own sensor normally reports, such as those of a broken probe.

    ``median`` is that of the sensor's temperatures and ``spread`` that of their
    distances from it. A reading is an outlier if 0.6745 of its distance exceeds
    ``limit`` spreads. Readings without an id or a finite temperature are left out.
    """
    t = F.col(VALUE)
    known = readings(spark, folder).where(F.col("id").isNotNull() & t.isNotNull() & ~F.isnan(t) & (F.abs(t) < float("inf")))
    # Equal temperatures are counted first, so that a hot sensor brings few rows to its medians.
    counts = known.groupBy("id", VALUE).agg(F.count(F.lit(1)).alias("n"))
    median = lambda of: F.percentile(of, F.lit(0.5), F.col("n"))
    medians = counts.groupBy("id").agg(median(t).alias("median"))
    spreads = counts.join(medians, "id").groupBy("id", "median").agg(median(F.abs(t - F.col("median"))).alias("spread"))
    far = F.lit(0.6745) * F.abs(t - F.col("median")) > F.lit(limit) * F.col("spread")
    return known.join(spreads, "id").where(far).select(*READING_COLUMNS, "median", "spread")


# -- routing ---------------------------------------------------------------------


def tagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    return tag_by_threshold(readings(spark, folder), VALUE, 30.0)


def route_main(spark: SparkSession, folder: str) -> DataFrame:
    """Readings strictly above 30 degrees: the main output."""
    return readings(spark, folder).where(above(VALUE, 30.0))


def route_side(spark: SparkSession, folder: str) -> DataFrame:
    """Readings not above 30 degrees (30.0, lower, NaN, NULL): the side output.

    Both outputs are written in one pass over the input, each into its own
    folder; this one is returned.
    """
    out = write_partitioned(tagged_readings(spark, folder), "tag", fresh_dir(spark, "routes"))
    return branch(spark.read.parquet(out), "low").select(*READING_COLUMNS)


def route_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its branch tag, ``high`` or ``low``."""
    return tagged_readings(spark, folder)


def split_by_filter_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Branches 'high' (> 30), 'low' (<= 30) and 'sensor_1', each its own predicate."""
    df = readings(spark, folder)
    t = F.col(VALUE)
    return split_by_filter(
        df,
        {
            "high": above(VALUE, 30.0),
            "low": (t <= F.lit(30.0)) & ~F.isnan(t),
            "sensor_1": F.col("id") == F.lit("sensor_1"),
        },
    )


def high_temp_warnings(df: DataFrame, keep: list[str]) -> DataFrame:
    """Co-map high readings into warnings and low ones into normal rows.

    High rows keep their temperature with status 'high temp warning'; low rows
    get a NULL temperature and status 'normal'. One output row per input row.
    """
    tagged = tag_by_threshold(df, VALUE, 30.0, tag_col="__tag")
    keep_cols = {c: F.col(c) for c in keep}
    return connect_map(
        tagged,
        "__tag",
        {
            "high": {**keep_cols, "temperature": F.col(VALUE), "status": F.lit(HIGH_TEMP_WARNING)},
            "low": {**keep_cols, "temperature": F.lit(None).cast("double"), "status": F.lit(NORMAL)},
        },
    )


def connect_comap(spark: SparkSession, folder: str) -> DataFrame:
    """High readings as warnings and low readings as normal rows, merged."""
    return high_temp_warnings(readings(spark, folder), ["seq", "id"])


def union_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The main and side outputs combined again with a type-checked union: all readings."""
    return union_all(route_main(spark, folder), route_side(spark, folder))


# -- readings derived from events ------------------------------------------------


def events_rolling_latest_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: sensor id, own timestamp and the highest value that sensor has shown so far."""
    df = events_readings(spark, folder)
    out = R.rolling(df, KEY, EVENT_ORDER, {"running_max": R.Max(VALUE)})
    return out.select("seq", "id", "timestamp", F.col("running_max").alias("temperature"))


def events_rolling_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Per event: first timestamp, exact running sum (values to two decimals),
    running max and min, and the timestamps of the max and min holders."""
    df = events_readings(spark, folder)
    return all_rolling_aggregates(df, EVENT_ORDER, scale=2, best="timestamp")


def events_high_temp_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Events split at a value of 30 and merged into warning and normal rows."""
    return high_temp_warnings(events_readings(spark, folder), ["seq", "id"])


# -- Result SQL (DuckDB) ----------------------------------------------------------
# Each constant states a query's result over views named after the tables. They
# serve as independent checks of the Spark plans above.

_W = "WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

_EXACT_SUM = """CASE WHEN count(temperature) OVER w = 0 THEN NULL
       WHEN sum(CASE WHEN isnan(temperature) THEN 1 ELSE 0 END) OVER w > 0
            OR (sum(CASE WHEN isinf(temperature) AND temperature > 0 THEN 1 ELSE 0 END) OVER w > 0
                AND sum(CASE WHEN isinf(temperature) AND temperature < 0 THEN 1 ELSE 0 END) OVER w > 0)
            THEN 'NaN'::DOUBLE
       WHEN sum(CASE WHEN isinf(temperature) AND temperature > 0 THEN 1 ELSE 0 END) OVER w > 0 THEN 'Infinity'::DOUBLE
       WHEN sum(CASE WHEN isinf(temperature) AND temperature < 0 THEN 1 ELSE 0 END) OVER w > 0 THEN '-Infinity'::DOUBLE
       ELSE (sum(CASE WHEN isfinite(temperature) THEN temperature::DECIMAL(28, {scale}) END) OVER w)::DOUBLE END"""

ROLLING_SUM_SQL = f"""
SELECT seq, id, first_value("timestamp") OVER w AS "timestamp", {_EXACT_SUM.format(scale=6)} AS temperature
FROM sensor_readings {_W}"""

ROLLING_SUM_CARRY_LAST_SQL = f"""
SELECT seq, id, "timestamp", {_EXACT_SUM.format(scale=6)} AS temperature
FROM sensor_readings {_W}"""

ROLLING_MAX_SQL = f"""
SELECT seq, id, first_value("timestamp") OVER w AS "timestamp", max(temperature) OVER w AS temperature
FROM sensor_readings {_W}"""

ROLLING_MAX_CARRY_LAST_SQL = f"""
SELECT seq, id, "timestamp", max(temperature) OVER w AS temperature FROM sensor_readings {_W}"""

ROLLING_LATEST_MAX_SQL = ROLLING_MAX_CARRY_LAST_SQL

ROLLING_MIN_SQL = f"""
SELECT seq, id, first_value("timestamp") OVER w AS "timestamp", min(temperature) OVER w AS temperature
FROM sensor_readings {_W}"""

ROLLING_MIN_CARRY_LAST_SQL = f"""
SELECT seq, id, "timestamp", min(temperature) OVER w AS temperature FROM sensor_readings {_W}"""

_MAX_KEY = "CASE WHEN temperature IS NOT NULL THEN (temperature, -seq) END"
_MIN_KEY = "CASE WHEN temperature IS NOT NULL THEN (-temperature, -seq) END"
_MIN_KEY_NAN = "CASE WHEN temperature IS NOT NULL THEN (CASE WHEN isnan(temperature) THEN 0 ELSE 1 END, -temperature, -seq) END"

ROLLING_MAX_BY_SQL = f"""
SELECT seq, id, b.s AS best_seq, b.t AS "timestamp", b.v AS temperature FROM (
  SELECT seq, id, arg_max({{'s': seq, 't': "timestamp", 'v': temperature}}, {_MAX_KEY}) OVER w AS b
  FROM sensor_readings {_W})"""

ROLLING_MIN_BY_SQL = f"""
SELECT seq, id, b.s AS best_seq, b.t AS "timestamp", b.v AS temperature FROM (
  SELECT seq, id, arg_max({{'s': seq, 't': "timestamp", 'v': temperature}}, {_MIN_KEY_NAN}) OVER w AS b
  FROM sensor_readings {_W})"""

ROLLING_ALL_AGGREGATES_SQL = f"""
SELECT seq, id, "timestamp", first_value("timestamp") OVER w AS first_timestamp,
       {_EXACT_SUM.format(scale=6)} AS running_sum,
       max(temperature) OVER w AS running_max, min(temperature) OVER w AS running_min,
       arg_max(seq, {_MAX_KEY}) OVER w AS max_by_seq,
       arg_max(seq, {_MIN_KEY_NAN}) OVER w AS min_by_seq
FROM sensor_readings {_W}"""

SENSOR_LATEST_STATE_SQL = f"""
WITH a AS (
  SELECT *, {_EXACT_SUM.format(scale=6)} AS s,
         max(temperature) OVER w AS mx, min(temperature) OVER w AS mn,
         arg_max(seq, {_MAX_KEY}) OVER w AS mxs, arg_max(seq, {_MIN_KEY_NAN}) OVER w AS mns,
         first_value("timestamp") OVER w AS ft, count(*) OVER w AS n,
         row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS back
  FROM sensor_readings {_W})
SELECT id, n AS readings, seq AS last_seq, ft AS first_timestamp, "timestamp" AS last_timestamp,
       s AS temp_sum, mx AS temp_max, mn AS temp_min, mxs AS max_by_seq, mns AS min_by_seq
FROM a WHERE back = 1"""

KEY_BY_SQL = "SELECT seq, id, \"timestamp\", temperature FROM sensor_readings"

PROJECT_FIELDS_SQL = "SELECT seq, id, temperature FROM sensor_readings"

_HIGH = "(temperature > 30 AND NOT isnan(temperature))"

ROUTE_MAIN_SQL = f"SELECT seq, id, \"timestamp\", temperature FROM sensor_readings WHERE coalesce({_HIGH}, false)"

ROUTE_SIDE_SQL = f"SELECT seq, id, \"timestamp\", temperature FROM sensor_readings WHERE NOT coalesce({_HIGH}, false)"

ROUTE_TAGGED_SQL = f"""
SELECT seq, id, "timestamp", temperature, CASE WHEN coalesce({_HIGH}, false) THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings"""

SPLIT_BY_FILTER_SQL = f"""
SELECT 'high' AS branch, seq, id, "timestamp", temperature FROM sensor_readings WHERE {_HIGH}
UNION ALL SELECT 'low', seq, id, "timestamp", temperature FROM sensor_readings WHERE temperature <= 30 AND NOT isnan(temperature)
UNION ALL SELECT 'sensor_1', seq, id, "timestamp", temperature FROM sensor_readings WHERE id = 'sensor_1'"""

CONNECT_COMAP_SQL = f"""
SELECT seq, id, CASE WHEN coalesce({_HIGH}, false) THEN temperature END AS temperature,
       CASE WHEN coalesce({_HIGH}, false) THEN 'high temp warning' ELSE 'normal' END AS status
FROM sensor_readings"""

UNION_ALL_SQL = KEY_BY_SQL

_EVENT_READINGS = """
WITH r AS (
  SELECT event_id AS seq, 'sensor_' || user_id AS id, floor(epoch_us(ts) / 1000000)::BIGINT AS "timestamp",
         value AS temperature, ts,
         row_number() OVER (PARTITION BY 'sensor_' || user_id ORDER BY event_id, ts NULLS LAST, value NULLS LAST) AS k
  FROM events)"""

_EW = "WINDOW w AS (PARTITION BY id ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

EVENTS_ROLLING_LATEST_MAX_SQL = f"""{_EVENT_READINGS}
SELECT seq, id, "timestamp", max(temperature) OVER w AS temperature FROM r {_EW}"""

EVENTS_ROLLING_AGGREGATES_SQL = f"""{_EVENT_READINGS}
SELECT seq, id, "timestamp", first_value("timestamp") OVER w AS first_timestamp,
       {_EXACT_SUM.format(scale=2)} AS running_sum,
       max(temperature) OVER w AS running_max, min(temperature) OVER w AS running_min,
       (arg_max({{'t': "timestamp"}}, CASE WHEN temperature IS NOT NULL THEN (temperature, -k) END) OVER w).t
           AS max_by_timestamp,
       (arg_max({{'t': "timestamp"}}, CASE WHEN temperature IS NOT NULL
                THEN (CASE WHEN isnan(temperature) THEN 0 ELSE 1 END, -temperature, -k) END) OVER w).t
           AS min_by_timestamp
FROM r {_EW}"""

EVENTS_HIGH_TEMP_WARNINGS_SQL = f"""{_EVENT_READINGS}
SELECT seq, id, CASE WHEN coalesce({_HIGH}, false) THEN temperature END AS temperature,
       CASE WHEN coalesce({_HIGH}, false) THEN 'high temp warning' ELSE 'normal' END AS status
FROM r"""

SENSOR_OUTLIER_JOB_SQL = """
WITH r AS (SELECT * FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temperature)),
m AS (SELECT id, median(temperature) AS median FROM r GROUP BY id),
s AS (SELECT id, median, median(abs(temperature - median)) AS spread FROM r JOIN m USING (id) GROUP BY id, median)
SELECT seq, id, "timestamp", temperature, median, spread FROM r JOIN s USING (id)
WHERE 0.6745 * abs(temperature - median) > 3.5 * spread"""
