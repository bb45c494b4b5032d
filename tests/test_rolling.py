import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eddy.operators import rolling as R
from eddy.plans.sensors import all_rolling_aggregates, latest_state, latest_state_by_value

SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"

# The sample sensor file, one reading per line; seq is the line number.
SENSOR_FILE = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7),
    (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718207, 36.3),
    (6, "sensor_1", 1547718209, 32.8),
    (7, "sensor_1", 1547718212, 37.1),
]

# One sensor with a reading of exactly 30, ties and out-of-order timestamps.
TIES = [
    (1, "probe", 100, 30.0),
    (2, "probe", 105, 41.5),
    (3, "probe", 103, 41.5),
    (4, "probe", 101, -2.0),
    (5, "probe", 110, -2.0),
]

# Odd rows: NULL key, NULL and NaN values, a NULL timestamp.
ODD = [
    (10, None, 1, 5.0),
    (11, None, None, None),
    (12, "a", 3, None),
    (13, "a", 4, float("nan")),
    (14, "a", 5, 7.0),
    (15, "b", 6, float("inf")),
    (16, "b", 7, -1.5),
    (17, "b", 8, float("-inf")),
    (18, None, 9, 2.25),
]


def by_seq(df):
    return {r["seq"]: r for r in df.collect()}


def test_sensor_file_golden(spark):
    df = spark.createDataFrame(SENSOR_FILE, SCHEMA)
    out = by_seq(all_rolling_aggregates(df, ["seq"]))
    assert [out[s]["running_sum"] for s in (1, 5, 6, 7)] == [35.8, 72.1, 104.9, 142.0]
    assert [out[s]["running_max"] for s in (1, 5, 6, 7)] == [35.8, 36.3, 36.3, 37.1]
    assert [out[s]["running_min"] for s in (1, 5, 6, 7)] == [35.8, 35.8, 32.8, 32.8]
    assert [out[s]["max_by_seq"] for s in (1, 5, 6, 7)] == [1, 5, 5, 7]
    assert [out[s]["min_by_seq"] for s in (1, 5, 6, 7)] == [1, 1, 6, 6]
    assert {out[s]["first_timestamp"] for s in (1, 5, 6, 7)} == {1547718199}
    latest = {r["seq"]: (r["timestamp"], r["temperature"]) for r in R.rolling_latest_max(df, "id", "seq", "temperature").collect()}
    assert latest[6] == (1547718209, 36.3)


def test_ties_earliest_wins(spark):
    df = spark.createDataFrame(TIES, SCHEMA)
    best = by_seq(R.rolling_max_by(df, "id", "seq", "temperature"))
    assert [best[s]["best_seq"] for s in range(1, 6)] == [1, 2, 2, 2, 2]
    worst = by_seq(R.rolling_min_by(df, "id", "seq", "temperature"))
    assert [worst[s]["best_seq"] for s in range(1, 6)] == [1, 1, 1, 4, 4]
    sums = by_seq(R.rolling_sum(df, "id", "seq", "temperature"))
    assert [sums[s]["temperature"] for s in range(1, 6)] == [30.0, 71.5, 113.0, 111.0, 109.0]
    assert {sums[s]["timestamp"] for s in range(1, 6)} == {100}
    last = by_seq(R.rolling_sum(df, "id", "seq", "temperature", carry="last"))
    assert [last[s]["timestamp"] for s in range(1, 6)] == [100, 105, 103, 101, 110]


def test_odd_rows(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    out = by_seq(all_rolling_aggregates(df, ["seq"]))
    assert out[10]["running_max"] == 5.0 and out[11]["running_max"] == 5.0
    assert out[18]["running_sum"] == 7.25 and out[18]["min_by_seq"] == 18
    assert out[12]["running_max"] is None and out[12]["max_by_seq"] is None
    assert math.isnan(out[13]["running_max"]) and out[13]["max_by_seq"] == 13
    assert out[14]["running_min"] == 7.0 and math.isnan(out[14]["running_sum"])
    assert out[15]["running_sum"] == float("inf")
    assert math.isnan(out[17]["running_sum"]) and out[17]["running_min"] == float("-inf")
    state = {r["id"]: r for r in latest_state(df).collect()}
    assert state[None]["readings"] == 3 and state[None]["last_timestamp"] == 9
    assert state["a"]["max_by_seq"] == 13 and state["a"]["min_by_seq"] == 14


def test_hot_keys_split_matches_single_pass(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", i * 10, float((i * 37) % 101) - 20.0) for i in range(1, 400)]
    rows += [(400 + i, r[1], r[2], r[3]) for i, r in enumerate(ODD)]
    df = spark.createDataFrame(rows, SCHEMA)
    plain = all_rolling_aggregates(df, ["seq"])
    for rows in (16, 3, 1):
        split = all_rolling_aggregates(df, ["seq"], max_rows_per_task=rows)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def _fold(rows):
    out, state = {}, {}
    for seq, key, _, t in sorted(rows):
        n, s, m = state.get(key, (0, None, None))
        n += 1
        if t is not None:
            s = t if s is None else s + t
            m = t if m is None else max(m, t)
        state[key] = (n, s, m)
        out[seq] = (n, s, m)
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-500, 500))),
        min_size=1,
        max_size=40,
    )
)
def test_property_matches_python_fold(spark, items):
    rows = [(i, k, i, None if v is None else v / 4) for i, (k, v) in enumerate(items)]
    df = spark.createDataFrame(rows, SCHEMA)
    aggs = {"n": R.Count(), "s": R.Sum("temperature"), "m": R.Max("temperature")}
    got = {r["seq"]: (r["n"], r["s"], r["m"]) for r in R.rolling(df, "id", "seq", aggs, max_rows_per_task=4).collect()}
    assert got == _fold(rows)


def test_rows_are_shuffled_once_without_python(spark):
    df = spark.createDataFrame(SENSOR_FILE, SCHEMA)
    out = all_rolling_aggregates(df, ["seq"])
    assert len(out.collect()) == len(SENSOR_FILE)
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "Final Plan" in plan and "Python" not in plan and "Join" not in plan
    assert plan.count("Exchange") == 1


def test_key_by_places_keys_together(spark):
    from eddy.operators.keyed import key_by

    df = spark.createDataFrame(SENSOR_FILE + [(8, None, 1, 1.0)], SCHEMA)
    placed = key_by(df, "id", "seq", num_partitions=3)
    parts = placed.rdd.glom().collect()
    seen = {}
    for i, part in enumerate(parts):
        ids = [r["id"] for r in part]
        for k in set(ids):
            assert k not in seen
            seen[k] = i
            seqs = [r["seq"] for r in part if r["id"] == k]
            assert seqs == sorted(seqs)


def test_hot_keys_with_leading_order_column(spark):
    # Keys spread over several files; order is (path, line_no).
    rows = []
    for f in range(4):
        for n in range(1, 60):
            key = "hot" if n % 2 else f"cold{n % 5}"
            rows.append((f"file-{f}", n, key, n * 10 + f, float((n * 7 + f) % 41)))
    rows.append(("file-9", 1, "hot", None, None))
    df = spark.createDataFrame(rows, "path string, line_no bigint, id string, timestamp bigint, temperature double")
    order = ["path", "line_no"]
    plain = R.rolling_latest_max(df, "id", order, "temperature")
    split = R.rolling_latest_max(df, "id", order, "temperature", max_rows_per_task=10)
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0

    from eddy.functions.udfs import reduce_by_key
    from eddy.plans.udfs import latest_max

    folded = reduce_by_key(df, "id", order, latest_max, associative=True, max_rows_per_task=10)
    assert folded.exceptAll(plain).count() == 0 and plain.exceptAll(folded).count() == 0


def test_sum_keeps_small_digits(spark):
    values = [4e-7, 4e-7, 1e-7, 35.8, 1e21]
    df = spark.createDataFrame([(i, "a", i, v) for i, v in enumerate(values)], SCHEMA)
    for rows in (100, 2):
        got = [r["s"] for r in R.rolling(df, "id", "seq", {"s": R.Sum("temperature")}, max_rows_per_task=rows).orderBy("seq").collect()]
        assert got == pytest.approx([4e-7, 8e-7, 9e-7, 35.8000009, 1e21], rel=1e-12)
    rounded = R.rolling(df, "id", "seq", {"s": R.Sum("temperature", scale=2)}).orderBy("seq").collect()
    assert [r["s"] for r in rounded][:4] == [0.0, 0.0, 0.0, 35.8]


@pytest.mark.parametrize("order", [["seq"], ["path", "seq"]])
@pytest.mark.parametrize("far", [0, 1 << 60])
def test_blocks_follow_row_counts(spark, order, far):
    """Whatever the gaps in the order: rows spread over 200 files, and one far-off value."""
    from eddy.functions.udfs import reduce_by_key
    from eddy.plans.udfs import latest_max

    rows = [(f"file-{i % 200:03d}", i * 1000, "hot" if i % 10 else "cold", float(i % 13)) for i in range(20_000)]
    rows.append(("file-000", far + 1, "hot", 99.0))
    df = spark.createDataFrame(rows, "path string, seq bigint, id string, temperature double")
    frame = R.in_blocks(df, ["id"], order, max_rows_per_task=2500)
    sizes = {(r["id"], r["__b"], r["__hot"]): r["count"] for r in frame.groupBy("id", "__b", "__hot").count().collect()}
    assert sizes[("cold", 0, False)] == 2000 and sum(sizes.values()) == 20_001
    assert len(sizes) > 6 and max(sizes.values()) < 5000
    plain = R.rolling_latest_max(df, "id", order, "temperature")
    split = R.rolling_latest_max(df, "id", order, "temperature", max_rows_per_task=2500)
    folded = reduce_by_key(df.withColumn("timestamp", F.lit(1)), "id", order, lambda a, b: latest_max(a, b) | {"path": b.get("path")}, associative=True, max_rows_per_task=2500)
    for other in (split, folded.select(split.columns) if "path" in order else split):
        assert plain.exceptAll(other).count() == 0 and other.exceptAll(plain).count() == 0


def test_number_of_blocks_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(R, "MAX_SAMPLED", 640)
    df = spark.range(20_000).selectExpr("id seq", "'hot' id", "id % 7 temperature")
    sizes = [r["count"] for r in R.in_blocks(df, ["id"], ["seq"], max_rows_per_task=100).groupBy("__b").count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) <= 11


def test_nothing_runs_while_a_query_is_built(spark):
    boom = F.raise_error(F.lit("a row was read")).cast("double")
    df = spark.createDataFrame(SENSOR_FILE, SCHEMA).withColumn("temperature", boom)
    assert all_rolling_aggregates(df, ["seq"]).columns


def test_latest_state_needs_no_sort(spark):
    df = spark.createDataFrame([(i, r[1], r[2], r[3]) for i, r in enumerate(ODD)], SCHEMA)
    fast = latest_state_by_value(df)
    assert "SortAggregate" not in fast._jdf.queryExecution().executedPlan().toString()
    slow = latest_state(df)
    assert fast.exceptAll(slow).count() == 0 and slow.exceptAll(fast).count() == 0


def test_rows_are_sorted_before_states_are_added(spark):
    """States are several times as wide as rows, so a sort of them would hold several times the memory."""
    df = spark.range(100).selectExpr("id seq", "string(id % 3) id", "id timestamp", "id % 7 + 0.5D temperature")
    aggs = {"first": R.First({"t": F.col("timestamp")}), "best": R.ArgBest("temperature", {"t": F.col("timestamp")})}
    for result in (R.rolling(df, "id", "seq", aggs), R.keyed_totals(df, "id", "seq", aggs)):
        plan = result._jdf.queryExecution().executedPlan().toString().splitlines()
        sorts = [i for i, line in enumerate(plan) if " Sort [" in line]
        below = [line for i in sorts for line in plan[i + 1 : i + 4] if "Aggregate" not in line]
        assert sorts and not [line for line in below if " AS __s_" in line]
