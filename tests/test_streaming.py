import math
import tempfile

import pytest
from pyspark.sql import functions as F

from eddy.operators.rolling import Count, Sum
from eddy.plans.sensors import all_rolling_aggregates
from eddy.streaming import jobs as J
from eddy.streaming import state, store

SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"
ROWS = [
    (1, "probe", 100, 30.0),
    (2, "probe", 105, 41.5),
    (3, "probe", 103, 41.5),
    (4, "probe", 101, -2.0),
    (5, "probe", 110, -2.0),
    (6, None, 111, float("nan")),
    (7, None, None, None),
    (8, "other", 112, 3.0),
]
NOW = {"availableNow": True}


def _run_in_parts(spark, parts, job, schema=SCHEMA):
    """Each part is a micro-batch after a restart; ``job(out, states)`` gives the function run on it."""
    root = tempfile.mkdtemp(prefix="eddy-stream-")
    for i, part in enumerate(parts):
        spark.createDataFrame(part, schema).write.parquet(f"{root}/in/part-{i}")
        stream = spark.readStream.schema(schema).parquet(f"{root}/in/part-*")
        J.start_batches(stream, job(f"{root}/out", f"{root}/states"), f"{root}/ckpt", NOW).awaitTermination()
    return spark.read.parquet(f"{root}/out").drop("batch_id")


def _same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def assert_equal_rows(got, expected):
    g = {r["seq"]: r.asDict() for r in got.collect()}
    e = {r["seq"]: r.asDict() for r in expected.collect()}
    assert g.keys() == e.keys()
    for k in e:
        for c in e[k]:
            assert _same(g[k][c], e[k][c]), (k, c, g[k][c], e[k][c])


def test_rolling_stream_equals_batch_after_restart(spark):
    got = _run_in_parts(spark, [ROWS[:3], ROWS[3:]], J.rolling_readings)
    assert_equal_rows(got, all_rolling_aggregates(spark.createDataFrame(ROWS, SCHEMA), ["seq"]))


def test_states_of_all_keys_are_written_now_and_then(spark, monkeypatch):
    monkeypatch.setattr(state, "FULL_EVERY", 2)
    got = _run_in_parts(spark, [[r] for r in ROWS[:6]] + [[(9, "probe", 1, 50.0), (10, None, 2, 1.0)]], J.rolling_readings)
    rows = [*ROWS[:6], (9, "probe", 1, 50.0), (10, None, 2, 1.0)]
    assert_equal_rows(got, all_rolling_aggregates(spark.createDataFrame(rows, SCHEMA), ["seq"]))


def test_hot_key_runs_in_several_tasks_and_replays_change_nothing(spark, tmp_path):
    rows = [(i, "hot" if i % 10 else "cold", i, float(i % 7)) for i in range(4000)]
    whole = spark.createDataFrame(rows, SCHEMA)
    aggs = {"n": Count(), "total": Sum("temperature")}
    tasks = lambda df, n: J.per_batch_folders(f"{tmp_path}/out")(df.withColumn("task", F.spark_partition_id()), n)
    update = state.rolling_batches("id", ["seq"], aggs, f"{tmp_path}/states", tasks, max_rows_per_task=200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        update(whole.where("seq < 1000"), 0)
        for _ in range(2):  # the second time after a failure
            update(whole.where("seq >= 1000"), 1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = spark.read.parquet(f"{tmp_path}/out")
    assert got.where("batch_id = 1 and id = 'hot'").select("task").distinct().count() > 3
    known, expected = {}, {}
    for seq, key, _, t in rows:
        n, total = known.get(key, (0, 0.0))
        known[key] = expected[seq] = (n + 1, total + t)
    assert {r.seq: (r.n, r.total) for r in got.collect()} == expected and got.count() == len(rows)


@pytest.mark.parametrize("max_rows_per_task", [1 << 22, 1])
def test_running_word_counts_continue_across_restart(spark, max_rows_per_task):
    job = lambda out, states: J.running_word_counts(J.per_batch_folders(out), states, max_rows_per_task=max_rows_per_task)
    got = _run_in_parts(spark, [[(1, "a b a"), (2, "b  a")], [(3, ""), (4, "a ")]], job, schema="line_id bigint, value string")
    counts = sorted((r["line_id"], r["pos"], r["word"], r["cnt"]) for r in got.collect())
    assert counts == [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "b", 2), (2, 1, "", 1), (2, 2, "a", 3),
                      (3, 0, "", 2), (4, 0, "a", 4)]


def test_counts_are_printed(spark):
    counts = spark.createDataFrame([("a", 2)], "word string, cnt long")
    assert [r.value for r in J.count_lines(counts).collect()] == ["(a,2)"]
    J.print_counts(counts, 0)


def test_large_integers_survive_beside_a_null(spark):
    rows = [(1, "a", 9007199254740993, 1.0), (2, "a", None, 2.0), (3, "a", 9007199254740995, 4e-7)]
    got = _run_in_parts(spark, [rows[:2], rows[2:]], J.rolling_readings)
    assert sorted((r["seq"], r["timestamp"], r["running_sum"]) for r in got.collect()) == [
        (1, 9007199254740993, 1.0), (2, None, 3.0), (3, 9007199254740995, 3.0000004)
    ]


def test_store_keeps_the_newest_row(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(store, "FULL_EVERY", 2)
    schema = "id string, at long, sent int, value double"
    parts = [[("a", 1, 5, 1.0), ("a", 1, 3, 2.0)], [("a", 1, 4, 3.0), (None, 1, 1, 4.0)], [("a", 1, 5, 1.0)], [], [("a", None, 1, None)], [("a", 1, 6, float("nan"))]]
    update = store.keep_newest(str(tmp_path), ["id", "at"], ["sent"])
    for i, part in enumerate(parts):
        for _ in range(2):  # each batch is run again, as after a failure
            update(spark.createDataFrame(part, schema), i)
    got = store.stored_rows(spark, str(tmp_path), ["id", "at"], ["sent"]).collect()
    assert {repr(tuple(r)) for r in got} == {"('a', 1, 6, nan)", "(None, 1, 1, 4.0)", "('a', None, 1, None)"}
    assert len(got) == 3


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(80):
        (tmp_path / f"in/day-{i}").mkdir(parents=True)
        (tmp_path / f"in/day-{i}/log.txt").write_text("a line\n")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "watch a folder")
    try:
        J.watch_text_files(spark, f"{tmp_path}/in")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= J.LISTING_TASKS
