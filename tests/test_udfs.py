import math

from pyspark.sql import types as T

from eddy.functions.udfs import filter_values, flat_map, map_values, process, reduce_by_key
from eddy.plans.udfs import latest_max, route_reading, space_tokens

SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"


def concat(acc, nxt):
    return {"id": acc["id"], "word": acc["word"] + "." + nxt["word"]}


def test_non_commutative_fold_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(i, f"k{i % 3}", f"w{i}") for i in range(30)]
        df = spark.createDataFrame(rows, "seq bigint, id string, word string")
        got = {r["seq"]: r["word"] for r in reduce_by_key(df, "id", "seq", concat).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected, acc = {}, {}
    for seq, k, w in rows:
        acc[k] = w if k not in acc else acc[k] + "." + w
        expected[seq] = acc[k]
    assert got == expected


def test_associative_fold_split_matches_sequential(spark):
    rows = [(i, "hot" if i % 4 else "cold", i, float((i * 13) % 50)) for i in range(200)]
    rows += [(300, None, 1, None), (301, None, 2, float("nan")), (302, "hot", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    seq = {r["seq"]: tuple(r) for r in reduce_by_key(df, "id", "seq", latest_max).collect()}
    par = {r["seq"]: tuple(r) for r in reduce_by_key(df, "id", "seq", latest_max, associative=True, max_rows_per_task=8).collect()}
    assert seq.keys() == par.keys()
    for k in seq:
        a, b = seq[k], par[k]
        assert a[:3] == b[:3]
        assert (a[3] == b[3]) or (a[3] is not None and math.isnan(a[3]) and math.isnan(b[3]))


def test_map_filter_flat_map_process(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, None), (3, " x  y ")], "k bigint, v string")
    mapped = {r["k"]: r["m"] for r in df.select("k", map_values(lambda v: None if v is None else v.upper(), T.StringType())("v").alias("m")).collect()}
    assert mapped == {1: "A,B", 2: None, 3: " X  Y "}
    kept = [r["k"] for r in df.where(filter_values(lambda v: v is not None and "," in v)("v")).collect()]
    assert kept == [1]
    words = flat_map(df, space_tokens, "v", ["k"], [T.StructField("word", T.StringType()), T.StructField("one", T.IntegerType())])
    got = sorted((r["k"], r["pos"], r["word"]) for r in words.collect())
    assert got == [(1, 0, "a,b"), (3, 0, ""), (3, 1, "x"), (3, 2, ""), (3, 3, "y")]
    readings = spark.createDataFrame([(1, "s", 1, 30.0), (2, "s", 2, 30.5), (3, "s", 3, float("nan")), (4, "s", 4, None)], SCHEMA)
    tags = {r["seq"]: r["tag"] for r in process(readings, route_reading).collect()}
    assert tags == {1: "low", 2: "high", 3: "low", 4: "low"}


def test_null_and_nan_reach_functions_apart(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 1.5)], "k int, v double")
    named = map_values(lambda v: "null" if v is None else str(v), T.StringType())
    assert [r[0] for r in df.select(named("v")).collect()] == ["null", "nan", "1.5"]
    assert [r["k"] for r in df.where(filter_values(lambda v: v is None)("v")).collect()] == [1]
