import os
import tempfile
import time

from pyspark.sql import functions as F

from eddy.operators.routing import union_all
from eddy.sinks.text import write_fanout, write_lines
from eddy.sources.kafka import decode_messages, kafka_options


def test_write_lines_and_fanout_round_trip(spark):
    df = spark.createDataFrame([("a,b",), ("",), ("c",)], "v string")
    root = tempfile.mkdtemp(prefix="eddy-sink-")
    out = write_lines(df, "v", os.path.join(root, "lines"), label="sensor")
    assert sorted(r["value"] for r in spark.read.text(out).collect()) == ["sensor> ", "sensor> a,b", "sensor> c"]
    tagged = df.select(F.when(F.col("v") == "", "empty").otherwise("full").alias("label"), "v")
    out2 = write_fanout(tagged, "label", "v", os.path.join(root, "fan"))
    back = spark.read.option("lineSep", "\n").text(out2 + "/label=full")
    assert sorted(r["value"] for r in back.collect()) == ["a,b", "c"]


def test_union_all_refuses_mismatched_types(spark):
    a = spark.createDataFrame([(1, "x")], "seq bigint, id string")
    b = spark.createDataFrame([(1, "x")], "seq int, id string")
    try:
        union_all(a, b)
    except ValueError:
        pass
    else:
        raise AssertionError("expected a type mismatch error")
    assert union_all(a, a).count() == 2


def test_kafka_options_and_decoding(spark):
    opts = kafka_options("broker:9092", "plant-temperature", group="consumer-group")
    assert opts["startingOffsets"] == "latest" and opts["groupIdPrefix"] == "consumer-group"
    assert "auto.offset.reset" not in opts
    rows = [(b"k", b"s,1,2.5", "plant-temperature", 0, 5), (None, b"a\xffb", "plant-temperature", 0, 6),
            (b"k", None, "plant-temperature", 1, 0), (b"h", b"x", "plant-humidity", 0, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint")
    df = df.withColumn("timestamp", F.current_timestamp())
    got = {(r["partition"], r["offset"]): (r["key"], r["value"], r["value_valid"]) for r in decode_messages(df, "plant-temperature").collect()}
    assert got == {(0, 5): ("k", "s,1,2.5", True), (0, 6): (None, "a�b", False), (1, 0): ("k", None, None)}


def test_rows_keep_the_lines_they_print(spark):
    from pyspark.sql import functions as F

    from eddy.plans.lines import branch_lines
    from eddy.sinks.text import print_rows

    df = spark.createDataFrame([("s", 1, 35.8), ("", 2, 30.0)], "id string, timestamp long, temperature double")
    got = {r["timestamp"]: r["printed"] for r in print_rows(df, [*branch_lines(), ("", F.col("id"))], "printed").collect()}
    assert got == {
        1: ["high-temp> SensorReading{id='s', timestamp=1, temperature=35.8}", "合流> (s,35.8,high temp warning)", "s"],
        2: ["low-temp> SensorReading{id='', timestamp=2, temperature=30.0}", "合流> (,normal)", ""],
    }


def test_tables_from_memory(spark):
    from pyspark.sql import types as T

    from eddy.sources.collection import from_collection, from_elements

    lists = from_elements(spark, ["a", "b"], [], schema=T.ArrayType(T.StringType())).collect()
    assert sorted((r["pos"], r["value"]) for r in lists) == [(0, ["a", "b"]), (1, [])]
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("age", T.IntegerType())])
    rows = from_collection(spark, [("1", 20), ("1", None)], schema, name="class").collect()
    assert {r["pos"]: (r["id"], r["age"], r["collection"]) for r in rows} == {0: ("1", 20, "class"), 1: ("1", None, "class")}


def test_fanout_does_not_sort_lines(spark, tmp_path):
    df = spark.range(90).selectExpr("concat('label', id % 3) label", "string(id) line")
    write_fanout(df, "label", "line", f"{tmp_path}/out")
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    for _ in range(50):  # plans are noted a little later than they run
        runs = store.executionsList()
        plans = [p for i in range(runs.size()) if f"{tmp_path}/out" in (p := runs.apply(i).physicalPlanDescription())]
        if plans:
            break
        time.sleep(0.1)
    assert plans and not any("Sort" in p for p in plans)
    counts = {r["label"]: r["count"] for r in spark.read.text(f"{tmp_path}/out").groupBy("label").count().collect()}
    assert counts == {"label0": 30, "label1": 30, "label2": 30}
