import pytest

from pyspark.sql import functions as F

from eddy.functions.render import sensor_reading_text, student_text
from eddy.functions.text import split_fields, words
from eddy.plans.lines import parsed_readings, parsed_students, text_outputs


def java_split(s, d):
    if s == "":
        return [""]
    s = s.rstrip(d)
    return [] if s == "" else s.split(d)


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a b a", ["a", "b", "a"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a ", ["a"]),
        (" ", []),
        ("", [""]),
        ("A a a,", ["A", "a", "a,"]),
        ("x\ty \r", ["x\ty", "\r"]),
    ],
)
def test_words(spark, line, expected):
    got = spark.createDataFrame([(line,)], "v string").select(words("v").alias("w")).first()["w"]
    assert got == expected == java_split(line, " ")


def test_split_fields_matches_rule(spark):
    samples = ["", ",", ",,", "a,", ",a", "a,,b,,", "a,b\r,", "自,治,,区", "a.b|c"]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    got = [r["f"] for r in df.select(split_fields("v", ",").alias("f")).collect()]
    assert got == [java_split(s, ",") for s in samples]


def test_parse_readings_examples(spark):
    lines = ["s,1,2.5,x", ",1,2.5", "s,1,2.5\r", "s,1, 2.5 ", "s,1", "s,1.0,2.5", "s, 1,2.5", '"a,b",1,2.5',
             "s,-3,NaN", "s,+4,-Infinity", "s,5,1e3", "s,99999999999999999999,1", "s,6,2.5d", "s,7,0x10", ""]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no bigint, value string")
    df = df.selectExpr("'f' as path", "line_no", "value")
    got = {r["line_no"]: (r["ok"], r["id"], r["timestamp"], r["temperature"], r["reason"]) for r in parsed_readings(df).collect()}
    assert got[0] == (True, "s", 1, 2.5, None)
    assert got[1] == (True, "", 1, 2.5, None)
    assert got[2][3] == 2.5 and got[3][3] == 2.5
    assert got[4][4] == "fields" and got[5][4] == "timestamp" and got[6][4] == "timestamp"
    assert got[7][4] == "timestamp"
    assert got[8][0] and got[8][3] != got[8][3]
    assert got[9][2] == 4 and got[9][3] == float("-inf")
    assert got[10][3] == 1000.0
    assert got[11][4] == "timestamp"
    assert got[12][4] == "temperature" and got[13][4] == "temperature"
    assert got[14][4] == "fields"


def test_parse_students_examples(spark):
    lines = ["1,a,28,10123,x", "1,a, 28,10123,x", "1,a,28.0,1,x", "1,a,,1,x", "n,28,1,2", "1,a,2,,x,", '1,a,3,p,"q,r"']
    df = spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)], "path string, line_no bigint, value string")
    got = {r["line_no"]: r for r in parsed_students(df).collect()}
    assert got[0]["ok"] and got[0]["age"] == 28
    assert [got[i]["reason"] for i in (1, 2, 3, 4)] == ["age", "age", "age", "fields"]
    assert got[5]["phone"] == "" and got[5]["address"] == "x"
    assert got[6]["address"] == '"q'


def test_text_outputs_one_pass(spark):
    # Made-up student lines for the test.
    lines = [("f", 1, "1,张三,20,10000000001,内蒙古自治区"), ("f", 2, ""), ("f", 3, ",,"), ("f", 4, "a,,b,")]
    df = spark.createDataFrame(lines, "path string, line_no bigint, value string")
    rows = text_outputs(df).collect()
    by = {}
    for r in rows:
        by.setdefault(r["output"], []).append((r["line_no"], r["pos"], r["value"]))
    assert by["filter"] == [(1, 0, "1,张三,20,10000000001,内蒙古自治区")]
    assert len(by["map"]) == 4
    flat = sorted(by["flatmap"])
    assert (2, 0, "") in flat and not [x for x in flat if x[0] == 3]
    assert [x for x in flat if x[0] == 4] == [(4, 0, "a"), (4, 1, ""), (4, 2, "b")]


def java_double(t):
    if t is None:
        return "null"
    if t != t:
        return "NaN"
    if t in (float("inf"), float("-inf")):
        return "Infinity" if t > 0 else "-Infinity"
    if t == 0:
        return "-0.0" if str(t).startswith("-") else "0.0"
    if 1e-3 <= abs(t) < 1e7:
        s = repr(t)
        if "e" in s:
            s = format(t, "f")
        return s if "." in s else s + ".0"
    mant, exp = f"{t:.17e}".split("e")
    digits = repr(t).replace("-", "").split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
    sign = "-" if t < 0 else ""
    body = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{body}E{int(exp)}"


def test_format_records(spark):
    vals = [35.8, 30.0, -273.15, 999.9, 1e7, 1.5e-4, float("nan"), None, 104.89999999999999]
    df = spark.createDataFrame([(i, "sensor_1" if i else None, None if i == 2 else 1547718199, v) for i, v in enumerate(vals)],
                               "seq bigint, id string, timestamp bigint, temperature double")
    got = {r["seq"]: r["line"] for r in df.select("seq", sensor_reading_text().alias("line")).collect()}
    assert got[1] == "SensorReading{id='sensor_1', timestamp=1547718199, temperature=30.0}"
    assert got[0] == "SensorReading{id='null', timestamp=1547718199, temperature=35.8}"
    assert got[2].endswith("timestamp=null, temperature=-273.15}")
    for i, v in enumerate(vals):
        assert got[i].endswith(f"temperature={java_double(v)}}}")


def test_format_students(spark):
    # Made-up student record for the test.
    df = spark.createDataFrame([("1", None, 0, "10000000000", " 某地 ")], "id string, name string, age int, phone string, address string")
    line = df.select(student_text().alias("l")).first()["l"]
    assert line == "student{id='1', name='null', age=0, phone='10000000000', adress=' 某地 '}"


def test_long_inner_runs_split_quickly(spark):
    import time

    from eddy.functions.parse import trim_edges
    from eddy.functions.text import split_fields

    line = "a" + " " * 60_000 + "b" + "," * 60_000 + "c,,"
    df = spark.createDataFrame([(line,)], "value string")
    began = time.perf_counter()
    got = df.select(F.size(split_fields("value", " ")), F.size(split_fields("value", ",")), F.length(trim_edges(F.col("value")))).first()
    assert tuple(got) == (60_001, 60_001, len(line)) and time.perf_counter() - began < 10


def test_shortest_doubles(spark):
    from eddy.functions.render import shortest_double

    values = {7.327801014093555e18: "7.327801014093555E18", 2e23: "2.0E23", 1e7: "1.0E7", 35.8: "35.8", 1.25e-5: "1.25E-5", float("inf"): "Infinity", -2e23: "-2.0E23"}
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    assert [r[0] for r in df.select(shortest_double(F.col("v"))).collect()] == [*values.values(), None]


def test_random_doubles_have_the_digits_of_repr(spark):
    import math
    import random
    import struct

    from eddy.functions.render import shortest_double

    rng = random.Random(1)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(60_000)] + [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 25) for _ in range(60_000)]
    values = [v for v in values if math.isfinite(v)]
    digits = lambda text: text.lower().split("e")[0].replace(".", "").replace("-", "").strip("0")
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select("v", shortest_double(F.col("v"))).collect()
    wrong = [(v, t) for v, t in got if len(digits(t)) != len(digits(repr(v))) or float(t) != v]
    assert not wrong, (len(wrong), wrong[:10])
    # Where two texts are equally short, the other one may be chosen.
    assert sum(digits(t) != digits(repr(v)) for v, t in got) < len(got) / 1000
