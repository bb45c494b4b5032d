from eddy.plans.combined import outages


def test_outages(spark):
    rows = [("a", 10), ("a", 10), ("a", 40), ("b", 500), ("b", None), (None, 5), ("", 0), ("", 30), ("", 60), ("", 90), ("c", 99), ("c", 50)]
    got = outages(spark.createDataFrame(rows, "id string, timestamp long"), (0, 100), 30).collect()
    assert {tuple(r) for r in got} == {("a", 40, 100, True), ("b", 0, 100, True), ("c", 0, 50, False), ("c", 50, 99, False)}
    assert len(got) == 4
