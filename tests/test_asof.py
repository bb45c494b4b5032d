import bisect
import random

import pytest

from eddy.operators.asof import join_latest


@pytest.mark.parametrize("limit", [7, 1 << 22])
def test_latest_measure_at_each_time(spark, limit):
    rng = random.Random(3)
    times = [rng.choice([5, rng.randrange(-50, 400), 2**60 + rng.randrange(9)]) for _ in range(600)]
    rows = [(i, t) for i, t in enumerate(times)] + [(-1, None), (-2, -99)]
    measures = [(rng.randrange(0, 300), i, rng.choice([None, 0.5, float("nan")])) for i in range(80)] + [(2**60 + 4, 80, 1.0), (None, 81, 2.0)]
    known = sorted((m for m in measures if m[0] is not None), key=lambda m: m[:2])
    got = join_latest(
        spark.createDataFrame(rows, "row int, at long"),
        spark.createDataFrame([(t, n, n, v) for t, n, v in measures], "at long, place int, number int, value double"),
        "at", ["place"], max_rows_per_task=limit,
    )
    assert got.columns == ["row", "at", "number", "value"]
    got = {r.row: r for r in got.collect()}
    assert len(got) == len(rows)
    for i, t in rows:
        place = 0 if t is None else bisect.bisect_right([m[0] for m in known], t)
        expected = known[place - 1][1:] if place else (None, None)
        assert repr((got[i].number, got[i].value)) == repr(expected)


def test_no_measures(spark):
    rows = spark.createDataFrame([(1, 5)], "row int, at long")
    none = spark.createDataFrame([], "at long, place int, value double")
    assert [tuple(r) for r in join_latest(rows, none, "at", ["place"]).collect()] == [(1, 5, None)]
    assert join_latest(rows.where("false"), none, "at", ["place"]).count() == 0
