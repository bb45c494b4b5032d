import numpy as np
import pytest

from eddy.llm.shards import permute, shuffled_shards, unpermute


@pytest.mark.parametrize("count", [1, 2, 3, 10, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(count):
    rows = np.arange(count)
    new = permute(rows, count, seed=7)
    assert sorted(new) == list(range(count))
    assert (unpermute(new, count, seed=7) == rows).all()


def test_permutation_shuffles():
    new = permute(np.arange(10_000), 10_000, seed=1)
    assert abs(np.corrcoef(new, np.arange(10_000))[0, 1]) < 0.05
    assert (new != permute(np.arange(10_000), 10_000, seed=2)).mean() > 0.99


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = [(i, f"t{i % 7}", 5) for i in range(1000)] + [(None, None, 1)] * 5 + [(3, "t3", 5)] * 400
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = shuffled_shards(df, ["doc_id", "text"], 40).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 40 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shuffled_shards(df.repartition(3), ["doc_id", "text"], 40).collect()
    assert sorted((str(r.doc_id), r.shard, r.slot) for r in got) == sorted((str(r.doc_id), r.shard, r.slot) for r in again)
    assert shuffled_shards(df.where("false"), ["doc_id", "text"], 40).count() == 0
