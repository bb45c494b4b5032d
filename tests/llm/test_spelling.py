import random
from collections import Counter

import pytest

from eddy.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_up_words():
    rng = random.Random(8)
    words = {"".join(rng.choices("abcé", k=rng.choice([5, 5, 6, 7, 8]))) for _ in range(700)}
    words |= {"".join(rng.sample("theatres", 8)) for _ in range(150)} | {"a" * 300, "a" * 299, "b" + "a" * 299}
    return {w: rng.choice([3, 4, 4, 9, 20, 50]) for w in sorted(words)}


@pytest.mark.parametrize("sample,cell,leaf", [(100_000, 8192, 256), (300, 20, 3)])
def test_near_words_equal_brute_force(spark, monkeypatch, sample, cell, leaf):
    monkeypatch.setattr(spelling, "LEAF", leaf)
    n = made_up_words()
    df = spark.createDataFrame(list(n.items()), "word string, n long").repartition(4)
    got = {r.word: (r.n_near, r.near, r.near_n) for r in spelling.near_words(df, sample, cell).collect()}
    want = {}
    for word in n:
        near = [v for v in n if abs(len(v) - len(word)) < 2 and one_edit(word, v)]
        if near:
            best = min(near, key=lambda v: (-n[v], v))
            want[word] = (len(near), best, n[best])
    assert len(want) > 300
    assert got == want


def test_variants(spark):
    texts = ["Received " * 20, "recieved, receivd " * 5, "Receive receive receive", None, "", "ÀBCDE àbcde àbcde àbcde", "four " * 9, "lonely-lonely\nlonely"]
    df = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(df).collect()}
    counts = Counter({"received": 20, "recieved": 5, "receivd": 5, "receive": 3, "àbcde": 3, "lonely": 3})
    assert got == {
        "received": (None, "received", 20, 2, None),
        "recieved": (None, "recieved", 5, 0, None),
        "receivd": ("received", "received", 5, 2, 20),
        "receive": ("received", "received", 3, 2, 20),
        "àbcde": (None, "àbcde", 3, 0, None),
        "lonely": (None, "lonely", 3, 0, None),
    }
    assert {w: r[2] for w, r in got.items()} == counts


def test_forms_are_followed_to_the_end(spark):
    df = spark.createDataFrame([("abcde" + "f" * i, 4 * 2**i) for i in range(9)], "word string, n long")
    text = df.selectExpr("repeat(concat(word, ' '), cast(n as int)) text")
    got = {r.word: (r.form, r.root) for r in spelling.spelling_variants(text).collect()}
    assert all(root == "abcde" + "f" * 8 for _, root in got.values())
    assert got["abcde"][0] == "abcdef"


def test_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
