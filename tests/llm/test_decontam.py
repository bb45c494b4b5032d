import random
import re
from collections import Counter

from eddy.llm import decontam


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def best(doc, item):
    a, b = shingles(doc), shingles(item)
    if not a or not b:
        return 0.0
    size, wanted, top = min(len(a), len(b)), Counter(b), 0.0
    for i in range(len(a) - size + 1):
        shared = sum((Counter(a[i : i + size]) & wanted).values())
        top = max(top, shared / (size + len(b) - shared))
    return top


def test_matches_every_window_compared(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)]
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, " ".join(text(n))) for i, n in enumerate([12, 20, 20, 35, 50, 5, 30, 44])]
    items += [(8, "too short to count"), (9, None), (None, " ".join(text(25))), (3, items[3][1]), (11, " ".join(["again and"] * 12))]
    docs = [(0, None), (1, ""), (2, "one two"), (3, " ".join(text(4000))), (4, "again and " * 300), (4, "again and " * 300), (None, items[4][1])]
    for k in range(220):
        words = (rng.choice(items)[1] or "a b c d e f").split()
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            i = rng.randrange(len(words))
            words[i : i + rng.choice([0, 1])] = text(rng.choice([0, 1]))
        if rng.random() < 0.2:
            words = words[rng.randrange(4) : len(words) - rng.randrange(4)]
        around = [text(rng.choice([0, 3, 80])) for _ in range(2)]
        docs.append((10 + k, rng.choice([" ", ", ", "\n"]).join(around[0] + words + around[1]).upper()))
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as shingles", "2 as item_id")
    marks = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontam.benchmark_matches(df, marks).collect()}
    want = {(d, i): s for d, t in docs for i, x in items if (s := best(t, x)) >= 0.8}
    assert len(want) > 60 and set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    kept = decontam.without_benchmarks(df, marks)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(d) for d, _ in docs if d not in {k for k, _ in want})
    for none in (decontam.benchmark_matches(df.where("false"), marks), decontam.benchmark_matches(df, marks.where("false"))):
        assert none.count() == 0
