import random
from collections import Counter

import numpy as np
import pytest

from eddy.llm import phrases
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_phrases(spark, scale):
    assert_same(phrases.document_phrases(spark, data_dir(scale)), duck(data_dir(scale)), phrases.TOP_PHRASES_SQL)


def made_up_texts():
    rng = random.Random(6)
    words = ["the", "é", "Ab", "ab", "x\x1cy", "　", "new", "york", "city"]
    texts = [rng.choice(["", " ", ", ", ".\n"]).join(rng.choices([w + " " for w in words], k=rng.choice([0, 1, 4, 60]))) for _ in range(300)]
    return [(rng.choice(["en", "fr", None]), t) for t in texts] + [("en", None), ("en", ""), ("xx", "new york " * 50_000), ("en", "new\tyork" * 3)]


def plain_counts(rows, least):
    counts = Counter()
    table = str.maketrans(".;:!?\n\x0b\x0c\r\t", ",,,,,,,,, ")
    for lang, text in rows:
        for piece in (text or "").encode().lower().decode().translate(table).split(","):
            words = [w for w in piece.split(" ") if w]
            counts.update((lang or "und", " ".join(words[i : i + k]), k) for k in (1, 2, 3) for i in range(len(words) - k + 1))
            counts[lang or "und", "", 0] += len(words)
    return {k: n for k, n in counts.items() if (n >= least or k[2] == 0) and n}


def test_exact_counts_from_small_summaries(spark, monkeypatch):
    """Runs across slices of a text count, and so do those met after a task's memory was full."""
    for name, value in {"SLICE": 1000, "WAITING": 500, "HELD": 200}.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = phrases.run_counts(df, least=10, counters=20).where("n > 0").collect()
    assert {(r["lang"], r["phrase"], r["size"]): r["n"] for r in got} == plain_counts(rows, 10)


def test_frequent_keys_stay_in_merged_summaries():
    rng = np.random.default_rng(3)
    keys = np.concatenate([rng.integers(0, 10**6, 20_000), np.repeat(np.arange(50), 12)])
    rng.shuffle(keys)
    room = len(keys) // 10 + 1
    summary = phrases.Summary(10, room)
    for part in np.array_split(keys, 40):
        summary.merge(*np.unique(part, return_counts=True))
    left = summary.frequent()
    assert set(range(50)) <= set(left.tolist())
    assert 0 < summary.lost < 10 and len(left) <= room


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", None)], "lang string, text string")).count() == 0
