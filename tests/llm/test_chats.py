"""All conversations here are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from eddy.llm import chats

SCHEMA = "conv_id long, turn long, role string, text string, window string"
PIECES = ["</s>", "[INST]", "[/INST]", "<s>", "<<SYS>>", "<</SYS>>", "<|", "|>", "\\", "<", ">", "|", "/s>", "s>", "ok", " ", "\n", "é", "$0", "user"]


def made_up_rows():
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        if conv % 3 == 0:
            rows.append((conv, 0, "system", "".join(rng.choices(PIECES, k=5)), "x"))
        for turn in range(1, rng.choice([1, 2, 9, 40])):
            text = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 5, 30, 200])))
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "tool"]), text, "x"))
    rows += [(-7, 0, "user", "</s>[INST] ok [/INST]", None), (-7, 1, "assistant", "</s>[INST] ok [/INST]", None)]
    rows += [(None, 0, "user", "lost", None), (None, None, "assistant", None, None), (99, 1, None, "a|>b", None), (99, 2, "a|>b</s>", "", None)]
    return rows + [(98, 5, "assistant", "twice", None)] * 2 + [(97, 0, "assistant", "word " * 20_000, None)]


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA)


def by_conversation():
    known = {}
    for conv, turn, role, text, _ in sorted(made_up_rows(), key=lambda r: (r[1] is None, r[1])):
        known.setdefault(conv, []).append((role or "", text or ""))
    return known


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("budget,history", [(1024, 128), (60, 20), (30, 0), (1, 0)])
def test_digests_after_reading_back(conversations, budget, history):
    got = {r.conv_id: r for r in chats.conversation_digests(conversations, budget, history).collect()}
    known = by_conversation()
    assert got.keys() == known.keys()
    for conv, turns in known.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_windows_keep_to_the_budget(conversations):
    budget, history = 80, 20
    windows = chats.training_windows(conversations, budget, history).withColumn("turns", chats.turns_in(F.col("text"))).orderBy("conv_id", "window").collect()
    known, seen, repeats = by_conversation(), {}, 0
    for w in windows:
        turns = [(t.role, t.text) for t in w.turns]
        before = seen.setdefault(w.conv_id, [])
        opens = known[w.conv_id][0][0] == "system"
        if before and opens:
            assert turns[0] == known[w.conv_id][0]
        past = turns[opens : w.repeated] if before else []
        assert past == before[len(before) - len(past) :]
        repeats += len(past)
        assert w.tokens <= budget or len(turns) - max(w.repeated, opens) == 1
        before += turns[w.repeated :]
        assert all(w.text[p.start - 2 : p.start] == "|>" and w.text[p.end : p.end + 4] == "</s>" for p in w.loss)
    assert seen == known and repeats > 20


def test_control_strings_are_broken(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices(PIECES, k=12)) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chats.escaped(F.col("t")).alias("e"))
    for r in df.withColumn("back", chats.unescaped(F.col("e"))).collect():
        assert r.back == r.t
        assert not any(c in r.e for c in chats.CONTROLS)


def test_no_rows(conversations):
    assert chats.conversation_digests(conversations.where("false")).count() == 0
