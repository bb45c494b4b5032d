import hashlib
import random
import re
import time

from eddy.llm import pii

# All addresses and numbers here are made up for the test.


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def plain(text):
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    for k, (pattern, good) in enumerate(rules):
        out += [(m.start(), k, m.end()) for m in re.finditer(pattern, text) if good(m[0])]
    return ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in sorted(out))


def test_rules_match_plain_search(spark, tmp_path):
    rng = random.Random(6)
    parts = ["a@b.cd", "x@y.z_w@q.r", "@", ".", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+"]
    parts += [" ", "é", "😀", "-", "12", "7", "_", "name", "\n", "(", "%"]
    texts = [None, "", "4111111111111111", "2024 4111111111111111", "a" * 50_000 + "@", "1" * 50_000, "1 " * 20_000, "a@" * 20_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(600)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x")], "doc_id long, text string, email string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    got = pii.document_personal_data(spark, str(tmp_path)).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        want = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), texts[r.doc_id][:200]
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [want.count(k + ":") for k in pii.KINDS]


def test_contexts_point_to_unknown_identifiers(spark):
    texts = [f"Hello, please write to person{i}@mail.example.com soon" for i in range(9)]
    texts += ["Then please write to jan2(at)mail", "Or write to him, of course", "room of 1234x is", "you can write to post77box, thanks"]
    texts += [f"part of the 10.0.0.{i} net" for i in range(5)] + ["part of the house"] * 9 + ["part of the b52s"]
    texts = [t.replace("write to", "reply to") if "him" not in t else t for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {texts[r.doc_id]: [texts[r.doc_id][s.start : s.end] for s in r.learned] for r in pii.find_personal_data(df).collect()}
    assert got.pop("you can reply to post77box, thanks") == ["post77box"]
    assert got.pop("Then please reply to jan2(at)mail") == ["jan2"]
    assert not any(got.values())


def learned_values(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[r.doc_id][s.start : s.end] for r in pii.find_personal_data(df).collect() for s in r.learned}


def test_contexts_count_alike_among_many_others(spark):
    texts = [f"{i} please ask person{i % 3}@mail.example.com" for i in range(4)] + ["then please ask jan2(at)mail"]
    others = [f"{chr(97 + i % 26)}x{i} y{i} other{i}@mail.example.com" for i in range(6000)]
    assert learned_values(spark, texts + others) == {"jan2"}


def test_contexts_reach_across_identifiers_and_far_back(spark):
    texts = [f"{i} please ask person{i}@mail.example.com" for i in range(5)]
    texts += [f"{i} ref zz93a person{i}@mail.example.com" for i in range(5)]  # an identifier as the word before
    texts += ["so please ask" + " -" * 100 + " jan2(at)mail", "a ref zz93a kim77"]
    assert learned_values(spark, texts) == {"jan2", "kim77"}


def test_many_identifiers_in_one_text(spark):
    many = 60_000
    text = " ".join(f"a{i}@b.cd 10.0.{i % 256}.1 k{i}x" for i in range(many // 2))
    df = spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")
    began = time.perf_counter()
    row = pii.find_personal_data(df).where("doc_id = 1").first()
    assert len(row.base) == many and text[row.base[-1].start : row.base[-1].end] == f"10.0.{(many // 2 - 1) % 256}.1"
    clean = pii.without_personal_data(df).where("doc_id = 1").first().text
    assert clean == " ".join(f"<email> <ip> k{i}x" for i in range(many // 2))
    assert time.perf_counter() - began < 120


def test_long_chain_of_contexts(spark):
    # Each context holds three identifiers often, and rarely the three that the next context holds often.
    name = lambda k, j: f"person{j}@mail.example.com" if k == 0 else f"user{k}n{j}"
    steps = 7
    texts = [f"{i} part{chr(97 + k)} of {name(k, j)}" for k in range(steps) for j in range(3) for i in range(20)]
    texts += [f"and part{chr(97 + k)} of {name(k + 1, j)}" for k in range(steps) for j in range(3)]
    assert learned_values(spark, texts) == {name(k, j) for k in range(1, steps + 1) for j in range(3)}


def test_replaced_texts(spark):
    rows = [(1, "é a@b.cd, 10.0.0.1!", 19, "k"), (2, None, None, "k"), (3, "plain", 5, None), (3, "plain", 5, None), (None, "+1.10.100.200.33 x", 1, "k")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, found string")
    got = sorted((str(r.doc_id), r.text, r.n_chars, r.found) for r in pii.without_personal_data(df).collect())
    assert got == sorted([("1", "é <email>, <ip>!", 16, "k"), ("2", None, None, "k"), ("3", "plain", 5, None), ("3", "plain", 5, None), ("None", "<phone> x", 9, "k")])
    assert pii.without_personal_data(df.where("false")).count() == 0
