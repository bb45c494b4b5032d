import random

import numpy as np
import xxhash

from eddy.llm import simhash
from eddy.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_fingerprint_matches_bit_counts():
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "one TWO", "É É É é", "a b c", "x\x1cy z w q", "a " * 500]
    texts += [" ".join(rng.choices("abcdeé", k=rng.randint(1, 40))) for _ in range(40)]
    for text in texts:
        got = simhash.fingerprint(None if text is None else text.encode())
        assert got % 2**64 == plain_fingerprint(text), text


def test_far_groups_are_abandoned_early():
    prints = np.random.default_rng(2).integers(-(2**63), 2**63, 1000)
    planes, left = simhash.bit_planes(prints), np.ones(1000, dtype=bool)
    left[7] = False
    order = iter(range(64))
    assert not simhash.within(planes, prints[[7]], left, order, 2).any()
    assert next(order) < 50  # the planes after this one were never read
    near = prints[7] ^ np.array([0, 1, 3, 7])
    found = simhash.within(simhash.bit_planes(near), prints[[7]], np.ones(4, dtype=bool), range(64), 2)
    assert found.tolist() == [True, True, True, False]


def test_groups_match_brute_force_and_hot_groups_are_divided(spark, monkeypatch):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            x = centre
            for b in rng.sample(range(64), rng.randint(0, 4)):
                x ^= 1 << b
            prints.add(x - 2**64 if x >> 63 else x)
    prints = sorted(prints)
    rows = [(i * 3, p) for i, p in enumerate(prints)] + [(1, prints[0]), (None, prints[5])]
    df = spark.createDataFrame(rows, "id long, fingerprint long")
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2
    label = plain_components(prints, near)
    for group in (4096, 3):
        monkeypatch.setattr(simhash, "GROUP", group)
        got = simhash.near_components(df).collect()
        assert len(got) == len(rows)
        for r in got:
            members = [i for i, p in rows if i is not None and label[p] == label[r.fingerprint]]
            assert r.component_id == min(members)


def test_other_radii():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 2**12, 300).astype(np.int64))
    for radius in (0, 1, 3, 5):
        hit = simhash.within(simhash.bit_planes(prints), prints[:1], np.ones(len(prints), dtype=bool), range(64), radius)
        assert hit.tolist() == [int(p ^ prints[0]).bit_count() <= radius for p in prints]


def test_long_chain_and_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 500 for i in range(501, 560)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = "the same few words again and again in this text"
    rows = [(4, text, "x"), (2, text, "y"), (2, text, "y"), (9, None, "z"), (8, "", "z"), (5, "another text of its own kind", None), (None, text, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    assert sorted(r.doc_id for r in simhash.one_of_each_group(docs).collect()) == [2, 5, 8]
    assert simhash.one_of_each_group(docs.where("false")).count() == 0


def test_texts_without_an_id_or_with_a_shared_one_stay(spark):
    words = ["sun moon star cloud", "red green blue black", "one two three four", "cat dog cow hen"]
    rows = [(None, words[0]), (None, words[1]), (None, words[1]), (7, words[2]), (7, words[3]), (None, words[3]), (8, words[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in simhash.one_of_each_group(docs).collect()), key=str)
    assert got == sorted([(None, words[0]), (None, words[1]), (7, words[2]), (7, words[3])], key=str)
