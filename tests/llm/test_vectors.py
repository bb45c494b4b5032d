import numpy as np

from eddy.llm import vectors


def plain(rows):
    """Links and components by comparing every pair."""
    ok = [r for r in rows if r[0] is not None and r[2] is not None and r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = {id(r): [] for r in rows}
    for a in ok:
        for b in ok:
            if a is not b and a[2] == b[2] and np.dot(a[1], b[1]) >= 0.93 * np.linalg.norm(a[1]) * np.linalg.norm(b[1]):
                links[id(a)].append(b)
    out = {}
    for r in rows:
        seen, stack = {id(r): r}, [r]
        while stack:
            for b in links[id(stack.pop())]:
                if id(b) not in seen:
                    seen[id(b)] = b
                    stack.append(b)
        ids = [x[0] for x in seen.values() if x[0] is not None]
        out.setdefault(r[0], []).append((len(links[id(r)]), min(ids) if ids else None))
    return out


def test_links_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(40):
        centre = rng.normal(size=16)
        for _ in range(int(rng.integers(1, 14))):
            v = centre + rng.normal(size=16) * rng.choice([0.01, 0.1, 0.25])
            rows.append((len(rows) * 2, v.astype(np.float32).tolist(), int(rng.integers(0, 2))))
    rows += [(1000 + i, rows[5][1], rows[5][2]) for i in range(50)]
    rows += [(2001, None, 1), (2002, [0.0] * 16, 1), (2003, [float("nan")] * 16, 1), (2004, [None] * 16, 1), (2005, rows[5][1], None), (2006, [1.0, 2.0], 1), (2007, [], 1)]
    rows += [(None, rows[5][1], rows[5][2]), (2008, [float("inf")] * 16, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as keys")
    want = plain(rows)
    total = sum(n for x in want.values() for n, _ in x)
    for block in (1024, 8):
        monkeypatch.setattr(vectors, "BLOCK", block)
        got = vectors.similar_vectors(df).collect()
        assert len(got) == len(rows)
        found = 0
        for r in got:
            (n, root), *_ = want[r.vec_id]
            assert r.n_links <= n and r.kept == (r.vec_id == r.component_id)
            found += r.n_links
            if r.n_links == n:
                assert r.component_id is None or r.component_id >= root
        assert found >= 0.99 * total
    assert vectors.similar_vectors(df.where("false")).count() == 0


def test_plan_follows_size():
    small, large = vectors.table_plan(64, 2_000, 10, 0.93), vectors.table_plan(64, 2_000_000_000, 10, 0.93)
    assert small[0] < large[0] and small[1] < large[1]
    for bits, tables, codes in (small, large):
        assert codes * (64 // bits) >= tables


def test_recall_with_a_large_common_mean():
    rng = np.random.default_rng(4)
    for length, count in ((0.7, 64 * 2**18), (0.85, 64 * 2**13)):
        near = 1 - 0.068 / (1 - length**2)  # cosine around the mean that gives one of 0.932 in all
        mean = np.eye(64)[0] * length
        first, other = rng.normal(size=(2, 3000, 64)) * np.sqrt((1 - length**2) / 64)
        a, b = vectors.unit_rows(mean + first), vectors.unit_rows(mean + near * first + np.sqrt(1 - near**2) * other)
        pairs = (a * b).sum(axis=1) >= 0.93
        bits, tables, codes = vectors.table_plan(64, count, 1, 0.93, a)
        rotations = vectors.Rotations.fit(a, codes, steps=5)
        met = (rotations.keys(a[pairs], bits, tables) == rotations.keys(b[pairs], bits, tables)).any(axis=1)
        assert bits >= 12 and met.mean() >= 0.99


def test_every_length_is_searched(spark):
    vector = lambda size: [float(i + 1) for i in range(size)]
    rows = [(i, vector(8), 1) for i in range(5)] + [(i, vector(3), 1) for i in range(10, 13)] + [(20, [2.0], 1), (21, [5.0], 1), (22, [-5.0], 1), (30, vector(4), 1)]
    rows += [(13, [1.0, 2.0, 3.1], 1), (14, vector(3), 2)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    want = {i: (4, 0) for i in range(5)} | {i: (3, 10) for i in range(10, 14)} | {14: (0, 14), 20: (1, 20), 21: (1, 20), 22: (0, 22), 30: (0, 30)}
    assert got == want
