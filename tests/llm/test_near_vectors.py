import numpy as np

from basketlens.llm import near_vectors as nv

SCHEMA = "vec_id long, label int, embedding array<double>, node string, copies int"


def made_up_vectors(rng, plan, size=24):
    """Random vectors with groups of near copies: ``plan`` lists (label, copies of one vector)."""
    rows = []
    for label, copies in plan:
        base = rng.normal(size=size)
        rows += [(label, base + rng.normal(size=size) * 0.07) for _ in range(copies)] if copies > 1 else [(label, base)]
    order = rng.permutation(len(rows))
    return [(int(i), rows[j][0], rows[j][1].tolist()) for i, j in enumerate(order)]


def plain_links(rows, cosine):
    """Every pair compared, and components by following links."""
    ok = [r[0] is not None and r[1] is not None and r[2] is not None and None not in r[2] and np.isfinite(r[2]).all() and np.any(r[2]) for r in rows]
    linked = {i: set() for i in range(len(rows))}
    for label, length in {(r[1], len(r[2])) for r, fine in zip(rows, ok, strict=True) if fine}:
        at = [i for i, r in enumerate(rows) if ok[i] and r[1] == label and len(r[2]) == length]
        x = np.array([rows[i][2] for i in at], float)
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        for i, near in zip(at, x @ x.T >= cosine, strict=True):
            linked[i] = {at[j] for j in np.flatnonzero(near)} - {i}
    out, component = [], {}
    for i in sorted(linked, key=lambda i: (rows[i][0] is None, rows[i][0])):
        reach = [i] if i not in component else []
        for j in reach:
            if component.setdefault(j, rows[i][0]) == rows[i][0]:
                reach += [k for k in linked[j] if k not in component]
        if rows[i][0] is not None:
            out.append((rows[i][0], len(linked[i]), component[i], component[i] == rows[i][0]))
    return sorted(out)


def found(spark, rows):
    return sorted(tuple(r) for r in nv.near_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect())


def test_odd_vectors_and_small_groups_equal_comparing_all_pairs(spark):
    rows = made_up_vectors(np.random.default_rng(3), [(0, 1)] * 80 + [(0, 5)] * 8 + [(1, 30), (1, 2), (2, 1)])
    one = rows[0][2]
    odd = [one, one, [2 * v for v in one], [1e-300 * v for v in one], None, [], [0.0] * 24, [None, *one[1:]], [float("nan"), *one[1:]], [float("inf"), *one[1:]], one[:3], one[:3]]
    rows += [(1000 + i, rows[0][1], v) for i, v in enumerate(odd)] + [(2000, None, one), (2001, None, one), (None, 0, one)]
    rows += [(5, rows[5][1], rows[5][2]), (5, 1, one)]
    want = plain_links([r for r in rows if r[0] is not None], nv.COSINE)
    assert found(spark, rows) == want


def test_links_across_shards_and_in_dense_groups_are_found(spark, monkeypatch):
    monkeypatch.setattr(nv, "SHARD_NODES", 200)
    rows = made_up_vectors(np.random.default_rng(4), [(0, 1)] * 900 + [(0, 4)] * 60 + [(1, 500)])
    got, want = found(spark, rows), plain_links(rows, nv.COSINE)
    assert [r[0] for r in got] == [r[0] for r in want]
    assert all(g[1] <= w[1] for g, w in zip(got, want, strict=True))
    for low, high in ((0, 20), (100, 1000)):
        pairs = [(g[1], w[1]) for g, w in zip(got, want, strict=True) if low < w[1] < high]
        assert sum(g for g, _ in pairs) >= 0.95 * sum(w for _, w in pairs) > 0


def test_empty_table_gives_no_rows(spark):
    assert found(spark, []) == []
