import math

import numpy as np

from catalogflow.llm import embeddings as em
from tests.conftest import data_dir

KIND = "vec_id long, embedding array<float>, label int, n int, root string"


def brute(rows):
    """Links and components by comparing all rows with all others."""
    sound = [i is not None and k is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v) for i, v, k in rows]
    links = {a: {a} for a in range(len(rows))}
    for size in {len(v) for (_, v, _), ok in zip(rows, sound) if ok}:
        own = [a for a, (_, v, _) in enumerate(rows) if sound[a] and len(v) == size]
        units = np.array([rows[a][1] for a in own], float)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        near = (units @ units.T >= 0.93) & np.equal.outer([rows[a][2] for a in own], [rows[a][2] for a in own])
        for i, j in zip(*np.nonzero(near)):
            links[own[i]].add(own[j])
    out = []
    for a, (i, _, _) in enumerate(rows):
        reached, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        least = min((rows[b][0] for b in reached if rows[b][0] is not None), default=None)
        out.append((i, len(links[a]) - 1, least, i == least))
    return sorted(out, key=str)


def found(vectors):
    return sorted((tuple(r) for r in em.near_vectors(vectors).collect()), key=str)


def test_odd_rows(spark):
    v = [1.0, 2.0, -1.0, 0.5]
    near = [1.0, 2.0, -1.0, 0.6]
    rows = [(5, v, 1), (3, near, 1), (4, v, 2), (6, v, None), (7, None, 1), (8, [], 1), (9, [0.0] * 4, 1), (10, [None, *v[1:]], 1), (11, [float("nan"), *v[1:]], 1)]
    rows += [(12, [float("inf"), *v[1:]], 1), (13, [*v, 0.0], 1), (14, v, 1), (14, v, 1), (15, [-x for x in v], 1), (16, [x * 1e30 for x in v], 1), (17, [x * 2.0 for x in v], 1)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], KIND)
    assert found(table) == brute(rows)
    assert found(table.where("false")) == []


def test_tables(spark):
    for name in ("odd", "sf0.1"):
        table = spark.read.parquet(f"{data_dir(name)}/embeddings.parquet")
        assert found(table) == brute([tuple(r) for r in table.select("vec_id", "embedding", "label").collect()])


def test_large_buckets_are_cut(spark, monkeypatch):
    monkeypatch.setattr(em, "BLOCK", 16)
    pick = np.random.default_rng(1)
    rows = [(i, (np.eye(16)[i % 3] + pick.normal(0, 0.06, 16)).tolist(), i % 2) for i in range(300)]
    got, want = found(spark.createDataFrame([(*r, 1, "x") for r in rows], KIND.replace("float", "double"))), brute(rows)
    assert [g[2:] for g in got] == [w[2:] for w in want]
    assert sum(g[1] for g in got) >= 0.995 * sum(w[1] for w in want) and all(g[1] <= w[1] for g, w in zip(got, want))


def test_codes_settle_most_pairs_without_losing_close_ones():
    pick = np.random.default_rng(2)
    a = em.unit(pick.normal(size=(800, 64)))
    b = em.unit(a + pick.normal(0, 0.045, a.shape))
    i, j, computed = em.close_pairs(a, b, 0.93)
    want = np.nonzero(a @ b.T >= 0.93)
    assert (i == want[0]).all() and (j == want[1]).all() and computed < 0.02 * len(a) ** 2
