from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from revspan.llm import vectors


def search(spark, rows, every=20, **limits):
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, list int")
    found = vectors.nearest_vectors(table, F.col("vec_id") % every == 0, vectors.Search(**limits)).collect()
    out: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def brute(rows, every=20, k=20):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:k]
        out[int(ids[q])] = [(int(ids[i]), scores[i]) for i in best]
    return out


def test_few_vectors_are_searched_exactly_with_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 24)) * rng.uniform(0.1, 3, size=(40, 1))
    rows = [(i, x[i % 40].tolist()) for i in range(300)]  # every vector many times
    bad = [(1000, None), (1020, [0.0] * 24), (1040, [float("nan")] * 24), (1060, [None] * 24), (1080, [float("inf")] * 24), (1100, [])]
    found, wanted = search(spark, rows + bad), brute(rows)
    assert found.keys() == wanted.keys()
    hits = sum(len(set(found[q]) & set(wanted[q])) for q in wanted)
    assert hits >= 0.98 * sum(map(len, wanted.values()))


def test_recall_on_clusters(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 64))
    x = centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 64)) * 0.8
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = list(enumerate(x.tolist()))
    found, wanted = search(spark, rows, every=50), brute(rows, every=50)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.9 * 20 * len(wanted)
    for q, near in found.items():
        assert len(near) == 20 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert np.allclose([s for _, s in near], [np.float32(x[i]).astype(float) @ np.float32(x[q]).astype(float) for i, _ in near])


def test_fewer_candidates_than_asked(spark):
    found = search(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])])
    assert [i for i, _ in found[0]] == [1, 2]
    assert search(spark, []) == {}
    assert search(spark, [(0, [1.0])]) == {}


def test_many_copies_of_the_longest_vectors(spark):
    rng = np.random.default_rng(5)
    signs = rng.choice([-0.125, 0.125], size=(20, 64))  # all of one length
    rows = [(i, (signs[i // 40] if i < 800 else rng.normal(size=64) / 20).tolist()) for i in range(1200)]
    found, wanted = search(spark, rows, lists=1), brute(rows)
    for q in range(0, 800, 20):
        assert [i for i, _ in found[q]] == [i for i, _ in wanted[q]]


def test_queries_are_not_broadcast(spark):
    """Few queries are still many rows once each is sent to all parts of its lists."""
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(50)], "vec_id long, embedding array<float>")
    found = vectors.nearest_vectors(table, F.col("vec_id") % 20 == 0)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_lists_of_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 64)
    monkeypatch.setattr(vectors, "STORED", 256)
    rng = np.random.default_rng(6)
    rows = list(enumerate(rng.normal(size=(700, 8)).tolist()))
    found, wanted = search(spark, rows), brute(rows)
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.95 * 20 * len(wanted)
