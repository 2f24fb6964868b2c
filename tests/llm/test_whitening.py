from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from revspan.llm.whitening import centred, spread, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, component string"


def rows(spark, vectors):
    return whiten(spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA)).collect()


def whole(vectors) -> np.ndarray:
    return np.floor(64 * np.array(vectors, dtype=np.float32).astype(np.float64)).astype(np.int64) + 1_000_000


def test_against_direct_covariance(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 40)) @ rng.normal(size=(40, 40)) * 3 + 5
    bad = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, []), (905, [1.0])]
    found = rows(spark, [*enumerate(x.tolist()), *bad])
    assert len(found) == 400 * 32
    q = whole(x)
    variances, axes = np.linalg.eigh(np.cov(q.T, bias=True))
    order = np.argsort(-variances)[:32]
    wanted = (q - q.mean(axis=0)) @ axes[:, order] / np.sqrt(variances[order])
    got = np.zeros_like(wanted)
    for r in found:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.allclose(got * signs, wanted, atol=1e-6)
    sums = [int(s) for s in q.sum(axis=0)]
    for r in found[:: 32 * 7]:
        own = [int(v) for v in q[r["vec_id"]]]
        assert r["deviation"] == sum((400 * v - s) ** 2 for v, s in zip(own, sums, strict=True))
        assert r["n"] == 400 and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(variances[order][r["component"] - 1] / variances.sum())


def test_sums_of_squares_are_exact_for_any_size():
    for scale in (1, 10**9, 2**61):
        x = np.array([[scale, -3], [-scale, 7], [5, scale]], dtype=np.int64)
        n, sums = 3, [int(sum(map(int, c))) for c in x.T]
        wide = [[n * int(v) - s for v, s in zip(r, sums, strict=True)] for r in x]
        wanted = [sum(r[0] ** 2 for r in wide), sum(r[1] ** 2 for r in wide), sum((r[0] + r[1]) ** 2 for r in wide)]
        assert spread(centred(x, n, sums)) == wanted


def test_very_large_entries(spark):
    found = rows(spark, [(0, [3e38, 1.0]), (1, [-3e38, 2.0]), (2, [0.0, 5.0])])
    assert {r["vec_id"] for r in found} == {0, 1, 2}
    assert all(r["deviation"] is None for r in found if r["vec_id"] < 2)


def test_repeated_rows_and_missing_ids_count(spark):
    found = rows(spark, [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 0.0])])
    # Two distinct vectors have one direction between them.
    assert [r["component"] for r in found] == [1, 1, 1]
    assert {r["n"] for r in found} == {3}
    assert Fraction(found[0]["explained"]).limit_denominator(1000) == 1


def test_no_variance_gives_no_rows(spark):
    assert rows(spark, []) == []
    assert rows(spark, [(1, [1.0, 2.0])]) == []
    assert rows(spark, [(i, [1.0, 2.0]) for i in range(5)]) == []
    assert rows(spark, [(1, None)]) == []
