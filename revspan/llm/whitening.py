"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are first made whole numbers. The covariance then comes from squares
alone: the exact sums of squared centred values of every dimension, and of the
sum of every two dimensions. The variance of a sum exceeds the two variances by
twice the covariance, which recovers all of them without a rounded product. The
small matrix is decomposed on the driver; the vectors stay in their tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.llm.common import map_batches, table

#: Entries are stored as floor(SCALE * entry) + SHIFT, cut to +-LIMIT.
SCALE, SHIFT, LIMIT = 64, 1_000_000, 2**62
#: Components whose share of the variance is smaller have none but for rounding.
LEAST_SHARE = 1e-10
#: Large sums travel in digits of so many bits.
DIGIT = 40


def sound_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` without null, empty and non-finite vectors, all of one length.

    That length is the most frequent one, of equally frequent ones the greatest.
    """
    finite = F.forall("embedding", lambda v: F.coalesce((F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))
    sound = vectors.select("vec_id", "embedding").where("size(embedding) > 0").where(finite)
    sizes = sound.groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return sound.where(F.size("embedding") == (usual["size"] if usual else 0))


def whole_numbers(column: pa.ListArray) -> np.ndarray:
    """Embeddings as rows of 64-bit integers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.clip(np.floor(SCALE * entries), -LIMIT, LIMIT).astype(np.int64) + SHIFT


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exactly: 64-bit integers where they suffice, else Python's."""
    wide = n * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, sums)) >= 2**61
    kind = object if wide else np.int64
    return n * x.astype(kind) - np.array(sums, dtype=kind)


def column_sums(values: np.ndarray) -> list[int]:
    """Exact sum of each column."""
    high, low = (values >> 32).sum(axis=0), (values & 0xFFFFFFFF).sum(axis=0)
    return [(int(h) << 32) + int(l) for h, l in zip(high, low, strict=True)]


def square_sums(values: np.ndarray) -> list[int]:
    """Exact sum of squares of each column, for values below 2**62."""
    high, low = values >> 31, values & 0x7FFFFFFF
    parts = map(column_sums, (high * high, high * low, low * low))
    return [(a << 62) + (b << 32) + c for a, b, c in zip(*parts, strict=True)]


def _pairs(dims: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dims) for j in range(i + 1, dims)]


def spread(values: np.ndarray) -> list[int]:
    """Sums of squares of each column, then of the sum of every two columns in order."""
    out = square_sums(values)
    for i in range(values.shape[1] - 1):
        out += square_sums(values[:, i : i + 1] + values[:, i + 1 :])
    return out


def _digits(value: int) -> list[int]:
    out = []
    while abs(value) >> DIGIT:
        out.append(value & ((1 << DIGIT) - 1))
        value >>= DIGIT
    return [*out, value]


def exact_totals(vectors: DataFrame, sums: Callable[[np.ndarray], list[int]]) -> list[int]:
    """``sums`` of the whole numbers of all vectors, added up; no vectors give an empty list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: list[int] = []
        for rows in batches:
            if rows.num_rows:
                found = sums(whole_numbers(rows.column(0)))
                totals = [a + b for a, b in zip(totals, found, strict=True)] if totals else found
        digits = [(i, k, d) for i, t in enumerate(totals) for k, d in enumerate(_digits(t))]
        if digits:
            cols = zip(*digits, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols], ["number", "digit", "value"])

    parts = vectors.select("embedding").mapInArrow(run, "number long, digit long, value long")
    # A few rows per sum, whatever the number of vectors.
    rows = parts.groupBy("number", "digit").agg(F.sum("value").alias("value")).collect()
    totals = [0] * (max((r["number"] for r in rows), default=-1) + 1)
    for r in rows:
        totals[r["number"]] += r["value"] << (DIGIT * r["digit"])
    return totals


def covariance(squares: list[int], dims: int, n: int) -> np.ndarray:
    """Covariance matrix (divisor ``n``) from :func:`spread` of values centred as ``n * x - sums``."""
    out = np.diag([s / n**3 for s in squares[:dims]])
    for (i, j), both in zip(_pairs(dims), squares[dims:], strict=True):
        out[i, j] = out[j, i] = (both - squares[i] - squares[j]) / (2 * n**3)
    return out


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The first ``components`` whitened components of every sound vector, one row each.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (number of vectors), ``deviation`` (squared distance of ``n`` times the
    vector from the sum of all, in whole numbers; null beyond 64 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity). Components without variance are left out, so equal vectors, a
    single one or none give no rows. Repeated rows count each, also those
    without a vec_id. See :func:`sound_vectors` for what takes no part.
    """
    sound = sound_vectors(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    n, *sums = exact_totals(sound, lambda x: [len(x), *column_sums(x)]) or [0]
    squares = exact_totals(sound, lambda x: spread(centred(x, n, sums))) if n else []
    if not any(squares):
        return vectors.sparkSession.createDataFrame([], schema)
    variances, axes = np.linalg.eigh(covariance(squares, len(sums), n))
    total = sum(squares[: len(sums)]) / n**3
    kept = [i for i in range(len(sums))[::-1] if variances[i] > LEAST_SHARE * total][:components]
    turn, explained = axes[:, kept] / np.sqrt(variances[kept]), variances[kept] / total

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(kept), len(kept)))
        for rows in batches:
            if rows.num_rows:
                out = (centred(whole_numbers(rows.column(0)), n, sums) / n).astype(np.float64) @ turn
                found += out.T @ out
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["number", "value"])

    parts = sound.select("embedding").mapInArrow(products, "number long, value double")
    entries = parts.groupBy("number").agg((F.sum("value") / n).alias("value")).orderBy("number").collect()
    error = float(np.abs(np.array([r["value"] for r in entries]).reshape(len(kept), -1) - np.eye(len(kept))).max())

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        values, k = centred(whole_numbers(rows.column(1)), n, sums), len(kept)
        deviations = [d if d < 2**63 else None for d in square_sums(values.T)]
        each = pa.array(np.repeat(np.arange(len(values)), k))
        size = len(values) * k
        cols = [
            rows.column(0).take(each),
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(values))),
            pa.array(np.full(size, n)),
            pa.array(deviations, pa.int64()).take(each),
            pa.array(((values / n).astype(np.float64) @ turn).ravel()),
            pa.array(np.tile(explained, len(values))),
            pa.array(np.full(size, error)),
        ]
        return pa.RecordBatch.from_arrays(cols, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(sound, batch, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all embeddings."""
    return whiten(table(spark, data_dir, "embeddings"))
