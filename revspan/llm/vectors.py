"""Nearest vectors by inner product, with an adaptive scan of their dimensions.

Vectors are dealt to lists by their nearest centroid; a query looks through
the lists closest to it. Within a list the vectors, turned by one random
rotation, lie in blocks of columns. After a turn each dimension carries an
equal share of the distance on average, so the distance over the first few
already tells, by a hypothesis test, that most vectors can't be among the
nearest; only the rest are read further, and the survivors are compared
exactly in their original form.

The largest inner product becomes the smallest distance once each vector is
given one more component that brings all of them to the same length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revspan.llm.common import map_batches, store, table


@dataclass(frozen=True)
class Search:
    """Size of the index and depth of the search."""

    nearest: int = 20
    sample: int = 20_000  # about so many vectors the centroids are fitted on; all vectors are indexed
    lists: int = 16  # at most; a list has a thousand vectors or more on average
    # Embeddings without clear clusters need most lists for a recall above 0.9;
    # for clustered ones use more lists and look through a smaller share.
    probed: int = 13
    column_block: int = 16
    slack: float = 1.5  # of the hypothesis test: larger abandons fewer candidates
    sparse: float = 0.05  # share of candidates left from which they are read one by one
    seed: int = 7


#: Vectors and queries that one task compares at once.
BLOCK, QUERIES = 4096, 256
#: Vectors that are moved as one row. Each query is sent to every such row of its lists.
STORED = 4 * BLOCK


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared.

    Null, empty and zero vectors, those with null or non-finite components and
    rows without an id take no part.
    """
    sound = F.forall("embedding", lambda v: F.coalesce((F.abs(v) < float("inf")) & ~F.isnan(v), F.lit(False)))
    return (
        vectors.select("vec_id", "embedding")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
        .where(F.exists("embedding", lambda v: v != 0))
    )


def fit_centroids(sample: np.ndarray, lists: int, seed: int) -> np.ndarray:
    """Lloyd's k-means from distinct starting points."""
    points = np.unique(sample, axis=0)
    rng = np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(10):
        near = np.argmax(sample @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, sample)
        counts = np.bincount(near, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def lengthen(x: np.ndarray, length: float) -> np.ndarray:
    """``x`` with one more component that brings each row to ``length``."""
    rest = np.sqrt(np.maximum(length**2 - (x**2).sum(axis=1, keepdims=True), 0))
    return np.hstack([x, rest])


def scan(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
    turn: np.ndarray, length: float, search: Search,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest ``vectors`` of each query within one block: query ids, ids and scores."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    k, width = search.nearest, search.column_block
    turned = lengthen(vectors, length) @ turn
    asked = np.hstack([queries, np.zeros((len(queries), 1))]) @ turn
    dims = turned.shape[1]

    def partial(at: int, q: np.ndarray | slice, v: np.ndarray | slice) -> np.ndarray:
        a, b = asked[q, at : at + width], turned[v, at : at + width]
        if isinstance(q, slice):
            return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
        return ((a - b) ** 2).sum(axis=1)

    everything = slice(None)
    first = partial(0, everything, everything)
    if len(ids) > 8 * (k + 1):
        # Of the candidates that look best so far, the nearest give each query a distance to beat.
        best = np.argpartition(first, 8 * k, axis=1)[:, : 8 * k]
        exact = (asked**2).sum(axis=1)[:, None] + (turned**2).sum(axis=1)[best]
        exact -= 2 * np.einsum("qd,qmd->qm", asked, turned[best])
        beat = np.partition(exact, k, axis=1)[:, k]
    else:
        beat = np.full(len(queries), np.inf)

    # Distances are differences of squared lengths; between copies only their rounding is left.
    rounding = 1e-9 * length**2

    def passes(distance: np.ndarray, limit: np.ndarray, seen: int) -> np.ndarray:
        if seen < dims:
            limit = limit * (seen / dims) * (1 + search.slack / np.sqrt(seen)) ** 2
        return distance <= limit + rounding

    alive, at = passes(first, beat[:, None], min(width, dims)), width
    while at < dims and alive.mean() > search.sparse:
        # While many are left, whole column blocks cost less than picking rows from them.
        first += partial(at, everything, everything)
        at += width
        alive &= passes(first, beat[:, None], min(at, dims))
    q, v = np.nonzero(alive)
    distance = first[q, v]
    for at in range(at, dims, width):
        distance = distance + partial(at, q, v)
        near = passes(distance, beat[q], min(at + width, dims))
        q, v, distance = q[near], v[near], distance[near]
    other = query_ids[q] != ids[v]
    q, v = q[other], v[other]
    # Row-wise products of equal vectors give equal scores, which a matrix product doesn't promise.
    score = (queries[q] * vectors[v]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    firsts = np.searchsorted(q, q)
    top = np.arange(len(q)) - firsts < k
    return query_ids[q[top]], ids[v[top]], score[top]


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _packed(dealt: DataFrame, keys: list[str], names: tuple[str, str]) -> DataFrame:
    """Vectors of each of ``keys`` as one row of flat arrays."""
    ids, flat = names
    rows = dealt.groupBy(*keys).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("rows"))
    return rows.select(*keys, F.col("rows.vec_id").alias(ids), F.flatten("rows.embedding").alias(flat))


def nearest_vectors(vectors: DataFrame, is_query: F.Column, search: Search = Search()) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest vectors of each query.

    ``is_query`` picks the queries by ``vec_id``; every other vector is a
    candidate for each, queries included. Ties go to the smaller ``vec_id``.
    Vectors must have one number of components; see :func:`usable` for those
    that take no part. No queries give no rows.
    """
    sound = store(usable(vectors), "vectors")
    total, length2, dims = sound.agg(
        F.count("*"),
        F.max(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v)),
        F.max(F.size("embedding")),
    ).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    length = float(np.sqrt(length2))
    sample = sound.sample(min(1.0, search.sample / total), seed=search.seed).select("embedding").toArrow()
    chosen = sample if sample.num_rows else sound.select("embedding").limit(1).toArrow()
    fitted = _rows(chosen.column(0).combine_chunks(), dims)
    lists = int(np.clip(total // 1000, 1, search.lists))
    centroids = fit_centroids(lengthen(fitted, length), lists, search.seed)
    probes = min(len(centroids), search.probed)
    turn = np.linalg.qr(np.random.default_rng(search.seed).normal(size=(dims + 1, dims + 1)))[0]
    half = (centroids**2).sum(axis=1) / 2

    def assign(rows: pa.RecordBatch) -> pa.RecordBatch:
        x = _rows(rows.column(1), dims)
        own = np.argmax(lengthen(x, length) @ centroids.T - half, axis=1)
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(own)], ["vec_id", "embedding", "list"])

    def probe(rows: pa.RecordBatch) -> pa.RecordBatch:
        x = _rows(rows.column(1), dims)
        near = np.argsort(half - x @ centroids[:, :dims].T, axis=1, kind="stable")[:, :probes]
        return pa.RecordBatch.from_arrays([*rows.columns, pa.array(near.tolist())], ["vec_id", "embedding", "lists"])

    fields = f"vec_id long, embedding {dict(vectors.dtypes)['embedding']}"
    dealt = store(map_batches(sound, assign, f"{fields}, list long"), "vector-lists")
    sizes = {r["list"]: r["count"] for r in dealt.groupBy("list").count().collect()}  # one row per centroid
    parts = F.array(*[F.lit(-(-sizes.get(i, 1) // STORED)) for i in range(len(centroids))])
    shard = F.pmod(F.xxhash64("vec_id"), parts[F.col("list").cast("int")]).cast("int")
    blocks = _packed(dealt.withColumn("part", shard), ["list", "part"], ("ids", "flat"))

    asked = store(map_batches(sound.where(is_query), probe, f"{fields}, lists array<long>"), "vector-queries")
    groups = -(-asked.count() // QUERIES)
    spread = asked.select(
        "vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, groups))).alias("group"), F.explode("lists").alias("list")
    )
    batches = _packed(spread, ["list", "group"], ("query_ids", "query_flat")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), parts[F.col("list").cast("int")] - 1))
    )

    def search_blocks(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for i in range(rows.num_rows):
            qi, qx, ids, x = (c[i].values.to_numpy(zero_copy_only=False) for c in rows.columns)
            asked_rows, stored = qx.reshape(-1, dims), x.reshape(-1, dims)
            for at in range(0, len(ids), BLOCK):
                part = slice(at, at + BLOCK)
                found.append(scan(asked_rows, qi, stored[part], ids[part], turn, length, search))
        cols = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays(cols, ["query_id", "vec_id", "score"])

    # The queries look small to the optimiser, but they come once per list and part: too much to broadcast.
    pairs = batches.hint("merge").join(blocks, ["list", "part"]).select("query_ids", "query_flat", "ids", "flat")
    found = map_batches(pairs, search_blocks, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
