"""Connected components of a graph too large for one machine.

Alternates two steps over the edges until nothing moves: every vertex hooks
its larger neighbours to its least neighbour, then its smaller ones. Each
round is a few joins and aggregates; the edges shrink towards one star per
component, so the number of rounds grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.sources import sinks
from revspan.sources.working import join_hot


def _down(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, each once."""
    return (
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi > lo")
        .distinct()
    )


def _hook_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return join_hot(both.where("v > u"), least, ["u"]).select(F.col("v").alias("a"), F.col("m").alias("b"))


def _hook_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    rest = join_hot(edges, least, ["hi"]).select(F.col("lo").alias("a"), F.col("m").alias("b"))
    return rest.union(least.select(F.col("hi").alias("a"), F.col("m").alias("b")))


def _mark(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round moved anything."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def _written(edges: DataFrame) -> tuple[DataFrame, str]:
    path = sinks.fresh_dir(edges.sparkSession, "components")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path), path


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every vertex that is not the least of its component to that least one.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops don't matter. Returns ``vertex`` and ``root``; vertices
    that are their own root have no row. No edges give no rows. The tables of
    earlier rounds are removed as soon as the next one is written.
    """
    spark = edges.sparkSession
    edges, path = _written(_down(edges))
    mark = _mark(edges)
    while mark[0]:
        larger, between = _written(_down(_hook_larger(edges)))
        sinks.remove_own(spark, path)
        edges, path = _written(_down(_hook_smaller(larger)))
        sinks.remove_own(spark, between)
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("hi").alias("vertex"), F.col("lo").alias("root"))
