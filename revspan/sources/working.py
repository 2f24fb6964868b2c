"""Working tables, and joins that bear hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.sources import sinks


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new working folder and read it back.

    This cuts the lineage: the rows survive the loss of an executor, and jobs
    that use them several times compute them once.
    """
    path = sinks.fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_key(*cols: str | Column) -> Column:
    """A key for joining rows to an aggregate over the same columns.

    Spark joins an aggregate where it stands, since its rows already lie by
    the grouping columns; then the other side's hot keys cannot be split.
    Wrapped in a struct the key counts as a new one, both sides are exchanged,
    and adaptive execution may split a key that holds a large share of rows.
    """
    return F.struct(*cols)


def join_hot(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups``, an aggregate with one row per ``keys``."""
    left = rows.withColumn("_key", join_key(*keys))
    right = groups.withColumn("_key", join_key(*keys)).drop(*keys)
    return left.join(right, "_key", how).drop("_key")
