"""Tables that keep one row per key while batches of rows arrive.

The rows lie in partitions by range of the key. A batch is merged only with
the ranges it touches, and only those are rewritten. Which row of a key stays
depends on the rows alone, so the order and size of batches don't matter and a
batch that is merged again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revspan.sources import sinks

RANGE = "key_range"
#: Keys per partition; a batch lists the ranges it touches on the driver.
KEYS_PER_RANGE = 1_000_000


def keep_newest(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``ts`` (ties: greatest row)."""
    return _keep(rows, key, ts, F.max)


def keep_oldest(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """One row per ``key``: the one with the least ``ts`` (ties: least row)."""
    return _keep(rows, key, ts, F.min)


def _keep(rows: DataFrame, key: str, ts: str, pick: Callable) -> DataFrame:
    others = [c for c in rows.columns if c not in (key, ts)]
    best = rows.groupBy(key).agg(pick(F.struct(ts, *others)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in [ts, *others]]).select(*rows.columns)


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    schema = StructType([*like.schema.fields, StructField(RANGE, LongType())])
    return spark.read.schema(schema).parquet(path)


def read(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path``, with the columns of ``like``; no table yet gives no rows."""
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], like.schema)
    return _stored(spark, path, like).drop(RANGE)


def merge(
    spark: SparkSession, path: str, rows: DataFrame, key: str, ts: str,
    keep: Callable[[DataFrame, str, str], DataFrame] = keep_newest,
) -> None:
    """Merge ``rows`` into the table at ``path``, keeping one row per ``key``."""
    # Rows without a key have a range too: an empty one would never be found again.
    key_range = F.coalesce(F.floor(F.col(key) / KEYS_PER_RANGE).cast("long"), F.lit(-1))
    batch_dir = sinks.fresh_dir(spark, "merge")
    sinks.write_parquet(rows, batch_dir)
    batch = spark.read.schema(rows.schema).parquet(batch_dir)
    touched = [r[0] for r in batch.select(key_range).distinct().collect()]
    if touched:
        merged_dir = sinks.fresh_dir(spark, "merge")
        if sinks.path_exists(spark, path):
            batch = batch.unionByName(_stored(spark, path, rows).where(F.col(RANGE).isin(touched)).drop(RANGE))
        # The merged rows are complete elsewhere before their ranges are replaced.
        sinks.write_parquet(keep(batch, key, ts), merged_dir)
        merged = spark.read.schema(rows.schema).parquet(merged_dir).withColumn(RANGE, key_range)
        (
            merged.repartition(RANGE, F.pmod(F.xxhash64(key), F.lit(8)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RANGE)
            .parquet(path)
        )
        sinks.remove_own(spark, merged_dir)
    sinks.remove_own(spark, batch_dir)
