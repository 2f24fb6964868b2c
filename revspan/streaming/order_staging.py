"""Continuous staging of landing order records.

``billing_orders`` is read as a file stream. Each micro-batch drops orders of
unknown subscriptions, stages the rest and merges them into a table that keeps,
of all copies of an order, the one with the least ``loaded_at``. That copy wins
whenever it arrives, however long after the others; a batch repeated after a
restart changes nothing (see :mod:`revspan.plans.keyed_table`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.operators import staging
from revspan.plans import keyed_table
from revspan.sources import sinks
from revspan.sources.readers import input_path, read_table
from revspan.sources.schemas import BILLING_ORDERS, SUBSCRIPTIONS

STAGED_WITH_LOAD = [*staging.STAGED_ORDER_COLUMNS, "loaded_at"]


def order_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Order records landing as Parquet files in ``folder`` (names matching ``pattern``)."""
    reader = spark.readStream.schema(BILLING_ORDERS).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def landed_orders(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Folder and name pattern of the order files in ``data_dir``: one file, or a folder of part files."""
    path = input_path(data_dir, "billing_orders")
    return (path, "*") if sinks.is_folder(spark, path) else (data_dir, os.path.basename(path))


def first_landed(orders: DataFrame) -> DataFrame:
    """One row per order id: the copy with the least ``loaded_at`` (ties: least row)."""
    return keyed_table.keep_oldest(orders, "order_id", "loaded_at")


class OrderStager:
    """``foreachBatch`` handler that stages each matched order once."""

    def __init__(self, spark: SparkSession, subscriptions: DataFrame, table_dir: str):
        self.spark = spark
        self.subscriptions = subscriptions
        self.table_dir = table_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        matched = staging.drop_orphan_orders(batch, self.subscriptions)
        staged = staging.stage_order_columns(matched).select(*STAGED_WITH_LOAD)
        keyed_table.merge(self.spark, self.table_dir, staged, "order_id", "loaded_at", keyed_table.keep_oldest)


def run_order_staging(
    spark: SparkSession,
    orders_folder: str,
    orders_pattern: str,
    subscriptions: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
) -> None:
    """Process everything landed so far (``availableNow``) and stop."""
    stager = OrderStager(spark, subscriptions, table_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stager(batch, batch_id)

    query = (
        order_stream(spark, orders_folder, orders_pattern)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streaming_order_staging(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage all landed orders through the stream; return the staged table."""
    subscriptions = read_table(spark, input_path(data_dir, "subscriptions"), SUBSCRIPTIONS, "subscriptions")
    base = out_dir or sinks.fresh_dir(spark, "order-stream")
    table, checkpoint = os.path.join(base, "staged_orders"), os.path.join(base, "_checkpoint")
    run_order_staging(spark, *landed_orders(spark, data_dir), subscriptions, table, checkpoint)
    return spark.read.parquet(table).select(*STAGED_WITH_LOAD)
