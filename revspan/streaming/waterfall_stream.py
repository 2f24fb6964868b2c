"""A waterfall kept current as order records land, by the changes each batch makes.

A batch changes the revenue of few customers. What it changes is logged: the
copies of orders that now count, the months of the customers they pay for, and
the difference this makes to each month of the waterfall. The waterfall is the
sum of these differences, so no month is computed anew from all orders; what is
read of earlier batches are logged rows of the same orders and customers.

Each log has one folder per batch, written whole. A batch that is repeated after
a restart reads only the batches before it and replaces its own folders, so it
neither loses nor doubles a change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.functions import money
from revspan.operators import movements, staging, timeline
from revspan.plans import keyed_table
from revspan.sources import sinks
from revspan.sources.readers import input_path, read_table
from revspan.sources.schemas import SUBSCRIPTIONS
from revspan.streaming.order_staging import landed_orders, order_stream

AMOUNTS = [c for c in movements.MOVEMENT_COLUMNS if c not in ("customer_id", "month_idx")]


class BatchLog:
    """Rows logged by batch, each batch in its own folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Log the rows of a batch, replacing an earlier attempt, and read them back."""
        folder = os.path.join(self.path, f"batch={batch_id}")
        sinks.write_parquet(rows, folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def before(self, batch_id: int, like: DataFrame) -> DataFrame:
        """Rows of all earlier batches, with the columns of ``like``."""
        if not sinks.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], like.schema)
        schema = StructType([*like.schema.fields, StructField("batch", LongType())])
        logged = self.spark.read.schema(schema).parquet(self.path)
        return logged.where(F.col("batch") < batch_id).select(*like.columns)


def order_changes(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """Orders whose first copy changes: the new one with ``sign`` 1, one it replaces with -1.

    Of all copies of an order the one with the least ``loaded_at`` counts, whenever it lands.
    """
    others = [c for c in batch.columns if c not in ("order_id", "loaded_at")]
    copy = F.struct("loaded_at", *others)
    first = keyed_table.keep_oldest(batch, "order_id", "loaded_at").select("order_id", copy.alias("copy"), F.lit(False).alias("old"))
    known = earlier.join(first.select("order_id"), "order_id", "left_semi")
    both = first.union(known.select("order_id", copy, F.lit(True)))
    best = both.groupBy("order_id").agg(F.min("copy").alias("new"), F.min(F.when(F.col("old"), F.col("copy"))).alias("prior"))
    changed = best.where(~F.col("new").eqNullSafe(F.col("prior")))
    signed = F.array(*[F.struct(F.col(c).alias("copy"), F.lit(sign).alias("sign")) for c, sign in (("new", 1), ("prior", -1))])
    rows = changed.select("order_id", F.inline(signed)).where("copy is not null")
    return rows.select("order_id", "copy.*", "sign").select(*batch.columns, "sign")


def month_changes(changes: DataFrame, subscriptions: DataFrame, calendar: Calendar) -> DataFrame:
    """What changed orders add to or take from each customer's months.

    ``mrr`` is the revenue, ``priced`` and ``terms`` count the rows with revenue and all rows.
    """
    staged = staging.stage_order_columns(changes).select("subscription_id", money.monthly("net_eur").alias("mrr"), "sign")
    terms = staging.clean_terms(subscriptions).where("customer_id is not null")
    pairs = terms.select("customer_id", "subscription_id", "first_month_idx", "last_month_idx").join(staged, "subscription_id")
    signed = F.coalesce(F.col("mrr"), F.lit(0)) * F.col("sign")
    merged = pairs.groupBy("customer_id", "first_month_idx", "last_month_idx").agg(
        F.sum(signed).cast(money.TOTAL).alias("mrr"),
        F.sum(F.when(F.col("mrr").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
        F.sum("sign").alias("terms"),
    )
    months = timeline.expand_to_months(timeline.by_customer(merged), calendar)
    return months.groupBy("customer_id", "month_idx").agg(
        F.sum("mrr").cast(money.TOTAL).alias("mrr"), F.sum("priced").alias("priced"), F.sum("terms").alias("terms")
    )


def _totals(months: DataFrame, calendar: Calendar, sign: int) -> DataFrame:
    """Monthly sums of the movements that follow from logged months, each with the number of values in it."""
    state = months.repartition("customer_id").groupBy("customer_id", "month_idx").agg(*[F.sum(c).alias(c) for c in ("mrr", "priced", "terms")])
    rows = state.where("terms > 0").select("customer_id", "month_idx", F.when(F.col("priced") > 0, F.col("mrr")).alias("mrr"))
    kept = movements.drop_idle_rows(movements.movements_from_term_months(rows, calendar))
    sums = [(F.coalesce(money.total(c), money.zero_total()) * sign).cast(money.TOTAL).alias(c) for c in AMOUNTS]
    counts = [(F.count(c) * sign).alias(f"{c}_known") for c in AMOUNTS]
    return kept.groupBy("month_idx").agg(*sums, *counts, (F.count("*") * sign).alias("active_customers"))


class WaterfallUpdater:
    """``foreachBatch`` handler that logs a batch's changes and restates the waterfall."""

    def __init__(
        self, spark: SparkSession, subscriptions: DataFrame, base_dir: str, calendar: Calendar = DEFAULT_CALENDAR
    ):
        self.subscriptions = subscriptions
        self.orders, self.months, self.totals = (
            BatchLog(spark, os.path.join(base_dir, name)) for name in ("order_changes", "month_changes", "waterfall_changes")
        )
        self.waterfall_dir = os.path.join(base_dir, "mrr_waterfall")
        self.calendar = calendar

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        signed = batch.withColumn("sign", F.lit(1))
        earlier = self.orders.before(batch_id, signed).where("sign = 1")
        # Orders are numbered as they come in: most of the log lies outside the batch's range.
        low, high = batch.agg(F.min("order_id"), F.max("order_id")).first()
        near = earlier.where(F.col("order_id").between(low, high)).drop("sign")
        changes = self.orders.write(order_changes(batch, near), batch_id)

        months = self.months.write(month_changes(changes, self.subscriptions, self.calendar), batch_id)
        touched = months.select("customer_id").distinct()
        before = self.months.before(batch_id, months).join(touched, "customer_id", "left_semi")
        difference = _totals(before, self.calendar, -1).union(_totals(before.union(months), self.calendar, 1))
        sums = [F.sum(c).alias(c) for c in difference.columns if c != "month_idx"]
        totals = self.totals.write(difference.groupBy("month_idx").agg(*sums), batch_id)

        # One row per batch and month.
        current = self.totals.before(batch_id, totals).union(totals).groupBy("month_idx").agg(*sums).where("active_customers > 0")
        amounts = [F.when(F.col(f"{c}_known") > 0, F.col(c)).alias(c) for c in AMOUNTS]
        shown = movements.monthly_totals(current.select("month_idx", *amounts), with_customers=False)
        wf = movements.present_waterfall(shown.join(current.select("month_idx", "active_customers"), "month_idx"))
        sinks.write_parquet(wf.orderBy("calendar_month").coalesce(1), self.waterfall_dir)


def run_waterfall_stream(
    spark: SparkSession,
    orders_folder: str,
    orders_pattern: str,
    subscriptions: DataFrame,
    base_dir: str,
    files_per_trigger: int | None = None,
) -> str:
    """Process everything landed so far and stop; returns the waterfall folder."""
    handler = WaterfallUpdater(spark, subscriptions, base_dir)
    query = (
        order_stream(spark, orders_folder, orders_pattern, files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", os.path.join(base_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler.waterfall_dir


def streaming_mrr_waterfall(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the waterfall current from the order stream; return the final waterfall."""
    subscriptions = read_table(spark, input_path(data_dir, "subscriptions"), SUBSCRIPTIONS, "subscriptions")
    base = out_dir or sinks.fresh_dir(spark, "waterfall-stream")
    path = run_waterfall_stream(spark, *landed_orders(spark, data_dir), subscriptions, base)
    return spark.read.parquet(path)
