"""Streaming jobs: restart from the checkpoint loses and repeats nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import rows
from revspan.operators import movements, staging, timeline
from revspan.sources.readers import RawInputs
from revspan.streaming.order_staging import STAGED_WITH_LOAD, first_landed, run_order_staging
from revspan.streaming.waterfall_stream import run_waterfall_stream


def _land(src: str, folder: str, part: int, lo: int, hi: int) -> None:
    """Copy rows lo..hi of the order table into the landing folder as one file."""
    table = pq.read_table(src).slice(lo, hi - lo)
    pq.write_table(table, os.path.join(folder, f"orders-{part:03d}.parquet"))


@pytest.fixture()
def landing(small_dir, tmp_dir):
    src = os.path.join(small_dir, "billing_orders.parquet")
    n = pq.read_metadata(src).num_rows
    folder = os.path.join(tmp_dir, "landing")
    os.makedirs(folder)
    return src, n, folder


def _expected_staged(spark, small_dir):
    raw = RawInputs.load(spark, small_dir)
    matched = staging.drop_orphan_orders(raw.billing_orders, raw.subscriptions)
    return staging.stage_order_columns(first_landed(matched)).select(*STAGED_WITH_LOAD)


def test_order_staging_restarts(spark, small_dir, tmp_dir, landing):
    src, n, folder = landing
    raw = RawInputs.load(spark, small_dir)
    table, ck = os.path.join(tmp_dir, "staged"), os.path.join(tmp_dir, "ck")
    _land(src, folder, 1, 0, n // 2)
    run_order_staging(spark, folder, "*.parquet", raw.subscriptions, table, ck)
    first = spark.read.parquet(table).count()
    _land(src, folder, 2, n // 2, n)
    run_order_staging(spark, folder, "*.parquet", raw.subscriptions, table, ck)
    run_order_staging(spark, folder, "*.parquet", raw.subscriptions, table, ck)  # nothing new
    out = spark.read.parquet(table).select(*STAGED_WITH_LOAD)
    assert 0 < first < out.count()
    assert out.groupBy("order_id").count().where("count > 1").count() == 0
    assert rows(out) == rows(_expected_staged(spark, small_dir))


def test_waterfall_stream_matches_batch(spark, small_dir, tmp_dir, landing):
    src, n, folder = landing
    raw = RawInputs.load(spark, small_dir)
    base = os.path.join(tmp_dir, "wf")
    for part, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        _land(src, folder, part, lo, hi)
        path = run_waterfall_stream(spark, folder, "*.parquet", raw.subscriptions, base)
    streamed = spark.read.parquet(path)
    unique_orders = first_landed(raw.billing_orders)
    terms = staging.stage_subscriptions(raw.subscriptions, unique_orders)
    batch = movements.mrr_waterfall(timeline.customer_mrr(terms, with_plans=False))
    assert rows(streamed) == rows(batch)
    assert streamed.where(F.col("calendar_month").isNull()).count() == 0


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_dir):
    """A batch handled twice (a crash after writing, before the checkpoint
    commit) leaves the same rows as handling it once, in any order of batches."""
    from revspan.streaming.order_staging import OrderStager

    raw = RawInputs.load(spark, small_dir)
    orders = raw.billing_orders
    cut = orders.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    first, second = orders.where(F.col("loaded_at") <= cut), orders.where(F.col("loaded_at") > cut)
    table = os.path.join(tmp_dir, "staged")
    stager = OrderStager(spark, raw.subscriptions, table)
    stager(second, 0)
    stager(first, 1)
    stager(first, 1)  # replay
    out = spark.read.parquet(table).select(*STAGED_WITH_LOAD)
    assert out.groupBy("order_id").count().where("count > 1").count() == 0
    assert rows(out) == rows(_expected_staged(spark, small_dir))


def test_waterfall_batch_replay_is_idempotent(spark, small_dir, tmp_dir):
    from revspan.streaming.waterfall_stream import WaterfallUpdater

    raw = RawInputs.load(spark, small_dir)
    orders = raw.billing_orders
    cut = orders.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    updater = WaterfallUpdater(spark, raw.subscriptions, os.path.join(tmp_dir, "wf"))
    updater(orders.where(F.col("loaded_at") <= cut), 0)
    updater(orders.where(F.col("loaded_at") > cut), 1)
    once = rows(spark.read.parquet(updater.waterfall_dir))
    updater(orders.where(F.col("loaded_at") > cut), 1)  # replay after a crash
    assert rows(spark.read.parquet(updater.waterfall_dir)) == once
    terms = staging.stage_subscriptions(raw.subscriptions, first_landed(orders))
    assert once == rows(movements.mrr_waterfall(timeline.customer_mrr(terms, with_plans=False)))


def test_copies_of_an_order_count_once(spark, tmp_dir):
    """A copy after 120 days adds nothing; an unmatched first copy hides matched later ones."""
    import datetime

    import helpers
    from revspan.streaming.waterfall_stream import WaterfallUpdater

    day = datetime.datetime(2024, 1, 1)
    terms = helpers.subscriptions(spark, [(1, "c", "Pro", 1, "2024-01-01", "2025-01-01")])
    first = [(10, 1, "2024-01-01", 120, helpers.meta(), day), (11, 99, "2024-01-01", 120, helpers.meta(), day)]
    later = [(i, 1, "2024-01-01", 120, helpers.meta(), day + datetime.timedelta(days=120)) for i in (10, 11)]
    updater = WaterfallUpdater(spark, terms, os.path.join(tmp_dir, "wf"))
    updater(helpers.orders(spark, first), 0)
    updater(helpers.orders(spark, later), 1)
    months = spark.read.parquet(updater.waterfall_dir).where("calendar_month = '2024-03'").collect()
    assert [float(m["end_of_period_mrr"]) for m in months] == [10.0]


def test_waterfall_equals_the_batch_result_after_every_batch(spark, tmp_dir):
    """Late, repeated, unpriced and refunded orders; an earlier copy that replaces a counted one."""
    import datetime

    import helpers
    from revspan.streaming.waterfall_stream import WaterfallUpdater

    def at(day: int) -> datetime.datetime:
        return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=day)

    terms = helpers.subscriptions(
        spark,
        [
            (1, "a", "Pro", 1, "2024-01-01", "2024-04-01"),
            (2, "a", "Pro", 1, "2024-03-01", "2024-06-01"),
            (3, "b", "Pro", 1, "2024-02-01", "2024-05-01"),
            (4, None, "Pro", 1, "2024-02-01", "2024-05-01"),
        ],
    )
    batches = [
        [(10, 1, "2024-01-01", 120, helpers.meta(), at(5)), (14, 3, "2024-01-01", 60, helpers.meta(rate=0), at(5))],
        [(11, 2, "2024-01-01", 240, helpers.meta(), at(6)), (10, 1, "2024-01-01", 120, helpers.meta(), at(7))],
        [(10, 3, "2024-01-01", 360, helpers.meta(), at(1)), (12, 2, "2024-01-01", -240, helpers.meta(), at(8))],
        [(13, 3, "2024-01-01", 12, helpers.meta(), at(9)), (15, 4, "2024-01-01", 12, helpers.meta(), at(9))],
    ]
    updater = WaterfallUpdater(spark, terms, os.path.join(tmp_dir, "wf"))
    landed = []
    for i, batch in enumerate(batches):
        landed += batch
        updater(helpers.orders(spark, batch), i)
        staged = staging.stage_subscriptions(terms, first_landed(helpers.orders(spark, landed)))
        batch_result = movements.mrr_waterfall(timeline.customer_mrr(staged, with_plans=False))
        assert rows(spark.read.parquet(updater.waterfall_dir)) == rows(batch_result)


def test_orders_in_a_folder_of_part_files(spark, small_dir, tmp_dir):
    from revspan.streaming.order_staging import streaming_order_staging
    from revspan.streaming.waterfall_stream import streaming_mrr_waterfall

    raw = RawInputs.load(spark, small_dir)
    raw.subscriptions.write.parquet(f"{tmp_dir}/subscriptions.parquet")
    raw.billing_orders.repartition(3).write.parquet(f"{tmp_dir}/billing_orders.parquet")
    assert rows(streaming_order_staging(spark, tmp_dir)) == rows(_expected_staged(spark, small_dir))
    terms = staging.stage_subscriptions(raw.subscriptions, first_landed(raw.billing_orders))
    batch = movements.mrr_waterfall(timeline.customer_mrr(terms, with_plans=False))
    assert rows(streaming_mrr_waterfall(spark, tmp_dir)) == rows(batch)
