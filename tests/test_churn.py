"""Churn scores: who is scored, what is learned, and how well it tells who leaves."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from revspan import queries
from revspan.calendar import parse_month
from revspan.operators import churn
from revspan.sources.readers import RawInputs

MONTH = parse_month("2025-12")


@pytest.fixture(scope="module")
def scores(spark, data_root):
    return queries.churn_scores(spark, f"{data_root}/sf0.01").collect()


def test_scores_tell_who_leaves(scores):
    left = [r["churn_probability"] for r in scores if r["churned"]]
    kept = [r["churn_probability"] for r in scores if not r["churned"]]
    right = sum((a > b) + (a == b) / 2 for a in left for b in kept)
    assert right / (len(left) * len(kept)) > 0.8
    assert abs(sum(left + kept) / len(scores) - len(left) / len(scores)) < 0.1


def test_outcome_is_that_of_the_timeline(spark, data_root, scores):
    timeline = queries.customer_timeline(spark, f"{data_root}/sf0.01")
    paying = {r[0] for r in timeline.where((F.col("month_idx") == MONTH + 6) & (F.col("mrr") > 0)).select("customer_id").collect()}
    assert {r["customer_id"]: r["churned"] for r in scores} == {r["customer_id"]: r["customer_id"] not in paying for r in scores}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_later_records_change_no_score(spark, data_root, folder):
    raw = RawInputs.load(spark, f"{data_root}/{folder}")
    end = F.lit(datetime.datetime(2026, 1, 1)).cast("timestamp_ntz")
    known = raw.subscriptions.where(F.col("updated_at") < end), raw.billing_orders.where(F.col("loaded_at") < end)
    everything = churn.churn_scores(raw.subscriptions, raw.billing_orders, MONTH).drop("churned").collect()
    assert sorted(everything) == sorted(churn.churn_scores(*known, MONTH).drop("churned").collect())
    assert len({r["customer_id"] for r in everything}) == len(everything) > 0
