"""Edge cases of the model, each built from a few hand-made rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from helpers import meta, orders, subscriptions
from revspan.operators import cohorts, movements, staging, timeline
from revspan.queries import stage_orders


def _model(spark, subs, ords):
    terms = staging.stage_subscriptions(subscriptions(spark, subs), orders(spark, ords))
    tl = timeline.customer_mrr(terms, with_plans=True)
    wf = {r.calendar_month: r for r in movements.mrr_waterfall(tl).collect()}
    return terms, tl, wf


def test_zero_revenue_customer_is_in_timeline_only(spark):
    subs = [(1, "Z", "Pro", 1, "2023-01-01", "2023-06-01"), (2, "P", "Pro", 1, "2023-01-01", "2024-01-01")]
    ords = [(1, 1, "2023-01-01", "0.00", meta(1.0)), (2, 2, "2023-01-01", "120.00", meta(1.0))]
    _, tl, wf = _model(spark, subs, ords)
    assert tl.where("customer_id = 'Z'").count() == 5
    assert all(r.active_customers == 1 for r in wf.values())
    assert cohorts.assign_cohorts(tl).where("customer_id = 'Z'").count() == 0


def test_term_before_calendar_is_new_in_first_month(spark):
    subs = [(1, "A", "Pro", 1, "2022-07-10", "2023-07-10")]
    ords = [(1, 1, "2022-07-10", "120.00", meta(1.0))]
    _, tl, wf = _model(spark, subs, ords)
    assert wf["2023-01"].new_mrr == Decimal("10.00") and wf["2023-01"].start_of_period_mrr == 0
    assert wf["2023-07"].lost_mrr == Decimal("-10.00")
    assert cohorts.assign_cohorts(tl).first().cohort_idx == 2023 * 12


def test_overlapping_plans_and_two_orders(spark):
    subs = [(1, "A", "starter", 1, "2023-01-01", "2024-01-01"), (2, "A", " PRO", 1, "2023-06-01", "2024-06-01")]
    ords = [(1, 1, "2023-01-01", "120.00", meta(1.0)), (2, 2, "2023-06-01", "240.00", meta(1.0)),
            (3, 2, "2023-07-01", "-120.00", meta(1.0))]  # a refund on the second term
    terms, tl, wf = _model(spark, subs, ords)
    assert terms.count() == 3
    june = tl.where(F.col("month_idx") == 2023 * 12 + 5).first()
    assert (june.mrr, june.plans) == (Decimal("20.00"), "Pro,Starter")
    assert wf["2023-06"].expansion_mrr == Decimal("10.00")
    assert wf["2024-01"].contraction_mrr == Decimal("-10.00")


def test_empty_and_one_month_terms_bill_nothing(spark):
    subs = [(1, "A", "Pro", 1, "2023-03-05", "2023-03-25"), (2, "A", "Pro", 1, "n/a", "2024-01-01"),
            (3, "A", "Pro", 1, "2023-05-01", "2023-04-01"), (4, "A", "Pro", 1, "2023-02-01", "2024-01-31")]
    ords = [(i, i, "2023-01-01", "120.00", meta(1.0)) for i in (1, 2, 3, 4)]
    _, tl, _ = _model(spark, subs, ords)
    months = sorted(r.month_idx - 2023 * 12 for r in tl.collect())
    assert months == list(range(1, 12))  # 2023-02 .. 2023-12, still 120 / 12 each
    assert {r.mrr for r in tl.collect()} == {Decimal("10.00")}
