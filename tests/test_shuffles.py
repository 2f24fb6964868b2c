"""Terms are brought together by customer before they are fanned out to months, never after."""

from __future__ import annotations

import pytest

from revspan import queries
from revspan.operators import cohorts, movements
from revspan.plans import model_run
from revspan.sources import sinks
from revspan.sources.readers import RawInputs, input_path

BY_CUSTOMER = "Exchange hashpartitioning(customer_id"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def above_months(df) -> str:
    """What the plan does with terms after they are fanned out."""
    above, found, _ = plan(df).partition("Generate explode(")
    assert found
    return above


def test_stored_timeline_needs_no_customer_shuffle(spark, small_dir):
    built = model_run.build_timeline(RawInputs.load(spark, small_dir))
    stored, _ = model_run.store_timeline(spark, built)
    for report in (movements.waterfall(movements.movement_rows(stored)), cohorts.cohort_retention(stored)):
        assert BY_CUSTOMER not in plan(report)


def test_row_counts_need_no_customer_shuffle(spark, small_dir):
    assert BY_CUSTOMER not in plan(queries.row_counts(spark, small_dir))


QUERIES = [
    "customer_mrr",
    "mrr_period_change",
    "plan_transitions",
    "revenue_trend_breaks",
    "cohort_waterfall_reconciliation",
    "country_mrr",
    "revenue_drivers",
]


@pytest.mark.parametrize("name", QUERIES)
def test_months_stay_where_their_terms_lie(spark, small_dir, name):
    assert BY_CUSTOMER not in above_months(getattr(queries, name)(spark, small_dir))


def test_exported_timeline(spark, small_dir):
    assert BY_CUSTOMER not in above_months(model_run.build_timeline(RawInputs.load(spark, small_dir)))


def test_exported_waterfall(spark, small_dir):
    built = model_run.build_timeline(RawInputs.load(spark, small_dir))
    assert BY_CUSTOMER not in above_months(movements.waterfall(movements.movements_from_term_months(built)))


def test_exported_cohorts(spark, small_dir):
    built = model_run.build_timeline(RawInputs.load(spark, small_dir))
    assert BY_CUSTOMER not in above_months(cohorts.cohort_retention(built))


def test_timeline_from_delimited_text(spark, small_dir, tmp_dir):
    raw = RawInputs.load(spark, small_dir)
    for name in ("subscriptions", "billing_orders"):
        sinks.write_csv(getattr(raw, name), input_path(tmp_dir, name, "csv"))
    built = model_run.build_timeline(RawInputs.load(spark, tmp_dir, fmt="csv"))
    assert BY_CUSTOMER not in above_months(built)
