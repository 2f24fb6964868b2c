"""Physical plans stay JVM-side, prune columns and avoid nested-loop joins."""

from __future__ import annotations

import pytest

from revspan import queries

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["mrr_waterfall", "cohort_retention", "customer_mrr", "country_mrr",
             "stage_orders", "reactivation_split", "dense_cohort_retention"]
)
def test_no_python_or_nested_loops(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_waterfall_reads_only_needed_columns(spark, small_dir):
    plan = _plan(queries.mrr_waterfall(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    for line in scans:
        for unused in ("plan_name", "number_of_licenses", "updated_at", "order_date", "loaded_at"):
            assert unused not in line.split("ReadSchema")[-1]


def test_cohort_table_scans_each_input_once(spark, small_dir):
    plan = _plan(queries.cohort_retention(spark, small_dir))
    assert plan.count("FileScan parquet") == 2


def _windows(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if line.strip().lstrip("+- :").startswith("Window ")]


def test_windows_are_partitioned(spark, small_dir):
    for name in ("classify_movements", "churn_rows", "cohort_retention", "customer_spells"):
        windows = _windows(_plan(getattr(queries, name)(spark, small_dir)))
        assert windows and all("customer_id" in w or "cohort_idx" in w for w in windows), name


def test_waterfall_needs_no_window(spark, small_dir):
    """Opening and closing revenue come from one (customer, month) aggregate."""
    plan = _plan(queries.mrr_waterfall(spark, small_dir))
    assert not _windows(plan)
    # Terms are merged, then dealt by customer; their months are not shuffled.
    assert plan.count("Exchange hashpartitioning(customer_id") == 2
    assert "Exchange hashpartitioning(customer_id" not in plan.partition("Generate explode(")[0]
