"""Report schemas are declared, and report keys are unique even on odd input."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from revspan import queries
from revspan.plans.model_run import RETENTION_SCHEMA, TIMELINE_SCHEMA, WATERFALL_SCHEMA


@pytest.mark.parametrize(
    "name, schema",
    [("mrr_waterfall", WATERFALL_SCHEMA), ("cohort_retention", RETENTION_SCHEMA), ("customer_mrr", TIMELINE_SCHEMA)],
)
def test_report_schema(spark, small_dir, name, schema):
    df = getattr(queries, name)(spark, small_dir)
    want = T._parse_datatype_string(schema)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in want.fields]


@pytest.mark.parametrize(
    "name, keys",
    [
        ("customer_mrr", ["customer_id", "calendar_month"]),
        ("customer_movements", ["customer_id", "calendar_month"]),
        ("mrr_waterfall", ["calendar_month"]),
        ("cohort_retention", ["cohort_month", "month_number"]),
        ("assign_cohorts", ["customer_id"]),
        ("customer_spells", ["customer_id", "spell_start"]),
        ("country_mrr", ["country", "calendar_month"]),
        ("normalise_plan", ["plan_name"]),
        ("normalise_country", ["user_id"]),
    ],
)
def test_keys_unique_on_odd_input(spark, odd_dir, name, keys):
    df = getattr(queries, name)(spark, odd_dir)
    assert df.groupBy(*keys).count().where("count > 1").count() == 0
