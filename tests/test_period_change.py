"""Change of monthly revenue over a period."""

from __future__ import annotations

from decimal import Decimal

from revspan.operators.reports import period_change


def test_change_over_six_months(spark):
    months = [("2024-01", "7360"), ("2024-07", "3670"), ("2024-08", "5"), ("2024-02", "0"), ("2024-03", None), ("2024-09", "1")]
    table = spark.createDataFrame([(m, v and Decimal(v)) for m, v in months], "calendar_month string, end_of_period_mrr decimal(28,2)")
    found = {r["calendar_month"]: tuple(r)[1:] for r in period_change(table).collect()}
    assert found == {
        "2024-07": ("2024-01", Decimal(7360), Decimal(3670), Decimal(-3690), Decimal("-50.1")),
        "2024-08": ("2024-02", Decimal(0), Decimal(5), Decimal(5), None),
        "2024-09": ("2024-03", None, Decimal(1), None, None),
    }
