"""A hand-computed case of the whole model: three customers, six terms.

A: 10/month for 2023, then 20/month for 2024 (expansion).
B: 30/month for 2023, then 10/month for 2024 (contraction), paid in GBP.
C: 10/month 2023-03..2024-02, lapses, returns at 20/month from 2025-09.
Order s9 points to no subscription and is dropped.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from helpers import meta, orders, subscriptions
from revspan.operators import cohorts, movements, staging, timeline
from revspan.operators.reports import mrr_highlights


@pytest.fixture(scope="module")
def model(spark):
    subs = subscriptions(
        spark,
        [
            (1, "A", "Starter", 3, "2023-01-15", "2024-01-15"),
            (2, "A", " pro ", 0, "2024-01-15", "2025-01-15"),
            (3, "B", "PRO", 5, "2023-01-31", "2024-01-31"),
            (4, "B", "pro", None, "2024-01-31", "2025-01-31"),
            (5, "C", "Starter", 1, "2023-03-01", "2024-03-01"),
            (6, "C", "Enterprise", 2, "2025-09-01", "2026-09-01"),
        ],
    )
    ords = orders(
        spark,
        [
            (11, 1, "2023-01-15", "142.80", meta(1.0, 0.19)),
            (12, 2, "2024-01-15", "259.20", meta(1.08)),
            (13, 3, "2023-01-31", "367.20", meta(0.85, 0.2, "GBP")),
            (14, 4, "2024-01-31", "120.00", meta(1.0, 0)),
            (15, 5, "2023-03-01", "120.00", meta(1.0, 0)),
            (16, 6, "2025-09-01", "240.00", meta(1.0, 0)),
            (19, 9, "2023-05-01", "999.00", meta(1.0, 0)),
        ],
    )
    terms = staging.stage_subscriptions(subs, ords)
    tl = timeline.customer_mrr(terms, with_plans=True)
    totals = movements.waterfall(movements.customer_movements(tl))
    wf = movements.present_waterfall(totals)
    cells = cohorts.cohort_retention(tl)
    return {"terms": terms, "timeline": tl, "waterfall": wf, "cells": cells}


def test_monthly_amounts(model):
    got = {r.subscription_id: r.mrr for r in model["terms"].collect()}
    assert got == {i: Decimal(v) for i, v in {1: "10.00", 2: "20.00", 3: "30.00", 4: "10.00", 5: "10.00", 6: "20.00"}.items()}


def test_timeline(model):
    tl = model["timeline"]
    assert tl.count() == 70
    plans = {r.plans for r in tl.where("customer_id = 'A'").collect()}
    assert plans == {"Starter", "Pro"}


def test_waterfall_rows(model):
    wf = {r.calendar_month: r for r in model["waterfall"].collect()}
    assert len(wf) == 35
    assert not any(m in wf for m in ("2025-02", "2025-05", "2025-08"))
    expect = {
        "2023-01": (0, 40, 0, 0, 0, 40, 40, 2),
        "2023-03": (40, 10, 0, 0, 0, 50, 10, 3),
        "2024-01": (50, 0, 10, -20, 0, 40, -10, 3),
        "2024-03": (40, 0, 0, 0, -10, 30, -10, 3),
        "2025-01": (30, 0, 0, 0, -30, 0, -30, 2),
        "2025-09": (0, 20, 0, 0, 0, 20, 20, 1),
    }
    for month, values in expect.items():
        r = wf[month]
        got = (
            r.start_of_period_mrr, r.new_mrr, r.expansion_mrr, r.contraction_mrr,
            r.lost_mrr, r.end_of_period_mrr, r.net_new_mrr, r.active_customers,
        )
        assert got == tuple(Decimal(v) if i < 7 else v for i, v in enumerate(values)), month


def test_cohort_table(model):
    cells = {(r.cohort_idx, r.month_number): r for r in model["cells"].collect()}
    assert len(cells) == 46
    jan23, mar23 = 2023 * 12, 2023 * 12 + 2
    for age in range(12):
        c = cells[(jan23, age)]
        assert (c.retained_customers, c.retained_mrr, c.mrr_retention_pct) == (2, Decimal("40.00"), Decimal("100.0"))
    for age in range(12, 24):
        c = cells[(jan23, age)]
        assert (c.retained_customers, c.retained_mrr, c.mrr_retention_pct) == (2, Decimal("30.00"), Decimal("75.0"))
    for age in range(30, 40):
        c = cells[(mar23, age)]
        assert (c.retained_mrr, c.cohort_mrr_month0, c.mrr_retention_pct) == (Decimal("20.00"), Decimal("10.00"), Decimal("200.0"))
    assert (mar23, 12) not in cells


def test_highlights(model):
    got = {r.label: (r.calendar_month, r.value) for r in mrr_highlights(model["waterfall"]).collect()}
    assert got["peak_mrr"] == ("2023-03", Decimal("50.00"))
    assert got["first_lost"] == ("2024-03", Decimal("-10.00"))
    assert got["worst_lost_1"] == ("2025-01", Decimal("-30.00"))
    assert got["first_expansion"] == ("2024-01", Decimal("10.00"))
    assert "worst_lost_3" not in got
