"""Reports without a SQL statement, checked against brute force in Python."""

from __future__ import annotations

import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revspan import queries
from revspan.operators import movements


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_retention_matrix_is_a_pivot(spark, folder):
    cells = queries.cohort_retention(spark, folder).collect()
    grid = {r.cohort_month: r.asDict() for r in queries.retention_matrix(spark, folder).collect()}
    assert set(grid) == {c.cohort_month for c in cells}
    by_cell = {(c.cohort_month, c.month_number): c.retained_mrr for c in cells}
    for cohort, row in grid.items():
        for age in range(12, 42):
            assert row[f"m{age}"] == by_cell.get((cohort, age)), (cohort, age)


def test_retention_summary_brute_force(spark, folder):
    cells = queries.cohort_retention(spark, folder).collect()
    out = {r.month_number: r for r in queries.retention_summary(spark, folder).collect()}
    assert set(out) == {12, 24}
    for age, r in out.items():
        pcts = [float(c.mrr_retention_pct) for c in cells if c.month_number == age and c.mrr_retention_pct is not None]
        assert r.n_cohorts == len(pcts)
        if not pcts:
            assert r.mean_pct is None and r.median_pct is None and r.min_pct is None
            continue
        assert r.mean_pct == pytest.approx(statistics.mean(pcts))
        assert r.median_pct == pytest.approx(statistics.median(pcts))
        assert (r.min_pct, r.max_pct) == (min(pcts), max(pcts))
        assert r.n_above_100 == sum(p > 100 for p in pcts)
        assert r.n_below_70 == sum(p < 70 for p in pcts)


def test_mrr_highlights_brute_force(spark, folder):
    wf = sorted(queries.mrr_waterfall(spark, folder).collect(), key=lambda r: r.calendar_month)
    got = {r.label: (r.calendar_month, r.value) for r in queries.mrr_highlights(spark, folder).collect()}

    def best(rows, key, reverse):
        rows = [r for r in rows if r[key] is not None]
        ranked = sorted(rows, key=lambda r: r.calendar_month)
        ranked = sorted(ranked, key=lambda r: r[key], reverse=reverse)
        return ranked

    expect = {}
    for label, key, rev in (("peak_mrr", "end_of_period_mrr", True), ("best_new", "new_mrr", True)):
        ranked = best(wf, key, rev)
        if ranked:
            expect[label] = (ranked[0].calendar_month, ranked[0][key])
    worst = best([r for r in wf if r.lost_mrr is not None and r.lost_mrr < 0], "lost_mrr", False)
    for k, r in enumerate(worst[:3], start=1):
        expect[f"worst_lost_{k}"] = (r.calendar_month, r.lost_mrr)
    lost = [r for r in wf if r.lost_mrr is not None and r.lost_mrr < 0]
    if lost:
        expect["first_lost"] = (lost[0].calendar_month, lost[0].lost_mrr)
    exp = [r for r in wf if r.expansion_mrr is not None and r.expansion_mrr > 0]
    if exp:
        expect["first_expansion"] = (exp[0].calendar_month, exp[0].expansion_mrr)
    assert got == expect


def test_movement_series_round_trip(spark, folder):
    wf = {r.calendar_month: r for r in queries.mrr_waterfall(spark, folder).collect()}
    series = queries.movement_series(spark, folder).collect()
    assert len(series) == 6 * len(wf)
    names = {"mrr": "end_of_period_mrr", "active_customers": "active_customers", "new": "new_mrr",
             "expansion": "expansion_mrr", "contraction": "contraction_mrr", "lost": "lost_mrr"}
    for s in series:
        assert s.value == pytest.approx(float(wf[s.calendar_month][names[s.series]]))


def test_approx_active_customers_within_bound(spark, folder):
    exact = {r.calendar_month: r.active_customers for r in queries.active_customers(spark, folder).collect()}
    approx = {r.calendar_month: r.approx_customers for r in queries.approx_active_customers(spark, folder).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, month


def test_approx_ignores_repeats_and_order(spark, small_dir):
    moves = movements.customer_movements(queries.customer_timeline(spark, small_dir))
    doubled = moves.unionByName(moves).orderBy(F.rand(7)).repartition(5)
    a = {r.calendar_month: r.approx_customers for r in movements.approx_active_customers(moves).collect()}
    b = {r.calendar_month: r.approx_customers for r in movements.approx_active_customers(doubled).collect()}
    assert a == b


def test_normalise_country_examples(spark):
    from revspan.operators.reports import normalise_country

    aliases = spark.createDataFrame(
        [("US", "USA"), ("United States", "USA"), ("DE", "Germany"), ("España", "Spain")], "alias string, country string"
    )
    users = spark.createDataFrame(
        [("1", "US"), ("2", "usa"), ("3", "United States"), ("4", " Germany"), ("5", "DE"), ("6", "Italy"),
         ("7", None), ("8", "ESPAÑA"), ("9", "\tUS")],
        "user_id string, country string",
    )
    got = {r.user_id: r.country for r in normalise_country(users, aliases).collect()}
    assert got == {"1": "USA", "2": "USA", "3": "USA", "4": "Germany", "5": "Germany", "6": "Italy",
                   "7": None, "8": "Spain", "9": "\tUS"}


def test_zero_filled_has_every_month(spark, small_dir):
    rows = queries.zero_filled_waterfall(spark, small_dir).collect()
    assert len(rows) == 42
    assert all(r.active_customers >= 0 and r.new_mrr is not None for r in rows)
    assert Decimal(0) <= min(r.new_mrr for r in rows)
