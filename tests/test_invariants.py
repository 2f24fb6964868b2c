"""Invariants on generated timelines: balance, cohort totals, order freedom."""

from __future__ import annotations

from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows
from revspan.calendar import Calendar
from revspan.operators import movements

CAL = Calendar("2023-01", "2023-12")

cents = st.integers(min_value=0, max_value=50_000)
cell = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 11), cents)


def _timeline(spark, cells):
    seen = {}
    for cust, m, c in cells:
        seen[(cust, m)] = Decimal(c) / 100
    data = [(k[0], CAL.first_index + k[1], v) for k, v in seen.items()]
    return spark.createDataFrame(data, "customer_id string, month_idx int, mrr decimal(28,2)")


def test_row_order_and_partitioning_do_not_matter(spark, small_dir):
    from revspan import queries

    tl = queries.customer_timeline(spark, small_dir)
    shuffled = tl.repartition(7).orderBy(F.rand(3))
    a = movements.mrr_waterfall(tl)
    b = movements.mrr_waterfall(shuffled)
    assert rows(a) == rows(b)


def test_session_time_zone_does_not_matter(spark, odd_dir):
    from revspan import queries

    base_dates = rows(queries.normalise_dates(spark, odd_dir))
    base_wf = rows(queries.mrr_waterfall(spark, odd_dir))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert rows(queries.normalise_dates(spark, odd_dir)) == base_dates
        assert rows(queries.mrr_waterfall(spark, odd_dir)) == base_wf
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_shorter_calendar_is_a_cut_of_the_timeline(spark, small_dir):
    """A calendar of 2024 only: the timeline is the 2024 part of the full one."""
    from revspan import queries

    full = queries.customer_mrr(spark, small_dir).where("calendar_month like '2024-%'")
    year = queries.customer_mrr(spark, small_dir, Calendar("2024-01", "2024-12"))
    assert rows(year) == rows(full)
    wf = queries.mrr_waterfall(spark, small_dir, Calendar("2024-01", "2024-12")).collect()
    assert {r.calendar_month for r in wf} <= {f"2024-{m:02d}" for m in range(1, 13)}
    first = [r for r in wf if r.calendar_month == "2024-01"]
    assert not first or first[0].start_of_period_mrr == 0


def test_both_movement_plans_agree(spark, odd_dir):
    """The window plan over the timeline and the single-aggregate plan over
    term-months give the same movement rows."""
    from revspan import queries
    from revspan.operators import timeline

    terms = queries.staged_terms(spark, odd_dir)
    by_window = movements.customer_movements(timeline.customer_mrr(terms, with_plans=False))
    by_aggregate = movements.movements_from_term_months(timeline.expand_to_months(terms))
    assert rows(by_window) == rows(by_aggregate.select(*by_window.columns))
