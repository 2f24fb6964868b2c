"""Movements: classify each customer's month-on-month change, total per month.

For customer ``c`` and month ``m`` with revenue ``e``, ``p`` is ``c``'s revenue
in month ``m - 1`` (0 when that row is absent or NULL):

====================  ==========================
p = 0 and e > 0       new = e
p > 0 and e > p       expansion = e - p
p > 0 and 0 < e < p   contraction = e - p (< 0)
p > 0 and e = 0       lost = -p
====================  ==========================

A customer with no row in ``m + 1`` (and ``m + 1`` inside the calendar) gets a
churn row there with ``lost = -e``.

Two plans compute the same movement rows:

* :func:`movements_from_term_months` (used by the reports): every term-month
  counts as closing revenue of its month and opening revenue of the next, and
  one aggregate per (customer, month) yields classified and churn rows alike.
  No window and no second shuffle; partial aggregation absorbs accounts with
  many terms.
* :func:`customer_movements` over the timeline: ``lag``/``lead`` over one
  customer window (checked for adjacency, so a gap reads as 0), each row
  emitting its classified row and, when due, its churn row through one
  ``inline`` generator. The timeline holds at most one row per customer per
  calendar month, so window partitions stay small for the largest account.
  :func:`previous_month` and :func:`churn_rows` expose its two halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.functions import money
from revspan.functions.months import month_label

MOVEMENT_COLUMNS = [
    "customer_id",
    "month_idx",
    "mrr_start",
    "mrr_end",
    "new_mrr",
    "expansion_mrr",
    "contraction_mrr",
    "lost_mrr",
]

WATERFALL_COLUMNS = [
    "calendar_month",
    "start_of_period_mrr",
    "new_mrr",
    "expansion_mrr",
    "contraction_mrr",
    "lost_mrr",
    "end_of_period_mrr",
    "net_new_mrr",
    "active_customers",
]



def _by_customer() -> Window:
    return Window.partitionBy("customer_id").orderBy("month_idx")


def previous_month(timeline: DataFrame) -> DataFrame:
    """Add ``mrr_start`` (last month's revenue, 0 if absent, NULL or not adjacent)."""
    w = _by_customer()
    adjacent = F.lag("month_idx").over(w) == F.col("month_idx") - 1
    p = F.when(adjacent, F.coalesce(F.lag("mrr").over(w), money.zero_total())).otherwise(money.zero_total())
    return timeline.withColumns({"mrr_start": p.cast(money.TOTAL), "mrr_end": F.col("mrr")})


def classify(p: Column, e: Column) -> dict[str, Column]:
    """The four movement amounts of opening ``p`` and closing ``e`` revenue."""

    def amount(cond: Column, value: Column) -> Column:
        return F.when(cond, value).otherwise(money.zero_total()).cast(money.TOTAL)

    return {
        "new_mrr": amount((p == 0) & (e > 0), e),
        "expansion_mrr": amount((p > 0) & (e > p), e - p),
        "contraction_mrr": amount((p > 0) & (e > 0) & (e < p), e - p),
        "lost_mrr": amount((p > 0) & (e == 0), -p),
    }


def classify_movements(timeline: DataFrame) -> DataFrame:
    """One classified movement row per timeline row."""
    t = previous_month(timeline)
    return t.withColumns(classify(F.col("mrr_start"), F.col("mrr_end"))).select(*MOVEMENT_COLUMNS)


def churn_rows(timeline: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """A churn row in month ``k + 1`` for each row ``k`` with no row in ``k + 1``.

    ``mrr_start`` is month ``k``'s revenue as is (NULL, zero, negative) and
    ``lost_mrr = -mrr_start``. Nothing is emitted past the calendar's end.
    """
    idx = F.col("month_idx")
    nxt = F.lead("month_idx").over(_by_customer())
    due = (nxt.isNull() | (nxt != idx + 1)) & (idx < calendar.last_index)
    start = F.col("mrr").cast(money.TOTAL)
    return (
        timeline.withColumn("_due", due)
        .where("_due")
        .select(
            "customer_id",
            (idx + 1).alias("month_idx"),
            start.alias("mrr_start"),
            (-start).cast(money.TOTAL).alias("lost_mrr"),
        )
    )


def with_neighbours(timeline: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Add what :func:`movement_rows` needs of a customer's other months.

    ``mrr_before`` is last month's revenue, ``churn_due`` tells that a churn row
    follows. A stored timeline with both gives its movements without a shuffle.
    """
    w = _by_customer()
    idx, e = F.col("month_idx"), F.col("mrr").cast(money.TOTAL)
    prev_adjacent = F.lag("month_idx").over(w) == idx - 1
    p = F.when(prev_adjacent, F.coalesce(F.lag("mrr").over(w).cast(money.TOTAL), money.zero_total())).otherwise(
        money.zero_total()
    )
    nxt = F.lead("month_idx").over(w)
    churn_due = (nxt.isNull() | (nxt != idx + 1)) & (idx < calendar.last_index)
    return timeline.withColumns({"mrr_before": p, "churn_due": churn_due})


def customer_movements(
    timeline: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Classified rows of every timeline row plus the churn rows, in one pass."""
    return movement_rows(with_neighbours(timeline, calendar), carry)


def movement_rows(timeline: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Movement rows of a timeline with the columns of :func:`with_neighbours`.

    A churn row has ``mrr_end = 0`` and 0 for new, expansion and contraction;
    it never shares its (customer, month) key with a classified row.
    ``carry`` names per-customer columns copied onto every output row.
    """
    t = timeline.select(
        "customer_id", *carry, "month_idx", F.col("mrr").cast(money.TOTAL).alias("e"), F.col("mrr_before").alias("p"), "churn_due"
    )
    pc, ec = F.col("p"), F.col("e")
    moves = classify(pc, ec)
    active = F.struct(
        F.col("month_idx").alias("month_idx"),
        pc.alias("mrr_start"),
        ec.alias("mrr_end"),
        *[moves[k].alias(k) for k in ("new_mrr", "expansion_mrr", "contraction_mrr", "lost_mrr")],
    )
    churn = F.struct(
        (F.col("month_idx") + 1).alias("month_idx"),
        ec.alias("mrr_start"),
        money.zero_total().alias("mrr_end"),
        money.zero_total().alias("new_mrr"),
        money.zero_total().alias("expansion_mrr"),
        money.zero_total().alias("contraction_mrr"),
        (-ec).cast(money.TOTAL).alias("lost_mrr"),
    )
    rows = F.when(F.col("churn_due"), F.array(active, churn)).otherwise(F.array(active))
    return t.select("customer_id", *carry, F.inline(rows))


def movements_from_term_months(
    term_months: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Movement rows straight from term-months, with one aggregate and no window.

    ``term_months`` is any relation of (customer_id, month_idx, mrr) rows whose
    per-month sums form the timeline: the fanned-out terms, or the timeline
    itself. Each row counts twice: as closing revenue of its own month and as
    opening revenue of the next. One aggregate per (customer, month) then
    yields both sides of every month: a month with closing rows is a
    classified row, a month with only opening rows is a churn row. This is
    the same relation as :func:`customer_movements` over the timeline, but
    the plan shuffles once (partial aggregation absorbs large accounts) where
    the timeline followed by a customer window shuffles twice.
    """
    sides = F.array(
        F.struct(F.col("month_idx").alias("m"), F.lit(True).alias("closing")),
        F.struct((F.col("month_idx") + 1).alias("m"), F.lit(False).alias("closing")),
    )
    rows = term_months.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "mrr", F.inline(sides)
    )
    closing = F.col("closing")
    both = rows.where(F.col("m") <= calendar.last_index).groupBy("customer_id", "m").agg(
        F.count_if(closing).alias("n_end"),
        money.total(F.when(closing, F.col("mrr"))).alias("end_sum"),
        money.total(F.when(~closing, F.col("mrr"))).alias("start_sum"),
    )
    active = F.col("n_end") > 0
    p = F.when(active, F.coalesce("start_sum", money.zero_total())).otherwise(F.col("start_sum"))
    e = F.when(active, F.col("end_sum")).otherwise(money.zero_total())
    moves = classify(p, e)
    churn_lost = (-F.col("start_sum")).cast(money.TOTAL)
    return both.select(
        "customer_id",
        F.col("m").alias("month_idx"),
        p.cast(money.TOTAL).alias("mrr_start"),
        e.cast(money.TOTAL).alias("mrr_end"),
        F.when(active, moves["new_mrr"]).otherwise(money.zero_total()).alias("new_mrr"),
        F.when(active, moves["expansion_mrr"]).otherwise(money.zero_total()).alias("expansion_mrr"),
        F.when(active, moves["contraction_mrr"]).otherwise(money.zero_total()).alias("contraction_mrr"),
        F.when(active, moves["lost_mrr"]).otherwise(churn_lost).alias("lost_mrr"),
    )


def dedupe_movements(movements: DataFrame) -> DataFrame:
    """One row per (customer, month): greatest opening, closing, new and expansion,
    least contraction and lost. Keys are already unique, so rows pass unchanged."""
    return movements.groupBy("customer_id", "month_idx").agg(
        F.max("mrr_start").alias("mrr_start"),
        F.max("mrr_end").alias("mrr_end"),
        F.max("new_mrr").alias("new_mrr"),
        F.max("expansion_mrr").alias("expansion_mrr"),
        F.min("contraction_mrr").alias("contraction_mrr"),
        F.min("lost_mrr").alias("lost_mrr"),
    )


def drop_idle_rows(movements: DataFrame) -> DataFrame:
    """Keep rows with revenue at the start or the end of the month (NULL is false)."""
    return movements.where((F.col("mrr_end") > 0) | (F.col("mrr_start") > 0))


def monthly_totals(kept: DataFrame, with_customers: bool = True) -> DataFrame:
    """Per month: sums of opening, four movements, closing, and net new revenue.

    ``active_customers`` counts the customers kept that month, including those
    lost in it. Movement rows are unique per (customer, month), so a plain
    count is the distinct count and no distinct aggregation is needed.
    """
    aggs = [
        money.total("mrr_start").alias("start_of_period_mrr"),
        money.total("new_mrr").alias("new_mrr"),
        money.total("expansion_mrr").alias("expansion_mrr"),
        money.total("contraction_mrr").alias("contraction_mrr"),
        money.total("lost_mrr").alias("lost_mrr"),
        money.total("mrr_end").alias("end_of_period_mrr"),
    ]
    if with_customers:
        aggs.append(F.count(F.lit(1)).alias("active_customers"))
    totals = kept.groupBy("month_idx").agg(*aggs)
    net = (
        F.col("new_mrr") + F.col("expansion_mrr") + F.col("contraction_mrr") + F.col("lost_mrr")
    ).cast(money.TOTAL)
    return totals.withColumn("net_new_mrr", net)


def waterfall(movements: DataFrame) -> DataFrame:
    """The monthly revenue waterfall from customer movement rows (month index)."""
    return monthly_totals(drop_idle_rows(movements))


def present_waterfall(totals: DataFrame) -> DataFrame:
    return totals.withColumn("calendar_month", month_label("month_idx")).select(*WATERFALL_COLUMNS)


def mrr_waterfall(timeline: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Monthly waterfall of a customer timeline, in its reported form.

    Months without a kept row are absent. With NULL or negative customer
    revenue a month need not balance; :func:`revspan.operators.quality.balance_check`
    lists such months.
    """
    return present_waterfall(waterfall(customer_movements(timeline, calendar)))


def zero_filled(totals: DataFrame, months: DataFrame) -> DataFrame:
    """One row per calendar month; months without movement show 0.

    ``months`` is the calendar spine (bounded by the calendar length), so the
    join is between two relations of at most one row per month.
    """
    filled = months.join(F.broadcast(totals), "month_idx", "left")
    cols = {c: F.coalesce(F.col(c), money.zero_total()) for c in WATERFALL_COLUMNS[1:-1]}
    cols["active_customers"] = F.coalesce(F.col("active_customers"), F.lit(0).cast("bigint"))
    return filled.withColumns(cols)


def paying_customers(timeline: DataFrame) -> DataFrame:
    """Customers with positive revenue per month (those lost that month excluded)."""
    return (
        timeline.where(F.col("mrr") > 0)
        .groupBy("month_idx")
        .agg(F.count(F.lit(1)).alias("paying_customers"))
        .select(month_label("month_idx").alias("calendar_month"), "paying_customers")
    )


def approx_active_customers(movements: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active customers per month.

    Mergeable sketches: the estimate does not depend on repeated rows or row
    order, and costs a fixed-size register array per month instead of a set.
    """
    return (
        drop_idle_rows(movements)
        .groupBy("month_idx")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
        .select(month_label("month_idx").alias("calendar_month"), "approx_customers")
    )


def with_cohort(timeline: DataFrame) -> DataFrame:
    """Add ``cohort_idx``: the customer's first month with positive revenue."""
    first_paid = F.min(F.when(F.col("mrr") > 0, F.col("month_idx")))
    return timeline.withColumn("cohort_idx", first_paid.over(Window.partitionBy("customer_id")))


def reactivation_split(timeline: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Split each waterfall month's new revenue into first-time and returning.

    First-time: the customer's cohort month is that month; returning: the
    cohort is earlier. The cohort comes from a window over the same customer
    partitioning as the movements, so no extra shuffle or join is needed.
    """
    moves = customer_movements(with_cohort(timeline), calendar, carry=("cohort_idx",))
    kept = drop_idle_rows(moves)
    new = F.col("new_mrr")
    is_new = new > 0
    first = F.col("cohort_idx") == F.col("month_idx")
    split = kept.groupBy("month_idx").agg(
        money.total(F.when(is_new & first, new)).alias("first_time_mrr"),
        money.total(F.when(is_new & ~first, new)).alias("reactivation_mrr"),
    )
    return split.select(
        month_label("month_idx").alias("calendar_month"),
        F.coalesce("first_time_mrr", money.zero_total()).alias("first_time_mrr"),
        F.coalesce("reactivation_mrr", money.zero_total()).alias("reactivation_mrr"),
    )
