"""Timeline: fan terms out over the calendar and total them per customer-month.

The fan-out is ``explode(sequence(first, last))`` over each term's window
clipped to the calendar: a generator inside the scan stage, not a range join
against a calendar table (which Spark would plan as a nested-loop join).

Terms are merged before they are fanned out: those of one customer that bill
the same months become one row with their total. The merged terms are dealt to
tasks by customer, and everything that is later grouped by customer and month,
or looks along a customer's months, happens where they lie. So terms cross the
network, not their months. One account holding a large share of all terms has
no more merged terms than the calendar has windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.functions import money
from revspan.functions.months import month_label


def expand_to_months(terms: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per staged term row and calendar month inside its window.

    Months outside the calendar are cut; an empty window or a NULL bound
    yields no rows. Columns of the term pass through, plus ``month_idx``.
    """
    first = F.greatest(F.col("first_month_idx"), F.lit(calendar.first_index))
    last = F.least(F.col("last_month_idx"), F.lit(calendar.last_index))
    # No filter: an empty or NULL window gives a NULL array and explode emits
    # nothing. A filter here would be pushed below the join with the parsed
    # dates substituted into it, parsing every date text several times.
    both = F.col("first_month_idx").isNotNull() & F.col("last_month_idx").isNotNull()
    months = F.when(both & (first <= last), F.sequence(first, last))
    return terms.withColumn("month_idx", F.explode(months))


def by_customer(terms: DataFrame) -> DataFrame:
    """``terms`` with all rows of a customer in one partition, to be fanned out there.

    The number of partitions is set, since adaptive execution would join them by
    the size of the terms, and their months take several times as much.
    """
    partitions = 2 * int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return terms.repartition(partitions, "customer_id")


def merged_terms(staged_terms: DataFrame, *by: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Terms of one customer that bill the same months of the calendar, as one row with their total ``mrr``.

    Terms that differ in the columns ``by`` stay apart. All rows of a customer
    lie in one partition. Terms without a customer are left out.
    """
    # Unlike its bounds, a window with an unknown one must stay unknown.
    first, last = F.col("first_month_idx"), F.col("last_month_idx")
    clipped = staged_terms.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        *by,
        F.when(first.isNotNull(), F.greatest(first, F.lit(calendar.first_index))).alias("first_month_idx"),
        F.when(last.isNotNull(), F.least(last, F.lit(calendar.last_index))).alias("last_month_idx"),
        "mrr",
    )
    keys = ["customer_id", *by, "first_month_idx", "last_month_idx"]
    return by_customer(clipped.groupBy(*keys).agg(money.total("mrr").alias("mrr")))


def plan_list(plan: str = "plan_name"):
    """Plans sorted by code point and joined with ','; NULL if none (NULLs skipped)."""
    plans = F.array_sort(F.collect_list(plan))
    return F.when(F.size(plans) > 0, F.array_join(plans, ","))


def customer_month_mrr(term_months: DataFrame, with_plans: bool = True) -> DataFrame:
    """Total revenue per non-null customer and month over overlapping terms.

    ``mrr`` sums the covering rows (NULLs skipped, NULL if all are NULL; it may
    be zero or negative). ``plans`` lists the distinct plans held that month.

    With plans, a first hash aggregate per (customer, month, plan) removes
    repeated plans and pre-sums revenue; the plan list is then collected over
    those few rows per customer-month, which keeps the collecting aggregate
    small and never groups raw terms.
    """
    rows = term_months.where(F.col("customer_id").isNotNull())
    if not with_plans:
        return rows.groupBy("customer_id", "month_idx").agg(money.total("mrr").alias("mrr"))
    per_plan = rows.groupBy("customer_id", "month_idx", "plan_name").agg(
        F.sum("mrr").alias("_mrr"), F.count("mrr").alias("_priced")
    )
    return per_plan.groupBy("customer_id", "month_idx").agg(
        F.when(F.sum("_priced") > 0, F.sum("_mrr")).cast(money.TOTAL).alias("mrr"),
        plan_list().alias("plans"),
    )


def customer_mrr(
    staged_terms: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, with_plans: bool = True
) -> DataFrame:
    """The customer-month revenue timeline, the grain of every report.

    Columns ``customer_id, month_idx, mrr[, plans]``; unique per customer and month.
    """
    terms = merged_terms(staged_terms, *["plan_name"] * with_plans, calendar=calendar)
    return customer_month_mrr(expand_to_months(terms, calendar), with_plans)


def dynamic_bounds(staged_terms: DataFrame) -> DataFrame:
    """First and last billed month over terms with a non-empty window (one row)."""
    f, l = F.col("first_month_idx"), F.col("last_month_idx")
    return staged_terms.where(f.isNotNull() & l.isNotNull() & (f <= l)).agg(
        F.min(f).alias("lo"), F.max(l).alias("hi")
    )


def dynamic_spine(staged_terms: DataFrame) -> DataFrame:
    """Every month from the data's first billed month to its last, as text."""
    bounds = dynamic_bounds(staged_terms).where(F.col("lo").isNotNull())
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("month_idx")).select(
        month_label("month_idx").alias("calendar_month")
    )


def customer_spells(timeline: DataFrame) -> DataFrame:
    """Unbroken runs of consecutive months per customer (gaps-and-islands).

    ``month_idx - row_number()`` is constant inside a run, so a run is a group
    of (customer, that difference). The window is over the customer-month
    grain, which holds at most one row per calendar month per customer.
    """
    w = Window.partitionBy("customer_id").orderBy("month_idx")
    runs = timeline.withColumn("_run", F.col("month_idx") - F.row_number().over(w))
    spells = runs.groupBy("customer_id", "_run").agg(
        F.min("month_idx").alias("start_idx"),
        F.max("month_idx").alias("end_idx"),
        F.count(F.lit(1)).cast("int").alias("months"),
        money.total("mrr").alias("total_mrr"),
    )
    w2 = Window.partitionBy("customer_id").orderBy("start_idx")
    return spells.select(
        "customer_id",
        month_label("start_idx").alias("spell_start"),
        month_label("end_idx").alias("spell_end"),
        "months",
        "total_mrr",
        F.row_number().over(w2).cast("int").alias("spell_number"),
    )


def present_timeline(timeline: DataFrame) -> DataFrame:
    """Reported form of the timeline: ``customer_id, calendar_month, mrr, plans``."""
    return timeline.select(
        "customer_id", month_label("month_idx").alias("calendar_month"), "mrr", "plans"
    )
