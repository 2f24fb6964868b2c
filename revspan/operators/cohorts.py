"""Cohorts: retention of customers and revenue by first paying month and age.

A customer's cohort is the first calendar month with positive revenue; later
returns keep that cohort. Each timeline row of a cohort customer from the
cohort month on is a cohort row with ``month_number = month - cohort``
(integer month indexes, so no day arithmetic) and NULL revenue read as 0.

The cohort is a window ``min`` over the customer partition of the timeline,
so pairing customers with the calendar and joining back (a theta join plus an
equi join) is not needed. Cells are grouped by (cohort, age): at most one per
month pair of the calendar, so every relation after that step is bounded by
the calendar, not by the data, and can be broadcast or windowed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.functions import money
from revspan.functions.months import month_label
from revspan.operators.movements import with_cohort

CELL_COLUMNS = [
    "cohort_month",
    "month_number",
    "retained_customers",
    "retained_mrr",
    "cohort_mrr_month0",
    "cohort_size",
    "mrr_retention_pct",
]



def assign_cohorts(timeline: DataFrame) -> DataFrame:
    """One row per customer that ever paid: ``customer_id, cohort_idx``."""
    return (
        timeline.where(F.col("mrr") > 0)
        .groupBy("customer_id")
        .agg(F.min("month_idx").alias("cohort_idx"))
    )


def cohort_rows(timeline: DataFrame) -> DataFrame:
    """Timeline rows of cohort customers from the cohort month on, with their age.

    Columns ``customer_id, cohort_idx, month_idx, month_number, mrr``.
    Zero and negative revenue stay (such months still count as retained).
    A timeline that has ``cohort_idx`` already keeps it.
    """
    t = timeline if "cohort_idx" in timeline.columns else with_cohort(timeline)
    return t.where(F.col("cohort_idx").isNotNull() & (F.col("month_idx") >= F.col("cohort_idx"))).select(
        "customer_id",
        "cohort_idx",
        "month_idx",
        (F.col("month_idx") - F.col("cohort_idx")).cast("int").alias("month_number"),
        F.coalesce(F.col("mrr"), money.zero_total()).cast(money.TOTAL).alias("mrr"),
    )


def cohort_calendar(cohorts: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Every (customer, month) from the cohort month to the calendar's end."""
    in_calendar = cohorts.where(F.col("cohort_idx") <= calendar.last_index)
    return in_calendar.select(
        "customer_id",
        "cohort_idx",
        F.explode(F.sequence(F.col("cohort_idx"), F.lit(calendar.last_index))).alias("month_idx"),
    )


def cohort_cells(rows: DataFrame, *by: str) -> DataFrame:
    """Customers and revenue retained per (cohort, age); empty cells are absent.

    The columns ``by``, attributes of a customer, split the cells further.

    Rows are unique per (customer, month) and the age fixes the month within a
    cohort, so a row count is the distinct customer count.
    """
    return rows.groupBy(*by, "cohort_idx", "month_number").agg(
        F.count(F.lit(1)).alias("retained_customers"),
        money.total("mrr").alias("retained_mrr"),
    )


def cohort_baseline(cells: DataFrame) -> DataFrame:
    """Size and month-0 revenue per cohort (the age-0 cell)."""
    return cells.where(F.col("month_number") == 0).select(
        "cohort_idx",
        F.col("retained_mrr").alias("cohort_mrr_month0"),
        F.col("retained_customers").alias("cohort_size"),
    )


def attach_baseline(cells: DataFrame, *by: str) -> DataFrame:
    """Add the cohort's month-0 revenue and size to each of its cells.

    A window over the cohort's cells, not a join of the cells with their own
    age-0 rows: a self join would plan the whole timeline twice. Cells number
    at most (calendar months)^2 / 2, so the window partitions are tiny.
    """
    w = Window.partitionBy(*by, "cohort_idx")
    at0 = F.col("month_number") == 0
    return cells.withColumns(
        {
            "cohort_mrr_month0": F.max(F.when(at0, F.col("retained_mrr"))).over(w),
            "cohort_size": F.max(F.when(at0, F.col("retained_customers"))).over(w),
        }
    ).where(F.col("cohort_size").isNotNull())


def retention(cells_with_base: DataFrame) -> DataFrame:
    return cells_with_base.withColumn(
        "mrr_retention_pct", money.percent("retained_mrr", "cohort_mrr_month0")
    )


def present_cells(cells: DataFrame) -> DataFrame:
    return cells.withColumn("cohort_month", month_label("cohort_idx")).select(*CELL_COLUMNS)


def cohort_retention(timeline: DataFrame) -> DataFrame:
    """The cohort retention table (month indexes; see :func:`present_cells`)."""
    return retention(attach_baseline(cohort_cells(cohort_rows(timeline))))


def dense_cohort_retention(retained: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Every cohort with every age up to the calendar's end; empty cells are 0.

    Each cohort's cells are gathered into one array (at most one entry per
    calendar month) and laid out over all ages with ``transform``, so the
    cell table is read once and never joined with itself.
    """
    cell = F.struct("month_number", "retained_customers", "retained_mrr")
    per_cohort = retained.groupBy("cohort_idx").agg(
        F.max("cohort_mrr_month0").alias("cohort_mrr_month0"),
        F.max("cohort_size").alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("month_number", cell))).alias("_cells"),
    )
    ages = F.sequence(F.lit(0), F.lit(calendar.last_index) - F.col("cohort_idx"))
    laid = per_cohort.select(
        "cohort_idx", "cohort_mrr_month0", "cohort_size",
        F.explode(F.transform(ages, lambda a: F.struct(a.alias("a"), F.col("_cells")[a].alias("c")))).alias("_x"),
    )
    dense = laid.select(
        "cohort_idx",
        F.col("_x.a").cast("int").alias("month_number"),
        F.coalesce(F.col("_x.c.retained_customers"), F.lit(0).cast("bigint")).alias("retained_customers"),
        F.coalesce(F.col("_x.c.retained_mrr"), money.zero_total()).alias("retained_mrr"),
        "cohort_mrr_month0",
        "cohort_size",
    )
    return retention(dense)


def renewal_rate(timeline: DataFrame, age: int = 12, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Share of each cohort's customers paying ``age`` months after joining.

    Only cohorts old enough to observe (cohort + age inside the calendar) are
    reported, including those with nobody left.
    """
    rows = cohort_rows(timeline)
    per = rows.groupBy("cohort_idx").agg(
        F.count_if(F.col("month_number") == 0).alias("cohort_size"),
        F.count_if((F.col("month_number") == age) & (F.col("mrr") > 0)).alias("renewed"),
    )
    return per.where(F.col("cohort_idx") + age <= calendar.last_index).select(
        month_label("cohort_idx").alias("cohort_month"),
        "cohort_size",
        "renewed",
        money.ratio_percent("renewed", "cohort_size").alias("renewal_pct"),
    )


def missing_cohorts(cohorts: DataFrame) -> DataFrame:
    """Months strictly between the first and last cohort in which nobody joined."""
    months = cohorts.select("cohort_idx").distinct()
    bounds = months.agg(F.min("cohort_idx").alias("lo"), F.max("cohort_idx").alias("hi"))
    inner = bounds.where(F.col("hi") - F.col("lo") > 1).select(
        F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("cohort_idx")
    )
    return inner.join(months, "cohort_idx", "left_anti").select(
        month_label("cohort_idx").alias("calendar_month")
    )


def cohort_totals_by_month(retained: DataFrame) -> DataFrame:
    """Retained revenue of all cohorts per calendar month (cohort + age)."""
    return retained.groupBy((F.col("cohort_idx") + F.col("month_number")).alias("month_idx")).agg(
        money.total("retained_mrr").alias("cohort_mrr")
    )
