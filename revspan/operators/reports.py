"""Reports built on the timeline, the waterfall and the cohort table.

Everything here except :func:`normalise_country` and :func:`country_mrr` reads
relations bounded by the calendar (one row per month, or per cohort and age),
so global windows and broadcasts in this module are bounded by the calendar
length, not by the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.functions import money
from revspan.operators import cohorts
from revspan.functions.months import month_label
from revspan.functions.text import trim_spaces


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """Case-folded spelling -> canonical country, aliases first, then countries."""
    by_alias = aliases.select(F.lower("alias").alias("key"), F.lit(1).alias("rank"), "country")
    by_name = aliases.select(F.lower("country").alias("key"), F.lit(2).alias("rank"), "country")
    both = by_alias.unionByName(by_name).where(F.col("key").isNotNull())
    best = both.groupBy("key").agg(F.min(F.struct("rank", "country")).alias("b"))
    return best.select("key", F.col("b.country").alias("canonical"))


def normalise_country(users: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``country`` with its canonical name.

    The value with spaces trimmed is matched case-insensitively against the
    aliases, then against the canonical names; other values pass through
    trimmed and NULL stays NULL.
    """
    lookup = alias_lookup(aliases)
    v = trim_spaces("country")
    keyed = users.withColumn("_v", v).withColumn("_key", F.lower("_v"))
    joined = keyed.join(lookup, keyed["_key"] == lookup["key"], "left")
    return joined.withColumn("country", F.coalesce("canonical", "_v")).select(*users.columns)


def country_mrr(timeline: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly revenue and customers by canonical country (NULL for unknown).

    ``users`` must hold canonical countries (see :func:`normalise_country`).
    The timeline has at most one row per customer and month, so the join on
    the customer key is never skewed by a large account, and a row count is
    the distinct customer count.
    """
    people = users.groupBy(F.col("user_id").alias("customer_id")).agg(F.min("country").alias("country"))
    joined = timeline.join(people, "customer_id", "left")
    return joined.groupBy("country", "month_idx").agg(
        money.total("mrr").alias("mrr"), F.count(F.lit(1)).alias("customers")
    ).select("country", month_label("month_idx").alias("calendar_month"), "mrr", "customers")


def cohort_revenue_by_country(timeline: DataFrame, users: DataFrame) -> DataFrame:
    """Cohort cells split by the customers' canonical country (NULL for unknown)."""
    people = users.groupBy(F.col("user_id").alias("customer_id")).agg(F.min("country").alias("country"))
    rows = cohorts.cohort_rows(timeline).join(people, "customer_id", "left")
    cells = cohorts.cohort_cells(rows, "country")
    return cohorts.retention(cohorts.attach_baseline(cells, "country")).select("country", *_cell_columns())


def _cell_columns() -> list:
    label = month_label("cohort_idx").alias("cohort_month")
    return [label if c == "cohort_month" else F.col(c) for c in cohorts.CELL_COLUMNS]


def plan_transitions(timeline: DataFrame) -> DataFrame:
    """Customers and revenue moving from one set of plans to another, per month."""
    w = Window.partitionBy("customer_id").orderBy("month_idx")  # at most one row per calendar month
    before = F.lag(F.struct("month_idx", "plans", "mrr")).over(w)
    moved = timeline.withColumn("before", before).where(
        (F.col("before.month_idx") == F.col("month_idx") - 1) & ~F.col("before.plans").eqNullSafe(F.col("plans"))
    )
    zero = money.zero_total()
    change = F.coalesce("mrr", zero) - F.coalesce("before.mrr", zero)
    return (
        moved.groupBy("month_idx", F.col("before.plans").alias("plans_before"), F.col("plans").alias("plans_after"))
        .agg(F.count("*").alias("customers"), money.total(change).alias("mrr_change"))
        .select(month_label("month_idx").alias("calendar_month"), "plans_before", "plans_after", "customers", "mrr_change")
    )


def plan_mrr(term_months: DataFrame) -> DataFrame:
    """Monthly revenue and customers per canonical plan (the revenue mix).

    Term-months are first reduced to one row per (plan, month, customer), so
    a customer with many terms on one plan counts once and a large account
    is a single row per plan and month before the final grouping.
    """
    per_customer = (
        term_months.where(F.col("customer_id").isNotNull())
        .groupBy("plan_name", "month_idx", "customer_id")
        .agg(F.sum("mrr").alias("_mrr"))
    )
    return per_customer.groupBy("plan_name", "month_idx").agg(
        money.total("_mrr").alias("mrr"), F.count(F.lit(1)).alias("customers")
    ).select(
        F.col("plan_name").alias("plan"),
        month_label("month_idx").alias("calendar_month"),
        "mrr",
        "customers",
    )


def net_revenue_retention(
    timeline: DataFrame, months: int = 12, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Revenue kept from the customers paying ``months`` months earlier.

    For each month m: the customers with positive revenue in m - months are
    the base; ``base_mrr`` is their revenue then and ``retained_mrr`` their
    revenue in m (0 for those without a row). ``nrr_pct`` is
    100 * retained / base, expansions included, so it may exceed 100.
    Each timeline row is counted as "now" in its month and as "base" in the
    month ``months`` later, and one (customer, month) aggregate pairs them:
    no self join of the timeline.
    """
    sides = F.array(
        F.struct(F.col("month_idx").alias("m"), F.lit(True).alias("now")),
        F.struct((F.col("month_idx") + months).alias("m"), F.lit(False).alias("now")),
    )
    rows = timeline.where(F.col("mrr").isNotNull()).select("customer_id", "mrr", F.inline(sides))
    per = rows.where(F.col("m") <= calendar.last_index).groupBy("customer_id", "m").agg(
        money.total(F.when(~F.col("now"), F.col("mrr"))).alias("base"),
        money.total(F.when(F.col("now"), F.col("mrr"))).alias("current"),
    )
    paid = per.where(F.col("base") > 0)
    out = paid.groupBy("m").agg(
        money.total("base").alias("base_mrr"),
        money.total(F.coalesce("current", money.zero_total())).alias("retained_mrr"),
        F.count(F.lit(1)).alias("base_customers"),
    )
    return out.select(
        month_label("m").alias("calendar_month"),
        "base_customers",
        "base_mrr",
        "retained_mrr",
        money.percent("retained_mrr", "base_mrr").alias("nrr_pct"),
    )


SERIES = [
    ("mrr", "end_of_period_mrr"),
    ("active_customers", "active_customers"),
    ("new", "new_mrr"),
    ("expansion", "expansion_mrr"),
    ("contraction", "contraction_mrr"),
    ("lost", "lost_mrr"),
]


def movement_series(waterfall: DataFrame) -> DataFrame:
    """Long chart series: six (series, value) rows per waterfall month."""
    cols = [F.col(c).cast("double").alias(name) for name, c in SERIES]
    wide = waterfall.select("calendar_month", *cols)
    return wide.unpivot(
        "calendar_month", [name for name, _ in SERIES], "series", "value"
    )


def _ranked(waterfall: DataFrame, col: str, descending: bool, where=None) -> DataFrame:
    """Waterfall months ranked by ``col`` (ties to the earlier month)."""
    w = waterfall if where is None else waterfall.where(where)
    w = w.where(F.col(col).isNotNull())
    order = F.col(col).desc() if descending else F.col(col).asc()
    # One row per month: a global window is bounded by the calendar length.
    win = Window.orderBy(order, F.col("calendar_month").asc())
    return w.select("calendar_month", F.col(col).alias("value"), F.row_number().over(win).alias("rank"))


def mrr_highlights(waterfall: DataFrame) -> DataFrame:
    """Headline facts of the waterfall, one row per label that has a month."""
    picks = [
        ("peak_mrr", _ranked(waterfall, "end_of_period_mrr", True), 1),
        ("best_new", _ranked(waterfall, "new_mrr", True), 1),
        ("first_lost", _ranked_by_month(waterfall, "lost_mrr", F.col("lost_mrr") < 0), 1),
        (
            "first_expansion",
            _ranked_by_month(waterfall, "expansion_mrr", F.col("expansion_mrr") > 0),
            1,
        ),
    ]
    worst = _ranked(waterfall, "lost_mrr", False, F.col("lost_mrr") < 0)
    picks += [(f"worst_lost_{k}", worst, k) for k in (1, 2, 3)]
    frames = [
        df.where(F.col("rank") == k).select(
            F.lit(label).alias("label"), "calendar_month", F.col("value").cast(money.TOTAL).alias("value")
        )
        for label, df, k in picks
    ]
    return reduce(DataFrame.unionByName, frames)


def _ranked_by_month(waterfall: DataFrame, col: str, where) -> DataFrame:
    win = Window.orderBy(F.col("calendar_month").asc())
    w = waterfall.where(where)
    return w.select("calendar_month", F.col(col).alias("value"), F.row_number().over(win).alias("rank"))


def retention_matrix(
    retained: DataFrame, ages: range = range(12, 42), metric: str = "retained_mrr"
) -> DataFrame:
    """Cohort x age grid of a cell's ``metric``, columns ``m<age>``, NULL where absent."""
    ages = list(ages)
    grid = (
        retained.groupBy("cohort_idx")
        .pivot("month_number", ages)
        .agg(F.first(metric))
    )
    return grid.select(
        month_label("cohort_idx").alias("cohort_month"),
        *[F.col(str(a)).alias(f"m{a}") for a in ages],
    )


def retention_summary(retained: DataFrame, ages: tuple[int, ...] = (12, 24)) -> DataFrame:
    """Spread of revenue retention at the given ages; one row per age.

    Ages with no cell report counts of 0 and NULL statistics. The ages come
    from the caller (a parameter), the statistics from the cohort table.
    """
    pct = F.col("mrr_retention_pct").cast("double")
    cells = retained.where(
        F.col("mrr_retention_pct").isNotNull() & F.col("month_number").isin(list(ages))
    )
    stats = cells.groupBy("month_number").agg(
        F.count(F.lit(1)).alias("n_cohorts"),
        F.avg(pct).alias("mean_pct"),
        F.median(pct).alias("median_pct"),
        F.min(pct).alias("min_pct"),
        F.max(pct).alias("max_pct"),
        F.count_if(F.col("mrr_retention_pct") > 100).alias("n_above_100"),
        F.count_if(F.col("mrr_retention_pct") < 70).alias("n_below_70"),
    )
    wanted = retained.sparkSession.createDataFrame([(a,) for a in ages], "month_number int")
    out = wanted.join(F.broadcast(stats), "month_number", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        F.col("month_number").cast("int").alias("month_number"),
        F.coalesce("n_cohorts", zero).alias("n_cohorts"),
        "mean_pct",
        "median_pct",
        "min_pct",
        "max_pct",
        F.coalesce("n_above_100", zero).alias("n_above_100"),
        F.coalesce("n_below_70", zero).alias("n_below_70"),
    )


def cohort_waterfall_reconciliation(totals: DataFrame, retained: DataFrame) -> DataFrame:
    """Closing revenue of each waterfall month against the cohorts' revenue in it."""
    by_month = cohorts.cohort_totals_by_month(retained)
    zero = F.lit(0).cast(money.TOTAL)
    joined = totals.join(F.broadcast(by_month), "month_idx", "left")
    cohort = F.coalesce("cohort_mrr", zero)
    return joined.select(
        month_label("month_idx").alias("calendar_month"),
        "end_of_period_mrr",
        cohort.alias("cohort_mrr"),
        (F.col("end_of_period_mrr") - cohort).cast(money.TOTAL).alias("diff"),
    )


def lifetime_value(timeline: DataFrame) -> DataFrame:
    """Total revenue of each customer, with the first and last month it paid."""
    paid = F.when(F.col("mrr") > 0, F.col("month_idx"))
    totals = timeline.groupBy("customer_id").agg(
        money.total("mrr").alias("total_revenue"), F.min(paid).alias("first"), F.max(paid).alias("last")
    )
    return totals.select(
        "customer_id",
        F.col("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
        month_label("first").alias("first_paying_month"),
        month_label("last").alias("last_paying_month"),
    )


def period_change(waterfall: DataFrame, months: int = 6) -> DataFrame:
    """Change of closing revenue against the month that many months earlier, where both exist."""
    day = F.to_date(F.concat("calendar_month", F.lit("-01")))
    earlier = waterfall.select(
        F.date_format(F.add_months(day, months), "yyyy-MM").alias("calendar_month"),
        F.col("calendar_month").alias("earlier_month"),
        F.col("end_of_period_mrr").alias("earlier_mrr"),
    )
    change = (F.col("mrr") - F.col("earlier_mrr")).cast("decimal(28,2)")
    share = F.when(F.col("earlier_mrr") > 0, money.percent("change_mrr", "earlier_mrr"))
    return (
        waterfall.select("calendar_month", F.col("end_of_period_mrr").alias("mrr"))
        .join(earlier, "calendar_month")
        .select("calendar_month", "earlier_month", "earlier_mrr", "mrr", change.alias("change_mrr"))
        .withColumn("change_pct", share.cast("decimal(10,1)"))
    )
