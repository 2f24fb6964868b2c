"""Reports that tell versions of a record apart: restatements, repeats, renewals.

Terms are exported again when they are corrected and orders are delivered
again, so a record may have several rows. The newest row of a key has the
greatest timestamp; ties go to the row least in the other columns, in table
order, so exactly one row is newest whatever the order of delivery.

Each report joins terms and orders once. Rows carry marks of the versions they
belong to through that join, and one aggregate per month takes them apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR, format_month
from revspan.functions import money
from revspan.functions.months import month_index, month_label
from revspan.operators import staging, timeline

TERM_KEY, TERM_TIME = "subscription_id", "updated_at"
ORDER_KEY, ORDER_TIME = "order_id", "loaded_at"


def newest(rows: DataFrame, key: str, ts: str, *by: str) -> DataFrame:
    """The newest row of each ``key`` (and of each value of the columns ``by``)."""
    keys = [key, *by]
    others = [c for c in rows.columns if c not in (*keys, ts)]
    # The least age is the greatest timestamp; rows without one come last.
    age = F.expr(f"timestamp_ntz'9999-12-31 00:00:00' - {ts}")
    best = rows.groupBy(*keys).agg(F.min(F.struct(F.isnull(ts), age, *others, ts)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in (*others, ts)]).select(*rows.columns)


def _priced(terms: DataFrame, orders: DataFrame, *marks: str) -> DataFrame:
    """Terms of known customers with the monthly amount of each of their orders.

    The columns ``marks`` of both sides are kept, as ``term_<mark>`` and ``order_<mark>``.
    """
    cleaned = staging.clean_terms(terms).where(F.col("customer_id").isNotNull())
    left = cleaned.select(
        "customer_id", "subscription_id", "first_month_idx", "last_month_idx", *[F.col(m).alias(f"term_{m}") for m in marks]
    )
    right = staging.stage_order_columns(orders).select(
        "subscription_id", money.monthly("net_eur").alias("mrr"), *[F.col(m).alias(f"order_{m}") for m in marks]
    )
    return left.join(right, "subscription_id")


def priced_since(subscriptions: DataFrame, orders: DataFrame) -> DataFrame:
    """Terms with the monthly amount of each order and the month ``since`` which both are known.

    It is null where a record doesn't tell when it landed.
    """
    landed = [df.withColumn("since", month_index(ts)) for df, ts in ((subscriptions, TERM_TIME), (orders, ORDER_TIME))]
    pairs = _priced(*landed, "since")
    told = F.col("term_since").isNotNull() & F.col("order_since").isNotNull()
    return pairs.withColumn("since", F.when(told, F.greatest("term_since", "order_since")))


def _per_month(term_months: DataFrame, calendar: Calendar, **amounts: Column) -> DataFrame:
    """Total of ``mrr`` where each condition of ``amounts`` holds, for every calendar month."""
    totals = term_months.groupBy("month_idx").agg(
        *[money.total(F.when(where, F.col("mrr"))).alias(name) for name, where in amounts.items()]
    )
    months = calendar.months(term_months.sparkSession)
    # One row per calendar month.
    filled = months.join(F.broadcast(totals), "month_idx", "left")
    return filled.select(
        month_label("month_idx").alias("calendar_month"),
        *[F.coalesce(name, money.zero_total()).alias(name) for name in amounts],
    )


def _with_period(rows: DataFrame, key: str, ts: str) -> DataFrame:
    """The versions that were current at some month's end, from ``since`` to ``until``.

    A row that lands in a month is known when that month closes; it stays
    current until a later version lands. The present version has no ``until``.
    """
    landed = rows.where(F.col(ts).isNotNull()).withColumn("since", month_index(ts))
    last = newest(landed, key, ts, "since")
    # At most one row per key and month.
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return last.withColumn("until", following - 1)


def restatement(
    subscriptions: DataFrame, orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Each month's revenue as known when the month closed, and as known now."""
    pairs = _priced(
        _with_period(subscriptions, TERM_KEY, TERM_TIME), _with_period(orders, ORDER_KEY, ORDER_TIME), "since", "until"
    )
    first, last = F.col("first_month_idx"), F.col("last_month_idx")
    # least and greatest pass over nulls.
    since, until = F.greatest("term_since", "order_since"), F.least("term_until", "order_until")
    closed = F.struct(
        F.when(first.isNotNull(), F.greatest(first, since)).alias("first_month_idx"),
        F.when(last.isNotNull(), F.least(last, until)).alias("last_month_idx"),
        F.lit(False).alias("now"),
    )
    present = F.struct(first, F.when(until.isNull(), last).alias("last_month_idx"), F.lit(True).alias("now"))
    spans = pairs.select("mrr", F.inline(F.array(closed, present)))
    months = timeline.expand_to_months(spans, calendar)
    found = _per_month(months, calendar, mrr_at_close=~F.col("now"), mrr_now=F.col("now"))
    change = (F.col("mrr_now") - F.col("mrr_at_close")).cast(money.TOTAL)
    return found.withColumn("restated_mrr", change)


def overstatement(
    subscriptions: DataFrame, orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """How much of each month's revenue comes only from repeated orders and repeated terms."""

    def tagged(rows: DataFrame, key: str, ts: str) -> DataFrame:
        clean = newest(rows, key, ts).withColumn("clean", F.lit(True))
        return rows.withColumn("clean", F.lit(False)).unionByName(clean)

    pairs = _priced(tagged(subscriptions, TERM_KEY, TERM_TIME), tagged(orders, ORDER_KEY, ORDER_TIME), "clean")
    terms, paid = F.col("term_clean"), F.col("order_clean")
    months = timeline.expand_to_months(pairs.where(paid | ~terms), calendar)
    found = _per_month(months, calendar, reported_mrr=~terms & ~paid, once=~terms & paid, clean_mrr=terms & paid)
    return found.select(
        "calendar_month",
        "reported_mrr",
        (F.col("reported_mrr") - F.col("once")).cast(money.TOTAL).alias("order_repeats_mrr"),
        (F.col("once") - F.col("clean_mrr")).cast(money.TOTAL).alias("term_repeats_mrr"),
        "clean_mrr",
    )


def renewal_outcomes(subscriptions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month, the customers and revenue up for renewal and what was renewed.

    Every term counts twice: as ending in the month after its last one, and as
    starting in its first. One aggregate per customer and month pairs the two.
    """
    terms = staging.stage_subscriptions(
        newest(subscriptions, TERM_KEY, TERM_TIME), newest(orders, ORDER_KEY, ORDER_TIME)
    )
    sides = F.array(
        F.struct((F.col("last_month_idx") + 1).alias("month_idx"), F.lit(True).alias("ends")),
        F.struct(F.col("first_month_idx").alias("month_idx"), F.lit(False).alias("ends")),
    )
    rows = terms.where("customer_id is not null and first_month_idx <= last_month_idx")
    per_customer = (
        rows.select("customer_id", "mrr", F.inline(sides))
        .groupBy("customer_id", "month_idx")
        .agg(
            money.total(F.when(F.col("ends"), F.col("mrr"))).alias("due"),
            money.total(F.when(~F.col("ends"), F.col("mrr"))).alias("started"),
        )
        .where("due > 0")
    )
    renewed = F.coalesce(F.col("started") > 0, F.lit(False))
    found = per_customer.groupBy("month_idx").agg(
        F.count("*").alias("customers_due"),
        F.count_if(renewed).alias("customers_renewed"),
        money.total("due").alias("due_mrr"),
        F.coalesce(money.total(F.when(renewed, F.col("started"))), money.zero_total()).alias("renewed_mrr"),
    )
    return found.select(
        month_label("month_idx").alias("due_month"),
        "customers_due",
        "customers_renewed",
        "due_mrr",
        "renewed_mrr",
        money.ratio_percent("customers_renewed", "customers_due").alias("renewal_pct"),
    )


def forecast(
    subscriptions: DataFrame, orders: DataFrame, first: int, months: int = 6, origins: int = 12
) -> DataFrame:
    """Revenue of the ``months`` months from index ``first`` on, forecast from what landed before.

    ``committed_mrr`` comes from the terms known by then. In earlier months the
    revenue that came was some multiple of what had been committed so many
    months ahead, since customers renew and join; the forecast applies that
    multiple, taken over the last ``origins`` months whose outcome was known.
    Without such months it is the committed revenue.
    """
    pairs = priced_since(subscriptions, orders)
    span = Calendar(format_month(first - months - origins), format_month(first + months - 1))
    # One row per month of landing and month of revenue.
    triangle = timeline.expand_to_months(pairs, span).groupBy("since", "month_idx").agg(F.sum("mrr").alias("mrr"))
    # A revenue month is seen from the starts of the months up to ``months`` before it.
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    seen = triangle.select("*", ahead).withColumn("origin", F.col("month_idx") - F.col("ahead"))
    known, future = F.col("since") < first, F.col("month_idx") >= first
    committed = F.col("since") < F.col("origin")
    recent = ~future & (F.col("month_idx") >= first - origins)
    rates = seen.groupBy("ahead").agg(
        F.sum(F.when(recent & known, F.col("mrr"))).cast("double").alias("came"),
        F.sum(F.when(recent & committed, F.col("mrr"))).cast("double").alias("sold"),
    )
    totals = triangle.where(future).groupBy((F.col("month_idx") - first).alias("ahead")).agg(
        money.total(F.when(known, F.col("mrr"))).alias("committed"), money.total("mrr").alias("actual")
    )
    steps = subscriptions.sparkSession.range(months).select(F.col("id").cast("int").alias("ahead"))
    joined = steps.join(F.broadcast(totals), "ahead", "left").join(F.broadcast(rates), "ahead", "left")
    sold = F.coalesce("committed", money.zero_total())
    multiple = F.when((F.col("sold") > 0) & (F.col("came") > 0), F.col("came") / F.col("sold")).otherwise(1.0)
    return joined.select(
        month_label(F.col("ahead") + first).alias("calendar_month"),
        sold.alias("committed_mrr"),
        (sold.cast("double") * multiple).alias("forecast_mrr"),
        F.coalesce("actual", money.zero_total()).alias("actual_mrr"),
    )
