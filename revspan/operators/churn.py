"""Risk that a paying customer pays nothing some months later.

The customers of earlier months show how often those in a like position left:
how long their terms still ran, how often they had renewed and how long they had
been customers. Every month is seen as it was known then, so what landed later
cannot tell the outcome.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspan.operators import versions

#: What a customer's position consists of, the most telling first.
POSITION = ["months_ahead", "terms", "years"]
#: Weight, in customers, of the coarser group's rate in the rate of a group.
PRIOR = 20


def positions(subscriptions: DataFrame, orders: DataFrame, month: int, horizon: int, history: int) -> DataFrame:
    """Paying customers of ``month`` and of ``history`` earlier months, with position and outcome.

    ``churned`` tells whether the customer pays nothing ``horizon`` months later.
    For the earlier months, which end ``horizon`` months before ``month``, it is
    what was known by the end of ``month``.
    """
    pairs = versions.priced_since(subscriptions, orders)
    first, last, origin, mrr = F.col("first_month_idx"), F.col("last_month_idx"), F.col("origin"), F.col("mrr")
    seen_from = [month, *range(month - horizon - history + 1, month - horizon + 1)]
    rows = pairs.where(first <= last).withColumn("origin", F.explode(F.array(*map(F.lit, seen_from))))
    known = F.col("since") <= origin
    started = known & (first <= origin)
    in_force = started & (last >= origin)
    later = (first <= origin + horizon) & (last >= origin + horizon)
    settled = (origin == month) | (F.col("since") <= month)

    def total(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, mrr)), F.lit(0))

    per_customer = (
        rows.where(settled)
        .groupBy("customer_id", "origin")
        .agg(
            total(in_force).alias("now"),
            total(later).alias("then"),
            F.max(F.when(known & (mrr > 0), last)).alias("until"),
            F.min(F.when(started, first)).alias("joined"),
            F.count_if(started).alias("n"),
        )
    )
    return per_customer.where("now > 0").select(
        "customer_id",
        "origin",
        F.least(F.col("until") - origin, F.lit(horizon)).alias("months_ahead"),
        F.least("n", F.lit(6)).alias("terms"),
        F.least(F.floor((origin - F.col("joined")) / 12), F.lit(9)).alias("years"),
        (F.col("then") <= 0).alias("churned"),
    )


def churn_scores(
    subscriptions: DataFrame, orders: DataFrame, month: int, horizon: int = 6, history: int = 12
) -> DataFrame:
    """``churn_probability`` of each customer paying in ``month``, with what came.

    It is the share that left among earlier customers in the same position. Small
    groups lean on the group that leaves out the last part of the position, and
    all of them on the overall share, or a half without any earlier customers.
    """
    found = positions(subscriptions, orders, month, horizon, history)
    # At most a few hundred positions; the counts are whole numbers, so their order doesn't matter.
    cells = found.groupBy(*POSITION).agg(
        F.count_if(F.col("origin") != month).alias("n"),
        F.count_if((F.col("origin") != month) & F.col("churned")).alias("left"),
    )
    rates = cells.withColumn("rate", F.lit(0.5))
    for depth in range(len(POSITION) + 1):
        rates = _refine(rates, POSITION[:depth])
    same = reduce(Column.__and__, [F.col(f"p.{c}").eqNullSafe(F.col(f"r.{c}")) for c in POSITION])
    scored = found.where(F.col("origin") == month).alias("p").join(F.broadcast(rates.alias("r")), same)
    return scored.select("customer_id", F.col("rate").alias("churn_probability"), "churned")


def _refine(rates: DataFrame, by: list[str]) -> DataFrame:
    """``rates`` with the rate of each group ``by``, leaning on the coarser one before."""
    group = Window.partitionBy(*by)
    left, n = F.sum("left").over(group), F.sum("n").over(group)
    return rates.withColumn("rate", (left + PRIOR * F.col("rate")) / (n + PRIOR))
