"""Patterns in the billing data: unusual prices, breaks in trends, columns that fix others."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR, format_month
from revspan.functions import money
from revspan.operators import staging


def seat_prices(terms: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with its cleaned term and ``price``, the net euros per seat.

    ``terms`` and ``orders`` hold one row per id, so an order has one row at most.
    """
    staged = staging.stage_order_columns(orders).select(
        "subscription_id", "order_id", "order_date", F.upper("currency").alias("currency"), "tax_rate", "net_eur"
    )
    pairs = staging.clean_terms(terms).join(staging.computed_once(staged), "subscription_id")
    price = money.exact_cents(F.col("net_eur"), F.col("number_of_licenses").cast("decimal(10,0)"))
    return staging.computed_once(pairs.withColumn("price", price))


def price_outliers(prices: DataFrame, reach: int = 3) -> DataFrame:
    """Orders priced over ``reach`` quartile ranges outside the quartiles of their plan, currency and month.

    The quartiles are exact. They come from counts per distinct price, so a
    plan that most orders share is as many rows as it has different prices.
    """
    groups = ["plan_name", "currency", "order_month"]
    rows = prices.where("net_eur > 0 and number_of_licenses is not null").select(
        "order_id", "subscription_id", "plan_name", "currency", F.date_format("order_date", "yyyy-MM").alias("order_month"), "price"
    )
    counts = rows.groupBy(*groups, "price").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*groups)
    ranked = counts.select(*groups, "price", F.sum("n").over(whole.orderBy("price")).alias("below"), F.sum("n").over(whole).alias("total"))

    def quartile(k: int) -> Column:
        return F.min(F.when(4 * F.col("below") >= k * F.col("total"), F.col("price")))

    found = ranked.groupBy(*groups).agg(quartile(1).alias("q1"), quartile(3).alias("q3"))
    span = reach * (F.col("q3") - F.col("q1"))
    limits = found.select(
        *[F.col(g).alias(f"_{g}") for g in groups],
        (F.col("q1") - span).cast(money.TOTAL).alias("low_limit"),
        (F.col("q3") + span).cast(money.TOTAL).alias("high_limit"),
    )
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    outside = (F.col("price") < F.col("low_limit")) | (F.col("price") > F.col("high_limit"))
    return rows.join(limits, same).where(outside).select(*rows.columns, "low_limit", "high_limit")


def line_errors(values: np.ndarray) -> np.ndarray:
    """Squared error of the least-squares line through ``values[i:j]``, for all ``i < j``."""
    n = len(values)
    out = np.full((n + 1, n + 1), np.inf)
    for i in range(n):
        for j in range(i + 1, n + 1):
            x, y = np.arange(j - i) - (j - i - 1) / 2, values[i:j] - values[i:j].mean()
            out[i, j] = max(y @ y - ((x @ y) ** 2 / (x @ x) if j - i > 1 else 0), 0)
    return out


def cut_series(values: np.ndarray, least: int = 6, penalty: float = 0.05) -> list[int]:
    """Starts of the segments, each with its own line, that describe ``values`` at the least cost.

    The cost is the squared error plus, for each break, the share ``penalty`` of
    the squared deviation from the mean. Costs within a billionth of that
    deviation tie; then fewer breaks win, then the earliest first difference.
    """
    n, spread = len(values), float(((values - values.mean()) ** 2).sum())
    if not spread or n < 2 * least:
        return [0]
    errors, most = line_errors(values), n // least
    # rest[k][i]: least error of values[i:] in k segments
    rest = np.full((most + 1, n + 1), np.inf)
    rest[0, n] = 0
    for k in range(1, most + 1):
        for i in range(n - least + 1):
            rest[k, i] = min(errors[i, j] + rest[k - 1, j] for j in range(i + least, n + 1))
    costs = [rest[k, 0] + (k - 1) * penalty * spread for k in range(1, most + 1)]
    limit = min(costs) + 1e-9 * spread
    left = next(k for k, cost in enumerate(costs, 1) if cost <= limit)
    starts, spent = [0], (left - 1) * penalty * spread
    while left > 1:
        i, left = starts[-1], left - 1
        cut = next(j for j in range(i + least, n) if spent + errors[i, j] + rest[left, j] <= limit)
        spent += errors[i, cut]
        starts.append(cut)
    return starts


def slope_cents(cents: list[int]) -> int:
    """Slope of the least-squares line through whole ``cents``, rounded half away from zero."""
    n = len(cents)
    total = n * sum(i * c for i, c in enumerate(cents)) - sum(range(n)) * sum(cents)
    over = n * sum(i * i for i in range(n)) - sum(range(n)) ** 2
    return (2 * abs(total) + over) // (2 * over) * (1 if total >= 0 else -1)


def trend_breaks(term_months: DataFrame, users: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Segments of steady trend in the monthly revenue of each country and plan.

    ``term_months`` are staged terms by month, ``users`` hold canonical
    countries. Revenue is summed per customer first, then per country; one short
    series per country and plan is left to be cut.
    """
    rows = term_months.where("customer_id is not null")
    amounts = rows.groupBy("customer_id", "plan_name", "month_idx").agg(F.sum("mrr").alias("mrr"))
    people = users.groupBy(F.col("user_id").alias("customer_id")).agg(F.min("country").alias("country"))
    monthly = amounts.join(people, "customer_id", "left").groupBy("country", "plan_name", "month_idx").agg(
        (F.coalesce(F.sum("mrr"), F.lit(0)) * 100).cast("long").alias("cents")
    )
    series = monthly.groupBy("country", "plan_name").agg(F.collect_list(F.struct("month_idx", "cents")).alias("months"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for country, plan, months in batch.itertuples(index=False):
                cents = [0] * calendar.n_months
                for m in months:
                    cents[m["month_idx"] - calendar.first_index] = int(m["cents"])
                starts = cut_series(np.array(cents, dtype=float))
                for i, j in zip(starts, [*starts[1:], len(cents)], strict=True):
                    first, last = (format_month(calendar.first_index + k) for k in (i, j - 1))
                    found.append((country, plan, first, last, slope_cents(cents[i:j])))
            yield pd.DataFrame(found, columns=["country", "plan_name", "first_month", "last_month", "cents"])

    segments = series.mapInPandas(cut, "country string, plan_name string, first_month string, last_month string, cents long")
    change = (F.col("cents").cast("decimal(20,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(money.TOTAL)
    return segments.select("country", "plan_name", "first_month", "last_month", change.alias("monthly_change"))


def column_dependencies(rows: DataFrame, columns: list[str], tolerance: float = 0.01) -> DataFrame:
    """Minimal sets of ``columns`` that fix another one in all but a share ``tolerance`` of the rows.

    ``exceptions`` is the least number of rows to remove for the rule to hold
    without exception; nulls count as equal. With more columns in a set, fewer
    rows break its rule. So a set that fails rules out all its parts, and one
    that holds settles all sets around it. The largest and the smallest sets
    still open are tried in turn, those of one turn in one job.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(*[F.col(c).cast("string").alias(c) for c in columns]).agg(F.count("*").alias("n")).persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    sets = [frozenset(own) for size in range(1, len(columns)) for own in combinations(columns, size)]
    unsettled = {(own, other) for other in columns for own in sets if other not in own} if total else set()
    holding: dict[tuple[frozenset, str], int] = {}
    pick = max
    while unsettled:
        sizes = {other: pick(len(own) for own, o in unsettled if o == other) for _, other in unsettled}
        tried = sorted((sorted(own), other) for own, other in unsettled if len(own) == sizes[other])
        for (names, other), exceptions in zip(tried, _exceptions(counts, tried), strict=True):
            own = frozenset(names)
            if exceptions <= tolerance * total:
                holding[own, other] = exceptions
                unsettled -= {(s, o) for s, o in unsettled if o == other and s >= own}
            else:
                unsettled -= {(s, o) for s, o in unsettled if o == other and s <= own}
        pick = min if pick is max else max
    counts.unpersist()
    found = [
        (",".join(sorted(own)), other, exceptions)
        for (own, other), exceptions in holding.items()
        if not any(o == other and s < own for s, o in holding)
    ]
    return spark.createDataFrame(found, "determinant string, dependent string, exceptions long")


def _exceptions(counts: DataFrame, rules: list[tuple[list[str], str]]) -> list[int]:
    """Rows that break each rule, a set of columns and the one it should fix."""
    sides = [
        F.struct(F.lit(i).alias("rule"), F.array(*own).alias("own"), F.col(other).alias("other"))
        for i, (own, other) in enumerate(rules)
    ]
    pairs = counts.select("n", F.inline(F.array(*sides)))
    # With all other columns in the set, each row of counts is a pair of its own.
    if any(len(own) + 2 < len(counts.columns) for own, _ in rules):
        pairs = pairs.groupBy("rule", "own", "other").agg(F.sum("n").alias("n"))
    groups = pairs.groupBy("rule", "own").agg((F.sum("n") - F.max("n")).alias("exceptions"))
    # One row per rule.
    return [r[1] for r in groups.groupBy("rule").agg(F.sum("exceptions")).orderBy("rule").collect()]
