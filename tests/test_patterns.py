"""Trend segments against all ways to cut a series; overlap estimates against exact sets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from helpers import rows
from revspan import queries
from revspan.operators import customers
from revspan.operators.patterns import column_dependencies, cut_series, slope_cents


def all_cuts(n: int, least: int) -> list[list[int]]:
    """Every list of segment starts, from the one without breaks on."""
    if n < least:
        return []
    cuts = [[0]]
    for first in range(least, n - least + 1):
        cuts += [[0, *(first + s for s in rest)] for rest in all_cuts(n - first, least)]
    return cuts


def slow_cut(values: np.ndarray, least: int, penalty: float) -> list[int]:
    spread = ((values - values.mean()) ** 2).sum()

    def cost(starts: list[int]) -> float:
        total = (len(starts) - 1) * penalty * spread
        for i, j in zip(starts, [*starts[1:], len(values)], strict=True):
            x = np.arange(i, j)
            total += ((values[i:j] - np.polyval(np.polyfit(x, values[i:j], 1), x)) ** 2).sum()
        return total

    costs = [(cost(c), c) for c in all_cuts(len(values), least)]
    limit = min(c for c, _ in costs) + 1e-9 * spread
    return min((c for v, c in costs if v <= limit), key=lambda c: (len(c), c))


def test_segments_are_the_cheapest():
    rng = np.random.default_rng(3)
    breaks = 0
    for i in range(60):
        parts = [rng.normal() * 50 + np.arange(6 + i % 3) * rng.normal() * 20 for _ in range(3)]
        values = np.round(np.concatenate(parts) + rng.normal(size=sum(map(len, parts))) * (i % 5))
        starts = cut_series(values, 4)
        assert starts == slow_cut(values, 4, 0.05)
        breaks += len(starts) - 1
    assert breaks > 60


def test_ties_and_constant_series():
    assert cut_series(np.zeros(42)) == [0]
    assert cut_series(np.arange(42.0)) == [0]
    step = np.array([0.0] * 12 + [10.0] * 12)
    assert cut_series(step) == slow_cut(step, 6, 0.05) == [0, 12]


def test_slope_rounds_half_away_from_zero():
    assert slope_cents([0, 1, 2]) == 1
    assert slope_cents([0, 0, 1]) == 1  # half a cent
    assert slope_cents([0, 0, -1]) == -1
    assert slope_cents([5, 5, 5]) == 0


def test_trends_cover_the_calendar(spark, odd_dir):
    found = queries.revenue_trend_breaks(spark, odd_dir).collect()
    series: dict[tuple, list] = {}
    for r in found:
        series.setdefault((r["country"], r["plan_name"]), []).append((r["first_month"], r["last_month"]))
    assert len(series) > 4
    for parts in series.values():
        parts.sort()
        assert parts[0][0] == "2023-01" and parts[-1][1] == "2026-06"


def test_overlap_is_near_the_exact_one(spark, small_dir):
    paying = queries.customer_timeline(spark, small_dir).where("mrr > 0").select("customer_id", "month_idx").collect()
    held: dict[str, set] = {}
    for customer, idx in paying:
        year, month = divmod(idx, 12)
        for period in (f"{year}-{month + 1:02d}", f"{year}-Q{month // 3 + 1}", str(year)):
            held.setdefault(period, set()).add(customer)
    found = queries.customer_overlap(spark, small_dir).collect()
    assert len(found) == 42 * 41 // 2 + 14 * 13 // 2 + 4 * 3 // 2
    for r in found:
        a, b = held[r["earlier_period"]], held[r["later_period"]]
        exact = (len(a | b), len(a & b), len(a - b), len(b - a))
        assert all(abs(x - y) <= 0.05 * exact[0] and y >= 0 for x, y in zip(exact, r[2:], strict=True))


def test_sketches_of_many_customers(spark, tmp_dir):
    rows = spark.range(300_000).select(
        F.col("id").cast("string").alias("customer_id"), (F.lit(24276) + F.col("id") % 3).cast("int").alias("month_idx"), F.lit(1).alias("mrr")
    )
    both = rows.union(rows.where("month_idx = 24277").withColumn("month_idx", F.lit(24276)))
    customers.store_month_sketches(both, tmp_dir + "/months")
    found = {(r[0], r[1]): r[2:] for r in customers.overlap(spark.read.parquet(tmp_dir + "/months")).collect()}
    for x, y in zip(found["2023-01", "2023-02"], (200_000, 100_000, 100_000, 0), strict=True):
        assert abs(x - y) <= 10_000


def test_dependencies_without_rows(spark):
    table = spark.createDataFrame([], "a long, b long")
    assert column_dependencies(table, ["a", "b"]).count() == 0
    one = spark.createDataFrame([(1, None), (1, None), (2, 5)], "a long, b long")
    assert rows(column_dependencies(one, ["a", "b"])) == {("a", "b", 0): 1, ("b", "a", 0): 1}


def test_dependencies_equal_a_full_search(spark, monkeypatch):
    """Every set is settled, though few are tried: a set that fails rules out its parts."""
    from collections import Counter
    from itertools import combinations

    from revspan.operators import patterns

    tried = []
    measure = patterns._exceptions
    monkeypatch.setattr(patterns, "_exceptions", lambda counts, rules: tried.extend(rules) or measure(counts, rules))
    rng, names = np.random.default_rng(3), "abcde"
    a, b, c = (rng.integers(0, 6, 400) for _ in range(3))
    data = np.stack([a, b, c, (a + b) % 6, rng.integers(0, 400, 400)], axis=1)
    data[:3, 3] = 9  # within the tolerance
    found = column_dependencies(spark.createDataFrame(data.tolist(), "a long, b long, c long, d long, e long"), list(names))

    def exceptions(own: tuple, other: int) -> int:
        groups: dict[tuple, Counter] = {}
        for r in data.tolist():
            groups.setdefault(tuple(r[i] for i in own), Counter())[r[other]] += 1
        return sum(g.total() - max(g.values()) for g in groups.values())

    wanted = {}
    for other in range(5):
        minimal: list[set] = []
        for own in (s for k in range(1, 5) for s in combinations([i for i in range(5) if i != other], k)):
            if not any(m <= set(own) for m in minimal) and exceptions(own, other) <= 4:
                minimal.append(set(own))
                wanted[",".join(names[i] for i in own), names[other], exceptions(own, other)] = 1
    assert wanted and rows(found) == wanted
    assert len(tried) < 5 * 15
