"""Reports over record versions: restated revenue and the forecast."""

from __future__ import annotations

import duckdb
import pytest

from revspan import expected_sql, queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restatement_matches_the_state_at_close(spark, data_root, folder):
    con = duckdb.connect()
    for t in ("subscriptions", "billing_orders"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
    found = {r["calendar_month"]: r for r in queries.mrr_restatement(spark, f"{data_root}/{folder}").collect()}
    assert len(found) == 42
    for month, closed in [("2023-06", "2023-07-01"), ("2024-12", "2025-01-01"), ("2026-05", "2026-06-01")]:
        known = dict(con.execute(expected_sql.known_revenue(closed)).fetchall())
        assert found[month]["mrr_at_close"] == known[month]
    now = dict(con.execute(expected_sql.known_revenue("9999-01-01")).fetchall())
    assert {m: r["mrr_now"] for m, r in found.items()} == now
    assert all(r["restated_mrr"] == r["mrr_now"] - r["mrr_at_close"] for r in found.values())


def test_forecast_is_near_what_came(spark, data_root):
    rows = queries.mrr_forecast(spark, f"{data_root}/sf0.01").collect()
    assert [r["calendar_month"] for r in sorted(rows)] == [f"2026-0{m}" for m in range(1, 7)]
    for r in rows:
        assert abs(r["forecast_mrr"] / float(r["actual_mrr"]) - 1) < 0.2, rows
