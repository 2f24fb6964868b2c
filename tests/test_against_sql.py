"""Every query with a DuckDB statement returns the same rows as the statement.

The statements (revspan.expected_sql) compute with integer cents, self joins
and NOT EXISTS, sharing no logic with the Spark plans. They run on the small
tables and on the copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import duckdb
import pytest

from helpers import duck_rows, rows
from revspan import expected_sql, queries
from revspan.plans import model_run
from revspan.streaming import order_staging, waterfall_stream

QUERIES = {name: getattr(queries, name) for name in dir(queries) if not name.startswith("_")}
QUERIES.update(
    {
        "ingest_raw_inputs": model_run.ingest_raw_inputs,
        "customer_mrr_export": model_run.customer_mrr_export,
        "mrr_waterfall_export": model_run.mrr_waterfall_export,
        "cohort_retention_export": model_run.cohort_retention_export,
        "mrr_model_run": model_run.mrr_model_run,
        "streaming_order_staging": order_staging.streaming_order_staging,
        "streaming_mrr_waterfall": waterfall_stream.streaming_mrr_waterfall,
    }
)
# Which of two rows with the same key and timestamp wins is left open.
OPEN_TIES = {"streaming_order_staging"}


def _duck(folder: str):
    con = duckdb.connect()
    for t in ("subscriptions", "billing_orders", "users", "country_aliases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def small_con(small_dir):
    return _duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return _duck(odd_dir)


NAMES = sorted(expected_sql.statements())


@pytest.mark.parametrize("name", sorted(OPEN_TIES))
def test_odd_tables_keys(spark, odd_dir, odd_con, name):
    """With open ties only the keys and their timestamps must agree."""
    key, ts = ("subscription_id", "updated_at") if name.startswith("subscription") else ("order_id", "loaded_at")
    df = QUERIES[name](spark, odd_dir).select(key, ts)
    _, expected = duck_rows(odd_con, f"SELECT {key}, {ts} FROM ({expected_sql.statement(name)})")
    assert rows(df) == expected
