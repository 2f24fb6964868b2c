"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from revspan.sources.schemas import BILLING_ORDERS, SUBSCRIPTIONS


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return str(v)
    return v


def rows(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], collections.Counter]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def subscriptions(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Subscription rows: (id, customer, plan, licences, start, end[, updated_at])."""
    full = [r if len(r) == 7 else (*r, datetime.datetime(2024, 1, 1)) for r in data]
    return spark.createDataFrame(full, SUBSCRIPTIONS)


def orders(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Order rows: (order_id, subscription_id, order_date, gross, metadata[, loaded_at])."""
    full = []
    for r in data:
        order_id, sub, day, gross, meta, *rest = r
        loaded = rest[0] if rest else datetime.datetime(2024, 1, 1)
        amount = None if gross is None else Decimal(str(gross)).quantize(Decimal("0.01"))
        full.append((order_id, sub, day, amount, meta, loaded))
    return spark.createDataFrame(full, BILLING_ORDERS)


def meta(rate=1.0, tax=None, currency="EUR") -> str:
    parts = [f'"currency": "{currency}"', f'"exchange_rate": {rate}']
    if tax is not None:
        parts.append(f'"tax_percentage": {tax}')
    return "{" + ", ".join(parts) + "}"
