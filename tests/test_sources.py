"""Inputs: declared schemas, all-or-nothing loads, CSV round trips."""

from __future__ import annotations

import datetime
import os
import shutil

import pytest

from helpers import rows
from revspan.sources import sinks
from revspan.sources.readers import InputError, ingest, read_table
from revspan.sources.schemas import BILLING_ORDERS, SUBSCRIPTIONS


def test_ingest_is_all_or_nothing(spark, small_dir, tmp_dir):
    partial = os.path.join(tmp_dir, "partial")
    os.makedirs(partial)
    for name in ("subscriptions", "billing_orders"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), partial)
    frames = ingest(spark, small_dir)
    before = spark.table("subscriptions").count()
    with pytest.raises(InputError):
        ingest(spark, partial)  # users is missing
    assert spark.table("subscriptions").count() == before == frames["subscriptions"].count()


def test_declared_schema_is_enforced(spark, small_dir):
    with pytest.raises(InputError):
        read_table(spark, os.path.join(small_dir, "users.parquet"), BILLING_ORDERS, "billing_orders")


def test_csv_round_trip(spark, small_dir, tmp_dir):
    # Made-up metadata with quotes, commas, a line break and padding.
    extra = spark.createDataFrame(
        [(1, 2, " 2024-01-01", None, '{"note": "a, \\"b\\"\\nc", "currency": "EUR"}\r\n', None)],
        BILLING_ORDERS,
    )
    src = read_table(spark, os.path.join(small_dir, "billing_orders.parquet"), BILLING_ORDERS).unionByName(extra)
    path = os.path.join(tmp_dir, "orders_csv")
    sinks.write_csv(src, path)
    back = read_table(spark, path, BILLING_ORDERS, "billing_orders", fmt="csv")
    assert rows(back) == rows(src)


def test_run_stops_before_writing_when_an_input_is_missing(spark, small_dir, tmp_dir):
    from revspan.plans.model_run import run_model

    partial = os.path.join(tmp_dir, "partial_run")
    os.makedirs(partial)
    for name in ("subscriptions", "billing_orders"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), partial)
    out = os.path.join(tmp_dir, "reports")
    with pytest.raises(InputError):
        run_model(spark, partial, out)  # users is missing
    assert not os.path.exists(out)


def test_csv_keeps_every_value_and_finds_columns_by_name(spark, tmp_dir):
    moment = datetime.datetime(2024, 1, 1, 2, 3, 4, 567891)
    # Made-up records with padding, quotes, line breaks, empty text and nulls.
    data = [
        (1, "", " padded ", None, "\t2024", 'a "quoted", \r\n part\r', moment),
        (None, None, "naïve 你好", 3, "\\N", "null", None),
        (2, '"', ",", 0, "\\", "\n", moment.replace(microsecond=0)),
    ]
    src = spark.createDataFrame(data, SUBSCRIPTIONS)
    swapped = os.path.join(tmp_dir, "swapped")
    sinks.write_csv(src.select(*reversed(src.columns)), swapped)
    assert rows(read_table(spark, swapped, SUBSCRIPTIONS, fmt="csv")) == rows(src)
    lacking = os.path.join(tmp_dir, "lacking")
    sinks.write_csv(src.drop("end_date"), lacking)
    with pytest.raises(InputError, match="end_date"):
        read_table(spark, lacking, SUBSCRIPTIONS, fmt="csv")
