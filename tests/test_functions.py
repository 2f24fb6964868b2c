"""Column functions: dates, checkout metadata, money rounding, plan names."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from revspan.functions import metadata, money
from revspan.functions.dates import parse_date_text
from revspan.functions.months import label_index, month_index, month_label
from revspan.functions.text import canonical_plan

D = datetime.date


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-01", D(2024, 3, 1)),
        ("2024-03-01 23:10:00", D(2024, 3, 1)),
        ("2024-03-01 23:10", D(2024, 3, 1)),
        ("2024-03-01T00:30:00+02:00", D(2024, 2, 29)),
        ("2024-03-01T23:30:00-05:00", D(2024, 3, 2)),
        ("2024-03-01T20:00:00+05:30", D(2024, 3, 1)),
        ("2024-03-01T00:10:00Z", D(2024, 3, 1)),
        ("2024-12-31T22:00:00-02:00", D(2025, 1, 1)),
        ("n/a", None),
        ("TBD", None),
        ("", None),
        ("00/00/0000", None),
        ("31/12/2099", None),
        ("2023-02-30", None),
        ("2023-13-01", None),
        ("2024-03-01 24:00:00", None),
        (" 2024-03-01", None),
        ("2024-03-01 ", None),
        ("2024-3-1", None),
        ("2024-03-01\n", None),
        ("2024-03-01T10:00:00Z\n", None),
        (None, None),
    ],
)
def test_parse_date_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date_text("t").alias("d")).first().d == expected


def test_month_index_round_trip(spark):
    df = spark.createDataFrame([(D(2023, 1, 15),), (D(2026, 6, 30),), (D(1999, 12, 1),)], "d date")
    out = df.select(month_index("d").alias("i")).select(
        "i", month_label("i").alias("m"), label_index(month_label("i")).alias("j")
    )
    got = [(r.m, r.i == r.j) for r in out.collect()]
    assert got == [("2023-01", True), ("2026-06", True), ("1999-12", True)]


# Made-up checkout metadata texts, including deliberately broken JSON.
META_CASES = [
    ('{"currency": "EUR", "exchange_rate": 1.0, "tax_percentage": 0.19}', "EUR", "1.000000", "0.1900"),
    ('{"tax_percentage": "0.2", "currency": "usd", "exchange_rate": "1.08"}', "usd", "1.080000", "0.2000"),
    ('{"currency": "GBP", "exchange_rate": 0.85, "tax_percentage": "19.0%"}', "GBP", "0.850000", "0.0000"),
    ('{"currency": "GBP", "exchange_rate": null, "tax_percentage": null}', "GBP", None, "0.0000"),
    ('{"currency": "SEK",\n  "exchange_rate": 11.5}', "SEK", "11.500000", "0.0000"),
    ('{"Currency": "EUR", "Exchange_Rate": 1.0}', None, None, "0.0000"),
    ('{"currency": "EUR", "exchange_rate": 1.0', None, None, "0.0000"),
    ("{'currency': 'EUR'}", None, None, "0.0000"),
    ('[{"currency": "EUR"}]', None, None, "0.0000"),
    ('{"currency": "EUR", "exchange_rate": 0, "note": "paid \\"late\\""}', "EUR", "0E-6", "0.0000"),
    ('{"currency": "EUR", "exchange_rate": -1.2, "tax_percentage": true}', "EUR", "-1.200000", "0.0000"),
    ('{"currency": "EUR", "exchange_rate": "1.0\\n", "tax_percentage": " 0.19"}', "EUR", None, "0.0000"),
]


@pytest.mark.parametrize("text, cur, rate, tax", META_CASES)
def test_checkout_metadata(spark, text, cur, rate, tax):
    df = spark.createDataFrame([(text,)], "m string").withColumn("v", metadata.parsed("m"))
    r = df.select(
        metadata.currency(F.col("v")).alias("c"),
        metadata.exchange_rate(F.col("v")).alias("r"),
        metadata.tax_rate(F.col("v")).alias("t"),
    ).first()
    assert r.c == cur
    assert (None if r.r is None else Decimal(r.r)) == (None if rate is None else Decimal(rate))
    assert r.t == Decimal(tax)


@pytest.mark.parametrize(
    "gross, tax, rate, net_local, net_eur",
    [
        ("100.00", "0.19", "0.1", "84.03", "840.34"),
        ("142.80", "0.19", "1.0", "120.00", "120.00"),
        ("259.20", "0", "1.08", "259.20", "240.00"),
        ("367.20", "0.20", "0.85", "306.00", "360.00"),
        ("-100.00", "0.19", "0.1", "-84.03", "-840.34"),
        ("0.00", "0.19", "1.0", "0.00", "0.00"),
        ("100.00", "-1", "1.0", None, None),
        ("100.00", "0.19", "0", "84.03", None),
        ("100.00", "0.19", "-1", "84.03", None),
        (None, "0.19", "1.0", None, None),
        # Exact quotient 0.0349999999999999964...: a 15-digit quotient would say 0.04.
        ("34306.93", "0.0001", "980099.990001", "34303.50", "0.03"),
        ("-34306.93", "0.0001", "980099.990001", "-34303.50", "-0.03"),
        ("100.00", "-1.5", "1.0", "-200.00", "-200.00"),
    ],
)
def test_net_amounts(spark, gross, tax, rate, net_local, net_eur):
    df = spark.createDataFrame([(gross, tax, rate)], "g string, t string, r string").select(
        F.col("g").cast(money.AMOUNT).alias("g"),
        F.col("t").cast(money.TAX).alias("t"),
        F.col("r").cast(money.RATE).alias("r"),
    )
    r = df.select(money.net_of_tax("g", "t").alias("nl"), money.to_euro("g", "t", "r").alias("ne")).first()
    assert r.nl == (None if net_local is None else Decimal(net_local))
    assert r.ne == (None if net_eur is None else Decimal(net_eur))


def test_half_cent_ties_round_away_from_zero(spark):
    df = spark.createDataFrame([("12.06",), ("-12.06",), ("0.06",), ("120.00",)], "n string")
    got = [r.m for r in df.select(money.monthly(F.col("n").cast(money.MONEY)).alias("m")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.01"), Decimal("10.00")]


def test_percent(spark):
    df = spark.createDataFrame([("180.00", "320.00"), ("30", "40"), ("20", "10"), ("5", "0")], "a string, b string")
    got = [r.p for r in df.select(money.percent(F.col("a").cast("decimal(28,2)"), F.col("b").cast("decimal(28,2)")).alias("p")).collect()]
    assert got == [Decimal("56.3"), Decimal("75.0"), Decimal("200.0"), None]


@pytest.mark.parametrize(
    "raw, plan",
    [
        (" pro PLUS ", "Pro plus"),
        ("STARTER", "Starter"),
        (" ÉQUIPE", "Équipe"),
        ("équipe", "Équipe"),
        ("\tPro", "\tpro"),
        ("Pro ", "Pro "),
        ("   ", ""),
        (None, None),
    ],
)
def test_canonical_plan(spark, raw, plan):
    df = spark.createDataFrame([(raw,)], "p string")
    assert df.select(canonical_plan("p").alias("c")).first().c == plan
