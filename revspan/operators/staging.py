"""Staging: clean orders and subscription terms and attach revenue to terms.

Orders are matched to subscriptions, their checkout metadata is unpacked, tax
is removed and amounts are converted to euros. Subscription terms get a
canonical plan name, a licence floor, parsed dates, the window of months they
bill (start month included, end month excluded) and a monthly amount of
``net_eur / 12`` per order.

Internally the month window is carried as month indexes ``first_month_idx``
and ``last_month_idx``; :func:`present_terms` gives the reported text form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.functions import metadata, money
from revspan.functions.dates import parse_date_text
from revspan.functions.months import month_index, month_label
from revspan.functions.text import canonical_plan


def checkout_fields(orders: DataFrame) -> DataFrame:
    """Add ``currency``, ``exchange_rate`` and ``tax_rate`` from the metadata JSON.

    Invalid metadata gives NULL currency and rate and a tax rate of 0. The
    flags ``metadata_valid`` and ``tax_given`` (a usable tax value was present)
    serve the quality checks; column pruning drops them when unused.
    """
    parsed = orders.withColumn("_meta", metadata.parsed("checkout_metadata"))
    v = F.col("_meta")
    return parsed.withColumns(
        {
            "metadata_valid": metadata.is_valid(v),
            "currency": metadata.currency(v),
            "exchange_rate": metadata.exchange_rate(v),
            "tax_rate": metadata.tax_rate(v),
            "tax_given": metadata.tax_value(v).isNotNull(),
        }
    ).drop("_meta")


def net_of_tax(orders: DataFrame) -> DataFrame:
    """Add ``net_local = gross_amount / (1 + tax_rate)`` in local currency."""
    return orders.withColumn("net_local", money.net_of_tax("gross_amount", "tax_rate"))


def convert_currency(orders: DataFrame) -> DataFrame:
    """Add ``net_eur``, from the unrounded net, NULL unless the rate is positive."""
    return orders.withColumn(
        "net_eur", money.to_euro("gross_amount", "tax_rate", "exchange_rate")
    )


def drop_orphan_orders(orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Orders whose subscription exists (semi join: no row is multiplied)."""
    keys = subscriptions.select("subscription_id")
    return orders.join(keys, "subscription_id", "left_semi").select(*orders.columns)


def stage_order_columns(orders: DataFrame) -> DataFrame:
    """Unpack, net and convert orders without matching them (all rows kept)."""
    o = convert_currency(net_of_tax(checkout_fields(orders)))
    return o.withColumn("order_date", parse_date_text("order_date"))


def computed_once(rows: DataFrame) -> DataFrame:
    """The same rows, with every column computed at this point.

    Spark moves a later filter below the columns it names and computes them once
    more for each mention, which parses every metadata text several times. It
    does not move one below a generator.
    """
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))


STAGED_ORDER_COLUMNS = [
    "order_id",
    "subscription_id",
    "order_date",
    "gross_amount",
    "currency",
    "exchange_rate",
    "tax_rate",
    "net_local",
    "net_eur",
]


def stage_orders(orders: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Matched orders, net of tax and in euros (the staged orders relation)."""
    matched = drop_orphan_orders(orders, subscriptions)
    return stage_order_columns(matched).select(*STAGED_ORDER_COLUMNS)


def normalise_dates(subscriptions: DataFrame) -> DataFrame:
    """Replace the raw ``start_date`` and ``end_date`` texts by dates."""
    return subscriptions.withColumns(
        {"start_date": parse_date_text("start_date"), "end_date": parse_date_text("end_date")}
    )


def normalise_plan(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.withColumn("plan_name", canonical_plan("plan_name"))


def floor_licences(subscriptions: DataFrame, floor: int = 1) -> DataFrame:
    """Raise licence counts below ``floor`` to ``floor``; NULL stays NULL."""
    n = F.col("number_of_licenses")
    return subscriptions.withColumn(
        "number_of_licenses", F.when(n < floor, F.lit(floor)).otherwise(n).cast("int")
    )


def active_window(subscriptions: DataFrame) -> DataFrame:
    """Add the first and last billed month index of each term.

    The start month is billed, the end month is not: the last billed month is
    the one before the end month. No proration and no cap on length; a window
    may be empty (last before first). Expects dates from :func:`normalise_dates`.
    """
    return subscriptions.withColumns(
        {
            "first_month_idx": month_index("start_date"),
            "last_month_idx": month_index("end_date") - 1,
        }
    )


def clean_terms(subscriptions: DataFrame, licence_floor: int = 1) -> DataFrame:
    """Canonical plan, floored licences, parsed dates and the billed window."""
    s = floor_licences(normalise_plan(subscriptions), licence_floor)
    return active_window(normalise_dates(s))


def attach_revenue(terms: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """One row per pair of a term row and a staged order of the same subscription.

    Inner equi-join on ``subscription_id``: terms without an order drop out,
    a term with two orders appears twice, repeats on either side multiply.
    """
    orders = staged_orders.select("subscription_id", "order_id", "net_eur")
    return terms.join(orders, "subscription_id", "inner")


def stage_subscriptions(
    subscriptions: DataFrame, orders: DataFrame, licence_floor: int = 1
) -> DataFrame:
    """Cleaned terms, one row per (term row, order), with monthly revenue ``mrr``.

    The inner join with the orders already drops orphan orders, so orders are
    not semi-joined first: one shuffle per side instead of two.
    """
    staged = stage_order_columns(orders)
    joined = attach_revenue(clean_terms(subscriptions, licence_floor), staged)
    return joined.withColumn("mrr", money.monthly("net_eur"))


TERM_COLUMNS = [
    "subscription_id",
    "customer_id",
    "plan_name",
    "number_of_licenses",
    "start_date",
    "end_date",
    "first_mrr_month",
    "last_mrr_month",
    "mrr",
]


def present_terms(staged_terms: DataFrame) -> DataFrame:
    """Reported form of staged terms: month windows as ``yyyy-MM`` text."""
    return staged_terms.withColumns(
        {
            "first_mrr_month": month_label("first_month_idx"),
            "last_mrr_month": month_label("last_month_idx"),
        }
    ).select(*TERM_COLUMNS)
