"""Declared schemas of the raw inputs; no type is ever guessed from data."""

from __future__ import annotations

from pyspark.sql import types as T

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("number_of_licenses", T.IntegerType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

BILLING_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("gross_amount", T.DecimalType(15, 2)),
        T.StructField("checkout_metadata", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

COUNTRY_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Input name -> declared schema.
INPUTS = {
    "subscriptions": SUBSCRIPTIONS,
    "billing_orders": BILLING_ORDERS,
    "users": USERS,
    "country_aliases": COUNTRY_ALIASES,
}
