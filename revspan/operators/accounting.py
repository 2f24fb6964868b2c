"""Reports for the books: rates, deferred revenue, sales tax and causes of change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.functions import money
from revspan.functions.months import month_index, month_label
from revspan.operators import staging, timeline


def repair_rates(staged_orders: DataFrame) -> DataFrame:
    """Price orders without a usable exchange rate at the latest earlier rate of their currency.

    Adds ``rate_date``, the day of the rate that was taken; it is null for
    orders with a rate of their own. Of several rates of that day the one of the
    greatest order_id counts. Only the best rate of each currency and day is
    carried forward, so a currency that most orders share is no burden.
    """
    usable = F.coalesce(F.col("exchange_rate") > 0, F.lit(False))
    rows = staged_orders.withColumn("currency", F.upper("currency"))
    days = (
        rows.where("currency is not null and order_date is not null")
        .groupBy("currency", "order_date")
        .agg(F.max(F.when(usable, F.struct("order_id", "exchange_rate"))).alias("best"))
    )
    rate = F.when(F.col("best").isNotNull(), F.struct("best.exchange_rate", F.col("order_date").alias("rate_date")))
    so_far = Window.partitionBy("currency").orderBy("order_date")  # one row per day
    known = days.select("currency", "order_date", F.last(rate, ignorenulls=True).over(so_far).alias("known"))
    repaired = rows.join(known, ["currency", "order_date"], "left").select(
        *[c for c in rows.columns if c not in ("exchange_rate", "net_eur")],
        F.when(usable, F.col("exchange_rate")).otherwise(F.col("known.exchange_rate")).alias("exchange_rate"),
        F.when(~usable, F.col("known.rate_date")).alias("rate_date"),
    )
    return repaired.withColumn("net_eur", money.to_euro("gross_amount", "tax_rate", "exchange_rate"))


def _whole_cents(amount: str) -> Column:
    return (F.col(amount) * 100).cast("decimal(20,0)")


def _total_from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(30,0)") * F.lit("0.01").cast("decimal(3,2)")).cast(money.TOTAL)


def deferred_revenue(terms: DataFrame, orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Billed, earned and deferred revenue of each calendar month.

    ``terms`` and ``orders`` hold one row per id. An order is billed in the
    month of its date, else in the first month of its term, and earned in equal
    parts over the term's months, but never before it is billed. An order whose
    term covers no month is earned when billed.

    An order gives one row for each month at whose end part of it is deferred.
    What is earned in a month follows from the deferred amounts around it.
    """
    staged = staging.computed_once(staging.stage_order_columns(orders).select("subscription_id", "order_date", "net_eur"))
    pairs = staging.clean_terms(terms).join(staged, "subscription_id").where("net_eur is not null")
    first, last = F.col("first_month_idx"), F.col("last_month_idx")
    rows = pairs.select(
        _whole_cents("net_eur").alias("cents"),
        F.coalesce(month_index("order_date"), first).alias("billed"),
        first.alias("first"),
        F.when(last >= first, last).alias("last"),  # null if there is nothing to spread
    ).where("billed is not null")
    n = F.col("last") - F.col("first") + 1
    start = F.greatest(F.col("billed"), F.lit(calendar.first_index - 1))
    end = F.least(F.col("last") - 1, F.lit(calendar.last_index))
    months = F.when(F.col("last").isNotNull() & F.col("first").isNotNull() & (start <= end), F.sequence(start, end))
    open_months = rows.select("cents", "first", n.cast("decimal(8,0)").alias("n"), F.explode(months).alias("month_idx"))
    past = F.greatest(F.col("month_idx") - F.col("first") + 1, F.lit(0)).cast("decimal(8,0)")
    # cents * past / n, half away from zero
    earned = F.signum("cents").cast("decimal(1,0)") * F.call_function("div", 2 * F.abs("cents") * past + F.col("n"), 2 * F.col("n"))
    deferred = open_months.groupBy("month_idx").agg(F.sum(F.col("cents") - earned).alias("deferred"))
    billed = rows.groupBy(F.col("billed").alias("month_idx")).agg(F.sum("cents").alias("billed"))
    spark = terms.sparkSession
    # One row per calendar month, and the month before for what was deferred by then.
    spine = spark.range(calendar.first_index - 1, calendar.last_index + 1, numPartitions=1).select(F.col("id").cast("int").alias("month_idx"))
    both = spine.join(F.broadcast(deferred), "month_idx", "left").join(F.broadcast(billed), "month_idx", "left").fillna(0)
    before = F.lag("deferred").over(Window.orderBy("month_idx"))
    found = both.withColumn("earned", before + F.col("billed") - F.col("deferred")).where(F.col("month_idx") >= calendar.first_index)
    return found.select(
        month_label("month_idx").alias("calendar_month"),
        *[_total_from_cents(F.col(c)).alias(f"{c}_eur") for c in ("billed", "earned", "deferred")],
    )


def tax_return(terms: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders, net revenue and sales tax in euros per quarter, customer country and tax rate.

    ``terms`` and ``orders`` hold one row per id, ``users`` canonical countries.
    Amounts are summed per customer before countries are looked up, so a large
    account is a few rows by then.
    """
    columns = ["subscription_id", "order_date", "gross_amount", "exchange_rate", "tax_rate", "net_eur"]
    staged = staging.computed_once(staging.stage_order_columns(orders).select(*columns))
    quarter = F.concat(F.year("order_date"), F.lit("-Q"), F.quarter("order_date")).alias("quarter")
    gross = money.exact_cents(F.col("gross_amount"), F.when(F.col("exchange_rate") > 0, F.col("exchange_rate")))
    priced = staged.select("subscription_id", quarter, "tax_rate", "net_eur", F.when(F.col("net_eur").isNotNull(), gross).alias("gross_eur"))
    sums = [F.sum(c).alias(c) for c in ("orders", "unpriced_orders", "net_eur", "gross_eur")]
    per_customer = (
        priced.join(terms.select("subscription_id", "customer_id"), "subscription_id")
        .withColumns({"orders": F.lit(1), "unpriced_orders": F.col("net_eur").isNull().cast("int")})
        .groupBy("customer_id", "quarter", "tax_rate")
        .agg(*sums)
    )
    people = users.groupBy(F.col("user_id").alias("customer_id")).agg(F.min("country").alias("country"))
    found = per_customer.join(people, "customer_id", "left").groupBy("quarter", "country", "tax_rate").agg(*sums)
    net, gross = (F.coalesce(F.col(c), money.zero_total()).cast(money.TOTAL) for c in ("net_eur", "gross_eur"))
    return found.select(
        "quarter", "country", "tax_rate", "orders", "unpriced_orders", net.alias("net_eur"), (gross - net).cast(money.TOTAL).alias("tax_eur")
    )


FACTORS = ("seats", "price", "tax", "currency")


def shapley_effects(old: list[Column], new: list[Column]) -> list[Column]:
    """What the change of each of four factors adds to their product, whatever the order of the changes.

    A factor's effect is its change times the product of the others, averaged
    over all orders: the others are all old or all new in a quarter of them,
    and each other mixture has a twelfth.
    """
    out = []
    for i in range(4):
        others = [(old[j], new[j]) for j in range(4) if j != i]
        mixed = F.lit(0.0)
        for picks in range(8):
            product = F.lit(1 / 4 if picks in (0, 7) else 1 / 12)
            for k, pair in enumerate(others):
                product = product * pair[picks >> k & 1]
            mixed = mixed + product
        out.append((new[i] - old[i]) * mixed)
    return out


def revenue_drivers(terms: DataFrame, orders: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Monthly change of revenue of staying customers, by cause: seats, price, tax and exchange rates.

    ``terms`` and ``orders`` hold one row per id. A customer's revenue is the
    product of its seats, the gross price of a seat, the share left after tax
    and the euros per unit of local currency. Changes of customers for which a
    factor is unknown or not positive are ``other_mrr``.
    """
    columns = ["subscription_id", "gross_amount", "net_local", "net_eur"]
    staged = staging.computed_once(staging.stage_order_columns(orders).select(*columns))
    paid = staged.where("net_eur is not null").groupBy("subscription_id").agg(
        F.sum("gross_amount").alias("gross"), F.sum("net_local").alias("net"), F.sum(money.monthly("net_eur")).alias("mrr")
    )
    columns = ["customer_id", "number_of_licenses", "first_month_idx", "last_month_idx", "gross", "net", "mrr"]
    spans = staging.clean_terms(terms).where("customer_id is not null").join(paid, "subscription_id").select(*columns)
    sums = [F.sum(c).alias(c) for c in ("seats", "unknown", "gross", "net")]
    merged = (
        spans.withColumns({"seats": F.col("number_of_licenses"), "unknown": F.col("number_of_licenses").isNull().cast("int")})
        .groupBy("customer_id", "first_month_idx", "last_month_idx")
        .agg(money.total("mrr").alias("mrr"), *sums)
    )
    months = (
        timeline.expand_to_months(timeline.by_customer(merged), calendar)
        .groupBy("customer_id", "month_idx")
        .agg(money.total("mrr").alias("mrr"), *sums)
        .withColumn("seats", F.when(F.col("unknown") == 0, F.col("seats")))
        .where("mrr > 0")
    )
    now = F.struct("mrr", "seats", "gross", "net")
    by_month = Window.partitionBy("customer_id").orderBy("month_idx")  # at most one row per calendar month
    before = F.lag(F.struct("month_idx", now.alias("state"))).over(by_month)
    pairs = months.select("month_idx", now.alias("new"), before.alias("before")).where("before.month_idx = month_idx - 1")
    pairs = pairs.select("month_idx", "new", F.col("before.state").alias("old"))

    def factors(side: str) -> list[Column]:
        mrr, seats, gross, net = (F.col(f"{side}.{c}").cast("double") for c in ("mrr", "seats", "gross", "net"))
        return [seats, F.try_divide(gross, seats), F.try_divide(net, gross), F.try_divide(mrr, net)]

    known = F.lit(True)
    for side in ("old", "new"):
        for c in ("seats", "gross", "net"):
            known = known & F.coalesce(F.col(f"{side}.{c}") > 0, F.lit(False))
    change = F.col("new.mrr") - F.col("old.mrr")
    effects = shapley_effects(factors("old"), factors("new"))
    found = pairs.groupBy("month_idx").agg(
        *[
            F.coalesce(F.round(F.sum(F.when(known, effect)), 2), F.lit(0.0)).cast(money.TOTAL).alias(f"{name}_mrr")
            for name, effect in zip(FACTORS, effects, strict=True)
        ],
        F.coalesce(money.total(F.when(~known, change)), money.zero_total()).alias("other_mrr"),
        money.total(change).alias("change_mrr"),
    )
    return found.select(month_label("month_idx").alias("calendar_month"), *[f"{n}_mrr" for n in FACTORS], "other_mrr", "change_mrr")
