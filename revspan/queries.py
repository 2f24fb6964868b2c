"""Named queries over a folder of raw inputs.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``subscriptions``, ``billing_orders``, ``users``, ``country_aliases`` as
``<name>.parquet``) and returns a lazy ``DataFrame`` in its reported form:
months as ``yyyy-MM`` text, money as ``decimal(28,2)`` totals. The reporting
calendar is 2023-01 to 2026-06 unless a :class:`~revspan.Calendar` is given.

The functions only compose operators from :mod:`revspan.operators`; they are
the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR, parse_month
from revspan.functions import money
from revspan.functions.months import month_label
from revspan.functions.text import canonical_plan
from revspan.operators import (
    accounting,
    accounts,
    churn,
    cohorts,
    customers,
    movements,
    patterns,
    reports,
    staging,
    timeline,
    versions,
)
from revspan.plans.model_run import relation_counts, store_timeline
from revspan.sources.readers import RawInputs, input_path, read_table
from revspan.sources import sinks
from revspan.sources.schemas import INPUTS


def _load(spark: SparkSession, data_dir: str, *names: str) -> RawInputs:
    return RawInputs.load(spark, data_dir, names or ("subscriptions", "billing_orders"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, input_path(data_dir, name), INPUTS[name], name)


def staged_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal staged terms (month windows as indexes)."""
    raw = _load(spark, data_dir)
    return staging.stage_subscriptions(raw.subscriptions, raw.billing_orders)


def customer_timeline(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR, with_plans: bool = False
) -> DataFrame:
    """Internal customer-month timeline (``customer_id, month_idx, mrr[, plans]``)."""
    return timeline.customer_mrr(staged_terms(spark, data_dir), calendar, with_plans)


def _movements(spark, data_dir, calendar=DEFAULT_CALENDAR) -> DataFrame:
    terms = timeline.merged_terms(staged_terms(spark, data_dir), calendar=calendar)
    return movements.movements_from_term_months(timeline.expand_to_months(terms, calendar), calendar)


def _waterfall_totals(spark, data_dir, calendar=DEFAULT_CALENDAR) -> DataFrame:
    return movements.waterfall(_movements(spark, data_dir, calendar))


def _retained(spark, data_dir, calendar=DEFAULT_CALENDAR) -> DataFrame:
    return cohorts.cohort_retention(customer_timeline(spark, data_dir, calendar))


def _present_movements(df: DataFrame) -> DataFrame:
    cols = [c for c in movements.MOVEMENT_COLUMNS if c not in ("customer_id", "month_idx")]
    return df.select("customer_id", month_label("month_idx").alias("calendar_month"), *cols)


# ---------------------------------------------------------------- staging


def checkout_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency, exchange rate and tax rate unpacked from each order's metadata."""
    o = staging.checkout_fields(_table(spark, data_dir, "billing_orders"))
    return o.select("order_id", "currency", "exchange_rate", "tax_rate")


def net_of_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's gross amount with tax removed, in local currency."""
    o = staging.net_of_tax(staging.checkout_fields(_table(spark, data_dir, "billing_orders")))
    return o.select(
        "order_id", F.col("gross_amount").cast(money.MONEY).alias("gross_amount"), "tax_rate", "net_local"
    )


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's net amount converted to euros."""
    o = staging.convert_currency(staging.checkout_fields(_table(spark, data_dir, "billing_orders")))
    return o.select("order_id", "exchange_rate", "net_eur")


def normalise_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw start and end texts of each subscription row reduced to dates."""
    s = staging.normalise_dates(_table(spark, data_dir, "subscriptions"))
    return s.select("subscription_id", "start_date", "end_date")


def normalise_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw plan spelling with its canonical form and row count."""
    s = _table(spark, data_dir, "subscriptions").where(F.col("plan_name").isNotNull())
    counts = s.groupBy("plan_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("plan_name", canonical_plan("plan_name").alias("plan"), "n_rows")


def floor_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence counts below one raised to one; unknown counts stay unknown."""
    s = staging.floor_licences(_table(spark, data_dir, "subscriptions"))
    return s.select("subscription_id", "number_of_licenses")


def active_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last billed month of each subscription row."""
    s = staging.active_window(staging.normalise_dates(_table(spark, data_dir, "subscriptions")))
    return s.select(
        "subscription_id",
        month_label("first_month_idx").alias("first_mrr_month"),
        month_label("last_month_idx").alias("last_mrr_month"),
    )


def drop_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose subscription exists, unchanged."""
    raw = _load(spark, data_dir)
    return staging.drop_orphan_orders(raw.billing_orders, raw.subscriptions)


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched orders, unpacked, net of tax and in euros."""
    raw = _load(spark, data_dir)
    return staging.stage_orders(raw.billing_orders, raw.subscriptions)


def monthly_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged order's euro amount spread over twelve months."""
    o = stage_orders(spark, data_dir)
    return o.select("order_id", "subscription_id", "net_eur", money.monthly("net_eur").alias("mrr"))


def attach_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscription row paired with each of its staged orders."""
    raw = _load(spark, data_dir)
    staged = staging.stage_order_columns(raw.billing_orders)
    pairs = staging.attach_revenue(raw.subscriptions, staged)
    return pairs.select("subscription_id", "order_id", "customer_id", "net_eur")


def stage_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned terms with their billed month window and monthly revenue."""
    return staging.present_terms(staged_terms(spark, data_dir))


# ---------------------------------------------------------------- timeline


def dynamic_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month from the data's first billed month to its last."""
    return timeline.dynamic_spine(staged_terms(spark, data_dir))


def expand_to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged term fanned out over the calendar months it covers."""
    rows = timeline.expand_to_months(staged_terms(spark, data_dir))
    return rows.select(
        "subscription_id",
        "customer_id",
        "plan_name",
        "mrr",
        month_label("month_idx").alias("calendar_month"),
    )


def customer_month_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's revenue per calendar month over overlapping terms."""
    t = customer_timeline(spark, data_dir)
    return t.select("customer_id", month_label("month_idx").alias("calendar_month"), "mrr")


def customer_month_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plans each customer held in each calendar month."""
    t = customer_timeline(spark, data_dir, with_plans=True)
    return t.select("customer_id", month_label("month_idx").alias("calendar_month"), "plans")


def customer_mrr(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """The customer-month revenue timeline with the plans held."""
    return timeline.present_timeline(customer_timeline(spark, data_dir, calendar, with_plans=True))


def customer_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of consecutive months of each customer's timeline."""
    return timeline.customer_spells(customer_timeline(spark, data_dir))


# ---------------------------------------------------------------- movements


def previous_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer-month with the customer's revenue in the month before."""
    t = movements.previous_month(customer_timeline(spark, data_dir))
    return t.select(
        "customer_id", month_label("month_idx").alias("calendar_month"), "mrr_start", "mrr_end"
    )


def churn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A churn row in the month after each run of a customer's timeline ends."""
    c = movements.churn_rows(customer_timeline(spark, data_dir))
    return c.select(
        "customer_id", month_label("month_idx").alias("calendar_month"), "mrr_start", "lost_mrr"
    )


def classify_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer-month's change split into new, expansion, contraction, lost."""
    return _present_movements(movements.classify_movements(customer_timeline(spark, data_dir)))


def customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified customer-months plus churn months."""
    return _present_movements(_movements(spark, data_dir))


def dedupe_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement rows collapsed to one per customer and month."""
    return _present_movements(movements.dedupe_movements(_movements(spark, data_dir)))


def drop_idle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement rows with revenue at the start or the end of the month."""
    return _present_movements(movements.drop_idle_rows(_movements(spark, data_dir)))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, movement and closing revenue totals per month."""
    kept = movements.drop_idle_rows(_movements(spark, data_dir))
    t = movements.monthly_totals(kept, with_customers=False)
    cols = [c for c in movements.WATERFALL_COLUMNS if c != "active_customers"]
    return t.withColumn("calendar_month", month_label("month_idx")).select(*cols)


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with revenue at the start or the end of each month."""
    kept = movements.drop_idle_rows(_movements(spark, data_dir))
    return kept.groupBy("month_idx").agg(F.count(F.lit(1)).alias("active_customers")).select(
        month_label("month_idx").alias("calendar_month"), "active_customers"
    )


def mrr_waterfall(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """The monthly revenue waterfall."""
    return movements.present_waterfall(_waterfall_totals(spark, data_dir, calendar))


def order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waterfall in month order, as the report is read."""
    return mrr_waterfall(spark, data_dir).orderBy("calendar_month")


def zero_filled_waterfall(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """The waterfall with one row for every calendar month."""
    totals = _waterfall_totals(spark, data_dir, calendar)
    filled = movements.zero_filled(totals, calendar.months(spark))
    return movements.present_waterfall(filled)


def paying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers actually paying in each month."""
    return movements.paying_customers(customer_timeline(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate active customers per month (HyperLogLog++)."""
    return movements.approx_active_customers(_movements(spark, data_dir))


def reactivation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """New revenue per month split into first-time and returning customers."""
    return movements.reactivation_split(customer_timeline(spark, data_dir))


# ---------------------------------------------------------------- cohorts


def assign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paying customer's cohort month."""
    c = cohorts.assign_cohorts(customer_timeline(spark, data_dir))
    return c.select("customer_id", month_label("cohort_idx").alias("cohort_month"))


def cohort_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort customer paired with every month from its cohort month on."""
    c = cohorts.cohort_calendar(cohorts.assign_cohorts(customer_timeline(spark, data_dir)))
    return c.select(
        "customer_id",
        month_label("cohort_idx").alias("cohort_month"),
        month_label("month_idx").alias("calendar_month"),
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-calendar pairs in which the customer has a timeline row."""
    r = cohorts.cohort_rows(customer_timeline(spark, data_dir))
    return r.select(
        "customer_id",
        month_label("cohort_idx").alias("cohort_month"),
        month_label("month_idx").alias("calendar_month"),
        "mrr",
    )


def cohort_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort customer-month with its age in months."""
    r = cohorts.cohort_rows(customer_timeline(spark, data_dir))
    return r.select(
        "customer_id",
        month_label("cohort_idx").alias("cohort_month"),
        month_label("month_idx").alias("calendar_month"),
        "month_number",
        "mrr",
    )


def _cells(spark, data_dir) -> DataFrame:
    return cohorts.cohort_cells(cohorts.cohort_rows(customer_timeline(spark, data_dir)))


def cohort_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and month-0 revenue of each cohort."""
    b = cohorts.cohort_baseline(_cells(spark, data_dir))
    return b.select(month_label("cohort_idx").alias("cohort_month"), "cohort_mrr_month0", "cohort_size")


def cohort_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue retained per cohort and age."""
    c = _cells(spark, data_dir)
    return c.select(
        month_label("cohort_idx").alias("cohort_month"), "month_number", "retained_customers", "retained_mrr"
    )


def attach_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort cell with its cohort's size and month-0 revenue."""
    c = cohorts.attach_baseline(_cells(spark, data_dir))
    return c.select(
        month_label("cohort_idx").alias("cohort_month"), "month_number", "cohort_mrr_month0", "cohort_size"
    )


def retention_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue retention percentage of each cohort cell."""
    r = _retained(spark, data_dir)
    return r.select(month_label("cohort_idx").alias("cohort_month"), "month_number", "mrr_retention_pct")


def cohort_retention(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """The cohort retention table."""
    return cohorts.present_cells(_retained(spark, data_dir, calendar))


def dense_cohort_retention(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Cohort retention with every cohort-age cell present."""
    retained = _retained(spark, data_dir, calendar)
    return cohorts.present_cells(cohorts.dense_cohort_retention(retained, calendar))


def renewal_rate(spark: SparkSession, data_dir: str, age: int = 12) -> DataFrame:
    """Share of each cohort's customers still paying ``age`` months after joining."""
    return cohorts.renewal_rate(customer_timeline(spark, data_dir), age)


def missing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months between the first and last cohort in which nobody joined."""
    return cohorts.missing_cohorts(cohorts.assign_cohorts(customer_timeline(spark, data_dir)))


def retention_matrix(spark: SparkSession, data_dir: str, ages: range = range(12, 42)) -> DataFrame:
    """Cohort by age grid of retained revenue for a heat map."""
    return reports.retention_matrix(_retained(spark, data_dir), ages)


def retention_pct_matrix(spark: SparkSession, data_dir: str, ages: range = range(12, 42)) -> DataFrame:
    """Cohort by age grid of revenue retention percentages for a heat map."""
    return reports.retention_matrix(_retained(spark, data_dir), ages, "mrr_retention_pct")


def retention_summary(
    spark: SparkSession, data_dir: str, ages: tuple[int, ...] = (12, 24)
) -> DataFrame:
    """Spread of cohort retention at the first and second renewal."""
    return reports.retention_summary(_retained(spark, data_dir), ages)


def cohort_waterfall_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's closing revenue against the revenue of all cohorts in it."""
    t = customer_timeline(spark, data_dir)
    totals = movements.waterfall(movements.movements_from_term_months(t))
    return reports.cohort_waterfall_reconciliation(totals, cohorts.cohort_retention(t))


# ---------------------------------------------------------------- reports


def movement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready long series of the waterfall."""
    return reports.movement_series(mrr_waterfall(spark, data_dir))


def mrr_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline facts of the waterfall."""
    return reports.mrr_highlights(mrr_waterfall(spark, data_dir))


def normalise_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's country in its canonical spelling."""
    users = _table(spark, data_dir, "users")
    aliases = _table(spark, data_dir, "country_aliases")
    return reports.normalise_country(users, aliases).select("user_id", "country")


def country_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and paying customers by canonical country."""
    users = reports.normalise_country(
        _table(spark, data_dir, "users"), _table(spark, data_dir, "country_aliases")
    )
    return reports.country_mrr(customer_timeline(spark, data_dir), users)


def cohort_revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention split by the customers' canonical country."""
    users = reports.normalise_country(
        _table(spark, data_dir, "users"), _table(spark, data_dir, "country_aliases")
    )
    return reports.cohort_revenue_by_country(customer_timeline(spark, data_dir), users)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue moving between plans each month."""
    return reports.plan_transitions(customer_timeline(spark, data_dir, with_plans=True))


def mrr_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue as known when it closed against what is known now."""
    raw = _load(spark, data_dir)
    return versions.restatement(raw.subscriptions, raw.billing_orders)


def mrr_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that comes only from records delivered or exported more than once."""
    raw = _load(spark, data_dir)
    return versions.overstatement(raw.subscriptions, raw.billing_orders)


def renewal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue up for renewal per month, and how much renewed."""
    raw = _load(spark, data_dir)
    return versions.renewal_outcomes(raw.subscriptions, raw.billing_orders)


def mrr_forecast(spark: SparkSession, data_dir: str, first: str = "2026-01", months: int = 6) -> DataFrame:
    """Revenue forecast from what landed before the month ``first``, with what came."""
    raw = _load(spark, data_dir)
    return versions.forecast(raw.subscriptions, raw.billing_orders, parse_month(first), months)


def churn_scores(spark: SparkSession, data_dir: str, month: str = "2025-12", horizon: int = 6) -> DataFrame:
    """Each paying customer's risk of paying nothing some months later, to act before a renewal."""
    raw = _load(spark, data_dir)
    return churn.churn_scores(raw.subscriptions, raw.billing_orders, parse_month(month), horizon)


def plan_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and customers per canonical plan."""
    return reports.plan_mrr(timeline.expand_to_months(timeline.merged_terms(staged_terms(spark, data_dir), "plan_name")))


def net_revenue_retention(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Twelve-month net revenue retention per calendar month."""
    return reports.net_revenue_retention(customer_timeline(spark, data_dir), months)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net revenue of each customer, with its first and last paying month."""
    return reports.lifetime_value(customer_timeline(spark, data_dir))


def mrr_period_change(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Change of monthly revenue over a period, such as a fall by half within six months."""
    return reports.period_change(mrr_waterfall(spark, data_dir), months)


# ---------------------------------------------------------------- quality


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the inputs and of the exported relations."""
    raw = _load(spark, data_dir, "subscriptions", "billing_orders", "users")
    t, _ = store_timeline(spark, customer_timeline(spark, data_dir, with_plans=True))
    relations = {
        "subscriptions": raw.subscriptions,
        "billing_orders": raw.billing_orders,
        "users": raw.users,
        "mrr_waterfall": movements.waterfall(movements.movement_rows(t)),
        "cohort_retention": cohorts.cohort_retention(t),
        "customer_mrr": t,
    }
    return relation_counts(relations)


# ---------------------------------------------------- books, customers, patterns


def _newest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The newest version of each subscription term and of each order."""
    raw = _load(spark, data_dir)
    return (
        versions.newest(raw.subscriptions, versions.TERM_KEY, versions.TERM_TIME),
        versions.newest(raw.billing_orders, versions.ORDER_KEY, versions.ORDER_TIME),
    )


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with canonical countries."""
    return reports.normalise_country(_table(spark, data_dir, "users"), _table(spark, data_dir, "country_aliases"))


def rate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders, those without a usable exchange rate priced at the latest earlier one of their currency."""
    raw = _load(spark, data_dir)
    columns = ["order_id", "subscription_id", "order_date", "currency", "exchange_rate", "rate_date", "net_eur"]
    return accounting.repair_rates(staging.stage_orders(raw.billing_orders, raw.subscriptions)).select(*columns)


def deferred_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed, earned and deferred revenue per month, as the balance sheet needs it."""
    return accounting.deferred_revenue(*_newest(spark, data_dir))


def tax_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales tax collected per quarter, customer country and tax rate, in euros."""
    return accounting.tax_return(*_newest(spark, data_dir), _users(spark, data_dir))


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly expansion and contraction by cause: seats, price, tax and exchange rates."""
    return accounting.revenue_drivers(*_newest(spark, data_dir))


def customer_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still paying after each month, recent ones counted as long as they were seen."""
    return customers.survival(customer_timeline(spark, data_dir))


def customer_overlap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Estimated paying customers that any two months, quarters or years share.

    The summaries of the months are stored and serve later comparisons too.
    """
    path = sinks.output_dir(spark, "customer-sketches", out_dir)
    customers.store_month_sketches(customer_timeline(spark, data_dir), path)
    return customers.overlap(spark.read.parquet(path))


def peak_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most seats each customer held at the same time, and since when."""
    terms = _load(spark, data_dir, "subscriptions").subscriptions
    return customers.peak_seats(versions.newest(terms, versions.TERM_KEY, versions.TERM_TIME))


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each sign-up month became paying customers, and how soon."""
    terms = staging.computed_once(staged_terms(spark, data_dir))
    return customers.signup_conversion(_table(spark, data_dir, "users"), terms)


def duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who signed up more than once, by e-mail or nearly equal name, with their group."""
    return accounts.duplicate_accounts(_users(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose price per seat is far from what others paid for the same plan."""
    return patterns.price_outliers(patterns.seat_prices(*_newest(spark, data_dir)))


def revenue_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which the revenue trend of a country and plan changed."""
    months = timeline.expand_to_months(timeline.merged_terms(staged_terms(spark, data_dir), "plan_name"))
    return patterns.trend_breaks(months, _users(spark, data_dir))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which billing columns fix others, and how many records break the rule."""
    columns = ["customer_id", "plan_name", "number_of_licenses", "currency", "tax_rate", "price"]
    return patterns.column_dependencies(patterns.seat_prices(*_newest(spark, data_dir)), columns)
