"""Reports on customers: how long they stay, how many periods share, seats held and sign-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.functions.months import month_label
from revspan.operators import staging
from revspan.sources import sinks


def survival(timeline: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still paying after each month.

    A customer leaves in the first month without revenue; later returns don't
    count. Customers still paying when the calendar ends were seen for as long
    as they could be and count as at risk until then. The bounds hold with 95
    percent confidence (Greenwood's formula).
    """
    by_month = Window.partitionBy("customer_id").orderBy("month_idx")  # at most one row per calendar month
    # Constant within an unbroken run of months.
    paid = timeline.where("mrr > 0").select("customer_id", "month_idx", (F.col("month_idx") - F.row_number().over(by_month)).alias("run"))
    runs = paid.groupBy("customer_id", "run").agg(F.min("month_idx").alias("start"), F.count("*").alias("months"))
    stays = runs.groupBy("customer_id").agg(F.min(F.struct("start", "months")).alias("stay"))
    seen = F.lit(calendar.last_index) - F.col("stay.start")
    # One row per cohort and length of stay.
    counts = stays.groupBy(seen.alias("seen"), F.col("stay.months").alias("months")).agg(F.count("*").alias("customers"))
    months = F.least(F.col("seen"), F.col("months")).cast("int")
    each = counts.where(months >= 1).select("customers", "months", F.explode(F.sequence(F.lit(1), months)).alias("month_number"))
    table = each.groupBy("month_number").agg(
        F.sum("customers").alias("at_risk"),
        F.coalesce(F.sum(F.when(F.col("months") == F.col("month_number"), F.col("customers"))), F.lit(0)).alias("left_customers"),
    )
    so_far = Window.orderBy("month_number")  # one row per month of the calendar
    at_risk, left = F.col("at_risk"), F.col("left_customers")
    share = F.product(1 - left / at_risk).over(so_far)
    error = F.sqrt(F.sum(F.try_divide(left, at_risk * (at_risk - left))).over(so_far))
    found = table.select("month_number", "at_risk", "left_customers", share.alias("survival"), error.alias("error"))
    width = 1.96 * F.col("survival") * F.col("error")
    low, high = F.greatest(F.col("survival") - width, F.lit(0.0)), F.least(F.col("survival") + width, F.lit(1.0))
    gone = F.col("survival") == 0
    return found.select(
        "month_number",
        "at_risk",
        "left_customers",
        "survival",
        F.when(gone, 0.0).otherwise(low).alias("survival_low"),
        F.when(gone, 0.0).otherwise(high).alias("survival_high"),
    )


#: Logarithm of the number of hashes a sketch keeps: 2**14 give a standard error of 0.8 percent.
SKETCH_SIZE = 14


def store_month_sketches(timeline: DataFrame, path: str) -> None:
    """Write one theta sketch of the paying customers per month to ``path``."""
    paying = timeline.where("mrr > 0").groupBy("month_idx")
    sinks.write_parquet(paying.agg(F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("customers")), path)


def overlap(month_sketches: DataFrame) -> DataFrame:
    """Estimated customers that any two months, quarters or years share, from stored sketches.

    A pair of periods is compared through two sketches of fixed size, however
    many customers they stand for.
    """
    year, month = F.floor(F.col("month_idx") / 12), F.col("month_idx") % 12
    quarter = F.concat(year, F.lit("-Q"), F.floor(month / 3) + 1)
    names = F.array(
        F.struct(F.lit("month").alias("length"), month_label("month_idx").alias("period")),
        F.struct(F.lit("quarter").alias("length"), quarter.alias("period")),
        F.struct(F.lit("year").alias("length"), year.cast("string").alias("period")),
    )
    periods = (
        month_sketches.select("customers", F.inline(names))
        .groupBy("length", "period")
        .agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))
    )
    earlier, later = periods.alias("a"), periods.alias("b")
    pairs = earlier.join(later, F.expr("a.length = b.length and a.period < b.period"))
    a, b = F.col("a.customers"), F.col("b.customers")
    estimates = {
        "customers_either": F.theta_union(a, b, SKETCH_SIZE),
        "customers_both": F.theta_intersection(a, b),
        "customers_left": F.theta_difference(a, b),
        "customers_joined": F.theta_difference(b, a),
    }
    return pairs.select(
        F.col("a.period").alias("earlier_period"),
        F.col("b.period").alias("later_period"),
        *[F.theta_sketch_estimate(sketch).cast("double").alias(name) for name, sketch in estimates.items()],
    )


def peak_seats(terms: DataFrame) -> DataFrame:
    """The most seats each customer held on one day, and the first such day.

    ``terms`` holds one row per id. Seats come in when a term starts and go on
    the day it ends. They are summed per customer and day first, so even an
    account with very many terms has at most one row per day.
    """
    sound = staging.clean_terms(terms).where(
        "customer_id is not null and number_of_licenses is not null and start_date < end_date"
    )
    seats = F.col("number_of_licenses").cast("long")
    turns = F.array(F.struct(F.col("start_date").alias("day"), seats.alias("seats")), F.struct(F.col("end_date").alias("day"), (-seats).alias("seats")))
    days = sound.select("customer_id", F.inline(turns)).groupBy("customer_id", "day").agg(F.sum("seats").alias("change"))
    held = F.sum("change").over(Window.partitionBy("customer_id").orderBy("day"))
    best = days.select("customer_id", "day", held.alias("seats")).groupBy("customer_id").agg(
        F.max(F.struct("seats", (-F.unix_date("day")).alias("back"))).alias("peak")
    )
    return best.select("customer_id", F.col("peak.seats").alias("peak_seats"), F.date_from_unix_date(-F.col("peak.back")).alias("peak_date"))


def signup_conversion(users: DataFrame, staged_terms: DataFrame) -> DataFrame:
    """How many users of each sign-up month became paying customers, and after how many days."""
    paid = staged_terms.where("mrr > 0").groupBy(F.col("customer_id").alias("user_id")).agg(F.min("start_date").alias("first_paid"))
    days = F.when(F.col("first_paid").isNotNull(), F.greatest(F.date_diff("first_paid", "signup_date"), F.lit(0)))
    rows = users.select("user_id", "signup_date").join(paid, "user_id", "left").withColumn("days", days)
    return rows.groupBy(F.date_format("signup_date", "yyyy-MM").alias("signup_month")).agg(
        F.count("*").alias("signups"),
        F.count("days").alias("paying_users"),
        F.count_if(F.col("days") <= 30).alias("paying_30_days"),
        # Counts per distinct number of days are all it holds.
        F.expr("percentile_disc(0.5) within group (order by days)").cast("int").alias("median_days"),
    )
