"""The reporting run: load, build timeline, waterfall and cohorts, write, check.

The timeline is the one large intermediate. It is written once as a Parquet
working table in the shared working folder and read back, which cuts the
lineage: the waterfall, the cohort table and the timeline export all start
from that table instead of recomputing the joins and the fan-out, and a lost
executor only costs the stage that read it.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revspan.calendar import Calendar, DEFAULT_CALENDAR
from revspan.operators import cohorts, movements, quality, staging, timeline
from revspan.sources import sinks
from revspan.sources.readers import RawInputs, ingest

log = logging.getLogger("revspan")

TIMELINE_SCHEMA = "customer_id string, calendar_month string, mrr decimal(28,2), plans string"
WATERFALL_SCHEMA = (
    "calendar_month string, start_of_period_mrr decimal(28,2), new_mrr decimal(28,2), "
    "expansion_mrr decimal(28,2), contraction_mrr decimal(28,2), lost_mrr decimal(28,2), "
    "end_of_period_mrr decimal(28,2), net_new_mrr decimal(28,2), active_customers bigint"
)
RETENTION_SCHEMA = (
    "cohort_month string, month_number int, retained_customers bigint, "
    "retained_mrr decimal(28,2), cohort_mrr_month0 decimal(28,2), cohort_size bigint, "
    "mrr_retention_pct decimal(10,1)"
)

#: The reports that are one sorted file each, and their order.
REPORT_ORDER = {"mrr_waterfall": ("calendar_month",), "cohort_retention": ("cohort_month", "month_number")}


def relation_counts(relations: dict[str, DataFrame]) -> DataFrame:
    """One row per named relation: ``table_name, n_rows`` (repeats included)."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name, df in relations.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def ingest_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscriptions, billing orders and users as named tables; their row counts.

    All three are read with declared schemas before any table is replaced.
    """
    frames = ingest(spark, data_dir)
    return relation_counts(frames)


def build_timeline(raw: RawInputs, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    terms = staging.stage_subscriptions(raw.subscriptions, raw.billing_orders)
    return timeline.customer_mrr(terms, calendar, with_plans=True)


def store_timeline(spark: SparkSession, built: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> tuple[DataFrame, str]:
    """Write a timeline to a working table, each month with its customer's cohort and neighbouring months.

    The waterfall and the cohort table then read it row by row, without bringing
    the months of a customer together again.
    """
    return materialise(spark, movements.with_neighbours(movements.with_cohort(built), calendar), "timeline")


def materialise(spark: SparkSession, df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh working table; return a reader of it and its path."""
    path = sinks.fresh_dir(spark, name)
    sinks.write_parquet(df, path)
    return spark.read.parquet(path), path


@dataclass
class RunResult:
    """What a reporting run wrote and found."""

    waterfall: DataFrame
    out_dir: str
    paths: dict[str, str] = field(default_factory=dict)
    imbalanced: list = field(default_factory=list)
    counts: dict[str, int] = field(default_factory=dict)


def run_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    tolerance: float = 0.01,
    fmt: str = "parquet",
) -> RunResult:
    """The whole reporting run, from inputs in the format ``fmt`` (parquet or csv).

    1. Read subscriptions, billing orders and users with declared schemas;
       any missing or unreadable input stops the run before anything is written.
    2. Build the timeline once (working table), then the waterfall and cohorts.
    3. Write the waterfall, the cohort table and the timeline as CSV with a
       header, replacing earlier outputs.
    4. Check the waterfall's balance and log imbalanced months (not an error).
    5. Count the rows of each input and output.
    """
    names = ("subscriptions", "billing_orders", "users")
    raw = RawInputs.load(spark, data_dir, names, fmt)
    inputs = relation_counts({name: getattr(raw, name) for name in names})
    counts = {r.table_name: r.n_rows for r in inputs.collect()}  # one row per input
    base = out_dir or sinks.fresh_dir(spark, "mrr-run")
    tl, work = store_timeline(spark, build_timeline(raw, calendar), calendar)
    totals = movements.waterfall(movements.movement_rows(tl))
    wf = movements.present_waterfall(totals)
    retained = cohorts.present_cells(cohorts.cohort_retention(tl))
    paths = {
        "mrr_waterfall": os.path.join(base, "mrr_movements"),
        "cohort_retention": os.path.join(base, "cohort_retention"),
        "customer_mrr": os.path.join(base, "customer_mrr"),
    }
    # Output row counts are observed while writing, so no output is read twice.
    observed = {name: Observation(name) for name in paths}
    reports = {"mrr_waterfall": wf, "cohort_retention": retained, "customer_mrr": timeline.present_timeline(tl)}
    for name, df in reports.items():
        counted = df.observe(observed[name], F.count(F.lit(1)).alias("n_rows"))
        sinks.write_csv(counted, paths[name], REPORT_ORDER.get(name, ()))

    written = read_outputs(spark, paths)
    bad = quality.balance_check(written["mrr_waterfall"], tolerance).collect()  # bounded: <= months
    for row in bad:
        log.warning("waterfall does not balance in %s: diff %s", row.calendar_month, row.diff)
    counts.update({name: obs.get["n_rows"] for name, obs in observed.items()})
    for name, n in counts.items():
        log.info("%s: %d rows", name, n)
    sinks.remove_own(spark, work)  # every report is written; the working timeline is done
    return RunResult(written["mrr_waterfall"], base, paths, bad, counts)


def read_outputs(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Readers of the written reports with their declared schemas."""
    schemas = {
        "mrr_waterfall": WATERFALL_SCHEMA,
        "cohort_retention": RETENTION_SCHEMA,
        "customer_mrr": TIMELINE_SCHEMA,
    }
    return {
        name: spark.read.schema(schemas[name])
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(p)
        for name, p in paths.items()
    }


def mrr_model_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole report and return the written waterfall."""
    return run_model(spark, data_dir, out_dir).waterfall


# ---------------------------------------------------------------- exports


def customer_mrr_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the customer timeline from the raw inputs, write it as CSV, return its rows.

    The rows come from a working table: a plan name may hold line breaks, which
    split a record for readers that take CSV line by line.
    """
    raw = RawInputs.load(spark, data_dir)
    rows, _ = materialise(spark, timeline.present_timeline(build_timeline(raw)), "customer-mrr")
    sinks.write_csv(rows, sinks.output_dir(spark, "customer_mrr", out_dir))
    return rows


def mrr_waterfall_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, tolerance: float = 0.01
) -> DataFrame:
    """Build the waterfall, write it sorted by month, check the written report."""
    raw = RawInputs.load(spark, data_dir)
    tl = build_timeline(raw)
    wf = movements.present_waterfall(movements.waterfall(movements.movements_from_term_months(tl)))
    path = sinks.output_dir(spark, "mrr_movements", out_dir)
    sinks.write_csv(wf, path, REPORT_ORDER["mrr_waterfall"])
    written = read_outputs(spark, {"mrr_waterfall": path})["mrr_waterfall"]
    for row in quality.balance_check(written, tolerance).collect():  # bounded: <= months
        log.warning("waterfall does not balance in %s: diff %s", row.calendar_month, row.diff)
    return written.orderBy("calendar_month")


def cohort_retention_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the cohort table, write it sorted by cohort and age, return it."""
    raw = RawInputs.load(spark, data_dir)
    cells = cohorts.present_cells(cohorts.cohort_retention(build_timeline(raw)))
    path = sinks.output_dir(spark, "cohort_retention", out_dir)
    sinks.write_csv(cells, path, REPORT_ORDER["cohort_retention"])
    written = read_outputs(spark, {"cohort_retention": path})["cohort_retention"]
    return written.orderBy("cohort_month", "month_number")
