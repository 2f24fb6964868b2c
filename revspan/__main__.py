"""Command line: run the whole report over a folder of raw tables.

    python -m revspan DATA_DIR OUT_DIR [--first 2023-01] [--last 2026-06] [--format csv]

Writes ``mrr_movements``, ``cohort_retention`` and ``customer_mrr`` as CSV
folders under OUT_DIR, logs imbalanced months and row counts, and exits 0
whether or not the waterfall balances (the balance report is informational).
"""

from __future__ import annotations

import argparse
import logging
import sys

from revspan.calendar import Calendar
from revspan.plans.model_run import run_model
from revspan.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="revspan", description="Subscription revenue reports")
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--first", default="2023-01", help="first calendar month, yyyy-MM")
    parser.add_argument("--last", default="2026-06", help="last calendar month, yyyy-MM")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of the raw tables")
    parser.add_argument("--tolerance", type=float, default=0.01)
    parser.add_argument("--work-dir", help="shared folder for working tables (spark.checkpoint.dir)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(message)s")
    spark = build_session()
    if args.work_dir:
        spark.sparkContext.setCheckpointDir(args.work_dir)
    calendar = Calendar(args.first, args.last)
    result = run_model(spark, args.data_dir, args.out_dir, calendar, args.tolerance, args.format)
    for name, path in result.paths.items():
        logging.info("wrote %s to %s", name, path)
    logging.info("%d month(s) out of balance", len(result.imbalanced))
    return 0


if __name__ == "__main__":
    sys.exit(main())
