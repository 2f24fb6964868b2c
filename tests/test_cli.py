"""The command line writes the three reports and returns 0."""

from __future__ import annotations

import os

from revspan.__main__ import main
from revspan.plans.model_run import read_outputs


def test_cli_writes_reports(spark, small_dir, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    assert main([small_dir, out, "--work-dir", os.path.join(tmp_dir, "work")]) == 0
    assert sorted(os.listdir(out)) == ["cohort_retention", "customer_mrr", "mrr_movements"]
    paths = {
        "mrr_waterfall": os.path.join(out, "mrr_movements"),
        "cohort_retention": os.path.join(out, "cohort_retention"),
        "customer_mrr": os.path.join(out, "customer_mrr"),
    }
    written = read_outputs(spark, paths)
    assert written["mrr_waterfall"].count() > 0
    months = [r.calendar_month for r in written["mrr_waterfall"].collect()]
    assert months == sorted(months)
    again = os.path.join(tmp_dir, "again")
    main([small_dir, again])
    assert sorted(read_outputs(spark, paths)["cohort_retention"].collect()) == sorted(
        read_outputs(spark, {k: p.replace(out, again) for k, p in paths.items()})["cohort_retention"].collect()
    )
