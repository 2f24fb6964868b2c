"""Upserts: batch sizes, batch order and reruns do not change the result."""

from __future__ import annotations

import glob
import os

from helpers import rows
from revspan.plans import keyed_table


def test_small_batch_leaves_other_ranges_alone(spark, tmp_dir):
    path = os.path.join(tmp_dir, "ranges")
    table = spark.createDataFrame([(1, 1, "a"), (5_000_000, 1, "b")], "id long, ts long, v string")
    keyed_table.merge(spark, path, table, "id", "ts")
    files = set(glob.glob(f"{path}/key_range=5/*.parquet"))
    keyed_table.merge(spark, path, spark.createDataFrame([(1, 2, "c"), (2, 1, "d")], table.schema), "id", "ts")
    assert files and set(glob.glob(f"{path}/key_range=5/*.parquet")) == files
    assert rows(keyed_table.read(spark, path, table)) == {(1, 2, "c"): 1, (2, 1, "d"): 1, (5_000_000, 1, "b"): 1}


def test_rows_without_a_key_follow_the_same_rule(spark, tmp_dir):
    schema = "id long, ts long, v string"
    old, new = (spark.createDataFrame(r, schema) for r in ([(None, 1, "a"), (-3, 1, "b")], [(None, 2, "c"), (-3, 2, "d")]))
    for name, batches in (("up", (old, new)), ("down", (new, old))):
        for batch in batches:
            keyed_table.merge(spark, os.path.join(tmp_dir, name), batch, "id", "ts")
        assert rows(keyed_table.read(spark, os.path.join(tmp_dir, name), old)) == {(None, 2, "c"): 1, (-3, 2, "d"): 1}
