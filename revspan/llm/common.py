"""Helpers shared by the operators: tables, working tables, joins on hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.sources.working import join_hot, join_key, store

__all__ = ["join_hot", "join_key", "map_batches", "possibly_in", "rewrite_texts", "store", "surely_not_in", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``fn`` to each Arrow batch; empty batches are skipped."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = fn(batch)
                if out is not None:
                    yield out

    return df.mapInArrow(run, schema)


#: Words of 64 bits in the bitmap of :func:`possibly_in`, as a power of two: some 10 MB at most.
BITMAP_WORDS = 18


def possibly_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key``, a 64-bit hash, is not in ``wanted``.

    Put before a join, this keeps rows with long texts that would find no match
    from being moved. The bitmap of hashes has a fixed size, so it may always be
    broadcast. With more than some ten million wanted keys it lets most rows
    through, and the join does all the work.
    """
    return _by_bitmap(rows, wanted, key, "left_semi")


def surely_not_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows that :func:`possibly_in` leaves out. ``wanted`` must be a stored table, the same for both."""
    return _by_bitmap(rows, wanted, key, "left_anti")


def _by_bitmap(rows: DataFrame, wanted: DataFrame, key: str, how: str) -> DataFrame:
    word = F.shiftrightunsigned(F.col(key), 64 - BITMAP_WORDS)
    bit = F.expr(f"shiftleft(1L, cast({key} & 63 as int))")
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.join(F.broadcast(marks), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), how)


def rewrite_texts(
    docs: DataFrame,
    change: Callable[[str, list | None], str | None],
    edits: DataFrame | None = None,
    key: Column | None = None,
) -> DataFrame:
    """``docs`` with each text replaced by ``change(text, edit)``; rows for which that is None go.

    ``edits`` has at most one row per ``key`` with its ``edit``, an array; other
    documents, and those whose ``key`` (a column of ``docs``) is null, get None. Without ``edits`` nothing is shuffled. A null
    text is passed as empty, and stays null where the result is empty too. All
    columns stay, whatever their names, and ``n_chars`` follows the text.
    """
    names = docs.columns
    text, chars = names.index("text"), names.index("n_chars") if "n_chars" in names else None
    renamed = [F.col(f"`{n}`").alias(f"c{i}") for i, n in enumerate(names)]
    if edits is None:
        rows = docs.select(*renamed, F.lit(None).cast("array<long>").alias("edit"))
    else:
        given = edits.where("key is not null").select(join_key("key").alias("key"), "edit")
        rows = docs.select(*renamed, join_key(key).alias("key")).join(given, "key", "left").drop("key")

    def batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        *cols, given = rows.columns
        before = cols[text].to_pylist()
        after = [change(t or "", e) for t, e in zip(before, given.to_pylist(), strict=True)]
        keep = pa.array([t is not None for t in after])
        cols[text] = pa.array([a or None if b is None else a for b, a in zip(before, after, strict=True)], cols[text].type)
        if chars is not None:
            cols[chars] = pa.array([len(t or "") for t in after], cols[chars].type)
        return pa.RecordBatch.from_arrays(cols, names).filter(keep)

    return map_batches(rows, batch, docs.schema)
