"""Readers of the raw inputs with their declared schemas.

Parquet is the default format (column pruning and filter pushdown reach the
scan). CSV is supported for exports from spreadsheet-style tools: a header
row, ``"`` as quote and escape (so JSON with doubled quotes survives), and
multi-line records because metadata JSON can contain line breaks.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revspan.sources.schemas import INPUTS


class InputError(RuntimeError):
    """An input is missing, unreadable or does not match its declared schema."""


def _check_schema(name: str, df: DataFrame, schema: T.StructType) -> None:
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in schema.fields:
        if f.name not in have:
            raise InputError(f"{name}: column {f.name!r} is missing")
        if have[f.name] != f.dataType:
            raise InputError(
                f"{name}: column {f.name!r} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


#: Stands for an absent value while a file is parsed, so that empty text stays text.
_ABSENT = "\x00"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, label: str) -> DataFrame:
    """Delimited text whose columns are found by the names in its header line."""
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _ABSENT)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
    )
    header = reader.csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise InputError(f"{label}: column {missing[0]!r} is missing")
    declared = {f.name: f for f in schema.fields}
    found = T.StructType([declared.get(name, T.StructField(name, T.StringType())) for name in header])
    # Every further file must have the same header line.
    return reader.schema(found).option("enforceSchema", False).csv(path).select(*schema.fieldNames())


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, name: str = "", fmt: str = "parquet"
) -> DataFrame:
    """Read one input with its declared schema; raise :class:`InputError` on failure."""
    label = name or path
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
            _check_schema(label, df, schema)
            return df.select(*[f.name for f in schema.fields])
        if fmt == "csv":
            return _read_csv(spark, path, schema, label)
    except InputError:
        raise
    except Exception as exc:  # the Spark error names the path and the cause
        raise InputError(f"cannot read {label} from {path}: {exc}") from exc
    raise ValueError(f"unknown format {fmt!r}")


def input_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


@dataclass
class RawInputs:
    """The raw tables of one reporting run."""

    subscriptions: DataFrame
    billing_orders: DataFrame | None = None
    users: DataFrame | None = None
    country_aliases: DataFrame | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        names: tuple[str, ...] = ("subscriptions", "billing_orders"),
        fmt: str = "parquet",
    ) -> "RawInputs":
        """Read the named inputs from ``data_dir/<name>.<fmt>``; all or nothing."""
        frames = {
            n: read_table(spark, input_path(data_dir, n, fmt), INPUTS[n], n, fmt) for n in names
        }
        return cls(**frames)


def ingest(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = ("subscriptions", "billing_orders", "users"),
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Load inputs with declared schemas and register each as a temp view.

    Every input is read (and its schema checked) before any view is replaced,
    so a missing or unreadable input fails the whole load and leaves earlier
    views untouched. Each view is replaced whole.
    """
    frames = {n: read_table(spark, input_path(data_dir, n, fmt), INPUTS[n], n, fmt) for n in names}
    for n, df in frames.items():
        df.createOrReplaceTempView(n)
    return frames
