"""The reporting calendar: an inclusive range of months.

Months are carried through the jobs as an integer *month index*
(``year * 12 + month - 1``), so "the month before" is ``idx - 1`` and a cohort
age is a subtraction. They become ``yyyy-MM`` text only in reported columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.functions.months import month_label


def parse_month(text: str) -> int:
    """Month index of a ``yyyy-MM`` string."""
    year, month = text.split("-")
    y, m = int(year), int(month)
    if not 1 <= m <= 12:
        raise ValueError(f"not a month: {text!r}")
    return y * 12 + m - 1


def format_month(index: int) -> str:
    """``yyyy-MM`` string of a month index."""
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


@dataclass(frozen=True)
class Calendar:
    """Inclusive month range of a report, e.g. ``Calendar("2023-01", "2026-06")``.

    Terms are clipped to it, churn is never emitted past ``last``, and cohort
    ages are counted up to ``last``.
    """

    first: str = "2023-01"
    last: str = "2026-06"

    def __post_init__(self) -> None:
        if self.first_index > self.last_index:
            raise ValueError(f"calendar starts after it ends: {self.first} > {self.last}")

    @property
    def first_index(self) -> int:
        return parse_month(self.first)

    @property
    def last_index(self) -> int:
        return parse_month(self.last)

    @property
    def n_months(self) -> int:
        return self.last_index - self.first_index + 1

    def months(self, spark: SparkSession) -> DataFrame:
        """The calendar spine: one row per month, column ``month_idx``."""
        return spark.range(self.first_index, self.last_index + 1, numPartitions=1).select(
            F.col("id").cast("int").alias("month_idx")
        )

    def spine(self, spark: SparkSession) -> DataFrame:
        """The calendar spine as ``calendar_month`` text."""
        return self.months(spark).select(month_label("month_idx").alias("calendar_month"))


DEFAULT_CALENDAR = Calendar()
