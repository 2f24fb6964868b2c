"""Month index arithmetic as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_index(date: Column | str) -> Column:
    """Month index (``year * 12 + month - 1``) of a date; NULL stays NULL."""
    d = _col(date)
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def month_label(index: Column | str) -> Column:
    """``yyyy-MM`` text of a month index; NULL stays NULL."""
    i = _col(index)
    year = F.floor(i / 12).cast("int")
    month = (i - year * 12 + 1).cast("int")
    return F.concat(
        F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0")
    )


def label_index(label: Column | str) -> Column:
    """Month index of ``yyyy-MM`` text."""
    s = _col(label)
    return (F.substring(s, 1, 4).cast("int") * 12 + F.substring(s, 6, 2).cast("int") - 1).cast(
        "int"
    )
