"""Text normalisation of plan names and countries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def canonical_plan(raw: Column | str) -> Column:
    """Plan spelling in one canonical form: ``' pro PLUS '`` gives ``'Pro plus'``.

    Spaces are trimmed, then the first character is upper-cased and the rest
    lower-cased by Unicode rules (this is not ``initcap``). NULL stays NULL.
    """
    v = trim_spaces(raw)
    return F.concat(F.upper(F.substring(v, 1, 1)), F.lower(F.substring(v, 2, 1 << 30)))
