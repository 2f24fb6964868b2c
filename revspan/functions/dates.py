"""Strict parsing of the ISO-like date texts found in exported records.

Accepted: ``YYYY-MM-DD``, optionally followed by a space or ``T`` and
``HH:MM`` or ``HH:MM:SS``, optionally ending in ``Z`` or ``+HH:MM``/``-HH:MM``.
With an offset the result is the UTC date of that instant; without one, the
date as written. Anything else (``n/a``, ``31/12/2099``, padded text, an
impossible date such as ``2023-02-30``) gives NULL.

Implementation: one regular expression validates the shape, then the parts
sit at fixed positions, so they are cut with ``substring`` instead of one
regex per part. ``try_make_timestamp_ntz`` rejects impossible dates and
times, and the offset is subtracted as a day-time interval in a time-zone
free ``timestamp_ntz``, so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date text (see module docstring); \z, unlike $, also
# rejects a trailing line break.
DATE_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_date_text(text: Column | str) -> Column:
    """Date of a raw date text by the rule above; NULL when it does not conform."""
    s = F.col(text) if isinstance(text, str) else text
    n = F.length(s)
    has_time = n > 10
    has_seconds = has_time & (F.substring(s, 17, 1) == ":")
    # The offset (if any) starts right after the minutes or the seconds.
    offset_pos = F.when(has_seconds, 20).otherwise(17)
    offset = F.substring(s, offset_pos, n)  # '', 'Z' or '+HH:MM'
    has_offset = has_time & (F.length(offset) == 6)

    def part(pos: int | Column, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    hour = F.when(has_time, part(12, 2)).otherwise(0)
    minute = F.when(has_time, part(15, 2)).otherwise(0)
    second = F.when(has_seconds, part(18, 2)).otherwise(0)
    local = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), hour, minute, second
    )
    off_h = F.substring(offset, 2, 2).try_cast("int")
    off_m = F.substring(offset, 5, 2).try_cast("int")
    off_minutes = F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1) * (off_h * 60 + off_m)
    utc = F.when(has_offset, local - F.make_dt_interval(F.lit(0), F.lit(0), off_minutes)).otherwise(
        local
    )
    valid = (
        s.rlike(DATE_TEXT_PATTERN)
        & (hour < 24)
        & (minute < 60)
        & (second < 60)
        & (~has_offset | ((off_h < 24) & (off_m < 60)))
    )
    return F.when(valid, F.to_date(utc))
