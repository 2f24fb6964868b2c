"""Exact decimal money arithmetic.

Money is ``decimal``, never ``double``: a double division lands on half a
cent for some amounts and engines round such values differently. Spark's
decimal ``/`` rounds the exact quotient half-up at the scale its type rules
give, and ``round`` rounds half away from zero. The operand types below are
chosen so the quotient keeps enough digits for the final rounding to be that
of the exact value:

* ``gross decimal(15,2) / (1 + tax) decimal(7,4)`` keeps 10 digits; any
  non-tie quotient is at least ``5e-10`` away from a half cent.
* ``gross / ((1 + tax) * rate)`` keeps only 15 digits, which can land on a
  false half cent for very large rates; :func:`exact_cents` checks the
  candidate with an exact remainder and corrects it by one cent.
* ``decimal(18,2) / 12`` keeps 6 digits; quotients are multiples of 1/12 cent.
* Percentages use the same exact check on ``decimal(18,2)`` operands.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared types of the money columns.
AMOUNT = "decimal(15,2)"  # gross amount as billed
RATE = "decimal(12,6)"  # exchange rate, local units per euro
TAX = "decimal(6,4)"  # tax as a fraction, 0.19 for 19%
MONEY = "decimal(18,2)"  # per-order and per-term amounts
TOTAL = "decimal(28,2)"  # sums of amounts
PERCENT = "decimal(10,1)"



def _dec(text: str) -> Column:
    return F.lit(Decimal(text))


def zero_total() -> Column:
    """0 as a ``decimal(28,2)`` total."""
    return F.lit(0).cast(TOTAL)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(x: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(18,2)``; NULL on overflow."""
    return F.round(x, 2).try_cast(MONEY)


def net_of_tax(gross: Column | str, tax: Column | str) -> Column:
    """``gross / (1 + tax)`` to cents; NULL when gross is NULL or ``1 + tax`` is 0."""
    return cents(F.try_divide(_col(gross), _dec("1") + _col(tax)))


def exact_round(num: Column, den: Column, digits: int, out_type: str) -> Column:
    """``num / den`` rounded to ``digits`` decimals half away from zero, exactly.

    For decimals whose declared precision is at most 20 digits (``num`` with
    at most 2 decimals, ``den`` with at most 10). Spark's quotient gives a
    candidate ``c``; with ``r = |num| - |c| * |den|`` (exact) and ``h`` half a
    unit of the last digit times ``|den|``, the candidate is right when
    ``-h <= r < h``, one unit too small when ``r >= h`` and one unit too large
    when ``r < -h``. The expression is branch-free arithmetic, so Spark
    evaluates each shared part (the division, the candidate) once per row,
    and a NULL or zero divisor gives NULL.
    """
    unit = _dec(str(Decimal(1).scaleb(-digits)))
    c = F.round(F.try_divide(num, den), digits).try_cast(f"decimal(17,{digits})")
    mag, d = F.abs(c), F.abs(den)
    r = F.abs(num) - (mag * d).try_cast("decimal(32,12)")
    h = d * _dec(str(Decimal(5).scaleb(-digits - 1)))
    adjust = ((r >= h).cast("int") - (r < -h).cast("int")).cast("decimal(2,0)")
    sign = (F.signum(num) * F.signum(den)).cast("decimal(1,0)")
    return ((mag + unit * adjust) * sign).try_cast(out_type)


def exact_cents(num: Column, den: Column) -> Column:
    """``num / den`` rounded to cents half away from zero, exactly."""
    return exact_round(num, den, 2, MONEY)


def to_euro(gross: Column | str, tax: Column | str, rate: Column | str) -> Column:
    """``gross / ((1 + tax) * rate)`` to cents from the unrounded net.

    NULL unless ``rate > 0``, and NULL when gross is NULL or ``1 + tax`` is 0.
    """
    usable = F.when(_col(rate) > 0, _col(rate))
    return exact_cents(_col(gross), (_dec("1") + _col(tax)) * usable)


def monthly(annual: Column | str) -> Column:
    """An annual amount spread over twelve months, to cents."""
    return cents(_col(annual) / _dec("12"))


def total(x: Column | str) -> Column:
    """Sum of amounts as ``decimal(28,2)``; NULLs skipped, NULL if all are NULL."""
    return F.sum(_col(x)).cast(TOTAL)


def percent(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when whole is 0."""
    num = _col(part).cast("decimal(18,2)") * _dec("100")
    return exact_round(num, _col(whole).cast("decimal(18,2)"), digits, f"decimal(10,{digits})")


def ratio_percent(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """``100 * part / whole`` for counts, rounded half away from zero."""
    num = _col(part).cast("decimal(18,0)") * _dec("100")
    return exact_round(num, _col(whole).cast("decimal(18,0)"), digits, f"decimal(10,{digits})")
