"""Rounding rules.

Two rules are in use. Rates computed in binary floating point (the fraud rate) are rounded like
Python's ``round``: half to even on the exact binary value, so 1/32 x 100 = 3.125 gives 3.12.
Money and percentages of money are decimals rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_round(x: Column, digits: int = 2) -> Column:
    """Round a double half-to-even on its exact binary value.

    ``format_number`` formats the exact binary value with half-even rounding, which equals
    Python's ``round``; Spark's ``round`` and ``bround`` both differ on some inputs.
    """
    pattern = "0." + "0" * digits if digits > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern)).cast("double")


def half_up(x: Column, digits: int = 2, precision: int = 18) -> Column:
    """Decimal rounded half away from zero, as ``decimal(precision, digits)``; null on overflow."""
    return F.round(x, digits).try_cast(f"decimal({precision},{digits})")


def exact_percent(numerator: Column, denominator: Column, digits: int,
                  precision: int = 38) -> Column:
    """``numerator / denominator * 100``, exact, rounded half away from zero to ``digits``.

    Both operands are money sums. They are taken as whole cents, divided without a remainder, and
    rounded by comparing twice the remainder with the divisor, so no fractional digits are lost
    however large the sums are. Null when the denominator is 0 or null.
    """
    def cents(x: Column, power: int) -> Column:
        return (F.abs(x).try_cast("decimal(28,2)") * F.lit(10 ** power).cast("decimal(9,0)")
                ).try_cast("decimal(38,0)")

    den = F.nullif(cents(denominator, 2), F.lit(0).cast("decimal(38,0)"))
    num = cents(numerator, 4 + digits)
    rest = num % den
    whole = F.try_divide(num - rest, den).cast("decimal(32,0)") + F.when(
        rest * 2 >= den, F.lit(1)).otherwise(F.lit(0))
    sign = F.when(F.signum(numerator) * F.signum(denominator) < 0, F.lit(-1)).otherwise(F.lit(1))
    scaled = (whole * sign).cast("decimal(32,0)") * F.lit(f"0.{'1'.zfill(digits)}").cast(
        f"decimal({digits + 1},{digits})")
    return scaled.try_cast(f"decimal({precision},{digits})")


def safe_money_sum(x: Column, precision: int = 28) -> Column:
    """Sum of a money column as ``decimal(precision,2)``; null when there is no value."""
    return F.sum(x).try_cast(f"decimal({precision},2)")
