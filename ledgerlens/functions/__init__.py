"""Column expressions used across the jobs. All are built-in Spark SQL expressions."""

from ledgerlens.functions.rounding import (
    binary_round, exact_percent, half_up, safe_money_sum,
)
from ledgerlens.functions.sketches import approx_distinct
from ledgerlens.functions.text import js_trim, leading_number, trim_space
from ledgerlens.functions.timestamps import iso_utc_timestamp, utc_date, window_floor

__all__ = [
    "binary_round", "exact_percent", "half_up", "safe_money_sum",
    "approx_distinct",
    "js_trim", "leading_number", "trim_space",
    "iso_utc_timestamp", "utc_date", "window_floor",
]
