"""Event-time handling: ISO timestamps read as UTC clock readings, UTC dates, window floors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date and time: YYYY-MM-DD, a space or T, HH:MM with optional :SS and fraction, then an
# optional offset (Z, or +HH:MM / +HHMM / +HH). Groups: 1 date, 2 hour:minute, 3 seconds, 4 fraction.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:\.\d+)?)?)?)?$"
)

# The parts of a text that matched ISO_DATETIME: date, hour:minute, then optional ":SS" and the
# first six digits of the fraction, with the rest of the fraction and any offset after them.
CLOCK_PARTS = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(:\d{2})?(\.\d{1,6})?\d*.*$"


def iso_utc_timestamp(text: Column, utc_suffix_removed: bool = False) -> Column:
    """Read ISO text as a UTC timestamp, ignoring any offset; null when it is not a real date-time.

    A trailing `` UTC`` is removed first (pass ``utc_suffix_removed`` when the caller already did).
    The clock reading is taken as UTC: an offset such as ``+02:00`` is discarded rather than
    applied. Fractions are kept to the microsecond.

    The text is matched once against the full pattern and rewritten once into a plain
    ``YYYY-MM-DD HH:MM:SS.ffffff`` clock reading.
    """
    s = text if utc_suffix_removed else F.regexp_replace(text, r" UTC$", "")
    ok = s.rlike(ISO_DATETIME)
    # Date, hour:minute, optional :seconds, fraction cut to six digits; the offset is dropped.
    local = F.regexp_replace(s, CLOCK_PARTS, "$1 $2$3$4")
    with_seconds = F.when(F.length(local) == 16, F.concat(local, F.lit(":00"))).otherwise(local)
    return F.when(ok, F.concat(with_seconds, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def window_floor(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned window of ``seconds`` that holds ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))
