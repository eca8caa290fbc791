"""Text handling for settlement lines and merchant names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by a trim: ASCII white space (space, tab, LF, VT, FF, CR), every Unicode
# separator (Zs, Zl, Zp, which include no-break space) and the byte-order mark U+FEFF.
WHITESPACE_CLASS = r"[\s\p{Z}\x{FEFF}]"

# A leading decimal number as a JavaScript ``parseFloat`` reads it: optional sign, then
# ``Infinity`` or digits with an optional point and fraction and an optional exponent.
NUMBER_PREFIX = r"[+-]?(?:Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def js_trim(s: Column) -> Column:
    """Trim white space at both ends, including tabs, carriage returns, Unicode spaces and BOMs.

    ``F.trim`` removes only the space character, so a regular expression is used. It tries each run
    of white space once, from the run's start, so long runs inside the text take linear time.
    """
    return F.regexp_replace(
        s, rf"^{WHITESPACE_CLASS}++|(?<!{WHITESPACE_CLASS}){WHITESPACE_CLASS}++$", "")


trim_space = js_trim


def leading_number(s: Column) -> Column:
    """The longest leading number of ``s`` after white space, as a double.

    0.0 when there is none or when it is zero or NaN (``parseFloat(s) || 0``); infinities are
    kept so the caller can turn them into nulls.
    """
    text = F.regexp_extract(s, rf"^{WHITESPACE_CLASS}*({NUMBER_PREFIX})", 1)
    value = text.try_cast("double")
    return F.when((value.isNull()) | (value == 0.0) | F.isnan(value), F.lit(0.0)).otherwise(value)


def leading_number_text(s: Column) -> Column:
    """The text of the longest leading number, '' when there is none."""
    return F.regexp_extract(s, rf"^{WHITESPACE_CLASS}*({NUMBER_PREFIX})", 1)


def to_thousandths(number: Column) -> Column:
    """A number's text without exponent, cut after three decimals, which decide how cents round.

    A number with an exponent is given in cents, rounded from its exact value.
    """
    cut = F.regexp_extract(number, r"^[^.]*(?:\.\d{0,3})?", 0)
    has_exponent = F.contains(F.lower(number), F.lit("e"))
    return F.when(has_exponent, number.try_cast("decimal(38,2)").cast("string")).otherwise(cut)
