"""Pieces of reference SQL (DuckDB dialect) shared by the jobs' reference queries.

The reference queries state each job's result independently of the Spark code, so the tests can
compare the two. DuckDB divides decimals in floating point, so exact percentages are written in
integer arithmetic.
"""


def exact_percent_sql(numerator: str, denominator: str, digits: int, scale_in: int = 2) -> str:
    """``numerator / denominator * 100`` rounded half away from zero to ``digits``, exactly."""
    unit = 10 ** scale_in
    n = f"CAST(ROUND(({numerator}) * {unit}) AS HUGEINT)"
    d = f"CAST(ROUND(({denominator}) * {unit}) AS HUGEINT)"
    factor = 100 * 10 ** digits
    q = (f"(SIGN({n}) * SIGN({d}) * ((2 * ABS({n}) * {factor} + ABS({d})) "
         f"// NULLIF(2 * ABS({d}), 0)))")
    step = "0." + "0" * (digits - 1) + "1"
    return (f"CAST(CAST({q} AS DECIMAL(38,0)) * CAST({step} AS DECIMAL({digits + 1},{digits})) "
            f"AS DECIMAL(38,{digits}))")


def binary_round_sql(expr: str, digits: int = 2) -> str:
    """Half-even rounding on the exact binary value of a double, as Python's ``round``."""
    return f"CAST(printf('%.{digits}f', {expr}) AS DOUBLE)"


# White space for trimming: ASCII white space, Unicode separators and the byte-order mark.
WS_CLASS = r"[\s\x{000B}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"
