"""Column expressions that clean raw readings; all run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
_WS = "[ \\t\\n\\r\\f\\x0B]"
# A plain decimal number: sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c: str | Column) -> Column:
    """Strip leading and trailing ASCII white space."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\x0B"))


def null_invalid(c: str | Column) -> Column:
    """NaN, +infinity and -infinity become NULL; other values pass through."""
    x = _col(c)
    # NaN counts as greater than infinity. One short comparison keeps the code that
    # Spark generates for all columns small enough to be compiled to machine code.
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def parse_number_text(c: str | Column) -> Column:
    """Text that is a plain decimal number becomes that double, anything else NULL.

    `#VALUE!`, `inf`, `NaN`, units, decimal commas and a Unicode minus do not
    match the pattern, so they never reach the cast.
    """
    t = trim_ascii(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def clean_label(c: str | Column) -> Column:
    """Trim, lower-case and join inner white space with underscores; empty is NULL."""
    t = F.regexp_replace(F.lower(trim_ascii(c)), f"{_WS}+", "_")
    return F.when(t != "", t)
