"""Number text.

``double_text`` is the shortest decimal text that reads back as the same
double, with at least one digit after the point and never an exponent
(``37.6``, ``85.0``, ``0.0005``).  ``two_decimals`` is fixed two-digit
text rounded half to even, with no grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def double_text(col: Column | str) -> Column:
    c = _c(col)
    short = c.cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,18)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    # Values that 38 digits cannot hold exactly, far outside any reading, keep the exponent.
    return F.when(short.contains("E") & (plain.cast("double") == c), plain).otherwise(short)


def two_decimals(col: Column | str) -> Column:
    return F.bround(_c(col), 2).cast("decimal(38,2)").cast("string")


def round_half_up(col: Column | str) -> Column:
    """``floor(x + 0.5)`` as a whole number: 36.5 gives 37, -127.5 gives -127."""
    return F.floor(_c(col) + F.lit(0.5)).cast("bigint")


def integer_text_to_long(col: Column | str) -> Column:
    """Text of an optional '-' and ASCII digits as bigint; null otherwise or on overflow."""
    c = _c(col)
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast("bigint"))


DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decimal_text_to_double(col: Column | str) -> Column:
    """Text that is a decimal number (optional sign, fraction and exponent) as double, else null."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))
