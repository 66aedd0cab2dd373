"""Splitting text the way line-oriented producers do.

``split_fields`` cuts a string at every delimiter match, keeps leading and
inner empty fields and drops trailing empty ones.  An empty string gives one
empty field, and a string of delimiters only gives no field.  This is the
behaviour of ``String.split`` on the JVM, which sensor CSV lines and word
feeds are written against.  Spark's own ``split`` keeps trailing empty
fields, so they are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMA = ","
SPACE = " "
SPACE_OR_TAB = "[ \t]"
TAB = "\t"


def split_fields(col: Column | str, delimiter: str = COMMA) -> Column:
    """Array of fields of ``col`` cut at each match of the regex ``delimiter``."""
    c = F.col(col) if isinstance(col, str) else col
    # \z is the absolute end of input; $ would also match before a final newline.
    stripped = F.regexp_replace(c, f"(?:{delimiter})+\\z", "")
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter, -1))
    )


def tokens(col: Column | str, delimiter: str = SPACE_OR_TAB) -> Column:
    """Words of a text line: cut at every single space or tab."""
    return split_fields(col, delimiter)
