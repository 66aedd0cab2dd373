"""Payload builders for readings: record text, JSON, CSV and string maps.

Temperatures are rendered with ``double_text`` everywhere so that a payload
reads back as the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflux.functions.numbers import double_text

BRACES = "braces"
PARENS = "parens"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def record_text(id_col="id", ts_col="ts_ms", temp_col="temperature", style: str = BRACES) -> Column:
    """A reading in its record text form.

    ``braces``: ``SensorReading{id='x', timestamp=1, temperature=2.5}``
    ``parens``: ``SensorReading(id=x, timestamp=1, temperature=2.5)``
    A null temperature is written as ``null``.
    """
    t = F.coalesce(double_text(temp_col), F.lit("null"))
    ts = _c(ts_col).cast("string")
    if style == BRACES:
        return F.concat(F.lit("SensorReading{id='"), _c(id_col), F.lit("', timestamp="), ts,
                        F.lit(", temperature="), t, F.lit("}"))
    if style == PARENS:
        return F.concat(F.lit("SensorReading(id="), _c(id_col), F.lit(", timestamp="), ts,
                        F.lit(", temperature="), t, F.lit(")"))
    raise ValueError(f"unknown record text style: {style!r}")


def json_object(**members: Column) -> Column:
    """Compact JSON object with members in the given order; null members are left out."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in members.items()]))


def csv_field(col: Column | str) -> Column:
    """One CSV field: quoted, with inner quotes doubled, only if it holds a comma, quote or line break."""
    c = _c(col)
    return F.when(
        c.rlike('[,"\r\n]'),
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(c)


def csv_line(*cols: Column) -> Column:
    """Fields joined by commas; a null field is written empty."""
    return F.concat_ws(",", *[F.coalesce(csv_field(c), F.lit("")) for c in cols])


def reading_json(id_col="id", ts_col="ts_ms", temp_col="temperature") -> Column:
    return json_object(id=_c(id_col), timestamp=_c(ts_col), temperature=_c(temp_col))


def reading_csv(id_col="id", ts_col="ts_ms", temp_col="temperature") -> Column:
    return csv_line(_c(id_col), _c(ts_col).cast("string"), double_text(temp_col))


def reading_map(id_col="id", ts_col="ts_ms", temp_col="temperature") -> Column:
    return F.create_map(
        F.lit("id"), _c(id_col),
        F.lit("temp"), double_text(temp_col),
        F.lit("ts"), _c(ts_col).cast("string"),
    )
