"""The 31-multiplier polynomial string hash over UTF-16 code units.

h = 31*h + u for every UTF-16 unit u, as a signed 32-bit integer with
wrap-around; this is the JVM's ``String.hashCode``.  It is computed as a
column expression: the string is encoded as UTF-16BE, cut into 16-bit units
and folded with ``aggregate``, all inside the JVM, so it stays in generated
code and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _signed32(h: Column) -> Column:
    return F.when(h >= F.lit(_TWO_31), h - F.lit(_TWO_32)).otherwise(h)


def string_hash(col: Column | str) -> Column:
    """Signed 32-bit polynomial hash of the UTF-16 units of ``col`` (as bigint)."""
    c = F.col(col) if isinstance(col, str) else col
    hexed = F.hex(F.encode(c, "UTF-16BE"))
    units = F.transform(F.regexp_extract_all(hexed, F.lit("(.{4})"), 1),
                        lambda u: F.conv(u, 16, 10).cast("bigint"))
    folded = F.aggregate(units, F.lit(0).cast("bigint"),
                         lambda h, u: F.pmod(h * F.lit(31) + u, F.lit(_TWO_32)))
    return _signed32(folded)


def scaled_string_hash(col: Column | str, factor: int | Column = 23) -> Column:
    """``string_hash(col) * factor``, wrapped to a signed 32-bit int."""
    f = factor if isinstance(factor, Column) else F.lit(int(factor))
    return _signed32(F.pmod(string_hash(col) * f.cast("bigint"), F.lit(_TWO_32))).cast("int")


# The same function as SQL, so it can be registered for SQL queries without
# a Python worker.  {name} is the function name chosen by the caller.
SCALED_HASH_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, factor INT)
RETURNS INT
RETURN CAST(
  pmod(
    (pmod(aggregate(
            transform(regexp_extract_all(hex(encode(s, 'UTF-16BE')), '(.{{4}})', 1),
                      u -> CAST(conv(u, 16, 10) AS BIGINT)),
            CAST(0 AS BIGINT),
            (h, u) -> pmod(h * 31 + u, 4294967296)) + 2147483648, 4294967296) - 2147483648)
    * CAST(factor AS BIGINT) + 2147483648,
    4294967296) - 2147483648
  AS INT)
"""


def register_hash_function(spark: SparkSession, name: str = "string_hash") -> str:
    """Register ``name(s, factor)`` for SQL and return the name."""
    spark.sql(SCALED_HASH_FUNCTION_SQL.format(name=name))
    return name
