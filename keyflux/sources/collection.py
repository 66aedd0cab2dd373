"""Tables from literal in-memory lists.

``from_records`` turns a small list of records (tuples or dicts) into a
DataFrame with a fixed schema and adds ``seq``, the 0-based list position,
so the list order survives as a column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

# Largest list accepted; anything bigger belongs in a file or table.
MAX_LITERAL_ROWS = 100_000


def from_records(spark: SparkSession, rows: Sequence, schema: StructType | str) -> DataFrame:
    if len(rows) > MAX_LITERAL_ROWS:
        raise ValueError(f"literal list of {len(rows)} rows is larger than {MAX_LITERAL_ROWS}; read it from storage")
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    full = StructType([StructField("seq", LongType(), False), *schema.fields])
    names = [f.name for f in schema.fields]
    data = []
    for i, row in enumerate(rows):
        values = [row[n] for n in names] if isinstance(row, dict) else list(row)
        data.append((i, *values))
    return spark.createDataFrame(data, full)
