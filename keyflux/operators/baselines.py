"""Readings against what the same sensor usually shows at that hour of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def median_of_counts(value: Column, count: Column) -> Column:
    """Aggregate: exact median of ``value``, each taken ``count`` times; a value may come more than once."""
    return F.percentile(value, F.lit(0.5), count)


def unusual_values(readings: DataFrame, threshold: float = 10.0, days: int = 7, key: str = "id", ts_col: str = "ts_ms",
                   value: str = "temperature") -> DataFrame:
    """Rows at least ``threshold`` away from ``usual``, the median of the key's values in the same UTC hour of the ``days`` days before.

    ``basis`` is the number of those values; without any a row is left out.

    Readings are reduced to counts per key, hour and value, and a window over the
    counts gives each hour its median.  So the seven days that overlapping spans
    share are read as counts, never as readings, and only hours with an unusual
    value are joined with the readings.
    """
    hour = F.floor(F.col(ts_col) / HOUR_MS)
    rows = readings.where(F.col(value).isNotNull())
    counts = rows.groupBy(F.col(key).alias("__key"), hour.alias("__hour"), F.col(value).alias("__value")).agg(
        F.count(F.lit(1)).alias("__n")).withColumn("__hour_of_day", F.pmod("__hour", F.lit(24)))
    before = Window.partitionBy("__key", "__hour_of_day").orderBy("__hour").rangeBetween(-24 * days, -1)
    usual = counts.select("__key", "__hour_of_day", "__hour", "__value", F.sum("__n").over(before).alias("basis"),
                          median_of_counts(F.col("__value"), F.col("__n")).over(before).alias("usual"))
    hours = usual.where(F.abs(F.col("__value") - F.col("usual")) >= threshold).drop("__value").distinct()
    found = rows.join(hours, on=(hour == F.col("__hour")) & (F.col(key) == F.col("__key"))).where(
        F.abs(F.col(value) - F.col("usual")) >= threshold)
    return found.select(*readings.columns, "usual", "basis")
