"""Figures for every place in a hierarchy, from one row per sensor and hour.

Readings are first summed up per sensor and hour and only then counted in each
of the sensor's locations, so a place's number of sensors is exact without a
distinct count, and the whole fleet is one small group per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.operators.windows import HOUR_MS, window_start


def sensor_windows(readings: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """Per sensor and window: readings, those with a temperature, their exact sum and their maximum.

    On a stream in update mode each batch returns the windows that changed.
    """
    return readings.groupBy("id", window_start("ts_ms", size_ms).alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count("temperature").alias("measured"),
        F.sum(F.col("temperature").cast("decimal(28,12)")).alias("total"), F.max("temperature").alias("max_temp"))


def locations(sensor_id: Column) -> Column:
    """The empty text, for the whole fleet, and what stands before each slash of the id."""
    parts = F.split(sensor_id, "/")
    ends = F.sequence(F.lit(1), F.size(parts) - 1)
    before = F.when(F.size(parts) > 1, F.transform(ends, lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")))
    return F.array_distinct(F.concat(F.array(F.lit("")), F.coalesce(before, F.array().cast("array<string>"))))


def by_location(windows: DataFrame) -> DataFrame:
    """Per location and window: sensors, readings, mean and highest temperature, from ``sensor_windows``."""
    placed = windows.withColumn("location", F.explode(locations(F.col("id"))))
    g = placed.groupBy("location", "window_start").agg(
        F.count(F.lit(1)).alias("sensors"), F.sum("readings").alias("readings"), F.sum("measured").alias("measured"),
        F.sum("total").alias("total"), F.max("max_temp").alias("max_temp"))
    mean = F.when(F.col("measured") > 0, F.col("total").cast("double") / F.col("measured"))
    return g.select("location", "window_start", "sensors", "readings", mean.alias("avg_temp"), "max_temp")
