"""Figures weighted by time: a value holds until the next one, for sensors that report at uneven intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.episodes import DAY_MS, day_of

HOLD_MS = 1_800_000
BLOCK_HOLDS = 8


def holding_times(values: DataFrame, hold_ms: int = HOLD_MS, key: str = "id") -> DataFrame:
    """``until_ms`` of every value: the key's next time, but at most ``hold_ms`` after its own.  Times are unique per key.

    Only a value less than ``hold_ms`` later can end another, so a key is cut into
    blocks of time, and each block also sees the values just after it.  No group
    holds more rows than its block has milliseconds, however busy the key is.
    """
    width = hold_ms * BLOCK_HOLDS
    own, earlier = (F.floor(t / width).cast("bigint") for t in (F.col("ts_ms"), F.col("ts_ms") - hold_ms))
    seen = values.withColumn("__own", own).withColumn("__block", F.explode(F.array_distinct(F.array(own, earlier))))
    following = F.lead("ts_ms").over(Window.partitionBy(key, "__block").orderBy("ts_ms"))
    latest = F.col("ts_ms") + hold_ms
    found = seen.withColumn("until_ms", F.least(following, latest))  # least skips nulls
    return found.where(F.col("__block") == F.col("__own")).drop("__own", "__block")


def daily_time_above(readings: DataFrame, limit: float, hold_ms: int = HOLD_MS, key: str = "id") -> DataFrame:
    """Per key and UTC day: time covered by readings, their mean weighted by time, and the time above ``limit``.

    Null and non-finite temperatures are left out.  Of readings at one time the
    one with the largest ``seq`` counts.  Times across midnight are divided.
    """
    finite = readings.where(F.abs("temperature") < float("inf"))  # NaN is larger than infinity, null is neither
    values = finite.groupBy(key, "ts_ms").agg(F.max_by("temperature", "seq").alias("temperature"))
    days = F.sequence(day_of(F.col("ts_ms")), day_of(F.col("until_ms") - 1))
    start = F.col("day").cast("bigint") * DAY_MS
    held = holding_times(values, hold_ms, key).withColumn("day", F.explode(days)).withColumn(
        "ms", F.least("until_ms", start + DAY_MS) - F.greatest("ts_ms", start))
    above = F.when(F.col("temperature") > limit, F.col("ms")).otherwise(0)
    return held.groupBy(key, "day").agg(
        F.sum("ms").alias("covered_ms"), (F.sum(F.col("temperature") * F.col("ms")) / F.sum("ms")).alias("mean_temp"),
        F.sum(above).alias("above_ms"))
