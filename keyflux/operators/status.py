"""The latest known facts about every sensor, from its readings and its control events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SILENT_MS = 1_800_000


def latest_facts(readings: DataFrame, controls: DataFrame) -> DataFrame:
    """One row per sensor with a reading: its latest temperature, setpoint, door and fan state, and when it was last seen.

    Latest is by event time, then ``seq``, so the order of arrival doesn't matter.
    One aggregation over both inputs: on two streams its state is one row per
    sensor, and in update mode it returns the sensors that changed.
    """
    at = [F.col("ts_ms").alias("t"), F.col("seq").alias("s")]
    kind = F.col("kind")

    def fact(known: Column, value: Column) -> Column:
        return F.when(known, F.struct(*at, value.alias("v")))

    r = readings.select("id", fact(F.col("temperature").isNotNull(), F.col("temperature")).alias("temp"), "arrived_at")
    c = controls.select(
        "id", fact((kind == "setpoint") & F.col("setpoint").isNotNull(), F.col("setpoint")).alias("set"),
        fact(kind.isin("door_open", "door_close"), kind == "door_open").alias("door"),
        fact(kind.isin("fan_on", "fan_off"), kind == "fan_on").alias("fan"))
    g = r.unionByName(c, allowMissingColumns=True).groupBy("id").agg(
        *[F.max(f).alias(f) for f in ("temp", "set", "door", "fan")], F.max("arrived_at").alias("last_seen"))
    return g.where(F.col("last_seen").isNotNull()).select(
        "id", F.col("temp.t").alias("ts_ms"), F.col("temp.v").alias("temperature"), "last_seen", F.col("set.v").alias("setpoint"),
        F.col("door.v").alias("door_open"), F.col("fan.v").alias("fan_on"))


def board(latest: DataFrame, now: Column, silent_ms: int = SILENT_MS) -> DataFrame:
    """Status rows; ``silent`` marks sensors last seen more than ``silent_ms`` before ``now``."""
    silent = F.unix_micros("last_seen") < F.unix_micros(now) - 1000 * silent_ms
    return latest.select("id", "ts_ms", "temperature", "last_seen", silent.alias("silent"), "setpoint", "door_open", "fan_on")
