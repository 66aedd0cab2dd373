"""Clean readings: one spelling per sensor, each reading once, no fault codes."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAULT_CODES = (85.0, -127.0)  # what the probes send on power-up and when disconnected

NO_VALUE = "no finite temperature"
FAULT = "fault code"


def sensor_key(name: Column) -> Column:
    """Equal for all spellings of a sensor: without spaces at the ends, ASCII letters in lower case."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def usual_spellings(readings: DataFrame) -> DataFrame:
    """``id`` and ``name`` for every spelling that is not its sensor's most frequent one (ties: the smallest).

    Only these few rows have to be joined to the readings.
    """
    spelled = readings.groupBy("id").count().withColumn("__key", sensor_key(F.col("id")))
    names = spelled.groupBy("__key").agg(F.min(F.struct(-F.col("count"), "id"))["id"].alias("name"))
    return spelled.join(names, "__key").where(F.col("id") != F.col("name")).select("id", "name")


def _fault(fault_codes: Sequence[float]) -> Column:
    value = F.col("temperature")
    return F.when(value.isNull() | ~(F.abs(value) < float("inf")), NO_VALUE).when(value.isin(*fault_codes), FAULT)


def rejected_readings(readings: DataFrame, fault_codes: Sequence[float] = FAULT_CODES) -> DataFrame:
    """Readings without a usable temperature, with the ``reason``."""
    return readings.withColumn("reason", _fault(fault_codes)).where(F.col("reason").isNotNull())


def clean_readings(readings: DataFrame, fault_codes: Sequence[float] = FAULT_CODES) -> DataFrame:
    """All other readings under their sensor's most frequent spelling, each once.

    Of a sensor's readings with equal time and temperature the one with the
    smallest ``seq`` stays; copies are merged before the shuffle.
    """
    usable = readings.where(_fault(fault_codes).isNull())
    named = usable.join(usual_spellings(readings), "id", "left").withColumn("id", F.coalesce("name", "id"))
    first = F.min(F.struct("seq", "arrived_at")).alias("first")
    return named.groupBy("id", "ts_ms", "temperature").agg(first).select(
        "first.seq", "id", "ts_ms", "temperature", "first.arrived_at")
