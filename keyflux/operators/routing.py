"""Routing: tags, splits, selections, unions and side outputs.

A split stream is a tag column; selecting a sub-stream is a filter on it.
Side outputs are the same: one pass tags every row, and sinks write each tag
to its own destination (see ``keyflux.sinks.files.write_tagged``).
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
ALL = "all"


def tag_by_threshold(temp: Column, threshold: float, above: str = HIGH, below: str = LOW) -> Column:
    """``above`` when temp > threshold, ``below`` otherwise (exactly equal is below); null stays null."""
    return F.when(temp > F.lit(threshold), F.lit(above)).when(temp.isNotNull(), F.lit(below))


def split_select(readings: DataFrame, threshold: float = 37.0, tags: Iterable[str] = (HIGH, LOW),
                 temp_col: str = "temperature") -> DataFrame:
    tagged = readings.where(F.col(temp_col).isNotNull()).withColumn("tag", tag_by_threshold(F.col(temp_col), threshold))
    return tagged.where(F.col("tag").isin(list(tags)))


def union_branches(readings: DataFrame, threshold: float = 37.0, temp_col: str = "temperature") -> DataFrame:
    """Bag union of the high, low and all streams: each row appears twice."""
    base = readings.where(F.col(temp_col).isNotNull())
    high = base.where(F.col(temp_col) > threshold).withColumn("branch", F.lit(HIGH))
    low = base.where(~(F.col(temp_col) > threshold)).withColumn("branch", F.lit(LOW))
    every = base.withColumn("branch", F.lit(ALL))
    return high.unionByName(low).unionByName(every)


def connect_status(readings: DataFrame, threshold: float = 37.0, temp_col: str = "temperature") -> DataFrame:
    """Merge two differently shaped streams into one: high rows keep their value and
    carry a warning, low rows carry only a normal status."""
    base = readings.where(F.col(temp_col).isNotNull())
    high = base.where(F.col(temp_col) > threshold).select(
        "seq", "id", F.col(temp_col).alias("temperature"), F.lit("high temp warning").alias("status"))
    low = base.where(~(F.col(temp_col) > threshold)).select("seq", "id", F.lit("normal").alias("status"))
    return high.unionByName(low, allowMissingColumns=True).select("seq", "id", "temperature", "status")


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Prefix every row with a caller-chosen label (debug output)."""
    return df.select(F.lit(label).alias("label"), "*")
