"""Data-quality, partitioning and approximate jobs over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflux.operators import approx, partitioning, quality
from keyflux.sources.tables import readings

_COLS = ("seq", "id", "ts_ms", "temperature")


def dedupe_redelivered(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature", "arrived_at")
    return quality.first_arrivals(r)


DEDUPE_REDELIVERED_SQL = """
SELECT seq, id, ts_ms, temperature, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts_ms, temperature ORDER BY seq) AS rn FROM readings)
WHERE rn = 1
"""


def sensor_daily_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.daily_health(readings(spark, base_dir).select("id", "ts_ms", "temperature", "arrived_at"))


SENSOR_DAILY_HEALTH_SQL = """
SELECT id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS cnt,
       count(*) - count(temperature) AS null_cnt,
       count(*) - count(DISTINCT (ts_ms, temperature)) AS dup_cnt,
       sum(CASE WHEN epoch_us(arrived_at) - ts_ms * 1000 > 60000000 THEN 1 ELSE 0 END) AS late_cnt,
       min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM readings GROUP BY 1, 2
"""


def partition_by_key(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    return partitioning.by_key(readings(spark, base_dir).select(*_COLS), n, "id")


def partition_shuffle(spark: SparkSession, base_dir: str, n: int = 4) -> DataFrame:
    return partitioning.round_robin(readings(spark, base_dir).select(*_COLS), n)


def partition_global(spark: SparkSession, base_dir: str) -> DataFrame:
    return partitioning.single(readings(spark, base_dir).select(*_COLS))


def rich_map_task_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return partitioning.tag_task(readings(spark, base_dir), ["seq", "id"])


def approx_distinct_sensors_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.distinct_per_window(readings(spark, base_dir).select("id", "ts_ms"))


def approx_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.quantiles(readings(spark, base_dir).select("id", "temperature"))
