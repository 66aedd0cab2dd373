"""Jobs that combine readings with controls or with the shared rule set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import joins
from keyflux.operators.windows import HOUR_MS, window_start
from keyflux.sources.tables import alert_rules, readings, sensor_controls


def interval_join(spark: SparkSession, base_dir: str, lower_ms: int = 60_000, upper_ms: int = 60_000) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    c = sensor_controls(spark, base_dir).select("seq", "id", "ts_ms", "kind")
    j = joins.interval_join(r, c, lower_ms, upper_ms)
    return j.select(F.col("l_seq").alias("reading_seq"), F.col("r_seq").alias("control_seq"), F.col("l_id").alias("id"),
                    F.col("l_ts_ms").alias("reading_ts_ms"), F.col("r_ts_ms").alias("control_ts_ms"),
                    F.col("r_kind").alias("kind"), F.col("l_temperature").alias("temperature"))


INTERVAL_JOIN_SQL = """
SELECT r.seq AS reading_seq, c.seq AS control_seq, r.id, r.ts_ms AS reading_ts_ms, c.ts_ms AS control_ts_ms,
       c.kind, r.temperature
FROM readings r JOIN sensor_controls c
  ON r.id = c.id AND c.ts_ms BETWEEN r.ts_ms - 60000 AND r.ts_ms + 60000
"""


def broadcast_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "temperature")
    return joins.apply_rules(r, alert_rules(spark, base_dir)).select("seq", "id", "temperature", "rule_id", "severity")


_BREACHES = """
WITH b AS (
  SELECT r.seq, r.id, r.ts_ms, r.temperature, a.rule_id, a.severity
  FROM readings r JOIN alert_rules a
    ON a.active AND starts_with(r.id, a.id_prefix)
   AND ((a.min_temp IS NOT NULL AND r.temperature < a.min_temp) OR (a.max_temp IS NOT NULL AND r.temperature > a.max_temp))
  WHERE r.temperature IS NOT NULL)
"""

BROADCAST_RULES_SQL = _BREACHES + "SELECT seq, id, temperature, rule_id, severity FROM b"


def rule_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every breach of an active rule with the reading's time."""
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    return joins.apply_rules(r, alert_rules(spark, base_dir)).select("seq", "rule_id", "id", "ts_ms", "temperature", "severity")


def rule_breach_window_counts(spark: SparkSession, base_dir: str, size_ms: int = HOUR_MS) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    b = joins.apply_rules(r, alert_rules(spark, base_dir))
    per = b.select(window_start("ts_ms", size_ms).alias("window_start"), "severity", "seq", "id").distinct()
    return per.groupBy("window_start", "severity").agg(F.count(F.lit(1)).alias("readings"),
                                                       F.countDistinct("id").alias("sensors"))


RULE_BREACH_WINDOW_COUNTS_SQL = _BREACHES + """
SELECT ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start, severity,
       count(DISTINCT seq) AS readings, count(DISTINCT id) AS sensors
FROM b GROUP BY 1, 2
"""


def _setpoints(spark, base_dir):
    c = sensor_controls(spark, base_dir)
    return c.where((F.col("kind") == "setpoint") & F.col("setpoint").isNotNull()).select("seq", "id", "ts_ms", "setpoint")


def coprocess_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    return joins.latest_control(r, _setpoints(spark, base_dir))


_LATEST_SETPOINT = """
WITH s AS (SELECT seq, id, ts_ms, setpoint FROM sensor_controls WHERE kind = 'setpoint' AND setpoint IS NOT NULL),
j AS (
  SELECT r.seq, r.id, r.ts_ms, r.temperature,
         arg_max(s.setpoint, (s.ts_ms, s.seq)) AS setpoint, max(s.ts_ms) AS setpoint_ts_ms
  FROM readings r LEFT JOIN s ON s.id = r.id AND s.ts_ms <= r.ts_ms
  GROUP BY r.seq, r.id, r.ts_ms, r.temperature)
"""

COPROCESS_LATEST_SQL = _LATEST_SETPOINT + "SELECT seq, id, ts_ms, temperature, setpoint, setpoint_ts_ms FROM j"


def setpoint_deviation_hourly(spark: SparkSession, base_dir: str, size_ms: int = HOUR_MS) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature").where(F.col("temperature").isNotNull())
    j = joins.latest_control(r, _setpoints(spark, base_dir)).where(F.col("setpoint").isNotNull())
    dev = F.col("temperature") - F.col("setpoint")
    return (j.groupBy("id", window_start("ts_ms", size_ms).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(dev).alias("mean_dev"), F.max(F.abs(dev)).alias("max_abs_dev")))


SETPOINT_DEVIATION_HOURLY_SQL = _LATEST_SETPOINT + """
SELECT id, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start, count(*) AS n,
       avg(temperature - setpoint) AS mean_dev, max(abs(temperature - setpoint)) AS max_abs_dev
FROM j WHERE setpoint IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2
"""
