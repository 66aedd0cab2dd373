"""One pass over readings feeding every alert kind into one alert table.

Jump, rising and rule alerts and too-late rows share one schema:
``alert_type, id, seq, event_ms, value, detail``.  ``seq`` is the reading
that raised the alert (null for timer alerts, which fire at ``event_ms``).
The same alerts as one stream are in ``keyflux.streaming.jobs.alert_fanout_writer``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.records import json_object
from keyflux.operators import alerts, joins, lateness
from keyflux.operators.throttle import COOLDOWN_MS, throttle
from keyflux.plans.joins import rule_breaches
from keyflux.sinks import kafka
from keyflux.sources.tables import alert_rules, readings

ALERT_COLUMNS = ["alert_type", "id", "seq", "event_ms", "value", "detail"]


def rule_alerts(r: DataFrame, rules: DataFrame) -> DataFrame:
    """One alert per reading and rule that it breaches."""
    return joins.apply_rules(r, rules).select(
        F.lit("rule").alias("alert_type"), "id", "seq", F.col("ts_ms").alias("event_ms"),
        F.col("temperature").alias("value"),
        F.concat(F.lit("rule "), F.col("rule_id").cast("string"), F.lit(" "), F.col("severity")).alias("detail"))


def alert_table(r: DataFrame, rules: DataFrame, jump_threshold: float = 10.0, rise_interval_ms: int = 15_000,
                window_ms: int = 5000, delay_ms: int = 1000, grace_ms: int = 60_000) -> DataFrame:
    jumps = alerts.jump_alert(r, jump_threshold, keep=["ts_ms"]).select(
        F.lit("jump").alias("alert_type"), "id", "seq", F.col("ts_ms").alias("event_ms"),
        F.col("temperature").alias("value"),
        F.concat(F.lit("previous "), F.col("prev_temp").cast("string")).alias("detail"))
    rises = alerts.rising_alert(r, rise_interval_ms).select(
        F.lit("rising").alias("alert_type"), "id", F.lit(None).cast("bigint").alias("seq"),
        F.col("fire_ms").alias("event_ms"), F.lit(None).cast("double").alias("value"),
        F.lit(f"no fall within {rise_interval_ms} ms").alias("detail"))
    breaches = rule_alerts(r, rules)
    late = lateness.classify_lateness(r, window_ms, delay_ms, grace_ms).where(F.col("cls") == lateness.TOO_LATE).select(
        F.lit("late").alias("alert_type"), "id", "seq", F.col("ts_ms").alias("event_ms"),
        F.col("temperature").alias("value"), F.concat(F.lit("watermark "), F.col("wm").cast("string")).alias("detail"))
    return jumps.select(ALERT_COLUMNS).unionByName(rises.select(ALERT_COLUMNS)).unionByName(
        breaches.select(ALERT_COLUMNS)).unionByName(late.select(ALERT_COLUMNS))


def alert_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    return alert_table(r, alert_rules(spark, base_dir))


def throttled_alerts(spark: SparkSession, base_dir: str, cooldown_ms: int = COOLDOWN_MS) -> DataFrame:
    """Rule breaches to publish: at most one per sensor and rule in each cooldown, with the number held back before it."""
    return throttle(rule_breaches(spark, base_dir), ["id", "rule_id"], cooldown_ms)


def throttled_alert_frame(spark: SparkSession, base_dir: str, topic: str, cooldown_ms: int = COOLDOWN_MS) -> DataFrame:
    """The throttled alerts as JSON messages keyed by sensor, for ``keyflux.sinks.kafka.write_batch``."""
    found = throttled_alerts(spark, base_dir, cooldown_ms)
    return kafka.messages(found, json_object(**{c: F.col(c) for c in found.columns}), F.col("id"), topic)
