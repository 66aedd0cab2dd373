"""Operational views built on the same operators.

Breach episodes, topic partition health, quarantine summaries, hourly reading
rate anomalies and the temperature effect of control events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import joins, parsing, quality, scan
from keyflux.sources.tables import alert_rules, readings, sensor_controls, sensor_messages


def rule_breach_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive readings of a sensor that all breach the same rule.

    Readings with a temperature are numbered per sensor in arrival order, and
    breaches per (sensor, rule); the difference of the two numbers is constant
    within a run (gaps and islands).  One row per episode: id, rule_id,
    severity, first and last seq and time, readings, and the lowest and
    highest temperature in it.
    """
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature").where(F.col("temperature").isNotNull())
    numbered = scan.running(r, ["id"], ["seq"], {"__n": scan.count()})
    hits = joins.apply_rules(numbered, alert_rules(spark, base_dir))
    ranked = scan.running(hits, ["id", "rule_id"], ["seq"], {"__m": scan.count()})
    g = ranked.groupBy("id", "rule_id", "severity", (F.col("__n") - F.col("__m")).alias("__island")).agg(
        F.min(F.struct("seq", "ts_ms")).alias("first"), F.max(F.struct("seq", "ts_ms")).alias("last"),
        F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"))
    return g.select("id", "rule_id", "severity", F.col("first.seq").alias("first_seq"),
                    F.col("last.seq").alias("last_seq"), F.col("first.ts_ms").alias("first_ts_ms"),
                    F.col("last.ts_ms").alias("last_ts_ms"), "readings", "min_temp", "max_temp")


RULE_BREACH_EPISODES_SQL = """
WITH r AS (SELECT seq, id, ts_ms, temperature, row_number() OVER (PARTITION BY id ORDER BY seq) AS n
           FROM readings WHERE temperature IS NOT NULL),
b AS (SELECT r.*, a.rule_id, a.severity,
             row_number() OVER (PARTITION BY r.id, a.rule_id ORDER BY r.seq) AS m
      FROM r JOIN alert_rules a
        ON a.active AND starts_with(r.id, a.id_prefix)
       AND ((a.min_temp IS NOT NULL AND r.temperature < a.min_temp) OR (a.max_temp IS NOT NULL AND r.temperature > a.max_temp)))
SELECT id, rule_id, severity, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(ts_ms, seq) AS first_ts_ms,
       arg_max(ts_ms, seq) AS last_ts_ms, count(*) AS readings, min(temperature) AS min_temp,
       max(temperature) AS max_temp
FROM b GROUP BY id, rule_id, severity, n - m
"""


def topic_partition_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: distinct records, landed copies, offset range, missing offsets, tombstones."""
    m = sensor_messages(spark, base_dir).select("topic", "part_no", "msg_offset", "payload")
    per_record = m.groupBy("topic", "part_no", "msg_offset").agg(
        F.count(F.lit(1)).alias("__landed"), F.max(F.col("payload").isNull().cast("int")).alias("__tomb"))
    g = per_record.groupBy("topic", "part_no").agg(
        F.count(F.lit(1)).alias("records"), (F.sum("__landed") - F.count(F.lit(1))).alias("landed_copies"),
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.sum("__tomb").cast("bigint").alias("tombstones"))
    return g.select("topic", "part_no", "records", "landed_copies", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing_offsets"),
                    "tombstones")


TOPIC_PARTITION_HEALTH_SQL = """
WITH d AS (SELECT topic, part_no, msg_offset, count(*) AS landed, max(CASE WHEN payload IS NULL THEN 1 ELSE 0 END) AS tomb
           FROM sensor_messages GROUP BY 1, 2, 3)
SELECT topic, part_no, count(*) AS records, sum(landed) - count(*) AS landed_copies, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       sum(tomb) AS tombstones
FROM d GROUP BY 1, 2
"""


def quarantine_summary(spark: SparkSession, base_dir: str, topic: str = "sensor-csv") -> DataFrame:
    """Rejected records of a CSV topic per partition and reason."""
    m = sensor_messages(spark, base_dir).where(F.col("topic") == topic)
    checked = parsing.parse_readings_checked(parsing.distinct_records(m).select(*parsing.RECORD_KEY, "payload"))
    return (parsing.quarantined(checked).groupBy("topic", "part_no", "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def sensor_rate_anomaly(spark: SparkSession, base_dir: str, history: int = 24, factor: float = 3.0) -> DataFrame:
    """Hourly reading rate of every sensor against its own trailing median, flagging bursts and silences.

    A sensor that suddenly reports far more often (a stuck sender, a replay)
    or far less often (a failing link) than in its previous day stands out,
    whatever its normal rate is.  Hours are UTC hours of event time.
    """
    r = readings(spark, base_dir).select("id", "ts_ms")
    return quality.hourly_rate_anomalies(r, history=history, factor=factor)


SENSOR_RATE_ANOMALY_SQL = """
WITH h AS (SELECT id, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS hour_start_ms, count(*) AS readings
           FROM readings GROUP BY 1, 2),
b AS (SELECT id, min(hour_start_ms) AS lo, max(hour_start_ms) AS hi FROM h GROUP BY id),
g AS (SELECT id, unnest(generate_series(lo, hi, 3600000)) AS hour_start_ms FROM b),
f AS (SELECT g.id, g.hour_start_ms, coalesce(h.readings, 0) AS readings
      FROM g LEFT JOIN h ON g.id = h.id AND g.hour_start_ms = h.hour_start_ms),
w AS (SELECT *, count(*) OVER p AS history_hours, median(readings) OVER p AS med
      FROM f WINDOW p AS (PARTITION BY id ORDER BY hour_start_ms ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT id, hour_start_ms, readings, readings / 60.0::DOUBLE AS per_minute, history_hours,
       CASE WHEN history_hours >= 6 THEN med / 60.0::DOUBLE END AS trailing_median_per_minute,
       CASE WHEN history_hours < 6 THEN NULL
            WHEN readings > 3.0 * med AND readings >= 5 THEN 'burst'
            WHEN 3.0 * readings < med THEN 'silence'
            ELSE 'normal' END AS flag
FROM w
"""

# Control kinds whose effect on temperature is measured.
EFFECT_KINDS = ("setpoint", "fan_on", "fan_off")


def control_effect_window(spark: SparkSession, base_dir: str, window_ms: int = 1_800_000,
                          kinds: tuple[str, ...] = EFFECT_KINDS) -> DataFrame:
    """Mean temperature in the window after each setpoint or fan event against the window before it.

    Before is ``[t - window, t)``, after is ``[t, t + window)`` in event time,
    over the same sensor's readings with a temperature.  Every event is
    reported, also when a side has no readings (count 0, mean and change
    null).
    """
    c = sensor_controls(spark, base_dir).where(F.col("kind").isin(*kinds)).select(
        F.col("seq").alias("control_seq"), "id", "kind", "ts_ms")
    r = readings(spark, base_dir).select("id", "ts_ms", "temperature")
    m = joins.means_around(c, r, window_ms, window_ms)
    return m.select("control_seq", "id", "kind", "ts_ms", "n_before", "mean_before", "n_after", "mean_after",
                    (F.col("mean_after") - F.col("mean_before")).alias("change"))


CONTROL_EFFECT_WINDOW_SQL = """
SELECT c.seq AS control_seq, c.id, c.kind, c.ts_ms,
       count(r.temperature) FILTER (WHERE r.ts_ms < c.ts_ms) AS n_before,
       avg(r.temperature) FILTER (WHERE r.ts_ms < c.ts_ms) AS mean_before,
       count(r.temperature) FILTER (WHERE r.ts_ms >= c.ts_ms) AS n_after,
       avg(r.temperature) FILTER (WHERE r.ts_ms >= c.ts_ms) AS mean_after,
       avg(r.temperature) FILTER (WHERE r.ts_ms >= c.ts_ms) - avg(r.temperature) FILTER (WHERE r.ts_ms < c.ts_ms) AS change
FROM sensor_controls c
LEFT JOIN readings r ON r.id = c.id AND r.temperature IS NOT NULL
     AND r.ts_ms >= c.ts_ms - 1800000 AND r.ts_ms < c.ts_ms + 1800000
WHERE c.kind IN ('setpoint', 'fan_on', 'fan_off')
GROUP BY c.seq, c.id, c.kind, c.ts_ms
"""
