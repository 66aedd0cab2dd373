"""Jobs on what control events do: setpoints reached, doors left open, fans running, and one status row per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import baselines, episodes, status
from keyflux.sources.tables import readings, sensor_controls


def _temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir).where(F.col("temperature").isNotNull()).select("seq", "id", "ts_ms", "temperature")


def setpoint_reach_time(spark: SparkSession, base_dir: str, band: float = 0.5) -> DataFrame:
    """How long each sensor took to come within ``band`` of a new setpoint; null if the next one came first."""
    c = sensor_controls(spark, base_dir).where((F.col("kind") == "setpoint") & F.col("setpoint").isNotNull()).select(
        "seq", "id", "ts_ms", "setpoint")
    near = episodes.in_effect(_temperatures(spark, base_dir), c, "control").where(
        F.abs(F.col("temperature") - F.col("control.setpoint")) <= band)
    reached = near.groupBy(F.col("control.seq").alias("control_seq")).agg(F.min("ts_ms").alias("reached_ms"))
    return c.join(reached, F.col("seq") == F.col("control_seq"), "left").select(
        "seq", "id", F.col("ts_ms").alias("set_ms"), "setpoint", "reached_ms", (F.col("reached_ms") - F.col("ts_ms")).alias("wait_ms"))


SETPOINT_REACH_TIME_SQL = """
WITH c AS (SELECT seq, id, ts_ms, setpoint, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS until
           FROM sensor_controls WHERE kind = 'setpoint' AND setpoint IS NOT NULL)
SELECT c.seq, c.id, c.ts_ms AS set_ms, c.setpoint, min(r.ts_ms) AS reached_ms, min(r.ts_ms) - c.ts_ms AS wait_ms
FROM c LEFT JOIN readings r
  ON r.id = c.id AND r.ts_ms >= c.ts_ms AND (c.until IS NULL OR r.ts_ms < c.until) AND abs(r.temperature - c.setpoint) <= 0.5
GROUP BY c.seq, c.id, c.ts_ms, c.setpoint
"""


def door_open_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each door opening with the time until the next closing, and how much the temperature rose meanwhile."""
    doors = sensor_controls(spark, base_dir).where(F.col("kind").isin("door_open", "door_close"))
    spans = episodes.openings(doors, "door_open", "door_close")
    found = episodes.readings_within(spans, _temperatures(spark, base_dir), "open_ms", "close_ms")
    closed = F.col("close_ms").isNotNull()
    return found.select(
        F.col("seq").alias("open_seq"), "id", "open_ms", "close_ms", (F.col("close_ms") - F.col("open_ms")).alias("duration_ms"),
        F.when(closed, F.col("readings")).alias("readings"),
        F.when(closed, F.col("last_temp") - F.col("first_temp")).alias("temp_rise"))


DOOR_OPEN_EPISODES_SQL = """
WITH d AS (SELECT seq, id, ts_ms, kind,
                  first_value(CASE WHEN kind = 'door_close' THEN ts_ms END IGNORE NULLS)
                    OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS close_ms
           FROM sensor_controls WHERE kind IN ('door_open', 'door_close'))
SELECT d.seq AS open_seq, d.id, d.ts_ms AS open_ms, d.close_ms, d.close_ms - d.ts_ms AS duration_ms,
       CASE WHEN d.close_ms IS NOT NULL THEN count(r.seq) END AS readings,
       arg_max(r.temperature, (r.ts_ms, r.seq)) - arg_min(r.temperature, (r.ts_ms, r.seq)) AS temp_rise
FROM d LEFT JOIN readings r ON r.id = d.id AND r.ts_ms BETWEEN d.ts_ms AND d.close_ms AND r.temperature IS NOT NULL
WHERE d.kind = 'door_open' GROUP BY d.seq, d.id, d.ts_ms, d.close_ms
"""


def fan_cycle_daily(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Daily fan use per sensor: completed cycles, running time, and mean temperature with the fan on and off.

    A fan left on runs until ``as_of``, by default the time of the newest reading.
    """
    fans = sensor_controls(spark, base_dir).where(F.col("kind").isin("fan_on", "fan_off"))
    end = F.lit(as_of).cast("bigint") if as_of is not None else readings(spark, base_dir).agg(F.max("ts_ms")).scalar()
    use = episodes.daily_use(_temperatures(spark, base_dir), fans, "fan_on", "fan_off", end)
    return use.select("id", F.date_from_unix_date("day").alias("day"), "cycles", "on_ms", "mean_on", "mean_off")


FAN_CYCLE_DAILY_SQL = """
WITH e AS (SELECT seq, id, ts_ms, kind, lag(kind) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS was
           FROM sensor_controls WHERE kind IN ('fan_on', 'fan_off')),
c AS (SELECT * FROM e WHERE kind IS DISTINCT FROM coalesce(was, 'fan_off')),
runs AS (SELECT id, kind, ts_ms AS a, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS off_ms FROM c),
used AS (SELECT id, a, off_ms, coalesce(off_ms, greatest(a, (SELECT max(ts_ms) FROM readings))) AS b
         FROM runs WHERE kind = 'fan_on'),
cut AS (SELECT id, d AS day, least(b, (d + 1) * 86400000) - greatest(a, d * 86400000) AS on_ms, 0 AS cycle,
               NULL::DOUBLE AS t_on, NULL::DOUBLE AS t_off
        FROM (SELECT *, unnest(range(a // 86400000, (b - 1) // 86400000 + 1)) AS d FROM used WHERE b > a)),
done AS (SELECT id, off_ms // 86400000, 0, 1, NULL, NULL FROM used WHERE off_ms IS NOT NULL),
state AS (SELECT r.seq, r.id, r.ts_ms, r.temperature, arg_max(e.kind, (e.ts_ms, e.seq)) AS kind
          FROM readings r JOIN e ON e.id = r.id AND e.ts_ms <= r.ts_ms WHERE r.temperature IS NOT NULL GROUP BY 1, 2, 3, 4),
temps AS (SELECT id, ts_ms // 86400000, 0, 0, CASE WHEN kind = 'fan_on' THEN temperature END,
                 CASE WHEN kind = 'fan_off' THEN temperature END FROM state),
every AS (SELECT * FROM cut UNION ALL SELECT * FROM done UNION ALL SELECT * FROM temps)
SELECT id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, sum(cycle) AS cycles, sum(on_ms) AS on_ms, avg(t_on) AS mean_on,
       avg(t_off) AS mean_off
FROM every GROUP BY id, day
"""


def unusual_temperature(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings far from the sensor's own median at that hour of the day over the week before."""
    return baselines.unusual_values(_temperatures(spark, base_dir), threshold)


UNUSUAL_TEMPERATURE_SQL = """
WITH r AS (SELECT seq, id, ts_ms, temperature, ts_ms // 86400000 AS day, ts_ms // 3600000 % 24 AS hour
           FROM readings WHERE temperature IS NOT NULL),
slots AS (SELECT DISTINCT id, day, hour FROM r),
usual AS (SELECT s.id, s.day, s.hour, median(b.temperature) AS usual, count(*) AS basis
          FROM slots s JOIN r b ON b.id = s.id AND b.hour = s.hour AND b.day BETWEEN s.day - 7 AND s.day - 1 GROUP BY 1, 2, 3)
SELECT r.seq, r.id, r.ts_ms, r.temperature, u.usual, u.basis
FROM r JOIN usual u ON u.id = r.id AND u.day = r.day AND u.hour = r.hour WHERE abs(r.temperature - u.usual) >= 10.0
"""


def sensor_status_board(spark: SparkSession, base_dir: str, silent_ms: int = status.SILENT_MS) -> DataFrame:
    """One status row per sensor: latest temperature and setpoint, door and fan, and whether it fell silent."""
    latest = status.latest_facts(readings(spark, base_dir), sensor_controls(spark, base_dir))
    return status.board(latest, latest.agg(F.max("last_seen")).scalar(), silent_ms)


SENSOR_STATUS_BOARD_SQL = """
WITH r AS (SELECT id, max(ts_ms) FILTER (WHERE temperature IS NOT NULL) AS ts_ms,
                  arg_max(temperature, (ts_ms, seq)) FILTER (WHERE temperature IS NOT NULL) AS temperature,
                  max(arrived_at) AS last_seen FROM readings GROUP BY id),
c AS (SELECT id, arg_max(setpoint, (ts_ms, seq)) FILTER (WHERE kind = 'setpoint' AND setpoint IS NOT NULL) AS setpoint,
             arg_max(kind = 'door_open', (ts_ms, seq)) FILTER (WHERE kind IN ('door_open', 'door_close')) AS door_open,
             arg_max(kind = 'fan_on', (ts_ms, seq)) FILTER (WHERE kind IN ('fan_on', 'fan_off')) AS fan_on
      FROM sensor_controls GROUP BY id)
SELECT r.id, r.ts_ms, r.temperature, r.last_seen,
       r.last_seen < (SELECT max(arrived_at) FROM readings) - INTERVAL 30 MINUTE AS silent, c.setpoint, c.door_open, c.fan_on
FROM r LEFT JOIN c ON c.id = r.id
"""
