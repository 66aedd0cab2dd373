"""Tables that reports start from, and reports that help to choose limits and delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import cleaning, history, holding, lateness, limits, parsing
from keyflux.operators.throttle import COOLDOWN_MS
from keyflux.sinks.files import merge_new_records
from keyflux.sources.tables import alert_rules, readings, sensor_controls, sensor_messages

SENSOR_TOPICS = ("sensor-csv", "sensor-text")


def _checked_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    records = sensor_messages(spark, base_dir).where(F.col("topic").isin(*SENSOR_TOPICS))
    return parsing.parse_mixed_readings(parsing.distinct_records(records))


def mixed_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid readings of all sensor topics, whatever their payload format and time unit, each record once."""
    return parsing.valid_readings(_checked_messages(spark, base_dir)).select(*parsing.RECORD_KEY, "id", "ts_ms", "temperature")


def load_mixed_topics(spark: SparkSession, base_dir: str, table: str, quarantine: str) -> tuple[int, int]:
    """Add new valid records to ``table`` and new rejected ones, with the reason, to ``quarantine``; returns how many."""
    rejected = parsing.quarantined(_checked_messages(spark, base_dir)).select(*parsing.RECORD_KEY, "payload", "reason")
    return (merge_new_records(mixed_topics(spark, base_dir), table, parsing.RECORD_KEY),
            merge_new_records(rejected, quarantine, parsing.RECORD_KEY))


MIXED_TOPICS_SQL = r"""
WITH m AS (SELECT DISTINCT topic, part_no, msg_offset, payload FROM sensor_messages WHERE payload IS NOT NULL),
f AS (SELECT *, string_split(payload, ',') AS c FROM m WHERE topic = 'sensor-csv'),
t AS (SELECT *, '^SensorReading\{id=''(.*)'', timestamp=([^,]*), temperature=([^,]*)\}$' AS form FROM m WHERE topic = 'sensor-text'),
p AS (SELECT topic, part_no, msg_offset, c[1] AS id, c[2] AS time, trim(c[3], ' ') AS value FROM f WHERE len(c) >= 3
      UNION ALL
      SELECT topic, part_no, msg_offset, regexp_extract(payload, form, 1, 's'), regexp_extract(payload, form, 2, 's'),
             trim(regexp_extract(payload, form, 3, 's'), ' ') FROM t WHERE regexp_matches(payload, form, 's')),
n AS (SELECT *, CASE WHEN regexp_full_match(time, '-?[0-9]+') THEN TRY_CAST(time AS BIGINT) END AS stamp FROM p
      WHERE regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
SELECT topic, part_no, msg_offset, id, CASE WHEN abs(stamp) < 100000000000 THEN stamp * 1000 ELSE stamp END AS ts_ms,
       CAST(value AS DOUBLE) AS temperature
FROM n WHERE stamp IS NOT NULL
"""


def clean_readings(spark: SparkSession, base_dir: str, fault_codes: Sequence[float] = cleaning.FAULT_CODES) -> DataFrame:
    """Readings without fault codes and copies, each under its sensor's most frequent spelling."""
    return cleaning.clean_readings(readings(spark, base_dir), fault_codes)


def load_clean_readings(spark: SparkSession, base_dir: str, table: str, quarantine: str) -> tuple[int, int]:
    """Add new clean readings to ``table`` and new rejected ones, with the reason, to ``quarantine``; returns how many."""
    return (merge_new_records(clean_readings(spark, base_dir), table, ["seq"]),
            merge_new_records(cleaning.rejected_readings(readings(spark, base_dir)), quarantine, ["seq"]))


CLEAN_READINGS_SQL = """
WITH k AS (SELECT *, translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS sensor FROM readings),
spelled AS (SELECT sensor, id, count(*) AS n FROM k GROUP BY sensor, id),
names AS (SELECT sensor, id AS name FROM spelled QUALIFY row_number() OVER (PARTITION BY sensor ORDER BY n DESC, id) = 1)
SELECT seq, name AS id, ts_ms, temperature, arrived_at FROM k JOIN names USING (sensor)
WHERE isfinite(temperature) AND temperature NOT IN (85.0, -127.0)
QUALIFY row_number() OVER (PARTITION BY sensor, ts_ms, temperature ORDER BY seq) = 1
"""


def time_above_limit_daily(spark: SparkSession, base_dir: str, limit: float = 37.0, hold_ms: int = holding.HOLD_MS) -> DataFrame:
    """Daily time above the limit and time-weighted mean temperature of every sensor."""
    found = holding.daily_time_above(readings(spark, base_dir), limit, hold_ms)
    return found.select("id", F.date_from_unix_date("day").alias("day"), "covered_ms", "mean_temp", "above_ms")


TIME_ABOVE_LIMIT_DAILY_SQL = """
WITH r AS (SELECT id, ts_ms, arg_max(temperature, seq) AS v FROM readings WHERE isfinite(temperature) GROUP BY id, ts_ms),
h AS (SELECT *, least(lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms), ts_ms + 1800000) AS until FROM r),
d AS (SELECT *, unnest(range(ts_ms // 86400000, (until - 1) // 86400000 + 1)) AS day FROM h),
c AS (SELECT id, day, v, least(until, (day + 1) * 86400000) - greatest(ts_ms, day * 86400000) AS ms FROM d)
SELECT id, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, sum(ms) AS covered_ms, sum(v * ms) / sum(ms) AS mean_temp,
       sum(CASE WHEN v > 37.0 THEN ms ELSE 0 END) AS above_ms
FROM c GROUP BY id, day
"""


def control_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sensor's setpoint, door and fan as intervals of unchanged state."""
    return history.state_intervals(sensor_controls(spark, base_dir))


CONTROL_HISTORY_SQL = """
WITH e AS (SELECT id, ts_ms, seq, CASE WHEN kind = 'setpoint' THEN setpoint END AS s,
                  CASE kind WHEN 'door_open' THEN true WHEN 'door_close' THEN false END AS d,
                  CASE kind WHEN 'fan_on' THEN true WHEN 'fan_off' THEN false END AS f FROM sensor_controls),
known AS (SELECT id, ts_ms, seq, last_value(s IGNORE NULLS) OVER w AS setpoint, last_value(d IGNORE NULLS) OVER w AS door_open,
                 last_value(f IGNORE NULLS) OVER w AS fan_on FROM e
          WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
settled AS (SELECT * FROM known WHERE setpoint IS NOT NULL OR door_open IS NOT NULL OR fan_on IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id, ts_ms ORDER BY seq DESC) = 1),
changed AS (SELECT * FROM settled WINDOW w AS (PARTITION BY id ORDER BY ts_ms)
            QUALIFY row_number() OVER w = 1 OR setpoint IS DISTINCT FROM lag(setpoint) OVER w
            OR door_open IS DISTINCT FROM lag(door_open) OVER w OR fan_on IS DISTINCT FROM lag(fan_on) OVER w)
SELECT id, ts_ms AS from_ms, lead(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS to_ms, setpoint, door_open, fan_on FROM changed
"""


def alert_limit_backtest(spark: SparkSession, base_dir: str, cooldown_ms: int = COOLDOWN_MS) -> DataFrame:
    """How many alerts each active rule would have sent at nine limits around its own."""
    return limits.limit_backtest(readings(spark, base_dir), alert_rules(spark, base_dir), cooldown_ms)


def watermark_delay_choice(spark: SparkSession, base_dir: str,
                           shares: Sequence[int] = (500, 900, 950, 990, 999, 1000)) -> DataFrame:
    """The shortest watermark delay that keeps each wanted share (in thousandths) of the readings, and its losses."""
    return lateness.delay_choice(readings(spark, base_dir), shares)


WATERMARK_DELAY_CHOICE_SQL = """
WITH seen AS (SELECT id, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM readings),
needs AS (SELECT id, greatest(coalesce(latest - ts_ms + 1, 0), 0) AS need FROM seen),
kept AS (SELECT need, sum(count(*)) OVER (ORDER BY need) AS n FROM needs GROUP BY need),
chosen AS (SELECT share, min(need) AS delay_ms FROM (SELECT unnest([500, 900, 950, 990, 999, 1000]) AS share) JOIN kept
             ON n * 1000 >= share * (SELECT count(*) FROM readings) GROUP BY share)
SELECT share, delay_ms, count(need) AS lost, count(DISTINCT id) AS lost_sensors
FROM chosen LEFT JOIN needs ON need > delay_ms GROUP BY share, delay_ms
"""
