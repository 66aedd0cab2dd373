"""Window, watermark and late-data jobs over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import lateness, rollups, windows
from keyflux.sources.tables import readings


def _r(spark, base_dir, *cols):
    r = readings(spark, base_dir)
    return r.select(*cols) if cols else r


def event_time_window(spark: SparkSession, base_dir: str, size_ms: int = 10_000, use_sql: bool = False) -> DataFrame:
    """Count and mean per sensor and 10 s event-time window, by table operations or by SQL."""
    # Event-time attribute with a 2 s watermark; on a batch the watermark drops nothing.
    r = (_r(spark, base_dir, "id", "ts_ms", "temperature")
         .withColumn("rt", F.timestamp_millis("ts_ms")).withWatermark("rt", "2 seconds"))
    if use_sql:
        r.createOrReplaceTempView("readings_rt")
        return spark.sql(f"""
            SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp,
                   ts_ms - pmod(ts_ms, {size_ms}) + {size_ms} AS window_end
            FROM readings_rt
            GROUP BY id, ts_ms - pmod(ts_ms, {size_ms})""")
    return windows.tumble_count_avg(r, size_ms)


EVENT_TIME_WINDOW_SQL = """
SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end
FROM readings GROUP BY id, ts_ms - ((ts_ms % 10000) + 10000) % 10000
"""


def tumble_full_window(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    return windows.tumble_values(_r(spark, base_dir, "seq", "id", "ts_ms", "temperature"), size_ms)


def tumble_sum(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    return windows.tumble_sum_first(_r(spark, base_dir, "seq", "id", "ts_ms", "temperature"), size_ms)


TUMBLE_SUM_SQL = """
SELECT id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       min(seq) AS first_seq, arg_min(ts_ms, seq) AS first_ts_ms, sum(temperature) AS temp_sum
FROM readings GROUP BY id, ts_ms - ((ts_ms % 10000) + 10000) % 10000
"""


def window_all(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    return windows.window_all(_r(spark, base_dir, "ts_ms", "temperature"), size_ms)


WINDOW_ALL_SQL = """
SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end,
       count(*) AS cnt, avg(temperature) AS avg_temp, max(temperature) AS max_temp
FROM readings GROUP BY 1, 2
"""


def fn_array(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    return windows.sorted_distinct_values(_r(spark, base_dir, "id", "ts_ms", "temperature"), size_ms)


def count_window_avg(spark: SparkSession, base_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    return windows.count_window_sliding(_r(spark, base_dir, "seq", "id", "temperature"), size, slide)


def count_window_tumbling(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return windows.count_window_tumbling(_r(spark, base_dir, "seq", "id", "temperature"), n)


COUNT_WINDOW_TUMBLING_SQL = """
SELECT id, block, min(seq) AS first_seq, max(seq) AS last_seq, avg(temperature) AS avg_temp
FROM (SELECT id, seq, temperature,
             (row_number() OVER (PARTITION BY id ORDER BY seq) - 1) // 10 AS block
      FROM readings WHERE temperature IS NOT NULL)
GROUP BY id, block HAVING count(*) = 10
"""

COUNT_WINDOW_AVG_SQL = """
SELECT id, seq, CAST(least(10, n) AS INTEGER) AS n, avg_temp FROM (
  SELECT id, seq, row_number() OVER w AS n,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
  FROM readings WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE n % 2 = 0
"""


def over_rows_last_three(spark: SparkSession, base_dir: str, preceding: int = 2, use_sql: bool = False) -> DataFrame:
    """Per reading, count and mean over it and the sensor's 2 previous readings in event-time order.

    ``use_sql`` states the same frame as SQL with a named window clause; the
    table form splits a busy sensor over time buckets instead of one task.
    """
    r = _r(spark, base_dir, "seq", "id", "ts_ms", "temperature")
    if use_sql:
        r.createOrReplaceTempView("readings_frames")
        return spark.sql(f"""
            SELECT seq, id, ts_ms, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
            FROM readings_frames
            WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN {int(preceding)} PRECEDING AND CURRENT ROW)""")
    return windows.rows_frame_count_avg(r, preceding)


OVER_ROWS_LAST_THREE_SQL = """
SELECT seq, id, ts_ms, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY ts_ms, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def session_window(spark: SparkSession, base_dir: str, gap_ms: int = 60_000) -> DataFrame:
    return windows.sessions(_r(spark, base_dir, "seq", "id", "ts_ms", "temperature"), gap_ms)


SESSION_WINDOW_SQL = """
WITH o AS (
  SELECT id, ts_ms, temperature,
         CASE WHEN lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) IS NULL
                OR ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) > 60000 THEN 1 ELSE 0 END AS s
  FROM readings),
n AS (SELECT *, sum(s) OVER (PARTITION BY id ORDER BY ts_ms ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, min(ts_ms) AS session_start, max(ts_ms) + 60000 AS session_end, count(*) AS cnt,
       avg(temperature) AS avg_temp
FROM n GROUP BY id, sid
"""


def sensor_silence_gaps(spark: SparkSession, base_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    return windows.silence_gaps(_r(spark, base_dir, "id", "ts_ms"), gap_ms)


SENSOR_SILENCE_GAPS_SQL = """
SELECT id, a AS gap_start_ms, b AS gap_end_ms, b - a AS gap_ms FROM (
  SELECT id, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS a, ts_ms AS b
  FROM (SELECT DISTINCT id, ts_ms FROM readings))
WHERE b - a > 1800000
"""


def processing_time_count(spark: SparkSession, base_dir: str, size: str = "10 seconds") -> DataFrame:
    """Readings per sensor in tumbling windows of arrival time, counted incrementally."""
    r = _r(spark, base_dir, "id", "arrived_at")
    g = r.groupBy("id", F.window("arrived_at", size).alias("w")).agg(F.count(F.lit(1)).alias("cnt"))
    return g.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt")


PROCESSING_TIME_COUNT_SQL = """
SELECT id, time_bucket(INTERVAL 10 SECOND, arrived_at) AS window_start,
       time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS window_end, count(*) AS cnt
FROM readings GROUP BY 1, 2, 3
"""


def watermark_bounded(spark: SparkSession, base_dir: str, delay_ms: int = 1000) -> DataFrame:
    out = lateness.bounded_watermark(_r(spark, base_dir, "seq", "id", "ts_ms"), delay_ms)
    return out.select("seq", "id", "ts_ms", "wm", "behind")


WATERMARK_BOUNDED_SQL = """
SELECT seq, id, ts_ms, wm, coalesce(ts_ms <= wm, false) AS behind FROM (
  SELECT seq, id, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM readings)
"""


def watermark_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    out = lateness.ascending_watermark(_r(spark, base_dir, "seq", "id", "ts_ms"))
    return out.select("seq", "id", "ts_ms", "wm", "out_of_order")


WATERMARK_ASCENDING_SQL = """
SELECT seq, id, ts_ms, wm, coalesce(ts_ms < wm, false) AS out_of_order FROM (
  SELECT seq, id, ts_ms,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM readings)
"""

_CLASSIFY_SQL = """
WITH w AS (
  SELECT *, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
  FROM readings),
c AS (
  SELECT *, CASE WHEN wm IS NULL OR window_start + 4999 > wm THEN 'on_time'
                 WHEN window_start + 4999 + 60000 > wm THEN 'late_ok' ELSE 'too_late' END AS cls
  FROM w)
"""


def late_side_output(spark: SparkSession, base_dir: str, window_ms: int = 5000, delay_ms: int = 1000,
                     grace_ms: int = 60_000) -> DataFrame:
    """Every reading classed on time, late within grace, or too late for its window.

    ``too_late`` rows are the late output; ``keyflux.sinks.files.write_tagged``
    delivers them separately.
    """
    out = lateness.classify_lateness(_r(spark, base_dir, "seq", "id", "ts_ms"), window_ms, delay_ms, grace_ms)
    return out.select("seq", "id", "window_start", "cls")


LATE_SIDE_OUTPUT_SQL = _CLASSIFY_SQL + "SELECT seq, id, window_start, cls FROM c"


def allowed_lateness(spark: SparkSession, base_dir: str, window_ms: int = 5000, delay_ms: int = 1000,
                     grace_ms: int = 60_000) -> DataFrame:
    c = lateness.classify_lateness(_r(spark, base_dir, "seq", "id", "ts_ms"), window_ms, delay_ms, grace_ms)
    return lateness.allowed_lateness_counts(c, window_ms)


ALLOWED_LATENESS_SQL = _CLASSIFY_SQL + """
SELECT id, window_start, window_start + 5000 AS window_end, count(*) AS cnt,
       max(CASE WHEN cls = 'on_time' THEN 1 ELSE 0 END) + sum(CASE WHEN cls = 'late_ok' THEN 1 ELSE 0 END) AS firings
FROM c WHERE cls <> 'too_late' GROUP BY id, window_start
"""


def event_time_max_late(spark: SparkSession, base_dir: str, window_ms: int = 5000, delay_ms: int = 1000,
                        grace_ms: int = 60_000) -> DataFrame:
    result, _late = lateness.window_max_by_with_lateness(
        _r(spark, base_dir, "seq", "id", "ts_ms", "temperature"), window_ms, delay_ms, grace_ms)
    return result


EVENT_TIME_MAX_LATE_SQL = _CLASSIFY_SQL + """
SELECT id, window_start, window_start + 5000 AS window_end,
       arg_max(seq, (temperature, -seq)) AS seq, arg_max(ts_ms, (temperature, -seq)) AS ts_ms,
       max(temperature) AS temperature
FROM c WHERE cls <> 'too_late' AND temperature IS NOT NULL GROUP BY id, window_start
"""

TUMBLE_FULL_WINDOW_SQL = """
SELECT id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS cnt,
       list(temperature ORDER BY seq) AS temps
FROM readings GROUP BY 1, 2
"""

FN_ARRAY_SQL = """
SELECT id, window_start, vals, CAST(len(vals) AS INTEGER) AS n_vals, vals[1] AS min_val FROM (
  SELECT id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start,
         list(DISTINCT temperature ORDER BY temperature) AS vals
  FROM readings WHERE temperature IS NOT NULL GROUP BY 1, 2)
"""


def location_rollup_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly temperature figures for every site, hall, line and oven, and for the whole fleet."""
    return rollups.by_location(rollups.sensor_windows(readings(spark, base_dir).select("id", "ts_ms", "temperature")))


LOCATION_ROLLUP_HOURLY_SQL = """
WITH p AS (SELECT seq, id, ts_ms, temperature, string_split(id, '/') AS parts FROM readings),
l AS (SELECT *, unnest(list_distinct(list_concat([''], list_transform(range(1, len(parts)), lambda n: array_to_string(parts[1:n], '/'))))) AS location
      FROM p)
SELECT location, ts_ms - ((ts_ms % 3600000) + 3600000) % 3600000 AS window_start, count(DISTINCT id) AS sensors,
       count(*) AS readings, avg(temperature) AS avg_temp, max(temperature) AS max_temp
FROM l GROUP BY 1, 2
"""
