"""Stateless jobs over readings: filters, projections, routing and scalar functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions import records
from keyflux.functions.hashing import register_hash_function, scaled_string_hash
from keyflux.functions.numbers import double_text, round_half_up, two_decimals
from keyflux.operators import joins, routing
from keyflux.operators.windows import window_start
from keyflux.sources.tables import readings


def filter_prefix(spark: SparkSession, base_dir: str, prefix: str = "sensor_1") -> DataFrame:
    """Readings whose id starts with ``prefix`` (case-sensitive, no trimming)."""
    r = readings(spark, base_dir)
    return r.where(F.col("id").startswith(prefix)).select("seq", "id", "ts_ms", "temperature", "arrived_at")


FILTER_PREFIX_SQL = """
SELECT seq, id, ts_ms, temperature, arrived_at FROM readings WHERE starts_with(id, 'sensor_1')
"""


def select_where(spark: SparkSession, base_dir: str, target: str = "sensor_3", use_sql: bool = False) -> DataFrame:
    """Id and temperature of one sensor, through table operations or SQL over a view."""
    r = readings(spark, base_dir)
    if use_sql:
        r.createOrReplaceTempView("readings_view")
        return spark.sql("SELECT seq, id, temperature FROM readings_view WHERE id = :target", args={"target": target})
    return r.select("seq", "id", "temperature").where(F.col("id") == target)


SELECT_WHERE_SQL = """
SELECT seq, id, temperature FROM readings WHERE id = 'sensor_3'
"""


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir)
    return r.select("seq", "id", "temperature", F.char_length("id").alias("id_len"))


MAP_PROJECT_SQL = """
SELECT seq, id, temperature, CAST(length(id) AS INTEGER) AS id_len FROM readings
"""


def split_select(spark: SparkSession, base_dir: str, threshold: float = 37.0, tags=("high", "low")) -> DataFrame:
    r = readings(spark, base_dir)
    return routing.split_select(r, threshold, tags).select("seq", "id", "temperature", "tag")


SPLIT_SELECT_SQL = """
SELECT seq, id, temperature, CASE WHEN temperature > 37 THEN 'high' ELSE 'low' END AS tag
FROM readings WHERE temperature IS NOT NULL
"""


def union_all(spark: SparkSession, base_dir: str, threshold: float = 37.0) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    return routing.union_branches(r, threshold)


UNION_ALL_SQL = """
SELECT seq, id, ts_ms, temperature, 'high' AS branch FROM readings WHERE temperature > 37
UNION ALL
SELECT seq, id, ts_ms, temperature, 'low' AS branch FROM readings WHERE temperature <= 37
UNION ALL
SELECT seq, id, ts_ms, temperature, 'all' AS branch FROM readings WHERE temperature IS NOT NULL
"""


def high_low_side_output(spark: SparkSession, base_dir: str, threshold: float = 37.0) -> DataFrame:
    """Readings tagged ``main`` (above threshold) or ``lowTemp``; null temperatures go nowhere.

    ``keyflux.sinks.files.write_tagged`` delivers the two tags to separate
    folders from this one pass.
    """
    r = readings(spark, base_dir).where(F.col("temperature").isNotNull())
    return r.select("seq", "id", "temperature",
                    routing.tag_by_threshold(F.col("temperature"), threshold, "main", "lowTemp").alias("output"))


HIGH_LOW_SIDE_OUTPUT_SQL = """
SELECT seq, id, temperature, CASE WHEN temperature > 37 THEN 'main' ELSE 'lowTemp' END AS output
FROM readings WHERE temperature IS NOT NULL
"""


def split_connect_warning(spark: SparkSession, base_dir: str, threshold: float = 37.0) -> DataFrame:
    return routing.connect_status(readings(spark, base_dir), threshold)


SPLIT_CONNECT_WARNING_SQL = """
SELECT seq, id, CASE WHEN temperature > 37 THEN temperature END AS temperature,
       CASE WHEN temperature > 37 THEN 'high temp warning' ELSE 'normal' END AS status
FROM readings WHERE temperature IS NOT NULL
"""


def sink_console(spark: SparkSession, base_dir: str, label: str = "sensor") -> DataFrame:
    """Readings prefixed with a label, as printed by ``keyflux.sinks.console``."""
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    return routing.labelled(r, label)


SINK_CONSOLE_SQL = """
SELECT 'sensor' AS label, seq, id, ts_ms, temperature FROM readings
"""


def fn_string(spark: SparkSession, base_dir: str, prefix: str = "sensor_1") -> DataFrame:
    ids = readings(spark, base_dir).select("id").distinct()
    return ids.select("id", F.char_length("id").alias("len"), F.substring("id", 1, 2).alias("head"),
                      F.substring("id", 3, 1 << 30).alias("tail"), F.col("id").startswith(prefix).alias("has_prefix"))


FN_STRING_SQL = """
SELECT id, CAST(length(id) AS INTEGER) AS len, substring(id, 1, 2) AS head, substring(id, 3) AS tail,
       starts_with(id, 'sensor_1') AS has_prefix
FROM (SELECT DISTINCT id FROM readings)
"""


def fn_cast_format(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir)
    return r.select("seq", two_decimals("temperature").alias("temp_2dp"), double_text("temperature").alias("temp_text"),
                    F.col("ts_ms").cast("string").alias("ts_text"))


def fn_math(spark: SparkSession, base_dir: str, floor_value: float = 0.0) -> DataFrame:
    r = readings(spark, base_dir)
    t = F.col("temperature")
    return r.select("seq", round_half_up(t).alias("rnd"), F.abs(t).alias("abs_temp"),
                    F.when(t.isNotNull(), F.greatest(t, F.lit(floor_value))).alias("capped"))


FN_MATH_SQL = """
SELECT seq, CAST(floor(temperature + 0.5) AS BIGINT) AS rnd, abs(temperature) AS abs_temp,
       CASE WHEN temperature IS NOT NULL THEN greatest(temperature, 0.0) END AS capped
FROM readings
"""


def fn_time(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    r = readings(spark, base_dir)
    ws = window_start("ts_ms", size_ms)
    return r.select("seq", F.timestamp_millis("ts_ms").alias("event_ts"), ws.alias("window_start_ms"),
                    (ws + F.lit(size_ms)).alias("window_end_ms"),
                    (F.floor(F.unix_micros("arrived_at") / 1000) - F.col("ts_ms")).cast("bigint").alias("delay_ms"))


FN_TIME_SQL = """
SELECT seq, make_timestamp(ts_ms * 1000) AS event_ts,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms,
       ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end_ms,
       CAST(floor(epoch_us(arrived_at) / 1000) AS BIGINT) - ts_ms AS delay_ms
FROM readings
"""


def fn_record_text(spark: SparkSession, base_dir: str, style: str = records.BRACES) -> DataFrame:
    r = readings(spark, base_dir)
    return r.select("seq", records.record_text(style=style).alias("text"))


def fn_json_csv_map(spark: SparkSession, base_dir: str) -> DataFrame:
    r = readings(spark, base_dir)
    return r.select("seq", records.reading_json().alias("as_json"), records.reading_csv().alias("as_csv"),
                    records.reading_map().alias("as_map"))


def udf_scalar_hash(spark: SparkSession, base_dir: str, factor: int = 23, use_sql: bool = False) -> DataFrame:
    """The registered string hash of each distinct id, from table operations or SQL."""
    ids = readings(spark, base_dir).select("id").distinct()
    if use_sql:
        name = register_hash_function(spark, "id_hash")
        ids.createOrReplaceTempView("reading_ids")
        return spark.sql(f"SELECT id, {name}(id, {int(factor)}) AS hash FROM reading_ids")
    return ids.select("id", scaled_string_hash("id", factor).alias("hash"))


def lateral_split_id(spark: SparkSession, base_dir: str, use_sql: bool = False) -> DataFrame:
    r = readings(spark, base_dir).select("seq", "id")
    if use_sql:
        name = joins.register_split_id(spark, "split_id")
        r.createOrReplaceTempView("reading_ids_seq")
        return spark.sql(f"SELECT r.seq, r.id, s.location_no, s.area_no FROM reading_ids_seq r, LATERAL {name}(r.id) s")
    return joins.lateral_split_id(r)


LATERAL_SPLIT_ID_SQL = """
SELECT seq, id, substring(id, 1, 2) AS location_no, substring(id, 3) AS area_no
FROM readings WHERE length(id) >= 2
"""

FN_CAST_FORMAT_SQL = """
SELECT seq, CAST(CAST(round_even(temperature, 2) AS DECIMAL(38, 2)) AS VARCHAR) AS temp_2dp,
       CAST(temperature AS VARCHAR) AS temp_text, CAST(ts_ms AS VARCHAR) AS ts_text
FROM readings
"""

FN_RECORD_TEXT_SQL = """
SELECT seq, 'SensorReading{id=''' || id || ''', timestamp=' || CAST(ts_ms AS VARCHAR) || ', temperature='
       || coalesce(CAST(temperature AS VARCHAR), 'null') || '}' AS text
FROM readings
"""

FN_JSON_CSV_MAP_SQL = """
SELECT seq,
       '{"id":' || to_json(id)::VARCHAR || ',"timestamp":' || CAST(ts_ms AS VARCHAR)
         || coalesce(',"temperature":' || CAST(temperature AS VARCHAR), '') || '}' AS as_json,
       CASE WHEN regexp_matches(id, '[,"\r\n]') THEN '"' || replace(id, '"', '""') || '"' ELSE id END
         || ',' || CAST(ts_ms AS VARCHAR) || ',' || coalesce(CAST(temperature AS VARCHAR), '') AS as_csv,
       MAP {'id': id, 'temp': CAST(temperature AS VARCHAR), 'ts': CAST(ts_ms AS VARCHAR)} AS as_map
FROM readings
"""
