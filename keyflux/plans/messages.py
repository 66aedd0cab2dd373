"""Jobs over landed topic records (``sensor_messages``).

Landed copies of one record share ``(topic, part_no, msg_offset)`` and are
merged first.  CSV payloads ``id,ts_ms,temperature`` are parsed strictly:
rejected records go to a quarantine output with a reason, and the job never
fails on a bad record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions import records
from keyflux.functions.numbers import decimal_text_to_double, double_text
from keyflux.functions.text import split_fields
from keyflux.operators import parsing
from keyflux.operators.windows import with_window
from keyflux.sinks import kafka
from keyflux.sources.tables import sensor_messages

CSV_TOPIC = "sensor-csv"
KEY = parsing.RECORD_KEY


def topic_records(spark: SparkSession, base_dir: str, topic: str | None = CSV_TOPIC) -> DataFrame:
    """Distinct records of one topic (all topics when ``topic`` is None)."""
    m = sensor_messages(spark, base_dir)
    if topic is not None:
        m = m.where(F.col("topic") == topic)
    return parsing.distinct_records(m)


def checked_readings(spark: SparkSession, base_dir: str, topic: str = CSV_TOPIC) -> DataFrame:
    """Distinct records of a CSV topic with typed fields and a reject ``reason``."""
    recs = topic_records(spark, base_dir, topic).select(*KEY, "payload")
    return parsing.parse_readings_checked(recs)


def quarantine(spark: SparkSession, base_dir: str, topic: str = CSV_TOPIC) -> DataFrame:
    """Rejected records with their reason."""
    return parsing.quarantined(checked_readings(spark, base_dir, topic)).select(*KEY, "payload", "reason")


def parse_readings_strict(spark: SparkSession, base_dir: str, topic: str = CSV_TOPIC) -> DataFrame:
    return parsing.valid_readings(checked_readings(spark, base_dir, topic)).select(*KEY, "id", "ts_ms", "temperature")


_DISTINCT_CSV = """
WITH recs AS (SELECT DISTINCT topic, part_no, msg_offset, payload FROM sensor_messages WHERE topic = 'sensor-csv'),
f AS (SELECT *, CASE WHEN payload = '' THEN [''] ELSE string_split(regexp_replace(payload, ',+$', ''), ',') END AS fl
      FROM recs WHERE payload IS NOT NULL),
p AS (SELECT topic, part_no, msg_offset, payload, fl,
             CASE WHEN len(fl) >= 1 AND NOT (payload <> '' AND regexp_replace(payload, ',+$', '') = '') THEN fl[1] END AS id,
             CASE WHEN regexp_full_match(fl[2], '-?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS ts_ms,
             CASE WHEN regexp_full_match(trim(fl[3], ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(fl[3], ' ') AS DOUBLE) END AS temperature
      FROM f),
v AS (SELECT * FROM p WHERE len(fl) >= 3 AND ts_ms IS NOT NULL AND temperature IS NOT NULL
        AND NOT (payload <> '' AND regexp_replace(payload, ',+$', '') = ''))
"""

PARSE_READINGS_STRICT_SQL = _DISTINCT_CSV + "SELECT topic, part_no, msg_offset, id, ts_ms, temperature FROM v"


def valid_where(spark: SparkSession, base_dir: str, condition: Column, topic: str = CSV_TOPIC) -> DataFrame:
    """Distinct valid CSV records that meet ``condition``.

    Landed copies are equal, so they are filtered first and only what is left
    is shuffled to remove copies.
    """
    m = sensor_messages(spark, base_dir).where(F.col("topic") == topic).select(*KEY, "payload")
    valid = parsing.valid_readings(parsing.parse_readings_checked(m)).select(*KEY, "id", "ts_ms", "temperature")
    return parsing.distinct_records(valid.where(condition))


def parse_readings_lenient(spark: SparkSession, base_dir: str, topic: str = CSV_TOPIC) -> DataFrame:
    recs = topic_records(spark, base_dir, topic).select(*KEY, "payload")
    return parsing.parse_readings_lenient(recs).select(*KEY, "id", "ts_ms", "temperature", "valid")


def csv_group_count_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and mean temperature per sensor over valid CSV records."""
    v = parse_readings_strict(spark, base_dir)
    return v.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"))


CSV_GROUP_COUNT_AVG_SQL = _DISTINCT_CSV + "SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp FROM v GROUP BY id"


def csv_filter_to_csv(spark: SparkSession, base_dir: str, target: str = "sensor_3") -> DataFrame:
    """Valid records of one sensor; ``keyflux.sinks.files.write_csv`` writes (id, temperature)."""
    return valid_where(spark, base_dir, F.col("id") == target).select(*KEY, "id", "temperature")


CSV_FILTER_TO_CSV_SQL = _DISTINCT_CSV + """
SELECT topic, part_no, msg_offset, id, temperature FROM v WHERE id = 'sensor_3'
"""


def filter_threshold(spark: SparkSession, base_dir: str, t: float = 37.0) -> DataFrame:
    """Raw CSV lines whose third field, read as a number, is above ``t``."""
    recs = sensor_messages(spark, base_dir).where(F.col("topic") == CSV_TOPIC).select(*KEY, "payload")
    third = decimal_text_to_double(F.trim(F.get(split_fields(F.col("payload")), 2)))
    return parsing.distinct_records(recs.where(third > t)).select(*KEY, F.col("payload").alias("line"))


FILTER_THRESHOLD_SQL = _DISTINCT_CSV + """
SELECT topic, part_no, msg_offset, payload AS line FROM p WHERE len(fl) >= 3 AND temperature > 37
"""


def flatmap_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = topic_records(spark, base_dir).select(*KEY, "payload")
    return recs.select(*KEY, F.posexplode(split_fields(F.col("payload"))).alias("pos", "field"))


def fn_split(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = topic_records(spark, base_dir).where(F.col("payload").isNotNull()).select(*KEY, "payload")
    return recs.select(*KEY, split_fields(F.col("payload")).alias("fields")).withColumn("n_fields", F.size("fields"))


def sensor_file_to_topic(spark: SparkSession, base_dir: str, style: str = records.BRACES) -> DataFrame:
    """Record text of each valid CSV line, to publish with a null key."""
    v = parse_readings_strict(spark, base_dir)
    return v.select(*KEY, records.record_text(style=style).alias("value"))


def topic_csv_filter_etl(spark: SparkSession, base_dir: str, target: str = "sensor_3") -> DataFrame:
    """``id,temperature`` messages of one sensor, for topic-to-topic ETL."""
    v = valid_where(spark, base_dir, F.col("id") == target)
    return v.select(*KEY, F.concat(F.col("id"), F.lit(","), double_text("temperature")).alias("value"))


def topic_frame(values: DataFrame, topic: str, key: Column | None = None, partition: Column | None = None) -> DataFrame:
    """Messages of a job's ``value`` column for ``keyflux.sinks.kafka.write_batch`` or ``write_stream``.

    Without a ``partition`` the producer chooses one, by key if there is one.
    """
    return kafka.messages(values, F.col("value"), key, topic, partition)


def topic_count_avg_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final documents of the per-sensor count and mean index (one per id)."""
    v = parse_readings_strict(spark, base_dir)
    return v.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("temp"))


TOPIC_COUNT_AVG_UPSERT_SQL = _DISTINCT_CSV + "SELECT id, count(*) AS cnt, avg(temperature) AS temp FROM v GROUP BY id"


def messages_to_window_stats(spark: SparkSession, base_dir: str, size_ms: int = 10_000) -> DataFrame:
    v = with_window(parse_readings_strict(spark, base_dir), "ts_ms", size_ms)
    g = v.groupBy("id", "window_start").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"),
                                            F.max("temperature").alias("max_temp"))
    return g.select("id", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "cnt", "avg_temp", "max_temp")


MESSAGES_TO_WINDOW_STATS_SQL = _DISTINCT_CSV + """
SELECT id, ts_ms - ((ts_ms % 10000) + 10000) % 10000 + 10000 AS window_end, count(*) AS cnt,
       avg(temperature) AS avg_temp, max(temperature) AS max_temp
FROM v GROUP BY 1, 2
"""


def partition_consumer(spark: SparkSession, base_dir: str, topic: str = CSV_TOPIC, part_no: int = 0) -> DataFrame:
    """Offset, key and value of every record of one topic partition, from the earliest offset."""
    m = sensor_messages(spark, base_dir).where((F.col("topic") == topic) & (F.col("part_no") == part_no))
    return parsing.distinct_records(m).select("msg_offset", "msg_key", F.col("payload").alias("value"))


PARTITION_CONSUMER_SQL = """
SELECT DISTINCT msg_offset, msg_key, payload AS value FROM sensor_messages
WHERE topic = 'sensor-csv' AND part_no = 0
"""


def topic_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record with a payload, as archived lines."""
    recs = topic_records(spark, base_dir, None).where(F.col("payload").isNotNull())
    return recs.select(*KEY, F.col("payload").alias("value"))


TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT topic, part_no, msg_offset, payload AS value FROM sensor_messages WHERE payload IS NOT NULL
"""


def dedupe_landed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = topic_records(spark, base_dir, None)
    return recs.select(*KEY, "msg_key", "payload", "broker_ts")


DEDUPE_LANDED_MESSAGES_SQL = """
SELECT DISTINCT topic, part_no, msg_offset, msg_key, payload, broker_ts FROM sensor_messages
"""

_CSV_FIELDS = """
WITH recs AS (SELECT DISTINCT topic, part_no, msg_offset, payload FROM sensor_messages WHERE topic = 'sensor-csv'),
f AS (SELECT topic, part_no, msg_offset, payload,
             CASE WHEN payload IS NULL THEN NULL
                  WHEN payload = '' THEN ['']
                  WHEN regexp_replace(payload, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(payload, ',+$', ''), ',') END AS fl
      FROM recs)
"""

FN_SPLIT_SQL = _CSV_FIELDS + """
SELECT topic, part_no, msg_offset, fl AS fields, CAST(len(fl) AS INTEGER) AS n_fields FROM f WHERE payload IS NOT NULL
"""

FLATMAP_FIELDS_SQL = _CSV_FIELDS + """
SELECT topic, part_no, msg_offset, CAST(i - 1 AS INTEGER) AS pos, fl[i] AS field
FROM (SELECT *, unnest(range(1, len(fl) + 1)) AS i FROM f WHERE payload IS NOT NULL AND len(fl) > 0)
"""

PARSE_READINGS_LENIENT_SQL = _CSV_FIELDS + """
SELECT topic, part_no, msg_offset, id, ts_ms, temperature,
       id IS NOT NULL AND ts_ms IS NOT NULL AND temperature IS NOT NULL AS valid
FROM (SELECT topic, part_no, msg_offset,
             CASE WHEN len(fl) >= 1 THEN fl[1] END AS id,
             CASE WHEN regexp_full_match(fl[2], '-?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END AS ts_ms,
             CASE WHEN regexp_full_match(trim(fl[3], ' '), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(fl[3], ' ') AS DOUBLE) END AS temperature
      FROM f)
"""

SENSOR_FILE_TO_TOPIC_SQL = _DISTINCT_CSV + """
SELECT topic, part_no, msg_offset,
       'SensorReading{id=''' || id || ''', timestamp=' || CAST(ts_ms AS VARCHAR) || ', temperature='
       || CAST(temperature AS VARCHAR) || '}' AS value
FROM v
"""

TOPIC_CSV_FILTER_ETL_SQL = _DISTINCT_CSV + """
SELECT topic, part_no, msg_offset, id || ',' || CAST(temperature AS VARCHAR) AS value FROM v WHERE id = 'sensor_3'
"""
