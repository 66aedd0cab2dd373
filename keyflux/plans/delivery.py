"""Delivery jobs: what each keyed or append-only sink ends up holding.

Each function returns the rows a sink receives (or its final state, for
keyed sinks).  The writers in ``keyflux.sinks`` deliver them; the streaming
runners in ``keyflux.streaming.jobs`` feed the same transformations from a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions import records
from keyflux.functions.numbers import double_text
from keyflux.operators.quality import utc_day
from keyflux.plans.messages import topic_frame
from keyflux.sources.tables import order_msgs, readings


def latest_per_key(df: DataFrame, key: str = "id", value: str = "temperature", order_col: str = "seq") -> DataFrame:
    """The value of the latest arrival per key among rows with a value (last arrival wins)."""
    base = df.where(F.col(value).isNotNull())
    return base.groupBy(key).agg(F.max_by(F.col(value), F.col(order_col)).alias(value))


def latest_temp_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of hash ``sensor_temp``: sensor id -> latest temperature text."""
    latest = latest_per_key(readings(spark, base_dir).select("seq", "id", "temperature"))
    return latest.select(F.col("id").alias("field"), double_text("temperature").alias("value"))


LATEST_TEMP_HASH_SQL = """
SELECT id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value
FROM readings WHERE temperature IS NOT NULL GROUP BY id
"""


def latest_temp_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of table ``sensor_temp``: sensor id and latest temperature."""
    latest = latest_per_key(readings(spark, base_dir).select("seq", "id", "temperature"))
    return latest.select("id", F.col("temperature").alias("temp"))


LATEST_TEMP_TABLE_SQL = """
SELECT id, arg_max(temperature, seq) AS temp FROM readings WHERE temperature IS NOT NULL GROUP BY id
"""


def readings_index_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One text-only search document per reading, identified by ``seq``."""
    r = readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature")
    return r.select("seq", "id", double_text("temperature").alias("temp"), F.col("ts_ms").cast("string").alias("ts"))


def readings_with_event_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings plus ``event_day`` (UTC date of ``ts_ms``), the partition column of the table."""
    r = readings(spark, base_dir)
    return r.select("seq", "id", "ts_ms", "temperature", "arrived_at", utc_day("ts_ms").alias("event_day"))


READINGS_WITH_EVENT_DAY_SQL = """
SELECT seq, id, ts_ms, temperature, arrived_at, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_day FROM readings
"""


def order_messages(spark: SparkSession, base_dir: str, part_no: int = 0) -> DataFrame:
    """Keyed JSON order messages for one topic partition."""
    o = order_msgs(spark, base_dir)
    return o.select("order_id", F.col("order_id").cast("string").alias("msg_key"), F.lit(part_no).alias("part_no"),
                    records.json_object(id=F.col("order_id"), orderType=F.col("order_type")).alias("value"))


def order_topic_frame(spark: SparkSession, base_dir: str, topic: str = "orders", part_no: int = 0) -> DataFrame:
    """The order messages as the topic writer takes them: with their key, for the given partition."""
    return topic_frame(order_messages(spark, base_dir, part_no), topic, F.col("msg_key"), F.col("part_no"))


READINGS_INDEX_DOCUMENTS_SQL = """
SELECT seq, id, CAST(temperature AS VARCHAR) AS temp, CAST(ts_ms AS VARCHAR) AS ts FROM readings
"""

ORDER_MESSAGES_SQL = """
SELECT order_id, CAST(order_id AS VARCHAR) AS msg_key, 0 AS part_no,
       '{"id":' || CAST(order_id AS VARCHAR) || coalesce(',"orderType":' || to_json(order_type)::VARCHAR, '') || '}' AS value
FROM order_msgs
"""
