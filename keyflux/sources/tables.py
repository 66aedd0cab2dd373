"""Typed readers for the sensor tables.

Every table is one Parquet dataset in a folder.  The readers only name the
path and the columns; Spark prunes unread columns and pushes filters into
the scan, so callers should select what they need as early as they can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
SENSOR_MESSAGES = "sensor_messages"
SENSOR_CONTROLS = "sensor_controls"
KV_PAIRS = "kv_pairs"
TEXT_LINES = "text_lines"
MEMBER_LINES = "member_lines"
ORDER_MSGS = "order_msgs"
ALERT_RULES = "alert_rules"

# Schemas of the sensor tables, as DDL, for stream readers (file streams need
# a schema up front) and for building small inputs of the same shape.
SCHEMAS = {
    READINGS: "seq bigint, id string, ts_ms bigint, temperature double, arrived_at timestamp",
    SENSOR_MESSAGES: "topic string, part_no int, msg_offset bigint, msg_key string, payload string, broker_ts timestamp",
    SENSOR_CONTROLS: "seq bigint, id string, ts_ms bigint, kind string, setpoint double, arrived_at timestamp",
    KV_PAIRS: "seq bigint, pair_key string, pair_value bigint, sub_key string, ts_ms bigint",
    TEXT_LINES: "line_id bigint, source string, line string, arrived_at timestamp",
    MEMBER_LINES: "line_no bigint, line string",
    ORDER_MSGS: "order_id bigint, order_type string, placed_at timestamp",
    ALERT_RULES: "rule_id bigint, id_prefix string, min_temp double, max_temp double, severity string, active boolean",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, READINGS)


def sensor_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SENSOR_MESSAGES)


def sensor_controls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SENSOR_CONTROLS)


def kv_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, KV_PAIRS)


def text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TEXT_LINES)


def member_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MEMBER_LINES)


def order_msgs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ORDER_MSGS)


def alert_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ALERT_RULES)
