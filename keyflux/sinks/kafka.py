"""Topic messages: Kafka-shaped frames, and the Kafka reader and writer.

A Kafka-shaped frame has ``key`` (string or null), ``value`` (string), and
optionally ``topic`` and ``partition``; Spark's Kafka sink writes exactly
those columns.  The reader and writer need the Spark Kafka connector on the
classpath; without it they raise ``KafkaConnectorMissing``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class KafkaConnectorMissing(RuntimeError):
    pass


def messages(df: DataFrame, value: Column, key: Column | None = None, topic: str | None = None,
             partition: int | Column | None = None) -> DataFrame:
    cols = [(key if key is not None else F.lit(None).cast("string")).alias("key"), value.cast("string").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    if partition is not None:
        p = partition if isinstance(partition, Column) else F.lit(int(partition))
        cols.append(p.cast("int").alias("partition"))
    return df.select(*cols)


def _check(spark: SparkSession) -> None:
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
    except Exception as e:
        raise KafkaConnectorMissing("the spark-sql-kafka connector is not on the classpath") from e


def write_batch(df: DataFrame, bootstrap: str, topic: str | None = None, options: dict | None = None) -> None:
    """Publish a Kafka-shaped frame; producer settings (``kafka.*``) come from ``options``."""
    _check(df.sparkSession)
    w = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    if topic:
        w = w.option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()


def write_stream(df: DataFrame, bootstrap: str, checkpoint: str, topic: str | None = None, options: dict | None = None):
    _check(df.sparkSession)
    w = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("checkpointLocation", checkpoint))
    if topic:
        w = w.option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w


def read(spark: SparkSession, bootstrap: str, subscribe: str | None = None, assign: str | None = None,
         starting_offsets: str = "earliest", stream: bool = True, options: dict | None = None) -> DataFrame:
    """Topic records as ``topic, part_no, msg_offset, msg_key, payload, broker_ts``.

    ``assign`` takes Spark's JSON form, e.g. ``{"sensor-csv":[0]}``, to read
    one partition; consumed offsets live in the query checkpoint.
    """
    _check(spark)
    r = (spark.readStream if stream else spark.read).format("kafka").option("kafka.bootstrap.servers", bootstrap)
    r = r.option("subscribe", subscribe) if subscribe else r.option("assign", assign)
    r = r.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    raw = r.load()
    return raw.select("topic", F.col("partition").alias("part_no"), F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
                      F.col("timestamp").alias("broker_ts"))
