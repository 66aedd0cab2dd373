"""File sinks: headerless CSV, text lines, tagged side outputs and day-partitioned tables.

Batch writes append.  Streaming writes go through Spark's file sink, which
records committed files in its metadata log, so a restarted query neither
loses nor repeats a batch.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _csv_options(w):
    # Keep spaces in ids; quote with doubled quotes.
    return (w.option("header", "false").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").option("escape", '"'))


def write_csv(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Append ``cols`` as headerless CSV files into ``path``."""
    _csv_options(df.select(*cols).write.mode("append")).csv(path)


def csv_stream(df: DataFrame, path: str, cols: Sequence[str], checkpoint: str):
    """Streaming writer of headerless CSV (append-only output)."""
    return _csv_options(df.select(*cols).writeStream.format("csv").outputMode("append")) \
        .option("path", path).option("checkpointLocation", checkpoint)


def write_text(df: DataFrame, path: str, col: str) -> None:
    """Append one text line per row."""
    df.select(F.col(col).alias("value")).write.mode("append").text(path)


def text_stream(df: DataFrame, path: str, col: str, checkpoint: str):
    return (df.select(F.col(col).alias("value")).writeStream.format("text").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def write_tagged(df: DataFrame, tag_col: str, path: str, fmt: str = "parquet") -> None:
    """Deliver every tag to its own folder (``path/<tag_col>=<tag>``) in one pass."""
    df.write.mode("append").partitionBy(tag_col).format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    df.write.mode("append").partitionBy(partition_col).parquet(path)


def partitioned_stream(df: DataFrame, path: str, partition_col: str, checkpoint: str):
    """Exactly-once append into a Parquet table partitioned by ``partition_col``."""
    return (df.writeStream.format("parquet").outputMode("append").partitionBy(partition_col)
            .option("path", path).option("checkpointLocation", checkpoint))


def merge_new_records(df: DataFrame, path: str, key: Sequence[str]) -> int:
    """Append to the Parquet table at ``path`` only records whose ``key`` is not there yet.

    Records are de-duplicated on ``key`` first, so running the merge again on
    the same input adds nothing.  Returns the number of records appended.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(key))
    try:
        existing = spark.read.parquet(path).select(*key)
        fresh = fresh.join(existing, on=list(key), how="left_anti")
    except Exception as e:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(path)
    return n
