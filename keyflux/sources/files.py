"""File sources: text lines with their line numbers, and headerless CSV tables.

A text file has no order column, so ``read_lines`` numbers lines itself:
one small aggregate counts the lines of each block of a file, running offsets
over that table in order of path and block start are broadcast back, and every
line gets its block's offset plus its position in the block.  Spark reads the
largest blocks first, so partition order is not file order.  The lines
themselves are never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` as ``line_id`` (0-based, file order) and ``line``."""
    block = ["__file", "__start"]
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("__file"), F.col("_metadata.file_block_start").alias("__start"),
        F.monotonically_increasing_id().alias("__m"), F.col("value").alias("line"))
    counts = text.groupBy(*block).agg(F.count(F.lit(1)).alias("__c"), F.min("__m").alias("__first"))
    before = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, "__first", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    # One row per block: bounded by the number of input splits, not by the lines.
    numbered = text.join(F.broadcast(offsets), on=block, how="inner")
    return numbered.select((F.col("__off") + F.col("__m") - F.col("__first")).alias("line_id"), "line")


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in a folder as a stream of lines (``value``)."""
    r = spark.readStream.format("text")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket (not replayable; for demos and debugging)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def read_csv_table(spark: SparkSession, path: str, schema: str, view: str | None = None, strict: bool = True,
                   stream: bool = False) -> DataFrame:
    """Headerless CSV with a fixed schema, optionally registered as a temporary view.

    ``strict`` fails on a malformed row (the schema is binding); use the
    parsers in ``keyflux.operators.parsing`` to quarantine bad rows instead.
    """
    r = (spark.readStream if stream else spark.read).schema(schema).option("header", "false")
    r = r.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    df = r.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df
