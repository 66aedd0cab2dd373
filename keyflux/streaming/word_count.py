"""Streaming word count over a line-delimited text source.

    python -m keyflux.streaming.word_count --host HOST --port PORT [--checkpoint DIR]

Reads lines from a socket text source, cuts them into words at single spaces
or tabs, and prints one row per word occurrence with the word's running
count.  A socket source cannot be replayed after a failure; use a file or
topic source where restarts must not lose lines.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyflux.streaming.jobs import running_word_count_stream


def main(argv=None) -> None:
    p = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--host", required=True)
    p.add_argument("--port", type=int, required=True)
    p.add_argument("--checkpoint", default=None)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("word-count").getOrCreate()
    lines = (spark.readStream.format("socket").option("host", args.host).option("port", args.port).load()
             .select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))
    out = running_word_count_stream(lines).writeStream.format("console").option("truncate", "false")
    if args.checkpoint:
        out = out.option("checkpointLocation", args.checkpoint)
    out.start().awaitTermination()


if __name__ == "__main__":
    main()
