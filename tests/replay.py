"""Replay a table as a file stream, in order.

The rows are cut into ``chunks`` consecutive ranges of ``order_col`` and each
range is appended as its own file, oldest first, so a file stream source with
``maxFilesPerTrigger=1`` delivers them as ordered micro-batches.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_replay_files(df: DataFrame, folder: str, order_col: str, chunks: int = 4) -> int:
    bounds = df.agg(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return 0
    width = (hi - lo) // chunks + 1
    chunk = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width))
    for i in range(chunks):
        part = df.where(chunk == i)
        part.coalesce(1).sortWithinPartitions(order_col).write.mode("append").parquet(folder)
        time.sleep(0.02)
    return chunks
