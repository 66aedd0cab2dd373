"""Approximate aggregates with bounded error and bounded memory per group.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a
Greenwald-Khanna summary; both merge partial sketches, so a hot key's rows
are summarised in many tasks before one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators.windows import HOUR_MS, window_start


def distinct_per_window(df: DataFrame, key: str = "id", ts_col: str = "ts_ms", size_ms: int = HOUR_MS,
                        rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``key`` values per epoch-aligned window."""
    return (df.groupBy(window_start(ts_col, size_ms).alias("window_start"))
            .agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_ids")))


def quantiles(df: DataFrame, key: str = "id", value: str = "temperature",
              probs: tuple[float, ...] = (0.5, 0.95, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles (actual values of the group) per key."""
    base = df.where(F.col(value).isNotNull())
    g = base.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx(value, list(probs), accuracy).alias("__q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return g.select(key, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
