"""Grouped and running aggregates.

Running aggregates emit one row per input row; they are computed with the
bucketed scan (``keyflux.operators.scan``) so a hot key is spread over
many tasks.  Means are taken over decimal sums where results must not
depend on partitioning or merge order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators import scan

EXACT = "decimal(38,18)"


def running_max_by(readings: DataFrame, key: str = "id", order_col: str = "seq", value: str = "temperature",
                   ts_col: str = "ts_ms") -> DataFrame:
    """Per row, the whole record with the highest value so far; the earliest wins ties."""
    base = readings.where(F.col(value).isNotNull()).withColumn(
        "__rec", F.struct(F.col(value).alias("v"), (-F.col(order_col)).alias("neg"), F.col(ts_col).alias("t")))
    out = scan.running(base, [key], [order_col], {"__best": scan.maximum("__rec")})
    return out.select(order_col, key, (-F.col("__best.neg")).alias("max_seq"), F.col("__best.t").alias("max_ts_ms"),
                      F.col("__best.v").alias("max_temp"))


def running_reduce(readings: DataFrame, key: str = "id", order_col: str = "seq", value: str = "temperature",
                   ts_col: str = "ts_ms") -> DataFrame:
    """Per row: its own time together with the highest value of the key so far."""
    base = readings.where(F.col(value).isNotNull())
    out = scan.running(base, [key], [order_col], {"max_temp": scan.maximum(value)})
    return out.select(order_col, key, ts_col, "max_temp")


def retract_changelog(readings: DataFrame, key: str = "id", order_col: str = "seq",
                      value: str = "temperature") -> DataFrame:
    """Running count and mean per key as a retract changelog.

    The first row of a key emits an add; each later row retracts the previous
    result and adds the new one.  Sums are exact decimals, so a retraction is
    bit-for-bit the row it cancels.
    """
    v = F.col(value).cast(EXACT)
    base = readings.withColumn("__v", v).withColumn("__nn", F.when(F.col(value).isNotNull(), 1).otherwise(0))
    run = scan.running(base, [key], [order_col],
                       {"__cnt": scan.count(), "__sum": scan.total("__v"), "__n": scan.total("__nn")})
    prev_sum = F.col("__sum") - F.coalesce(F.col("__v"), F.lit(0).cast(EXACT))
    prev_n = F.col("__n") - F.col("__nn")

    def mean(s, n):
        return F.when(n > 0, s.cast("double") / n)

    rows = F.array(
        F.struct(F.lit(True).alias("is_add"), F.col("__cnt").alias("cnt"), mean(F.col("__sum"), F.col("__n")).alias("avg_temp")),
        F.when(F.col("__cnt") > 1, F.struct(F.lit(False).alias("is_add"), (F.col("__cnt") - 1).alias("cnt"),
                                            mean(prev_sum, prev_n).alias("avg_temp"))),
    )
    exploded = run.select(order_col, key, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r"))
    return exploded.select(order_col, F.col("r.is_add").alias("is_add"), key, F.col("r.cnt").cast("bigint").alias("cnt"),
                           F.col("r.avg_temp").alias("avg_temp"))


def top_n_distinct(readings: DataFrame, n: int = 5, key: str = "id", value: str = "temperature") -> DataFrame:
    """The ``n`` highest distinct values per key, one row each, rank 1 for the highest.

    Distinct values are taken first (pre-aggregated per partition); the rank
    filter becomes a per-partition group limit before the shuffle.
    """
    from pyspark.sql import Window

    distinct = readings.where(F.col(value).isNotNull()).select(key, value).distinct()
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    return (distinct.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= n)
            .select(key, F.col("rnk").cast("int").alias("rnk"), value))


def top_n_table_aggregate(readings: DataFrame, n: int = 5, key: str = "id", value: str = "temperature") -> DataFrame:
    """Distinct top-N as a user-defined aggregate returning many rows per group.

    Each group reaches the function as its distinct values only (distinct is
    taken first and pre-aggregated), so a group is bounded by the value
    domain, not by the key's row count.
    """
    distinct = readings.where(F.col(value).isNotNull()).select(key, value).distinct()

    def top(pdf: pd.DataFrame) -> pd.DataFrame:
        vals = sorted(set(pdf[value].tolist()), reverse=True)[:n]
        return pd.DataFrame({key: [pdf[key].iloc[0]] * len(vals), "rnk": list(range(1, len(vals) + 1)),
                             value: vals})

    return distinct.groupBy(key).applyInPandas(top, f"{key} string, rnk int, {value} double")


class MeanAggregate:
    """A user-defined mean with a ``(sum, count)`` accumulator.

    ``accumulate`` builds the accumulator columns (Spark merges partial
    accumulators itself), ``result`` finishes them.  The sum is decimal, so
    the result does not depend on how rows were partitioned or merged.
    Usable in ``groupBy(...).agg`` on batches and on streams.
    """

    @staticmethod
    def accumulate(col) -> list:
        c = F.col(col) if isinstance(col, str) else col
        return [F.sum(c.cast(EXACT)).alias("__acc_sum"), F.count(c).alias("__acc_cnt")]

    @staticmethod
    def result(name: str = "avg"):
        return F.when(F.col("__acc_cnt") > 0, F.col("__acc_sum").cast("double") / F.col("__acc_cnt")).alias(name)

    @classmethod
    def aggregate(cls, df: DataFrame, key: str, col: str, name: str = "avg") -> DataFrame:
        return df.groupBy(key).agg(*cls.accumulate(col)).select(key, cls.result(name))


def register_mean_udaf(spark, name: str = "mean_udaf") -> str:
    """Register the mean as a SQL aggregate (a vectorised pandas aggregate).

    For SQL convenience on modest groups; ``MeanAggregate`` is the scalable
    form, because pandas aggregates receive whole groups.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def mean_udaf(v: pd.Series) -> float:
        v = v.dropna()
        return float(v.sum() / len(v)) if len(v) else None

    spark.udf.register(name, mean_udaf)
    return name
