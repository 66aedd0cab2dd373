"""Data quality over readings: redeliveries, daily health, hourly rate anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.windows import DAY_MS


def first_arrivals(readings: DataFrame, copy_key=("id", "ts_ms", "temperature"), order_col: str = "seq") -> DataFrame:
    """Drop redelivered rows: keep the smallest ``order_col`` of each group of copies.

    Nulls in the copy key compare equal.  The grouping pre-aggregates, so a
    group is never gathered whole.
    """
    cols = readings.columns
    rest = [c for c in cols if c not in copy_key and c != order_col]
    best = F.min(F.struct(F.col(order_col).alias("__o"), *[F.col(c).alias(c) for c in rest])).alias("__best")
    g = readings.groupBy(*copy_key).agg(best)
    return g.select(*[F.col(f"__best.__o").alias(c) if c == order_col
                      else (F.col(f"__best.{c}") if c in rest else F.col(c)) for c in cols])


def utc_day(ts_ms) -> F.Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.date_from_unix_date(F.floor(c / F.lit(DAY_MS)).cast("int"))


def daily_health(readings: DataFrame, late_after_ms: int = 60_000, key: str = "id", ts_col: str = "ts_ms",
                 temp_col: str = "temperature", arrival_col: str = "arrived_at") -> DataFrame:
    """Per key and UTC day: volume, nulls, duplicates, late arrivals and temperature range."""
    late = F.unix_micros(F.col(arrival_col)) - F.col(ts_col) * 1000 > F.lit(late_after_ms * 1000)
    pairs = readings.groupBy(key, utc_day(ts_col).alias("day"), ts_col, temp_col).agg(
        F.count(F.lit(1)).alias("__c"), F.sum(F.when(late, 1).otherwise(0)).alias("__late"),
        F.sum(F.col(temp_col).cast("decimal(28,18)")).alias("__sum"))
    return pairs.groupBy(key, "day").agg(
        F.sum("__c").cast("bigint").alias("cnt"),
        F.sum(F.when(F.col(temp_col).isNull(), F.col("__c")).otherwise(0)).cast("bigint").alias("null_cnt"),
        (F.sum("__c") - F.count(F.lit(1))).cast("bigint").alias("dup_cnt"),
        F.sum("__late").cast("bigint").alias("late_cnt"),
        F.min(temp_col).alias("min_temp"), F.max(temp_col).alias("max_temp"),
        (F.sum("__sum").cast("double")
         / F.sum(F.when(F.col(temp_col).isNotNull(), F.col("__c")))).alias("avg_temp"),
    )


def _median_of_sorted(arr) -> F.Column:
    """Median of a sorted numeric array (mean of the two middle values for an even size); null if empty."""
    k = F.size(arr)
    lo = F.element_at(arr, F.floor((k + 1) / 2).cast("int")).cast("double")
    hi = F.element_at(arr, (F.floor(k / 2) + 1).cast("int")).cast("double")
    return F.when(k > 0, (lo + hi) / F.lit(2.0))


def hourly_rate_anomalies(readings: DataFrame, key: str = "id", ts_col: str = "ts_ms", hour_ms: int = 3_600_000,
                          history: int = 24, min_history: int = 6, factor: float = 3.0,
                          min_burst: int = 5) -> DataFrame:
    """Per key and hour, the reading rate against the key's own trailing median.

    Hours run from the key's first to its last reading hour; hours without
    readings count as 0.  The median is over the ``history`` grid hours just
    before (rows, so quiet hours count), once at least ``min_history`` of
    them exist.  ``burst``: more than ``factor`` times the median and at least
    ``min_burst`` readings; ``silence``: under the median divided by
    ``factor``; else ``normal``; null without enough history.

    Counts are pre-aggregated per (key, hour) before any shuffle; the grid and
    the median window are per key but as long as the key's time span in
    hours, whatever its row count.
    """
    hour = (F.floor(F.col(ts_col) / F.lit(hour_ms)) * F.lit(hour_ms)).cast("bigint")
    counts = readings.groupBy(key, hour.alias("hour_start_ms")).agg(F.count(F.lit(1)).alias("readings"))
    spans = counts.groupBy(key).agg(F.min("hour_start_ms").alias("__lo"), F.max("hour_start_ms").alias("__hi"))
    grid = spans.select(key, F.explode(F.sequence("__lo", "__hi", F.lit(hour_ms).cast("bigint"))).alias("hour_start_ms"))
    filled = grid.join(counts, on=[key, "hour_start_ms"], how="left").withColumn(
        "readings", F.coalesce(F.col("readings"), F.lit(0).cast("bigint")))
    w = Window.partitionBy(key).orderBy("hour_start_ms").rowsBetween(-history, -1)
    n = F.col("readings")
    med = F.col("__med")
    # The frame holds at most ``history`` counts: its median is read from the sorted list.
    hist = F.array_sort(F.collect_list("readings").over(w))
    with_hist = filled.select("*", hist.alias("__h")).select("*", F.size("__h").cast("bigint").alias("history_hours"),
                                                            _median_of_sorted(F.col("__h")).alias("__med"))
    minutes = F.lit(hour_ms / 60_000.0)
    enough = F.col("history_hours") >= min_history
    flag = (F.when(~enough, F.lit(None).cast("string"))
            .when((n > F.lit(factor) * med) & (n >= min_burst), "burst")
            .when(F.lit(factor) * n < med, "silence")
            .otherwise("normal"))
    return with_hist.select(key, "hour_start_ms", "readings", (n / minutes).alias("per_minute"), "history_hours",
                            F.when(enough, med / minutes).alias("trailing_median_per_minute"),
                            flag.alias("flag"))
