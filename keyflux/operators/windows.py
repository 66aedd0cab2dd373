"""Time and count windows over epoch-millisecond event times.

Time windows are epoch-aligned and half-open, ``[start, start + size)``.
Grouped window aggregates pre-aggregate before the shuffle, so a hot key is
split across map tasks.  Count windows number a key's rows with the bucketed
running count from ``keyflux.operators.scan`` and then group by block.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators import scan

SECOND_MS = 1000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def window_start(ts_ms, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ts_ms`` (also before 1970)."""
    t = _c(ts_ms)
    return (t - F.pmod(t, F.lit(size_ms))).cast("bigint")


def with_window(df: DataFrame, ts_col: str, size_ms: int, start: str = "window_start", end: str | None = None) -> DataFrame:
    out = df.withColumn(start, window_start(ts_col, size_ms))
    if end:
        out = out.withColumn(end, F.col(start) + F.lit(size_ms))
    return out


def tumble_count_avg(readings: DataFrame, size_ms: int = 10_000, key: str = "id", ts_col: str = "ts_ms",
                     temp_col: str = "temperature", delay: str = "2 seconds") -> DataFrame:
    """Per key and window: rows (nulls included), mean of non-null values, exclusive end.

    On a stream the event time carries a watermark of ``delay``: windows are
    emitted, and their state dropped, once it has passed them, and rows later
    than that are lost.  A batch keeps all rows.
    """
    w = readings.select(key, F.timestamp_millis(ts_col).alias("event_time"), temp_col).withWatermark("event_time", delay)
    return (w.groupBy(key, F.window("event_time", f"{size_ms} milliseconds").alias("__w"))
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg(temp_col).alias("avg_temp"))
            .select(key, "cnt", "avg_temp", F.unix_millis("__w.end").alias("window_end")))


def tumble_values(readings: DataFrame, size_ms: int = 10_000, key: str = "id", ts_col: str = "ts_ms",
                  temp_col: str = "temperature", order_col: str = "seq") -> DataFrame:
    """Hand each key's window of rows to array functions: size and values in ``order_col`` order."""
    w = with_window(readings, ts_col, size_ms)
    g = w.groupBy(key, "window_start").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(temp_col).alias("v")))).alias("rows"))
    return g.select(key, (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "cnt",
                    F.transform("rows", lambda r: r["v"]).alias("temps"))


def tumble_sum_first(readings: DataFrame, size_ms: int = 10_000, key: str = "id", ts_col: str = "ts_ms",
                     temp_col: str = "temperature", order_col: str = "seq") -> DataFrame:
    """Sum of a value per key and window; the first row (smallest order) supplies the other fields."""
    w = with_window(readings, ts_col, size_ms)
    g = w.groupBy(key, "window_start").agg(
        F.min(F.struct(F.col(order_col).alias("s"), F.col(ts_col).alias("t"))).alias("first"),
        F.sum(temp_col).alias("temp_sum"))
    return g.select(key, "window_start", F.col("first.s").alias("first_seq"), F.col("first.t").alias("first_ts_ms"),
                    "temp_sum")


def window_all(readings: DataFrame, size_ms: int = 10_000, ts_col: str = "ts_ms",
               temp_col: str = "temperature") -> DataFrame:
    """Windows with no key: count, mean and maximum over all rows of each window."""
    w = with_window(readings, ts_col, size_ms)
    return (w.groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg(temp_col).alias("avg_temp"), F.max(temp_col).alias("max_temp"))
            .select("window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                    "cnt", "avg_temp", "max_temp"))


def sorted_distinct_values(readings: DataFrame, size_ms: int = 10_000, key: str = "id", ts_col: str = "ts_ms",
                           temp_col: str = "temperature") -> DataFrame:
    """Per key and window: distinct values ascending, their count and their minimum."""
    w = with_window(readings.where(F.col(temp_col).isNotNull()), ts_col, size_ms)
    distinct = w.select(key, "window_start", temp_col).distinct()
    g = distinct.groupBy(key, "window_start").agg(F.array_sort(F.collect_list(temp_col)).alias("vals"))
    return g.select(key, "window_start", "vals", F.size("vals").alias("n_vals"),
                    F.element_at("vals", 1).alias("min_val"))


def number_rows(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str = "n",
                bucket: Column | None = None) -> DataFrame:
    """1-based position of each row within its key in ``order`` (hot keys split by bucket)."""
    return scan.running(df, key, order, {name: scan.count()}, bucket=bucket)


def count_window_tumbling(readings: DataFrame, n: int = 10, key: str = "id", temp_col: str = "temperature",
                          order_col: str = "seq") -> DataFrame:
    """One mean per block of ``n`` consecutive rows of a key; an incomplete tail emits nothing."""
    base = readings.where(F.col(temp_col).isNotNull())
    numbered = number_rows(base, [key], [order_col], "n")
    blocks = numbered.withColumn("block", F.floor((F.col("n") - 1) / n).cast("bigint"))
    g = blocks.groupBy(key, "block").agg(
        F.count(F.lit(1)).alias("size"), F.min(order_col).alias("first_seq"), F.max(order_col).alias("last_seq"),
        F.avg(temp_col).alias("avg_temp"))
    return g.where(F.col("size") == n).select(key, "block", "first_seq", "last_seq", "avg_temp")


def count_window_sliding(readings: DataFrame, size: int = 10, slide: int = 2, key: str = "id",
                         temp_col: str = "temperature", order_col: str = "seq") -> DataFrame:
    """On every ``slide``-th row of a key, the mean of its last ``size`` rows (fewer at the start).

    Each row is sent to the (at most ``size // slide + 1``) firing positions
    whose frame covers it, so every group is bounded by ``size`` rows.
    """
    base = readings.where(F.col(temp_col).isNotNull())
    numbered = number_rows(base, [key], [order_col], "n")
    # Firing positions m with m % slide == 0 and n <= m <= n + size - 1.
    first = F.col("n") + F.pmod(F.lit(slide) - F.pmod(F.col("n"), F.lit(slide)), F.lit(slide))
    targets = F.sequence(first, F.col("n") + F.lit(size - 1), F.lit(slide))
    spread = numbered.select(key, order_col, temp_col, "n",
                             F.explode(F.when(first <= F.col("n") + F.lit(size - 1), targets)
                                       .otherwise(F.array().cast("array<bigint>"))).alias("m"))
    g = spread.groupBy(key, "m").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.avg(temp_col).alias("avg_temp"),
        F.max(F.when(F.col("n") == F.col("m"), F.col(order_col))).alias("fire_seq"))
    return g.where(F.col("fire_seq").isNotNull()).select(
        key, F.col("fire_seq").alias(order_col), F.col("cnt").cast("int").alias("n"), "avg_temp")


def rows_frame_count_avg(readings: DataFrame, preceding: int = 2, key: str = "id", ts_col: str = "ts_ms",
                         order_col: str = "seq", temp_col: str = "temperature",
                         bucket_ms: int | None = None) -> DataFrame:
    """Per row, count and mean over the row and up to ``preceding`` rows before it in event-time order.

    The same as ``ROWS BETWEEN preceding PRECEDING AND CURRENT ROW`` over
    ``(ts, seq)``, computed without putting a whole hot key into one task: the
    first rows of each of its buckets also get the last rows before the bucket.
    Rows are shuffled once and never copied.
    """
    if bucket_ms:
        cut = readings.withColumn("__tb", scan.time_bucket(ts_col, bucket_ms))
    else:
        cut = scan.with_adaptive_time_bucket(readings, [key], ts_col)
    order = [ts_col, order_col]
    own = Window.partitionBy(key, "__tb").orderBy(*order)
    frame = own.rowsBetween(-preceding, 0)
    inner = cut.select(
        key, "__tb", *order, temp_col, F.row_number().over(own).alias("__place"), F.count(F.lit(1)).over(frame).alias("__rows"),
        F.count(temp_col).over(frame).alias("__values"), F.sum(temp_col).over(frame).alias("__sum"),
        F.lead(F.lit(1), preceding).over(own).isNull().alias("__last"))
    across = Window.partitionBy(key).orderBy(*order)  # over ``preceding`` rows of each bucket of a hot key
    ends = inner.where(F.col("__tb").isNotNull() & F.col("__last")).select(
        key, "__tb", F.lag("__tb").over(across).alias("__former"),
        F.collect_list(F.struct(F.col(temp_col).alias("t"))).over(across.rowsBetween(-max(1, preceding), -1)).alias("__before"))
    carry = ends.where(F.col("__former") != F.col("__tb")).select(key, "__tb", "__before")
    missing = F.greatest(F.lit(preceding + 1) - F.col("__place"), F.lit(0))
    taken = F.when(F.col("__before").isNotNull(), F.least(missing, F.size("__before"))).otherwise(0)
    temps = F.when(taken > 0, F.slice("__before", F.size("__before") - taken + 1, taken)["t"])
    values = F.filter(F.coalesce(temps, F.array().cast("array<double>")), lambda t: t.isNotNull())
    total = F.aggregate(values, F.lit(0.0), lambda done, t: done + t) + F.coalesce("__sum", F.lit(0.0))
    count = F.col("__values") + F.size(values)
    return inner.join(carry, on=[key, "__tb"], how="left").select(
        order_col, key, ts_col, (F.col("__rows") + taken).cast("bigint").alias("cnt"),
        F.when(count > 0, total / count).alias("avg_temp"))


def sessions(readings: DataFrame, gap_ms: int = 60_000, key: str = "id", ts_col: str = "ts_ms",
             order_col: str = "seq", temp_col: str = "temperature",
             bucket_ms: int | None = None) -> DataFrame:
    """Event-time sessions per key: a row joins the session if ts <= last ts + gap.

    Session starts are found with a bucketed running maximum of earlier
    times, and each row's session start with a second running maximum, so
    a busy key is processed in parallel over its time buckets.
    """
    if bucket_ms:
        bucket = scan.time_bucket(ts_col, bucket_ms)
    else:
        readings = scan.with_adaptive_time_bucket(readings, [key], ts_col)
        bucket = F.col("__tb")
    prev = scan.running(readings, [key], [ts_col, order_col], {"__prev": scan.maximum(ts_col)},
                        bucket=bucket, exclusive=True)
    flagged = prev.withColumn(
        "__start", F.when(F.col("__prev").isNull() | (F.col(ts_col) - F.col("__prev") > gap_ms), F.col(ts_col)))
    starts = scan.running(flagged, [key], [ts_col, order_col], {"session_start": scan.maximum("__start")},
                          bucket=bucket)
    g = starts.groupBy(key, "session_start").agg(
        F.max(ts_col).alias("__last"), F.count(F.lit(1)).alias("cnt"), F.avg(temp_col).alias("avg_temp"))
    return g.select(key, "session_start", (F.col("__last") + F.lit(gap_ms)).alias("session_end"), "cnt", "avg_temp")


def silence_gaps(readings: DataFrame, gap_ms: int = 1_800_000, key: str = "id", ts_col: str = "ts_ms",
                 bucket_ms: int | None = None) -> DataFrame:
    """Neighbouring distinct event times a < b of a key with b - a > gap.

    No gap fits between times of one window of ``gap_ms + 1`` milliseconds, so only
    the first and last time of each window are shuffled and compared.
    """
    ends = readings.groupBy(key, window_start(ts_col, max(gap_ms, 0) + 1).alias("__window")).agg(
        F.array_distinct(F.array(F.min(ts_col), F.max(ts_col))).alias("__ends"))
    times = ends.select(key, F.explode("__ends").alias(ts_col))
    if bucket_ms:
        bucket = scan.time_bucket(ts_col, bucket_ms)
    else:
        times = scan.with_adaptive_time_bucket(times, [key], ts_col)
        bucket = F.col("__tb")
    prev = scan.running(times, [key], [ts_col], {"__prev": scan.maximum(ts_col)}, bucket=bucket, exclusive=True)
    return prev.where(F.col(ts_col) - F.col("__prev") > gap_ms).select(
        key, F.col("__prev").alias("gap_start_ms"), F.col(ts_col).alias("gap_end_ms"),
        (F.col(ts_col) - F.col("__prev")).alias("gap_ms"))


def with_processing_time(df: DataFrame, name: str = "proc_time") -> DataFrame:
    """Adds the wall-clock time as a column (constant within one micro-batch or batch query)."""
    return df.withColumn(name, F.current_timestamp())


def tumble_max_by(readings: DataFrame, size_ms: int = 5000, key: str = "id", ts_col: str = "ts_ms",
                  temp_col: str = "temperature", order_col: str = "seq") -> DataFrame:
    """The hottest whole row per key and window; ties go to the smallest ``order_col``."""
    w = with_window(readings.where(F.col(temp_col).isNotNull()), ts_col, size_ms)
    best = w.groupBy(key, "window_start").agg(
        F.max(F.struct(F.col(temp_col).alias("v"), (-F.col(order_col)).alias("neg"), F.col(ts_col).alias("t")))
        .alias("best"))
    return best.select(key, "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
                       (-F.col("best.neg")).alias(order_col), F.col("best.t").alias(ts_col),
                       F.col("best.v").alias(temp_col))
