"""Watermarks and late data, defined per row on arrival order.

The watermark in force when a row arrives is the largest event time among
all earlier arrivals (any key), minus a bounded delay.  That is a running
maximum over the whole stream in ``seq`` order; it is computed with the
bucketed scan so no single task sees every row.

A row belongs to the window holding its event time; with
``last = window end - 1`` it is ``on_time`` when the watermark is null or
``last > wm``, ``late_ok`` when ``last + grace > wm``, else ``too_late``.
Lateness is a property of the window, not of the row's own time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.operators import scan
from keyflux.operators.windows import window_start

ON_TIME = "on_time"
LATE_OK = "late_ok"
TOO_LATE = "too_late"

DELAY_BUCKET_MS = 1 << 16


def max_earlier_time(df: DataFrame, ts_col: str = "ts_ms", order_col: str = "seq", name: str = "max_before",
                     bucket_width: int | None = None, initial_max: int | None = None) -> DataFrame:
    """The largest ``ts_col`` over rows with a smaller ``order_col`` (null for the first row).

    ``initial_max`` is the largest time seen before this input (a stream's
    earlier micro-batches); it counts as an earlier row.
    """
    bucket = scan.order_bucket(order_col, bucket_width) if bucket_width else None
    out = scan.running(df, [], [order_col], {name: scan.maximum(ts_col)}, bucket=bucket, exclusive=True)
    if initial_max is not None:
        out = out.withColumn(name, F.greatest(F.col(name), F.lit(int(initial_max))))
    return out


def bounded_watermark(df: DataFrame, delay_ms: int = 1000, ts_col: str = "ts_ms", order_col: str = "seq",
                      initial_max: int | None = None) -> DataFrame:
    """Adds ``wm`` (largest earlier event time minus delay) and ``behind`` (ts <= wm)."""
    out = max_earlier_time(df, ts_col, order_col, "__max", initial_max=initial_max)
    return (out.withColumn("wm", F.col("__max") - F.lit(delay_ms))
            .withColumn("behind", F.col("wm").isNotNull() & (F.col(ts_col) <= F.col("wm")))
            .drop("__max"))


def ascending_watermark(df: DataFrame, ts_col: str = "ts_ms", order_col: str = "seq") -> DataFrame:
    """Adds ``wm`` (largest earlier event time) and ``out_of_order`` (ts < wm)."""
    out = max_earlier_time(df, ts_col, order_col, "wm")
    return out.withColumn("out_of_order", F.col("wm").isNotNull() & (F.col(ts_col) < F.col("wm")))


def classify_lateness(df: DataFrame, window_ms: int = 5000, delay_ms: int = 1000, grace_ms: int = 60_000,
                      ts_col: str = "ts_ms", order_col: str = "seq", initial_max: int | None = None) -> DataFrame:
    """Adds ``window_start``, ``wm`` and ``cls`` (on_time, late_ok or too_late)."""
    out = bounded_watermark(df, delay_ms, ts_col, order_col, initial_max).withColumn(
        "window_start", window_start(ts_col, window_ms))
    last = F.col("window_start") + F.lit(window_ms - 1)
    cls = (F.when(F.col("wm").isNull() | (last > F.col("wm")), F.lit(ON_TIME))
           .when(last + F.lit(grace_ms) > F.col("wm"), F.lit(LATE_OK))
           .otherwise(F.lit(TOO_LATE)))
    return out.withColumn("cls", cls)


def allowed_lateness_counts(classified: DataFrame, window_ms: int = 5000, key: str = "id") -> DataFrame:
    """Final count per key and window including late rows within grace, and how often it fired.

    A window fires once when the watermark passes it (if it has an on-time
    row) and again for every late row inside the grace period.
    """
    kept = classified.where(F.col("cls") != TOO_LATE)
    g = kept.groupBy(key, "window_start").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.max(F.when(F.col("cls") == ON_TIME, 1).otherwise(0)).alias("__on"),
        F.sum(F.when(F.col("cls") == LATE_OK, 1).otherwise(0)).alias("__late"))
    return g.select(key, "window_start", (F.col("window_start") + F.lit(window_ms)).alias("window_end"), "cnt",
                    (F.col("__on") + F.col("__late")).cast("bigint").alias("firings"))


def window_max_by_with_lateness(readings: DataFrame, window_ms: int = 5000, delay_ms: int = 1000,
                                grace_ms: int = 60_000, key: str = "id", ts_col: str = "ts_ms",
                                order_col: str = "seq", temp_col: str = "temperature") -> tuple[DataFrame, DataFrame]:
    """Hottest row per key and window among rows that are not too late, and the too-late rows.

    Every row moves the watermark; only rows with a value are candidates.
    Ties go to the smallest ``order_col``.  Returns ``(result, late_rows)``.
    """
    classified = classify_lateness(readings, window_ms, delay_ms, grace_ms, ts_col, order_col)
    counted = classified.where((F.col("cls") != TOO_LATE) & F.col(temp_col).isNotNull())
    best = counted.groupBy(key, "window_start").agg(
        F.max(F.struct(F.col(temp_col).alias("v"), (-F.col(order_col)).alias("neg"),
                       F.col(ts_col).alias("t"))).alias("best"))
    result = best.select(key, "window_start", (F.col("window_start") + F.lit(window_ms)).alias("window_end"),
                         (-F.col("best.neg")).alias(order_col), F.col("best.t").alias(ts_col),
                         F.col("best.v").alias(temp_col))
    late = classified.where(F.col("cls") == TOO_LATE)
    return result, late


def delay_choice(readings: DataFrame, shares: Sequence[int], key: str = "id", ts_col: str = "ts_ms",
                 order_col: str = "seq") -> DataFrame:
    """For each wanted share (in thousandths): the smallest watermark delay that keeps it, and what that delay loses.

    A delay keeps a row if its time is later than the largest earlier arrival's
    minus the delay; the first row is always kept.  One grouping counts the rows by
    the delay that they need and finds the delay that each key needs; at most one
    row per millisecond of lateness is left for the running sums.
    """
    seen = max_earlier_time(readings.select(key, ts_col, order_col), ts_col, order_col, "__seen")
    need = F.greatest(F.coalesce(F.col("__seen") - F.col(ts_col) + 1, F.lit(0)), F.lit(0)).cast("bigint")
    rows = seen.select(key, need.alias("__need"), need.alias("__worst"))
    sets = rows.groupingSets([["__need"], [key]], "__need", key).agg(
        F.max("__worst").alias("delay"), F.count(F.lit(1)).alias("__n"), F.grouping(key).alias("__by_need"))
    by_need = F.col("__by_need") == 1
    needs = sets.groupBy("delay").agg(F.sum(F.when(by_need, F.col("__n")).otherwise(0)).alias("__rows"),
                                      F.sum(F.when(by_need, 0).otherwise(1)).alias("__keys"))
    kept = scan.running(needs, [], ["delay"], {"rows": scan.total("__rows"), "keys": scan.total("__keys")},
                        bucket=scan.order_bucket("delay", DELAY_BUCKET_MS))
    total = readings.agg(F.count(F.lit(1))).scalar()
    enough = kept.withColumn("__total", total)
    found = enough.agg(
        F.max("rows").alias("all_rows"), F.max("keys").alias("all_keys"),
        F.array(*[F.struct(F.lit(s).alias("share"), F.min(F.when(F.col("rows") * 1000 >= s * F.col("__total"), F.struct("delay", "rows", "keys"))).alias("at"))
                  for s in shares]).alias("choices"))

    def lost(every: str, part: str) -> Column:
        return F.coalesce(F.col(every) - F.col(f"choice.at.{part}"), F.lit(0))

    return found.select("*", F.explode("choices").alias("choice")).select(
        "choice.share", F.coalesce("choice.at.delay", F.lit(0)).alias("delay_ms"),
        lost("all_rows", "rows").alias("lost"), lost("all_keys", "keys").alias("lost_sensors"))
