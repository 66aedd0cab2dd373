"""Stateful alerts on readings.

* ``jump_alert``: a key's value changed by at least a threshold from its
  previous value (previous in arrival order).  The previous value is a
  running "last" with an exclusive frame, so it is split by bucket.
* ``rising_alert``: a strict rise arms a timer if none is armed, a strict
  fall cancels it, equal values do neither, and an armed timer fires at its
  deadline.  A fall always leaves no timer armed, so the stretches between
  falls are independent; within one stretch values never drop and only its
  rises (strictly increasing values) can arm.  Each stretch's rise times are
  reduced to its firings by a JVM-side array fold, so a busy key is spread
  over as many groups as it has falls.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators import scan


def jump_alert(readings: DataFrame, threshold: float = 10.0, key: str = "id", order_col: str = "seq",
               value: str = "temperature", keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose value moved by at least ``threshold`` from the key's previous value.

    ``keep`` names further input columns to carry into the output, so callers
    need no join back to the input.
    """
    base = readings.where(F.col(value).isNotNull())
    prev = scan.running(base, [key], [order_col], {"prev_temp": scan.last(value)}, exclusive=True)
    return prev.where(F.abs(F.col(value) - F.col("prev_temp")) >= threshold).select(
        key, order_col, "prev_temp", value, *keep)


def rising_alert(readings: DataFrame, interval_ms: int = 15_000, as_of: int | None = None, key: str = "id",
                 ts_col: str = "ts_ms", order_col: str = "seq", value: str = "temperature") -> DataFrame:
    """Alerts ``(key, fire_ms)`` for rises not followed by a fall within ``interval_ms``.

    Rows of a key are taken in ``(ts, seq)`` order.  At the end of input a
    pending deadline fires if it is ``<= as_of`` (default: the largest event
    time in the input).

    Plan: the previous value (bucketed running scan) marks rises and falls; a
    running count of falls numbers the stretches.  Per ``(key, stretch)`` a
    pre-aggregated group keeps the stretch's start time, its last time and
    its rise times (a strictly increasing run of values, so bounded by the
    values' resolution, not by the key's size).  A stretch ends at the fall
    that starts the next one, found by an equi-join on ``stretch + 1``.  Its
    firings are: arm at the first rise; the deadline ``arm + interval`` fires
    if it is not after the end; the next arm is the first rise at or after
    that deadline.
    """
    if interval_ms <= 0:
        raise ValueError("interval_ms must be positive")
    base = readings.where(F.col(value).isNotNull() & F.col(ts_col).isNotNull()).select(key, ts_col, order_col, value)
    # Default end of input: the largest event time, as a scalar subquery.
    as_of_col = base.agg(F.max(ts_col)).scalar() if as_of is None else F.lit(as_of).cast("bigint")
    order = [ts_col, order_col]
    prev = scan.running(base, [key], order, {"__prev": scan.last(value)}, exclusive=True, keep_bucket="__bk")
    marked = prev.select(key, ts_col, order_col, "__bk",
                         (F.col(value) > F.col("__prev")).alias("__rise"),
                         F.when(F.col(value) < F.col("__prev"), F.lit(1)).otherwise(F.lit(0)).alias("__fall"))
    # Same keys and order as the first scan: its buckets are reused.
    numbered = scan.running(marked, [key], order, {"__stretch": scan.total("__fall")}, bucket=F.col("__bk"))
    stretches = numbered.groupBy(key, "__stretch").agg(
        F.min(ts_col).alias("__start"), F.max(ts_col).alias("__last"),
        F.collect_list(F.when(F.col("__rise"), F.col(ts_col))).alias("__rises"))
    with_rises = stretches.where(F.size("__rises") > 0)
    following = stretches.select(key, (F.col("__stretch") - 1).alias("__stretch"), F.col("__start").alias("__next_fall"))
    ended = with_rises.join(following, on=[key, "__stretch"], how="left")
    end = F.coalesce(F.col("__next_fall"), F.greatest(as_of_col, F.col("__last")))

    step = F.lit(interval_ms).cast("bigint")
    empty = F.array().cast("array<bigint>")

    def arm(acc, t):
        due = acc["nxt"].isNull() | (t >= acc["nxt"])
        return F.when(due, F.struct((t + step).alias("nxt"), F.concat(acc["fires"], F.array(t + step)).alias("fires"))
                      ).otherwise(acc)

    chain = F.aggregate(F.sort_array("__rises"), F.struct(F.lit(None).cast("bigint").alias("nxt"), empty.alias("fires")),
                        arm)
    fires = ended.select(key, F.explode(chain["fires"]).alias("fire_ms"), end.alias("__end"))
    return fires.where(F.col("fire_ms") <= F.col("__end")).select(key, "fire_ms")
