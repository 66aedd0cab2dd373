"""Running (prefix) aggregates per key in a given order, also where one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key
into one task.  That is the right plan for most keys, but one sensor may hold a
third of all rows.  So only the busiest keys are cut into pieces along the order:

1. Keys are counted.  Of those with more than HOT_ROWS rows the largest, at most
   HOT_KEYS, are hot; a few quantiles of the order column say where to cut them.
   This table is small whatever the input's size, so rows find their bucket
   (null for quiet keys) without a shuffle.
2. Rows are shuffled once by ``(key, bucket)`` and a window computes the running
   value within each.
3. The hot keys' buckets, at most HOT_KEYS + 2 * PIECES of them for a sized scan,
   are summarised by a grouped aggregate, and a window over the summaries gives
   for each bucket the value of all earlier ones (the carry).
4. The carry is joined back on ``(key, bucket)`` and combined with the value in
   the bucket.

Only associative aggregates are offered: count, sum, max, min and last
non-null value.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width along an integral order column (``seq`` units).
DEFAULT_ORDER_BUCKET = 1 << 22
# Default bucket width along an epoch-millisecond time column: ten minutes.
DEFAULT_TIME_BUCKET_MS = 600_000
# Rows per bucket that scans without a key aim at.
DEFAULT_TARGET_ROWS = 1 << 20
# Keys with more rows than this are cut into pieces; at most so many keys, and about so many pieces in all.
HOT_ROWS = 1 << 17
HOT_KEYS = 1 << 12
PIECES = 1 << 12
# Where the order column's quantiles are taken: a misdated row stretches only the outermost, smallest parts.
QUANTILES = [0.0, 0.0001, 0.001, 0.01, *[n / 20 for n in range(1, 20)], 0.99, 0.999, 0.9999, 1.0]


@dataclass(frozen=True)
class Agg:
    """A running aggregate: ``kind`` is count, sum, max, min or last."""

    kind: str
    col: Column | None = None

    def within(self, frame) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1)).over(frame)
        if self.kind == "sum":
            return F.sum(self.col).over(frame)
        if self.kind == "max":
            return F.max(self.col).over(frame)
        if self.kind == "min":
            return F.min(self.col).over(frame)
        if self.kind == "last":
            return F.last(self.col, ignorenulls=True).over(frame)
        raise ValueError(self.kind)

    def summary(self, order_key: Column) -> Column:
        if self.kind == "count":
            return F.count(F.lit(1))
        if self.kind == "sum":
            return F.sum(self.col)
        if self.kind == "max":
            return F.max(self.col)
        if self.kind == "min":
            return F.min(self.col)
        if self.kind == "last":
            return F.max_by(self.col, F.when(self.col.isNotNull(), order_key))
        raise ValueError(self.kind)

    def carry(self, c: Column, frame) -> Column:
        if self.kind in ("count", "sum"):
            return F.sum(c).over(frame)
        if self.kind == "max":
            return F.max(c).over(frame)
        if self.kind == "min":
            return F.min(c).over(frame)
        if self.kind == "last":
            return F.last(c, ignorenulls=True).over(frame)
        raise ValueError(self.kind)

    def combine(self, carried: Column, inner: Column) -> Column:
        if self.kind == "count":
            return F.coalesce(carried, F.lit(0)) + F.coalesce(inner, F.lit(0))
        if self.kind == "sum":
            return F.when(carried.isNull(), inner).when(inner.isNull(), carried).otherwise(carried + inner)
        if self.kind == "max":
            return F.greatest(carried, inner)
        if self.kind == "min":
            return F.least(carried, inner)
        if self.kind == "last":
            return F.coalesce(inner, carried)
        raise ValueError(self.kind)


def count() -> Agg:
    return Agg("count")


def total(col: Column | str) -> Agg:
    return Agg("sum", F.col(col) if isinstance(col, str) else col)


def maximum(col: Column | str) -> Agg:
    return Agg("max", F.col(col) if isinstance(col, str) else col)


def minimum(col: Column | str) -> Agg:
    return Agg("min", F.col(col) if isinstance(col, str) else col)


def last(col: Column | str) -> Agg:
    return Agg("last", F.col(col) if isinstance(col, str) else col)


def order_bucket(order_col: str, width: int | None = None) -> Column:
    """Bucket of an integral order column (rows per key and bucket <= width if it is unique)."""
    return F.floor(F.col(order_col) / F.lit(width or DEFAULT_ORDER_BUCKET)).cast("bigint")


def time_bucket(ts_col: str, width_ms: int | None = None) -> Column:
    """Bucket of an epoch-millisecond column, ``width_ms`` wide (default ten minutes)."""
    return F.floor(F.col(ts_col) / F.lit(width_ms or DEFAULT_TIME_BUCKET_MS)).cast("bigint")


def with_adaptive_time_bucket(df: DataFrame, keys: Sequence[str], ts_col: str, name: str = "__tb") -> DataFrame:
    """Adds a bucket that cuts the rows of hot keys along ``ts_col``; null for all other keys.

    Hot keys share PIECES buckets by their number of rows, and no bucket aims at
    fewer than half of HOT_ROWS.  Between two quantiles a key is cut evenly by the
    column's value, so equal values share a bucket.  Works for any integral order
    column, not only times.
    """
    everyone = Window.partitionBy()  # over HOT_KEYS rows at most
    hot = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > HOT_ROWS)
           .orderBy(F.desc("__rows"), *keys).limit(HOT_KEYS))
    share = F.least(2 * F.col("__rows") / HOT_ROWS, PIECES * F.col("__rows") / F.sum("__rows").over(everyone))
    hot = hot.select(*keys, F.ceil(share / (len(QUANTILES) - 1)).alias("__parts"))
    ends = F.percentile_approx(ts_col, F.array(*map(F.lit, QUANTILES)))
    cuts = (df.select(*keys, ts_col).join(F.broadcast(hot), on=list(keys))
            .groupBy(*keys).agg(F.max("__parts").alias("__parts"), ends.alias("__ends")))
    t = F.coalesce(F.col(ts_col), F.get("__ends", F.lit(0)))
    passed = F.size(F.filter("__ends", lambda e: e <= t))
    low, high = F.get("__ends", passed - 1), F.get("__ends", passed)
    within = F.coalesce(F.floor((t - low) * F.col("__parts") / (high - low)), F.lit(0))
    bucket = F.when(F.col("__ends").isNotNull(), passed * F.col("__parts") + within)
    return df.join(F.broadcast(cuts), on=list(keys), how="left").select(*df.columns, bucket.cast("bigint").alias(name))


def global_order_bucket(df: DataFrame, order_col: str, target_rows: int | None = None) -> Column:
    """Order bucket for a scan with no key, about ``target_rows`` rows wide.

    The width comes from the input's row count and order range (one
    pre-aggregated scalar pass), so the number of buckets - and the one-task
    carry over them - stays near ``rows / target_rows`` at any scale.
    """
    stats = df.agg(F.count(F.lit(1)).alias("c"), F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if not stats["c"]:
        return order_bucket(order_col)
    target = target_rows or DEFAULT_TARGET_ROWS
    if not target_rows:
        # Small inputs still get about four buckets per core.
        try:
            cores = df.sparkSession.sparkContext.defaultParallelism
        except Exception:
            cores = 8
        target = max(1, min(target, int(stats["c"]) // (4 * cores)))
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    width = max(1, -(-span * target // int(stats["c"])))
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, Agg],
    bucket: Column | None = None,
    exclusive: bool = False,
    keep_bucket: str | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs`` holding its running value.

    The value covers the key's rows up to and including the current one in
    ``order`` (``exclusive=True``: strictly before it).  ``order`` must give
    a total order within a key.  ``bucket`` must not decrease along
    ``order``, and a null bucket means that the key is not cut; by default only
    hot keys are (``with_adaptive_time_bucket``), and without a key buckets are
    sized from the whole input (``global_order_bucket``).

    ``keep_bucket`` names an output column that keeps the bucket, so a later
    scan over the same keys and order can pass ``bucket=F.col(name)`` and
    skip sizing its buckets again.
    """
    keys = list(keys)
    order = list(order)
    b = "__bucket"
    if bucket is None and keys:
        src = with_adaptive_time_bucket(df, keys, order[0], name=b)
    else:
        src = df.withColumn(b, bucket if bucket is not None else global_order_bucket(df, order[0]))
    order_key = F.struct(*[F.col(o) for o in order])

    hi = -1 if exclusive else 0
    inner_frame = (Window.partitionBy(*keys, b).orderBy(*order)
                   .rowsBetween(Window.unboundedPreceding, hi))
    inner = src.select("*", *[a.within(inner_frame).alias(f"__in_{n}") for n, a in aggs.items()])

    summary = src.where(F.col(b).isNotNull()).groupBy(*keys, b).agg(*[a.summary(order_key).alias(f"__s_{n}") for n, a in aggs.items()])
    carry_frame = (Window.partitionBy(*keys).orderBy(b)
                   .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, b, *[a.carry(F.col(f"__s_{n}"), carry_frame).alias(f"__c_{n}")
                                       for n, a in aggs.items()])

    joined = inner.join(carry, on=[*keys, b], how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[a.combine(F.col(f"__c_{n}"), F.col(f"__in_{n}")).alias(n) for n, a in aggs.items()],
        *([F.col(b).alias(keep_bucket)] if keep_bucket else []),
    )
    return out
