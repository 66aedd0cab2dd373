"""Keyed and unkeyed state, expressed over ordered rows.

Counters, histories, per-key maps and threshold buffers are running
aggregates in arrival order (``seq``).  Buffers that empty every ``n``
items are blocks of the running count of qualifying rows, so they are
grouped by ``(key, (n - 1) div size)`` and no group exceeds ``size`` rows.
Only the expiring buffer is a sequential fold (``keyflux.operators.fold``),
run per segment between the points where the whole buffer expires.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators import fold, scan, steps


def keyed_counter(df: DataFrame, key: str = "id", order_col: str = "seq", name: str = "n") -> DataFrame:
    """1, 2, 3, ... per key in arrival order."""
    return scan.running(df, [key], [order_col], {name: scan.count()})


def global_counter(df: DataFrame, order_col: str = "seq", name: str = "n") -> DataFrame:
    """Running count of all rows in arrival order, with no key."""
    return scan.running(df, [], [order_col], {name: scan.count()})


def _blocks(df: DataFrame, keys: Sequence[str], order_col: str, size: int, item) -> DataFrame:
    numbered = scan.running(df, list(keys), [order_col], {"__n": scan.count()})
    grouped = numbered.withColumn("__blk", F.floor((F.col("__n") - 1) / size).cast("bigint"))
    g = grouped.groupBy(*keys, "__blk").agg(
        F.count(F.lit(1)).alias("__size"),
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), item.alias("it")))).alias("__items"))
    return g.where(F.col("__size") == size).select(
        *keys, (F.col("__blk") + 1).alias("batch_no"),
        F.element_at("__items", 1)["o"].alias("first_seq"), F.element_at("__items", -1)["o"].alias("last_seq"),
        F.transform("__items", lambda x: x["it"]).alias("items"))


def breaches(df: DataFrame, value: str, threshold: float, inclusive: bool = True) -> DataFrame:
    v = F.col(value)
    return df.where(v.isNotNull() & ((v >= threshold) if inclusive else (v > threshold)))


def threshold_alert(kv: DataFrame, threshold: float = 100, n: int = 3, inclusive: bool = True,
                    key: str = "pair_key", value: str = "pair_value", order_col: str = "seq") -> DataFrame:
    """Per key, buffer breaches and emit the buffer every ``n``-th one; leftovers emit nothing."""
    out = _blocks(breaches(kv, value, threshold, inclusive), [key], order_col, n, F.col(value))
    return out.select(key, "first_seq", "last_seq", F.col("items").alias("vals"))


def threshold_alert_global(kv: DataFrame, threshold: float = 100, n: int = 3, inclusive: bool = True,
                           key: str = "pair_key", value: str = "pair_value", order_col: str = "seq") -> DataFrame:
    """Breaches of all keys share one buffer; each alert lists ``(key, value)`` pairs in order."""
    item = F.struct(F.col(key).alias(key), F.col(value).alias(value))
    return _blocks(breaches(kv, value, threshold, inclusive), [], order_col, n, item)


def buffer_batches(df: DataFrame, n: int = 2, key: str = "pair_key", value: str = "pair_value",
                   order_col: str = "seq") -> DataFrame:
    """Every ``n`` consecutive rows of the whole stream as one list; the tail stays buffered."""
    item = F.struct(F.col(key).alias(key), F.col(value).alias(value))
    return _blocks(df, [], order_col, n, item)


def threshold_alert_ttl(kv: DataFrame, threshold: float = 100, n: int = 3, ttl_ms: int = 10_000,
                        inclusive: bool = True, key: str = "pair_key", value: str = "pair_value",
                        order_col: str = "seq", ts_col: str = "ts_ms") -> DataFrame:
    """Per-key threshold alert whose buffered breaches expire ``ttl_ms`` after they were written.

    When a breach arrives, items with ``ts + ttl <= its ts`` are dropped
    first; then it is added, and a full buffer is emitted and emptied.

    A breach at least ``ttl_ms`` later than every earlier breach of its key
    expires the whole buffer, so the buffer restarts from empty there,
    whatever came before.  Such reset points (found with a bucketed running
    maximum of earlier times) cut each key into independent segments, and
    the sequential fold runs per ``(key, segment)``: a busy key is spread
    over as many tasks as it has pauses of ``ttl_ms``.
    """
    base = breaches(kv, value, threshold, inclusive).where(F.col(ts_col).isNotNull()).select(key, order_col, ts_col, value)
    before = scan.running(base, [key], [order_col], {"__pmax": scan.maximum(ts_col)}, exclusive=True,
                          keep_bucket="__bk")
    marked = before.withColumn("__reset", F.when(F.col("__pmax").isNull()
                                                 | (F.col(ts_col) >= F.col("__pmax") + F.lit(ttl_ms)), 1).otherwise(0))
    segmented = scan.running(marked, [key], [order_col], {"__seg": scan.total("__reset")}, bucket=F.col("__bk"))
    s = steps.expiring_buffer(threshold, n, ttl_ms, inclusive, key, value, order_col, ts_col)
    return fold.fold_by_key(segmented.select(key, "__seg", order_col, ts_col, value), [key, "__seg"], [order_col],
                            s.init, s.step, f"{key} string, first_seq bigint, last_seq bigint, vals array<bigint>")


def _tail(arr, n: int):
    """The last ``n`` elements of an array (all of them if it is shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), F.lit(n))


def keyed_history(kv: DataFrame, max_len: int | None = None, key: str = "pair_key", value: str = "pair_value",
                  order_col: str = "seq", bucket_width: int | None = None) -> DataFrame:
    """Per row, the key's values so far in order (the last ``max_len`` if given); nulls are kept.

    Values of earlier buckets are carried over as arrays, so a busy key is
    handled by many tasks (buckets sized per key, or ``bucket_width`` order
    units wide); without ``max_len`` the output is quadratic in a key's row
    count by definition.
    """
    b = "__b"
    if bucket_width:
        src = kv.withColumn(b, scan.order_bucket(order_col, bucket_width))
    else:
        src = scan.with_adaptive_time_bucket(kv, [key], order_col, name=b).fillna(0, [b])
    item = F.struct(F.col(order_col).alias("o"), F.col(value).alias("v"))
    w_in = Window.partitionBy(key, b).orderBy(order_col)
    if max_len:
        w_in = w_in.rowsBetween(-(max_len - 1), 0)
    else:
        w_in = w_in.rowsBetween(Window.unboundedPreceding, 0)
    inner = src.select(key, order_col, b,
                       F.collect_list(item).over(w_in).alias("__in"),
                       F.count(F.lit(1)).over(Window.partitionBy(key, b).orderBy(order_col)
                                             .rowsBetween(Window.unboundedPreceding, 0)).alias("__nin"))
    summary = src.groupBy(key, b).agg(F.array_sort(F.collect_list(item)).alias("__items"),
                                      F.count(F.lit(1)).alias("__size"))
    if max_len:
        summary = summary.withColumn("__items", _tail(F.col("__items"), max_len))
    w_c = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_items = F.flatten(F.collect_list("__items").over(w_c))
    if max_len:
        carry_items = _tail(carry_items, max_len)
    carry = summary.select(key, b, carry_items.alias("__carry"), F.sum("__size").over(w_c).alias("__ncarry"))
    joined = inner.join(carry, on=[key, b], how="inner")
    allv = F.concat(F.coalesce(F.col("__carry"), F.array().cast(joined.schema["__in"].dataType)), F.col("__in"))
    if max_len:
        allv = _tail(allv, max_len)
    return joined.select(order_col, key, (F.coalesce(F.col("__ncarry"), F.lit(0)) + F.col("__nin")).alias("n"),
                         F.transform(allv, lambda x: x["v"]).alias("vals"))


def keyed_map_state(kv: DataFrame, key: str = "pair_key", sub_key: str = "sub_key", value: str = "pair_value",
                    order_col: str = "seq") -> DataFrame:
    """Per row: the latest value of every sub-key seen so far for its key, and a running sum.

    Each row is paired with every sub-key its key has, and the last value of
    that sub-key up to the row is a running "last" per ``(key, sub-key)``.
    Output per row is as large as the key's map, and no larger.
    """
    base = kv.where(F.col(value).isNotNull()).select(key, sub_key, value, order_col)
    sums = scan.running(base, [key], [order_col], {"running_sum": scan.total(value)})
    subkeys = base.where(F.col(sub_key).isNotNull()).select(key, F.col(sub_key).alias("__s")).distinct()
    probes = base.join(subkeys, on=key, how="inner").withColumn(
        "__v", F.when(F.col(sub_key) == F.col("__s"), F.col(value)))
    latest = scan.running(probes, [key, "__s"], [order_col], {"__latest": scan.last("__v")})
    maps = (latest.where(F.col("__latest").isNotNull())
            .groupBy(order_col)
            .agg(F.map_from_entries(F.collect_list(F.struct("__s", "__latest"))).alias("latest")))
    out = sums.join(maps, on=order_col, how="left")
    empty = F.create_map().cast(f"map<string,bigint>")
    return out.select(order_col, key, F.coalesce(F.col("latest"), empty).alias("latest"), "running_sum")


def keyed_timers(df: DataFrame, delay_ms: int = 10, key: str = "id", ts_col: str = "ts_ms") -> DataFrame:
    """Event-time timers at ``ts + delay`` per key; registering the same time twice adds nothing."""
    return df.select(key, (F.col(ts_col) + F.lit(delay_ms)).alias("fire_ms")).distinct()


def key_lengths(df: DataFrame, key: str = "id") -> DataFrame:
    """The per-row output of the timer job: each key's length as it is processed."""
    return df.select("*", F.char_length(key).alias("key_len"))
