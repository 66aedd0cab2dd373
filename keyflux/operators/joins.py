"""Two-input operators: interval join, shared rule sets, latest control value, lateral split.

* ``interval_join`` pairs same-key rows within a time range.  Both sides are
  bucketed by time and the join key is ``(key, bucket)``, so a busy key is
  spread over its time buckets instead of meeting every row of the other
  side in one task.
* ``apply_rules`` checks every reading against a small rule set.  The rule
  set is broadcast only after its row count is checked; above the bound the
  join is an equi-join on id prefixes instead.
* ``latest_control`` attaches the latest control value in effect at a row's
  event time (an as-of join), as a running "last" over the union of both
  inputs in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators import scan



def interval_join(left: DataFrame, right: DataFrame, lower_ms: int = 60_000, upper_ms: int = 60_000,
                  key: str = "id", left_ts: str = "ts_ms", right_ts: str = "ts_ms",
                  bucket_ms: int | None = None) -> DataFrame:
    """Inner join on ``key`` keeping ``left.ts - lower <= right.ts <= left.ts + upper``.

    Returns the left columns prefixed ``l_`` and the right ones ``r_``.

    The time bucket is the first join key, so rows are sorted mostly by comparing
    numbers; keys such as ``sensor_1`` and ``sensor_2`` start alike and compare slowly.
    """
    width = bucket_ms or max(lower_ms + upper_ms, 1)
    l = left.select([F.col(c).alias(f"l_{c}") for c in left.columns])
    r = right.select([F.col(c).alias(f"r_{c}") for c in right.columns])
    lt, rt = F.col(f"l_{left_ts}"), F.col(f"r_{right_ts}")
    # A right row at t matches left rows with ts in [t - upper, t + lower].
    r = r.withColumn("__b", F.explode(F.sequence(F.floor((rt - F.lit(upper_ms)) / width).cast("bigint"),
                                                 F.floor((rt + F.lit(lower_ms)) / width).cast("bigint"))))
    cond = [F.floor(lt / width).cast("bigint") == F.col("__b"), F.col(f"l_{key}") == F.col(f"r_{key}"),
            rt >= lt - F.lit(lower_ms), rt <= lt + F.lit(upper_ms)]
    return l.join(r, on=cond, how="inner").drop("__b")


def _breach(temp, rule_min, rule_max):
    return (rule_min.isNotNull() & (temp < rule_min)) | (rule_max.isNotNull() & (temp > rule_max))


def apply_rules(readings: DataFrame, rules: DataFrame, key: str = "id", value: str = "temperature",
                spread: int = 64, keep: Sequence[str] = ("severity",)) -> DataFrame:
    """One row per (reading, breached rule): reading columns plus ``rule_id`` and the rule's columns in ``keep``.

    A rule applies when the key starts with its ``id_prefix`` (empty matches
    all); it is breached below ``min_temp`` or above ``max_temp``.

    Readings join on their key's prefixes of just the lengths that the active
    rules have.  Rules with an empty prefix are repeated ``spread`` times, and
    each reading meets one of the copies, so no join key holds all readings.
    """
    active = rules.where(F.col("active") & F.col("id_prefix").isNotNull()).select(
        "rule_id", F.col("id_prefix").alias("__prefix"), "min_temp", "max_temp", *keep)
    copies = F.when(F.col("__prefix") == "", F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    active = active.withColumn("__copy", F.explode(copies))
    lengths = active.agg(F.collect_set(F.char_length("__prefix"))).scalar()
    probes = (readings.where(F.col(value).isNotNull())
              .withColumn("__len", F.explode(lengths))
              .where(F.col("__len") <= F.char_length(key))
              .withColumn("__prefix", F.substring(F.col(key), F.lit(1), F.col("__len")))
              .withColumn("__copy", F.when(F.col("__len") == 0, F.pmod(F.xxhash64(*readings.columns), F.lit(spread)))
                          .otherwise(0).cast("int")))
    joined = probes.join(active, on=["__prefix", "__copy"], how="inner")
    return joined.where(_breach(F.col(value), F.col("min_temp"), F.col("max_temp"))).drop(
        "__prefix", "__copy", "__len", "min_temp", "max_temp")


def latest_control(readings: DataFrame, controls: DataFrame, value: str = "setpoint", key: str = "id",
                   ts_col: str = "ts_ms", order_col: str = "seq",
                   bucket_ms: int | None = None) -> DataFrame:
    """Each reading with ``value`` and ``{value}_ts_ms`` of the latest control at or before its time.

    Ties on time go to the control with the largest ``order_col``.  Both are
    null when no control precedes the reading.
    """
    r = readings.select(*readings.columns, F.lit(1).alias("__side"),
                        F.lit(None).cast("struct<v:double,t:bigint>").alias("__ctl"))
    c = controls.select(F.col(key), F.col(ts_col), F.col(order_col), F.lit(0).alias("__side"),
                        F.struct(F.col(value).cast("double").alias("v"), F.col(ts_col).alias("t")).alias("__ctl"))
    both = r.unionByName(c, allowMissingColumns=True)
    if bucket_ms:
        bucket = scan.time_bucket(ts_col, bucket_ms)
    else:
        both = scan.with_adaptive_time_bucket(both, [key], ts_col)
        bucket = F.col("__tb")
    out = scan.running(both, [key], [ts_col, "__side", order_col], {"__last": scan.last("__ctl")}, bucket=bucket)
    return out.where(F.col("__side") == 1).select(
        *readings.columns, F.col("__last.v").alias(value), F.col("__last.t").alias(f"{value}_ts_ms"))


def split_id(col, at: int = 2):
    """The table function behind the lateral split: ``(first at chars, rest)``; no row if shorter."""
    c = F.col(col) if isinstance(col, str) else col
    row = F.struct(F.substring(c, 1, at).alias("location_no"),
                   F.substring(c, at + 1, 1 << 30).alias("area_no"))
    return F.when(F.char_length(c) >= at, F.array(row)).otherwise(F.array().cast(
        "array<struct<location_no:string,area_no:string>>"))


def lateral_split_id(readings: DataFrame, key: str = "id", at: int = 2) -> DataFrame:
    """Inner lateral join of each row with the rows of ``split_id``."""
    return readings.select("*", F.inline(split_id(key, at)))


SPLIT_ID_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING)
RETURNS TABLE (location_no STRING, area_no STRING)
RETURN SELECT substring(s, 1, 2), substring(s, 3) WHERE char_length(s) >= 2
"""


def register_split_id(spark, name: str = "split_id") -> str:
    """Register the split as a SQL table function for ``LATERAL`` joins."""
    spark.sql(SPLIT_ID_FUNCTION_SQL.format(name=name))
    return name


EXACT_SUM = "decimal(38,18)"


def means_around(events: DataFrame, readings: DataFrame, before_ms: int = 1_800_000, after_ms: int = 1_800_000,
                 key: str = "id", ts_col: str = "ts_ms", value: str = "temperature",
                 bucket_ms: int | None = None) -> DataFrame:
    """Per event: count and mean of the key's readings in ``[t - before, t)`` and ``[t, t + after)``.

    Pairs of events and readings are never formed.  Every event adds three
    probes (window start, event time, window end) to the key's readings; a
    bucketed running count and exact decimal sum of the readings strictly
    before each probe gives both windows as differences.  Work is linear in
    readings plus events, and a busy key is split over its time buckets.
    Readings with a null value are left out.  Events must be distinct rows
    (results are grouped by the whole event row) with a non-null key and
    time.  Returns the event columns plus ``n_before, mean_before, n_after,
    mean_after``.
    """
    ev_cols = events.columns
    ev = events.select(F.struct(*[F.col(c) for c in ev_cols]).alias("__ev"), F.col(key), F.col(ts_col).alias("__et"))
    probes = ev.select("__ev", F.col(key), F.posexplode(F.array(
        F.col("__et") - F.lit(before_ms), F.col("__et"), F.col("__et") + F.lit(after_ms))).alias("__p", "__t")).select(
        key, "__t", F.lit(0).alias("__side"), F.lit(0).alias("__c"), F.lit(0).cast(EXACT_SUM).alias("__v"), "__ev", "__p")
    r = readings.where(F.col(value).isNotNull()).select(
        key, F.col(ts_col).alias("__t"), F.lit(1).alias("__side"), F.lit(1).alias("__c"),
        F.col(value).cast(EXACT_SUM).alias("__v"),
        F.lit(None).cast(ev.schema["__ev"].dataType).alias("__ev"), F.lit(None).cast("int").alias("__p"))
    both = r.unionByName(probes)
    if bucket_ms:
        bucket = scan.time_bucket("__t", bucket_ms)
    else:
        both = scan.with_adaptive_time_bucket(both, [key], "__t")
        bucket = F.col("__tb")
    # Probes sort before readings at the same time, so each sees the readings strictly before it.
    run = scan.running(both, [key], ["__t", "__side"], {"__n": scan.total("__c"), "__s": scan.total("__v")},
                       bucket=bucket)
    at = run.where(F.col("__side") == 0).groupBy("__ev").agg(
        *[F.max(F.when(F.col("__p") == i, F.coalesce(F.col("__n"), F.lit(0)))).alias(f"__n{i}") for i in range(3)],
        *[F.max(F.when(F.col("__p") == i, F.coalesce(F.col("__s"), F.lit(0).cast(EXACT_SUM)))).alias(f"__s{i}")
          for i in range(3)])

    def mean(s, n):
        return F.when(n > 0, (s / n).cast("double"))

    n_before = (F.col("__n1") - F.col("__n0")).cast("bigint")
    n_after = (F.col("__n2") - F.col("__n1")).cast("bigint")
    return at.select(*[F.col(f"__ev.{c}").alias(c) for c in ev_cols],
                     n_before.alias("n_before"), mean(F.col("__s1") - F.col("__s0"), n_before).alias("mean_before"),
                     n_after.alias("n_after"), mean(F.col("__s2") - F.col("__s1"), n_after).alias("mean_after"))
