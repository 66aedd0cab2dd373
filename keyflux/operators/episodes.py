"""What lies between control events: the event in effect at a reading, running times, door openings.

Readings and events are never paired.  Both are put in one order per sensor and
a running scan carries the latest event to each reading, or the readings'
running count to each event, so the work is linear in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.operators import scan

DAY_MS = 86_400_000


def in_effect(rows: DataFrame, events: DataFrame, name: str = "event", key: str = "id", ts_col: str = "ts_ms",
              order_col: str = "seq") -> DataFrame:
    """``rows`` with ``name``, a struct of the key's latest event at or before the row's time (null if none).

    Of events at the same time the one with the largest ``order_col`` counts.
    """
    e = events.select(key, ts_col, order_col, F.lit(0).alias("__side"), F.struct(*events.columns).alias("__event"))
    both = rows.withColumn("__side", F.lit(1)).unionByName(e, allowMissingColumns=True)
    found = scan.running(both, [key], [ts_col, "__side", order_col], {name: scan.last("__event")})
    return found.where(F.col("__side") == 1).drop("__side", "__event")


def running_times(switches: DataFrame, on: str, off: str, key: str = "id") -> DataFrame:
    """``start_ms`` and ``end_ms`` (null while still running) of every run of a device, from its ``kind`` events.

    Switching on what runs, or off what doesn't, changes nothing.
    """
    order = ["ts_ms", "seq"]
    before = scan.running(switches.select(key, *order, "kind"), [key], order, {"__was": scan.last("kind")}, exclusive=True)
    was_on = F.coalesce(F.col("__was") == on, F.lit(False))
    changes = before.where(((F.col("kind") == on) & ~was_on) | ((F.col("kind") == off) & was_on))
    starts = (F.col("kind") == on).cast("int")
    runs = scan.running(changes.withColumn("__start", starts), [key], order, {"__run": scan.total("__start")})
    return runs.groupBy(key, "__run").agg(
        F.min(F.when(F.col("kind") == on, F.col("ts_ms"))).alias("start_ms"),
        F.min(F.when(F.col("kind") == off, F.col("ts_ms"))).alias("end_ms")).drop("__run")


def day_of(ms: Column) -> Column:
    """Days since 1970-01-01, UTC."""
    return F.floor(ms / DAY_MS).cast("int")


def daily_use(readings: DataFrame, switches: DataFrame, on: str, off: str, as_of: Column, key: str = "id") -> DataFrame:
    """Per key and UTC day: completed runs, running time, and mean temperature while on and while off.

    Runs are cut at midnight.  One that never ended lasts until ``as_of``, if that
    is later than its start.  A run counts on the day it ended.
    """
    runs = running_times(switches, on, off, key)
    end = F.coalesce("end_ms", F.greatest(as_of, F.col("start_ms")))
    days = F.when(end > F.col("start_ms"), F.sequence(day_of(F.col("start_ms")), day_of(end - 1)))
    start_of = F.col("day").cast("bigint") * DAY_MS
    use = (runs.withColumn("end", end).withColumn("day", F.explode(days))
           .select(key, "day", (F.least("end", start_of + DAY_MS) - F.greatest("start_ms", start_of)).alias("on_ms")))
    ended = runs.where(F.col("end_ms").isNotNull()).select(key, day_of(F.col("end_ms")).alias("day"), F.lit(1).alias("cycle"))
    state = in_effect(readings, switches.select(key, "ts_ms", "seq", "kind"), "__switch").where(F.col("__switch").isNotNull())
    temps = state.select(key, day_of(F.col("ts_ms")).alias("day"),
                         F.when(F.col("__switch.kind") == on, F.col("temperature")).alias("t_on"),
                         F.when(F.col("__switch.kind") == off, F.col("temperature")).alias("t_off"))
    parts = use.unionByName(ended, allowMissingColumns=True).unionByName(temps, allowMissingColumns=True)
    return parts.groupBy(key, "day").agg(
        F.count("cycle").alias("cycles"), F.coalesce(F.sum("on_ms"), F.lit(0)).alias("on_ms"),
        F.avg("t_on").alias("mean_on"), F.avg("t_off").alias("mean_off"))


def openings(events: DataFrame, opens: str, closes: str, key: str = "id") -> DataFrame:
    """Every opening event with ``close_ms``, the time of the key's next closing event (null if none)."""
    back = events.select(key, "seq", "ts_ms", "kind", (-F.col("ts_ms")).alias("__t"), (-F.col("seq")).alias("__s"),
                         F.when(F.col("kind") == closes, F.col("ts_ms")).alias("__close"))
    found = scan.running(back, [key], ["__t", "__s"], {"close_ms": scan.last("__close")})
    return found.where(F.col("kind") == opens).select("seq", key, F.col("ts_ms").alias("open_ms"), "close_ms")


def readings_within(spans: DataFrame, readings: DataFrame, start: str, end: str, key: str = "id") -> DataFrame:
    """Spans (unique ``seq``) with the number of the key's readings in them and the first and last temperature.

    Both ends belong to a span.  A scan forward in time counts the readings before
    the start and up to the end; one backward finds the first reading.
    """
    span = spans.select(key, F.col("seq").alias("__span"), F.posexplode(F.array(start, end)).alias("__end", "ts_ms"))
    r = readings.select(key, "ts_ms", "seq", "temperature", F.lit(1).alias("__one"))
    at = F.when(F.col("__one") == 1, 1).otherwise(2 * F.col("__end"))  # a start comes before, an end after its readings
    both = r.unionByName(span, allowMissingColumns=True).withColumn("__at", at).withColumn("__seq", F.coalesce("seq", "__span"))
    ahead = scan.running(both, [key], ["ts_ms", "__at", "__seq"], {"__n": scan.total("__one"), "__last": scan.last("temperature")})
    starts = both.where((F.col("__at") < 2)).select(
        key, "__span", "temperature", (-F.col("ts_ms")).alias("__t"), (-F.col("__at")).alias("__a"), (-F.col("__seq")).alias("__s"))
    back = scan.running(starts, [key], ["__t", "__a", "__s"], {"__first": scan.last("temperature")})
    points = (ahead.where(F.col("__span").isNotNull()).select("__span", "__end", F.coalesce("__n", F.lit(0)).alias("__n"), "__last")
              .unionByName(back.where(F.col("__span").isNotNull()).select("__span", "__first"), allowMissingColumns=True))

    def at_end(end: int, column: str) -> Column:
        return F.max(F.when(F.col("__end") == end, F.col(column)))

    g = points.groupBy("__span").agg((at_end(1, "__n") - at_end(0, "__n")).alias("readings"),
                                     F.max("__first").alias("first_temp"), at_end(1, "__last").alias("last_temp"))
    some = F.col("readings") > 0
    return spans.join(g, F.col("seq") == F.col("__span"), "left").select(
        *spans.columns, "readings", F.when(some, F.col("first_temp")).alias("first_temp"),
        F.when(some, F.col("last_temp")).alias("last_temp"))
