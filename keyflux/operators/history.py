"""Every sensor's setpoint, door and fan as intervals of unchanged state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.operators import scan

STATE = ["setpoint", "door_open", "fan_on"]


def _switch(on: str, off: str) -> Column:
    return F.when(F.col("kind") == on, True).when(F.col("kind") == off, False)


def state_intervals(controls: DataFrame, key: str = "id") -> DataFrame:
    """The longest intervals of unchanged state, ``from_ms`` (included) to ``to_ms`` (excluded, null for the last).

    Events apply by time, then ``seq``; of one time only the state after the last
    counts.  Each part of the state is null until an event sets it.  Repeated
    events change nothing.  A scan forward carries the state to each time, one
    backward over the changes alone finds where an interval ends.
    """
    known = {"setpoint": F.when(F.col("kind") == "setpoint", F.col("setpoint")),
             "door_open": _switch("door_open", "door_close"), "fan_on": _switch("fan_on", "fan_off")}
    at_once = controls.groupBy(key, "ts_ms").agg(
        *[F.max_by(value, F.when(value.isNotNull(), F.col("seq"))).alias(f"__{part}") for part, value in known.items()])
    sets = at_once.where(F.coalesce(*[F.col(f"__{part}").cast("string") for part in STATE]).isNotNull())
    before = scan.running(sets, [key], ["ts_ms"], {part: scan.last(f"__{part}") for part in STATE}, exclusive=True)
    after = [F.coalesce(f"__{part}", part) for part in STATE]
    same = [now.eqNullSafe(F.col(part)) for now, part in zip(after, STATE)]
    changes = before.where(~(same[0] & same[1] & same[2])).select(
        key, F.col("ts_ms").alias("from_ms"), *[now.alias(part) for now, part in zip(after, STATE)], (-F.col("ts_ms")).alias("__back"))
    found = scan.running(changes, [key], ["__back"], {"to_ms": scan.last("from_ms")}, exclusive=True)
    return found.select(key, "from_ms", "to_ms", *STATE)
