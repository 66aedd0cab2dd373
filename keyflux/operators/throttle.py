"""At most one alert per key in each cooldown, also where a breach never pauses.

After a published alert the next one is the first at least a cooldown later, so
the alerts of a key form one chain of links.  Which rows are on it depends on all
earlier rows, but only through one number: when the last alert was published.
So a key is cut into blocks of time that are handled apart:

1. For each block, links are followed to its last alert from every row at which
   the chain can enter it: those of the first cooldown, and the next one.  Links
   are doubled step by step, for all rows at once.  Rows that lead to the same last
   alert are summed up in one.
2. One small pass over a key's blocks, a row for each, finds where the chain
   really enters them.
3. Each block publishes its alerts from there.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COOLDOWN_MS = 900_000
BLOCK_COOLDOWNS = 1024


def last_published(ts: np.ndarray, cooldown: int) -> np.ndarray:
    """For each row of sorted ``ts``: the last row published if that row is."""
    last = np.searchsorted(ts, ts + cooldown)
    last = np.where(last == len(ts), np.arange(len(ts)), last)
    while (further := last[last]).tolist() != last.tolist():
        last = further
    return last


def entrances(ts: np.ndarray, start: int, cooldown: int) -> dict[str, np.ndarray]:
    """By the time from which an alert may be published, up to ``until``: when the last one is, and how many rows follow it."""
    rows = min(len(ts), int(np.searchsorted(ts, start + cooldown)) + 1)
    last = last_published(ts, cooldown)[:rows]
    edges = np.flatnonzero(np.r_[last[1:] != last[:-1], True])
    return {"until": ts[edges], "last_ts": ts[last[edges]], "held": len(ts) - 1 - last[edges]}


def published(ts: np.ndarray, free_from: int, held: int, cooldown: int) -> tuple[list[int], list[int]]:
    """Rows of a block that are published, and how many were held back before each."""
    rows, counts, after = [], [], -1
    at = int(np.searchsorted(ts, free_from))
    while at < len(ts):
        rows.append(at)
        counts.append(at - after - 1 + (held if after < 0 else 0))
        after = at
        at = int(np.searchsorted(ts, ts[at] + cooldown))
    return rows, counts


def throttle(alerts: DataFrame, keys: Sequence[str], cooldown_ms: int = COOLDOWN_MS, ts_col: str = "ts_ms",
             order_col: str = "seq", block_cooldowns: int = BLOCK_COOLDOWNS) -> DataFrame:
    """The alerts that are published, with ``held_back``: those withheld since the key's previous one.

    Alerts of a key are taken by time, then ``order_col``.  The first is published,
    a later one if it is at least ``cooldown_ms`` after the last published one.
    Alerts that are held back don't prolong the cooldown.  Keys and times are not null.
    """
    if cooldown_ms <= 0:
        raise ValueError("cooldown_ms must be positive")
    keys, width = list(keys), cooldown_ms * block_cooldowns
    columns, never = alerts.columns, -(1 << 62)
    rows = alerts.withColumn("__block", F.floor(F.col(ts_col) / width).cast("bigint"))
    block_keys = [*keys, "__block"]

    def sum_up(block: pa.Table) -> pa.Table:
        ts = np.sort(block[ts_col].to_numpy())
        found = entrances(ts, block["__block"][0].as_py() * width, cooldown_ms)
        sums = {"size": pa.array([len(ts)]), **{name: pa.array([values], pa.list_(pa.int64())) for name, values in found.items()}}
        return pa.table({**{c: block[c].slice(0, 1) for c in block_keys}, **sums})

    def enter(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("__block")
        free_from, held, starts = never, 0, []
        for size, until, last_ts, rest in zip(*(blocks[c].to_pylist() for c in ("size", "until", "last_ts", "held"))):
            starts.append((free_from, held))
            way = bisect_left(until, free_from)
            if way < len(until):
                free_from, held = last_ts[way] + cooldown_ms, rest[way]
            else:
                held += size
        found = {"free_from": pa.array([f for f, _ in starts]), "held": pa.array([h for _, h in starts])}
        return pa.table({**{c: blocks[c] for c in block_keys}, **found})

    def publish(block: pa.Table, start: pa.Table) -> pa.Table:
        order = np.lexsort((block[order_col].to_numpy(), block[ts_col].to_numpy()))
        at, held_back = published(block[ts_col].to_numpy()[order], start["free_from"][0].as_py(), start["held"][0].as_py(), cooldown_ms)
        return block.select(columns).take(order[np.array(at, int)]).append_column("held_back", pa.array(held_back, pa.int64()))

    kinds = dict(rows.dtypes)
    named = ", ".join(f"`{c}` {kinds[c]}" for c in block_keys)
    summaries = rows.select(*block_keys, ts_col).groupBy(*block_keys).applyInArrow(
        sum_up, f"{named}, size bigint, until array<bigint>, last_ts array<bigint>, held array<bigint>")
    starts = summaries.groupBy(*keys).applyInArrow(enter, f"{named}, free_from bigint, held bigint")
    out = ", ".join(f"`{c}` {kinds[c]}" for c in columns)
    return rows.groupBy(*block_keys).cogroup(starts.groupBy(*block_keys)).applyInArrow(publish, f"{out}, held_back bigint")
