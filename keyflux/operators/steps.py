"""Per-row step functions of sequential per-key operators.

A step takes the key's state and one row (a dict) and returns the new
state and the rows it emits.  States are plain JSON values, so the same
step runs in the batch fold (``keyflux.operators.fold``) and in the stream
processor (``keyflux.streaming.processors.StepProcessor``), which keeps the
state in Spark's state store between micro-batches.
"""

from __future__ import annotations

from typing import Callable


class Steps:
    """init() -> state; step(state, row) -> (state, rows); finish(key, state) -> rows (end of input).

    A step that waits for time to pass also has due(state) -> the time of its
    timer or None, and expire(key, state) -> (state, rows) for when it fires.
    A state without a due time has no timer, so a step cancels one by forgetting it.
    """

    def __init__(self, init: Callable, step: Callable, finish: Callable | None = None, due: Callable | None = None,
                 expire: Callable | None = None):
        self.init = init
        self.step = step
        self.finish = finish
        self.due = due or (lambda state: None)
        self.expire = expire


def jump(threshold: float = 10.0, key: str = "id", order_col: str = "seq", value: str = "temperature") -> Steps:
    """Emit ``(key, seq, prev, value)`` when ``|value - prev| >= threshold``."""

    def step(last, row):
        v = float(row[value])
        out = []
        if last is not None and abs(v - last) >= threshold:
            out.append((row[key], int(row[order_col]), last, v))
        return v, out

    return Steps(lambda: None, step)


def rising(interval_ms: int = 15_000, as_of: int | None = None, key: str = "id", ts_col: str = "ts_ms",
           value: str = "temperature") -> Steps:
    """A strict rise arms a deadline if none is armed, a strict fall disarms it; a row at
    or after the deadline fires it first.  Emits ``(key, fire_ms)``."""

    def step(state, row):
        last, deadline = state
        ts = int(row[ts_col])
        v = float(row[value])
        out = []
        if deadline is not None and deadline <= ts:
            out.append((row[key], deadline))
            deadline = None
        if last is not None:
            if v > last and deadline is None:
                deadline = ts + interval_ms
            elif v < last:
                deadline = None
        return [v, deadline], out

    def finish(k, state):
        deadline = state[1]
        if deadline is not None and as_of is not None and deadline <= as_of:
            return [(k[0], deadline)]
        return []

    def expire(k, state):
        return [state[0], None], [(k, state[1])]

    return Steps(lambda: [None, None], step, finish, due=lambda state: state[1], expire=expire)


def reading_alerts(jump_threshold: float = 10.0, rise_interval_ms: int = 15_000, late_ms: int = 60_000) -> Steps:
    """Jumps, rises and late readings of one sensor, and every reading itself for what needs no state.
    Emits ``(alert_type, id, seq, event_ms, value, detail)``; ``arrived_ms`` tells how late a reading was."""
    jumps, rises = jump(jump_threshold), rising(rise_interval_ms)

    def risen(fired):
        return [("rising", key, None, at, None, f"no fall within {rise_interval_ms} ms") for key, at in fired]

    def step(state, row):
        last, rise = state
        reading = (row["id"], row["seq"], row["ts_ms"], row["temperature"])
        out = [("reading", *reading, None)]
        late = row["arrived_ms"] - row["ts_ms"]
        if late > late_ms:
            out.append(("late", *reading, f"{late} ms after its time"))
        if row["temperature"] is not None:
            last, jumped = jumps.step(last, row)
            out += [("jump", *reading, f"previous {before}") for _, _, before, _ in jumped]
            rise, fired = rises.step(rise, row)
            out += risen(fired)
        return [last, rise], out

    def expire(key, state):
        rise, fired = rises.expire(key, state[1])
        return [state[0], rise], risen(fired)

    return Steps(lambda: [None, rises.init()], step, due=lambda state: rises.due(state[1]), expire=expire)


def row_frame(preceding: int = 2, key: str = "id", ts_col: str = "ts_ms", order_col: str = "seq",
              value: str = "temperature") -> Steps:
    """Per row, count and mean over it and up to ``preceding`` rows before it.
    Emits ``(seq, key, ts_ms, cnt, mean)``; the mean leaves out nulls and is null without any value."""

    def step(recent, row):
        recent = [*recent, row[value]][-(preceding + 1):]
        known = [v for v in recent if v is not None]
        mean = sum(known) / len(known) if known else None
        return recent, [(row[order_col], row[key], row[ts_col], len(recent), mean)]

    return Steps(list, step)


def expiring_buffer(threshold: float = 100, n: int = 3, ttl_ms: int = 10_000, inclusive: bool = True,
                    key: str = "pair_key", value: str = "pair_value", order_col: str = "seq",
                    ts_col: str = "ts_ms") -> Steps:
    """Buffer breaches; drop items with ``ts + ttl <= now`` first; emit and empty at ``n`` items.
    Emits ``(key, first_seq, last_seq, values)``."""

    def step(buf, row):
        v = row[value]
        if v is None or not ((v >= threshold) if inclusive else (v > threshold)):
            return buf, []
        now = int(row[ts_col])
        buf = [it for it in buf if it[1] + ttl_ms > now]
        buf.append([int(row[order_col]), now, int(v)])
        if len(buf) == n:
            return [], [(row[key], buf[0][0], buf[-1][0], [it[2] for it in buf])]
        return buf, []

    return Steps(list, step)


def running_max_by(key: str = "id", order_col: str = "seq", value: str = "temperature", ts_col: str = "ts_ms") -> Steps:
    """Per row, the record with the highest value so far (earliest wins ties).
    Emits ``(seq, key, max_seq, max_ts, max_value)``."""

    def step(best, row):
        v = float(row[value])
        if best is None or v > best[0]:
            best = [v, int(row[order_col]), int(row[ts_col])]
        return best, [(int(row[order_col]), row[key], best[1], best[2], best[0])]

    return Steps(lambda: None, step)


def count_window(size: int = 10, slide: int = 2, key: str = "id", order_col: str = "seq",
                 value: str = "temperature") -> Steps:
    """On every ``slide``-th row, the mean of the last ``size`` rows (fewer at the start).
    Emits ``(key, seq, n, mean)``."""

    def step(state, row):
        count, recent = state
        count += 1
        recent = (recent + [float(row[value])])[-size:]
        out = []
        if count % slide == 0:
            out.append((row[key], int(row[order_col]), len(recent), sum(recent) / len(recent)))
        return [count, recent], out

    return Steps(lambda: [0, []], step)
