"""Stateful processors for ``groupBy(...).transformWithStateInPandas``.

Each processor sorts the rows it receives for a key in one micro-batch by
the order columns before applying them, and keeps only bounded state per
key: a count, a flag, or a buffer of at most ``n - 1`` items.  Unkeyed
operators group by a shard column (one shard reproduces a single ordered
stream).
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


class BlockBuffer(StatefulProcessor):
    """Buffer rows in order and emit every ``n`` of them as one list; the tail stays buffered.

    Output: ``[*key_cols], batch_no, first_seq, last_seq, items`` where items
    is a list of ``{item_cols...}`` structs.
    """

    def __init__(self, n: int, order_col: str, item_cols: list[str], item_types: list[str], key_names: list[str]):
        self.n = n
        self.order_col = order_col
        self.item_cols = item_cols
        self.item_types = item_types
        self.key_names = key_names

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = ", ".join(f"{c} {t}" for c, t in zip(self.item_cols, self.item_types))
        self.buffer = handle.getListState("buffer", f"o long, {fields}")
        self.emitted = handle.getValueState("emitted", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order_col, kind="stable")
        buf = list(self.buffer.get()) if self.buffer.exists() else []
        done = self.emitted.get()[0] if self.emitted.exists() else 0
        out = []
        for rec in batch[[self.order_col, *self.item_cols]].itertuples(index=False, name=None):
            buf.append(tuple(None if pd.isna(v) else v for v in rec))
            if len(buf) == self.n:
                done += 1
                items = [dict(zip(self.item_cols, b[1:])) for b in buf]
                out.append((*key, done, int(buf[0][0]), int(buf[-1][0]), items))
                buf = []
        self.buffer.clear()
        if buf:
            self.buffer.put(buf)
        self.emitted.update((done,))
        cols = [*self.key_names, "batch_no", "first_seq", "last_seq", "items"]
        yield pd.DataFrame(out, columns=cols)

    def close(self) -> None:
        pass


class RunningCount(StatefulProcessor):
    """Number each row of a key 1, 2, 3, ... in order, across micro-batches."""

    def __init__(self, order_cols: list[str], out_cols: list[str], key_names: list[str], count_name: str = "cnt"):
        self.order_cols = order_cols
        self.out_cols = out_cols
        self.key_names = key_names
        self.count_name = count_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", "n long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order_cols, kind="stable")
        start = self.count.get()[0] if self.count.exists() else 0
        out = batch[self.out_cols].copy()
        for name, value in zip(self.key_names, key):
            out[name] = value
        out[self.count_name] = range(start + 1, start + 1 + len(batch))
        self.count.update((start + len(batch),))
        yield out[[*self.key_names, *[c for c in self.out_cols if c not in self.key_names], self.count_name]]

    def close(self) -> None:
        pass


class FirstArrival(StatefulProcessor):
    """Pass the first row (smallest order) of each key once; later copies are dropped."""

    def __init__(self, order_col: str, out_cols: list[str]):
        self.order_col = order_col
        self.out_cols = out_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "s boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        if self.seen.exists():
            yield batch.iloc[0:0][self.out_cols]
            return
        self.seen.update((True,))
        yield batch.sort_values(self.order_col, kind="stable").iloc[0:1][self.out_cols]

    def close(self) -> None:
        pass


class RetractAggregate(StatefulProcessor):
    """Per key count and mean emitted as a retract changelog across micro-batches.

    Each row of the key retracts the previous result (if any) and adds the
    new one.  State is the running count, non-null count and exact sum.
    """

    def __init__(self, order_col: str, value_col: str, key_name: str):
        self.order_col = order_col
        self.value_col = value_col
        self.key_name = key_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getValueState("acc", "cnt long, n long, total string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        from decimal import Decimal

        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order_col, kind="stable")
        cnt, n, total = (0, 0, Decimal(0))
        if self.acc.exists():
            c, k, t = self.acc.get()
            cnt, n, total = c, k, Decimal(t)
        out = []
        for seq, v in batch[[self.order_col, self.value_col]].itertuples(index=False, name=None):
            prev = (cnt, float(total) / n if n else None)
            cnt += 1
            if not pd.isna(v):
                n += 1
                total += Decimal(repr(float(v)))
            if cnt > 1:
                out.append((int(seq), False, key[0], prev[0], prev[1]))
            out.append((int(seq), True, key[0], cnt, float(total) / n if n else None))
        self.acc.update((cnt, n, str(total)))
        yield pd.DataFrame(out, columns=[self.order_col, "is_add", self.key_name, "cnt", "avg_temp"])

    def close(self) -> None:
        pass


class KeyedTimers(StatefulProcessor):
    """Per key: emit the key's length for every row and fire one timer per ``ts + delay``.

    Timers are event-time timers: they fire once the watermark passes them.
    Registering the same time twice keeps one timer.  Output rows are
    ``(kind, id, value)`` with kind ``length`` or ``timer``.
    """

    def __init__(self, delay_ms: int, ts_col: str = "ts_ms"):
        self.delay_ms = delay_ms
        self.ts_col = ts_col

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        registered = set(self.handle.listTimers())
        for t in sorted(set(int(x) + self.delay_ms for x in batch[self.ts_col])):
            if t not in registered:
                self.handle.registerTimer(t)
                registered.add(t)
        yield pd.DataFrame({"kind": ["length"] * len(batch), "id": [key[0]] * len(batch),
                            "value": [len(key[0])] * len(batch)})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"kind": ["timer"], "id": [key[0]], "value": [expiredTimerInfo.getExpiryTimeInMs()]})

    def close(self) -> None:
        pass


class StepProcessor(StatefulProcessor):
    """Run a per-row step function (``keyflux.operators.steps``) per key across micro-batches.

    Rows of a key in one micro-batch are sorted by ``order_cols`` and fed to
    the step; the key's state is kept as JSON in a value state between
    batches.  The state is whatever the step keeps (a last value, a deadline,
    a bounded buffer), never the key's rows.
    """

    def __init__(self, steps, order_cols: list[str], out_cols: list[str]):
        self.steps = steps
        self.order_cols = order_cols
        self.out_cols = out_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", "json string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        import json

        batch = pd.concat(list(rows), ignore_index=True).sort_values(self.order_cols, kind="stable")
        st = json.loads(self.state.get()[0]) if self.state.exists() else self.steps.init()
        out = []
        for row in batch.to_dict("records"):
            row = {k: (None if (not isinstance(v, (list, dict)) and pd.isna(v)) else v) for k, v in row.items()}
            st, emitted = self.steps.step(st, row)
            out.extend(emitted)
        self.state.update((json.dumps(st),))
        yield pd.DataFrame(out, columns=self.out_cols)

    def close(self) -> None:
        pass


class EventTimeSteps(StatefulProcessor):
    """Run a per-row step function per key in event-time order, whatever order the rows arrive in.

    Rows wait in state until the watermark has passed them; no earlier row can
    follow then.  The key has one timer, for whichever comes first: its oldest
    waiting row or the step's own due time.  So a due time is met also when the key
    has fallen silent, and one that a later row cancelled never fires.  State holds
    the rows of one watermark delay and what the step keeps.
    """

    def __init__(self, steps, key: str, ts_col: str, order_col: str, waiting: dict[str, str], out_cols: list[str]):
        self.steps = steps
        self.key = key
        self.order = (ts_col, order_col)
        self.waiting_types = {ts_col: "long", order_col: "long", **waiting}
        self.out_cols = out_cols

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", ", ".join(f"{c} {t}" for c, t in self.waiting_types.items()))
        self.state = handle.getValueState("state", "json string")
        self.wake = handle.getValueState("wake", "at long")

    def _wake_at(self, at: int | None) -> None:
        """Move the key's timer; no time, no timer."""
        old = self.wake.get()[0] if self.wake.exists() else None
        if at == old:
            return
        if old is not None:
            self.handle.deleteTimer(old)
        if at is None:
            self.wake.clear()
        else:
            self.handle.registerTimer(at)
            self.wake.update((at,))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = self.wake.get()[0] if self.wake.exists() else None
        for batch in rows:
            plain = batch[list(self.waiting_types)].astype(object)
            new = list(plain.where(plain.notna(), None).itertuples(index=False, name=None))
            self.waiting.appendList(new)
            first = min(r[0] for r in new) if first is None else min(first, *(r[0] for r in new))
        self._wake_at(first)
        yield pd.DataFrame([], columns=self.out_cols)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        import json

        now = timerValues.getCurrentWatermarkInMs()
        held = sorted(self.waiting.get(), key=lambda r: r[:2]) if self.waiting.exists() else []
        ready = [r for r in held if r[0] <= now]
        state = json.loads(self.state.get()[0]) if self.state.exists() else self.steps.init()
        out = []

        def expire(until: int) -> None:
            nonlocal state
            while (due := self.steps.due(state)) is not None and due <= until:
                state, emitted = self.steps.expire(key[0], state)
                out.extend(emitted)

        for row in ready:
            expire(row[0])
            state, emitted = self.steps.step(state, {self.key: key[0], **dict(zip(self.waiting_types, row))})
            out.extend(emitted)
        expire(now)
        self.state.update((json.dumps(state),))
        if ready:
            self.waiting.clear()
            if len(held) > len(ready):
                self.waiting.put([tuple(r) for r in held[len(ready):]])
        later = [t for t in (self.steps.due(state), *(r[0] for r in held[len(ready):][:1])) if t is not None]
        self._wake_at(min(later, default=None))
        yield pd.DataFrame(out, columns=self.out_cols)

    def close(self) -> None:
        pass
