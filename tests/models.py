"""Plain sequential models of the stateful operators, used as brute-force references."""

from __future__ import annotations

from collections import defaultdict


def rising(rows, interval, as_of):
    """rows: (key, ts, seq, value); returns sorted (key, fire)."""
    out = []
    by_key = defaultdict(list)
    for k, t, s, v in rows:
        by_key[k].append((t, s, v))
    for k, items in by_key.items():
        last, deadline = None, None
        for t, s, v in sorted(items):
            if deadline is not None and deadline <= t:
                out.append((k, deadline))
                deadline = None
            if last is not None:
                if v > last and deadline is None:
                    deadline = t + interval
                elif v < last:
                    deadline = None
            last = v
        if deadline is not None and deadline <= as_of:
            out.append((k, deadline))
    return sorted(out)


def ttl_alerts(rows, threshold, n, ttl):
    """rows: (seq, key, value, ts); returns sorted (key, first_seq, last_seq, vals)."""
    bufs = defaultdict(list)
    out = []
    for s, k, v, t in sorted(rows):
        if v is None or v < threshold:
            continue
        buf = [it for it in bufs[k] if it[1] + ttl > t]
        buf.append((s, t, v))
        if len(buf) == n:
            out.append((k, buf[0][0], buf[-1][0], [it[2] for it in buf]))
            buf = []
        bufs[k] = buf
    return sorted(out)


def map_state(rows):
    """rows: (seq, key, sub, value); returns {seq: (latest map, running sum)}."""
    maps, sums, out = defaultdict(dict), defaultdict(int), {}
    for s, k, sub, v in sorted(rows):
        if v is None:
            continue
        sums[k] += v
        if sub is not None:
            maps[k][sub] = v
        out[s] = (dict(maps[k]), sums[k])
    return out


def sessions(rows, gap):
    """rows: (key, ts, seq, value); returns sorted (key, start, end, cnt)."""
    by_key = defaultdict(list)
    for k, t, s, v in rows:
        by_key[k].append((t, s))
    out = []
    for k, items in by_key.items():
        items.sort()
        start = last = None
        cnt = 0
        for t, _ in items:
            if last is not None and t - last <= gap:
                last, cnt = t, cnt + 1
            else:
                if last is not None:
                    out.append((k, start, last + gap, cnt))
                start = last = t
                cnt = 1
        out.append((k, start, last + gap, cnt))
    return sorted(out)
