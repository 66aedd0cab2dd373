"""Window means around events and hourly rate anomalies equal brute-force versions on built rows."""

import random
import statistics

import pytest

from keyflux.operators import joins, quality

HOUR = 3_600_000


def _brute_means(events, readings, before, after):
    out = []
    for seq, key, t in events:
        b = [v for k, ts, v in readings if k == key and v is not None and t - before <= ts < t]
        a = [v for k, ts, v in readings if k == key and v is not None and t <= ts < t + after]
        out.append((seq, key, t, len(b), sum(b) / len(b) if b else None, len(a), sum(a) / len(a) if a else None))
    return sorted(out)


def _close(x, y):
    if x is None or y is None:
        return x is y
    if isinstance(x, float):
        return abs(x - y) < 1e-9
    return x == y


@pytest.mark.parametrize("bucket_ms", [None, 7])
def test_means_around_equals_brute_force(spark, bucket_ms):
    rnd = random.Random(5)
    readings = []
    for key in ["a", "b", "b "]:
        for _ in range(120):
            v = rnd.choice([None, 20.5, 21.25, -127.0, 85.0, round(rnd.uniform(15, 30), 2)])
            readings.append((key, rnd.randrange(0, 400), v))
    # Readings exactly on the window edges of the event at 200.
    readings += [("a", 150, 1.0), ("a", 200, 2.0), ("a", 250, 4.0)]
    events = [(i, rnd.choice(["a", "b", "b ", "none"]), rnd.randrange(-50, 450)) for i in range(60)]
    events += [(100, "a", 200), (101, "a", 200), (102, "none", 0)]
    ev = spark.createDataFrame(events, "seq bigint, id string, ts_ms bigint")
    rd = spark.createDataFrame(readings, "id string, ts_ms bigint, temperature double")
    got = joins.means_around(ev, rd, 50, 50, bucket_ms=bucket_ms).collect()
    got = sorted(tuple(r) for r in got)
    want = _brute_means(events, readings, 50, 50)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)


def _brute_rates(rows, history, min_history, factor, min_burst):
    counts = {}
    for key, ts in rows:
        h = (ts // HOUR) * HOUR
        counts[(key, h)] = counts.get((key, h), 0) + 1
    out = []
    for key in {k for k, _ in counts}:
        hours = [h for k, h in counts if k == key]
        grid = list(range(min(hours), max(hours) + HOUR, HOUR))
        ns = [counts.get((key, h), 0) for h in grid]
        for i, (h, n) in enumerate(zip(grid, ns)):
            prev = ns[max(0, i - history):i]
            med = statistics.median(prev) if prev else None
            if len(prev) < min_history:
                flag, shown = None, None
            else:
                shown = med / 60.0
                flag = ("burst" if n > factor * med and n >= min_burst
                        else "silence" if factor * n < med else "normal")
            out.append((key, h, n, n / 60.0, len(prev), shown, flag))
    return sorted(out, key=repr)


def test_hourly_rate_anomalies_equals_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for key, rate in [("steady", 10), ("quiet", 1), ("sensor_3", 40)]:
        for h in range(40):
            n = rate if h % 9 else rate * 6  # a burst every ninth hour
            if key == "steady" and 20 <= h < 24:
                n = 0  # a silent stretch: hours with no readings at all
            rows += [(key, h * HOUR + rnd.randrange(HOUR)) for _ in range(n)]
    rows += [("neg", -HOUR - 5), ("neg", 2 * HOUR)]  # times before the epoch and a gap
    df = spark.createDataFrame(rows, "id string, ts_ms bigint")
    got = sorted((tuple(r) for r in quality.hourly_rate_anomalies(df, history=6, min_history=3).collect()), key=repr)
    want = _brute_rates(rows, 6, 3, 3.0, 5)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)
    flags = {r[-1] for r in got}
    assert {"burst", "silence", "normal", None} <= flags
