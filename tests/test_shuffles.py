"""Jobs over the readings move no more rows between tasks than their results need."""

import pytest

from keyflux.operators import baselines, joins, scan, windows

HOUR, DAY = 3_600_000, 86_400_000
READINGS = "seq bigint, id string, ts_ms bigint, temperature double"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _exchanges(df):
    return sum("Exchange hashpartitioning" in line for line in _plan(df))


def test_unusual_values_count_odd_rows_as_before(spark):
    rows = [(1, "a", HOUR, 20.0), (2, "a", HOUR, 20.0), (3, "a", HOUR + 1, 50.0), (4, "a", DAY + HOUR, 35.0), (4, "a", DAY + HOUR, 35.0),
            (5, "a", DAY + HOUR, None), (6, "a", DAY, 90.0), (7, None, HOUR, 20.0), (8, None, DAY + HOUR, 90.0), (9, "a", None, 90.0),
            (10, "a", 8 * DAY + HOUR, 90.0), (11, "a", 9 * DAY + HOUR, 10.0), (None, "a", DAY + HOUR, 5.0),
            (12, "b", -DAY, -0.0), (13, "b", 0, 10.0), (14, "b", DAY - 1, 10.0),
            (15, "c", 0, float("nan")), (16, "c", DAY, 1.0), (17, "c", 2 * DAY, float("nan"))]
    got = baselines.unusual_values(spark.createDataFrame(rows, READINGS))
    want = [(None, "a", DAY + HOUR, 5.0, 20.0, 3), (4, "a", DAY + HOUR, 35.0, 20.0, 3), (4, "a", DAY + HOUR, 35.0, 20.0, 3),
            (10, "a", 8 * DAY + HOUR, 90.0, 35.0, 3), (11, "a", 9 * DAY + HOUR, 10.0, 90.0, 1), (13, "b", 0, 10.0, 0.0, 1),
            (16, "c", DAY, 1.0, float("nan"), 1), (17, "c", 2 * DAY, float("nan"), float("nan"), 2)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_unusual_values_shuffle_counts_twice_and_readings_once(spark):
    # Counts by value and by hour of the day, then readings and hours with unusual values for the join.
    assert _exchanges(baselines.unusual_values(spark.createDataFrame([(1, "a", HOUR, 20.0)], READINGS))) <= 4


@pytest.mark.parametrize("bucket_ms", [None, 7])
@pytest.mark.parametrize("gap_ms", [-1, 0, 1, 4, 10])
def test_silence_gaps_equal_neighbouring_times(spark, gap_ms, bucket_ms):
    times = {"a": [-31, -20, -16, -15, -5, -4, 0, 5, 9, 10, 21, 22, 22, 33, 44], "b": [3], None: [0, 0, 40]}
    rows = [(i, k, t, 1.0) for k, ts in times.items() for i, t in enumerate([*ts, None])]
    got = windows.silence_gaps(spark.createDataFrame(rows, READINGS), gap_ms, bucket_ms=bucket_ms).collect()
    pairs = [(k, a, b) for k, ts in times.items() for d in [sorted(set(ts))] for a, b in zip(d, d[1:])]
    want = [(k, a, b, b - a) for k, a, b in pairs if b - a > gap_ms and (k or not bucket_ms)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_silence_gaps_compare_two_times_a_window(spark, monkeypatch):
    seen = []
    running = scan.running
    monkeypatch.setattr(scan, "running", lambda df, *a, **b: seen.append(df.count()) or running(df, *a, **b))
    rows = [(i, "a", 1000 * i, 1.0) for i in range(7200)]  # two hours, a reading each second
    assert windows.silence_gaps(spark.createDataFrame(rows, READINGS), HOUR // 2).count() == 0
    assert seen[0] <= 2 * 4


def _events(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, kind string")


def test_interval_join_keeps_bounds_and_repeats_and_leaves_nulls_out(spark):
    readings = [(1, "a", 0, None), (2, "a", -5, 1.0), (2, "a", -5, 1.0), (3, "a", 7, 1.0), (4, None, 0, 1.0), (5, "a", None, 1.0), (6, "A", 0, 1.0)]
    events = [(1, "a", -10, "x"), (2, "a", 3, "x"), (2, "a", 3, "x"), (3, None, 0, "x"), (4, "a", None, "x"), (5, "a", -11, None)]
    got = joins.interval_join(spark.createDataFrame(readings, READINGS), _events(spark, events), 5, 3).collect()
    want = [(r, e) for r in readings for e in events
            if None not in (r[1], r[2], e[1], e[2]) and r[1] == e[1] and r[2] - 5 <= e[2] <= r[2] + 3]
    assert sorted(map(str, map(tuple, got))) == sorted(str((*r, *e)) for r, e in want) and len(want) == 6


def test_interval_join_sorts_by_time_bucket_before_key(spark):
    joined = joins.interval_join(spark.createDataFrame([(1, "a", 0, 1.0)], READINGS), _events(spark, [(1, "a", 0, "x")]))
    sorts = [line.partition("Sort [")[2] for line in _plan(joined) if "Sort [" in line]
    assert len(sorts) == 2 and not any(s.startswith(("l_id", "r_id")) for s in sorts)
