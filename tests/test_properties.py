"""Random small inputs: distributed operators equal sequential models."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyflux.operators import alerts, joins, scan, state, windows
from tests import models

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60), st.integers(0, 6)),
                   min_size=1, max_size=40)


def _readings(spark, rows):
    data = [(i, k, t * 1000, float(v)) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq bigint, id string, ts_ms bigint, temperature double"), data


@SETTINGS
@given(rows=rows_st, width=st.integers(1, 7))
def test_running_scan_matches_prefix(spark, rows, width):
    df, data = _readings(spark, rows)
    out = scan.running(df, ["id"], ["seq"], {"c": scan.count(), "m": scan.maximum("temperature"),
                                             "s": scan.total("temperature"), "l": scan.last("ts_ms")},
                       bucket=scan.order_bucket("seq", width))
    got = {r["seq"]: (r["c"], r["m"], r["s"], r["l"]) for r in out.collect()}
    for i, k, t, v in data:
        prior = [d for d in data if d[1] == k and d[0] <= i]
        assert got[i] == (len(prior), max(d[3] for d in prior), sum(d[3] for d in prior), t)


@SETTINGS
@given(rows=rows_st, width=st.integers(1, 7))
def test_exclusive_scan_without_key(spark, rows, width):
    df, data = _readings(spark, rows)
    out = scan.running(df, [], ["seq"], {"m": scan.maximum("ts_ms")}, bucket=scan.order_bucket("seq", width),
                       exclusive=True)
    got = {r["seq"]: r["m"] for r in out.collect()}
    for i, *_ in data:
        prior = [d[2] for d in data if d[0] < i]
        assert got[i] == (max(prior) if prior else None)


@SETTINGS
@given(rows=rows_st)
def test_rising_alert_matches_model(spark, rows):
    df, data = _readings(spark, rows)
    as_of = max(d[2] for d in data)
    got = sorted(tuple(r) for r in alerts.rising_alert(df, 15_000).collect())
    assert got == models.rising([(k, t, i, v) for i, k, t, v in data], 15_000, as_of)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(90, 110), st.integers(0, 30)),
                     min_size=1, max_size=40))
def test_ttl_alert_matches_model(spark, rows):
    data = [(i, k, v, t * 1000) for i, (k, v, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, pair_key string, pair_value bigint, ts_ms bigint")
    got = sorted((r[0], r[1], r[2], list(r[3])) for r in state.threshold_alert_ttl(df, 100, 3, 10_000).collect())
    assert got == models.ttl_alerts(data, 100, 3, 10_000)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["door", "Door", "fan", None]),
                               st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=30))
def test_map_state_matches_model(spark, rows):
    data = [(i * 100, k, s, v) for i, (k, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq bigint, pair_key string, sub_key string, pair_value bigint")
    got = {r["seq"]: (dict(r["latest"]), r["running_sum"]) for r in state.keyed_map_state(df).collect()}
    assert got == models.map_state(data)


@SETTINGS
@given(rows=rows_st, bucket_s=st.integers(1, 20))
def test_sessions_match_model(spark, rows, bucket_s):
    df, data = _readings(spark, rows)
    out = windows.sessions(df, 5000, bucket_ms=bucket_s * 1000)
    got = sorted((r["id"], r["session_start"], r["session_end"], r["cnt"]) for r in out.collect())
    assert got == models.sessions([(k, t, i, v) for i, k, t, v in data], 5000)


@SETTINGS
@given(rows=rows_st, ctl=st.lists(st.tuples(st.sampled_from(["a", "b", "z"]), st.integers(0, 60)), max_size=15))
def test_interval_join_and_latest_control_match_brute_force(spark, rows, ctl):
    df, data = _readings(spark, rows)
    cdata = [(i, k, t * 1000, float(i)) for i, (k, t) in enumerate(ctl)]
    cdf = spark.createDataFrame(cdata, "seq bigint, id string, ts_ms bigint, setpoint double")
    got = sorted((r["l_seq"], r["r_seq"]) for r in joins.interval_join(df, cdf, 5000, 3000, bucket_ms=4000).collect())
    want = sorted((r[0], c[0]) for r in data for c in cdata if r[1] == c[1] and r[2] - 5000 <= c[2] <= r[2] + 3000)
    assert got == want
    latest = {r["seq"]: r["setpoint"] for r in joins.latest_control(df, cdf, bucket_ms=7000).collect()}
    for i, k, t, _ in data:
        cands = [c for c in cdata if c[1] == k and c[2] <= t]
        assert latest[i] == (max(cands, key=lambda c: (c[2], c[0]))[3] if cands else None)


def test_history_across_buckets(spark):
    data = [(i, "k" if i % 3 else "j", i if i % 5 else None) for i in range(40)]
    df = spark.createDataFrame(data, "seq bigint, pair_key string, pair_value bigint")
    for max_len in (None, 1, 4):
        got = {r["seq"]: (r["n"], list(r["vals"])) for r in state.keyed_history(df, max_len, bucket_width=4).collect()}
        for s, k, _ in data:
            prior = [d[2] for d in data if d[1] == k and d[0] <= s]
            want = prior if max_len is None else prior[-max_len:]
            assert got[s] == (len(prior), want)


def test_history_across_adaptive_buckets(spark, tiny_buckets):
    data = [(i * 7, "k" if i % 3 else "j", i if i % 5 else None) for i in range(60)]
    df = spark.createDataFrame(data, "seq bigint, pair_key string, pair_value bigint")
    for max_len in (None, 1, 4):
        got = {r["seq"]: (r["n"], list(r["vals"])) for r in state.keyed_history(df, max_len).collect()}
        for s, k, _ in data:
            prior = [d[2] for d in data if d[1] == k and d[0] <= s]
            want = prior if max_len is None else prior[-max_len:]
            assert got[s] == (len(prior), want)


@pytest.mark.parametrize("preceding", [0, 2, 5])
def test_frames_cross_buckets_without_copied_rows(spark, preceding):
    rng = random.Random(preceding)
    rows = [(n, rng.choice("aab"), rng.randint(0, 300), rng.choice([None, 1.5, 2.0, 40.25])) for n in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, temperature double")
    got = windows.rows_frame_count_avg(df, preceding, bucket_ms=5)  # many buckets hold fewer rows than a frame
    want = []
    for key in "ab":
        own = sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]))
        for at, r in enumerate(own):
            frame = own[max(0, at - preceding) : at + 1]
            temps = [t for *_, t in frame if t is not None]
            want.append((r[0], key, r[2], len(frame), sum(temps) / len(temps) if temps else None))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert "explode" not in got._jdf.queryExecution().toString()
