"""The rising alert and the expiring threshold buffer, split into independent pieces, equal the per-key fold.

Hundreds of random sequences (one per key) run in one job.  Short intervals
make deadlines fire and re-arm many times inside one stretch; repeated times,
repeated values and long flat or rising runs are frequent by construction.
"""

import random

import pytest

from keyflux.operators import alerts
from tests import models


def _sequences(seed, keys=300):
    rng = random.Random(seed)
    rows = []
    seq = 0
    for k in range(keys):
        t = rng.randint(-5_000, 5_000)
        v = rng.randint(0, 5)
        style = rng.choice(["noise", "climb", "flat", "mixed"])
        for _ in range(rng.randint(1, 60)):
            t += rng.choice([0, 0, 1, 2, 3, 5, 9]) * 1000
            if style == "noise":
                v = rng.randint(0, 5)
            elif style == "climb":
                v += rng.choice([0, 0, 1])
            elif style == "mixed":
                v += rng.choice([-1, 0, 0, 1, 1])
            rows.append((seq, f"k{k}", t, float(v)))
            seq += 1
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,interval", [(1, 1_000), (2, 3_000), (3, 7_000), (4, 15_000)])
def test_rising_alert_equals_fold_on_many_keys(spark, tiny_buckets, seed, interval):
    rows = _sequences(seed)
    df = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, temperature double")
    model_rows = [(k, t, s, v) for s, k, t, v in rows]
    top = max(t for _, _, t, _ in rows)
    for as_of in (None, top - 20_000):
        got = sorted(tuple(r) for r in alerts.rising_alert(df, interval, as_of).collect())
        assert got == models.rising(model_rows, interval, top if as_of is None else as_of)


def test_rising_alert_rejects_non_positive_interval(spark):
    df = spark.createDataFrame([(0, "a", 0, 1.0)], "seq bigint, id string, ts_ms bigint, temperature double")
    with pytest.raises(ValueError):
        alerts.rising_alert(df, 0)


def _breach_sequences(seed, keys=200):
    rng = random.Random(seed)
    rows = []
    seq = 0
    for k in range(keys):
        t = rng.randint(-20_000, 20_000)
        for _ in range(rng.randint(1, 50)):
            # Mostly small steps, sometimes a pause longer than the TTL, sometimes a late row.
            t += rng.choice([0, 1, 2, 4, 4, 15, -6]) * 1000
            v = rng.choice([None, 99, 100, 100, 101, 5_000])
            rows.append((seq, f"k{k}", v, t))
            seq += 1
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,ttl", [(1, 3_000), (2, 10_000), (3, 60_000)])
def test_ttl_alert_segments_equal_fold_on_many_keys(spark, tiny_buckets, seed, ttl):
    from keyflux.operators import state

    rows = _breach_sequences(seed)
    df = spark.createDataFrame(rows, "seq bigint, pair_key string, pair_value bigint, ts_ms bigint")
    got = sorted((a, b, c, list(d)) for a, b, c, d in state.threshold_alert_ttl(df, 100, 3, ttl).collect())
    assert got == models.ttl_alerts(rows, 100, 3, ttl)
    assert got
