"""Throttled alerts against a plain loop, with keys cut into many blocks."""

import random
from collections import defaultdict

import pytest

from keyflux.operators.throttle import throttle
from keyflux.plans import alerts, joins


def plain_throttle(rows, cooldown):
    """rows: (key, ts, seq); returns {(seq, held_back)}."""
    by_key, out = defaultdict(list), set()
    for key, ts, seq in rows:
        by_key[key].append((ts, seq))
    for alerts_of in by_key.values():
        last, held = None, 0
        for ts, seq in sorted(alerts_of):
            if last is None or ts >= last + cooldown:
                out.add((seq, held))
                last, held = ts, 0
            else:
                held += 1
    return out


@pytest.mark.parametrize("block_cooldowns", [1, 2, 5, 1024])
def test_throttle_equals_a_plain_loop(spark, block_cooldowns):
    rng = random.Random(block_cooldowns)
    rows = [("busy", t, 0) for t in range(-500, 3000)]  # never pauses for a cooldown
    rows += [(f"k{rng.randint(0, 9)}", rng.choice([rng.randint(-200, 200), rng.randint(0, 5000)]), 0) for _ in range(600)]
    rows += [("edge", t, 0) for t in (0, 10, 15, 15, 20, 30, 31)]
    rows = [(key, ts, seq) for seq, (key, ts, _) in enumerate(rows)]
    got = throttle(spark.createDataFrame(rows, "id string, ts_ms bigint, seq bigint"), ["id"], 15, block_cooldowns=block_cooldowns)
    got = [(r["seq"], r["held_back"]) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_throttle(rows, 15)


def test_throttled_rule_alerts(spark, sf001):
    breaches = joins.rule_breaches(spark, sf001).collect()
    want = plain_throttle([((r["id"], r["rule_id"]), r["ts_ms"], (r["seq"], r["rule_id"])) for r in breaches], 900_000)
    got = alerts.throttled_alerts(spark, sf001).collect()
    assert {((r["seq"], r["rule_id"]), r["held_back"]) for r in got} == want and len(got) == len(want) > 0
    frame = alerts.throttled_alert_frame(spark, sf001, "alerts")
    first = frame.where("key = 'sensor_3'").first()
    assert frame.columns == ["key", "value", "topic"] and '"id":"sensor_3"' in first["value"]
