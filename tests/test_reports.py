"""Report tables and back-tests against plain models, and loads that are run twice."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflux.operators import cleaning, history, holding, lateness, limits, parsing
from keyflux.plans import reports
from keyflux.sources.tables import SCHEMAS
from keyflux.streaming import jobs
from tests.replay import write_replay_files
from tests.test_throttle import plain_throttle

MINUTE, DAY = 60_000, 86_400_000


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _readings(spark, rows):
    """rows: (id, ts_ms, temperature) in order of arrival."""
    return spark.createDataFrame([(n, *row, None) for n, row in enumerate(rows)], SCHEMAS["readings"])


def test_time_across_midnight_is_divided(spark):
    rows = [("a", DAY - 10 * MINUTE, 36.0), ("a", DAY + 10 * MINUTE, 40.0), ("a", DAY + 11 * MINUTE, None), ("a", DAY + 12 * MINUTE, float("nan"))]
    got = _rows(holding.daily_time_above(_readings(spark, rows), 37.0))
    assert got == [("a", 0, 600_000, 36.0, 0), ("a", 1, 2_400_000, 39.0, 1_800_000)]


@pytest.mark.parametrize("hold", [1, 7, 100])
def test_holding_times_equal_a_plain_model(spark, hold):
    rng = random.Random(hold)
    times = {k: sorted(rng.sample(range(-2000, 2000), n)) for k, n in (("busy", 1500), ("quiet", 12), ("one", 1))}
    rows = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "id string, ts_ms bigint")
    want = {(k, t, min([t + hold, *ts[i + 1 : i + 2]])) for k, ts in times.items() for i, t in enumerate(ts)}
    got = _rows(holding.holding_times(rows, hold))
    assert set(got) == want and len(got) == len(want)


def test_delay_for_a_wanted_share(spark):
    rows = _readings(spark, [("a", 10, 1.0), ("b", 30, None), ("c", 20, 1.0), ("a", 40, 1.0)])
    assert sorted(map(tuple, lateness.delay_choice(rows, [750, 751, 1000]).collect())) == [(750, 0, 1, 1), (751, 11, 0, 0), (1000, 11, 0, 0)]
    assert _rows(lateness.delay_choice(rows.limit(0), [500])) == [(500, 0, 0, 0)]


def test_mixed_payloads(spark):
    """Payloads made up for the test, among them damaged ones."""
    text = "SensorReading{id='%s', timestamp=%s, temperature=%s}"
    payloads = [
        ("sensor-csv", " a ,1735689600, 2.50 ,x", (" a ", 1735689600000, 2.5)),
        ("sensor-csv", "a,-100000000000,.5", ("a", -100000000000, 0.5)),
        ("sensor-csv", "a,99999999999,1e1", ("a", 99999999999000, 10.0)),
        ("sensor-csv", ",1,1", ("", 1000, 1.0)),
        ("sensor-csv", "a, 1,1", parsing.BAD_TIMESTAMP),
        ("sensor-csv", "a,9223372036854775808,1", parsing.BAD_TIMESTAMP),
        ("sensor-csv", "a,1,n/a", parsing.BAD_TEMPERATURE),
        ("sensor-csv", "a;1;1", parsing.TOO_FEW_FIELDS),
        ("sensor-csv", None, parsing.NULL_PAYLOAD),
        ("sensor-text", text % ("o', timestamp=1\n", 2, -3), ("o', timestamp=1\n", 2000, -3.0)),
        ("sensor-text", text % ("a", 1, 1) + "\n", parsing.NOT_RECORD_TEXT),
        ("sensor-text", "a,1,1", parsing.NOT_RECORD_TEXT),
    ]
    rows = spark.createDataFrame([(n, topic, payload) for n, (topic, payload, _) in enumerate(payloads)], "n int, topic string, payload string")
    for row in parsing.parse_mixed_readings(rows).collect():
        want = payloads[row["n"]][2]
        assert (row["reason"] if isinstance(want, str) else (row["id"], row["ts_ms"], row["temperature"])) == want
        assert (row["reason"] is None) != isinstance(want, str)


def test_clean_readings(spark):
    rows = [("S1 ", 1, 20.0), ("s1", 1, 20.0), ("s1", 2, 85.0), ("s1", 3, None), ("s1", 4, float("inf")), ("S2", 1, 1.0), ("s2", 1, 2.0), ("s1", 1, 21.0)]
    rows = _readings(spark, rows)
    got = [(r["seq"], r["id"]) for r in cleaning.clean_readings(rows).collect()]
    assert sorted(got) == [(0, "s1"), (5, "S2"), (6, "S2"), (7, "s1")]
    reasons = {r["seq"]: r["reason"] for r in cleaning.rejected_readings(rows).collect()}
    assert reasons == {2: cleaning.FAULT, 3: cleaning.NO_VALUE, 4: cleaning.NO_VALUE}


@pytest.mark.parametrize("load,want", [(reports.load_mixed_topics, reports.mixed_topics), (reports.load_clean_readings, reports.clean_readings)])
def test_loading_twice_adds_nothing(spark, sf001, tmp_path, load, want):
    table, rejected = str(tmp_path / "table"), str(tmp_path / "rejected")
    added = load(spark, sf001, table, rejected)
    assert min(added) > 0 and load(spark, sf001, table, rejected) == (0, 0)
    assert _rows(spark.read.parquet(table)) == _rows(want(spark, sf001))
    assert spark.read.parquet(rejected).where("reason IS NULL").count() == 0
    if load is reports.load_mixed_topics:
        assert sum(added) == parsing.distinct_records(spark.read.parquet(f"{sf001}/sensor_messages.parquet")).count()


def test_limit_backtest_equals_a_plain_loop(spark, sf001):
    readings, rules = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("readings", "alert_rules"))
    values = [r for r in readings.collect() if r["temperature"] is not None]
    want = set()
    for rule in rules.where("active AND max_temp IS NOT NULL").collect():
        for step in range(-4, 5):
            limit = rule["max_temp"] + step * 0.5
            found = [(r["id"], r["ts_ms"], r["seq"]) for r in values if r["id"].startswith(rule["id_prefix"]) and r["temperature"] > limit]
            want.add((rule["rule_id"], step, limit, len(found), len({f[0] for f in found}), len(plain_throttle(found, 900_000))))
    got = _rows(limits.limit_backtest(readings, rules))
    assert set(got) == want and len(got) == len(want) and any(alerts for *_, alerts in got)
    by_rule = defaultdict(list)
    for rule, step, _, *numbers in sorted(got):
        by_rule[rule].append(numbers)
    assert all(a >= b for numbers in by_rule.values() for one, other in zip(numbers, numbers[1:]) for a, b in zip(one, other))


def test_late_control_events_correct_the_history(spark, sf001, tmp_path):
    events = spark.read.parquet(f"{sf001}/sensor_controls.parquet").withColumn("mixed", F.pmod(F.xxhash64("seq"), F.lit(1000)))
    write_replay_files(events, str(tmp_path / "in"), "mixed", 3)
    for _ in range(2):  # the second run finds nothing new
        stream = jobs.source(spark, str(tmp_path / "in"), "sensor_controls")
        jobs.run_available(jobs.control_history_writer(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), buckets=4))
        got = jobs.read_control_history(spark, str(tmp_path / "out"))
        assert _rows(got) == _rows(reports.control_history(spark, sf001))


def test_control_events_at_one_time(spark):
    events = [(1, "a", 5, "fan_on", None), (2, "a", 5, "fan_off", None), (3, "a", 5, "setpoint", 20.0), (4, "a", 6, "setpoint", None),
              (5, "a", 7, "fan_off", None), (6, "a", 8, "door_open", None), (7, "a", 9, "other", None), (8, "b", 1, "other", None)]
    rows = spark.createDataFrame(events, "seq bigint, id string, ts_ms bigint, kind string, setpoint double")
    assert _rows(history.state_intervals(rows)) == [("a", 5, 8, 20.0, None, False), ("a", 8, None, 20.0, True, False)]
