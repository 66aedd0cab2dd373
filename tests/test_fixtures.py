"""Small hand-built inputs with known results (ties, boundaries, pending tails)."""

from pyspark.sql import functions as F

from keyflux.functions.hashing import scaled_string_hash
from keyflux.functions.text import split_fields
from keyflux.operators import aggregates, alerts, joins, lateness, parsing, state, windows

READING = "seq bigint, id string, ts_ms bigint, temperature double"
KV = "seq bigint, pair_key string, pair_value bigint, ts_ms bigint"


def readings_df(spark, rows, key="k"):
    """rows: (time_ms, value); seq is the list position."""
    return spark.createDataFrame([(i, key, t, v) for i, (t, v) in enumerate(rows)], READING)


def kv_df(spark, pairs):
    """pairs: 'a50'-style strings, in arrival order."""
    return spark.createDataFrame([(i, p[0], int(p[1:]), i * 1000) for i, p in enumerate(pairs)], KV)


def test_split_fields_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",), (None,)], "s string")
    got = [r[0] for r in df.select(split_fields("s")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], None]


def test_strict_parse_reasons(spark):
    df = spark.createDataFrame([("a,1",), ("a,x,1.0",), ("a,1,1.0,z",), ("a,1, 2.5 ",), (None,), ("a,1,n/a",)], "payload string")
    rows = parsing.parse_readings_checked(df).collect()
    assert [r["reason"] for r in rows] == [parsing.TOO_FEW_FIELDS, parsing.BAD_TIMESTAMP, None, None,
                                           parsing.NULL_PAYLOAD, parsing.BAD_TEMPERATURE]
    assert (rows[2]["id"], rows[2]["ts_ms"], rows[2]["temperature"]) == ("a", 1, 1.0)
    assert rows[3]["temperature"] == 2.5


def test_string_hash_examples(spark):
    df = spark.createDataFrame([("1001",), ("sensor_1",), ("",)], "id string")
    got = [r[0] for r in df.select(scaled_string_hash("id", 23)).collect()]
    assert got == [34670752, -1036124876, 0]


def test_lateral_split_examples(spark):
    df = spark.createDataFrame([(0, "1001"), (1, "x"), (2, "ab")], "seq bigint, id string")
    got = [tuple(r) for r in joins.lateral_split_id(df).orderBy("seq").collect()]
    assert got == [(0, "1001", "10", "01"), (2, "ab", "ab", "")]


def test_running_max_by_keeps_first_of_ties(spark):
    df = readings_df(spark, [(199, 35.8), (207, 36.3), (209, 32.8), (212, 37.1)])
    got = [r["max_ts_ms"] for r in aggregates.running_max_by(df).orderBy("seq").collect()]
    assert got == [199, 207, 207, 212]
    df = readings_df(spark, [(1, 5.0), (2, 5.0)])
    assert [r["max_ts_ms"] for r in aggregates.running_max_by(df).orderBy("seq").collect()] == [1, 1]


def test_running_reduce_current_time_and_max(spark):
    df = readings_df(spark, [(199, 35.8), (207, 36.3), (209, 32.8), (212, 37.1)])
    got = [(r["ts_ms"], r["max_temp"]) for r in aggregates.running_reduce(df).orderBy("seq").collect()]
    assert got == [(199, 35.8), (207, 36.3), (209, 36.3), (212, 37.1)]


def test_jump_alert_example(spark):
    df = readings_df(spark, [(0, 20.0), (1, 30.0), (2, 39.5), (3, 29.5)])
    got = [(r["prev_temp"], r["temperature"]) for r in alerts.jump_alert(df).orderBy("seq").collect()]
    assert got == [(20.0, 30.0), (39.5, 29.5)]


def _rising(spark, rows, as_of=100_000):
    df = readings_df(spark, [(t * 1000, float(v)) for t, v in rows])
    return sorted(r["fire_ms"] for r in alerts.rising_alert(df, 15_000, as_of).collect())


def test_rising_alert_examples(spark):
    assert _rising(spark, [(0, 10), (1, 11), (5, 11)]) == [16_000]
    assert _rising(spark, [(0, 10), (1, 11), (5, 9)]) == []
    assert _rising(spark, [(0, 10), (1, 11), (10, 12), (20, 13), (40, 9)]) == [16_000, 35_000]


def test_threshold_alert_ttl_example(spark):
    df = spark.createDataFrame([(i, "a", 150, t * 1000) for i, t in enumerate([0, 6, 12, 14])], KV)
    got = [tuple(r) for r in state.threshold_alert_ttl(df, 100, 3, 10_000).collect()]
    assert got == [("a", 1, 3, [150, 150, 150])]


def test_count_window_sliding_example(spark):
    df = readings_df(spark, [(i, float(i)) for i in range(1, 13)])
    got = [r["avg_temp"] for r in windows.count_window_sliding(df, 10, 2).orderBy("seq").collect()]
    assert got == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]


def test_late_classes_example(spark):
    df = readings_df(spark, [(t * 1000, 1.0) for t in [1, 7, 2, 70, 3]])
    got = [r["cls"] for r in lateness.classify_lateness(df, 5000, 1000, 60_000).orderBy("seq").collect()]
    assert got == ["on_time", "on_time", "late_ok", "on_time", "too_late"]


def test_retract_changelog_example(spark):
    df = spark.createDataFrame([(0, "k", 10.0), (1, "k", 20.0)], "seq bigint, id string, temperature double")
    got = [(r["seq"], r["is_add"], r["cnt"], r["avg_temp"])
           for r in aggregates.retract_changelog(df).orderBy("seq", F.col("is_add")).collect()]
    assert got == [(0, True, 1, 10.0), (1, False, 1, 10.0), (1, True, 2, 15.0)]


def test_threshold_alerts_keyed_and_shared(spark):
    seq = ["a50", "a80", "a400", "a100", "a200", "a200", "b100", "b200", "b200", "b500", "b600", "b700"]
    kv = kv_df(spark, seq)
    keyed = [(r["pair_key"], r["vals"]) for r in state.threshold_alert(kv, 100, 3, True).orderBy("last_seq").collect()]
    assert keyed == [("a", [400, 100, 200]), ("b", [100, 200, 200]), ("b", [500, 600, 700])]
    shared = [[f"{i['pair_key']}{i['pair_value']}" for i in r["items"]]
              for r in state.threshold_alert_global(kv, 100, 3, True).orderBy("batch_no").collect()]
    assert shared == [["a400", "a100", "a200"], ["a200", "b100", "b200"], ["b200", "b500", "b600"]]
    kv2 = kv_df(spark, ["a100", "a200", "a300", "b500", "b600"])
    assert [r["vals"] for r in state.threshold_alert(kv2, 100, 2, False).orderBy("last_seq").collect()] == [
        [200, 300], [500, 600]]


def test_history_and_batches(spark):
    kv = kv_df(spark, [f"{k}{v}" for k in "abc" for v in (50, 60, 70)])
    hist = [r["vals"] for r in state.keyed_history(kv).where(F.col("pair_key") == "a").orderBy("seq").collect()]
    assert hist == [[50], [50, 60], [50, 60, 70]]
    last2 = [r["vals"] for r in state.keyed_history(kv, max_len=2).where(F.col("pair_key") == "a").orderBy("seq").collect()]
    assert last2 == [[50], [50, 60], [60, 70]]
    batches = [[f"{i['pair_key']}{i['pair_value']}" for i in r["items"]]
               for r in state.buffer_batches(kv, 2).orderBy("batch_no").collect()]
    assert batches == [["a50", "a60"], ["a70", "b50"], ["b60", "b70"], ["c50", "c60"]]


def test_keyed_map_state_small(spark):
    df = spark.createDataFrame(
        [(0, "k", 1, "door"), (1, "k", 2, "fan"), (2, "k", 3, "door"), (3, "k", 4, None), (4, "k", 5, "Door")],
        "seq bigint, pair_key string, pair_value bigint, sub_key string")
    got = [(r["latest"], r["running_sum"]) for r in state.keyed_map_state(df).orderBy("seq").collect()]
    assert got == [({"door": 1}, 1), ({"door": 1, "fan": 2}, 3), ({"door": 3, "fan": 2}, 6),
                   ({"door": 3, "fan": 2}, 10), ({"door": 3, "fan": 2, "Door": 5}, 15)]
