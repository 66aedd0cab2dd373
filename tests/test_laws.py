"""Laws and brute-force references on the real tables, for jobs without a SQL form."""

import math
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from keyflux.operators import partitioning
from keyflux.plans import alerts as alert_jobs
from keyflux.plans import quality, readings, state, text
from tests import models


def _pd(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def test_rising_alert_equals_model(spark, sf001):
    r = _pd(sf001, "readings")
    r = r[r.temperature.notna()]
    rows = list(zip(r.id, r.ts_ms, r.seq, r.temperature))
    got = sorted(tuple(x) for x in state.rising_alert(spark, sf001).collect())
    assert got == models.rising(rows, 15_000, int(r.ts_ms.max()))


def test_ttl_alert_equals_model(spark, sf01):
    kv = _pd(sf01, "kv_pairs")
    rows = [(s, k, None if pd.isna(v) else int(v), t) for s, k, v, t in zip(kv.seq, kv.pair_key, kv.pair_value, kv.ts_ms)]
    for ttl in (10_000, 3_600_000):
        got = sorted((a, b, c, list(d)) for a, b, c, d in state.threshold_alert_ttl(spark, sf01, ttl_ms=ttl).collect())
        assert got == models.ttl_alerts(rows, 100, 3, ttl)
    assert got, "a one-hour TTL leaves alerts on this table"


def test_map_state_equals_model(spark, sf001):
    kv = _pd(sf001, "kv_pairs")
    rows = [(s, k, sub, None if pd.isna(v) else int(v))
            for s, k, sub, v in zip(kv.seq, kv.pair_key, kv.sub_key, kv.pair_value)]
    got = {r["seq"]: (dict(r["latest"]), r["running_sum"]) for r in state.keyed_map_state(spark, sf001).collect()}
    assert got == models.map_state(rows)


def _java_hash(s, factor=23):
    h = 0
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = (31 * h + int.from_bytes(b[i:i + 2], "big")) & 0xFFFFFFFF
    h = h - (1 << 32) if h >= 1 << 31 else h
    r = (h * factor) & 0xFFFFFFFF
    return r - (1 << 32) if r >= 1 << 31 else r


def test_hash_equals_reference(spark, sf01):
    for row in readings.udf_scalar_hash(spark, sf01).collect():
        assert row["hash"] == _java_hash(row["id"])


def test_number_text_round_trips(spark, sf01):
    for row in readings.fn_cast_format(spark, sf01).where(F.col("temp_text").isNotNull()).collect():
        t = float(row["temp_text"])
        assert row["temp_text"] == repr(t)
        assert row["temp_2dp"] == f"{t:.2f}"


def test_partition_laws(spark, sf01):
    by_key = partitioning.by_key(spark.read.parquet(f"{sf01}/readings.parquet"), 4, "id")
    parts = by_key.groupBy("id").agg(F.countDistinct("part").alias("n"), F.min("part"), F.max("part")).collect()
    assert all(r["n"] == 1 and 0 <= r[2] and r[3] < 4 for r in parts)
    counts = [r[1] for r in quality.partition_shuffle(spark, sf01, 4).groupBy("part").count().collect()]
    total = sum(counts)
    assert len(counts) == 4 and all(0.9 * total / 4 <= c <= 1.1 * total / 4 for c in counts)
    g = quality.partition_global(spark, sf01)
    assert g.rdd.getNumPartitions() == 1 and {r[0] for r in g.select("part").distinct().collect()} == {0}
    assert g.count() == total


def test_task_setup_and_teardown_once_per_task(spark, sf001):
    folder = tempfile.mkdtemp(prefix="tasks-")

    def setup(task):
        with open(os.path.join(folder, f"setup-{task}-{os.getpid()}-{id(object())}"), "w"):
            pass
        return task

    def teardown(task, resource):
        assert resource == task
        with open(os.path.join(folder, f"teardown-{task}-{os.getpid()}-{id(object())}"), "w"):
            pass

    df = spark.read.parquet(f"{sf001}/readings.parquet").repartition(3)
    out = partitioning.tag_task(df, ["seq", "id"], setup, teardown).collect()
    tasks = {r["task"] for r in out}
    assert len(out) == df.count() and tasks <= {0, 1, 2}
    names = os.listdir(folder)
    assert sorted(n.split("-")[1] for n in names if n.startswith("setup")) == sorted(str(t) for t in range(3))
    assert sorted(n.split("-")[1] for n in names if n.startswith("teardown")) == sorted(str(t) for t in range(3))


def test_approx_distinct_within_bounds(spark, sf01):
    r = _pd(sf01, "readings")
    exact = r.assign(w=r.ts_ms - r.ts_ms % 3_600_000).groupby("w").id.nunique().to_dict()
    got = {x["window_start"]: x["approx_ids"] for x in quality.approx_distinct_sensors_hourly(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    errs = [abs(got[w] - exact[w]) / exact[w] for w in exact]
    assert max(errs) <= 0.10 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_quantiles_within_bounds(spark, sf01):
    r = _pd(sf01, "readings")
    r = r[r.temperature.notna()]
    groups = {k: sorted(g.temperature) for k, g in r.groupby("id")}
    for row in quality.approx_temperature_quantiles(spark, sf01).collect():
        vals = groups[row["id"]]
        n = len(vals)
        assert row["n"] == n and row["p50"] <= row["p95"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            assert v in vals
            assert sum(x <= v for x in vals) >= math.floor((q - 0.01) * n)
            assert sum(x < v for x in vals) <= math.ceil((q + 0.01) * n)


def test_heavy_words_within_bounds(spark, sf01):
    words = text.tokenize(spark, sf01).join(spark.read.parquet(f"{sf01}/text_lines.parquet").select("line_id", "arrived_at"),
                                            "line_id")
    exact = words.groupBy(F.window("arrived_at", "1 hour").start.alias("w"), "word").count().toPandas()
    totals = exact.groupby("w")["count"].sum().to_dict()
    true = {(w, word): c for w, word, c in zip(exact.w, exact.word, exact["count"])}
    got = {(r["window_start"], r["word"]): r["est_cnt"] for r in text.approx_heavy_words(spark, sf01).collect()}
    for (w, word), c in true.items():
        n = totals[w]
        if c >= 0.01 * n:
            assert (w, word) in got
        if c < 0.009 * n:
            assert (w, word) not in got
    for (w, word), est in got.items():
        assert abs(est - true[(w, word)]) <= 0.001 * totals[w]


def test_alert_fanout_holds_every_branch(spark, sf001):
    table = alert_jobs.alert_fanout(spark, sf001)
    counts = {r[0]: r[1] for r in table.groupBy("alert_type").count().collect()}
    assert counts.get("jump", 0) == state.jump_alert(spark, sf001).count()
    assert counts.get("rising", 0) == state.rising_alert(spark, sf001).count()
    from keyflux.plans import joins, windows

    assert counts.get("rule", 0) == joins.broadcast_rules(spark, sf001).count()
    assert counts.get("late", 0) == windows.late_side_output(spark, sf001).where("cls = 'too_late'").count()


def test_quarantine_summary_accounts_for_every_record(spark, sf01):
    from keyflux.plans import insights, messages

    rejected = sum(r["records"] for r in insights.quarantine_summary(spark, sf01).collect())
    distinct = messages.topic_records(spark, sf01).count()
    assert rejected + messages.parse_readings_strict(spark, sf01).count() == distinct
