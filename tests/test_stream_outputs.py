"""Streams that feed a status table and several outputs at once."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflux.operators import alerts, rollups, text
from keyflux.plans import controls, joins, windows
from keyflux.plans import text as text_jobs
from keyflux.sinks import jdbc
from keyflux.streaming import jobs
from tests.replay import write_replay_files

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("order", ["seq", "mixed"])
def test_status_board_whatever_the_order_of_arrival(spark, sf001, tmp_path, order):
    for name in ("readings", "sensor_controls"):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").withColumn("mixed", F.pmod(F.xxhash64("seq"), F.lit(1000)))
        write_replay_files(rows, str(tmp_path / name), order, 3)
    url = f"jdbc:derby:memory:board_{order};create=true"
    columns = ("id VARCHAR(512) NOT NULL, ts_ms BIGINT, temperature DOUBLE, last_seen TIMESTAMP, silent BOOLEAN, setpoint DOUBLE, "
               "door_open BOOLEAN, fan_on BOOLEAN")
    jdbc.execute(spark, url, [f"CREATE TABLE board ({columns})"], DERBY)
    source = [jobs.source(spark, str(tmp_path / name), name) for name in ("readings", "sensor_controls")]
    jobs.run_available(jobs.status_board_writer(*source, url, "board", str(tmp_path / "ckpt"), props=DERBY))
    want = controls.sensor_status_board(spark, sf001)
    got = jdbc.read_table(spark, url, "board", DERBY).toDF(*want.columns)
    assert _rows(got) == _rows(want)
    assert {r["silent"] for r in got.collect()} == {True, False}


def test_alert_fanout_survives_a_replayed_batch(spark, sf001, tmp_path):
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    write_replay_files(r, str(tmp_path / "in"), "seq", 3)
    # A reading far in the future, made up for the test, moves the watermark past all others.
    spark.createDataFrame([(10**9, "~end", 4 * 10**12, None, None)], r.schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def run():
        stream = jobs.source(spark, str(tmp_path / "in"), "readings")
        jobs.run_available(jobs.alert_fanout_writer(
            stream, f"{sf001}/alert_rules.parquet", str(tmp_path / "out"), str(tmp_path / "ckpt"), "400 hours"))
        return [_rows(spark.read.parquet(str(tmp_path / "out" / name))) for name in ("alerts", "late")]

    found, late = run()
    by_kind = defaultdict(list)
    for kind, key, seq, at, value, *_ in found:
        by_kind[kind].append((key, seq, at, value))
    assert sorted(((k, at) for k, _, at, _ in by_kind["rising"]), key=repr) == _rows(alerts.rising_alert(r, as_of=4 * 10**12))
    assert sorted(by_kind["rule"], key=repr) == _rows(joins.rule_breaches(spark, sf001).select("id", "seq", "ts_ms", "temperature"))
    last, jumps = {}, []
    for row in r.where("temperature IS NOT NULL").orderBy("ts_ms", "seq").collect():
        if abs(row["temperature"] - last.get(row["id"], row["temperature"])) >= 10:
            jumps.append((row["id"], row["seq"], row["ts_ms"], row["temperature"]))
        last[row["id"]] = row["temperature"]
    assert sorted(by_kind["jump"]) == sorted(jumps) and jumps
    assert len(late) == r.where(F.unix_millis("arrived_at") - F.col("ts_ms") > 60_000).count()

    commits = tmp_path / "ckpt" / "commits"
    newest = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (newest, f".{newest}.crc"):  # as if the query had died before it could note the batch
        (commits / name).unlink(missing_ok=True)
    assert run() == [found, late]


def test_late_input_corrects_delivered_totals(spark, sf001, tmp_path):
    jobs_of = [
        ("readings", "seq", rollups.sensor_windows, ["id", "window_start"], rollups.by_location, windows.location_rollup_hourly),
        ("text_lines", "line_id", text.daily_word_count, ["day", "word"], text.trending_words, text_jobs.trending_words_daily),
    ]
    for name, order, totals, keys, result, whole in jobs_of:
        source, out = str(tmp_path / name), str(tmp_path / f"{name}-totals")
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").withColumn("mixed", F.pmod(F.xxhash64(order), F.lit(1000)))
        write_replay_files(rows, source, "mixed", 3)  # every batch has rows of all days
        jobs.run_available(jobs.changes_writer(totals(jobs.source(spark, source, name)), out, str(tmp_path / f"{name}-ckpt")))
        assert _rows(result(jobs.latest_totals(spark, out, keys))) == _rows(whole(spark, sf001))
