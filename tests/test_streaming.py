"""Streaming forms equal the batch jobs, also across a stop and restart."""

import functools
import os
import tempfile

from pyspark.sql import functions as F

from keyflux.plans import delivery, messages, quality, state, text
from keyflux.sinks import jdbc
from keyflux.streaming import jobs
from tests.replay import write_replay_files
from tests import recording


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _replay(spark, base, table, order_col, chunks=4):
    """Two folders: the first half of the chunks, and all of them (for the restart)."""
    root = tempfile.mkdtemp(prefix="replay-")
    src = os.path.join(root, "src")
    df = spark.read.parquet(f"{base}/{table}.parquet")
    lo_hi = df.agg(F.min(order_col), F.max(order_col)).first()
    mid = (lo_hi[0] + lo_hi[1]) // 2
    write_replay_files(df.where(F.col(order_col) <= mid), src, order_col, chunks // 2)
    rest = df.where(F.col(order_col) > mid)
    return root, src, rest


def _continue(rest, src, order_col, chunks=2):
    write_replay_files(rest, src, order_col, chunks)


def test_readings_table_exactly_once_across_restart(spark, sf001):
    root, src, rest = _replay(spark, sf001, "readings", "seq")
    table, ckpt = os.path.join(root, "table"), os.path.join(root, "ckpt")
    jobs.run_available(jobs.readings_table_writer(jobs.source(spark, src, "readings"), table, ckpt))
    _continue(rest, src, "seq")
    jobs.run_available(jobs.readings_table_writer(jobs.source(spark, src, "readings"), table, ckpt))
    got = spark.read.parquet(table)
    cols = ["seq", "id", "ts_ms", "temperature", "event_day"]
    assert _rows(got, cols) == _rows(delivery.readings_with_event_day(spark, sf001), cols)


def test_unkeyed_alert_resumes_from_checkpoint(spark, sf01):
    root, src, rest = _replay(spark, sf01, "kv_pairs", "seq")
    out, ckpt = os.path.join(root, "alerts"), os.path.join(root, "ckpt")
    jobs.run_unkeyed_alert_stream(spark, src, out, ckpt)
    _continue(rest, src, "seq")
    jobs.run_unkeyed_alert_stream(spark, src, out, ckpt)
    got = spark.read.parquet(out)
    assert _rows(got) == _rows(state.resume_after_stop(spark, sf01))


def test_running_word_count_stream_equals_batch(spark, sf001):
    root, src, rest = _replay(spark, sf001, "text_lines", "line_id")
    _continue(rest, src, "line_id")
    lines = jobs.source(spark, src, "text_lines").select("line_id", "line")
    out = jobs.running_word_count_stream(lines)
    q = jobs.run_available(out.writeStream.format("memory").queryName("rwc").outputMode("append")
                           .option("checkpointLocation", os.path.join(root, "ckpt")))
    assert q is not None
    assert _rows(spark.table("rwc")) == _rows(text.running_word_count(spark, sf001))


def test_first_arrivals_stream_equals_batch(spark, sf001):
    root, src, rest = _replay(spark, sf001, "readings", "seq")
    _continue(rest, src, "seq")
    out = jobs.first_arrivals_stream(jobs.source(spark, src, "readings"))
    jobs.run_available(out.writeStream.format("memory").queryName("firsts").outputMode("append")
                       .option("checkpointLocation", os.path.join(root, "ckpt")))
    cols = ["seq", "id", "ts_ms", "temperature"]
    assert _rows(spark.table("firsts"), cols) == _rows(quality.dedupe_redelivered(spark, sf001), cols)


def test_archive_once_across_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="archive-")
    src = os.path.join(root, "src")
    m = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    m.where("part_no = 0").coalesce(1).write.parquet(src)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    jobs.run_available(jobs.archive_writer(jobs.source(spark, src, "sensor_messages"), out, ckpt))
    m.where("part_no <> 0").coalesce(1).write.mode("append").parquet(src)
    jobs.run_available(jobs.archive_writer(jobs.source(spark, src, "sensor_messages"), out, ckpt))
    got = sorted(r[0] for r in spark.read.text(out).collect())
    want = sorted(r["value"] for r in messages.topic_archive(spark, sf001).collect() if "\n" not in r["value"])
    assert [g for g in got if g in set(want)] == want


def test_latest_hash_and_index_sinks(spark, sf001):
    root, src, rest = _replay(spark, sf001, "readings", "seq")
    _continue(rest, src, "seq")
    calls = tempfile.mkdtemp(prefix="calls-")
    factory_h = functools.partial(recording.RecordingHash, calls)
    factory_i = functools.partial(recording.RecordingIndex, calls)
    jobs.run_available(jobs.latest_hash_writer(jobs.source(spark, src, "readings"), "sensor_temp", factory_h,
                                               os.path.join(root, "ckpt-h")))
    got = recording.hash_state(calls)["sensor_temp"]
    want = {r["field"]: r["value"] for r in delivery.latest_temp_hash(spark, sf001).collect()}
    assert got == want
    ckpt_i = os.path.join(root, "ckpt-i")
    jobs.run_available(jobs.reading_documents_writer(jobs.source(spark, src, "readings"), "sensor", factory_i, ckpt_i))
    docs, puts = recording.index_state(calls)
    n = spark.read.parquet(f"{sf001}/readings.parquet").count()
    assert len(docs["sensor"]) == n == puts


def test_jdbc_upsert_is_idempotent(spark, sf001):
    url = "jdbc:derby:memory:keyflux_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    jdbc.execute(spark, url, ["CREATE TABLE sensor_temp (id VARCHAR(512) NOT NULL, temp DOUBLE)"], props)
    latest = delivery.latest_temp_table(spark, sf001)
    half = latest.where(F.col("id") < "sensor_3")
    jdbc.upsert(half, url, "sensor_temp", ["id"], props, column_types="id VARCHAR(512)")
    jdbc.upsert(latest, url, "sensor_temp", ["id"], props, column_types="id VARCHAR(512)")
    jdbc.upsert(latest, url, "sensor_temp", ["id"], props, column_types="id VARCHAR(512)")
    got = jdbc.read_table(spark, url, "sensor_temp", props)
    assert _rows(got) == _rows(latest)
