"""Per-key sequential operators as streams equal their batch forms."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keyflux.operators import alerts
from keyflux.operators.windows import rows_frame_count_avg
from keyflux.plans import state, windows
from keyflux.streaming import jobs
from tests.replay import write_replay_files


@pytest.fixture(scope="module")
def sources(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = tempfile.mkdtemp(prefix="steps-")
    out = {}
    for table in ("readings", "kv_pairs"):
        out[table] = os.path.join(root, table)
        write_replay_files(spark.read.parquet(f"{base}/{table}.parquet"), out[table], "seq", 3)
    out["root"], out["base"] = root, base
    return out


def _run(spark, df, name, root):
    jobs.run_available(df.writeStream.format("memory").queryName(name).outputMode("append")
                       .option("checkpointLocation", os.path.join(root, f"ckpt-{name}")))
    return spark.table(name)


def _rows(df, cols=None):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r)
                   for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_jump_stream(spark, sources):
    got = _run(spark, jobs.jump_alert_stream(jobs.source(spark, sources["readings"], "readings")), "jumps", sources["root"])
    assert _rows(got) == _rows(state.jump_alert(spark, sources["base"]))


def test_running_max_by_stream(spark, sources):
    got = _run(spark, jobs.running_max_by_stream(jobs.source(spark, sources["readings"], "readings")), "maxby",
               sources["root"])
    assert _rows(got) == _rows(state.running_max_by(spark, sources["base"]))


def test_count_window_stream(spark, sources):
    got = _run(spark, jobs.count_window_stream(jobs.source(spark, sources["readings"], "readings")), "cw",
               sources["root"])
    assert _rows(got) == _rows(windows.count_window_avg(spark, sources["base"]))


def test_expiring_alert_stream(spark, sources):
    got = _run(spark, jobs.expiring_alert_stream(jobs.source(spark, sources["kv_pairs"], "kv_pairs"), ttl_ms=3_600_000),
               "ttl", sources["root"])
    want = state.threshold_alert_ttl(spark, sources["base"], ttl_ms=3_600_000)
    assert got.count() > 0 and _rows(got) == _rows(want)


@pytest.fixture(scope="module", params=[1, 3, 7])
def cut_readings(request, spark, sources):
    """Readings in so many micro-batches, then one far in the future, made up to move the watermark past all others."""
    r = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "readings.parquet"))
    folder = os.path.join(sources["root"], f"cut-{request.param}")
    write_replay_files(r, folder, "seq", request.param)
    end = spark.createDataFrame([(10**9, "~end", 4 * 10**12, 20.0, None)], r.schema)
    end.coalesce(1).write.mode("append").parquet(folder)
    return r, jobs.source(spark, folder, "readings"), request.param


def test_rising_alert_stream_equals_the_batch(spark, sources, cut_readings):
    r, stream, cuts = cut_readings
    got = _run(spark, jobs.rising_alert_stream(stream, "400 hours"), f"rising{cuts}", sources["root"])
    want = _rows(alerts.rising_alert(r, as_of=4 * 10**12))
    last = {row["id"]: row["t"] for row in r.where("temperature IS NOT NULL").groupBy("id").agg(F.max("ts_ms").alias("t")).collect()}
    assert any(fire > last[key] for key, fire in want)  # some sensors fell silent before their alert
    assert _rows(got) == want


def test_row_frame_stream_equals_the_batch(spark, sources, cut_readings):
    r, stream, cuts = cut_readings
    got = _run(spark, jobs.row_frame_stream(stream, "400 hours"), f"frames{cuts}", sources["root"])
    cols = ["seq", "id", "ts_ms", "cnt", F.round("avg_temp", 9)]
    assert _rows(got.where("id <> '~end'"), cols) == _rows(rows_frame_count_avg(r), cols)
