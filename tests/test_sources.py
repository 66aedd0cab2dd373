"""Sources: line numbers, CSV tables, literal lists, number text and bucket sizes."""

import os
import tempfile
import time
from datetime import datetime

import pytest

from keyflux.functions.numbers import double_text
from keyflux.operators import quality, scan, windows
from keyflux.sources import collection, files
from keyflux.streaming import jobs


def test_read_lines_keeps_file_order(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = [f"line {i}" for i in range(2500)] + ["", "  spaced  "]
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("\n".join(lines) + "\n")
    got = [(r["line_id"], r["line"]) for r in files.read_lines(spark, folder).orderBy("line_id").collect()]
    assert got == list(enumerate(lines))


def test_read_lines_numbers_across_partitions(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    big = [f"reading {i} " + "x" * (i % 97) for i in range(6000)] + ["", "  "]
    with open(os.path.join(folder, "big.txt"), "w") as f:
        f.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "small.txt"), "w") as f:
        f.write("tail one\ntail two\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        got = [(r["line_id"], r["line"]) for r in files.read_lines(spark, folder).collect()]
        parts = spark.read.text(folder).rdd.getNumPartitions()
        want = [(i, r[0]) for r, i in spark.read.text(folder).rdd.zipWithIndex().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert parts > 4
    assert sorted(got) == want
    assert [i for i, _ in sorted(got)] == list(range(len(big) + 2))


def test_csv_table_strict_and_view(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "s.csv"), "w") as f:
        f.write("1001,1615185429243,36.49\n1002,1615185429244,35.1\n")
    df = files.read_csv_table(spark, folder, "id string, ts_ms bigint, temperature double", view="sensor_csv")
    assert spark.sql("SELECT count(*) FROM sensor_csv WHERE temperature > 36").first()[0] == 1
    with open(os.path.join(folder, "t.csv"), "w") as f:
        f.write("1003,x,1.0\n")
    with pytest.raises(Exception):
        files.read_csv_table(spark, folder, "id string, ts_ms bigint, temperature double").collect()
    assert df.columns == ["id", "ts_ms", "temperature"]


def test_from_records_keeps_list_order(spark):
    df = collection.from_records(spark, [(5,), (3,), (None,), (1,)], "value int")
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [(0, 5), (1, 3), (2, None), (3, 1)]


def test_lines_follow_file_order_not_size(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first\nsecond\n")
    (tmp_path / "b.txt").write_text("".join(f"b{i}\n" for i in range(500)))
    got = [tuple(r) for r in files.read_lines(spark, str(tmp_path)).orderBy("line_id").collect()]
    assert got == list(enumerate(["first", "second", *[f"b{i}" for i in range(500)]]))


def test_numbers_have_no_exponent(spark):
    df = spark.createDataFrame([(0.0005,), (1e7,), (-1.25e-5,), (37.6,), (-127.0,), (None,), (123456789.125,)], "v double")
    got = [r[0] for r in df.select(double_text("v")).collect()]
    assert got == ["0.0005", "10000000.0", "-0.0000125", "37.6", "-127.0", None, "123456789.125"]


def test_daily_mean_and_lateness_are_exact(spark):
    at = datetime(2025, 1, 1, 0, 1, 0, 500)  # 60,000.5 ms after the event
    rows = [(0, "a", 1735689600000, 0.1234567891, at), (1, "a", 1735689600000, 0.1234567891, at)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts_ms bigint, temperature double, arrived_at timestamp")
    got = quality.daily_health(df).first()
    assert (got["avg_temp"], got["late_cnt"], got["dup_cnt"]) == (0.1234567891, 2, 1)


def test_a_misdated_row_leaves_the_other_buckets_alone(spark, monkeypatch):
    monkeypatch.setattr(scan, "HOT_ROWS", 2048)
    rows = [(i, "k", 1735689600000 + 1000 * i) for i in range(20000)]
    df = spark.createDataFrame([*rows, (-1, "k", 0)], "seq bigint, id string, ts_ms bigint")
    sizes = [r["count"] for r in scan.with_adaptive_time_bucket(df, ["id"], "ts_ms").groupBy("__tb").count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= scan.HOT_ROWS


def test_an_expired_limit_raises(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "in"))
    rows = spark.readStream.schema("id bigint").parquet(str(tmp_path / "in"))
    slow = rows.writeStream.foreachBatch(lambda df, _: time.sleep(5)).option("checkpointLocation", str(tmp_path / "ckpt"))
    with pytest.raises(TimeoutError):
        jobs.run_available(slow, timeout_s=1)


def test_tumble_max_by_and_processing_time(spark):
    df = spark.createDataFrame([(0, "k", 1000, 5.0), (1, "k", 2000, 7.0), (2, "k", 3000, 7.0), (3, "k", 6000, 1.0)],
                               "seq bigint, id string, ts_ms bigint, temperature double")
    got = [(r["window_start"], r["seq"]) for r in windows.tumble_max_by(df).orderBy("window_start").collect()]
    assert got == [(0, 1), (5000, 3)]
    assert windows.with_processing_time(df).select("proc_time").distinct().count() == 1
