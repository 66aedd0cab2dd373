"""Writers and streaming forms: outputs land where they should, replays change nothing."""

import functools
import os
import tempfile

from pyspark.sql import functions as F

from keyflux.operators import aggregates, parsing
from keyflux.operators.windows import tumble_count_avg
from keyflux.plans import delivery, joins, messages, readings, state, windows
from keyflux.sinks import console, files, jdbc
from keyflux.streaming import jobs
from tests.replay import write_replay_files
from tests import recording

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _rows(df, cols=None):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def _stream_source(spark, base, table, order_col, chunks=4):
    root = tempfile.mkdtemp(prefix="src-")
    src = os.path.join(root, "src")
    write_replay_files(spark.read.parquet(f"{base}/{table}.parquet"), src, order_col, chunks)
    return root, src


def test_sql_frame_and_table_aggregate_forms(spark, sf001):
    a = windows.over_rows_last_three(spark, sf001)
    b = windows.over_rows_last_three(spark, sf001, use_sql=True)
    assert _rows(a, ["seq", "cnt"]) == _rows(b, ["seq", "cnt"])
    av = {r["seq"]: r["avg_temp"] for r in a.collect()}
    for r in b.collect():
        assert (av[r["seq"]] is None and r["avg_temp"] is None) or abs(av[r["seq"]] - r["avg_temp"]) < 1e-9
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    assert _rows(aggregates.top_n_table_aggregate(r)) == _rows(state.top_n_distinct(spark, sf001))


def test_tagged_side_outputs_and_csv(spark, sf001):
    out = tempfile.mkdtemp(prefix="tagged-")
    tagged = readings.high_low_side_output(spark, sf001)
    files.write_tagged(tagged, "output", os.path.join(out, "t"))
    main = spark.read.parquet(os.path.join(out, "t", "output=main"))
    low = spark.read.parquet(os.path.join(out, "t", "output=lowTemp"))
    assert main.count() == tagged.where("output = 'main'").count()
    assert low.count() == tagged.where("output = 'lowTemp'").count()
    sel = messages.csv_filter_to_csv(spark, sf001)
    files.write_csv(sel, os.path.join(out, "csv"), ["id", "temperature"])
    back = spark.read.schema("id string, temperature double").option("ignoreLeadingWhiteSpace", "false") \
        .option("ignoreTrailingWhiteSpace", "false").csv(os.path.join(out, "csv"))
    assert _rows(back) == _rows(sel, ["id", "temperature"])


def test_merge_new_records_is_idempotent(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="merge-"), "records")
    m = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    key = ["topic", "part_no", "msg_offset"]
    first = files.merge_new_records(m.where("part_no = 0"), path, key)
    rest = files.merge_new_records(m, path, key)
    again = files.merge_new_records(m, path, key)
    want = messages.dedupe_landed_messages(spark, sf001)
    assert first + rest == want.count() and again == 0
    assert _rows(spark.read.parquet(path), want.columns) == _rows(want)


def test_console_prints_labelled_rows_and_schema(spark, sf001, capsys):
    df = readings.sink_console(spark, sf001).drop("label").limit(3)
    console.print_rows(df, "sensor")
    console.print_rows(df, stream="stderr", schema=True)
    cap = capsys.readouterr()
    assert len([x for x in cap.out.splitlines() if x.startswith("sensor> ")]) == 3
    assert "seq" in cap.err and "temperature" in cap.err


def test_retract_changelog_stream_equals_batch(spark, sf001):
    root, src = _stream_source(spark, sf001, "readings", "seq")
    out = jobs.retract_changelog_stream(jobs.source(spark, src, "readings"))
    jobs.run_available(out.writeStream.format("memory").queryName("changelog")
                       .option("checkpointLocation", os.path.join(root, "ckpt")))
    got = _rows(spark.table("changelog"), ["seq", "is_add", "id", "cnt"])
    assert got == _rows(state.retract_changelog(spark, sf001), ["seq", "is_add", "id", "cnt"])


def test_csv_changelog_final_state(spark, sf001):
    root, src = _stream_source(spark, sf001, "sensor_messages", "msg_offset")
    out = jobs.csv_count_avg_changelog_stream(jobs.source(spark, src, "sensor_messages"))
    jobs.run_available(out.writeStream.format("memory").queryName("csvlog")
                       .option("checkpointLocation", os.path.join(root, "ckpt")))
    log = spark.table("csvlog")
    signed = log.withColumn("w", F.when(F.col("is_add"), 1).otherwise(-1))
    final = signed.groupBy("id", "cnt").agg(F.sum("w").alias("w")).where("w > 0")
    assert _rows(final.select("id", "cnt")) == _rows(messages.csv_group_count_avg(spark, sf001), ["id", "cnt"])


def test_interval_join_stream_equals_batch(spark, sf001):
    root, rsrc = _stream_source(spark, sf001, "readings", "seq")
    _, csrc = _stream_source(spark, sf001, "sensor_controls", "seq")
    out = jobs.interval_join_stream(jobs.source(spark, rsrc, "readings"), jobs.source(spark, csrc, "sensor_controls"),
                                    delay="10 hours")
    jobs.run_available(out.writeStream.format("memory").queryName("ij").outputMode("append")
                       .option("checkpointLocation", os.path.join(root, "ckpt")))
    assert _rows(spark.table("ij")) == _rows(joins.interval_join(spark, sf001))


def test_rules_refresh_between_batches(spark, sf001):
    root = tempfile.mkdtemp(prefix="rules-")
    rules_path, out, src = (os.path.join(root, n) for n in ("rules", "out", "src"))
    rules = spark.read.parquet(f"{sf001}/alert_rules.parquet")
    rules.write.parquet(rules_path)
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    r.where("seq < 250000").coalesce(1).write.parquet(src)
    ckpt = os.path.join(root, "ckpt")
    jobs.run_available(jobs.rules_writer(jobs.source(spark, src, "readings"), rules_path, out, ckpt))
    rules.where("rule_id <> 1").write.mode("overwrite").parquet(rules_path)
    r.where("seq >= 250000").coalesce(1).write.mode("append").parquet(src)
    jobs.run_available(jobs.rules_writer(jobs.source(spark, src, "readings"), rules_path, out, ckpt))
    got = spark.read.parquet(out)
    assert got.where("seq >= 250000 AND rule_id = 1").count() == 0
    assert got.where("seq < 250000").count() == joins.broadcast_rules(spark, sf001).where("seq < 250000").count()


def test_counters_and_batches_resume(spark, sf01):
    root = tempfile.mkdtemp(prefix="resume-")
    src = os.path.join(root, "src")
    kv = spark.read.parquet(f"{sf01}/kv_pairs.parquet")
    write_replay_files(kv.where("seq < 200000"), src, "seq", 2)
    outs = {}
    for name, build in (("batches", lambda s: jobs.buffered_blocks(s, 2)),
                        ("counter", lambda s: jobs.global_counter_stream(s))):
        path, ckpt = os.path.join(root, name), os.path.join(root, f"ckpt-{name}")
        outs[name] = (path, ckpt, build)
        jobs.run_available(build(jobs.source(spark, src, "kv_pairs")).writeStream.format("parquet")
                           .option("path", path).option("checkpointLocation", ckpt))
    write_replay_files(kv.where("seq >= 200000"), src, "seq", 2)
    for name, (path, ckpt, build) in outs.items():
        jobs.run_available(build(jobs.source(spark, src, "kv_pairs")).writeStream.format("parquet")
                           .option("path", path).option("checkpointLocation", ckpt))
    assert _rows(spark.read.parquet(outs["batches"][0])) == _rows(state.buffer_batches(spark, sf01))
    assert _rows(spark.read.parquet(outs["counter"][0])) == _rows(state.global_counter(spark, sf01).where(
        "seq IS NOT NULL").join(kv.select("seq"), "seq"))


def test_mean_aggregate_on_a_stream(spark, sf001):
    root, src = _stream_source(spark, sf001, "readings", "seq")
    s = jobs.source(spark, src, "readings")
    out = aggregates.MeanAggregate.aggregate(s, "id", "temperature", "avg_temp")
    jobs.run_available(out.writeStream.format("memory").queryName("means").outputMode("complete")
                       .option("checkpointLocation", os.path.join(root, "ckpt")))
    got = {r["id"]: r["avg_temp"] for r in spark.table("means").collect()}
    want = {r["id"]: r["avg_temp"] for r in state.udaf_avg(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all((got[k] is None and want[k] is None) or abs(got[k] - want[k]) < 1e-9 for k in want)


def test_keyed_stream_sinks(spark, sf001):
    root, rsrc = _stream_source(spark, sf001, "readings", "seq")
    _, msrc = _stream_source(spark, sf001, "sensor_messages", "msg_offset")
    url = "jdbc:derby:memory:keyflux_stream;create=true"
    jdbc.execute(spark, url, ["CREATE TABLE latest_temp (id VARCHAR(512) NOT NULL, temp DOUBLE)",
                              "CREATE TABLE window_stats (id VARCHAR(512) NOT NULL, window_end BIGINT, cnt BIGINT, "
                              "avg_temp DOUBLE, max_temp DOUBLE)"], DERBY)
    jobs.run_available(jobs.latest_table_writer(jobs.source(spark, rsrc, "readings"), url, "latest_temp",
                                                os.path.join(root, "c1"), DERBY))
    assert _rows(jdbc.read_table(spark, url, "latest_temp", DERBY)) == _rows(delivery.latest_temp_table(spark, sf001))

    stats, bad = jobs.window_stats_writer(jobs.source(spark, msrc, "sensor_messages"), url, "window_stats",
                                          os.path.join(root, "c2"), os.path.join(root, "quarantine"), props=DERBY)
    jobs.run_available(stats)
    jobs.run_available(bad)
    got = jdbc.read_table(spark, url, "window_stats", DERBY)
    cols = ["id", "window_end", "cnt"]
    assert _rows(got, [c.upper() for c in cols]) == _rows(messages.messages_to_window_stats(spark, sf001), cols)
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == messages.quarantine(spark, sf001).count()

    calls = tempfile.mkdtemp(prefix="calls-")
    factory = functools.partial(recording.RecordingIndex, calls)
    jobs.run_available(jobs.count_avg_documents_writer(jobs.source(spark, msrc, "sensor_messages"), "sensortemp",
                                                       factory, os.path.join(root, "c3")))
    docs, _ = recording.index_state(calls)
    want = {r["id"]: r["cnt"] for r in messages.topic_count_avg_upsert(spark, sf001).collect()}
    assert {k: v["cnt"] for k, v in docs["sensortemp"].items()} == want


def test_keyed_timers_stream(spark, sf001):
    root = tempfile.mkdtemp(prefix="timers-")
    src = os.path.join(root, "src")
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    write_replay_files(r, src, "seq", 3)
    # A far-future row, made up for the test, moves the watermark past every real timer.
    end = spark.createDataFrame([(10**9, "~end", 4 * 10**12, None, None)], r.schema)
    end.coalesce(1).write.mode("append").parquet(src)
    out = jobs.keyed_timers_stream(jobs.source(spark, src, "readings"), "400 hours")
    jobs.run_available(out.writeStream.format("memory").queryName("timers").outputMode("append")
                       .option("checkpointLocation", os.path.join(root, "ckpt")))
    t = spark.table("timers").where("id <> '~end'")
    assert t.where("kind = 'length'").count() == r.count()
    fired = _rows(t.where("kind = 'timer'").select("id", F.col("value").alias("fire_ms")))
    assert fired == _rows(state.keyed_timers(spark, sf001))


def test_lateness_stream_equals_batch(spark, sf001):
    root, src = _stream_source(spark, sf001, "readings", "seq", chunks=4)
    paths = {n: os.path.join(root, n) for n in ("out", "late", "carry", "ckpt")}
    jobs.run_available(jobs.lateness_writer(jobs.source(spark, src, "readings"), paths["out"], paths["late"],
                                            paths["carry"], paths["ckpt"]))
    got = jobs.window_results(spark, paths["out"])
    assert _rows(got) == _rows(windows.event_time_max_late(spark, sf001))
    late = spark.read.parquet(paths["late"]).select("seq")
    want = windows.late_side_output(spark, sf001).where("cls = 'too_late'").select("seq")
    assert _rows(late) == _rows(want)


def test_window_means_as_an_append_stream_equal_the_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="means-")
    src = os.path.join(root, "src")
    r = spark.read.parquet(f"{sf001}/readings.parquet")
    write_replay_files(r, src, "seq", 3)
    # A far-future row, made up for the test, closes every real window.
    end = spark.createDataFrame([(10**9, "~end", 4 * 10**12, None, None)], r.schema)
    end.coalesce(1).write.mode("append").parquet(src)
    out = tumble_count_avg(jobs.source(spark, src, "readings"), delay="400 hours")
    jobs.run_available(out.writeStream.format("memory").queryName("window_means").outputMode("append")
                       .option("checkpointLocation", os.path.join(root, "ckpt")))
    means = F.round("avg_temp", 9).alias("avg_temp")  # the order of a sum shows in its last digits
    got = spark.table("window_means").where("id <> '~end'")
    assert _rows(got.withColumn("avg_temp", means)) == _rows(tumble_count_avg(r).withColumn("avg_temp", means))


def test_topic_frames_carry_topic_key_and_value(spark, sf001):
    text = messages.sensor_file_to_topic(spark, sf001)
    frame = messages.topic_frame(text, "sensor-text")
    assert frame.columns == ["key", "value", "topic"]
    assert _rows(frame.select("value")) == _rows(text.select("value"))
    assert [tuple(r) for r in frame.select("key", "topic").distinct().collect()] == [(None, "sensor-text")]
    assert messages.topic_frame(text, "t", F.col("topic")).where("key IS NULL").count() == 0


def test_order_frames_carry_the_chosen_partition(spark, sf001):
    frame = delivery.order_topic_frame(spark, sf001, "orders", 3)
    assert frame.columns == ["key", "value", "topic", "partition"]
    assert [tuple(r) for r in frame.select("topic", "partition").distinct().collect()] == [("orders", 3)]
    assert frame.where("value NOT LIKE concat('{\"id\":', key, '%')").count() == 0


def test_an_empty_payload_is_one_empty_field(spark):
    rows = [("",), (",,",), (None,), (" x ,5, 7.5 ,more",)]
    got = parsing.parse_readings_lenient(spark.createDataFrame(rows, "payload string")).drop("payload")
    want = [("", None, None, False), (None, None, None, False), (None, None, None, False), (" x ", 5, 7.5, True)]
    assert [tuple(r) for r in got.collect()] == want
