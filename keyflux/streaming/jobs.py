"""Restartable streaming queries.

Every runner takes a streaming DataFrame (or a source folder) and returns a
``DataStreamWriter`` or a started query, with progress and operator state in
the caller's checkpoint location.  Re-running with the same checkpoint
continues where the last run stopped: file sinks commit through their
metadata log, and keyed sinks receive one row per key per batch, so a
replayed batch changes nothing.
"""

from __future__ import annotations

from datetime import timedelta
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import joins, parsing, status
from keyflux.operators.history import state_intervals
from keyflux.operators.quality import utc_day
from keyflux.operators.text import tokenize
from keyflux.operators.windows import with_window
from keyflux.plans.alerts import rule_alerts
from keyflux.plans.delivery import latest_per_key
from keyflux.session import prepare
from keyflux.sinks import files, jdbc, keyed
from keyflux.sources.tables import SCHEMAS, stream_table
from keyflux.streaming.processors import BlockBuffer, FirstArrival, RunningCount


def run_available(writer, timeout_s: float | None = None):
    """Start a writer with ``availableNow``, wait until the input present at start is done.

    Waits without a limit by default.  With ``timeout_s`` a query still at work
    then is stopped and ``TimeoutError`` raised; a restart from its checkpoint
    goes on where it stopped.
    """
    q = writer.trigger(availableNow=True).start()
    if timeout_s is None:
        q.awaitTermination()
    elif not q.awaitTermination(timeout_s):
        q.stop()
        raise TimeoutError(f"the stream was still at work after {timeout_s} s")
    if q.exception():
        raise q.exception()
    return q


def source(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    return stream_table(spark, folder, table, max_files_per_trigger)


# Ordered buffers (unkeyed alerts, batches) ---------------------------------

ITEMS_SCHEMA = "array<struct<pair_key:string,pair_value:bigint>>"


def unkeyed_alert_stream(kv: DataFrame, threshold: float = 100, n: int = 2, inclusive: bool = False,
                         shards: int = 1) -> DataFrame:
    """Breaches of all keys share one ordered buffer; every ``n`` make one alert."""
    prepare(kv.sparkSession)
    v = F.col("pair_value")
    breaches = kv.where(v.isNotNull() & ((v >= threshold) if inclusive else (v > threshold)))
    return buffered_blocks(breaches, n, shards)


def buffered_blocks(rows: DataFrame, n: int, shards: int = 1) -> DataFrame:
    """Every ``n`` consecutive rows (by ``seq``) as one list; the tail waits for more input."""
    prepare(rows.sparkSession)
    shard = F.pmod(F.col("seq"), F.lit(shards)) if shards > 1 else F.lit(0)
    keyed_rows = rows.select(shard.cast("int").alias("shard"), "seq", "pair_key", "pair_value")
    proc = BlockBuffer(n, "seq", ["pair_key", "pair_value"], ["string", "long"], ["shard"])
    out = keyed_rows.groupBy("shard").transformWithStateInPandas(
        proc, f"shard int, batch_no long, first_seq long, last_seq long, items {ITEMS_SCHEMA}", "Append", "None")
    return out.select("batch_no", "first_seq", "last_seq", "items")


def run_unkeyed_alert_stream(spark: SparkSession, source_folder: str, out_path: str, checkpoint: str,
                             threshold: float = 100, n: int = 2):
    """The restartable unkeyed threshold alert: kv_pairs files in, alert Parquet files out."""
    alerts = unkeyed_alert_stream(source(spark, source_folder, "kv_pairs"), threshold, n)
    writer = (alerts.select("first_seq", "last_seq", "items").writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    return run_available(writer)


# Per-occurrence running counts ------------------------------------------------

def running_word_count_stream(lines: DataFrame) -> DataFrame:
    """One row per word occurrence with the word's running count, across micro-batches."""
    prepare(lines.sparkSession)
    words = tokenize(lines)
    proc = RunningCount(["line_id", "pos"], ["line_id", "pos"], ["word"])
    out = words.groupBy("word").transformWithStateInPandas(
        proc, "word string, line_id long, pos int, cnt long", "Append", "None")
    return out.select("line_id", "pos", "word", "cnt")


def global_counter_stream(rows: DataFrame, order_col: str = "seq") -> DataFrame:
    prepare(rows.sparkSession)
    proc = RunningCount([order_col], [order_col], ["shard"], "n")
    out = rows.select(F.lit(0).alias("shard"), order_col).groupBy("shard").transformWithStateInPandas(
        proc, f"shard int, {order_col} long, n long", "Append", "None")
    return out.select(order_col, "n")


# Redeliveries -----------------------------------------------------------------

def first_arrivals_stream(readings: DataFrame) -> DataFrame:
    """Drop redelivered readings across micro-batches, keeping the first arrival of each copy."""
    prepare(readings.sparkSession)
    cols = ["seq", "id", "ts_ms", "temperature", "arrived_at"]
    out = readings.select(*cols).groupBy("id", "ts_ms", "temperature").transformWithStateInPandas(
        FirstArrival("seq", cols), SCHEMAS["readings"], "Append", "None")
    return out.select(*cols)


# File sinks -------------------------------------------------------------------

def readings_table_writer(readings: DataFrame, table_path: str, checkpoint: str):
    """Append every reading once into a table partitioned by UTC event day."""
    rows = readings.select("seq", "id", "ts_ms", "temperature", "arrived_at", utc_day("ts_ms").alias("event_day"))
    return files.partitioned_stream(rows, table_path, "event_day", checkpoint)


def archive_writer(messages: DataFrame, path: str, checkpoint: str):
    """Append each distinct record's payload as one text line (tombstones skipped)."""
    recs = parsing.distinct_records(messages).where(F.col("payload").isNotNull())
    return files.text_stream(recs, path, "payload", checkpoint)


# Keyed external sinks ------------------------------------------------------

def latest_hash_writer(readings: DataFrame, name: str, client_factory: Callable[[], object], checkpoint: str):
    """Keep the latest temperature per sensor in hash ``name``; one write per id per batch."""
    from keyflux.functions.numbers import double_text

    def batch(df, _batch_id):
        latest = latest_per_key(df.select("seq", "id", "temperature"))
        keyed.write_hash(latest.select("id", double_text("temperature").alias("v")), name, "id", "v", client_factory)

    return readings.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)


def latest_table_writer(readings: DataFrame, url: str, table: str, checkpoint: str, props: dict | None = None):
    """Upsert the latest temperature per sensor into ``table(id, temp)``; replays change nothing."""

    def batch(df, _batch_id):
        latest = latest_per_key(df.select("seq", "id", "temperature"))
        jdbc.upsert(latest.select("id", F.col("temperature").alias("temp")), url, table, ["id"], props,
                    column_types="id VARCHAR(512)")

    return readings.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)


def reading_documents_writer(readings: DataFrame, index: str, client_factory, checkpoint: str):
    """Index every reading as a text-only document with id ``seq``."""
    from keyflux.functions.numbers import double_text

    docs = readings.select("seq", "id", double_text("temperature").alias("temp"), F.col("ts_ms").cast("string").alias("ts"))

    def batch(df, _batch_id):
        keyed.write_documents(df, index, "seq", client_factory, ["id", "temp", "ts"])

    return docs.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)


def count_avg_documents_writer(messages: DataFrame, index: str, client_factory, checkpoint: str):
    """Per-sensor count and mean of valid CSV records, upserting only changed ids per batch."""
    checked = parsing.parse_readings_checked(parsing.distinct_records(messages.where(F.col("topic") == "sensor-csv")))
    valid = parsing.valid_readings(checked)
    agg = valid.groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("temp"))

    def batch(df, _batch_id):
        keyed.write_documents(df, index, "id", client_factory, ["id", "cnt", "temp"])

    return agg.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)


def status_board_writer(readings: DataFrame, controls: DataFrame, url: str, table: str, checkpoint: str,
                        silent_ms: int = status.SILENT_MS, props: dict | None = None):
    """Keep one status row per sensor in ``table``, as readings or control events arrive.

    A batch writes the sensors that changed, then marks those as silent that were
    last seen too long before the newest reading of all, so a sensor needs no
    reading of its own to fall silent.  Facts are compared by event time: neither
    the order of arrival nor a replayed batch changes the board.
    """

    def batch(df, _batch_id):
        spark = df.sparkSession
        jdbc.upsert(df.withColumn("silent", F.lit(False)), url, table, ["id"], props, column_types="id VARCHAR(512)")
        newest = jdbc.read_table(spark, url, f"(SELECT max(last_seen) AS seen FROM {table}) newest", props).first()[0]
        if newest is not None:
            limit = newest - timedelta(milliseconds=silent_ms)
            jdbc.execute(spark, url, [f"UPDATE {table} SET silent = TRUE WHERE last_seen < {{ts '{limit}'}}"], props)

    latest = status.latest_facts(readings, controls)
    return latest.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)


def window_stats_writer(messages: DataFrame, url: str, table: str, checkpoint: str, quarantine_path: str,
                        size_ms: int = 10_000, props: dict | None = None):
    """Raw records to per-sensor window statistics upserted by ``(id, window_end)``.

    Invalid records are appended to ``quarantine_path`` with their reason.
    """
    checked = parsing.parse_readings_checked(parsing.distinct_records(messages.where(F.col("topic") == "sensor-csv")))
    w = with_window(checked, "ts_ms", size_ms)
    g = (w.where(F.col("reason").isNull()).groupBy("id", "window_start")
         .agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp"), F.max("temperature").alias("max_temp"))
         .select("id", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "cnt", "avg_temp", "max_temp"))

    def batch(df, _batch_id):
        jdbc.upsert(df, url, table, ["id", "window_end"], props, column_types="id VARCHAR(512)")

    stats = g.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)
    bad = (checked.where(F.col("reason").isNotNull()).select("topic", "part_no", "msg_offset", "payload", "reason")
           .writeStream.format("parquet").option("path", quarantine_path)
           .option("checkpointLocation", checkpoint.rstrip("/") + "-quarantine"))
    return stats, bad


def rules_writer(readings: DataFrame, rules_path: str, out_path: str, checkpoint: str):
    """Rule breaches per micro-batch; the rule table is read again for every batch,
    so a changed rule set applies from the next batch on without a restart.
    Each batch has its own folder, which a replay writes anew."""

    def batch(df, batch_id):
        rules = df.sparkSession.read.parquet(rules_path)
        joins.apply_rules(df, rules).select("seq", "id", "temperature", "rule_id", "severity") \
            .write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")

    return readings.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)


def changes_writer(totals: DataFrame, path: str, checkpoint: str):
    """Keep the changed rows of a streaming aggregate in ``path``, a folder for each batch, which a replay writes anew.

    ``latest_totals`` reads the current rows.  So late input corrects results that
    were already delivered, for instance hourly windows (``rollups.sensor_windows``)
    or daily word counts (``text.daily_word_count``).
    """

    def batch(df, batch_id):
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return totals.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", checkpoint)


def latest_totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of each key from the changes that ``changes_writer`` kept."""
    log = spark.read.parquet(path)
    rest = [c for c in log.columns if c not in (*keys, "batch")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
    return newest.select(*keys, "row.*")


def control_history_writer(controls: DataFrame, path: str, checkpoint: str, buckets: int = 256):
    """Keep every sensor's state intervals in ``path`` while control events arrive, in any order.

    Sensors are spread over ``buckets``.  Each batch adds its events to a log, then
    writes the intervals of the buckets that it touched anew from the log, so a late
    event corrects what was written before, and a replayed batch changes nothing.
    ``read_control_history`` reads each bucket's newest version.
    """
    log, intervals = f"{path.rstrip('/')}/events", f"{path.rstrip('/')}/intervals"

    def batch(df, batch_id):
        spark = df.sparkSession
        events = df.select("id", "ts_ms", "seq", "kind", "setpoint", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int").alias("bucket"))
        events.write.mode("overwrite").partitionBy("bucket").parquet(f"{log}/batch={batch_id}")
        touched = [r["bucket"] for r in events.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        if touched:
            known = spark.read.parquet(log).where(F.col("bucket").isin(touched) & (F.col("batch") <= batch_id))
            found = state_intervals(known).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
            found.write.mode("overwrite").partitionBy("bucket").parquet(f"{intervals}/batch={batch_id}")

    return controls.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)


def read_control_history(spark: SparkSession, path: str) -> DataFrame:
    """The current intervals that ``control_history_writer`` keeps in ``path``."""
    versions = spark.read.parquet(f"{path.rstrip('/')}/intervals")
    newest = versions.groupBy("bucket").agg(F.max("batch").alias("batch"))  # one row per bucket
    return versions.join(F.broadcast(newest), ["bucket", "batch"]).drop("bucket", "batch")


# Changelogs and joins --------------------------------------------------------

def retract_changelog_stream(readings: DataFrame, key: str = "id", order_col: str = "seq",
                             value: str = "temperature") -> DataFrame:
    """Running count and mean per key as add and retract rows, across micro-batches."""
    from keyflux.streaming.processors import RetractAggregate

    prepare(readings.sparkSession)
    return readings.select(key, order_col, value).groupBy(key).transformWithStateInPandas(
        RetractAggregate(order_col, value, key),
        f"{order_col} long, is_add boolean, {key} string, cnt long, avg_temp double", "Append", "None")


def csv_count_avg_changelog_stream(messages: DataFrame) -> DataFrame:
    """Per-sensor count and mean of valid CSV records as a retract changelog, ordered by record offset."""
    checked = parsing.parse_readings_checked(parsing.distinct_records(messages.where(F.col("topic") == "sensor-csv")))
    valid = parsing.valid_readings(checked).select(
        "id", (F.col("part_no").cast("bigint") * F.lit(1 << 40) + F.col("msg_offset")).alias("seq"), "temperature")
    return retract_changelog_stream(valid)


def interval_join_stream(readings: DataFrame, controls: DataFrame, delay: str, lower_ms: int = 60_000,
                         upper_ms: int = 60_000) -> DataFrame:
    """Stream-stream interval join; watermarks on both inputs bound the buffered join state.

    Rows later than ``delay`` are lost, so it must cover the inputs' lateness.
    """
    r = (readings.select(F.col("seq").alias("reading_seq"), F.col("id").alias("r_id"), F.col("ts_ms").alias("reading_ts_ms"),
                         "temperature", F.timestamp_millis("ts_ms").alias("r_time"))
         .withWatermark("r_time", delay))
    c = (controls.select(F.col("seq").alias("control_seq"), F.col("id").alias("c_id"), F.col("ts_ms").alias("control_ts_ms"),
                         "kind", F.timestamp_millis("ts_ms").alias("c_time"))
         .withWatermark("c_time", delay))
    cond = ((F.col("r_id") == F.col("c_id"))
            & (F.col("c_time") >= F.col("r_time") - F.expr(f"INTERVAL {int(lower_ms)} MILLISECONDS"))
            & (F.col("c_time") <= F.col("r_time") + F.expr(f"INTERVAL {int(upper_ms)} MILLISECONDS")))
    j = r.join(c, cond, "inner")
    return j.select("reading_seq", "control_seq", F.col("r_id").alias("id"), "reading_ts_ms", "control_ts_ms", "kind",
                    "temperature")


# Event-time timers and late data ----------------------------------------------

def keyed_timers_stream(readings: DataFrame, watermark_delay: str, delay_ms: int = 10) -> DataFrame:
    """Per reading, the id's length; per distinct ``(id, ts + delay)``, one timer firing.

    Timers fire when the event-time watermark passes them; to flush the last
    ones at the end of a bounded input, append a row far in the future.
    Spark drops rows that arrive behind the watermark before they reach the
    processor, so ``watermark_delay`` must cover the input's lateness
    (readings arrive hours late, a few of them days behind the newest
    event time); a longer delay fires timers later.
    """
    from keyflux.streaming.processors import KeyedTimers

    prepare(readings.sparkSession)
    rows = (readings.select("id", "ts_ms", F.timestamp_millis("ts_ms").alias("event_time"))
            .withWatermark("event_time", watermark_delay))
    return rows.groupBy("id").transformWithStateInPandas(
        KeyedTimers(delay_ms), "kind string, id string, value long", "Append", "EventTime")


def _carry_path(state_path: str, batch_id: int) -> str:
    return f"{state_path.rstrip('/')}/batch={batch_id}"


def lateness_writer(readings: DataFrame, out_path: str, late_path: str, state_path: str, checkpoint: str,
                    window_ms: int = 5000, delay_ms: int = 1000, grace_ms: int = 60_000, key: str = "id",
                    temp_col: str = "temperature"):
    """Event-time windows with a bounded-delay watermark, allowed lateness and a late output.

    Every micro-batch classifies its rows in arrival order against the
    watermark carried from earlier batches (stored per batch id under
    ``state_path``, so a replayed batch sees the same carry).  Rows that
    still count update their window: the batch's best row per window is
    appended to ``out_path/batch=N`` (rewritten on replay), and the current
    result of a window is the best row over all batches
    (``window_results``).  Too-late rows go to ``late_path/batch=N``.
    """
    from keyflux.operators import lateness

    def batch(df, batch_id):
        spark = df.sparkSession
        carry = None
        if batch_id > 0:
            prev = spark.read.parquet(_carry_path(state_path, batch_id - 1)).first()
            carry = prev["max_ts"] if prev else None
        classified = lateness.classify_lateness(df, window_ms, delay_ms, grace_ms, initial_max=carry)
        counted = classified.where((F.col("cls") != lateness.TOO_LATE) & F.col(temp_col).isNotNull())
        best = counted.groupBy(key, "window_start").agg(
            F.max(F.struct(F.col(temp_col).alias("v"), (-F.col("seq")).alias("neg"), F.col("ts_ms").alias("t")))
            .alias("best"))
        best.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id}")
        classified.where(F.col("cls") == lateness.TOO_LATE).drop("wm").write.mode("overwrite").parquet(
            f"{late_path.rstrip('/')}/batch={batch_id}")
        top = df.agg(F.max("ts_ms").alias("m")).first()["m"]
        new = max(x for x in (carry, top) if x is not None) if (carry is not None or top is not None) else None
        spark.createDataFrame([(new,)], "max_ts long").coalesce(1).write.mode("overwrite").parquet(
            _carry_path(state_path, batch_id))

    return readings.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)


def window_results(spark: SparkSession, out_path: str, window_ms: int = 5000, key: str = "id") -> DataFrame:
    """Current result per window from the update log written by ``lateness_writer``."""
    log = spark.read.parquet(out_path)
    g = log.groupBy(key, "window_start").agg(F.max("best").alias("best"))
    return g.select(key, "window_start", (F.col("window_start") + F.lit(window_ms)).alias("window_end"),
                    (-F.col("best.neg")).alias("seq"), F.col("best.t").alias("ts_ms"),
                    F.col("best.v").alias("temperature"))


# Sequential per-key operators -------------------------------------------------

def stepped_stream(rows: DataFrame, key: str, order_cols: list[str], steps, out_schema: str) -> DataFrame:
    """Apply per-key steps across micro-batches (see ``keyflux.operators.steps``)."""
    from keyflux.streaming.processors import StepProcessor

    prepare(rows.sparkSession)
    out_cols = [f.strip().split(" ")[0] for f in out_schema.split(", ")]
    return rows.groupBy(key).transformWithStateInPandas(
        StepProcessor(steps, order_cols, out_cols), out_schema, "Append", "None")


def jump_alert_stream(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    from keyflux.operators import steps

    base = readings.where(F.col("temperature").isNotNull()).select("id", "seq", "temperature")
    return stepped_stream(base, "id", ["seq"], steps.jump(threshold),
                          "id string, seq long, prev_temp double, temperature double")


def event_time_steps(readings: DataFrame, watermark_delay: str, steps, out_schema: str,
                     columns: dict[str, str] | None = None) -> DataFrame:
    """Apply per-sensor steps in event-time order (see ``keyflux.operators.steps``).

    Steps get the id, time and ``seq`` of a reading and ``columns``, by default its
    temperature.

    A reading takes effect once the watermark has passed it.  Spark drops
    readings that arrive behind the watermark, so ``watermark_delay`` must cover
    the lateness of the input; results come that much later.
    """
    from keyflux.streaming.processors import EventTimeSteps

    prepare(readings.sparkSession)
    columns = columns or {"temperature": "double"}
    rows = (readings.select("id", "ts_ms", "seq", *columns, F.timestamp_millis("ts_ms").alias("event_time"))
            .withWatermark("event_time", watermark_delay))
    out_cols = [f.strip().split(" ")[0] for f in out_schema.split(", ")]
    return rows.groupBy("id").transformWithStateInPandas(
        EventTimeSteps(steps, "id", "ts_ms", "seq", columns, out_cols), out_schema, "Append", "EventTime")


def rising_alert_stream(readings: DataFrame, watermark_delay: str, interval_ms: int = 15_000) -> DataFrame:
    """An alert when a temperature rose and did not fall for ``interval_ms``, also if the sensor then fell silent."""
    from keyflux.operators import steps

    return event_time_steps(readings.where(F.col("temperature").isNotNull()), watermark_delay, steps.rising(interval_ms),
                            "id string, fire_ms long")


def row_frame_stream(readings: DataFrame, watermark_delay: str, preceding: int = 2) -> DataFrame:
    """Per reading, count and mean over it and up to ``preceding`` readings before it in event time."""
    from keyflux.operators import steps

    return event_time_steps(readings, watermark_delay, steps.row_frame(preceding),
                            "seq long, id string, ts_ms long, cnt long, avg_temp double")


def alert_fanout_writer(readings: DataFrame, rules_path: str, out_path: str, checkpoint: str, watermark_delay: str):
    """One pass over the readings for all alerts: ``out_path/alerts`` gets jumps, rises and rule breaches, ``out_path/late`` late readings.

    The state of jumps and rises is kept per sensor in one place.  Every
    micro-batch has its own folder in both outputs, which a replay writes anew with
    the same rows.  Rules are read again for each batch.
    """
    from keyflux.operators import steps

    arrived = F.coalesce(F.unix_millis("arrived_at"), F.col("ts_ms"))
    found = event_time_steps(
        readings.withColumn("arrived_ms", arrived), watermark_delay, steps.reading_alerts(),
        "alert_type string, id string, seq long, event_ms long, value double, detail string",
        {"temperature": "double", "arrived_ms": "long"})

    def batch(df, batch_id):
        df = df.persist()
        kind = F.col("alert_type")
        seen = df.where(kind == "reading").select("id", "seq", F.col("event_ms").alias("ts_ms"), F.col("value").alias("temperature"))
        breaches = rule_alerts(seen, df.sparkSession.read.parquet(rules_path))
        outputs = {"alerts": df.where(kind.isin("jump", "rising")).unionByName(breaches), "late": df.where(kind == "late")}
        for name, rows in outputs.items():
            rows.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{name}/batch={batch_id}")
        df.unpersist()

    return found.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)


def expiring_alert_stream(kv: DataFrame, threshold: float = 100, n: int = 3, ttl_ms: int = 10_000) -> DataFrame:
    from keyflux.operators import steps

    base = kv.where(F.col("pair_value").isNotNull()).select("pair_key", "seq", "ts_ms", "pair_value")
    return stepped_stream(base, "pair_key", ["seq"], steps.expiring_buffer(threshold, n, ttl_ms),
                          "pair_key string, first_seq long, last_seq long, vals array<long>")


def running_max_by_stream(readings: DataFrame) -> DataFrame:
    from keyflux.operators import steps

    base = readings.where(F.col("temperature").isNotNull()).select("id", "seq", "ts_ms", "temperature")
    return stepped_stream(base, "id", ["seq"], steps.running_max_by(),
                          "seq long, id string, max_seq long, max_ts_ms long, max_temp double")


def count_window_stream(readings: DataFrame, size: int = 10, slide: int = 2) -> DataFrame:
    from keyflux.operators import steps

    base = readings.where(F.col("temperature").isNotNull()).select("id", "seq", "temperature")
    return stepped_stream(base, "id", ["seq"], steps.count_window(size, slide),
                          "id string, seq long, n int, avg_temp double")
