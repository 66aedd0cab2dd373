"""Stateful jobs: running aggregates, counters, histories, buffers and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflux.operators import aggregates, alerts, state
from keyflux.sources.tables import kv_pairs, readings


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.running_max_by(readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature"))


RUNNING_MAX_BY_SQL = """
SELECT seq, id, max_rec[2] * -1 AS max_seq, max_rec[3] AS max_ts_ms, max_rec[1] AS max_temp FROM (
  SELECT seq, id, max([temperature, -seq, ts_ms]) OVER (PARTITION BY id ORDER BY seq
         ROWS UNBOUNDED PRECEDING) AS max_rec
  FROM readings WHERE temperature IS NOT NULL)
"""


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.running_reduce(readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature"))


RUNNING_REDUCE_SQL = """
SELECT seq, id, ts_ms, max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_temp
FROM readings WHERE temperature IS NOT NULL
"""


def retract_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    return aggregates.retract_changelog(readings(spark, base_dir).select("seq", "id", "temperature"))


def top_n_distinct(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    return aggregates.top_n_distinct(readings(spark, base_dir).select("id", "temperature"), n)


TOP_N_DISTINCT_SQL = """
SELECT id, CAST(rnk AS INTEGER) AS rnk, temperature FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rnk
  FROM (SELECT DISTINCT id, temperature FROM readings WHERE temperature IS NOT NULL))
WHERE rnk <= 5
"""


def udaf_avg(spark: SparkSession, base_dir: str, use_sql: bool = False) -> DataFrame:
    """Mean temperature per sensor through the (sum, count) mean aggregate."""
    r = readings(spark, base_dir).select("id", "temperature")
    if use_sql:
        name = aggregates.register_mean_udaf(spark, "mean_udaf")
        r.createOrReplaceTempView("readings_for_mean")
        return spark.sql(f"SELECT id, {name}(temperature) AS avg_temp FROM readings_for_mean GROUP BY id")
    return aggregates.MeanAggregate.aggregate(r, "id", "temperature", "avg_temp")


UDAF_AVG_SQL = """
SELECT id, avg(temperature) AS avg_temp FROM readings GROUP BY id
"""


def keyed_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.keyed_counter(readings(spark, base_dir).select("seq", "id")).select("seq", "id", "n")


KEYED_COUNTER_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM readings
"""


def global_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.global_counter(readings(spark, base_dir).select("seq")).select("seq", "n")


GLOBAL_COUNTER_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM readings
"""


def keyed_history(spark: SparkSession, base_dir: str, max_len: int | None = None) -> DataFrame:
    return state.keyed_history(kv_pairs(spark, base_dir).select("seq", "pair_key", "pair_value"), max_len)


KEYED_HISTORY_SQL = """
SELECT seq, pair_key, count(*) OVER w AS n,
       list(pair_value) OVER w AS vals
FROM kv_pairs WINDOW w AS (PARTITION BY pair_key ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""


def keyed_map_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return state.keyed_map_state(kv_pairs(spark, base_dir).select("seq", "pair_key", "sub_key", "pair_value"))


def threshold_alert(spark: SparkSession, base_dir: str, threshold: float = 100, n: int = 3,
                    inclusive: bool = True) -> DataFrame:
    return state.threshold_alert(kv_pairs(spark, base_dir).select("seq", "pair_key", "pair_value"),
                                 threshold, n, inclusive)


THRESHOLD_ALERT_SQL = """
SELECT pair_key, min(seq) AS first_seq, max(seq) AS last_seq, list(pair_value ORDER BY seq) AS vals FROM (
  SELECT pair_key, seq, pair_value,
         (row_number() OVER (PARTITION BY pair_key ORDER BY seq) - 1) // 3 AS blk
  FROM kv_pairs WHERE pair_value >= 100)
GROUP BY pair_key, blk HAVING count(*) = 3
"""


def threshold_alert_global(spark: SparkSession, base_dir: str, threshold: float = 100, n: int = 3,
                           inclusive: bool = True) -> DataFrame:
    return state.threshold_alert_global(kv_pairs(spark, base_dir).select("seq", "pair_key", "pair_value"),
                                        threshold, n, inclusive)


THRESHOLD_ALERT_GLOBAL_SQL = """
SELECT blk + 1 AS batch_no, min(seq) AS first_seq, max(seq) AS last_seq,
       list({'pair_key': pair_key, 'pair_value': pair_value} ORDER BY seq) AS items FROM (
  SELECT pair_key, seq, pair_value, (row_number() OVER (ORDER BY seq) - 1) // 3 AS blk
  FROM kv_pairs WHERE pair_value >= 100)
GROUP BY blk HAVING count(*) = 3
"""


def buffer_batches(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    return state.buffer_batches(kv_pairs(spark, base_dir).select("seq", "pair_key", "pair_value"), n)


BUFFER_BATCHES_SQL = """
SELECT blk + 1 AS batch_no, min(seq) AS first_seq, max(seq) AS last_seq,
       list({'pair_key': pair_key, 'pair_value': pair_value} ORDER BY seq) AS items FROM (
  SELECT pair_key, seq, pair_value, (row_number() OVER (ORDER BY seq) - 1) // 2 AS blk FROM kv_pairs)
GROUP BY blk HAVING count(*) = 2
"""


def resume_after_stop(spark: SparkSession, base_dir: str, threshold: float = 100, n: int = 2) -> DataFrame:
    """The unkeyed alert the restartable stream produces (``> threshold``, pairs of breaches).

    ``keyflux.streaming.jobs.run_unkeyed_alert_stream`` runs the same rule
    as a checkpointed stream; its output equals this result whatever batch
    it is stopped and restarted after.
    """
    out = state.threshold_alert_global(kv_pairs(spark, base_dir).select("seq", "pair_key", "pair_value"),
                                       threshold, n, inclusive=False)
    return out.select("first_seq", "last_seq", "items")


RESUME_AFTER_STOP_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq,
       list({'pair_key': pair_key, 'pair_value': pair_value} ORDER BY seq) AS items FROM (
  SELECT pair_key, seq, pair_value, (row_number() OVER (ORDER BY seq) - 1) // 2 AS blk
  FROM kv_pairs WHERE pair_value > 100)
GROUP BY blk HAVING count(*) = 2
"""


def threshold_alert_ttl(spark: SparkSession, base_dir: str, threshold: float = 100, n: int = 3,
                        ttl_ms: int = 10_000) -> DataFrame:
    return state.threshold_alert_ttl(kv_pairs(spark, base_dir).select("seq", "pair_key", "pair_value", "ts_ms"),
                                     threshold, n, ttl_ms)


def keyed_timers(spark: SparkSession, base_dir: str, delay_ms: int = 10) -> DataFrame:
    return state.keyed_timers(readings(spark, base_dir).select("id", "ts_ms"), delay_ms)


KEYED_TIMERS_SQL = """
SELECT DISTINCT id, ts_ms + 10 AS fire_ms FROM readings
"""


def jump_alert(spark: SparkSession, base_dir: str, threshold: float = 10.0) -> DataFrame:
    return alerts.jump_alert(readings(spark, base_dir).select("seq", "id", "temperature"), threshold)


JUMP_ALERT_SQL = """
SELECT id, seq, prev_temp, temperature FROM (
  SELECT id, seq, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temp
  FROM readings WHERE temperature IS NOT NULL)
WHERE abs(temperature - prev_temp) >= 10.0
"""


def rising_alert(spark: SparkSession, base_dir: str, interval_ms: int = 15_000, as_of: int | None = None) -> DataFrame:
    return alerts.rising_alert(readings(spark, base_dir).select("seq", "id", "ts_ms", "temperature"),
                               interval_ms, as_of)

RETRACT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, id, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
  FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *, lag(cnt) OVER (PARTITION BY id ORDER BY seq) AS pcnt,
             lag(avg_temp) OVER (PARTITION BY id ORDER BY seq) AS pavg FROM r)
SELECT seq, true AS is_add, id, cnt, avg_temp FROM p
UNION ALL
SELECT seq, false AS is_add, id, pcnt AS cnt, pavg AS avg_temp FROM p WHERE pcnt IS NOT NULL
"""
