"""Every job that has reference SQL beside it returns what the SQL returns.

Run at the smallest scale with default buckets, and again with tiny buckets
so the cross-bucket carry of every running aggregate is exercised.
"""

import pytest

from keyflux.plans import controls, delivery, insights, joins, messages, quality, readings, reports, state, text, windows
from tests import sqlcheck

PAIRS = [
    (text.word_count_sorted, text.WORD_COUNT_SORTED_SQL),
    (text.tokenize, text.TOKENIZE_SQL),
    (text.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (text.tumble_word_count, text.TUMBLE_WORD_COUNT_SQL),
    (text.slide_word_count, text.SLIDE_WORD_COUNT_SQL),
    (text.member_sql_lookup, text.MEMBER_SQL_LOOKUP_SQL),
    (messages.csv_group_count_avg, messages.CSV_GROUP_COUNT_AVG_SQL),
    (messages.csv_filter_to_csv, messages.CSV_FILTER_TO_CSV_SQL),
    (messages.parse_readings_strict, messages.PARSE_READINGS_STRICT_SQL),
    (messages.parse_readings_lenient, messages.PARSE_READINGS_LENIENT_SQL),
    (messages.fn_split, messages.FN_SPLIT_SQL),
    (messages.flatmap_fields, messages.FLATMAP_FIELDS_SQL),
    (messages.sensor_file_to_topic, messages.SENSOR_FILE_TO_TOPIC_SQL),
    (messages.topic_csv_filter_etl, messages.TOPIC_CSV_FILTER_ETL_SQL),
    (messages.topic_archive, messages.TOPIC_ARCHIVE_SQL),
    (messages.topic_count_avg_upsert, messages.TOPIC_COUNT_AVG_UPSERT_SQL),
    (messages.partition_consumer, messages.PARTITION_CONSUMER_SQL),
    (messages.dedupe_landed_messages, messages.DEDUPE_LANDED_MESSAGES_SQL),
    (messages.filter_threshold, messages.FILTER_THRESHOLD_SQL),
    (messages.messages_to_window_stats, messages.MESSAGES_TO_WINDOW_STATS_SQL),
    (delivery.latest_temp_hash, delivery.LATEST_TEMP_HASH_SQL),
    (delivery.latest_temp_table, delivery.LATEST_TEMP_TABLE_SQL),
    (delivery.readings_with_event_day, delivery.READINGS_WITH_EVENT_DAY_SQL),
    (delivery.readings_index_documents, delivery.READINGS_INDEX_DOCUMENTS_SQL),
    (delivery.order_messages, delivery.ORDER_MESSAGES_SQL),
    (state.resume_after_stop, state.RESUME_AFTER_STOP_SQL),
    (state.jump_alert, state.JUMP_ALERT_SQL),
    (state.threshold_alert, state.THRESHOLD_ALERT_SQL),
    (state.threshold_alert_global, state.THRESHOLD_ALERT_GLOBAL_SQL),
    (state.buffer_batches, state.BUFFER_BATCHES_SQL),
    (state.running_max_by, state.RUNNING_MAX_BY_SQL),
    (state.running_reduce, state.RUNNING_REDUCE_SQL),
    (state.retract_changelog, state.RETRACT_CHANGELOG_SQL),
    (state.top_n_distinct, state.TOP_N_DISTINCT_SQL),
    (state.udaf_avg, state.UDAF_AVG_SQL),
    (state.keyed_counter, state.KEYED_COUNTER_SQL),
    (state.global_counter, state.GLOBAL_COUNTER_SQL),
    (state.keyed_history, state.KEYED_HISTORY_SQL),
    (state.keyed_timers, state.KEYED_TIMERS_SQL),
    (windows.event_time_window, windows.EVENT_TIME_WINDOW_SQL),
    (windows.event_time_max_late, windows.EVENT_TIME_MAX_LATE_SQL),
    (windows.count_window_avg, windows.COUNT_WINDOW_AVG_SQL),
    (windows.count_window_tumbling, windows.COUNT_WINDOW_TUMBLING_SQL),
    (windows.over_rows_last_three, windows.OVER_ROWS_LAST_THREE_SQL),
    (windows.session_window, windows.SESSION_WINDOW_SQL),
    (windows.sensor_silence_gaps, windows.SENSOR_SILENCE_GAPS_SQL),
    (windows.processing_time_count, windows.PROCESSING_TIME_COUNT_SQL),
    (windows.watermark_bounded, windows.WATERMARK_BOUNDED_SQL),
    (windows.watermark_ascending, windows.WATERMARK_ASCENDING_SQL),
    (windows.late_side_output, windows.LATE_SIDE_OUTPUT_SQL),
    (windows.allowed_lateness, windows.ALLOWED_LATENESS_SQL),
    (windows.tumble_sum, windows.TUMBLE_SUM_SQL),
    (windows.tumble_full_window, windows.TUMBLE_FULL_WINDOW_SQL),
    (windows.window_all, windows.WINDOW_ALL_SQL),
    (windows.fn_array, windows.FN_ARRAY_SQL),
    (readings.filter_prefix, readings.FILTER_PREFIX_SQL),
    (readings.select_where, readings.SELECT_WHERE_SQL),
    (readings.map_project, readings.MAP_PROJECT_SQL),
    (readings.split_select, readings.SPLIT_SELECT_SQL),
    (readings.union_all, readings.UNION_ALL_SQL),
    (readings.high_low_side_output, readings.HIGH_LOW_SIDE_OUTPUT_SQL),
    (readings.split_connect_warning, readings.SPLIT_CONNECT_WARNING_SQL),
    (readings.sink_console, readings.SINK_CONSOLE_SQL),
    (readings.fn_string, readings.FN_STRING_SQL),
    (readings.fn_math, readings.FN_MATH_SQL),
    (readings.fn_time, readings.FN_TIME_SQL),
    (readings.fn_cast_format, readings.FN_CAST_FORMAT_SQL),
    (readings.fn_record_text, readings.FN_RECORD_TEXT_SQL),
    (readings.fn_json_csv_map, readings.FN_JSON_CSV_MAP_SQL),
    (readings.lateral_split_id, readings.LATERAL_SPLIT_ID_SQL),
    (joins.interval_join, joins.INTERVAL_JOIN_SQL),
    (joins.broadcast_rules, joins.BROADCAST_RULES_SQL),
    (joins.coprocess_latest, joins.COPROCESS_LATEST_SQL),
    (joins.rule_breach_window_counts, joins.RULE_BREACH_WINDOW_COUNTS_SQL),
    (joins.setpoint_deviation_hourly, joins.SETPOINT_DEVIATION_HOURLY_SQL),
    (quality.dedupe_redelivered, quality.DEDUPE_REDELIVERED_SQL),
    (quality.sensor_daily_health, quality.SENSOR_DAILY_HEALTH_SQL),
    (insights.rule_breach_episodes, insights.RULE_BREACH_EPISODES_SQL),
    (insights.topic_partition_health, insights.TOPIC_PARTITION_HEALTH_SQL),
    (insights.sensor_rate_anomaly, insights.SENSOR_RATE_ANOMALY_SQL),
    (insights.control_effect_window, insights.CONTROL_EFFECT_WINDOW_SQL),
    (controls.setpoint_reach_time, controls.SETPOINT_REACH_TIME_SQL),
    (controls.door_open_episodes, controls.DOOR_OPEN_EPISODES_SQL),
    (controls.fan_cycle_daily, controls.FAN_CYCLE_DAILY_SQL),
    (controls.unusual_temperature, controls.UNUSUAL_TEMPERATURE_SQL),
    (windows.location_rollup_hourly, windows.LOCATION_ROLLUP_HOURLY_SQL),
    (text.trending_words_daily, text.TRENDING_WORDS_DAILY_SQL),
    (controls.sensor_status_board, controls.SENSOR_STATUS_BOARD_SQL),
    (reports.mixed_topics, reports.MIXED_TOPICS_SQL),
    (reports.clean_readings, reports.CLEAN_READINGS_SQL),
    (reports.time_above_limit_daily, reports.TIME_ABOVE_LIMIT_DAILY_SQL),
    (reports.control_history, reports.CONTROL_HISTORY_SQL),
    (reports.watermark_delay_choice, reports.WATERMARK_DELAY_CHOICE_SQL),
]

IDS = [f.__name__ for f, _ in PAIRS]


@pytest.fixture(scope="module")
def con(sf001):
    return sqlcheck.connect(sf001)


@pytest.mark.parametrize("job,sql", PAIRS, ids=IDS)
def test_matches_sql(spark, sf001, con, job, sql):
    sqlcheck.assert_same(job(spark, sf001), con, sql)


SCANNED = [(f, s) for f, s in PAIRS if f.__name__ in {
    "running_word_count", "word_count_sorted", "resume_after_stop", "jump_alert", "threshold_alert",
    "threshold_alert_global", "buffer_batches", "running_max_by", "running_reduce", "retract_changelog",
    "keyed_counter", "global_counter", "keyed_history", "count_window_avg", "count_window_tumbling",
    "over_rows_last_three", "session_window", "sensor_silence_gaps", "watermark_bounded", "watermark_ascending",
    "late_side_output", "allowed_lateness", "event_time_max_late", "coprocess_latest", "setpoint_deviation_hourly",
    "rule_breach_episodes", "control_effect_window", "setpoint_reach_time", "door_open_episodes", "fan_cycle_daily",
    "control_history", "watermark_delay_choice"}]


@pytest.mark.parametrize("job,sql", SCANNED, ids=[f.__name__ for f, _ in SCANNED])
def test_matches_sql_across_buckets(spark, sf001, con, tiny_buckets, job, sql):
    sqlcheck.assert_same(job(spark, sf001), con, sql)


def test_sql_forms_match_table_forms(spark, sf001):
    pairs = [
        (readings.select_where(spark, sf001), readings.select_where(spark, sf001, use_sql=True)),
        (windows.event_time_window(spark, sf001), windows.event_time_window(spark, sf001, use_sql=True)),
        (readings.udf_scalar_hash(spark, sf001), readings.udf_scalar_hash(spark, sf001, use_sql=True)),
        (readings.lateral_split_id(spark, sf001), readings.lateral_split_id(spark, sf001, use_sql=True)),
    ]
    for a, b in pairs:
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    a = {r["id"]: r["avg_temp"] for r in state.udaf_avg(spark, sf001).collect()}
    b = {r["id"]: r["avg_temp"] for r in state.udaf_avg(spark, sf001, use_sql=True).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9
