"""Every job that has check SQL equals DuckDB over the same tables (sf0.01 and the odd tables)."""

from __future__ import annotations

import pytest

from rivulet.plans import ads, caller_functions, clickstream, conversion, logs, marketing, payments, sensors, stores, words
from rivulet.streaming import visitors
from tests.compare import assert_same

JSON = {"sensor_sum_store": (1,), "sensor_history_lists": (2,), "sensor_payload_sets": (1,),
        "sensor_latest_hash": (2,), "sensor_search_index": (1,), "sensor_json_topic": (0,),
        "sensor_keyed_topic": (1,)}

CASES = {
    "purchase_funnel": (conversion.purchase_funnel, conversion.PURCHASE_FUNNEL_SQL),
    "trending_items": (conversion.trending_items, conversion.TRENDING_ITEMS_SQL),
    "ad_purchase_attribution": (conversion.ad_purchase_attribution, conversion.AD_PURCHASE_ATTRIBUTION_SQL),
    "ad_click_flooding": (ads.ad_click_flooding, ads.AD_CLICK_FLOODING_SQL),
    "sensor_rise_alerts": (sensors.sensor_rise_alerts, sensors.SENSOR_RISE_ALERTS_SQL),
    "sensor_upsert_rejects": (stores.sensor_upsert_rejects, stores.SENSOR_UPSERT_REJECTS_SQL),
    "sensor_window_reduce": (caller_functions.sensor_window_reduce, caller_functions.SENSOR_WINDOW_REDUCE_SQL),
    "word_count_windows": (caller_functions.word_count_windows, caller_functions.WORD_COUNT_WINDOWS_SQL),
    "unique_visitors_stream": (visitors.unique_visitors_stream, visitors.UNIQUE_VISITORS_STREAM_SQL),
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "text_tokens": (words.text_tokens, words.TOKENS_SQL),
    "word_count_top": (words.word_count_top, words.WORD_COUNT_TOP_SQL),
    "word_count_tumbling": (words.word_count_tumbling, words.WORD_COUNT_TUMBLING_SQL),
    "word_window_all": (words.word_window_all, words.WORD_WINDOW_ALL_SQL),
    "page_views": (clickstream.page_views, clickstream.PAGE_VIEWS_SQL),
    "unique_visitors": (clickstream.unique_visitors, clickstream.UNIQUE_VISITORS_SQL),
    "page_views_hourly": (clickstream.page_views_hourly, clickstream.PAGE_VIEWS_HOURLY_SQL),
    "unique_visitors_hourly": (clickstream.unique_visitors_hourly, clickstream.UNIQUE_VISITORS_HOURLY_SQL),
    "page_views_running": (clickstream.page_views_running, clickstream.PAGE_VIEWS_RUNNING_SQL),
    "unique_visitors_running": (clickstream.unique_visitors_running, clickstream.UNIQUE_VISITORS_RUNNING_SQL),
    "ad_clicks_by_province": (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    "ad_clicks_by_province_hourly": (ads.ad_clicks_by_province_hourly, ads.AD_CLICKS_BY_PROVINCE_HOURLY_SQL),
    "ad_clicks_top_ads": (ads.ad_clicks_top_ads, ads.AD_CLICKS_TOP_ADS_SQL),
    "ad_clicks_running": (ads.ad_clicks_running, ads.AD_CLICKS_RUNNING_SQL),
    "channel_behavior_counts": (marketing.channel_behavior_counts, marketing.CHANNEL_BEHAVIOR_COUNTS_SQL),
    "channel_behavior_window_counts": (marketing.channel_behavior_window_counts,
                                       marketing.CHANNEL_BEHAVIOR_WINDOW_COUNTS_SQL),
    "channel_behavior_running": (marketing.channel_behavior_running, marketing.CHANNEL_BEHAVIOR_RUNNING_SQL),
    "pay_event_filter": (payments.pay_event_filter, payments.PAY_EVENT_FILTER_SQL),
    "reconcile_payments": (payments.reconcile_payments, payments.RECONCILE_PAYMENTS_SQL),
    "reconcile_unmatched": (payments.reconcile_unmatched, payments.RECONCILE_UNMATCHED_SQL),
    "payment_activity_comap": (payments.payment_activity_comap, payments.PAYMENT_ACTIVITY_COMAP_SQL),
    "sensor_vc_totals": (sensors.sensor_vc_totals, sensors.SENSOR_VC_TOTALS_SQL),
    "reading_vc_squares": (sensors.reading_vc_squares, sensors.READING_VC_SQUARES_SQL),
    "reading_square_cube_rows": (sensors.reading_square_cube_rows, sensors.READING_SQUARE_CUBE_ROWS_SQL),
    "sensor_union_all": (sensors.sensor_union_all, sensors.SENSOR_UNION_ALL_SQL),
    "sensor_running_sum": (sensors.sensor_running_sum, sensors.SENSOR_RUNNING_SUM_SQL),
    "sensor_running_max": (sensors.sensor_running_max, sensors.SENSOR_RUNNING_MAX_SQL),
    "sensor_running_min": (sensors.sensor_running_min, sensors.SENSOR_RUNNING_MIN_SQL),
    "sensor_running_max_by": (sensors.sensor_running_max_by, sensors.SENSOR_RUNNING_MAX_BY_SQL),
    "sensor_running_min_by": (sensors.sensor_running_min_by, sensors.SENSOR_RUNNING_MIN_BY_SQL),
    "sensor_running_reduce": (sensors.sensor_running_reduce, sensors.SENSOR_RUNNING_REDUCE_SQL),
    "sensor_running_total_all": (sensors.sensor_running_total_all, sensors.SENSOR_RUNNING_TOTAL_ALL_SQL),
    "sensor_window_collect": (sensors.sensor_window_collect, sensors.SENSOR_WINDOW_COLLECT_SQL),
    "sensor_window_sliding_collect": (sensors.sensor_window_sliding_collect,
                                      sensors.SENSOR_WINDOW_SLIDING_COLLECT_SQL),
    "sensor_window_average": (sensors.sensor_window_average, sensors.SENSOR_WINDOW_AVERAGE_SQL),
    "sensor_session_collect": (sensors.sensor_session_collect, sensors.SENSOR_SESSION_COLLECT_SQL),
    "sensor_count_tumbling": (sensors.sensor_count_tumbling, sensors.SENSOR_COUNT_TUMBLING_SQL),
    "sensor_count_sliding": (sensors.sensor_count_sliding, sensors.SENSOR_COUNT_SLIDING_SQL),
    "sensor_watermark": (sensors.sensor_watermark, sensors.SENSOR_WATERMARK_SQL),
    "sensor_event_time_counts": (sensors.sensor_event_time_counts, sensors.SENSOR_EVENT_TIME_COUNTS_SQL),
    "sensor_late_readings": (sensors.sensor_late_readings, sensors.SENSOR_LATE_READINGS_SQL),
    "sensor_feed_rejects": (logs.sensor_feed_rejects, logs.SENSOR_FEED_REJECTS_SQL),
    "ad_click_csv_parse": (logs.ad_click_csv_parse, logs.AD_CLICK_CSV_PARSE_SQL),
    "order_log_csv_parse": (logs.order_log_csv_parse, logs.ORDER_LOG_CSV_PARSE_SQL),
    "receipt_log_csv_parse": (logs.receipt_log_csv_parse, logs.RECEIPT_LOG_CSV_PARSE_SQL),
    "behavior_log_csv_parse": (logs.behavior_log_csv_parse, logs.BEHAVIOR_LOG_CSV_PARSE_SQL),
    "delimited_record_parse": (logs.delimited_record_parse, logs.DELIMITED_RECORD_PARSE_SQL),
    "log_line_rejects": (logs.log_line_rejects, logs.LOG_LINE_REJECTS_SQL),
    "sensor_sum_store": (stores.sensor_sum_store, stores.SENSOR_SUM_STORE_SQL),
    "sensor_history_lists": (stores.sensor_history_lists, stores.SENSOR_HISTORY_LISTS_SQL),
    "sensor_payload_sets": (stores.sensor_payload_sets, stores.SENSOR_PAYLOAD_SETS_SQL),
    "sensor_latest_hash": (stores.sensor_latest_hash, stores.SENSOR_LATEST_HASH_SQL),
    "sensor_search_index": (stores.sensor_search_index, stores.SENSOR_SEARCH_INDEX_SQL),
    "sensor_readings_upsert": (stores.sensor_readings_upsert, stores.SENSOR_READINGS_UPSERT_SQL),
    "sensor_json_topic": (stores.sensor_json_topic, stores.SENSOR_JSON_TOPIC_SQL),
    "sensor_keyed_topic": (stores.sensor_keyed_topic, stores.SENSOR_KEYED_TOPIC_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001), sf001, sql, json_cols=JSON.get(name, ()))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd_tables(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), odd_dir, sql, json_cols=JSON.get(name, ()))


SMALL_PIECES = ["sensor_running_sum", "sensor_running_max", "sensor_running_min", "sensor_running_max_by",
                "sensor_running_min_by", "sensor_running_reduce", "sensor_running_total_all",
                "sensor_count_tumbling", "sensor_count_sliding", "sensor_history_lists",
                "reconcile_payments", "reconcile_unmatched", "sensor_session_collect", "word_count_windows"]


@pytest.mark.parametrize("name", SMALL_PIECES)
def test_piecewise_scan_with_tiny_pieces(spark, odd_dir, name):
    """Pieces of 37 seq values force every key across many pieces; results must not change."""
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir, piece_size=37), odd_dir, sql, json_cols=JSON.get(name, ()))
