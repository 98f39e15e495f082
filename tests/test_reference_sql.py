"""Each job against its reference SQL, run by DuckDB on the same tables."""

import pytest

from murmur.plans import history, history_sql, live, live_sql, statuses, statuses_sql
from tests.reference import compare

CASES = [
    (history.parse_history_lines, history_sql.PARSE_HISTORY_LINES_SQL, None),
    (history.sentiment_band_posts, history_sql.SENTIMENT_BAND_POSTS_SQL, None),
    (history.quarantine_history_lines, history_sql.QUARANTINED_LINES_SQL, None),
    (history.history_file_quality, history_sql.HISTORY_FILE_QUALITY_SQL, None),
    (history.historical_rollup, history_sql.HISTORICAL_ROLLUP_SQL, "start"),
    (history.newest_windows, history_sql.NEWEST_WINDOWS_SQL, "start"),
    (history.window_post_counts, history_sql.WINDOW_POST_COUNTS_SQL, None),
    (history.window_sentiment_stats, history_sql.WINDOW_SENTIMENT_STATS_SQL, None),
    (history.window_band_counts, history_sql.WINDOW_BAND_COUNTS_SQL, None),
    (history.hourly_rollup, history_sql.HOURLY_ROLLUP_SQL, None),
    (history.history_baseline, history_sql.HISTORY_BASELINE_SQL, None),
    (history.busiest_windows, history_sql.BUSIEST_WINDOWS_SQL, "rank"),
    (history.extreme_windows_daily, history_sql.EXTREME_WINDOWS_DAILY_SQL, None),
    (history.window_gap_report, history_sql.WINDOW_GAP_REPORT_SQL, None),
    (history.hour_of_day_profile, history_sql.HOUR_OF_DAY_PROFILE_SQL, None),
    (history.hourly_sentiment_change, history_sql.HOURLY_SENTIMENT_CHANGE_SQL, None),
    (history.score_histogram_daily, history_sql.SCORE_HISTOGRAM_DAILY_SQL, None),
    (history.top_posts_daily, history_sql.TOP_POSTS_DAILY_SQL, None),
    (history.dedupe_history_posts, history_sql.DEDUPE_HISTORY_POSTS_SQL, None),
    (statuses.dedupe_statuses, statuses_sql.DISTINCT_STATUSES_SQL, None),
    (statuses.drop_retweets, statuses_sql.NON_RETWEETS_SQL, None),
    (statuses.language_filter, statuses_sql.ENGLISH_STATUSES_SQL, None),
    (statuses.keyword_filter, statuses_sql.PHRASE_MATCHES_SQL, None),
    (statuses.retweet_share_hourly, statuses_sql.RETWEET_SHARE_HOURLY_SQL, None),
    (statuses.language_mix_daily, statuses_sql.LANGUAGE_MIX_DAILY_SQL, None),
    (live.decode_messages, live_sql.DECODED_MESSAGES_SQL, None),
    (live.late_message_report, live_sql.LATE_MESSAGES_SQL, None),
    (live.message_offset_audit, live_sql.MESSAGE_OFFSET_AUDIT_SQL, None),
    (live.daily_rollup, live_sql.DAILY_ROLLUP_SQL, None),
    (live.live_rollup, live_sql.LIVE_ROLLUP_SQL, "start"),
    (live.live_latest_windows, live_sql.LIVE_LATEST_WINDOWS_SQL, "start"),
    (live.live_rollup_append, live_sql.LIVE_CLOSED_WINDOWS_SQL, None),
    (live.live_window_upsert, live_sql.LIVE_ROLLUP_SQL, None),
    (live.live_band_totals, live_sql.LIVE_BAND_TOTALS_SQL, None),
    (live.live_vs_baseline, live_sql.LIVE_VS_BASELINE_SQL, "start"),
    (live.dedupe_messages, live_sql.RETRY_FREE_MESSAGES_SQL, None),
    (live.live_vs_hour_of_day_baseline, live_sql.LIVE_VS_HOUR_OF_DAY_BASELINE_SQL, None),
    (live.live_anomaly_windows, live_sql.LIVE_ANOMALY_WINDOWS_SQL, None),
    (live.live_topic_hourly, live_sql.LIVE_TOPIC_HOURLY_SQL, None),
    (live.archive_messages_to_history, live_sql.ARCHIVED_POSTS_SQL, None),
]


@pytest.mark.parametrize("job,sql,ordered_by", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf01, job, sql, ordered_by):
    compare(job(spark, sf01), sf01, sql, ordered_by=ordered_by)


@pytest.mark.parametrize("job,sql,ordered_by", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, data_root, job, sql, ordered_by):
    root = f"{data_root}/odd"
    compare(job(spark, root), root, sql, ordered_by=ordered_by)
