"""Reference SQL (DuckDB) for the jobs over the live topic, over views named after the tables."""

from murmur.plans.history_sql import BANDS, PARSED_LINES, STATS, WINDOWS_30S, bucket, sentiment_of

# Every record, decoded: invalid UTF-8 and non-objects decode to nulls.
DECODED = f"""
texts AS (
    SELECT partition, "offset", "timestamp" AS arrival, value, TRY(decode(value)) AS s FROM messages
),
objects AS (
    SELECT *, CASE WHEN json_valid(s) AND json_type(s::JSON) = 'OBJECT' THEN s::JSON END AS j FROM texts
),
decoded AS (
    SELECT partition, "offset", arrival, value, s IS NOT NULL AND j IS NULL AS undecodable,
           TRY_CAST(j->>'timestamp' AS TIMESTAMPTZ) AS "timestamp",
           j->>'text' AS text,
           {sentiment_of("j")} AS sentiment
    FROM objects
)"""

LIVE_WINDOWS = f"""
live AS (
    SELECT {bucket('"timestamp"', 30)} AS start,{STATS},{BANDS}
    FROM decoded WHERE "timestamp" IS NOT NULL GROUP BY 1
)"""

DECODED_MESSAGES_SQL = f"""
WITH {DECODED}
SELECT partition, "offset", arrival, "timestamp", text, sentiment FROM decoded
"""

LATE_MESSAGES_SQL = f"""
WITH {DECODED}
SELECT partition, "offset", "timestamp" AS event_time, arrival,
       (epoch_us(arrival) - epoch_us("timestamp")) / 1e6 AS lag_seconds,
       {bucket('"timestamp"', 30)} AS window_start
FROM decoded
WHERE "timestamp" IS NOT NULL AND epoch_us(arrival) - epoch_us("timestamp") > 10000000
"""

MESSAGE_OFFSET_AUDIT_SQL = f"""
WITH {DECODED},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY value ORDER BY arrival, partition, "offset") AS copy FROM decoded
)
SELECT partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE undecodable OR (value IS NOT NULL AND s IS NULL)) AS undecodable,
       count(*) FILTER (WHERE value IS NOT NULL AND copy > 1) AS retries,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM ordered JOIN (SELECT partition, "offset", s FROM texts) USING (partition, "offset")
GROUP BY partition
"""

LIVE_ROLLUP_SQL = f"""
WITH {DECODED}, {LIVE_WINDOWS}
SELECT start, min_sentiment, avg_sentiment, max_sentiment, pos_count, neutral_count, neg_count
FROM live ORDER BY start DESC
"""

LIVE_LATEST_WINDOWS_SQL = f"""
WITH {DECODED}, {LIVE_WINDOWS}
SELECT start, min_sentiment, avg_sentiment, max_sentiment, pos_count, neutral_count, neg_count
FROM live ORDER BY start DESC LIMIT 50
"""

LIVE_CLOSED_WINDOWS_SQL = f"""
WITH {DECODED}, {LIVE_WINDOWS}
SELECT start, min_sentiment, avg_sentiment, max_sentiment, pos_count, neutral_count, neg_count
FROM live
WHERE start + INTERVAL 30 SECOND <= (SELECT max("timestamp") FROM decoded) - INTERVAL 10 SECOND
"""

LIVE_BAND_TOTALS_SQL = f"""
WITH {DECODED}
SELECT count(*) AS posts,{BANDS.rstrip()},
       count(*) FILTER (WHERE sentiment IS NULL) AS null_scores, avg(sentiment) AS avg_sentiment
FROM decoded WHERE "timestamp" IS NOT NULL
"""

LIVE_VS_BASELINE_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}, {DECODED}, {LIVE_WINDOWS},
base AS (SELECT avg(pos_count) AS pos, avg(neutral_count) AS neutral, avg(neg_count) AS neg FROM windows)
SELECT start, pos_count, neutral_count, neg_count,
       base.pos AS pos_baseline, base.neutral AS neutral_baseline, base.neg AS neg_baseline,
       pos_count - base.pos AS pos_diff, neutral_count - base.neutral AS neutral_diff, neg_count - base.neg AS neg_diff
FROM live, base
ORDER BY start DESC
"""

DAILY_ROLLUP_SQL = f"""
WITH {PARSED_LINES}, {DECODED},
both_sources AS (
    SELECT "timestamp", sentiment, false AS is_live FROM parsed
    UNION ALL SELECT "timestamp", sentiment, true FROM decoded
)
SELECT "timestamp"::DATE AS day,
       count(*) FILTER (WHERE NOT is_live) AS history_posts,
       count(*) FILTER (WHERE is_live) AS live_posts,
       avg(sentiment) AS avg_sentiment,{BANDS}
FROM both_sources WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

RETRY_FREE_MESSAGES_SQL = f"""
WITH {DECODED},
ordered AS (
    SELECT *, lag(arrival) OVER (PARTITION BY value ORDER BY arrival, partition, "offset") AS previous
    FROM decoded
)
SELECT partition, "offset", arrival, "timestamp", text, sentiment
FROM ordered
WHERE value IS NULL OR previous IS NULL OR epoch_us(arrival) - epoch_us(previous) > 600000000
"""

ARCHIVED_POSTS_SQL = f"""
WITH {DECODED}
SELECT partition, "offset", "timestamp", text, sentiment FROM decoded WHERE "timestamp" IS NOT NULL
"""

LIVE_VS_HOUR_OF_DAY_BASELINE_SQL = f"""
WITH {PARSED_LINES}, {DECODED},
history_hours AS (
    SELECT {bucket('"timestamp"', 3600)} AS start,{BANDS}
    FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY 1
),
profile AS (
    SELECT hour(start) AS h, avg(pos_count) AS pos, avg(neutral_count) AS neutral, avg(neg_count) AS neg
    FROM history_hours GROUP BY 1
),
live_hours AS (
    SELECT {bucket('"timestamp"', 3600)} AS start,{BANDS}
    FROM decoded WHERE "timestamp" IS NOT NULL GROUP BY 1
)
SELECT l.start, l.pos_count, l.neutral_count, l.neg_count,
       p.pos AS pos_baseline, p.neutral AS neutral_baseline, p.neg AS neg_baseline,
       l.pos_count - p.pos AS pos_diff, l.neutral_count - p.neutral AS neutral_diff, l.neg_count - p.neg AS neg_diff
FROM live_hours l LEFT JOIN profile p ON hour(l.start) = p.h
"""

LIVE_ANOMALY_WINDOWS_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}, {DECODED}, {LIVE_WINDOWS},
stats AS (
    SELECT avg(pos_count) AS pm, stddev_samp(pos_count) AS ps, avg(neutral_count) AS um,
           stddev_samp(neutral_count) AS us, avg(neg_count) AS nm, stddev_samp(neg_count) AS ns
    FROM windows
),
candidates AS (
    SELECT start, 'pos' AS band, pos_count AS count, pm AS baseline, ps AS stddev FROM live, stats
    UNION ALL SELECT start, 'neutral', neutral_count, um, us FROM live, stats
    UNION ALL SELECT start, 'neg', neg_count, nm, ns FROM live, stats
)
SELECT start, band, count, baseline, stddev, (count - baseline) / stddev AS z
FROM candidates
WHERE stddev IS NOT NULL AND stddev > 0 AND abs(count - baseline) > 3 * stddev
"""

LIVE_TOPIC_HOURLY_SQL = f"""
WITH {DECODED},
tokens AS (
    SELECT "timestamp", sentiment, regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]+') AS toks
    FROM decoded WHERE "timestamp" IS NOT NULL
),
phrases AS (
    SELECT topic, list_distinct(regexp_extract_all(lower(phrase), '[\\p{{L}}\\p{{N}}_]+')) AS words
    FROM tracked_phrases
),
post_topics AS (
    SELECT DISTINCT t.rowid AS post, t."timestamp", t.sentiment, p.topic
    FROM (SELECT row_number() OVER () AS rowid, * FROM tokens) t, phrases p
    WHERE len(p.words) > 0 AND list_has_all(t.toks, p.words)
)
SELECT topic, {bucket('"timestamp"', 3600)} AS hour, count(*) AS posts, avg(sentiment) AS avg_sentiment,{BANDS}
FROM post_topics GROUP BY 1, 2
"""
