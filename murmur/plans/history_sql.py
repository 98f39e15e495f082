"""Reference SQL (DuckDB) for the history jobs, over views named after the tables.

Each constant states in plain SQL what the job of the same name returns; the
tests compare the Spark jobs with it. Timestamps are TIMESTAMPTZ in a UTC
session.
"""

BLANK_LINE_PATTERN = (
    r"^[\s\x0b\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$"
)


def sentiment_of(j: str) -> str:
    return (
        f"CASE WHEN json_type({j}, '$.sentiment') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"AND NOT isnan(TRY_CAST({j}->>'sentiment' AS DOUBLE)) THEN TRY_CAST({j}->>'sentiment' AS DOUBLE) END"
    )


def bucket(column: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_us({column}) / {seconds * 1_000_000}) * {seconds})"


# Every non-blank line, decoded.
PARSED_LINES = f"""
post_rows AS (
    SELECT path, line_no, line,
           CASE WHEN json_valid(line) AND json_type(line::JSON) = 'OBJECT' THEN line::JSON END AS j
    FROM post_lines
    WHERE NOT regexp_matches(line, '{BLANK_LINE_PATTERN}')
),
parsed AS (
    SELECT path, line_no, line, j IS NULL AS malformed,
           TRY_CAST(j->>'timestamp' AS TIMESTAMPTZ) AS "timestamp",
           j->>'text' AS text,
           {sentiment_of("j")} AS sentiment
    FROM post_rows
)"""

BANDS = """
           count(*) FILTER (WHERE sentiment > 0.1) AS pos_count,
           count(*) FILTER (WHERE sentiment BETWEEN -0.1 AND 0.1) AS neutral_count,
           count(*) FILTER (WHERE sentiment < -0.1) AS neg_count"""

STATS = """
           min(sentiment) AS min_sentiment, avg(sentiment) AS avg_sentiment, max(sentiment) AS max_sentiment"""

WINDOWS_30S = f"""
windows AS (
    SELECT {bucket('"timestamp"', 30)} AS start, count(*) AS posts, count(sentiment) AS scored,{STATS},{BANDS}
    FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY 1
)"""

HOURS = f"""
hours AS (
    SELECT {bucket('"timestamp"', 3600)} AS start, count(*) AS posts,{STATS},{BANDS}
    FROM parsed WHERE "timestamp" IS NOT NULL GROUP BY 1
)"""

PARSE_HISTORY_LINES_SQL = f"""
WITH {PARSED_LINES}
SELECT path, line_no, "timestamp", text, sentiment FROM parsed
"""

SENTIMENT_BAND_POSTS_SQL = f"""
WITH {PARSED_LINES}
SELECT path, line_no, sentiment,
       CASE WHEN sentiment > 0.1 THEN 'positive' WHEN sentiment < -0.1 THEN 'negative'
            WHEN sentiment IS NOT NULL THEN 'neutral' END AS band
FROM parsed
"""

QUARANTINED_LINES_SQL = f"""
WITH {PARSED_LINES}
SELECT path, line_no, line,
       CASE WHEN malformed THEN 'malformed' WHEN "timestamp" IS NULL THEN 'bad_timestamp'
            ELSE 'bad_sentiment' END AS reason
FROM parsed
WHERE malformed OR "timestamp" IS NULL OR sentiment IS NULL
"""

HISTORY_FILE_QUALITY_SQL = f"""
WITH {PARSED_LINES},
all_lines AS (
    SELECT l.path, l.line_no, l.line,
           regexp_matches(l.line, '{BLANK_LINE_PATTERN}') AS blank,
           p.malformed, p."timestamp", p.sentiment,
           l.line = prev.line AS same_as_previous
    FROM post_lines l
    LEFT JOIN parsed p ON p.path = l.path AND p.line_no = l.line_no
    LEFT JOIN post_lines prev ON prev.path = l.path AND prev.line_no = l.line_no - 1
)
SELECT path,
       count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank,
       count(*) FILTER (WHERE NOT blank AND malformed) AS malformed,
       count(*) FILTER (WHERE NOT blank AND NOT malformed AND "timestamp" IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE NOT blank AND NOT malformed AND "timestamp" IS NOT NULL AND sentiment IS NULL)
           AS bad_sentiment,
       count(*) FILTER (WHERE NOT blank AND NOT malformed AND "timestamp" IS NOT NULL AND sentiment IS NOT NULL)
           AS good,
       count(*) FILTER (WHERE NOT blank AND coalesce(same_as_previous, false)) AS repeated
FROM all_lines GROUP BY path
"""

HISTORICAL_ROLLUP_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}
SELECT start, min_sentiment, avg_sentiment, max_sentiment, pos_count, neutral_count, neg_count
FROM windows ORDER BY start DESC
"""

NEWEST_WINDOWS_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}
SELECT start, min_sentiment, avg_sentiment, max_sentiment, pos_count, neutral_count, neg_count
FROM windows ORDER BY start DESC LIMIT 50
"""

WINDOW_POST_COUNTS_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}
SELECT start, posts FROM windows
"""

WINDOW_SENTIMENT_STATS_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}
SELECT start, min_sentiment, avg_sentiment, max_sentiment FROM windows
"""

WINDOW_BAND_COUNTS_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}
SELECT start, pos_count, neutral_count, neg_count FROM windows
"""

HOURLY_ROLLUP_SQL = f"""
WITH {PARSED_LINES}, {HOURS}
SELECT start, posts, min_sentiment, avg_sentiment, max_sentiment, pos_count, neutral_count, neg_count FROM hours
"""

HISTORY_BASELINE_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}
SELECT 'count' AS summary, count(pos_count)::DOUBLE AS pos_count, count(neutral_count)::DOUBLE AS neutral_count,
       count(neg_count)::DOUBLE AS neg_count FROM windows
UNION ALL SELECT 'mean', avg(pos_count), avg(neutral_count), avg(neg_count) FROM windows
UNION ALL SELECT 'stddev', stddev_samp(pos_count), stddev_samp(neutral_count), stddev_samp(neg_count) FROM windows
UNION ALL SELECT 'min', min(pos_count)::DOUBLE, min(neutral_count)::DOUBLE, min(neg_count)::DOUBLE FROM windows
UNION ALL SELECT 'max', max(pos_count)::DOUBLE, max(neutral_count)::DOUBLE, max(neg_count)::DOUBLE FROM windows
"""

BUSIEST_WINDOWS_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S}
SELECT row_number() OVER (ORDER BY posts DESC, start DESC)::INTEGER AS rank, start, posts, avg_sentiment
FROM windows ORDER BY posts DESC, start DESC LIMIT 20
"""

EXTREME_WINDOWS_DAILY_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S},
ranked AS (
    SELECT start::DATE AS day, start, avg_sentiment, scored,
           row_number() OVER (PARTITION BY start::DATE ORDER BY avg_sentiment DESC, start) AS hi,
           row_number() OVER (PARTITION BY start::DATE ORDER BY avg_sentiment ASC, start) AS lo
    FROM windows WHERE scored >= 5
)
SELECT day, 'highest' AS kind, start, avg_sentiment, scored FROM ranked WHERE hi = 1
UNION ALL
SELECT day, 'lowest', start, avg_sentiment, scored FROM ranked WHERE lo = 1
"""

WINDOW_GAP_REPORT_SQL = f"""
WITH {PARSED_LINES}, {WINDOWS_30S},
per_day AS (SELECT start::DATE AS day, count(*) AS active FROM windows GROUP BY 1),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM per_day
)
SELECT d.day, coalesce(p.active, 0) AS active_windows, 2880 - coalesce(p.active, 0) AS empty_windows
FROM days d LEFT JOIN per_day p USING (day)
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH {PARSED_LINES}, {HOURS}
SELECT hour(start)::INTEGER AS hour_of_day, count(*) AS hours, avg(posts) AS mean_posts,
       avg(avg_sentiment) AS mean_avg_sentiment, avg(pos_count) AS mean_pos, avg(neutral_count) AS mean_neutral,
       avg(neg_count) AS mean_neg
FROM hours GROUP BY 1
"""

HOURLY_SENTIMENT_CHANGE_SQL = f"""
WITH {PARSED_LINES}, {HOURS},
scored AS (SELECT start, avg_sentiment FROM hours WHERE avg_sentiment IS NOT NULL)
SELECT start, avg_sentiment, lag(start) OVER (ORDER BY start) AS prev_start,
       avg_sentiment - lag(avg_sentiment) OVER (ORDER BY start) AS change
FROM scored
"""

SCORE_HISTOGRAM_DAILY_SQL = f"""
WITH {PARSED_LINES}
SELECT "timestamp"::DATE AS day, least(floor(sentiment * 10), 9) / 10 AS bucket, count(*) AS posts
FROM parsed WHERE "timestamp" IS NOT NULL AND sentiment IS NOT NULL GROUP BY 1, 2
"""

TOP_POSTS_DAILY_SQL = f"""
WITH {PARSED_LINES},
posts AS (
    SELECT DISTINCT "timestamp"::DATE AS day, "timestamp", text, sentiment
    FROM parsed WHERE "timestamp" IS NOT NULL AND sentiment IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY day ORDER BY sentiment DESC, "timestamp", text COLLATE "binary" NULLS FIRST) AS hi,
           row_number() OVER (PARTITION BY day ORDER BY sentiment ASC, "timestamp", text COLLATE "binary" NULLS FIRST) AS lo
    FROM posts
)
SELECT day, 'positive' AS kind, hi::INTEGER AS rank, "timestamp", text, sentiment FROM ranked WHERE hi <= 3
UNION ALL
SELECT day, 'negative', lo::INTEGER, "timestamp", text, sentiment FROM ranked WHERE lo <= 3
"""

DEDUPE_HISTORY_POSTS_SQL = f"""
WITH {PARSED_LINES}
SELECT "timestamp", text, sentiment, count(*) AS copies,
       min({{'p': path, 'l': line_no}}).p AS first_path, min({{'p': path, 'l': line_no}}).l AS first_line_no
FROM parsed
WHERE "timestamp" IS NOT NULL OR text IS NOT NULL OR sentiment IS NOT NULL
GROUP BY "timestamp", text, sentiment
"""
