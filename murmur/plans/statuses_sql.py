"""Reference SQL (DuckDB) for the status jobs, over views named after the tables."""

WORD = r"[\p{L}\p{N}_]+"

DISTINCT_STATUSES_SQL = """
SELECT DISTINCT id, created_at, user_id, text, retweeted, extended_tweet, lang FROM statuses
"""

NON_RETWEETS_SQL = """
SELECT DISTINCT id, coalesce(extended_tweet.full_text, text) AS full_text
FROM statuses
WHERE NOT coalesce(retweeted, false) AND NOT contains(text, 'RT @')
"""

ENGLISH_STATUSES_SQL = """
SELECT DISTINCT id, lang FROM statuses WHERE lang = 'en'
"""

PHRASE_MATCHES_SQL = f"""
WITH s AS (SELECT DISTINCT id, coalesce(extended_tweet.full_text, text) AS ft FROM statuses),
t AS (SELECT id, regexp_extract_all(lower(ft), '{WORD}') AS toks FROM s),
p AS (
    SELECT phrase_id, topic, list_distinct(regexp_extract_all(lower(phrase), '{WORD}')) AS words
    FROM tracked_phrases
)
SELECT t.id, p.phrase_id, p.topic FROM t, p WHERE len(p.words) > 0 AND list_has_all(t.toks, p.words)
"""

RETWEET_SHARE_HOURLY_SQL = """
WITH s AS (SELECT DISTINCT id, created_at, retweeted, text FROM statuses)
SELECT date_trunc('hour', created_at) AS hour, count(*) AS statuses,
       count(*) FILTER (WHERE coalesce(retweeted, false) OR contains(text, 'RT @')) AS retweets,
       count(*) FILTER (WHERE coalesce(retweeted, false) OR contains(text, 'RT @')) / count(*) AS share
FROM s GROUP BY 1
"""

LANGUAGE_MIX_DAILY_SQL = """
WITH s AS (SELECT DISTINCT id, created_at::DATE AS day, lang FROM statuses),
per AS (SELECT day, lang, count(*) AS statuses FROM s GROUP BY day, lang)
SELECT day, lang, statuses, statuses / sum(statuses) OVER (PARTITION BY day) AS share FROM per
"""
