"""Reports on topics, hashtags and the shared history folder, against plain Python over collected posts."""

from collections import Counter, defaultdict

import pytest
import regex

from murmur.plans import history, live, statuses
from murmur.plans.common import history_posts, matcher, messages, scorer
from murmur.plans.common import statuses as raw_statuses
from murmur.operators.enrich import enrich
from murmur.sources.messages import decoded_posts
from murmur.sources.tables import read_table


@pytest.fixture(scope="module")
def topic_posts(spark, sf001):
    """``(topic, day) -> posts`` with author, text, score and lexicon hits."""
    phrases = matcher(spark, sf001)
    posts = enrich(
        raw_statuses(spark, sf001), phrases, scorer(spark, sf001), keep=("user_id", "full_text"), hits="hits"
    ).collect()
    words = [(r["phrase"].lower().split(), r["topic"]) for r in phrases.table.collect()]
    out = defaultdict(list)
    for post in posts:
        tokens = set(regex.findall(r"[\p{L}\p{N}_]+", post["full_text"].lower()))
        for topic in {t for w, t in words if set(w) <= tokens}:
            out[topic, post["timestamp"].date()].append(post)
    return out


def test_promotion_bias(spark, sf001, topic_posts):
    rows = {(r["topic"], r["day"]): r for r in statuses.promotion_bias_daily(spark, sf001).collect()}
    assert rows.keys() == topic_posts.keys()
    for key, posts in topic_posts.items():
        once = {(p["user_id"], p["text"]): p["sentiment"] for p in posts}
        mean, distinct = sum(p["sentiment"] for p in posts) / len(posts), sum(once.values()) / len(once)
        row = rows[key]
        assert (row["posts"], row["distinct_posts"]) == (len(posts), len(once))
        assert (row["avg_sentiment"], row["bias"]) == pytest.approx((mean, mean - distinct), abs=1e-9)


def test_topic_word_shift(spark, sf001, topic_posts):
    valence = {r["token"]: r["valence"] for r in read_table(spark, sf001, "lexicon").collect()}
    rates = {}
    for key, posts in topic_posts.items():
        hits = Counter(h for p in posts for h in p["hits"])
        rates[key] = {token: n / len(posts) for token, n in hits.items()}
    expected = {}
    for topic, day in rates:
        earlier = [d for t, d in rates if t == topic and d < day]
        if earlier:
            now, then = rates[topic, day], rates[topic, max(earlier)]
            for token in now.keys() | then.keys():
                shift = valence[token] * (now.get(token, 0) - then.get(token, 0))
                expected[topic, day, token, max(earlier)] = shift
    rows = statuses.topic_word_shift_daily(spark, sf001).collect()
    assert {(r["topic"], r["day"], r["token"], r["prev_day"]): r["shift"] for r in rows} == pytest.approx(expected)
    assert len(rows) == len(expected) > 0


def test_hashtag_surge(spark, sf001):
    def tags(post):
        return {t.lower() for t in regex.findall(r"#([\p{L}\p{N}_]+)", post["text"] or "")}

    def hour(post):
        return post["timestamp"].replace(minute=0, second=0, microsecond=0)

    past = history_posts(spark, sf001).where("timestamp IS NOT NULL").collect()
    hours = len({hour(p) for p in past})
    usual = Counter(t for p in past for t in tags(p))
    fresh = decoded_posts(messages(spark, sf001)).where("timestamp IS NOT NULL").collect()
    now = Counter((hour(p), t) for p in fresh for t in tags(p))
    expected = {k: (n, usual[k[1]] / hours) for k, n in now.items() if n * hours > 3 * usual[k[1]]}
    rows = live.live_hashtag_surge(spark, sf001).collect()
    assert {(r["hour"], r["hashtag"]): (r["posts"], r["mean_hourly"]) for r in rows} == expected
    assert len(rows) == len(expected) > 0
