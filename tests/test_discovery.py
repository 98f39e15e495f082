"""Periods of steady tone and words worth tracking, against plain searches."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
import regex

from murmur.operators.periods import steady_periods
from murmur.plans import statuses
from murmur.plans.common import matcher
from murmur.plans.common import statuses as raw_statuses

POSTS = "topic string, timestamp timestamp, sentiment double"
HOUR = dt.timedelta(hours=1)
START = dt.datetime(2024, 1, 1)


def cost(periods, penalty):
    scores = [s for period in periods for s in period]
    mean = sum(scores) / len(scores)
    variance = sum((s - mean) ** 2 for s in scores) / len(scores)
    spread = sum((s - sum(p) / len(p)) ** 2 for p in periods for s in p)
    return spread + penalty * variance * math.log(len(scores)) * len(periods)


def test_periods_are_the_best_of_all_divisions(spark):
    chosen = random.Random(5)
    topics = {}
    for number in range(12):
        level = [chosen.choice((-0.5, 0.0, 0.6)) for _ in range(3)]
        topics[f"t{number}"] = [
            [chosen.gauss(level[hour // 3], 0.2) for _ in range(chosen.randint(1, 4))] for hour in range(9)
        ]
    posts = [(t, START + 2 * h * HOUR, s) for t, hours in topics.items() for h, scores in enumerate(hours) for s in scores]
    rows = defaultdict(list)
    for r in steady_periods(spark.createDataFrame(posts, POSTS), "topic", 0.7).orderBy("start").collect():
        rows[r["topic"]].append(r)
    assert rows.keys() == topics.keys() and max(map(len, rows.values())) > 1
    for topic, hours in topics.items():
        divisions = []
        for cuts in itertools.product((False, True), repeat=len(hours) - 1):
            edges = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], len(hours)]
            divisions.append([sum(hours[a:b], []) for a, b in itertools.pairwise(edges)])
        found = [
            [s for h, scores in enumerate(hours) for s in scores if r["start"] <= START + 2 * h * HOUR <= r["last_hour"]]
            for r in rows[topic]
        ]
        assert cost(found, 0.7) == pytest.approx(min(cost(d, 0.7) for d in divisions))
        means = [sum(p) / len(p) for p in found]
        assert [r["posts"] for r in rows[topic]] == [len(p) for p in found]
        assert [r["avg_sentiment"] for r in rows[topic]] == pytest.approx(means)
        assert [r["change"] for r in rows[topic]][1:] == pytest.approx([b - a for a, b in itertools.pairwise(means)])
        assert rows[topic][0]["change"] is None


def test_equal_scores_are_one_period(spark):
    posts = [("a", START + h * HOUR, 0.1) for h in range(50)] + [("b", START, -0.3), (None, START, 0.2), ("b", None, 0.5), ("c", START, None)]
    rows = steady_periods(spark.createDataFrame(posts, POSTS), "topic").collect()
    assert {(r["topic"], r["start"], r["last_hour"], r["posts"]) for r in rows} == {
        ("a", START, START + 49 * HOUR, 50),
        ("b", START, START, 1),
        (None, START, START, 1),
    }
    assert steady_periods(spark.createDataFrame([], POSTS), "topic").collect() == []


def test_topic_periods_hold_every_post(spark, sf001):
    expected = {r["topic"]: r["n"] for r in statuses.topic_hourly_sentiment(spark, sf001).groupBy("topic").agg({"posts": "sum"}).toDF("topic", "n").collect()}
    found = Counter()
    for r in statuses.topic_tone_periods(spark, sf001).collect():
        found[r["topic"]] += r["posts"]
    assert found == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggested_words(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    cleaned = {r["id"]: r["clean_text"] for r in statuses.strip_urls(spark, root).collect()}
    posts = {
        (r["user_id"], cleaned[r["id"]])
        for r in raw_statuses(spark, root).select("id", "user_id", "text", "retweeted", "lang").collect()
        if r["lang"] == "en" and not r["retweeted"] and "RT @" not in r["text"]
    }
    tokens = [set(regex.findall(r"[\p{L}\p{N}_]+", text.lower())) for _, text in posts]
    phrases = [(set(regex.findall(r"[\p{L}\p{N}_]+", r["phrase"].lower())), r["topic"]) for r in matcher(spark, root).table.collect()]
    everywhere, inside, size = Counter(w for t in tokens for w in t), defaultdict(Counter), Counter()
    for found in tokens:
        for topic in {t for words, t in phrases if words and words <= found}:
            size[topic] += 1
            inside[topic].update(found)
    n, expected = len(posts), {}
    for topic, counts in inside.items():
        scored = []
        for word, x in counts.items():
            a, t = everywhere[word], size[topic]
            if x * n > t * a and a > x:
                cells = ((x, t, a), (t - x, t, n - a), (a - x, n - t, a), (n - t - a + x, n - t, n - a))
                scored.append((-2 * sum(o * math.log(o * n / (r * c)) for o, r, c in cells if o), word, x, a - x))
        for rank, (score, word, x, new) in enumerate(sorted(scored, key=lambda s: (round(s[0], 9), s[1]))[:20], 1):
            expected[topic, rank] = (word, x, new, pytest.approx(-score))
    rows = statuses.suggest_tracked_words(spark, root).collect()
    assert {(r["topic"], r["rank"]): (r["word"], r["topic_posts"], r["new_posts"], r["score"]) for r in rows} == expected
    assert expected or folder == "odd"
