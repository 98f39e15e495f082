"""Enrichment jobs against a plain-Python statement of the same rules."""

import glob
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from murmur.operators import phrases as P
from murmur.plans import live, statuses
from murmur.sources import history
from tests.scoring_reference import lookup, lowered, score

URL = re.compile(r"(?i)\b(?:https?://|www\.)\S+")
WORD = regex.compile(r"[\p{L}\p{N}_]+")


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def expected_posts(root):
    lexicon = {r["token"]: r["valence"] for r in _table(root, "lexicon")}
    modifiers = {r["token"]: r["kind"] for r in _table(root, "modifiers")}
    phrases = [set(WORD.findall(r["phrase"].lower())) for r in _table(root, "tracked_phrases")]
    phrases = [p for p in phrases if p]
    out = {}
    for s in _table(root, "statuses"):
        if s["retweeted"] is True or "RT @" in s["text"] or s["lang"] != "en":
            continue
        ext = s["extended_tweet"]
        full = ext["full_text"] if ext and ext["full_text"] is not None else s["text"]
        tokens = set(WORD.findall(full.lower()))
        if not any(p <= tokens for p in phrases):
            continue
        clean = " ".join(URL.sub("", full).split())
        out[s["id"]] = (s["created_at"].replace(tzinfo=None), clean, score(clean, lexicon, modifiers))
    return out


@pytest.fixture(scope="module")
def expected(sf01):
    return expected_posts(sf01)


def test_enrich_statuses_matches_rules_and_round_trips(spark, sf01, expected, scratch_dir):
    target = f"{scratch_dir}/history/posts"
    got = statuses.enrich_statuses(spark, sf01, history_path=target)
    rows = {r["id"]: (r["timestamp"], r["text"], r["sentiment"]) for r in got.collect()}
    assert rows == expected
    assert glob.glob(f"{target}/dt=*/write=*/*.txt"), "history is partitioned by event date"
    written = history.parse_lines(
        spark.read.text(target).select(F.lit("p").alias("path"), F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line"))
    ).select("timestamp", "text", "sentiment")
    assert Counter(tuple(r) for r in written.collect()) == Counter(expected.values())


def test_stream_enrichment_equals_batch(spark, sf01, expected):
    got = live.enrich_status_stream(spark, sf01)
    rows = {r["id"]: (r["timestamp"], r["text"], r["sentiment"]) for r in got.collect()}
    assert rows == expected


def test_statuses_window_rollup_counts(spark, sf01, expected):
    got = statuses.statuses_window_rollup(spark, sf01)
    assert got.agg(F.sum("posts")).first()[0] == len(expected)
    bad = got.where(F.col("pos_count") + F.col("neutral_count") + F.col("neg_count") != F.col("posts"))
    assert bad.count() == 0


def matches(texts, phrases):
    """``(text id, phrase id, topic)`` by testing every phrase on every text."""
    sought = [(set(WORD.findall(phrase.lower())), phrase_id, topic) for phrase_id, phrase, topic in phrases]
    found = set()
    for doc_id, text in texts:
        tokens = set(WORD.findall((text or "").lower()))
        found |= {(doc_id, phrase_id, topic) for w, phrase_id, topic in sought if w and w <= tokens}
    return found


@pytest.mark.parametrize("count", [10, 2_001, 100_000])
def test_phrases_match_alike_at_every_number(spark, count, monkeypatch):
    monkeypatch.setattr(P, "BLOCK_PHRASES", 40_000)
    vocabulary = [f"w{i}" for i in range(300)]
    rng = random.Random(count)
    phrases = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(2, 4))), f"t{i % 7}") for i in range(count)]
    phrases += [(-1, "  W1 ", "one"), (-2, "...", "none"), (-3, "w1 w1", "one"), (-4, "the w2", "two")]
    texts = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([5, 30])))) for i in range(25)] + [(30, None), (31, ""), (32, "The, W2!")]
    tracked = P.TrackedPhrases(spark.createDataFrame(phrases, "phrase_id long, phrase string, topic string"))
    docs = spark.createDataFrame(texts, "id long, t string")
    want = matches(texts, phrases)
    rows = [tuple(r) for r in tracked.matched_rows(docs, "t", "id").collect()]
    assert len(rows) == len(want) and set(rows) == want
    topics = [tuple(r) for r in tracked.topic_rows(docs, "t", "id", "id").collect()]
    assert len(topics) == len(set(topics)) and set(topics) == {(doc_id, topic) for doc_id, _, topic in want}
    assert sorted(r.id for r in tracked.matching(docs, "t").collect()) == sorted({doc_id for doc_id, _, _ in want})


def test_strip_urls_matches_python(spark, sf01):
    got = {r["id"]: r["clean_text"] for r in statuses.strip_urls(spark, sf01).collect()}
    for s in _table(sf01, "statuses"):
        ext = s["extended_tweet"]
        full = ext["full_text"] if ext and ext["full_text"] is not None else s["text"]
        assert got[s["id"]] == " ".join(URL.sub("", full).split())


def test_enrichment_funnel_matches_python(spark, sf01):
    phrases = [set(WORD.findall(r["phrase"].lower())) for r in _table(sf01, "tracked_phrases")]
    phrases = [p for p in phrases if p]
    rows = _table(sf01, "statuses")
    raw = Counter(r["created_at"].date() for r in rows)
    unique = {r["id"]: r for r in rows}
    want = {}
    for s in unique.values():
        day = s["created_at"].date()
        c = want.setdefault(day, Counter())
        c["statuses"] += 1
        if s["retweeted"] is True or "RT @" in s["text"]:
            continue
        c["after_retweets"] += 1
        ext = s["extended_tweet"]
        full = ext["full_text"] if ext and ext["full_text"] is not None else s["text"]
        if not any(p <= set(WORD.findall(full.lower())) for p in phrases):
            continue
        c["after_keywords"] += 1
        if s["lang"] != "en":
            continue
        c["after_language"] += 1
        c["extended"] += ext is not None and ext["full_text"] is not None
        c["with_url"] += URL.search(full) is not None
        c["empty_after_cleaning"] += " ".join(URL.sub("", full).split()) == ""
    got = {r["day"]: r for r in statuses.enrichment_funnel(spark, sf01).collect()}
    assert set(got) == set(want)
    for day, c in want.items():
        r = got[day]
        assert r["raw_rows"] == raw[day]
        for k in ("statuses", "after_retweets", "after_keywords", "after_language", "extended", "with_url",
                  "empty_after_cleaning"):
            assert r[k] == c[k], (day, k)


def _phrase_rows(root):
    return [(r["phrase_id"], r["topic"], set(WORD.findall(r["phrase"].lower()))) for r in _table(root, "tracked_phrases")]


def _full_texts(root):
    out = {}
    for s in _table(root, "statuses"):
        ext = s["extended_tweet"]
        out[s["id"]] = ext["full_text"] if ext and ext["full_text"] is not None else s["text"]
    return out


def _bands(scores):
    return (sum(s > 0.1 for s in scores), sum(-0.1 <= s <= 0.1 for s in scores), sum(s < -0.1 for s in scores))


def test_phrase_and_topic_reports_match_python(spark, sf01, expected):
    phrases = [p for p in _phrase_rows(sf01) if p[2]]
    full = _full_texts(sf01)
    per_phrase, per_topic = {}, {}
    for pid, (ts, _, score_) in expected.items():
        tokens = set(WORD.findall(full[pid].lower()))
        topics = set()
        for phrase_id, topic, ws in phrases:
            if ws <= tokens:
                per_phrase.setdefault((phrase_id, ts.date()), []).append(score_)
                topics.add(topic)
        for topic in topics:
            per_topic.setdefault((topic, ts.replace(minute=0, second=0, microsecond=0)), []).append(score_)
    got = {(r["phrase_id"], r["day"]): r for r in statuses.phrase_daily_matches(spark, sf01).collect()}
    assert set(got) == set(per_phrase)
    for k, scores in per_phrase.items():
        r = got[k]
        assert r["posts"] == len(scores) and r["avg_sentiment"] == pytest.approx(sum(scores) / len(scores))
        assert (r["pos_count"], r["neutral_count"], r["neg_count"]) == _bands(scores)
    got = {(r["topic"], r["hour"]): r for r in statuses.topic_hourly_sentiment(spark, sf01).collect()}
    assert set(got) == set(per_topic)
    for k, scores in per_topic.items():
        r = got[k]
        assert (r["posts"], r["min_sentiment"], r["max_sentiment"]) == (len(scores), min(scores), max(scores))
        assert (r["pos_count"], r["neutral_count"], r["neg_count"]) == _bands(scores)


def test_top_authors_match_python(spark, sf01, expected):
    unique = {r["id"]: r for r in _table(sf01, "statuses")}
    per_user = Counter(r["user_id"] for r in unique.values())
    top = sorted(per_user.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = statuses.top_authors(spark, sf01).orderBy("rank").collect()
    assert [(r["user_id"], r["statuses"]) for r in got] == top
    for r in got:
        kept = [expected[i][2] for i, s in unique.items() if s["user_id"] == r["user_id"] and i in expected]
        assert r["kept"] == len(kept)
        assert r["avg_sentiment"] == (pytest.approx(sum(kept) / len(kept)) if kept else None)


def test_lexicon_hit_counts_match_python(spark, sf01, expected):
    lexicon = {r["token"]: r["valence"] for r in _table(sf01, "lexicon")}
    hits, posts, pos, neg = Counter(), Counter(), Counter(), Counter()
    for _, text, score_ in expected.values():
        found = [key for key in (lookup(lowered(lexicon), token)[0] for token in text.split()) if key]
        hits.update(found)
        for key in set(found):
            posts[key] += 1
            pos[key] += score_ > 0.1
            neg[key] += score_ < -0.1
    got = {r["token"]: r for r in statuses.lexicon_hit_counts(spark, sf01).collect()}
    assert set(got) == set(hits)
    for key, r in got.items():
        assert (r["valence"], r["posts"], r["hits"], r["pos_posts"], r["neg_posts"]) == (
            lexicon[key], posts[key], hits[key], pos[key], neg[key]
        )


HASHTAG = regex.compile(r"#([\p{L}\p{N}_]+)")


def test_hashtag_daily_sentiment_matches_python(spark, sf01, expected):
    want = {}
    for ts, text, s in expected.values():
        for tag in set(HASHTAG.findall(text.lower())):
            want.setdefault((ts.date(), tag), []).append(s)
    got = {(r["day"], r["hashtag"]): r for r in statuses.hashtag_daily_sentiment(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, scores in want.items():
        assert got[k]["posts"] == len(scores)
        assert got[k]["avg_sentiment"] == pytest.approx(sum(scores) / len(scores))
        assert (got[k]["pos_count"], got[k]["neutral_count"], got[k]["neg_count"]) == _bands(scores)


def test_author_sentiment_drift_matches_python(spark, sf01, expected):
    import datetime as dt

    users = {r["id"]: r["user_id"] for r in _table(sf01, "statuses")}
    split = dt.datetime(2025, 3, 24)
    per = {}
    for pid, (ts, _, s) in expected.items():
        per.setdefault(users[pid], ([], []))[ts >= split].append(s)
    want = {u: sum(b) / len(b) - sum(a) / len(a) for u, (a, b) in per.items() if len(a) >= 3 and len(b) >= 3}
    got = {r["user_id"]: r["drift"] for r in statuses.author_sentiment_drift(spark, sf01).collect()}
    assert got.keys() == want.keys() and got == pytest.approx(want)
