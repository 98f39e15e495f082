"""Jobs over landed raw statuses: the enrichment and its monitoring reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.arrays import exploded
from murmur.functions.bands import band_counts
from murmur.functions import text as T
from murmur.functions.lookup import bounded
from murmur.functions.text import full_text, has_url, is_retweet
from murmur.functions.timecols import utc_day, utc_hour
from murmur.operators import enrich as E
from murmur.operators import windows as win
from murmur.operators.keywords import typical_words
from murmur.operators.periods import steady_periods
from murmur.plans.common import matcher, scorer, statuses
from murmur.session import checkpoint_root, run_folder
from murmur.sources.history import write_history
from murmur.sources.tables import read_table


def dedupe_statuses(spark: SparkSession, root: str) -> DataFrame:
    """One row per status id, all columns unchanged."""
    return E.unique_statuses(statuses(spark, root))


def drop_retweets(spark: SparkSession, root: str) -> DataFrame:
    """Non-retweets, one per id, with their full text."""
    kept = E.drop_retweets(statuses(spark, root)).select(
        "id", full_text(F.col("text"), F.col("extended_tweet")).alias("full_text")
    )
    return kept.distinct()


def language_filter(spark: SparkSession, root: str, languages: Sequence[str] = E.LANGUAGES) -> DataFrame:
    """Statuses tagged with a listed language, one per id."""
    return E.in_languages(statuses(spark, root), languages).select("id", "lang").distinct()


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """Every (status, tracked phrase) pair where the status's full text holds all the phrase's words."""
    texts = statuses(spark, root).select(
        "id", full_text(F.col("text"), F.col("extended_tweet")).alias("full_text")
    )
    return matcher(spark, root).matched_rows(texts, "full_text", "id").distinct()


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    """Each status's full text with URLs removed and white space collapsed."""
    texts = E.unique_statuses(statuses(spark, root).select("id", "text", "extended_tweet"))
    return texts.select(
        "id", T.strip_urls(full_text(F.col("text"), F.col("extended_tweet"))).alias("clean_text")
    )


def sentiment_score(spark: SparkSession, root: str) -> DataFrame:
    """Compound score of each status's cleaned full text."""
    texts = statuses(spark, root).select(
        "id", T.strip_urls(full_text(F.col("text"), F.col("extended_tweet"))).alias("clean_text")
    )
    scored = scorer(spark, root).score_column(texts, "clean_text", "sentiment", key=["id"])
    # Copies have equal scores, so they are dropped without shuffling any text.
    return scored.select("id", "sentiment").distinct()


def enriched_posts(spark: SparkSession, root: str, keep: Sequence[str] = (), hits: str | None = None) -> DataFrame:
    return E.enrich(statuses(spark, root), matcher(spark, root), scorer(spark, root), keep=keep, hits=hits)


def enrich_statuses(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Scored posts of tracked, English, non-retweet statuses, appended to the history.

    The posts are checkpointed once, then appended as JSON lines partitioned by
    event date to ``history_path`` (by default a new folder under the run
    folder) and returned.
    """
    checkpoint_root(spark)
    posts = enriched_posts(spark, root).checkpoint(eager=True)
    target = history_path or f"{run_folder(spark, 'enrich_statuses')}/history/posts"
    write_history(posts.select("timestamp", "text", "sentiment"), target)
    return posts


def statuses_window_rollup(spark: SparkSession, root: str) -> DataFrame:
    """30-second windows of the enriched posts, straight from the statuses."""
    return win.rollup(enriched_posts(spark, root), with_posts=True)


def enrichment_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, statuses surviving each enrichment filter in turn."""
    ft = F.col("full_text")
    full = E.with_full_text(statuses(spark, root))
    tracked = matcher(spark, root).matched_rows(full, "full_text", "id").select(F.col("id").alias("_id")).distinct()
    flags = full.select(
        "id",
        utc_day(F.col("created_at")).alias("day"),
        (~is_retweet(F.col("retweeted"), F.col("text"))).alias("r"),
        F.coalesce(F.col("lang") == "en", F.lit(False)).alias("l"),
        F.col("extended_tweet.full_text").isNotNull().alias("ext"),
        F.coalesce(has_url(ft), F.lit(False)).alias("url"),
        (T.strip_urls(ft) == "").alias("empty"),
    )
    # Copies of an id are identical rows with equal flags: one group per id counts them, and no text is shuffled.
    per_status = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_status = per_status.join(tracked, F.col("id") == F.col("_id"), "left").withColumn("k", F.col("_id").isNotNull())
    r, k, l = F.col("r"), F.col("k"), F.col("l")
    kept = r & k & l
    return per_status.groupBy("day").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("statuses"),
        F.count_if(r).alias("after_retweets"),
        F.count_if(r & k).alias("after_keywords"),
        F.count_if(kept).alias("after_language"),
        F.count_if(kept & F.col("ext")).alias("extended"),
        F.count_if(kept & F.col("url")).alias("with_url"),
        F.count_if(kept & F.coalesce(F.col("empty"), F.lit(False))).alias("empty_after_cleaning"),
    )


def approx_distinct_authors_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day: distinct statuses (exact) and distinct authors (HyperLogLog++).

    Copies are dropped first by a hash ``distinct``, so the per-day aggregate
    is a plain count plus one sketch per day; mixing an exact distinct count
    with the sketch in one aggregate would carry a sketch buffer per status.
    """
    s = statuses(spark, root).select(utc_day(F.col("created_at")).alias("day"), "id", "user_id").distinct()
    return s.groupBy("day").agg(
        F.count(F.lit(1)).alias("statuses"), F.approx_count_distinct("user_id", rsd).alias("authors")
    )


def retweet_share_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour, the share of distinct statuses that the retweet rule drops."""
    flagged = statuses(spark, root).select(
        "id",
        utc_hour(F.col("created_at")).alias("hour"),
        is_retweet(F.col("retweeted"), F.col("text")).alias("retweet"),
    )
    per_hour = E.unique_statuses(flagged).groupBy("hour").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_if("retweet").alias("retweets")
    )
    return per_hour.withColumn("share", F.col("retweets") / F.col("statuses"))


def language_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and language tag, distinct statuses and their share of the day."""
    s = E.unique_statuses(statuses(spark, root).select("id", "created_at", "lang"))
    per = s.groupBy(utc_day(F.col("created_at")).alias("day"), "lang").agg(F.count(F.lit(1)).alias("statuses"))
    # A day has one row per language tag, so the per-day window is small.
    day_total = F.sum("statuses").over(Window.partitionBy("day"))
    return per.select("day", "lang", "statuses", (F.col("statuses") / day_total).alias("share"))


def top_authors(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` authors with most statuses, with how many were kept and their average score."""
    s = E.unique_statuses(statuses(spark, root).select("id", "user_id"))
    top = s.groupBy("user_id").agg(F.count(F.lit(1)).alias("statuses")).orderBy(
        F.col("statuses").desc(), F.col("user_id").asc()
    ).limit(n)
    # At most n rows, so the statuses of other authors are dropped before any text work.
    checkpoint_root(spark)
    top = top.checkpoint()
    theirs = statuses(spark, root).join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    kept = (
        E.enrich(theirs, matcher(spark, root), scorer(spark, root), keep=("user_id",))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("kept"), F.avg("sentiment").alias("avg_sentiment"))
    )
    joined = top.join(kept, "user_id", "left")
    order = Window.orderBy(F.col("statuses").desc(), F.col("user_id").asc())
    return joined.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "user_id",
        "statuses",
        F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"),
        "avg_sentiment",
    )


def phrase_daily_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked phrase and day, the enriched posts matching it: count, mean score, bands."""
    posts = enriched_posts(spark, root, keep=("full_text",))
    joined = matcher(spark, root).matched_rows(posts, "full_text", "id", "timestamp", "sentiment")
    return joined.groupBy("phrase_id", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("sentiment").alias("avg_sentiment"),
        *band_counts(F.col("sentiment")),
    )


def topic_hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and UTC hour: enriched posts, score statistics and band counts."""
    posts = enriched_posts(spark, root, keep=("full_text",))
    per_topic = matcher(spark, root).topic_rows(posts, "full_text", "id", "timestamp", "sentiment")
    return per_topic.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        *win.sentiment_stats(F.col("sentiment")),
        *band_counts(F.col("sentiment")),
    )


def lexicon_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per lexicon token: enriched posts using it, its occurrences and the posts' bands."""
    posts = enriched_posts(spark, root, hits="hits")
    # A post's occurrences of each token are counted within its array, before any shuffle.
    counted = F.transform(
        F.array_distinct("hits"),
        lambda t: F.struct(t.alias("token"), F.size(F.filter("hits", lambda h: h == t)).alias("n")),
    )
    per_post = exploded(posts, counted, "hit", "sentiment").select("hit.token", "hit.n", "sentiment")
    per_token = per_post.groupBy("token").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("n").alias("hits"),
        F.count_if(F.col("sentiment") > 0.1).alias("pos_posts"),
        F.count_if(F.col("sentiment") < -0.1).alias("neg_posts"),
    )
    lexicon = bounded(read_table(spark, root, "lexicon").select("token", "valence"))
    return per_token.join(lexicon, "token").select(
        "token", "valence", "posts", "hits", "pos_posts", "neg_posts"
    )


def promotion_bias_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day, the mean score with and without authors' repeats of the same text.

    ``bias`` is how far the repeats move the topic's mean.
    """
    posts = enriched_posts(spark, root, keep=("user_id", "full_text"))
    per_topic = matcher(spark, root).topic_rows(posts, "full_text", "id", "timestamp", "user_id", "text", "sentiment")
    # Repeats have equal scores, so each group is one text with its number of posts.
    texts = per_topic.groupBy("topic", utc_day(F.col("timestamp")).alias("day"), "user_id", "text").agg(
        F.count(F.lit(1)).alias("n"), F.max("sentiment").alias("score")
    )
    means = texts.groupBy("topic", "day").agg(
        F.sum("n").alias("posts"),
        F.count(F.lit(1)).alias("distinct_posts"),
        (F.sum(F.col("score") * F.col("n")) / F.sum("n")).alias("avg_sentiment"),
        F.avg("score").alias("distinct_avg_sentiment"),
    )
    return means.withColumn("bias", F.col("avg_sentiment") - F.col("distinct_avg_sentiment"))


def topic_word_shift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and day, how much each lexicon word moved the tone against the topic's previous day.

    A word's ``rate`` is its occurrences per post of the topic; ``shift`` is the
    change of that rate times the word's valence.
    """
    phrases = matcher(spark, root)
    posts = E.enrich(statuses(spark, root), phrases, scorer(spark, root), keep=("full_text",), hits="hits")
    per_topic = phrases.topic_rows(posts, "full_text", "id", "timestamp", "hits")
    # Each post also counts once under a blank, which no token can be: that gives the day's posts.
    blank = " "
    tokens = exploded(per_topic, F.concat(F.array(F.lit(blank)), F.col("hits")), "token", "topic", "timestamp")
    counts = tokens.groupBy("topic", utc_day(F.col("timestamp")).alias("day"), "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    # From here on there is at most one row per topic, day and lexicon word.
    of_day = Window.partitionBy("topic", "day")
    day_number = F.unix_date("day")
    before = Window.partitionBy("topic").orderBy(day_number).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("topic").orderBy(-day_number).rangeBetween(Window.unboundedPreceding, -1)
    rates = (
        counts.withColumn("rate", F.col("n") / F.max(F.when(F.col("token") == blank, F.col("n"))).over(of_day))
        .withColumn("prev_day", F.max("day").over(before))
        .withColumn("next_day", F.min("day").over(after))
        .where(F.col("token") != blank)
    )
    none = F.lit(0.0)
    today = rates.select("topic", "day", "token", "prev_day", "rate", none.alias("prev_rate"))
    yesterday = rates.select(
        "topic",
        F.col("next_day").alias("day"),
        "token",
        F.col("day").alias("prev_day"),
        none.alias("rate"),
        F.col("rate").alias("prev_rate"),
    )
    both = today.unionByName(yesterday).where(F.col("day").isNotNull() & F.col("prev_day").isNotNull())
    pairs = both.groupBy("topic", "day", "token", "prev_day").agg(
        F.sum("rate").alias("rate"), F.sum("prev_rate").alias("prev_rate")
    )
    valences = read_table(spark, root, "lexicon").select("token", "valence")
    return pairs.join(valences, "token").select(
        "topic",
        "day",
        "token",
        "prev_day",
        "rate",
        "prev_rate",
        (F.col("valence") * (F.col("rate") - F.col("prev_rate"))).alias("shift"),
    )


def topic_tone_periods(spark: SparkSession, root: str, penalty: float = 1.0) -> DataFrame:
    """Each topic's posts divided into periods of steady average score, to see when its tone changed for good."""
    posts = enriched_posts(spark, root, keep=("full_text",))
    per_topic = matcher(spark, root).topic_rows(posts, "full_text", "id", "timestamp", "sentiment")
    return steady_periods(per_topic, "topic", penalty)


def suggest_tracked_words(spark: SparkSession, root: str, count: int = 20) -> DataFrame:
    """Per topic the words most typical of its English posts that would also find posts its phrases miss."""
    kept = E.with_full_text(E.in_languages(E.drop_retweets(statuses(spark, root))))
    return typical_words(kept.select("user_id", T.strip_urls(F.col("full_text")).alias("text")), matcher(spark, root), count)


LIVE_DAYS = 7


def hashtag_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per day and hashtag of the enriched posts: posts, mean score and band counts.

    Shows which tags carry the sentiment of a day; a post counts once per tag.
    """
    posts = enriched_posts(spark, root)
    tagged = exploded(posts, T.hashtags(F.col("text")), "hashtag", "timestamp", "sentiment")
    return tagged.groupBy(utc_day(F.col("timestamp")).alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("sentiment").alias("avg_sentiment"),
        *band_counts(F.col("sentiment")),
    )


def author_sentiment_drift(
    spark: SparkSession, root: str, live_from: str | None = None, min_posts: int = 3
) -> DataFrame:
    """Per author with at least ``min_posts`` enriched posts before and after ``live_from``:
    the mean score of each period and its change, to spot accounts whose tone turned.

    By default the live period is the last ``LIVE_DAYS`` UTC days of the statuses.
    """
    posts = enriched_posts(spark, root, keep=("user_id",))
    if live_from is None:
        last_day = statuses(spark, root).agg(F.max(utc_day(F.col("created_at")))).first()[0]
        start = F.lit(last_day).cast("timestamp") - F.expr(f"INTERVAL {LIVE_DAYS - 1} DAYS")
    else:
        start = F.to_timestamp(F.lit(live_from))
    live = F.col("timestamp") >= start
    per_author = posts.groupBy("user_id").agg(
        F.count_if(~live).alias("history_posts"),
        F.count_if(live).alias("live_posts"),
        F.avg(F.when(~live, F.col("sentiment"))).alias("history_sentiment"),
        F.avg(F.when(live, F.col("sentiment"))).alias("live_sentiment"),
    )
    return per_author.where((F.col("history_posts") >= min_posts) & (F.col("live_posts") >= min_posts)).withColumn(
        "drift", F.col("live_sentiment") - F.col("history_sentiment")
    )
