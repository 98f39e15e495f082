"""Words that are typical of a topic but not yet tracked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.arrays import exploded
from murmur.functions.text import words
from murmur.operators.phrases import TrackedPhrases
from murmur.session import checkpoint_root


def typical_words(posts: DataFrame, phrases: TrackedPhrases, count: int = 20) -> DataFrame:
    """Per topic the ``count`` most typical words that posts outside the topic use too.

    ``posts`` has ``user_id`` and ``text``; an author's repeats of a text count
    once. A word is scored by the log-likelihood ratio of its use inside and
    outside the topic. Returns ``topic, rank, word``, its posts in the topic
    (``topic_posts``), those that tracking it would add (``new_posts``) and ``score``.
    """
    checkpoint_root(posts.sparkSession)
    posts = posts.select("user_id", "text").distinct().checkpoint()
    total = F.lit(posts.count())
    post = posts.select(F.struct("user_id", "text").alias("post"), "text")
    of_topic = phrases.topic_rows(post, "text", "post", "post").select("topic", "post.text")

    def uses(texts: DataFrame, name: str, *group: str) -> DataFrame:
        each = exploded(texts, F.array_distinct(words(F.col("text"))), "word", *group)
        return each.groupBy(*group, "word").agg(F.count("*").alias(name))

    # One row per topic.
    sizes = of_topic.groupBy("topic").agg(F.count("*").alias("size"))
    both = uses(of_topic, "topic_posts", "topic").join(uses(posts, "uses"), "word").join(F.broadcast(sizes), "topic")
    inside, used, size = F.col("topic_posts"), F.col("uses"), F.col("size")
    # Products of two counts may exceed 64 bits.
    wide = [c.cast("decimal(19,0)") for c in (inside, total, size, used)]
    candidates = both.where((wide[0] * wide[1] > wide[2] * wide[3]) & (used > inside))

    def part(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / total
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (
        part(inside, size, used)
        + part(size - inside, size, total - used)
        + part(used - inside, total - size, used)
        + part(total - size - used + inside, total - size, total - used)
    )
    scored = candidates.select("topic", "word", "topic_posts", (used - inside).alias("new_posts"), score.alias("score"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("score"), "word"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.select("topic", "rank", "word", "topic_posts", "new_posts", "score")
