"""Event-time window rollups of scored posts.

``rollup`` is the one aggregation behind the historical and the live window
series: it works unchanged on a batch or a streaming frame. All statistics are
algebraic (count, min, max, avg, count_if), so Spark aggregates partially on
the map side and a window that holds a large share of all posts costs no more
in the shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS, THRESHOLD, band_counts

WINDOW = "30 seconds"
WATERMARK = "10 seconds"
STATS = ("min_sentiment", "avg_sentiment", "max_sentiment")
ROLLUP_COLUMNS = ("start", *STATS, *(f"{b}_count" for b in BANDS))


def sentiment_stats(score: Column) -> list[Column]:
    return [
        F.min(score).alias("min_sentiment"),
        F.avg(score).alias("avg_sentiment"),
        F.max(score).alias("max_sentiment"),
    ]


def rollup(
    posts: DataFrame,
    duration: str = WINDOW,
    threshold: float = THRESHOLD,
    with_posts: bool = False,
    with_scored: bool = False,
) -> DataFrame:
    """Per non-empty tumbling window of ``timestamp``: start, score statistics, band counts.

    Windows are epoch-aligned and half-open; posts with a null timestamp fall in
    no window. ``with_posts`` adds ``posts`` (all posts, null scores included)
    and ``with_scored`` adds ``scored`` (non-null scores).
    """
    score = F.col("sentiment")
    extra = []
    if with_posts:
        extra.append(F.count(F.lit(1)).alias("posts"))
    if with_scored:
        extra.append(F.count(score).alias("scored"))
    out = posts.groupBy(F.window("timestamp", duration).alias("w")).agg(
        *extra, *sentiment_stats(score), *band_counts(score, threshold)
    )
    cols = ["start"]
    if with_posts:
        cols.append("posts")
    cols += list(STATS)
    if with_scored:
        cols.append("scored")
    cols += [f"{b}_count" for b in BANDS]
    return out.select(F.col("w.start").alias("start"), *[c for c in cols if c != "start"])


def post_counts(posts: DataFrame, duration: str = WINDOW) -> DataFrame:
    return posts.groupBy(F.window("timestamp", duration).alias("w")).agg(
        F.count(F.lit(1)).alias("posts")
    ).select(F.col("w.start").alias("start"), "posts")


def newest_first(windows: DataFrame) -> DataFrame:
    """Order a window series by start, newest first."""
    return windows.orderBy(F.col("start").desc())


def latest(windows: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest windows, newest first (a top-k, not a full sort)."""
    return windows.orderBy(F.col("start").desc()).limit(n)
