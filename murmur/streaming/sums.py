"""A live window series kept as sums on disk instead of in streaming state.

Every trigger writes the sums of its own posts per window. Adding them up gives
the series, so a post that comes late still revises its window, however old,
while no window stays in memory. Now and then the sums of all earlier triggers
are merged into one table, which keeps the number of folders to read small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS, band_counts
from murmur.operators import windows as win
from murmur.session import hadoop_path
from murmur.sources.messages import decoded_posts
from murmur.streaming.sinks import BatchFolders, list_batches

COUNTS = tuple(f"{band}_count" for band in BANDS)
SUMS = (
    "start timestamp, posts bigint, scored bigint, total double, min_sentiment double, max_sentiment double, "
    + ", ".join(f"{name} bigint" for name in COUNTS)
)


def window_sums(posts: DataFrame, duration: str = win.WINDOW) -> DataFrame:
    """Per window of ``posts`` the sums from which every statistic follows; undated posts are left out."""
    score = F.col("sentiment")
    dated = posts.where(F.col("timestamp").isNotNull())
    sums = dated.groupBy(F.window("timestamp", duration).alias("w")).agg(
        F.count("*").alias("posts"),
        F.count(score).alias("scored"),
        F.sum(score).alias("total"),
        F.min(score).alias("min_sentiment"),
        F.max(score).alias("max_sentiment"),
        *band_counts(score),
    )
    return sums.select(F.col("w.start").alias("start"), *[c for c in sums.columns if c != "w"])


def added(sums: DataFrame) -> DataFrame:
    """One row per window from several."""
    return sums.groupBy("start").agg(
        F.sum("posts").alias("posts"),
        F.sum("scored").alias("scored"),
        F.sum("total").alias("total"),
        F.min("min_sentiment").alias("min_sentiment"),
        F.max("max_sentiment").alias("max_sentiment"),
        *[F.sum(name).alias(name) for name in COUNTS],
    )


def series(sums: DataFrame) -> DataFrame:
    """The window series, with the columns of a rollup."""
    mean = F.try_divide("total", "scored").alias("avg_sentiment")
    return added(sums).select("start", "min_sentiment", mean, "max_sentiment", *COUNTS)


class WindowSums:
    """``foreachBatch`` sink for the records of a topic; a replayed trigger replaces its own sums."""

    def __init__(self, path: str, duration: str = win.WINDOW, merge_every: int = 100):
        self.triggers = BatchFolders(f"{path.rstrip('/')}/triggers")
        self.merged = BatchFolders(f"{path.rstrip('/')}/merged")
        self.duration = duration
        self.merge_every = merge_every

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.merge_every == 0:
            self.merged(added(self.sums(records.sparkSession, batch_id)), batch_id)
        self.triggers(window_sums(decoded_posts(records), self.duration), batch_id)

    def sums(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The sums of all triggers, or of those before trigger ``before``; a window may have several rows."""
        # A merged folder holds the triggers before the one it is named after.
        merged = [n for n in list_batches(spark, self.merged.path) if before is None or n < before][-1:]
        since = merged[0] if merged else 0
        own = [n for n in list_batches(spark, self.triggers.path) if n >= since and (before is None or n < before)]
        folders = [f"{self.merged.path}/batch_id={n}" for n in merged]
        folders += [f"{self.triggers.path}/batch_id={n}" for n in own]
        if not folders:
            return spark.createDataFrame([], SUMS)
        return spark.read.schema(SUMS).parquet(*folders)


def stored_sums(spark: SparkSession, path: str) -> DataFrame:
    """The sums of all jobs that keep theirs in a folder of ``path``; a window may have several rows."""
    fs, hpath = hadoop_path(spark, path)
    jobs = [status.getPath().toString() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return reduce(DataFrame.unionByName, [WindowSums(job).sums(spark) for job in jobs], spark.createDataFrame([], SUMS))
