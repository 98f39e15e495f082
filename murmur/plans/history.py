"""Jobs over the history folder: parsing, quality, window series and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.arrays import exploded
from murmur.functions.bands import BANDS, band_label
from murmur.functions.text import words
from murmur.functions.timecols import utc_day, utc_hour_of_day
from murmur.operators import windows as win
from murmur.operators.baseline import summarize
from murmur.plans.common import history_lines, history_posts, scorer
from murmur.session import run_folder
from murmur.sources import history
from murmur.sources.json_lines import decoded, encode_post, is_blank

HOUR = "1 hour"


def parse_history_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each non-blank history line decoded with the fixed post schema."""
    return history.parse_lines(history_lines(spark, root))


def quarantine_history_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unusable history lines with their first defect.

    One write sorts the lines into two tables under the run folder:
    ``table=quarantine`` (path, line_no, line, reason) and ``table=posts`` (path,
    line_no and the decoded timestamp, text, sentiment). Returns the quarantine table.
    """
    out = run_folder(spark, "quarantine_history_lines")
    unusable = F.col("reason").isNotNull()
    sorted_lines = history.classify_lines(history_lines(spark, root)).select(
        "path",
        "line_no",
        F.when(unusable, F.col("line")).alias("line"),
        "reason",
        *[F.when(~unusable, F.col(name)).alias(name) for name in ("timestamp", "text", "sentiment")],
        F.when(unusable, "quarantine").otherwise("posts").alias("table"),
    )
    sorted_lines.write.partitionBy("table").parquet(out)
    written = spark.read.schema(sorted_lines.schema).parquet(out)
    return written.where(F.col("table") == "quarantine").select("path", "line_no", "line", "reason")


BLOCK_LINES = 100_000


def history_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per history file: lines by defect class, and lines repeating their predecessor."""
    # Files are cut into blocks of lines, so a huge file is not one task; the last
    # line of a block also goes to the next one, as the predecessor of its first line.
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    ends_block = F.pmod(F.col("line_no") + 1, F.lit(BLOCK_LINES)) == 0
    blocks = F.when(ends_block, F.array(block, block + 1)).otherwise(F.array(block))
    lines = history_lines(spark, root).select("path", "line_no", "line", F.explode(blocks).alias("block"))
    before = F.lag(F.struct("line_no", "line")).over(Window.partitionBy("path", "block").orderBy("line_no"))
    paired = lines.withColumn("before", before).where(F.coalesce(F.col("block") == block, F.lit(True)))
    follows = F.col("before.line_no") == F.col("line_no") - 1
    paired = paired.withColumn("previous_line", F.when(follows, F.col("before.line")))
    parsed = decoded(paired, F.col("line"), "path", "line", "previous_line", object_flag="is_object")
    blank = is_blank(F.col("line"))
    flagged = parsed.select(
        "path",
        blank.alias("blank"),
        F.when(~blank, history.reason(F.col("is_object"), F.col("timestamp"), F.col("sentiment"))).alias("reason"),
        (F.col("line") == F.col("previous_line")).alias("same_as_previous"),
    )
    nb = ~F.col("blank")
    return flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank"),
        *[F.count_if(nb & (F.col("reason") == r)).alias(r) for r in history.REASONS],
        F.count_if(nb & F.col("reason").isNull()).alias("good"),
        F.count_if(nb & F.coalesce(F.col("same_as_previous"), F.lit(False))).alias("repeated"),
    )


def sentiment_band_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every history post with its sentiment band."""
    parsed = history.parse_lines(history_lines(spark, root))
    return parsed.select("path", "line_no", "sentiment", band_label(F.col("sentiment")).alias("band"))


def encode_history_posts(spark: SparkSession, root: str) -> DataFrame:
    """History posts re-encoded in the JSON wire format of the live topic."""
    parsed = history.parse_lines(history_lines(spark, root)).where(F.col("timestamp").isNotNull())
    return parsed.select(
        "path", "line_no", encode_post(F.col("timestamp"), F.col("text"), F.col("sentiment")).alias("value")
    )


def dedupe_history_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct post, with its number of copies and first location.

    Writes the deduplicated posts as a Parquet table under the run folder.
    """
    parsed = history.parse_lines(history_lines(spark, root)).where(
        F.col("timestamp").isNotNull() | F.col("text").isNotNull() | F.col("sentiment").isNotNull()
    )
    deduped = parsed.groupBy("timestamp", "text", "sentiment").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("path", "line_no")).alias("first")
    ).select(
        "timestamp",
        "text",
        "sentiment",
        "copies",
        F.col("first.path").alias("first_path"),
        F.col("first.line_no").alias("first_line_no"),
    )
    out = f"{run_folder(spark, 'dedupe_history_posts')}/posts"
    deduped.write.parquet(out)
    return spark.read.parquet(out)


# -- window series ---------------------------------------------------------


def historical_rollup(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """30-second windows of the history, newest first; of the folder ``history_path`` if given."""
    return win.newest_first(win.rollup(history_posts(spark, root, history_path)))


def newest_windows(spark: SparkSession, root: str) -> DataFrame:
    """The 50 newest 30-second history windows."""
    return win.latest(win.rollup(history_posts(spark, root)), 50)


def window_post_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts per non-empty 30-second history window, null scores included."""
    return win.post_counts(history_posts(spark, root))


def window_sentiment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, average and maximum score per 30-second history window (null when all scores are null)."""
    return win.rollup(history_posts(spark, root)).select("start", *win.STATS)


def window_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positive, neutral and negative posts per 30-second history window."""
    return win.rollup(history_posts(spark, root)).select("start", *[f"{b}_count" for b in BANDS])


def hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One-hour windows with post count, statistics and band counts."""
    return win.rollup(history_posts(spark, root), HOUR, with_posts=True)


def history_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each band count across history windows."""
    return summarize(win.rollup(history_posts(spark, root)))


def busiest_windows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` 30-second windows with the most posts; later start wins ties."""
    posts = history_posts(spark, root)
    per_window = posts.groupBy(F.window("timestamp", win.WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("sentiment").alias("avg_sentiment")
    ).select(F.col("w.start").alias("start"), "posts", "avg_sentiment")
    top = per_window.orderBy(F.col("posts").desc(), F.col("start").desc()).limit(n)
    order = Window.orderBy(F.col("posts").desc(), F.col("start").desc())
    return top.select(F.row_number().over(order).alias("rank"), "start", "posts", "avg_sentiment")


def extreme_windows_daily(spark: SparkSession, root: str, min_scored: int = 5) -> DataFrame:
    """Per day, the windows with the highest and lowest average among windows with enough scores."""
    w = win.rollup(history_posts(spark, root), with_scored=True).where(F.col("scored") >= min_scored)
    micros = F.unix_micros(F.col("start"))
    best = w.groupBy(utc_day(F.col("start")).alias("day")).agg(
        F.max(F.struct(F.col("avg_sentiment"), (-micros).alias("k"), F.col("start"), F.col("scored"))).alias(
            "highest"
        ),
        F.min(F.struct(F.col("avg_sentiment"), micros.alias("k"), F.col("start"), F.col("scored"))).alias("lowest"),
    )
    return best.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.lit("highest").alias("kind"), F.col("highest").alias("w")),
                F.struct(F.lit("lowest").alias("kind"), F.col("lowest").alias("w")),
            )
        ).alias("x"),
    ).select(
        "day",
        F.col("x.kind").alias("kind"),
        F.col("x.w.start").alias("start"),
        F.col("x.w.avg_sentiment").alias("avg_sentiment"),
        F.col("x.w.scored").alias("scored"),
    )


def window_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day from the first to the last active day: active and empty 30-second windows."""
    starts = win.post_counts(history_posts(spark, root)).select(utc_day(F.col("start")).alias("day"))
    per_day = starts.where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("active_windows"))
    # One row per active day; each also stands for the empty days up to the next.
    next_day = F.lead("day").over(Window.orderBy("day"))
    last = F.coalesce(F.date_sub(next_day, 1), F.col("day"))
    days = per_day.withColumn("last", last).select(
        F.col("day").alias("active_day"), "active_windows", F.explode(F.sequence("day", "last")).alias("day")
    )
    active = F.when(F.col("day") == F.col("active_day"), F.col("active_windows")).otherwise(0).cast("bigint")
    return days.select("day", active.alias("active_windows"), (F.lit(86_400 // 30) - active).alias("empty_windows"))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Typical one-hour window per UTC hour of day."""
    hours = win.rollup(history_posts(spark, root), HOUR, with_posts=True)
    return hours.groupBy(utc_hour_of_day(F.col("start")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg("posts").alias("mean_posts"),
        F.avg("avg_sentiment").alias("mean_avg_sentiment"),
        *[F.avg(f"{b}_count").alias(f"mean_{b}") for b in BANDS],
    )


def hourly_sentiment_change(spark: SparkSession, root: str) -> DataFrame:
    """Average sentiment per scored hour and its change from the previous scored hour.

    The window function runs over the hourly series (24 rows per day of
    history), not over posts.
    """
    hours = (
        history_posts(spark, root)
        .where(F.col("sentiment").isNotNull())
        .groupBy(F.window("timestamp", HOUR).alias("w"))
        .agg(F.avg("sentiment").alias("avg_sentiment"))
        .select(F.col("w.start").alias("start"), "avg_sentiment")
    )
    order = Window.orderBy("start")
    return hours.select(
        "start",
        "avg_sentiment",
        F.lag("start").over(order).alias("prev_start"),
        (F.col("avg_sentiment") - F.lag("avg_sentiment").over(order)).alias("change"),
    )


def score_histogram_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, scores counted in buckets of width 0.1 (a score of 1.0 goes in 0.9)."""
    posts = history_posts(spark, root).where(
        F.col("timestamp").isNotNull() & F.col("sentiment").isNotNull()
    )
    bucket = F.least(F.floor(F.col("sentiment") * 10), F.lit(9)) / 10
    return posts.groupBy(utc_day(F.col("timestamp")).alias("day"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("posts")
    )


def top_posts_daily(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per day, the ``n`` most positive and ``n`` most negative distinct posts.

    Distinct posts come from a partially aggregated grouping; the per-day
    top-n is a ranked window whose limit Spark applies before the shuffle.
    """
    distinct = (
        history_posts(spark, root)
        .where(F.col("timestamp").isNotNull() & F.col("sentiment").isNotNull())
        .select("timestamp", "text", "sentiment")
        .distinct()
        .withColumn("day", utc_day(F.col("timestamp")))
    )
    out = []
    for kind, score_order in (("positive", F.col("sentiment").desc()), ("negative", F.col("sentiment").asc())):
        order = Window.partitionBy("day").orderBy(score_order, F.col("timestamp").asc(), F.col("text").asc())
        ranked = distinct.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= n)
        out.append(
            ranked.select(
                "day", F.lit(kind).alias("kind"), F.col("rank").cast("int").alias("rank"), "timestamp", "text", "sentiment"
            )
        )
    return out[0].unionByName(out[1])


def approx_distinct_texts_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per day: posts (exact) and distinct texts (HyperLogLog++)."""
    posts = history_posts(spark, root).where(F.col("timestamp").isNotNull() & F.col("text").isNotNull())
    return posts.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.approx_count_distinct("text", rsd).alias("distinct_texts")
    )


def approx_sentiment_quantiles_hourly(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: posts and approximate quartiles and 90th percentile of scores."""
    posts = history_posts(spark, root).where(F.col("timestamp").isNotNull() & F.col("sentiment").isNotNull())
    q = F.percentile_approx("sentiment", [0.25, 0.5, 0.75, 0.9], accuracy)
    per_hour = posts.groupBy(F.window("timestamp", HOUR).alias("w")).agg(
        F.count(F.lit(1)).alias("posts"), q.alias("q")
    )
    return per_hour.select(
        F.col("w.start").alias("start"),
        "posts",
        *[F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75", "q90"))],
    )


def approx_top_tokens_daily(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per day, the ``n`` most frequent word tokens of history texts.

    Counts per (day, token) are exact and partially aggregated; the per-day
    top-n is a ranked window limited before its shuffle.
    """
    posts = history_posts(spark, root).where(F.col("timestamp").isNotNull() & F.col("text").isNotNull())
    tokens = exploded(posts, words(F.col("text")), "token", utc_day(F.col("timestamp")).alias("day"))
    counts = tokens.groupBy("day", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    order = Window.partitionBy("day").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return counts.select(
        "day", F.row_number().over(order).cast("int").alias("rank"), "token", "occurrences"
    ).where(F.col("rank") <= n)



def rescore_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored history texts scored again with the current lexicon and rules, beside the stored score."""
    parsed = history.parse_lines(history_lines(spark, root)).where(F.col("text").isNotNull())
    rescored = scorer(spark, root).score_column(parsed, "text", "rescored", key=["path", "line_no"])
    stored, fresh = F.col("sentiment"), F.col("rescored")
    return rescored.select(
        "path",
        "line_no",
        stored.alias("stored"),
        fresh,
        (fresh - stored).alias("diff"),
        F.when(stored.isNotNull(), band_label(stored) != band_label(fresh)).alias("band_changed"),
    )
