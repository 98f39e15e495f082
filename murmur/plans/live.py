"""Jobs over the live topic.

The streaming jobs read a landed copy of the topic as a stream (each new file
is new input), run until everything available is processed, and return their
sink's final contents. In production the same builders run on
``murmur.sources.messages.kafka_stream`` with a fixed checkpoint folder and a
processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions.arrays import exploded
from murmur.functions.bands import BANDS, band_counts
from murmur.functions.text import hashtags
from murmur.functions.timecols import utc_day, utc_hour, utc_hour_of_day
from murmur.operators import windows as win
from murmur.operators.baseline import anomalies, baseline_values, summarize
from murmur.operators.enrich import enrich
from murmur.operators.forecast import hourly_forecasts
from murmur.operators.models import CountModels, fit
from murmur.plans.common import history_posts, matcher, messages, scorer, start
from murmur.session import run_folder
from murmur.sources.history import posts, read_history_lines
from murmur.sources.json_lines import decoded, is_json_object, utf8_text
from murmur.sources.messages import (
    Topic,
    decode,
    decoded_posts,
    kafka_between,
    kafka_ranges,
    kafka_stream,
    publish_kafka,
    published_ids,
)
from murmur.sources.tables import stream_table
from murmur.streaming import live
from murmur.streaming.archive import HistoryArchive
from murmur.streaming.enrichment import PostPublisher
from murmur.streaming.recovery import Recovery, offsets_between
from murmur.streaming.refit import DailyModels, RefittingComparison
from murmur.streaming.retries import RetryFilter
from murmur.streaming.watermarks import LateDrops
from murmur.streaming.runner import run_available
from murmur.streaming.sinks import RECENT, BatchFolders, UpsertTable, is_complete
from murmur.streaming.sums import WindowSums

# The live period of the landed topic, in UTC.
LIVE_FROM = dt.datetime(2025, 3, 24, tzinfo=dt.timezone.utc)
LIVE_TO = dt.datetime(2025, 3, 31, tzinfo=dt.timezone.utc)

ROLLUP_SCHEMA = T.StructType(
    [T.StructField("start", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in win.STATS]
    + [T.StructField(f"{b}_count", T.LongType()) for b in BANDS]
)


def _records(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """The records of ``topic`` as a stream; without one, those of the landed ``messages`` table."""
    if topic:
        return kafka_stream(start(spark), topic.servers, topic.name, topic.starting_offsets, **topic.options)
    return stream_table(start(spark), root, "messages", max_files_per_trigger)


def _folder(spark: SparkSession, job: str, run_dir: str | None) -> str:
    """``run_dir`` when given (a fixed folder resumes from its checkpoint), else a new run folder."""
    return run_dir.rstrip("/") if run_dir else run_folder(spark, job)


def _complete(spark: SparkSession, job: str, query: DataFrame, run_dir: str | None = None) -> DataFrame:
    folder = _folder(spark, job, run_dir)
    sink = BatchFolders(f"{folder}/out", keep=RECENT)
    run_available(query, sink, f"{folder}/checkpoint", "complete")
    return sink.latest(spark)


# -- batch reports over the topic -------------------------------------------


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each record's decoded event time, text and score, with partition, offset and arrival."""
    return decode(messages(spark, root))


def late_message_report(spark: SparkSession, root: str, delay_seconds: int = 10) -> DataFrame:
    """Records that arrived more than the watermark delay after their event time."""
    d = decode(messages(spark, root)).where(F.col("timestamp").isNotNull())
    lag = (F.unix_micros("arrival") - F.unix_micros("timestamp")) / 1_000_000
    return d.where(lag > delay_seconds).select(
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        "arrival",
        lag.alias("lag_seconds"),
        F.window("timestamp", win.WINDOW).start.alias("window_start"),
    )


def message_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: offsets, gaps, empty and undecodable values, and producer retries.

    A retry repeats the bytes of an earlier record (in arrival order, across
    partitions). Rather than ranking every copy, the first copy of each
    distinct value is found by a partially aggregated ``min``, and a
    partition's retries are its non-null records minus the first copies it
    holds.
    """
    m = messages(spark, root)
    text = m["value"].cast("string")
    valid = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    undecodable = m["value"].isNotNull() & ~(valid & is_json_object(F.when(valid, text)))
    per_partition = m.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(undecodable).alias("undecodable"),
        F.count_if(F.col("value").isNotNull()).alias("valued"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )
    firsts = (
        m.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
        .groupBy(F.col("first.partition").alias("partition"))
        .agg(F.count(F.lit(1)).alias("first_copies"))
    )
    return per_partition.join(firsts, "partition", "left").select(
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        "null_values",
        "undecodable",
        (F.col("valued") - F.coalesce(F.col("first_copies"), F.lit(0))).alias("retries"),
        "first_arrival",
        "last_arrival",
    )


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily series over history and live posts together."""
    hist = history_posts(spark, root).withColumn("live", F.lit(False))
    live_posts = decoded_posts(messages(spark, root)).withColumn("live", F.lit(True))
    both = hist.unionByName(live_posts).where(F.col("timestamp").isNotNull())
    return both.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count_if(~F.col("live")).alias("history_posts"),
        F.count_if(F.col("live")).alias("live_posts"),
        F.avg("sentiment").alias("avg_sentiment"),
        *band_counts(F.col("sentiment")),
    )


# -- streaming window series --------------------------------------------------


def live_rollup(spark: SparkSession, root: str, run_dir: str | None = None, topic: Topic | None = None) -> DataFrame:
    """30-second windows of the live topic, every window re-emitted on each trigger."""
    query = live.monitor(_records(spark, root, topic=topic))
    return win.newest_first(_complete(spark, "live_rollup", query, run_dir))


def live_latest_windows(
    spark: SparkSession,
    root: str,
    n: int = 50,
    run_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """The ``n`` newest live windows on each trigger, newest first."""
    query = live.live_windows(_records(spark, root, topic=topic)).select(*win.ROLLUP_COLUMNS)
    query = win.latest(query, n)
    return win.newest_first(_complete(spark, "live_latest_windows", query, run_dir))


def live_rollup_append(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Live windows emitted once each, when the 10-second watermark closes them."""
    folder = _folder(spark, "live_rollup_append", run_dir)
    query = live.live_windows(_records(spark, root, max_files_per_trigger, topic)).select(*win.ROLLUP_COLUMNS)
    sink = BatchFolders(f"{folder}/out")
    run_available(query, sink, f"{folder}/checkpoint", "append")
    return sink.union(spark, ROLLUP_SCHEMA)


def live_window_upsert(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """A table of live windows kept current by merging each trigger's changed windows."""
    folder = _folder(spark, "live_window_upsert", run_dir)
    query = live.live_windows(_records(spark, root, topic=topic)).select(*win.ROLLUP_COLUMNS)
    table = UpsertTable(f"{folder}/windows", key="start")
    run_available(query, table, f"{folder}/checkpoint", "update")
    return table.read(spark, ROLLUP_SCHEMA).select(*win.ROLLUP_COLUMNS)


def live_window_sums(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    topic: Topic | None = None,
    feed: str = "first",
) -> DataFrame:
    """The live window series kept as sums on disk: late posts revise any window, and no window stays in memory.

    A job that has to start without its checkpoint goes on in the same
    ``run_dir`` under a new name of ``feed``.
    """
    folder = _folder(spark, "live_window_sums", run_dir)
    records = _records(spark, root, max_files_per_trigger, topic)
    run_available(records, WindowSums(f"{folder}/live/{feed}"), f"{folder}/checkpoint-{feed}", "append")
    return win.newest_first(_recovery(spark, root, folder, topic).windows(spark))


def _recovery(spark: SparkSession, root: str, folder: str, topic: Topic | None) -> Recovery:
    return Recovery(folder, lambda ranges: kafka_ranges(spark, topic, ranges) if topic else messages(spark, root))


def recover_missed_messages(
    spark: SparkSession, root: str, since: dt.datetime, until: dt.datetime, run_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Count what ``live_window_sums`` missed in an outage and report the corrected windows.

    ``run_dir`` is the folder of that job. The missed records are those published
    from ``since`` until before ``until``. They are counted once, also if the
    recovery is stopped or repeated. ``missed_offsets_lost`` tells what the topic
    no longer held.
    """
    recovery = _recovery(start(spark), root, run_dir, topic)
    records = kafka_between(spark, topic, since, until) if topic else messages(spark, root)
    recovery.recover(offsets_between(records, since, until))
    return recovery.corrected(spark)


def missed_offsets_lost(spark: SparkSession, run_dir: str) -> DataFrame:
    """The offsets that recoveries in ``run_dir`` found missing from the topic, as ranges ``partition, first, end``."""
    return _recovery(spark, "", run_dir, None).lost(spark)


def live_band_totals(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Running totals of live posts by band over the whole stream."""
    posts = decoded_posts(_records(spark, root, topic=topic)).where(F.col("timestamp").isNotNull())
    s = F.col("sentiment")
    query = posts.agg(
        F.count(F.lit(1)).alias("posts"),
        *band_counts(s),
        F.count_if(s.isNull()).alias("null_scores"),
        F.avg(s).alias("avg_sentiment"),
    )
    return _complete(spark, "live_band_totals", query, run_dir)


def live_topic_hourly(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    topic: Topic | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per topic and hour, a running count and average score of live posts on that topic.

    Each trigger matches its own posts, with phrase tables of any size, and writes
    their sums per topic and hour; the report adds up the triggers.
    """
    folder = _folder(spark, "live_topic_hourly", run_dir)
    phrases = matcher(spark, root)
    out = BatchFolders(f"{folder}/out")
    score = F.col("sentiment")

    def sums(batch: DataFrame, batch_id: int) -> None:
        posts = decode(batch).where(F.col("timestamp").isNotNull()).withColumn("id", F.struct("partition", "offset"))
        per_topic = phrases.topic_rows(posts, "text", "id", "timestamp", "sentiment")
        totals = [F.count(F.lit(1)).alias("posts"), F.sum(score).alias("total"), F.count(score).alias("scored")]
        per_hour = per_topic.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour"))
        out(per_hour.agg(*totals, *band_counts(score)), batch_id)

    run_available(_records(spark, root, max_files_per_trigger, topic), sums, f"{folder}/checkpoint", "append")
    counts = [f"{b}_count" for b in BANDS]
    schema = "topic string, hour timestamp, posts bigint, total double, scored bigint, " + ", ".join(
        f"{c} bigint" for c in counts
    )
    return out.union(spark, schema).groupBy("topic", "hour").agg(
        F.sum("posts").alias("posts"),
        F.try_divide(F.sum("total"), F.sum("scored")).alias("avg_sentiment"),
        *[F.sum(c).alias(c) for c in counts],
    )


# -- live against history -----------------------------------------------------


def _history_windows(spark: SparkSession, root: str, duration: str = win.WINDOW) -> DataFrame:
    return win.rollup(history_posts(spark, root), duration)


def _baseline(spark: SparkSession, root: str) -> dict:
    return baseline_values(summarize(_history_windows(spark, root)))


def live_prediction(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    model_path: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Each live window's band counts beside the counts predicted by the history models.

    ``model_path`` loads models saved by ``train_count_models``; without it the
    models are fitted on the history first.
    """
    models = CountModels.load(spark, model_path) if model_path else fit(_history_windows(spark, root))
    query = live.monitor(_records(spark, root, topic=topic), models=models)
    return win.newest_first(_complete(spark, "live_prediction", query, run_dir))


def live_vs_baseline(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Each live window's band counts against the historical mean counts."""
    means = _baseline(spark, root)["mean"]
    query = live.monitor(_records(spark, root, topic=topic), means=means)
    return win.newest_first(_complete(spark, "live_vs_baseline", query, run_dir))


def live_comparison(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    model_path: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """The entry job: roll up and model history, then compare every live window with it.

    History is rolled up once and kept while the models are fitted and the
    baseline summarised; both are then fixed, and the stream starts.
    """
    history = _history_windows(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = CountModels.load(spark, model_path) if model_path else fit(history)
        means = baseline_values(summarize(history))["mean"]
    finally:
        history.unpersist()
    query = live.monitor(_records(spark, root, topic=topic), models=models, means=means)
    return win.newest_first(_complete(spark, "live_comparison", query, run_dir))


def live_anomaly_windows(
    spark: SparkSession,
    root: str,
    k: float = 3.0,
    run_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Live (window, band) pairs whose count departs from the mean by more than k stddevs."""
    stats = _baseline(spark, root)
    query = anomalies(live.live_windows(_records(spark, root, topic=topic)), stats["mean"], stats["stddev"], k)
    return _complete(spark, "live_anomaly_windows", query, run_dir)


def live_vs_hour_of_day_baseline(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Each live hour's band counts against the historical mean for that hour of day."""
    hours = _history_windows(spark, root, "1 hour")
    profile = hours.groupBy(utc_hour_of_day(F.col("start")).alias("h")).agg(
        *[F.avg(f"{b}_count").alias(b) for b in BANDS]
    )
    # At most 24 rows, one per hour of day.
    rows = {r["h"]: r for r in profile.collect()}
    live_hours = live.live_windows(_records(spark, root, topic=topic), "1 hour")
    hod = utc_hour_of_day(F.col("start"))
    out = live_hours.select("start", *[f"{b}_count" for b in BANDS])
    for b in BANDS:
        table = F.lit([float(rows[h][b]) if h in rows and rows[h][b] is not None else None for h in range(24)]).cast(
            "array<double>"
        )
        base = F.get(table, hod)
        out = out.withColumn(f"{b}_baseline", base).withColumn(f"{b}_diff", F.col(f"{b}_count") - base)
    query = out.select(
        "start",
        *[f"{b}_count" for b in BANDS],
        *[f"{b}_baseline" for b in BANDS],
        *[f"{b}_diff" for b in BANDS],
    )
    return _complete(spark, "live_vs_hour_of_day_baseline", query, run_dir)


def live_hashtag_surge(
    spark: SparkSession,
    root: str,
    factor: int = 3,
    run_dir: str | None = None,
    topic: Topic | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per live hour, the hashtags posted more than ``factor`` times as often as in a mean hour of the history.

    The history's counts are written before the stream starts and stay fixed in
    its run folder. Every trigger reports all surges so far, those of hours still
    filling too.
    """
    folder = _folder(spark, "live_hashtag_surge", run_dir)
    past = f"{folder}/history"
    if not is_complete(spark, past):
        # Each post also counts once under the empty tag, which tells the hours that have posts.
        per_hour = _tagged(history_posts(spark, root), F.concat(F.array(F.lit("")), _tags())).groupBy("hour", "hashtag")
        per_hour.agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(past)
    history = spark.read.schema("hour timestamp, hashtag string, n bigint").parquet(past)
    hours = max(1, history.where(F.col("hashtag") == "").count())
    usual = history.where(F.col("hashtag") != "").groupBy("hashtag").agg(F.sum("n").alias("past_posts"))
    out = BatchFolders(f"{folder}/out", keep=RECENT)

    def surges(counts: DataFrame, batch_id: int) -> None:
        before = F.coalesce(F.col("past_posts"), F.lit(0))
        found = counts.join(usual, "hashtag", "left").where(F.col("posts") * hours > factor * before)
        out(found.select("hour", "hashtag", "posts", (before / hours).alias("mean_hourly")), batch_id)

    posts = decoded_posts(_records(spark, root, max_files_per_trigger, topic))
    counts = _tagged(posts, _tags()).groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    run_available(counts, surges, f"{folder}/checkpoint", "complete")
    return out.latest(spark, "hour timestamp, hashtag string, posts bigint, mean_hourly double")


def _tags() -> Column:
    return F.coalesce(hashtags(F.col("text")), F.array().cast("array<string>"))


def _tagged(posts: DataFrame, tags: Column) -> DataFrame:
    """``hour, hashtag`` of the dated posts, one row per post and tag."""
    dated = posts.where(F.col("timestamp").isNotNull())
    return exploded(dated, tags, "hashtag", utc_hour(F.col("timestamp")).alias("hour"))


def forecast_live_hours(
    spark: SparkSession, root: str, first: dt.datetime = LIVE_FROM, end: dt.datetime = LIVE_TO
) -> DataFrame:
    """Each live hour's band counts beside a forecast made from what was known when the hour began."""
    return hourly_forecasts(history_posts(spark, root), decode(messages(spark, root)), first, end)


# -- topic maintenance --------------------------------------------------------


def dedupe_messages(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """The live topic without producer retries, decoded; runs on the stream."""
    folder = _folder(spark, "dedupe_messages", run_dir)

    sink = RetryFilter(f"{folder}/out", f"{folder}/state", prepare=decode)
    run_available(_records(spark, root, topic=topic), sink, f"{folder}/checkpoint", "append")
    return sink.out.union(spark)


def archive_messages_to_history(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    history_path: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Append every decodable live post to a history folder, exactly once per record.

    ``history_path`` may hold posts of other writers and of earlier runs; by
    default it is a folder of this run.
    """
    folder = _folder(spark, "archive_messages_to_history", run_dir)
    posts = decode(_records(spark, root, topic=topic)).where(F.col("timestamp").isNotNull()).select(
        "partition", "offset", "timestamp", "text", "sentiment"
    )
    sink = HistoryArchive(history_path or f"{folder}/history/posts", f"{folder}/manifest")
    run_available(posts, sink, f"{folder}/checkpoint", "append")
    schema = "partition int, offset bigint, timestamp timestamp, text string, sentiment double"
    return sink.manifest.union(spark, schema)


def live_late_drops(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Live records dropped because their window had closed under the 10-second watermark.

    A topic landed in one piece arrives in one trigger, where nothing is late;
    drops appear when records arrive over several triggers
    (``max_files_per_trigger`` replays a topic landed as several files that way).
    """
    folder = _folder(spark, "live_late_drops", run_dir)
    sink = LateDrops(f"{folder}/out", f"{folder}/state")
    run_available(decode(_records(spark, root, max_files_per_trigger, topic)), sink, f"{folder}/checkpoint", "append")
    return sink.out.union(spark)


def enrich_status_stream(
    spark: SparkSession,
    root: str,
    run_dir: str | None = None,
    servers: str | None = None,
    topic: str = "posts",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Enrich statuses arriving as a stream and publish each post as a keyless JSON message.

    Posts land in a topic folder with their status ids, each exactly once however
    late it comes. With ``servers``, they are also sent to Kafka ``topic``. Returns
    the landed messages decoded.
    """
    folder = _folder(spark, "enrich_status_stream", run_dir)
    raw = stream_table(start(spark), root, "statuses", max_files_per_trigger)
    phrases, scores = matcher(spark, root), scorer(spark, root)
    send = (lambda posts: publish_kafka(posts, servers, topic)) if servers else None
    held = (lambda session: published_ids(session, servers, topic)) if servers else None
    sink = PostPublisher(lambda batch: enrich(batch, phrases, scores), f"{folder}/topic", send, held)
    run_available(raw, sink, f"{folder}/checkpoint", "append")
    return decoded(sink.landed(spark).select("id", utf8_text(F.col("value")).alias("_text")), F.col("_text"), "id")


def refit_models_on_schedule(
    spark: SparkSession,
    root: str,
    trailing_days: int = 7,
    run_dir: str | None = None,
    history_path: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Live comparison whose models and baseline are refitted for every day.

    The models used for a live window of day ``d`` are fitted on the history
    windows of the ``trailing_days`` before ``d``, read when that day begins.
    ``history_path`` is a history folder that an archiving job keeps filling;
    without one, the history is the landed history lines and live messages.
    """
    folder = _folder(spark, "refit_models_on_schedule", run_dir)

    def history_between(first: dt.datetime, end: dt.datetime) -> DataFrame:
        if history_path:
            past = posts(read_history_lines(start(spark), history_path, (first.date(), end.date())))
        else:
            past = history_posts(spark, root).unionByName(decoded_posts(messages(spark, root)))
        inside = (F.col("timestamp") >= F.lit(first)) & (F.col("timestamp") < F.lit(end))
        return win.rollup(past.where(inside))

    registry = DailyModels(history_between, f"{folder}/models", trailing_days)
    query = live.live_windows(_records(spark, root, topic=topic)).select(*win.ROLLUP_COLUMNS)
    sink = RefittingComparison(registry, f"{folder}/out")
    run_available(query, sink, f"{folder}/checkpoint", "complete")
    return win.newest_first(sink.out.latest(spark))
