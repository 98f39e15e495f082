import datetime as dt
import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from murmur.operators import windows as win
from murmur.schemas import LEXICON, MESSAGE, STATUS, TRACKED_PHRASES
from murmur.streaming import live
from murmur.streaming.retries import RetryFilter
from murmur.streaming.runner import run_available
from murmur.streaming.sinks import BatchFolders, UpsertTable
from murmur.streaming.watermarks import LateDrops

DAY = dt.datetime(2024, 1, 1)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def message(offset, event_seconds, score=0.5, partition=0, arrival=None):
    value = json.dumps({"timestamp": str(at(event_seconds)), "text": "t", "sentiment": score}).encode()
    return ("posts", partition, offset, arrival or at(event_seconds), 0, None, bytearray(value))


def land(spark, folder, files, schema=MESSAGE):
    """Write one Parquet file per group of records, oldest first, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, records in enumerate(files):
        part = f"{folder}/part-{i:03d}"
        spark.createDataFrame(records, schema).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.rename(f"{part}/{name}", f"{folder}/file-{i:03d}.parquet")
                stamp = time.time() + i
                os.utime(f"{folder}/file-{i:03d}.parquet", (stamp, stamp))


def stream(spark, folder, per_trigger=1):
    return spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", per_trigger).parquet(folder)


LATE_FILES = [
    [message(0, 5), message(1, 20)],
    [message(2, 35), message(3, 25)],
    [message(4, 75)],
    [message(5, 80)],
    [message(6, 10), message(7, 105)],
]


def _counts(rows):
    return {r["start"]: r["pos_count"] for r in rows}


def test_late_rows_by_mode(spark, scratch_dir):
    land(spark, f"{scratch_dir}/in", LATE_FILES)
    complete = BatchFolders(f"{scratch_dir}/complete")
    run_available(live.live_windows(stream(spark, f"{scratch_dir}/in")), complete, f"{scratch_dir}/ck1", "complete")
    assert _counts(complete.latest(spark).collect()) == {at(0): 4, at(30): 1, at(60): 2, at(90): 1}

    upsert = UpsertTable(f"{scratch_dir}/upsert")
    run_available(live.live_windows(stream(spark, f"{scratch_dir}/in")), upsert, f"{scratch_dir}/ck2", "update")
    assert _counts(upsert.read(spark).collect()) == {at(0): 3, at(30): 1, at(60): 2, at(90): 1}

    append = BatchFolders(f"{scratch_dir}/append")
    run_available(live.live_windows(stream(spark, f"{scratch_dir}/in")), append, f"{scratch_dir}/ck3", "append")
    rows = append.union(spark).collect()
    assert _counts(rows) == {at(0): 3, at(30): 1, at(60): 2}
    assert len(rows) == 3

    drops = LateDrops(f"{scratch_dir}/drops", f"{scratch_dir}/drops-state")
    from murmur.sources.messages import decode

    run_available(decode(stream(spark, f"{scratch_dir}/in")), drops, f"{scratch_dir}/ck4", "append")
    dropped = drops.out.union(spark).collect()
    assert [(r["offset"], r["window_start"]) for r in dropped] == [(6, at(0))]


def test_complete_mode_equals_batch(spark, scratch_dir, sf001):
    records = spark.read.parquet(f"{sf001}/messages.parquet")
    sink = BatchFolders(f"{scratch_dir}/out")
    src = spark.readStream.schema(MESSAGE).option("pathGlobFilter", "messages.parquet").parquet(sf001)
    run_available(live.monitor(src), sink, f"{scratch_dir}/ck", "complete")
    from murmur.sources.messages import decoded_posts

    batch = win.rollup(decoded_posts(records))
    got = sink.latest(spark)
    rounded = [F.round("avg_sentiment", 9).alias("avg_sentiment")]
    cols = ["start", "min_sentiment", "max_sentiment", "pos_count", "neutral_count", "neg_count"]
    a, b = got.select(*cols, *rounded), batch.select(*cols, *rounded)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_resumes_without_double_counting(spark, scratch_dir):
    land(spark, f"{scratch_dir}/in", LATE_FILES[:2])
    sink = BatchFolders(f"{scratch_dir}/out")
    query = live.live_windows(stream(spark, f"{scratch_dir}/in"))
    run_available(query, sink, f"{scratch_dir}/ck", "complete")
    land(spark, f"{scratch_dir}/in2", LATE_FILES[2:])
    for name in sorted(os.listdir(f"{scratch_dir}/in2")):
        if name.endswith(".parquet"):
            target = f"{scratch_dir}/in/late-{name}"
            os.rename(f"{scratch_dir}/in2/{name}", target)
            stamp = time.time() + 10
            os.utime(target, (stamp, stamp))
    run_available(live.live_windows(stream(spark, f"{scratch_dir}/in")), sink, f"{scratch_dir}/ck", "complete")
    assert _counts(sink.latest(spark).collect()) == {at(0): 4, at(30): 1, at(60): 2, at(90): 1}


def test_upsert_replay_is_idempotent(spark, scratch_dir):
    table = UpsertTable(f"{scratch_dir}/t")
    first = spark.createDataFrame([(at(0), 1), (at(30), 2)], "start timestamp, pos_count long")
    table(first, 0)
    second = spark.createDataFrame([(at(30), 5), (at(86400), 1)], "start timestamp, pos_count long")
    table(second, 1)
    table(second, 1)
    assert _counts(table.read(spark).collect()) == {at(0): 1, at(30): 5, at(86400): 1}


def brute_force_retries(triggers, horizon=600):
    """Records that are not retries, comparing each with every earlier one."""
    kept, before = [], {}
    for records in triggers:
        here = {}
        for r in sorted(records, key=lambda r: (r[3], r[1], r[2])):
            value, arrival = r[6], r[3]
            key = None if value is None else bytes(value)
            copies = here.get(key, []) + before.get(key, [])
            if key is None or all(abs((arrival - c).total_seconds()) > horizon for c in copies):
                kept.append((r[1], r[2]))
            here.setdefault(key, []).append(arrival)
        for key, times in here.items():
            before.setdefault(key, []).extend(times)
    return sorted(kept)


def kept_records(sink, spark):
    return sorted((r["partition"], r["offset"]) for r in sink.out.union(spark).collect())


def test_retry_filter_matches_brute_force(spark, scratch_dir):
    rng = random.Random(3)
    records = []
    for offset in range(300):
        arrival = at(rng.randint(0, 4 * 3600))
        value = bytearray(f"payload-{rng.randint(0, 40)}".encode()) if rng.random() > 0.05 else None
        records.append(("posts", rng.randint(0, 2), offset, arrival, 0, None, value))
    # Chains of copies 8 minutes apart: each copy is within the horizon of the one before.
    for k in range(4):
        records.append(("posts", 0, 1000 + k, at(5 * 3600 + 480 * k), 0, None, bytearray(b"chain")))
    records.append(("posts", 1, 2000, at(5 * 3600 + 480 * 3 + 601), 0, None, bytearray(b"chain")))
    by_hour = {}
    for r in records:
        by_hour.setdefault(r[3].hour, []).append(r)
    triggers = [by_hour[h] for h in sorted(by_hour)]
    land(spark, f"{scratch_dir}/in", triggers)
    sink = RetryFilter(f"{scratch_dir}/out", f"{scratch_dir}/state")
    run_available(stream(spark, f"{scratch_dir}/in"), sink, f"{scratch_dir}/ck", "append")
    got = kept_records(sink, spark)
    assert got == brute_force_retries(triggers)
    # Replaying the first trigger rewrites its own output and leaves the result unchanged.
    sink(spark.read.parquet(f"{scratch_dir}/in/file-000.parquet"), 0)
    assert kept_records(sink, spark) == got


def test_retries_out_of_order_across_triggers(spark, scratch_dir):
    def copy(offset, minute, value=b"v"):
        return ("posts", 0, offset, at(60 * minute), 0, None, bytearray(value))

    rng = random.Random(5)
    scattered = [copy(100 + i, rng.randint(0, 40), b"w%d" % rng.randint(0, 12)) for i in range(90)]
    triggers = [
        [copy(0, 0), copy(1, 8), *scattered[:30]],
        [copy(2, 4), copy(3, 19), *scattered[30:60]],
        [copy(4, 30), *scattered[60:]],
    ]
    # Disorder here spans the whole test, so no state may expire.
    sink = RetryFilter(f"{scratch_dir}/out", f"{scratch_dir}/state", disorder_seconds=3600)
    for batch_id, records in enumerate(triggers):
        sink(spark.createDataFrame(records, MESSAGE), batch_id)
    got = kept_records(sink, spark)
    assert got == brute_force_retries(triggers)
    assert [o for _, o in got if o < 100] == [0, 3, 4]


def test_live_job_resumes_in_its_run_folder(spark, scratch_dir, sf001):
    from murmur.plans import live as live_jobs

    first = live_jobs.live_rollup(spark, sf001, run_dir=f"{scratch_dir}/run")
    again = live_jobs.live_rollup(spark, sf001, run_dir=f"{scratch_dir}/run")
    assert first.count() == again.count() > 0
    assert first.exceptAll(again).count() == 0


def test_live_prediction_loads_saved_models(spark, scratch_dir, sf001):
    from murmur.plans import live as live_jobs
    from murmur.plans import models as model_jobs

    model_jobs.train_count_models(spark, sf001, model_path=f"{scratch_dir}/models")
    loaded = live_jobs.live_prediction(spark, sf001, model_path=f"{scratch_dir}/models")
    fitted = live_jobs.live_prediction(spark, sf001)
    cols = [F.round(c, 9).alias(c) for c in ("pos_pred", "neutral_pred", "neg_pred")]
    assert loaded.select("start", *cols).exceptAll(fitted.select("start", *cols)).count() == 0


def test_late_drop_job_over_several_files(spark, scratch_dir):
    from murmur.plans import live as live_jobs

    root = f"{scratch_dir}/tables"
    land(spark, f"{root}/messages.parquet", LATE_FILES)
    dropped = live_jobs.live_late_drops(spark, root, max_files_per_trigger=1).collect()
    assert [r["offset"] for r in dropped] == [6]
    closed = live_jobs.live_rollup_append(spark, root, max_files_per_trigger=1).collect()
    assert _counts(closed) == {at(0): 3, at(30): 1, at(60): 2}


def test_upsert_of_a_topic_without_dated_posts_is_empty(spark, scratch_dir):
    from murmur.plans import live as live_jobs

    undated = ("posts", 0, 0, at(0), 0, None, bytearray(b"not a post"))
    land(spark, f"{scratch_dir}/messages.parquet", [[undated]])
    assert live_jobs.live_window_upsert(spark, scratch_dir).collect() == []


def test_jobs_subscribe_to_the_given_topic(monkeypatch, spark):
    from murmur.plans import live as live_jobs
    from murmur.sources.messages import Topic

    asked = []
    monkeypatch.setattr(live_jobs, "kafka_stream", lambda _, *args, **options: asked.append((args, options)))
    live_jobs._records(spark, "unused", topic=Topic("broker:9092", "posts", "earliest", {"maxOffsetsPerTrigger": "9"}))
    assert asked == [(("broker:9092", "posts", "earliest"), {"maxOffsetsPerTrigger": "9"})]


def test_history_folder_shared_by_batch_and_streams(spark, scratch_dir):
    from murmur.plans import history
    from murmur.plans import live as live_jobs
    from murmur.sources.history import write_history

    root, folder = f"{scratch_dir}/tables", f"{scratch_dir}/history"
    land(spark, f"{root}/messages.parquet", LATE_FILES)
    enriched = spark.createDataFrame([(at(5), "t", 0.5)], "timestamp timestamp, text string, sentiment double")
    write_history(enriched, folder)
    write_history(enriched, folder)
    live_jobs.archive_messages_to_history(spark, root, f"{scratch_dir}/first", folder)
    live_jobs.archive_messages_to_history(spark, root, f"{scratch_dir}/second", folder)
    live_jobs.archive_messages_to_history(spark, root, f"{scratch_dir}/second", folder)
    rolled = _counts(history.historical_rollup(spark, root, folder).collect())
    assert rolled == {at(0): 10, at(30): 2, at(60): 4, at(90): 2}


def status(id, day, text):
    values = {"id": id, "created_at": at(86400 * day), "text": text, "lang": "en", "retweeted": False}
    return tuple(values.get(name) for name in STATUS.names)


def test_status_stream_keeps_late_statuses_and_drops_copies(spark, scratch_dir, sf001):
    """Statuses days late, redelivered copies, a restart, and lookup tables too large to embed."""
    from murmur.plans import live as live_jobs
    from murmur.plans import statuses

    root = f"{scratch_dir}/tables"
    phrases = [(1, "rain", "weather")] + [(i, f"filler{i}", "other") for i in range(2, 2_100)]
    land(spark, f"{root}/tracked_phrases.parquet", [phrases], TRACKED_PHRASES)
    lexicon = [("good", 1.9)] + [(f"filler{i}", 1.0) for i in range(50_001)]
    land(spark, f"{root}/lexicon.parquet", [lexicon], LEXICON)
    os.symlink(f"{sf001}/modifiers.parquet", f"{root}/modifiers.parquet")
    first, late = status(1, 9, "good rain"), status(2, 2, "rain again")
    land(spark, f"{root}/statuses.parquet", [[first], [late, first], [status(3, 0, "rain"), status(4, 9, "sun")]], STATUS)
    live_jobs.enrich_status_stream(spark, root, f"{scratch_dir}/run", max_files_per_trigger=1)
    land(spark, f"{scratch_dir}/more", [[late, status(5, 1, "good good rain")]], STATUS)
    os.rename(f"{scratch_dir}/more/file-000.parquet", f"{root}/statuses.parquet/later.parquet")
    got = live_jobs.enrich_status_stream(spark, root, f"{scratch_dir}/run", max_files_per_trigger=1)
    rows = sorted(map(tuple, got.collect()))
    assert [r[0] for r in rows] == [1, 2, 3, 5]
    assert rows == sorted(map(tuple, statuses.enriched_posts(spark, root).collect()))


def test_daily_models_follow_history_that_grows(spark, scratch_dir):
    from murmur.streaming.refit import DailyModels

    def windows(day, count):
        return [(at(86400 * day + 30 * i), -0.1 * i, 0.1, 0.2 * i, count + i, 1, 2) for i in range(9)]

    schema = "start timestamp, min_sentiment double, avg_sentiment double, max_sentiment double, " + ", ".join(
        f"{b}_count bigint" for b in ("pos", "neutral", "neg")
    )
    history = windows(0, 1)
    first, second = at(86400).date(), at(2 * 86400).date()

    def registry():
        return DailyModels(lambda lo, hi: spark.createDataFrame(history, schema), f"{scratch_dir}/models", days=1)

    running = registry()
    (before,) = running.parameters(spark, [first])
    history += windows(1, 50)
    again, after = running.parameters(spark, [first, second])
    assert again == before and after[5] == before[5] + 49
    assert registry().parameters(spark, [first, second]) == [before, after]


def test_daily_models_read_new_days_only_and_equal_a_full_refit(spark, scratch_dir, sf001):
    from murmur.operators import models as M
    from murmur.plans.models import history_windows
    from murmur.streaming.refit import DailyModels

    windows, reads = history_windows(spark, sf001).cache(), []

    def read(first, end):
        reads.append((end - first).days)
        return windows.where((F.col("start") >= F.lit(first)) & (F.col("start") < F.lit(end)))

    days = [dt.date(2025, 3, day) for day in (12, 13, 14)]
    for day in days:
        (row,) = DailyModels(read, f"{scratch_dir}/models").parameters(spark, [day])
        start = dt.datetime.combine(day, dt.time())
        full = M.fit(windows.where(F.col("start").between(start - dt.timedelta(days=7), start - dt.timedelta(seconds=30))))
        assert row[1:5] == pytest.approx((full.intercepts["pos"], *full.coefficients["pos"]), abs=1e-4)
    # The day before is read again for posts that came late.
    assert reads == [7, 2, 2]


def test_only_recent_results_are_kept(spark, scratch_dir):
    BatchFolders(f"{scratch_dir}/out")(spark.range(1), 0)
    sink = BatchFolders(f"{scratch_dir}/out", keep=2)
    for batch_id in range(5):
        sink(spark.range(batch_id), batch_id)
    assert sorted(os.listdir(f"{scratch_dir}/out")) == ["batch_id=0", "batch_id=3", "batch_id=4"]
