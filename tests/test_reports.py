"""Laws and tolerances of reports that SQL cannot state exactly."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from murmur.functions.text import words
from murmur.plans import history, live, models, statuses
from murmur.sources.json_lines import decode_bytes


def test_encoded_history_decodes_back(spark, sf01):
    encoded = history.encode_history_posts(spark, sf01)
    parsed = history.parse_history_lines(spark, sf01).where(F.col("timestamp").isNotNull())
    back = encoded.select("path", "line_no", decode_bytes(F.col("value").cast("binary")).alias("d")).select(
        "path", "line_no", "d.timestamp", "d.text", "d.sentiment"
    )
    assert back.exceptAll(parsed).count() == 0 and parsed.exceptAll(back).count() == 0


def test_archive_writes_each_decodable_record_once(spark, sf01):
    manifest = live.archive_messages_to_history(spark, sf01)
    decoded = live.decode_messages(spark, sf01).where(F.col("timestamp").isNotNull()).select(
        "partition", "offset", "timestamp", "text", "sentiment"
    )
    assert manifest.exceptAll(decoded).count() == 0 and decoded.exceptAll(manifest).count() == 0


def test_approx_distinct_texts_within_tolerance(spark, sf01):
    got = {r["day"]: r for r in history.approx_distinct_texts_daily(spark, sf01).collect()}
    posts = history.parse_history_lines(spark, sf01).where("timestamp IS NOT NULL AND text IS NOT NULL")
    exact = posts.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias("n"), F.count_distinct("text").alias("d"))
    for r in exact.collect():
        assert got[r["day"]]["posts"] == r["n"]
        assert abs(got[r["day"]]["distinct_texts"] - r["d"]) <= 0.05 * r["d"]


def test_approx_distinct_authors_within_tolerance(spark, sf01):
    got = {r["day"]: r for r in statuses.approx_distinct_authors_daily(spark, sf01).collect()}
    s = spark.read.parquet(f"{sf01}/statuses.parquet")
    exact = s.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_distinct("id").alias("ids"), F.count_distinct("user_id").alias("users")
    )
    for r in exact.collect():
        assert got[r["day"]]["statuses"] == r["ids"]
        assert abs(got[r["day"]]["authors"] - r["users"]) <= 0.05 * r["users"]


def test_quantiles_are_near_rank(spark, sf01):
    got = {r["start"]: r for r in history.approx_sentiment_quantiles_hourly(spark, sf01).collect()}
    posts = history.parse_history_lines(spark, sf01).where("timestamp IS NOT NULL AND sentiment IS NOT NULL")
    by_hour = {}
    for r in posts.select(F.date_trunc("hour", "timestamp").alias("h"), "sentiment").collect():
        by_hour.setdefault(r["h"], []).append(r["sentiment"])
    for hour, scores in by_hour.items():
        scores.sort()
        n = len(scores)
        row = got[hour]
        assert row["posts"] == n
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
            ranks = [i + 1 for i, s in enumerate(scores) if s == row[name]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(0.01 * n, 1)


def test_top_tokens_are_exact(spark, sf01):
    got = history.approx_top_tokens_daily(spark, sf01).collect()
    posts = history.parse_history_lines(spark, sf01).where("timestamp IS NOT NULL AND text IS NOT NULL")
    counts = {}
    for r in posts.select(F.to_date("timestamp").alias("d"), words(F.col("text")).alias("w")).collect():
        counts.setdefault(r["d"], Counter()).update(r["w"])
    for r in got:
        assert counts[r["day"]][r["token"]] == r["occurrences"]
    for day, c in counts.items():
        tenth = sorted(c.values(), reverse=True)[min(9, len(c) - 1)]
        mine = [r for r in got if r["day"] == day]
        assert len(mine) == min(10, len(c)) and all(r["occurrences"] >= tenth for r in mine)


def test_live_reports_agree(spark, sf01):
    comparison = live.live_comparison(spark, sf01)
    prediction = live.live_prediction(spark, sf01)
    rollup = live.live_rollup(spark, sf01)
    assert comparison.count() == prediction.count() == rollup.count()
    cols = ["start", "pos_count", "pos_pred", "neg_count", "neg_pred"]
    a = comparison.select(*cols, F.round("neutral_pred", 9).alias("n"))
    b = prediction.select(*cols, F.round("neutral_pred", 9).alias("n"))
    assert a.exceptAll(b).count() == 0
    starts = [r["start"] for r in comparison.collect()]
    assert starts == sorted(starts, reverse=True)


def test_fit_metrics_match_predictions(spark, sf01):
    metrics = {r["band"]: r for r in models.count_model_fit_metrics(spark, sf01).collect()}
    preds = models.predict_history_counts(spark, sf01).where("pos_pred IS NOT NULL").collect()
    n = len(preds)
    for band in ("pos", "neg"):
        sse = sum((r[f"{band}_count"] - r[f"{band}_pred"]) ** 2 for r in preds)
        assert metrics[band]["windows"] == n
        assert metrics[band]["rmse"] == pytest.approx((sse / n) ** 0.5, rel=1e-9)


def test_holdout_splits_windows(spark, sf01):
    rows = {r["band"]: r for r in models.count_model_holdout(spark, sf01).collect()}
    assert set(rows) == {"pos", "neutral", "neg"}
    assert rows["pos"]["train_windows"] > 0 and rows["pos"]["test_windows"] > 0
    assert rows["neutral"]["rmse"] <= rows["neutral"]["baseline_rmse"] + 1e-9
