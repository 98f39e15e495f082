"""Forecasts of live hours: their quality, and that they know nothing of the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS
from murmur.operators.forecast import hourly_forecasts
from murmur.plans import live
from murmur.plans.common import history_posts, messages
from murmur.sources.messages import decode

UTC = dt.timezone.utc


def test_forecasts_beat_the_usual_counts(spark, sf01):
    report = {r.start: r for r in live.forecast_live_hours(spark, sf01).collect()}
    assert sorted(report) == [dt.datetime(2025, 3, 24) + dt.timedelta(hours=h) for h in range(168)]
    usual = {}
    for row in live.live_vs_hour_of_day_baseline(spark, sf01).collect():
        usual[row.start.hour] = row
    errors, before = {}, {}
    for b in BANDS:
        counts = [r[f"{b}_count"] for r in report.values()]
        assert sum(counts) > 0 and all(r[f"{b}_forecast"] >= 0 for r in report.values())
        errors[b] = sum((r[f"{b}_forecast"] - r[f"{b}_count"]) ** 2 for r in report.values())
        before[b] = sum(((usual[s.hour][f"{b}_baseline"] or 0) - r[f"{b}_count"]) ** 2 for s, r in report.items())
    assert sum(errors.values()) < 0.5 * sum(before.values())
    assert all(errors[b] <= before[b] for b in BANDS)


@pytest.mark.parametrize("hour", [0, 30])
def test_later_records_change_no_forecast(spark, sf001, hour):
    start = live.LIVE_FROM + dt.timedelta(hours=hour)
    end = start + dt.timedelta(hours=1)
    history, records = history_posts(spark, sf001), decode(messages(spark, sf001))

    def forecast(history, records):
        rows = hourly_forecasts(history, records, live.LIVE_FROM, end).collect()
        return [tuple(r[f"{b}_forecast"] for b in BANDS) for r in rows if r.start.replace(tzinfo=UTC) == start]

    known = (F.col("timestamp") < F.lit(start)) & (F.col("arrival") < F.lit(start))
    without = forecast(history.where(F.col("timestamp") < F.lit(start)), records.where(known))
    more = records.unionByName(records.where(~known)).unionByName(records.where(known).withColumn("arrival", F.lit(start)))
    assert forecast(history, records) == without == forecast(history, more) and without[0][0] > 0


def test_without_history_or_live_posts(spark):
    posts = spark.createDataFrame([], "timestamp timestamp, text string, sentiment double")
    empty = spark.createDataFrame([], "partition int, offset long, arrival timestamp, timestamp timestamp, sentiment double")
    first = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = hourly_forecasts(posts, empty, first, first + dt.timedelta(hours=2)).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0.0) * 3] * 2
    at = first + dt.timedelta(minutes=5)
    records = spark.createDataFrame([(0, i, at, at, 0.5) for i in range(4)], empty.schema)
    rows = hourly_forecasts(posts, records, first, first + dt.timedelta(hours=3)).orderBy("start").collect()
    assert [(r.pos_count, r.pos_forecast) for r in rows] == [(4, 0.0), (0, 4.0), (0, 2.0)]
