"""Forecasting the band counts of an hour from what is known when it begins.

The history gives the usual counts of each hour of the day. The live feed may be
busier or quieter than the history was: each band's usual count is scaled by how
many of its posts the feed brought in the hours before, against what is usual
for those hours. Only posts that had arrived by then count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS, band_counts
from murmur.functions.timecols import utc_hour, utc_hour_of_day

# Hours before the forecast one that tell the feed's level.
MEMORY_HOURS = 72
# Usual hours that count towards the level besides those seen, so that few posts move it little.
PRIOR_HOURS = 2


def hours_long(count: int) -> Column:
    return F.expr(f"INTERVAL {count} HOURS")


def usual_counts(posts: DataFrame, before: dt.datetime) -> dict[str, list[float]]:
    """Each band's mean count per UTC hour of day over the days of ``posts``, for posts earlier than ``before``."""
    past = posts.where(F.col("timestamp") < F.lit(before))
    days = past.agg(F.count_distinct(F.floor(F.unix_micros("timestamp") / 86_400_000_000))).first()[0]
    # At most 24 rows.
    rows = past.groupBy(utc_hour_of_day(F.col("timestamp")).alias("hour")).agg(*band_counts(F.col("sentiment"))).collect()
    found = {row.hour: row for row in rows}
    return {b: [found[h][f"{b}_count"] / days if h in found else 0.0 for h in range(24)] for b in BANDS}


def hourly_forecasts(
    history: DataFrame, records: DataFrame, first: dt.datetime, end: dt.datetime, memory_hours: int = MEMORY_HOURS
) -> DataFrame:
    """``start`` and for each band its ``count`` and ``forecast``, for every UTC hour of ``[first, end)``.

    ``history`` holds posts (``timestamp, sentiment``) and ``records`` decoded
    live records (``arrival`` too). A forecast depends on history before
    ``first`` and on records whose event and arrival lie before its hour. Without
    any history, the mean of the live hours so far is the forecast.
    """
    spark = history.sparkSession
    usual = usual_counts(history, first)
    live = (
        records.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour(F.col("timestamp")).alias("event"), utc_hour(F.col("arrival")).alias("arrived"))
        .agg(*band_counts(F.col("sentiment")))
    )
    hours = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(end - dt.timedelta(microseconds=1)), hours_long(1))).alias("start")
    )
    counts = [f"{b}_count" for b in BANDS]
    observed = live.groupBy(F.col("event").alias("start")).agg(*[F.sum(c).alias(c) for c in counts])
    # An hour's posts inform the hours after both their event and their arrival.
    informed = F.greatest("event", "arrived") + hours_long(1)
    last = F.col("event") + hours_long(memory_hours)
    known = (
        live.where(informed <= last)
        .select("arrived", *counts, F.explode(F.sequence(informed, last, hours_long(1))).alias("start"))
        .groupBy("start")
        .agg(F.min("arrived").alias("since"), *[F.sum(f"{b}_count").alias(f"{b}_known") for b in BANDS])
    )
    oldest = F.col("start") - hours_long(memory_hours)
    seen = F.sequence(F.greatest("since", oldest), F.col("start") - hours_long(1), hours_long(1))
    report = hours.join(observed, "start", "left").join(known, "start", "left")
    report = report.withColumn("seen", F.when(F.col("since").isNotNull(), seen)).fillna(0)

    def forecast(band: str) -> Column:
        table = F.lit(usual[band]).cast("array<double>")
        mean = sum(usual[band]) / 24
        expected = F.aggregate(
            F.coalesce("seen", F.array().cast("array<timestamp>")),
            F.lit(PRIOR_HOURS * mean),
            lambda total, hour: total + F.get(table, utc_hour_of_day(hour)),
        )
        known_posts = F.col(f"{band}_known")
        if mean == 0:
            return F.coalesce(known_posts / F.size("seen"), F.lit(0.0))
        return F.get(table, utc_hour_of_day(F.col("start"))) * (known_posts + PRIOR_HOURS * mean) / expected

    columns = [c for b in BANDS for c in (F.col(f"{b}_count"), forecast(b).cast("double").alias(f"{b}_forecast"))]
    return report.select("start", *columns)
