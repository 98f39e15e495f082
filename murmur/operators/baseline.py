"""Historical baselines of band counts and comparisons against them.

A baseline is a handful of numbers (a statistic per band), computed by one
distributed aggregation over the window series and then fixed: it enters the
live plans as literals, so comparing a window with history is a projection,
not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS

SUMMARY_ROWS = ("count", "mean", "stddev", "min", "max")


def summarize(windows: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each band count.

    One row per statistic (``summary``), one DOUBLE column per band count.
    """
    aggs = []
    for b in BANDS:
        c = F.col(f"{b}_count").cast("double")
        aggs += [
            F.count(c).cast("double").alias(f"count_{b}"),
            F.avg(c).alias(f"mean_{b}"),
            F.stddev_samp(c).alias(f"stddev_{b}"),
            F.min(c).alias(f"min_{b}"),
            F.max(c).alias(f"max_{b}"),
        ]
    one = windows.agg(*aggs)
    stack = ", ".join(
        f"'{s}', " + ", ".join(f"{s}_{b}" for b in BANDS) for s in SUMMARY_ROWS
    )
    cols = ", ".join(f"{b}_count" for b in BANDS)
    return one.selectExpr(f"stack({len(SUMMARY_ROWS)}, {stack}) AS (summary, {cols})")


def baseline_values(summary: DataFrame) -> dict[str, dict[str, float | None]]:
    """The summary as ``{statistic: {band: value}}`` on the driver (five rows)."""
    rows = summary.collect()
    if len(rows) > len(SUMMARY_ROWS):
        raise ValueError("a summary has one row per statistic")
    return {r["summary"]: {b: r[f"{b}_count"] for b in BANDS} for r in rows}


def with_baseline(windows: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Add ``<b>_baseline`` (the historical mean) and ``<b>_diff`` = count - mean."""
    out = windows
    for b in BANDS:
        mean = F.lit(means[b]).cast("double")
        out = out.withColumn(f"{b}_baseline", mean).withColumn(
            f"{b}_diff", F.col(f"{b}_count").cast("double") - mean
        )
    return out


def anomalies(windows: DataFrame, means: dict, stddevs: dict, k: float = 3.0) -> DataFrame:
    """Per (window, band) where ``|count - mean| > k * stddev``; null or zero stddev flags nothing."""
    parts = []
    for b in BANDS:
        mean, sd = means.get(b), stddevs.get(b)
        if mean is None or sd is None or sd == 0:
            continue
        count = F.col(f"{b}_count")
        parts.append(
            F.when(
                F.abs(count - F.lit(mean)) > F.lit(k * sd),
                F.struct(
                    F.lit(b).alias("band"),
                    count.alias("count"),
                    F.lit(float(mean)).alias("baseline"),
                    F.lit(float(sd)).alias("stddev"),
                    ((count - F.lit(mean)) / F.lit(sd)).alias("z"),
                ),
            )
        )
    if not parts:
        flagged = F.array().cast("array<struct<band:string,count:bigint,baseline:double,stddev:double,z:double>>")
    else:
        flagged = F.filter(F.array(*parts), lambda x: x.isNotNull())
    return windows.select("start", F.explode(flagged).alias("a")).select("start", "a.*")
