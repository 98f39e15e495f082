"""Dividing series of scores into periods of steady mean.

The best division has the least sum of squared distances from the periods' means
plus a cost per period, which keeps chance variation from opening new ones.
Posts are first summed per hour, so the search sees one row per hour of a series
however many posts there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.timecols import utc_hour


def steady_periods(posts: DataFrame, series: str, penalty: float = 1.0) -> DataFrame:
    """Per value of the column ``series`` its periods: ``start, last_hour, posts, avg_sentiment, change``.

    ``posts`` has ``timestamp`` and ``sentiment``; rows without either are left
    out. A period costs ``penalty`` times the variance of the series' scores times
    the logarithm of their number. Periods begin and end at full UTC hours.
    ``change`` is the difference from the mean of the period before. Of equally
    good divisions one with the fewest periods is taken.
    """
    score = F.col("sentiment")
    hours = (
        posts.where(F.col("timestamp").isNotNull() & score.isNotNull())
        .groupBy(series, utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count("*").alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))
    )

    # Defined here so that it travels to the executors whole, without this package.
    def starts(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
        """Positions at which the periods of the best division begin."""
        n, total, squares = (np.append(0.0, np.cumsum(v)) for v in (n, total, squares))
        size = n[-1]
        variance = max(squares[-1] / size - (total[-1] / size) ** 2, 0.0)
        # The second part outweighs rounding errors, so that equal sums go to fewer periods.
        cost = penalty * variance * np.log(size) + 1e-12 * size
        best, previous = np.zeros(len(n)), np.zeros(len(n), int)
        open_starts = np.array([0])
        for end in range(1, len(n)):
            spread = squares[end] - squares[open_starts] - (total[end] - total[open_starts]) ** 2 / (n[end] - n[open_starts])
            sums = best[open_starts] + spread
            choice = int(np.argmin(sums))
            best[end], previous[end] = sums[choice] + cost, open_starts[choice]
            # A start that is worse by more than a new period costs can't become the best again.
            open_starts = np.append(open_starts[sums <= best[end] + 1e-12 * size], end)
        found, at = [], len(n) - 1
        while at:
            at = previous[at]
            found.append(int(at))
        return found[::-1]

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("hour", ignore_index=True)
        begins = starts(*(rows[name].to_numpy(float) for name in ("n", "total", "squares")))
        opened = np.zeros(len(rows), int)
        opened[begins] = 1
        return rows.assign(period=np.cumsum(opened))[[series, "hour", "period", "n", "total"]]

    kind = hours.schema[series].dataType.simpleString()
    divided = hours.groupBy(series).applyInPandas(
        divide, f"`{series}` {kind}, hour timestamp, period int, n bigint, total double"
    )
    periods = divided.groupBy(series, "period").agg(
        F.min("hour").alias("start"),
        F.max("hour").alias("last_hour"),
        F.sum("n").alias("posts"),
        (F.sum("total") / F.sum("n")).alias("avg_sentiment"),
    )
    before = F.lag("avg_sentiment").over(Window.partitionBy(series).orderBy("period"))
    return periods.withColumn("change", F.col("avg_sentiment") - before).drop("period")
