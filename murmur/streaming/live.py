"""Live window series over a message stream, with predictions and baselines.

``live_windows`` is the streaming form of the historical rollup; the report
builders below add model predictions, baseline comparisons and anomaly flags
as projections of fixed values, which keeps every live plan a single
streaming aggregation followed by projections. Sorting comes last and only in
complete mode, the one mode where Spark can sort a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from murmur.functions.bands import BANDS
from murmur.operators import windows as win
from murmur.operators.baseline import with_baseline
from murmur.operators.models import CountModels
from murmur.sources.messages import decoded_posts

PREDICTION_COLUMNS = (
    "start",
    "avg_sentiment",
    "max_sentiment",
    "min_sentiment",
    *[c for b in BANDS for c in (f"{b}_count", f"{b}_pred")],
)
COMPARISON_COLUMNS = (
    "start",
    *win.STATS,
    *[c for b in BANDS for c in (f"{b}_count", f"{b}_baseline", f"{b}_diff", f"{b}_pred")],
)
BASELINE_COLUMNS = (
    "start",
    *[f"{b}_count" for b in BANDS],
    *[f"{b}_baseline" for b in BANDS],
    *[f"{b}_diff" for b in BANDS],
)


def live_windows(
    records: DataFrame, duration: str = win.WINDOW, delay: str = win.WATERMARK
) -> DataFrame:
    """Window series of the posts decoded from ``records``, with an event-time watermark.

    The watermark bounds state in append and update modes; in complete mode it
    drops nothing, so late posts revise old windows.
    """
    posts = decoded_posts(records).withWatermark("timestamp", delay)
    return win.rollup(posts, duration)


def monitor(
    records: DataFrame,
    models: CountModels | None = None,
    means: dict | None = None,
    duration: str = win.WINDOW,
    delay: str = win.WATERMARK,
    sort: bool = True,
) -> DataFrame:
    """The live report: window series, plus predictions and/or baseline comparison.

    * no models, no baseline: the rollup;
    * models only: the prediction report;
    * baseline only: counts beside the historical means and their differences;
    * both: the full comparison report.
    """
    out = live_windows(records, duration, delay)
    if models is not None:
        out = models.predict(out)
    if means is not None:
        out = with_baseline(out, means)
    if models is not None and means is not None:
        out = out.select(*COMPARISON_COLUMNS)
    elif models is not None:
        out = out.select(*PREDICTION_COLUMNS)
    elif means is not None:
        out = out.select(*BASELINE_COLUMNS)
    else:
        out = out.select(*win.ROLLUP_COLUMNS)
    return win.newest_first(out) if sort else out
