"""Daily refitting of the count models inside a running live comparison.

``DailyModels`` is a registry of models by UTC day: the models for day ``d``
are fitted on the history windows that start in the trailing ``days`` before
``d`` (never on ``d`` itself). The history is read once per day, into sums that
stay stored (see ``murmur.operators.moments``), so the next day's fit reads the
newest days only. Models and the trailing mean band counts, the day's baseline,
are stored too, and a restarted job goes on with them.

``RefittingComparison`` is a ``foreachBatch`` sink for the live window series
in complete mode. On each trigger it makes sure a model exists for every day
of the emitted windows, then joins each window with its day's parameters -- a
table of one row per day, small by construction -- and writes the comparison
report. Models therefore change at day boundaries while the stream keeps running.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS
from murmur.functions.timecols import utc_day
from murmur.operators.models import ELASTIC_NET, REG_PARAM
from murmur.operators.moments import SUMS, Moments, models_of, summed
from murmur.operators.windows import STATS
from murmur.session import exists
from murmur.streaming.sinks import RECENT, BatchFolders

TRAILING_DAYS = 7
# Posts reach the history late. The sums of a day are final once they were taken for a day this much later.
SETTLED_DAYS = 2
DAY = dt.timedelta(days=1)

PARAMETER_SCHEMA = "day date, " + ", ".join(
    f"{b}_intercept double, {b}_w_avg double, {b}_w_max double, {b}_w_min double, {b}_mean double" for b in BANDS
)


class DailyModels:
    """``read(first, end)`` returns the history windows that start in ``[first, end)``, as they are now."""

    def __init__(self, read: Callable[[dt.datetime, dt.datetime], DataFrame], path: str, days: int = TRAILING_DAYS):
        self.read = read
        self.path = path.rstrip("/")
        self.days = days
        self._fitted: dict[dt.date, tuple | None] | None = None

    def _stored(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        empty = spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path).select(empty.columns) if exists(spark, path) else empty

    def _store(self, spark: SparkSession, name: str, rows: list[tuple], schema: str) -> None:
        """Add rows of some days, in place of those that the days had."""
        days = spark.createDataFrame(rows, schema).coalesce(1).write.partitionBy("day").mode("overwrite")
        days.option("partitionOverwriteMode", "dynamic").parquet(f"{self.path}/{name}")

    def _sums(self, spark: SparkSession, days: list[dt.date]) -> dict[dt.date, Moments]:
        """The sums of every trailing day of ``days``; only days without final ones are read from the history."""
        schema, latest = f"day date, taken_for date, {SUMS}", max(days)
        needed = {day - step * DAY for day in days for step in range(1, self.days + 1)}
        final = F.date_diff("taken_for", "day") >= SETTLED_DAYS
        stored = self._stored(spark, "sums", schema).where(final & F.col("day").between(min(needed), latest))
        # One row per day, here and below.
        sums = {row.day: Moments.of(row) for row in stored.collect() if row.day in needed}
        missing = sorted(needed - sums.keys())
        if missing:
            first, end = (dt.datetime.combine(day, dt.time()) for day in (missing[0], missing[-1] + DAY))
            found = {row.day: Moments.of(row) for row in summed(self.read(first, end), utc_day(F.col("start")).alias("day")).collect()}
            new = {day: found.get(day, Moments()) for day in missing}
            rows = [(day, latest, m.windows, list(m.counts), m.n, list(m.sums), list(m.products)) for day, m in new.items()]
            self._store(spark, "sums", rows, schema)
            sums |= new
        return sums

    def parameters(self, spark: SparkSession, days: list[dt.date]) -> list[tuple]:
        """A row of ``PARAMETER_SCHEMA`` for each of the days that have a history to learn from."""
        if self._fitted is None:
            self._fitted = {row.day: tuple(row) for row in self._stored(spark, "parameters", PARAMETER_SCHEMA).collect()}
        new = [day for day in days if day not in self._fitted]
        if new:
            sums = self._sums(spark, new)
            for day in new:
                trailing = sum((sums[day - step * DAY] for step in range(1, self.days + 1)), Moments())
                self._fitted[day] = parameter_row(day, trailing) if trailing.n else None
            rows = [self._fitted[day] for day in new if self._fitted[day]]
            if rows:
                self._store(spark, "parameters", rows, PARAMETER_SCHEMA)
        return [self._fitted[day] for day in days if self._fitted[day]]


def parameter_row(day: dt.date, trailing: Moments) -> tuple:
    models, means = models_of(trailing, dict.fromkeys(BANDS, (REG_PARAM, ELASTIC_NET))), trailing.mean_counts()
    return (day, *(value for b in BANDS for value in (models.intercepts[b], *models.coefficients[b], means[b])))


class RefittingComparison:
    def __init__(self, registry: DailyModels, out: str):
        self.registry = registry
        self.out = BatchFolders(out, keep=RECENT)

    def __call__(self, windows: DataFrame, batch_id: int) -> None:
        spark = windows.sparkSession
        with_day = windows.withColumn("day", utc_day(F.col("start")))
        # One row per UTC day in the report.
        days = [r["day"] for r in with_day.select("day").distinct().collect()]
        params = spark.createDataFrame(self.registry.parameters(spark, sorted(days)), PARAMETER_SCHEMA)
        joined = with_day.join(F.broadcast(params), "day", "left")
        cols = ["start", *STATS]
        for b in BANDS:
            pred = (
                F.col(f"{b}_intercept")
                + F.col(f"{b}_w_avg") * F.col("avg_sentiment")
                + F.col(f"{b}_w_max") * F.col("max_sentiment")
                + F.col(f"{b}_w_min") * F.col("min_sentiment")
            )
            joined = (
                joined.withColumn(f"{b}_baseline", F.col(f"{b}_mean"))
                .withColumn(f"{b}_diff", F.col(f"{b}_count") - F.col(f"{b}_mean"))
                .withColumn(f"{b}_pred", pred)
            )
            cols += [f"{b}_count", f"{b}_baseline", f"{b}_diff", f"{b}_pred"]
        cols.append(F.col("day").alias("model_day"))
        self.out(joined.select(*cols), batch_id)
