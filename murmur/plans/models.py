"""Jobs that fit, save, apply and evaluate the band-count models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS
from murmur.operators import models as M
from murmur.operators import windows as win
from murmur.operators.moments import Moments, models_of, summed
from murmur.plans.common import history_posts
from murmur.session import checkpoint_root, run_folder

HOLDOUT_SPLIT = "2025-03-17 00:00:00"
PENALTIES = (0.03, 0.1, 0.3, 1.0)
MIXES = (0.0, 0.5, 0.8, 1.0)


def history_windows(
    spark: SparkSession, root: str, duration: str = win.WINDOW, history_path: str | None = None
) -> DataFrame:
    return win.rollup(history_posts(spark, root, history_path), duration)


def fixed_windows(spark: SparkSession, root: str) -> DataFrame:
    """The history windows, written once, so that fitting and applying models scans the history once."""
    checkpoint_root(spark)
    return history_windows(spark, root).checkpoint()


def fit_and_save(windows: DataFrame, path: str, **params) -> M.CountModels:
    models = M.fit(windows, **params)
    models.save(windows.sparkSession, path)
    return models


def train_count_models(
    spark: SparkSession, root: str, model_path: str | None = None, history_path: str | None = None
) -> DataFrame:
    """Fit the three count regressions on the 30-second history windows and save them."""
    path = model_path or f"{run_folder(spark, 'train_count_models')}/models"
    models = fit_and_save(history_windows(spark, root, history_path=history_path), path)
    return models.to_frame(spark)


def fit_hourly_count_models(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the count regressions to convergence on one-hour history windows and save them."""
    path = model_path or f"{run_folder(spark, 'fit_hourly_count_models')}/models"
    models = fit_and_save(history_windows(spark, root, "1 hour"), path)
    return models.to_frame(spark)


def predict_history_counts(spark: SparkSession, root: str) -> DataFrame:
    """The fitted models applied to every history window, beside its observed counts."""
    windows = fixed_windows(spark, root)
    models = M.fit(windows)
    return models.predict(windows).select(
        "start", *[f"{b}_count" for b in BANDS], *[f"{b}_pred" for b in BANDS]
    )


def count_model_fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    """In-sample error and explained variance of each band's model."""
    windows = fixed_windows(spark, root)
    return M.fit_metrics(windows, M.fit(windows))


def count_model_holdout(spark: SparkSession, root: str, split: str = HOLDOUT_SPLIT) -> DataFrame:
    """Fit on windows before ``split``, evaluate on the rest against a training-mean baseline."""
    rolled = fixed_windows(spark, root)
    usable = rolled.where(
        F.col("min_sentiment").isNotNull() & F.col("avg_sentiment").isNotNull() & F.col("max_sentiment").isNotNull()
    ).withColumn("train", F.col("start") < F.to_timestamp(F.lit(split)))
    models = M.fit(usable.where("train"))
    means = usable.where("train").agg(*[F.avg(f"{b}_count").alias(b) for b in BANDS]).first()
    scored = models.predict(usable)
    aggs = []
    for b in BANDS:
        y, p = F.col(f"{b}_count").cast("double"), F.col(f"{b}_pred")
        test = ~F.col("train")
        base = F.lit(means[b]).cast("double")
        aggs += [
            F.count_if(F.col("train")).alias(f"train_{b}"),
            F.count_if(test).alias(f"test_{b}"),
            F.sqrt(F.avg(F.when(test, (y - p) * (y - p)))).alias(f"rmse_{b}"),
            F.avg(F.when(test, F.abs(y - p))).alias(f"mae_{b}"),
            F.sqrt(F.avg(F.when(test, (y - base) * (y - base)))).alias(f"base_{b}"),
        ]
    one = scored.agg(*aggs)
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(b).alias("band"),
                        F.col(f"train_{b}").alias("train_windows"),
                        F.col(f"test_{b}").alias("test_windows"),
                        F.col(f"rmse_{b}").alias("rmse"),
                        F.col(f"mae_{b}").alias("mae"),
                        F.col(f"base_{b}").alias("baseline_rmse"),
                    )
                    for b in BANDS
                ]
            )
        ).alias("m")
    ).select("m.*")


def tune_count_models(
    spark: SparkSession,
    root: str,
    penalties: Sequence[float] = PENALTIES,
    mixes: Sequence[float] = MIXES,
    split: str = HOLDOUT_SPLIT,
    model_path: str | None = None,
    history_path: str | None = None,
) -> DataFrame:
    """The error of every penalty of the count models on later history, and the best one per band.

    Each setting is fitted on the windows before ``split`` and measured on the
    rest. Both take only sums of the windows, so the history is read once for all
    settings. The best settings are then fitted on all windows and saved for the
    live jobs. Without windows on both sides of ``split`` there are no errors to
    compare, and the usual setting is taken if it is listed, else the first.
    """
    early = F.col("start") < F.to_timestamp(F.lit(split))
    # Two rows.
    parts = {row.early: Moments.of(row) for row in summed(history_windows(spark, root, history_path=history_path), early.alias("early")).collect()}
    train, later = parts.get(True, Moments()), parts.get(False, Moments())
    settings = [(float(reg), float(mix)) for reg in penalties for mix in mixes]
    usual = (M.REG_PARAM, M.ELASTIC_NET)
    rows, best = [], {}
    for band in BANDS:
        errors = {s: later.squared_error(band, *train.fitted(band, *s)) ** 0.5 if train.n and later.n else None for s in settings}
        fallback = usual if usual in errors else settings[0]
        best[band] = min(settings, key=errors.get) if train.n and later.n else fallback
        rows += [(band, *s, error, s == best[band]) for s, error in errors.items()]
    if train.n + later.n:
        path = model_path or f"{run_folder(spark, 'tune_count_models')}/models"
        models_of(train + later, best).save(spark, path)
    return spark.createDataFrame(rows, "band string, reg double, mix double, rmse double, chosen boolean")
