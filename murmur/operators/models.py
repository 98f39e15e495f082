"""Band-count regressions: fit on history windows, predict on any window series.

Each band count is regressed on the window's average, maximum and minimum
score with an elastic net (MLlib ``LinearRegression``: features and label
standardised, ``regParam`` and ``elasticNetParam`` as given). Fitting is an
MLlib job over the window series, whose size grows with the time span, not with
the number of posts. A fitted model is three intercepts and nine coefficients;
predictions are plain column arithmetic, so a window with a null statistic
gets a null prediction and is still reported.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.bands import BANDS
from murmur.session import exists

FEATURES = ("avg_sentiment", "max_sentiment", "min_sentiment")
REG_PARAM = 0.3
ELASTIC_NET = 0.8
# The iteration budget and tolerance that reach the exact minimiser.
MAX_ITER = 200
TOL = 1e-12


@dataclass
class CountModels:
    """Intercept and ``(avg, max, min)`` coefficients per band."""

    intercepts: dict[str, float]
    coefficients: dict[str, tuple[float, float, float]]
    pipeline: PipelineModel | None = field(default=None, repr=False, compare=False)

    def prediction(self, band: str) -> F.Column:
        """The band's predicted count; null for a model without values, which no history gave."""
        expr = F.lit(self.intercepts[band]).cast("double")
        for name, coef in zip(FEATURES, self.coefficients[band]):
            expr = expr + F.lit(coef).cast("double") * F.col(name)
        return expr

    def predict(self, windows: DataFrame) -> DataFrame:
        """Add ``<b>_pred`` for each band; null when any statistic is null."""
        out = windows
        for b in BANDS:
            out = out.withColumn(f"{b}_pred", self.prediction(b))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (b, float(self.intercepts[b]), *[float(c) for c in self.coefficients[b]]) for b in BANDS
        ]
        return spark.createDataFrame(
            rows, "band string, intercept double, coef_avg double, coef_max double, coef_min double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as an MLlib ``PipelineModel`` if MLlib fitted the models, else as a table of coefficients."""
        if self.pipeline is not None:
            self.pipeline.write().overwrite().save(path)
        else:
            self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountModels":
        """Models saved in either form."""
        if exists(spark, f"{path}/stages"):
            return cls.from_pipeline(PipelineModel.load(path))
        # One row per band.
        rows = {row.band: row for row in spark.read.parquet(path).collect()}
        return cls(
            {b: row.intercept for b, row in rows.items()},
            {b: (row.coef_avg, row.coef_max, row.coef_min) for b, row in rows.items()},
        )

    @classmethod
    def from_pipeline(cls, model: PipelineModel) -> "CountModels":
        intercepts, coefficients = {}, {}
        for stage in model.stages:
            if not hasattr(stage, "coefficients"):
                continue
            band = stage.getLabelCol().removesuffix("_count")
            intercepts[band] = float(stage.intercept)
            coefficients[band] = tuple(float(c) for c in stage.coefficients.toArray())
        return cls(intercepts, coefficients, model)


def training_rows(windows: DataFrame) -> DataFrame:
    """Windows usable for training: all three statistics non-null."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return windows.where(cond).select(
        *FEATURES, *[F.col(f"{b}_count").cast("double").alias(f"{b}_count") for b in BANDS]
    )


def fit(
    windows: DataFrame,
    max_iter: int = MAX_ITER,
    reg_param: float = REG_PARAM,
    elastic_net: float = ELASTIC_NET,
    tol: float = TOL,
) -> CountModels:
    """Fit one elastic-net regression per band count on the usable windows."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rows = assembler.transform(training_rows(windows)).persist(StorageLevel.MEMORY_AND_DISK)

    def fit_band(band: str):
        return LinearRegression(
            featuresCol="features",
            labelCol=f"{band}_count",
            predictionCol=f"{band}_pred",
            maxIter=max_iter,
            regParam=reg_param,
            elasticNetParam=elastic_net,
            tol=tol,
            standardization=True,
            fitIntercept=True,
        ).fit(rows)

    try:
        # The three fits are independent small jobs over the same cached rows.
        with ThreadPoolExecutor(max_workers=len(BANDS)) as pool:
            fitted = list(pool.map(fit_band, BANDS))
    finally:
        rows.unpersist()
    model = PipelineModel(stages=[assembler, *fitted])
    return CountModels.from_pipeline(model)


def fit_metrics(windows: DataFrame, models: CountModels) -> DataFrame:
    """Per band: windows, rmse, mae and r2 of the models on ``windows``."""
    scored = models.predict(training_rows(windows))
    aggs = []
    for b in BANDS:
        y, p = F.col(f"{b}_count"), F.col(f"{b}_pred")
        aggs += [
            F.count(y).alias(f"n_{b}"),
            F.sum((y - p) * (y - p)).alias(f"sse_{b}"),
            F.sum(F.abs(y - p)).alias(f"sae_{b}"),
            F.var_pop(y).alias(f"var_{b}"),
        ]
    one = scored.agg(*aggs)
    parts = []
    for b in BANDS:
        n, sse, sae, var = (F.col(f"{k}_{b}") for k in ("n", "sse", "sae", "var"))
        parts.append(
            F.struct(
                F.lit(b).alias("band"),
                n.alias("windows"),
                F.sqrt(sse / n).alias("rmse"),
                (sae / n).alias("mae"),
                F.when(var > 0, 1 - sse / (var * n)).alias("r2"),
            )
        )
    return one.select(F.explode(F.array(*parts)).alias("m")).select("m.*")
