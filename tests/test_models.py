import numpy as np
import pytest
from pyspark.sql import functions as F

from murmur.operators import models as M
from murmur.operators import windows as win
from murmur.plans import live
from murmur.plans import models as jobs
from murmur.sources.history import posts


def elastic_net(X, y, reg=0.3, l1=0.8, iters=20000, tol=1e-14):
    """Coordinate descent on the standardised problem, mapped back to the original scale."""
    mx, sx = X.mean(0), X.std(0)
    my, sy = y.mean(), y.std()
    if sy == 0:
        return my, np.zeros(X.shape[1])
    keep = sx > 0
    Z = np.zeros_like(X)
    Z[:, keep] = (X[:, keep] - mx[keep]) / sx[keep]
    u = (y - my) / sy
    n, p = Z.shape
    lam = reg / sy
    b = np.zeros(p)
    for _ in range(iters):
        change = 0.0
        for j in range(p):
            if not keep[j]:
                continue
            r = u - Z @ b + Z[:, j] * b[j]
            rho = Z[:, j] @ r / n
            zz = Z[:, j] @ Z[:, j] / n
            new = np.sign(rho) * max(abs(rho) - lam * l1, 0.0) / (zz + lam * (1 - l1))
            change = max(change, abs(new - b[j]))
            b[j] = new
        if change < tol:
            break
    w = np.zeros(p)
    w[keep] = b[keep] * sy / sx[keep]
    return my - w @ mx, w


@pytest.fixture(scope="module")
def hourly(spark, sf01):
    return win.rollup(posts(spark.read.parquet(f"{sf01}/post_lines.parquet")), "1 hour").cache()


def test_fit_matches_independent_solve(spark, hourly):
    models = M.fit(hourly)
    rows = M.training_rows(hourly).collect()
    X = np.array([[r[f] for f in M.FEATURES] for r in rows])
    for band in ("pos", "neutral", "neg"):
        y = np.array([r[f"{band}_count"] for r in rows], dtype=float)
        intercept, w = elastic_net(X, y)
        assert models.intercepts[band] == pytest.approx(intercept, abs=1e-4)
        assert models.coefficients[band] == pytest.approx(tuple(w), abs=1e-4)


def test_constant_label_and_single_row(spark):
    rows = [(0.1 * i, 0.2 * i, -0.1 * i, 3, 2, i) for i in range(1, 6)]
    df = spark.createDataFrame(
        rows, "avg_sentiment double, max_sentiment double, min_sentiment double, pos_count long, neutral_count long, neg_count long"
    )
    models = M.fit(df)
    assert models.coefficients["pos"] == (0.0, 0.0, 0.0) and models.intercepts["pos"] == pytest.approx(3.0)
    single = M.fit(df.limit(1))
    assert single.intercepts["neg"] == pytest.approx(1.0) and single.coefficients["neg"] == (0.0, 0.0, 0.0)


def test_null_statistics_predict_null(spark, hourly):
    models = M.fit(hourly)
    df = spark.createDataFrame(
        [(None, None, None, 0, 0, 0), (0.2, 0.5, -0.1, 1, 0, 0)],
        "avg_sentiment double, max_sentiment double, min_sentiment double, pos_count long, neutral_count long, neg_count long",
    )
    out = models.predict(df).collect()
    assert out[0]["pos_pred"] is None and out[1]["pos_pred"] is not None


def test_save_and_load(spark, hourly, scratch_dir):
    models = M.fit(hourly)
    for form in (models, M.CountModels(models.intercepts, models.coefficients)):
        form.save(spark, f"{scratch_dir}/m")
        loaded = M.CountModels.load(spark, f"{scratch_dir}/m")
        assert loaded.intercepts == models.intercepts and loaded.coefficients == models.coefficients


def test_empty_training_set_fails(spark, hourly):
    with pytest.raises(Exception):
        M.fit(hourly.where(F.lit(False)))


def test_holdout_errors_match_independent_solve(spark, sf001):
    windows = jobs.history_windows(spark, sf001).toPandas().dropna(subset=list(M.FEATURES))
    train = (windows["start"] < jobs.HOLDOUT_SPLIT).to_numpy()
    X = windows[list(M.FEATURES)].to_numpy(float)
    rows = jobs.count_model_holdout(spark, sf001).collect()
    assert {row.band for row in rows} == {"pos", "neutral", "neg"}
    for row in rows:
        y = windows[f"{row.band}_count"].to_numpy(float)
        intercept, w = elastic_net(X[train], y[train])
        miss = y[~train] - X[~train] @ w - intercept
        assert (row.train_windows, row.test_windows) == (train.sum(), (~train).sum())
        assert row.rmse == pytest.approx(np.sqrt((miss**2).mean()), abs=1e-4)
        assert row.mae == pytest.approx(np.abs(miss).mean(), abs=1e-4)
        assert row.baseline_rmse == pytest.approx(np.sqrt(((y[~train] - y[train].mean()) ** 2).mean()), abs=1e-9)


def test_comparison_shows_the_same_differences_as_the_baseline_report(spark, sf001):
    columns = ["start", "pos_diff", "neutral_diff", "neg_diff"]
    report = live.live_vs_baseline(spark, sf001).select(columns)
    full = live.live_comparison(spark, sf001).select(columns)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, report.collect()))


def test_every_setting_matches_an_independent_solve(spark, sf001, scratch_dir):
    windows = jobs.history_windows(spark, sf001).toPandas().dropna(subset=list(M.FEATURES))
    train = (windows["start"] < jobs.HOLDOUT_SPLIT).to_numpy()
    X = windows[list(M.FEATURES)].to_numpy(float)
    rows = jobs.tune_count_models(spark, sf001, model_path=f"{scratch_dir}/tuned").collect()
    assert len({(r.band, r.reg, r.mix) for r in rows}) == len(rows) == 48
    saved = M.CountModels.load(spark, f"{scratch_dir}/tuned")
    for band in ("pos", "neutral", "neg"):
        y = windows[f"{band}_count"].to_numpy(float)
        own = [r for r in rows if r.band == band]
        for row in own:
            intercept, w = elastic_net(X[train], y[train], row.reg, row.mix)
            assert row.rmse == pytest.approx(np.sqrt(((y[~train] - X[~train] @ w - intercept) ** 2).mean()), rel=1e-7)
        (chosen,) = [r for r in own if r.chosen]
        assert chosen.rmse == min(r.rmse for r in own)
        intercept, w = elastic_net(X, y, chosen.reg, chosen.mix)
        assert (saved.intercepts[band], *saved.coefficients[band]) == pytest.approx((intercept, *w), abs=1e-7)


def test_tuning_without_later_history(spark, sf001):
    rows = jobs.tune_count_models(spark, sf001, split="2030-01-01 00:00:00").collect()
    assert {(r.reg, r.mix) for r in rows if r.chosen} == {(0.3, 0.8)} and all(r.rmse is None for r in rows)
