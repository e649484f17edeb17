"""Forecast, classifier metrics, time folds, logistic fit and k-means checks."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from table_checks import data_dir
from shoplens.operators import delay
from shoplens.plans import tables

SERIES = [10, 12, 14, 13, 15, 17, 16, 18, 20, 19, 21, 23, 22, 24, 26]


@pytest.fixture(scope="module")
def series(spark):
    rows = [("cat", datetime.date(2024 + i // 12, i % 12 + 1, 1), float(y)) for i, y in enumerate(SERIES)]
    return spark.createDataFrame(rows, "dominant_category string, month date, y double")


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([(0, 0.1, 1), (0, 0.4, 1), (1, 0.35, 1), (1, 0.8, 1)], "late int, prob_late double, fold int")


def test_ranking_metrics_fixture(scored):
    r = delay.ranking_metrics(scored).collect()[0]
    assert r["roc_auc"] == pytest.approx(0.75)
    assert r["avg_precision"] == pytest.approx(0.833333, abs=1e-6)


def test_confusion_and_best_threshold_fixture(scored):
    c = delay.confusion_at(scored, 0.5).collect()[0]
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (2, 0, 1, 1)
    grid = {round(r["threshold"], 2): r for r in delay.threshold_grid_scores(scored).collect()}
    assert grid[0.5]["f1"] == pytest.approx(0.666667, abs=1e-6)
    best = delay.best_threshold(scored).collect()[0]
    assert best["threshold"] == pytest.approx(0.15) and best["f1"] == pytest.approx(0.8)


def test_roc_and_pr_curves(scored):
    roc = delay.roc_curve(scored).orderBy("point").collect()
    assert [(r["fpr"], r["tpr"]) for r in roc] == [(0.0, 0.0), (0.0, 0.5), (0.5, 0.5), (0.5, 1.0), (1.0, 1.0)]
    pr = delay.pr_curve(scored).collect()
    assert len(pr) == 5 and any(r["threshold"] is None and r["precision"] == 1.0 and r["recall"] == 0.0 for r in pr)


def test_single_class_auc_is_null(spark):
    one = spark.createDataFrame([(0, 0.2, 1), (0, 0.3, 1)], "late int, prob_late double, fold int")
    assert delay.ranking_metrics(one).collect()[0]["roc_auc"] is None


def test_fold_assignment_fixture(spark):
    rows = [(f"o{i}", datetime.datetime(2024, 1, 1) + datetime.timedelta(days=i)) for i in range(10)]
    df = spark.createDataFrame(rows, "order_id string, order_purchase_timestamp timestamp_ntz")
    got = {r["order_id"]: r["fold"] for r in delay.assign_folds(df, 3).collect()}
    assert [got[f"o{i}"] for i in range(10)] == [-1, -1, -1, -1, 1, 1, 2, 2, 3, 3]


def test_logistic_settings_match_newton_solution(spark):
    """sum w*logloss + 1/2 |beta|^2 with balanced weights, solved by Newton in NumPy."""
    rng = np.random.default_rng(11)
    n = 400
    x = rng.normal(size=(n, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=n) > 1.2).astype(float)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    df = spark.createDataFrame(
        [(Vectors.dense(list(map(float, xi))), float(yi), float(wi)) for xi, yi, wi in zip(x, y, w)],
        ["features", "label", "w"],
    )
    model = LogisticRegression(weightCol="w", regParam=1.0 / n, elasticNetParam=0.0, standardization=False,
                               fitIntercept=True, maxIter=delay.MAX_ITER, tol=1e-10).fit(df)
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(4)
    penalty = np.diag([1.0, 1.0, 1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = xa.T @ (w * (p - y)) + penalty @ theta
        hess = xa.T @ (xa * (w * p * (1 - p))[:, None]) + penalty
        theta -= np.linalg.solve(hess, grad)
    assert list(model.coefficients) == pytest.approx(list(theta[:3]), abs=1e-5)
    assert model.intercept == pytest.approx(theta[3], abs=1e-5)


def test_segments_obey_kmeans_laws_on_real_data(spark):
    folder = data_dir("sf0.001")
    scaled = tables.rfm_scaled(spark, folder).toPandas()
    seg = tables.customer_segments(spark, folder).toPandas()
    df = scaled.merge(seg[["customer_id", "cluster"]], on="customer_id")
    assert len(df) == len(scaled) == len(seg)
    cols = ["recency_scaled", "frequency_scaled", "monetary_scaled"]
    means = df.groupby("cluster")[cols].mean()
    d = ((df[cols].to_numpy()[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(-1)
    nearest = means.index.to_numpy()[d.argmin(1)]
    assert (nearest == df["cluster"].to_numpy()).mean() > 0.99
    order = df.groupby("cluster")[["monetary_value", "frequency_orders", "recency_days"]].mean()
    assert list(order.index) == sorted(order.index) and order["monetary_value"].is_monotonic_increasing
