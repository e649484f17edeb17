"""Out-of-fold late-delivery probabilities against a brute-force NumPy model.

The NumPy side redoes each fold's preprocessing on its training rows
(median imputation, population standardisation, most-frequent imputation,
one-hot of training levels) and solves the balanced-weight, L2-penalised
logistic regression by Newton's method.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from shoplens.operators import delay
from shoplens.plans import tables


def _design(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    cols = []
    for c in delay.NUMERIC_FEATURES:
        x_train = train[c].astype(float)
        if x_train.notna().sum() == 0:
            continue
        med = float(np.median(x_train.dropna()))
        filled = x_train.fillna(med)
        mean, std = filled.mean(), filled.std(ddof=0)
        cols.append(((rows[c].astype(float).fillna(med)) - mean) / (std if std else 1.0))
    for c in delay.CATEGORICAL_FEATURES:
        counts = train[c].dropna().value_counts()
        if counts.empty:
            continue
        mode = sorted(counts[counts == counts.max()].index)[0]
        levels = sorted(train[c].fillna(mode).unique())
        value = rows[c].fillna(mode)
        cols += [(value == level).astype(float) for level in levels]
    return np.column_stack([np.asarray(c, dtype=float) for c in cols] + [np.ones(len(rows))])


def _newton(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    theta = np.zeros(x.shape[1])
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ theta))
        grad = x.T @ (w * (p - y)) + penalty @ theta
        hess = x.T @ (x * (w * p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_oof_probabilities_match_numpy_model(spark):
    fact = tables._delay_fact(spark, data_dir("sf0.001"))
    folded = delay.assign_folds(delay.labelled_features(fact)).toPandas().sort_values("position")
    oof = delay.delay_oof_predictions(fact).toPandas()
    n = len(folded)
    t = n // 4
    assert (oof["fold"] == -1).sum() == n - 3 * t
    assert (oof.loc[oof["fold"] == -1, "prob_late"] == 0.0).all()
    got = oof[oof["fold"] >= 1].groupby(["order_id", "fold"])["prob_late"].agg(["min", "max"])
    assert (got["max"] - got["min"]).max() < 1e-12  # copies of an order score the same
    for k in (1, 2, 3):
        start = n - (4 - k) * t
        train = folded[folded["position"] < start]
        test = folded[folded["fold"] == k]
        y = train["late"].to_numpy(float)
        w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
        theta = _newton(_design(train, train), y, w)
        prob = 1 / (1 + np.exp(-_design(train, test) @ theta))
        want = pd.Series(prob, index=test["order_id"].to_numpy()).groupby(level=0).first()
        have = got.xs(k, level="fold")["min"]
        assert set(have.index) == set(want.index)
        assert np.abs(have.loc[want.index].to_numpy() - want.to_numpy()).max() < 1e-5


def test_single_class_training_fails(spark):
    rows = [(f"o{i}", "delivered", f"2024-01-{i + 1:02d} 10:00:00", "2024-03-01 00:00:00",
             "2024-02-01 00:00:00") for i in range(12)]
    # Made-up orders, all delivered early, so every training set holds one class.
    fact = spark.createDataFrame(rows, "order_id string, order_status string, order_purchase_timestamp string, "
                                       "order_estimated_delivery_date string, order_delivered_timestamp string")
    fact = fact.select(
        "order_id", "order_status",
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in (
            "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_timestamp")],
        F.lit(None).cast("timestamp_ntz").alias("order_approved_at"), F.lit(1).cast("long").alias("items"),
        F.lit(10.0).alias("payment_value"), F.lit("x").alias("dominant_category"),
        F.lit("AA").alias("customer_state"),
    )
    with pytest.raises(ValueError, match="single class"):
        delay.delay_oof_predictions(fact)


def test_open_orders_match_numpy_model(spark):
    """Trained on all delivered orders; the threshold is the best of the time folds."""
    fact = tables._delay_fact(spark, data_dir("sf0.001"))
    train = delay.delay_features(fact).toPandas()
    status = F.regexp_replace(F.lower("order_status"), "[^a-z]", "")
    rows = fact.where(
        status.isin("created", "approved", "invoiced", "processing", "shipped") & F.col("order_delivered_timestamp").isNull()
        & F.col("order_purchase_timestamp").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", *delay.purchase_features()).toPandas().drop_duplicates("order_id").set_index("order_id")
    y = train["late"].to_numpy(float)
    theta = _newton(_design(train, train), y, np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum()))))
    want = pd.Series(1 / (1 + np.exp(-_design(train, rows) @ theta)), index=rows.index)
    got = delay.open_orders_late_risk(fact).toPandas().set_index("order_id")
    assert len(want) > 5 and sorted(got.index) == sorted(want.index)
    assert np.abs(got["prob_late"] - want.loc[got.index]).max() < 1e-5
    best = delay.best_threshold(delay.scored_rows(delay.delay_oof_predictions(fact))).first()["threshold"]
    assert (got["at_risk"] == (got["prob_late"] >= best)).all()


def test_model_and_baseline_side_by_side(spark):
    """Made-up scores; the third fold has no late order."""
    rng = np.random.default_rng(6)
    folds = {k: [(int(rng.random() < p), round(rng.random(), 1)) for _ in range(80)] for k, p in ((1, 0.3), (2, 0.6), (3, 0.0))}
    rows = [(k, late, score) for k, part in folds.items() for late, score in part] + [(-1, 1, 0.0)]
    oof = spark.createDataFrame(rows, "fold int, late int, prob_late double")
    got = {r["model"]: r.asDict() for r in delay.delay_model_vs_baseline(oof).collect()}

    def metrics(part, constant):
        y = np.array([late for late, _ in part])
        s = np.array([0.0 if constant else score for _, score in part])
        pred, out = s >= 0.5, {}
        wins = [(a > b) + (a == b) / 2 for a in s[y == 1] for b in s[y == 0]]
        out["roc_auc"] = np.mean(wins) if wins else np.nan
        out["avg_precision"] = sum(
            (y[s == t].sum() / y.sum()) * y[s >= t].mean() for t in np.unique(s)) if y.any() else 0.0
        tp = (pred & (y == 1)).sum()
        out["precision"] = tp / pred.sum() if pred.any() else 0.0
        out["recall"] = tp / y.sum() if y.any() else 0.0
        both = out["precision"] + out["recall"]
        out["f1"] = 2 * out["precision"] * out["recall"] / both if both else 0.0
        out["accuracy"] = (pred == (y == 1)).mean()
        return out

    for name, constant in (("logistic", False), ("never_late", True)):
        each = [metrics(part, constant) for part in folds.values()]
        for metric in each[0]:
            assert abs(got[name][metric] - np.nanmean([m[metric] for m in each])) < 1e-9, (name, metric)
