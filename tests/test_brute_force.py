"""Forecast backtest and pooled delay metrics against plain pandas / NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from table_checks import data_dir
from shoplens.operators import delay
from shoplens.plans import tables


@pytest.fixture(scope="module")
def scored(spark):
    oof = tables.delay_oof_predictions(spark, data_dir("sf0.001"))
    rows = delay.scored_rows(oof)
    return rows, rows.toPandas()


def test_pooled_ranking_metrics_match_numpy(scored):
    df, pdf = scored
    y, p = pdf["late"].to_numpy(), pdf["prob_late"].to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    ranks = pd.Series(p).rank(method="average").to_numpy()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    per = pdf.groupby("prob_late")["late"].agg(["sum", "size"]).sort_index(ascending=False)
    ap = ((per["sum"] / pos) * (per["sum"].cumsum() / per["size"].cumsum())).sum()
    got = delay.ranking_metrics(df).collect()[0]
    assert got["roc_auc"] == pytest.approx(auc, abs=1e-12)
    assert got["avg_precision"] == pytest.approx(ap, abs=1e-12)


def test_threshold_grid_confusion_and_curves_match_numpy(scored):
    df, pdf = scored
    y, p = pdf["late"].to_numpy(), pdf["prob_late"].to_numpy()
    best = None
    for i in range(1, 20):
        t = i / 20
        pred = p >= t
        tp, fp, fn = int((pred & (y == 1)).sum()), int((pred & (y == 0)).sum()), int((~pred & (y == 1)).sum())
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        if best is None or f1 > best[1]:
            best = (t, f1)
    got = delay.best_threshold(df).collect()[0]
    assert got["threshold"] == pytest.approx(best[0]) and got["f1"] == pytest.approx(best[1])
    conf = {r["name"]: r for r in delay.confusion_matrix(df, got["threshold"]).collect()}
    pred = p >= 0.5
    assert (conf["default"]["tp"], conf["default"]["fp"]) == (int((pred & (y == 1)).sum()), int((pred & (y == 0)).sum()))
    roc = delay.roc_curve(df).orderBy("point").toPandas()
    assert len(roc) == len(np.unique(p)) + 1
    assert roc["fpr"].is_monotonic_increasing and roc["tpr"].is_monotonic_increasing
    assert roc["fpr"].iloc[-1] == pytest.approx(1.0) and roc["tpr"].iloc[-1] == pytest.approx(1.0)
    pr = delay.pr_curve(df).toPandas()
    assert len(pr) == len(np.unique(p)) + 1
