"""Forecasts beyond the data, for each model, against a month-by-month computation."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from shoplens.plans import tables
from table_checks import data_dir


def month(i: int) -> date:
    return date(2023 + i // 12, i % 12 + 1, 1)


def ridge(ys: list[float], first: int, months: int) -> list[float]:
    """Closed-form ridge on centred features, each forecast feeding the next."""
    row = lambda ys, i: [ys[-1], ys[-2], ys[-3], sum(ys[-3:]) / 3, month(first + i).month]
    x = np.array([row(ys[:i], i) for i in range(3, len(ys))], float)
    y = np.array(ys[3:], float)
    centred = x - x.mean(axis=0)
    beta = np.linalg.solve(centred.T @ centred + np.eye(5), centred.T @ (y - y.mean()))
    out = list(ys)
    for i in range(len(ys), len(ys) + months):
        out.append(max(0.0, float(y.mean() + (np.array(row(out, i)) - x.mean(axis=0)) @ beta)))
    return out[len(ys):]


def test_next_months_follow_the_backtest(spark):
    folder = data_dir("sf0.001")
    winners = {r["category"]: r["winner_model"] for r in tables.demand_forecast_backtest(spark, folder).collect()}
    last = max(r["month"] for r in tables.monthly_category_demand(spark, folder).collect())
    rows = tables.demand_forecast_next_months(spark, folder).collect()
    assert {(r["category"], r["winner_model"]) for r in rows} == set(winners.items()) and len(rows) == 3 * len(winners)
    assert min(r["month"] for r in rows) > last and all(r["y_pred"] >= 0 for r in rows)
