"""Repurchase chances against a NumPy fit, and the laws of the simulation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from shoplens.operators import repurchase
from shoplens.plans import tables
from table_checks import data_dir


def test_chances_match_numpy_model(spark):
    valid = tables._valid(spark, data_dir("sf0.001"))
    rows = valid.where("customer_id IS NOT NULL").toPandas()
    now = rows["order_purchase_timestamp"].max()
    then = now - pd.Timedelta(days=90)

    def state(at):
        seen = rows[rows["order_purchase_timestamp"] <= at].groupby("customer_id")
        recency = (at - seen["order_purchase_timestamp"].max()) / pd.Timedelta(days=1)
        return pd.DataFrame({"f": seen["order_id"].nunique(), "m": seen["payment_value"].sum(), "r": recency})

    past, today = state(then), state(now)
    y = past.index.isin(rows.loc[rows["order_purchase_timestamp"] > then, "customer_id"]).astype(float)
    scale = lambda df: np.column_stack([(df - past.mean()) / past.std(ddof=0), np.ones(len(df))])
    x, theta = scale(past), np.zeros(4)
    penalty = np.diag([1.0, 1.0, 1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        theta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ theta)
    got = repurchase.customer_repurchase_chance(valid).toPandas().set_index("customer_id").loc[today.index]
    assert np.allclose(got[["frequency_orders", "monetary_value", "recency_days"]], today)
    assert np.abs(got["prob_repurchase"] - 1 / (1 + np.exp(-scale(today) @ theta))).max() < 1e-5
    with pytest.raises(ValueError):
        repurchase.customer_repurchase_chance(valid, days=10_000)
    with pytest.raises(ValueError):
        repurchase.customer_repurchase_chance(valid.where("false"))


def test_simulation_moves_only_what_it_should(spark):
    rows = {r["kpi"]: r for r in tables.simulation_impact(spark, data_dir("sf0.001")).collect()}
    assert len(rows) == 15
    for kpi in ("n_pedidos", "gmv_total_payment_value", "ticket_medio_payment_value", "crecimiento_mensual_medio_pedidos_pct",
                "n_categorias_dominantes", "share_gmv_top3_categorias"):
        assert rows[kpi]["change"] == pytest.approx(0, abs=1e-6)
    assert rows["on_time_rate_global"]["change"] <= 0
    cancelled, n = rows["tasa_cancelacion"], rows["n_pedidos"]["actual"]
    expected = cancelled["actual"] + 0.07 * (1 - cancelled["actual"])
    assert abs(cancelled["simulated"] - expected) < 4 * math.sqrt(0.07 * 0.93 / n)
