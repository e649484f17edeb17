"""Laws of the tables whose values are approximate or depend on a fitted model."""

from __future__ import annotations

import shutil
import tempfile

import numpy as np
import pytest

from table_checks import data_dir, duck_for
from shoplens.operators.sql import reference_sql
from shoplens.plans import tables
from shoplens.plans.refresh import Refresh, analytics_refresh
from shoplens.sources.raw import RAW_TABLES


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd"), duck_for(data_dir("odd"))


def _check_approx_quantiles(rows, values, ps):
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    assert [r["p"] for r in sorted(rows, key=lambda r: r["p"])] == sorted(ps)
    last = -np.inf
    for r in sorted(rows, key=lambda r: r["p"]):
        assert r["n"] == n
        assert r["value"] in set(values)
        rank = np.searchsorted(values, r["value"], side="right")
        assert abs(rank - r["p"] * n) <= 0.01 * n + 1
        assert r["value"] >= last
        last = r["value"]


def test_approx_lead_time_quantiles(spark, odd):
    folder, con = odd
    values = [v for (v,) in con.execute(reference_sql("build_fact_orders").replace(
        "SELECT * FROM fact", "SELECT delivery_lead_time_days FROM valid WHERE delivery_lead_time_days >= 0"
    )).fetchall()]
    _check_approx_quantiles(tables.approx_lead_time_quantiles(spark, folder).collect(), values,
                            [0.01, 0.25, 0.5, 0.75, 0.95, 0.99])


def test_backtest_tail_shape(spark):
    tail = tables.forecast_backtest_tail(spark, data_dir("sf0.01")).toPandas()
    per = tail.groupby("category")
    assert (per.size() == 9).all()
    assert (per["y_pred_ridge"].count() == 3).all()


def test_refresh_resumes_without_rewriting(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    first = {r["table_name"]: (r["status"], r["rows"]) for r in
             analytics_refresh(spark, data_dir("sf0.001"), out).collect()}
    assert len(first) >= 50 and all(s == "written" for s, _ in first.values())
    again = {r["table_name"]: (r["status"], r["rows"]) for r in
             analytics_refresh(spark, data_dir("sf0.001"), out).collect()}
    assert all(s == "kept" for s, _ in again.values())
    assert {k: v[1] for k, v in again.items()} == {k: v[1] for k, v in first.items()}


def test_refresh_rebuilds_after_a_new_export(spark, tmp_path):
    """A finished table is kept only while the raw files stay the same."""
    for name in RAW_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    run = lambda: Refresh(spark, str(tmp_path), f"{tmp_path}/out")
    table = spark.range(3)
    run().publish("numbers", lambda: table)
    run().publish("numbers", lambda: table.limit(1))
    assert run().done("numbers") and run().table("numbers").count() == 3
    shutil.copyfile(f"{data_dir('odd')}/order_lines.parquet", tmp_path / "order_lines.parquet")
    assert not run().done("numbers")
    run().publish("numbers", lambda: table.limit(1))
    assert run().table("numbers").count() == 1
