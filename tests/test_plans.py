"""Physical plan checks: the work stays on the JVM and scans read what they need."""

from __future__ import annotations

import pytest

from table_checks import data_dir
from shoplens.plans import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "build_fact_orders", "exploration_kpis", "abc_categories", "category_affinity_rules", "cohort_retention",
    "customer_rfm", "late_delivery_labels", "delay_features", "gmv_by_customer", "raw_quality_profile",
])
def test_no_row_at_a_time_python(spark, name):
    plan = plan_text(getattr(tables, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_parts_are_built_only_when_needed(spark):
    plan = plan_text(tables.monthly_orders(spark, data_dir("sf0.001")))
    assert "order_payments" in plan
    assert "order_lines" not in plan and "catalog_products" not in plan and "shop_customers" not in plan


def test_scans_prune_columns(spark):
    plan = tables.monthly_orders(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "seller_id" not in plan and "payment_type" not in plan and "customer_city" not in plan


def test_forecast_runs_without_python_workers(spark):
    plan = plan_text(tables.forecast_metrics(spark, data_dir("sf0.001")))
    assert "Pandas" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", [
    "exploration_kpis", "customer_rfm", "customer_gmv_histogram", "dataset_summary", "category_affinity_rules",
    "late_delivery_labels", "shift_dates_to_target", "monthly_category_demand", "raw_duplicate_rows",
])
def test_no_cartesian_products(spark, name):
    plan = plan_text(getattr(tables, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
