"""Streaming jobs resume from saved progress and end equal to the batch tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_dir
from shoplens.plans import tables
from shoplens.streaming import current, jobs

STREAMED = ("shop_orders", "order_lines", "order_payments")
STATIC = ("catalog_products", "shop_customers")


def _land(spark, src: str, dst: str, parts: range, chunks: int = 3) -> None:
    """Write chunk ``i`` of each streamed table as its own file; late rows sit in the last chunk."""
    for name in STREAMED:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        rows = df.collect()
        size = -(-len(rows) // chunks)
        for i in parts:
            part = spark.createDataFrame(rows[i * size:(i + 1) * size], df.schema)
            part.coalesce(1).write.mode("overwrite").parquet(f"{dst}/_stage/{name}/{i}")
            (file,) = [f for f in os.listdir(f"{dst}/_stage/{name}/{i}") if f.endswith(".parquet")]
            os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
            os.replace(f"{dst}/_stage/{name}/{i}/{file}", f"{dst}/{name}.parquet/part-{i:03d}.parquet")
    for name in STATIC:
        if not os.path.exists(f"{dst}/{name}.parquet"):
            spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.parquet(f"{dst}/{name}.parquet")


@pytest.mark.parametrize("job, batch", [
    ("streaming_fact_orders", "build_fact_orders"),
    ("streaming_category_gmv", "gmv_by_category"),
    ("streaming_customer_rfm", "customer_rfm"),
])
def test_resume_after_stop_equals_batch(spark, monkeypatch, job, batch):
    monkeypatch.setattr(current, "MERGE_EVERY", 2)
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    _land(spark, src, landing, range(0, 1))
    first = getattr(jobs, job)(spark, landing, run_dir=run_dir, max_files_per_trigger=1)
    assert first.count() > 0
    _land(spark, src, landing, range(1, 3))
    final = getattr(jobs, job)(spark, landing, run_dir=run_dir, max_files_per_trigger=1)
    want = getattr(tables, batch)(spark, src)
    assert_same_rows(final, [tuple(r) for r in want.select(*final.columns).collect()])


@pytest.mark.parametrize("job", ["streaming_monthly_kpis", "streaming_late_rate"])
def test_resume_after_stop_equals_reference_sql(spark, job):
    from table_checks import duck_for
    from shoplens.operators.sql import reference_sql

    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="stream-run-")
    _land(spark, src, landing, range(0, 2))
    getattr(jobs, job)(spark, landing, run_dir=run_dir, max_files_per_trigger=1).count()
    _land(spark, src, landing, range(2, 3))
    final = getattr(jobs, job)(spark, landing, run_dir=run_dir, max_files_per_trigger=1)
    assert_same_rows(final, duck_for(src).execute(reference_sql(job)).fetchall())


def test_recency_counts_a_latest_order_without_customer(spark):
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(spark, src, landing, range(0, 1), chunks=1)
    orders = spark.read.parquet(f"{landing}/shop_orders.parquet")
    # A made-up order, later than all others, that names no customer.
    late = orders.limit(1).select(*[
        F.lit({"order_id": "late", "order_status": "created", "order_purchase_timestamp": "2026-03-01 00:00:00"}.get(c)).cast("string").alias(c)
        for c in orders.columns
    ])
    payments = spark.read.parquet(f"{landing}/order_payments.parquet")
    paid = payments.limit(1).withColumns({"order_id": F.lit("late"), "payment_value": F.lit("5.00")})
    late.write.mode("append").parquet(f"{landing}/shop_orders.parquet")
    paid.write.mode("append").parquet(f"{landing}/order_payments.parquet")
    got = jobs.streaming_customer_rfm(spark, landing)
    want = tables.customer_rfm(spark, landing)
    assert want.agg(F.min("recency_days")).first()[0] > 30
    assert_same_rows(got, [tuple(r) for r in want.select(*got.columns).collect()])


def test_latest_rows_survive_merges_and_repeated_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(current, "MERGE_EVERY", 3)
    schema = "k string, v long"
    table = current.CurrentTable(spark, str(tmp_path), spark.createDataFrame([], schema).schema, "k")
    assert table.read().count() == 0
    want = {}
    for number in range(11):
        rows = {f"k{(number * i) % 7}": 100 * number + i for i in range(number % 4)}  # every fourth batch is empty
        for _ in range(1 + number % 2):  # every other batch is repeated, as after a failure
            table.update(spark.createDataFrame(list(rows.items()), schema), number)
        want |= rows
        assert dict(map(tuple, table.read().collect())) == want
    assert len(os.listdir(tmp_path)) == 3 and len([f for f in os.listdir(tmp_path / "updates") if f.startswith("slot")]) == 3
