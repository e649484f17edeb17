"""Streaming jobs that keep the fact table and its views current.

Every job reads the raw tables of ``data_dir`` as file streams, keeps its
progress, its state and its table under ``run_dir`` (a folder in the session's
checkpoint location by default) and runs until the available input is consumed
(``availableNow``); started again with the same ``run_dir`` it resumes from the
saved progress.

Spark's streaming aggregation keeps running totals per order.  Each batch
upserts the orders it touched into a table with one row per order, from which
the views are computed with the operators of the batch tables: so a late line
or payment moves its order's share exactly, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.cleaning import month_start
from shoplens.operators.delay import delivered_orders
from shoplens.operators.exploration import gmv_by_category
from shoplens.operators.prepare import (
    CANCEL_STATUSES,
    FACT_COLUMNS,
    GEO_COLUMNS,
    typed_order_columns,
    valid_orders,
    with_delivery_metrics,
)
from shoplens.operators.segmentation import customer_rfm
from shoplens.session import run_folder
from shoplens.sources.raw import read_raw, write_table
from shoplens.streaming.current import CurrentTable
from shoplens.streaming.order_state import STREAMED_TABLES, order_events, order_totals, read_stream


def keep_current(stream: DataFrame, run_dir: str, key: str) -> DataFrame:
    """Consume the available input of an aggregated stream; returns the latest row of every ``key``."""
    table = CurrentTable(stream.sparkSession, f"{run_dir}/current", stream.schema, key)
    stream.writeStream.outputMode("update").foreachBatch(table.update).option(
        "checkpointLocation", f"{run_dir}/_progress"
    ).trigger(availableNow=True).start().awaitTermination()
    return table.read()


def order_rows(totals: DataFrame) -> DataFrame:
    """Typed fact rows (all copies of an order) from running totals, without the customers' geography."""
    known = totals.where(F.col("n_rows") > 0)
    copies = known.select("*", F.explode(F.array_repeat(F.lit(1), F.col("n_rows").cast("int"))).alias("_copy"))
    return copies.select(
        *typed_order_columns(),
        F.when(F.col("line_rows") > 0, F.coalesce(F.col("item_sum"), F.lit(0))).cast("long").alias("items"),
        F.when(F.col("pay_rows") > 0, F.coalesce(F.col("pay_sum"), F.lit(0.0))).alias("payment_value"),
        "dominant_category",
    )


def _current_orders(spark, data_dir, run_dir, tables, max_files_per_trigger) -> DataFrame:
    events = order_events(spark, data_dir, tables, max_files_per_trigger)
    return order_rows(keep_current(order_totals(events), run_dir, "order_id"))


def streaming_fact_orders(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the order fact current as orders, lines and payments stream in.

    The fact table is written to ``<run_dir>/fact_orders``, with the customers'
    geography as it stands then.
    """
    run_dir = run_dir or run_folder(spark, "streaming_fact_orders")
    orders = _current_orders(spark, data_dir, run_dir, STREAMED_TABLES, max_files_per_trigger)
    geo = read_raw(spark, data_dir, "shop_customers").select("customer_id", *GEO_COLUMNS)
    fact = with_delivery_metrics(orders.join(geo, "customer_id", "left")).select(*FACT_COLUMNS)
    write_table(fact, f"{run_dir}/fact_orders")
    return spark.read.parquet(f"{run_dir}/fact_orders")


def streaming_monthly_kpis(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly orders, revenue and cancellation share, exact under late rows."""
    run_dir = run_dir or run_folder(spark, "streaming_monthly_kpis")
    orders = _current_orders(spark, data_dir, run_dir, ("shop_orders", "order_payments"), max_files_per_trigger)
    cancelled = F.coalesce(F.col("order_status").isin(*CANCEL_STATUSES), F.lit(False)).cast("double")
    return valid_orders(orders).groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("payment_value").alias("gmv"),
        F.avg(cancelled).alias("cancel_share"),
    )


def streaming_category_gmv(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue and orders per dominant category; a late line can move an order's revenue."""
    run_dir = run_dir or run_folder(spark, "streaming_category_gmv")
    orders = _current_orders(spark, data_dir, run_dir, STREAMED_TABLES, max_files_per_trigger)
    return gmv_by_category(valid_orders(orders)).select("dominant_category", "gmv", "orders")


def streaming_customer_rfm(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer recency, frequency and money as data arrives.

    Recency is measured from the latest purchase of all valid orders, those
    without a customer included, plus one day.
    """
    run_dir = run_dir or run_folder(spark, "streaming_customer_rfm")
    orders = _current_orders(spark, data_dir, run_dir, ("shop_orders", "order_payments"), max_files_per_trigger)
    return customer_rfm(valid_orders(orders)).select(
        "customer_id", "frequency_orders", "monetary_value", "recency_days", "last_purchase"
    )


def streaming_late_rate(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Late-delivery rate per purchase month from the orders stream.

    Rows are independent, so the state is one pair of counts per month.
    """
    run_dir = run_dir or run_folder(spark, "streaming_late_rate")
    orders = read_stream(spark, data_dir, "shop_orders", max_files_per_trigger).select(*typed_order_columns())
    late = (F.col("order_delivered_timestamp") > F.col("order_estimated_delivery_date")).cast("long")
    counts = delivered_orders(orders).groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(late).alias("late_orders")
    )
    return keep_current(counts, run_dir, "month").select(
        "month", "orders", "late_orders", (F.col("late_orders") / F.col("orders")).alias("late_rate")
    )
