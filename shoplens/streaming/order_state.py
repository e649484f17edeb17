"""The raw tables as one stream of order events, and running totals per order.

Raw orders, lines and payments arrive as file streams, in any order and
however late.  Parsing and the catalogue lookup make them events of one shape,
and Spark's streaming aggregation keeps each order's totals in its state, so
whatever arrives for an order updates its one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.cleaning import parse_amount
from shoplens.operators.prepare import category_catalog_map, lines_with_category
from shoplens.sources.raw import RAW_SCHEMAS, read_raw

TEXT_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_timestamp", "order_estimated_delivery_date",
)
STREAMED_TABLES = ("shop_orders", "order_lines", "order_payments")


def stream_path(data_dir: str, name: str) -> str:
    """A glob for table ``name``: matches a single file or a landing folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one raw table in arrival order, with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))


def order_events(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = STREAMED_TABLES,
    max_files_per_trigger: int | None = None, times: Sequence[str] = TEXT_TIMES,
) -> DataFrame:
    """One stream of order events from the streamed raw tables.

    ``times`` are the order time texts carried along; the others are NULL,
    so views that need only the purchase time move less data into the state.
    """
    null_s = F.lit(None).cast("string")
    parts = []
    if "shop_orders" in tables:
        o = read_stream(spark, data_dir, "shop_orders", max_files_per_trigger)
        parts.append(o.select(
            F.lit("o").alias("kind"), "order_id", "customer_id", "order_status",
            *[F.col(c) if c in times else null_s.alias(c) for c in TEXT_TIMES],
            F.lit(None).cast("int").alias("item"), null_s.alias("category"),
            F.lit(None).cast("double").alias("amount"),
        ))
    if "order_lines" in tables:
        products = category_catalog_map(read_raw(spark, data_dir, "catalog_products"))
        lines = read_stream(spark, data_dir, "order_lines", max_files_per_trigger)
        joined = lines_with_category(lines, products)
        parts.append(joined.select(
            F.lit("l").alias("kind"), "order_id", null_s.alias("customer_id"), null_s.alias("order_status"),
            *[null_s.alias(c) for c in TEXT_TIMES],
            F.col("order_item_id").isNotNull().cast("int").alias("item"),
            F.col("mapped_category").alias("category"), F.lit(None).cast("double").alias("amount"),
        ))
    if "order_payments" in tables:
        p = read_stream(spark, data_dir, "order_payments", max_files_per_trigger)
        parts.append(p.select(
            F.lit("p").alias("kind"), "order_id", null_s.alias("customer_id"), null_s.alias("order_status"),
            *[null_s.alias(c) for c in TEXT_TIMES],
            F.lit(None).cast("int").alias("item"), null_s.alias("category"),
            parse_amount("payment_value").alias("amount"),
        ))
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part)
    return events


def order_totals(events: DataFrame) -> DataFrame:
    """Running per-order totals of the event stream, as a native streaming aggregate.

    Order copies are identical rows, so ``max`` of a field over the order's
    rows is that field.  The dominant label is the ``mode`` of the line
    labels, the smallest label winning a tie, exactly as in the batch build.
    """
    kind = F.col("kind")
    return events.groupBy("order_id").agg(
        F.count_if(kind == "o").alias("n_rows"),
        *[F.max(F.when(kind == "o", F.col(c))).alias(c) for c in ("customer_id", "order_status", *TEXT_TIMES)],
        F.count_if(kind == "l").alias("line_rows"),
        F.sum(F.when(kind == "l", F.col("item"))).alias("item_sum"),
        F.count_if(kind == "p").alias("pay_rows"),
        F.sum(F.when(kind == "p", F.col("amount"))).alias("pay_sum"),
        F.mode(F.when(kind == "l", F.col("category")), deterministic=True).alias("dominant_category"),
    )
