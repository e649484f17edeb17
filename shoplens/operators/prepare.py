"""From raw exports to the order-level fact table.

The fact has one row per raw order row (repeated raw rows stay repeated) and
adds, per order: the item-line count, the payment total, the dominant
catalogue category, the customer's geography and the delivery timings.

Plan shape: the line and payment aggregates are each computed with one
shuffle on ``order_id`` (with map-side partial aggregation), so they arrive
hash-partitioned on the join key and the two joins with the orders reuse that
partitioning.  The customer lookup is a left join on ``customer_id``; adaptive
execution turns it into a broadcast when the customer table is small and
splits a hot customer's partition when it is not.  Each part of the fact is
only joined when a caller asks for its columns, so a query that needs the
payment total alone never reads the lines, catalogue or customers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.cleaning import (
    catalog_category,
    days_between,
    norm_status,
    parse_amount,
    parse_timestamp,
)
from shoplens.sources.raw import RawTables

TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_timestamp",
    "order_estimated_delivery_date",
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *TIME_COLUMNS)
GEO_COLUMNS = ("customer_city", "customer_state", "customer_zip_code_prefix")
METRIC_COLUMNS = ("delivery_lead_time_days", "delay_vs_estimated_days", "on_time")
FACT_COLUMNS = (*ORDER_COLUMNS, "items", "payment_value", "dominant_category", *GEO_COLUMNS, *METRIC_COLUMNS)

# Status that clears a delivery time when the fact is built: compared after
# lower-casing only, without trimming, as the build has always done.
BUILD_CANCEL_STATUS = "canceled"
# Statuses that count as a cancellation in the analyses (after normalising).
CANCEL_STATUSES = ("canceled", "cancelled")


def typed_order_columns(cancel_status: str = BUILD_CANCEL_STATUS) -> list:
    """The seven order columns typed: time texts parsed, cancelled deliveries cleared."""
    return [
        F.col("order_id"),
        F.col("customer_id"),
        F.col("order_status"),
        parse_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"),
        parse_timestamp("order_approved_at").alias("order_approved_at"),
        F.when(F.lower("order_status") == F.lit(cancel_status), F.lit(None).cast("timestamp_ntz"))
        .otherwise(parse_timestamp("order_delivered_timestamp"))
        .alias("order_delivered_timestamp"),
        parse_timestamp("order_estimated_delivery_date").alias("order_estimated_delivery_date"),
    ]


def processed_orders(orders: DataFrame, cancel_status: str = BUILD_CANCEL_STATUS) -> DataFrame:
    """Typed orders: the four time columns parsed, cancelled deliveries cleared.

    Each time text that is an ISO date or date-time becomes a
    ``timestamp_ntz``; junk, day-first, impossible dates and NULL become NULL.
    Where the status lower-cased equals ``cancel_status`` exactly, the
    delivery time is NULL.  Keys and status are copied as stored.
    """
    return orders.select(*typed_order_columns(cancel_status))


def category_catalog_map(products: DataFrame) -> DataFrame:
    """Add ``mapped_category``: the product's catalogue label (see ``catalog_category``)."""
    return products.select(
        "product_id",
        "product_category_name",
        catalog_category(F.col("product_category_name")).alias("mapped_category"),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def order_item_counts(lines: DataFrame) -> DataFrame:
    """Item lines per order id of the line table (repeated rows count again)."""
    return lines.groupBy("order_id").agg(F.count("order_item_id").alias("items"))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order id: payment rows and the sum of the amounts that parse.

    Unparseable amounts are skipped; an order whose amounts all fail to parse
    totals 0 (it has payment rows), never NULL.
    """
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum(parse_amount("payment_value")), F.lit(0.0)).alias("payment_value"),
    )


def spread_null_key(key: str, spread_by: str) -> F.Column:
    """The join key with NULLs replaced by a value that matches nothing.

    A left join sends every NULL key to the same shuffle partition; giving
    each such row a distinct, never-matching key (a NUL character and the
    row's ``spread_by`` value) spreads them like any other row.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(spread_by).cast("string")))


def lines_with_category(lines: DataFrame, mapped_products: DataFrame) -> DataFrame:
    """Each line with its product's catalogue label (NULL for an unknown product)."""
    keyed = lines.select("order_id", "order_item_id", spread_null_key("product_id", "order_id").alias("_pk"))
    products = mapped_products.select(F.col("product_id").alias("_pk"), "mapped_category")
    return keyed.join(products, on="_pk", how="left").drop("_pk")


def order_dominant_category(lines: DataFrame, mapped_products: DataFrame) -> DataFrame:
    """Per order: the catalogue label with the most lines, ties to the smallest.

    Only lines whose product exists count.  ``category_lines`` is the number
    of lines of the winning label.  Two small aggregations: lines per
    (order, label), then the best label per order.
    """
    per_label = (
        lines_with_category(lines, mapped_products)
        .where(F.col("mapped_category").isNotNull())
        .groupBy("order_id", "mapped_category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_label.groupBy("order_id").agg(
        F.min_by("mapped_category", F.struct(-F.col("n"), F.col("mapped_category"))).alias("dominant_category"),
        F.max("n").alias("category_lines"),
    )
    return best


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add lead time and delay in fractional days, and the on-time flag.

    ``on_time`` is true when the delay is at most 0 and false when it is
    positive or unknown, so undelivered orders are not on time.
    """
    delay = days_between("order_estimated_delivery_date", "order_delivered_timestamp")
    return orders.withColumns({
        "delivery_lead_time_days": days_between("order_purchase_timestamp", "order_delivered_timestamp"),
        "delay_vs_estimated_days": delay,
        "on_time": F.coalesce(delay <= 0, F.lit(False)),
    })


def order_delivery_metrics(processed: DataFrame) -> DataFrame:
    return with_delivery_metrics(processed).select("order_id", *METRIC_COLUMNS)


def build_fact_orders(
    raw: RawTables, columns: Iterable[str] | None = None, processed: DataFrame | None = None
) -> DataFrame:
    """The order fact from the five raw tables.

    ``columns`` limits the output to the fact columns a caller needs; parts of
    the fact whose columns are not needed are not computed at all.
    ``processed`` replaces the raw orders by typed ones, such as simulated ones.
    """
    wanted = list(FACT_COLUMNS) if columns is None else [c for c in FACT_COLUMNS if c in set(columns)]
    need = set(wanted)
    fact = processed_orders(raw.orders) if processed is None else processed
    if need & {"items", "dominant_category"}:
        mapped = category_catalog_map(raw.products)
        per_order = lines_with_category(raw.lines, mapped).groupBy("order_id").agg(
            F.count("order_item_id").alias("items"),
            F.mode("mapped_category", deterministic=True).alias("dominant_category"),
        )
        fact = fact.join(per_order, on="order_id", how="left")
    if "payment_value" in need:
        pay = order_payment_totals(raw.payments).select("order_id", "payment_value")
        fact = fact.join(pay, on="order_id", how="left")
    if need & set(GEO_COLUMNS):
        geo = raw.customers.select(F.col("customer_id").alias("_ck"), *GEO_COLUMNS)
        fact = fact.withColumn("_ck", spread_null_key("customer_id", "order_id")).join(
            geo, on="_ck", how="left"
        ).drop("_ck")
    if need & set(METRIC_COLUMNS):
        fact = with_delivery_metrics(fact)
    return fact.select(*wanted)


def valid_orders(fact: DataFrame, require_payment: bool = True) -> DataFrame:
    """Analysable fact rows: a purchase time and (by default) a payment total.

    The status is normalised (lower-cased, Unicode white space stripped).
    """
    cond = F.col("order_purchase_timestamp").isNotNull()
    if require_payment:
        cond = cond & F.col("payment_value").isNotNull()
    out = fact.where(cond)
    if "order_status" in out.columns:
        out = out.withColumn("order_status", norm_status("order_status"))
    return out


def orders_quarantine(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order rows that cannot be analysed, with the raw purchase text and why.

    A row without a readable purchase time is ``no_purchase_time``; otherwise
    a row whose order has no payment is ``no_payment``.  Raw rows are judged
    as they are, copies included, so the text needs no second look-up.
    """
    paid = payments.select("order_id", F.lit(True).alias("_paid")).distinct()
    reason = F.when(parse_timestamp("order_purchase_timestamp").isNull(), F.lit("no_purchase_time")).when(
        F.col("_paid").isNull(), F.lit("no_payment")
    )
    return orders.join(paid, "order_id", "left").select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("raw_purchase_timestamp"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def dataset_summary(processed: DataFrame, fact: DataFrame, cancel_status: str = BUILD_CANCEL_STATUS) -> DataFrame:
    """One-row sanity summary of the built data.

    Orders, customers, revenue (sum of fact payment totals, NULLs skipped),
    cancel rate (status lower-cased equal to ``cancel_status``), the share of
    customers with two or more orders and the month range of purchases.
    """
    orders_agg = processed.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.avg(F.coalesce(F.lower("order_status") == F.lit(cancel_status), F.lit(False)).cast("double"))
        .alias("cancel_rate"),
        F.count_distinct(F.trunc(F.to_date("order_purchase_timestamp"), "month")).alias("months"),
        F.min(F.trunc(F.to_date("order_purchase_timestamp"), "month")).alias("first_month"),
        F.max(F.trunc(F.to_date("order_purchase_timestamp"), "month")).alias("last_month"),
    )
    per_customer = (
        processed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("n"))
        .select(F.avg((F.col("n") >= 2).cast("double")))
    )
    gmv = fact.select(F.sum("payment_value"))
    return orders_agg.select(
        "orders", "customers", gmv.scalar().alias("gmv"), "cancel_rate",
        per_customer.scalar().alias("repeat_share"), "months", "first_month", "last_month",
    )
