"""Exploration of the valid fact: monthly series, revenue by category and
customer, distributions, quantiles and the fifteen headline KPIs.

Group-bys drop NULL keys explicitly (Spark would otherwise keep a NULL
group).  Windows without a partition key only ever run over per-month or
per-category rows, whose count is bounded by the calendar and the catalogue,
never over orders or customers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.cleaning import month_start
from shoplens.functions.stats import equal_width_histogram, exact_percentiles, top_k_sum
from shoplens.operators.prepare import CANCEL_STATUSES
from shoplens.session import checkpoint_root

QUANTILE_PS = (0.01, 0.25, 0.5, 0.75, 0.95, 0.99)
CUSTOMER_GMV_PS = (0.01, 0.25, 0.5, 0.75, 0.99)
HISTOGRAM_BINS = 30
ORDER_COUNT_CAP = 6
TOP_CUSTOMER_FRACTION = 0.2
APPROX_RSD = 0.01
APPROX_ACCURACY = 10_000


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start("order_purchase_timestamp"))


def monthly_orders(valid: DataFrame) -> DataFrame:
    """Distinct orders per purchase month (months with valid rows only)."""
    return with_month(valid).groupBy("month").agg(F.count_distinct("order_id").alias("orders"))


def monthly_orders_trend(valid: DataFrame, window: int = 3) -> DataFrame:
    """Monthly orders with a trailing mean over this and up to two earlier observed months."""
    w = Window.orderBy("month").rowsBetween(-(window - 1), Window.currentRow)
    return monthly_orders(valid).withColumn("trend_3m", F.avg("orders").over(w))


def monthly_orders_growth(valid: DataFrame) -> DataFrame:
    """Percent change of monthly orders against the previous observed month."""
    return _with_growth(monthly_orders(valid))


def _with_growth(monthly: DataFrame) -> DataFrame:
    prev = F.lag("orders").over(Window.orderBy("month"))
    return monthly.withColumn("growth_pct", (F.try_divide(F.col("orders"), prev) - 1) * 100)


def monthly_on_time_rate(valid: DataFrame) -> DataFrame:
    """Per purchase month: rows and the share of them delivered on time."""
    return with_month(valid).groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("on_time").cast("double")).alias("on_time_rate")
    )


def gmv_by_category(valid: DataFrame) -> DataFrame:
    """Revenue (sum of payment totals over rows) and distinct orders per category."""
    return (
        valid.where(F.col("dominant_category").isNotNull())
        .groupBy("dominant_category")
        .agg(F.sum("payment_value").alias("gmv"), F.count_distinct("order_id").alias("orders"))
    )


def gmv_by_customer(valid: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer (NULL customers left out)."""
    return (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("payment_value").alias("gmv"), F.count_distinct("order_id").alias("orders"))
    )


def customer_order_counts(valid: DataFrame) -> DataFrame:
    return (
        valid.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("n_orders"))
    )


def _ranked_categories(valid: DataFrame) -> DataFrame:
    per_cat = gmv_by_category(valid).select("dominant_category", "gmv")
    order = Window.orderBy(F.col("gmv").desc(), F.col("dominant_category").asc())
    return per_cat.withColumn("rank", F.row_number().over(order).cast("int"))


def top_categories_by_gmv(valid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories with the highest revenue, ranked from 1."""
    return _ranked_categories(valid).where(F.col("rank") <= n).select("rank", "dominant_category", "gmv")


def category_pareto(valid: DataFrame, n: int = 10) -> DataFrame:
    """Share and cumulative share of revenue for the ``n`` largest categories.

    Shares are taken over the total of all categories, NULL when it is 0.
    """
    ranked = _ranked_categories(valid)
    running = F.sum("gmv").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("gmv").over(Window.partitionBy(F.lit(1)))
    shaped = ranked.withColumns({"_run": running, "_total": total})
    return shaped.where(F.col("rank") <= n).select(
        "rank", "dominant_category", "gmv",
        F.when(F.col("_total") != 0, F.col("gmv") / F.col("_total")).alias("gmv_share"),
        F.when(F.col("_total") != 0, F.col("_run") / F.col("_total")).alias("cum_share"),
    )


def lead_time_values(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("delivery_lead_time_days") >= 0).select(
        F.col("delivery_lead_time_days").alias("value")
    )


def lead_time_histogram(valid: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of non-negative delivery lead times."""
    return equal_width_histogram(lead_time_values(valid), "value", bins)


def delay_histogram(valid: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of signed delay against the promised date."""
    return equal_width_histogram(valid, "delay_vs_estimated_days", bins)


def customer_order_count_histogram(valid: DataFrame, cap: int = ORDER_COUNT_CAP) -> DataFrame:
    """Customers with 1, 2, ..., ``cap``-or-more distinct orders (zero-filled)."""
    counts = (
        customer_order_counts(valid)
        .select(F.least(F.col("n_orders"), F.lit(cap)).cast("int").alias("n_orders"))
        .groupBy("n_orders")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    grid = valid.sparkSession.range(1, cap + 1).select(F.col("id").cast("int").alias("n_orders"))
    return grid.join(counts, "n_orders", "left").select(
        "n_orders", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")
    )


def customer_gmv_histogram(valid: DataFrame, cap_p: float = 0.99, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of revenue per customer, capped (not dropped) at its ``cap_p`` percentile."""
    per_customer = gmv_by_customer(valid).select("gmv")
    cap = exact_percentiles(per_customer, "gmv", [cap_p]).select(F.max("value")).scalar()
    capped = per_customer.select(F.least(F.col("gmv"), cap).alias("gmv"))
    return equal_width_histogram(capped, "gmv", bins)


def customer_concentration(valid: DataFrame, fraction: float = TOP_CUSTOMER_FRACTION) -> DataFrame:
    """Revenue share of the top ``ceil(fraction * customers)`` customers."""
    return _concentration(gmv_by_customer(valid).select("gmv"), fraction)


def _concentration(per_customer: DataFrame, fraction: float = TOP_CUSTOMER_FRACTION) -> DataFrame:
    # Exact decimal arithmetic: ceil(0.2 * 35) is 7, not 8.
    top = top_k_sum(per_customer, "gmv", F.ceil(F.col("n") * F.lit(Decimal(str(fraction)))))
    return top.select(
        F.col("n").cast("long").alias("customers"),
        F.col("k").cast("long").alias("top_customers"),
        F.col("top_sum").alias("top_gmv"),
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total_gmv"),
        F.when(F.col("total") > 0, F.col("top_sum") / F.col("total")).alias("top_gmv_share"),
    )


def lead_time_quantiles(valid: DataFrame, ps=QUANTILE_PS) -> DataFrame:
    """Exact linearly interpolated percentiles of non-negative lead times."""
    return exact_percentiles(lead_time_values(valid), "value", ps).select("p", "value", "n")


def approx_quantiles(values: DataFrame, value: str, ps, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy) and the exact count."""
    agg = values.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, list(ps), accuracy).alias("_q"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") > 0)
    return agg.select(
        F.posexplode("_q").alias("_i", "value"), "n"
    ).select(F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"), "value", "n")


def approx_lead_time_quantiles(valid: DataFrame, ps=QUANTILE_PS) -> DataFrame:
    return approx_quantiles(lead_time_values(valid), "value", ps)


def approx_customer_gmv_quantiles(valid: DataFrame, ps=CUSTOMER_GMV_PS) -> DataFrame:
    return approx_quantiles(gmv_by_customer(valid).select("gmv"), "gmv", ps)


def approx_monthly_orders(valid: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct orders per month (HyperLogLog++, mergeable, no shuffle of ids)."""
    return with_month(valid).groupBy("month").agg(F.approx_count_distinct("order_id", rsd).alias("approx_orders"))


def approx_customer_count(valid: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct buyers per month."""
    return with_month(valid).groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def category_month_scorecard(valid: DataFrame) -> DataFrame:
    """Per month and category: orders, revenue, on-time rate, late share, mean lead time."""
    lead = F.col("delivery_lead_time_days")
    delay = F.col("delay_vs_estimated_days")
    return (
        with_month(valid).where(F.col("dominant_category").isNotNull())
        .groupBy("month", "dominant_category")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum("payment_value").alias("gmv"),
            F.avg(F.col("on_time").cast("double")).alias("on_time_rate"),
            F.avg(F.when(delay.isNotNull(), (delay > 0).cast("double"))).alias("late_share"),
            F.avg(F.when(lead >= 0, lead)).alias("mean_lead_time_days"),
        )
    )


KPI_NAMES = (
    "n_pedidos",
    "n_clientes",
    "gmv_total_payment_value",
    "ticket_medio_payment_value",
    "tasa_cancelacion",
    "share_clientes_recompra",
    "on_time_rate_global",
    "lead_time_medio_dias",
    "lead_time_p95_dias",
    "delay_medio_vs_estimado_dias",
    "share_pedidos_retrasados_vs_estimado",
    "share_gmv_top20_clientes",
    "crecimiento_mensual_medio_pedidos_pct",
    "n_categorias_dominantes",
    "share_gmv_top3_categorias",
)


def exploration_kpis(valid: DataFrame) -> DataFrame:
    """The fifteen headline KPIs as ``(kpi, valor)`` rows in a fixed order.

    Each KPI grain (rows, customers, orders, categories) is one aggregate, so
    ids are dealt out once per grain; the one-row results are combined and
    unpivoted.  The projected valid rows and the customers' totals are
    checkpointed, because the percentile and top-share steps run their own
    small jobs over them.
    """
    checkpoint_root(valid.sparkSession)
    valid = valid.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "payment_value",
        "dominant_category", "on_time", "delivery_lead_time_days", "delay_vs_estimated_days",
    ).checkpoint(eager=True)
    lead = F.col("delivery_lead_time_days")
    delay = F.col("delay_vs_estimated_days")
    rows = valid.agg(
        F.sum("payment_value").alias("gmv_total_payment_value"),
        F.avg(F.coalesce(F.col("order_status").isin(*CANCEL_STATUSES), F.lit(False)).cast("double"))
        .alias("tasa_cancelacion"),
        F.avg(F.col("on_time").cast("double")).alias("on_time_rate_global"),
        F.avg(F.when(lead >= 0, lead)).alias("lead_time_medio_dias"),
        F.avg(delay).alias("delay_medio_vs_estimado_dias"),
        F.avg(F.when(delay.isNotNull(), (delay > 0).cast("double"))).alias("share_pedidos_retrasados_vs_estimado"),
    )
    per_customer = gmv_by_customer(valid).select("gmv", "orders").checkpoint(eager=True)
    customers = per_customer.select(F.struct(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("orders") >= 2).cast("double")).alias("repeat")
    )).scalar()
    top20 = _concentration(per_customer.select("gmv")).select("top_gmv_share")
    p95 = exact_percentiles(lead_time_values(valid), "value", [0.95]).select(F.max("value"))
    # An order belongs to one month, but copies may differ: it counts in each of theirs.
    months = with_month(valid).groupBy("order_id").agg(F.collect_set("month").alias("_months")).select(
        "order_id", F.posexplode("_months").alias("_i", "month")
    ).groupBy("month").agg(
        F.count("order_id").alias("orders"), F.count(F.when(F.col("_i") == 0, F.col("order_id"))).alias("_first")
    )
    growth = F.col("growth_pct")
    orders = _with_growth(months).select(F.struct(
        F.coalesce(F.sum("_first"), F.lit(0)).alias("n"),
        F.avg(F.when(~F.isnan(growth) & (F.abs(growth) != float("inf")), growth)).alias("growth"),
    )).scalar()
    cats = _ranked_categories(valid).select(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("rank") <= 3, F.col("gmv"))).alias("top3"),
        F.sum("gmv").alias("all"),
    )).scalar()
    # The other grains are one row each: scalar subqueries on the row-level aggregate.
    one = rows.select(
        "*",
        orders.getField("n").cast("double").alias("n_pedidos"),
        orders.getField("growth").alias("crecimiento_mensual_medio_pedidos_pct"),
        customers.getField("n").cast("double").alias("n_clientes"),
        customers.getField("repeat").alias("share_clientes_recompra"),
        p95.scalar().alias("lead_time_p95_dias"),
        top20.scalar().alias("share_gmv_top20_clientes"),
        cats.getField("n").cast("double").alias("n_categorias_dominantes"),
        F.when(cats.getField("all") > 0, cats.getField("top3") / cats.getField("all")).alias("share_gmv_top3_categorias"),
    ).withColumn("ticket_medio_payment_value", F.try_divide(F.col("gmv_total_payment_value"), F.col("n_pedidos")))
    stacked = one.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(k).alias("kpi"), F.col(k).cast("double").alias("valor"))
            for i, k in enumerate(KPI_NAMES)
        ])).alias("_k")
    )
    return stacked.select("_k.i", "_k.kpi", "_k.valor").orderBy("i").drop("i")
