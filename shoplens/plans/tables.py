"""One function per published table: ``f(spark, data_dir) -> DataFrame``.

Each reads the raw exports of ``data_dir`` (Parquet files named after the
tables), builds only the parts of the order fact it needs and applies the
operators.  Nothing is collected or written here; the refresh job in
``shoplens.plans.refresh`` writes the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import baskets, delay
from shoplens.operators import exploration as ex
from shoplens.operators import mining, perturb, prepare, quality, repurchase
from shoplens.operators import forecast as fc
from shoplens.operators import segmentation as seg
from shoplens.session import scratch_folder
from shoplens.sources.raw import read_raw_tables, write_table

BASE = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")


def _raw(spark: SparkSession, data_dir: str):
    return read_raw_tables(spark, data_dir)


def _valid(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Valid fact rows with the base columns, payment total and ``extra``."""
    fact = prepare.build_fact_orders(_raw(spark, data_dir), columns=(*BASE, "payment_value", *extra))
    return prepare.valid_orders(fact)


# Fact build -----------------------------------------------------------------

def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order fact: per raw order row, items, payment total, dominant category, geography, timings."""
    return prepare.build_fact_orders(_raw(spark, data_dir))


def processed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders: time texts parsed to timestamps, delivery cleared for cancelled orders."""
    return prepare.processed_orders(_raw(spark, data_dir).orders)


def category_catalog_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue with each product's raw category mapped to one of the shop's ten labels."""
    return prepare.category_catalog_map(_raw(spark, data_dir).products)


def order_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item lines per order id of the line table."""
    return prepare.order_item_counts(_raw(spark, data_dir).lines)


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows and the total of the parseable amounts per order id."""
    return prepare.order_payment_totals(_raw(spark, data_dir).payments)


def order_dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's catalogue label with the most lines, and that line count."""
    raw = _raw(spark, data_dir)
    return prepare.order_dominant_category(raw.lines, prepare.category_catalog_map(raw.products))


def order_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead time, delay against the promise and on-time flag per order row."""
    return prepare.order_delivery_metrics(prepare.processed_orders(_raw(spark, data_dir).orders))


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that cannot be analysed (no purchase time or no payment), with the reason."""
    raw = _raw(spark, data_dir)
    return prepare.orders_quarantine(raw.orders, raw.payments)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row check of a build: orders, customers, revenue, cancel rate, repeat share, month range."""
    raw = _raw(spark, data_dir)
    processed = prepare.processed_orders(raw.orders)
    fact = prepare.build_fact_orders(raw, columns=("order_id", "payment_value"))
    return prepare.dataset_summary(processed, fact)


# Exploration ------------------------------------------------------------------

def monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid orders per purchase month."""
    return ex.monthly_orders(_valid(spark, data_dir))


def monthly_orders_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly orders with a trailing three-month mean."""
    return ex.monthly_orders_trend(_valid(spark, data_dir))


def monthly_orders_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month percent change of orders."""
    return ex.monthly_orders_growth(_valid(spark, data_dir))


def monthly_on_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows delivered on time per purchase month."""
    return ex.monthly_on_time_rate(_valid(spark, data_dir, "on_time"))


def gmv_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per dominant category."""
    return ex.gmv_by_category(_valid(spark, data_dir, "dominant_category"))


def gmv_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and distinct orders per customer."""
    return ex.gmv_by_customer(_valid(spark, data_dir))


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid orders per customer."""
    return ex.customer_order_counts(_valid(spark, data_dir))


def top_categories_by_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the highest revenue, ranked."""
    return ex.top_categories_by_gmv(_valid(spark, data_dir, "dominant_category"))


def category_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share and cumulative share of the ten largest categories."""
    return ex.category_pareto(_valid(spark, data_dir, "dominant_category"))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of non-negative delivery lead times."""
    return ex.lead_time_histogram(_valid(spark, data_dir, "delivery_lead_time_days"))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of signed delay against the promised date."""
    return ex.delay_histogram(_valid(spark, data_dir, "delay_vs_estimated_days"))


def customer_order_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with 1 .. 6-or-more orders."""
    return ex.customer_order_count_histogram(_valid(spark, data_dir))


def customer_gmv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin histogram of revenue per customer, capped at its 99th percentile."""
    return ex.customer_gmv_histogram(_valid(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the top 20% of customers."""
    return ex.customer_concentration(_valid(spark, data_dir))


def lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lead-time percentiles for service-level reporting."""
    return ex.lead_time_quantiles(_valid(spark, data_dir, "delivery_lead_time_days"))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead-time percentiles from a mergeable sketch, for very large inputs."""
    return ex.approx_lead_time_quantiles(_valid(spark, data_dir, "delivery_lead_time_days"))


def approx_customer_gmv_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of revenue per customer from a mergeable sketch."""
    return ex.approx_customer_gmv_quantiles(_valid(spark, data_dir))


def approx_monthly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct orders per month."""
    return ex.approx_monthly_orders(_valid(spark, data_dir))


def approx_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per month."""
    return ex.approx_customer_count(_valid(spark, data_dir))


def category_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and category: orders, revenue, on-time rate, late share, mean lead time."""
    return ex.category_month_scorecard(
        _valid(spark, data_dir, "dominant_category", "on_time", "delivery_lead_time_days", "delay_vs_estimated_days")
    )


def exploration_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen headline KPIs as (kpi, valor) rows in a fixed order."""
    return ex.exploration_kpis(
        _valid(spark, data_dir, "dominant_category", "on_time", "delivery_lead_time_days", "delay_vs_estimated_days")
    )


# Mining -----------------------------------------------------------------------

def abc_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """ABC classes of categories by cumulative revenue share."""
    return mining.abc_categories(_valid(spark, data_dir, "dominant_category"))


def category_affinity_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rules between categories bought by the same customer, best 30 by lift."""
    return mining.category_affinity_rules(_valid(spark, data_dir, "dominant_category"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each first-purchase cohort active in each of the next twelve months."""
    return mining.cohort_retention(_valid(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort x period retention matrix with empty cells left NULL."""
    return mining.cohort_retention_matrix(mining.cohort_retention(_valid(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five others most often bought in the same order."""
    return baskets.products_bought_together(_raw(spark, data_dir).lines)


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer, five products that buyers of their products took along."""
    raw = _raw(spark, data_dir)
    return baskets.customer_recommendations(baskets.products_bought_together(raw.lines), raw.orders, raw.lines)


def customer_repurchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance of buying again within 90 days."""
    return repurchase.customer_repurchase_chance(_valid(spark, data_dir))


def category_purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which category customers buy next, how likely and after how many days."""
    return baskets.category_purchase_sequences(_valid(spark, data_dir, "dominant_category"))


# Segmentation -------------------------------------------------------------------

def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and money per customer from a snapshot a day after the last purchase."""
    return seg.customer_rfm(_valid(spark, data_dir))


def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM with money clipped to its 1st-99th percentiles and robust scaling of all three."""
    return seg.rfm_scaled(seg.customer_rfm(_valid(spark, data_dir)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means segments (k=4, best of ten starts) on scaled RFM."""
    return seg.customer_segments(seg.rfm_scaled(seg.customer_rfm(_valid(spark, data_dir))))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment."""
    return seg.cluster_sizes(customer_segments(spark, data_dir))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean recency, frequency and clipped money per segment."""
    return seg.cluster_profile(customer_segments(spark, data_dir))


def cluster_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's share of clipped customer revenue, largest first."""
    return seg.cluster_revenue_share(customer_segments(spark, data_dir))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue mix of categories within each segment."""
    valid = _valid(spark, data_dir, "dominant_category")
    segments = seg.customer_segments(seg.rfm_scaled(seg.customer_rfm(valid)))
    return seg.segment_category_mix(valid, segments)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One CRM row per customer: cohort, purchase span, RFM, favourite category, geography."""
    raw = _raw(spark, data_dir)
    fact = prepare.build_fact_orders(raw, columns=(*BASE, "payment_value", "dominant_category"))
    return seg.customer_profile(prepare.valid_orders(fact), raw.customers)


# Demand forecast -------------------------------------------------------------------

def _demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = prepare.build_fact_orders(
        _raw(spark, data_dir), columns=("order_id", "order_purchase_timestamp", "dominant_category")
    )
    return fc.monthly_category_demand(fact)


def monthly_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled monthly order counts of the six largest categories."""
    return _demand_series(spark, data_dir)


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags, trailing mean and calendar month of each demand series."""
    return fc.forecast_features(_demand_series(spark, data_dir))


def forecast_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of the four forecast models."""
    return fc.forecast_predictions(_demand_series(spark, data_dir))


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and WAPE of each model per category on the holdout."""
    return fc.forecast_metrics(_demand_series(spark, data_dir))


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning forecast model per category with its errors."""
    return fc.demand_forecast_backtest(_demand_series(spark, data_dir))


def demand_forecast_next_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coming three months of each top category by its winning model."""
    return fc.demand_forecast_next_months(_demand_series(spark, data_dir))


def forecast_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of each category's winning model, as one table."""
    return fc.forecast_model_params(_demand_series(spark, data_dir))


def forecast_backtest_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last nine actual months per series beside the ridge test predictions."""
    return fc.forecast_backtest_tail(_demand_series(spark, data_dir))


# Late-delivery risk -------------------------------------------------------------------

DELAY_FACT = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_timestamp", "order_estimated_delivery_date", "items", "payment_value", "dominant_category",
    "customer_state",
)


def _delay_fact(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return prepare.build_fact_orders(_raw(spark, data_dir), columns=(*DELAY_FACT, *extra))


def late_delivery_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late flag of each delivered order and the overall late rate."""
    return delay.late_delivery_labels(prepare.processed_orders(_raw(spark, data_dir).orders))


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase-time features of delivered orders with the late label."""
    return delay.delay_features(_delay_fact(spark, data_dir))


def delay_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window time fold of each labelled row."""
    return delay.delay_cv_folds(prepare.processed_orders(_raw(spark, data_dir).orders))


def delay_oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold late probabilities of the per-fold logistic model."""
    return delay.delay_oof_predictions(_delay_fact(spark, data_dir))


def open_orders_late_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late probability of every order still under way, and whether it is at risk."""
    return delay.open_orders_late_risk(_delay_fact(spark, data_dir))


def delay_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs of the late-delivery model differ between delivered and open orders."""
    fact = _delay_fact(spark, data_dir)
    return delay.delay_feature_drift(delay.delay_features(fact), delay.open_orders(fact))


def delay_model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold metrics of the late-delivery model beside never predicting a delay."""
    return delay.delay_model_vs_baseline(delay_oof_predictions(spark, data_dir))


def delay_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area, average precision and precision / recall / F1 at 0.5 per fold."""
    return delay.delay_fold_metrics(delay_oof_predictions(spark, data_dir))


def late_delivery_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, late rate and pooled out-of-fold ROC area, average precision and best threshold."""
    return delay.late_delivery_cv(delay_oof_predictions(spark, data_dir))


def delay_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-best threshold on a 0.05 grid, with its precision and recall."""
    return delay.best_threshold(delay.scored_rows(delay_oof_predictions(spark, data_dir)))


def delay_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts at 0.5 and at the best threshold."""
    scored = delay.scored_rows(delay_oof_predictions(spark, data_dir))
    best = delay.best_threshold(scored).collect()
    return delay.confusion_matrix(scored, best[0]["threshold"] if best else delay.DEFAULT_THRESHOLD)


def delay_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points over the pooled out-of-fold scores."""
    return delay.roc_curve(delay.scored_rows(delay_oof_predictions(spark, data_dir)))


def delay_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points over the pooled out-of-fold scores."""
    return delay.pr_curve(delay.scored_rows(delay_oof_predictions(spark, data_dir)))


def state_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered volume, late rate and lead-time mean and p95 per customer region."""
    return delay.state_delivery_performance(_delay_fact(spark, data_dir, "delivery_lead_time_days"))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, late rate, median and p95 lead time per marketplace seller."""
    raw = _raw(spark, data_dir)
    return delay.seller_delivery_performance(prepare.processed_orders(raw.orders), raw.lines)


def late_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rate and mean delay per dominant category."""
    return delay.late_rate_by_category(_delay_fact(spark, data_dir, "delay_vs_estimated_days"))


# Raw export checks and perturbations ------------------------------------------------

def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, unparseable and distinct values of every raw column."""
    return quality.raw_quality_profile(_raw(spark, data_dir))


def raw_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows and keys of every raw table."""
    return quality.raw_duplicate_rows(_raw(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to orders, products and customers that do not exist."""
    return quality.orphan_references(_raw(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payments don't match what their lines cost, and why."""
    raw = _raw(spark, data_dir)
    return quality.payment_reconciliation(raw.lines, raw.payments)


def shift_dates_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamps moved by one offset so the latest delivery lands on the target date."""
    return perturb.shift_dates_to_target(prepare.processed_orders(_raw(spark, data_dir).orders))


def simulate_repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a share moved to a pool of existing customers."""
    return perturb.simulate_repeat_customers(prepare.processed_orders(_raw(spark, data_dir).orders))


def simulate_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a share marked cancelled and their delivery cleared."""
    return perturb.simulate_cancellations(prepare.processed_orders(_raw(spark, data_dir).orders))


def simulation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs with simulated repeat buying and cancellations beside the actual ones.

    The simulated orders and the fact built from them are written to the
    session's shared folder.
    """
    raw = _raw(spark, data_dir)
    folder = scratch_folder(spark, "simulation")
    orders = perturb.simulate_cancellations(perturb.simulate_repeat_customers(prepare.processed_orders(raw.orders)))
    write_table(orders, f"{folder}/orders")
    write_table(prepare.build_fact_orders(raw, processed=spark.read.parquet(f"{folder}/orders")), f"{folder}/fact_orders")
    simulated = ex.exploration_kpis(prepare.valid_orders(spark.read.parquet(f"{folder}/fact_orders")))
    return exploration_kpis(spark, data_dir).withColumnRenamed("valor", "actual").join(
        simulated.withColumnRenamed("valor", "simulated"), "kpi"
    ).withColumn("change", F.col("simulated") - F.col("actual"))
