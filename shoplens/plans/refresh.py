"""The full refresh: every stage from the raw exports to all published tables.

Order of work:

1. checks of the raw export (profile, repeated rows, orphan references and
   their offending rows);
2. the typed orders, the mapped catalogue and the order fact, written once
   (the fact partitioned by purchase month) and read back by every later
   stage, so the joins of the build run once per refresh;
3. the valid / quarantined split and the dataset summary;
4. exploration tables and chart data, demand forecast backtest and model
   parameters, late-delivery model outputs, customer segments and pattern
   mining, each computed from the written fact (or from an earlier written
   output, e.g. the out-of-fold predictions feed all delay metrics).

Every table goes to ``<out_dir>/<name>``, and a mark of the raw files it was
built from to ``<out_dir>/built_from/<name>``.  A finished table with the mark
of the present files is kept, so a stopped refresh started again with the same
``out_dir`` resumes at the first missing table, while a newer export in the same
folder is never answered with old tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.cleaning import month_start
from shoplens.operators import delay, exploration as ex, forecast as fc, mining, prepare, quality, segmentation as seg
from shoplens.session import run_folder
from shoplens.sources.raw import RAW_TABLES, read_raw_tables, require_columns, table_path, write_table

EXPLORATION_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp", "order_status", "payment_value")
FORECAST_COLUMNS = ("order_id", "order_purchase_timestamp", "dominant_category")
DELAY_COLUMNS = (
    "order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_timestamp",
    "order_status",
)
SEGMENT_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp", "payment_value")


class Refresh:
    """Outputs of one refresh run under ``out_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir.rstrip("/")
        self.log: list[tuple[str, str, str]] = []
        self.mark = self._input_mark()

    def _input_mark(self) -> str:
        """A digest of the raw files' paths, sizes and times; their contents are not read."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
            [table_path(self.data_dir, name) for name in RAW_TABLES]
        )
        total = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        return str(files.agg(F.struct(F.count(F.lit(1)), total).cast("string")).first()[0])

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def done(self, name: str) -> bool:
        try:
            return self.spark.read.text(self.path(f"built_from/{name}")).first()[0] == self.mark
        except AnalysisException:
            return False

    def publish(self, name: str, build: Callable[[], DataFrame], partition_by=None) -> None:
        if self.done(name):
            self.log.append((name, self.path(name), "kept"))
            return
        write_table(build(), self.path(name), partition_by=partition_by)
        # Written last, so a table without its mark is incomplete.
        mark = self.spark.range(1).select(F.lit(self.mark).alias("value"))
        mark.coalesce(1).write.mode("overwrite").text(self.path(f"built_from/{name}"))
        self.log.append((name, self.path(name), "written"))

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return df.drop("purchase_month") if "purchase_month" in df.columns else df

    def fact(self, required=()) -> DataFrame:
        return require_columns(self.table("fact_orders"), required, "fact_orders")

    def valid(self, required=EXPLORATION_COLUMNS) -> DataFrame:
        return prepare.valid_orders(self.fact(required))


def _raw_checks(r: Refresh, raw) -> None:
    r.publish("raw_quality_profile", lambda: quality.raw_quality_profile(raw))
    r.publish("raw_duplicate_rows", lambda: quality.raw_duplicate_rows(raw))
    r.publish("orphan_rows", lambda: quality.orphan_rows(raw))
    r.publish("orphan_references", lambda: quality.orphan_counts(r.table("orphan_rows")))


def _build(r: Refresh, raw) -> None:
    r.publish("processed_orders", lambda: prepare.processed_orders(raw.orders))
    r.publish("catalog_products_mapped", lambda: prepare.category_catalog_map(raw.products))
    r.publish(
        "fact_orders",
        # Rebalancing gathers small months into few files and splits large ones.
        lambda: prepare.build_fact_orders(raw).withColumn(
            "purchase_month", month_start("order_purchase_timestamp")).hint("rebalance", F.col("purchase_month")),
        partition_by=["purchase_month"],
    )
    r.publish("orders_valid", lambda: prepare.valid_orders(r.fact(), require_payment=True))
    r.publish("orders_quarantine", lambda: prepare.orders_quarantine(raw.orders, raw.payments))
    r.publish("dataset_summary", lambda: prepare.dataset_summary(r.table("processed_orders"), r.fact()))


def _exploration(r: Refresh) -> None:
    v = r.valid
    r.publish("exploration_kpis", lambda: ex.exploration_kpis(v()))
    for name, op in [
        ("monthly_orders", ex.monthly_orders), ("monthly_orders_trend", ex.monthly_orders_trend),
        ("monthly_orders_growth", ex.monthly_orders_growth), ("monthly_on_time_rate", ex.monthly_on_time_rate),
        ("gmv_by_category", ex.gmv_by_category), ("gmv_by_customer", ex.gmv_by_customer),
        ("customer_order_counts", ex.customer_order_counts), ("top_categories_by_gmv", ex.top_categories_by_gmv),
        ("category_pareto", ex.category_pareto), ("lead_time_histogram", ex.lead_time_histogram),
        ("delay_histogram", ex.delay_histogram), ("customer_order_count_histogram", ex.customer_order_count_histogram),
        ("customer_gmv_histogram", ex.customer_gmv_histogram), ("customer_concentration", ex.customer_concentration),
        ("lead_time_quantiles", ex.lead_time_quantiles), ("category_month_scorecard", ex.category_month_scorecard),
    ]:
        r.publish(name, lambda op=op: op(v()))


def _forecast(r: Refresh) -> None:
    r.publish("monthly_category_demand", lambda: fc.monthly_category_demand(r.fact(FORECAST_COLUMNS)))

    def series() -> DataFrame:
        return r.table("monthly_category_demand")

    r.publish("forecast_predictions", lambda: fc.forecast_predictions(series()))
    r.publish("forecast_metrics", lambda: fc.forecast_metrics(series()))
    r.publish("forecast_winners", lambda: fc.forecast_winners(r.table("forecast_metrics")))
    r.publish("forecast_model_params", lambda: fc.forecast_model_params(series()))
    r.publish("demand_forecast_next_months", lambda: fc.demand_forecast_next_months(series()))
    r.publish("forecast_backtest_tail", lambda: fc.forecast_backtest_tail(series()))


def _delay(r: Refresh) -> None:
    r.publish("late_delivery_labels", lambda: delay.late_delivery_labels(r.fact(DELAY_COLUMNS)))
    # Both models learn from the same rows, which are only prepared if one of them is to be fitted.
    folded = cache(lambda: delay.folded_features(r.fact(DELAY_COLUMNS)))
    r.publish("delay_oof_predictions", lambda: delay.delay_oof_predictions(r.fact(DELAY_COLUMNS), folded=folded()))

    def oof() -> DataFrame:
        return r.table("delay_oof_predictions")

    def scored() -> DataFrame:
        return delay.scored_rows(oof())

    r.publish("delay_model_vs_baseline", lambda: delay.delay_model_vs_baseline(oof()))
    r.publish("late_delivery_cv", lambda: delay.late_delivery_cv(oof()))
    r.publish("delay_fold_metrics", lambda: delay.delay_fold_metrics(oof()))
    r.publish("delay_best_threshold", lambda: delay.best_threshold(scored()))
    r.publish("open_orders_late_risk", lambda: delay.open_orders_late_risk(
        r.fact(delay.RISK_COLUMNS), r.table("delay_best_threshold").first()["threshold"], folded=folded()))
    r.publish("delay_confusion_matrix", lambda: delay.confusion_matrix(
        scored(), r.table("delay_best_threshold").first()["threshold"]))
    r.publish("delay_roc_curve", lambda: delay.roc_curve(scored()))
    r.publish("delay_pr_curve", lambda: delay.pr_curve(scored()))
    r.publish("state_delivery_performance", lambda: delay.state_delivery_performance(r.fact(DELAY_COLUMNS)))
    r.publish("late_rate_by_category", lambda: delay.late_rate_by_category(r.fact(DELAY_COLUMNS)))


def _segmentation(r: Refresh, raw) -> None:
    def v() -> DataFrame:
        return r.valid(SEGMENT_COLUMNS)

    r.publish("customer_rfm", lambda: seg.customer_rfm(v()))
    r.publish("customers_with_cluster", lambda: seg.customer_segments(seg.rfm_scaled(r.table("customer_rfm"))))

    def segments() -> DataFrame:
        return r.table("customers_with_cluster")

    r.publish("cluster_sizes", lambda: seg.cluster_sizes(segments()))
    r.publish("cluster_profile", lambda: seg.cluster_profile(segments()))
    r.publish("cluster_revenue_share", lambda: seg.cluster_revenue_share(segments()))
    r.publish("segment_category_mix", lambda: seg.segment_category_mix(v(), segments()))
    r.publish("customer_profile", lambda: seg.customer_profile(v(), raw.customers))


def _mining(r: Refresh) -> None:
    r.publish("category_affinity_rules", lambda: mining.category_affinity_rules(r.valid()))
    r.publish("cohort_retention", lambda: mining.cohort_retention(r.valid()))
    r.publish("cohort_retention_matrix", lambda: mining.cohort_retention_matrix(r.table("cohort_retention")))
    r.publish("abc_categories", lambda: mining.abc_categories(r.valid()))


def analytics_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage in order; returns one row per published table with its row count."""
    out_dir = out_dir or run_folder(spark, "analytics_refresh")
    raw = read_raw_tables(spark, data_dir)
    r = Refresh(spark, data_dir, out_dir)
    _raw_checks(r, raw)
    _build(r, raw)
    _exploration(r)
    _forecast(r)
    _delay(r)
    _segmentation(r, raw)
    _mining(r)
    summary = None
    for i, (name, path, status) in enumerate(r.log):
        row = r.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i).alias("step"), F.lit(name).alias("table_name"), F.lit(path).alias("path"),
            F.lit(status).alias("status"), "rows",
        )
        summary = row if summary is None else summary.unionByName(row)
    return summary
