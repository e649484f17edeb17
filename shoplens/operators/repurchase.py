"""Each customer's chance of buying again soon, learned from the recent past."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.cleaning import days_between
from shoplens.operators.late_model import MAX_ITER, TOLERANCE
from shoplens.session import checkpoint_root

WINDOW_DAYS = 90
FEATURES = ("frequency_orders", "monetary_value", "recency_days")


def customer_repurchase_chance(valid: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Probability that a customer buys again within ``days``, with the figures it rests on.

    The model looks at the customers as they stood ``days`` before the latest
    purchase and learns who bought since; it then scores them as they stand now.
    Both states come from one pass: orders are first merged per customer and
    order, so a customer with very many orders is never gathered whole.
    The logistic regression has standardised features and a penalty of
    1/2 ||beta||^2 beside the summed loss.  Fails if all or none bought again.
    """
    bought = F.col("order_purchase_timestamp")
    rows = valid.where(F.col("customer_id").isNotNull())
    now = rows.select(F.max(bought)).first()[0]
    if now is None:
        raise ValueError("there are no orders to learn from")
    now = F.lit(str(now)).cast("timestamp_ntz")
    then = now - F.expr(f"INTERVAL '{days}' DAY")
    orders = rows.groupBy("customer_id", "order_id").agg(F.max(bought).alias("at"), F.sum("payment_value").alias("paid"))
    early = F.col("at") <= then
    checkpoint_root(valid.sparkSession)
    states = orders.groupBy("customer_id").agg(
        F.struct(
            F.count(F.lit(1)).alias("frequency_orders"), F.sum("paid").alias("monetary_value"),
            days_between(F.max("at"), now).alias("recency_days"),
        ).alias("now"),
        F.struct(
            F.count_if(early).alias("frequency_orders"), F.sum(F.when(early, F.col("paid"))).alias("monetary_value"),
            days_between(F.max(F.when(early, F.col("at"))), then).alias("recency_days"),
        ).alias("then"),
        F.max((~early).cast("double")).alias("label"),
    ).checkpoint(eager=True)
    past = states.where(F.col("then.frequency_orders") > 0).select("label", "then.*")
    stats = past.agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("again"),
        *[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.avg), ("deviation", F.stddev_pop))],
    ).first()
    if not stats["n"] or stats["again"] in (0, stats["n"]):
        raise ValueError("the customers to learn from all bought again, or none did")
    scaled = [(F.col(c) - stats[f"mean_{c}"]) / (stats[f"deviation_{c}"] or 1.0) for c in FEATURES]
    model = LogisticRegression(
        regParam=1.0 / stats["n"], elasticNetParam=0.0, standardization=False, maxIter=MAX_ITER, tol=TOLERANCE
    ).fit(past.select("label", array_to_vector(F.array(*scaled)).alias("features")))
    score = F.lit(model.intercept)
    for x, weight in zip(scaled, model.coefficients.tolist()):
        score = score + x * weight
    return states.select("customer_id", "now.*").withColumn("prob_repurchase", 1 / (1 + F.exp(-score)))
