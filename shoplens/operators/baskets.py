"""What is bought together, and what is bought next.

Both count pairs: of products within an order, and of categories in a
customer's consecutive orders.  Pairs are counted with map-side combining, so
a best-seller's or a corporate customer's rows spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.cleaning import days_between

PARTNERS = 5
OFFERS = 5


def _items(lines: DataFrame) -> DataFrame:
    """The set of products of each order.

    Orders are dealt out once, by id, for every join and count that builds on them.
    """
    return lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id"
    ).repartition("order_id").distinct()


def products_bought_together(lines: DataFrame, top: int = PARTNERS) -> DataFrame:
    """For each product, the ``top`` others found in most of its orders.

    A basket is an order's set of non-NULL products; repeated lines and units
    don't matter.  Partners go by shared baskets, then fewer baskets of their
    own (the more telling partner), then id.  ``confidence`` is the share of
    the product's baskets that hold the other one, ``lift`` how much more
    often than by chance they meet.

    Each pair is formed and counted once and then read in both directions.
    Spark keeps the first ``top`` partners of each task before it gathers a
    product's partners, so a product sold with nearly everything costs few
    rows per task.
    """
    items = _items(lines)
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = items.select(F.count_distinct("order_id")).scalar()
    left = items.select("order_id", F.col("product_id").alias("a"))
    right = items.select("order_id", F.col("product_id").alias("b"))
    pairs = left.join(right, "order_id").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    known = (
        pairs.join(sold.select(F.col("product_id").alias("a"), F.col("n").alias("n_a")), "a")
        .join(sold.select(F.col("product_id").alias("b"), F.col("n").alias("n_b")), "b")
    )

    def side(product: str, other: str):
        return F.struct(
            F.col(product).alias("product_id"), F.col(other).alias("other_product_id"),
            F.col(f"n_{product}").alias("n_product"), F.col(f"n_{other}").alias("n_other"),
        )

    directed = known.select("orders_together", F.explode(F.array(side("a", "b"), side("b", "a"))).alias("_s")).select(
        "orders_together", "_s.*"
    )
    order = Window.partitionBy("product_id").orderBy(
        F.col("orders_together").desc(), F.col("n_other").asc(), F.col("other_product_id").asc()
    )
    together = F.col("orders_together").cast("double")
    return directed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "product_id", "rank", "other_product_id", "orders_together",
        (together / F.col("n_product")).alias("confidence"),
        (together * baskets / (F.col("n_product") * F.col("n_other"))).alias("lift"),
    )


def customer_recommendations(rules: DataFrame, orders: DataFrame, lines: DataFrame, top: int = OFFERS) -> DataFrame:
    """For each customer, ``top`` products they don't own yet but buyers of theirs took along.

    ``rules`` are those of ``products_bought_together``.  A product is scored
    by the most confident rule that leads to it from one the customer owns,
    which is given as the reason (the smallest id on ties).  Orders without a
    customer belong to nobody; customers and products need no entry in their
    tables.

    A customer's products travel together with the few that each leads to, so
    what is owned already and what comes first is settled where they arrive.
    """
    buyers = orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id"
    ).repartition("order_id").distinct()
    owned = _items(lines).join(buyers, "order_id").select("customer_id", "product_id").distinct()
    # ``less`` ascends from the most confident rule; an owned product has none.
    leads = rules.groupBy("product_id").agg(F.collect_list(
        F.struct(F.col("other_product_id").alias("offer"), (-F.col("confidence")).alias("less"))
    ).alias("_leads"))
    own = F.array(F.struct(F.col("product_id").alias("offer"), F.lit(None).cast("double").alias("less")))
    candidates = owned.join(leads, "product_id", "left").repartition("customer_id").select(
        "customer_id", F.col("product_id").alias("because"), F.inline(F.concat(own, F.coalesce("_leads", F.array())))
    ).groupBy("customer_id", "offer").agg(
        F.bool_or(F.col("less").isNull()).alias("_owned"),
        F.min(F.when(F.col("less").isNotNull(), F.struct("less", "because"))).alias("_best"),
    ).where(~F.col("_owned"))
    offers = candidates.select(
        "customer_id", F.col("offer").alias("product_id"), (-F.col("_best.less")).alias("score"),
        F.col("_best.because").alias("because_product_id"),
    )
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id").asc())
    return offers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "customer_id", "rank", "product_id", "score", "because_product_id"
    )


def consecutive_orders(valid: DataFrame) -> DataFrame:
    """``antecedent``, ``consequent`` and ``days`` for each order and the customer's next one.

    Orders follow each other by purchase time, then order id; copies of an
    order count once.  A customer's days are put in sequence one by one, each
    in a task of its own, and then joined end to end, so even a customer with
    a large share of all orders never has to be sorted whole.
    """
    rows = valid.where(F.col("customer_id").isNotNull() & F.col("dominant_category").isNotNull()).select(
        "customer_id", "order_id", "order_purchase_timestamp", "dominant_category",
        F.to_date("order_purchase_timestamp").alias("day"),
    )
    in_day = Window.partitionBy("customer_id", "day").orderBy("order_purchase_timestamp", "order_id")
    # Copies of an order are neighbours in this order.
    rows = rows.withColumn("_before", F.lag("order_id").over(in_day)).where(
        F.col("_before").isNull() | (F.col("order_id") != F.col("_before"))
    )
    step = F.struct(F.col("dominant_category").alias("category"), F.col("order_purchase_timestamp").alias("at"))
    steps = rows.select("customer_id", "day", "order_id", step.alias("step"), F.lead(step).over(in_day).alias("next"))
    within = steps.where(F.col("next").isNotNull()).select("step", "next")
    ends = steps.groupBy("customer_id", "day").agg(
        F.min_by("step", F.struct("step.at", "order_id")).alias("first"),
        F.max_by("step", F.struct("step.at", "order_id")).alias("last"),
    )
    by_day = Window.partitionBy("customer_id").orderBy("day")
    between = ends.select(F.col("last").alias("step"), F.lead("first").over(by_day).alias("next")).where(
        F.col("next").isNotNull()
    )
    return within.unionByName(between).select(
        F.col("step.category").alias("antecedent"), F.col("next.category").alias("consequent"),
        days_between(F.col("step.at"), F.col("next.at")).alias("days"),
    )


def category_purchase_sequences(valid: DataFrame) -> DataFrame:
    """Transitions between the dominant categories of consecutive orders.

    ``confidence`` is the share of the transitions from the antecedent,
    ``lift`` compares it with the consequent's share of all transitions, and
    ``mean_days_between`` is the usual delay.  One row per observed pair of
    the catalogue's categories, so the totals are windows over a small table.
    """
    counts = consecutive_orders(valid).groupBy("antecedent", "consequent").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg("days").alias("mean_days_between")
    )
    n = F.col("transitions").cast("double")
    leaving = F.sum("transitions").over(Window.partitionBy("antecedent"))
    arriving = F.sum("transitions").over(Window.partitionBy("consequent"))
    everything = F.sum("transitions").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "antecedent", "consequent", "transitions", (n / leaving).alias("confidence"),
        (n * everything / (leaving * arriving)).alias("lift"), "mean_days_between",
    )
