"""Late-delivery risk: labels, features, time folds, a class-balanced logistic
model refitted per fold, and exact evaluation metrics.

Scale notes:

* Positions for the time folds come from ``functions.stats.positions``
  (bucketed ranks), never from a window over the whole table.
* ``operators.late_model`` fits all folds' models over one checkpointed
  feature table: statistics are taken once per fold and added up, and MLlib's
  distributed logistic regression aggregates gradients on the executors.
* ROC area, average precision and the curves are computed from one row per
  distinct score with running sums (bucketed, exact); the F1 threshold grid
  needs one aggregate with 21 groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.cleaning import days_between, epoch_micros, hours_between, month_start, norm_status, strip_ws
from shoplens.functions.stats import exact_percentiles, group_percentiles, positions, running_sums
from shoplens.operators.late_model import MAX_ITER, TOLERANCE, LateModel, fit_late_models
from shoplens.session import checkpoint_root
from shoplens.sources.raw import require_columns

N_SPLITS = 3
NUMERIC_FEATURES = (
    "promised_lead_time_days", "time_to_approve_hours", "items", "payment_value", "dow", "hour",
)
CATEGORICAL_FEATURES = ("dominant_category", "customer_state")
FEATURE_COLUMNS = (
    "order_id", "month", "late", "promised_lead_time_days", "time_to_approve_hours", "items", "payment_value",
    "dow", "hour", "dominant_category", "customer_state",
)
GRID_STEPS = 20
DEFAULT_THRESHOLD = 0.5
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
RISK_COLUMNS = (
    "order_id", "order_status", "order_purchase_timestamp", "order_approved_at", "order_delivered_timestamp",
    "order_estimated_delivery_date", "items", "payment_value", "dominant_category", "customer_state",
)


def delivered_orders(fact: DataFrame) -> DataFrame:
    """Delivered orders (normalised status) with purchase, estimate and delivery times."""
    return fact.where(
        (norm_status("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & F.col("order_delivered_timestamp").isNotNull()
    )


def _late() -> F.Column:
    return (F.col("order_delivered_timestamp") > F.col("order_estimated_delivery_date")).cast("int")


def late_delivery_labels(fact: DataFrame) -> DataFrame:
    """``late`` per delivered order and the overall late rate on every row."""
    rows = delivered_orders(fact).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"), _late().alias("late")
    )
    return rows.withColumn("late_rate", rows.select(F.avg("late")).scalar())


def purchase_features() -> list:
    """What is known of an order soon after its purchase."""
    purchase = F.col("order_purchase_timestamp")
    return [
        days_between(purchase, "order_estimated_delivery_date").alias("promised_lead_time_days"),
        hours_between(purchase, "order_approved_at").alias("time_to_approve_hours"),
        F.col("items"),
        F.col("payment_value"),
        F.weekday(purchase).alias("dow"),
        F.hour(purchase).alias("hour"),
        F.col("dominant_category"),
        F.col("customer_state"),
    ]


def labelled_features(fact: DataFrame) -> DataFrame:
    """Delay features with the purchase time kept for ordering."""
    return delivered_orders(fact).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"), _late().alias("late"),
        *purchase_features(), "order_purchase_timestamp",
    )


def delay_features(fact: DataFrame) -> DataFrame:
    """Features known at purchase, with the late label (one row per labelled row)."""
    return labelled_features(fact).select(*FEATURE_COLUMNS)


def assign_folds(labelled: DataFrame, n_splits: int = N_SPLITS) -> DataFrame:
    """Expanding-window time folds by row position in (purchase time, order id) order.

    With n rows and t = n div (n_splits + 1), fold k (1..n_splits) tests
    positions [n - (n_splits + 1 - k)*t, n - (n_splits - k)*t) and trains on
    every earlier position; positions before n - n_splits*t are warm-up
    (fold -1).  Adds ``position``, ``fold`` and ``_n``, ``_t``.
    """
    ranked = positions(labelled, [epoch_micros("order_purchase_timestamp"), F.col("order_id")], total="_n")
    ranked = ranked.withColumn("_t", F.floor(F.col("_n") / F.lit(n_splits + 1)).cast("long"))
    first_test = F.col("_n") - F.lit(n_splits) * F.col("_t")
    fold = F.when((F.col("_t") == 0) | (F.col("position") < first_test), F.lit(-1)).otherwise(
        F.floor((F.col("position") - first_test) / F.col("_t")) + 1
    ).cast("int")
    return ranked.withColumn("fold", fold)


def delay_cv_folds(fact: DataFrame, n_splits: int = N_SPLITS) -> DataFrame:
    rows = delivered_orders(fact).select("order_id", "order_purchase_timestamp")
    return assign_folds(rows, n_splits).select("position", "order_id", "fold")


def folded_features(fact: DataFrame, n_splits: int = N_SPLITS) -> DataFrame:
    """Labelled features with their time fold, computed once for all that fit and score them."""
    checkpoint_root(fact.sparkSession)
    return assign_folds(labelled_features(fact), n_splits).select(*FEATURE_COLUMNS, "fold").checkpoint(eager=True)


def _scored_folds(folded: DataFrame, models: dict[int, LateModel]) -> DataFrame:
    """Each row scored by the model that learned from the folds before its own."""
    probability = F.lit(0.0)
    for k, model in models.items():
        probability = F.when(F.col("fold") == k, model.probability()).otherwise(probability)
    # Every metric reads the predictions several times: score once.
    return folded.select("order_id", "month", "fold", "late", probability.alias("prob_late")).checkpoint(eager=True)


def _test_folds(folded: DataFrame) -> list[int]:
    return sorted(r["fold"] for r in folded.select("fold").distinct().collect() if r["fold"] >= 1)


def delay_oof_predictions(
    fact: DataFrame, n_splits: int = N_SPLITS, max_iter: int = MAX_ITER, tol: float = TOLERANCE,
    folded: DataFrame | None = None,
) -> DataFrame:
    """Out-of-fold late probabilities from a model refitted on each fold's past.

    For fold k the preprocessing and the model see only rows before the
    fold's test range (see ``late_model``).  Warm-up rows get probability 0.0
    and fold -1.  ``folded`` are the fact's ``folded_features``, if a caller has
    them already.
    """
    folded = folded_features(fact, n_splits) if folded is None else folded
    models = fit_late_models(folded, _test_folds(folded), NUMERIC_FEATURES, CATEGORICAL_FEATURES, max_iter, tol)
    return _scored_folds(folded, models)


def open_orders(fact: DataFrame) -> DataFrame:
    """Orders still under way, one row each, with their features."""
    return fact.where(
        norm_status("order_status").isin(*OPEN_STATUSES)
        & F.col("order_delivered_timestamp").isNull()
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select("order_id", "order_estimated_delivery_date", *purchase_features()).dropDuplicates(["order_id"])


def open_orders_late_risk(
    fact: DataFrame, threshold: float | None = None, n_splits: int = N_SPLITS, folded: DataFrame | None = None
) -> DataFrame:
    """Probability of late delivery of every order under way, and whether it calls for action.

    The model learns from all delivered orders; ``at_risk`` compares its
    probability with ``threshold``, by default the one that serves best in the
    time folds.  Open orders have no part in either.  ``folded`` is as in
    ``delay_oof_predictions``.
    """
    require_columns(fact, RISK_COLUMNS, "fact_orders")
    folded = folded_features(fact, n_splits) if folded is None else folded
    tests = _test_folds(folded) if threshold is None else []
    models = fit_late_models(folded, [*tests, n_splits + 1], NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    whole = models.pop(n_splits + 1)
    if threshold is None:
        best = best_threshold(scored_rows(_scored_folds(folded, models))).first()
        threshold = best["threshold"] if best else DEFAULT_THRESHOLD
    scored = open_orders(fact).select("order_id", "order_estimated_delivery_date", whole.probability().alias("prob_late"))
    return scored.withColumn("at_risk", F.col("prob_late") >= F.lit(threshold))


def delay_feature_drift(closed: DataFrame, opened: DataFrame) -> DataFrame:
    """How far each feature of open orders lies from that of the orders the model learned from.

    ``distance`` is the largest gap between the two cumulative distributions
    of a number (payments in cents), or half the summed gaps between the
    shares of a text's values: 0 if alike, 1 if nothing is shared, NULL if one
    side has no values.  Values are counted before they are put in order, so
    frequent ones cost one row.
    """
    both = closed.select(*_drift_columns(), F.lit(1).alias("_closed")).unionByName(
        opened.select(*_drift_columns(), F.lit(0).alias("_closed"))
    ).checkpoint(eager=True)
    names = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    is_closed = F.col("_closed") == 1
    sizes = both.agg(F.count_if(is_closed).alias("c"), F.count_if(~is_closed).alias("o"), *[
        F.count(F.when(side, F.col(c))).alias(f"{s}_{c}") for c in names for s, side in (("c", is_closed), ("o", ~is_closed))
    ]).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("c"), F.col("o"), F.col(f"c_{c}").alias("nc"), F.col(f"o_{c}").alias("no"))
        for c in names
    ])))

    def counts(columns, kind: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in columns])
        return both.select("_closed", F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
            F.sum("_closed").alias("closed"), F.sum(1 - F.col("_closed")).alias("opened")
        )

    small = F.broadcast(sizes)  # one row per feature
    share = lambda c, n: F.try_divide(F.col(c), F.col(n))
    ordered = running_sums(counts(NUMERIC_FEATURES, "double"), "value", ["closed", "opened"], group_cols=["feature"])
    numbers = ordered.join(small, "feature").groupBy("feature").agg(
        F.max(F.abs(share("cum_closed", "nc") - share("cum_opened", "no"))).alias("distance")
    )
    texts = counts(CATEGORICAL_FEATURES, "string").join(small, "feature").groupBy("feature").agg(
        (F.sum(F.abs(share("closed", "nc") - share("opened", "no"))) / 2).alias("distance")
    )
    return sizes.join(numbers.unionByName(texts), "feature", "left").select(
        "feature", "distance", (1 - share("nc", "c")).alias("null_share_closed"), (1 - share("no", "o")).alias("null_share_open")
    )


def _drift_columns() -> list:
    cents = {"payment_value": F.round("payment_value", 2).alias("payment_value")}
    return [cents.get(c, F.col(c)) for c in (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)]


# Evaluation ------------------------------------------------------------------------

def scored_rows(oof: DataFrame) -> DataFrame:
    """Rows that were scored out of fold (warm-up rows excluded)."""
    return oof.where(F.col("fold") >= 1)


def score_table(scored: DataFrame, group_cols=()) -> DataFrame:
    """One row per distinct score with late / on-time counts and running sums from the top.

    Columns: group columns, ``score``, ``pos``, ``neg``, ``cum_pos``,
    ``cum_neg``, ``cum_one`` (1-based rank of the score), ``P``, ``N``.
    """
    g = list(group_cols)
    per_score = scored.groupBy(*g, F.col("prob_late").alias("score")).agg(
        F.sum("late").cast("long").alias("pos"),
        F.sum(1 - F.col("late")).cast("long").alias("neg"),
    ).withColumn("one", F.lit(1).cast("long"))
    cum = running_sums(per_score, "score", ["pos", "neg", "one"], descending=True, group_cols=g)
    if not g:
        totals = scored.select(F.struct(
            F.sum("late").cast("long").alias("P"), F.sum(1 - F.col("late")).cast("long").alias("N")
        )).scalar()
        return cum.withColumns({"P": totals.getField("P"), "N": totals.getField("N")})
    totals = scored.groupBy(*g).agg(
        F.sum("late").cast("long").alias("P"), F.sum(1 - F.col("late")).cast("long").alias("N")
    )
    # One row per group (the time folds): a bounded broadcast.
    return cum.join(F.broadcast(totals), g)


def ranking_metrics(scored: DataFrame, group_cols=()) -> DataFrame:
    """Exact ROC area (ties count one half) and average precision per group.

    ROC area is the trapezoid sum over distinct scores; average precision is
    sum over distinct scores of (recall step) x precision.  Both are NULL when
    a group holds a single class.
    """
    g = list(group_cols)
    t = score_table(scored, g)
    auc_term = F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")).cast("double")
    ap_term = F.col("pos") * F.col("cum_pos").cast("double") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = t.groupBy(*g).agg(
        F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap"), F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *g,
        F.when(both, F.col("_auc") / (2.0 * F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap") / F.col("P")).alias("avg_precision"),
    )


def _prf(tp, fp, fn):
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0)).cast("double")
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return precision, recall, f1


def confusion_at(scored: DataFrame, threshold: float, group_cols=()) -> DataFrame:
    """TN, FP, FN, TP when predicting late for ``prob_late >= threshold``."""
    pred = F.col("prob_late") >= F.lit(threshold)
    late = F.col("late") == 1
    return scored.groupBy(*group_cols).agg(
        F.count_if(~late & ~pred).alias("tn"), F.count_if(~late & pred).alias("fp"),
        F.count_if(late & ~pred).alias("fn"), F.count_if(late & pred).alias("tp"),
    )


def threshold_grid_scores(scored: DataFrame, steps: int = GRID_STEPS) -> DataFrame:
    """Precision, recall and F1 at thresholds i/steps, i = 1..steps-1.

    Each row falls in the highest grid step it reaches (exactly, with the
    floating product corrected at the edges), so one 21-group aggregate and
    a running sum over the grid give every threshold's counts.
    """
    p = F.col("prob_late")
    rough = F.floor(p * steps).cast("int")
    step = (
        F.when(p < rough.cast("double") / steps, rough - 1)
        .when(p >= (rough + 1).cast("double") / steps, rough + 1)
        .otherwise(rough)
    )
    binned = scored.select(F.least(F.greatest(step, F.lit(0)), F.lit(steps)).alias("b"), "late").groupBy("b").agg(
        F.sum("late").cast("long").alias("pos"), F.count(F.lit(1)).alias("cnt")
    )
    grid = scored.sparkSession.range(1, steps).select(F.col("id").cast("int").alias("i"))
    # Counts at or above each threshold: a join of two tables of at most 21 rows.
    above = grid.join(binned, F.col("b") >= F.col("i"), "left").groupBy("i").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("tp"), F.coalesce(F.sum("cnt"), F.lit(0)).alias("flagged")
    ).withColumn("P", scored.select(F.sum("late").cast("long")).scalar())
    tp = F.col("tp").cast("double")
    fp = (F.col("flagged") - F.col("tp")).cast("double")
    fn = (F.col("P") - F.col("tp")).cast("double")
    precision, recall, f1 = _prf(tp, fp, fn)
    return above.select(
        (F.col("i") / F.lit(float(steps))).alias("threshold"),
        precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
    )


def best_threshold(scored: DataFrame, steps: int = GRID_STEPS) -> DataFrame:
    """The grid threshold with the highest F1, the lowest one on ties."""
    return threshold_grid_scores(scored, steps).orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def never_late_baseline(scored: DataFrame) -> DataFrame:
    """Precision, recall and F1 of predicting 'on time' for every order (all 0)."""
    conf = scored.agg(
        F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("fp"),
        F.sum("late").cast("long").alias("fn"),
    )
    precision, recall, f1 = _prf(F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("fn").cast("double"))
    return conf.select(precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def confusion_matrix(scored: DataFrame, best: float) -> DataFrame:
    rows = [("default", DEFAULT_THRESHOLD), ("best", best)]
    out = None
    for name, thr in rows:
        part = confusion_at(scored, thr).select(
            F.lit(name).alias("name"), F.lit(float(thr)).alias("threshold"),
            *[F.col(c).cast("long").alias(c) for c in ("tn", "fp", "fn", "tp")],
        )
        out = part if out is None else out.unionByName(part)
    return out


def roc_curve(scored: DataFrame) -> DataFrame:
    """(0, 0) then one point per distinct score, highest score first."""
    t = score_table(scored)
    pts = t.select(
        F.col("cum_one").alias("point"), F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("N")).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("tpr"),
    )
    origin = scored.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(pts)


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall per distinct score, plus the end point (recall 0, precision 1)."""
    t = score_table(scored)
    pts = t.select(
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("recall"),
    )
    end = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return pts.unionByName(end)


def delay_fold_metrics(oof: DataFrame) -> DataFrame:
    """Per scored fold: ROC area, average precision and precision / recall / F1 at 0.5."""
    scored = scored_rows(oof)
    ranks = ranking_metrics(scored, ["fold"])
    conf = confusion_at(scored, DEFAULT_THRESHOLD, ["fold"])
    precision, recall, f1 = _prf(F.col("tp").cast("double"), F.col("fp").cast("double"), F.col("fn").cast("double"))
    return ranks.join(conf, "fold").select(
        "fold", "roc_auc", "avg_precision",
        precision.alias("precision_at_0_5"), recall.alias("recall_at_0_5"), f1.alias("f1_at_0_5"),
    )


def delay_model_vs_baseline(oof: DataFrame) -> DataFrame:
    """Means over the folds for the model and for never predicting a delay.

    The baseline scores every order 0, so its figures follow from each fold's
    counts: one threshold for all rows gives a ROC area of one half and an
    average precision equal to the late rate.  Folds with one class have no
    ROC area and are left out of its mean.
    """
    scored = scored_rows(oof)
    conf = confusion_at(scored, DEFAULT_THRESHOLD, ["fold"])
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    rows, late = tp + fp + fn + tn, tp + fn
    precision, recall, f1 = _prf(tp, fp, fn)
    zero = F.lit(0.0)

    def metrics(model: str, roc_auc, avg_precision, precision, recall, f1, accuracy):
        return F.struct(
            F.lit(model).alias("model"), roc_auc.alias("roc_auc"), avg_precision.alias("avg_precision"),
            precision.alias("precision"), recall.alias("recall"), f1.alias("f1"), accuracy.alias("accuracy"),
        )

    both = conf.join(ranking_metrics(scored, ["fold"]), "fold").select(F.inline(F.array(
        metrics("logistic", F.col("roc_auc"), F.coalesce("avg_precision", zero), precision, recall, f1, (tp + tn) / rows),
        metrics("never_late", F.when((late > 0) & (late < rows), 0.5), late / rows, zero, zero, zero, 1 - late / rows),
    )))
    names = [c for c in both.columns if c != "model"]
    return both.groupBy("model").agg(*[F.avg(c).alias(c) for c in names])


def late_delivery_cv(oof: DataFrame) -> DataFrame:
    """Volume and late rate over all labelled rows; pooled out-of-fold metrics."""
    volume = oof.agg(F.count(F.lit(1)).alias("orders"), F.avg("late").alias("late_rate"))
    scored = scored_rows(oof)
    pooled = ranking_metrics(scored).select(F.struct("roc_auc", "avg_precision")).scalar()
    best = best_threshold(scored).select("threshold").scalar()
    return volume.select(
        "orders", "late_rate", pooled.getField("roc_auc").alias("roc_auc"),
        pooled.getField("avg_precision").alias("avg_precision"), best.alias("best_thr"),
    )


# Delivery performance views ----------------------------------------------------------

def state_delivery_performance(fact: DataFrame) -> DataFrame:
    """Per customer region: delivered volume, late rate, mean and p95 lead time."""
    rows = delivered_orders(fact).select(
        F.upper(strip_ws("customer_state")).alias("state"), _late().alias("late"),
        F.col("delivery_lead_time_days").alias("lead"),
    ).where(F.col("state").isNotNull() & (F.col("state") != ""))
    base = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("late").alias("late_rate"),
        F.avg(F.when(F.col("lead") >= 0, F.col("lead"))).alias("mean_lead_time_days"),
    )
    p95 = exact_percentiles(rows.where(F.col("lead") >= 0), "lead", [0.95], group_cols=["state"]).select(
        "state", F.col("value").alias("p95_lead_time_days")
    )
    return base.join(p95, "state", "left").select(
        "state", "orders", "late_rate", "mean_lead_time_days", "p95_lead_time_days"
    )


def seller_delivery_performance(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per marketplace seller: delivered orders, late rate, median and p95 lead time.

    ``orders`` are processed orders.  An order counts once for each of its
    sellers, and copies of orders or lines change nothing.  Lead times below 0
    are left out of the percentiles, which are NULL if none remain.  Sellers
    may be many, and one may have a large share of all orders.
    """
    lead = days_between("order_purchase_timestamp", "order_delivered_timestamp")
    delivered = delivered_orders(orders).groupBy("order_id").agg(F.first(_late()).alias("late"), F.first(lead).alias("lead"))
    sold = lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    rows = sold.join(delivered, "order_id").select("seller_id", "late", "lead")
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    lead_times = group_percentiles(rows.where(F.col("lead") >= 0), "lead", [0.5, 0.95], ["seller_id"])
    wide = lead_times.groupBy("seller_id").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50_lead_time_days"),
        F.max(F.when(F.col("p") == 0.95, F.col("value"))).alias("p95_lead_time_days"),
    )
    return rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), F.avg("late").alias("late_rate")).join(
        wide, "seller_id", "left"
    )


def late_rate_by_category(fact: DataFrame) -> DataFrame:
    """Per dominant category: delivered volume, late rate and mean delay."""
    return (
        delivered_orders(fact).where(F.col("dominant_category").isNotNull())
        .groupBy("dominant_category")
        .agg(
            F.count(F.lit(1)).alias("orders"), F.avg(_late()).alias("late_rate"),
            F.avg("delay_vs_estimated_days").alias("mean_delay_days"),
        )
    )
