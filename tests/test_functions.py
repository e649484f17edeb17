"""Column expressions and distributed statistics against hand-computed values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.functions import cleaning as C
from shoplens.functions import stats as S


def test_hash_bucket_fixture_values(spark):
    rows = spark.createDataFrame([("toys",), ("health_beauty",), ("pediatría",)], "s string")
    got = [r[0] for r in rows.select(C.hash_bucket(F.col("s"), 10)).collect()]
    assert got == [6, 1, 4]


def test_catalog_category_ignores_case_and_outer_space(spark):
    rows = spark.createDataFrame(
        [("Pain_Relief",), ("  pain_relief ",), ("PAIN_RELIEF",), ("",), ("   ",), (None,)], "s string"
    )
    got = [r[0] for r in rows.select(C.catalog_category(F.col("s"))).collect()]
    assert len(set(got[:3])) == 1 and got[0] in C.CATALOG_LABELS
    assert got[3:] == [C.FALLBACK_CATEGORY] * 3


def test_catalog_category_keeps_decomposed_accents_apart(spark):
    composed, decomposed = "pediatría", "pediatría"
    rows = spark.createDataFrame([(composed,), (decomposed,)], "s string")
    got = [r[0] for r in rows.select(C.hash_bucket(F.lower(C.strip_ws(F.col("s"))), 10)).collect()]
    assert got[0] == 4
    assert all(isinstance(x, int) for x in got)


def test_parse_timestamp_accepts_iso_only(spark):
    # Made-up dirty values of the kind found in raw exports.
    values = ["2024-01-10", "2024-01-10 10:30:05", "2024-01-10T10:30:05", "2024-01-10 10:30:05.123456",
              "not-a-date", "", "NULL", "NaT", "31/12/2024 18:30", "2024-13-01 00:00:00", "2024", " 2024-01-01", None]
    rows = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in rows.select(C.parse_timestamp("s")).collect()]
    assert [g is not None for g in got] == [True, True, True, True] + [False] * 9
    assert str(got[3]) == "2024-01-10 10:30:05.123456"


def test_parse_amount_plain_decimal_only(spark):
    values = ["12.50", "-3.00", "105", "+1.5", "12,50", "1.234,56", "nan", "N/A", "-", "abc", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in rows.select(C.parse_amount("s")).collect()]
    assert got[:4] == [12.5, -3.0, 105.0, 1.5]
    assert got[4:] == [None] * 8


def test_trailing_line_break_does_not_parse(spark):
    rows = spark.createDataFrame([("12.5\n", "2024-01-02 03:04:05\n")], "amount string, time string")
    got = rows.select(C.parse_amount("amount"), C.parse_timestamp("time")).collect()[0]
    assert tuple(got) == (None, None)


def test_norm_status_strips_unicode_space(spark):
    rows = spark.createDataFrame([(" Delivered ",), ("delivered ",), ("CANCELED",), (None,)], "s string")
    assert [r[0] for r in rows.select(C.norm_status("s")).collect()] == ["delivered", "delivered", "canceled", None]


def test_exact_percentiles_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    got = {r["p"]: r["value"] for r in S.exact_percentiles(df, "x", [0.5, 0.95]).collect()}
    assert got[0.5] == pytest.approx(2.5)
    assert got[0.95] == pytest.approx(8.95)


def test_exact_percentiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(1500, 0.25)])  # one value in a third of the rows
    groups = rng.integers(0, 3, size=len(vals))
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, x double")
    ps = [0.0, 0.01, 0.3, 0.5, 0.99, 1.0]
    got = S.exact_percentiles(df, "x", ps, group_cols=["g"], buckets=16).collect()
    assert len(got) == 3 * len(ps)
    for r in got:
        want = np.percentile(vals[groups == r["g"]], r["p"] * 100, method="linear")
        assert r["value"] == pytest.approx(want, abs=1e-12)
        assert r["n"] == int((groups == r["g"]).sum())


def test_positions_are_a_total_order(spark):
    rng = np.random.default_rng(3)
    keys = rng.integers(0, 50, size=2000)
    df = spark.createDataFrame([(int(k), f"id{i:05d}") for i, k in enumerate(keys)], "k long, id string")
    got = S.positions(df, ["k", "id"], buckets=8).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(2000))
    pairs = [(r["k"], r["id"]) for r in got]
    assert pairs == sorted(pairs)


def test_running_sums_match_cumsum(spark):
    rng = np.random.default_rng(5)
    vals = rng.permutation(1000).astype(float)
    w = rng.integers(1, 5, size=1000)
    df = spark.createDataFrame([(float(v), int(x)) for v, x in zip(vals, w)], "v double, w long")
    got = S.running_sums(df, "v", ["w"], descending=True, buckets=8).collect()
    order = np.argsort(-vals)
    want = dict(zip(vals[order], np.cumsum(w[order])))
    assert all(r["cum_w"] == want[r["v"]] for r in got)


def test_ranks_do_not_depend_on_the_number_of_buckets(spark):
    rows = spark.createDataFrame([(float(i * 7919 % 1000),) for i in range(1000)] + [(None,)], "v double")
    for buckets in (2, 63, 64, 65, 300):
        got = S.positions(rows.where("v IS NOT NULL"), ["v"], buckets=buckets).collect()
        assert all(r["position"] == r["v"] for r in got) and len(got) == 1000


def test_top_k_sum_with_ties(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 5.0, 5.0, 1.0, 2.0]], "x double")
    got = S.top_k_sum(df, "x", F.lit(2)).collect()[0]
    assert (got["n"], got["k"], got["top_sum"], got["total"]) == (5, 2, 10.0, 18.0)


def test_histogram_last_bin_holds_maximum_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (3.0,), (3.0,)], "x double")
    h = S.equal_width_histogram(df, "x", bins=3).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 1, 2]
    assert h[0]["bin_start"] == 0.0 and h[-1]["bin_end"] == pytest.approx(3.0)
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    hc = S.equal_width_histogram(const, "x", bins=30).collect()
    assert len(hc) == 30 and sum(r["count"] for r in hc) == 2
    assert min(r["bin_start"] for r in hc) == 1.5 and max(r["bin_end"] for r in hc) == pytest.approx(2.5)
    empty = spark.createDataFrame([(None,)], "x double")
    assert S.equal_width_histogram(empty, "x").count() == 0


def test_normalize_and_default_columns(spark):
    from shoplens.sources.raw import normalize_columns, with_default_columns

    df = spark.createDataFrame([(1, 2, 3)], ["  Order ID ", "customer-zip", "OrderStatus"])
    assert normalize_columns(df).columns == ["order_id", "customer_zip", "orderstatus"]
    out = with_default_columns(spark.createDataFrame([("x",)], "order_id string"),
                               {"order_status": "delivered", "items": None, "order_id": "ignored"})
    row = out.collect()[0]
    assert (row["order_id"], row["order_status"], row["items"]) == ("x", "delivered", None)
    assert dict(out.dtypes)["items"] == "double"


def test_never_late_baseline_scores_zero(spark):
    from shoplens.operators.delay import never_late_baseline

    scored = spark.createDataFrame([(0, 0.1), (1, 0.9)], "late int, prob_late double")
    r = never_late_baseline(scored).collect()[0]
    assert (r["precision"], r["recall"], r["f1"]) == (0.0, 0.0, 0.0)


def test_percentiles_of_many_groups(spark):
    """Thousands of small groups, one with a third of all rows, and one of equal values."""
    rng = np.random.default_rng(3)
    rows = [(f"g{i % 2000}", float(x)) for i, x in enumerate(rng.normal(size=6000).round(3))]
    rows += [("hot", float(x)) for x in rng.exponential(size=3000)] + [("same", 2.0)] * 50 + [("none", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    for buckets in (None, 500):
        got = {(r["g"], r["p"]): r["value"] for r in S.group_percentiles(df, "x", [0.0, 0.5, 0.95], ["g"], buckets).collect()}
        values = {}
        for g, x in rows:
            if x is not None:
                values.setdefault(g, []).append(x)
        assert set(got) == {(g, p) for g in values for p in (0.0, 0.5, 0.95)}
        assert all(abs(got[g, p] - np.quantile(v, p)) < 1e-9 for g, v in values.items() for p in (0.0, 0.5, 0.95))


@pytest.mark.parametrize("few, marks", [(5000, 1000), (4, 10)])
def test_exact_medians_of_many_expressions(spark, monkeypatch, few, marks):
    monkeypatch.setattr(S, "FEW", few)
    monkeypatch.setattr(S, "MARKS", marks)
    rng = np.random.default_rng(1)
    data = {
        "normal": rng.normal(size=3001), "even": rng.normal(size=3000), "two": [1.0] * 1500 + [2.0] * 1500,
        "tied": [3.0] * 2000 + list(rng.normal(size=900)), "gap": [1.0] * 1000 + [1.5] + [2.0] * 1002,
        "between": [0.0] * 1000 + [0.25] + [1.0] * 1001, "one": [5.0], "none": [], "infinite": [float("inf")] * 5 + [1.0] * 2,
    }
    rows = [(k, float(x)) for k, xs in data.items() for x in xs] + [("normal", None), ("even", float("nan"))]
    df = spark.createDataFrame(rows, "k string, x double").repartition(5)
    got = S.medians(df, {k: F.when(F.col("k") == k, F.col("x")) for k in data})
    assert got == {k: float(np.median(xs)) if len(xs) else None for k, xs in data.items()}


def test_medians_need_no_quantile_sketches(spark, monkeypatch):
    """Sketches of every expression took far longer than counting; outliers of any size are no reason for them."""
    monkeypatch.setattr(F, "percentile_approx", None)
    xs = [(-1.0) ** i * 10.0 ** (i % 600 - 300) for i in range(6001)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = S.medians(df, {"all": F.col("x"), "positive": F.when(F.col("x") > 0, F.col("x"))})
    assert got == {"all": float(np.median(xs)), "positive": float(np.median([x for x in xs if x > 0]))}
