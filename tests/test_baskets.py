"""Products bought together and purchase sequences on small hand-made tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise, permutations

from shoplens.operators import baskets

LINE = "order_id string, order_item_id int, product_id string"


def test_partners_of_a_small_shop(spark):
    sales = {"o1": "ABB", "o2": "AB", "o3": "AC", "o4": "D", "o5": [None], "o6": ["A", None]}
    lines = spark.createDataFrame([(o, i, p) for o, ps in sales.items() for i, p in enumerate(ps)], LINE)
    got = sorted(map(tuple, baskets.products_bought_together(lines.union(lines.limit(2))).collect()))
    # Five orders hold products: A is in four, B in two, C and D in one.
    assert got == [
        ("A", 1, "B", 2, 2 / 4, 2 * 5 / (4 * 2)), ("A", 2, "C", 1, 1 / 4, 5 / 4),
        ("B", 1, "A", 2, 1.0, 2 * 5 / (4 * 2)), ("C", 1, "A", 1, 1.0, 5 / 4),
    ]


def test_best_seller_has_its_five_best_partners(spark):
    """One product is in every order; ties between partners go to the rarer, then the smaller id."""
    rng = random.Random(2)
    orders = {f"o{i}": {"hot", *(f"p{rng.randint(0, 60):02d}" for _ in range(rng.randint(0, 4)))} for i in range(600)}
    lines = spark.createDataFrame([(o, i, p) for o, ps in orders.items() for i, p in enumerate(sorted(ps))], LINE)
    sold = Counter(p for ps in orders.values() for p in ps)
    shared = Counter(pair for ps in orders.values() for pair in permutations(ps, 2))
    partners = defaultdict(list)
    for (a, b), n in shared.items():
        partners[a].append((-n, sold[b], b))
    want = {(a, i, b, -n) for a, found in partners.items() for i, (n, _, b) in enumerate(sorted(found)[:5], 1)}
    rows = baskets.products_bought_together(lines.repartition(6)).collect()
    assert {(r["product_id"], r["rank"], r["other_product_id"], r["orders_together"]) for r in rows} == want
    lift = {(r["product_id"], r["other_product_id"]): r["lift"] for r in rows}
    assert all(lift[b, a] == x for (a, b), x in lift.items() if (b, a) in lift)


def test_offers_deal_lines_and_orders_out_once(spark, tmp_path, capsys):
    """Every step that goes by order shares one pass over the lines, and owned products are never offered."""
    sales = {"o1": "AB", "o2": "AC", "o3": "AC", "o4": "A", "o5": "AB", "o6": "D"}
    lines = spark.createDataFrame([(o, i, p) for o, ps in sales.items() for i, p in enumerate(ps)], LINE)
    orders = spark.createDataFrame(
        [("o1", "c1"), ("o1", "c1"), ("o2", "c2"), ("o3", None), ("o4", "c3"), ("o5", "c1"), ("o6", "c4")],
        "order_id string, customer_id string",
    )
    for name, df in {"lines": lines, "orders": orders}.items():
        df.write.parquet(f"{tmp_path}/{name}")
    lines, orders = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("lines", "orders"))
    offers = baskets.customer_recommendations(baskets.products_bought_together(lines), orders, lines)
    assert sorted(map(tuple, offers.collect())) == [
        ("c1", 1, "C", 2 / 5, "A"), ("c2", 1, "B", 2 / 5, "A"), ("c3", 1, "B", 2 / 5, "A"), ("c3", 2, "C", 2 / 5, "A"),
    ]
    capsys.readouterr()
    offers.explain()
    ran = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 2


def test_sequences_across_the_days_of_busy_customers(spark):
    """A customer with most orders, several a day and some at the same time, and copies of orders."""
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    orders = [
        (rng.choice(["hot", "hot", "hot", None, *(f"c{i}" for i in range(20))]), f"o{i:03d}",
         start + timedelta(hours=rng.randint(0, 400)), rng.choice(["x", "y", "z", None]))
        for i in range(500)
    ]
    valid = spark.createDataFrame(
        orders + orders[::7], "customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, dominant_category string"
    ).repartition(5)
    by_customer = defaultdict(list)
    for customer, order, at, category in orders:
        if customer and category:
            by_customer[customer].append((at, order, category))
    days = defaultdict(list)
    for rows in by_customer.values():
        for (at, _, a), (then, _, b) in pairwise(sorted(rows)):
            days[a, b].append((then - at) / timedelta(days=1))
    got = baskets.category_purchase_sequences(valid).collect()
    assert {(r["antecedent"], r["consequent"]): r["transitions"] for r in got} == {k: len(v) for k, v in days.items()}
    assert all(abs(r["mean_days_between"] - sum(v) / len(v)) < 1e-9 for r in got for v in [days[r["antecedent"], r["consequent"]]])
    for a in "xyz":
        assert abs(sum(r["confidence"] for r in got if r["antecedent"] == a) - 1) < 1e-12


def test_empty_tables(spark):
    assert baskets.products_bought_together(spark.createDataFrame([], LINE)).count() == 0
    valid = spark.createDataFrame(
        [("c", "o", datetime(2024, 1, 1), "x")],
        "customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, dominant_category string",
    )
    assert baskets.category_purchase_sequences(valid).count() == 0
