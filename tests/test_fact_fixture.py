"""The order fact and its KPIs on a small hand-made dirty snapshot.

Every row below is made up for the test: seven orders covering no item x
payment fan-out, a category tie, a cancelled order, an unparseable amount, a
bad timestamp, an unknown customer, a negative lead time and missing
lines or payments.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.functions.cleaning import catalog_category
from shoplens.operators import exploration, prepare
from shoplens.sources.raw import RAW_SCHEMAS, RawTables, conform

ORDERS = [
    ("o1", "c1", "delivered", "2024-01-10 08:00:00", "2024-01-10 09:00:00", "2024-01-15 08:00:00", "2024-01-20 00:00:00"),
    ("o2", "c1", "delivered", "2024-03-05 23:00:00", "2024-03-06 01:00:00", "2024-03-20 12:00:00", "2024-03-20 00:00:00"),
    ("o3", "c2", "canceled", "2024-01-31 12:00:00", None, "2024-02-02 00:00:00", "2024-02-10 00:00:00"),
    ("o4", "c3", "delivered", "2024-03-01 00:00:00", None, "2024-03-11 00:00:00", "2024-03-11 00:00:00"),
    ("o5", "c9", "delivered", "not-a-date", None, "2024-02-05 00:00:00", "2024-02-01 00:00:00"),
    ("o6", "c2", "delivered", "2024-04-02 06:00:00", None, "2024-04-01 06:00:00", "2024-04-12 00:00:00"),
    ("o7", "c3", "delivered", "2024-04-03 00:00:00", None, "2024-04-05 00:00:00", "2024-04-10 00:00:00"),
]
LINES = [("o1", 1, "p1"), ("o1", 2, "p2"), ("o1", 3, "p2"), ("o2", 1, "p2"), ("o2", 2, "p1"),
         ("o3", 1, "p1"), ("o4", 1, "p9"), ("o5", 1, "p2"), ("o7", 1, "p1")]
PAYMENTS = [("o1", 1, "60"), ("o1", 2, "40"), ("o2", 1, "50"), ("o3", 1, "30"), ("o4", 1, "abc"),
            ("o5", 1, "10"), ("o6", 1, "20")]
PRODUCTS = [("p1", "alpha"), ("p2", "beta")]
CUSTOMERS = [("c1", "01001", "Town", "AA"), ("c2", "02002", "City", "BB"), ("c3", None, "Village", "aa")]


@pytest.fixture(scope="module")
def raw(spark):
    def make(name, rows, cols):
        return conform(spark.createDataFrame(rows, cols), RAW_SCHEMAS[name])

    return RawTables(
        orders=make("shop_orders", ORDERS, [f.name for f in RAW_SCHEMAS["shop_orders"].fields]),
        lines=make("order_lines", LINES, ["order_id", "order_item_id", "product_id"]),
        payments=make("order_payments", PAYMENTS, ["order_id", "payment_sequential", "payment_value"]),
        products=make("catalog_products", PRODUCTS, ["product_id", "product_category_name"]),
        customers=make("shop_customers", CUSTOMERS,
                       ["customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"]),
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = spark.createDataFrame([("alpha",), ("beta",)], "s string").select(catalog_category(F.col("s"))).collect()
    return rows[0][0], rows[1][0]


def test_fact_fixture(raw, labels):
    alpha, beta = labels
    fact = {r["order_id"]: r for r in prepare.build_fact_orders(raw).collect()}
    assert len(fact) == 7
    expect = {
        "o1": (3, 100.0, beta, 5.0, -4.666667, True),
        "o2": (2, 50.0, min(alpha, beta), 14.541667, 0.5, False),
        "o3": (1, 30.0, alpha, None, None, False),
        "o4": (1, 0.0, None, 10.0, 0.0, True),
        "o5": (1, 10.0, beta, None, 4.0, False),
        "o6": (None, 20.0, None, -1.0, -10.75, True),
        "o7": (1, None, alpha, 2.0, -5.0, True),
    }
    for oid, (items, pay, cat, lead, delay, on_time) in expect.items():
        r = fact[oid]
        assert (r["items"], r["payment_value"], r["dominant_category"], r["on_time"]) == (items, pay, cat, on_time)
        assert r["delivery_lead_time_days"] == (None if lead is None else pytest.approx(lead, abs=1e-6))
        assert r["delay_vs_estimated_days"] == (None if delay is None else pytest.approx(delay, abs=1e-6))
    assert fact["o5"]["customer_city"] is None and fact["o1"]["customer_state"] == "AA"
    assert fact["o3"]["order_delivered_timestamp"] is None


def test_kpi_fixture(raw):
    valid = prepare.valid_orders(prepare.build_fact_orders(raw))
    got = {r["kpi"]: r["valor"] for r in exploration.exploration_kpis(valid).collect()}
    expect = [5, 3, 200, 40, 0.2, 0.666667, 0.6, 9.847222, 14.0875, -3.729167, 0.25, 0.75, -25, 2, None]
    for name, value in zip(exploration.KPI_NAMES, expect):
        if value is not None:
            assert got[name] == pytest.approx(value, abs=1e-6), name
    assert list(got) == list(exploration.KPI_NAMES)


def test_quarantine_reasons(raw):
    got = {r["order_id"]: (r["reason"], r["raw_purchase_timestamp"]) for r in
           prepare.orders_quarantine(raw.orders, raw.payments).collect()}
    assert got == {"o5": ("no_purchase_time", "not-a-date"), "o7": ("no_payment", "2024-04-03 00:00:00")}


def test_missing_key_column_fails(spark):
    from shoplens.sources.raw import MissingColumnsError

    with pytest.raises(MissingColumnsError):
        conform(spark.createDataFrame([("x",)], "customer_id string"), RAW_SCHEMAS["shop_orders"],
                required=("order_id",))
