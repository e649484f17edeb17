"""CSV exports with missing-value tokens, quoted line breaks, odd headers and absent columns."""

from __future__ import annotations

import pytest

from shoplens.plans import tables
from shoplens.plans.load import load_csv_exports
from shoplens.sources.raw import MISSING_TOKENS, MissingColumnsError, read_csv_table

CUSTOMERS = '''Customer-ID,CUSTOMER ZIP CODE PREFIX,customer__city,extra
c1,01234," São ""Paulo"",
 Centro ",x
c2,na,Null,
c3,,"",
'''


@pytest.fixture
def export(tmp_path):
    """A made-up export of one order; customers have no state and products no category."""
    files = {
        "shop_customers": CUSTOMERS,
        "shop_orders": "ORDER ID,customer id,order_purchase_timestamp\no1,c1,2024-01-02 03:04:05\no1,c1,2024-01-02 03:04:05\n",
        "order_lines": "order_id,order_item_id,product_id,seller_id,price,shipping_charges\no1,1,007,s,12.50,NaN\n",
        "order_payments": "order_id,payment_sequential,payment_value\no1,1,12.50\n",
        "catalog_products": "product_id,product_weight_g\n007,1e3\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    return tmp_path


def test_text_is_kept_and_absent_columns_get_defaults(spark, export):
    rows = {r["customer_id"]: r.asDict() for r in read_csv_table(spark, f"{export}/shop_customers.csv", "shop_customers").collect()}
    assert rows["c1"] == {
        "customer_id": "c1", "customer_zip_code_prefix": "01234", "customer_city": ' São "Paulo",\n Centro ', "customer_state": "NA",
    }
    assert rows["c2"]["customer_zip_code_prefix"] == "na" and rows["c2"]["customer_city"] == "Null"
    assert rows["c3"]["customer_zip_code_prefix"] is None and rows["c3"]["customer_city"] is None


def test_every_missing_token(spark, tmp_path):
    near = [" NA", "NA ", "Nan", "none", "N/a", "0", "#n/a"]
    fields = [*MISSING_TOKENS, *near]
    text = "customer_id,customer_city\n" + "".join(f'{i},"{f}"\n{i},{f}\n' for i, f in enumerate(fields))
    (tmp_path / "c.csv").write_text(text)
    rows = read_csv_table(spark, f"{tmp_path}/c.csv", "shop_customers").collect()
    assert len(rows) == 2 * len(fields)
    for r in rows:
        field = fields[int(r["customer_id"])]
        assert r["customer_city"] == (None if field in MISSING_TOKENS else field)


def test_loaded_tables_feed_the_other_jobs(spark, export):
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in load_csv_exports(spark, str(export), f"{export}/loaded").collect()}
    assert report["shop_orders", "order_status"] == (2, 0, 1)
    assert report["shop_orders", "order_approved_at"] == (2, 2, 0)
    assert report["order_lines", "shipping_charges"] == (1, 1, 0)
    assert report["catalog_products", "product_category_name"] == (1, 0, 1)
    assert report["shop_customers", "customer_city"] == (3, 1, 2)
    fact = tables.build_fact_orders(spark, f"{export}/loaded").collect()
    assert [(r["order_status"], r["payment_value"], r["customer_state"]) for r in fact] == [("delivered", 12.5, "NA")] * 2


def test_absent_key_column_fails(spark, export):
    (export / "order_lines.csv").write_text("order_id,price\no1,1\n")
    with pytest.raises(MissingColumnsError, match="order_item_id"):
        load_csv_exports(spark, str(export), f"{export}/loaded")
