"""Laws of the date shift and the simulated repeat buying and cancellations."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from shoplens.functions.cleaning import epoch_micros
from shoplens.operators import perturb, prepare
from shoplens.sources.raw import read_raw


@pytest.fixture(scope="module")
def processed(spark):
    return prepare.processed_orders(read_raw(spark, data_dir("odd"), "shop_orders"))


def test_shift_lands_on_target_and_keeps_durations(processed):
    shifted = perturb.shift_dates_to_target(processed)
    assert shifted.agg(F.max("order_delivered_timestamp")).collect()[0][0].isoformat() == "2026-02-01T00:00:00"
    def durations(df):
        return df.select("order_id", *[
            (epoch_micros(a) - epoch_micros(b)).alias(f"{a}-{b}")
            for a, b in [("order_delivered_timestamp", "order_purchase_timestamp"),
                         ("order_estimated_delivery_date", "order_approved_at")]
        ])

    before, after = durations(processed), durations(shifted)
    assert Counter(map(tuple, before.collect())) == Counter(map(tuple, after.collect()))


def _share_ok(share, rate, n):
    return abs(share - rate) <= 4 * math.sqrt(rate * (1 - rate) / n)


def test_repeat_customers_laws(processed):
    out = perturb.simulate_repeat_customers(processed).cache()
    again = perturb.simulate_repeat_customers(processed)
    src = processed.collect()
    got = out.collect()
    assert len(got) == len(src)
    assert Counter(r["order_id"] for r in got) == Counter(r["order_id"] for r in src)
    assert Counter(map(tuple, got)) == Counter(map(tuple, again.collect()))
    original = {r["customer_id"] for r in src if r["customer_id"] is not None}
    pairs = Counter((r["order_id"], r["customer_id"]) for r in src)
    changed = [r for r in got if pairs[(r["order_id"], r["customer_id"])] == 0]
    assert all(r["customer_id"] in original for r in changed)
    other = [c for c in processed.columns if c != "customer_id"]
    assert Counter(tuple(r[c] for c in other) for r in got) == Counter(tuple(r[c] for c in other) for r in src)
    pool = {r["customer_id"] for r in changed}
    assert len(pool) <= max(1, len(original) // 4)
    assert _share_ok(len(changed) / len(src), perturb.REPEAT_RATE, len(src))


def test_rows_that_move_share_the_count_of_copies(spark, tmp_path, capsys):
    """Whole rows are dealt out once, to count copies; those that stay and those that move build on it."""
    processed = spark.createDataFrame(
        [(f"o{i % 90}", f"c{i % 9}", "delivered", *[None] * 4) for i in range(100)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    processed.write.parquet(f"{tmp_path}/orders")
    out = perturb.simulate_repeat_customers(spark.read.parquet(f"{tmp_path}/orders"))
    assert len(out.collect()) == 100
    capsys.readouterr()
    out.explain()
    ran = capsys.readouterr().out
    dealt = [x for x in ran.split("== Initial Plan ==\n   Union")[0].split("\n")
             if "Exchange hashpartitioning(order_id" in x and "Reused" not in x]
    assert len(dealt) == 1


def test_nothing_moves_without_customers(processed):
    nobody = processed.withColumn("customer_id", F.lit(None).cast("string"))
    got = perturb.simulate_repeat_customers(nobody)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, nobody.select(*got.columns).collect()))


def test_cancellations_laws(processed):
    out = perturb.simulate_cancellations(processed)
    src = processed.collect()
    got = out.collect()
    assert Counter(r["order_id"] for r in got) == Counter(r["order_id"] for r in src)
    assert Counter(map(tuple, got)) == Counter(map(tuple, perturb.simulate_cancellations(processed).collect()))
    src_rows = Counter(map(tuple, src))
    changed = [r for r in got if src_rows[tuple(r)] == 0]
    assert all(r["order_status"] == "canceled" and r["order_delivered_timestamp"] is None for r in changed)
    assert _share_ok(len(changed) / len(src), perturb.CANCEL_RATE, len(src))
