"""Controlled perturbations of the typed orders table.

They shift the calendar to a target date and simulate repeat buying and
cancellations, for what-if analyses and tests of the downstream stages.
Random draws are a hash of (seed, salt, order id, row content, copy number),
so they are reproducible and independent of partitioning and row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.cleaning import uniform_draw
from shoplens.functions.stats import positions
from shoplens.operators.prepare import ORDER_COLUMNS, TIME_COLUMNS

SHIFT_TARGET = "2026-02-01 00:00:00"
REPEAT_RATE = 0.18
POOL_FRACTION = 0.25
REPEAT_SEED = 42
CANCEL_RATE = 0.07
CANCEL_SEED = 43


def shift_dates_to_target(processed: DataFrame, target: str = SHIFT_TARGET) -> DataFrame:
    """Move the four timestamps by one offset so the latest delivery lands on ``target``.

    The offset is exact to the microsecond and includes the time of day;
    without any delivery time nothing moves.  Durations within a row are kept.
    """
    delta = processed.select(
        F.coalesce(
            F.timestamp_diff("MICROSECOND", F.max("order_delivered_timestamp"),
                             F.lit(target).cast("timestamp_ntz")),
            F.lit(0),
        )
    ).scalar()
    return processed.select(
        "order_id",
        *[F.timestamp_add("MICROSECOND", delta, F.col(c)).alias(c) for c in TIME_COLUMNS],
    )


# Copies of one row are re-expanded in chunks of this many rows, so even a row
# repeated millions of times takes little memory.
COPY_CHUNK = 100_000


def _with_copy_number(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """Give every copy of a row its own number 0..c-1 so each copy draws on its own.

    Identical rows are first collapsed to (row, count) with map-side
    combining, so a group of copies holding a large share of the table costs
    one row per task; the copies are then re-created where they are counted,
    chunk by chunk.  Which identical copy gets which number does not change
    the output.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    chunks = counted.select(
        *cols, "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / F.lit(chunk)))).alias("_chunk"),
    )
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(first + F.lit(chunk), F.col("_n")) - 1
    return chunks.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))


def _row_key() -> F.Column:
    """The draw key of a row copy: its order id, a hash of the whole row and its copy number."""
    return F.concat_ws(
        "#", F.col("order_id"), F.xxhash64(*[F.col(c) for c in ORDER_COLUMNS]).cast("string"),
        F.col("_copy").cast("string"),
    )


def simulate_repeat_customers(
    processed: DataFrame, rate: float = REPEAT_RATE, pool_fraction: float = POOL_FRACTION, seed: int = REPEAT_SEED
) -> DataFrame:
    """Move a share ``rate`` of rows to a pool of existing customers.

    The pool holds max(1, floor(pool_fraction * D)) of the D distinct
    customers, chosen by a seeded hash rank; each moved row gets a pool
    member drawn uniformly (with replacement).  Only ``customer_id`` changes,
    and nothing does when no row names a customer.
    The pool lookup is an equi-join of the moved rows on the member's index,
    so no table is collected or broadcast.
    """
    customers = processed.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    ranked = positions(customers.withColumn("_h", uniform_draw("customer_id", seed, "pool")), ["_h", "customer_id"])
    known = F.count(F.lit(1))
    size = customers.select(F.least(known, F.greatest(F.lit(1), F.floor(known * F.lit(pool_fraction))))).scalar()
    pool = ranked.where(F.col("position") < size).select(
        F.col("position").alias("_slot"), F.col("customer_id").alias("_member")
    )
    # Spark applies a condition on the pool alone, NULL or 0, before it deals the rows out;
    # then those that move couldn't share that work with the others.
    rows = _with_copy_number(processed).withColumn("_pool", F.coalesce(size, F.lit(0)))
    moved = uniform_draw(_row_key(), seed, "move") < F.when(F.col("_pool") > 0, F.lit(rate)).otherwise(F.lit(0.0))
    slot = F.floor(uniform_draw(_row_key(), seed, "slot") * F.col("_pool")).cast("long")
    drawn = rows.withColumn("_moved", moved).withColumn("_slot", slot)
    rest = [c for c in ORDER_COLUMNS if c not in ("order_id", "customer_id")]
    # Only moved rows take part in the pool join; the others pass straight
    # through, so no NULL join key piles unmoved rows into one partition.
    kept = drawn.where(~F.col("_moved")).select("order_id", "customer_id", *rest)
    relocated = drawn.where(F.col("_moved")).join(pool, "_slot", "inner").select(
        "order_id", F.col("_member").alias("customer_id"), *rest
    )
    return kept.unionByName(relocated)


def simulate_cancellations(processed: DataFrame, rate: float = CANCEL_RATE, seed: int = CANCEL_SEED) -> DataFrame:
    """Mark a share ``rate`` of rows 'canceled' and clear their delivery time."""
    rows = _with_copy_number(processed)
    hit = uniform_draw(_row_key(), seed, "cancel") < F.lit(rate)
    return rows.select(
        "order_id", "customer_id",
        F.when(hit, F.lit("canceled")).otherwise(F.col("order_status")).alias("order_status"),
        "order_purchase_timestamp", "order_approved_at",
        F.when(hit, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("order_delivered_timestamp"))
        .alias("order_delivered_timestamp"),
        "order_estimated_delivery_date",
    )
