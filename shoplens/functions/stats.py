"""Distributed order statistics: exact percentiles, global positions, running
sums and equal-width histograms.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, and a window ordered over a whole table runs in one task.  Both break
on a very large table or a hot group.  The helpers here share one technique
instead:

1. approximate quantiles of the sort key (a mergeable sketch, computed in
   parallel) give bucket boundaries per group;
2. each row gets the bucket its key falls in, so buckets are ordered and
   balanced, and equal keys always share a bucket;
3. a window partitioned by (group, bucket) ranks or sums inside each bucket;
4. per-bucket totals (a table of at most groups x buckets rows) give each
   bucket's offset, which turns in-bucket ranks into exact global ranks.

The boundaries only affect balance, never the result, so the answers are
exact.  A sketch may come out differently when a lost executor's tasks run
again, so the input and the boundaries are checkpointed before ranks build on
them; that also keeps what lies before them from running twice.  Ties are collapsed before ranking, so a value repeated in a third of
all rows costs one row, not one hot task.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.cleaning import col_
from shoplens.session import checkpoint_root

SKETCH_ACCURACY = 10_000
BLOCK = 64  # boundaries that one step of the bucket search skips


def _fixed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    """As many buckets as a shuffle has partitions, unless told otherwise."""
    return max(2, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _bucket_bounds(v: Column, buckets: int) -> Column:
    probs = [i / buckets for i in range(1, buckets)]
    return F.percentile_approx(v, probs, max(SKETCH_ACCURACY, 4 * buckets))


def _bucket_index(v: Column, bounds: Column) -> Column:
    """Number of boundaries strictly below ``v``: ordered, equal keys together.

    The boundaries ascend, so whole blocks are skipped by their last member.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(bounds) / BLOCK).cast("int")), lambda i: i * BLOCK)
    skipped = F.size(F.filter(blocks, lambda i: (i > 0) & (F.get(bounds, i - 1) < v))) * BLOCK
    return F.coalesce(skipped + F.size(F.filter(F.slice(bounds, skipped + 1, BLOCK), lambda b: b < v)), F.lit(0))


def _attach(df: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Add the per-group ``_bounds`` of ``small`` (one row per group) to ``df``."""
    if keys:
        return df.join(small, on=keys, how="inner")
    # Without groups the bounds are one value: a scalar subquery.
    return df.withColumn("_bounds", small.select("_bounds").scalar())


def _bucket_offsets(bucketed: DataFrame, keys: list[str], weight: str | None) -> DataFrame:
    """Per (group, bucket): the number of rows (or weight) before the bucket."""
    total = F.sum(weight) if weight else F.count(F.lit(1))
    sizes = bucketed.groupBy(*keys, "_b").agg(total.alias("_bn"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(w), F.lit(0)).cast("long"))


def exact_percentiles(
    df: DataFrame,
    value,
    ps: Sequence[float],
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``value`` per group.

    For each group with n non-NULL values and each p, returns the value at
    position p*(n-1) of the ascending values, interpolating between the two
    neighbouring ranks (the usual 'linear' definition).  Output columns:
    the group columns, ``p``, ``value`` and ``n``.  Groups without values
    have no rows.
    """
    g = list(group_cols)
    vals = df.select(*g, col_(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    # Everything below derives from the tie-collapsed table, so the input is
    # scanned once.  Bucket bounds come from the distinct values, which is
    # what the ranking window partitions.
    counted = _fixed(vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")))
    stats = _fixed(counted.groupBy(*g).agg(
        F.sum("_c").alias("n"), _bucket_bounds(F.col("_v"), _bucket_count(df, buckets)).alias("_bounds")
    ))
    bucketed = _attach(counted, stats.select(*g, "_bounds"), g).withColumn(
        "_b", _bucket_index(F.col("_v"), F.col("_bounds"))
    ).drop("_bounds")
    offsets = _bucket_offsets(bucketed, g, "_c")
    w = Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        bucketed.withColumn("_cum", F.sum("_c").over(w))
        .join(offsets.select(*g, "_b", "_off"), on=g + ["_b"], how="inner")
        .select(*g, "_b", "_v",
                (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_first"),
                (F.col("_off") + F.col("_cum") - 1).alias("_last"))
    )
    pos = F.col("p") * (F.col("n") - 1)
    targets = (
        stats.select(*g, "n", F.explode(F.array(*[F.lit(float(p)) for p in ps])).alias("p"))
        .withColumn("_k0", F.floor(pos).cast("long"))
        .withColumn("_k1", F.ceil(pos).cast("long"))
        .withColumn("_frac", pos - F.floor(pos))
        .select(*g, "n", "p", "_frac", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.col("_k0").alias("k")),
            F.struct(F.lit(1).alias("side"), F.col("_k1").alias("k")))).alias("_t"))
        .select(*g, "n", "p", "_frac", "_t.side", "_t.k")
    )
    # Which bucket holds each target rank: a join of two small tables.
    cond = [F.col("k") >= F.col("_off"), F.col("k") < F.col("_off") + F.col("_bn")]
    t = targets.alias("t")
    o = offsets.alias("o")
    located = t.join(o, on=[*(F.col(f"t.{c}") == F.col(f"o.{c}") for c in g), *cond], how="inner").select(
        *(F.col(f"t.{c}").alias(c) for c in g), "n", "p", "_frac", "side", "k", "_b"
    )
    found = located.join(ranked, on=g + ["_b"], how="inner").where(
        (F.col("k") >= F.col("_first")) & (F.col("k") <= F.col("_last"))
    )
    out = found.groupBy(*g, "p").agg(
        F.first("n").alias("n"),
        F.first("_frac").alias("_frac"),
        F.max(F.when(F.col("side") == 0, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_hi"),
    )
    return out.select(
        *g, "p", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("value"),
        F.col("n").cast("long").alias("n"),
    )


def group_percentiles(
    df: DataFrame, value, ps: Sequence[float], group_cols: Sequence[str], buckets: int | None = None
) -> DataFrame:
    """``exact_percentiles`` for any number of groups, such as all sellers of a marketplace.

    One array of boundaries serves all groups, so nothing is kept per group
    but the sizes of the buckets it has values in.  A group with a large
    share of all rows is still ranked bucket by bucket.  Output columns: the
    group columns, ``p`` and ``value``; groups without values have no rows.
    """
    g = list(group_cols)
    vals = df.select(*g, col_(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counted = _fixed(vals.groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_c")))
    bounds = _fixed(counted.select(_bucket_bounds(F.col("_v"), _bucket_count(df, buckets)).alias("_bounds")))
    bucketed = _attach(counted, bounds, []).withColumn("_b", _bucket_index(F.col("_v"), F.col("_bounds"))).drop("_bounds")
    sizes = bucketed.groupBy(*g, "_b").agg(F.sum("_c").alias("_bn"))
    whole = Window.partitionBy(*g)
    before = whole.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns({"_off": F.coalesce(F.sum("_bn").over(before), F.lit(0)), "_n": F.sum("_bn").over(whole)})
    # The ranks between which each percentile lies, kept with the bucket that holds them.
    targets = F.array(*[
        F.struct(F.lit(float(p)).alias("p"), side(F.lit(float(p)) * (F.col("_n") - 1)).cast("long").alias("k"))
        for p in ps for side in (F.floor, F.ceil)
    ])
    wanted = sizes.withColumn(
        "_t", F.array_distinct(F.filter(targets, lambda t: (t["k"] >= F.col("_off")) & (t["k"] < F.col("_off") + F.col("_bn"))))
    ).where(F.size("_t") > 0).select(*g, "_b", "_off", "_n", "_t")
    running = F.sum("_c").over(
        Window.partitionBy(*g, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"w.{c}")) for c in (*g, "_b")]
    ranked = bucketed.alias("v").join(wanted.alias("w"), same).select("v.*", "w._off", "w._n", "w._t").withColumn(
        "_end", F.col("_off") + running
    )
    found = ranked.select(*g, "_v", "_n", "_end", "_c", F.explode("_t").alias("_t")).where(
        (F.col("_t.k") < F.col("_end")) & (F.col("_t.k") >= F.col("_end") - F.col("_c"))
    )
    part = F.col("p") * (F.col("_n") - 1)
    low, high = F.min("_v"), F.max("_v")
    return found.select(*g, F.col("_t.p").alias("p"), "_v", "_n").groupBy(*g, "p", "_n").agg(
        low.alias("_low"), high.alias("_high")
    ).select(*g, "p", (F.col("_low") + (F.col("_high") - F.col("_low")) * (part - F.floor(part))).alias("value"))


MARKS = 1000  # cells that divide a range in the search for a median
FEW = 5000  # values that are listed one by one


def medians(df: DataFrame, columns: Mapping[Hashable, Column]) -> dict[Hashable, float | None]:
    """Exact medians of many expressions over one table, without shuffling or sorting its rows.

    Values are counted by cell: first by magnitude, in steps of about one
    hundredth, then in equal parts of the cell that holds the middle value,
    until that cell has one value.  Every number is reached in a few passes,
    however far outliers lie.  NULL and NaN are left out; the median of no
    values is None.

    The expressions of a row are counted one after the other in one grouping:
    aggregates side by side for each would be too many for Spark to compile
    well, and quantile sketches cost more than the counts.
    """
    values = {name: F.nanvl(c.cast("double"), F.lit(None).cast("double")) for name, c in columns.items()}
    v, low, high = F.col("v"), F.col("low"), F.col("high")
    # 0 for 0, else above any logarithm of a number, so that the sign keeps the order.
    magnitude = F.when(v == 0, 0.0).otherwise(F.signum(v) * (F.floor(F.least(F.ln(F.abs(v)), F.lit(1000.0)) * 100) + 100_000))
    cell = F.when(low.isNull(), magnitude).when(F.col("few"), v).otherwise(F.floor((v - low) / (high - low) * MARKS))
    # For an even number of values the median lies between two of them.
    ranges: dict[tuple, tuple] = {(name, side): (None, None, False) for name in values for side in (1, 0)}
    ranks: dict[tuple, int] = {}
    found: dict[tuple, float] = {}
    while ranges:
        asked = list(dict.fromkeys((name, *r) for (name, _), r in ranges.items()))
        entries = F.array(*[
            F.struct(F.lit(i).alias("i"), values[name].alias("v"), F.lit(lo).cast("double").alias("low"),
                     F.lit(hi).cast("double").alias("high"), F.lit(few).alias("few"))
            for i, (name, lo, hi, few) in enumerate(asked)
        ])
        counted = df.select(F.inline(entries)).where(v.isNotNull() & (low.isNull() | v.between(low, high))).groupBy(
            "i", cell.alias("cell")
        ).agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("min"), F.max("v").alias("max")).collect()
        cells: dict[tuple, list] = {}
        for r in sorted(counted, key=lambda r: r["min"]):
            cells.setdefault(asked[r["i"]], []).append(r)
        for (name, side), r in list(ranges.items()):
            del ranges[name, side]
            parts = cells.get((name, *r), [])
            rank = ranks.get((name, side), (sum(p["n"] for p in parts) - side) // 2)
            for p in parts:
                if rank < p["n"]:
                    if p["min"] == p["max"]:
                        found[name, side] = p["min"]
                    else:
                        ranges[name, side], ranks[name, side] = (p["min"], p["max"], p["n"] <= FEW), rank
                    break
                rank -= p["n"]
    return {name: (found[name, 0] + found[name, 1]) / 2 if (name, 0) in found else None for name in values}


def positions(
    df: DataFrame,
    order_cols: Sequence,
    group_cols: Sequence[str] = (),
    name: str = "position",
    buckets: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add a 0-based row position in ``order_cols`` order (within each group).

    The first order column must be numeric (use ``epoch_micros`` for a
    timestamp); later columns break ties.  Rows that tie on every order
    column get consecutive positions in an unspecified order.  ``total``
    names a column for the number of rows of a table without groups.
    """
    g = list(group_cols)
    orders = [col_(c) for c in order_cols]
    keyed = _fixed(df.withColumn("_key", orders[0].cast("double")))
    bounds = _fixed(keyed.groupBy(*g).agg(_bucket_bounds(F.col("_key"), _bucket_count(df, buckets)).alias("_bounds")))
    if total:
        keyed = keyed.withColumn(total, F.lit(keyed.count()))
    bucketed = _attach(keyed, bounds, g).withColumn("_b", _bucket_index(F.col("_key"), F.col("_bounds"))).drop(
        "_bounds"
    )
    offsets = _bucket_offsets(bucketed, g, None).select(*g, "_b", "_off")
    w = Window.partitionBy(*g, "_b").orderBy(*orders)
    return (
        bucketed.withColumn("_rn", F.row_number().over(w))
        .join(offsets, on=g + ["_b"], how="inner")
        .withColumn(name, (F.col("_off") + F.col("_rn") - 1).cast("long"))
        .drop("_key", "_b", "_rn", "_off")
    )


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    group_cols: Sequence[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` of ``sum_cols`` in ``order_col`` order.

    ``order_col`` must be numeric and unique within a group (aggregate ties
    first).  Used for cumulative shares and ROC / precision-recall tables.
    """
    g = list(group_cols)
    key = -F.col(order_col).cast("double") if descending else F.col(order_col).cast("double")
    keyed = _fixed(df.withColumn("_key", key))
    bounds = _fixed(keyed.groupBy(*g).agg(_bucket_bounds(F.col("_key"), _bucket_count(df, buckets)).alias("_bounds")))
    bucketed = _attach(keyed, bounds, g).withColumn("_b", _bucket_index(F.col("_key"), F.col("_bounds"))).drop(
        "_bounds"
    )
    sizes = bucketed.groupBy(*g, "_b").agg(*[F.sum(c).alias(f"_bs_{c}") for c in sum_cols])
    wo = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *g, "_b", *[F.coalesce(F.sum(f"_bs_{c}").over(wo), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    w = Window.partitionBy(*g, "_b").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bucketed
    for c in sum_cols:
        out = out.withColumn(f"_in_{c}", F.sum(c).over(w))
    out = out.join(offsets, on=g + ["_b"], how="inner")
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_off_{c}") + F.col(f"_in_{c}"))
    return out.drop("_key", "_b", *[f"_in_{c}" for c in sum_cols], *[f"_off_{c}" for c in sum_cols])


def top_k_sum(df: DataFrame, value: str, k: Column, buckets: int | None = None) -> DataFrame:
    """Sum of the ``k`` largest values of ``value`` (ties do not change it).

    ``k`` is an expression over the row count ``n``.  Computed exactly by
    ranking distinct values (bucketed, as above) from the largest down and
    taking whole distinct values above the cut plus part of the value at the
    cut.  Returns one row: ``n``, ``k``, ``top_sum``, ``total``.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_c"), F.sum("_v").alias("_s"))
    ranked = running_sums(counted, "_v", ["_c", "_s"], descending=True, buckets=buckets)
    totals = vals.agg(F.count(F.lit(1)).alias("n"), F.sum("_v").alias("total")).withColumn("k", k)
    cut = totals.select("k").scalar()
    # Distinct values wholly inside the top k, plus the share of the value at the cut.
    before = F.col("cum__c") - F.col("_c")
    part = F.when(F.col("cum__c") <= cut, F.col("_s")).when(
        before < cut, (cut - before) * F.col("_v")
    ).otherwise(F.lit(0.0))
    top = ranked.select(F.sum(part)).scalar()
    return totals.select("n", "k", F.coalesce(top, F.lit(0.0)).alias("top_sum"), "total")


def equal_width_histogram(values: DataFrame, value, bins: int = 30) -> DataFrame:
    """Equal-width histogram of ``value``: ``bin, bin_start, bin_end, count``.

    Bin i covers [lo + i*w, lo + (i+1)*w) with w = (hi - lo) / bins; the last
    bin also holds the maximum.  If all values are equal the bins span
    value +- 0.5.  Every bin is returned, empty ones with 0; no rows when
    there are no values.  One pass for the bounds (a single-row aggregate)
    and one partial aggregation for the counts.
    """
    vals = values.select(col_(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    # The bounds are one value for the whole input: a scalar subquery.
    same = F.min("_v") == F.max("_v")
    bounds = vals.select(F.struct(
        F.when(same, F.min("_v") - 0.5).otherwise(F.min("_v")).alias("lo"),
        F.when(same, F.max("_v") + 0.5).otherwise(F.max("_v")).alias("hi"),
        F.count(F.lit(1)).alias("n"),
    )).scalar()
    lo = bounds.getField("lo")
    width = (bounds.getField("hi") - lo) / F.lit(float(bins))
    with_bounds = {"_lo": lo, "_w": width}
    rough = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int")
    # Correct rounding at bin edges so bin i is exactly [lo + i*w, lo + (i+1)*w).
    fixed = (
        F.when(F.col("_v") < F.col("_lo") + rough * F.col("_w"), rough - 1)
        .when(F.col("_v") >= F.col("_lo") + (rough + 1) * F.col("_w"), rough + 1)
        .otherwise(rough)
    )
    counts = (
        vals.withColumns(with_bounds)
        .select(F.least(F.greatest(fixed.cast("int"), F.lit(0)), F.lit(bins - 1)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # Every bin is reported, but only when there is at least one value.
    grid = values.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).withColumns(
        with_bounds
    ).where(bounds.getField("n") > 0)
    return (
        grid.join(counts, on="bin", how="left")
        .select(
            "bin",
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_start"),
            (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )
