"""Pack documents into training sequences by large-item matching and best fit.

Texts are encoded, cut into pieces no longer than a sequence, and the pieces are
packed.  Sizes are whole numbers up to the sequence length, so the plan needs
only how many pieces there are of each size: a histogram whose size depends on
the sequence length, not on the data.

Pieces above a third of a sequence fit at most twice into one.  They are matched
greedily, the longest with the longest that still fits beside it.  Shorter pieces
follow from long to short, each into the smallest gap that holds it.  The plan is
a list of runs ("pieces 1000 to 4999 of size 310 go two each into sequences from
7000 on"), and every piece finds its place from its rank among pieces of its size.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tokens import Encoder, in_batches, kept, read_vocabulary
from shoplens.session import scratch_folder

KNOWN_WORDS = 150_000  # kept by each worker while the sorts that follow need the memory
BLOCK_BITS = 14  # pieces of one size are ranked in blocks of this many bits of their row number


def token_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096, id_col: str = "doc_id",
    text_col: str = "text", known_words: int = KNOWN_WORDS,
) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and cut it into pieces.

    Returns the id, ``piece`` (from 0), ``start`` (ids of the document before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit).  A null or empty
    text is its end id alone.  Only documents longer than ``capacity`` are cut.
    Each worker remembers the ids of ``known_words`` words: more save time, fewer
    leave memory to sorts that carry the ids.
    """
    shared_words = docs.sparkSession.sparkContext.broadcast({"vocabulary": read_vocabulary(tokenizer_file)})
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(shared_words, "encoder", lambda: Encoder(shared_words.value["vocabulary"], end_id, known_words))
        for batch in batches:
            ids = encoder.encode(text.as_py() for text in batch.column(1))
            rows = (
                (key, i, i * capacity, min(capacity, len(all_) // 4 - i * capacity), all_[4 * i * capacity : 4 * (i + 1) * capacity])
                for key, all_ in zip(batch.column(0).to_pylist(), ids)
                for i in range(-(-len(all_) // (4 * capacity)))
            )
            yield from in_batches(rows, pa.schema([
                ("id", batch.column(0).type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
            ]))

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, f"id {id_type}, piece int, start long, length long, ids binary"
    )
    return out.withColumnRenamed("id", id_col)


def plan_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs (size, first rank, pieces, first sequence, pieces per sequence, offset)."""
    left = {size: n for size, n in counts.items() if n}
    ranks = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, sequences)
    open_gaps: list[int] = []
    sequences = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(open_gaps, gap)
            gaps[gap].append((first, n))

    def put(size: int, pieces: int, first: int, each: int, offset: int) -> None:
        runs.append((size, ranks[size], pieces, first, each, offset))
        ranks[size] += pieces
        left[size] -= pieces

    large = sorted(size for size in left if 3 * size > capacity)
    while large:
        size = large[-1]
        if not left[size]:
            large.pop()
            continue
        at = bisect.bisect_right(large, capacity - size) - 1
        if at >= 0 and large[at] == size and left[size] == 1:
            at -= 1  # a piece is no mate of its own
        mate = large[at] if at >= 0 else None
        if mate is None:
            n = left[size]
            put(size, n, sequences, 1, 0)
            leave(capacity - size, sequences, n)
        elif mate == size:
            n = left[size] // 2
            put(size, 2 * n, sequences, 2, 0)
            leave(capacity - 2 * size, sequences, n)
        else:
            n = min(left[size], left[mate])
            put(size, n, sequences, 1, 0)
            put(mate, n, sequences, 1, size)
            if not left[mate]:
                large.remove(mate)
            leave(capacity - size - mate, sequences, n)
        sequences += n

    def fill(size: int, gap: int, first: int, n: int) -> None:
        """Put pieces of one size into ``n`` equal gaps, as many in each as fit."""
        each = gap // size
        full = min(n, left[size] // each)
        if full:
            put(size, full * each, first, each, capacity - gap)
            leave(gap - each * size, first, full)
        rest = left[size] if full < n else 0
        if rest:
            put(size, rest, first + full, rest, capacity - gap)
            leave(gap - rest * size, first + full, 1)
            full += 1
        leave(gap, first + full, n - full)

    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect.bisect_left(open_gaps, size)
            if at < len(open_gaps):
                gap = open_gaps[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-left[size] // (capacity // size))
                sequences += n
            fill(size, gap, first, n)
    return runs


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (gapless from 0) to every piece.

    Lengths must lie between 1 and ``capacity``; other rows, nulls included, get
    null in both columns.  All other columns stay as they are; columns of these two
    names are replaced.  The input is
    written once to the session's shared folder, because it is read twice.
    """
    spark = pieces.sparkSession
    shared = scratch_folder(spark, "pieces")
    # Written with the rows, so that a repeated task finds the same numbers.
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(shared)
    rows = spark.read.parquet(shared).withColumn("_block", F.shiftright("_row", BLOCK_BITS))
    fits = F.col(length_col).between(1, capacity)
    parts = rows.where(fits).groupBy(F.col(length_col).cast("int").alias("_size"), "_block").agg(F.count(F.lit(1)).alias("_n"))
    counts = parts.groupBy("_size").agg(F.sum("_n")).collect()  # at most ``capacity`` rows
    runs = plan_runs(dict(map(tuple, counts)), capacity)
    # A run is needed per size and kind of gap: bounded by the capacity, whatever the data.
    plan = spark.createDataFrame(
        runs, "_size int, _first long, _pieces long, _sequence long, _each long, _at long"
    )
    before = Window.partitionBy("_size").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_size", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_size", "_block").orderBy("_row")
    ranked = (
        rows.withColumn("_size", F.when(fits, F.col(length_col)).cast("int"))
        .withColumn("_rank", F.row_number().over(within) - 1)
        .join(parts, ["_size", "_block"], "left")
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
    )
    run = (
        (ranked["_size"] == plan["_size"]) & (F.col("_rank") >= F.col("_first"))
        & (F.col("_rank") < F.col("_first") + F.col("_pieces"))
    )
    nth = F.col("_rank") - F.col("_first")
    return ranked.join(F.broadcast(plan), run, "left").select(
        *[ranked[c] for c in pieces.columns if c not in ("sequence_id", "offset")],
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
        (F.col("_at") + nth % F.col("_each") * ranked["_size"]).cast("long").alias("offset"),
    )
