"""Deal documents to shards with a consistent-hash ring and bounded loads.

Every shard owns many points (virtual nodes) on a ring of cells.  A document
hashes to a cell and belongs to the next point clockwise.  A shard takes no more
documents than its load bound; what overflows goes on clockwise to the next
shard with room.  The bounds add up to the number of documents, so every shard
fills up exactly and counts differ by one at most, while a change of the shard
count moves little more than the share of the shard that came or went.

Whole arcs of the ring overflow, not single rows: the walk needs the number of
documents per arc only, a table whose size depends on the ring alone.  Rows then
find their shard by their rank in the arc.  Only DataFrame functions touch rows,
and no text is shuffled.
"""

from __future__ import annotations

import bisect
import hashlib
import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def _ring(shards: int, points: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order, one per cell."""
    ring: dict[int, int] = {}
    for shard in range(shards):
        for point in range(points):
            digest = hashlib.sha256(f"{shard}/{point}".encode()).digest()
            ring.setdefault(int.from_bytes(digest[:8], "big") % CELLS, shard)
    return sorted(ring.items())


def _walk(ring: list[tuple[int, int]], counts: dict[int, int], shards: int) -> list[dict]:
    """Runs of ranks per arc with their shard and first slot.

    First every shard takes what its own arcs hold, up to its bound; then the
    overflow of each arc walks clockwise to the next shards with room.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken, runs, left = [0] * shards, [], []

    def take(arc: int, rank: int, n: int, shard: int) -> int:
        n = min(n, room[shard] - taken[shard])
        if n:
            runs.append({"arc": arc, "lo": rank, "hi": rank + n, "shard": shard, "slot0": taken[shard]})
            taken[shard] += n
        return n

    for arc, (_, shard) in enumerate(ring):
        n = counts.get(arc, 0)
        kept = take(arc, 0, n, shard)
        if kept < n:
            left.append((arc, kept, n))
    for arc, rank, n in left:
        step = arc
        while rank < n:
            step = (step + 1) % len(ring)
            rank += take(arc, rank, n - rank, ring[step][1])
    return runs


def assign_shards(
    docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text", points: int = 128
) -> DataFrame:
    """Assign every document to one of ``shards`` shards, counts at most one apart.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (place in the shard, gapless from 0).  A null text has
    no bytes and the checksum of an empty one.  Rows are told apart by id, size
    and checksum; repeated rows each get a slot.  An empty table gives an empty
    one.  Other input columns are left out.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
    )
    # Equal rows are counted first, so that many repeats of one row are one row here.
    cell = F.pmod(F.xxhash64("id", "size", "crc"), F.lit(CELLS)).cast("int")
    rows = rows.groupBy("id", "size", "crc").agg(F.count(F.lit(1)).alias("copies")).withColumn("cell", cell)

    ring = _ring(shards, points)
    ends = [at for at, _ in ring]
    arcs = [bisect.bisect_left(ends, at) % len(ring) for at in range(CELLS)]
    counts = rows.groupBy("cell").agg(F.sum("copies").alias("n")).collect()  # at most CELLS rows
    before, per_arc = {}, {}
    for cell_, n in sorted(map(tuple, counts)):
        arc = arcs[cell_]
        before[cell_] = per_arc.get(arc, 0)
        per_arc[arc] = before[cell_] + n
    runs = _walk(ring, per_arc, shards)

    # Cells and runs as one small table: what ranks of a cell go where.
    by_arc: dict[int, list[dict]] = {}
    for run in runs:
        by_arc.setdefault(run["arc"], []).append(run)
    plan = [
        [cell_, run["lo"] - start, run["hi"] - start, run["shard"], run["slot0"] - run["lo"] + start]
        for cell_, start in before.items()
        for run in by_arc[arcs[cell_]]
    ]
    table = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(plan)), "array<array<bigint>>")).alias("p"))
    table = table.select(*[F.col("p")[i].alias(c) for i, c in enumerate(("cell", "lo", "hi", "shard", "shift"))])

    in_cell = Window.partitionBy("cell").orderBy("id", "size", "crc")
    ranked = rows.withColumn("last", F.sum("copies").over(in_cell.rowsBetween(Window.unboundedPreceding, 0))).select(
        "id", "size", "crc", "cell",
        F.explode(F.sequence(F.col("last") - F.col("copies"), F.col("last") - 1)).alias("rank"),
    )
    fits = (ranked.cell == table.cell) & (F.col("rank") >= F.col("lo")) & (F.col("rank") < F.col("hi"))
    return ranked.join(F.broadcast(table), fits).select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"),
        F.col("shard").cast("int").alias("shard"), (F.col("rank") + F.col("shift")).alias("slot"),
    )
