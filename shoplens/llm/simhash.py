"""Near-duplicate documents by SimHash, linked through the anchors of a covering code.

A fingerprint has 64 bits; two documents are linked if few of them differ.  Of two
fingerprints at most ``d`` bits apart, one 32-bit half differs in at most d // 2
bits.  Anchors for a half are the words of a Hamming code, whose covering radius is
one: every 32-bit value has an anchor at distance one or less.  A value half-way
between two similar halves has one too, so both halves lie within the covering
radius plus their share of the threshold of the same anchor.  Each fingerprint is
sent to all anchors that near, and fingerprints are compared per anchor.

An anchor with very many fingerprints is divided by the anchors of the other half,
with the full threshold, which keeps every link.  Equal fingerprints are one from
the start, so a divided group is bounded whatever the data: at the usual threshold
of 4, under 3 million values of 8 bytes lie that near to two anchors.  An anchor
reports a star of links per cluster, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import chunks
from shoplens.session import scratch_folder

CROWDED = 4096  # fingerprints at one anchor beyond which it is divided


def _fingerprint(text: str, words: int) -> int:
    """Majority bits of the shingles' hashes, as a signed number."""
    import xxhash

    parts = text.encode("utf-8", "replace").lower().split()  # both ASCII only, on bytes
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = [0, *(ends[:-1].tolist())]
    last = max(1, len(parts) - words + 1)
    stops = (ends - 1).tolist()[-last:] if len(parts) >= words else [len(line)]
    view, digest = memoryview(line), xxhash.xxh64_intdigest
    hashes = np.array([digest(view[a:b], 42) for a, b in zip(starts, stops)], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 16):
        some = hashes[at : at + (1 << 16)]
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """The id and the signed 64-bit ``fingerprint`` of every whole text.

    Words are cut at ASCII white space after lower-casing A-Z.  A text with fewer
    words than a shingle is one shingle; a null or empty text has fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_fingerprint(t, words) for group in chunks(batch.column(1).to_pylist()) for t in group]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fingerprint long")
    return out.withColumnRenamed("id", id_col)


def anchors(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors: all code words within ``radius`` bits of each 32-bit value.

    The code is the Hamming code on the low 31 bits; the top bit is free.  The
    syndrome of a value (XOR of the places of its set bits, from 1 to 31) tells
    which changes lead to a code word.
    """
    changes: dict[int, list[tuple[int, int]]] = {0: [(0, 0)]}  # syndrome: (bits to flip, how many)
    seen = [(0, 0, 0, 0)]
    for _ in range(radius):
        seen = [
            (syndrome ^ bit, flips | 1 << (bit - 1), n + 1, bit)
            for syndrome, flips, n, last in seen for bit in range(last + 1, 32)
        ]
        for syndrome, flips, n, _ in seen:
            changes.setdefault(syndrome, []).append((flips, n))
    values = values.astype(np.uint32)
    syndromes = np.zeros(len(values), np.uint32)
    for bit in range(1, 32):
        syndromes ^= (values >> np.uint32(bit - 1) & np.uint32(1)) * np.uint32(bit)
    rows, found = [], []
    for syndrome, options in changes.items():
        own = np.flatnonzero(syndromes == syndrome)
        flips = [f for f, _ in options] + [f | 1 << 31 for f, n in options if n < radius]
        rows.append(np.repeat(own, len(flips)))
        found.append((values[own, None] ^ np.array(flips, np.uint32)[None, :]).ravel())
    return np.concatenate(rows), np.concatenate(found)


def _stars(members: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all members connected by at most ``bits`` differing bits."""
    left, out = members.astype(np.uint64), []
    while len(left) > 1:
        cluster, left = left[:1], left[1:]
        centre = int(cluster[0].astype(np.int64))
        while len(cluster) and len(left):
            near = np.bitwise_count(left ^ cluster[0]) <= bits
            cluster = np.concatenate([cluster[1:], left[near]])
            out += [(centre, x) for x in left[near].astype(np.int64).tolist()]
            left = left[~near]
    return out


def links(distinct: DataFrame, bits: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a, b`` that connect all ``fingerprint`` values at most ``bits`` apart.

    Each cluster at an anchor is one star, so there are fewer links than anchored
    fingerprints, and their connected components are those of all similar pairs.
    """
    near = 1 + (bits // 2 + 1) // 2
    far = 1 + (bits + 1) // 2

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                values = batch.column(0).slice(at, 20_000).to_numpy().view(np.uint64)
                for half, shift in ((0, 0), (1, 32)):
                    rows, found = anchors(values >> np.uint64(shift) & np.uint64(0xFFFFFFFF), near)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.astype(np.int64) * 2 + half), pa.array(values[rows].view(np.int64))],
                        ["anchor", "fingerprint"],
                    )

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5_000):
                anchor = batch.column(0).slice(at, 5_000).to_numpy()
                values = batch.column(1).slice(at, 5_000).to_numpy().view(np.uint64)
                other = values >> np.where(anchor % 2 == 0, 32, 0).astype(np.uint64) & np.uint64(0xFFFFFFFF)
                rows, found = anchors(other, far)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[rows]), pa.array(found.astype(np.int64)), pa.array(values[rows].view(np.int64))],
                    ["anchor", "second", "fingerprint"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for members in batch.column(0) for link in _stars(members.values.to_numpy(), bits)]
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    anchored = distinct.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")
    sizes = anchored.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = scratch_folder(distinct.sparkSession, "anchors")
    sizes.write.parquet(shared)
    sizes = distinct.sparkSession.read.parquet(shared)
    few = anchored.join(sizes.where(F.col("n") <= crowded), "anchor", "left_semi").groupBy("anchor")
    many = anchored.join(sizes.where(F.col("n") > crowded), "anchor", "left_semi")
    many = many.mapInArrow(divide, "anchor long, second long, fingerprint long").groupBy("anchor", "second")
    groups = [g.agg(F.collect_list("fingerprint").alias("members")).select("members") for g in (few, many)]
    together = reduce(DataFrame.union, groups).where(F.size("members") > 1)
    return together.mapInArrow(compare, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it can reach, for all linked nodes.

    Every round hangs the larger neighbours of each node on its smallest one, then
    the same for the smaller ones.  Paths shrink fast, hot nodes lose their
    links early, and rounds end when nothing changes.
    """
    spark = edges.sparkSession

    def kept(df: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_folder(spark, "links")
        df.write.parquet(path)
        df = spark.read.parquet(path)
        return df, tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def hang(both: DataFrame, larger: bool) -> DataFrame:
        """both: (a, b) with a's neighbours b; new links (neighbour, smallest)."""
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = both.join(least, "a").where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("m"))
        out = out.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            out = out.union(least.select("a", F.col("m").alias("b")))
        return out.where("a != b").distinct()

    now, mark = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while mark != before:
        before = mark
        large = hang(now.union(now.select("b", "a")), True)
        now, mark = kept(hang(large, False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, the ``fingerprint`` (signed) and
    ``component_id``, the smallest id reachable, the row's own included.  A null id
    never becomes a component id unless all ids of the component are null.  Other
    input columns are left out.
    """
    spark = docs.sparkSession
    shared = scratch_folder(spark, "fingerprints")
    fingerprints(docs, id_col, text_col, words).select(F.col(id_col).alias("id"), "fingerprint").write.parquet(shared)
    rows = spark.read.parquet(shared)
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(links(first, bits))
    linked = first.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    named = linked.join(least, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
