"""Token files: ids of whole documents under one canonical, length-limited Huffman code.

Counts over the whole corpus give each id a code length; the lengths alone fix the
code, because codes are dealt in order of length and id.  A document's ids are one
stream of bits, cut into blocks of equal numbers of ids whose bit offsets are
stored, so blocks decode independently: a reader can start at any of them, and
many are decoded side by side through one lookup table.

The files are Parquet, so Spark writes and reads them on any store: documents in
ascending id order, and the code lengths in a folder beside them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tokens import Encoder, in_batches, kept, read_vocabulary
from shoplens.session import scratch_folder

LONGEST = 20  # bits of the longest code, and so of the lookup table's index
BLOCK = 256  # ids per block
CHUNK = 1 << 20  # ids coded at once


def code_lengths(counts: dict[int, int], longest: int = LONGEST) -> dict[int, int]:
    """Optimal code lengths of at most ``longest`` bits (package-merge)."""
    if len(counts) == 1:
        return dict.fromkeys(counts, 1)
    symbols = sorted(counts, key=lambda s: (counts[s], s))
    leaves = [(counts[s], i, None) for i, s in enumerate(symbols)]
    level = leaves
    for _ in range(longest - 1):
        pairs = [(a[0] + b[0], -1, (a, b)) for a, b in zip(level[::2], level[1::2])]
        level = list(heapq.merge(leaves, pairs, key=lambda x: x[0]))
    lengths = [0] * len(symbols)
    rest = level[: 2 * len(symbols) - 2]
    while rest:
        _, symbol, pair = rest.pop()
        if pair is None:
            lengths[symbol] += 1
        else:
            rest += pair
    return dict(zip(symbols, lengths))


class Code:
    """Arrays for coding and decoding, from code lengths by id."""

    def __init__(self, lengths: dict[int, int]):
        order = sorted(lengths, key=lambda s: (lengths[s], s))
        self.bits = max(lengths.values(), default=1)
        self.lengths = np.zeros(max(lengths, default=0) + 1, np.int64)
        self.codes = np.zeros(len(self.lengths), np.uint64)
        sizes = np.array([lengths[s] for s in order], np.int64)
        steps = np.left_shift(1, self.bits - sizes)
        starts = np.cumsum(steps) - steps
        self.lengths[order] = sizes
        self.codes[order] = (starts >> (self.bits - sizes)).astype(np.uint64)
        self.symbols = np.repeat(np.array(order, np.uint32), steps)
        self.sizes = np.repeat(sizes.astype(np.uint8), steps)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[list[int]]]:
        """Bits and block offsets per document; ``counts`` says how many ids each has."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        last = np.cumsum(counts)
        totals = np.diff(ends[last - 1], prepend=0)
        width = -(-totals // 8)  # whole bytes per document
        starts = np.cumsum(width) - width
        shift = starts * 8 - (np.cumsum(totals) - totals)
        at = ends - sizes + np.repeat(shift, counts)
        word, bit = at >> 5, (at & 31).astype(np.uint64)
        pieces = self.codes[ids] << (np.uint64(64) - bit - sizes.astype(np.uint64))
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(pieces, heads)  # bits don't overlap, so adding joins them
        words = np.zeros(int(width.sum()) // 4 + 3, np.uint64)
        words[word[heads]] += sums >> np.uint64(32)
        words[word[heads] + 1] += sums & np.uint64(0xFFFFFFFF)
        data = words.astype(">u4").tobytes()
        blocks = [
            (at[b - n : b : BLOCK] - 8 * s).tolist() for b, n, s in zip(last.tolist(), counts.tolist(), starts.tolist())
        ]
        return [data[s : s + w] for s, w in zip(starts.tolist(), width.tolist())], blocks

    def decode(self, data: list[bytes], blocks: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """All ids of the documents, one after another."""
        joined = np.frombuffer(b"".join(data) + bytes(8), np.uint8).astype(np.uint32)
        window = joined[:-3] << 24 | joined[1:-2] << 16 | joined[2:-1] << 8 | joined[3:]
        width = np.array([len(d) for d in data], np.int64)
        each = np.array([len(b) for b in blocks], np.int64)
        at = np.concatenate(blocks).astype(np.int64) + np.repeat((np.cumsum(width) - width) * 8, each)
        out = np.zeros(int(counts.sum()), np.uint32)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(each) - each, each)
        to = np.repeat(np.cumsum(counts) - counts, each) + nth * BLOCK
        size = np.minimum(BLOCK, np.repeat(counts, each) - nth * BLOCK)
        order = np.argsort(-size, kind="stable")
        at, to, size = at[order], to[order], size[order]
        active = np.searchsorted(-size, -np.arange(BLOCK), "left")  # blocks longer than each step
        for step, n in enumerate(active.tolist()):
            if not n:
                break
            own = at[:n]
            index = (window[own >> 3] >> (32 - self.bits - (own & 7)).astype(np.uint32)) & np.uint32((1 << self.bits) - 1)
            out[to[:n] + step] = self.symbols[index]
            own += self.sizes[index]
        return out


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Ranges of documents with about CHUNK ids together."""
    first, held = 0, 0
    for i, n in enumerate(sizes):
        held += n
        if held >= CHUNK or i + 1 == len(sizes):
            yield first, i + 1
            first, held = i + 1, 0


def _short(ids: bytes) -> tuple[bool, bytes]:
    """Two bytes an id are enough for most vocabularies and halve what is kept in between."""
    wide = np.frombuffer(ids, "<u4")
    narrow = wide.astype("<u2")
    return (True, ids) if (narrow != wide).any() else (False, narrow.tobytes())


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write ``folder``/documents and ``folder``/code.

    A null or empty text is its end id alone.  Rows with a null id come first;
    repeated rows are all written.  An empty table gives files without rows.
    """
    spark = docs.sparkSession
    shared_words = docs.sparkSession.sparkContext.broadcast({"vocabulary": read_vocabulary(tokenizer_file)})
    id_type = docs.schema[id_col].dataType.simpleString()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(shared_words, "encoder", lambda: Encoder(shared_words.value["vocabulary"], end_id))
        for batch in batches:
            ids = encoder.encode(batch.column(1).to_pylist())
            rows = ((key, *_short(own)) for key, own in zip(batch.column(0).to_pylist(), ids))
            yield from in_batches(rows, pa.schema([("id", batch.column(0).type), ("wide", pa.bool_()), ("ids", pa.binary())]))

    shared = scratch_folder(spark, "token-ids")
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        tokenize, f"id {id_type}, wide boolean, ids binary"
    ).write.option("compression", "zstd").parquet(shared)
    tokens = spark.read.parquet(shared)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for wide, ids in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.bincount(np.frombuffer(ids, "<u4" if wide else "<u2"), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = tokens.select("wide", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    lengths = code_lengths(dict(map(tuple, counts.collect())))  # at most one row per vocabulary entry
    spark.createDataFrame(sorted(lengths.items()), "token int, bits int").coalesce(1).write.parquet(f"{folder}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            key, wide, ids = (c.to_pylist() for c in batch.columns)
            arrays = [np.frombuffer(x, "<u4" if w else "<u2") for w, x in zip(wide, ids)]
            for a, b in _groups([len(x) for x in arrays]):
                counts = np.array([len(x) for x in arrays[a:b]], np.int64)
                data, blocks = code.encode(np.concatenate(arrays[a:b]), counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[a:b], batch.column(0).type), pa.array(counts), pa.array(blocks, pa.list_(pa.int64())), pa.array(data, pa.binary())],
                    ["id", "n_tokens", "blocks", "bits"],
                )

    # Ranges are sampled from the rows that are sorted: sorting before coding codes each document once.
    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id")
    coded = ordered.mapInArrow(encode, f"id {id_type}, n_tokens long, blocks array<long>, bits binary")
    coded.write.parquet(f"{folder}/documents")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents").withColumn("file", F.col("_metadata.file_name"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode token files: ``file``, ``id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    lengths = dict(map(tuple, spark.read.parquet(f"{folder}/code").collect()))  # one row per vocabulary entry
    rows = _documents(spark, folder)
    id_type = rows.schema["id"].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            sizes = batch.column(2).to_pylist()
            for a, b in _groups(sizes):
                part = batch.slice(a, b - a)
                counts = np.array(sizes[a:b], np.int64)
                blocks = [np.array(x, np.int64) for x in part.column(3).to_pylist()]
                ids = code.decode(part.column(4).to_pylist(), blocks, counts).tobytes()
                ends = np.cumsum(counts) * 4
                own = [ids[e - 4 * n : e] for e, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(own, pa.binary())], ["file", "id", "n_tokens", "ids"])

    return rows.select("file", "id", "n_tokens", "blocks", "bits").mapInArrow(
        decode, f"file string, id {id_type}, n_tokens long, ids binary"
    )


def with_starts(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``start``, the ids of all documents before it, to rows of ``read_token_files``.

    Files hold ascending ranges of document ids, so a file's start is the sum of the
    files before it.  Drop ``ids`` first: the rows are sorted per file.
    """
    files = _documents(rows.sparkSession, folder).groupBy("file").agg(F.min("id").alias("first"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    order = [F.col(c) for c in rows.columns if c not in ("file", "id")]
    within = Window.partitionBy("file").orderBy(F.col("id").asc_nulls_first(), *order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("upto", F.sum("n_tokens").over(within)).join(files, "file").withColumn(
        "start", F.col("before") + F.col("upto") - F.col("n_tokens")
    ).drop("upto", "before")
