"""Rank all documents for a set of queries with Block-Max MaxScore.

Documents are gathered into shards of bounded size.  A shard holds a list of documents
for every term of the queries, in packed blocks, and per block the largest term
frequency and the least document length, which bound what the term can add to any
score in it.  Shards are searched on their own:

1. A query's lists are taken from the highest bound down.  As long as the bounds of the
   remaining lists together could still lift a new document into the results, the list is
   essential and is added to the scores whole.
2. After that no new document can enter.  The other lists only complete the scores of the
   candidates left, and a candidate whose bound falls short with the maximum of its block
   is rejected before the block is unpacked.

Each shard returns its best documents, and Spark merges these.  Queries go in blocks of
bounded size, each of which is searched against all documents.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.session import scratch_folder

TOP = 10
SHARD_BYTES = 32_000_000  # text of one shard; a longer document has a shard of its own
SHARD_DOCS = 50_000
BLOCK = 128  # documents of a term that share bounds
QUERY_BYTES = 4_000_000  # text of the queries that are searched together
# UTF-8 to terms: A-Z become small, and ASCII signs and controls become spaces.
TERM_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
LISTS = "term string, n int, last binary, most binary, least binary, blocks array<binary>"


def split_terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _pack(numbers: np.ndarray) -> bytes:
    """The width of the numbers in bytes, then the numbers."""
    width = next(w for w in (1, 2, 4) if w == 4 or int(numbers.max()) < 1 << 8 * w)
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _unpack(data: bytes, count: int) -> tuple[np.ndarray, int]:
    """The numbers and the length of their packed form."""
    return np.frombuffer(data, f"<u{data[0]}", count, 1).astype(np.int64), 1 + data[0] * count


def _index(term: bytes, at: list[int], often: list[int], lengths: np.ndarray) -> dict:
    """The list of one term: documents in order, their frequencies, and bounds per block."""
    docs, often = np.array(at), np.array(often)
    starts = np.arange(0, len(docs), BLOCK)
    gaps = np.diff(docs, prepend=0)
    gaps[starts] = 0
    return {
        "term": term.decode(), "n": len(docs),
        "last": docs[np.append(starts[1:] - 1, len(docs) - 1)].astype("<u4").tobytes(),
        "most": np.maximum.reduceat(often, starts).astype("<u4").tobytes(),
        "least": np.minimum.reduceat(lengths[docs], starts).astype("<u4").tobytes(),
        "blocks": [
            int(docs[s]).to_bytes(4, "little") + _pack(gaps[s : s + BLOCK]) + _pack(often[s : s + BLOCK]) for s in starts
        ],
    }


def build_shards(docs: DataFrame, terms: set[bytes], id_col: str, text_col: str) -> DataFrame:
    """One row per shard: the ids and lengths of its documents and the lists of ``terms``.

    Documents of a shard are in ascending order of their ids, nulls first, so that of two
    equal scores the first counts.  Documents without terms are left out.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("ids", T.ArrayType(kind)), T.StructField("lengths", T.BinaryType()),
                           T.StructField("total", T.LongType()),
                           T.StructField("lists", T.ArrayType(T.StructType.fromDDL(LISTS)))])

    def shard(ids: list[pa.Array], lengths: list[int], counts: list[Counter]) -> pa.RecordBatch:
        all_ids = pa.concat_arrays(ids)
        order = pc.array_sort_indices(all_ids, order="ascending", null_placement="at_start")
        sizes = np.array(lengths)[order.to_numpy()]
        found = defaultdict(lambda: ([], []))
        for place, old in enumerate(order.to_pylist()):
            for term, often in counts[old].items():
                found[term][0].append(place)
                found[term][1].append(often)
        lists = [_index(term, *found[term], sizes) for term in sorted(found)]
        fields = [("term", pa.string()), ("n", pa.int32()), ("last", pa.binary()), ("most", pa.binary()),
                  ("least", pa.binary()), ("blocks", pa.list_(pa.binary()))]
        sorted_ids = all_ids.take(order)
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(sorted_ids)], pa.int32()), sorted_ids),
            pa.array([sizes.astype("<u4").tobytes()], pa.binary()), pa.array([int(sizes.sum())]),
            pa.array([lists], pa.list_(pa.struct(fields))),
        ], ["ids", "lengths", "total", "lists"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, counts, size = [], [], [], 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                words = split_terms(text.as_py())
                if not words:
                    continue
                ids.append(batch.column(0).slice(i, 1))
                lengths.append(len(words))
                counts.append(Counter(filter(terms.__contains__, words)))
                size += len(text.as_py())
                if size >= SHARD_BYTES or len(lengths) >= SHARD_DOCS:
                    yield shard(ids, lengths, counts)
                    ids, lengths, counts, size = [], [], [], 0
        if lengths:
            yield shard(ids, lengths, counts)

    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(build, schema)


def saturate(often: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """How much of its weight a term adds, in millionths: more if frequent, less in long documents."""
    return 1_000_000_000 * often // (1000 * often + 8 * scale)


class TermList:
    """One term's documents in a shard; blocks are unpacked when first needed."""

    def __init__(self, row: dict, scale: np.ndarray, scale_of):
        self.blocks, self.scale, self.n, self.open = row["blocks"], scale, row["n"], {}
        self.last = np.frombuffer(row["last"], "<u4").astype(np.int64)
        most = np.frombuffer(row["most"], "<u4").astype(np.int64)
        self.most = saturate(most, scale_of(np.frombuffer(row["least"], "<u4")))

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and what the term adds to each, in units of its weight."""
        if number not in self.open:
            data, count = self.blocks[number], min(BLOCK, self.n - number * BLOCK)
            gaps, size = _unpack(data[4:], count)
            often, _ = _unpack(data[4 + size :], count)
            docs = int.from_bytes(data[:4], "little") + np.cumsum(gaps)
            self.open[number] = docs, saturate(often, self.scale[docs])
        return self.open[number]

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        if -1 not in self.open:
            parts = [self.block(i) for i in range(len(self.blocks))]
            self.open[-1] = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        return self.open[-1]


def best(lists: list[tuple[int, TermList]], docs: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` documents of a shard by score, then place, and their scores above 0.

    ``lists`` pairs each term's weight in the query with its list.
    """
    lists = sorted(lists, key=lambda pair: -pair[0] * int(pair[1].most.max()))
    bounds = [weight * int(found.most.max()) for weight, found in lists]
    rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what the lists from here on can add
    scores = np.zeros(docs, np.int64)
    least, at = 1, 0

    def reached(values: np.ndarray) -> int:
        return max(least, int(np.partition(values, -top)[-top])) if len(values) >= top else least

    while at < len(lists) and rest[at] >= least:
        weight, found = lists[at]
        where, part = found.whole()
        scores[where] += weight * part
        least, at = reached(scores), at + 1
    left = np.flatnonzero(scores)
    for i in range(at, len(lists)):
        weight, found = lists[i]
        left = left[scores[left] + rest[i] >= least]
        number = np.searchsorted(found.last, left)
        inside = number < len(found.last)
        bound = np.where(inside, weight * found.most[np.minimum(number, len(found.last) - 1)], 0)
        keep = scores[left] + bound + rest[i + 1] >= least
        left, number = left[keep], number[keep]
        for block in np.unique(number[number < len(found.last)]):
            where, part = found.block(int(block))
            mine = left[number == block]
            place = np.minimum(np.searchsorted(where, mine), len(where) - 1)
            hit = where[place] == mine
            scores[mine[hit]] += weight * part[place[hit]]
        least = reached(scores[left])
    left = left[scores[left] >= least]
    order = np.lexsort((left, -scores[left]))[:top]
    return left[order], scores[left[order]]


def search_block(
    docs: DataFrame, queries: DataFrame, top: int, id_col: str, text_col: str, query_id: str, query_text: str
) -> DataFrame:
    """The best documents of every shard for the queries, which fit into memory."""
    spark = docs.sparkSession
    rows = queries.select(F.col(query_id), F.col(query_text).cast("string")).collect()
    asked = [Counter(split_terms(row[1])) for row in rows]
    path = scratch_folder(spark, "search-shards")
    build_shards(docs, set().union(*asked), id_col, text_col).write.parquet(path)
    shards = spark.read.parquet(path)
    sizes = shards.agg(F.sum(F.size("ids")), F.sum("total")).first()
    number, total = (sizes[0] or 0), (sizes[1] or 1)
    having = shards.select(F.inline("lists")).groupBy("term").agg(F.sum("n").alias("n"))
    weights = {
        row["term"].encode(): math.floor(1000 * math.log((2 * number + 2) / (2 * row["n"] + 1))) for row in having.collect()
    }

    def scale_of(lengths: np.ndarray) -> np.ndarray:
        """Document length against the mean, in hundredths; in Python's integers, which can't overflow."""
        return np.array([25 + 75 * n * number // total for n in lengths.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch["ids"][i].values
                scale = scale_of(np.frombuffer(batch["lengths"][i].as_py(), "<u4"))
                lists = {row["term"].encode(): TermList(row, scale, scale_of) for row in batch["lists"][i].as_py()}
                query, place, score = [], [], []
                for q, terms in enumerate(asked):
                    used = [(weights[t] * times, lists[t]) for t, times in terms.items() if t in lists and weights[t] > 0]
                    found, scores = best(used, len(ids), top)
                    query += [q] * len(found)
                    place += found.tolist()
                    score += scores.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int32()), ids.take(pa.array(place, pa.int64())), pa.array(score, pa.int64())],
                    ["_query", "_doc", "score"],
                )

    kind = T.StructType([T.StructField("_query", T.IntegerType()), T.StructField("_doc", docs.schema[id_col].dataType),
                         T.StructField("score", T.LongType())])
    found = shards.select("ids", "lengths", "lists").mapInArrow(search, kind)
    # Spark keeps the first rows of each task before it merges them.
    order = Window.partitionBy("_query").orderBy(F.desc("score"), "_doc")
    merged = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame(
        [(i, row[0]) for i, row in enumerate(rows)],
        T.StructType([T.StructField("_query", T.IntegerType()), T.StructField("_name", queries.schema[query_id].dataType)]),
    )
    return merged.join(F.broadcast(names), "_query").select(
        F.col("_name").alias(query_id), "rank", F.col("_doc").alias(id_col), "score"
    )


def search(
    docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``top`` documents for every query: its id, ``rank`` from 1, the document's id and ``score``.

    Scores are whole numbers and the same however documents are divided.  Rare terms weigh
    more, and a term repeated in the query counts again.  Equal scores go by ascending
    document id, nulls first.  Only scores above 0 count, so a query may have fewer rows or
    none; null and empty texts match nothing.  Each row of ``docs`` and ``queries`` counts,
    repeated ones too.  The ids' columns need different names.
    """
    size = queries.select(F.sum(F.octet_length(F.col(query_text).cast("string")))).first()[0] or 0
    parts = 1 + size // QUERY_BYTES
    if parts == 1:
        return search_block(docs, queries, top, id_col, text_col, query_id, query_text)
    part = F.pmod(F.xxhash64(query_id, query_text), F.lit(parts))
    found = [
        search_block(docs, queries.where(part == i), top, id_col, text_col, query_id, query_text) for i in range(parts)
    ]
    return reduce(DataFrame.unionByName, found)
