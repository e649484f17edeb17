"""Find benchmark passages in training documents with spaced-seed hashing.

A seed is a mask over neighbouring words: it hashes some positions and ignores the
others.  Two passages that differ in an ignored word still share the seed, so a few
masks catch passages in which words were replaced.  The masks below hit every
stretch of ``WINDOW`` words with at most two replaced ones.  Shorter items have
masks of their own, and documents are searched with those only if there are such items.

The benchmark's seeds also fill a bit filter of fixed size, which tasks use to drop
nearly all document seeds before anything is shuffled.  The rest is joined by hash
with the benchmark's, and the words around each hit are compared: a hit counts if
some stretch of ``WINDOW`` aligned words holds it and agrees in ``MIN_SHARE`` of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import chunks

MASKS = ("11101011", "11001111")
WINDOW = 13  # words of the shortest overlap that counts; shorter items count whole
MIN_SHARE = 0.8
SHORT = (1, 2, 3, 4, 5, 7, 10)  # lengths with masks of their own; items in between use the next shorter one's
FILTER_BITS = 24
MAX_HITS = 50_000  # rows of one batch


def masks_for(n: int) -> list[str]:
    """Masks that hit every item of ``n`` words in which no more are replaced than ``MIN_SHARE`` accepts.

    A short item is divided into parts, more than can hold replaced words, and each
    mask leaves out as many parts as there may be such words.
    """
    if n >= WINDOW:
        return list(MASKS)
    size = max((s for s in SHORT if s <= n), default=0)
    replaced = size - math.ceil(MIN_SHARE * size)
    parts = 2 * replaced + 1
    return sorted({
        "".join("0" if i * parts // size in out else "1" for i in range(size)).strip("0")
        for out in combinations(range(parts), replaced) if size
    })


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, end to end, and where each text starts (and the last ends).

    Words are lower case and without punctuation.  A text without words has one empty word.
    """
    from pandas.util import hash_array

    plain = pc.replace_substring_regex(pc.utf8_lower(pa.array(texts, pa.large_string())), r"[^\pL\pN_]+", " ")
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(plain))
    words = split.flatten().dictionary_encode()
    distinct = hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return distinct[words.indices.to_numpy()], split.offsets.to_numpy()


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The seed that starts at each word."""
    n = len(words) - len(mask) + 1
    seeds = np.full(max(n, 0), len(mask) + sum(1 << i for i, m in enumerate(mask) if m == "1"), np.uint64)
    for i, used in enumerate(mask):
        if used == "1" and n > 0:
            seeds = (seeds ^ words[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            seeds ^= seeds >> np.uint64(29)
    return seeds


def _around(words: np.ndarray, at: np.ndarray, first: np.ndarray, end: np.ndarray, span: int) -> np.ndarray:
    """Words from WINDOW before each seed to WINDOW after it; 0 outside its text."""
    places = at[:, None] + np.arange(-WINDOW, WINDOW + span)
    inside = (places >= first[:, None]) & (places < end[:, None])
    return np.where(inside, words[places.clip(0, len(words) - 1)].astype(np.uint32) | np.uint32(1), np.uint32(0))


def _bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of the filter for each seed."""
    low = np.uint64((1 << FILTER_BITS) - 1)
    return seeds & low, seeds >> np.uint64(64 - FILTER_BITS)


def _ends(seeds: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where each seed of a text comes first and last."""
    order = np.lexsort((seeds, owner))  # stable, so places stay in order
    change = (np.diff(seeds[order]) != 0) | (np.diff(owner[order]) != 0)
    edge = np.ones(min(1, len(seeds)), bool)
    return np.sort(order[np.concatenate([edge, change]) | np.concatenate([change, edge])])


def _seed_rows(table: DataFrame, id_col: str, text_col: str, name: str, allowed: bytes | None, lengths: list[int]) -> DataFrame:
    """Seeds of every whole text with the words around them.

    Without ``allowed`` the texts are items, each with the masks for its length.
    Otherwise they are documents, which get the masks for all ``lengths`` of items and
    keep the seeds in ``allowed`` only.
    """
    span = max(map(len, MASKS))
    users: dict[str, list[int]] = {}  # lengths of items by mask
    for n in lengths:
        for mask in masks_for(n):
            users.setdefault(mask, []).append(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = None if allowed is None else np.unpackbits(np.frombuffer(allowed, np.uint8), bitorder="little")
        empty = _words([""])[0]
        for batch in batches:
            keys, done = batch.column(0), 0
            for group in chunks(batch.column(1).to_pylist()):
                words, starts = _words(group)
                sizes = np.where(words[starts[:-1]] == empty, 0, np.diff(starts).clip(max=WINDOW))
                for mask, used_by in users.items():
                    seeds = _seeds(words, mask)
                    if filled is None:
                        at = np.flatnonzero(np.repeat(np.isin(sizes, used_by), np.diff(starts))[: len(seeds)])
                    else:
                        a, b = _bits(seeds)
                        at = np.flatnonzero(filled[a] & filled[b])
                    owner = np.searchsorted(starts, at, "right") - 1
                    whole = at + len(mask) <= starts[owner + 1]  # a seed lies in one text
                    at, owner = at[whole], owner[whole]
                    if filled is not None and "0" not in mask and max(used_by) == len(mask):
                        # The seed is the whole item, so what is around it doesn't matter.
                        ends = _ends(seeds[at], owner)
                        at, owner = at[ends], owner[ends]
                    first, end = starts[owner], starts[owner + 1]
                    for i in range(0, len(at), MAX_HITS):
                        part = slice(i, i + MAX_HITS)
                        around = _around(words, at[part], first[part], end[part], span)
                        yield pa.RecordBatch.from_arrays(
                            [keys.take(pa.array(owner[part] + done)), pa.array(seeds[at[part]].view(np.int64)),
                             pa.array((at - first)[part], pa.int32()), pa.array((end - first)[part], pa.int32()),
                             pa.array([row.tobytes() for row in around], pa.binary())],
                            ["id", "seed", "at", "n", "around"],
                        )
                done += len(group)

    kind = table.schema[id_col].dataType.simpleString()
    rows = table.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, seed long, at int, n int, around binary"
    )
    return rows.select("seed", *[F.col(c).alias(f"{name}_{c}") for c in ("id", "at", "n", "around")])


def _agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep hits that lie in a stretch of aligned words that agree well enough."""
    for batch in batches:
        mine, other = (
            np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
            for c in ("doc_around", "item_around")
        )
        same = np.pad(np.cumsum((mine == other) & (mine > 0), axis=1), ((0, 0), (1, 0)))
        need = np.minimum(WINDOW, batch.column("item_n").to_numpy())
        best = np.zeros(batch.num_rows, np.int64)
        rows = np.arange(batch.num_rows)
        for start in range(1, WINDOW + 1):
            best = np.maximum(best, same[rows, start + need] - same[rows, start])
        yield batch.filter(pa.array(best >= MIN_SHARE * need)).select(["doc_id", "item_id", "doc_at"])


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per such pair.

    Returns the document's id, the item's id, and ``first_word`` and ``last_word``, the
    starts of the first and last seed of the overlap (words counted from 0).  Null and
    empty texts hold nothing.  Short items count whole, so an item of one word is found
    in every document with that word.  Repeated rows give one row.
    """
    items = _seed_rows(benchmark, item_id_col, item_text_col, "item", None, list(range(1, WINDOW + 1)))
    bits = items.select(F.explode(F.array(
        F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1), F.shiftrightunsigned("seed", 64 - FILTER_BITS),
        F.least("item_n", F.lit(WINDOW)) + (1 << FILTER_BITS),  # beyond the filter: which lengths there are
    )).alias("bit")).groupBy(F.shiftright("bit", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 31 AS int))")).alias("bits")
    )
    filled = np.zeros((1 << (FILTER_BITS - 5)) + 1, np.uint32)
    for word, value in bits.collect():  # the filter's size bounds this, not the benchmark's
        filled[word] = value
    lengths = [n for n in range(1, WINDOW + 1) if int(filled[-1]) >> n & 1]
    mine = _seed_rows(docs, id_col, text_col, "doc", filled[:-1].tobytes(), lengths)
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_id_col))]
    hits = mine.join(items, "seed").mapInArrow(_agree, f"doc_id {kinds[0]}, item_id {kinds[1]}, doc_at int")
    return hits.groupBy("doc_id", "item_id").agg(
        F.min("doc_at").alias("first_word"), F.max("doc_at").alias("last_word")
    ).withColumnsRenamed({"doc_id": id_col, "item_id": item_id_col})
