"""Group spelling variants: words one letter apart, of which one is far more common.

Letters are hashed to a few symbols, which turns words into reduced words.  Words one
edit apart have reduced words at most one edit apart, so the full one-edit
neighbourhood of every reduced word (itself, deletions, replacements, insertions) is
looked up among all reduced words, and the original strings behind each hit are
compared.  Few symbols keep the neighbourhoods small: a word of nine letters has about
eighty neighbours with five symbols, but over five hundred with 26 letters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import scratch_folder

MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10
MAX_KNOWN = 100_000  # words that a task counts before passing them on
MAX_CELLS = 4_000_000  # neighbours generated at once
# Latin-1 text to words: A-Z become small, all but letters become spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def split_words(text: str) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, A-Z lower-cased."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            out = pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0):
                counts.update([word for word in split_words(text.as_py() or "") if len(word) >= min_letters])
                if len(counts) > MAX_KNOWN:
                    yield flush()
        yield flush()

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def symbols_for(words: int) -> int:
    """So many symbols that words of eight letters rarely share a reduced word by chance.

    The number changes how much work is done, not what is found.
    """
    return max(3, math.ceil(max(words, 1) ** (1 / 8)))


class Reducer:
    """Reduced words as 64-bit polynomial hashes, and those of their neighbourhoods."""

    def __init__(self, symbols: int):
        values = np.random.default_rng(1).integers(1, 1 << 63, symbols, np.uint64)
        letters = np.arange(256, dtype=np.uint64) * np.uint64(BASE) >> np.uint64(33)
        self.values = values
        self.of_letter = values[(letters % np.uint64(symbols)).astype(np.int64)]

    def _by_length(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of the words of each length, their symbols' values, and the powers of the base."""
        lengths = np.array([len(word) for word in words])
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            powers = np.cumprod(np.array([1] + [BASE] * int(length), np.uint64))
            step = max(1, MAX_CELLS // (int(length) * (2 * len(self.values) + 2) + 1))
            for start in range(0, len(at), step):
                part = at[start : start + step]
                letters = np.frombuffer(b"".join(words[i] for i in part), np.uint8).reshape(len(part), length)
                yield part, self.of_letter[letters], powers

    def codes(self, words: list[bytes]) -> np.ndarray:
        out = np.zeros(len(words), np.uint64)
        for at, values, powers in self._by_length(words):
            out[at] = (values * powers[:-1]).sum(axis=1, dtype=np.uint64)
        return out

    def neighbours(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of each reduced word's hash and those at most one edit away, its own included."""
        back = np.uint64(pow(BASE, -1, 1 << 64))
        for at, values, powers in self._by_length(words):
            terms = values * powers[:-1]
            before = np.concatenate([np.zeros((len(at), 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
            whole = before[:, -1:]
            after = whole - before
            placed = (powers[:, None] * self.values).ravel()  # each symbol at each place
            count = len(self.values)
            near = np.concatenate([
                whole,
                before[:, :-1] + after[:, 1:] * back,
                np.repeat(whole - terms, count, axis=1) + placed[: -count],
                np.repeat(before + after * np.uint64(BASE), count, axis=1) + placed,
            ], axis=1)
            near.sort(axis=1)
            new = np.concatenate([np.ones((len(at), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
            yield np.broadcast_to(whole, near.shape)[new], near[new]


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of all pairs of words one edit apart: ``word, near, near_n``.

    ``words`` holds distinct words with their number ``n`` and is read several times.
    Of two reduced words, only the one with the smaller hash looks for the other.
    """
    reducer = Reducer(symbols_for(words.count()))

    def latin(batch: pa.RecordBatch) -> list[bytes]:
        return [word.encode("latin-1") for word in batch["word"].to_pylist()]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array(reducer.codes(latin(batch)).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], codes], ["word", "n", "code"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, near in reducer.neighbours(latin(batch)):
                up = near >= codes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[up].view(np.int64)), pa.array(near[up].view(np.int64))], ["code", "near_code"]
                )

    path = scratch_folder(words.sparkSession, "reduced-words")
    words.select("word", "n").mapInArrow(reduce, "word string, n long, code long").write.parquet(path)
    reduced = words.sparkSession.read.parquet(path)
    around = reduced.groupBy("code").agg(F.min("word").alias("word")).select("word").mapInArrow(surround, "code long, near_code long")
    left = reduced.select("code", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = reduced.select(F.col("code").alias("near_code"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    once = (F.col("code") != F.col("near_code")) | (F.col("a") < F.col("b"))
    pairs = around.join(right, "near_code").join(left, "code").where(once & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def roots(links: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of ``form``s, for chains of up to ``steps`` links.

    Each round joins the links with themselves, which doubles how far they reach.
    """
    reach = links.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        reach = reach.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return reach


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """One row per word: how often it occurs, and the common word that it is a variant of.

    Words are runs of Latin letters, only A-Z lower-cased, of ``min_letters`` or more
    that occur ``min_count`` times or more in all texts.  ``n_near`` counts the words one
    inserted, deleted or replaced letter away.  ``form`` is the most frequent of them (the
    first in code-point order on ties) if it occurs at least ``ratio`` times as often, and
    ``form_n`` its number, else both are null; ``root`` follows the forms to the last.  Null
    and empty texts have no words, and other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead back to their word")
    spark = docs.sparkSession
    path = scratch_folder(spark, "words")
    count_words(docs, text_col, min_letters).where(F.col("n") >= min_count).write.parquet(path)
    words = spark.read.parquet(path)
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("_best"),
    )
    common = -F.col("_best.less") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("_best.form")).alias("form"), F.when(common, -F.col("_best.less")).alias("form_n"),
    )
    path = scratch_folder(spark, "forms")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    # Numbers grow by ``ratio`` with each link, which bounds the length of a chain.
    most = words.agg(F.max("n")).first()[0] or 1
    chains = roots(found.where("form IS NOT NULL"), math.ceil(math.log(most, ratio)))
    return found.join(chains, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
