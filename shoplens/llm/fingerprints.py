"""Document fingerprints by consistent weighted sampling.

A document is its words with their counts as weights.  For each of ``SAMPLES``
positions every weighted term draws a value from gamma and uniform variables that
depend on the term alone, and the smallest value wins.  Two documents have the same
winner at a position with a probability equal to their generalised Jaccard
similarity (sum of the smaller weights over sum of the larger ones), so the share of
equal positions estimates it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 128
MAX_KNOWN = 1 << 16  # weighted terms whose draws are remembered


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of a splittable generator)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Sampler:
    """Signatures of texts; draws of weighted terms are kept while there is room."""

    def __init__(self, samples: int = SAMPLES):
        self.salts = _mix(np.arange(1, samples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.known: dict[tuple[str, int], int] = {}
        self.values = np.empty((MAX_KNOWN, samples), np.float32)
        self.signs = np.empty((MAX_KNOWN, samples), np.uint16)

    def _draw(self, terms: list[tuple[str, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Values and signs of weighted terms at all positions."""
        import xxhash

        names = np.array([xxhash.xxh64_intdigest(t) for t, _ in terms], np.uint64)
        log_weight = np.log(np.array([w for _, w in terms], np.float32))[:, None]
        seed = _mix(names[:, None] ^ self.salts)
        more = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
        part = lambda x, shift: ((x >> np.uint64(shift) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 24)
        # A gamma(2, 1) variable is minus the logarithm of a product of two uniform ones.
        r = -np.log(part(seed, 0) * part(seed, 24))
        c = -np.log(part(more, 0) * part(more, 24))
        beta = ((seed >> np.uint64(48)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 16)
        step = np.floor(log_weight / r + beta)
        # The value is c / (y e^r) with y = e^(r (step - beta)); its logarithm sorts alike.
        return np.log(c) - r * (step - beta + 1), (_mix(seed ^ step.astype(np.int64).view(np.uint64)) >> np.uint64(48)).astype(np.uint16)

    def signature(self, text: str) -> np.ndarray:
        """One 16-bit sign per position; a text without words has all zeros."""
        terms = list(Counter(text.lower().split()).items())
        best, signs = None, np.zeros(len(self.salts), np.uint16)
        for at in range(0, len(terms), 1 << 12):
            own = terms[at : at + (1 << 12)]
            new = [t for t in own if t not in self.known]
            if len(self.known) + len(new) > MAX_KNOWN:
                self.known.clear()
                new = own
            if new:
                first = len(self.known)
                self.values[first : first + len(new)], self.signs[first : first + len(new)] = self._draw(new)
                self.known.update(zip(new, range(first, first + len(new))))
            rows = np.array([self.known[t] for t in own])
            values = self.values[rows]
            winner = values.argmin(axis=0)
            value = values[winner, np.arange(len(winner))]
            sign = self.signs[rows[winner], np.arange(len(winner))]
            signs = sign if best is None else np.where(value < best, sign, signs)
            best = value if best is None else np.minimum(value, best)
        return signs


def _text(signature: np.ndarray) -> str:
    return signature.astype(">u2").tobytes().hex()


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the hexadecimal ``fingerprint`` of every whole text.

    A null text is an empty one; texts without words share one fingerprint.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            out = [_text(sampler.signature(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.string())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fingerprint string")
    return out.withColumnRenamed("id", id_col)


def splice_check(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprint every text and a copy whose second half comes from the next document.

    Documents go in descending order of id, nulls last, and the last is followed by
    the first.  The copy keeps the first half (rounded up) of a text and goes on with as
    many code points from the start of the next as it lost, or all it has.

    Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (estimated similarity to
    the copy and to the next document).  Repeated rows follow one another; a single
    document follows itself.

    Ids are dealt to ranges, and each range also gets the first document of the one
    after it, so each text is shuffled once and no task sees more than its range.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * parts  # a few per task even out their sizes
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    cuts = rows.select(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []
    # Range 0 holds the largest ids; ids equal to a cut lie in the range that it begins.
    larger = F.filter(F.lit(sorted(set(cuts))).cast("array<bigint>"), lambda cut: cut > F.col("id"))
    part = F.when(F.col("id").isNull(), len(cuts)).otherwise(F.size(larger))
    rows = rows.withColumn("part", part)
    heads = sorted(map(tuple, rows.groupBy("part").agg(F.max("id")).collect()))  # one row per range
    lead = [(heads[i - 1][0], head) for i, (_, head) in enumerate(heads)]
    table = spark.createDataFrame(lead, "before int, head long")
    placed = rows.join(F.broadcast(table), F.equal_null("id", "head"), "left")
    own, ahead = (F.struct(F.col(c).alias("part"), F.lit(late).alias("late")) for c, late in (("part", False), ("before", True)))
    dealt = placed.select("id", "text", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, ahead))).alias("p"))
    dealt = dealt.select("id", "text", "p.*").repartition(parts, "part").sortWithinPartitions(
        "part", "late", F.col("id").desc_nulls_last(), "text"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last = Sampler(), None
        for batch in batches:
            out = []
            for key, text, place, late in zip(*(c.to_pylist() for c in batch.columns)):
                own = sampler.signature(text)
                if last and last[2] == place:
                    before, signs, _, number = last
                    half = len(before) // 2
                    edited = before[: len(before) - half] + text[:half]
                    other = sampler.signature(edited)
                    out.append((number, len(before), sha256(edited.encode()).hexdigest(), _text(signs), _text(other),
                                float(np.mean(signs == other)), float(np.mean(signs == own))))
                last = None if late else (text, own, place, key)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["long", "long", "string", "string", "string", "double", "double"]
    return dealt.mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds)))).withColumnRenamed("id", id_col)
