"""A quality classifier: histogram gradient-boosted trees over document statistics.

Statistics of every text (shares of letters, signs and repeats, lengths of words and
lines) are what the trees see.  Fitting bins each statistic once and grows every tree
level from histograms of gradients.  The trees are complete, so a node's children
follow from its number, and a model is three small arrays that numpy walks for a whole
batch of documents at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATISTICS = (
    "log_bytes", "log_words", "word_length", "upper", "digits", "signs", "space", "non_ascii", "distinct_words",
    "top_word", "repeated_next", "words_with_signs", "log_lines", "line_length", "distinct_lines", "short_words",
)


def statistics(text: str) -> list[float]:
    """The statistics of a text, in the order of ``STATISTICS``; all defined for an empty one."""
    data = text.encode("utf-8", "replace")
    n = max(1, len(data))
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    digits, upper, lower = seen[48:58].sum(), seen[65:91].sum(), seen[97:123].sum()
    space, high = seen[32] + seen[9:14].sum(), seen[128:].sum()
    words = data.split()
    m = max(1, len(words))
    counts = Counter(words)
    lines = data.split(b"\n")
    letters = seen[65:91].sum() + lower + high
    return [
        np.log1p(len(data)), np.log1p(len(words)), (n - space) / m, upper / max(1, letters), digits / n,
        (len(data) - digits - letters - space) / n, space / n, high / n, len(counts) / m,
        max(counts.values(), default=0) / m, sum(map(eq, words, words[1:])) / m,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in counts) / max(1, len(counts)),
        np.log1p(len(lines)), len(data) / len(lines), len(set(lines)) / len(lines),
        sum(len(w) < 4 for w in counts) / max(1, len(counts)),
    ]


@dataclass
class Trees:
    """Flattened complete trees: node i has the children 2 i + 1 and 2 i + 2."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    leaf: np.ndarray  # trees x leaves

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = np.full(len(values), self.base)
        rows = np.arange(len(values))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(values), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    values: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
    least: float = 5.0, penalty: float = 1.0,
) -> Trees:
    """Boost trees on the logistic loss; ``least`` is the smallest summed curvature of a leaf."""
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    base, inner, width = float(np.log(share / (1 - share))), (1 << depth) - 1, values.shape[1]
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    if len(set(labels.tolist())) < 2:
        return Trees(base, feature, threshold, leaf)
    edges = [np.unique(np.quantile(values[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    codes = np.stack([np.searchsorted(e, values[:, j], "left") for j, e in enumerate(edges)], axis=1)
    cells = codes + np.arange(width) * bins
    total = np.full(len(labels), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, n = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            shape = (n, width, bins)
            g, h = (np.bincount(at, np.repeat(x, width), n * width * bins).reshape(shape) for x in (slope, curve))
            g_left, h_left = g.cumsum(axis=2), h.cumsum(axis=2)
            g_all, h_all = g_left[:, :, -1:], h_left[:, :, -1:]
            g_right, h_right = g_all - g_left, h_all - h_left
            gain = g_left**2 / (h_left + penalty) + g_right**2 / (h_right + penalty) - g_all**2 / (h_all + penalty)
            gain = np.where((h_left >= least) & (h_right >= least), gain, 0).reshape(n, -1)
            best = gain.argmax(axis=1)
            for i, b in enumerate(best.tolist()):
                if gain[i, b] > 1e-9:
                    feature[t, first + i] = b // bins
                    threshold[t, first + i] = edges[b // bins][b % bins]
            node = 2 * node + 1 + (values[np.arange(len(node)), feature[t, node]] > threshold[t, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf[t] = rate * g / (h + penalty)
        total += leaf[t][node - inner]
    return Trees(base, feature, threshold, leaf)


def _measure(docs: DataFrame, id_col: str, text_col: str, more: str | None = None) -> DataFrame:
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [statistics(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.float64())), batch.column(2)], ["id", "values", "label"])

    label = (F.col(more) if more else F.lit(None)).cast("int").alias("label")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), label).mapInArrow(
        run, f"id {kind}, values array<double>, label int"
    )


def train(
    docs: DataFrame, labels: DataFrame, label_col: str, usable: Column | None = None, id_col: str = "doc_id",
    text_col: str = "text", max_rows: int = 30_000, **options,
) -> Trees:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    ``usable`` says which rows of ``labels`` may be learned from.  Null ids and labels
    are left out.  Without two different labels every text gets the same score.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.where(usable) if usable is not None else known
    sample = known.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    sample = sample.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    # The sample is bounded by ``max_rows``, so it is broadcast and no text is shuffled.
    chosen = docs.select(id_col, text_col).join(F.broadcast(sample), F.col(id_col) == F.col("_id"))
    rows = _measure(chosen, id_col, text_col, "_label").orderBy("id").limit(max_rows).collect()
    values = np.array([r["values"] for r in rows], float).reshape(len(rows), len(STATISTICS))
    return fit(values, np.array([r["label"] for r in rows], float), **options)


def score_quality(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability of label 1 of each whole text.

    A null text is an empty one; a column named ``score`` is replaced.
    """
    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        values = np.array([statistics(t or "") for t in texts], float).reshape(len(texts), len(STATISTICS))
        return pd.Series(model.score(values))

    return docs.withColumn("score", score(F.col(text_col)))
