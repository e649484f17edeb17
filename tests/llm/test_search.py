"""Ranked search against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shoplens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, queries, top):
    parsed = [(key, terms(text)) for key, text in docs]
    parsed = [(key, words, Counter(words)) for key, words in parsed if words]
    number, total = len(parsed), sum(len(words) for _, words, _ in parsed)
    having = Counter(word for _, _, counts in parsed for word in counts)
    out = []
    for name, text in queries:
        scored = []
        for key, words, counts in parsed:
            m = 25 + 75 * len(words) * number // total
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text) if counts[t]
            )
            if score > 0:
                scored.append((-score, key is not None, key or 0, key))
        scored.sort(key=lambda s: s[:3])
        out += [(name, rank, s[3], -s[0]) for rank, s in enumerate(scored[:top], 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, top):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, search.search(docs, queries, top).collect()), key=str)


@pytest.fixture(scope="module")
def prose():
    """Made-up texts over few words, common and rare ones, with copies."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(1500)]
    return list(enumerate(texts + texts[:300]))


@pytest.mark.parametrize("shard_docs, top", [(50_000, 10), (400, 3), (7, 10)])
def test_results_equal_scores_of_all_documents(spark, monkeypatch, prose, shard_docs, top):
    monkeypatch.setattr(search, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(search, "BLOCK", 16)
    rng = random.Random(3)
    queries = [(i, " ".join(f"W{rng.randint(0, 320)}" for _ in range(rng.randint(1, 30)))) for i in range(25)]
    assert found(spark, prose, queries, top) == expected(prose, queries, top)


def test_odd_texts_and_queries(spark, odd_docs):
    docs = [tuple(row) for row in odd_docs.select("doc_id", "text").collect()]
    queries = [(None, "word"), (1, None), (2, ""), (3, "Word WORD it's 日本語のテキスト é"), (3, "no such terms"), (4, "x\x1cid")]
    assert found(spark, docs, queries, 5) == expected(docs, queries, 5)
    assert search.search(odd_docs, odd_docs.select(odd_docs.doc_id.alias("item_id"), "text")).columns == ["item_id", "rank", "doc_id", "score"]


def test_query_blocks_change_nothing(spark, monkeypatch, prose):
    queries = [(i, f"w{i} w{i * 2} w{i * 3}") for i in range(12)]
    whole = found(spark, prose[:200], queries, 10)
    monkeypatch.setattr(search, "QUERY_BYTES", 60)
    assert found(spark, prose[:200], queries, 10) == whole


def test_no_documents_and_no_queries(spark, no_docs):
    assert found(spark, [], [(1, "word")], 10) == []
    assert found(spark, [(1, "word")], [], 10) == []
    assert search.search(no_docs, no_docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_blocks_that_cannot_matter_stay_packed():
    """Two rare words fill the results, so most blocks of the common one are never opened."""
    import numpy as np

    lengths = np.full(5000, 10)
    scale_of = lambda lengths: np.full(len(lengths), 100)
    rare = search._index(b"rare", list(range(0, 40)), [5] * 40, lengths)
    common = search._index(b"common", list(range(5000)), [1] * 5000, lengths)
    lists = [(9000, search.TermList(rare, scale_of(lengths), scale_of)), (5, search.TermList(common, scale_of(lengths), scale_of))]
    places, _ = search.best(lists, 5000, 10)
    assert places.tolist() == list(range(10))
    assert list(lists[1][1].open) == [0]
