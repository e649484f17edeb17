"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shoplens.llm import spelling

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def expected(texts, least=7, count=2, ratio=10):
    n = Counter(w for text in texts for w in WORD.findall((text or "").translate(LOWER)) if len(w) >= least)
    n = {w: c for w, c in n.items() if c >= count}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        top = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = top if top and n[top] >= ratio * n[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def found(spark, texts, **options):
    docs = spark.createDataFrame([(text, 0, "x") for text in texts], "text string, n int, word string").repartition(3)
    return sorted(map(tuple, spelling.spelling_variants(docs, **options).collect()))


def test_variants_equal_all_pairs(spark):
    """Words over three letters, so that many are close, with numbers that form chains."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 9))) for _ in range(300)]
    texts = [" ".join([word] * rng.choice([1, 2, 3, 20, 30, 250, 3000])) for word in words]
    texts += ["Straßen straßen STRAßEN strassen, naïveté×x ÷", None, "", "İstanbul istanbul", "q" * 3000, "q" * 3001 + " " + "q" * 3000, "q" * 3001]
    for options in ({}, {"least": 3, "count": 1, "ratio": 2}):
        names = {"least": "min_letters", "count": "min_count"}
        assert found(spark, texts, **{names.get(k, k): v for k, v in options.items()}) == expected(texts, **options)


@pytest.mark.parametrize("symbols", [1, 2, 5, 26])
def test_neighbourhoods_hold_all_words_one_edit_apart(symbols):
    rng = random.Random(symbols)
    word = "".join(rng.choices("abcdefgh", k=8))
    edits = [word[:i] + c + word[j:] for i in range(9) for j in (i, min(i + 1, 8)) for c in ("", *"abcxyz")]
    reducer = spelling.Reducer(symbols)
    near = {int(x) for _, codes in reducer.neighbours([word.encode()]) for x in codes}
    assert {int(x) for x in reducer.codes([e.encode() for e in edits])} <= near


def test_no_words(spark, no_docs):
    assert spelling.spelling_variants(no_docs).count() == 0
    assert found(spark, [None, "short words"]) == []
    with pytest.raises(ValueError):
        spelling.spelling_variants(no_docs, ratio=1)
