"""Small tables and vocabularies for the tests of the training-data operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """Path of a file in the folder that TOKENIZER_DIR names."""
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


# Texts with odd content, made up for the tests.
ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "a", "Word", "it's we'll you're don'tcha 'll", "  two  spaces\n and\r\nbreaks ",
    "ÀÉÎ straße ﬁne é İstanbul K", "日本語のテキスト 🙂🙂 ok", "\x1c\x85\xa0 x", "<|endoftext|> in <|startoftext|>text",
    "x" * 3000, "word " * 6000, "1234567 3.14 a_b-c", "nul\x00byte",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and repeated ids, repeated rows and columns whose names clash with results."""
    rows = [(i, text, "x", -1.0, "s") for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", None, None, None), (3, "same id, other text", None, None, None), rows[5], rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score double, sequence_id string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
