"""Encoders forget long words, so text without spaces can't fill the memory."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from shoplens.llm import token_counts, tokens


def test_long_words_are_not_remembered(vocabulary):
    rng = random.Random(1)
    # Made-up text without spaces, in Latin letters and in Chinese ones.
    texts = ["".join(rng.choices(letters, k=500)) for letters in ("abcdefgh", "日本語中文字") for _ in range(200)]
    encoder = tokens.Encoder(tokens.read_vocabulary(vocabulary("word_bpe_49k.json")))
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)
    counter = token_counts.PrefixCounter(tokens.read_vocabulary(vocabulary("byte_bpe_50k.json")))
    for word in texts[:5]:
        counter.known[word]
    held = [*encoder.known, *encoder.parts, *counter.known, *counter.parts]
    assert max(map(len, held), default=0) <= tokens.LONGEST
