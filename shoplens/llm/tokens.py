"""Token ids of whole texts with the ``tokenizers`` library, fast enough for whole corpora.

A BPE vocabulary with a word-end suffix never joins text across white space and
gives white space no tokens.  Such a text is cut at ASCII white space, and every
distinct word is encoded once and then looked up.  Other vocabularies encode the
whole text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast

MAX_KNOWN = 350_000  # words remembered before starting afresh
LONGEST = 64  # characters of a remembered word; text without spaces has longer ones, which rarely come again
# Letters up to U+024F, then ASCII signs: words that no normalisation or split pattern cuts otherwise.
LATIN = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]*)([!-/:-@\[-`{-~]*)")

# Beyond these letters, lower-casing before normalising may change the outcome.
CASED = re.compile(r"[^\x00-\u012f\u0131-\u024f]")


def byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes the Latin letters beyond ASCII."""
    from tokenizers import pre_tokenizers

    split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return {code: split.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x250)}


def read_vocabulary(path: str) -> str:
    """The tokenizer file as text: it travels with the task, so executors need no copy."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Known(dict):
    """Results by argument, such as the ids of a word; each is worked out when first looked up.

    Results of long words are not kept, so memory is bounded by the number of words.
    """

    def __init__(self, find: Callable):
        self.find = find

    def __missing__(self, key):
        found = self.find(key)
        if len(key) <= LONGEST:
            self[key] = found
        return found


class Encoder:
    """Little-endian unsigned 32-bit ids of texts; ``end_id`` closes each one."""

    def __init__(self, vocabulary: str, end_id: int | None = None, max_known: int = MAX_KNOWN):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        spec = json.loads(vocabulary)
        self.by_word = bool(spec["model"].get("end_of_word_suffix"))
        self.special = [token["content"].lower() for token in spec["added_tokens"]]
        self.end = b"" if end_id is None else end_id.to_bytes(4, "little")
        self.known = Known(self._word_ids)
        self.max_known = max_known
        self.parts = Known(self._part_ids)
        self.letters = byte_letters()

    def _word_ids(self, word: str) -> bytes:
        """Latin words go straight to the library's model, without its steps for whole texts."""
        lower = word.lower()
        if word.isascii():
            if lower.isalpha():
                return self._part_ids(lower)
            latin = LATIN.fullmatch(lower)
        else:  # some capitals have a small form beyond these letters
            latin = LATIN.fullmatch(word) and LATIN.fullmatch(lower)
        if not latin:
            return next(self._ids([word]))
        return b"".join(self.parts[part] for part in latin.groups() if part)

    def _part_ids(self, part: str) -> bytes:
        part = part if part.isascii() else part.translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for done in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield array("I", done.ids).tobytes()

    def _lower(self, text: str) -> str:
        """The text in lower case, which leaves fewer words to know, unless that may change its ids."""
        if not text.isascii() and CASED.search(text):
            return text
        lower = text.lower()
        return text if any(token in lower for token in self.special) else lower  # special tokens have a case

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """A null text is an empty one."""
        for group in chunks(texts):
            if not self.by_word:
                yield from (ids + self.end for ids in self._ids(group))
                continue
            words = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") for t in map(self._lower, group)]
            if len(self.known) > self.max_known:
                self.known.clear()
                self.parts.clear()
            for own in words:
                yield b"".join(map(self.known.__getitem__, own)) + self.end


def kept(shared: Broadcast, name: str, make: Callable):
    """``make()``, once per Python worker: what it has learned serves later tasks too.

    A worker loads a broadcast value once and keeps it, here a dict with room for this.
    """
    if name not in shared.value:
        shared.value[name] = make()
    return shared.value[name]


def chunks(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[str]]:
    """Texts in groups of about ``size`` characters, so that little is held at once."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` bytes of binary data."""
    held, group = 0, []
    for row in rows:
        group.append(row)
        held += 64 + sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if held >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*group), schema)], schema=schema)
            held, group = 0, []
    if group:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*group), schema)], schema=schema)
