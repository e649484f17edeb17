"""Exact token counts at every prefix of a text, by dynamic programming.

In a byte-level BPE the encoding of a prefix ends with exactly one token that
fits the encoding before it, so the count at a place is one more than the count
where that last token starts.  One pass over a word gives the counts of all its
prefixes, and a text is a row of words whose encodings don't touch.

The counts answer questions about truncation and budgets ("how much of this text
fits into 512 tokens?") without encoding anything again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tokens import LATIN, Known, byte_letters, chunks, kept, read_vocabulary

# Unicode white space, as the vocabulary's own split pattern understands it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SPACE_LETTER = "\u0120"  # how a byte-level vocabulary writes a space
MAX_KNOWN = 700_000  # words remembered before starting afresh


def _steps(counts: list[int]) -> bytes:
    """Differences of neighbouring counts; the first is always 0 and left out."""
    return array("h", map(sub, counts[1:], counts)).tobytes()


class PrefixCounter:
    """Token counts at every code point of a text for a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        self.tokens = spec["model"]["vocab"]
        self.letters = byte_letters() | {32: SPACE_LETTER}
        self.begun = {token[:n] for token in self.tokens for n in range(len(token) + 1)}
        self.ahead = Known(self._ahead)
        self.shorter = Known(lambda token: self._ending(token[1:]))
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile(f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True)))})") if special else None
        self.words = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.fits = Known(self._fit)
        self.parts = Known(self._part)
        self.known = Known(self._word)

    def _fit(self, pair: tuple[str, str]) -> bool:
        """Whether the library leaves two tokens as they are when they meet."""
        return [t.value for t in self.tokenizer.model.tokenize("".join(pair))] == [t for t in pair if t]

    def _ending(self, text: str) -> str:
        """The longest token that ends a text."""
        return next(text[n:] for n in range(len(text)) if text[n:] in self.tokens)

    def _ahead(self, text: str) -> tuple[str, str]:
        """The longest end of a text that begins a token, and the longest that is one."""
        state = next(text[n:] for n in range(len(text) + 1) if text[n:] in self.begun)
        return state, self._ending(state)

    def _piece(self, piece: str) -> list[int]:
        """Counts at the byte prefixes of a pre-token (one letter per byte), the empty one first."""
        counts, last, state = [0], [""], ""
        fits, ahead = self.fits, self.ahead
        for end, letter in enumerate(piece, 1):
            state, token = ahead[state + letter]
            while not fits[last[end - len(token)], token]:
                token = self.shorter[token]
            counts.append(counts[end - len(token)] + 1)
            last.append(token)
        return counts

    def _part(self, part: str) -> bytes:
        """Change of the count at every code point of Latin letters or of signs."""
        if part.isascii():
            counts = self._piece(part.replace(" ", SPACE_LETTER))
        else:
            counts = self._piece(part.translate(self.letters))
            counts = [counts[n] for n in accumulate((1 + (c > "\x7f") for c in part), initial=0)]
        return _steps(counts)

    def _word(self, word: str) -> bytes:
        """Change of the count at every code point of a word with the white space before it."""
        latin = LATIN.fullmatch(word, word[0] == " ")
        if latin and latin.group(1):
            cut = latin.end(1)
            return self.parts[word] if cut == len(word) else self.parts[word[:cut]] + self.parts[word[cut:]]
        counts, done = [0], 0
        for piece, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(word):
            own = self._piece(piece)
            at = 0
            for letter in word[start:end]:
                at += len(letter.encode())
                counts.append(done + own[at])
            if len(piece) == 3 and piece[0] == "'" and piece[1:] in ("re", "ve", "ll"):
                counts[-2] = done + 2  # cut short, the contraction is a sign and a letter
            done += own[-1]
        # White space that ends a prefix is one pre-token, however it is cut later.
        space = re.match(f"[{SPACE}]*", word).group()
        if len(space) > 1:
            (piece, _), *_ = self.tokenizer.pre_tokenizer.pre_tokenize_str(space)
            own, at = self._piece(piece), 0
            for i, letter in enumerate(space):
                at += len(letter.encode())
                counts[i + 1] = own[at]
        return _steps(counts)

    def counts(self, text: str) -> np.ndarray:
        """``counts[i]``: tokens of the first i + 1 code points."""
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
            self.parts.clear()
            self.fits.clear()
        out, before = [], ""
        for part in self.special.split(text) if self.special else (text,):
            if self.special and self.special.fullmatch(part):
                # Until it is complete, a special token is ordinary text that goes on from the last word.
                words = self.words.findall(before + part[:-1])
                steps = np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<i2")[len(before) :]
                out += [steps.tobytes(), (1 - steps.sum()).astype("<i2").tobytes()]
                before = ""
            else:
                words = self.words.findall(part)
                out += map(self.known.__getitem__, words)
                before = words[-1] if words else ""
        return np.frombuffer(b"".join(out), "<i2").cumsum(dtype=np.int32)


def token_counts(
    docs: DataFrame, tokenizer_file: str, budget: int = 512, id_col: str = "doc_id", text_col: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """Count the tokens of every whole text and say how much of it fits a budget.

    Returns the id, ``n_bytes``, ``n_tokens`` and ``fit_chars``, the length in code
    points of the longest prefix of at most ``budget`` tokens.  With
    ``keep_prefixes`` also ``prefix_tokens``, the counts at every code point.  A null
    text is an empty one, with no tokens.  Repeated rows each get their row; other
    input columns are left out.
    """
    shared_words = docs.sparkSession.sparkContext.broadcast({"vocabulary": read_vocabulary(tokenizer_file)})
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = kept(shared_words, "counter", lambda: PrefixCounter(shared_words.value["vocabulary"]))
        for batch in batches:
            at = 0
            for group in chunks(batch.column(1).to_pylist()):
                rows = []
                for text in group:
                    counts = counter.counts(text)
                    fits = np.flatnonzero(counts <= budget)
                    rows.append((len(text.encode()), int(counts[-1]) if len(counts) else 0,
                                 int(fits[-1]) + 1 if len(fits) else 0, counts if keep_prefixes else None))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.list_(pa.int32()),))]
                columns = columns if keep_prefixes else columns[:3]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), *columns], names[: len(columns) + 1])
                at += len(group)

    names = ["id", "n_bytes", "n_tokens", "fit_chars", "prefix_tokens"]
    schema = f"id {kind}, n_bytes long, n_tokens long, fit_chars long" + ", prefix_tokens array<int>" * keep_prefixes
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
    return out.withColumnRenamed("id", id_col)
