"""Token ids of whole texts, encoded with the ``tokenizers`` library in Spark tasks.

Merges never cross white space, so a text's ids are the ids of its words put
together.  Each Python worker keeps the ids of words it has met and asks the
library only for new ones; the result equals encoding the text at once.  The
cache has a fixed size and starts anew when full.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.session import ship_package

END_ID = 0
CACHE_CHARS = 30_000_000
CHARS_PER_ENTRY = 20
LONG_WORD = 64

# The characters that Unicode calls white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = re.compile(f"[{SPACE}]+[^{SPACE}]*|[^{SPACE}]+")
# A blank that may belong to a longer run, and characters on which str.split and Unicode differ.
_RUN = re.compile(f" (?:[{SPACE}]|$)")
_ODD = re.compile("[\\x1c-\\x1f]")
_MARKS = ".,;:!?*#$%&|\"()-"
# The published split patterns: with white space kept, and after lower-casing.
_SPLIT_SPACED = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPLIT_WORDS = regex.compile(
    r"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+|\s+")


class TextEncoder:
    """Encodes texts to packed little-endian 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # A vocabulary that keeps white space gives ids for a blank.
        self.lead = " " if self.tokenizer.encode(" ", add_special_tokens=False).ids else ""
        self.split = _SPLIT_SPACED if self.lead else _SPLIT_WORDS
        self.clear()

    def clear(self) -> None:
        self.led: dict[str, bytes] = {}  # words that follow one blank
        self.bare: dict[str, bytes] = {}  # pieces with the white space they hold
        self.room = CACHE_CHARS

    def _parts(self, word: str, lead: str) -> list[str]:
        """Parts of a word that are encoded apart and repeat more often than words do.

        Normal forms can join parts, and a lower-cased dotted capital I ends in
        a mark of its own, so words with either stay whole.
        """
        core = word.rstrip(_MARKS)
        if core.isascii() and core.isalpha():
            return [core, word[len(core):]] if len(core) < len(word) else [core]
        if len(word) > LONG_WORD or "\u0130" in word or not is_normalized("NFC", word):
            return [word]
        first, *rest = self.split.findall(lead + word) or [lead]
        return [first[len(lead):], *rest]

    def _ask(self, cache: dict[str, bytes], words: list[str], lead: str) -> None:
        for i in range(0, len(words), 4096):
            own = words[i:i + 4096]
            found = self.tokenizer.encode_batch_fast([lead + w for w in own], add_special_tokens=False)
            cache.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(own, found))
        self.room -= sum(map(len, words)) + CHARS_PER_ENTRY * len(words)

    def _learn(self, cache: dict[str, bytes], lists: list[list[str]], lead: str) -> None:
        words = set().union(*lists).difference(cache)
        split = {w: parts for w in words if len(parts := self._parts(w, lead)) > 1}
        self._ask(cache, list(words.difference(split).union([p[0] for p in split.values()]).difference(cache)), lead)
        self._ask(self.bare, list({p for own in split.values() for p in own[1:]}.difference(self.bare)), "")
        cache.update([(w, cache[first] + b"".join([self.bare[p] for p in rest])) for w, (first, *rest) in split.items()])
        self.room -= sum(map(len, split)) + CHARS_PER_ENTRY * len(split)

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.room < 0:
            self.clear()
        bare, led = [], []
        for text in texts:
            if (_RUN if self.lead else _ODD).search(text):
                own, rest = _PIECES.findall(text), []
            elif self.lead:
                own, *rest = text.split(" ")
                own = [own]
            else:
                own, rest = [], text.split()
            bare.append(own)
            led.append(rest)
        self._learn(self.bare, bare, "")
        self._learn(self.led, led, self.lead)
        return [b"".join(map(self.bare.__getitem__, b)) + b"".join(map(self.led.__getitem__, r))
                for b, r in zip(bare, led)]


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str, names: list[str],
            end_id: int | None = END_ID) -> Iterator[pa.RecordBatch]:
    """Batches whose last column of texts becomes packed token ids, under new names."""
    enc = encoder(tokenizer_path)
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    for whole in batches:
        for i in range(0, whole.num_rows, 256):
            *kept, texts = whole.slice(i, 256).columns
            found = [x + end for x in enc.encode(texts.to_pylist())]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.binary())], names=names)


def with_token_ids(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids",
                   end_id: int | None = END_ID) -> DataFrame:
    """Replace the text column by ``ids``: packed little-endian 32-bit token ids.

    A null text counts as empty; ``end_id`` closes each row's ids unless None.
    All other columns stay; one already named ``ids`` is replaced.
    """
    ship_package(df.sparkSession)
    keep = [c for c in df.columns if c not in (text, ids)]
    rows = df.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(text), F.lit("")).alias(text))
    schema = rows.drop(text).withColumn(ids, F.lit(b"")).schema
    return rows.mapInArrow(lambda batches: encoded(batches, tokenizer_path, [*keep, ids], end_id), schema)
