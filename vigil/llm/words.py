"""Words as runs of anything but the six ASCII white-space characters."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to and with its ``n``-th word, white space kept."""
    # splitting where a word ends gives one word per part, with the space before it
    parts = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(parts, 1, n.cast("int")), "")


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """Each text's UTF-8 bytes, empty for a null; ``bytes.split()`` parts them into words as ``WORD`` does."""
    return (text.as_py() or b"" for text in column.cast(pa.binary()))


class WordMemory(dict):
    """Turns texts into codes word by word, and works each word out only when it is new.

    Subclasses give a word's codes as bytes in ``code``; a text's codes are those of its
    words, one after the other. Memory is bounded: when it is full, words are kept only
    if they come again before it is full the next time.
    """

    MOST_WORDS = 400_000  # some 80 MB, and as much for those that may go

    def __init__(self):
        super().__init__()
        self.older: dict[bytes, bytes] = {}

    def code(self, word: bytes) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: bytes) -> bytes:
        codes = self.older.get(word)
        if codes is None:
            codes = self.code(word)
        if len(word) < 100:
            self[word] = codes
        return codes

    def encode(self, text: bytes) -> bytes:
        if len(self) > self.MOST_WORDS:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))
