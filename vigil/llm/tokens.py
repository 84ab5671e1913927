"""Token ids of whole texts, from a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np

from vigil.llm.words import WordMemory

END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """Path of the vocabulary file under ``TOKENIZER_DIR``, which must hold the same files on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for 256 and up, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(WordMemory):
    """Encodes texts word by word.

    For vocabularies that lower-case, drop white space and never join tokens across it,
    as ``word_bpe_49k.json`` does: a text's ids are then those of its words, one after
    the other, and only words not seen before cost a call of the library. Ids are
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()

    def code(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text.rstrip(".,!?;:#$%&*")
        if core != text and "A" <= core[-1:] < "Ā" and core[-1].isalpha():  # marks after a letter are tokens of their own
            size = len(core.encode())
            return self[word[:size]] + self[word[size:]]
        if text.isalpha() and max(text) < "Ā":
            lower = text.lower()
            if lower != text:
                return self[lower.encode()]
            # plain letters need no more normalising, which is most of what a call costs
            spelled = word.decode("latin-1").translate(self.letters)
            return np.array([t.id for t in self.tokenizer.model.tokenize(spelled)], "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def document(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, and the end id."""
        return self.encode(text) + END_ID.to_bytes(4, "little")


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder per file and Python worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
