"""Token ids of a tokenizer that works within white-space separated words.

Such a tokenizer gives a text the ids of its words one after the other, so
each distinct word is encoded by the library once per worker process and
remembered; a text is then a lookup per word.
"""

from __future__ import annotations

import os
import unicodedata

import numpy as np
from tokenizers import Tokenizer

# Words a worker process remembers before it starts afresh; this bounds its
# memory and never changes a result.
MAX_REMEMBERED = 900_000

# The character that stands for each byte in byte-level vocabularies: printable
# ones stand for themselves, the others follow from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_loaded: dict[int, "WordTokens"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, read where the job is planned."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordTokens(dict):
    """Maps a word's UTF-8 bytes to its ids, as little-endian 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __missing__(self, word: bytes) -> bytes:
        plain = word.isalnum() or b"<" not in word  # '<' may begin a special token
        lower = word.lower()
        if plain and lower != word:
            ids = self[lower]
        elif plain and word[-1:] in (b".", b",") and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = np.array(self._encode(word.decode("utf-8", "replace")), "<u4").tobytes()
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: str) -> list[int]:
        letters = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        if letters.isalpha():  # one word for the merges, so the steps before them can be skipped
            return [t.id for t in self.tokenizer.model.tokenize(letters.encode().decode("latin-1")
                                                                .translate(BYTE_LETTERS))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def by_word(self, text: str) -> list[bytes]:
        return list(map(self.__getitem__, text.encode("utf-8", "replace").split()))


def word_tokens(tokenizer_json: str) -> WordTokens:
    """The worker process's encoder for this tokenizer, loaded on first use.

    The tokenizer must ignore letter case and white space and split letters,
    digits and other characters apart, as lower-casing word-level BPE does.
    """
    key = hash(tokenizer_json)
    if key not in _loaded:
        _loaded[key] = WordTokens(tokenizer_json)
    return _loaded[key]
