"""Token ids of long texts, with every word tokenized once while it stays in use."""

from __future__ import annotations

import functools
import re
import string
import struct
import unicodedata

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Words kept in each of the two generations of the cache.
GENERATION = 200_000
PLAIN = re.compile(f"([^\\W\\d_]+)([{re.escape(string.punctuation)}]*)")


class _Cache(dict):
    """Word to ids; words that were not used for a whole generation are forgotten."""

    def __init__(self, compute):
        self.compute, self.old = compute, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= GENERATION:
            self.old = dict(self)
            self.clear()
        found = self[word] = self.old.get(word) or self.compute(word)
        return found


class _ByteLetters(dict):
    """For each character the letters that stand for its UTF-8 bytes in a byte-level vocabulary."""

    def __missing__(self, code: int) -> str:
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self[code] = "".join(piece for piece, _ in level.pre_tokenize_str(chr(code)))
        return self[code]


@functools.cache
def _loaded(path: str) -> Tokenizer:
    """Loaded once for all tasks of a Python worker."""
    return Tokenizer.from_file(path)


class WordTokenizer:
    """A tokenizer that drops white space and lower-cases, so a text's ids are those of its words in turn."""

    def __init__(self, path: str):
        self.tokenizer = _loaded(path)
        self.model = self.tokenizer.model
        self.letters = _ByteLetters()
        self.cache = _Cache(self._word_ids)
        self.marks = functools.lru_cache(1000)(self._piece_ids)

    def ids(self, text: str) -> np.ndarray:
        """The whole text's ids, without special tokens around it."""
        words = text.replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.cache.__getitem__, words)), np.uint32)

    def _word_ids(self, word: str) -> bytes:
        lower = word.lower()
        plain = PLAIN.fullmatch(lower)
        if not (plain and plain[1].isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word)):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()
        if plain[1] != word:  # letters and the marks after them are tokenized on their own
            return self.cache[plain[1]] + (self.marks(plain[2]) if plain[2] else b"")
        return self._piece_ids(word)

    def _piece_ids(self, piece: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)
