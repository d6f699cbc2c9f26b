"""Token ids of texts under a word-end BPE vocabulary that drops white space.

White space never joins two tokens in such a vocabulary, so a text's ids are
those of its words in order. Each distinct word is encoded once per worker.
"""

from __future__ import annotations

import os
import re

import numpy as np

MEMO_WORDS = 600_000  # words remembered by a worker; a full memo is emptied and filled again

# A Latin word and the marks behind it are separate units for these vocabularies. Words
# with an apostrophe (contractions) or "<" (special strings) take the library's whole path.
_PLAIN = re.compile(r"""([A-Za-zÀ-ÖØ-öø-ÿ]+)([!"#$%&()*+,\-./:;=>?@\[\\\]^_`{|}~]*)""").fullmatch
_loaded: dict[str, WordTokens] = {}


class WordTokens:
    """``words(text)`` splits; ``ids`` maps each known word to its little-endian 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        self.ids: dict[bytes, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}

    @classmethod
    def load(cls, path: str) -> WordTokens:
        """The worker's tokenizer for this file."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def words(self, text: bytes) -> list[bytes]:
        """Words of a UTF-8 text between ASCII white space; ``ids`` knows all of them afterwards."""
        words = text.split()
        new = set(words).difference(self.ids)
        if new:
            if len(self.ids) + len(new) > MEMO_WORDS:
                self.ids.clear()
                self._parts = {"": b""}
                new = set(words)
            self._learn(new)
        return words

    def encode(self, text: bytes) -> bytes:
        """All ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        words = self.words(text)
        return b"".join(map(self.ids.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        whole = []
        for word in words:
            plain = _PLAIN(word.decode())
            if plain:
                self.ids[word] = self._part(plain[1].lower()) + self._part(plain[2])
            else:
                whole.append(word)
        encodings = self._tokenizer.encode_batch([w.decode() for w in whole], add_special_tokens=False)
        for word, encoding in zip(whole, encodings):
            self.ids[word] = np.array(encoding.ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        if part not in self._parts:
            symbols = part if part.isascii() else part.translate(self._letters)
            self._parts[part] = np.array([t.id for t in self._model.tokenize(symbols)], "<u4").tobytes()
        return self._parts[part]
