"""Encoding and decoding of texts with a SentencePiece vocabulary, by distinct marked words.

SentencePiece writes white space as a marker at the start of the word behind
it. When no piece of the vocabulary holds a marker after another character, a
text's ids are those of its marked words in order. Each worker keeps a table of
distinct marked words, segments new ones with the library, and joins ids back
by position.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.words import text_slices

MARK = "▁"
MEMO_WORDS = 600_000  # marked words remembered by a worker; a full table is emptied and filled again

_marked_words = re.compile(f"[ {MARK}]*[^ {MARK}]+|[ {MARK}]+").findall
_loaded: dict[str, MarkedWords] = {}


class MarkedWords:
    """Table of distinct marked words and their ids, as little-endian 32-bit integers."""

    def __init__(self, path: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError(f"pieces of {path} cross white space, so its words can't be encoded apart")
        mark = np.array([self.processor.piece_to_id(MARK)], "<u4").tobytes()
        self._single = {" ": mark, MARK: mark}
        self._ids = dict(self._single)
        self._begin = np.array([self.processor.bos_id()], "<u4").tobytes()
        self._end = np.array([self.processor.eos_id()], "<u4").tobytes()

    @classmethod
    def load(cls, path: str) -> MarkedWords:
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def encode(self, text: str) -> bytes:
        """Ids of a text between the begin and end ids."""
        # The library puts a marker before a text that isn't empty, and so before each word given alone.
        words = _marked_words(" " + text) if text else []
        new = list(set(words).difference(self._ids))
        if new:
            if len(self._ids) + len(new) > MEMO_WORDS:
                self._ids = dict(self._single)
                new = list(set(words).difference(self._ids))
            for word, ids in zip(new, self.processor.encode([w[1:] for w in new], num_threads=1)):
                self._ids[word] = np.array(ids, "<u4").tobytes()
        return b"".join([self._begin, *map(self._ids.__getitem__, words), self._end])

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


def piece_round_trip(docs: DataFrame, model: str, keep: bool = False) -> DataFrame:
    """Encode every text with the vocabulary in file ``model`` and decode it again.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (begin and end ids
    included) and the SHA-256 of the ids (``ids_sha256``, over little-endian
    32-bit integers) and of the decoded text (``decoded_sha256``). ``keep`` adds
    the ids and the decoded text themselves as ``ids`` and ``decoded``.

    A null text counts as empty and has only the begin and end ids. Repeated rows
    give repeated rows, a null id stays null, and other columns are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep:
        schema += ", ids array<int>, decoded string"
    names = [part.split()[0] for part in schema.split(", ")]

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MarkedWords.load(model)
        for batch in text_slices(batches):
            ids = [table.encode(text or "") for text in batch.column("text").to_pylist()]
            decoded = [table.decode(x) for x in ids]
            columns = [
                batch.column("doc_id"),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
            ]
            if keep:
                columns += [pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(convert, schema)
