"""Packing of documents into training sequences by best fit, longest piece first.

Pieces of equal length are interchangeable, and so are open sequences with
equal room. The packing is therefore decided on the number of pieces of each
length, a table of at most ``capacity`` rows, and then handed to the pieces by
their rank in the order of length. The result is the one that placing the
pieces one after another would give.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.ordinal import with_ordinal
from riffle.llm.tables import stored
from riffle.llm.word_tokens import WordTokens
from riffle.llm.words import text_slices


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Encode texts, end each with ``end_id`` and cut those longer than ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` (over little-endian
    32-bit ids) and, with ``keep_ids``, the ``ids``. A null text counts as empty:
    its one piece holds only ``end_id``. Repeated rows give repeated pieces.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    if keep_ids:
        schema += ", ids array<int>"
    names = [part.split()[0] for part in schema.split(", ")]
    end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.load(tokenizer)
        for batch in text_slices(batches):
            doc, piece, ids = [], [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                whole = tokens.encode(text or b"") + end
                for k in range(0, len(whole), size):
                    doc.append(i)
                    piece.append(k // size)
                    ids.append(whole[k : k + size])
            columns = [
                batch.column("doc_id").take(pa.array(doc, pa.int64())),
                pa.array(piece, pa.int32()),
                pa.array([p * capacity for p in piece], pa.int64()),
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(map(zlib.crc32, ids), pa.int64()),
            ]
            if keep_ids:
                columns.append(pa.array([np.frombuffer(x, "<i4") for x in ids], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


class RoomTree:
    """Segment tree over the possible room of a sequence; finds the least room that suffices."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._open = [False] * (2 * self._leaves)

    def set(self, room: int, is_open: bool) -> None:
        i = room + self._leaves
        self._open[i] = is_open
        while i > 1:
            i //= 2
            self._open[i] = self._open[2 * i] or self._open[2 * i + 1]

    def tightest(self, length: int) -> int | None:
        """Least room of at least ``length`` that some open sequence has."""
        i = length + self._leaves
        while not self._open[i]:
            while i & 1:  # a right child: go up until there is something to the right
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self._leaves:
            i = 2 * i if self._open[2 * i] else 2 * i + 1
        return i - self._leaves


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length, longest first, where they fit most tightly.

    Returns runs ``(length, first_rank, end_rank, first_sequence, per_sequence,
    offset)``: of the pieces of that length, those ranked ``first_rank`` up to
    ``end_rank`` fill sequences from ``first_sequence`` on, ``per_sequence`` in
    each, from ``offset`` on.
    """
    tree = RoomTree(capacity)
    open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, number of them)
    runs, sequences = [], 0

    def leave(room: int, first: int, number: int) -> None:
        if room and number:
            open_runs[room].append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, each = capacity, capacity // length
                first, number = sequences, -(-left // each)
                sequences += number
            else:
                each = room // length
                first, number = open_runs[room].pop()
                if not open_runs[room]:
                    tree.set(room, False)
            # A sequence that took a piece has less room than its like, so it takes the next ones too.
            placed = min(left, number * each)
            full, part = divmod(placed, each)
            runs.append((length, rank, rank + placed, first, each, capacity - room))
            leave(room - each * length, first, full)
            leave(room - part * length, first + full, int(part > 0))
            leave(room, first + full + (part > 0), number - full - (part > 0))
            rank, left = rank + placed, left - placed
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Each sequence is filled without gaps from offset 0. Ties between pieces of
    equal length go by ``doc_id`` and ``piece``. An empty table stays empty.
    """
    pieces = stored(pieces, "token-pieces")
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    runs, before, longer = best_fit(counts, capacity), {}, 0
    for length in sorted(counts, reverse=True):
        before[length] = longer
        longer += counts[length]
    table = spark.createDataFrame(
        [(n, before[n] + a, before[n] + b, first, each, offset) for n, a, b, first, each, offset in runs],
        "length long, _from long, _to long, _first long, _each long, _offset long",
    )
    ranked = with_ordinal(pieces, [F.desc("length"), F.asc("doc_id"), F.asc("piece"), F.asc("ids_crc32")], "_rank", 0)
    index = F.col("_rank") - F.col("_from")
    return (
        ranked.join(F.broadcast(table), "length")
        .where("_rank >= _from and _rank < _to")
        .withColumn("sequence_id", F.col("_first") + F.floor(index / F.col("_each")))
        .withColumn("offset", F.col("_offset") + index % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
