"""Document fingerprints that add up: the sum of vectors hashed from paragraphs.

Every paragraph gives a wide vector, and a text's fingerprint is their sum, each
entry modulo a power of two. The order of paragraphs plays no part, and a
paragraph is inserted or deleted by adding or subtracting its vector. The vector
has two parts: four 64-bit entries from a cryptographic hash of the paragraph,
which decide equality, and 128 entries of 32 bits in which each pair of
neighbouring words adds or subtracts 1, which tell how alike two texts are. No
text that fits in a row (2 GiB) has enough words to overflow these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.words import RunHash, find_words, mixed, text_slices

EXACT, ALIKE = 4, 128
_BATCH = 2000  # texts fingerprinted at once

Vectors = tuple[np.ndarray, np.ndarray]


def text_vectors(texts: list[str]) -> Vectors:
    """One row for each text: the exact part (unsigned 64 bits) and the likeness part (signed 32 bits)."""
    exact = np.zeros((len(texts), EXACT), np.uint64)
    paragraphs, owner = [], []
    for i, text in enumerate(texts):
        parts = text.split("\n")
        paragraphs += parts
        owner += [i] * len(parts)
        digests = b"".join([hashlib.blake2b(p.encode(), digest_size=8 * EXACT).digest() for p in parts])
        exact[i] = np.frombuffer(digests, "<u8").reshape(-1, EXACT).sum(0, dtype=np.uint64)
    alike = np.zeros(len(texts) * ALIKE, np.int64)
    for start in range(0, len(paragraphs), 20_000):
        words = find_words(pa.array(paragraphs[start : start + 20_000], pa.large_string()))
        if not len(words.starts):
            continue
        paragraph = words.text_of()
        hashes = words.hashes()
        # A paragraph's last word pairs with nothing, so that every word counts.
        following = np.append(hashes[1:], np.uint64(0))
        following[words.first[paragraph + 1] - 1 == np.arange(len(hashes))] = 0
        pair = mixed(hashes + np.uint64(3) * following)
        cell = np.array(owner[start : start + 20_000])[paragraph] * ALIKE + (pair >> np.uint64(57)).astype(np.int64)
        sign = (pair & np.uint64(1)).astype(bool)
        alike += np.bincount(cell[sign], minlength=len(alike)) - np.bincount(cell[~sign], minlength=len(alike))
    return exact, alike.reshape(-1, ALIKE).astype(np.int32)


def combined(a: Vectors, b: Vectors, remove: bool = False) -> Vectors:
    """Fingerprints after adding the paragraphs of ``b`` to ``a``, or removing them."""
    return (a[0] - b[0], a[1] - b[1]) if remove else (a[0] + b[0], a[1] + b[1])


def as_text(vectors: Vectors) -> list[str]:
    """Hexadecimal digits, little-endian: 64 for the exact part and 1024 for the other."""
    return [a.astype("<u8").tobytes().hex() + b.astype("<i4").tobytes().hex() for a, b in zip(*vectors)]


def likeness(a: Vectors, b: Vectors) -> np.ndarray:
    """From 0 (nothing in common) to 1, about the share of word pairs in common; 1 for equal fingerprints."""
    x, y = a[1].astype(np.float64), b[1].astype(np.float64)
    norm = np.sqrt((x * x).sum(1) * (y * y).sum(1))
    cosine = np.clip((x * y).sum(1) / np.where(norm > 0, norm, 1), 0, 1)
    return np.where((a[0] == b[0]).all(1), 1.0, cosine)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text after an edit that borrows from the next document.

    The edit replaces the last third of the characters by as many from the start
    of the next document (or all it has), in descending order of ``doc_id``; the
    last document is followed by the first. Returns one row per input row:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to that of the
    edited text (``near_edited``) and of the next document (``near_next``).

    A null text counts as empty. Null ids come last, and rows that share an id
    follow each other by a hash of their text. A single row is its own next
    document. Other columns are ignored.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return in_order_with_next(docs).mapInArrow(_fingerprint, schema)


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """Deal the rows out to ranges of ``doc_id``, each followed by a copy of the row that comes next.

    Inside a partition the ranges (``part``) stand one after another, each in
    descending order of ``doc_id`` with its follower (``follower``) at the end.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)), reverse=True)
    cuts = F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>")
    above = F.size(F.filter(cuts, lambda c: c > F.col("doc_id")))
    docs = docs.withColumn("part", F.when(F.col("doc_id").isNull(), F.size(cuts)).otherwise(above))

    # One row for each range: its first document follows the range before it.
    tops = docs.groupBy("part").agg(F.max("doc_id").alias("top")).orderBy("part").collect()
    followed = [(r["part"], r["top"], tops[i - 1]["part"]) for i, r in enumerate(tops)]
    followed = spark.createDataFrame(followed, "part int, top long, before int")
    docs = docs.join(F.broadcast(followed), "part", "left")
    own = F.struct("part", F.lit(False).alias("follower"))
    follower = F.when(F.col("doc_id").eqNullSafe(F.col("top")), F.struct(F.col("before").alias("part"), F.lit(True).alias("follower")))
    places = F.explode(F.array_compact(F.array(own, follower))).alias("place")
    return (
        docs.select("doc_id", "text", places)
        .select("doc_id", "text", "place.*")
        .repartition("part")
        .sortWithinPartitions("part", "follower", F.desc_nulls_last("doc_id"), F.xxhash64("text"), "text")
    )


def _with_next(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    held = None
    for batch in text_slices(batches):
        for row in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "text", "part", "follower")]):
            if held and held[2] == row[2] and not held[3]:
                yield held[0], held[1], row[1]
            held = row


def _fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in _with_next(batches):
        rows.append(row)
        size += len(row[1])
        if len(rows) >= _BATCH or size > 1 << 20:
            yield _described(rows)
            rows, size = [], 0
    if rows:
        yield _described(rows)


def _described(rows: list[tuple[int | None, str, str]]) -> pa.RecordBatch:
    ids, texts, following = zip(*rows)
    edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, following)]
    own, changed = text_vectors(list(texts)), text_vectors(edited)
    # Each row's next document is the row behind it, but for the last of a range.
    last = [i for i in range(len(rows)) if i + 1 == len(rows) or texts[i + 1] != following[i]]
    after = tuple(np.roll(part, -1, axis=0) for part in own)
    for part, value in zip(after, text_vectors([following[i] for i in last])):
        part[last] = value
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array(map(len, texts), pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(as_text(own)),
            pa.array(as_text(changed)),
            pa.array(likeness(own, changed)),
            pa.array(likeness(own, after)),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )
