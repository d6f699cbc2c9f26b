"""Groups of near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits link when at most ``max_bits`` bits differ. The bits
are cut into ``max_bits + 2`` blocks, so linked fingerprints agree on at least
two whole blocks: each fingerprint goes to one shard for every pair of blocks,
and every link lies inside some shard. A shard is searched from a vantage point:
its members are sorted by their distance to it, and the triangle inequality
leaves only members of similar distance to compare.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.components import components
from riffle.llm.tables import keyed_texts, stored
from riffle.llm.words import text_slices

SEED = 42
SHARD_ROWS = 4096  # larger shards are cut into parts, and every two parts are searched by a task of their own
SMALL_SHARD = 24  # members up to which a shard's pairs are compared side by side with other shards

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of a UTF-8 text in lower case (A-Z only); 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())])
    ones = np.zeros(64, np.int64)
    bits = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for i in range(0, len(bits), 65536):
        ones += np.unpackbits(bits[i : i + 65536], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big")


def fingerprints(keyed: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``checksum`` and ``bits`` (the fingerprint as a signed number) of every row."""

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint(t or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("checksum"), pa.array(bits.view(np.int64))], ["doc_id", "checksum", "bits"]
            )

    return keyed.select("doc_id", "checksum", "text").mapInArrow(convert, "doc_id long, checksum long, bits long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Give every document its fingerprint and the group it belongs to.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links.

    Null, empty and blank texts have fingerprint zero, which links like any
    other. Repeated rows share a group. A null id stays null and never names a
    group; a group without any id has a null ``component_id``. Other columns are
    ignored.
    """
    rows, groups = _grouped(keyed_texts(docs), shingle, max_bits)
    return rows.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The row with the smallest ``doc_id`` of every group of near-duplicates, with all its columns.

    Rows with equal ids go by a checksum of their text; of equal rows one stays.
    A row without an id stays only when its whole group has none.
    """
    keyed = keyed_texts(docs, others=True)
    rows, groups = _grouped(keyed, shingle, max_bits)
    no_id = F.lit(-(2**63))
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", no_id).alias("doc"), "checksum")
    best = rows.join(groups, "bits").groupBy("component").agg(F.min(place).alias("best"))
    best = stored(best.select("best.doc", "best.checksum"), "kept-documents")
    order = Window.partitionBy("doc", "checksum").orderBy("doc")
    kept = keyed.join(best, ["doc", "checksum"], "left_semi").withColumn("copy", F.row_number().over(order)).where("copy = 1")
    return kept.select([F.col(c if c in ("doc_id", "text") else f"others.`{c}`").alias(c) for c in docs.columns])


def _grouped(keyed: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and the group of every distinct fingerprint."""
    rows = stored(fingerprints(keyed, shingle), "fingerprints")
    linked = components(links(rows.select("bits").distinct(), max_bits)).withColumnRenamed("node", "bits")
    groups = rows.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).join(linked, "bits", "left")
    groups = groups.withColumn("component", F.coalesce("component", "bits"))
    # Read back from storage, the table lets Spark split the join for a group with very many fingerprints.
    least = stored(groups.groupBy("component").agg(F.min("doc_id").alias("component_id")), "group-ids")
    return rows, stored(groups.join(least, "component").select("bits", "component", "component_id"), "groups")


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all that lie within ``max_bits`` of each other.

    Within a shard a group of m linked fingerprints gives m - 1 pairs, not all of them.
    """
    width = -(-64 // (max_bits + 2))
    blocks = [sum(1 << i for i in range(a, min(a + width, 64))) for a in range(0, 64, width)]
    masks = [np.uint64(a | b).astype(np.int64).item() for a, b in combinations(blocks, 2)]
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.col("bits").bitwiseAND(F.lit(m)).alias("shard")) for i, m in enumerate(masks)])
    placed = distinct.select("bits", F.inline(tables))
    large = placed.groupBy("t", "shard").count().where(F.col("count") > SHARD_ROWS)
    large = stored(large.select("t", "shard", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("parts")), "large-shards")
    placed = placed.join(large, ["t", "shard"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    tiles = placed.withColumn("part", part).withColumn("other", F.explode(others))
    tile = [F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")]
    tiles = tiles.select("t", "shard", *tile, "bits").repartition("t", "shard", "i", "j").sortWithinPartitions("t", "shard", "i", "j")
    return tiles.mapInArrow(lambda b: _shard_links(b, max_bits), "a long, b long").distinct()


def _shard_links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    held = None  # rows of the last shard so far, which the next batch may continue
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("t", "shard", "i", "j")])
        bits = batch.column("bits").to_numpy().view(np.uint64)
        if held is not None:
            keys, bits = np.concatenate([held[0], keys], 1), np.concatenate([held[1], bits])
        new = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
        last = new[-1] if len(new) else 0
        held = keys[:, last:], bits[last:]
        yield from _links(bits[:last], new[:-1], max_bits)
    if held is not None and len(held[1]):
        yield from _links(held[1], np.zeros(1, np.int64), max_bits)


def _links(bits: np.ndarray, first: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links inside each shard; ``first`` has the shards' first rows."""
    size = np.diff(first, append=len(bits))
    shard = np.repeat(np.arange(len(first)), size)
    small = np.flatnonzero((size <= SMALL_SHARD)[shard]) if len(first) else np.zeros(0, np.int64)
    found = []
    for step in range(1, int(size[size <= SMALL_SHARD].max(initial=1))):
        a, b = small[:-step], small[step:]
        near = (shard[a] == shard[b]) & (np.bitwise_count(bits[a] ^ bits[b]) <= max_bits)
        found.append((bits[a[near]], bits[b[near]]))
    found += [vantage_links(bits[f : f + n], max_bits) for f, n in zip(first, size) if n > SMALL_SHARD]
    if found:
        a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def vantage_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect every two fingerprints within ``max_bits``, one for each fingerprint reached.

    The members are kept in order of their distance to a vantage point. From each
    member reached, only those whose distance differs by ``max_bits`` or less can
    be near, and those already reached need no second link.
    """
    distance = np.bitwise_count(bits ^ bits[0]).astype(np.int64)
    order = np.argsort(distance, kind="stable")
    bits, distance = bits[order], distance[order]
    low = np.searchsorted(distance, distance - max_bits, "left")
    high = np.searchsorted(distance, distance + max_bits, "right")
    reached = np.zeros(len(bits), bool)
    a, b = [], []
    for seed in range(len(bits)):
        if reached[seed]:
            continue
        reached[seed] = True
        waiting = [seed]
        while waiting:
            i = waiting.pop()
            near = low[i] + np.flatnonzero(
                ~reached[low[i] : high[i]] & (np.bitwise_count(bits[low[i] : high[i]] ^ bits[i]) <= max_bits)
            )
            reached[near] = True
            waiting.extend(near.tolist())
            a.append(np.full(len(near), bits[i]))
            b.append(bits[near])
    return np.concatenate(a), np.concatenate(b)
