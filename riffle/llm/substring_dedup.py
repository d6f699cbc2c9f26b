"""Removal of long passages that already occurred earlier in the corpus.

The graph behind it has an edge for every window of ``window`` consecutive
words, so repeated text is a repeated path. Listing every window would take
several times the corpus, so paths are compacted first: consecutive windows
whose smallest word group (their anchor) is the same one form a section, and equal
text always falls into equal sections. Joins then work on sections:

1. Sections whose anchor occurs once in the corpus are unique and drop out.
2. Equal sections form nonbranching paths: every one but the first is repeated
   from end to end.
3. Where different sections share an anchor the paths branch. Only there, and
   only once for each distinct section, are single windows compared.

Source coordinates (document, word) decide which occurrence came first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.tables import keyed_texts, stored
from riffle.llm.words import RunHash, find_words, text_slices, utf8

ANCHOR_WORDS = 5


def drop_repeated_passages(docs: DataFrame, window: int = 20, others: bool = False) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the
    same one; all windows are judged on the input. Returns one row per input
    row: ``doc_id``, ``text`` (what is left, with its white space), ``n_words``
    and ``n_removed``.

    A null text stays null and has no words; texts shorter than the window stay
    as they are. Null ids sort first. Rows that share id and text count as one
    document and get the same result; rows that share only the id are ordered by
    a checksum of their text. Other columns are ignored, or returned in the struct
    ``others`` when asked for.
    """
    keyed = keyed_texts(docs, others)
    spans = repeated_spans(keyed, window).groupBy("doc", "checksum").agg(F.collect_list("span").alias("spans"))
    marked = keyed.join(spans, ["doc", "checksum"], "left").drop("doc", "checksum")
    schema = marked.drop("spans").schema.add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(lambda b: _without_spans(b, window), schema)


def repeated_spans(keyed: DataFrame, window: int) -> DataFrame:
    """``doc``, ``checksum`` and ``span`` (start, n): windows start .. start+n-1 also start earlier.

    A place holds the text's checksum in its upper half and a word's position in the lower one.
    """
    sections = keyed.select("doc", "checksum", "text").mapInArrow(
        lambda b: _sections(b, window), "anchor long, path long, doc long, place long, n int"
    )
    anchors = stored(sections.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    sections = stored(sections.join(anchors, "anchor"), "sections")

    at = F.struct("doc", "place")
    paths = stored(sections.groupBy("anchor", "path", "n").agg(F.min(at).alias("first"), F.count("*").alias("copies")), "paths")
    copies = sections.join(paths.where("copies > 1").drop("n"), ["anchor", "path"]).where(at > F.col("first"))

    forks = stored(paths.groupBy("anchor").count().where("count > 1").select("anchor"), "forks")
    branching = paths.join(forks, "anchor").select("anchor", "n", "first.*")
    wanted = branching.groupBy("doc", _checksum_of("place").alias("checksum")).agg(
        F.collect_list(F.struct("anchor", _word_of("place").alias("start"), "n")).alias("wanted")
    )
    windows = keyed.join(wanted, ["doc", "checksum"]).select("doc", "checksum", "text", "wanted")
    # Rows that share id and text give the same windows.
    windows = stored(
        windows.mapInArrow(lambda b: _windows(b, window), "anchor long, words long, doc long, place long"), "windows"
    )
    earliest = windows.groupBy("anchor", "words").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    earliest = stored(earliest.where("first < last").drop("last"), "first-windows")
    single = windows.join(earliest, ["anchor", "words"]).where(at > F.col("first")).withColumn("n", F.lit(1))

    found = copies.select("doc", "place", "n").union(single.select("doc", "place", "n"))
    span = F.struct(_word_of("place").alias("start"), "n")
    return found.select("doc", _checksum_of("place").alias("checksum"), span.alias("span"))


def _checksum_of(place: str) -> Column:
    return F.shiftright(place, 32)


def _word_of(place: str) -> Column:
    return F.col(place).bitwiseAND(F.lit(2**32 - 1))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - width + size], values[width - size :]) if width > size else values


def _sections(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    size = min(ANCHOR_WORDS, window)
    for batch in text_slices(batches):
        words = find_words(batch.column("text"))
        n = len(words.starts)
        if n < window:
            continue
        run, text = RunHash(words.hashes()), words.text_of()
        at = np.arange(n - size + 1)
        groups = run(at, at + size)
        anchors = _sliding_min(groups, window - size + 1)
        start = np.flatnonzero(np.arange(window, n + 1) <= words.first[text[: n - window + 1] + 1])
        if not len(start):
            continue
        anchor = anchors[start]
        new = np.ones(len(start), bool)
        # The first window without the leftmost smallest group has another anchor, of the same value maybe.
        left = groups[start[:-1]] == anchor[:-1]
        new[1:] = (anchor[1:] != anchor[:-1]) | left | (start[1:] != start[:-1] + 1)
        new = np.flatnonzero(new)
        length = np.diff(new, append=len(start))
        start, anchor = start[new], anchor[new]
        owner = text[start]
        checksum = batch.column("checksum").to_numpy()[owner]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor.view(np.int64)),
                pa.array(run(start, start + length - 1 + window).view(np.int64)),
                pa.array(batch.column("doc").to_numpy()[owner]),
                pa.array((checksum << 32) | (start - words.first[owner])),
                pa.array(length.astype(np.int32)),
            ],
            ["anchor", "path", "doc", "place", "n"],
        )


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for length[0] numbers, then the same for the next start."""
    total = int(length.sum())
    return np.arange(total) + np.repeat(start - np.cumsum(length) + length, length)


def _windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words = find_words(batch.column("text"))
        run = RunHash(words.hashes())
        wanted = batch.column("wanted")
        owner = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
        anchor, start, n = (x.to_numpy() for x in wanted.flatten().flatten())
        owner, anchor = np.repeat(owner, n), np.repeat(anchor, n)
        start = _ranges(start, n.astype(np.int64))
        at = words.first[owner] + start
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor),
                pa.array(run(at, at + window).view(np.int64)),
                pa.array(batch.column("doc").to_numpy()[owner]),
                pa.array((batch.column("checksum").to_numpy()[owner] << 32) | start),
            ],
            ["anchor", "words", "doc", "place"],
        )


def _without_spans(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        column, spans = batch.column("text"), batch.column("spans")
        words = find_words(column)
        data, offsets = utf8(column)
        n = len(words.starts)
        owner = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
        start, length = (x.to_numpy().astype(np.int64) for x in spans.flatten().flatten())
        start = words.first[owner] + start
        depth = np.bincount(start, minlength=n + 1) - np.bincount(start + length - 1 + window, minlength=n + 1)
        removed = np.cumsum(depth)[:n] > 0
        text = words.text_of()
        # A removed word goes with all up to the next word or the end of its text.
        until = np.append(words.starts[1:], len(data))[:n]
        until = np.minimum(until, offsets[text + 1])
        edges = np.bincount(words.starts[removed], minlength=len(data) + 1) - np.bincount(until[removed], minlength=len(data) + 1)
        keep = np.cumsum(edges)[: len(data)] == 0
        kept_before = np.concatenate([[0], np.cumsum(keep)])
        left = pa.LargeStringArray.from_buffers(
            len(column), pa.py_buffer(kept_before[offsets].astype(np.int64)), pa.py_buffer(data[keep].tobytes())
        ).cast(pa.string())
        if column.null_count:
            left = pa.array([t if v else None for t, v in zip(left.to_pylist(), column.is_valid().to_pylist())], pa.string())
        counts = {
            "text": left,
            "n_words": pa.array(np.diff(words.first)),
            "n_removed": pa.array(np.bincount(text[removed], minlength=len(column)).astype(np.int64)),
        }
        names = [c for c in batch.schema.names if c != "spans"] + ["n_words", "n_removed"]
        yield pa.RecordBatch.from_arrays([counts[c] if c in counts else batch.column(c) for c in names], names)
