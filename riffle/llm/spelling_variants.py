"""Groups words that differ by one letter and finds the usual form of each.

Comparing all words with all others is out of the question, so words meet by the
parts that one edit leaves alone. A word is cut into two disjoint chunks, its first
and its last half. One inserted, deleted or replaced letter touches one of them at
most; the other stands in the near word at the same place or one place further. The same
holds again for the two ends of what the intact half leaves over. So the longer word of
a pair lists its chunks, the other word lists its own pieces of that length at the places
where they can stand, equal pieces are joined, and the edit distance settles each pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.tables import stored

LETTERS = "[A-Za-zÀ-ÿ]"
SHORTEST = 6  # letters; the chunks of shorter words say too little
RARE = 5  # a word with fewer occurrences is no word yet
USUAL = 5  # a form occurs at least so many times as often as its variant
SLIP = 199  # one occurrence in so many loses a letter, in ``with_slips``
PART_LETTERS = 1 << 20  # text searched at once
MOST_COUNTED = 200_000  # words that a task counts before it hands them on


def word_counts(docs: DataFrame, with_slips: bool = False) -> DataFrame:
    """``word`` and ``n`` for every run of at least ``SHORTEST`` letters, A-Z in lower case.

    ``with_slips`` first drops a letter from about every ``SLIP``-th word of a
    document, chosen by a checksum of ``doc_id`` and word: misspellings whose right form
    is known. Null texts have no words; a null id counts as an empty one.
    """
    rows = docs.select(docs["doc_id"].cast("string").alias("doc_id"), docs["text"].cast("string").alias("text"))
    counted = rows.mapInArrow(lambda batches: _counted(batches, with_slips), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(batches: Iterable[pa.RecordBatch], with_slips: bool) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        texts = pc.ascii_lower(batch.column("text"))
        for doc_id, text in zip(batch.column("doc_id"), texts):
            start = crc32(f"{doc_id.as_py() or ''}:".encode())
            for part in _parts(text.as_py() or ""):
                for word, n in Counter(part).items():
                    if with_slips and (slip := crc32(word.encode(), start)) % SLIP == 0:
                        at = slip % len(word)
                        word = word[:at] + word[at + 1 :]
                    if len(word) >= SHORTEST:
                        counts[word] += n
                if len(counts) > MOST_COUNTED:
                    yield _table(counts)
                    counts.clear()
    yield _table(counts)


def _parts(text: str) -> Iterator[list[str]]:
    """The long enough words of a text, piece by piece; no piece ends inside a word."""
    start, rest = 0, re.compile(f"{LETTERS}*")
    while start < len(text):
        end = rest.match(text, min(start + PART_LETTERS, len(text))).end()
        yield re.compile(f"{LETTERS}{{{SHORTEST},}}").findall(text, start, end)
        start = end


def _table(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``words`` (``word``, ``n``) one edit apart, each once, with their counts ``a_n`` and ``b_n``."""
    size = F.length("word")
    longer = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_chunks(size)).alias("chunk"))
    others = words.select(
        F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.concat(_chunks(size), _chunks(size + 1))).alias("chunk")
    )
    once = (F.length("a") > F.length("b")) | (F.col("a") > F.col("b"))
    return longer.join(others, "chunk").where(once & (F.levenshtein("a", "b", 1) == 1)).drop("chunk").distinct()


def _chunks(size: Column) -> Column:
    """What one edit can leave of a word if the longer word of the pair has ``size`` letters.

    Either half stays, with the nearer or the farther end of the rest: four pieces,
    each some letters from the start and some from the end of the word.
    """
    half = F.floor(size / 2).cast("int")
    end = F.floor((size - half) / 2).cast("int")
    none = F.lit(0)
    pieces = [(half + end, none), (half, end), (end, half), (none, half + end)]
    letters = lambda first, last: F.concat(
        F.substring("word", F.lit(1), first), F.substring("word", F.length("word") - last + 1, last)
    )
    return F.array(*[F.struct(size.alias("size"), F.lit(i).alias("piece"), letters(*p).alias("letters")) for i, p in enumerate(pieces)])


def spelling_variants(words: DataFrame) -> DataFrame:
    """The usual form of every word of ``words`` (``word``, ``n``), which holds each word once.

    ``form`` is the most frequent word one edit away (the first in code-point
    order among equals), if it occurs ``USUAL`` times as often, else null. ``root``
    is where the forms of forms end; a word without a form is its own root.
    ``n_near`` counts the words one edit away and ``form_n`` the form's occurrences. An
    empty table gives an empty one.
    """
    words = stored(words, "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select("a", "b", "b_n").union(pairs.select("b", "a", "a_n"))
    best = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("b_n"), "b")).alias("best"))
    best = best.select("word", "n_near", F.col("best.b").alias("form"), (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= USUAL * F.col("n")
    formed = words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n"),
    )
    formed = stored(formed, "forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken.

    Forms grow by ``USUAL`` times at each step, so there are few steps and no circles.
    """
    while True:
        forms = stored(forms, "roots")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
