"""Exact token counts of texts and of their prefixes that end at a word end.

The count of a prefix that ends at a word end is the count of the prefix one
word shorter plus that word's tokens, so one pass over a text fills the counts
of all these prefixes. Questions about truncation and budgets are then look-ups:
``words_within`` and ``tokens_between`` never encode anything again.

Words stand between ASCII white space. Only a word that exceeds the budget by itself, as
a text without spaces may, is cut: there the prefixes of the word are encoded as words
of their own, which a bisection needs to do for a few of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.word_tokens import WordTokens
from riffle.llm.words import text_slices


def token_counts(docs: DataFrame, tokenizer: str, limit: int, keep_prefixes: bool = False) -> DataFrame:
    """Count the tokens of every text with the word-end BPE vocabulary in file ``tokenizer``.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` (more than ``limit`` tokens), ``n_words_within``, the whole words
    that fit in ``limit`` tokens, and ``n_bytes_within``, where to cut the text so that it
    fits. ``keep_prefixes`` adds ``prefix_tokens``, an array with the tokens of the first
    1, 2, ... words.

    A null text counts as empty, with no words and no tokens. Repeated rows give
    repeated rows, a null id stays null, and other columns are ignored.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, n_words_within long, n_bytes_within long"
    if keep_prefixes:
        schema += ", prefix_tokens array<int>"

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens.load(tokenizer)
        for batch in text_slices(batches):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            prefixes = [_prefix_tokens(tokens, text) for text in texts]
            totals = np.array([p[-1] for p in prefixes], np.int64)
            columns = [
                batch.column("doc_id"),
                pa.array(map(len, texts), pa.int64()),
                pa.array(totals),
                pa.array(totals > limit),
                pa.array([np.searchsorted(p, limit, "right") - 1 for p in prefixes], pa.int64()),
                pa.array([_bytes_within(tokens, *pair, limit) for pair in zip(texts, prefixes)], pa.int64()),
            ]
            if keep_prefixes:
                columns.append(pa.array([p[1:] for p in prefixes], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, schema_names)

    schema_names = [part.split()[0] for part in schema.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, schema)


def _prefix_tokens(tokens: WordTokens, text: bytes) -> np.ndarray:
    """Tokens of the first 0, 1, 2, ... words."""
    words = tokens.words(text)
    counts = np.zeros(len(words) + 1, np.int64)
    counts[1:] = np.fromiter(map(len, map(tokens.ids.__getitem__, words)), np.int64, len(words)) // 4
    return np.cumsum(counts)


def _bytes_within(tokens: WordTokens, text: bytes, prefix_tokens: np.ndarray, limit: int) -> int:
    """Bytes of a prefix of at most ``limit`` tokens: all whole words that fit, and part of the next if it never fits."""
    if prefix_tokens[-1] <= limit:
        return len(text)
    n = int(np.searchsorted(prefix_tokens, limit, "right")) - 1
    rest = text.split(None, n)[n]
    start = len(text) - len(rest)
    if prefix_tokens[n + 1] - prefix_tokens[n] <= limit:
        return start
    word, room = rest.split(None, 1)[0].decode(), limit - int(prefix_tokens[n])
    fits = lambda length: len(tokens.encode(word[:length].encode())) // 4 <= room
    low, high = 0, max(1, room)
    while high < len(word) and fits(high):
        low, high = high, 2 * high
    high = min(high, len(word))
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if fits(middle) else (low, middle)
    return start + len(word[:low].encode())


def words_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """How many leading words fit in ``budget`` tokens."""
    limit = F.lit(budget) if isinstance(budget, int) else budget
    return F.size(F.filter(prefix_tokens, lambda n: n <= limit))


def tokens_between(prefix_tokens: Column, start: Column, end: Column) -> Column:
    """Tokens of words ``start`` to ``end`` (counted from 0, ``end`` not included)."""
    up_to = lambda n: F.when(n <= 0, 0).otherwise(F.get(prefix_tokens, n - 1))
    return up_to(end) - up_to(start)
