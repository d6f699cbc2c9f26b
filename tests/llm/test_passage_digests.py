"""The digests of what is left of documents, on texts made up to mislead simple trimming and hashing."""

import hashlib

from riffle.llm import queries
from tests.llm.brute import ODD_TEXTS, numbered, repeated_words


def mirrored(first, second, doublings):
    """A word of two letters and its counterpart; sums over powers of any number agree for the two."""
    for _ in range(doublings):
        first, second = first + second, second + first
    return first, second


def test_kept_words_and_their_digest(spark, tmp_path):
    one, other = mirrored("a", "b", 10)
    texts = [
        *[(i, t) for i, t in ODD_TEXTS if i != 9 and i is not None],
        (30, f"{numbered(3)}  "), (31, f"\x85 {numbered(3)} \x85"), (32, " "), (33, f" {numbered(4)}\n"),
        (40, f"{numbered(10, 700)} {one} {numbered(9, 710)}"), (41, f"{numbered(10, 700)} {other} {numbered(9, 710)}"),
        (42, f"{numbered(10, 700)} {other} {numbered(9, 710)} end"),
    ]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    expected = set()
    for (doc, _), (words, gone) in zip(texts, repeated_words(texts, 20)):
        kept = " ".join(w for w, g in zip(words, gone) if not g)
        expected.add((doc, len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert {tuple(r) for r in queries.passages_removed(spark, str(tmp_path)).collect()} == expected
    assert {r[2] for r in expected if r[0] in (40, 41)} == {0}
