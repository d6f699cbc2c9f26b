"""Near words, forms and roots against a comparison of all words with all others."""

import re
from collections import Counter
from zlib import crc32

import pytest

from riffle.llm import spelling_variants as sv
from tests.llm.brute import ODD_TEXTS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

# Made up for the tests: variants of common words, chains of forms, ties, accents and capitals.
WORDS = {
    "language": 900, "languag": 100, "languge": 20, "lnguge": 4, "langauge": 7, "languages": 90, "sprache": 50, "sprachen": 50,
    "spracher": 50, "spräche": 9, "spracheé": 10, "aaaaaa": 7, "aaaaaaa": 35, "aaaaaaaa": 175, "baaaaa": 1, "aaabaaa": 1, "bcdefgh": 5,
    "cdefgh": 25, "bcdefg": 25, "éééééé": 6, "ééééééé": 30, "lonely": 12, "x" * 5000: 5, "x" * 5001: 40,
}


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def forms(words):
    out = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form = best if best and words[best] >= 5 * n else None
        out[word] = form, n, len(near), words[form] if form else None
    for word, (form, *rest) in list(out.items()):
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word] = form, root, *rest
    return out


def test_forms_equal_brute_force(spark):
    words = spark.createDataFrame(list(WORDS.items()), "word string, n long").repartition(5)
    rows = sv.spelling_variants(words).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == forms(WORDS)
    assert sv.spelling_variants(words.limit(0)).isEmpty()


@pytest.mark.parametrize("with_slips", [False, True])
def test_words_are_counted_as_one_by_one(spark, with_slips):
    docs = [*ODD_TEXTS, (20, "ÀÉÎÕÜß×÷ÿ Größenordnung GRÖSSE don't naïveté_naïveté ŝpecial " * 3), (21, " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}x" for i in range(600)))]
    expected = Counter()
    for doc_id, text in docs:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            slip = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if with_slips and slip % 199 == 0:
                word = word[: slip % len(word)] + word[slip % len(word) + 1 :]
            expected[word] += len(word) >= 6
    rows = spark.createDataFrame([(i, t, "own", 0) for i, t in docs], "doc_id long, text string, word string, n int")
    assert {r["word"]: r["n"] for r in sv.word_counts(rows, with_slips).collect()} == +expected


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "seventh, eighthly " * 20 + "z" * 100
    whole = re.findall("[a-z]{6,}", text)
    for size in (1, 7, 64):
        monkeypatch.setattr(sv, "PART_LETTERS", size)
        assert [w for part in sv._parts(text) for w in part] == whole
