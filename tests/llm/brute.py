"""Plain one-document-at-a-time versions of the corpus operators, and rows to try them on."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def numbered(n, start=0):
    """Made-up words that occur nowhere else."""
    return " ".join(f"w{start + i}" for i in range(n))


SHARED = numbered(30, 10_000)

# Made up for the tests: nulls, empty and blank texts, repeated rows, ties, a very long text and odd characters.
ODD_TEXTS = [
    (1, f"{numbered(25)} {SHARED} {numbered(9, 100)}"),
    (2, f"{numbered(7, 200)}\n{SHARED}\t{numbered(8, 300)}\n"),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, f"{numbered(25)} {SHARED} {numbered(9, 100)}"),
    (7, "a b " * 40),
    (8, "Dès l'été, ÇA va!\x1cǺ ▁x  日本語 ß <|endoftext|> don't " + "é" * 300),
    (9, numbered(6000, 20_000) + " " + SHARED),
    (9, numbered(6000, 20_000) + " " + SHARED),
    (10, "line one\nline two\nline three\nline four\n\nown end"),
    (11, "start\nline one\nline two\nline three\nline four\n\nother end"),
    (12, "x\x00y  z  z  z\r\nz"),
    (None, "no id at all"),
    (None, None),
    (13, f"{numbered(19, 10_000)} x {numbered(11, 10_019)}"),
]


def repeated_words(docs, window):
    """For each document (in order): its words and which of them a repeated window covers."""
    seen, out = set(), []
    for _, text in docs:
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        out.append((w, gone))
    return out
