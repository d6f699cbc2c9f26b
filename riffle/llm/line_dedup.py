"""Removal of runs of lines that already occurred earlier, found by winnowing.

Only lines with a word count. Every two neighbouring lines form a pair with a
hash. In each window of ``window`` neighbouring pairs the smallest hash is the
fingerprint, so equal runs of ``window + 1`` lines or more always share one, at
most ``window`` lines from the next. A fingerprint stands for its two lines and,
to extend a match both ways, for the up to ``window - 1`` lines before or after
them. Each such stretch is joined to its own first occurrence, so a run is found
from end to end whatever surrounds its earlier copies.

Runs of up to ``window`` lines may miss every window's smallest hash. Those with
much text (``LONG_WORDS``) are therefore all fingerprints of their own, while short
lines that many texts share, such as headings, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.tables import keyed_texts, stored

LONG_WORDS = 20  # words from which on a run of any number of lines counts
WORD_CHARS = 6  # characters that count as a word in text without spaces
_WORD = r"[^\x20\x09-\x0D]+"


def drop_repeated_lines(docs: DataFrame, window: int = 2, others: bool = False) -> DataFrame:
    """Delete later copies of repeated runs of lines.

    All lines of a run that also starts earlier go if it has ``window + 1`` lines or
    more, or ``LONG_WORDS`` words or more. Of other runs only those of two lines or
    more may go.
    Returns one row per input row: ``doc_id``, ``text`` (what is left),
    ``n_lines`` and ``n_removed`` (both count lines with a word).

    Blank lines stay, and a null text stays null with no lines. Null ids sort first. Rows
    that share id and text count as one document and get the same result. Other
    columns are ignored, or returned in the struct ``others`` when asked for.
    """
    keyed = keyed_texts(docs, others)
    runs = stored(_fingerprints(keyed, window), "line-fingerprints")
    at = F.struct("doc", "place")
    first = runs.groupBy("run").agg(F.min(at).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(stored(first.drop("copies"), "first-lines"), "run").where(at > F.col("first"))
    line = F.col("place").bitwiseAND(F.lit(2**32 - 1)).cast("int")
    runs = later.select(
        "doc", F.shiftright("place", 32).alias("checksum"), F.explode(F.sequence(line, line + F.col("n") - 1)).alias("line")
    )
    runs = runs.groupBy("doc", "checksum").agg(F.sort_array(F.collect_set("line")).alias("repeated"))

    marked = keyed.join(runs, ["doc", "checksum"], "left").withColumn("lines", F.split("text", "\n"))
    marked = marked.withColumn("worded", _worded_lines(F.col("lines")))
    repeated = F.transform("repeated", lambda i: F.get(F.col("worded"), i)["at"])
    marked = marked.withColumn("dropped", repeated)
    return marked.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(_without("lines", "dropped")).alias("text"),
        F.coalesce(F.size("worded"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_removed"),
        *[c for c in keyed.columns if c == "others"],
    )


def _worded_lines(lines: Column) -> Column:
    """Hash and position of every line that holds a word."""
    hashed = F.transform(lines, lambda line, i: F.struct(F.xxhash64(line).alias("hash"), i.alias("at"), line.rlike(_WORD).alias("worded")))
    return F.filter(hashed, lambda line: line["worded"])


def _fingerprints(keyed: DataFrame, window: int) -> DataFrame:
    """Stretches of lines around the smallest line pair of each window, and all long ones of up to ``window`` lines.

    Each has a hash ``run``, ``doc``, ``place`` and length ``n``. A place holds the
    text's checksum in its upper half and the first line's number in the lower one.
    """
    worded = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    lines = keyed.select("doc", "checksum", worded.alias("worded"))
    lines = lines.select("doc", "checksum", F.transform("worded", lambda line: F.xxhash64(line)).alias("h"), F.transform("worded", _n_words).alias("words"))
    pairs = F.transform(
        F.slice("h", 1, F.greatest(F.size("h") - 1, F.lit(0))),
        lambda a, i: F.struct(F.xxhash64(a, F.get("h", i + 1)).alias("pair"), i.alias("line")),
    )
    lines = lines.withColumn("pairs", pairs)
    starts = F.sequence(F.lit(1), F.greatest(F.size("pairs") - window + 1, F.lit(1)))
    least = F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice("pairs", i, window))["line"]))
    wider = range(1, window)
    stretches = [(0, 2), *[(k, 2 + k) for k in wider], *[(0, 2 + k) for k in wider]]
    around = F.flatten(F.transform(least, lambda line: F.array(*[_run(line - back, n) for back, n in stretches])))
    runs = F.concat(around, *[_long_runs(n) for n in range(1, window + 1)])
    return (
        lines.select("doc", "checksum", F.inline(runs))
        .where("run is not null")
        .select("run", "doc", (F.shiftleft("checksum", 32) + F.col("line")).alias("place"), "n")
    )


def _n_words(line: Column) -> Column:
    return F.greatest(F.regexp_count(line, F.lit(_WORD)), F.floor(F.length(line) / WORD_CHARS).cast("int"))


def _long_runs(n: int) -> Column:
    """All stretches of ``n`` lines with ``LONG_WORDS`` words or more."""
    words = lambda i: sum(F.get("words", i + k) for k in range(n))
    starts = F.filter(F.transform("words", lambda _, i: i), lambda i: words(i) >= LONG_WORDS)
    return F.transform(starts, lambda i: _run(i, n))


def _run(line: Column, n: int) -> Column:
    """Hash of ``n`` lines of ``h`` from ``line`` on; null where the text has no such lines."""
    inside = (line >= 0) & (line + n <= F.size("h"))
    return F.struct(F.when(inside, F.xxhash64(F.slice("h", line + 1, n))).alias("run"), line.alias("line"), F.lit(n).alias("n"))


def _without(lines: str, dropped: str) -> Column:
    """Join the stretches of lines between the dropped ones."""
    stretches = F.transform(
        F.sequence(F.lit(0), F.size(dropped)),
        lambda j: _stretch(
            F.col(lines),
            F.when(j > 0, F.get(dropped, j - 1)).otherwise(-1) + 1,
            F.coalesce(F.get(dropped, j), F.size(lines)),
        ),
    )
    return F.array_join(F.flatten(stretches), "\n")


def _stretch(lines: Column, start: Column, end: Column) -> Column:
    return F.slice(lines, start + 1, end - start)
