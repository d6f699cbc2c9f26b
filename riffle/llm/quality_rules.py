"""Quality filter that weighs rules by how reliable they prove to be.

Each rule votes for good or bad text, or abstains. No labels are needed:
expectation-maximisation finds how often each rule is right from how the rules
agree over all documents that pass the base check. A document is kept when good text is the more
probable explanation of its votes, so one odd figure alone does not drop it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.tables import stored

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
ROUNDS = 40

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A measure's share of another, up to which a rule votes good, and from which it votes bad.
_SHARES = {
    "symbols": ("n_symbols", "n_words", 0.01, 0.1),
    "symbol_chars": ("n_symbols", "word_chars", 0.002, 0.02),
    "lines": ("n_dup_lines", "n_words", 0.002, 0.03),
    "repeats": ("n_repeat_words", "n_words", 0.1, 0.3),
}
RULES = [*_SHARES, "length", "word_length"]


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules use, for every row.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows that occur more than once in
    the text). All are 0 for a null text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("h"), i.alias("i")),
    )
    return (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .withColumns({"words": words, "lines": lines})
        .withColumn("windows", F.sort_array(windows))
        .withColumn("starts", _repeated("windows"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
            (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            _covered("starts").cast("long").alias("n_repeat_words"),
        )
    )


def _repeated(windows: str) -> Column:
    """Starts, in order, of the windows whose hash has an equal neighbour in the sorted array."""
    start = lambda w, i: F.when(
        (w["h"] == F.get(windows, i + 1)["h"]) | ((i > 0) & (w["h"] == F.get(windows, F.greatest(i - 1, F.lit(0)))["h"])), w["i"]
    )
    return F.sort_array(F.array_compact(F.transform(windows, start)))


def _covered(starts: str) -> Column:
    """Words in the union of three-word windows with these starts."""
    new = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
    return F.aggregate(new, F.lit(0), lambda total, n: total + n)


def _votes() -> dict[str, Column]:
    """1 for good, -1 for bad, 0 for no vote."""
    vote = lambda good, bad: F.when(good, 1).when(bad, -1).otherwise(0)
    share = {r: F.col(part) / F.greatest(whole, F.lit(1)) for r, (part, whole, _, _) in _SHARES.items()}
    mean = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    votes = {r: vote(share[r] <= good, share[r] >= bad) for r, (_, _, good, bad) in _SHARES.items()}
    votes["length"] = vote(F.col("n_words") >= 80, F.col("n_words") < 50)
    votes["word_length"] = vote(mean.between(3, 10), ~mean.between(2, 15))
    return votes


@dataclass
class Reliability:
    """How often a rule votes bad, when it votes, on poor and on good text."""

    poor: float = 0.5
    good: float = 0.02


def _posterior(rules: dict[str, Reliability], prior: float) -> Column:
    """Probability of good text, given the votes and the share of good text."""
    evidence = F.lit(math.log(prior / (1 - prior)))
    for name, rule in rules.items():
        for_good, for_bad = math.log((1 - rule.good) / (1 - rule.poor)), math.log(rule.good / rule.poor)
        evidence += F.when(F.col(name) > 0, for_good).when(F.col(name) < 0, for_bad).otherwise(0.0)
    return 1 / (1 + F.exp(-evidence))


def rule_reliability(votes: DataFrame) -> tuple[dict[str, Reliability], float]:
    """The reliability of every rule, and the share of good text.

    Works on the number of documents with each combination of votes, at most
    three to the power of the rules.
    """
    patterns = stored(votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    rules, prior = {r: Reliability() for r in RULES}, 0.9
    for _ in range(ROUNDS):
        shares = patterns.withColumn("good", F.col("n") * _posterior(rules, prior)).withColumn("poor", F.col("n") - F.col("good"))
        sums = [F.sum("good").alias("good"), F.sum("n").alias("all")]
        for r in RULES:
            for kind in ("good", "poor"):
                sums.append(F.sum(F.when(F.col(r) != 0, F.col(kind)).otherwise(0)).alias(f"{r}_{kind}"))
                sums.append(F.sum(F.when(F.col(r) < 0, F.col(kind)).otherwise(0)).alias(f"{r}_{kind}_bad"))
        row = shares.agg(*sums).first()
        if not row["all"]:
            break
        # A few votes as first supposed keep the figures off 0 and 1.
        after = {
            r: Reliability((row[f"{r}_poor_bad"] + 1) / (row[f"{r}_poor"] + 2), (row[f"{r}_good_bad"] + 0.1) / (row[f"{r}_good"] + 5))
            for r in RULES
        }
        moved = max(abs(after[r].poor - rules[r].poor) + abs(after[r].good - rules[r].good) for r in RULES)
        rules, prior = after, (row["good"] + 9) / (row["all"] + 10)
        if moved < 1e-4:
            break
    return rules, prior


def quality_by_rules(docs: DataFrame) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns one row per input row: ``doc_id``, the counts of ``text_measures``,
    ``base_failed`` (fewer than 50 words, or more than half of them in repeated
    windows), ``kept`` and ``quality`` (probability of good text). Documents that
    fail the base check are never kept.

    A null or empty text has no words and fails. Repeated rows get the same
    result, a null id stays null, and other columns are ignored.
    """
    measures = stored(text_measures(docs), "text-measures")
    votes = measures.withColumns(_votes())
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules, prior = rule_reliability(votes.where(~failed))
    judged = votes.withColumns({"quality": _posterior(rules, prior), "base_failed": failed})
    kept = ~F.col("base_failed") & (F.col("quality") >= 0.5)
    return judged.select("doc_id", *MEASURES, "base_failed", kept.alias("kept"), "quality")
