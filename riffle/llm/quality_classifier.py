"""Text quality by ordinal regression on graded ratings.

Grades are ordered: 0 for harmful text, 1 for poor text, 2 for good text. One set
of weights on hashed words gives every document a score, and ordered thresholds
cut the scores into grades (a cumulative-link model). It is trained on a bounded
sample of rated documents and applied to all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riffle.llm.words import RunHash, find_words, mixed, text_slices

GRADES = 3
RATED_SAMPLE = 12_000  # rated documents that the model is trained on, at most
LEAST_DOCUMENTS = 4  # a feature counts when so many of them have it
SLOT_BITS = 20
STEPS = 100
LENGTH_POWER = 0.25  # scores are divided by the number of features to this power

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[ord(c) for c in ".,;:!?"]] = True


@dataclass
class GradeModel:
    """Weight of each feature's slot, with the feature's own hash to tell it from others, and the thresholds."""

    hashes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probabilities of a grade of at least 1, 2, ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text: the text's index, and the feature's hash.

    A word counts in lower case (A-Z) without one punctuation mark behind it. The
    last two characters of longer words count as well, as odd marks repeat there.
    """
    words = find_words(column)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lower = words.data + ((words.data >= 65) & (words.data <= 90)) * np.uint8(32)
    run = RunHash(mixed(lower.astype(np.uint64) + np.uint64(1)))
    length = words.ends - words.starts
    end = words.ends - (_PUNCTUATION[words.data[words.ends - 1]] & (length > 1))
    longer = length > 3
    text = words.text_of()
    features = np.concatenate([run(words.starts, end), mixed(run(words.ends - 2, words.ends)[longer])])
    text = np.concatenate([text, text[longer]])
    # How many of a text's words are new, and how long it is, tell lists and repeats from prose.
    total = np.diff(words.first)
    order = np.lexsort((features, text))
    text, features = text[order], features[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (features[1:] != features[:-1])
    text, features = text[new], features[new]
    distinct = np.bincount(text, minlength=len(total))
    some = np.flatnonzero(total)
    variety = 10 * distinct[some] // total[some] + 100 * np.log2(total[some]).astype(np.int64)
    at = np.searchsorted(text, some)
    return np.insert(text, at, some), np.insert(features, at, mixed(variety.astype(np.uint64)))


def _scores(n: int, text: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of a text's weights, scaled so that length doesn't decide."""
    size = np.bincount(text, minlength=n)
    return np.bincount(text, weights, minlength=n) / np.maximum(size, 1) ** LENGTH_POWER


def fit_grades(text: np.ndarray, features: np.ndarray, grades: np.ndarray) -> GradeModel:
    """Fit weights and thresholds by gradient steps on the likelihood, with a penalty on large weights."""
    known, index, documents = np.unique(features, return_inverse=True, return_counts=True)
    often = documents >= LEAST_DOCUMENTS
    n, columns = len(grades), len(known)
    value = often[index] / (np.maximum(np.bincount(text, minlength=n), 1) ** LENGTH_POWER)[text]
    share = np.array([(np.sum(grades >= k) + 1) / (n + 2) for k in range(1, GRADES)])
    thresholds = np.sort(-np.log(share / (1 - share))) + np.arange(GRADES - 1) * 1e-3
    parameters = np.concatenate([np.zeros(columns), thresholds])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    rows = np.arange(n)
    for step in range(1, STEPS + 1):
        weights, thresholds = parameters[:columns], parameters[columns:]
        score = np.bincount(text, weights[index] * value, minlength=n)
        above = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -30, 30)))
        above = np.hstack([np.ones((n, 1)), above, np.zeros((n, 1))])
        slope = above * (1 - above)
        p = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-9)
        of_score = (slope[rows, grades] - slope[rows, grades + 1]) / p
        gradient = np.zeros_like(parameters)
        gradient[:columns] = np.bincount(index, of_score[text] * value, minlength=columns) / n - 1e-5 * weights
        for k in range(1, GRADES):
            gradient[columns + k - 1] = np.sum(slope[:, k] * ((grades == k - 1) * 1.0 - (grades == k)) / p) / n
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        parameters = parameters + 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        parameters[columns:] = np.maximum.accumulate(parameters[columns:])
    hashes, weights = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(1 << SLOT_BITS, np.float32)
    order = np.argsort(documents, kind="stable")
    order = order[often[order]]  # the most frequent feature of a slot comes last and stays
    slot = (known[order] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    hashes[slot], weights[slot] = known[order], parameters[:columns][order]
    return GradeModel(hashes, weights, parameters[columns:])


def train(docs: DataFrame, ratings: DataFrame, sample: int = RATED_SAMPLE) -> GradeModel | None:
    """Fit the model on at most ``sample`` documents with a ``grade``; None when there are none."""
    ratings = ratings.where("doc_id is not null and grade is not null").select(F.col("doc_id").cast("long"), "grade")
    ratings = ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, found = text_features(batch.column("text"))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), lists], ["grade", "features"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rated = docs.join(F.broadcast(ratings), "doc_id").select(F.col("grade").cast("int"), "text")
    rated = rated.mapInArrow(features, "grade int, features array<long>").toArrow()
    if not rated.num_rows:
        return None
    lists = rated.column("features").combine_chunks()
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    return fit_grades(text, lists.flatten().to_numpy().view(np.uint64), rated.column("grade").to_numpy())


def graded(docs: DataFrame, ratings: DataFrame, sample: int = RATED_SAMPLE) -> DataFrame:
    """Grade every document.

    ``ratings`` has ``doc_id`` and ``grade`` (0, 1 or 2). Returns one row per
    input row: ``doc_id``, ``expected_grade`` (0 to 2), ``p_good`` (probability of
    grade 2) and ``kept`` (``p_good`` of at least one half).

    A null or empty text has no features and gets the probabilities of a text
    that nothing is known about. Without any rating both figures are null and all
    is kept. Repeated rows get equal results, a null id stays null, and other
    columns are ignored.
    """
    return _judged(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), train(docs, ratings, sample)).drop("text")


def good_documents(docs: DataFrame, ratings: DataFrame, sample: int = RATED_SAMPLE) -> DataFrame:
    """The rows that ``graded`` keeps, with all their columns."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*names)
    judged = _judged(plain.withColumn("text", F.col(names[docs.columns.index("text")]).cast("string")), train(docs, ratings, sample))
    return judged.where("kept").select(*names).toDF(*docs.columns)


def _judged(docs: DataFrame, model: GradeModel | None) -> DataFrame:
    if model is None:
        nothing = F.lit(None).cast("double")
        return docs.withColumns({"expected_grade": nothing, "p_good": nothing, "kept": F.lit(True)})

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, features = text_features(batch.column("text"))
            slot = (features >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            weights = np.where(model.hashes[slot] == features, model.weights[slot], 0)
            above = model.at_least(_scores(batch.num_rows, text, weights))
            good = above[:, -1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(1)), pa.array(good), pa.array(good >= 0.5)],
                [*batch.schema.names, "expected_grade", "p_good", "kept"],
            )

    schema = StructType(list(docs.schema)).add("expected_grade", "double").add("p_good", "double").add("kept", "boolean")
    return docs.mapInArrow(judge, schema)
