"""Approximate search for the vectors with the largest inner product.

Vectors are kept in lists, each around one centre of a k-means model, and a query looks only
into the lists whose centres suit it best. Inside a list most vectors needn't be compared in full:
after a random rotation, a few columns already tell about how far a vector lies
from the query. So lists are scanned in blocks of columns, and a vector is
abandoned once a hypothesis test on its distance so far says that it won't be among the best.
The few that are left get their exact product.

How many lists a query needs depends on the data, so it is measured: for some queries
all vectors are compared, and the number of lists is taken that would have found ``WANTED`` of
their nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.tables import stored

FIT_SAMPLE = 20_000  # vectors that the centres are fitted on
TRIED = 100  # queries that the number of lists is measured with
WANTED = 0.96  # share of the nearest that the searched lists hold for these
MOST_LISTS = 1024
GROUP = 20_000  # vectors that one task scans
QUERIES = 20_000  # queries that meet them there
COLUMNS = 16  # columns of a block
DOUBT = 2.1  # larger: fewer vectors are abandoned by mistake, more are compared in full
VALUES = 4_000_000  # numbers held at once for the pairs that are compared
SEED = 11

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the vectors that can be searched, each id once.

    Null and zero vectors, vectors with a null or non-finite component or of another length
    than most, and rows without an id are left out. Of rows that share an id the smallest vector stays.
    """
    values = F.col(vector).cast("array<double>")
    finite = lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    rows = stored(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


@dataclass
class Lists:
    """Centre and size of each list, and the groups of vectors that it is spread over; one task scans a group."""

    centres: np.ndarray
    sizes: np.ndarray

    def __post_init__(self) -> None:
        before = np.cumsum(self.sizes) - self.sizes
        self.first_group = before // GROUP
        self.groups = (before + np.maximum(self.sizes, 1) - 1) // GROUP - self.first_group + 1

    def by_promise(self, queries: np.ndarray) -> np.ndarray:
        """All lists for each query, the most promising first."""
        return np.argsort(-(queries @ self.centres.T), axis=1, kind="stable")


@dataclass
class Index:
    """``vectors`` with the number of their ``list``, and what is known of the lists."""

    vectors: DataFrame
    lists: Lists


def build_index(vectors: DataFrame) -> Index:
    """Put every vector of ``usable_vectors`` into the list of its nearest centre.

    The centres come from at most ``FIT_SAMPLE`` vectors; all vectors are indexed. A list with
    very many vectors is spread over several groups, and small lists share one.
    """
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id", F.lit(SEED)), "vec_id").limit(FIT_SAMPLE)
    sample = stored(sample.select(array_to_vector("vector").alias("features")), "fit-sample")
    k = max(2, min(int(n**0.5), MOST_LISTS))
    centres = np.array(KMeans(k=k, seed=SEED, maxIter=10).fit(sample).clusterCenters()) if n else np.zeros((1, 1))
    listed = vectors.mapInArrow(_lister(centres), "vec_id long, vector array<double>, list int")
    listed = stored(listed, "listed-vectors")
    sizes = np.zeros(len(centres), np.int64)
    for row in listed.groupBy("list").count().collect():  # one row per list
        sizes[row["list"]] = row["count"]
    return Index(listed, Lists(centres, sizes))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lister(centres: np.ndarray):
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = (centres**2).sum(1) - 2 * _matrix(batch.column("vector")) @ centres.T
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(far.argmin(1).astype(np.int32))], ["vec_id", "vector", "list"])

    return assign


def lists_needed(index: Index, queries: DataFrame, k: int) -> int:
    """How many lists hold ``WANTED`` of the ``k`` nearest, by comparing ``TRIED`` queries with all vectors."""
    tried = queries.orderBy(F.xxhash64("vec_id", F.lit(SEED + 1)), "vec_id").limit(TRIED).collect()
    if not tried:
        return 1
    ids, vectors = np.array([r["vec_id"] for r in tried]), np.array([r["vector"] for r in tried])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = batch.column("vec_id").to_numpy()
                scores = vectors @ _matrix(batch.column("vector")).T
                scores[ids[:, None] == own] = -np.inf
                best = np.argsort(-scores, axis=1)[:, :k]
                query = np.repeat(np.arange(len(ids)), best.shape[1])
                found = [pa.array(query), batch.column("list").take(pa.array(best.ravel())), pa.array(scores[query, best.ravel()])]
                yield pa.RecordBatch.from_arrays(found, ["query", "list", "score"])

    near = index.vectors.mapInArrow(scan, "query long, list int, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "list"))
    near = near.withColumn("rank", rank).where((F.col("rank") <= k) & (F.col("score") > float("-inf"))).collect()
    place = np.argsort(index.lists.by_promise(vectors), axis=1)
    needed = np.sort([place[r["query"], r["list"]] for r in near]) + 1
    return int(needed[int(np.ceil(WANTED * len(needed))) - 1]) if len(needed) else 1


def nearest_vectors(index: Index, queries: DataFrame, k: int, lists: int | None = None) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` largest inner products found.

    ``queries`` has the columns of ``usable_vectors``. A query never finds its own id; equal scores
    rank by id. ``lists`` is the number of lists searched, by default what ``lists_needed`` says,
    but in any case enough to hold ``k`` vectors besides the query.
    """
    lists = lists or lists_needed(index, queries, k)
    parts = -(-queries.count() // QUERIES) or 1
    asked = queries.select("vec_id", "vector").mapInArrow(
        _asker(index.lists, lists, k), "vec_id long, vector array<double>, group long, lists array<int>"
    )
    asked = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    first, spread = (F.lit(x.tolist())[F.col("list")] for x in (index.lists.first_group, index.lists.groups))
    held = index.vectors.withColumn("group", first + F.pmod(F.xxhash64("vec_id"), spread))
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    found = asked.groupBy("group", "part").cogroup(held.groupBy("group", "part")).applyInArrow(lambda q, v: _scan(q, v, k), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _asker(lists: Lists, searched: int, k: int):
    """Sends each query to the groups that hold the lists it looks into."""

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            order = lists.by_promise(_matrix(batch.column("vector")))
            held = np.cumsum(lists.sizes[order], axis=1) - lists.sizes[order]
            wanted = (np.arange(order.shape[1]) < searched) | (held <= k)
            query, place = np.nonzero(wanted)
            chosen = order[query, place]
            spread = lists.groups[chosen]
            query, chosen = np.repeat(query, spread), np.repeat(chosen, spread)
            step = np.arange(len(chosen)) - np.repeat(np.cumsum(spread) - spread, spread)
            group = lists.first_group[chosen] + step
            by_group = np.lexsort((chosen, group, query))
            query, group, chosen = query[by_group], group[by_group], chosen[by_group]
            new = np.flatnonzero(np.r_[True, (np.diff(query) != 0) | (np.diff(group) != 0)])
            found = pa.ListArray.from_arrays(pa.array(np.r_[new, len(query)], pa.int32()), pa.array(chosen, pa.int32()))
            rows = batch.take(pa.array(query[new]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(group[new]), found], ["vec_id", "vector", "group", "lists"])

    return ask


def _scan(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of the vectors of one group for each query, from the lists that it asks for."""
    found = []
    if queries.num_rows and vectors.num_rows:
        queries, vectors = queries.combine_chunks(), vectors.combine_chunks().sort_by("list").combine_chunks()
        ids, own = vectors.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        given, asked = (_matrix(t.column("vector").chunk(0)) for t in (vectors, queries))
        turn = _rotation(given.shape[1])
        turned, asked_turned = given @ turn, asked @ turn
        bounds = np.searchsorted(vectors.column("list").to_numpy(), np.arange(vectors.column("list")[-1].as_py() + 2))
        wanted = queries.column("lists").chunk(0)
        who, which = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy()), wanted.flatten().to_numpy()
        floor = np.full(len(own), -np.inf)  # every query has k vectors that are at least so good
        for one in np.unique(which[which < len(bounds) - 1]):
            start, end = bounds[one], bounds[one + 1]
            askers = who[which == one]
            step = max(1, VALUES // (max(1, end - start) * given.shape[1]))
            for i in range(0, len(askers) if end > start else 0, step):
                q = askers[i : i + step]
                row, place = _survivors(asked_turned[q], turned[start:end], own[q][:, None] == ids[start:end], floor[q], k)
                row, place = q[row], start + place
                score = np.einsum("ij,ij->i", asked[row], given[place])
                row, place, score = _best(row, place, score, ids, k)
                full = np.flatnonzero(row[k - 1 :] == row[: len(row) - k + 1]) + k - 1 if len(row) >= k else []
                floor[row[full]] = np.maximum(floor[row[full]], score[full])
                found.append((row, place, score))
    if not found:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    row, place, score = _best(*map(np.concatenate, zip(*found)), ids, k)
    return pa.table({"query_id": own[row], "vec_id": ids[place], "score": score})


def _best(row: np.ndarray, place: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best pairs of every row, in order."""
    order = np.lexsort((ids[place], -score, row))
    row = row[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], place[order][best], score[order][best]


@lru_cache(2)
def _rotation(size: int) -> np.ndarray:
    """A random rotation; the same for queries and vectors of a group, which is all that it takes."""
    return np.linalg.qr(np.random.RandomState(SEED).standard_normal((size, size)))[0]


def _survivors(
    queries: np.ndarray, vectors: np.ndarray, same: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) that the tests on ever more columns don't abandon; products below ``floor`` are of no use."""
    size, seen = vectors.shape[1], min(COLUMNS, vectors.shape[1])
    lengths = (queries**2).sum(1)[:, None] + (vectors**2).sum(1)
    so_far = (queries[:, :seen] ** 2).sum(1)[:, None] + (vectors[:, :seen] ** 2).sum(1) - 2 * queries[:, :seen] @ vectors[:, :seen].T
    so_far[same] = np.inf
    if len(vectors) > k and np.isinf(floor).any():
        # The exact products of the k that look nearest so far bound the k-th best from below.
        first = np.argpartition(so_far - lengths * seen / size, k - 1, axis=1)[:, :k]
        products = np.einsum("ij,ikj->ik", queries, vectors[first])
        products[np.take_along_axis(same, first, 1)] = -np.inf
        floor = np.maximum(floor, products.min(1))
    farthest = lengths - 2 * floor[:, None]  # squared distance at which a vector would equal the k-th best
    row, place = np.nonzero((so_far * size / seen <= farthest * (1 + DOUBT / seen**0.5) ** 2 + 1e-9) & ~same)
    so_far, farthest = so_far[row, place], farthest[row, place]
    while seen < size:
        columns = slice(seen, seen + COLUMNS)
        so_far = so_far + ((queries[row, columns] - vectors[place, columns]) ** 2).sum(1)
        seen = min(seen + COLUMNS, size)
        doubt = DOUBT / seen**0.5 if seen < size else 1e-9
        near = so_far * size / seen <= farthest * (1 + doubt) ** 2 + 1e-9
        row, place, so_far, farthest = row[near], place[near], so_far[near], farthest[near]
    return row, place
