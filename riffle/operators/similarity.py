"""Cosine top-k between two sets of vectors, as a blocked similarity join.

Every query vector is scored against every item vector, the one quadratic step of
the recommender. Bounds on groups of similar items would spare less than half of
the pairs here, as taste vectors lie between all groups, so the work is kept cheap
per pair instead:

1. both sides are hashed into blocks, ``U`` of queries and ``T`` of items, sized
   so that one pair of blocks fits comfortably in a task's memory. Large blocks
   keep the copies few: items are sent ``U`` times, queries ``T`` times;
2. the task of a pair of blocks multiplies them in single precision, tile by tile,
   and looks closer only at pairs that may still be among a query's best;
3. with one block of items, its task ranks the best of each query itself. With more, as
   items are dealt by hash, each block holds about ``k / T`` of a query's best ``k``. It
   returns somewhat more than that, and Spark ranks what all blocks returned;
4. a query for which a block may have held back one of the best is searched
   again, now with up to ``k`` items of every block.

Given ``centres``, the search is approximate: a query meets only the items around the
centres next to it, in blocks made for that (``riffle.operators.cells``).

Ranking is by the score rounded to 9 places, descending, then item id
ascending. Vectors with a null component or a zero norm take part in no pair.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.operators.cells import Cells, in_near_blocks, unit_rows
from riffle.sources.storage import stored

# Most rows of a block.
QUERY_BLOCK = 100_000
ITEM_BLOCK = 500_000
MOST_NEAR = 4  # times as many items may lie around the centres that a block of queries looks at
TASKS_PER_CORE = 2
PARTITIONS = 4  # for each pair of blocks, so that few of them share a task
NEAR_PARTITIONS = 16  # the same where each core gets a single block
PLACES = 1e9  # scores are ranked as whole numbers of 1e-9
CHUNK = 256  # queries compared at once
NEAR_CHUNK = 32  # of those that search only a few cells, which differ from query to query
CHUNK_ROWS = 4_000_000  # best items held for them
TILE = 512  # items that they are compared with at once, so that the scores fit a core's cache; a multiple of 8
SLACK = 4e-6  # more than a score in single precision is wrong by
# A pair is ranked as one whole number: the query's number in its chunk, how far the score is from 1, the item's number.
ITEM_BITS = 22
SCORE_BITS = 32


def scorable(df: DataFrame, vector: str = "vector", dim: int | None = None) -> DataFrame:
    """Rows whose vector has no null component and a non-zero norm."""
    v = F.col(vector)
    ok = ~F.exists(v, lambda x: x.isNull()) & (
        F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x) > 0
    )
    if dim is not None:
        ok = ok & (F.size(v) == dim)
    return df.where(ok)


def _block_counts(n_query: int, n_item: int, parallelism: int) -> tuple[int, int]:
    t = max(1, math.ceil(n_item / ITEM_BLOCK))
    u = max(math.ceil(n_query / QUERY_BLOCK), math.ceil(TASKS_PER_CORE * parallelism / t))
    return max(1, min(u, n_query)), t


def _share(k: np.ndarray, blocks: int) -> np.ndarray:
    """How many items one of ``blocks`` returns: its share of the best ``k`` and four standard deviations more."""
    if blocks == 1:
        return k
    return np.minimum(k, np.ceil(k / blocks + 4 * np.sqrt(k / blocks) + 4).astype(np.int64))


def _best_of_blocks(queries: pa.Table, items: pa.Table, blocks: int, centres: np.ndarray | None, searched: int) -> pa.Table:
    """The best items of one block for each query of another.

    ``more`` marks the last item of a query for which the block holds others that might be wanted.
    """
    queries = queries.sort_by("k")  # chunks then hold queries of much the same k
    items = items.sort_by("item")  # an item's number breaks ties as its id would
    found = []
    if queries.num_rows and items.num_rows:
        cells = None if centres is None else Cells(items.column("cell").to_numpy(), centres, searched)
        found = _best_pairs(unit_rows(queries), queries.column("k").to_numpy(), unit_rows(items), blocks, cells)
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, bool), np.zeros(0, np.int32))
    row, item, score, more, rank = (pa.array(np.concatenate(x)) for x in zip(none, *found))
    return pa.table(
        {
            "query": queries.column("query").take(row),
            "k": queries.column("k").take(row),
            "item": items.column("item").take(item),
            "score": score,
            "more": more,
            "rank": rank,
        }
    )


def _best_pairs(
    queries: np.ndarray, k: np.ndarray, items: np.ndarray, blocks: int, cells: Cells | None
) -> list[tuple[np.ndarray, ...]]:
    """Row numbers, scores, ``more`` and ranks of each query's best items, chunk by chunk."""
    single = items.astype(np.float32)
    order = cells.order(queries) if cells else np.arange(len(queries))
    wanted = _share(k.astype(np.int64), blocks)
    near, others = np.arange(len(items)), None if cells else np.ascontiguousarray(single.T)
    found, start = [], 0
    while start < len(order):
        rows = order[start : start + (NEAR_CHUNK if cells else CHUNK)]
        rows = rows[: max(1, np.searchsorted(np.cumsum(np.minimum(wanted[rows], len(items))), CHUNK_ROWS))]
        start += len(rows)
        if cells:
            near = cells.near(queries[rows], k[rows])
            others = single[near].T
        row, item, more, rank = _best_of_chunk(queries[rows], items, near, others, wanted[rows])
        row = rows[row]
        found.append((row, item, np.einsum("ij,ij->i", queries[row], items[item]), more & (wanted[row] < k[row]), rank))
    return found


def _places(high: np.ndarray) -> np.ndarray:
    """Where a mostly false array is true, row after row; eight values are passed over at once."""
    eights = high.reshape(-1, 8)
    some = np.flatnonzero(eights.view(np.uint64)[:, 0] != 0)
    row, place = np.nonzero(eights[some])
    return some[row] * 8 + place


def _best_of_chunk(
    queries: np.ndarray, items: np.ndarray, near: np.ndarray, single: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` best of the items ``near`` for every query, where they end although there are more, and their ranks.

    ``single`` has a column for each of these items.
    """
    numbers, narrow = np.arange(len(queries)), queries.astype(np.float32)
    floor = np.full((len(queries), 1), -np.inf, np.float32)  # lower scores are of no use
    last = (numbers + 1) << (SCORE_BITS + ITEM_BITS)  # nor are pairs that rank behind this one
    best, fresh, waiting = np.zeros(0, np.int64), [], 0
    # Filled anew for every tile, as new arrays would take longer than the scores.
    scores, high = np.empty((len(queries), TILE), np.float32), np.empty((len(queries), TILE), bool)
    for start in range(0, len(near), TILE):
        width = min(TILE, len(near) - start)
        np.matmul(narrow, single[:, start : start + width], out=scores[:, :width])
        scores[:, width:] = np.nan  # the last tile may be shorter
        if start == 0:
            enough = np.flatnonzero(wanted <= width)
            floor[enough, 0] = np.sort(scores[enough, :width], axis=1)[np.arange(len(enough)), width - wanted[enough]] - SLACK
        row, item = np.divmod(_places(np.greater_equal(scores, floor, out=high)), TILE)
        item = near[start + item]
        far = PLACES - np.rint(np.einsum("ij,ij->i", queries[row], items[item]) * PLACES)
        pairs = (row << (SCORE_BITS + ITEM_BITS)) + (np.maximum(far, 0).astype(np.int64) << ITEM_BITS) + item
        fresh.append(pairs[pairs < last[row]])
        waiting += len(fresh[-1])
        if waiting > len(best) or start + TILE >= len(near):
            best = np.sort(np.concatenate([best, *fresh]))
            fresh, waiting = [], 0
            row = best >> (SCORE_BITS + ITEM_BITS)
            place = np.arange(len(best)) - np.searchsorted(row, numbers)[row]
            full = place == wanted[row] - 1
            last[row[full]] = best[full]
            far = (best[full] >> ITEM_BITS) & ((1 << SCORE_BITS) - 1)
            floor[row[full], 0] = 1 - far / PLACES - SLACK
            best = best[place < wanted[row]]
    row = best >> (SCORE_BITS + ITEM_BITS)
    rank = np.arange(1, len(best) + 1) - np.searchsorted(row, numbers)[row]
    return row, best & ((1 << ITEM_BITS) - 1), (best == last[row]) & (wanted[row] < len(near)), rank.astype(np.int32)


def _hashed(name: str, blocks: int):
    return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")


def _every(blocks: int):
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _dealt(q: DataFrame, i: DataFrame, u: int) -> tuple[DataFrame, DataFrame]:
    """Queries in ``u`` blocks, and every item beside each of them."""
    return q.withColumn("query_block", _hashed("query", u)), i.withColumn("query_block", _every(u))


def _ranked(
    q: DataFrame, i: DataFrame, u: int, t: int, whole: bool, centres: np.ndarray | None, searched: int
) -> DataFrame:
    """The best items of each query. Both sides are in ``u`` blocks of queries; items are dealt into ``t`` blocks of each."""
    by = ["query_block", "item_block", "within"]
    q_blocks = q.where("k > 0").withColumn(by[1], _every(t))
    i_blocks = i.withColumn(by[1], _hashed("item", t))
    # Blocks are small in bytes but long to search, so they must not be gathered into a few tasks by their size.
    partitions = (PARTITIONS if centres is None else NEAR_PARTITIONS) * u * t
    q_blocks, i_blocks = (side.repartition(partitions, *by).groupBy(*by) for side in (q_blocks, i_blocks))
    columns = [q.schema["query"], q.schema["k"], i.schema["item"]]
    columns += [T.StructField("score", T.DoubleType()), T.StructField("more", T.BooleanType()), T.StructField("rank", T.IntegerType())]
    blocks = 1 if whole else t
    scored = q_blocks.cogroup(i_blocks).applyInArrow(
        lambda queries, items: _best_of_blocks(queries, items, blocks, centres, searched), T.StructType(columns)
    )
    if t == 1:
        return scored
    order = Window.partitionBy("query").orderBy(F.round(F.col("score") * PLACES).desc(), "item")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.col("k"))


def cosine_top_k(
    queries: DataFrame,
    items: DataFrame,
    k,
    query_id: str,
    item_id: str,
    out_query: str | None = None,
    out_item: str | None = None,
    dim: int = 16,
    vector: str = "vector",
    within: str | None = None,
    centres: np.ndarray | None = None,
    searched: int = 0,
) -> DataFrame:
    """For every query row, its best ``k`` items by cosine: (query, item, score, rank).

    With ``within``, a column of both sides, a query meets only items of the same value.
    With ``centres`` (rows of length 1), it meets only items of the ``searched`` cells next to
    it, or of as many as hold ``k`` items.

    ``k`` is an int or a Column evaluated on ``queries`` (a per-query count).
    Ids are unique on each side. Both inputs are counted first, so pass stored
    or cheap ones.
    """
    k_col = F.lit(k) if isinstance(k, int) else k
    values = [F.col(vector).cast("array<double>").alias("vector"), (F.col(within) if within else F.lit(0)).alias("within")]
    q = scorable(queries, vector, dim).select(F.col(query_id).alias("query"), k_col.cast("int").alias("k"), *values)
    i = scorable(items, vector, dim).select(F.col(item_id).alias("item"), *values)
    n_item, parallelism = i.count(), queries.sparkSession.sparkContext.defaultParallelism
    u, t = _block_counts(q.count(), n_item, parallelism)
    if centres is None:
        sides = _dealt(q, i, u)
    else:
        # As few blocks as there are cores, since items are copied to many of them.
        *sides, u, most = in_near_blocks(q, i, centres, searched, max(u // TASKS_PER_CORE, parallelism), 2 * ITEM_BLOCK)
        t = max(1, math.ceil(most / (MOST_NEAR * ITEM_BLOCK)))
    best = _ranked(*sides, u, t, False, centres, searched)
    if t > 1:
        best = stored(best, "nearest")
        unsure = best.where("more and rank < k").select("query").distinct()
        if n := unsure.count():
            if centres is None:
                u, t = _block_counts(n, n_item, parallelism)
                sides = _dealt(q.join(unsure, "query"), i, u)
            else:
                sides = sides[0].join(unsure, "query"), sides[1]
            again = _ranked(*sides, u, t, True, centres, searched)
            best = best.join(unsure, "query", "left_anti").unionByName(again)
    return best.select(F.col("query").alias(out_query or query_id), F.col("item").alias(out_item or item_id), "score", "rank")


def track_candidate_count(num_tracks) -> object:
    """Tracks searched per user: twice the like count, at least 50."""
    return F.greatest(F.lit(50), F.lit(2) * num_tracks)


NEIGHBOURS = 20


def nearest_tracks(profiles: DataFrame, track_vectors: DataFrame) -> DataFrame:
    """Per profile, the ``greatest(50, 2 * num_tracks)`` most similar catalog tracks."""
    return cosine_top_k(
        profiles,
        track_vectors,
        track_candidate_count(F.col("num_tracks")),
        "user_id",
        "track_id",
    )


def nearest_users(profiles: DataFrame, neighbours: int = NEIGHBOURS, asking: DataFrame | None = None) -> DataFrame:
    """Per profile (or per one of ``asking``), the ``neighbours`` most similar profiles, itself included."""
    return cosine_top_k(
        profiles if asking is None else asking,
        profiles,
        neighbours,
        "user_id",
        "user_id",
        out_query="user_id",
        out_item="neighbour_id",
    )
