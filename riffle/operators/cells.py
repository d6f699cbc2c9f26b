"""Cells of an inverted file: the items around each of some centres, and the blocks in which queries meet them.

Queries that look into much the same cells share a block, and an item is sent only to
the blocks that look into its cell. So each query finds all its items in one task, and far
fewer copies of the items travel than if every block got them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS = 512  # rows compared with all centres at once


def unit_rows(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The vectors of a block, scaled to length 1."""
    flat = pc.list_flatten(table.column("vector")).to_numpy()
    rows = flat.reshape(table.num_rows, -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    rows, across = rows.astype(np.float32), np.ascontiguousarray(centres.T, np.float32)
    return np.concatenate([np.zeros(0, np.int64), *((rows[i : i + ROWS] @ across).argmax(1) for i in range(0, len(rows), ROWS))])


def _looked_into(queries: np.ndarray, wanted: np.ndarray, centres: np.ndarray, sizes: np.ndarray, searched: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query, the cells from the nearest on, and which of them it looks into: ``searched``, and more if these hold too few items."""
    cells = np.argsort(-(queries @ centres.T), axis=1)
    before = np.cumsum(sizes[cells], axis=1) - sizes[cells]
    return cells, (np.arange(cells.shape[1]) < searched) | (before < wanted[:, None])


class Cells:
    """Items of one task by their ``cell``, the number of their nearest centre."""

    def __init__(self, cell: np.ndarray, centres: np.ndarray, searched: int):
        self.centres, self.searched = centres, searched
        self.members = np.argsort(cell, kind="stable")
        self.sizes = np.bincount(cell, minlength=len(centres))
        self.ends = np.cumsum(self.sizes)

    def order(self, queries: np.ndarray) -> np.ndarray:
        """An order in which queries that search much the same cells follow each other."""
        return np.argsort(_nearest(queries, self.centres), kind="stable")

    def near(self, queries: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Numbers of the items in all cells that any of the queries looks into."""
        cells, chosen = _looked_into(queries, wanted, self.centres, self.sizes, self.searched)
        return np.concatenate([self.members[self.ends[c] - self.sizes[c] : self.ends[c]] for c in np.unique(cells[chosen])])


def _regions(cells: np.ndarray, centres: np.ndarray, weights: np.ndarray, parts: int) -> list[tuple[np.ndarray, int]]:
    """Cut cells into groups of neighbours with much the same weight for each of ``parts``; one cell may take several parts."""
    if parts == 1 or len(cells) == 1:
        return [(cells, parts)]
    rows = centres[cells] - np.average(centres[cells], axis=0, weights=weights[cells])
    longest = np.linalg.svd(rows * np.sqrt(weights[cells])[:, None], full_matrices=False)[2][0]
    cells = cells[np.argsort(rows @ longest, kind="stable")]
    share = np.cumsum(weights[cells]) / weights[cells].sum()
    cut = int(np.clip(np.argmin(np.abs(share - 0.5)) + 1, 1, len(cells) - 1))
    first = int(np.clip(round(parts * share[cut - 1]), 1, parts - 1))
    return _regions(cells[:cut], centres, weights, first) + _regions(cells[cut:], centres, weights, parts - first)


def in_near_blocks(
    queries: DataFrame, items: DataFrame, centres: np.ndarray, searched: int, blocks: int, most_items: int
) -> tuple[DataFrame, DataFrame, int, int]:
    """Both sides with their ``query_block``, the number of blocks, and the most items that one gets.

    ``queries`` have ``query``, ``k`` and ``vector``. There are ``blocks`` blocks, or more where that keeps them
    under ``most_items`` items. Only figures about cells pass through the driver.
    """

    def counted(batches):
        sizes = sum((np.bincount(_nearest(unit_rows(b), centres), minlength=len(centres)) for b in batches), np.zeros(len(centres), np.int64))
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(centres)), "n": sizes})

    sizes = np.zeros(len(centres), np.int64)
    for cell, n in items.select("vector").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        sizes[cell] = n

    def looking(batches):
        n, needs = np.zeros(len(centres), np.int64), np.zeros((len(centres), len(centres)), bool)
        for batch in batches:
            rows, k = unit_rows(batch), batch.column("k").to_numpy()
            home = _nearest(rows, centres)
            for i in range(0, len(rows), ROWS):
                cells, chosen = _looked_into(rows[i : i + ROWS], k[i : i + ROWS], centres, sizes, searched)
                np.add.at(n, home[i : i + ROWS], 1 + (sizes[cells] * chosen).sum(1))  # what these queries cost
                needs[np.broadcast_to(home[i : i + ROWS, None], cells.shape)[chosen], cells[chosen]] = True
        some = np.flatnonzero(n)
        lists = pa.array([np.flatnonzero(needs[c]) for c in some], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some]), lists], ["home", "n", "cells"])

    by_home = queries.select("k", "vector").mapInArrow(looking, "home long, n long, cells array<long>").groupBy("home")
    weights, needs = np.zeros(len(centres)), np.zeros((len(centres), len(centres)), bool)
    for home, n, cells in by_home.agg(F.sum("n"), F.array_distinct(F.flatten(F.collect_list("cells")))).collect():
        weights[home] = n
        needs[home, cells] = True

    homes = np.flatnonzero(weights)
    while True:
        regions = _regions(homes, centres, weights, blocks) if len(homes) else []
        wanted = np.array([needs[cells].any(0) for cells, _ in regions], bool).reshape(len(regions), len(centres))
        most = int(max(wanted @ sizes, default=0))
        if most <= most_items or blocks >= len(homes):
            break
        blocks *= 2

    first, parts = np.zeros(len(centres), np.int64), np.ones(len(centres), np.int64)
    asked_by, start = [[] for _ in centres], 0
    for (cells, n), inside in zip(regions, wanted):
        first[cells], parts[cells] = start, n
        for cell in np.flatnonzero(inside):
            asked_by[cell].extend(range(start, start + n))
        start += n
    lists = pa.array(asked_by, pa.list_(pa.int32()))

    def placed(batches):
        for batch in batches:
            home = _nearest(unit_rows(batch), centres)
            block = first[home] + batch.column("query_block").to_numpy() % parts[home]
            yield batch.set_column(batch.num_columns - 1, "query_block", pa.array(block.astype(np.int32)))

    def sent(batches):
        for batch in batches:
            cell = pa.array(_nearest(unit_rows(batch), centres).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, cell, lists.take(cell)], [*batch.schema.names, "cell", "query_block"])

    q = queries.withColumn("query_block", F.pmod(F.xxhash64("query"), F.lit(1 << 30)).cast("int"))
    q = q.mapInArrow(placed, q.schema)
    fields = [T.StructField("cell", T.IntegerType()), T.StructField("query_block", T.ArrayType(T.IntegerType()))]
    i = items.mapInArrow(sent, T.StructType([*items.schema, *fields])).withColumn("query_block", F.explode("query_block"))
    return q, i, max(start, 1), most
