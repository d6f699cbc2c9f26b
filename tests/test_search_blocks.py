"""Similarity search over several blocks of items against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riffle.operators import similarity

DIM, K = 4, 30


def _rows(spark, vectors, name):
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"{name} long, vector array<double>").localCheckpoint()


def _brute(queries, items, k):
    unit = [v / np.linalg.norm(v, axis=1, keepdims=True) for v in (queries, items)]
    scores = np.round(unit[0] @ unit[1].T, 9)
    return {(q, int(i), r + 1) for q in range(len(queries)) for r, i in enumerate(np.lexsort((np.arange(len(items)), -scores[q]))[:k])}


def _found(result):
    return [(r["query"], r["item"], r["rank"]) for r in result.collect()]


@pytest.mark.parametrize("together", [False, True])
def test_blocks_give_what_brute_force_gives(spark, monkeypatch, together):
    """Also where all of a query's best items fall into one block."""
    monkeypatch.setattr(similarity, "ITEM_BLOCK", 300)
    random = np.random.default_rng(3)
    items, queries = random.integers(-9, 10, (3000, DIM)) + 0.5, random.integers(-9, 10, (40, DIM)) + 0.5
    if together:
        block = spark.range(3000).select(F.pmod(F.xxhash64("id"), F.lit(10)).alias("b"), "id").orderBy("id").collect()
        items[[r["b"] == 4 for r in block]] = queries[0] + random.normal(0, 0.01, DIM)
    found = _found(similarity.cosine_top_k(_rows(spark, queries, "query"), _rows(spark, items, "item"), K, "query", "item", dim=DIM))
    assert len(found) == len(queries) * K
    assert set(found) == _brute(queries, items, K)


def test_one_block_of_items_is_ranked_where_it_is_searched(spark):
    """The best items need no further shuffle then."""
    random = np.random.default_rng(5)
    items, queries = random.integers(-9, 10, (1100, DIM)) + 0.5, random.integers(-9, 10, (40, DIM)) + 0.5
    result = similarity.cosine_top_k(_rows(spark, queries, "query"), _rows(spark, items, "item"), K, "query", "item", dim=DIM)
    assert "Window" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert set(_found(result)) == _brute(queries, items, K)
