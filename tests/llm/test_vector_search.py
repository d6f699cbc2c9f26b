"""Recall, scores and order of the vector search against a comparison of all pairs."""

import numpy as np
import pytest

from riffle.llm import vector_search as vs


def made_up(n, size, seed, spread=1.0):
    """Random vectors of different lengths, some in tight groups, a third of them equal."""
    random = np.random.RandomState(seed)
    values = random.standard_normal((n, size)) * (1 + spread * random.random((n, 1)))
    values[: n // 4] = values[n // 4 : n // 2] + 0.01 * random.standard_normal((n // 4, size))
    values[n - n // 3 :] = values[0]
    return {int(i) * 3: v for i, v in enumerate(values)}


def table(spark, vectors):
    rows = [(i, [float(x) for x in v], "own") for i, v in vectors.items()]
    return spark.createDataFrame(rows, "id long, v array<double>, score string").repartition(6)


def compare(found, vectors, queries, k):
    """Share of the nearest found; fails on wrong scores, order or numbers of rows."""
    ids, values = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = total = 0
    by_query = {}
    for r in sorted(found):
        by_query.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert set(by_query) == set(queries)
    for query, rows in by_query.items():
        scores = values @ vectors[query]
        others = ids != query
        assert [r[0] for r in rows] == list(range(1, min(k, others.sum()) + 1))
        given = dict(zip(ids.tolist(), scores))
        assert all(abs(given[i] - s) < 1e-9 for _, i, s in rows)
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        last = np.sort(scores[others])[::-1][: len(rows)][-1]
        hits += sum(s >= last - 1e-9 for _, _, s in rows)
        total += len(rows)
    return hits / total


@pytest.mark.parametrize("size, spread", [(24, 1.0), (40, 0.0), (7, 3.0)])
def test_recall(spark, monkeypatch, size, spread):
    monkeypatch.setattr(vs, "GROUP", 400)  # several groups, and large lists spread over some
    monkeypatch.setattr(vs, "QUERIES", 50)
    vectors = made_up(1500, size, size, spread)
    usable = vs.usable_vectors(table(spark, vectors), "id", "v")
    queries = [i for i in vectors if i % 20 == 0]
    found = vs.nearest_vectors(vs.build_index(usable), usable.where("vec_id % 20 = 0"), 20).collect()
    assert compare(found, vectors, queries, 20) >= 0.9


def test_fewer_vectors_than_wanted(spark):
    vectors = made_up(9, 5, 1)
    usable = vs.usable_vectors(table(spark, vectors), "id", "v")
    found = vs.nearest_vectors(vs.build_index(usable), usable, 20).collect()
    assert compare(found, vectors, list(vectors), 20) == 1


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (2, [0.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (9, [])]
    data = spark.createDataFrame(rows, "id long, v array<double>")
    usable = vs.usable_vectors(data, "id", "v")
    assert sorted(r["vec_id"] for r in usable.collect()) == [1, 2]
    found = vs.nearest_vectors(vs.build_index(usable), usable, 3).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 0.0), (2, 1, 1, 0.0)]


def test_no_vectors(spark):
    usable = vs.usable_vectors(spark.createDataFrame([(1, None)], "id long, v array<double>"), "id", "v")
    assert vs.nearest_vectors(vs.build_index(usable), usable, 3).isEmpty()
