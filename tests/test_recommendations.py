"""Candidate lists by hand: what is left out, what is shown, and who gets the cold-start list."""

import pytest

from riffle.operators import recommend as rec, vectors

LIKES = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "d")]
DISLIKES = [(1, "e"), (2, "a")]


@pytest.fixture(scope="module")
def tables(spark):
    pairs = lambda rows: spark.createDataFrame([(*r, "2024-01-01") for r in rows], "user_id long, track_id string, ts string").selectExpr(
        "user_id", "track_id", "cast(ts as timestamp_ntz) update_timestamp"
    )
    clean = [(t, t.upper(), "artist", 2000) for t in "abcde"]
    return pairs(LIKES), pairs(DISLIKES), spark.createDataFrame(clean, "track_id string, track_name string, artist_name string, year int")


def lists(df):
    return sorted((r["user_id"], r["track_id"], r["track_name"], r["recommendation_type"]) for r in df.collect())


def content(spark, tables):
    rows = [(1, t, 0.9, i + 1) for i, t in enumerate("abcde")] + [(3, "d", 0.8, 1)]
    nearest = spark.createDataFrame(rows, "user_id long, track_id string, score double, rank int")
    return rec.recommend_content(nearest, *tables)


def collaborative(spark, tables):
    near = spark.createDataFrame([(1, 1, 1.0, 1), (1, 2, 0.5, 2), (2, 2, 1.0, 1), (2, 1, 0.5, 2), (3, 3, 1.0, 1)], "user_id long, neighbour_id long, score double, rank int")
    return rec.recommend_collaborative(near, *tables)


def test_content_candidates_leave_out_seen_tracks(spark, tables):
    assert lists(content(spark, tables)) == [(1, "c", "C", "user_history"), (1, "d", "D", "user_history")]


def test_collaborative_candidates_come_from_neighbours(spark, tables):
    assert lists(collaborative(spark, tables)) == [(1, "c", "C", "similar_users")]


def test_merge_keeps_a_track_once_for_each_source(spark, tables):
    a, b = content(spark, tables), collaborative(spark, tables)
    assert lists(rec.merge_candidates(a.union(a), b)) == sorted(lists(a) + lists(b))


def test_backtest_counts_each_offered_track_once(spark):
    offered = [(1, "a", "user_history"), (1, "b", "user_history"), (1, "a", "similar_users"), (1, "a", "similar_users"), (3, "a", "user_history")]
    later = [(1, "a"), (1, "c"), (2, "a")]
    result = rec.offered_and_liked(
        spark.createDataFrame(offered, "user_id long, track_id string, recommendation_type string"),
        spark.createDataFrame(later, "user_id long, track_id string"),
    )
    assert sorted(map(tuple, result.collect()), key=lambda r: r[:2]) == [
        (1, "similar_users", 1, 2, 1, 1.0, 0.5),
        (1, "user_history", 2, 2, 1, 0.5, 0.5),
        (2, "similar_users", 0, 1, 0, None, 0.0),
        (2, "user_history", 0, 1, 0, None, 0.0),
    ]
    totals = {r["recommendation_type"]: tuple(r)[1:] for r in rec.source_totals(result).collect()}
    assert totals == {"similar_users": (1, 3, 1, 1.0, 1 / 3), "user_history": (2, 3, 1, 0.5, 1 / 3)}


def test_cold_start_users_have_no_candidates(spark, tables):
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    cold = rec.cold_start_users(users, content(spark, tables), collaborative(spark, tables))
    assert sorted(r["user_id"] for r in cold.collect()) == [2, 3, 4]


def test_vectors_are_replaced_inserted_and_deleted(spark):
    rows = lambda *r: spark.createDataFrame(r, "user_id long, vector array<double>")
    stored = rows((1, [1.0, 0.0]), (2, [0.0, 1.0]))
    after = vectors.upsert(stored, rows((2, [0.5, 0.5]), (3, [0.1, 0.2]), (4, [0.1])), "user_id", dim=2)
    assert {r["user_id"]: r["vector"] for r in after.collect()} == {1: [1.0, 0.0], 2: [0.5, 0.5], 3: [0.1, 0.2]}
    assert [r["user_id"] for r in vectors.delete(after, rows((1, []), (3, []), (9, [])), "user_id").collect()] == [2]
