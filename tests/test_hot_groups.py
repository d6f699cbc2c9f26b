"""Users, sessions and neighbours with very many rows are cut into parts; tiny parts must not change a result."""

import random

import pytest
from pyspark.sql import functions as F

from riffle.operators import profiles, recommend as rec

CANDIDATE = "user_id long, track_id string, track_name string, artist_name string, year int, relevance_percentage double, recommendation_type string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def candidates(spark):
    draw = random.Random(6)
    rows = []
    for user, n in [(1, 400), (2, 30), (3, 1)]:
        for i in range(n):
            for source in rec.SOURCES:
                rows.append((user, f"t{i}", None if i % 7 == 0 else f"T{i}", "artist", 2000, draw.choice([50.0, 99.5, 99.5, -3.0]), source))
    rows.append((4, "t0", "T0", "artist", 2000, 1.0, "user_history"))
    return spark.createDataFrame(rows, CANDIDATE).repartition(4)


def test_draw_and_order_of_a_heavy_user(spark, candidates):
    by_source = [candidates.where(F.col("recommendation_type") == source) for source in rec.SOURCES]
    sizes = rec.list_sizes(*by_source)
    whole = rec.blend(candidates, sizes)
    assert {r["user_id"]: r["count"] for r in whole.groupBy("user_id").count().collect()} == {1: 400, 2: 30, 3: 1}
    assert whole.distinct().count() == 431
    assert rows_of(rec.blend(candidates, sizes, part_rows=11)) == rows_of(whole)

    ordered = rec.by_relevance(whole)
    assert rows_of(rec.by_relevance(whole, part_rows=11)) == rows_of(ordered)
    lists = {}
    for r in sorted(ordered.collect(), key=lambda r: (r["user_id"], r["position"])):
        lists.setdefault(r["user_id"], []).append((r["position"], r["relevance_percentage"]))
    for shown in lists.values():
        assert [p for p, _ in shown] == list(range(1, len(shown) + 1))
        assert [s for _, s in shown] == sorted((s for _, s in shown), reverse=True)


def test_popular_neighbour_with_many_likes(spark):
    near = [(u, 0, 0.5, 2) for u in range(1, 40)] + [(u, u, 1.0, 1) for u in range(40)] + [(1, 2, 0.25, 3), (0, 99, 0.1, 2)]
    likes = [(0, f"t{i}") for i in range(50)] + [(2, "t1"), (2, "t60"), (3, "t5")]
    near = spark.createDataFrame(near, "user_id long, neighbour_id long, score double, rank int")
    pairs = spark.createDataFrame(likes, "user_id long, track_id string")
    clean = spark.createDataFrame([(f"t{i}", f"T{i}", "artist", 2000) for i in range(1, 70)], "track_id string, track_name string, artist_name string, year int")
    found = {piece: rows_of(rec.recommend_collaborative(near, pairs, pairs.limit(0), clean, piece)) for piece in (3, 3_000)}
    assert found[3] == found[3_000]
    # 39 users see 49 catalog tracks of user 0, two of them already liked; user 1 also sees two tracks of user 2.
    assert len(found[3]) == 39 * 49 - 2 + 2


def test_candidates_of_neighbours_travel_without_track_ids(spark):
    """Each user has very many of these rows; ids and names are joined to those that stay."""
    near = spark.createDataFrame([(1, 2, 0.5)], "user_id long, neighbour_id long, score double")
    likes = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b")], "user_id long, track_id string")
    clean = spark.createDataFrame([("a", "A", "X", 2001), ("b", "B", "Y", 2002)], "track_id string, track_name string, artist_name string, year int")
    found = rec.recommend_collaborative(near, likes, likes.limit(0), clean)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    dropped = [line for line in plan if "LeftAnti" in line]
    assert dropped and not any("track_id" in line for line in dropped)
    assert [(r["user_id"], r["track_id"], r["track_name"]) for r in found.collect()] == [(1, "b", "B")]


def test_taste_of_a_user_with_very_many_likes(spark):
    """Numbering the likes of heavy users in parallel gives what one task finds for others."""
    draw = random.Random(8)
    likes = [(draw.choice([1, 1, 1, 2, 3]), f"t{i}", f"2024-01-{draw.randint(1, 28):02}", float(i % 11)) for i in range(200)] + [(4, "t", "2024-01-01", 1.0)]
    likes = spark.createDataFrame(likes, "user_id long, track_id string, day string, energy double")
    likes = likes.withColumn("update_timestamp", F.col("day").cast("timestamp_ntz"))
    whole = profiles.weighted_features(likes, ["energy"])
    assert "_row" not in whole._jdf.queryExecution().optimizedPlan().toString()  # nothing is numbered without need
    rounded = lambda df: rows_of(df.withColumn("energy", F.round("energy", 9)))
    assert len(rounded(whole)) == 4
    for heavy_user in (0, 60):
        assert rounded(profiles.weighted_features(likes, ["energy"], heavy_user)) == rounded(whole)
