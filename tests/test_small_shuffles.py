"""Lists for many users send only what the next step needs."""

from riffle.operators import artists, recommend as rec
from riffle.plans.recommend import Recommender
from riffle.sources import storage


def test_artist_lists_drop_seen_tracks_on_the_spot(spark):
    clean = [(f"t{i:02}", f"T{i}", "ab"[i % 2], 2000, i // 4) for i in range(20)]
    clean = spark.createDataFrame(clean, "track_id string, track_name string, artist_name string, year int, popularity int")
    likes = spark.createDataFrame([(1, "t00"), (1, "t02"), (1, "t19"), (2, "t01")], "user_id long, track_id string")
    seen = likes.union(spark.createDataFrame([(1, "t16"), (2, "t17")], likes.schema))
    lists = artists.recommend_by_artist(likes, seen, clean, size=3)
    # The join that would send all offered tracks once more is gone.
    assert "LeftAnti" not in lists._jdf.queryExecution().optimizedPlan().toString()
    found = [tuple(r) for r in lists.select("user_id", "position", "track_id", "track_name", "artist_likes").orderBy("user_id", "position").collect()]
    assert found == [
        (1, 1, "t18", "T18", 2), (1, 2, "t12", "T12", 2), (1, 3, "t14", "T14", 2),
        (2, 1, "t19", "T19", 1), (2, 2, "t13", "T13", 1), (2, 3, "t15", "T15", 1),
    ]


def test_cold_start_users_store_no_candidate_lists(spark, sf001, monkeypatch):
    names, stored = [], storage.stored
    monkeypatch.setattr(storage, "stored", lambda df, name: names.append(name) or stored(df, name))
    assert Recommender(spark, sf001).cold_users.count() > 0
    assert "cold-users" in names and not {"content", "collaborative"} & set(names)


def test_merged_candidates_get_names_after_duplicates_are_gone(spark, sf001):
    plan = Recommender(spark, sf001).merge_candidates()._jdf.queryExecution().optimizedPlan().toString().splitlines()
    distinct = [line for line in plan if "Aggregate [user_id" in line and "track#" in line]
    assert distinct and not any("track_name" in line for line in distinct)


def test_only_users_who_saw_many_tracks_are_searched_for_candidates(spark):
    profile = lambda user, x, n: (user, [x] + [0.0] * 15, n)
    profiles = spark.createDataFrame([profile(1, 1.0, 1), profile(2, 1.0, 1), profile(3, 0.0, 1)], "user_id long, vector array<double>, num_tracks long")
    tracks = spark.createDataFrame([(f"t{i}", [1.0] * 16) for i in range(3)], "track_id string, vector array<double>")
    pairs = lambda *rows: spark.createDataFrame(rows, "user_id long, track_id string")
    likes, dislikes = pairs((1, "t0"), (2, "t0"), (3, "t0")), pairs((2, "t1"), (2, "t2"))
    found = rec.undecided_profiles(profiles, likes, dislikes, tracks)
    # User 2 has seen all three tracks, user 3 has no taste that could be compared.
    assert sorted(r["user_id"] for r in found.collect()) == [2, 3]


def test_only_drawn_recommendations_get_names(spark, sf001, monkeypatch):
    columns, stored = {}, storage.stored
    for module in (storage, rec):
        monkeypatch.setattr(module, "stored", lambda df, name: columns.update({name: set(df.columns)}) or stored(df, name))
    assert "track_name" in Recommender(spark, sf001).recommend().columns
    assert {"content", "collaborative", "drawn"} <= set(columns)
    for name in ("content", "collaborative", "drawn"):
        assert not {"track_id", "track_name", "artist_name"} & columns[name]


def test_counted_candidates_keep_the_length_of_the_list(spark):
    rows = [(1, 7, 50.0, "similar_users", 2), (1, 7, 50.0, "similar_users", 3), (1, 8, 50.0, "similar_users", 3)]
    similar = spark.createDataFrame(rows, "user_id long, track long, relevance_percentage double, recommendation_type string, neighbour_id long")
    content = similar.drop("neighbour_id").limit(0)
    short = rec.counted(similar)
    assert short.count() == 2
    assert rec.list_sizes(content, short).collect() == rec.list_sizes(content, similar).collect() == [(1, 0, 3)]
    assert sorted(rec.merge_candidates(content, short).collect()) == sorted(rec.merge_candidates(content, similar).collect())
