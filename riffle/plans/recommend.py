"""Taste profiles, similarity search and recommendations over a folder of raw tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.columns import FEATURES
from riffle.operators import approximate, artists, feedback, listings, profiles, recommend as rec, similarity, vectors
from riffle.plans.inputs import Inputs
from riffle.sources import storage


def _inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder)


def track_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _inputs(spark, folder).vectors


def like_time_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.like_time_quartiles(_inputs(spark, folder).catalog_likes)


def recency_weighted_mean(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.recency_weighted_mean(_inputs(spark, folder).catalog_likes)


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_profiles(_inputs(spark, folder).catalog_likes)


def list_likes(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return listings.list_tracks(i.track_likes, i.app_users, i.clean)


def list_dislikes(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return listings.list_tracks(i.track_dislikes, i.app_users, i.clean)


def liked_track_features(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return listings.track_features(i.track_likes, i.clean)


def disliked_track_features(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return listings.track_features(i.track_dislikes, i.clean)


class Recommender:
    """All recommendation stages of one folder, sharing one set of profiles.

    The clean catalog, the profiles and, for the blend, both candidate lists are stored once under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: int = rec.DEFAULT_SEED):
        self.spark = spark
        self.i = Inputs(spark, folder)
        self.seed = seed
        self._cache: dict[str, DataFrame] = {}

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def clean(self) -> DataFrame:
        return self._memo("clean", lambda: storage.stored(self.i.clean, "clean-catalog"))

    @property
    def profiles(self) -> DataFrame:
        return self._memo(
            "profiles",
            lambda: storage.stored(
                profiles.user_profiles(profiles.catalog_likes(self.i.track_likes, self.clean)), "profiles"
            ),
        )

    @property
    def vectors(self) -> DataFrame:
        return self._memo("vectors", lambda: vectors.track_vectors(self.clean))

    @property
    def nearest_tracks(self) -> DataFrame:
        return self._memo("nt", lambda: similarity.nearest_tracks(self.profiles, self.vectors))

    @property
    def nearest_users(self) -> DataFrame:
        return self._memo("nu", lambda: similarity.nearest_users(self.profiles))

    def recommend_content(self) -> DataFrame:
        return rec.recommend_content(self.nearest_tracks, self.i.track_likes, self.i.track_dislikes, self.clean)

    def recommend_collaborative(self) -> DataFrame:
        return rec.recommend_collaborative(self.nearest_users, self.i.track_likes, self.i.track_dislikes, self.clean)

    @property
    def tracks(self) -> DataFrame:
        return self._memo("tracks", lambda: rec.numbered_tracks(self.clean))

    def content_numbers(self) -> DataFrame:
        """Content candidates with numbers of ``tracks``."""
        return rec.content_numbers(self.nearest_tracks, self.i.track_likes, self.i.track_dislikes, self.tracks)

    def collaborative_numbers(self) -> DataFrame:
        return rec.collaborative_numbers(self.nearest_users, self.i.track_likes, self.i.track_dislikes, self.tracks)

    @property
    def content(self) -> DataFrame:
        return self._memo("content", lambda: storage.stored(self.recommend_content(), "content"))

    @property
    def collaborative(self) -> DataFrame:
        return self._memo("collab", lambda: storage.stored(self.recommend_collaborative(), "collaborative"))

    def merge_candidates(self) -> DataFrame:
        return rec.with_names(rec.merge_candidates(self.content_numbers(), self.collaborative_numbers()), self.tracks)

    @property
    def trending(self) -> DataFrame:
        return self._memo("trending", lambda: rec.trending_tracks(self.i.track_likes, self.clean))

    @property
    def cold_users(self) -> DataFrame:
        return self._memo("cold", lambda: storage.stored(self._cold_users(), "cold-users"))

    def _cold_users(self) -> DataFrame:
        """Only who has candidates matters here, so lists are made for users who might have none, and not stored."""
        likes, dislikes = self.i.track_likes, self.i.track_dislikes
        undecided = storage.stored(rec.undecided_profiles(self.profiles, likes, dislikes, self.vectors), "undecided")
        sure = self.profiles.join(undecided, "user_id", "left_anti").select(F.col("user_id").alias("id"))
        content = rec.recommend_content(similarity.nearest_tracks(undecided, self.vectors), likes, dislikes, self.clean)
        near = similarity.nearest_users(self.profiles, asking=undecided)
        similar = rec.collaborative_numbers(near, likes, dislikes, self.tracks)
        return rec.cold_start_users(self.i.app_users.join(sure, "id", "left_anti"), content, similar)

    def cold_start_sample(self) -> DataFrame:
        return rec.cold_start_sample(self.cold_users, self.trending, self.seed)

    def recommend(self) -> DataFrame:
        content = storage.stored(self.content_numbers(), "content")
        collaborative = storage.stored(rec.counted(self.collaborative_numbers()), "collaborative")
        return rec.recommend(self.i.app_users, content, collaborative, self.trending, self.tracks, self.seed)


def approx_nearest_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest tracks through the k-means inverted-file index (see ``riffle.operators.approximate``)."""
    r = Recommender(spark, folder)
    return approximate.approx_nearest_tracks(r.profiles, r.vectors)


def approx_nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    r = Recommender(spark, folder)
    return approximate.approx_nearest_users(r.profiles)


def approx_recommend_content(spark: SparkSession, folder: str) -> DataFrame:
    """Content candidates from the approximate nearest tracks; seen tracks are still removed exactly."""
    r = Recommender(spark, folder)
    nearest = approximate.approx_nearest_tracks(r.profiles, r.vectors)
    return rec.recommend_content(nearest, r.i.track_likes, r.i.track_dislikes, r.clean)


def nearest_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).nearest_tracks


def nearest_users(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).nearest_users


def recommend_content(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).recommend_content()


def recommend_collaborative(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).recommend_collaborative()


def seen_tracks(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return feedback.seen_tracks(i.track_likes, i.track_dislikes)


def merge_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).merge_candidates()


def export_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return rec.export_recommendations(Recommender(spark, folder).merge_candidates())


def trending_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).trending


def cold_start_users(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).cold_users


def cold_start_sample(spark: SparkSession, folder: str) -> DataFrame:
    return Recommender(spark, folder).cold_start_sample()


def recent_cold_start(spark: SparkSession, folder: str) -> DataFrame:
    """What other users liked most recently, for every user without candidates."""
    r = Recommender(spark, folder)
    return rec.recent_cold_start(r.cold_users, r.i.track_likes, r.clean)


def evaluate_recommendations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per user and source, how many of the tracks liked after the snapshots had been offered.

    The totals of each source are written as CSV under ``out_dir``.
    """
    out_dir = out_dir or storage.new_run_dir(spark, "evaluation")
    r = Recommender(spark, folder)
    pairs = ["user_id", "track_id", "recommendation_type"]
    offered = r.recommend_content().select(*pairs).unionByName(r.recommend_collaborative().select(*pairs))
    later = feedback.later_likes(r.i.track_likes, r.i.track_dislikes, r.clean.select("track_id"), r.i.feedback_requests)
    table = posixpath.join(out_dir, "by_user")
    version = storage.sortable_token()
    storage.write_version(rec.offered_and_liked(offered, storage.stored(later, "later-likes")), table, version)
    per_user = storage.read_latest(spark, table)
    totals = posixpath.join(out_dir, "totals", f"{storage.VERSION_PREFIX}{version}")
    rec.source_totals(per_user).write.option("header", True).csv(totals)
    return per_user


def fetch_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Stored taste vectors of the users who request recommendations."""
    i = _inputs(spark, folder)
    wanted = i.page_interactions.where("action = 'request'").select("user_id")
    return vectors.fetch(profiles.user_profiles(i.catalog_likes), wanted, "user_id")


def song_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The song that each track of the clean catalog is a copy of."""
    return artists.song_copies(_inputs(spark, folder).clean)


def recommend_by_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Unseen tracks by each user's favourite artists."""
    i = _inputs(spark, folder)
    seen = feedback.seen_tracks(i.track_likes, i.track_dislikes)
    return artists.recommend_by_artist(i.track_likes, seen, storage.stored(i.clean, "clean-catalog"))


def recommend(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recommendations for every account, written as a new version of the recommendations table."""
    out_dir = out_dir or storage.new_run_dir(spark, "recommendations")
    table = posixpath.join(out_dir, "recommendations")
    storage.write_version(Recommender(spark, folder).recommend(), table, storage.sortable_token())
    return storage.read_latest(spark, table)


# --- DuckDB/ANSI SQL statements of the same results ----------------------------
# Used to check the DataFrame jobs; ``{clean}`` is the clean-catalog query.
_FEATURE_NAMES = FEATURES
_FEATURE_LIST = ", ".join(f"c.{f}" for f in _FEATURE_NAMES)
_BUCKET_MEANS = ", ".join(f"avg({f}) AS {f}" for f in _FEATURE_NAMES)
_WEIGHTED = ", ".join(f"sum(bucket * {f}) / count({f}) AS {f}" for f in _FEATURE_NAMES)

# Recency-weighted means per user: quartile times, buckets, bucket means, weighted mean.
WEIGHTED_MEANS_SQL = f"""
WITH clean AS ({{clean}}),
cl AS (SELECT l.user_id, l.update_timestamp AS ts, {_FEATURE_LIST}
       FROM track_likes l JOIN clean c ON c.track_id = l.track_id),
r AS (SELECT user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts) - 1 AS idx,
             count(*) OVER (PARTITION BY user_id) AS n FROM cl),
q AS (SELECT user_id,
             max(CASE WHEN idx = round_even((n - 1) * 0.25, 0) THEN ts END) AS q1,
             max(CASE WHEN idx = round_even((n - 1) * 0.5, 0) THEN ts END) AS q2,
             max(CASE WHEN idx = round_even((n - 1) * 0.75, 0) THEN ts END) AS q3,
             (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 < 604800 AS short
      FROM r GROUP BY user_id),
b AS (SELECT cl.*, CASE WHEN q.short THEN 1
                        ELSE 1 + CAST(ts > q1 AS INT) + CAST(ts > q2 AS INT) + CAST(ts > q3 AS INT) END AS bucket
      FROM cl JOIN q ON q.user_id = cl.user_id),
m AS (SELECT user_id, bucket, count(*) AS cnt, {_BUCKET_MEANS} FROM b GROUP BY user_id, bucket)
SELECT user_id, CAST(sum(cnt) AS BIGINT) AS num_tracks, {_WEIGHTED} FROM m GROUP BY user_id
"""

LIKE_TIME_QUARTILES_SQL = """
WITH clean AS ({clean}),
cl AS (SELECT l.user_id, l.update_timestamp AS ts FROM track_likes l JOIN clean c ON c.track_id = l.track_id),
r AS (SELECT user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts) - 1 AS idx,
             count(*) OVER (PARTITION BY user_id) AS n FROM cl)
SELECT user_id, CAST(max(n) AS BIGINT) AS num_tracks, min(ts) AS first_ts,
       max(CASE WHEN idx = round_even((n - 1) * 0.25, 0) THEN ts END) AS q1,
       max(CASE WHEN idx = round_even((n - 1) * 0.5, 0) THEN ts END) AS q2,
       max(CASE WHEN idx = round_even((n - 1) * 0.75, 0) THEN ts END) AS q3,
       max(ts) AS last_ts,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_seconds,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 < 604800 AS short_history
FROM r GROUP BY user_id
"""

RECENCY_WEIGHTED_MEAN_SQL = f"""
WITH w AS ({WEIGHTED_MEANS_SQL})
SELECT user_id, feature, value FROM w
UNPIVOT (value FOR feature IN ({", ".join(_FEATURE_NAMES)}))
"""

USER_PROFILES_SQL = f"""
WITH w AS ({WEIGHTED_MEANS_SQL})
SELECT user_id, [{", ".join(f"round({f} + sign({f}) * 1e-9, 3)" for f in _FEATURE_NAMES)}]::DOUBLE[] AS vector, num_tracks FROM w
"""

TRACK_VECTORS_SQL = f"""
WITH clean AS ({{clean}})
SELECT c.track_id, [{_FEATURE_LIST}]::DOUBLE[] AS vector FROM clean c
"""


def _scorable(vector: str) -> str:
    """Condition for a vector without null components that isn't all zero."""
    return f"list_count({vector}) = {len(FEATURES)} AND (list_max({vector}) > 0 OR list_min({vector}) < 0)"


NEAREST_TRACKS_SQL = f"""
WITH p AS ({USER_PROFILES_SQL}),
t AS ({TRACK_VECTORS_SQL}),
s AS (SELECT p.user_id, t.track_id, list_cosine_similarity(p.vector, t.vector) AS score,
             greatest(50, 2 * p.num_tracks) AS k
      FROM p, t
      WHERE {_scorable('p.vector')} AND {_scorable('t.vector')}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, track_id) AS rank FROM s)
SELECT user_id, track_id, score, CAST(rank AS INT) AS rank FROM r WHERE rank <= k
"""

NEAREST_USERS_SQL = f"""
WITH p AS ({USER_PROFILES_SQL}),
s AS (SELECT a.user_id, b.user_id AS neighbour_id, list_cosine_similarity(a.vector, b.vector) AS score
      FROM p a, p b
      WHERE {_scorable('a.vector')} AND {_scorable('b.vector')}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, neighbour_id) AS rank FROM s)
SELECT user_id, neighbour_id, score, CAST(rank AS INT) AS rank FROM r WHERE rank <= 20
"""

SEEN_PAIRS_SQL = """
SELECT user_id, track_id FROM track_likes UNION SELECT user_id, track_id FROM track_dislikes
"""

CONTENT_CANDIDATES_SQL = f"""
WITH clean AS ({{clean}}), n AS ({NEAREST_TRACKS_SQL})
SELECT n.user_id, n.track_id, c.track_name, c.artist_name, c.year,
       round(100 * n.score, 2) AS relevance_percentage, 'user_history' AS recommendation_type
FROM n JOIN clean c ON c.track_id = n.track_id
WHERE NOT EXISTS (SELECT 1 FROM track_likes l WHERE l.user_id = n.user_id AND l.track_id = n.track_id)
  AND NOT EXISTS (SELECT 1 FROM track_dislikes d WHERE d.user_id = n.user_id AND d.track_id = n.track_id)
"""

COLLABORATIVE_CANDIDATES_SQL = f"""
WITH clean AS ({{clean}}), n AS ({NEAREST_USERS_SQL})
SELECT n.user_id, l.track_id, c.track_name, c.artist_name, c.year,
       round(100 * n.score, 2) AS relevance_percentage, 'similar_users' AS recommendation_type,
       n.neighbour_id
FROM n JOIN track_likes l ON l.user_id = n.neighbour_id
JOIN clean c ON c.track_id = l.track_id
WHERE NOT EXISTS (SELECT 1 FROM track_likes s WHERE s.user_id = n.user_id AND s.track_id = l.track_id)
  AND NOT EXISTS (SELECT 1 FROM track_dislikes d WHERE d.user_id = n.user_id AND d.track_id = l.track_id)
"""

MERGED_CANDIDATES_SQL = f"""
SELECT * FROM ({CONTENT_CANDIDATES_SQL})
UNION
SELECT user_id, track_id, track_name, artist_name, year, relevance_percentage, recommendation_type
FROM ({COLLABORATIVE_CANDIDATES_SQL})
"""

EXPORTED_RECOMMENDATIONS_SQL = f"""
SELECT *, 'https://open.spotify.com/track/' || track_id AS link,
       CASE recommendation_type WHEN 'user_history' THEN 'Track Similarity'
                                WHEN 'similar_users' THEN 'User Similarity' END AS source_label
FROM ({MERGED_CANDIDATES_SQL})
"""

COLD_START_USERS_SQL = f"""
SELECT id AS user_id FROM app_users
WHERE id NOT IN (SELECT user_id FROM ({CONTENT_CANDIDATES_SQL}))
  AND id NOT IN (SELECT user_id FROM ({COLLABORATIVE_CANDIDATES_SQL}))
"""

TRENDING_POOL_SQL = """
WITH clean AS ({clean})
SELECT l.user_id, l.track_id, c.track_name, c.artist_name, c.year,
       0.0 AS relevance_percentage, '' AS recommendation_type, l.update_timestamp,
       row_number() OVER (ORDER BY l.update_timestamp DESC, l.user_id, l.track_id) AS position
FROM track_likes l JOIN clean c ON c.track_id = l.track_id
"""

LIKED_FEATURES_SQL = """
WITH clean AS ({clean})
SELECT l.user_id, c.*, l.update_timestamp FROM track_likes l JOIN clean c ON c.track_id = l.track_id
"""

DISLIKED_FEATURES_SQL = """
WITH clean AS ({clean})
SELECT d.user_id, c.*, d.update_timestamp FROM track_dislikes d JOIN clean c ON c.track_id = d.track_id
"""

LIKES_LISTING_SQL = """
WITH clean AS ({clean})
SELECT l.user_id,
       CAST(row_number() OVER (PARTITION BY l.user_id ORDER BY l.update_timestamp, l.track_id) AS INT) AS position,
       l.track_id, c.track_name, c.artist_name, c.year
FROM track_likes l JOIN clean c ON c.track_id = l.track_id
WHERE l.user_id IN (SELECT id FROM app_users)
"""

DISLIKES_LISTING_SQL = LIKES_LISTING_SQL.replace("track_likes", "track_dislikes")

# ``{status}`` is the outcome of every like request among all requests in order.
EVALUATED_RECOMMENDATIONS_SQL = f"""
WITH later AS (
  SELECT DISTINCT user_id, track_id FROM ({{status}}) WHERE status = 'added'
  EXCEPT ({SEEN_PAIRS_SQL})),
offered AS (
  SELECT user_id, track_id, recommendation_type FROM ({CONTENT_CANDIDATES_SQL})
  UNION SELECT user_id, track_id, recommendation_type FROM ({COLLABORATIVE_CANDIDATES_SQL})),
counts AS (
  SELECT o.user_id, o.recommendation_type, count(*) AS recommended, count(l.track_id) AS hits
  FROM offered o LEFT JOIN later l ON l.user_id = o.user_id AND l.track_id = o.track_id GROUP BY ALL),
liked AS (
  SELECT user_id, t.recommendation_type, count(*) AS liked_later
  FROM later, (VALUES ('user_history'), ('similar_users')) t(recommendation_type) GROUP BY ALL)
SELECT user_id, recommendation_type, coalesce(recommended, 0) AS recommended, liked_later, coalesce(hits, 0) AS hits,
       hits / recommended AS precision, coalesce(hits, 0) / liked_later AS recall
FROM liked LEFT JOIN counts USING (user_id, recommendation_type)
"""

SONG_COPIES_SQL = """
WITH clean AS ({clean}),
k AS (SELECT track_id, popularity, lower(trim(artist_name, ' ')) AS a, lower(trim(track_name, ' ')) AS t FROM clean)
SELECT track_id,
       CASE WHEN a IS NULL OR t IS NULL THEN track_id
            ELSE first_value(track_id) OVER (PARTITION BY a, t ORDER BY popularity DESC, track_id) END AS song_id,
       CASE WHEN a IS NULL OR t IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY a, t) END AS copies
FROM k
"""

ARTIST_CANDIDATES_SQL = f"""
WITH clean AS ({{clean}}),
liked AS (SELECT l.user_id, c.artist_name, count(*) AS artist_likes
          FROM track_likes l JOIN clean c ON c.track_id = l.track_id WHERE c.artist_name IS NOT NULL GROUP BY ALL),
r AS (SELECT a.user_id, c.track_id, c.track_name, c.artist_name, c.year, a.artist_likes,
             row_number() OVER (PARTITION BY a.user_id ORDER BY a.artist_likes DESC, c.popularity DESC, c.track_id) AS position
      FROM liked a JOIN clean c ON c.artist_name = a.artist_name
      WHERE NOT EXISTS (SELECT 1 FROM ({SEEN_PAIRS_SQL}) s WHERE s.user_id = a.user_id AND s.track_id = c.track_id))
SELECT * REPLACE (CAST(position AS INT) AS position) FROM r WHERE position <= 50
"""
