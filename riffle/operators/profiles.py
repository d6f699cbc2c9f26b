"""Recency-weighted taste vectors of users, built from their liked catalog tracks.

For one user with ``n`` catalog likes:

* if the like times span under seven days the profile is the plain mean of
  the liked tracks' vectors;
* otherwise the sorted like times give nearest-value quartiles ``q1..q3`` at
  0-based index ``round_half_even((n - 1) * p)``; each like falls in bucket
  ``1 + [t > q1] + [t > q2] + [t > q3]`` (equal times share a bucket) and the
  profile is ``sum(bucket * mean of the bucket) / number of non-empty
  buckets``. Later likes weigh more, and components may exceed 1.

Likes travel once, to the task of their user, which finds the quartile times as well. Only
for users with more than ``HEAVY_USER`` likes they are numbered in parallel in order of time,
the quartile times are looked up by number, and the bucket means are combined before the
shuffle, so no task has to hold all likes of such a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions.columns import FEATURES, SHORT_HISTORY_SECONDS, seconds_between
from riffle.functions.ordinal import group_ends, with_ordinal
from riffle.sources.storage import stored

QUARTILES = (0.25, 0.5, 0.75)
PROFILE_DECIMALS = 3
HEAVY_USER = 1_000_000  # likes of one user that a task handles at most
TIME_ORDER = ["update_timestamp", "track_id"]  # the id parts likes of one bulk import


def catalog_likes(likes: DataFrame, clean: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Likes whose track is in the clean catalog, with the track's feature values."""
    return likes.select("user_id", "track_id", "update_timestamp").join(
        clean.select("track_id", *features), "track_id"
    )


def _quartile_places(n: Column) -> list[Column]:
    """0-based places of the quartiles among ``n`` sorted times."""
    return [F.bround((n - 1) * F.lit(p), 0).cast("bigint") for p in QUARTILES]


def _quartiles(rows: DataFrame) -> DataFrame:
    """Per user, from likes numbered in order of time: count, first and last time, quartile times, span."""
    ts = F.col("update_timestamp")
    ends = group_ends(rows, "user_id", F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
    ends = ends.withColumn("num_tracks", F.col("_last") - F.col("_first") + 1)
    wanted = [F.col("_first") + place for place in _quartile_places(F.col("num_tracks"))]
    picked = ends.select("*", F.posexplode(F.array(*wanted)).alias("_quartile", "_row"))
    picked = picked.join(rows.select("_row", "update_timestamp"), "_row")
    times = [F.max(F.when(F.col("_quartile") == i, ts)).alias(f"q{i + 1}") for i in range(len(QUARTILES))]
    span = seconds_between(F.col("first_ts"), F.col("last_ts"))
    return (
        picked.groupBy(ends.columns)
        .agg(*times)
        .withColumn("span_seconds", span)
        .withColumn("short_history", F.col("span_seconds") < F.lit(SHORT_HISTORY_SECONDS))
    )


def like_time_quartiles(cl: DataFrame) -> DataFrame:
    """Per user: n, first time, q1-q3, last time, span in seconds and the short-history flag."""
    rows = with_ordinal(cl.select("user_id", *TIME_ORDER), ["user_id", *TIME_ORDER], "_row", start=0)
    return _quartiles(rows).select(
        "user_id", "num_tracks", "first_ts", "q1", "q2", "q3", "last_ts", "span_seconds", "short_history"
    )


def _beside_quartiles(cl: DataFrame) -> DataFrame:
    """Likes with the quartile times of their user, all found in the task of that user."""
    user, ts = Window.partitionBy("user_id"), F.col("update_timestamp")
    placed = cl.where("user_id is not null").withColumns(
        {"_place": F.row_number().over(user.orderBy("update_timestamp")) - 1, "_n": F.count(F.lit(1)).over(user)}
    )
    times = {f"q{i + 1}": F.max(F.when(F.col("_place") == place, ts)).over(user) for i, place in enumerate(_quartile_places(F.col("_n")))}
    span = seconds_between(F.min(ts).over(user), F.max(ts).over(user))
    return placed.withColumns({**times, "short_history": span < F.lit(SHORT_HISTORY_SECONDS)}).drop("_place", "_n")


def weighted_features(cl: DataFrame, features: list[str] = FEATURES, heavy_user: int = HEAVY_USER) -> DataFrame:
    """Per user: ``num_tracks`` and the unrounded recency-weighted mean of each feature.

    A period in which no liked track has a value of a feature doesn't count for it.
    """
    heavy = cl.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > heavy_user)
    heavy = stored(heavy.select("user_id"), "heavy-users")
    if heavy.isEmpty():
        x = _beside_quartiles(cl)
    else:
        x = _beside_quartiles(cl.join(heavy, "user_id", "left_anti"))
        # Only times are numbered; features join again afterwards.
        many = cl.join(heavy, "user_id", "left_semi")
        many = many.join(F.broadcast(like_time_quartiles(many).drop("num_tracks")), "user_id")
        x = x.unionByName(many.select(*x.columns))
    ts = F.col("update_timestamp")
    bucket = F.when(F.col("short_history"), F.lit(1)).otherwise(
        1
        + (ts > F.col("q1")).cast("int")
        + (ts > F.col("q2")).cast("int")
        + (ts > F.col("q3")).cast("int")
    )
    per_bucket = (
        x.withColumn("_bucket", bucket)
        .groupBy("user_id", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), *[F.avg(F.col(f).cast("double")).alias(f) for f in features])
    )
    return per_bucket.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("num_tracks"),
        *[(F.sum(F.col("_bucket") * F.col(f)) / F.count(f)).alias(f) for f in features],
    )


def user_profiles(cl: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One taste vector per user with a catalog like: components rounded to three places."""
    wf = weighted_features(cl, features)
    return wf.select(
        "user_id",
        # Means that should lie half-way can miss it by an error of the last bits.
        F.array(*[F.round(F.col(f) + F.signum(f) * 1e-9, PROFILE_DECIMALS) for f in features]).alias("vector"),
        "num_tracks",
    )


def recency_weighted_mean(cl: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Long form of the unrounded weighted means: one row per (user, feature)."""
    wf = weighted_features(cl, features)
    pairs = ", ".join(f"'{f}', `{f}`" for f in features)
    return wf.selectExpr("user_id", f"stack({len(features)}, {pairs}) AS (feature, value)")
