"""Like and dislike state: guarded inserts, removals and ordered request batches.

The application changes one (user, track) pair per request. The state of a
pair depends only on its own requests, the starting snapshots and whether the
track is in the clean catalog, so a batch of requests is evaluated in one pass:
requests are hash-partitioned by pair and every decision is a window over the
pair's earlier requests. No request ever waits for another pair, and the new
snapshot is the old one minus touched pairs plus their final state.

Rules for a pair, applied in request order:

* ``like``: ``disliked`` if the pair is disliked, else ``unknown_track`` if the
  track is not in the clean catalog, else ``already_liked`` if liked, else
  ``added`` (liked at the request time);
* ``unlike`` removes the like; ``undislike`` removes the dislike;
* ``dislike`` adds the dislike at the request time unless already disliked,
  checking neither likes nor the catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["user_id", "track_id"]
SNAPSHOT_COLUMNS = ["user_id", "track_id", "update_timestamp"]


def pair_state(snapshot: DataFrame, name: str) -> DataFrame:
    """One row per pair of a snapshot with its earliest time (robust to repeated keys)."""
    return snapshot.groupBy(*PAIR).agg(F.min("update_timestamp").alias(name))


def evaluate_requests(
    likes: DataFrame,
    dislikes: DataFrame,
    catalog_ids: DataFrame,
    requests: DataFrame,
    order: list[str] | None = None,
) -> DataFrame:
    """Every request with the state it met and its outcome.

    ``requests`` needs ``user_id, track_id, op, ts`` and the ``order`` columns
    (default ``seq``). Adds ``status`` (like requests only), ``disliked_before``,
    ``liked_before``, ``like_ev``, ``dis_ev``, ``dislike_set``, ``_ord`` and the
    starting times ``liked_ts0`` / ``disliked_ts0``.
    """
    order = order or ["seq"]
    ordv = F.struct(*[F.col(c) for c in order])
    catalog_flag = catalog_ids.select("track_id").distinct().withColumn("in_catalog", F.lit(True))
    r = (
        requests.withColumn("_ord", ordv)
        .join(catalog_flag, "track_id", "left")
        .join(pair_state(likes, "liked_ts0"), PAIR, "left")
        .join(pair_state(dislikes, "disliked_ts0"), PAIR, "left")
        .withColumn("in_catalog", F.coalesce(F.col("in_catalog"), F.lit(False)))
    )
    w = Window.partitionBy(*PAIR).orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    op = F.col("op")
    r = r.withColumn(
        "dis_ev", F.when(op == "dislike", F.lit(True)).when(op == "undislike", F.lit(False))
    ).withColumn(
        "disliked_before",
        F.coalesce(F.last("dis_ev", ignorenulls=True).over(w), F.col("disliked_ts0").isNotNull()),
    )
    effective = (op == "like") & ~F.col("disliked_before") & F.col("in_catalog")
    r = r.withColumn(
        "like_ev", F.when(op == "unlike", F.lit(False)).when(effective, F.lit(True))
    ).withColumn(
        "liked_before",
        F.coalesce(F.last("like_ev", ignorenulls=True).over(w), F.col("liked_ts0").isNotNull()),
    )
    status = (
        F.when(op != "like", F.lit(None).cast("string"))
        .when(F.col("disliked_before"), "disliked")
        .when(~F.col("in_catalog"), "unknown_track")
        .when(F.col("liked_before"), "already_liked")
        .otherwise("added")
    )
    return r.withColumn("status", status).withColumn(
        "dislike_set", (op == "dislike") & ~F.col("disliked_before")
    )


def _last_value(value: Column, when: Column) -> Column:
    """Value at the latest request (by ``_ord``) where ``when`` holds."""
    return F.max_by(value, F.when(when, F.col("_ord")))


def final_pair_state(evaluated: DataFrame) -> DataFrame:
    """Final like and dislike state of every touched pair.

    Columns: user_id, track_id, liked, like_ts, disliked, dislike_ts.
    """
    return evaluated.groupBy(*PAIR).agg(
        F.coalesce(
            _last_value(F.col("like_ev"), F.col("like_ev").isNotNull()),
            F.max("liked_ts0").isNotNull(),
        ).alias("liked"),
        F.coalesce(
            _last_value(F.col("ts"), F.col("status") == "added"), F.max("liked_ts0")
        ).alias("like_ts"),
        F.coalesce(
            _last_value(F.col("dis_ev"), F.col("dis_ev").isNotNull()),
            F.max("disliked_ts0").isNotNull(),
        ).alias("disliked"),
        F.coalesce(
            _last_value(F.col("ts"), F.col("dislike_set")), F.max("disliked_ts0")
        ).alias("dislike_ts"),
    )


def replace_pairs(snapshot: DataFrame, final: DataFrame, flag: str, ts: str) -> DataFrame:
    """Snapshot rows of untouched pairs plus the touched pairs whose ``flag`` holds."""
    untouched = snapshot.select(*SNAPSHOT_COLUMNS).join(final.select(*PAIR), PAIR, "left_anti")
    changed = final.where(F.col(flag)).select(*PAIR, F.col(ts).alias("update_timestamp"))
    return untouched.unionByName(changed)


def apply_requests(
    likes: DataFrame,
    dislikes: DataFrame,
    catalog_ids: DataFrame,
    requests: DataFrame,
    order: list[str] | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(evaluated requests, new like snapshot, new dislike snapshot)."""
    evaluated = evaluate_requests(likes, dislikes, catalog_ids, requests, order)
    return evaluated, *snapshots_after(likes, dislikes, evaluated)


def snapshots_after(likes: DataFrame, dislikes: DataFrame, evaluated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New like and dislike snapshots, given the evaluated requests."""
    final = final_pair_state(evaluated)
    return (
        replace_pairs(likes, final, "liked", "like_ts"),
        replace_pairs(dislikes, final, "disliked", "dislike_ts"),
    )


def combined_state(likes: DataFrame, dislikes: DataFrame) -> DataFrame:
    """Like and dislike snapshots as one table with a ``kind`` column."""
    return likes.select(*SNAPSHOT_COLUMNS).withColumn("kind", F.lit("like")).unionByName(
        dislikes.select(*SNAPSHOT_COLUMNS).withColumn("kind", F.lit("dislike"))
    )


def add_likes(
    likes: DataFrame, dislikes: DataFrame, catalog_ids: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Guarded like inserts: (``seq, user_id, track_id, status`` per like request, new like snapshot).

    Other operations in ``requests`` are ignored.
    """
    like_requests = requests.where(F.col("op") == "like")
    evaluated, new_likes, _ = apply_requests(likes, dislikes, catalog_ids, like_requests)
    return evaluated.select("seq", "user_id", "track_id", "status"), new_likes


def add_dislikes(dislikes: DataFrame, requests: DataFrame) -> DataFrame:
    """Dislike snapshot plus each newly requested pair, timed at its lowest-seq request."""
    wanted = (
        requests.where(F.col("op") == "dislike")
        .groupBy(*PAIR)
        .agg(F.min_by("ts", "seq").alias("update_timestamp"))
    )
    base = dislikes.select(*SNAPSHOT_COLUMNS)
    return base.unionByName(wanted.join(base.select(*PAIR), PAIR, "left_anti"))


def remove_pairs(snapshot: DataFrame, requests: DataFrame, op: str) -> DataFrame:
    """Snapshot rows whose pair is not named by a request with operation ``op``."""
    named = requests.where(F.col("op") == op).select(*PAIR)
    return snapshot.select(*SNAPSHOT_COLUMNS).join(named, PAIR, "left_anti")


def remove_likes(likes: DataFrame, requests: DataFrame) -> DataFrame:
    return remove_pairs(likes, requests, "unlike")


def remove_dislikes(dislikes: DataFrame, requests: DataFrame) -> DataFrame:
    return remove_pairs(dislikes, requests, "undislike")


def feedback_conflicts(likes: DataFrame, dislikes: DataFrame) -> DataFrame:
    """Pairs both liked and disliked, with both times."""
    return likes.select(*PAIR, F.col("update_timestamp").alias("liked_at")).join(
        dislikes.select(*PAIR, F.col("update_timestamp").alias("disliked_at")), PAIR
    )


def seen_tracks(likes: DataFrame, dislikes: DataFrame) -> DataFrame:
    """Distinct (user, track) pairs liked or disliked."""
    return likes.select(*PAIR).unionByName(dislikes.select(*PAIR)).distinct()


def later_likes(likes: DataFrame, dislikes: DataFrame, catalog_ids: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct pairs that ``requests`` add to the likes and that neither snapshot holds yet."""
    added = evaluate_requests(likes, dislikes, catalog_ids, requests).where("status = 'added'").select(*PAIR).distinct()
    return added.join(likes.select(*PAIR).unionByName(dislikes.select(*PAIR)), PAIR, "left_anti")


def feedback_events(evaluated: DataFrame) -> DataFrame:
    """Event rows a request batch logs: code 3 or 4 per added like, code 5 per dislike request.

    The rows carry ``source = 'feedback'`` and the request's ``seq`` as ``source_seq``.
    """
    added = F.col("status") == "added"
    by_user = F.coalesce(F.col("is_add_by_user"), F.lit(False))
    code = (
        F.when(added & by_user, F.lit(3))
        .when(added, F.lit(4))
        .when(F.col("op") == "dislike", F.lit(5))
    )
    return (
        evaluated.withColumn("event_id", code)
        .where(F.col("event_id").isNotNull())
        .select(
            "user_id",
            F.col("event_id").cast("int"),
            "track_id",
            F.when(F.col("event_id") == 3, F.lit(None).cast("string"))
            .otherwise(F.col("recommendation_type"))
            .alias("recommendation_type"),
            F.col("ts").alias("event_timestamp"),
            F.lit("feedback").alias("source"),
            F.col("seq").alias("source_seq"),
        )
    )
