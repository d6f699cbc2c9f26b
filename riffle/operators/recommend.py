"""Recommendation candidates, blending and the cold-start fallback, for all users at once.

* content-based: each user's nearest catalog tracks minus the tracks they have
  seen (liked or disliked). The cut to ``k`` comes first, so seen tracks use
  up slots;
* collaborative: every catalog like of each of the user's 20 nearest users
  (the user included) that the user has not seen, one row per neighbour and
  track, scored by the user-to-neighbour similarity;
* blend: when both lists are non-empty, ``min(|content|, |collaborative|)``
  rows drawn uniformly without replacement from the deduplicated union; when
  exactly one is empty, nothing; when both are empty, a random draw of up to
  50 rows of the trending pool (every catalog like).

Randomness is a keyed hash of a seed and the row's values, never ``rand()``,
so a rerun with the same seed returns the same rows however the data is
partitioned. Only ids travel through the big joins, for collaborative candidates as
numbers of the catalog's tracks; names are joined last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions.columns import TRACK_LINK_PREFIX, relevance, stable_hash
from riffle.functions.ordinal import with_ordinal
from riffle.functions.running import PART_ROWS, with_running
from riffle.operators.similarity import scorable, track_candidate_count
from riffle.sources.storage import stored

PAIR = ["user_id", "track_id"]
RECOMMENDATION_COLUMNS = [
    "user_id",
    "track_id",
    "track_name",
    "artist_name",
    "year",
    "relevance_percentage",
    "recommendation_type",
]
SOURCES = ["user_history", "similar_users"]
COLD_START_SIZE = 50
DEFAULT_SEED = 42
PIECE = 3_000  # users and likes of one neighbour that meet in a task, if the neighbour has many of both


def _seen_pairs(likes: DataFrame, dislikes: DataFrame) -> DataFrame:
    # Anti-joining against the plain union is enough; no distinct needed.
    return likes.select(*PAIR).unionByName(dislikes.select(*PAIR))


def _metadata(clean: DataFrame) -> DataFrame:
    return clean.select("track_id", "track_name", "artist_name", "year")


def recommend_content(
    nearest: DataFrame, likes: DataFrame, dislikes: DataFrame, clean: DataFrame
) -> DataFrame:
    """Nearest tracks the user has not seen, with metadata; type ``user_history``."""
    return (
        nearest.join(_seen_pairs(likes, dislikes), PAIR, "left_anti")
        .join(_metadata(clean), "track_id")
        .select(
            "user_id",
            "track_id",
            "track_name",
            "artist_name",
            "year",
            relevance(F.col("score")).alias("relevance_percentage"),
            F.lit("user_history").alias("recommendation_type"),
        )
    )


def content_numbers(nearest: DataFrame, likes: DataFrame, dislikes: DataFrame, tracks: DataFrame) -> DataFrame:
    """``recommend_content`` with numbers of ``tracks`` instead of ids and names."""
    unseen = nearest.join(_seen_pairs(likes, dislikes), PAIR, "left_anti").join(tracks.select("track_id", "track"), "track_id")
    relevant = relevance(F.col("score")).alias("relevance_percentage")
    return unseen.select("user_id", "track", relevant, F.lit("user_history").alias("recommendation_type"))


def _likes_of_neighbours(neighbours: DataFrame, likes: DataFrame, piece: int) -> DataFrame:
    """Join users with the likes of their neighbours, in pieces where one neighbour brings very many rows.

    A neighbour of F users with L likes brings F * L rows. Where that is more than
    ``piece`` squared, users and likes are dealt into pieces of about ``piece`` rows each, and
    every pair of pieces meets apart.
    """
    n_users = neighbours.groupBy("neighbour_id").agg(F.count(F.lit(1)).alias("_users"))
    n_likes = likes.groupBy("neighbour_id").agg(F.count(F.lit(1)).alias("_likes"))
    heavy = n_users.join(n_likes, "neighbour_id").where(F.col("_users") * F.col("_likes") > piece**2)
    heavy = heavy.select("neighbour_id", *[F.ceil(F.col(c) / piece).alias(c) for c in ("_users", "_likes")])

    def dealt(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        pieces = df.join(heavy, "neighbour_id", "left").fillna(1, [own, other])
        mine = F.pmod(F.xxhash64(key), F.col(own))
        return pieces.withColumns({own: mine, other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))})

    sides = dealt(neighbours, "_users", "_likes", "user_id"), dealt(likes, "_likes", "_users", "track")
    return sides[0].join(sides[1], ["neighbour_id", "_users", "_likes"]).drop("_users", "_likes")


def numbered_tracks(clean: DataFrame) -> DataFrame:
    """The catalog's names with a number for each track, in order of the ids."""
    return stored(with_ordinal(_metadata(clean), ["track_id"], "track"), "numbered-tracks")


def with_names(candidates: DataFrame, tracks: DataFrame) -> DataFrame:
    """Candidates with ids and names in place of the numbers of ``numbered_tracks``."""
    rest = [c for c in candidates.columns if c not in ("user_id", "track")]
    named = candidates.join(tracks.hint("shuffle_hash"), "track")
    return named.select("user_id", "track_id", "track_name", "artist_name", "year", *rest)


def collaborative_numbers(
    neighbours: DataFrame, likes: DataFrame, dislikes: DataFrame, tracks: DataFrame, piece: int = PIECE
) -> DataFrame:
    """``recommend_collaborative`` with numbers of ``tracks`` instead of ids and names."""

    def numbered(pairs: DataFrame) -> DataFrame:
        return pairs.join(tracks.select("track_id", "track"), "track_id").select("user_id", "track")

    neighbour_likes = numbered(likes.select(*PAIR)).withColumnRenamed("user_id", "neighbour_id")
    # A user's own likes are all seen.
    others = neighbours.where("user_id <> neighbour_id").select("user_id", "neighbour_id", "score")
    return (
        _likes_of_neighbours(stored(others, "neighbours"), neighbour_likes, piece)
        # Hashing the short sides saves sorting the candidates, by far the most rows, twice.
        .join(numbered(_seen_pairs(likes, dislikes)).hint("shuffle_hash"), ["user_id", "track"], "left_anti")
        .select(
            "user_id",
            "track",
            relevance(F.col("score")).alias("relevance_percentage"),
            F.lit("similar_users").alias("recommendation_type"),
            "neighbour_id",
        )
    )


def recommend_collaborative(
    neighbours: DataFrame, likes: DataFrame, dislikes: DataFrame, clean: DataFrame, piece: int = PIECE
) -> DataFrame:
    """Unseen catalog tracks liked by each user's nearest users; type ``similar_users``."""
    tracks = numbered_tracks(clean)
    return with_names(collaborative_numbers(neighbours, likes, dislikes, tracks, piece), tracks)


def merge_candidates(content: DataFrame, collaborative: DataFrame) -> DataFrame:
    """Both candidate lists combined, with names or numbers; only rows equal in all columns collapse.

    The lists differ in their type, so each is reduced by itself.
    """
    columns = [c for c in content.columns if c in collaborative.columns]
    return content.select(*columns).distinct().unionByName(collaborative.select(*columns).distinct())


def counted(collaborative: DataFrame) -> DataFrame:
    """Each distinct candidate once; ``offers`` tells how many neighbours brought it with the same relevance."""
    return collaborative.groupBy([c for c in collaborative.columns if c != "neighbour_id"]).agg(F.count(F.lit(1)).alias("offers"))


def trending_tracks(likes: DataFrame, clean: DataFrame) -> DataFrame:
    """Every catalog like with its metadata, numbered newest first: the cold-start pool."""
    pool = likes.select("user_id", "track_id", "update_timestamp").join(_metadata(clean), "track_id")
    pool = pool.select(
        "user_id",
        "track_id",
        "track_name",
        "artist_name",
        "year",
        F.lit(0.0).alias("relevance_percentage"),
        F.lit("").alias("recommendation_type"),
        "update_timestamp",
    )
    return with_ordinal(
        pool,
        [F.col("update_timestamp").desc(), F.col("user_id").asc(), F.col("track_id").asc()],
        name="position",
    )


def recent_cold_start(cold_users: DataFrame, likes: DataFrame, clean: DataFrame, size: int = COLD_START_SIZE) -> DataFrame:
    """For each cold-start user, the ``size`` catalog tracks that other users liked most recently.

    A track's latest two users suffice to tell when somebody else liked it last,
    and a user's own likes can push out only the tracks they liked last. So the
    lists come from the newest tracks overall, plus, for cold users with likes of
    their own, as many more as they have such tracks among them.
    """
    by_user = likes.join(clean.select("track_id"), "track_id").groupBy("track_id", "user_id")
    latest = by_user.agg(F.max("update_timestamp").alias("at"))
    last = latest.groupBy("track_id").agg(F.max(F.struct("at", "user_id")).alias("last"))
    before = latest.join(last, "track_id").where(F.col("user_id") != F.col("last.user_id"))
    before = before.groupBy("track_id").agg(F.max("at").alias("second_at"))
    tracks = last.join(before, "track_id", "left").select("track_id", "last.*", "second_at").checkpoint()

    newest = tracks.orderBy(F.desc("at"), "track_id").limit(size)
    # A user who liked some tracks last sees these at an older time, or not at all.
    own = tracks.join(cold_users, "user_id")
    pushed = own.groupBy("user_id").agg(F.count(F.lit(1)).alias("own"))
    plain = cold_users.join(pushed, "user_id", "left_anti").crossJoin(F.broadcast(newest.select("track_id", F.col("at").alias("liked_at"))))
    newest_first = with_ordinal(tracks.select("track_id", F.col("at").alias("liked_at")), [F.desc("liked_at"), "track_id"], "place")
    theirs = pushed.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("own") + size)).alias("place"))
    theirs = theirs.join(newest_first, "place").drop("place")
    theirs = theirs.join(own.select("user_id", "track_id"), ["user_id", "track_id"], "left_anti")
    theirs = theirs.unionByName(
        own.where("second_at is not null").select("user_id", "track_id", F.col("second_at").alias("liked_at"))
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("liked_at"), "track_id")
    ranked = plain.unionByName(theirs).withColumn("position", F.row_number().over(order)).where(F.col("position") <= size)
    return ranked.join(_metadata(clean), "track_id").select(
        "user_id", "track_id", "track_name", "artist_name", "year",
        F.lit(0.0).alias("relevance_percentage"), F.lit("").alias("recommendation_type"), "liked_at", "position",
    )


def list_sizes(content: DataFrame, collaborative: DataFrame) -> DataFrame:
    """Per user with any candidate: ``_c`` content rows and ``_s`` collaborative rows.

    One grouped pass over both lists (combined map-side), shared by the blend
    and the cold-start test so neither list is scanned again for them.
    Collaborative candidates may be ``counted``.
    """
    offers = F.col("offers") if "offers" in collaborative.columns else F.lit(1)
    return (
        content.select("user_id", F.lit(1).alias("_c"), F.lit(0).alias("_s"))
        .unionByName(collaborative.select("user_id", F.lit(0).alias("_c"), offers.alias("_s")))
        .groupBy("user_id")
        .agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s"))
    )


def cold_users_of(users: DataFrame, sizes: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id")).join(sizes.select("user_id"), "user_id", "left_anti").distinct()


def cold_start_users(users: DataFrame, content: DataFrame, collaborative: DataFrame) -> DataFrame:
    """Users with neither content nor collaborative candidates."""
    return cold_users_of(users, list_sizes(content, collaborative))


def undecided_profiles(profiles: DataFrame, likes: DataFrame, dislikes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Profiles whose users may be left without content candidates.

    A user gets as many nearest tracks as ``track_candidate_count`` says, or all there are. Who has
    seen fewer tracks than that is sure to have an unseen one among them.
    """
    # Tracks without an id take places, but are never shown.
    n_tracks = scorable(vectors).agg(F.count(F.lit(1)).alias("_tracks"), F.count_if(F.col("track_id").isNull()).alias("_hidden"))
    seen = _seen_pairs(likes, dislikes).groupBy("user_id").agg(F.count(F.lit(1)).alias("_seen"))
    known = profiles.join(seen, "user_id", "left").crossJoin(F.broadcast(n_tracks))
    certain = F.coalesce("_seen", F.lit(0)) + F.col("_hidden") < F.least(track_candidate_count(F.col("num_tracks")), "_tracks")
    usable = scorable(profiles).select("user_id", F.lit(True).alias("_usable"))
    rows = known.join(usable, "user_id", "left").where(~(certain & F.coalesce("_usable", F.lit(False))))
    return rows.select(*profiles.columns)


def _floyd_sample(n_pool, size, seed: int, key):
    """``size`` distinct positions in ``1..n_pool`` drawn uniformly (Floyd's algorithm).

    For j in n-m .. n-1 draw t uniformly in 0..j; take t unless already taken,
    else take j. The draws are keyed hashes of (seed, key, j).
    """
    start = n_pool - size
    draws = F.aggregate(
        F.sequence(start, n_pool - F.lit(1)),
        F.array().cast("array<bigint>"),
        lambda acc, j: F.when(
            F.array_contains(acc, F.pmod(F.xxhash64(F.lit(seed), key, j), j + 1)),
            F.concat(acc, F.array(j.cast("bigint"))),
        ).otherwise(
            F.concat(acc, F.array(F.pmod(F.xxhash64(F.lit(seed), key, j), j + 1).cast("bigint")))
        ),
    )
    return F.when(size > 0, draws).otherwise(F.array().cast("array<bigint>"))


def cold_start_sample(
    cold_users: DataFrame, trending: DataFrame, seed: int = DEFAULT_SEED, size: int = COLD_START_SIZE
) -> DataFrame:
    """For each cold user, ``min(size, L)`` distinct rows of the L-row trending pool.

    A column ``pool`` of ``cold_users`` narrows a user's pool to its first positions.

    Each user draws positions with Floyd's algorithm inside one SQL expression,
    so the draw is a uniform sample without replacement; the rows are then
    fetched by an equi-join on position. Nothing is collected: the pool size
    is a one-row aggregate cross-joined with a broadcast.
    """
    if "pool" in cold_users.columns:
        sized = cold_users.select("user_id", F.col("pool").alias("_L"))
    else:
        sized = cold_users.select("user_id").crossJoin(F.broadcast(trending.agg(F.count(F.lit(1)).cast("bigint").alias("_L"))))
    m = F.least(F.lit(size).cast("bigint"), F.col("_L"))
    picks = sized.select(
        "user_id",
        F.posexplode(_floyd_sample(F.col("_L"), m, seed, F.col("user_id"))).alias("_i", "_pos"),
    )
    pool = trending.select(
        F.col("position").alias("_pos0"),
        "track_id",
        "track_name",
        "artist_name",
        "year",
        "relevance_percentage",
        "recommendation_type",
    )
    return picks.join(pool, picks["_pos"] + 1 == pool["_pos0"]).select(
        "user_id",
        "track_id",
        "track_name",
        "artist_name",
        "year",
        F.lit(0.0).alias("relevance_percentage"),
        F.lit("").alias("recommendation_type"),
        (F.col("_i") + 1).cast("int").alias("position"),
    )


def blend(merged: DataFrame, sizes: DataFrame, seed: int = DEFAULT_SEED, part_rows: int = PART_ROWS) -> DataFrame:
    """Seeded uniform draw of ``min(|C|, |S|)`` merged rows for users with both lists non-empty.

    The rows with the smallest hashes are drawn. A user with more than ``part_rows``
    candidates is cut into ranges of the hash. ``list_rows`` tells how many were to be drawn.
    """
    sizes = sizes.where((F.col("_c") > 0) & (F.col("_s") > 0)).select(
        "user_id", F.least("_c", "_s").alias("list_rows"), F.ceil((F.col("_c") + F.col("_s")) / part_rows).alias("_parts")
    )
    columns = merged.columns
    hashed = merged.join(sizes, "user_id").withColumn("_h", stable_hash(F.lit(seed), *columns))
    if sizes.where("_parts > 1").isEmpty():
        order = Window.partitionBy("user_id").orderBy("_h", *columns[1:])
        ranked = hashed.withColumn("_r", F.row_number().over(order))
        return ranked.where(F.col("_r") <= F.col("list_rows")).select(*columns, "list_rows")
    part = F.floor((F.col("_h") / 2.0**64 + 0.5) * F.col("_parts"))
    ranked = with_running(hashed, "user_id", part, ["_h", *columns[1:]], {"_r": F.lit(1)})
    return ranked.where(F.col("_r") <= F.col("list_rows")).select(*columns, "list_rows")


def drawn_rows(content: DataFrame, collaborative: DataFrame, sizes: DataFrame, tracks: DataFrame, seed: int) -> DataFrame:
    """``blend`` of candidates with numbers of ``tracks``; only the rows drawn get names."""
    return with_names(stored(blend(merge_candidates(content, collaborative), sizes, seed), "drawn"), tracks)


def recommend(
    users: DataFrame,
    content: DataFrame,
    collaborative: DataFrame,
    trending: DataFrame,
    tracks: DataFrame,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Final list per user, numbered by relevance descending. Candidates have numbers of ``tracks``."""
    sizes = stored(list_sizes(content, collaborative), "list-sizes")
    known = sizes.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    drawn = drawn_rows(content, collaborative, known, tracks, seed)
    cold = cold_start_sample(cold_users_of(users, sizes), trending, seed)
    return by_relevance(drawn.unionByName(cold.select(*RECOMMENDATION_COLUMNS), allowMissingColumns=True), seed)


def by_relevance(rows: DataFrame, seed: int = DEFAULT_SEED, part_rows: int = PART_ROWS) -> DataFrame:
    """Number each user's recommendations from the most relevant one on; ties fall by a keyed hash.

    Lists of more than ``part_rows`` rows (column ``list_rows``, null for short lists) are cut
    by relevance and by ranges of the hash.
    """
    hashed = rows.withColumn("_h", stable_hash(F.lit(seed + 1), *RECOMMENDATION_COLUMNS))
    long = F.col("list_rows") > part_rows
    order = [F.desc("relevance_percentage"), "_h", *RECOMMENDATION_COLUMNS[1:]]
    if rows.where(long).isEmpty():
        numbered = hashed.withColumn("position", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    else:
        part = F.struct(F.when(long, -F.col("relevance_percentage")), F.when(long, F.shiftright("_h", 56)))
        numbered = with_running(hashed, "user_id", part, order, {"position": F.lit(1)})
    return numbered.select(*RECOMMENDATION_COLUMNS, F.col("position").cast("int"))


def offered_and_liked(offered: DataFrame, later: DataFrame) -> DataFrame:
    """How well each source foresaw the tracks that users liked later.

    ``offered`` has candidates with their ``recommendation_type`` (a track offered
    more than once counts once), ``later`` the distinct pairs liked afterwards. One
    row per user with a later like and source, also where nothing was offered.
    """
    liked = later.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked_later"))
    by_source = liked.withColumn("recommendation_type", F.explode(F.array(*map(F.lit, SOURCES))))
    judged = offered.select(*PAIR, "recommendation_type").join(liked.select("user_id"), "user_id", "left_semi").distinct()
    counts = (
        judged.join(later.select(*PAIR, F.lit(1).alias("hit")), PAIR, "left")
        .groupBy("user_id", "recommendation_type")
        .agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"))
    )
    rows = by_source.join(counts, ["user_id", "recommendation_type"], "left").fillna(0, ["recommended", "hits"])
    return _with_rates(rows.select("user_id", "recommendation_type", "recommended", "liked_later", "hits"))


def source_totals(per_user: DataFrame) -> DataFrame:
    """Totals of ``offered_and_liked`` per source."""
    sums = [F.sum(c).alias(c) for c in ("recommended", "liked_later", "hits")]
    return _with_rates(per_user.groupBy("recommendation_type").agg(*sums))


def _with_rates(counts: DataFrame) -> DataFrame:
    rate = lambda total: F.try_divide(F.col("hits").cast("double"), F.col(total).cast("double"))
    return counts.withColumns({"precision": rate("recommended"), "recall": rate("liked_later")})


def export_recommendations(merged: DataFrame) -> DataFrame:
    """Display rows: a listen link and the label of the list the row came from."""
    t = F.col("recommendation_type")
    return merged.select(
        *RECOMMENDATION_COLUMNS,
        F.concat(F.lit(TRACK_LINK_PREFIX), F.col("track_id")).alias("link"),
        F.when(t == "user_history", "Track Similarity")
        .when(t == "similar_users", "User Similarity")
        .alias("source_label"),
    )
