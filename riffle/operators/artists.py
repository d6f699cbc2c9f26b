"""Work with the names in the clean catalog: copies of a song, and tracks by artists a user likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions.ordinal import with_ordinal
from riffle.operators.recommend import PAIR

LIST_SIZE = 50


def song_copies(clean: DataFrame) -> DataFrame:
    """The song of every track, so that one song under several ids can be treated as one.

    Tracks are the same song if artist and name agree but for case and surrounding spaces; without either a
    track is a song of its own. The song goes by its most popular track (the smaller id among equals).
    """
    named = {c: F.lower(F.btrim(F.col(f"{c}_name"), F.lit(" "))) for c in ("artist", "track")}
    tracks = clean.select("track_id", "popularity", *[v.alias(c) for c, v in named.items()])
    songs = tracks.where("artist is not null and track is not null").groupBy("artist", "track")
    best = F.min(F.struct((-F.col("popularity")).alias("unpopularity"), "track_id"))["track_id"]
    songs = songs.agg(best.alias("song_id"), F.count(F.lit(1)).alias("copies"))
    return tracks.join(songs, ["artist", "track"], "left").select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("copies")
    )


def recommend_by_artist(likes: DataFrame, seen: DataFrame, clean: DataFrame, size: int = LIST_SIZE) -> DataFrame:
    """The ``size`` best unseen tracks by artists of whom a user likes tracks already.

    Artists with more liked tracks come first, then more popular tracks, then smaller ids. ``seen`` holds
    distinct pairs. Of each artist's tracks a user needs no more than ``size`` besides
    those seen, so tracks are joined in blocks of their rank and an artist with very many tracks
    doesn't meet every listener with all of them. Tracks go by their place in the order of
    popularity until the lists are cut; only then do they get their names.
    """
    tracks = clean.where("artist_name is not null").select("track_id", "track_name", "artist_name", "year", "popularity")
    tracks = with_ordinal(tracks, [F.desc("popularity"), "track_id"], "place")
    rank = F.row_number().over(Window.partitionBy("artist_name").orderBy("place"))
    blocks = tracks.select("artist_name", "place", F.floor((rank - 1) / size).cast("int").alias("block"))

    known = likes.select(*PAIR, F.lit(1).alias("liked"), F.lit(0).alias("seen")).unionByName(
        seen.select(*PAIR, F.lit(0).alias("liked"), F.lit(1).alias("seen"))
    )
    artists = known.join(tracks.select("track_id", "artist_name", "place"), "track_id").groupBy("user_id", "artist_name")
    gone = F.collect_set(F.when(F.col("seen") == 1, F.col("place")))
    artists = artists.agg(F.sum("liked").alias("artist_likes"), gone.alias("gone")).where("artist_likes > 0")
    needed = F.sequence(F.lit(0), F.ceil(F.size("gone") / size).cast("int"))
    offered = artists.withColumn("block", F.explode(needed)).join(blocks, ["artist_name", "block"])
    offered = offered.where(~F.array_contains("gone", F.col("place"))).select("user_id", "artist_likes", "place")
    order = Window.partitionBy("user_id").orderBy(F.desc("artist_likes"), "place")
    best = offered.withColumn("position", F.row_number().over(order)).where(F.col("position") <= size)
    return best.join(tracks, "place").select(
        "user_id", "track_id", "track_name", "artist_name", "year", "artist_likes", "position"
    )
