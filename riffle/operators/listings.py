"""Per-user listings of liked and disliked tracks, and their full catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.ordinal import with_group_ordinal
from riffle.operators.catalog import CLEAN_COLUMNS


def list_tracks(snapshot: DataFrame, users: DataFrame, clean: DataFrame) -> DataFrame:
    """Rows of a like or dislike snapshot for known users and catalog tracks, oldest first.

    ``position`` numbers each user's rows by time, then track id.
    """
    known = (
        snapshot.select("user_id", "track_id", "update_timestamp")
        .join(users.select(F.col("id").alias("user_id")).distinct(), "user_id", "left_semi")
        .join(clean.select("track_id", "track_name", "artist_name", "year"), "track_id")
    )
    numbered = with_group_ordinal(known, "user_id", ["update_timestamp", "track_id"])
    return numbered.select("user_id", "position", "track_id", "track_name", "artist_name", "year")


def track_features(snapshot: DataFrame, clean: DataFrame) -> DataFrame:
    """Every snapshot row whose track is in the clean catalog, with all clean columns."""
    return snapshot.select("user_id", "track_id", "update_timestamp").join(clean, "track_id").select(
        "user_id", *CLEAN_COLUMNS, "update_timestamp"
    )
