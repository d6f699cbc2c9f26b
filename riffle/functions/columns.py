"""Column expressions shared by the operators; all of them stay JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen similarity features, in the fixed order used by every track and
# user vector.
FEATURES = [
    "acousticness",
    "danceability",
    "energy",
    "instrumentalness",
    "liveness",
    "loudness",
    "mode",
    "popularity",
    "speechiness",
    "tempo",
    "valence",
    "year_2000_2004",
    "year_2005_2009",
    "year_2010_2014",
    "year_2015_2019",
    "year_2020_2024",
]

# Five-year release eras flagged one-hot; both ends inclusive.
ERAS = [(2000, 2004), (2005, 2009), (2010, 2014), (2015, 2019), (2020, 2024)]
ERA_COLUMNS = [f"year_{lo}_{hi}" for lo, hi in ERAS]

# Anchors that widen the min-max range of the three scaled columns: (low, high).
SCALING_ANCHORS = {"popularity": (0.0, 100.0), "loudness": (-60.0, 0.0), "tempo": (0.0, 250.0)}

# Listen-link prefix of a track and the pattern that pulls a track id out of a link.
TRACK_LINK_PREFIX = "https://open.spotify.com/track/"
TRACK_ID_IN_LINK = r"track/([a-zA-Z0-9]+)"

# The seven event type codes of the event log.
EVENT_TYPES = [
    (1, "user_signed_up"),
    (2, "user_logged_in"),
    (3, "user_added_track"),
    (4, "user_liked_recommended_track"),
    (5, "user_disliked_recommended_track"),
    (6, "user_requested_recommendations"),
    (7, "user_ignored_recommendations"),
]

# Seconds in the 7-day window under which a like history gets a plain mean.
SHORT_HISTORY_SECONDS = 7 * 24 * 3600


def era_flags(year: Column) -> list[Column]:
    """Five 0/1 era flags of a year (a null year counts as 0, so no flag)."""
    y = F.coalesce(year, F.lit(0))
    return [y.between(lo, hi).cast("int").alias(name) for (lo, hi), name in zip(ERAS, ERA_COLUMNS)]


def extract_track_id(link: Column) -> Column:
    """First capture of ``track/<id>`` in a link, or null when there is none."""
    return F.nullif(F.regexp_extract(link, TRACK_ID_IN_LINK, 1), F.lit(""))


def relevance(score: Column) -> Column:
    """Similarity as a percentage rounded to two places, half away from zero."""
    return F.round(score * 100.0, 2)


def seconds_between(lo: Column, hi: Column) -> Column:
    """Exact elapsed seconds (microsecond precision) between two TIMESTAMP_NTZ values."""
    return F.timestamp_diff("MICROSECOND", lo, hi) / 1e6


def stable_hash(*cols: Column) -> Column:
    """64-bit hash that depends only on the values, never on partitioning."""
    return F.xxhash64(*cols)


def vector_of(cols: list[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])
