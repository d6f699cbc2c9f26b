"""Cleaning of the raw track catalog into the keyed ``tracks`` dimension.

The clean catalog follows five rules, in order:

1. drop every row whose ``track_id`` is null or occurs more than once (all
   copies of a repeated id go, identical or not);
2. a null year becomes 0 and five inclusive five-year era flags are added;
3. drop rows missing popularity, loudness or tempo;
4. min-max scale those three columns over the rows left after rule 3, with
   fixed anchors that widen the fitted range but never clamp it;
5. drop rows whose *raw* value of one of them equals an anchor.

Every function takes and returns DataFrames, so the whole chain is one lazy
plan: the repeated-id count is a partial (map-side) aggregate, the anti-join
against it lets AQE broadcast the report when it is small at runtime, and the
scaling bounds are a one-row aggregate joined back with a broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.columns import ERA_COLUMNS, SCALING_ANCHORS, era_flags

RAW_COLUMNS = [
    "id",
    "artist_name",
    "track_name",
    "track_id",
    "popularity",
    "year",
    "genre",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
    "time_signature",
]

# Stored order of the clean catalog: track_id first, the other raw columns in
# raw order, then the era flags.
CLEAN_COLUMNS = ["track_id"] + [c for c in RAW_COLUMNS if c != "track_id"] + ERA_COLUMNS

SCALED = list(SCALING_ANCHORS)


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Track ids present on two or more raw rows, with their row counts."""
    return (
        raw.where(F.col("track_id").isNotNull())
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def drop_duplicate_ids(raw: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Raw rows whose non-null track id occurs exactly once; no copy of a repeated id survives."""
    if duplicates is None:
        duplicates = duplicate_ids(raw)
    return raw.where(F.col("track_id").isNotNull()).join(
        duplicates.select("track_id"), "track_id", "left_anti"
    ).select(*raw.columns)


def era_one_hot(raw: DataFrame) -> DataFrame:
    """Year with null as 0, plus the five era flags; all other columns kept."""
    return raw.withColumn("year", F.coalesce(F.col("year"), F.lit(0)).cast("int")).select(
        "*", *era_flags(F.col("year"))
    )


def drop_incomplete_tracks(raw: DataFrame) -> DataFrame:
    """Rows whose popularity, loudness and tempo are all present."""
    return raw.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in SCALED]))


def fit_scaling(df: DataFrame, anchors: dict[str, tuple[float, float]] = SCALING_ANCHORS) -> DataFrame:
    """One row of ``<col>_lo`` / ``<col>_hi``: the data range widened by the anchors."""
    aggs = []
    for c, (lo, hi) in anchors.items():
        aggs.append(F.least(F.lit(lo), F.min(F.col(c).cast("double"))).alias(f"{c}_lo"))
        aggs.append(F.greatest(F.lit(hi), F.max(F.col(c).cast("double"))).alias(f"{c}_hi"))
    return df.agg(*aggs)


def apply_scaling(
    df: DataFrame, bounds: DataFrame, anchors: dict[str, tuple[float, float]] = SCALING_ANCHORS
) -> DataFrame:
    """Replace each anchored column by ``(x - lo) / (hi - lo)`` using a one-row bounds table."""
    joined = df.crossJoin(F.broadcast(bounds))
    scaled = {
        c: ((F.col(c).cast("double") - F.col(f"{c}_lo")) / (F.col(f"{c}_hi") - F.col(f"{c}_lo")))
        for c in anchors
    }
    return joined.withColumns(scaled).drop(*bounds.columns)


def apply_scaling_values(
    df: DataFrame, bounds: dict[str, float], anchors: dict[str, tuple[float, float]] = SCALING_ANCHORS
) -> DataFrame:
    """Scale with bounds already known (``<col>_lo`` / ``<col>_hi`` values), as literals.

    Used by streams, whose bounds are fitted over the whole input beforehand.
    """
    return df.withColumns(
        {
            c: (F.col(c).cast("double") - F.lit(bounds[f"{c}_lo"]))
            / F.lit(bounds[f"{c}_hi"] - bounds[f"{c}_lo"])
            for c in anchors
        }
    )


def scale_features(df: DataFrame, anchors: dict[str, tuple[float, float]] = SCALING_ANCHORS) -> DataFrame:
    """Anchored min-max scaling fitted on ``df`` itself and applied to it."""
    return apply_scaling(df, fit_scaling(df, anchors), anchors)


def is_boundary(anchors: dict[str, tuple[float, float]] = SCALING_ANCHORS):
    """True when a raw scaled column equals one of its anchors (null when a value is missing)."""
    return reduce(
        lambda a, b: a | b,
        [F.col(c).cast("double").isin(lo, hi) for c, (lo, hi) in anchors.items()],
    )


def drop_boundary_tracks(df: DataFrame, anchors: dict[str, tuple[float, float]] = SCALING_ANCHORS) -> DataFrame:
    """Rows whose raw popularity, loudness and tempo all differ from the anchors.

    A missing value makes the test null, so such rows go too.
    """
    return df.where(~is_boundary(anchors))


def to_clean_layout(df: DataFrame) -> DataFrame:
    """Cast to the stored clean-catalog types, in the stored column order."""
    return df.select(
        F.col("track_id"),
        F.col("id").cast("bigint"),
        *[F.col(c) for c in RAW_COLUMNS if c not in ("track_id", "id")],
        *[F.col(c).cast("int") for c in ERA_COLUMNS],
    ).withColumns({c: F.col(c).cast("double") for c in SCALED})


def clean_catalog(
    raw: DataFrame,
    duplicates: DataFrame | None = None,
    bounds: DataFrame | None = None,
    drop_boundary: bool = True,
) -> DataFrame:
    """The clean catalog: the five rules above, one row per surviving track.

    ``duplicates`` and ``bounds`` may be supplied when they were decided over a
    larger input than ``raw`` (the streaming loader fits them over the whole
    dump before draining it file by file).
    """
    unique = drop_duplicate_ids(raw, duplicates)
    complete = drop_incomplete_tracks(era_one_hot(unique))
    if bounds is None:
        bounds = fit_scaling(complete)
    kept = drop_boundary_tracks(complete) if drop_boundary else complete
    if isinstance(bounds, dict):
        return to_clean_layout(apply_scaling_values(kept, bounds))
    return to_clean_layout(apply_scaling(kept, bounds))


def clean_ids(raw: DataFrame) -> DataFrame:
    """``track_id`` of the clean catalog, without working out the features."""
    return drop_boundary_tracks(drop_incomplete_tracks(drop_duplicate_ids(raw))).select("track_id")


def catalog_fit(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated-id report and scaling bounds of a whole raw dump."""
    duplicates = duplicate_ids(raw)
    complete = drop_incomplete_tracks(drop_duplicate_ids(raw, duplicates))
    return duplicates, fit_scaling(complete)
