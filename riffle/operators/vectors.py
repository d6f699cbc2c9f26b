"""Vector collections of tracks and users, kept as keyed DataFrames.

A collection is a table of ``(id, vector[, metadata])`` with one row per id.
Upserts replace by id and deletes are anti-joins, so a collection can be
rebuilt from any earlier version plus the changes, and replaying a change
gives the same collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.columns import FEATURES, vector_of

DIMENSION = len(FEATURES)


def track_vectors(clean: DataFrame) -> DataFrame:
    """Each clean track's sixteen similarity features packed in the fixed order."""
    return clean.select("track_id", vector_of(FEATURES).alias("vector"))


def upsert(collection: DataFrame, rows: DataFrame, key: str, dim: int = DIMENSION) -> DataFrame:
    """Insert or replace rows by ``key``; rows whose vector has the wrong size are refused."""
    good = rows.where(F.size("vector") == dim)
    return collection.join(good.select(key), key, "left_anti").unionByName(good.select(*collection.columns))


def delete(collection: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Remove the given ids; absent ids do nothing."""
    return collection.join(ids.select(key), key, "left_anti")


def fetch(collection: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The stored rows of the wanted ids, each once; ids that are not stored give nothing."""
    return collection.join(wanted.select(key).distinct(), key, "left_semi")
