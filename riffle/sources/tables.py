"""Declared schemas of the recommender's raw tables and a reader for them.

Every table is read with its schema declared up front, so a scan never infers
types and Catalyst can prune columns and push filters straight into the
Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riffle.sources.csv_files import read_csv

# Raw track catalog, one row per line of the public dump, in dump column order.
TRACK_CATALOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("genre", T.StringType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.IntegerType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("time_signature", T.IntegerType()),
    ]
)

APP_USERS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("is_admin", T.BooleanType()),
    ]
)

TRACK_LIKES = T.StructType(
    [
        T.StructField("like_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("update_timestamp", T.TimestampNTZType()),
    ]
)

TRACK_DISLIKES = T.StructType(
    [
        T.StructField("dislike_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("update_timestamp", T.TimestampNTZType()),
    ]
)

EVENT_DEFINITIONS = T.StructType(
    [
        T.StructField("event_id", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
    ]
)

USER_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_id", T.IntegerType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("recommendation_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
    ]
)

FEEDBACK_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("is_add_by_user", T.BooleanType()),
        T.StructField("recommendation_type", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

LINK_UPLOADS = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

PAGE_INTERACTIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("is_from_button", T.BooleanType()),
        T.StructField("list_size", T.IntegerType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

AUTH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "track_catalog": TRACK_CATALOG,
    "app_users": APP_USERS,
    "track_likes": TRACK_LIKES,
    "track_dislikes": TRACK_DISLIKES,
    "event_definitions": EVENT_DEFINITIONS,
    "user_events": USER_EVENTS,
    "feedback_requests": FEEDBACK_REQUESTS,
    "link_uploads": LINK_UPLOADS,
    "page_interactions": PAGE_INTERACTIONS,
    "auth_requests": AUTH_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, folder).track_likes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the track catalog from its CSV dump: UTF-8, a header line, columns in the order of the schema.

    Fields may hold commas, line breaks and doubled quotes when quoted; an empty field is null.
    """
    return read_csv(spark, path, TRACK_CATALOG)
