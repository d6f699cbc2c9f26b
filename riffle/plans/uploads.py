"""Link-file upload jobs over a folder of raw tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import feedback as fb
from riffle.operators import links, profiles
from riffle.plans.feedback import sources
from riffle.plans.inputs import Inputs
from riffle.sources import storage
from riffle.sources.events import EventLog


def parse_link_files(spark: SparkSession, folder: str) -> DataFrame:
    return links.parse_link_files(Inputs(spark, folder).link_uploads)


def import_likes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Likes added per accepted file; writes the new like snapshot and the code-4 events."""
    i = Inputs(spark, folder)
    out_dir = out_dir or storage.new_run_dir(spark, "uploads")
    parsed = storage.stored(links.parse_link_files(i.link_uploads, keep=("uploaded_at",)), "parsed-links")
    return _import(i, i.link_uploads, parsed, i.track_likes, out_dir)[0]


def _import(inputs: Inputs, uploads: DataFrame, parsed: DataFrame, likes: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, str, str]:
    """Import parsed files; write the new likes and the events.

    Returns (counts per file, events, path of the new likes, label of the batch).
    """
    like_dir = posixpath.join(out_dir, "likes")
    label = storage.batch_label(like_dir, uploads, likes, inputs.track_dislikes, inputs.track_catalog)
    counts, new_likes, events = links.import_likes(parsed, likes, inputs.track_dislikes, inputs.catalog_ids)
    like_path = storage.write_version(new_likes, like_dir, label)
    log = EventLog(inputs.spark, posixpath.join(out_dir, "events"))
    log.record(events, sources(uploads, "upload", "upload_id", "uploaded_at"))
    return counts, events, like_path, label


def run_upload_job(inputs: Inputs, uploads: DataFrame, likes: DataFrame, out_dir: str) -> str:
    """The whole upload job for one set of files; returns the path of the new like snapshot.

    Files are parsed and their likes evaluated once. Writes (all under ``out_dir``, once for the same
    tables): the report of rejected files and bad links, the code-4 events, the refreshed vectors
    of users who gained likes, and the new like snapshot.
    """
    spark = inputs.spark
    parsed = storage.stored(links.parse_link_files(uploads, keep=("uploaded_at",)), "parsed-links")
    counts, events, like_path, label = _import(inputs, uploads, parsed, likes, out_dir)
    problems = parsed.drop("uploaded_at").where(~F.col("file_ok") | F.col("track_id").isNull()).withColumn(
        "problem", F.when(~F.col("file_ok"), F.lit("rejected_file")).otherwise(F.lit("bad_link"))
    )
    storage.write_version(problems, posixpath.join(out_dir, "problems"), label)
    storage.write_version(counts, posixpath.join(out_dir, "file_counts"), label)
    gained = spark.read.parquet(like_path).join(events.select("user_id"), "user_id", "left_semi")
    refreshed = profiles.user_profiles(profiles.catalog_likes(gained, inputs.clean))
    storage.write_version(refreshed, posixpath.join(out_dir, "user_vectors"), label)
    return like_path


def import_link_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Like snapshot after importing every uploaded file."""
    i = Inputs(spark, folder)
    out_dir = out_dir or storage.new_run_dir(spark, "uploads")
    path = run_upload_job(i, i.link_uploads, i.track_likes, out_dir)
    return spark.read.parquet(path).select(*fb.SNAPSHOT_COLUMNS)
