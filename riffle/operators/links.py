"""Uploaded link files: validation, track-id extraction and bulk likes.

Each upload is one row holding the whole file text. Validation runs as array
expressions on that row (split into lines, header width, the smallest and
largest field count of the data lines), so checking a file needs no shuffle; only accepted data lines are
exploded into one row each.

File rules: line 1 is a header whose comma-separated field count is the
width; blank lines are skipped (but keep their line numbers); a file is
rejected whole when no data line remains or any data line has another field
count. A link's track id is the first capture of ``track/<id>``, else null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.columns import extract_track_id
from riffle.operators.feedback import evaluate_requests, snapshots_after
from riffle.sources.storage import ensure_checkpoint_dir

LINE_BREAK = r"\r?\n"
BLANK_LINE = r"^\s*$"
IMPORT_ORDER = ["uploaded_at", "upload_id", "line_no"]


def _checked(uploads: DataFrame) -> DataFrame:
    lines = F.split(F.col("content"), LINE_BREAK, -1)
    numbered = F.transform(
        F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(1))),
        lambda x, i: F.struct((i + 1).cast("int").alias("line_no"), x.alias("line")),
    )
    data = F.filter(
        F.when(F.size("_lines") > 1, numbered).otherwise(F.array().cast("array<struct<line_no:int,line:string>>")),
        lambda r: ~r["line"].rlike(BLANK_LINE),
    )
    width = F.size(F.split(F.col("_lines")[0], ",", -1))
    # Lambdas reference only their own element: an outer column inside a lambda
    # would be re-evaluated once per line.
    field_counts = F.transform(F.col("_data"), lambda r: F.size(F.split(r["line"], ",", -1)))
    ok = (
        (F.size("_data") > 0)
        & (F.array_min(field_counts) == F.col("_width"))
        & (F.array_max(field_counts) == F.col("_width"))
    )
    return (
        uploads.withColumn("_lines", lines)
        .withColumn("_data", data)
        .withColumn("_width", width)
        .withColumn("file_ok", ok)
    )


def parse_link_files(uploads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data line of an accepted file; one ``line_no = 0`` row per rejected file.

    ``keep`` names upload columns to carry along (such as ``uploaded_at``).
    """
    checked = _checked(uploads)
    rejected = F.array(
        F.struct(F.lit(0).alias("line_no"), F.lit(None).cast("string").alias("line"))
    )
    rows = checked.select(
        "upload_id",
        "user_id",
        *keep,
        "file_ok",
        F.explode(F.when(F.col("file_ok"), F.col("_data")).otherwise(rejected)).alias("_row"),
    )
    link = F.split(F.col("_row.line"), ",", -1)[0]
    return rows.select(
        "upload_id",
        "user_id",
        F.col("_row.line_no").cast("int").alias("line_no"),
        F.when(F.col("file_ok"), link).alias("link"),
        F.when(F.col("file_ok"), extract_track_id(link)).alias("track_id"),
        "file_ok",
        *keep,
    )


def import_requests(parsed: DataFrame) -> DataFrame:
    """Like requests of parsed files: one per line with a track id, timed at the upload."""
    return parsed.where(F.col("file_ok") & F.col("track_id").isNotNull()).select(
        "upload_id",
        "user_id",
        "line_no",
        "track_id",
        "uploaded_at",
        F.lit("like").alias("op"),
        F.col("uploaded_at").alias("ts"),
    )


def import_likes(
    parsed: DataFrame, likes: DataFrame, dislikes: DataFrame, catalog_ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all accepted files as like requests in (uploaded_at, upload_id, line_no) order.

    ``parsed`` is what ``parse_link_files`` gives, with ``uploaded_at``. The requests are
    evaluated once, into a checkpoint. Returns (per-file counts of added likes, new like snapshot,
    code-4 events).
    """
    ensure_checkpoint_dir(parsed.sparkSession)
    evaluated = evaluate_requests(likes, dislikes, catalog_ids, import_requests(parsed), IMPORT_ORDER).checkpoint()
    new_likes, _ = snapshots_after(likes, dislikes, evaluated)
    added = evaluated.where(F.col("status") == "added")
    lines = parsed.where("file_ok").select("upload_id", "user_id", F.lit(0).alias("added"))
    lines = lines.unionByName(added.select("upload_id", "user_id", F.lit(1).alias("added")))
    counts = lines.groupBy("upload_id", "user_id").agg(F.sum("added").alias("accepted"))
    events = added.select(
        "user_id",
        F.lit(4).alias("event_id"),
        "track_id",
        F.lit(None).cast("string").alias("recommendation_type"),
        F.col("ts").alias("event_timestamp"),
        F.lit("upload").alias("source"),
        F.col("upload_id").alias("source_seq"),
    )
    return counts, new_likes, events
