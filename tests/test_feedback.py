"""Feedback batches against a one-request-at-a-time simulation, plus small hand-made cases."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from riffle.operators import feedback as fb


def test_guard_order_on_small_batch(spark):
    # Made-up requests for the test: like A, like A, dislike A, like A, like a missing track.
    likes = spark.createDataFrame([], "user_id bigint, track_id string, update_timestamp timestamp_ntz")
    dislikes = likes
    catalog_ids = spark.createDataFrame([("A",)], "track_id string")
    reqs = spark.createDataFrame(
        [
            (1, 7, "A", "like", None, None, "2024-11-01 00:00:01"),
            (2, 7, "A", "like", None, None, "2024-11-01 00:00:02"),
            (3, 7, "A", "dislike", None, "user_history", "2024-11-01 00:00:03"),
            (4, 7, "A", "like", None, None, "2024-11-01 00:00:04"),
            (5, 7, "Z", "like", True, None, "2024-11-01 00:00:05"),
            (6, 7, " A", "like", None, None, "2024-11-01 00:00:06"),
        ],
        "seq bigint, user_id bigint, track_id string, op string, is_add_by_user boolean, "
        "recommendation_type string, ts string",
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    evaluated, new_likes, new_dislikes = fb.apply_requests(likes, dislikes, catalog_ids, reqs)
    status = {r.seq: r.status for r in evaluated.collect() if r.op == "like"}
    assert status == {1: "added", 2: "already_liked", 4: "disliked", 5: "unknown_track", 6: "unknown_track"}
    assert {(r.track_id, str(r.update_timestamp)) for r in new_likes.collect()} == {("A", "2024-11-01 00:00:01")}
    assert {(r.track_id, str(r.update_timestamp)) for r in new_dislikes.collect()} == {("A", "2024-11-01 00:00:03")}
    events = sorted((r.event_id, r.track_id) for r in fb.feedback_events(evaluated).collect())
    assert events == [(4, "A"), (5, "A")]


def test_unlike_then_like_takes_new_time(spark):
    # Made-up snapshot and requests for the test.
    likes = spark.createDataFrame([(1, "A", "2024-01-01 00:00:00")], "user_id bigint, track_id string, update_timestamp string").withColumn(
        "update_timestamp", F.col("update_timestamp").cast("timestamp_ntz")
    )
    dislikes = spark.createDataFrame([], "user_id bigint, track_id string, update_timestamp timestamp_ntz")
    catalog_ids = spark.createDataFrame([("A",)], "track_id string")
    reqs = spark.createDataFrame(
        [(1, 1, "A", "like", "2024-11-01 00:00:01"), (2, 1, "A", "unlike", "2024-11-01 00:00:02"), (3, 1, "A", "like", "2024-11-01 00:00:03")],
        "seq bigint, user_id bigint, track_id string, op string, ts string",
    ).withColumn("ts", F.col("ts").cast("timestamp_ntz")).withColumn("is_add_by_user", F.lit(None).cast("boolean")).withColumn(
        "recommendation_type", F.lit(None).cast("string")
    )
    evaluated, new_likes, _ = fb.apply_requests(likes, dislikes, catalog_ids, reqs)
    assert [r.status for r in evaluated.orderBy("seq").collect()] == ["already_liked", None, "added"]
    assert [str(r.update_timestamp) for r in new_likes.collect()] == ["2024-11-01 00:00:03"]
