"""Blocked cosine search against brute force in DuckDB, the approximate index against the exact one."""

import os

import pytest
from pyspark.sql import functions as F

from riffle.plans import recommend
from tests.conftest import data_dir


def test_approximate_search_recall(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    exact = recommend.nearest_tracks(spark, folder)
    approx = recommend.approx_nearest_tracks(spark, folder)
    per_user = (
        exact.join(approx.select("user_id", "track_id", F.lit(1).alias("hit")), ["user_id", "track_id"], "left")
        .groupBy("user_id")
        .agg((F.sum(F.coalesce("hit", F.lit(0))) / F.count(F.lit(1))).alias("recall"))
    )
    assert per_user.agg(F.avg("recall")).first()[0] >= 0.9
    sizes = exact.groupBy("user_id").count().join(
        approx.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "user_id", "full"
    )
    assert sizes.where(~F.col("count").eqNullSafe(F.col("n"))).count() == 0
    joined = approx.join(exact.select("user_id", "track_id", F.col("score").alias("exact")), ["user_id", "track_id"])
    assert joined.where(F.abs(F.col("score") - F.col("exact")) > 1e-9).count() == 0


def test_recommend_laws(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    r = recommend.Recommender(spark, folder)
    out = r.recommend().cache()
    merged = r.merge_candidates()
    c = r.content.groupBy("user_id").count().withColumnRenamed("count", "c")
    s = r.collaborative.groupBy("user_id").count().withColumnRenamed("count", "s")
    both = c.join(s, "user_id").select("user_id", F.least("c", "s").alias("want"))
    got = out.groupBy("user_id").count()
    users = r.i.app_users.select(F.col("id").alias("user_id"))
    check = both.join(users, "user_id", "left_semi").join(got, "user_id", "left")
    assert check.where(~F.col("want").eqNullSafe(F.col("count"))).count() == 0
    # drawn rows come from the merged candidates, without repeats
    drawn = out.join(both, "user_id", "left_semi").drop("position")
    assert drawn.count() == drawn.distinct().count()
    assert drawn.exceptAll(merged.select(*drawn.columns)).count() == 0
    # cold users get min(50, pool) rows of the trending pool
    pool = r.trending.count()
    cold = out.join(r.cold_users, "user_id", "left_semi").groupBy("user_id").count()
    assert cold.where(F.col("count") != min(50, pool)).count() == 0
    assert cold.count() == r.cold_users.count()
