"""Small hand-worked cases: scaling anchors, era flags, quartile weights, link parsing, activity averages."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riffle.functions import ordinal
from riffle.functions.ordinal import with_group_ordinal, with_ordinal
from riffle.operators import catalog as cat
from riffle.operators import links, profiles


def test_anchors_widen_but_never_clamp(spark):
    rows = [(10, -20.0, 100.0), (30, -10.0, 150.0), (60, -40.0, 200.0)]
    df = spark.createDataFrame(rows, "popularity int, loudness double, tempo double")
    got = [tuple(round(x, 6) for x in r) for r in cat.scale_features(df).orderBy("popularity").collect()]
    assert got == [(0.1, 0.666667, 0.4), (0.3, 0.833333, 0.6), (0.6, 0.333333, 0.8)]
    # a loudness above the 0 anchor widens the range: -20 now scales to 0.625
    wider = df.unionByName(spark.createDataFrame([(0, 4.0, 120.0)], df.schema))
    scaled = {r.tempo: r.loudness for r in cat.scale_features(wider).collect()}
    assert scaled[100 / 250] == pytest.approx(0.625)


def test_era_flags(spark):
    df = spark.createDataFrame([(None,), (1999,), (2004,), (2005,), (2025,)], "year int")
    got = [tuple(r) for r in cat.era_one_hot(df).collect()]
    assert got == [
        (0, 0, 0, 0, 0, 0),
        (1999, 0, 0, 0, 0, 0),
        (2004, 1, 0, 0, 0, 0),
        (2005, 0, 1, 0, 0, 0),
        (2025, 0, 0, 0, 0, 0),
    ]


def test_repeated_ids_keep_no_copy(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "track_id string, id int")
    assert [tuple(r) for r in cat.duplicate_ids(df).collect()] == [("A", 2)]
    assert [r.track_id for r in cat.drop_duplicate_ids(df).collect()] == ["B"]


@pytest.mark.parametrize(
    "days,values,expected",
    [
        ([0], [0.4], 0.4),
        ([0, 1, 6], [0.2, 0.4, 0.9], 0.5),
        ([0, 7], [0.2, 0.6], 1.0),
        ([0, 10, 20], [0.2, 0.4, 0.6], 0.933333),
        ([0, 10, 20, 30], [0.1, 0.3, 0.5, 0.7], 1.333333),
        ([0, 10, 20, 30, 40], [0.1, 0.3, 0.5, 0.7, 0.9], 1.725),
        ([0, 0, 0, 0, 30], [0.2, 0.2, 0.2, 0.2, 0.5], 1.1),
    ],
)
def test_recency_weighted_mean(spark, days, values, expected):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, f"T{j}", start + dt.timedelta(days=d), v) for j, (d, v) in enumerate(zip(days, values))]
    df = spark.createDataFrame(rows, "user_id bigint, track_id string, update_timestamp timestamp_ntz, x double")
    got = profiles.weighted_features(df, ["x"]).first()
    assert got.num_tracks == len(days)
    assert got.x == pytest.approx(expected, abs=1e-6)


def test_link_files(spark):
    # Made-up upload contents for the test.
    rows = [
        (1, 9, "links\nhttps://example.org/track/ab12?si=x\nhttps://example.org/album/ab12\n\n"),
        (2, 9, "links"),
        (3, 9, "links,added_on\r\nhttps://example.org/track/Zz9,2024\r\nbad line\r\n"),
        (4, 9, "links,added_on\nhttps://example.org/track/Q1,2024\n"),
    ]
    df = spark.createDataFrame(rows, "upload_id bigint, user_id bigint, content string").withColumn(
        "uploaded_at", F.lit(dt.datetime(2024, 1, 1))
    )
    got = sorted(tuple(r) for r in links.parse_link_files(df).collect())
    assert got == [
        (1, 9, 1, "https://example.org/track/ab12?si=x", "ab12", True),
        (1, 9, 2, "https://example.org/album/ab12", None, True),
        (2, 9, 0, None, None, False),
        (3, 9, 0, None, None, False),
        (4, 9, 1, "https://example.org/track/Q1", "Q1", True),
    ]


def test_ordinal_matches_a_single_window(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 1000)
    got = with_ordinal(df, [F.col("k").desc(), F.col("id")], "pos", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("k").desc(), F.col("id"))))
    assert sorted(map(tuple, got.select("id", "pos").collect())) == sorted(map(tuple, want.select("id", "pos").collect()))


def test_a_user_with_very_many_likes_is_spread_over_blocks(spark, monkeypatch):
    # One user holds a third of all likes, many of them from one moment; some rows have no user.
    rows = spark.range(0, 900).selectExpr(
        "case when id % 3 = 0 then 7 when id % 100 = 1 then null else id % 40 end as user_id",
        "concat('t', lpad(id, 4, '0')) as track_id",
        "cast('2024-01-01' as timestamp_ntz) + make_dt_interval(if(id % 2 = 0, 5, id % 60)) as update_timestamp",
        "cast(id % 11 as double) / 10 as energy",
    )
    results = lambda: [
        sorted(map(str, df.collect()))
        for df in (
            with_group_ordinal(rows, "user_id", ["update_timestamp", "track_id"]),
            profiles.like_time_quartiles(rows),
            profiles.weighted_features(rows, ["energy"]).selectExpr("user_id", "num_tracks", "round(energy, 9) as energy"),
        )
    ]
    whole = results()
    order = Window.partitionBy("user_id").orderBy("update_timestamp", "track_id")
    assert whole[0] == sorted(map(str, rows.withColumn("position", F.row_number().over(order)).collect()))
    monkeypatch.setattr(ordinal, "GROUP_BLOCK", 20)
    assert results() == whole
