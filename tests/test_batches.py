"""A later batch is stored in full, and a repeated one changes nothing."""

import os
import posixpath

import pytest
from pyspark.sql import functions as F

from riffle.operators import recommend as rec
from riffle.operators import vectors
from riffle.plans import accounts, metrics, uploads
from riffle.sources import storage
from riffle.sources.tables import SCHEMAS, read_catalog_csv, read_table
from tests.compare import frames_match
from tests.conftest import data_dir, duck


@pytest.fixture(scope="module")
def two_batches(spark, tmp_path_factory):
    """Two folders of tables that differ in the requests, uploads and page log they hold."""
    source = os.path.join(data_dir(), "sf0.001")
    folders = []
    for k in range(2):
        folder = str(tmp_path_factory.mktemp(f"batch{k}"))
        for name, column in {
            "feedback_requests": "seq", "page_interactions": "seq", "link_uploads": "upload_id", "auth_requests": "request_id"
        }.items():
            rows = read_table(spark, source, name).where(F.pmod(F.xxhash64(column), F.lit(2)) == k)
            rows.write.parquet(posixpath.join(folder, f"{name}.parquet"))
        for name in SCHEMAS.keys() - {"feedback_requests", "page_interactions", "link_uploads", "auth_requests"}:
            os.symlink(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        folders.append(folder)
    return folders


@pytest.mark.parametrize(
    "job, tables",
    [
        (uploads.import_likes, ["likes", "events"]),
        (uploads.import_link_files, ["likes", "events", "user_vectors"]),
        (accounts.register_users, ["users", "sign_up_events"]),
        (accounts.record_logins, ["login_events"]),
    ],
)
def test_second_batch_is_stored(spark, tmp_path, two_batches, job, tables):
    out = str(tmp_path / "out")
    first = sorted(map(str, job(spark, two_batches[0], out).collect()))
    second = sorted(map(str, job(spark, two_batches[1], out).collect()))
    assert first != second
    versions = lambda: {t: storage.complete_versions(spark, posixpath.join(out, t)) for t in tables}
    stored = versions()
    assert all(len(v) == 2 for v in stored.values())
    assert sorted(map(str, job(spark, two_batches[0], out).collect())) == first
    assert versions() == stored


def test_catalog_from_csv(spark, tmp_path):
    """Made-up rows with the characters that CSV has to protect."""
    path = tmp_path / "dump.csv"
    rest = ",50,2001,pop,0.5,0.5,3,-5.5,1,0.1,0.2,0.3,0.4,0.5,120.25,1000,4"
    path.write_bytes(
        ("," + ",".join(f.name for f in SCHEMAS["track_catalog"].fields[1:]) + "\n").encode()
        + f'1,"Comma, & ""Quote""", space ,0123{rest}\n'.encode()
        + f'2,"two\r\nlines",back\\slash é 🎵,"x"{rest}\n3,,,{rest}\n'.encode()
    )
    rows = [tuple(r)[:4] for r in read_catalog_csv(spark, str(path)).orderBy("id").collect()]
    assert rows == [(1, 'Comma, & "Quote"', " space ", "0123"), (2, "two\r\nlines", "back\\slash é 🎵", "x"), (3, None, None, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_acceptance(spark, folder):
    folder = os.path.join(data_dir(), folder)
    expected = duck(folder).execute(metrics.DAILY_ACCEPTANCE_SQL).to_arrow_table().to_pandas()
    frames_match(metrics.daily_acceptance(spark, folder), expected, ["event_date", "recommendation_type"], 1e-12)


def test_recent_cold_start_leaves_out_own_likes(spark):
    likes = [(1, "a", 5), (2, "a", 3), (2, "b", 4), (3, "c", 4), (1, "d", 9), (4, "gone", 9)]
    likes = spark.createDataFrame(likes, "user_id long, track_id string, s long")
    likes = likes.select("user_id", "track_id", F.timestamp_seconds("s").cast("timestamp_ntz").alias("update_timestamp"))
    clean = spark.createDataFrame([(t, t, t, 0) for t in "abcd"], "track_id string, track_name string, artist_name string, year int")
    cold = spark.createDataFrame([(1,), (9,)], "user_id long")
    rows = rec.recent_cold_start(cold, likes, clean, size=3).orderBy("user_id", "position").collect()
    assert [(r["user_id"], r["track_id"], r["liked_at"].second) for r in rows] == [
        (1, "b", 4), (1, "c", 4), (1, "a", 3), (9, "d", 9), (9, "a", 5), (9, "b", 4)
    ]


def test_fetch_returns_each_stored_id_once(spark):
    collection = spark.createDataFrame([(1, [0.5], 3), (2, [0.1], 1)], "user_id long, vector array<double>, num_tracks long")
    wanted = spark.createDataFrame([(1,), (1,), (7,)], "user_id long")
    assert [tuple(r) for r in vectors.fetch(collection, wanted, "user_id").collect()] == [(1, [0.5], 3)]
