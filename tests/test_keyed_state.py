"""Keyed tables and the feedback stream: only changes are written, and compaction and restarts change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from riffle.operators import profiles
from riffle.plans import uploads
from riffle.plans.inputs import Inputs
from riffle.sources import storage
from riffle.sources.keyed import KeyedTable
from riffle.streaming import jobs
from tests.conftest import data_dir


def test_changes_merge_and_compact(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k long, v string")
    rows = lambda data, schema="k long, v string, gone boolean": spark.createDataFrame(data, schema)
    table.start(rows([(k, "a") for k in range(200)], "k long, v string"))
    table.start(rows([(1, "late")], "k long, v string"))
    state = {k: "a" for k in range(200)}
    for step, (changed, gone) in enumerate([([3, 500], [4]), ([4, 3], [500, 7]), ([7], [])]):
        label = f"b{step}"
        table.change(rows([(k, label, False) for k in changed] + [(k, None, True) for k in gone]), label)
        table.change(rows([(0, "replayed", False)]), label)
        written = spark.read.parquet(storage.complete_version_path(spark, table.changes_dir, label))
        assert written.count() == len(changed) + len(gone)
        earlier = dict(state)
        state = {k: v for k, v in {**state, **dict.fromkeys(changed, label)}.items() if k not in gone}
        assert dict(table.read(before=label).collect()) == earlier
        some = rows([(3, "", False), (7, "", False)])
        assert {r["k"]: r["v"] for r in table.read(only=some).collect() if r["k"] in (3, 7)} == {k: state[k] for k in (3, 7) if k in state}
        table.compact(after=2)
        assert dict(table.read().collect()) == state
    assert len(storage.complete_versions(spark, table.base_dir)) == 2


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


def test_upload_stream_equals_batch(spark, tmp_path, folder):
    i = Inputs(spark, folder)
    source = str(tmp_path / "uploads")
    order = i.link_uploads.orderBy("uploaded_at", "upload_id").select("upload_id").collect()
    first = [r["upload_id"] for r in order[: len(order) // 2]]
    for part in (F.col("upload_id").isin(first), ~F.col("upload_id").isin(first)):
        i.link_uploads.where(part).coalesce(1).write.mode("append").parquet(source)
        likes = jobs.stream_import_link_files(
            spark, source, i.track_likes, i.track_dislikes, i.catalog_ids, str(tmp_path / "state"), str(tmp_path / "checkpoint")
        )
    assert sorted(likes.collect()) == sorted(uploads.import_link_files(spark, folder, str(tmp_path / "batch")).collect())
