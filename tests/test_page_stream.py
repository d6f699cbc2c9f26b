"""Ignored requests of a page log that arrives in several files."""

from pyspark.sql import functions as F

from riffle.sources import storage
from riffle.sources.tables import PAGE_INTERACTIONS
from riffle.streaming import jobs


def test_sessions_span_batches_and_a_restart_adds_nothing(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    # Made up for the test: session a reacts in the first file, b in the second.
    files = [[(1, "a", "request"), (2, "a", "reaction"), (3, "b", "request")], [(4, "a", "request"), (5, "b", "reaction"), (6, "b", "request"), (7, "c", "request")]]
    flags = []
    for file in files:
        rows = spark.createDataFrame(file, "seq long, session_id string, action string").withColumn("user_id", F.lit(1).cast("long"))
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in PAGE_INTERACTIONS.fields if f.name not in rows.columns]
        rows.select("*", *missing).select(PAGE_INTERACTIONS.names).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):
            flags.append(sorted((r["seq"], r["ignored"]) for r in jobs.stream_ignored_recommendations(spark, source, out, checkpoint).collect()))
    assert flags[0] == flags[1] == [(1, True), (3, True)]
    assert flags[2] == flags[3] == [(1, True), (3, True), (4, False), (6, False), (7, True)]
    # The first reactions are a table that Spark joins, not state that a Python call keeps for each session.
    state = storage.read_all_versions(spark, f"{out}/first_reactions", jobs.FIRST_REACTIONS)
    assert sorted(map(tuple, state.collect())) == [("a", 2), ("b", 5)]
