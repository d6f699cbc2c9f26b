"""The recommender's jobs over Structured Streaming file sources, safe to stop and restart.

Every job reads a folder of Parquet files as a stream with a declared schema,
keeps its progress in a checkpoint folder, and drains what is there with
``trigger(availableNow=True)``. Exactly-once output comes from one of:

* Spark's file sink, whose commit log makes a replayed batch invisible;
* ``foreachBatch`` writes labelled by checkpoint and batch (``storage.write_version``
  skips a label that is already complete), so a replayed batch writes nothing.

Stateful jobs keep their state either in Spark's state store (aggregations)
or in tables: batch ``n`` reads the rows as they were
before ``n`` and writes what it changes as version ``n``, never overwriting its own
input.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.functions.columns import FEATURES
from riffle.operators import catalog as cat
from riffle.operators import feedback as fb
from riffle.operators import links, metrics, profiles, vectors
from riffle.sources import storage
from riffle.sources.keyed import KeyedTable
from riffle.sources.sinks import TableSink, keep_latest
from riffle.sources.tables import FEEDBACK_REQUESTS, LINK_UPLOADS, PAGE_INTERACTIONS, TRACK_CATALOG, USER_EVENTS

CLEAN_SCHEMA = T.StructType(
    [T.StructField("track_id", T.StringType())]
    + [f for f in TRACK_CATALOG.fields if f.name != "track_id"]
    + [T.StructField(c, T.IntegerType()) for c in cat.ERA_COLUMNS]
)
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in cat.SCALED else f.dataType)
        for f in CLEAN_SCHEMA.fields
    ]
)
SNAPSHOT = "user_id bigint, track_id string, update_timestamp timestamp_ntz"
PROFILE = "user_id bigint, vector array<double>, num_tracks bigint"
COMPACT_AFTER = 50  # batches of changes that a read merges at most


def _stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _drain(writer, name: str) -> None:
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _foreach(df: DataFrame, checkpoint_dir: str, name: str, handler, mode: str = "append") -> None:
    """Drain ``df``, calling ``handler(batch, label)``; a replayed batch has the label it had before."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, storage.stream_label(batch.sparkSession, checkpoint_dir, batch_id))

    _drain(
        df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint_dir).foreachBatch(handle),
        name,
    )


# --- catalog ----------------------------------------------------------------------


def stream_prepare_catalog(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Clean the raw dump file by file; repeated ids and scaling bounds come from the whole input.

    Both are fitted by a batch job over the files that are there. As long as
    these stay the same, a restart goes on where the stream stopped. Once files
    have been added, what earlier files gave may have changed: the fit is made
    anew and all files are streamed into a new version of the clean catalog.
    """
    raw = spark.read.schema(TRACK_CATALOG).parquet(source_dir)
    files = hashlib.sha256("\n".join(sorted(raw.inputFiles())).encode()).hexdigest()[:16]
    fit_dir = posixpath.join(out_dir, "fit", files)
    dup_dir, bounds_dir = posixpath.join(fit_dir, "duplicates"), posixpath.join(fit_dir, "bounds")
    if storage.complete_version_path(spark, bounds_dir, "fit") is None:
        duplicates, bounds = cat.catalog_fit(raw)
        storage.write_version(duplicates, dup_dir, "fit")
        storage.write_version(bounds, bounds_dir, "fit")
    duplicates = spark.read.parquet(storage.complete_version_path(spark, dup_dir, "fit"))
    bound_row = spark.read.parquet(storage.complete_version_path(spark, bounds_dir, "fit")).first()
    clean = cat.clean_catalog(
        _stream(spark, source_dir, TRACK_CATALOG, files_per_batch),
        duplicates=duplicates,
        bounds=bound_row.asDict(),
    )
    target = posixpath.join(out_dir, "tracks", files)
    _drain(
        clean.writeStream.format("parquet")
        .option("checkpointLocation", posixpath.join(checkpoint_dir, files))
        .option("path", target),
        "prepare_catalog",
    )
    return spark.read.parquet(target)


def stream_load_catalog(
    spark: SparkSession, catalog_dir: str, table: TableSink, checkpoint_dir: str
) -> None:
    """Append the clean catalog to a relational table, one file per batch, skipping loaded keys."""

    def load(batch: DataFrame, label: str) -> None:
        table.append_new(batch, ["track_id"], label=label)

    _foreach(_stream(spark, catalog_dir, CLEAN_SCHEMA, 1), checkpoint_dir, "load_catalog", load)


def stream_load_vectors(spark: SparkSession, catalog_dir: str, collection_dir: str, checkpoint_dir: str) -> DataFrame:
    """Upsert track vectors batch by batch; the newest write of an id wins. Returns the collection."""

    def load(batch: DataFrame, label: str) -> None:
        rows = vectors.track_vectors(batch).where(F.size("vector") == vectors.DIMENSION)
        storage.write_version(rows.withColumn("written", F.lit(label)), collection_dir, label)

    _foreach(_stream(spark, catalog_dir, CLEAN_SCHEMA, 1), checkpoint_dir, "load_vectors", load)
    return read_vector_collection(spark, collection_dir)


def read_vector_collection(spark: SparkSession, collection_dir: str) -> DataFrame:
    schema = "track_id string, vector array<double>, written string"
    log = storage.read_all_versions(spark, collection_dir, schema)
    return keep_latest(log, ["track_id"], "written").select("track_id", "vector")


# --- feedback and profiles -----------------------------------------------------------


class SnapshotState:
    """Like and dislike tables under ``state_dir`` that each batch changes."""

    def __init__(self, spark: SparkSession, state_dir: str, likes: DataFrame, dislikes: DataFrame):
        self.spark = spark
        self.state_dir = state_dir
        self.tables = {}
        for kind, rows in (("likes", likes), ("dislikes", dislikes)):
            self.tables[kind] = KeyedTable(spark, posixpath.join(state_dir, kind), fb.PAIR, SNAPSHOT)
            self.tables[kind].start(rows.select(*fb.SNAPSHOT_COLUMNS))

    def before(self, kind: str, label: str, only: DataFrame) -> DataFrame:
        return self.tables[kind].read(label, only)

    def latest(self, kind: str, only: DataFrame | None = None) -> DataFrame:
        return self.tables[kind].read(only=only)

    def change(self, kind: str, pairs: DataFrame, time: str, gone: Column, label: str) -> None:
        """Write the pairs that a batch touched, with their new time or as ``gone``."""
        self.tables[kind].change(pairs.select(*fb.PAIR, F.col(time).alias("update_timestamp"), gone.alias("gone")), label)

    def write(self, kind: str, df: DataFrame, label: str) -> None:
        storage.write_version(df, posixpath.join(self.state_dir, kind), label)

    def compact(self) -> None:
        for table in self.tables.values():
            table.compact(COMPACT_AFTER)

    def done(self, label: str) -> bool:
        return storage.complete_version_path(self.spark, posixpath.join(self.state_dir, "applied"), label) is not None

    def not_applied(self, requests: DataFrame) -> DataFrame:
        """Requests that no earlier batch applied, also when the stream starts over with a new checkpoint."""
        applied = storage.read_all_versions(self.spark, posixpath.join(self.state_dir, "applied"), "seq bigint")
        return requests.join(applied, "seq", "left_anti").select(*requests.columns)


def _write_events(events: DataFrame, log_dir: str, label: str) -> None:
    storage.write_version(
        events.withColumn("event_date", F.to_date("event_timestamp")), log_dir, label, partition_by=["event_date"]
    )


def stream_apply_feedback(
    spark: SparkSession,
    requests_dir: str,
    likes: DataFrame,
    dislikes: DataFrame,
    catalog_ids: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    profile_dir: str | None = None,
    clean: DataFrame | None = None,
    files_per_batch: int | None = 1,
) -> SnapshotState:
    """Apply like/dislike requests batch by batch to the like and dislike tables and log their events.

    A batch reads the users that it concerns and writes only the pairs that it touches.

    With ``profile_dir`` (and the clean catalog) the user vector collection is
    kept current too: touched users are recomputed from their full like
    history, users left without a catalog like are deleted.
    """
    state = SnapshotState(spark, state_dir, likes, dislikes)
    storage.ensure_checkpoint_dir(spark)
    # Every batch reads the catalog several times, so it is cleaned once.
    catalog_ids = storage.stored(catalog_ids.select("track_id"), "catalog-ids")
    vectors_of = profile_table(spark, profile_dir) if profile_dir is not None else None
    if vectors_of is not None:
        clean = storage.stored(clean.select("track_id", *FEATURES), "catalog-features")
        vectors_of.start(profiles.user_profiles(profiles.catalog_likes(likes, clean)))

    def apply(batch: DataFrame, label: str) -> None:
        if state.done(label):
            return
        requests = state.not_applied(batch).checkpoint()
        before = state.before("likes", label, requests), state.before("dislikes", label, requests)
        evaluated = fb.evaluate_requests(*before, catalog_ids, requests).checkpoint()
        final = fb.final_pair_state(evaluated)
        state.change("likes", final, "like_ts", ~F.col("liked"), label)
        state.change("dislikes", final, "dislike_ts", ~F.col("disliked"), label)
        _write_events(fb.feedback_events(evaluated), posixpath.join(state_dir, "events"), label)
        if vectors_of is not None:
            touched = requests.select("user_id").distinct()
            liked = state.latest("likes", touched).join(touched, "user_id", "left_semi")
            fresh = storage.stored(profiles.user_profiles(profiles.catalog_likes(liked, clean)), "profiles")
            # A user without a catalog like left has no vector.
            changed = touched.join(fresh, "user_id", "left").withColumn("gone", F.col("num_tracks").isNull())
            vectors_of.change(changed, label)
        # Written last: a batch that was cut short is completed when it comes again.
        state.write("applied", requests.select("seq"), label)
        state.compact()
        if vectors_of is not None:
            vectors_of.compact(COMPACT_AFTER)

    _foreach(_stream(spark, requests_dir, FEEDBACK_REQUESTS, files_per_batch), checkpoint_dir, "apply_feedback", apply)
    return state


def profile_table(spark: SparkSession, profile_dir: str) -> KeyedTable:
    return KeyedTable(spark, profile_dir, ["user_id"], PROFILE)


def latest_profiles(spark: SparkSession, profile_dir: str) -> DataFrame:
    return profile_table(spark, profile_dir).read()


def stream_import_link_files(
    spark: SparkSession,
    uploads_dir: str,
    likes: DataFrame,
    dislikes: DataFrame,
    catalog_ids: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Import link files as they arrive; each batch writes the likes it adds and their code-4 events."""
    state = SnapshotState(spark, state_dir, likes, dislikes)
    storage.ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, label: str) -> None:
        if storage.complete_version_path(spark, posixpath.join(state_dir, "events"), label):
            return
        parsed = links.parse_link_files(batch, keep=("uploaded_at",)).checkpoint()
        counts, _, events = links.import_likes(parsed, state.before("likes", label, parsed), dislikes, catalog_ids)
        state.change("likes", events, "event_timestamp", F.lit(False), label)
        storage.write_version(counts, posixpath.join(state_dir, "file_counts"), label)
        _write_events(events, posixpath.join(state_dir, "events"), label)
        state.compact()

    _foreach(_stream(spark, uploads_dir, LINK_UPLOADS, files_per_batch), checkpoint_dir, "import_links", apply)
    return state.latest("likes")


# --- event log ---------------------------------------------------------------------


def stream_append_events(spark: SparkSession, events_dir: str, log_dir: str, checkpoint_dir: str) -> DataFrame:
    """Store the event log partitioned by event date; every row once, late rows included."""
    rows = _stream(spark, events_dir, USER_EVENTS, 1).withColumn("event_date", F.to_date("event_timestamp"))
    _drain(
        rows.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", log_dir),
        "append_events",
    )
    return spark.read.parquet(log_dir)


def stream_event_counts(
    spark: SparkSession,
    events_dir: str,
    definitions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Event counts per name in the state store; each batch writes the complete current table."""
    counts = metrics.event_counts(_stream(spark, events_dir, USER_EVENTS, files_per_batch), definitions)

    def publish(batch: DataFrame, label: str) -> None:
        storage.write_version(batch, out_dir, label)

    _foreach(counts, checkpoint_dir, "event_counts", publish, mode="complete")
    return storage.read_latest(spark, out_dir)


def _keyed_count_log(
    spark: SparkSession, counts: DataFrame, log_dir: str, checkpoint_dir: str, name: str
) -> None:
    """Run a streaming count in update mode, logging each batch's changed keys with the batch's label."""

    def publish(batch: DataFrame, label: str) -> None:
        storage.write_version(batch.withColumn("written", F.lit(label)), log_dir, label)

    _foreach(counts, checkpoint_dir, name, publish, mode="update")


def stream_daily_activity(
    spark: SparkSession, events_dir: str, log_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Daily activity kept over the stream; a late row still counts toward its own date."""
    counts = metrics.user_day_counts(_stream(spark, events_dir, USER_EVENTS, files_per_batch))
    _keyed_count_log(spark, counts, log_dir, checkpoint_dir, "daily_activity")
    schema = "event_date date, event_id int, user_id bigint, n bigint, written string"
    latest = keep_latest(storage.read_all_versions(spark, log_dir, schema), ["event_date", "event_id", "user_id"], "written")
    return metrics.daily_activity_from_counts(latest)


def stream_most_liked_tracks(
    spark: SparkSession,
    events_dir: str,
    clean: DataFrame,
    log_dir: str,
    checkpoint_dir: str,
    limit: int = 10,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Full per-track liked-recommendation counts as stream state; the top list is cut on read."""
    counts = metrics.liked_track_counts(_stream(spark, events_dir, USER_EVENTS, files_per_batch))
    _keyed_count_log(spark, counts, log_dir, checkpoint_dir, "most_liked")
    schema = "track_id string, like_count bigint, written string"
    latest = keep_latest(storage.read_all_versions(spark, log_dir, schema), ["track_id"], "written")
    return metrics.top_liked(latest, clean, limit)


# --- page activity -------------------------------------------------------------------

FLAGS = "seq bigint, user_id bigint, session_id string, ignored boolean"
FIRST_REACTIONS = "session_id string, first_reaction bigint"


def stream_ignored_recommendations(
    spark: SparkSession, interactions_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Flag ignored requests as page activity streams in, with per-session state.

    Rows arrive in ``seq`` order, so when a request arrives every earlier row of
    its session has arrived in this batch or an earlier one. The state is a table of
    each session's first reaction, to which a batch adds the reactions that it brings.
    """
    reactions_dir, flags_dir = posixpath.join(out_dir, "first_reactions"), posixpath.join(out_dir, "flags")

    def flag(batch: DataFrame, label: str) -> None:
        reactions = batch.where("action = 'reaction'").groupBy("session_id").agg(F.min("seq").alias("first_reaction"))
        storage.write_version(reactions, reactions_dir, label)
        so_far = storage.read_all_versions(spark, reactions_dir, FIRST_REACTIONS)
        first = so_far.groupBy(F.col("session_id").alias("_session")).agg(F.min("first_reaction").alias("_first"))
        flagged = batch.where("action = 'request'").join(first, F.col("session_id").eqNullSafe(F.col("_session")), "left")
        ignored = F.coalesce(F.col("seq") < F.col("_first"), F.lit(True))
        storage.write_version(flagged.select("seq", "user_id", "session_id", ignored.alias("ignored")), flags_dir, label)

    rows = _stream(spark, interactions_dir, PAGE_INTERACTIONS, files_per_batch).select("seq", "user_id", "session_id", "action")
    _foreach(rows, checkpoint_dir, "ignored_recommendations", flag)
    return storage.read_all_versions(spark, flags_dir, FLAGS)
