"""Shared-storage helpers: work folders, versioned tables and exactly-once batch folders.

Nothing here deletes data. A table that is "replaced" gets a new version folder
next to the old ones and readers pick the newest complete version, so a job
never overwrites its own input and a crash mid-write leaves the previous
version readable. Completeness is Spark's own ``_SUCCESS`` marker.

All paths go through the Hadoop ``FileSystem`` of the session, so the same code
works on a local disk in tests and on shared cluster storage.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version="


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder of ``spark.checkpoint.dir``."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(posixpath.join(root, "rdd"))
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of job ``name`` that no other run uses."""
    token = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return posixpath.join(work_root(spark), name, f"run-{token}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the steps before to run again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sortable_token() -> str:
    """A version label that sorts after every label made before it."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


# --- versioned tables ---------------------------------------------------------


def write_version(df: DataFrame, table_dir: str, version: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as version ``version`` of the table at ``table_dir``.

    Idempotent: when a complete copy of that version exists it is kept and
    nothing is written, so replaying a batch id rewrites nothing. A partial
    attempt left by a crash is ignored by readers, and a fresh attempt folder
    is used instead.
    """
    spark = df.sparkSession
    done = complete_version_path(spark, table_dir, version)
    if done is not None:
        return done
    path = posixpath.join(table_dir, f"{VERSION_PREFIX}{version}", f"attempt={uuid.uuid4().hex[:12]}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def complete_version_path(spark: SparkSession, table_dir: str, version: str) -> str | None:
    vdir = posixpath.join(table_dir, f"{VERSION_PREFIX}{version}")
    for attempt in list_subdirs(spark, vdir):
        path = posixpath.join(vdir, attempt)
        if is_complete(spark, path):
            return path
    return None


def complete_versions(spark: SparkSession, table_dir: str) -> list[tuple[str, str]]:
    """(version, path) of every complete version, oldest first."""
    out = []
    for name in list_subdirs(spark, table_dir):
        if not name.startswith(VERSION_PREFIX):
            continue
        version = name[len(VERSION_PREFIX):]
        path = complete_version_path(spark, table_dir, version)
        if path is not None:
            out.append((version, path))
    return out


def latest_version_path(spark: SparkSession, table_dir: str, before: str | None = None) -> str | None:
    """Path of the newest complete version, optionally only among versions sorting below ``before``."""
    versions = [(v, p) for v, p in complete_versions(spark, table_dir) if before is None or v < before]
    return versions[-1][1] if versions else None


def read_latest(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    path = latest_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def batch_label(table_dir: str, *inputs: DataFrame) -> str:
    """Version label for what a job makes of ``inputs``, from their rows.

    A batch with the same rows gets the label it had before, so its results are
    found and nothing is written twice; any other batch gets a new label, which
    sorts after all earlier ones.
    """
    sums = [
        df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first() for df in inputs
    ]
    content = hashlib.sha256(repr([tuple(s) for s in sums]).encode()).hexdigest()[:16]
    for name in list_subdirs(inputs[0].sparkSession, table_dir):
        if name.startswith(VERSION_PREFIX) and name.endswith(f"-{content}"):
            return name[len(VERSION_PREFIX):]
    return f"{time.time_ns():020d}-{content}"


def stream_label(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """Version label of a micro-batch: the same on a replay, and later than those of older checkpoints.

    Batch numbers start at 0 again with each new checkpoint, so the label starts
    with the time at which Spark created the checkpoint.
    """
    fs, jpath = _fs(spark, posixpath.join(checkpoint_dir, "metadata"))
    created = fs.getFileStatus(jpath).getModificationTime()
    query = json.loads(spark.read.text(posixpath.join(checkpoint_dir, "metadata")).first()[0])["id"]
    return f"stream-{created:015d}-{query[:8]}-{batch_id:012d}"


def read_all_versions(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """Union of every complete version (an append-only log of batches)."""
    paths = [p for _, p in complete_versions(spark, table_dir)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
