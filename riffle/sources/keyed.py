"""Tables whose rows change by key: a base and the changes since, merged when read.

A small batch writes only the rows it changes. The base lies in buckets of the first
key column, so a batch that concerns a few users reads only their buckets. From
time to time the changes are folded into a new base; older files stay as they are.
Versions carry sortable labels, and a label that is already written is not written again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.sources import storage
from riffle.sources.sinks import keep_latest

BUCKETS = 64
START = "0-start"  # sorts before all labels of batches


class KeyedTable:
    """The table under ``folder`` with the columns of ``schema``, which begins with ``keys``."""

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], schema: str):
        self.spark = spark
        self.keys = keys
        self.schema = schema
        self.base_dir = posixpath.join(folder, "base")
        self.changes_dir = posixpath.join(folder, "changes")

    def start(self, rows: DataFrame) -> None:
        """Use ``rows`` as the first base, unless there is one already."""
        if not storage.complete_versions(self.spark, self.base_dir):
            self._write_base(rows, START)

    def change(self, rows: DataFrame, label: str) -> None:
        """Replace the rows of the given keys; where ``gone`` is true the key is deleted."""
        storage.write_version(rows.withColumn("written", F.lit(label)), self.changes_dir, label)

    def read(self, before: str | None = None, only: DataFrame | None = None) -> DataFrame:
        """The rows as they are, or as they were before version ``before``.

        With ``only``, at least the rows that share the first key column with it. Their
        buckets are looked up first: a list of ``BUCKETS`` numbers at most.
        """
        label, path = [v for v in storage.complete_versions(self.spark, self.base_dir) if before is None or v[0] < before][-1]
        base = self.spark.read.schema(f"{self.schema}, bucket int").parquet(path)
        paths = [p for _, p in self._changes(label, before)]
        changes = self.spark.read.schema(f"{self.schema}, gone boolean, written string").parquet(*paths) if paths else None
        if only is not None:
            buckets = [r[0] for r in only.select(self._bucket()).distinct().collect()]
            base = base.where(F.col("bucket").isin(buckets))
            changes = changes.where(self._bucket().isin(buckets)) if paths else None
        base = base.drop("bucket")
        if changes is None:
            return base
        latest = keep_latest(changes, self.keys, "written")
        return base.join(latest, self.keys, "left_anti").unionByName(latest.where("not gone").drop("gone", "written"))

    def compact(self, after: int) -> None:
        """Fold the changes into a new base once there are ``after`` versions of them."""
        newest = storage.complete_versions(self.spark, self.base_dir)[-1][0]
        changes = self._changes(newest, None)
        if len(changes) >= after:
            self._write_base(self.read(), changes[-1][0])

    def _changes(self, since: str, before: str | None) -> list[tuple[str, str]]:
        versions = storage.complete_versions(self.spark, self.changes_dir)
        return [v for v in versions if v[0] > since and (before is None or v[0] < before)]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(BUCKETS)).cast("int")

    def _write_base(self, rows: DataFrame, label: str) -> None:
        storage.write_version(rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket"), self.base_dir, label, ["bucket"])
