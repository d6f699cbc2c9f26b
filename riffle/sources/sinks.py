"""Append-only keyed tables: rows whose key is already stored are never inserted again.

Two backends share one interface:

* ``ParquetTableSink``: a folder of appended Parquet batches on shared storage;
  each append is a new version folder, and an append labelled with a batch id
  that is already stored is skipped, so a replayed micro-batch writes nothing;
* ``JdbcTableSink``: a relational table reached through Spark's JDBC source
  (the caller supplies the URL, table and driver properties).

Either way, keys already present are removed from the new rows with a
left anti-join before the write, so a replay under a new label is also safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.sources import storage


class TableSink:
    def existing(self, spark) -> DataFrame | None:
        raise NotImplementedError

    def write(self, df: DataFrame, label: str) -> None:
        raise NotImplementedError

    def append_new(self, df: DataFrame, keys: list[str], label: str | None = None) -> None:
        """Append the rows of ``df`` whose key is not stored yet."""
        current = self.existing(df.sparkSession)
        rows = df.dropDuplicates(keys)
        if current is not None:
            rows = rows.join(current.select(*keys), keys, "left_anti")
        self.write(rows, label or storage.sortable_token())


class ParquetTableSink(TableSink):
    def __init__(self, table_dir: str, schema=None):
        self.table_dir = table_dir
        self.schema = schema

    def existing(self, spark) -> DataFrame | None:
        paths = [p for _, p in storage.complete_versions(spark, self.table_dir)]
        if not paths:
            return None
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.parquet(*paths)

    def write(self, df: DataFrame, label: str) -> None:
        storage.write_version(df, self.table_dir, label)

    def read(self, spark) -> DataFrame:
        current = self.existing(spark)
        if current is None:
            if self.schema is None:
                raise FileNotFoundError(self.table_dir)
            return spark.createDataFrame([], self.schema)
        return current


class JdbcTableSink(TableSink):
    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url = url
        self.table = table
        self.properties = properties or {}

    def existing(self, spark) -> DataFrame | None:
        try:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        except Exception as err:  # the table does not exist before the first append
            if "exist" in str(err).lower() or "not found" in str(err).lower():
                return None
            raise

    def write(self, df: DataFrame, label: str) -> None:
        df.write.jdbc(self.url, self.table, mode="append", properties=self.properties)


def keep_latest(log: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Latest row per key of an append-only log, by ``order``."""
    cols = [c for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in cols]
    )
