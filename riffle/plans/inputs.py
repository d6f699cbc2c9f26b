"""The inputs every job starts from: raw tables of one folder and the derived clean catalog."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riffle.operators import catalog as cat
from riffle.operators.profiles import catalog_likes
from riffle.operators.vectors import track_vectors
from riffle.sources.tables import Tables


class Inputs:
    """Raw tables of ``folder`` plus lazily built derived tables.

    Derived tables are plain lazy DataFrames; a job that reuses one many
    times checkpoints it itself.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = Tables(spark, folder)

    def __getattr__(self, name: str) -> DataFrame:
        return getattr(self.tables, name)

    @cached_property
    def clean(self) -> DataFrame:
        """The clean catalog (rules in ``riffle.operators.catalog``)."""
        return cat.clean_catalog(self.tables.track_catalog)

    @cached_property
    def catalog_ids(self) -> DataFrame:
        return cat.clean_ids(self.tables.track_catalog)

    @cached_property
    def vectors(self) -> DataFrame:
        return track_vectors(self.clean)

    @cached_property
    def catalog_likes(self) -> DataFrame:
        return catalog_likes(self.tables.track_likes, self.clean)
