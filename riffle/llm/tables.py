"""Reading the corpus tables and storing intermediate ones on shared storage."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.sources.storage import new_run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor never forces the text to be processed again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame, others: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` with the key ``doc`` (never null, in order of ``doc_id``) and ``checksum``.

    The checksum tells rows apart that share an id but not their text. Rows that
    share both count as one document. ``others`` adds all other columns as one
    struct of that name.
    """
    rest = [docs[c] for c in docs.columns if c not in ("doc_id", "text")] if others else []
    rest = [F.struct(*rest).alias("others")] if rest else []
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"), *rest)
    checksum = F.shiftright(F.crc32(F.coalesce("text", F.lit("")).cast("binary")), 1)
    return docs.withColumns({"doc": F.coalesce("doc_id", F.lit(-(2**63))), "checksum": checksum})
