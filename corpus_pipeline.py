"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept. Stages are written as
Parquet under ``spark.checkpoint.dir`` and read again, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm import queries
from riffle.llm.line_dedup import drop_repeated_lines
from riffle.llm.packing import pack, token_pieces
from riffle.llm.quality_classifier import good_documents
from riffle.llm.simhash import one_of_each_group
from riffle.llm.substring_dedup import drop_repeated_passages
from riffle.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, queries.grades(spark, folder))


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete repeated runs of lines."""
    return _with_text(docs, drop_repeated_lines(docs, others=True))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs, shingle=4, max_bits=4)


def drop_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 20 words or more that occur earlier."""
    return _with_text(docs, drop_repeated_passages(docs, window=20, others=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left into training sequences."""
    pieces = token_pieces(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.SEQUENCE_TOKENS)
    return pack(pieces, queries.SEQUENCE_TOKENS)


def _with_text(docs: DataFrame, result: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the text of ``result``, and ``n_chars`` counted again."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return result.select([own.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", keep_one_of_similar),
    ("substring dedup", drop_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
