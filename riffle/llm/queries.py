"""The operators over a folder of ``<table>.parquet`` files, with production settings.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.llm.fingerprints import edited_fingerprints
from riffle.llm.line_dedup import drop_repeated_lines
from riffle.llm.merkle import folded, manifest, proof_digest, row_digest, with_proofs
from riffle.llm.packing import pack, token_pieces
from riffle.llm.quality_classifier import graded
from riffle.llm.quality_rules import quality_by_rules
from riffle.llm.sentence_pieces import piece_round_trip
from riffle.llm.sharding import balanced_shards
from riffle.llm.simhash import near_duplicates
from riffle.llm.spelling_variants import spelling_variants, word_counts
from riffle.llm.substring_dedup import drop_repeated_passages
from riffle.llm.tables import read_table
from riffle.llm.token_counts import token_counts
from riffle.llm.vector_search import build_index, nearest_vectors, usable_vectors

SEQUENCE_TOKENS = 2048
SHARDS = 16
WORD_OCCURRENCES = 5
NEIGHBOURS = 20
ASKING = 20  # every vector whose id is divisible by this is a query
ALTERED = 3  # so is the checksum of the ids of documents that are checked in an altered form


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grades(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings as grades: 0 for toxic, 1 for poor and 2 for good documents."""
    labels = read_table(spark, folder, "labels")
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occur earlier."""
    left = drop_repeated_passages(read_table(spark, folder, "documents"), window=20)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    documents = read_table(spark, folder, "documents")
    return pack(token_pieces(documents, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and how much of each fits into one sequence."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learned from the rated ones."""
    return graded(read_table(spark, folder, "documents"), grades(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, in 16 shards of about equal bytes."""
    shards = balanced_shards(read_table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and the weighed verdict of the quality rules."""
    return quality_by_rules(read_table(spark, folder, "documents"))


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_round_trip(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Additive fingerprints of every document, before and after an edit."""
    return edited_fingerprints(read_table(spark, folder, "documents"))


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))


def word_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every word in the documents, some of which are misspelt on purpose."""
    counts = word_counts(read_table(spark, folder, "documents"), with_slips=True)
    return spelling_variants(counts.where(F.col("n") >= WORD_OCCURRENCES))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings with the largest inner product for every 20th one."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest_vectors(build_index(vectors), vectors.where(F.col("vec_id") % ASKING == 0), NEIGHBOURS)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof against the root of the manifest, and whether it holds.

    About a third of the documents are checked with their text in lower case,
    which the proof has to notice wherever that changes the text.
    """
    docs = read_table(spark, folder, "documents")
    columns = ("doc_id", "source", "lang", "n_chars")
    digest = lambda text: row_digest(*[F.col(c) for c in columns], text)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % ALTERED == 0
    leaves = docs.select("doc_id", "lang", digest(F.col("text")).alias("digest"), F.when(altered, digest(lower)).alias("claim"))
    rows = with_proofs(manifest(leaves, "lang", ["doc_id", "digest", "claim"]))
    found = folded(F.coalesce("claim", "digest"), F.col("path"))
    rows = rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), found.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
