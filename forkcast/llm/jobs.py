"""The corpus operators applied to a folder of tables.

Every function takes ``(spark, folder)`` and returns one row for each
document (for packing: each piece; for the search: each query and rank; for
the archives: each page).
Vocabularies are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import byte_bpe, fill_in_middle, importance_resampling, language_id, neighbours, packing, personal_data
from forkcast.llm import quality_classifier, quality_rules, secrets, sharding, simhash, web_archive
from forkcast.llm.rows import held_out, read_documents, training_rows


def vocabulary(name: str) -> str:
    """The path of a file of public vocabularies."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one, by rules learned from ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = read_documents(spark, folder)
    return quality_classifier.score_quality(docs, labels, training_rows(), {"held_out": held_out()})


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labelled ones."""
    docs = read_documents(spark, folder)
    model = language_id.fit_on(docs, training_rows(), vocabulary("piece_bpe_32k.model"))
    return language_id.identify(docs.withColumn("held_out", held_out()), model, ("doc_id", "held_out"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A place for each document in 24 shards whose row counts differ by one at most, copies together."""
    placed = sharding.shard_documents(read_documents(spark, folder))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.find_personal_data(read_documents(spark, folder))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read_documents(spark, folder), vocabulary("byte_bpe_50k.tiktoken"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_documents(spark, folder))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials; a source is a repository, its first part the owner."""
    return secrets.scan_secrets(read_documents(spark, folder), F.col("source"), F.substring_index("source", "/", 1))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which quarter of the documents to draw so that the corpus reads more like ``benchmark``."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    ranks = importance_resampling.rank_documents(read_documents(spark, folder), target)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document with its middle moved to the end, and of the text restored from that."""
    moved = fill_in_middle.fill_in_middle(read_documents(spark, folder))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored_text("output", "form"), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the web archives made of ``pages`` say about each page, once read back."""
    packages = web_archive.write_archives(spark.read.parquet(f"{folder}/pages.parquet"))
    return web_archive.read_archives(packages, payloads=False).select(
        F.col("id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"),
    )
