"""From raw documents to packed training sequences.

``run`` applies the stages in order to the ``documents`` table. Each one
works on all that the one before it kept, and its result is written before
the next begins, so a lost executor never costs an earlier stage. All but
the last return documents with their columns unchanged.

- language: documents whose language can't be told go;
- quality: documents unlike any language's usual text go;
- near_duplicates: one document of each group stays;
- secrets: credentials in the text are masked;
- packing: the pieces of all documents get their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.llm import language_id, packing, quality_rules, secrets, simhash
from forkcast.llm.jobs import vocabulary
from forkcast.llm.rows import read_documents, training_rows, work_tables, written


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is told with some certainty."""
    model = language_id.fit_on(docs, training_rows(), vocabulary("piece_bpe_32k.model"))
    return language_id.keep_identified(docs, model)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    return quality_rules.keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials, with another mark for widely copied examples."""
    return secrets.mask_secrets(docs, F.col("source"), F.substring_index("source", "/", 1))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", language),
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of a folder's documents.

    A stage's input and work tables are removed once its result is written.
    """
    result, before = read_documents(spark, folder), []
    for name, stage in STAGES:
        with work_tables() as made:
            made += before
            result = written(stage(spark, result, folder), f"corpus-{name}")
            before = [made.pop()]
    return result
