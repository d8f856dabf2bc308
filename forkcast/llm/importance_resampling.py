"""Drawing the documents that read most like a target text, by importance resampling.

A text's features are its runs of one and two consecutive words, counted in
hash buckets. A bucket's gain is the log ratio of its share in the target's
features to its share in the corpus's, both smoothed by one for each bucket.
A document weighs the mean gain of its features. To the weight comes noise
that depends on the id alone, and the highest sums are drawn: that samples
without replacement in proportion to the exponentials of the weights (the
Gumbel top-k rule), and any run draws the same documents.

Words come with their places from a tokenizers pre-tokeniser that has no
vocabulary. Every text is read once; its buckets are written, and both the
counts and the weights are taken from them. What goes through Spark's driver are
the counts of the buckets, whose number is fixed.

A null text has no words. A text without features weighs 0. A null
``doc_id`` draws its noise as an empty one. Equal scores rank by ``doc_id``,
so rows that repeat an id take neighbouring ranks. With an empty target,
words that are rare in the corpus gain most. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from forkcast.llm.rows import map_texts, ranked, written

BUCKETS = 10_000
RUN_WORDS = 2
LEAST_WORDS = 20
PERCENT = 25
SEED = 7

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATOR = re.compile(SEPARATORS.encode())
_LOWER = bytes(range(256)).lower()
#: Bytes that are split at once, so that a very long text needs no memory in proportion.
SPLIT_AT_ONCE = 1 << 20


def word_spans(raw: bytes, split: pre_tokenizers.Split) -> Iterator[tuple[int, int]]:
    """Where each word of a lower-cased UTF-8 text starts and ends, in bytes."""
    start = 0
    while start < len(raw):
        cut = _SEPARATOR.search(raw, start + SPLIT_AT_ONCE)
        end = cut.end() if cut else len(raw)
        # one character for each byte, so that the places count bytes
        for _, (a, b) in split.pre_tokenize_str(raw[start:end].decode("latin-1")):
            yield start + a, start + b
        start = end


def feature_buckets(text: str | None, split: pre_tokenizers.Split, buckets: int, run_words: int) -> tuple[int, np.ndarray]:
    """How many words a text has, and the bucket of each of its features.

    The checksum of a run goes on from that of the run without its last word.
    """
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)
    spans = list(word_spans(raw, split))
    runs = [crc32(raw[a:b]) for a, b in spans]
    found = list(runs)
    for more in range(1, run_words):
        runs = [crc32(raw[a:b], crc32(b" ", run)) for run, (a, b) in zip(runs, spans[more:])]
        found += runs
    return len(spans), np.array(found, dtype=np.uint32) % np.uint32(buckets)


def hashed_features(docs: DataFrame, buckets: int = BUCKETS, run_words: int = RUN_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns, ``n_words`` and ``features``: the buckets of each text's features, as packed integers."""
    width = np.min_scalar_type(buckets - 1)

    def compute(texts: Iterator[str | None]) -> Iterator[tuple]:
        split = pre_tokenizers.Split(Regex(SEPARATORS), "removed")
        for text in texts:
            words, found = feature_buckets(text, split, buckets, run_words)
            yield words, found.astype(width).tobytes()

    return map_texts(docs, compute, "n_words long, features binary", keep)


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts each bucket holds."""
    width = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), dtype=width), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    counted = hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    result = np.zeros(buckets, dtype=np.int64)
    for bucket, n in counted.collect():
        result[bucket] = n
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    buckets, corpus_total, target_total = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (
        ((int(t) + 1) * (corpus_total + buckets)) / ((int(s) + 1) * (target_total + buckets))
        for s, t in zip(corpus, target, strict=True)
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def weigh(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of a text's features."""
    width = np.min_scalar_type(len(gains) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, weights = [], []
            for value in batch.column(2):
                found = np.frombuffer(value.as_buffer(), dtype=width)
                sizes.append(len(found))
                weights.append(int(gains[found].sum()) // len(found) if len(found) else 0)
            made = [pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *made], ["doc_id", "n_words", "n_features", "weight"])

    kind = hashed.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_words long, n_features long, weight long"
    return hashed.select("doc_id", "n_words", "features").mapInArrow(run, fields)


def noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a checksum of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")


def rank_documents(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    buckets: int = BUCKETS,
    run_words: int = RUN_WORDS,
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    Drawn are ``percent`` of the documents with at least ``least_words``
    words; ``rank`` counts them from 1, highest score first, and is null for
    the others. ``target`` is any table with a ``text``. Ranks are counted
    within each score, after the number of documents above it, so no task
    orders the corpus.
    """
    hashed = written(hashed_features(docs, buckets, run_words, ("doc_id",)), "hashed-features")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_features(target, buckets, run_words), buckets))
    weighed = weigh(hashed, gains).withColumn("score", F.col("weight") + noise("doc_id", seed))
    scored = written(weighed.withColumn("_long", F.col("n_words") >= least_words), "importance-scores")
    drawn = scored.where("_long").count() * percent // 100
    places = ranked(scored, "_long", ["doc_id", "n_features"], -F.col("score"))
    rank = F.when(F.col("_long") & (F.col("rank") < drawn), F.col("rank") + 1)
    return places.withColumn("rank", rank).drop("_long")


def draw_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The drawn documents with all their columns; rows that repeat an id stay if one of them is drawn."""
    drawn = rank_documents(docs, target, **settings).where("rank IS NOT NULL").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, docs.doc_id.eqNullSafe(F.col("_drawn")), "left_semi")
