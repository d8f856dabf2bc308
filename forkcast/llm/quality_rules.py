"""Quality rules: text that looks unlike its language is turned away.

Every document gives two histograms: its character classes and its share of
common words. Which words are common is counted on the documents of each
language, so any language can be judged. A language's reference is the mean histogram of its
documents, taken twice more over those no further from it than the average,
so that tables and symbol noise do not bend it. A document is compared with
the nearest reference by the Jensen-Shannon distance (in bits, 0 to 1). Two
length guards apply: below ``MIN_WORDS`` words a text fails outright, and
the word histogram, which needs more text to settle, counts only from
``MIN_WORDS_FOR_COMMON`` words on.

Nulls and oddities: a null text is an empty one and fails; a null or rare
``lang`` only means that the document builds no reference of its own. In an
empty table, or where no language has ``MIN_REFERENCE_DOCS`` documents, the
base rules alone decide. Repeated rows are judged each for itself.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.rows import Compute, beside_texts, map_texts, texts_of, written
from forkcast.llm.text_stats import CHAR_CLASSES, text_stats
from forkcast.operators.joins import join_checked

#: Digits and characters beyond ASCII count with the lower-case letters: a number or a
#: foreign passage in a short text is no fault.
_WORD_CLASSES = [CHAR_CLASSES.index(c) for c in ("lower", "digit", "non_ascii")]
_OTHER_CLASSES = [i for i in range(len(CHAR_CLASSES)) if i not in _WORD_CLASSES]

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_CLASS_DISTANCE = 0.1225
MAX_WORD_DISTANCE = 0.3606
MIN_WORDS_FOR_COMMON = 200
MIN_REFERENCE_DOCS = 10

#: How many words the word histograms count at most; all others count together.
COMMON_WORDS = 100
#: Word shares that a task adds up before it passes them on.
SHARES_AT_ONCE = 500_000

Reference = tuple[np.ndarray, np.ndarray]

PROFILE_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "classes array<int>, common array<int>"
)


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> list[bytes]:
    """The lower-cased words that fill most of a usual document of any language, at most ``most`` of them.

    A document counts the same whatever its length, from ``MIN_WORDS`` words
    on. Languages with fewer than ``MIN_REFERENCE_DOCS`` documents name none.
    """

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def summed() -> pa.RecordBatch:
            langs, words = zip(*total)
            return pa.RecordBatch.from_pydict({"lang": langs, "word": words, "millionths": list(total.values())})

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                words = text.encode("utf-8", "surrogatepass").lower().split()
                if len(words) >= MIN_WORDS:
                    for word, n in Counter(words).items():
                        total[lang, word] += 1_000_000 * n // len(words)
                if len(total) >= SHARES_AT_ONCE:
                    yield summed()
                    total.clear()
        if total:
            yield summed()

    texts = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    parts = texts.mapInArrow(shares, "lang string, word binary, millionths long")
    filled = parts.groupBy("lang", "word").agg(F.sum("millionths").alias("n"))
    sizes = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") >= MIN_REFERENCE_DOCS)
    first = join_checked(filled, sizes, "lang").orderBy(F.desc(F.col("n") / F.col("docs")), "lang", "word").limit(most)
    return sorted({bytes(row.word) for row in first.select("word").collect()})


def _profiler(common: list[bytes]) -> Compute:
    """Computes ``PROFILE_FIELDS`` of texts, with the histogram of the given words."""

    def profile(texts: Iterator[str | None]) -> Iterator[tuple]:
        for text in texts:
            s = text_stats(text)
            classes = [s.classes[_WORD_CLASSES].sum(), *s.classes[_OTHER_CLASSES]]
            found = [s.words.get(word, 0) for word in common]
            histograms = [int(n) for n in classes], [*found, s.n_words - sum(found)]
            yield s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words, *histograms

    return profile


def profiles(docs: DataFrame, keep: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """Counts and histograms of every document's whole text."""
    return map_texts(docs, _profiler(common_words(docs)), PROFILE_FIELDS, keep)


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def divergence(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits of each row's shares from the reference's."""
    middle = (rows + reference) / 2

    def part(shares: np.ndarray) -> np.ndarray:
        ratio = np.divide(shares, middle, out=np.ones_like(middle), where=(shares > 0) & (middle > 0))
        return (shares * np.log2(ratio)).sum(axis=1)

    return np.maximum(0, (part(rows) + part(np.broadcast_to(reference, rows.shape))) / 2)


def _nearest(classes: np.ndarray, common: np.ndarray, references: dict[str, Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Both Jensen-Shannon distances of each row from the reference that is nearest over the two together."""
    by_class = np.array([divergence(_shares(classes), ref[0]) for ref in references.values()])
    by_word = np.array([divergence(_shares(common), ref[1]) for ref in references.values()])
    best = (by_class + by_word).argmin(axis=0)
    at = np.arange(len(classes))
    return np.sqrt(by_class[best, at]), np.sqrt(by_word[best, at])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(float)


def fit_references(profile: DataFrame) -> dict[str, Reference]:
    """Each language's mean histograms over all documents of at least ``MIN_WORDS`` words.

    Batches send sums, so what reaches the driver is one histogram for each
    language.
    """
    usable = profile.where(F.col("lang").isNotNull() & (F.col("n_words") >= MIN_WORDS)).select("lang", "classes", "common")
    split = 1 + len(_OTHER_CLASSES)
    references: dict[str, Reference] = {}
    reach: dict[str, float] = {}
    for _ in range(3):
        known, within = dict(references), dict(reach)

        def sums(batches: Iterator[pa.RecordBatch], known=known, within=within) -> Iterator[pa.RecordBatch]:
            total: dict[str, np.ndarray] = defaultdict(lambda: 0)
            for batch in batches:
                if not batch.num_rows:
                    continue
                langs = np.array(batch.column(0).to_pylist(), dtype=object)
                both = [_shares(_matrix(batch.column(i), batch.num_rows)) for i in (1, 2)]
                for lang in set(langs):
                    own = langs == lang
                    classes, common = both[0][own], both[1][own]
                    away = np.zeros(len(classes))
                    if lang in known:
                        away = divergence(classes, known[lang][0]) + divergence(common, known[lang][1])
                    near = away <= within.get(lang, np.inf)
                    sums = np.concatenate([classes[near].sum(axis=0), common[near].sum(axis=0)])
                    total[lang] = total[lang] + np.concatenate([[near.sum(), away.sum(), len(away)], sums])
            if total:
                yield pa.RecordBatch.from_pydict({"lang": list(total), "sums": [v.tolist() for v in total.values()]})

        parts = usable.mapInArrow(sums, "lang string, sums array<double>")
        found = (
            parts.select("lang", F.posexplode("sums").alias("place", "value"))
            .groupBy("lang", "place")
            .agg(F.sum("value").alias("value"))
            .collect()
        )
        table: dict[str, dict[int, float]] = defaultdict(dict)
        for row in found:
            table[row.lang][row.place] = row.value
        for lang, values in sorted(table.items()):
            row = np.array([values[i] for i in range(len(values))])
            if row[2] < MIN_REFERENCE_DOCS or not row[0]:
                continue
            mean = row[3:] / row[0]
            if lang in known:
                # the distances just summed are from the previous reference, and so is their average
                reach[lang] = row[1] / row[2]
            references[lang] = (mean[:split], mean[split:])
    return references


def _verdicts(
    n_words: np.ndarray, repeated: np.ndarray, classes: np.ndarray, common: np.ndarray, references: dict[str, Reference]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``base_failed``, ``kept`` and the two distances of each row."""
    failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED_SHARE * n_words)
    by_class = by_word = np.zeros(len(n_words))
    if references:
        by_class, by_word = _nearest(classes, common, references)
    odd = (by_class > MAX_CLASS_DISTANCE) | ((by_word > MAX_WORD_DISTANCE) & (n_words >= MIN_WORDS_FOR_COMMON))
    return failed, ~failed & ~odd, by_class, by_word


def judge(profile: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """The counts of every document with ``base_failed``, ``kept`` and its two distances."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = profile.select("doc_id", *counts, "classes", "common")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, repeated = (batch.column(i).to_numpy() for i in (1, 5))
                found = _verdicts(n, repeated, _matrix(batch.column(6), len(n)), _matrix(batch.column(7), len(n)), references)
                names = ["doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance"]
                yield pa.RecordBatch.from_arrays([*batch.columns[:6], *map(pa.array, found)], names)

    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
    return rows.mapInArrow(run, schema + ", base_failed boolean, kept boolean, class_distance double, word_distance double")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every document, against references fitted on all of ``docs``."""
    profile = written(profiles(docs), "text-profiles")
    return judge(profile, fit_references(profile))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the quality rules keep, with all their columns.

    Once the common words are known, every text's counts are written beside
    it, and judged in batches once the references are known too.
    """
    fields = re.sub(r"(\w+) (?=long|array)", r"_profile_\1 ", PROFILE_FIELDS)
    counted = written(beside_texts(docs, _profiler(common_words(docs)), fields), "profiled-documents")
    names, own = docs.columns, len(docs.columns)
    profile = counted.select("lang", *[F.col(c).alias(c.removeprefix("_profile_")) for c in counted.columns[own:]])
    references = fit_references(profile)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                n, _, _, _, repeated, classes, common = batch.columns[own:]
                histograms = _matrix(classes, len(n)), _matrix(common, len(n))
                kept = _verdicts(n.to_numpy(), repeated.to_numpy(), *histograms, references)[1]
                yield batch.select(names).filter(pa.array(kept))

    return counted.mapInArrow(run, docs.schema)
