"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public
vocabulary. A word's probability in a language is the sum over all ways to
cut it into pieces, which a forward pass computes without listing them. The
probabilities are fitted by expectation-maximisation on a bounded sample of
labelled texts, as expected piece counts from a forward and a backward pass.

Words are runs of letters, lower-cased. A text that is null or has no letter
is ``und`` with score 0, and so is every text when nothing is labelled.
Labels that are null teach nothing. Ties go to the language that sorts
first.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.pretokens import grouped
from forkcast.llm.rows import bounded_sample, filter_texts, made_once, map_texts, sent_once, written

UNDETERMINED = "und"
#: Labelled texts of each language that the probabilities are fitted on, at most about this many.
SAMPLE_TEXTS = 500
FITTING_PASSES = 3
#: Tasks that share the sample's words in each pass.
FITTING_TASKS = 32
#: Probability of a character that no piece covers.
UNKNOWN_CHAR = 1e-7
#: Added to each expected count, so that no piece is impossible in a language.
PRIOR_COUNT = 0.01
#: Below this posterior a text's language is in doubt.
MIN_SCORE = 0.4

_CACHED_WORDS = 200_000
_LETTERS = re.compile(r"[^\W\d_]+")
_START = "▁"
_RESCALE_BELOW, _SCALE = 1e-200, 1e200


def read_pieces(model_path: str) -> list[str]:
    """The vocabulary's pieces that lower-case words can use."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    usual = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = (model.id_to_piece(i) for i in usual)
    return sorted({p for p in pieces if p == p.lower() and p.lstrip(_START).isalpha() and _START not in p[1:]})


def words_of(text: str | None) -> list[str]:
    """The runs of letters of a text, lower-cased."""
    found = _LETTERS.findall((text or "").lower())
    # digits such as superscripts count as word characters, not as letters
    return found if (text or "").isascii() else [word for word in found if any(map(str.isalpha, word))]


class PieceModel:
    """Piece probabilities of several languages, and forward passes over words."""

    def __init__(self, languages: list[str], table: dict[str, tuple[float, ...]]) -> None:
        self.languages = languages
        self.table = table
        self.longest = max(map(len, table), default=1)
        # row 0 is for strings that are no piece, row 1 for characters that no piece covers
        self._rows = {piece: row for row, piece in enumerate(table, 2)}
        fixed = [(0.0,) * len(languages), (UNKNOWN_CHAR,) * len(languages)]
        self._probabilities = np.array([*fixed, *table.values()])
        self._places: dict[str, int] = {}
        self._logs = np.zeros((_CACHED_WORDS if languages else 0, len(languages)))

    def forward(self, words: list[str]) -> np.ndarray:
        """The log probability of words of one length in each language, over all their segmentations.

        All words advance together, one character at a time. Only the sums
        that a piece can still reach back to are held.
        """
        marked = [_START + word for word in words]
        row_of, scaled = self._rows.get, np.zeros((len(words), 1))
        sums = deque([np.ones((len(words), len(self.languages)))], maxlen=self.longest)
        for end in range(1, len(marked[0]) + 1):
            here = np.zeros_like(sums[0])
            for size, before in enumerate(reversed(sums), 1):
                other = int(size == 1)
                rows = [row_of(word[end - size : end], other) for word in marked]
                if any(rows):
                    here += before * self._probabilities[rows]
            sums.append(here)
            low = here.max(axis=1) < _RESCALE_BELOW
            if low.any():
                scaled[low] += 1
                for held in sums:
                    held[low] *= _SCALE
        return np.log(np.maximum(sums[-1], 5e-324)) - scaled * math.log(_SCALE)

    def _logs_of(self, words: list[str]) -> np.ndarray:
        """The log probabilities of at most ``_CACHED_WORDS`` words, remembered for their repeats."""
        new = set(words).difference(self._places)
        if len(self._places) + len(new) > _CACHED_WORDS:
            self._places.clear()
            new = set(words)
        for _, alike in groupby(sorted(new, key=len), key=len):
            group = list(alike)
            start = len(self._places)
            self._logs[start : start + len(group)] = self.forward(group)
            self._places.update(zip(group, range(start, start + len(group)), strict=True))
        return self._logs[list(map(self._places.__getitem__, words))]

    def classify(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its posterior probability."""
        for group in grouped(texts):
            found = [words_of(text) if self.languages else [] for text in group]
            words = list(chain.from_iterable(found))
            owner = np.repeat(np.arange(len(group)), list(map(len, found)))
            totals = np.zeros((len(group), len(self.languages)))
            for i in range(0, len(words), _CACHED_WORDS // 4):
                part = slice(i, i + _CACHED_WORDS // 4)
                for which, logs in enumerate(self._logs_of(words[part]).T):
                    totals[:, which] += np.bincount(owner[part], logs, len(group))
            for own, total in zip(found, totals, strict=True):
                if own:
                    share = np.exp(total - total.max())
                    yield self.languages[int(total.argmax())], float(share.max() / share.sum())
                else:
                    yield UNDETERMINED, 0.0


def expected_pieces(word: str, probability: dict[str, float], longest: int) -> Iterator[tuple[str, float]]:
    """How often each piece occurs in a word on average, over its segmentations by their probability.

    A piece's share of all ways to reach its end is taken at once, so sums
    that get small can be scaled up and words of any length count.
    """
    marked = _START + word
    n = len(marked)
    ahead, reached = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    arcs = []
    for end in range(1, n + 1):
        here = []
        for start in range(max(0, end - longest), end):
            piece = marked[start:end]
            p = probability.get(piece) or (UNKNOWN_CHAR if end - start == 1 else 0.0)
            if p:
                here.append((start, piece, ahead[start] * p))
                ahead[end] += ahead[start] * p
        arcs.append([(start, piece, ways / ahead[end]) for start, piece, ways in here])
        if ahead[end] < _RESCALE_BELOW:
            for held in range(max(0, end + 1 - longest), end + 1):
                ahead[held] *= _SCALE
    for end in range(n, 0, -1):
        for start, piece, share in arcs[end - 1]:
            expected = reached[end] * share
            reached[start] += expected
            if piece in probability:
                yield piece, expected


def fit(labelled: DataFrame, pieces: list[str], sample_texts: int = SAMPLE_TEXTS) -> PieceModel:
    """Piece probabilities for each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The driver gets no texts: it gets sums for each piece and language.
    """
    sample = bounded_sample(labelled.where("lang is not null and text is not null"), "lang", sample_texts, F.col("doc_id"))
    counts = written(_word_counts(sample).repartition(FITTING_TASKS), "language-words")
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    spark = labelled.sparkSession
    even = 1 / max(1, len(pieces))
    fitted = {lang: {piece: even for piece in pieces} for lang in languages}
    for _ in range(FITTING_PASSES if languages else 0):
        sent = spark.sparkContext.broadcast(fitted)
        found = counts.mapInArrow(_expected(sent), "lang string, piece string, n double")
        expected: dict[str, dict[str, float]] = defaultdict(dict)
        for row in found.groupBy("lang", "piece").agg(F.sum("n").alias("n")).toLocalIterator():
            expected[row.lang][row.piece] = row.n
        for lang in languages:
            total = sum(expected[lang].values()) + PRIOR_COUNT * len(pieces)
            fitted[lang] = {piece: (expected[lang].get(piece, 0.0) + PRIOR_COUNT) / total for piece in pieces}
        sent.unpersist()
    return PieceModel(languages, {piece: tuple(fitted[lang][piece] for lang in languages) for piece in pieces if languages})


def _word_counts(sample: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                counts[lang.as_py()].update(words_of(text.as_py()))
            rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["lang", "word", "n"])

    parts = sample.select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    return parts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _expected(sent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = sent.value
        longest = max((len(piece) for pieces in fitted.values() for piece in pieces), default=1)
        total: Counter = Counter()
        for batch in batches:
            for lang, word, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for piece, expected in expected_pieces(word, fitted[lang], longest):
                    total[lang, piece] += n * expected
        if total:
            langs, pieces = zip(*total, strict=True)
            yield pa.RecordBatch.from_pydict({"lang": langs, "piece": pieces, "n": list(total.values())})

    return run


def _built(parts: tuple[list[str], dict[str, tuple[float, ...]]]) -> PieceModel:
    return PieceModel(*parts)


def identify(docs: DataFrame, model: PieceModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` of every document's whole text."""
    sent = sent_once(docs.sparkSession, (model.languages, model.table))
    return map_texts(docs, lambda texts: made_once(sent, _built).classify(texts), "lang_pred string, score double", keep)


def keep_identified(docs: DataFrame, model: PieceModel, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is determined with at least ``min_score``, with all their columns."""
    sent = sent_once(docs.sparkSession, (model.languages, model.table))

    def keep_text(texts: Iterator[str | None]) -> Iterator[bool]:
        return (lang != UNDETERMINED and score >= min_score for lang, score in made_once(sent, _built).classify(texts))

    return filter_texts(docs, keep_text)


def fit_on(docs: DataFrame, learn_from: Column, model_path: str, sample_texts: int = SAMPLE_TEXTS) -> PieceModel:
    """A model fitted on the rows of ``docs`` that ``learn_from`` allows, over the vocabulary at ``model_path``."""
    return fit(docs.where(learn_from).select("doc_id", "text", "lang"), read_pieces(model_path), sample_texts)
