"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, every path from a root to a
node becomes one conjunctive rule ("few symbols and long lines"), and a
lasso logistic regression keeps the few rules that matter. The result is a
Spark column expression: scoring runs no model and no Python beyond the
counting of the texts, and the kept rules can be read.

Statistics, the only inputs of a score, come from the whole text. A null
text counts as an empty one and is scored like it. Labels that are null or
have no document teach nothing; a document labelled twice teaches twice.
With labels of one class only every document is taken for that class; with
none, every score is 0.5. Repeated rows get equal scores.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.rows import bounded_sample, map_texts, written
from forkcast.llm.text_stats import CHAR_CLASSES, text_stats

STATISTICS = (
    "words",
    "word_length",
    "line_words",
    "upper_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "non_ascii_share",
    "distinct_share",
    "top_word_share",
    "repeated_line_share",
    "repeated_window_share",
)
#: Labelled documents that the rules are fitted on, at most about this many.
SAMPLE_LABELS = 10_000
TREES, DEPTH = 12, 3
LASSO = 0.001
#: Documents scoring at least this are taken as good.
THRESHOLD = 0.3


class Test(NamedTuple):
    """One comparison: the statistic is at most (or above) the bound."""

    statistic: str
    at_most: bool
    bound: float


Rule = tuple[Test, ...]


class RuleEnsemble(NamedTuple):
    """Weighted rules and their intercept."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """The probability of label 1, as an expression over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(condition(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``STATISTICS`` of every document's whole text."""

    def compute(texts: Iterator[str | None]) -> Iterator[tuple]:
        for text in texts:
            s = text_stats(text)
            words, chars = max(1, s.n_words), max(1, int(s.classes.sum()))
            share = {name: n / chars for name, n in zip(CHAR_CLASSES, s.classes.tolist(), strict=True)}
            yield (
                float(s.n_words),
                s.word_chars / words,
                s.n_words / max(1, s.n_lines),
                *(share[name] for name in ("upper", "digit", "punctuation", "symbol", "non_ascii")),
                len(s.words) / words,
                max(s.words.values(), default=0) / words,
                s.n_dup_lines / max(1, s.n_lines),
                s.n_repeat_words / words,
            )

    return map_texts(docs, compute, ", ".join(f"{name} double" for name in STATISTICS), keep)


def condition(rule: Rule) -> Column:
    """The rule as a boolean expression over the statistics."""
    holds = F.lit(True)
    for name, at_most, bound in rule:
        holds = holds & ((F.col(name) <= bound) if at_most else (F.col(name) > bound))
    return holds


def tree_rules(description: str) -> set[Rule]:
    """Every path from a root to another node in MLlib's description of its trees."""
    rules: set[Rule] = set()
    path: list[Test] = []
    for line in description.splitlines():
        found = re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line)
        if re.match(r" *Tree \d+", line):
            path = []
        elif found:
            if found[2] == "Else":
                # the branch closes its "If", whose test is the opposite one on the same bound
                opposite = Test(STATISTICS[int(found[3])], found[4] == ">", float(found[5]))
                while path.pop() != opposite:
                    pass
            path.append(Test(STATISTICS[int(found[3])], found[4] == "<=", float(found[5])))
            rules.add(_simplified(path))
    return rules


def _simplified(path: list[Test]) -> Rule:
    """The tests of a path, sorted, with only the tightest bound of each kind."""
    tightest: dict[tuple[str, bool], float] = {}
    for name, at_most, bound in path:
        known = tightest.get((name, at_most), bound)
        tightest[name, at_most] = min(known, bound) if at_most else max(known, bound)
    return tuple(Test(*key, bound) for key, bound in sorted(tightest.items()))


def fit(labelled: DataFrame) -> RuleEnsemble:
    """Rules fitted on rows of statistics with a ``quality`` of 0 or 1."""
    usable = labelled.where("quality in (0, 1)").withColumn("label", F.col("quality").cast("double"))
    sample = written(bounded_sample(usable.withColumn("_all", F.lit(0)), "_all", SAMPLE_LABELS, F.col("doc_id")), "labelled")
    good, n = sample.agg(F.sum("label"), F.count("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble(40.0 if n and good else -40.0 if n else 0.0, {})
    rows = sample.select("label", array_to_vector(F.array(*STATISTICS)).alias("features")).coalesce(4)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=7).fit(rows)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleEnsemble(math.log(good / (n - good)), {})
    held = F.array(*(condition(rule).cast("double") for rule in rules))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60)
    held_rows = sample.select("label", array_to_vector(held).alias("features")).coalesce(4).cache()
    fitted = lasso.fit(held_rows)
    held_rows.unpersist()
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients, strict=True) if w}
    return RuleEnsemble(float(fitted.intercept), weights)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, keep: dict[str, Column]) -> DataFrame:
    """``score`` and ``predicted`` of every document, from rules fitted on the labels that ``learn_from`` allows.

    ``keep`` names further columns to return, computed from ``doc_id``.
    """
    table = written(statistics(docs), "text-statistics")
    known = labels.select(F.col("doc_id").alias("_labelled"), "quality")
    ensemble = fit(table.where(learn_from).join(known, F.col("doc_id") == F.col("_labelled")))
    scored = table.select("doc_id", *(c.alias(name) for name, c in keep.items()), ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
