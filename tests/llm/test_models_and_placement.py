"""Held-out accuracy of the trained models; shards and neighbours against plain checks."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.llm import jobs, language_id, neighbours, quality_classifier, sharding
from forkcast.llm.rows import held_out, training_rows


def test_language_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(jobs.read_documents(spark, sf001).select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_language_sums_all_segmentations():
    start = language_id._START
    model = language_id.PieceModel(["xx"], {p: (q,) for p, q in ((start, 0.2), (start + "a", 0.1), ("a", 0.3), ("b", 0.1), ("ab", 0.2))})
    # start a b, start ab, start+a b
    both = [math.log(0.2 * 0.3 * 0.1 + 0.2 * 0.2 + 0.1 * 0.1), math.log(0.2 * 0.1 * 0.3 + 0.0)]
    assert model.forward(["ab", "ba"])[:, 0] == pytest.approx(both)
    one, two = (model.forward(["ab" * n])[0, 0] for n in (2500, 5000))
    assert two / one == pytest.approx(2, rel=0.01)
    assert [*model.classify([None, "", "123 ²", "ab"])] == [("und", 0.0), ("und", 0.0), ("und", 0.0), ("xx", 1.0)]


def test_expected_pieces_cover_words_of_any_length():
    start = language_id._START
    probability = {start: 0.2, start + "a": 0.1, "a": 0.3, "b": 0.1, "ab": 0.2}
    found = [*language_id.expected_pieces("ab", probability, 2)]
    # start a b, start ab, start+a b
    assert sum(n for piece, n in found if piece == "ab") == pytest.approx(0.04 / (0.006 + 0.04 + 0.01))
    for times in (50, 5000):
        found = [*language_id.expected_pieces("ab" * times, probability, 2)]
        assert sum(len(piece) * n for piece, n in found) == pytest.approx(2 * times + 1)


def test_without_labels_every_language_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = language_id.fit_on(docs, training_rows(), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["und"]


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = jobs.document_quality(spark, sf001)
    assert found.count() == jobs.read_documents(spark, sf001).count()
    judged = found.where("held_out").join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.9


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(2, 1)], 1.0), ([(2, 0), (None, None)], 0.0)])
def test_quality_with_labels_of_one_class_or_none(spark, labels, score):
    docs = spark.createDataFrame([(1, None), (2, "a text"), (None, "")], "doc_id long, text string")
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    rows = quality_classifier.score_quality(docs, table, F.lit(True), {"held_out": held_out()}).collect()
    assert [r.score for r in rows] == pytest.approx([score] * 3)


def test_tree_paths_become_rules():
    text = "\n".join([
        "Tree 0 (weight 1.0):", " If (feature 0 <= 5.0)", "  If (feature 1 <= 2.5)", "   Predict: 0.0",
        "  Else (feature 1 > 2.5)", "   Predict: 1.0", " Else (feature 0 > 5.0)", "  Predict: 1.0",
    ])
    test, first, second = quality_classifier.Test, *quality_classifier.STATISTICS[:2]
    low = test(first, True, 5.0)
    assert quality_classifier.tree_rules(text) == {
        (low,), (test(first, False, 5.0),), tuple(sorted((low, test(second, True, 2.5)))), tuple(sorted((low, test(second, False, 2.5)))),
    }


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    texts = [None] * 5 + ["copy"] * 100 + [f"pair {i // 2}" for i in range(60)] + [f"single {i}" for i in range(135)]
    docs = spark.createDataFrame([(i if i else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.shard_documents(docs, shards=6).toPandas()
    slots = rows.groupby("shard").slot.apply(sorted)
    assert sorted(map(len, slots)) == [50] * 6 and all(s == list(range(len(s))) for s in slots)
    of = {None if np.isnan(d) else int(d): s for d, s in zip(rows.doc_id, rows.shard, strict=True)}
    assert sum(of[i] != of[i + 1] for i in range(105, 165, 2)) == 0
    assert len({of[i] for i in range(5, 105)}) <= 4
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_pairs_share_a_shard_while_there_is_room(spark):
    text = F.when(F.col("id") < 4800, F.concat(F.lit("pair "), F.floor(F.col("id") / 2))).otherwise(F.concat(F.lit("single "), "id"))
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), text.alias("text"))
    rows = sharding.shard_documents(docs, shards=6).toPandas()
    shards = rows.sort_values("doc_id").shard.to_numpy()[:4800].reshape(-1, 2)
    assert (shards[:, 0] != shards[:, 1]).sum() == 0
    assert rows.shard.value_counts().tolist() == [1000] * 6


def test_a_text_larger_than_a_shard_takes_as_few_as_hold_it(spark):
    i = F.col("id")
    pair = F.concat(F.lit("pair "), F.floor(i / 2))
    docs = spark.range(6000).select(i.alias("doc_id"), F.when(i < 2000, F.lit("copy")).otherwise(pair).alias("text"))
    rows = sharding.shard_documents(docs, shards=6).toPandas().sort_values("doc_id")
    shards = rows.shard.to_numpy()
    assert len(set(shards[:2000])) == 2
    assert (shards[2000::2] != shards[2001::2]).sum() < 200
    assert rows.shard.value_counts().tolist() == [1000] * 6


def test_groups_of_all_sizes_meet_by_the_same_rounds(spark):
    """Groups of 2 to 300 rows in shards of 500: no size is treated apart, and nearly all meet."""
    sizes = [300, 280, 200, 150, 120, *[40] * 8, *[7] * 40, *[2] * 300]
    texts = [f"group {g}" for g, size in enumerate(sizes) for _ in range(size)]
    texts += [f"single {i}" for i in range(3000 - len(texts))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, shards=6).toPandas().sort_values("doc_id")
    apart = rows.assign(text=texts).groupby("text").shard.nunique() > 1
    assert rows.shard.value_counts().tolist() == [500] * 6 and apart.sum() <= 2


def test_few_vectors_are_searched_exactly_and_odd_ones_left_out(spark):
    random = np.random.default_rng(5)
    vectors = [(i, random.normal(size=4).tolist()) for i in range(40)]
    odd = [(100, None), (101, [0.0] * 4), (102, [1.0, None, 0.0, 0.0]), (103, [float("nan")] * 4), (104, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame([*vectors, (41, vectors[0][1]), *odd], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    kept = {r.vec_id: np.array(r.embedding, dtype=float) for r in table.where("vec_id < 100").collect()}
    for query in (0, 20):
        order = sorted((float(np.sqrt(((v - kept[query]) ** 2).sum())), i) for i, v in kept.items() if i != query)[:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [(v, s) for _, v, s in got] == [(i, d) for d, i in order]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_learned_partitions_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_PART", 200)
    random = np.random.default_rng(6)
    centres = random.normal(size=(30, 16)) * 3
    rows = centres[random.integers(0, 30, 3000)] + random.normal(size=(3000, 16))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 3000, 100):
        distance = ((rows - rows[query]) ** 2).sum(axis=1)
        nearest = set(np.argsort(distance)[1:11].tolist())
        hits += len(nearest & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 300


def test_clustered_vectors_need_few_visits(spark, monkeypatch):
    """20 parts over 100 tight clusters: most parts needn't be looked at."""
    monkeypatch.setattr(neighbours, "ROWS_PER_PART", 200)
    seen, count = [], neighbours._visits
    monkeypatch.setattr(neighbours, "_visits", lambda *args: seen.append((count(*args), args[3])) or seen[-1][0])
    random = np.random.default_rng(8)
    rows = random.normal(size=(100, 16))[random.integers(0, 100, 4000)] * 3 + random.normal(size=(4000, 16)) * 0.3
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for query in range(0, 4000, 100):
        nearest = set(np.argsort(((rows - rows[query]) ** 2).sum(axis=1))[1:11].tolist())
        hits += len(nearest & {r.vec_id for r in found if r.query_id == query})
    visits, parts = seen[0]
    assert parts == 20 and visits <= parts / 5 and hits >= 0.9 * 400
