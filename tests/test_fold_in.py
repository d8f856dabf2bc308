"""Factors folded in from ratings, and lists served from a saved model."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.operators import fold_in, model, onboarding
from forkcast.plans import recommend
from forkcast.sources import tables


def best_by_enumeration(v: np.ndarray, ratings: np.ndarray, penalty: float) -> np.ndarray:
    """The exact non-negative minimum: the best of the plain minima over all sets of free factors."""
    rank, found = v.shape[1], (np.inf, None)
    for free in (list(c) for size in range(rank + 1) for c in combinations(range(rank), size)):
        u = np.zeros(rank)
        if free:
            gram = v[:, free].T @ v[:, free] + penalty * len(v) * np.eye(len(free))
            u[free] = np.linalg.solve(gram, v[:, free].T @ ratings)
        cost = ((ratings - v @ u) ** 2).sum() + penalty * len(v) * (u**2).sum()
        if (u >= 0).all() and cost < found[0]:
            found = (cost, u)
    return found[1]


@pytest.fixture(scope="module")
def factors(spark):
    draw = np.random.default_rng(1)
    rows = [(i, [float(x) for x in np.maximum(0, draw.normal(0.6, 0.8, 5))]) for i in range(1, 301)]
    return spark.createDataFrame(rows, "recipe_id int, features array<float>")


def test_folded_in_factors_equal_enumeration(spark, factors):
    draw = np.random.default_rng(2)
    v = {r.recipe_id: np.array(r.features) for r in factors.collect()}
    rated = [(u, int(draw.integers(1, 301)), float(draw.integers(1, 6))) for u in range(40) for _ in range(1 + u % 9)]
    odd = [(1, 9999, 5.0), (1, 5, None), (1, 5, float("nan")), (1, 5, float("inf")), (None, 5, 4.0), (99, 9999, 4.0)]
    ratings = spark.createDataFrame(rated + odd, "user_id int, recipe_id int, rating float")
    solved = fold_in.solve_factors(fold_in.rating_sums(ratings, factors, 5, "user_id"), 5, "user_id").collect()
    assert {r.user_id for r in solved} == set(range(40))
    for r in solved:
        own = [(v[recipe], rating) for user, recipe, rating in rated if user == r.user_id]
        want = best_by_enumeration(np.array([x for x, _ in own]), np.array([y for _, y in own]), 0.15)
        assert np.allclose(r.features, want, atol=1e-5)


def test_best_recipes_equal_brute_force_across_blocks(monkeypatch, spark, factors):
    monkeypatch.setattr(fold_in, "BLOCK_USERS", 7)
    monkeypatch.setattr(fold_in, "BLOCK_RECIPES", 64)
    users = factors.filter("recipe_id <= 20").withColumnRenamed("recipe_id", "user_id")
    items = factors.union(factors.filter("recipe_id <= 50").selectExpr("recipe_id + 300", "features"))  # ties
    v = {r.recipe_id: np.array(r.features, dtype=np.float64) for r in items.collect()}
    got = {}
    for r in fold_in.best_recipes(users, items, 10, "user_id").orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.recipe_id)
    want = {u: sorted(v, key=lambda i: (-np.float32(v[u] @ v[i]), i))[:10] for u in range(1, 21)}
    assert got == want


def test_lists_from_a_saved_model_follow_its_factors_alone(spark, sf0001, scratch):
    requests, starter = tables.user_requests(spark, sf0001), tables.starter_recipes(spark, sf0001)
    catalog, log = tables.recipe_catalog(spark, sf0001), tables.rating_log(spark, sf0001)
    fitted, _ = recommend.fit_batch_model(log, recommend.ServingSettings())
    fold_in.save_recipe_factors(fitted, f"{scratch}/factors")
    saved = fold_in.load_recipe_factors(spark, f"{scratch}/factors")
    lists = recommend.recommend_with_factors(saved, requests, starter, catalog).collect()
    v = {r.recipe_id: np.array(r.features, dtype=np.float64) for r in saved.collect()}
    seeds = {}
    for r in onboarding.seed_ratings(requests, starter).filter("rating IS NOT NULL AND NOT isnan(rating)").collect():
        if r.recipe_id in v:
            seeds.setdefault(r.request_id, []).append((v[r.recipe_id], r.rating))
    own = {i: best_by_enumeration(*(np.array(side) for side in zip(*rows)), 0.15) for i, rows in seeds.items()}
    assert lists and {r.request_id for r in lists} <= set(own)
    assert all(r.rating == pytest.approx(own[r.request_id] @ v[r.recipe_id], rel=1e-3) for r in lists)
    one = lists[0].request_id
    alone = recommend.recommend_with_factors(saved, requests.filter(F.col("request_id") == one), starter, catalog).collect()
    assert sorted(alone, key=lambda r: r.rank) == sorted((r for r in lists if r.request_id == one), key=lambda r: r.rank)


def test_a_model_without_factors_serves_nobody(spark, sf0001, scratch):
    fold_in.save_recipe_factors(model.EmptyModel(spark, 5), f"{scratch}/none")
    saved = fold_in.load_recipe_factors(spark, f"{scratch}/none")
    args = (tables.user_requests(spark, sf0001), tables.starter_recipes(spark, sf0001), tables.recipe_catalog(spark, sf0001))
    assert recommend.recommend_with_factors(saved, *args).count() == 0
