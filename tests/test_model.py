"""Model invariants on a small planted rating matrix built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkcast.operators import model
from forkcast.sources.schemas import RATING_LOG

FAST = model.AlsParams(max_iter=8, num_user_blocks=2, num_item_blocks=2)


@pytest.fixture(scope="module")
def planted(spark):
    """60 users x 25 recipes with a two-group taste pattern, plus repeats and odd values."""
    rows = []
    for u in range(1, 61):
        for r in range(1, 26):
            if (u * 7 + r * 3) % 4 == 0:
                continue
            rating = 4.5 if (u % 2) == (r % 2) else 1.5
            rows.append((u, 100 + r, rating + ((u + r) % 3) * 0.25))
    rows += [(1, 101, 4.0), (1, 101, 4.0), (2, 102, None), (3, 103, float("nan"))]
    return spark.createDataFrame(rows, RATING_LOG)


@pytest.fixture(scope="module")
def fitted(planted):
    split = model.split_ratings(planted)
    return split, model.train_rating_model(model.training_rows(split), FAST)


def factor_table(m):
    users = {r.id: np.array(r.features) for r in m.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in m.itemFactors.collect()}
    return users, items


def test_factors_are_five_non_negative_values_for_exactly_the_training_ids(fitted):
    split, m = fitted
    factors = model.model_factors(m).collect()
    assert all(len(r.features) == 5 and min(r.features) >= 0 and np.isfinite(r.features).all() for r in factors)
    train = model.training_rows(split)
    users = {r[0] for r in train.select("user_id").distinct().collect()}
    recipes = {r[0] for r in train.select("recipe_id").distinct().collect()}
    assert {r.id for r in factors if r.side == "user"} == users
    assert {r.id for r in factors if r.side == "recipe"} == recipes


def test_top_k_matches_brute_force(fitted):
    _, m = fitted
    users, items = factor_table(m)
    recs = model.top_k_recommendations(m, 5).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == set(users)
    for u, got in by_user.items():
        scores = sorted(((float(users[u] @ v), i) for i, v in items.items()), key=lambda s: (-s[0], s[1]))
        assert [g.rank for g in got] == [1, 2, 3, 4, 5]
        for g, (score, _) in zip(sorted(got, key=lambda g: g.rank), scores[:5]):
            assert g.rating == pytest.approx(score, rel=1e-5)
        kth = scores[4][0]
        assert all(g.rating >= kth - 1e-5 * abs(kth) for g in got)


def test_requests_get_their_own_depth_and_unknown_users_nothing(spark, fitted):
    _, m = fitted
    routed = spark.createDataFrame(
        [(1, 5, "new", 4), (2, 5, "returning", 2), (3, 99999, "returning", 2)],
        "request_id long, user_id int, user_type string, k int",
    )
    got = model.recommend_for_requests(m, routed, 4).groupBy("request_id").count().collect()
    assert {r.request_id: r["count"] for r in got} == {1: 4, 2: 2}


def test_holdout_beats_the_mean_on_learnable_data(fitted):
    split, m = fitted
    preds = model.predict_holdout(m, split)
    assert preds.filter(F.isnan("rating") | F.col("rating").isNull()).count() == 0
    row = model.evaluate_holdout_rmse(preds, model.training_rows(split)).collect()[0]
    assert row.rows_scored == preds.count() > 0
    assert row.rmse < row.baseline_rmse


def test_split_is_a_stable_disjoint_cover(spark, planted):
    a = model.split_ratings(planted).collect()
    b = model.split_ratings(planted.repartition(7)).collect()

    def key(r):
        return (r.user_id, r.recipe_id, str(r.rating), r.in_train)

    assert sorted(map(key, a)) == sorted(map(key, b))
    assert len(a) == planted.count()
    sides = {}
    for r in a:
        sides.setdefault((r.user_id, r.recipe_id), set()).add(r.in_train)
    assert all(len(s) == 1 for s in sides.values())
    assert all(r.in_train for r in model.split_ratings(planted, train_fraction=1.0).collect())


def test_split_share_on_many_rows(spark):
    rows = spark.range(200_000).select(
        (F.col("id") % 5003).cast("int").alias("user_id"),
        (F.col("id") * 31 % 7919).cast("int").alias("recipe_id"),
        F.lit(4.0).cast("float").alias("rating"),
    )
    share = model.split_ratings(rows).agg(F.avg(F.col("in_train").cast("double"))).collect()[0][0]
    assert abs(share - 0.8) <= 0.01


def test_nothing_to_train_on_gives_empty_results(spark, planted):
    m = model.train_rating_model(spark.createDataFrame([(1, 101, None), (2, 101, float("nan"))], RATING_LOG), FAST)
    split = model.split_ratings(planted)
    routed = spark.createDataFrame([(1, 5, "new", 4)], "request_id long, user_id int, user_type string, k int")
    empty = {
        "side, id, features": model.model_factors(m),
        "user_id, rank, recipe_id, rating": model.top_k_recommendations(m, 5),
        "request_id, rank, user_id, recipe_id, rating": model.recommend_for_requests(m, routed, 4),
        "user_id, recipe_id, rating, prediction": model.predict_holdout(m, split),
    }
    for columns, result in empty.items():
        assert ", ".join(result.columns) == columns and result.count() == 0
    errors = model.evaluate_holdout_rmse(model.predict_holdout(m, split), model.training_rows(split).limit(0))
    assert [tuple(r) for r in errors.collect()] == [(0, None, None)]
    grid = model.tune_rating_model(planted.limit(0), ranks=(2, 5), reg_params=(0.15,), params=FAST).collect()
    assert [tuple(r) for r in grid] == [(2, 0.15, None, False), (5, 0.15, None, False)]


def test_tuning_grid_marks_one_best_point(planted):
    grid = model.tune_rating_model(
        model.training_rows(model.split_ratings(planted)), ranks=(2, 5), reg_params=(0.15,), params=FAST
    ).collect()
    assert len(grid) == 2 and sum(r.is_best for r in grid) == 1
    best = [r for r in grid if r.is_best][0]
    assert best.mean_rmse == min(r.mean_rmse for r in grid)


def test_rmse_by_activity_covers_every_scored_row(fitted):
    split, m = fitted
    preds = model.predict_holdout(m, split)
    buckets = model.holdout_rmse_by_user_activity(preds, model.training_rows(split)).collect()
    assert sum(b.rows_scored for b in buckets) == preds.count()
    assert {b.activity for b in buckets} <= {"1", "2-4", "5-19", "20+"}


def test_random_split_can_be_evaluated(planted):
    split = model.split_ratings(planted, method="random", seed=5).persist()
    m = model.train_rating_model(model.training_rows(split), FAST)
    row = model.evaluate_holdout_rmse(model.predict_holdout(m, split), model.training_rows(split)).collect()[0]
    assert row.rows_scored > 0 and row.rmse is not None and row.baseline_rmse is not None
    split.unpersist()


def test_rows_without_ids_are_left_out(spark, fitted):
    _, m = fitted
    split = spark.createDataFrame(
        [(None, 101, 4.0, False), (1, None, 4.0, False), (1, 101, 4.0, False)],
        "user_id int, recipe_id int, rating float, in_train boolean",
    )
    assert model.predict_holdout(m, split).count() == 1


def test_top_k_overlap_of_a_model_with_itself_is_complete(fitted):
    _, m = fitted
    row = model.top_k_overlap(m, m, 5).collect()[0]
    assert row.users == m.userFactors.count()
    assert row.mean_overlap == 1.0 and row.identical_share == 1.0


def test_top_k_overlap_between_seeds_is_a_share(planted, fitted):
    split, m = fitted
    other = model.train_rating_model(
        model.training_rows(split), model.AlsParams(max_iter=8, num_user_blocks=2, num_item_blocks=2, seed=7)
    )
    row = model.top_k_overlap(m, other, 5).collect()[0]
    assert row.users == m.userFactors.count()
    assert 0.0 <= row.identical_share <= row.mean_overlap <= 1.0


def test_a_fit_needs_no_settings_on_a_cluster(spark, planted, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://hub:7077")
    fit = model.train_rating_model(planted, model.AlsParams(max_iter=1))
    assert fit.userFactors.count() == 60 and fit.itemFactors.count() == 25


def test_blocks_follow_from_the_ratings_unless_they_are_set(spark):
    blocks = [model.als_estimator(model.AlsParams(), spark, n).getNumUserBlocks() for n in (1, 10_000_000, 10_000_001)]
    assert blocks == [10, 10, 11]
    assert model.als_estimator(model.AlsParams(num_item_blocks=3), spark, 10**8).getNumItemBlocks() == 3
