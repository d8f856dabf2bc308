"""Every job over the smallest table folder: it runs and has the documented columns."""

from __future__ import annotations

import pytest

from forkcast.plans import jobs
from forkcast.streaming import jobs as stream_jobs

COLUMNS = {
    "clean_rating_log": ["user_id", "recipe_id", "rating"],
    "rating_profile": [
        "total_ratings", "distinct_recipes", "distinct_users", "mean_rating",
        "mean_ratings_per_recipe", "median_ratings_per_recipe",
    ],
    "approx_distinct_counts": ["approx_users", "approx_recipes"],
    "median_ratings_per_recipe": ["median_ratings_per_recipe"],
    "csv_line_split_read": ["user_id", "recipe_id", "date", "rating", "review"],
    "train_rating_model": ["side", "id", "features"],
    "top_k_recommendations": ["user_id", "rank", "recipe_id", "rating"],
    "recommend_for_requests": ["request_id", "rank", "user_id", "recipe_id", "rating"],
    "predict_holdout": ["user_id", "recipe_id", "rating", "prediction"],
    "evaluate_holdout_rmse": ["rows_scored", "rmse", "baseline_rmse"],
    "holdout_rmse_by_user_activity": ["activity", "users", "rows_scored", "rmse", "baseline_rmse"],
    "recommend_new_users": [
        "request_id", "rank", "user_id", "recipe_id", "rating", "name", "recipe_url", "time_to_cook", "spicy_or_no",
    ],
    "recommend_returning_users": [
        "request_id", "rank", "user_id", "recipe_id", "rating", "name", "recipe_url", "time_to_cook", "spicy_or_no",
    ],
    "serve_requests": [
        "request_id", "rank", "user_id", "user_type", "recipe_id", "rating",
        "name", "recipe_url", "time_to_cook", "spicy_or_no",
    ],
    "recommendation_seed_stability": ["users", "mean_overlap", "identical_share"],
    "recommendation_catalog_coverage": [
        "served_requests", "served_rows", "distinct_recipes", "catalog_recipes", "coverage", "top_recipe_share",
    ],
}

STREAM_COLUMNS = {
    "stream_clean_raw_ratings": ["user_id", "recipe_id", "rating"],
    "stream_submitted_ratings_to_log": ["user_id", "recipe_id", "rating"],
    "stream_new_user_seeds": ["user_id", "recipe_id", "rating"],
    "stream_request_routing": ["request_id", "user_id", "user_type", "k", "cook_time", "spicy_pref", "cuisines"],
    "stream_recipe_rating_counts": ["recipe_id", "submissions", "mean_rating", "last_submitted_at"],
    "stream_popular_recipes": ["recipe_id", "num_reviews"],
    "stream_rating_profile": COLUMNS["rating_profile"],
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_batch_job_runs(spark, data_root, folder, name):
    df = getattr(jobs, name)(spark, f"{data_root}/{folder}")
    assert df.columns == COLUMNS[name]
    assert df.count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STREAM_COLUMNS))
def test_stream_job_runs(spark, data_root, folder, name):
    df = getattr(stream_jobs, name)(spark, f"{data_root}/{folder}")
    assert df.columns == STREAM_COLUMNS[name]
    assert df.count() > 0


def test_streaming_recommendations_serve_routed_requests(spark, sf0001):
    df = stream_jobs.stream_request_recommendations(spark, sf0001)
    assert {"request_id", "rank", "user_type", "batch_id"} <= set(df.columns)
    assert df.groupBy("request_id").count().filter("count > 20").count() == 0


def test_tuning_job_marks_one_best_point(spark, sf0001):
    rows = jobs.tune_rating_model(spark, sf0001).collect()
    assert len(rows) == 4 and sum(r.is_best for r in rows) == 1
