"""Every job with an exact SQL statement, compared row for row with DuckDB."""

from __future__ import annotations

import pytest

from forkcast.operators import catalog, cleaning, lateness, model, onboarding, similarity, starters, stats
from forkcast.plans import jobs, recommend
from forkcast.streaming import jobs as stream_jobs
from tests.helpers import assert_same_rows, duck_views

CASES = {
    "clean_rating_log": (jobs.clean_rating_log, cleaning.CLEAN_RATINGS_SQL),
    "raw_rating_audit": (jobs.raw_rating_audit, cleaning.RAW_RATING_AUDIT_SQL),
    "digit_id_rows": (jobs.digit_id_rows, cleaning.DIGIT_ID_ROWS_SQL),
    "non_digit_rating_rows": (jobs.non_digit_rating_rows, cleaning.NON_DIGIT_RATING_ROWS_SQL),
    "has_non_digit_rating": (jobs.has_non_digit_rating, cleaning.HAS_NON_DIGIT_RATING_SQL),
    "typed_raw_ratings": (jobs.typed_raw_ratings, cleaning.TYPED_RAW_RATINGS_SQL),
    "dropped_raw_ratings": (jobs.dropped_raw_ratings, cleaning.DROPPED_RATINGS_SQL),
    "csv_round_trip_raw_ratings": (jobs.csv_round_trip_raw_ratings, jobs.CSV_ROUND_TRIP_RAW_RATINGS_SQL),
    "clean_and_profile_raw_ratings": (jobs.clean_and_profile_raw_ratings, jobs.CLEAN_AND_PROFILE_RAW_RATINGS_SQL),
    "append_submitted_ratings": (jobs.append_submitted_ratings, jobs.APPEND_SUBMITTED_RATINGS_SQL),
    "append_seed_ratings": (jobs.append_seed_ratings, jobs.APPEND_SEED_RATINGS_SQL),
    "rating_log_preview": (jobs.rating_log_preview, stats.RATING_LOG_PREVIEW_SQL),
    "repeated_rating_pairs": (jobs.repeated_rating_pairs, stats.REPEATED_RATING_PAIRS_SQL),
    "uncatalogued_rated_recipes": (jobs.uncatalogued_rated_recipes, stats.UNCATALOGUED_RATED_RECIPES_SQL),
    "repeated_catalog_recipes": (jobs.repeated_catalog_recipes, stats.REPEATED_CATALOG_RECIPES_SQL),
    "total_ratings": (jobs.total_ratings, stats.TOTAL_RATINGS_SQL),
    "distinct_recipes": (jobs.distinct_recipes, stats.DISTINCT_RECIPES_SQL),
    "distinct_users": (jobs.distinct_users, stats.DISTINCT_USERS_SQL),
    "mean_rating": (jobs.mean_rating, stats.MEAN_RATING_SQL),
    "ratings_per_recipe": (jobs.ratings_per_recipe, stats.RATINGS_PER_RECIPE_SQL),
    "mean_ratings_per_recipe": (jobs.mean_ratings_per_recipe, stats.MEAN_RATINGS_PER_RECIPE_SQL),
    "median_ratings_per_recipe_exact": (jobs.median_ratings_per_recipe_exact, stats.MEDIAN_RATINGS_PER_RECIPE_EXACT_SQL),
    "popular_recipes": (jobs.popular_recipes, stats.POPULAR_RECIPES_SQL),
    "popular_rating_rows": (jobs.popular_rating_rows, stats.POPULAR_RATING_ROWS_SQL),
    "most_rated_recipes": (jobs.most_rated_recipes, stats.MOST_RATED_RECIPES_SQL),
    "most_rated_recipe_name": (jobs.most_rated_recipe_name, stats.MOST_RATED_RECIPE_NAME_SQL),
    "recipe_names": (jobs.recipe_names, jobs.RECIPE_NAMES_SQL),
    "ratings_per_user": (jobs.ratings_per_user, stats.RATINGS_PER_USER_SQL),
    "mean_ratings_per_user": (jobs.mean_ratings_per_user, stats.MEAN_RATINGS_PER_USER_SQL),
    "mean_rating_by_recipe": (jobs.mean_rating_by_recipe, stats.MEAN_RATING_BY_RECIPE_SQL),
    "mean_rating_by_user": (jobs.mean_rating_by_user, stats.MEAN_RATING_BY_USER_SQL),
    "top_rated_popular_recipes": (jobs.top_rated_popular_recipes, stats.TOP_RATED_POPULAR_RECIPES_SQL),
    "preference_label_audit": (jobs.preference_label_audit, stats.PREFERENCE_LABEL_AUDIT_SQL),
    "similar_recipes": (jobs.similar_recipes, similarity.SIMILAR_RECIPES_SQL),
    "request_lateness_audit": (jobs.request_lateness_audit, lateness.LATE_DELIVERIES_SQL),
    "rebuild_rating_log": (jobs.rebuild_rating_log, jobs.REBUILD_RATING_LOG_SQL),
    "clean_recipe_catalog": (jobs.clean_recipe_catalog, catalog.CLEAN_CATALOG_SQL),
    "refresh_starter_recipes": (jobs.refresh_starter_recipes, starters.REFRESH_STARTERS_SQL),
    "stream_ratings_after_requests": (stream_jobs.stream_ratings_after_requests, stream_jobs.RATINGS_AFTER_REQUESTS_SQL),
    "route_requests": (jobs.route_requests, onboarding.ROUTE_REQUESTS_SQL),
    "parse_cuisines": (jobs.parse_cuisines, onboarding.PARSE_CUISINES_SQL),
    "seed_ratings": (jobs.seed_ratings, onboarding.SEED_RATINGS_SQL),
    "rejected_requests": (jobs.rejected_requests, onboarding.REJECTED_REQUESTS_SQL),
    "repeated_request_users": (jobs.repeated_request_users, onboarding.REPEATED_REQUEST_USERS_SQL),
    "cuisine_demand": (jobs.cuisine_demand, onboarding.CUISINE_DEMAND_SQL),
    "popular_recipes_with_seeds": (jobs.popular_recipes_with_seeds, recommend.POPULAR_RECIPES_WITH_SEEDS_SQL),
    "training_input_new_users": (jobs.training_input_new_users, recommend.TRAINING_INPUT_NEW_USERS_SQL),
    "training_input_returning_users": (
        jobs.training_input_returning_users,
        recommend.TRAINING_INPUT_RETURNING_USERS_SQL,
    ),
    "split_ratings": (jobs.split_ratings, model.SPLIT_RATINGS_SQL),
    "rating_value_histogram": (jobs.rating_value_histogram, stats.RATING_VALUE_HISTOGRAM_SQL),
    "redelivered_submissions": (jobs.redelivered_submissions, onboarding.REDELIVERED_SUBMISSIONS_SQL),
    "raw_ratings_by_year": (jobs.raw_ratings_by_year, cleaning.RAW_RATINGS_BY_YEAR_SQL),
    "starter_ratings_by_cuisine": (jobs.starter_ratings_by_cuisine, onboarding.STARTER_RATINGS_BY_CUISINE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir).collect()
    want = duck_views(data_dir).execute(sql).fetchall()
    assert_same_rows(got, want, f"{name}@{folder}")
