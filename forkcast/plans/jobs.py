"""Runnable jobs over a folder of tables, one function per job.

Each function takes a session and a folder holding the ``<name>.parquet``
tables (``raw_ratings``, ``rating_log``, ``recipe_catalog``,
``starter_recipes``, ``user_requests``, ``submitted_ratings``) and returns
its result as a DataFrame. Jobs that write (the cleaned log, appends, CSV
exports) write into a fresh folder under the session's shared checkpoint
directory and never into the input folder.

Every model job fits its own model, so it always describes the log as it
stands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators import (
    catalog,
    cleaning,
    fold_in,
    lateness,
    model,
    onboarding,
    serving,
    similarity,
    starters,
    stats,
)
from forkcast.plans import recommend
from forkcast.sources import tables
from forkcast.sources.csv import read_csv, write_csv
from forkcast.sources.rating_log import RatingLog, overwrite_log, read_log_location
from forkcast.sources.schemas import RATING_LOG, RAW_RATINGS, RECIPE_CATALOG, STARTER_RECIPES
from forkcast.sources.versions import TableVersions
from forkcast.sources.workspace import fresh_dir

# Ids looked up by the recipe-name report besides the catalog's smallest id.
RECIPE_NAME_IDS = (409127, 0)


# Cleaning and auditing the raw export.


def clean_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and write it as a new rating log; return the log read back."""
    path = fresh_dir(spark, "rating-log")
    overwrite_log(cleaning.clean_ratings(tables.raw_ratings(spark, data_dir)), path)
    return read_log_location(spark, path)


def raw_rating_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, digit-only id rows, and how many of those carry a non-digit rating."""
    return cleaning.raw_rating_audit(tables.raw_ratings(spark, data_dir))


def digit_id_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose user and recipe ids are ASCII digits only."""
    return cleaning.digit_id_rows(tables.raw_ratings(spark, data_dir))


def non_digit_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digit-id raw rows whose rating text has a non-digit character."""
    return cleaning.non_digit_rating_rows(tables.raw_ratings(spark, data_dir))


def has_non_digit_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether any digit-id raw row carries a rating with a non-digit character."""
    return cleaning.has_non_digit_rating(tables.raw_ratings(spark, data_dir))


def typed_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row typed (ids int, rating float), NULL where the text is invalid."""
    return cleaning.type_ratings(tables.raw_ratings(spark, data_dir))


def dropped_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows cleaning removes, each with the first rule it breaks."""
    return cleaning.dropped_ratings(tables.raw_ratings(spark, data_dir))


def raw_ratings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per rating year and how many of them cleaning keeps."""
    return cleaning.raw_ratings_by_year(tables.raw_ratings(spark, data_dir))


def csv_round_trip_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw ratings as headed CSV, then read them back with multi-line records."""
    path = fresh_dir(spark, "raw-ratings-csv")
    write_csv(tables.raw_ratings(spark, data_dir), path)
    return read_csv(spark, path, RAW_RATINGS, multiline=True)


def csv_line_split_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw ratings as CSV and read them back line by line, as the old cleaning did."""
    path = fresh_dir(spark, "raw-ratings-csv")
    write_csv(tables.raw_ratings(spark, data_dir), path)
    return read_csv(spark, path, RAW_RATINGS, multiline=False)


def clean_and_profile_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export and profile the result (exact lower median)."""
    cleaned = cleaning.clean_ratings(tables.raw_ratings(spark, data_dir))
    return stats.rating_profile(cleaned, relative_error=0.0)


# Growing the log.


def _log_with_appends(spark: SparkSession, data_dir: str) -> RatingLog:
    return RatingLog((tables.table_path(data_dir, "rating_log"),), append_to=fresh_dir(spark, "log-appends"))


def append_submitted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one row per submission to the log and return a fresh scan of the whole log."""
    rows = onboarding.submitted_log_rows(tables.submitted_ratings(spark, data_dir))
    return _log_with_appends(spark, data_dir).append(rows).read(spark)


def append_seed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the seed ratings of every new-user request and return the whole log."""
    rows = onboarding.seed_log_rows(tables.user_requests(spark, data_dir), tables.starter_recipes(spark, data_dir))
    return _log_with_appends(spark, data_dir).append(rows).read(spark)


def rebuild_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the log by its sources: the cleaned export, all seeds and one row per submission.

    Cleaning alone would lose the seeds and submissions. The old log stays
    readable, and running the job again gives the same rows.
    """
    log = TableVersions.begin(
        spark, fresh_dir(spark, "rating-log-versions"), RATING_LOG, tables.table_path(data_dir, "rating_log")
    )
    cleaned = cleaning.clean_ratings(tables.raw_ratings(spark, data_dir))
    seeds = onboarding.seed_log_rows(tables.user_requests(spark, data_dir), tables.starter_recipes(spark, data_dir))
    submitted = onboarding.submitted_log_rows(tables.submitted_ratings(spark, data_dir))
    return log.replace(cleaned.unionByName(seeds).unionByName(submitted))


# Profiling the log.


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rating_log(spark, data_dir)


def rating_log_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 40 log rows by user, recipe and rating."""
    return stats.rating_log_preview(_log(spark, data_dir))


def repeated_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and recipe pairs rated more than once, with their distinct ratings."""
    return stats.repeated_rating_pairs(_log(spark, data_dir))


def uncatalogued_rated_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated recipes the catalog lacks, with their rating rows."""
    return stats.uncatalogued_rated_recipes(_log(spark, data_dir), tables.recipe_catalog(spark, data_dir))


def repeated_catalog_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids with several rows, and how many distinct versions they are."""
    return stats.repeated_catalog_recipes(tables.recipe_catalog(spark, data_dir))


def clean_recipe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with one uniform row per recipe, and the rows that disagree as a table beside it."""
    path = fresh_dir(spark, "recipe-catalog")
    raw = tables.recipe_catalog(spark, data_dir)
    catalog.clean_catalog(raw).write.parquet(f"{path}/recipes")
    catalog.conflicting_rows(raw).write.parquet(f"{path}/conflicts")
    return tables.read_parquet(spark, f"{path}/recipes", RECIPE_CATALOG)


def rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-figure profile of the log from one scan (approximate median)."""
    return stats.rating_profile(_log(spark, data_dir))


def total_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of log rows."""
    return stats.total_ratings(_log(spark, data_dir))


def distinct_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct rated recipes."""
    return stats.distinct_recipes(_log(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct users with a rating."""
    return stats.distinct_users(_log(spark, data_dir))


def mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of all non-NULL ratings."""
    return stats.mean_rating(_log(spark, data_dir))


def ratings_per_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipe: non-NULL ratings and all rows."""
    return stats.ratings_per_recipe(_log(spark, data_dir))


def mean_ratings_per_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of non-NULL ratings per rated recipe."""
    return stats.mean_ratings_per_recipe(_log(spark, data_dir))


def median_ratings_per_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rows per recipe within 1% rank error."""
    return stats.median_ratings_per_recipe(_log(spark, data_dir), relative_error=0.01)


def median_ratings_per_recipe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of rows per recipe."""
    return stats.median_ratings_per_recipe(_log(spark, data_dir), relative_error=0.0)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct users and recipes."""
    return stats.approx_distinct_counts(_log(spark, data_dir))


def popular_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipes with at least five rating rows."""
    return stats.popular_recipes(_log(spark, data_dir))


def popular_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of popular recipes, the rows a model trains on."""
    return stats.popular_rating_rows(_log(spark, data_dir))


def most_rated_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most-rated recipes with their rank."""
    return stats.most_rated_recipes(_log(spark, data_dir))


def most_rated_recipe_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog name of the most-rated recipe."""
    return stats.most_rated_recipe_name(_log(spark, data_dir), tables.recipe_catalog(spark, data_dir))


def recipe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of recipe 409127, id 0 and the catalog's smallest id."""
    catalog = tables.recipe_catalog(spark, data_dir)
    fixed = spark.createDataFrame([(i,) for i in RECIPE_NAME_IDS], "recipe_id bigint")
    smallest = catalog.agg(F.min("recipe_id").alias("recipe_id"))
    return stats.recipe_names(catalog, fixed.unionByName(smallest))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per user."""
    return stats.ratings_per_user(_log(spark, data_dir))


def mean_ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of rows per user."""
    return stats.mean_ratings_per_user(_log(spark, data_dir))


def mean_rating_by_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and number of ratings per recipe."""
    return stats.mean_rating_by(_log(spark, data_dir), "recipe_id")


def mean_rating_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and number of ratings per user."""
    return stats.mean_rating_by(_log(spark, data_dir), "user_id")


def top_rated_popular_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best-rated recipes among those with five usable ratings."""
    return stats.top_rated_popular_recipes(_log(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value, flagged in or out of the 1-5 star range."""
    return stats.rating_value_histogram(_log(spark, data_dir))


def preference_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog label pairs, their rows, and which answers let them through."""
    return stats.preference_label_audit(tables.recipe_catalog(spark, data_dir))


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each popular recipe the twenty that share most of its fans."""
    return similarity.similar_recipes(_log(spark, data_dir))


# Requests and onboarding.


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of type new or returning with their candidate depth."""
    return onboarding.route_requests(tables.user_requests(spark, data_dir))


def parse_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's cuisine names."""
    return onboarding.parse_cuisines(tables.user_requests(spark, data_dir))


def seed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cold-start seed ratings of every new-user request."""
    return onboarding.seed_ratings(tables.user_requests(spark, data_dir), tables.starter_recipes(spark, data_dir))


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot get a recommendation, with the reason."""
    return onboarding.rejected_requests(
        tables.user_requests(spark, data_dir),
        tables.starter_recipes(spark, data_dir),
        _log(spark, data_dir),
        tables.submitted_ratings(spark, data_dir),
    )


def starter_ratings_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per starter cuisine: log ratings of its recipes next to the seed rating."""
    return onboarding.starter_ratings_by_cuisine(tables.starter_recipes(spark, data_dir), _log(spark, data_dir))


def refresh_starter_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the onboarding picks with today's ratings, and those no user can reach as a table beside them."""
    path = fresh_dir(spark, "starter-recipes")
    old = tables.starter_recipes(spark, data_dir)
    starters.refresh_starters(old, _log(spark, data_dir)).write.parquet(f"{path}/picks")
    starters.unreachable_starters(old).write.parquet(f"{path}/unreachable")
    return tables.read_parquet(spark, f"{path}/picks", STARTER_RECIPES)


def redelivered_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission ids delivered more than once."""
    return onboarding.redelivered_submissions(tables.submitted_ratings(spark, data_dir))


def request_lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and submissions that arrived after later ones, with the delay a watermark must allow for."""
    requests = lateness.deliveries(
        "request",
        tables.read_table(spark, data_dir, "request_arrivals"),
        tables.user_requests(spark, data_dir),
        "request_id",
        "requested_at",
    )
    submissions = lateness.deliveries(
        "submission",
        tables.read_table(spark, data_dir, "submission_arrivals"),
        tables.submitted_ratings(spark, data_dir),
        "submission_id",
        "submitted_at",
    )
    return lateness.late_deliveries(requests.unionByName(submissions))


def repeated_request_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with several requests and their first request."""
    return onboarding.repeated_request_users(tables.user_requests(spark, data_dir))


def cuisine_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-user requests per cuisine, all twelve cuisines listed."""
    return onboarding.cuisine_demand(tables.user_requests(spark, data_dir))


def popular_recipes_with_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular recipes once the seed ratings count."""
    seeds = onboarding.seed_log_rows(tables.user_requests(spark, data_dir), tables.starter_recipes(spark, data_dir))
    return stats.popular_recipes(_log(spark, data_dir).unionByName(seeds))


def training_input_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the new-user model before the split."""
    return recommend.training_input_new_users(
        _log(spark, data_dir), tables.user_requests(spark, data_dir), tables.starter_recipes(spark, data_dir)
    )


def training_input_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the returning-user model before the split."""
    return recommend.training_input_returning_users(_log(spark, data_dir), tables.submitted_ratings(spark, data_dir))


# The model over the log as it stands.


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular log rows with their repeatable train/holdout assignment."""
    return model.split_ratings(stats.popular_rating_rows(_log(spark, data_dir)))


def log_model(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> model.RatingModel:
    """The model of the log's popular ratings (training side of the split), fitted on the log as it stands.

    Split, seed and blocks are fixed, so jobs over an unchanged log describe
    the same model. A job that has the ``split`` already passes it on.
    """
    if split is None:
        split = split_ratings(spark, data_dir)
    return model.train_rating_model(model.training_rows(split))


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of the log model as (side, id, features)."""
    return model.model_factors(log_model(spark, data_dir))


def top_k_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best recipes for every user of the log model."""
    return model.top_k_recommendations(log_model(spark, data_dir), 20)


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each routed request's model candidates at its depth, before filters."""
    routed = onboarding.route_requests(tables.user_requests(spark, data_dir))
    return model.recommend_for_requests(log_model(spark, data_dir), routed, recommend.ServingSettings().k_new)


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows the log model can score, with predictions."""
    split = split_ratings(spark, data_dir)
    return model.predict_holdout(log_model(spark, data_dir, split), split)


def evaluate_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE of the log model and of predicting the training mean."""
    split = split_ratings(spark, data_dir)
    predictions = model.predict_holdout(log_model(spark, data_dir, split), split)
    return model.evaluate_holdout_rmse(predictions, model.training_rows(split))


def evaluate_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out liked recipes in each user's top twenty, against showing everyone the most rated."""
    split = split_ratings(spark, data_dir)
    lists = model.top_k_recommendations(log_model(spark, data_dir, split), 20)
    return model.evaluate_lists(lists.checkpoint(), split)  # read twice, but scored once


def holdout_rmse_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout RMSE and baseline per bucket of user training activity."""
    split = split_ratings(spark, data_dir)
    predictions = model.predict_holdout(log_model(spark, data_dir, split), split)
    return model.holdout_rmse_by_user_activity(predictions, model.training_rows(split))


def model_error_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the log model on the ratings submitted in each month, to decide how often to train anew."""
    split = split_ratings(spark, data_dir)
    fitted = log_model(spark, data_dir, split)
    return model.error_by_month(fitted, model.training_rows(split), tables.submitted_ratings(spark, data_dir))


# Seed of the second fit that the stability report compares with the log model.
STABILITY_SEED = 7


def recommendation_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each user's top 20 changes when the log model is refitted from another seed."""
    split = split_ratings(spark, data_dir)
    refit = model.train_rating_model(model.training_rows(split), model.AlsParams(seed=STABILITY_SEED))
    return model.top_k_overlap(log_model(spark, data_dir, split), refit, 20)


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validated RMSE over the rank and penalty grid."""
    return model.tune_rating_model(model.training_rows(split_ratings(spark, data_dir)), parallelism=4)


# Whole recommendation jobs. New rows are appended to a fresh folder that joins the base log, so
# training reads a fresh scan of the grown log and the input folder is never written.


def recommend_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed new users, retrain on the grown log, serve 20 preference-filtered recipes per request."""
    served = recommend.recommend_new_users(
        _log_with_appends(spark, data_dir),
        tables.user_requests(spark, data_dir),
        tables.starter_recipes(spark, data_dir),
        tables.recipe_catalog(spark, data_dir),
    )
    return served.recommendations


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the log model's recipe factors, load them, and serve new users from them without training."""
    path = fresh_dir(spark, "recipe-factors")
    fold_in.save_recipe_factors(log_model(spark, data_dir), path)
    return recommend.recommend_with_factors(
        fold_in.load_recipe_factors(spark, path),
        tables.user_requests(spark, data_dir),
        tables.starter_recipes(spark, data_dir),
        tables.recipe_catalog(spark, data_dir),
    )


def recommend_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record submitted ratings, retrain on the grown log, serve returning users."""
    served = recommend.recommend_returning_users(
        _log_with_appends(spark, data_dir),
        tables.user_requests(spark, data_dir),
        tables.recipe_catalog(spark, data_dir),
        tables.submitted_ratings(spark, data_dir),
    )
    return served.recommendations


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mixed batch: seeds and submissions appended, one model, both kinds served at their depth."""
    served = recommend.serve_requests(
        _log_with_appends(spark, data_dir),
        tables.user_requests(spark, data_dir),
        tables.starter_recipes(spark, data_dir),
        tables.recipe_catalog(spark, data_dir),
        tables.submitted_ratings(spark, data_dir),
    )
    return served.recommendations


def fill_short_recommendation_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed batch with every list filled up to twenty by the most rated recipes that fit its answers."""
    return recommend.serve_full_lists(
        _log_with_appends(spark, data_dir),
        tables.user_requests(spark, data_dir),
        tables.starter_recipes(spark, data_dir),
        tables.recipe_catalog(spark, data_dir),
        tables.submitted_ratings(spark, data_dir),
    )


def recommendation_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog coverage and concentration of one mixed serving batch."""
    return serving.catalog_coverage(serve_requests(spark, data_dir), tables.recipe_catalog(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs that combine operators, over views named after the tables.
CSV_ROUND_TRIP_RAW_RATINGS_SQL = "SELECT user_id, recipe_id, date, rating, review FROM raw_ratings"

CLEAN_AND_PROFILE_RAW_RATINGS_SQL = (
    f"WITH cleaned AS ({cleaning.CLEAN_RATINGS_SQL}) {stats.rating_profile_exact_sql('cleaned')}"
)

APPEND_SUBMITTED_RATINGS_SQL = recommend.LOG_WITH_SUBMISSIONS_SQL
APPEND_SEED_RATINGS_SQL = recommend.LOG_WITH_SEEDS_SQL

REBUILD_RATING_LOG_SQL = f"""
{cleaning.CLEAN_RATINGS_SQL}
UNION ALL SELECT user_id, recipe_id, rating FROM ({onboarding.SEED_RATINGS_SQL})
UNION ALL SELECT user_id, recipe_id, rating FROM (SELECT DISTINCT * FROM submitted_ratings)
"""

RECIPE_NAMES_SQL = f"""
SELECT recipe_id, name FROM recipe_catalog
WHERE recipe_id IN ({", ".join(str(i) for i in RECIPE_NAME_IDS)}, (SELECT min(recipe_id) FROM recipe_catalog))
"""
