"""Streaming jobs over a folder of tables, run until the input is drained.

Each job reads its input table as a file stream, writes to fresh sink and
checkpoint folders under the session's shared checkpoint directory, runs
with an available-now trigger and returns the final state of its sink. Run
again with the same checkpoint, a job resumes from its saved progress; the
tests stop and restart streams over multi-file inputs to show it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.fold_in import load_recipe_factors, save_recipe_factors
from forkcast.operators.model import AlsParams
from forkcast.operators.stats import key_stats, popular_recipes, profile_from_key_stats, rating_profile_exact_sql
from forkcast.plans.jobs import log_model
from forkcast.plans.recommend import LOG_WITH_SUBMISSIONS_SQL
from forkcast.sources import tables
from forkcast.sources.rating_log import RatingLog, read_log_location
from forkcast.sources.schemas import RAW_RATINGS, SUBMITTED_RATINGS, USER_REQUESTS
from forkcast.sources.workspace import fresh_dir
from forkcast.streaming import streams


def _stream_of(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    return streams.read_stream(spark, streams.single_file_source(tables.table_path(data_dir, name)), schema)


def _base_log(data_dir: str) -> RatingLog:
    return RatingLog((tables.table_path(data_dir, "rating_log"),))


def stream_clean_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export as a stream into a new log folder; return the folder's rows."""
    work = fresh_dir(spark, "stream-clean")
    raw = _stream_of(spark, data_dir, "raw_ratings", RAW_RATINGS)
    streams.run([streams.clean_raw_stream(raw, f"{work}/log", f"{work}/checkpoint")])
    return read_log_location(spark, f"{work}/log")


def stream_submitted_ratings_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each distinct submission from the feed to the log; return the whole log."""
    work = fresh_dir(spark, "stream-submitted")
    feed = _stream_of(spark, data_dir, "submitted_ratings", SUBMITTED_RATINGS)
    streams.run([streams.submitted_to_log_stream(feed, f"{work}/log", f"{work}/checkpoint")])
    return _base_log(data_dir).with_part(f"{work}/log").read(spark)


def stream_new_user_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the log for each arriving new-user request; return the whole log."""
    work = fresh_dir(spark, "stream-seeds")
    requests = _stream_of(spark, data_dir, "user_requests", USER_REQUESTS)
    starter = tables.starter_recipes(spark, data_dir)
    streams.run([streams.seeds_to_log_stream(requests, starter, f"{work}/log", f"{work}/checkpoint")])
    return _base_log(data_dir).with_part(f"{work}/log").read(spark)


def stream_request_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route arriving requests into a sink table; return the table."""
    work = fresh_dir(spark, "stream-routing")
    requests = _stream_of(spark, data_dir, "user_requests", USER_REQUESTS)
    streams.run([streams.routing_stream(requests, f"{work}/routed", f"{work}/checkpoint")])
    return spark.read.parquet(f"{work}/routed")


def stream_recipe_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-recipe totals of distinct submissions; return the current totals."""
    work = fresh_dir(spark, "stream-recipe-counts")
    feed = _stream_of(spark, data_dir, "submitted_ratings", SUBMITTED_RATINGS)
    totals = streams.recipe_submission_totals(feed)
    streams.run([streams.to_changelog(totals, f"{work}/totals", f"{work}/checkpoint")])
    current = streams.latest_per_key(spark.read.parquet(f"{work}/totals"), ["recipe_id"])
    return current.select(
        "recipe_id",
        "submissions",
        F.try_divide(F.col("rating_sum"), F.col("rated")).alias("mean_rating"),
        "last_submitted_at",
    )


def stream_popular_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popular recipes over the log plus streamed submissions; return the current set."""
    work = fresh_dir(spark, "stream-popular")
    feed = _stream_of(spark, data_dir, "submitted_ratings", SUBMITTED_RATINGS)
    totals = streams.recipe_submission_totals(feed)
    streams.run([streams.to_changelog(totals, f"{work}/totals", f"{work}/checkpoint")])
    streamed = streams.latest_per_key(spark.read.parquet(f"{work}/totals"), ["recipe_id"])
    base = popular_recipes(tables.rating_log(spark, data_dir), min_ratings=0)
    both = base.select("recipe_id", "num_reviews").unionByName(
        streamed.select("recipe_id", F.col("rated").alias("num_reviews"))
    )
    return (
        both.groupBy("recipe_id")
        .agg(F.sum("num_reviews").alias("num_reviews"))
        .filter(F.col("num_reviews") >= 5)
    )


def stream_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's profile with streamed submissions merged in (exact lower median)."""
    work = fresh_dir(spark, "stream-profile")
    feed = _stream_of(spark, data_dir, "submitted_ratings", SUBMITTED_RATINGS)
    stats = streams.submission_key_stats(feed)
    streams.run([streams.to_changelog(stats, f"{work}/key_stats", f"{work}/checkpoint")])
    keys = ["gid", "recipe_id", "user_id"]
    streamed = streams.latest_per_key(spark.read.parquet(f"{work}/key_stats"), keys)
    base = key_stats(tables.rating_log(spark, data_dir))
    merged = (
        base.unionByName(streamed.select(*base.columns))
        .groupBy(*keys)
        .agg(F.sum("rows").alias("rows"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"))
    )
    return profile_from_key_stats(merged, relative_error=0.0)


def stream_request_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve arriving requests batch by batch, retraining on the log as it grows.

    Submitted ratings stream into the log first; then each micro-batch of
    requests seeds its new users, retrains, and serves that batch.
    """
    work = fresh_dir(spark, "stream-serving")
    feed = _stream_of(spark, data_dir, "submitted_ratings", SUBMITTED_RATINGS)
    streams.run([streams.submitted_to_log_stream(feed, f"{work}/submitted", f"{work}/checkpoint-submitted")])
    log = _base_log(data_dir).with_part(f"{work}/submitted")
    requests = _stream_of(spark, data_dir, "user_requests", USER_REQUESTS)
    query = streams.recommendation_stream(
        requests, log, tables.starter_recipes(spark, data_dir), tables.recipe_catalog(spark, data_dir), work
    )
    streams.run([query])
    return spark.read.parquet(f"{work}/recommendations/batch-*")


def stream_ratings_after_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request with the ratings its user submits within seven days, as both feeds stream in."""
    work = fresh_dir(spark, "stream-ratings-after")
    matches = streams.ratings_after_requests(
        _stream_of(spark, data_dir, "user_requests", USER_REQUESTS),
        _stream_of(spark, data_dir, "submitted_ratings", SUBMITTED_RATINGS),
    )
    streams.run([streams.to_file_sink(matches, f"{work}/matches", f"{work}/checkpoint")])
    return spark.read.schema(matches.schema).parquet(f"{work}/matches")


def stream_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all users' factors current against the saved log model; return them with the recipes' own."""
    work = fresh_dir(spark, "stream-user-factors")
    save_recipe_factors(log_model(spark, data_dir), f"{work}/recipes")
    recipes = load_recipe_factors(spark, f"{work}/recipes")
    feed = _stream_of(spark, data_dir, "submitted_ratings", SUBMITTED_RATINGS)
    log = tables.rating_log(spark, data_dir)
    streams.run([streams.user_factor_stream(feed, log, recipes, AlsParams().rank, work)])
    users = streams.current_user_factors(spark, work)
    return recipes.select(F.lit("recipe").alias("side"), F.col("recipe_id").alias("id"), "features").unionByName(
        users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
    )


# Reference SQL (DuckDB dialect) for the final state of the streams, over views named after the tables.
RECIPE_RATING_COUNTS_SQL = """
SELECT recipe_id, count(*) AS submissions, avg(CAST(rating AS DOUBLE)) AS mean_rating,
       CAST(max(submitted_at) AS TIMESTAMP) AS last_submitted_at
FROM (SELECT DISTINCT * FROM submitted_ratings) GROUP BY recipe_id
"""

POPULAR_RECIPES_WITH_SUBMISSIONS_SQL = f"""
WITH grown AS ({LOG_WITH_SUBMISSIONS_SQL})
SELECT recipe_id, count(rating) AS num_reviews FROM grown WHERE recipe_id IS NOT NULL
GROUP BY recipe_id HAVING count(rating) >= 5
"""

PROFILE_WITH_SUBMISSIONS_SQL = f"WITH grown AS ({LOG_WITH_SUBMISSIONS_SQL}) {rating_profile_exact_sql('grown')}"

RATINGS_AFTER_REQUESTS_SQL = """
SELECT request_id, submission_id, r.user_id, recipe_id, rating, requested_at, submitted_at
FROM user_requests r JOIN (SELECT DISTINCT * FROM submitted_ratings) s
  ON r.user_id = s.user_id AND submitted_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS
"""
