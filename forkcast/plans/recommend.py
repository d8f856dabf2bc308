"""Whole recommendation jobs: grow the log, train once, serve a batch of requests.

Order of operations, each of which changes the answer if moved:

1. new ratings (seeds, submissions) join the log *before* popularity is
   counted, so they count toward the five-rating threshold;
2. the threshold is applied *before* the split, so a recipe may train on
   fewer than five rows;
3. candidates are cut at each request's depth *before* the catalog join and
   preference filters, and the top 20 is taken *after* them.

The log can be given as a DataFrame, in which case new rows are combined in
memory and nothing is written, or as a :class:`RatingLog`, in which case new
rows are appended to it first and training reads a fresh scan of the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.operators.model import (
    AlsParams,
    RatingModel,
    recommend_for_requests,
    split_ratings,
    train_rating_model,
    training_rows,
)
from forkcast.operators.fold_in import add_sums, best_recipes, rating_sums, solve_factors
from forkcast.operators.joins import join_checked
from forkcast.operators.onboarding import (
    chosen_cuisines,
    route_requests,
    seed_log_rows,
    starter_seeds,
    submitted_log_rows,
)
from forkcast.operators.serving import fill_lists, personalize
from forkcast.operators.stats import popular_rating_rows, popular_recipes
from forkcast.sources.rating_log import RatingLog
from forkcast.vocabulary import (
    K_NEW,
    K_RETURNING,
    MIN_RATINGS,
    SPLIT_SEED,
    TOP_N,
    TRAIN_FRACTION,
    USER_NEW,
    USER_RETURNING,
)


@dataclass(frozen=True)
class ServingSettings:
    """Settings of a serving job: model, split, threshold, depths and list length."""

    params: AlsParams = AlsParams()
    train_fraction: float = TRAIN_FRACTION
    seed: int = SPLIT_SEED
    min_ratings: int = MIN_RATINGS
    k_new: int = K_NEW
    k_returning: int = K_RETURNING
    n: int = TOP_N
    include_15_min: bool = False


@dataclass
class Served:
    """A batch's recommendations, the model that produced them, and the grown log behind it."""

    recommendations: DataFrame
    model: RatingModel
    split: DataFrame
    log: DataFrame


def grown_log(log: DataFrame | RatingLog, new_rows: DataFrame) -> DataFrame:
    """The log with ``new_rows`` added: appended and re-read, or combined in memory."""
    if isinstance(log, RatingLog):
        return log.append(new_rows).read(new_rows.sparkSession)
    return log.unionByName(new_rows)


def training_input_new_users(
    log: DataFrame, requests: DataFrame, starter: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Log plus seeds, limited to recipes popular in that union."""
    return popular_rating_rows(log.unionByName(seed_log_rows(requests, starter)), min_ratings)


def training_input_returning_users(
    log: DataFrame, submitted: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Log plus one row per distinct submission, limited to recipes popular in that union."""
    return popular_rating_rows(log.unionByName(submitted_log_rows(submitted)), min_ratings)


def fit_batch_model(rows: DataFrame, settings: ServingSettings) -> tuple[RatingModel, DataFrame]:
    """Threshold, split and fit one model on the grown log; returns the model and the split."""
    popular = popular_rating_rows(rows, settings.min_ratings)
    split = split_ratings(popular, settings.train_fraction, settings.seed)
    return train_rating_model(training_rows(split), settings.params), split


def serve_with(
    model: RatingModel,
    routed: DataFrame,
    catalog: DataFrame,
    settings: ServingSettings,
    carry: tuple[str, ...] = (),
    max_k: int | None = None,
) -> DataFrame:
    """Score the routed requests with ``model`` and personalize the candidates.

    ``max_k`` is the largest depth among the requests, if not that of all kinds.
    """
    max_k = max_k or max(settings.k_new, settings.k_returning)
    candidates = recommend_for_requests(model, routed, max_k, carry=("k", "cook_time", "spicy_pref", *carry))
    return personalize(candidates, routed, catalog, settings.n, settings.include_15_min, carry=carry)


def train_and_serve(
    rows: DataFrame,
    routed: DataFrame,
    catalog: DataFrame,
    settings: ServingSettings,
    carry: tuple[str, ...] = (),
    max_k: int | None = None,
) -> Served:
    """Threshold, split, fit one model, score the routed requests, personalize."""
    model, split = fit_batch_model(rows, settings)
    return Served(serve_with(model, routed, catalog, settings, carry, max_k), model, split, rows)


def recommend_new_users(
    log: DataFrame | RatingLog,
    requests: DataFrame,
    starter: DataFrame,
    catalog: DataFrame,
    settings: ServingSettings = ServingSettings(),
) -> Served:
    """Seed new users from their cuisines, retrain on log plus seeds, serve 20 each."""
    routed = route_requests(requests, settings.k_new, settings.k_returning).filter(
        F.col("user_type") == USER_NEW
    )
    rows = grown_log(log, seed_log_rows(requests, starter))
    return train_and_serve(rows, routed, catalog, settings, max_k=settings.k_new)


def recommend_returning_users(
    log: DataFrame | RatingLog,
    requests: DataFrame,
    catalog: DataFrame,
    submitted: DataFrame | None = None,
    settings: ServingSettings = ServingSettings(),
) -> Served:
    """Record submitted ratings, retrain on the grown log, serve 20 per returning request."""
    routed = route_requests(requests, settings.k_new, settings.k_returning).filter(
        F.col("user_type") == USER_RETURNING
    )
    if submitted is None:
        rows = log.read(requests.sparkSession) if isinstance(log, RatingLog) else log
    else:
        rows = grown_log(log, submitted_log_rows(submitted))
    return train_and_serve(rows, routed, catalog, settings, max_k=settings.k_returning)


def serve_requests(
    log: DataFrame | RatingLog,
    requests: DataFrame,
    starter: DataFrame,
    catalog: DataFrame,
    submitted: DataFrame,
    settings: ServingSettings = ServingSettings(),
) -> Served:
    """A mixed batch: seed new users, record submissions, train once, serve both kinds."""
    routed = route_requests(requests, settings.k_new, settings.k_returning)
    new_rows = seed_log_rows(requests, starter).unionByName(submitted_log_rows(submitted))
    rows = grown_log(log, new_rows)
    return train_and_serve(rows, routed, catalog, settings, carry=("user_type",))


def serve_full_lists(
    log: DataFrame | RatingLog,
    requests: DataFrame,
    starter: DataFrame,
    catalog: DataFrame,
    submitted: DataFrame,
    settings: ServingSettings = ServingSettings(),
) -> DataFrame:
    """``serve_requests``, with short lists filled up by the most rated recipes that fit the answers."""
    served = serve_requests(log, requests, starter, catalog, submitted, settings)
    return fill_lists(
        served.recommendations.checkpoint(),
        route_requests(requests, settings.k_new, settings.k_returning),
        popular_recipes(served.log, settings.min_ratings),
        catalog,
        settings.n,
        settings.include_15_min,
    )


def recommend_with_factors(
    recipe_factors: DataFrame,
    requests: DataFrame,
    starter: DataFrame,
    catalog: DataFrame,
    settings: ServingSettings = ServingSettings(),
) -> DataFrame:
    """Serve new users from saved ``(recipe_id, features)``, without training anything.

    A request's factors follow from its seed ratings. All requests that pick
    a cuisine share its seeds, so the sums are made once for each cuisine and added
    up for each request. A request whose seeds have no factors gets nothing.
    """
    rank = settings.params.rank
    seeds = rating_sums(starter_seeds(starter), recipe_factors, rank, "cuisine")
    chosen = join_checked(chosen_cuisines(requests).select("request_id", "cuisine"), seeds, "cuisine")
    factors = solve_factors(add_sums(chosen, rank, "request_id"), rank, "request_id", settings.params.reg_param)
    routed = route_requests(requests, settings.k_new, settings.k_returning)
    best = best_recipes(factors.checkpoint(), recipe_factors, settings.k_new, "request_id")
    return personalize(best.join(routed, "request_id"), routed, catalog, settings.n, settings.include_15_min)


# Reference SQL (DuckDB dialect) for the training inputs, over views named after the tables.
def _seed_rows_sql() -> str:
    from forkcast.operators.onboarding import SEED_RATINGS_SQL

    return f"SELECT user_id, recipe_id, rating FROM ({SEED_RATINGS_SQL})"


_SUBMISSION_ROWS_SQL = "SELECT user_id, recipe_id, rating FROM (SELECT DISTINCT * FROM submitted_ratings)"


def _popular_rows_sql(union_sql: str) -> str:
    return f"""
WITH grown AS ({union_sql})
SELECT user_id, recipe_id, rating FROM grown
WHERE recipe_id IN (SELECT recipe_id FROM grown WHERE recipe_id IS NOT NULL
                    GROUP BY recipe_id HAVING count(rating) >= 5)
"""


LOG_WITH_SEEDS_SQL = f"SELECT user_id, recipe_id, rating FROM rating_log UNION ALL {_seed_rows_sql()}"
LOG_WITH_SUBMISSIONS_SQL = f"SELECT user_id, recipe_id, rating FROM rating_log UNION ALL {_SUBMISSION_ROWS_SQL}"
TRAINING_INPUT_NEW_USERS_SQL = _popular_rows_sql(LOG_WITH_SEEDS_SQL)
TRAINING_INPUT_RETURNING_USERS_SQL = _popular_rows_sql(LOG_WITH_SUBMISSIONS_SQL)
POPULAR_RECIPES_WITH_SEEDS_SQL = f"""
WITH grown AS ({LOG_WITH_SEEDS_SQL})
SELECT recipe_id, count(rating) AS num_reviews FROM grown WHERE recipe_id IS NOT NULL
GROUP BY recipe_id HAVING count(rating) >= 5
"""
