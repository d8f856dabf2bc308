"""Collaborative filtering with MLlib's ALS.

Model: explicit-feedback matrix factorisation, rank 5, 20 alternating sweeps,
L2 penalty 0.15 scaled by each user's and recipe's rating count, non-negative
factors, no bias terms. MLlib trains it on blocked factor RDDs and
checkpoints the lineage every ``checkpoint_interval`` sweeps into the
session's shared checkpoint directory.

Repeatability. The split is a hash of ``(user_id, recipe_id, seed)``, so it
depends only on row values: it does not move when the input is
repartitioned, and every repeat of a pair lands on the same side. ALS gets
an explicit seed and explicit block counts, because both change the
factors. Unless they are set, the block counts follow from the number of
ratings, so the same ratings give the same blocks on any machine.

Cost. Scoring is users x recipes x rank, so requests are scored with
``recommendForUserSubset`` for the requested users only, and one model
serves a whole batch of requests.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkcast.operators.joins import join_checked
from forkcast.operators.onboarding import distinct_submissions
from forkcast.sources.workspace import shared_dir
from forkcast.vocabulary import SPLIT_SEED, TRAIN_FRACTION

SPLIT_BUCKETS = 10_000
SPLIT_MODULUS = 1_000_003

#: ALS blocks of each side where none are set: one for so many ratings, and so many at least.
BLOCK_RATINGS = 1_000_000
LEAST_BLOCKS = 10


@dataclass(frozen=True)
class AlsParams:
    """ALS settings; block counts are explicit so that reruns agree.

    Block counts left as ``None`` come from the session setting
    ``forkcast.als.blocks``, or else from the number of ratings. They are the
    parallelism of every sweep, and must stay the same between runs that
    should agree.
    """

    rank: int = 5
    max_iter: int = 20
    reg_param: float = 0.15
    nonnegative: bool = True
    seed: int = 42
    num_user_blocks: int | None = None
    num_item_blocks: int | None = None
    checkpoint_interval: int = 10


def _blocks(spark, given: int | None, ratings: int) -> int:
    conf = spark.conf.get("forkcast.als.blocks", None)
    return given or int(conf or max(LEAST_BLOCKS, -(-ratings // BLOCK_RATINGS)))


def pair_bucket(seed: int, buckets: int = SPLIT_BUCKETS) -> Column:
    """A bucket in [0, buckets) from user, recipe and seed, in 64-bit arithmetic."""
    mixed = (
        F.col("user_id").cast("bigint") * F.lit(7919)
        + F.col("recipe_id").cast("bigint") * F.lit(104729)
        + F.lit(seed).cast("bigint")
    )
    return F.pmod(mixed, F.lit(SPLIT_MODULUS)) % F.lit(buckets)


def split_ratings(
    rows: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED, method: str = "hash"
) -> DataFrame:
    """Every row with ``in_train``: about ``train_fraction`` of rows train, the rest are held out.

    ``method="hash"`` (the default) depends only on row values and the seed.
    ``method="random"`` draws per row, like ``randomSplit``; it is seeded but
    moves when the input is partitioned differently, so persist or write the
    split before using it for both training and evaluation.
    """
    if method == "random":
        return rows.withColumn("in_train", F.rand(seed) < F.lit(train_fraction))
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    cut = int(round(train_fraction * SPLIT_BUCKETS))
    return rows.withColumn("in_train", F.coalesce(pair_bucket(seed) < F.lit(cut), F.lit(False)))


def usable_ratings(rows: DataFrame) -> DataFrame:
    """Rows ALS can use: both ids present and a rating that is neither NULL nor NaN."""
    rating = F.col("rating")
    return rows.filter(
        F.col("user_id").isNotNull() & F.col("recipe_id").isNotNull() & rating.isNotNull() & ~F.isnan(rating)
    )


def training_rows(split: DataFrame) -> DataFrame:
    """The in-train side of a split with usable ratings, as ALS input columns."""
    return usable_ratings(split.filter("in_train")).select("user_id", "recipe_id", "rating")


def holdout_rows(split: DataFrame) -> DataFrame:
    """The held-out side of a split with usable ratings."""
    return usable_ratings(split.filter(~F.col("in_train"))).select("user_id", "recipe_id", "rating")


def als_estimator(params: AlsParams = AlsParams(), spark=None, ratings: int = 0) -> ALS:
    """The ALS estimator for ``params`` and a number of ``ratings``, which matters for block counts that are not set."""
    spark = spark or SparkSession.getActiveSession()
    return ALS(
        userCol="user_id",
        itemCol="recipe_id",
        ratingCol="rating",
        rank=params.rank,
        maxIter=params.max_iter,
        regParam=params.reg_param,
        nonnegative=params.nonnegative,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=params.seed,
        numUserBlocks=_blocks(spark, params.num_user_blocks, ratings),
        numItemBlocks=_blocks(spark, params.num_item_blocks, ratings),
        checkpointInterval=params.checkpoint_interval,
    )


@dataclass(frozen=True)
class EmptyModel:
    """What training returns when no rating is left to train on: it knows nobody and recommends nothing.

    It has the members of a fitted model that this library uses, so a young
    log gives empty results instead of an error.
    """

    spark: SparkSession
    rank: int

    @property
    def userFactors(self) -> DataFrame:
        return self.spark.createDataFrame([], "id int, features array<float>")

    @property
    def itemFactors(self) -> DataFrame:
        return self.userFactors

    def recommendForAllUsers(self, numItems: int) -> DataFrame:
        return self.spark.createDataFrame(
            [], "user_id int, recommendations array<struct<recipe_id: int, rating: float>>"
        )

    def recommendForUserSubset(self, dataset: DataFrame, numItems: int) -> DataFrame:
        return self.recommendForAllUsers(numItems)


RatingModel = ALSModel | EmptyModel


def train_rating_model(train: DataFrame, params: AlsParams = AlsParams()) -> RatingModel:
    """Fit ALS on ``(user_id, recipe_id, rating)`` rows; NULL and NaN ratings are left out.

    With no such row the result is an :class:`EmptyModel`.
    """
    shared_dir(train.sparkSession)
    rows = usable_ratings(train).select("user_id", "recipe_id", "rating")
    ratings = rows.count()
    if not ratings:
        return EmptyModel(train.sparkSession, params.rank)
    return als_estimator(params, train.sparkSession, ratings).fit(rows)


def model_factors(model: RatingModel) -> DataFrame:
    """All factors as ``(side, id, features)``, side being 'user' or 'recipe'."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("recipe").alias("side"), "id", "features")
    return users.unionByName(items)


def _flatten_lists(recs: DataFrame, key: str) -> DataFrame:
    """MLlib's nested top-k lists as one row per element with a 1-based rank.

    Each list is re-sorted by score descending, then smaller recipe id, so
    exact ties are ordered.
    """
    ordered = F.array_sort(
        "recommendations",
        lambda a, b: F.when(a["rating"] > b["rating"], -1)
        .when(a["rating"] < b["rating"], 1)
        .when(a["recipe_id"] < b["recipe_id"], -1)
        .when(a["recipe_id"] > b["recipe_id"], 1)
        .otherwise(0),
    )
    return recs.select(key, F.posexplode(ordered).alias("pos", "rec")).select(
        key,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("rec.recipe_id").alias("recipe_id"),
        F.col("rec.rating").cast("float").alias("rating"),
    )


def top_k_recommendations(model: RatingModel, k: int = 20) -> DataFrame:
    """For every user with factors, the ``k`` recipes with the highest u.v (unclamped)."""
    return _flatten_lists(model.recommendForAllUsers(k), "user_id")


def recommend_for_users(model: RatingModel, users: DataFrame, k: int) -> DataFrame:
    """Top-``k`` lists for the users in ``users`` only: ``(user_id, rank, recipe_id, rating)``."""
    return _flatten_lists(model.recommendForUserSubset(users.select("user_id").distinct(), k), "user_id")


def recommend_for_requests(
    model: RatingModel, routed: DataFrame, max_k: int, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Each routed request's best candidates at its own depth ``k`` (at most ``max_k``).

    Users are scored once at ``max_k``; each request then keeps its first
    ``k``. A request whose user has no factors gets no rows. ``carry`` names
    ``routed`` columns to keep on every row (the serving jobs carry the
    preference answers so that no second join is needed).
    """
    lists = recommend_for_users(model, routed, max_k)
    extra = [c for c in carry if c not in ("request_id", "user_id", "k")]
    return (
        join_checked(lists, routed.select("request_id", "user_id", "k", *extra), "user_id")
        .filter(F.col("rank") <= F.col("k"))
        .select("request_id", "rank", "user_id", "recipe_id", "rating", *(["k"] if "k" in carry else []), *extra)
    )


def with_predictions(model: RatingModel, rated: DataFrame, how: str = "inner") -> DataFrame:
    """``rated`` with the model's ``prediction`` u.v as a double, not clamped.

    Rows whose user or recipe has no factors go, or stay with a NULL where
    ``how`` is "left". The factors join as checked sides, so a recipe with a
    large share of all ratings is not shuffled to one task.
    """
    recipes = model.itemFactors.select(F.col("id").alias("recipe_id"), F.col("features").alias("recipe_factors"))
    users = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("user_factors"))
    known = join_checked(join_checked(rated, recipes, "recipe_id", how), users, "user_id", how)
    products = F.zip_with("user_factors", "recipe_factors", lambda u, v: u.cast("double") * v)
    prediction = F.aggregate(products, F.lit(0.0), lambda total, product: total + product)
    return known.select(*rated.columns, prediction.alias("prediction"))


def predict_holdout(model: RatingModel, split: DataFrame) -> DataFrame:
    """Held-out rows the model can score, with ``prediction = u.v`` as float."""
    scored = with_predictions(model, holdout_rows(split))
    return scored.withColumn("prediction", F.col("prediction").cast("float"))


def evaluate_holdout_rmse(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """RMSE of the predictions, and of always predicting the mean training rating.

    The training mean is a scalar subquery projected onto every scored row,
    so both errors come from one aggregate over the predictions.
    """
    train_mean = usable_ratings(train).select(F.avg(F.col("rating").cast("double"))).scalar()
    scored = predictions.select(
        (F.col("prediction").cast("double") - F.col("rating").cast("double")).alias("err"),
        (train_mean - F.col("rating").cast("double")).alias("baseline_err"),
    )
    return scored.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.sqrt(F.avg(F.col("baseline_err") * F.col("baseline_err"))).alias("baseline_rmse"),
    )


def error_by_month(model: RatingModel, train: DataFrame, submitted: DataFrame) -> DataFrame:
    """The model's error on ratings submitted in each month (UTC), against predicting the mean training rating.

    Each submission counts once, if it gives 1 to 5 stars. ``ratings_scored``
    are those whose user and recipe the model knows; without any, both
    errors are NULL.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int"))
    stars = F.col("rating").between(1, 5) & F.col("submitted_at").isNotNull()
    rated = distinct_submissions(submitted.filter(stars)).select(
        F.trunc(day, "month").alias("month"), "user_id", "recipe_id", F.col("rating").cast("double").alias("rating")
    )
    train_mean = usable_ratings(train).select(F.avg(F.col("rating").cast("double"))).scalar()
    scored = with_predictions(model, rated, "left").select(
        "month",
        (F.col("prediction") - F.col("rating")).alias("err"),
        F.when(F.col("prediction").isNotNull(), train_mean - F.col("rating")).alias("baseline_err"),
    )
    return scored.groupBy("month").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("err").alias("ratings_scored"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.sqrt(F.avg(F.col("baseline_err") * F.col("baseline_err"))).alias("baseline_rmse"),
    )


def activity_bucket(count: Column) -> Column:
    """Users by number of training ratings: '1', '2-4', '5-19', '20+'."""
    return (
        F.when(count >= 20, F.lit("20+"))
        .when(count >= 5, F.lit("5-19"))
        .when(count >= 2, F.lit("2-4"))
        .otherwise(F.lit("1"))
    )


def holdout_rmse_by_user_activity(predictions: DataFrame, train: DataFrame) -> DataFrame:
    """Holdout error per bucket of user activity, against the mean-rating baseline.

    Shows where the model gains on or loses to always predicting the mean:
    users with a handful of training ratings get noisy factors.
    """
    usable = usable_ratings(train)
    train_mean = usable.select(F.avg(F.col("rating").cast("double"))).scalar()
    activity = usable.groupBy("user_id").agg(F.count(F.lit(1)).alias("train_ratings"))
    scored = join_checked(predictions, activity, "user_id").select(
        "user_id",
        activity_bucket(F.col("train_ratings")).alias("activity"),
        (F.col("prediction").cast("double") - F.col("rating").cast("double")).alias("err"),
        (train_mean - F.col("rating").cast("double")).alias("baseline_err"),
    )
    return scored.groupBy("activity").agg(
        F.count_distinct("user_id").alias("users"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.sqrt(F.avg(F.col("baseline_err") * F.col("baseline_err"))).alias("baseline_rmse"),
    )


def top_k_overlap(first: RatingModel, second: RatingModel, k: int = 20) -> DataFrame:
    """How much two models agree on each user's top ``k``: one row summarising all shared users.

    ``users`` counts users with factors in both models; ``mean_overlap`` is
    the mean share of a user's ``k`` recipes that both lists contain, and
    ``identical_share`` the share of users whose two lists hold the same
    recipes.
    """
    a = top_k_recommendations(first, k).select("user_id", "recipe_id")
    b = top_k_recommendations(second, k).select("user_id", "recipe_id", F.lit(1).alias("shared"))
    sizes = a.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))
    common = a.join(b, ["user_id", "recipe_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("common"))
    users_b = b.select("user_id").distinct()
    per_user = (
        join_checked(sizes, users_b, "user_id", "left_semi")
        .join(common, "user_id", "left")
        .select("user_id", (F.coalesce("common", F.lit(0)) / F.col("listed")).alias("overlap"))
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("overlap").alias("mean_overlap"),
        F.avg((F.col("overlap") == 1).cast("double")).alias("identical_share"),
    )


def evaluate_lists(lists: DataFrame, split: DataFrame, liked: float = 4, n: int = 20) -> DataFrame:
    """Do users find what they like in their lists? One row over the users with a list and a target.

    A user's targets are the recipes that held-out rows rate ``liked`` or
    more. ``recall`` is the mean share of them that the user's list holds;
    ``popular_recall`` is the same if everybody got the ``n`` recipes with the
    most training rows. Both are NULL without such users.
    """
    targets = holdout_rows(split).filter(F.col("rating") >= liked).select("user_id", "recipe_id").distinct()
    counts = training_rows(split).groupBy("recipe_id").agg(F.count(F.lit(1)).alias("rows"))
    popular = counts.orderBy(F.desc("rows"), F.asc("recipe_id")).limit(n).select("recipe_id", F.lit(1).alias("popular"))
    wanted = join_checked(targets, lists.select("user_id").distinct(), "user_id", "left_semi")
    found = wanted.join(F.broadcast(popular), "recipe_id", "left").join(
        lists.select("user_id", "recipe_id", F.lit(1).alias("listed")), ["user_id", "recipe_id"], "left"
    )
    shares = found.groupBy("user_id").agg(
        (F.count("listed") / F.count(F.lit(1))).alias("recall"), (F.count("popular") / F.count(F.lit(1))).alias("popular_recall")
    )
    return shares.agg(
        F.count(F.lit(1)).alias("users_scored"), F.avg("recall").alias("recall"), F.avg("popular_recall").alias("popular_recall")
    )


def fold_column(folds: int, seed: int) -> Column:
    """Fold number in [0, folds) from the pair hash, so a pair's rows share a fold."""
    return (pair_bucket(seed + 1, SPLIT_MODULUS) % F.lit(folds)).cast("int")


def tune_rating_model(
    train: DataFrame,
    ranks: tuple[int, ...] = (5, 10),
    reg_params: tuple[float, ...] = (0.05, 0.15),
    folds: int = 3,
    params: AlsParams = AlsParams(),
    parallelism: int = 1,
) -> DataFrame:
    """Cross-validated mean held-out RMSE for each (rank, reg_param) point.

    Folds are by pair hash, so the rows of one user-recipe pair share a fold.
    Rows the model cannot score are left out of the error. One model is fitted
    for each point and fold, ``parallelism`` of them at a time, all from one
    written copy of the rows. ``is_best`` marks the smallest mean RMSE (ties:
    smaller rank, then smaller reg_param). A fold without a scored row has no
    error; a point without any has a NULL mean and is never the best.
    """
    shared_dir(train.sparkSession)
    rows = usable_ratings(train).select("user_id", "recipe_id", "rating", fold_column(folds, params.seed).alias("fold"))
    rows = rows.checkpoint()
    grid = [(rank, reg_param) for rank in ranks for reg_param in reg_params]

    def error(task: tuple[int, float, int]) -> float | None:
        rank, reg_param, fold = task
        split = rows.withColumn("in_train", F.col("fold") != fold)
        model = train_rating_model(training_rows(split), replace(params, rank=rank, reg_param=reg_param))
        miss = F.col("prediction").cast("double") - F.col("rating").cast("double")
        return predict_holdout(model, split).agg(F.sqrt(F.avg(miss * miss))).first()[0]

    with ThreadPoolExecutor(parallelism) as pool:
        errors = list(pool.map(error, [(*point, fold) for point in grid for fold in range(folds)]))
    points = []
    for i, point in enumerate(grid):
        known = [e for e in errors[i * folds : (i + 1) * folds] if e is not None]
        points.append((*point, sum(known) / len(known) if known else None))
    best = min((p for p in points if p[2] is not None), key=lambda p: (p[2], p[0], p[1]), default=None)
    result = [(*point, point == best) for point in points]
    return train.sparkSession.createDataFrame(
        result, "rank int, reg_param double, mean_rmse double, is_best boolean"
    )


# Reference SQL (DuckDB dialect) for the split of the popular log rows.
SPLIT_RATINGS_SQL = """
WITH popular AS (
  SELECT user_id, recipe_id, rating FROM rating_log
  WHERE recipe_id IN (SELECT recipe_id FROM rating_log WHERE recipe_id IS NOT NULL
                      GROUP BY recipe_id HAVING count(rating) >= 5))
SELECT user_id, recipe_id, rating,
  coalesce((((CAST(user_id AS BIGINT) * 7919 + CAST(recipe_id AS BIGINT) * 104729 + 42) % 1000003
             + 1000003) % 1000003) % 10000 < 8000, false) AS in_train
FROM popular
"""
