"""Profiling the rating log.

All statistics are aggregates the optimizer can split into a map-side
partial and a final merge, so a recipe holding a third of the log never
lands in one task as raw rows: each task first folds its rows per key.

``key_stats`` is the heart of the profile. It groups the log once by two
grouping sets, ``(recipe_id)`` and ``(user_id)``, so one scan and one shuffle
yield both the per-recipe counts and the distinct users. Everything in
``rating_profile`` is then a small aggregate over those per-key rows, and
the streaming profile merges per-key rows of new ratings into the same
shape.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.operators.joins import join_checked
from forkcast.vocabulary import MIN_RATINGS

RECIPE_SET = 1  # grouping_id of the (recipe_id) grouping set
USER_SET = 2  # grouping_id of the (user_id) grouping set

PROFILE_COLUMNS = (
    "total_ratings",
    "distinct_recipes",
    "distinct_users",
    "mean_rating",
    "mean_ratings_per_recipe",
    "median_ratings_per_recipe",
)


def key_stats(log: DataFrame) -> DataFrame:
    """Per-recipe and per-user partial statistics from one grouping-sets pass.

    Columns: ``gid`` (1 = recipe row, 2 = user row), ``recipe_id``,
    ``user_id``, ``rows`` (all rows), ``rated`` (non-NULL ratings) and
    ``rating_sum`` (sum of ratings as double; NaN propagates).
    """
    return log.groupingSets(
        [[F.col("recipe_id")], [F.col("user_id")]], "recipe_id", "user_id"
    ).agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
    )


def median_of(column: str, relative_error: float) -> Column:
    """Lower median of the named column, exact when ``relative_error`` is 0.

    Exact: the smallest value with at least half the values at or below it.
    Spark keeps a value -> frequency map for it, so memory grows with the
    number of distinct values, not with the number of rows. Otherwise an
    actual element whose rank is within ``relative_error * n`` of the middle,
    from a mergeable quantile sketch.
    """
    if relative_error <= 0:
        return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{column}`)").cast("bigint")
    return F.percentile_approx(column, 0.5, int(round(1 / relative_error))).cast("bigint")


def profile_from_key_stats(stats: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """The six-figure profile from ``key_stats`` rows (or a merge of several)."""
    recipe_row = F.col("gid") == RECIPE_SET
    user_row = F.col("gid") == USER_SET
    per_recipe = stats.select(
        F.when(recipe_row, F.col("rows")).alias("recipe_rows"),
        F.when(recipe_row, F.col("rated")).alias("recipe_rated"),
        F.when(recipe_row, F.col("rating_sum")).alias("recipe_rating_sum"),
        (recipe_row & F.col("recipe_id").isNotNull()).alias("is_recipe"),
        (user_row & F.col("user_id").isNotNull()).alias("is_user"),
    )
    return per_recipe.agg(
        F.coalesce(F.sum("recipe_rows"), F.lit(0)).cast("bigint").alias("total_ratings"),
        F.count_if(F.col("is_recipe")).alias("distinct_recipes"),
        F.count_if(F.col("is_user")).alias("distinct_users"),
        F.try_divide(F.sum("recipe_rating_sum"), F.sum("recipe_rated")).cast("double").alias("mean_rating"),
        F.avg("recipe_rated").cast("double").alias("mean_ratings_per_recipe"),
        median_of("recipe_rows", relative_error).alias("median_ratings_per_recipe"),
    )


def rating_profile(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Total ratings, distinct recipes and users, mean rating, and the mean and
    (approximate) median number of ratings per recipe, as one row from one scan."""
    return profile_from_key_stats(key_stats(log), relative_error)


def total_ratings(log: DataFrame) -> DataFrame:
    """One row: the number of log rows, NULL and NaN ratings included."""
    return log.agg(F.count(F.lit(1)).alias("total_ratings"))


def distinct_recipes(log: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL recipe ids."""
    return log.agg(F.count_distinct("recipe_id").alias("distinct_recipes"))


def distinct_users(log: DataFrame) -> DataFrame:
    """One row: the number of distinct non-NULL user ids."""
    return log.agg(F.count_distinct("user_id").alias("distinct_users"))


def approx_distinct_counts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and recipes (``rsd`` = relative std. dev.)."""
    return log.agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
        F.approx_count_distinct("recipe_id", rsd).alias("approx_recipes"),
    )


def mean_rating(log: DataFrame) -> DataFrame:
    """Mean over all non-NULL ratings (not a mean of recipe means); NaN propagates."""
    return log.agg(F.avg(F.col("rating").cast("double")).alias("mean_rating"))


def ratings_per_recipe(log: DataFrame) -> DataFrame:
    """Per recipe: non-NULL ratings (NaN counts) and all rows."""
    return log.groupBy("recipe_id").agg(
        F.count("rating").alias("ratings"), F.count(F.lit(1)).alias("rows_total")
    )


def mean_ratings_per_recipe(log: DataFrame) -> DataFrame:
    """One row: mean number of non-NULL ratings over the recipes in the log."""
    per_recipe = log.groupBy("recipe_id").agg(F.count("rating").alias("n"))
    return per_recipe.agg(F.avg("n").cast("double").alias("mean_ratings_per_recipe"))


def median_ratings_per_recipe(log: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Median number of rows per recipe, as an actual count (exact at error 0)."""
    per_recipe = log.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("n"))
    return per_recipe.agg(median_of("n", relative_error).alias("median_ratings_per_recipe"))


def ratings_per_user(log: DataFrame) -> DataFrame:
    """Per user: number of rows, whatever the rating."""
    return log.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))


def mean_ratings_per_user(log: DataFrame) -> DataFrame:
    """One row: mean number of rows per non-NULL user."""
    per_user = log.filter(F.col("user_id").isNotNull()).groupBy("user_id").count()
    return per_user.agg(F.avg("count").cast("double").alias("mean_ratings_per_user"))


def mean_rating_by(log: DataFrame, key: str) -> DataFrame:
    """Per ``key`` (user_id or recipe_id): mean of non-NULL ratings and their number."""
    return log.groupBy(key).agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.count("rating").alias("ratings"),
    )


def popular_recipes(log: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Recipes with at least ``min_ratings`` rating rows (not distinct users)."""
    return (
        log.filter(F.col("recipe_id").isNotNull())
        .groupBy("recipe_id")
        .agg(F.count("rating").alias("num_reviews"))
        .filter(F.col("num_reviews") >= min_ratings)
    )


def popular_rating_rows(log: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """The log's rows of popular recipes, repeats kept, columns in log order.

    A semi-join against the popular set; the set is broadcast when its size
    check passes, so the log itself is never shuffled for it.
    """
    popular = popular_recipes(log, min_ratings).select("recipe_id")
    return join_checked(log, popular, "recipe_id", "left_semi").select(*log.columns)


def _ranked(df: DataFrame, order: Iterable[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` (top-k, then number)."""
    order = list(order)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def most_rated_recipes(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` recipes with the most rows, ties by smaller id, ranked from 1."""
    counts = log.filter(F.col("recipe_id").isNotNull()).groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("ratings")
    )
    ranked = _ranked(counts, [F.desc("ratings"), F.asc("recipe_id")], n)
    return ranked.select("rank", "recipe_id", "ratings")


def top_rated_popular_recipes(log: DataFrame, min_ratings: int = MIN_RATINGS, n: int = 20) -> DataFrame:
    """Best mean rating among recipes with ``min_ratings`` usable (non-NULL, non-NaN) ratings."""
    rating = F.col("rating")
    usable = log.filter(rating.isNotNull() & ~F.isnan(rating))
    per_recipe = (
        usable.groupBy("recipe_id")
        .agg(F.avg(rating.cast("double")).alias("mean_rating"), F.count(F.lit(1)).alias("ratings"))
        .filter(F.col("ratings") >= min_ratings)
    )
    ranked = _ranked(per_recipe, [F.desc("mean_rating"), F.desc("ratings"), F.asc("recipe_id")], n)
    return ranked.select("rank", "recipe_id", "mean_rating", "ratings")


def most_rated_recipe_name(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows of the single most-rated recipe (several if the catalog repeats it)."""
    top = most_rated_recipes(log, 1).select("recipe_id", "ratings")
    names = catalog.select(F.col("recipe_id").alias("catalog_id"), "name")
    return (
        names.join(F.broadcast(top), names["catalog_id"] == top["recipe_id"].cast("bigint"))
        .select("recipe_id", "ratings", "name")
    )


def recipe_names(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog ``(recipe_id, name)`` rows for the ids in ``ids`` (one column ``recipe_id``).

    Repeated ids do not repeat rows, repeated catalog rows each appear.
    """
    wanted = ids.select(F.col("recipe_id").cast("bigint").alias("recipe_id")).distinct()
    return join_checked(catalog, wanted, "recipe_id", "left_semi").select("recipe_id", "name")


def repeated_rating_pairs(log: DataFrame) -> DataFrame:
    """(user, recipe) pairs rated more than once; each repeat counts toward training.

    The distinct count is planned as a map-side fold per (user, recipe,
    rating) and then per pair, all in code-generated hash aggregates; NaN
    counts as one value and -0.0 as 0.
    """
    return (
        log.groupBy("user_id", "recipe_id")
        .agg(F.count(F.lit(1)).alias("ratings"), F.count_distinct("rating").alias("distinct_ratings"))
        .filter(F.col("ratings") > 1)
    )


def uncatalogued_rated_recipes(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rated recipes the catalog lacks; their recommendations vanish at the catalog join."""
    counts = log.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("ratings"))
    known = catalog.select(F.col("recipe_id").alias("catalog_id")).distinct()
    return counts.join(
        known, counts["recipe_id"].cast("bigint") == known["catalog_id"], "left_anti"
    ).filter(F.col("recipe_id").isNotNull())


def repeated_catalog_recipes(catalog: DataFrame) -> DataFrame:
    """Catalog ids with several rows, and how many distinct versions those rows are."""
    versions = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("recipe_id")
        .agg(F.sum("copies").alias("catalog_rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("catalog_rows") > 1)
    )


def preference_label_audit(catalog: DataFrame) -> DataFrame:
    """Label pairs in the catalog, their frequency, and which answers let them through."""
    from forkcast.functions.preferences import fits_cook_time, fits_spice

    pairs = catalog.groupBy("time_to_cook", "spicy_or_no").agg(F.count(F.lit(1)).alias("catalog_rows"))
    return pairs.select(
        "time_to_cook",
        "spicy_or_no",
        "catalog_rows",
        fits_cook_time(F.lit(1), "time_to_cook").alias("fits_30"),
        fits_cook_time(F.lit(2), "time_to_cook").alias("fits_60"),
        fits_spice(F.lit(2), "spicy_or_no").alias("fits_no_spicy"),
    )


def preview(df: DataFrame, n: int = 20, order_by: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in a defined order when ``order_by`` names columns (NULLs first)."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)


def rating_value_histogram(log: DataFrame) -> DataFrame:
    """How often each rating value occurs, and whether it lies in the 1-5 star range.

    Cleaning and appends never check the range, so this is where values such
    as 0, 9, 55 or -2 become visible. NULL and NaN form groups of their own.
    """
    rating = F.col("rating")
    return log.groupBy("rating").agg(F.count(F.lit(1)).alias("rows")).select(
        "rating", "rows", F.coalesce((rating >= 1) & (rating <= 5), F.lit(False)).alias("in_star_range")
    )


def rating_log_preview(log: DataFrame, n: int = 40) -> DataFrame:
    """The first ``n`` rows by user, recipe, rating (NULLs first, NaN after numbers)."""
    return preview(log, n, ("user_id", "recipe_id", "rating"))


def recipe_name_sql(catalog: DataFrame, recipe_id: int) -> DataFrame:
    """The name lookup as a parameterised SQL query over the catalog DataFrame."""
    return catalog.sparkSession.sql(
        "SELECT recipe_id, name FROM {catalog} WHERE recipe_id = :recipe_id",
        args={"recipe_id": recipe_id},
        catalog=catalog,
    )


# Reference SQL (DuckDB dialect) over a view rating_log, and recipe_catalog where named.
_PER_RECIPE_ROWS = "SELECT recipe_id, count(*) AS n FROM rating_log GROUP BY recipe_id"


def rating_profile_exact_sql(table: str) -> str:
    """The six-figure profile of ``table`` (exact lower median) as DuckDB SQL."""
    return f"""
SELECT
  (SELECT count(*) FROM {table}) AS total_ratings,
  (SELECT count(DISTINCT recipe_id) FROM {table}) AS distinct_recipes,
  (SELECT count(DISTINCT user_id) FROM {table}) AS distinct_users,
  (SELECT avg(CAST(rating AS DOUBLE)) FROM {table}) AS mean_rating,
  (SELECT avg(c) FROM (SELECT count(rating) AS c FROM {table} GROUP BY recipe_id)) AS mean_ratings_per_recipe,
  (SELECT CAST(quantile_disc(n, 0.5) AS BIGINT)
   FROM (SELECT recipe_id, count(*) AS n FROM {table} GROUP BY recipe_id)) AS median_ratings_per_recipe
"""


RATING_PROFILE_EXACT_SQL = rating_profile_exact_sql("rating_log")

TOTAL_RATINGS_SQL = "SELECT count(*) AS total_ratings FROM rating_log"
DISTINCT_RECIPES_SQL = "SELECT count(DISTINCT recipe_id) AS distinct_recipes FROM rating_log"
DISTINCT_USERS_SQL = "SELECT count(DISTINCT user_id) AS distinct_users FROM rating_log"
MEAN_RATING_SQL = "SELECT avg(CAST(rating AS DOUBLE)) AS mean_rating FROM rating_log"
RATINGS_PER_RECIPE_SQL = (
    "SELECT recipe_id, count(rating) AS ratings, count(*) AS rows_total FROM rating_log GROUP BY recipe_id"
)
MEAN_RATINGS_PER_RECIPE_SQL = (
    "SELECT avg(c) AS mean_ratings_per_recipe FROM (SELECT count(rating) AS c FROM rating_log GROUP BY recipe_id)"
)
MEDIAN_RATINGS_PER_RECIPE_EXACT_SQL = (
    f"SELECT CAST(quantile_disc(n, 0.5) AS BIGINT) AS median_ratings_per_recipe FROM ({_PER_RECIPE_ROWS})"
)
RATINGS_PER_USER_SQL = "SELECT user_id, count(*) AS ratings FROM rating_log GROUP BY user_id"
MEAN_RATINGS_PER_USER_SQL = (
    "SELECT avg(c) AS mean_ratings_per_user FROM "
    "(SELECT count(*) AS c FROM rating_log WHERE user_id IS NOT NULL GROUP BY user_id)"
)
MEAN_RATING_BY_RECIPE_SQL = (
    "SELECT recipe_id, avg(CAST(rating AS DOUBLE)) AS mean_rating, count(rating) AS ratings "
    "FROM rating_log GROUP BY recipe_id"
)
MEAN_RATING_BY_USER_SQL = (
    "SELECT user_id, avg(CAST(rating AS DOUBLE)) AS mean_rating, count(rating) AS ratings "
    "FROM rating_log GROUP BY user_id"
)
POPULAR_RECIPES_SQL = (
    "SELECT recipe_id, count(rating) AS num_reviews FROM rating_log "
    "WHERE recipe_id IS NOT NULL GROUP BY recipe_id HAVING count(rating) >= 5"
)
POPULAR_RATING_ROWS_SQL = (
    "SELECT user_id, recipe_id, rating FROM rating_log "
    f"WHERE recipe_id IN (SELECT recipe_id FROM ({POPULAR_RECIPES_SQL}))"
)
MOST_RATED_RECIPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ratings DESC, recipe_id) AS INTEGER) AS rank, recipe_id, ratings
FROM (SELECT recipe_id, count(*) AS ratings FROM rating_log WHERE recipe_id IS NOT NULL GROUP BY recipe_id)
ORDER BY ratings DESC, recipe_id LIMIT 20
"""
TOP_RATED_POPULAR_RECIPES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, ratings DESC, recipe_id) AS INTEGER) AS rank,
       recipe_id, mean_rating, ratings
FROM (SELECT recipe_id, avg(CAST(rating AS DOUBLE)) AS mean_rating, count(*) AS ratings
      FROM rating_log WHERE rating IS NOT NULL AND NOT isnan(rating)
      GROUP BY recipe_id HAVING count(*) >= 5)
ORDER BY mean_rating DESC, ratings DESC, recipe_id LIMIT 20
"""
MOST_RATED_RECIPE_NAME_SQL = """
WITH top AS (SELECT recipe_id, count(*) AS ratings FROM rating_log WHERE recipe_id IS NOT NULL
             GROUP BY recipe_id ORDER BY ratings DESC, recipe_id LIMIT 1)
SELECT top.recipe_id, top.ratings, c.name FROM top JOIN recipe_catalog c ON c.recipe_id = top.recipe_id
"""
REPEATED_RATING_PAIRS_SQL = """
SELECT user_id, recipe_id, count(*) AS ratings, count(DISTINCT rating) AS distinct_ratings
FROM rating_log GROUP BY user_id, recipe_id HAVING count(*) > 1
"""
UNCATALOGUED_RATED_RECIPES_SQL = """
SELECT recipe_id, count(*) AS ratings FROM rating_log
WHERE recipe_id IS NOT NULL AND CAST(recipe_id AS BIGINT) NOT IN (SELECT recipe_id FROM recipe_catalog)
GROUP BY recipe_id
"""
REPEATED_CATALOG_RECIPES_SQL = """
SELECT recipe_id, sum(copies) AS catalog_rows, count(*) AS versions
FROM (SELECT recipe_id, name, recipe_url, time_to_cook, spicy_or_no, count(*) AS copies
      FROM recipe_catalog GROUP BY ALL)
GROUP BY recipe_id HAVING sum(copies) > 1
"""
PREFERENCE_LABEL_AUDIT_SQL = """
SELECT time_to_cook, spicy_or_no, count(*) AS catalog_rows,
       coalesce(time_to_cook = '30-minutes-or-less', false) AS fits_30,
       coalesce(time_to_cook IN ('30-minutes-or-less', '60-minutes-or-less'), false) AS fits_60,
       coalesce(spicy_or_no = 'not spicy', false) AS fits_no_spicy
FROM recipe_catalog GROUP BY time_to_cook, spicy_or_no
"""
RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS rows, coalesce(rating >= 1 AND rating <= 5 AND NOT isnan(rating), false) AS in_star_range
FROM rating_log GROUP BY rating
"""
RATING_LOG_PREVIEW_SQL = """
SELECT user_id, recipe_id, rating FROM rating_log
ORDER BY user_id NULLS FIRST, recipe_id NULLS FIRST, rating NULLS FIRST LIMIT 40
"""
