"""The onboarding picks, renewed from how their recipes are rated today."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.functions.parsing import as_column
from forkcast.operators.joins import join_checked
from forkcast.vocabulary import CUISINE_CODES


def uniform_cuisine(cuisine: Column | str) -> Column:
    """Lower case, no surrounding spaces, and a hyphen for each inner run of spaces."""
    return F.regexp_replace(F.trim(F.lower(as_column(cuisine))), " +", "-")


def is_known_cuisine(cuisine: Column | str) -> Column:
    """Whether users can choose the cuisine once its name is uniform; false for NULL."""
    return F.coalesce(uniform_cuisine(cuisine).isin(*CUISINE_CODES.values()), F.lit(False))


def refresh_starters(starter: DataFrame, log: DataFrame) -> DataFrame:
    """One pick per recipe and known cuisine, with the mean of the recipe's ratings from 1 to 5 in the log.

    The mean is NULL where the log has no such rating. The old value plays no
    part, so refreshing twice changes nothing.
    """
    picks = starter.filter(is_known_cuisine("cuisine")).select("recipe_id", uniform_cuisine("cuisine").alias("cuisine"))
    rated = log.filter(F.col("rating").between(1, 5)).select(F.col("recipe_id").cast("bigint").alias("recipe_id"), "rating")
    means = (
        join_checked(rated, picks.select("recipe_id").distinct(), "recipe_id", "left_semi")
        .groupBy("recipe_id")
        .agg(F.avg(F.col("rating").cast("double")).alias("sum_of_average_rating"))
    )
    return picks.distinct().join(means, "recipe_id", "left").select("recipe_id", "cuisine", "sum_of_average_rating")


def unreachable_starters(starter: DataFrame) -> DataFrame:
    """The picks, unchanged, whose cuisine no answer stands for."""
    return starter.filter(~is_known_cuisine("cuisine"))


# Reference SQL (DuckDB dialect) over the views starter_recipes and rating_log.
REFRESH_STARTERS_SQL = f"""
WITH picks AS (
  SELECT DISTINCT recipe_id, regexp_replace(trim(lower(cuisine), ' '), ' +', '-', 'g') AS cuisine FROM starter_recipes)
SELECT recipe_id, cuisine,
  (SELECT avg(CAST(rating AS DOUBLE)) FROM rating_log r
   WHERE r.recipe_id = p.recipe_id AND rating BETWEEN 1 AND 5) AS sum_of_average_rating
FROM picks p WHERE cuisine IN ({", ".join(f"'{name}'" for name in CUISINE_CODES.values())})
"""
