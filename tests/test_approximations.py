"""Approximate statistics on the sf0.01 and odd tables, against their exact versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from forkcast.operators import stats
from forkcast.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    log = tables.rating_log(spark, f"{data_root}/{folder}")
    approx = stats.approx_distinct_counts(log).collect()[0]
    users = stats.distinct_users(log).collect()[0][0]
    recipes = stats.distinct_recipes(log).collect()[0][0]
    assert abs(approx.approx_users - users) <= 0.05 * users
    assert abs(approx.approx_recipes - recipes) <= 0.05 * recipes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_is_exact_but_for_the_median_rank(spark, data_root, folder):
    log = tables.rating_log(spark, f"{data_root}/{folder}")
    approx = stats.rating_profile(log).collect()[0]
    exact = stats.rating_profile(log, relative_error=0).collect()[0]
    for name in ("total_ratings", "distinct_recipes", "distinct_users", "mean_ratings_per_recipe"):
        assert approx[name] == exact[name]
    assert approx.mean_rating == pytest.approx(exact.mean_rating, rel=1e-12)
    counts = sorted(r["n"] for r in log.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(counts)
    positions = [p for p, c in enumerate(counts, start=1) if c == approx.median_ratings_per_recipe]
    assert positions and min(abs(p - math.ceil(n / 2)) for p in positions) <= 0.01 * n
