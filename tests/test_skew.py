"""A recipe with a third of all rows: the shuffle fallback splits it off and stays correct."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F

from forkcast.operators import stats
from forkcast.operators.joins import hot_keys, join_checked
from tests.helpers import assert_same_rows

SKEW_SETTINGS = {
    "forkcast.broadcast.maxRows": "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def hot_log(spark):
    ids = spark.range(60_000)
    recipe = F.when(F.col("id") % 3 == 0, F.lit(409127)).otherwise((F.col("id") % 4001).cast("int"))
    return ids.select(
        (F.col("id") % 7919).cast("int").alias("user_id"),
        recipe.alias("recipe_id"),
        (1 + F.col("id") % 5).cast("float").alias("rating"),
    ).repartition(8)


def test_semi_join_fallback_is_correct_and_keeps_the_hot_recipe_out_of_the_shuffle(spark):
    log = hot_log(spark)
    expected = stats.popular_rating_rows(log).collect()
    with settings(spark, SKEW_SETTINGS):
        hot = [r.recipe_id for r in hot_keys(log, "recipe_id").collect()]
        shuffled = stats.popular_rating_rows(log)
        got = shuffled.collect()
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert hot == [409127]
    assert_same_rows(got, expected, "hot recipe")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_equals_the_plain_join(spark, how):
    big = hot_log(spark)
    small = spark.createDataFrame(
        [(409127, "hot"), (409127, "hot copy"), (5, "five"), (6, "six"), (99999, "unused")], "recipe_id int, label string"
    )
    want = big.join(small, "recipe_id", how).collect()
    with settings(spark, SKEW_SETTINGS):
        got = join_checked(big, small, "recipe_id", how).collect()
    assert_same_rows(got, want, how)


def test_profile_of_a_hot_recipe_is_exact(spark):
    log = hot_log(spark)
    row = stats.rating_profile(log, relative_error=0).collect()[0]
    assert row.total_ratings == 60_000
    assert row.distinct_recipes == 1 + log.filter(F.col("recipe_id") != 409127).select("recipe_id").distinct().count()
