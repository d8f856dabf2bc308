"""Physical plans: no Python per row, one scan for the profile, bounded top-k windows."""

from __future__ import annotations

import pytest

from forkcast.plans import jobs

BATCH_JOBS = [
    "raw_rating_audit", "typed_raw_ratings", "dropped_raw_ratings", "rating_profile", "popular_rating_rows",
    "repeated_rating_pairs", "uncatalogued_rated_recipes", "seed_ratings", "rejected_requests", "cuisine_demand",
    "training_input_new_users", "split_ratings", "most_rated_recipes", "top_rated_popular_recipes",
]


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = executed(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_profile_scans_the_log_once(spark, sf0001):
    plan = executed(jobs.rating_profile(spark, sf0001))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


def test_serving_ranks_with_a_group_limit(spark, sf0001):
    plan = executed(jobs.serve_requests(spark, sf0001))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
