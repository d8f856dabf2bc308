"""The whole serving job at sf0.01 checked against its own model's factors and the catalog."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forkcast.functions.preferences import fits_cook_time, fits_spice
from forkcast.operators.onboarding import route_requests
from forkcast.plans import recommend
from forkcast.sources import tables


@pytest.fixture(scope="module")
def served(spark, sf001):
    return recommend.serve_requests(
        tables.rating_log(spark, sf001),
        tables.user_requests(spark, sf001),
        tables.starter_recipes(spark, sf001),
        tables.recipe_catalog(spark, sf001),
        tables.submitted_ratings(spark, sf001),
    )


def test_ratings_are_the_models_dot_products(served):
    users = served.model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    items = served.model.itemFactors.select(F.col("id").alias("recipe_id"), F.col("features").alias("v"))
    checked = served.recommendations.join(users, "user_id").join(items, "recipe_id")
    assert checked.count() == served.recommendations.count()
    dot = F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    bad = checked.filter(F.abs(dot - F.col("rating")) > 1e-5 * F.greatest(F.abs(dot), F.lit(1.0)))
    assert bad.count() == 0


def test_rows_pass_filters_match_catalog_and_are_ranked(spark, sf001, served):
    recs = served.recommendations
    routed = route_requests(tables.user_requests(spark, sf001))
    answers = routed.select("request_id", "user_type", "cook_time", "spicy_pref")
    with_answers = recs.join(answers, ["request_id", "user_type"])
    assert with_answers.count() == recs.count()
    fits = fits_cook_time("cook_time", "time_to_cook") & fits_spice("spicy_pref", "spicy_or_no")
    assert with_answers.filter(~fits).count() == 0
    catalog = tables.recipe_catalog(spark, sf001).withColumn("recipe_id", F.col("recipe_id").cast("int"))
    fields = ["recipe_id", "name", "recipe_url", "time_to_cook", "spicy_or_no"]
    served_fields = recs.select(*fields).alias("s")
    known = catalog.select(*fields).distinct().alias("c")
    same_row = None
    for f in fields:
        cond = F.col(f"s.{f}").eqNullSafe(F.col(f"c.{f}"))
        same_row = cond if same_row is None else same_row & cond
    assert served_fields.join(known, same_row, "left_anti").count() == 0
    per_request = recs.groupBy("request_id").agg(F.count("*").alias("n"), F.max("rank").alias("top"))
    assert per_request.filter((F.col("n") > 20) | (F.col("n") != F.col("top"))).count() == 0
    order = Window.partitionBy("request_id").orderBy("rank")
    descending = recs.withColumn("previous", F.lag("rating").over(order)).filter(F.col("previous") < F.col("rating"))
    assert descending.count() == 0


@pytest.mark.parametrize("kind", ["new", "returning"])
def test_each_request_gets_the_list_its_factors_give(spark, sf001, kind):
    """Every list recomputed on its own: best k by dot product, catalog, answers, best 20."""
    log, requests = tables.rating_log(spark, sf001), tables.user_requests(spark, sf001)
    catalog = tables.recipe_catalog(spark, sf001)
    if kind == "new":
        served = recommend.recommend_new_users(log, requests, tables.starter_recipes(spark, sf001), catalog)
    else:
        served = recommend.recommend_returning_users(log, requests, catalog, tables.submitted_ratings(spark, sf001))
    users = {r.id: np.array(r.features, dtype=np.float64) for r in served.model.userFactors.collect()}
    items = served.model.itemFactors.orderBy("id").collect()
    ids, factors = np.array([r.id for r in items]), np.array([r.features for r in items], dtype=np.float64)
    fields = {}
    for row in catalog.collect():
        fields.setdefault(row.recipe_id, []).append(row)
    got = {}
    for row in served.recommendations.orderBy("request_id", "rank").collect():
        got.setdefault(row.request_id, []).append(row.recipe_id)
    depth = {"new": 50, "returning": 20}[kind]
    allowed = {1: {"30-minutes-or-less"}, 2: {"30-minutes-or-less", "60-minutes-or-less"}}
    answered = 0
    for request in requests.collect():
        if (request.user_type or "").lower() != kind or request.user_id not in users:
            assert request.request_id not in got
            continue
        scores = factors @ users[request.user_id]
        want = []
        for i in np.lexsort((ids, -scores))[:depth]:
            for row in fields.get(int(ids[i]), []):
                in_time = request.cook_time not in allowed or row.time_to_cook in allowed[request.cook_time]
                if in_time and (request.spicy_pref != 2 or row.spicy_or_no == "not spicy"):
                    want.append((int(ids[i]), scores[i]))
        served_ids = got.get(request.request_id, [])
        assert len(served_ids) == min(20, len(want))
        by_id = dict(zip(ids.tolist(), scores.tolist(), strict=True))
        # equal but for the order of scores that differ only by float rounding
        assert np.allclose([by_id[i] for i in served_ids], [s for _, s in want[:20]], atol=1e-5)
        answered += 1
    assert answered > 10
