"""Statistics, onboarding and serving on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from forkcast.operators import onboarding, serving, stats
from forkcast.sources.schemas import RATING_LOG, RECIPE_CATALOG, STARTER_RECIPES, USER_REQUESTS


def log_of(spark, rows):
    return spark.createDataFrame(rows, RATING_LOG)


def counts_log(spark, counts):
    """A log where recipe i has counts[i] ratings."""
    rows = [(u, recipe, 4.0) for recipe, n in enumerate(counts, start=1) for u in range(n)]
    return log_of(spark, rows)


def test_lower_median_exact_and_empty(spark):
    exact = stats.median_ratings_per_recipe(counts_log(spark, [1, 2, 3, 4]), relative_error=0)
    assert exact.collect()[0][0] == 2
    odd = stats.median_ratings_per_recipe(counts_log(spark, [3, 1, 2]), relative_error=0)
    assert odd.collect()[0][0] == 2
    empty = stats.median_ratings_per_recipe(log_of(spark, []), relative_error=0)
    assert empty.collect()[0][0] is None


def test_approximate_median_is_an_actual_count_near_the_middle(spark):
    counts = [1 + (i * 7919) % 97 for i in range(3000)]
    got = stats.median_ratings_per_recipe(counts_log(spark, counts), relative_error=0.01).collect()[0][0]
    ordered = sorted(counts)
    n = len(ordered)
    middle = math.ceil(n / 2)
    positions = [p for p, c in enumerate(ordered, start=1) if c == got]
    assert positions and min(abs(p - middle) for p in positions) <= 0.01 * n


def test_profile_on_empty_log(spark):
    row = stats.rating_profile(log_of(spark, [])).collect()[0]
    assert (row.total_ratings, row.distinct_recipes, row.distinct_users) == (0, 0, 0)
    assert row.mean_rating is None and row.mean_ratings_per_recipe is None and row.median_ratings_per_recipe is None


def test_profile_counts_nulls_and_nan(spark):
    log = log_of(spark, [(1, 10, 4.0), (1, 10, 4.0), (2, 10, None), (3, 11, float("nan")), (-4, 12, 2.0)])
    row = stats.rating_profile(log, relative_error=0).collect()[0]
    assert row.total_ratings == 5 and row.distinct_recipes == 3 and row.distinct_users == 4
    assert math.isnan(row.mean_rating)
    assert row.mean_ratings_per_recipe == (2 + 1 + 1) / 3
    assert row.median_ratings_per_recipe == 1


def test_popularity_counts_rating_rows_not_users(spark):
    log = log_of(spark, [(1, 10, 5.0)] * 5 + [(u, 11, 3.0) for u in range(4)] + [(9, 12, None)] * 6)
    popular = {r.recipe_id: r.num_reviews for r in stats.popular_recipes(log).collect()}
    assert popular == {10: 5}
    rows = stats.popular_rating_rows(log)
    assert rows.columns == ["user_id", "recipe_id", "rating"] and rows.count() == 5


def test_popular_rows_broadcast_the_checked_side(spark):
    log = log_of(spark, [(u, 10, 5.0) for u in range(6)])
    plan = stats.popular_rating_rows(log)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_most_rated_ties_and_ranks(spark):
    log = log_of(spark, [(1, 30, 1.0), (2, 30, 1.0), (1, 20, 1.0), (2, 20, 1.0), (1, 10, 1.0)])
    rows = [tuple(r) for r in stats.most_rated_recipes(log, n=2).collect()]
    assert rows == [(1, 20, 2), (2, 30, 2)]


def test_top_rated_skips_nan_and_breaks_ties(spark):
    rows = [(u, 1, 5.0) for u in range(5)] + [(u, 2, 5.0) for u in range(6)] + [(9, 2, float("nan"))]
    rows += [(u, 3, 4.0) for u in range(9)]
    top = [tuple(r) for r in stats.top_rated_popular_recipes(log_of(spark, rows)).collect()]
    assert top == [(1, 2, 5.0, 6), (2, 1, 5.0, 5), (3, 3, 4.0, 9)]


def test_repeated_catalog_versions(spark):
    catalog = spark.createDataFrame(
        [(1, "a", None, "x", "y"), (1, "a", None, "x", "y"), (2, "b", "u", None, None), (2, "B", "u", None, None),
         (3, "c", "u", None, None)],
        RECIPE_CATALOG,
    )
    got = {r.recipe_id: (r.catalog_rows, r.versions) for r in stats.repeated_catalog_recipes(catalog).collect()}
    assert got == {1: (2, 1), 2: (2, 2)}


def requests_of(spark, rows):
    return spark.createDataFrame(
        [(i, u, t, c, s, codes, None) for i, (u, t, c, s, codes) in enumerate(rows, start=1)], USER_REQUESTS
    )


def test_routing_lowercases_but_does_not_trim(spark):
    reqs = requests_of(
        spark,
        [(1, "New", 1, 1, None), (2, "RETURNING", 1, 1, None), (3, " new", 1, 1, None), (4, "guest", 1, 1, None),
         (5, None, 1, 1, None), (6, "", 1, 1, None)],
    )
    routed = {r.user_id: (r.user_type, r.k) for r in onboarding.route_requests(reqs).collect()}
    assert routed == {1: ("new", 50), 2: ("returning", 20)}


def test_cuisine_parsing(spark):
    reqs = requests_of(
        spark,
        [(1, "new", 1, 1, "1,1, 4 ,06"), (2, "new", 1, 1, "x,,99"), (3, "new", 1, 1, None),
         (4, "new", 1, 1, "12\t,13,1;4"), (5, "guest", 1, 1, "2")],
    )
    got = {r.user_id: r.cuisines for r in onboarding.parse_cuisines(reqs).collect()}
    assert got == {
        1: ["american", "american", "mexican"],
        2: [],
        3: [],
        4: ["middle-eastern"],
        5: ["asian"],
    }


def test_seeds_once_per_cuisine_and_exact_names(spark):
    starter = spark.createDataFrame(
        [(100, "american", 4.5), (101, "american", None), (102, "Italian", 4.0), (100, "mexican", 3.0)],
        STARTER_RECIPES,
    )
    reqs = requests_of(spark, [(7, "new", 1, 1, "1,1"), (8, "new", 1, 1, "3"), (9, "new", 1, 1, "1,4")])
    seeds = onboarding.seed_ratings(reqs, starter)
    by_user = {}
    for r in seeds.collect():
        by_user.setdefault(r.user_id, []).append((r.recipe_id, r.rating))
    assert sorted(by_user[7]) == [(100, 4.5), (101, None)]
    assert 8 not in by_user
    assert sorted(by_user[9], key=str) == sorted([(100, 4.5), (101, None), (100, 3.0)], key=str)
    assert dict(seeds.dtypes)["recipe_id"] == "int" and dict(seeds.dtypes)["rating"] == "float"


def test_rejected_request_reasons(spark):
    starter = spark.createDataFrame([(100, "american", 4.5)], STARTER_RECIPES)
    reqs = requests_of(
        spark,
        [(1, "guest", 1, 1, None), (2, "new", 1, 1, "x"), (3, "new", 1, 1, "1"), (4, "returning", 1, 1, None),
         (5, "returning", 1, 1, None), (6, "new", 1, 1, "9"), (7, "returning", 1, 1, None)],
    )
    log = log_of(spark, [(5, 100, 4.0), (6, 100, 4.0)])
    submitted = spark.createDataFrame([(1, 7, 100, 4.0, None)], "submission_id long, user_id int, recipe_id int, "
                                      "rating float, submitted_at timestamp")
    got = {r.user_id: r.reason for r in onboarding.rejected_requests(reqs, starter, log, submitted).collect()}
    assert got == {1: "bad_user_type", 2: "no_seeds", 4: "unknown_user"}


def test_cuisine_demand_has_twelve_rows(spark):
    reqs = requests_of(spark, [(1, "new", 1, 1, "1,1,2"), (2, "NEW", 1, 1, "2"), (3, "returning", 1, 1, "3")])
    got = {r.cuisine: r.new_requests for r in onboarding.cuisine_demand(reqs).collect()}
    assert len(got) == 12 and got["american"] == 1 and got["asian"] == 2 and got["italian"] == 0


def test_personalize_cuts_before_filters(spark):
    routed = spark.createDataFrame(
        [(1, 7, "new", 2, 1, 2), (2, 8, "returning", 3, 3, 1)],
        "request_id long, user_id int, user_type string, k int, cook_time int, spicy_pref int",
    )
    catalog = spark.createDataFrame(
        [(10, "a", "u10", "60-minutes-or-less", "not spicy"), (11, "b", "u11", "30-minutes-or-less", "spicy"),
         (12, "c", "u12", "30-minutes-or-less", "not spicy"), (12, "c2", "u12", None, None),
         (13, "d", "u13", "15-minutes-or-less", "not spicy")],
        RECIPE_CATALOG,
    )
    cands = spark.createDataFrame(
        [(1, 7, 10, 5.0), (1, 7, 11, 4.0), (1, 7, 12, 3.0), (2, 8, 12, 2.0), (2, 8, 13, 2.0), (2, 8, 99, 9.0)],
        "request_id long, user_id int, recipe_id int, rating float",
    )
    rows = [tuple(r) for r in serving.personalize(cands, routed, catalog).orderBy("request_id", "rank").collect()]
    # Request 1: depth 2 keeps recipes 10 and 11, neither passes 30 minutes + no spicy; 12 was cut.
    assert [r for r in rows if r[0] == 1] == []
    # Request 2: 99 is not in the catalog, 12 repeats in the catalog, 12 and 13 tie on score.
    assert [(r[1], r[3], r[5]) for r in rows if r[0] == 2] == [(1, 12, "c"), (2, 12, "c2"), (3, 13, "d")]


def test_flatten_lists(spark):
    lists = spark.createDataFrame(
        [(1, [(5, 2.0), (6, 1.0)]), (2, [])], "user_id int, recommendations array<struct<recipe_id:int,rating:float>>"
    )
    rows = [tuple(r) for r in serving.flatten_recommendations(lists).collect()]
    assert rows == [(1, 1, 5, 2.0), (1, 2, 6, 1.0)]


def test_uncatalogued_compares_as_integers(spark):
    log = log_of(spark, [(1, 5, 1.0), (1, 6, 1.0), (2, 6, 1.0)])
    catalog = spark.createDataFrame([(5, "a", None, None, None), (2**40, "big", None, None, None)], RECIPE_CATALOG)
    got = [tuple(r) for r in stats.uncatalogued_rated_recipes(log, catalog).collect()]
    assert got == [(6, 2)]


def test_recipe_names_ignores_repeated_ids(spark):
    catalog = spark.createDataFrame([(5, "a", None, None, None), (5, "a", None, None, None)], RECIPE_CATALOG)
    ids = spark.createDataFrame([(5,), (5,), (0,)], "recipe_id bigint")
    assert stats.recipe_names(catalog, ids).count() == 2
    assert stats.recipe_names(catalog, ids.filter(F.col("recipe_id") == 0)).count() == 0


def test_small_operators(spark):
    starter = spark.createDataFrame([(1, "thai", 4.0), (2, "Thai", 4.0)], STARTER_RECIPES)
    assert [r.recipe_id for r in onboarding.filter_cuisines(starter, ["thai"]).collect()] == [1]
    assert onboarding.filter_cuisines(starter, []).count() == 0
    recs = spark.createDataFrame([(1, 5), (2, 6)], "user_id int, recipe_id int")
    users = spark.createDataFrame([(2,), (2,), (3,)], "user_id int")
    assert [tuple(r) for r in serving.for_users(recs, users).collect()] == [(2, 6)]
    catalog = spark.createDataFrame([(7, "soup", None, None, None)], RECIPE_CATALOG)
    assert [tuple(r) for r in stats.recipe_name_sql(catalog, 7).collect()] == [(7, "soup")]
    log = log_of(spark, [(2, 1, 1.0), (None, 5, None), (1, 1, float("nan")), (1, 1, 2.0)])
    first = [tuple(r) for r in stats.preview(log, 3, ("user_id", "recipe_id", "rating")).collect()]
    assert first[0] == (None, 5, None) and first[1] == (1, 1, 2.0) and first[2][0] == 1 and math.isnan(first[2][2])


def test_preference_filters(spark):
    recs = spark.createDataFrame(
        [(1, "15-minutes-or-less", "spicy"), (2, "30-minutes-or-less", "not spicy"), (3, "60-minutes-or-less", None),
         (4, "4-hours-or-less", "Not Spicy"), (5, None, "not spicy")],
        "recipe_id int, time_to_cook string, spicy_or_no string",
    )

    def ids(df):
        return sorted(r.recipe_id for r in df.collect())

    assert ids(serving.filter_cook_time(recs, 1)) == [2]
    assert ids(serving.filter_cook_time(recs, 2)) == [2, 3]
    assert ids(serving.filter_cook_time(recs, 3)) == [1, 2, 3, 4, 5]
    assert ids(serving.filter_cook_time(recs, 1, include_15_min=True)) == [1, 2]
    assert ids(serving.filter_spicy(recs, 2)) == [2, 5]
    assert ids(serving.filter_spicy(recs, 1)) == [1, 2, 3, 4, 5]
    assert ids(serving.filter_cook_time(recs, None)) == [1, 2, 3, 4, 5]


def test_catalog_coverage(spark):
    recs = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (3, 10)], "request_id long, recipe_id int")
    catalog = spark.createDataFrame([(10, "a", None, None, None), (11, "b", None, None, None),
                                     (12, "c", None, None, None), (12, "c", None, None, None)], RECIPE_CATALOG)
    row = serving.catalog_coverage(recs, catalog).collect()[0]
    assert (row.served_requests, row.served_rows, row.distinct_recipes, row.catalog_recipes) == (3, 4, 2, 3)
    assert row.coverage == pytest.approx(2 / 3) and row.top_recipe_share == 0.75


def test_small_side_respects_row_and_byte_limits(spark):
    from forkcast.operators.joins import checked_side

    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(50)], "id int, text string")
    assert checked_side(wide)[1]
    assert not checked_side(wide, max_bytes=10_000)[1]
    assert not checked_side(wide, max_rows=10)[1]


def test_repeated_pairs_count_values_like_equality(spark):
    log = log_of(
        spark,
        [(1, 1, 0.0), (1, 1, -0.0), (1, 1, float("nan")), (1, 1, float("nan")), (1, 1, None), (2, 2, 4.0), (3, 3, 1.0),
         (3, 3, 1.0)],
    )
    got = {(r.user_id, r.recipe_id): (r.ratings, r.distinct_ratings) for r in stats.repeated_rating_pairs(log).collect()}
    assert got == {(1, 1): (5, 2), (3, 3): (2, 1)}


def test_a_seed_makes_a_four_rating_recipe_popular(spark):
    from forkcast.plans import recommend

    log = log_of(spark, [(u, 100, 4.0) for u in range(4)] + [(u, 200, 4.0) for u in range(4)])
    starter = spark.createDataFrame([(100, "thai", 4.5)], STARTER_RECIPES)
    reqs = requests_of(spark, [(77, "new", 1, 1, "11")])
    rows = recommend.training_input_new_users(log, reqs, starter)
    assert sorted({r.recipe_id for r in rows.collect()}) == [100]
    assert rows.count() == 5


def test_a_match_just_below_the_cut_gives_no_rows(spark):
    routed = spark.createDataFrame(
        [(1, 9, "returning", 2, 1, 1)],
        "request_id long, user_id int, user_type string, k int, cook_time int, spicy_pref int",
    )
    catalog = spark.createDataFrame(
        [(10, "a", None, "4-hours-or-less", None), (11, "b", None, "4-hours-or-less", None),
         (12, "c", None, "30-minutes-or-less", None)],
        RECIPE_CATALOG,
    )
    cands = spark.createDataFrame(
        [(1, 9, 10, 3.0), (1, 9, 11, 2.0), (1, 9, 12, 1.0)], "request_id long, user_id int, recipe_id int, rating float"
    )
    assert serving.personalize(cands, routed, catalog).count() == 0
