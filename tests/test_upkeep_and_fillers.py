"""Erased users, renewed picks, filled lists and the model's error by month, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from forkcast.functions.preferences import fits_cook_time, fits_spice
from forkcast.operators import cleaning, erasure, model, serving, starters
from forkcast.plans import jobs
from forkcast.sources import tables
from forkcast.sources.schemas import RATING_LOG, RECIPE_CATALOG, STARTER_RECIPES, SUBMITTED_RATINGS, TABLE_SCHEMAS
from forkcast.sources.versions import TableVersions
from tests.helpers import as_bag, assert_same_rows

NOON = dt.datetime(2024, 5, 1, 12)

# Made-up rows: user 120 asks to be erased.
ROWS = {
    "raw_ratings": [
        (" 0120", "1", None, "5", "x"), ("+120", "bad id", None, None, None), ("-120", "1", None, "5", None),
        ("120.0", "1", None, "5", None), (None, "1", None, "5", None), ("7", "1", None, "5", "y"), ("7", "1", None, "5", "y"),
    ],
    "rating_log": [(120, 1, 5.0), (7, 1, None), (7, 1, None)],
    "user_requests": [(1, 120, "new", 1, 1, "1", NOON), (2, 7, "new", 1, 1, "1", NOON)],
    "submitted_ratings": [(5, 120, 1, 4.0, NOON), (5, 120, 1, 4.0, NOON), (6, 7, 1, 4.0, NOON)],
    "request_arrivals": [(1, NOON), (2, NOON), (3, NOON)],
    "submission_arrivals": [(5, NOON), (5, NOON), (6, NOON)],
}


def test_erased_users_are_gone_from_all_tables_and_old_copies(spark, scratch):
    versions, first = {}, {}
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{scratch}/given/{name}")
        versions[name] = TableVersions.begin(spark, f"{scratch}/{name}", TABLE_SCHEMAS[name], f"{scratch}/given/{name}")
        first[name] = versions[name].replace(versions[name].read())
    old_folders = [os.path.dirname(f.removeprefix("file://")) for t in first.values() for f in t.inputFiles()]
    users = spark.createDataFrame([(120,), (120,), (None,), (999,)], "user_id int")
    report, left = erasure.erase_users(versions, users)
    counts = {r.table_name: tuple(r)[1:] for r in report.collect()}
    assert counts == {
        "raw_ratings": (7, 2, 5), "rating_log": (3, 1, 2), "user_requests": (2, 1, 1), "submitted_ratings": (3, 2, 1),
        "request_arrivals": (3, 1, 2), "submission_arrivals": (3, 2, 1),
    }
    assert as_bag(versions["raw_ratings"].read().collect()) == as_bag(ROWS["raw_ratings"][2:])
    assert cleaning.clean_ratings(versions["raw_ratings"].read()).filter("user_id = 120").isEmpty()
    assert old_folders and not any(map(os.path.exists, old_folders))
    # what was there before is not ours to delete, but is named
    assert sorted(left) == sorted(f"{scratch}/given/{name}" for name in ROWS)
    again, _ = erasure.erase_users(versions, users)
    assert {r.rows_removed for r in again.collect()} == {0}


def test_renewed_picks_have_known_cuisines_and_todays_means(spark):
    starter = spark.createDataFrame(
        [(1, "GREEK", 9.0), (1, " greek ", 1.0), (1, "middle   eastern", 2.0), (2, "thai", 3.0), (3, "vegan", 4.0),
         (4, "mid\teastern", 4.0), (5, None, 4.0), (2**40, "thai", 4.0)],
        STARTER_RECIPES,
    )
    log = spark.createDataFrame(
        [(1, 1, 5.0), (1, 1, 5.0), (2, 1, 2.0), (2, 1, 0.5), (3, 1, float("nan")), (3, 1, None), (3, 2, 9.0), (1, 3, 5.0)],
        RATING_LOG,
    )
    fresh = starters.refresh_starters(starter, log)
    want = [(1, "greek", 4.0), (1, "middle-eastern", 4.0), (2, "thai", None), (2**40, "thai", None)]
    assert_same_rows(fresh.collect(), want, "picks")
    assert_same_rows(starters.refresh_starters(fresh, log).collect(), want, "refreshed again")
    assert sorted(r.recipe_id for r in starters.unreachable_starters(starter).collect()) == [3, 4, 5]
    assert starters.refresh_starters(starter.limit(0), log).isEmpty()


def filled_by_hand(served, routed, popular, rows, n):
    """What each request should get, by going through all popular recipes for each."""
    want = [(*r, "model") for r in served]
    for request, user, kind, fits in routed:
        mine = [r for r in served if r[0] == request]
        held, rank = {r[4] for r in mine}, len(mine)
        for recipe, _ in sorted(popular, key=lambda p: (-p[1], p[0])):
            passing = sorted((r for r in rows if r[0] == recipe and fits(r)), key=lambda r: [(v is not None, v or "") for v in r[1:]])
            if rank < n and recipe not in held and passing:
                rank += 1
                want.append((request, rank, user, kind, recipe, None, *passing[0][1:], "popular"))
    return want


def test_short_lists_are_filled_as_by_hand(spark):
    labels = [("30-minutes-or-less", "not spicy"), ("60-minutes-or-less", "spicy"), ("x", None), (None, "not spicy")]
    rows = [(i, f"r{i}", None, *labels[i % 4]) for i in range(1, 25)]
    rows += [(4, None, "u", *labels[0]), (4, None, "t", *labels[0]), (4, "a", None, *labels[0])]
    popular = [(i, 5 + i % 3) for i in range(1, 30)]  # some are not in the catalog
    served = [(1, k, 9, "new", recipe, 4.0, "r", None, None, None) for k, recipe in enumerate([2, 2, 5, 8], 1)]
    served += [(2, k, 9, "new", k, 3.0, "r", None, None, None) for k in range(1, 7)]
    answers = {1: (7, None), 2: (None, 1), 3: (1, 2), 4: (2, 1), 5: (2, 2), 6: (0, 2)}
    times = {1: {"30-minutes-or-less"}, 2: {"30-minutes-or-less", "60-minutes-or-less"}}
    requests = [
        (i, 9, "new", lambda r, t=t, s=s: (t not in times or r[3] in times[t]) and (s != 2 or r[4] == "not spicy"))
        for i, (t, s) in answers.items()
    ]
    got = serving.fill_lists(
        spark.createDataFrame(
            served,
            "request_id long, rank int, user_id int, user_type string, recipe_id int, rating float, "
            "name string, recipe_url string, time_to_cook string, spicy_or_no string",
        ),
        spark.createDataFrame(
            [(i, 9, "new", 20, *a) for i, a in answers.items()],
            "request_id long, user_id int, user_type string, k int, cook_time int, spicy_pref int",
        ),
        spark.createDataFrame(popular, "recipe_id int, num_reviews long"),
        spark.createDataFrame(rows, RECIPE_CATALOG),
        n=6,
    )
    assert_same_rows(got.collect(), filled_by_hand(served, requests, popular, rows, 6), "lists")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_only_requests_without_further_recipes_stay_short(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lists = jobs.fill_short_recommendation_lists(spark, data_dir)
    rows = lists.groupBy("request_id").agg(F.count("*").alias("rows"), F.max("rank").alias("last"))
    rows = {r.request_id: (r.rows, r.last) for r in rows.collect()}
    assert all(count == last <= 20 for count, last in rows.values())
    popular = jobs.popular_recipes(spark, data_dir).select(F.col("recipe_id").cast("bigint").alias("recipe_id"))
    known = tables.recipe_catalog(spark, data_dir).join(popular, "recipe_id")
    fits = fits_cook_time("cook_time", "time_to_cook") & fits_spice("spicy_pref", "spicy_or_no")
    offered = jobs.route_requests(spark, data_dir).join(known, fits).groupBy("request_id")
    for r in offered.agg(F.count_distinct("recipe_id").alias("recipes")).collect():
        assert rows[r.request_id][0] >= min(20, r.recipes)


def test_error_by_month_equals_a_hand_count(spark):
    class Known:
        userFactors = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 0.0])], "id int, features array<float>")
        itemFactors = spark.createDataFrame([(10, [1.0, 1.0]), (11, [2.0, 2.0])], "id int, features array<float>")

    may, june = dt.datetime(2024, 5, 31, 23, 59, 59), dt.datetime(2024, 6, 1)
    submitted = [
        (1, 1, 10, 5.0, may), (1, 1, 10, 5.0, may), (2, 1, 11, 1.0, may), (3, 8, 10, 4.0, may), (4, 2, 10, 5.5, may),
        (5, 2, 99, 3.0, june), (6, 2, 10, float("nan"), june), (7, 2, 10, 0.0, dt.datetime(1969, 12, 31)),
        (8, 2, 10, 1.0, dt.datetime(1969, 12, 31)),
    ]
    train = spark.createDataFrame([(1, 10, 2.0), (1, 11, 4.0), (1, 11, float("nan"))], RATING_LOG)
    rows = spark.createDataFrame(submitted, SUBMITTED_RATINGS)
    got = model.error_by_month(Known, train, rows)
    want = [
        (dt.date(2024, 5, 1), 3, 2, math.sqrt((4 + 25) / 2), math.sqrt((4 + 4) / 2)),
        (dt.date(2024, 6, 1), 1, 0, None, None),
        (dt.date(1969, 12, 1), 1, 1, 2.0, 2.0),
    ]
    assert_same_rows(got.collect(), want, "months")
    nobody = model.error_by_month(model.train_rating_model(train.limit(0)), train.limit(0), rows)
    assert {(r.ratings_scored, r.rmse, r.baseline_rmse) for r in nobody.collect()} == {(0, None, None)}
