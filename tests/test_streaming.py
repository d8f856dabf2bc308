"""Streams stopped and restarted over files that land in several steps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forkcast.operators import cleaning, fold_in, onboarding, stats
from forkcast.sources import tables
from forkcast.sources.rating_log import read_log_location
from forkcast.sources.schemas import RAW_RATINGS, SUBMITTED_RATINGS, USER_REQUESTS
from forkcast.streaming import streams
from tests.helpers import assert_same_rows


def land(df, folder, parts):
    """Write ``df`` as ``parts`` files under ``folder``, one write per part, in order."""
    numbered = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        numbered.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_submitted_ratings_exactly_once_across_restarts(spark, sf001, scratch):
    feed = tables.submitted_ratings(spark, sf001)
    first, second = feed.filter(F.col("submission_id") % 2 == 0), feed.filter(F.col("submission_id") % 2 == 1)
    redelivered = first.limit(25)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"

    land(first, landing, 3)
    stream = streams.read_stream(spark, landing, SUBMITTED_RATINGS, max_files_per_trigger=1)
    streams.run([streams.submitted_to_log_stream(stream, sink, ckpt)])

    land(second.unionByName(redelivered), landing, 2)
    stream = streams.read_stream(spark, landing, SUBMITTED_RATINGS, max_files_per_trigger=1)
    streams.run([streams.submitted_to_log_stream(stream, sink, ckpt)])

    got = read_log_location(spark, sink).collect()
    want = onboarding.submitted_log_rows(feed).collect()
    assert_same_rows(got, want, "submitted")


def test_clean_stream_equals_batch_cleaning(spark, sf001, scratch):
    raw = tables.raw_ratings(spark, sf001)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    land(raw, landing, 2)
    streams.run([streams.clean_raw_stream(streams.read_stream(spark, landing, RAW_RATINGS, 1), sink, ckpt)])
    land(raw.limit(0), landing, 1)
    streams.run([streams.clean_raw_stream(streams.read_stream(spark, landing, RAW_RATINGS, 1), sink, ckpt)])
    assert_same_rows(read_log_location(spark, sink).collect(), cleaning.clean_ratings(raw).collect(), "clean")


def test_running_recipe_totals_survive_restart(spark, sf001, scratch):
    feed = tables.submitted_ratings(spark, sf001)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/totals", f"{scratch}/ckpt"
    land(feed.filter(F.col("user_id") % 2 == 0), landing, 2)
    totals = streams.recipe_submission_totals(streams.read_stream(spark, landing, SUBMITTED_RATINGS, 1))
    streams.run([streams.to_changelog(totals, sink, ckpt)])
    land(feed.filter(F.col("user_id") % 2 == 1).unionByName(feed.limit(30)), landing, 2)
    totals = streams.recipe_submission_totals(streams.read_stream(spark, landing, SUBMITTED_RATINGS, 1))
    streams.run([streams.to_changelog(totals, sink, ckpt)])

    current = streams.latest_per_key(spark.read.parquet(sink), ["recipe_id"])
    got = current.select("recipe_id", "submissions", "rated").collect()
    want = (
        onboarding.distinct_submissions(feed)
        .groupBy("recipe_id")
        .agg(F.count(F.lit(1)).alias("submissions"), F.count("rating").alias("rated"))
        .collect()
    )
    assert_same_rows(got, want, "totals")


def test_streamed_key_stats_merge_into_the_batch_profile(spark, sf001, scratch):
    feed = tables.submitted_ratings(spark, sf001)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/stats", f"{scratch}/ckpt"
    land(feed, landing, 3)
    key_stats = streams.submission_key_stats(streams.read_stream(spark, landing, SUBMITTED_RATINGS, 1))
    streams.run([streams.to_changelog(key_stats, sink, ckpt)])
    keys = ["gid", "recipe_id", "user_id"]
    log = tables.rating_log(spark, sf001)
    base = stats.key_stats(log)
    streamed = streams.latest_per_key(spark.read.parquet(sink), keys).select(*base.columns)
    merged = base.unionByName(streamed).groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum")
    )
    got = stats.profile_from_key_stats(merged, relative_error=0).collect()
    grown = log.unionByName(onboarding.submitted_log_rows(feed))
    want = stats.rating_profile(grown, relative_error=0).collect()
    assert_same_rows(got, want, "profile")


def test_seed_stream_adds_each_request_once(spark, sf001, scratch):
    requests = tables.user_requests(spark, sf001)
    starter = tables.starter_recipes(spark, sf001)
    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    land(requests, landing, 3)
    stream = streams.read_stream(spark, landing, USER_REQUESTS, 1)
    streams.run([streams.seeds_to_log_stream(stream, starter, sink, ckpt)])
    stream = streams.read_stream(spark, landing, USER_REQUESTS, 1)
    streams.run([streams.seeds_to_log_stream(stream, starter, sink, ckpt)])
    want = onboarding.seed_log_rows(requests, starter).collect()
    assert_same_rows(read_log_location(spark, sink).collect(), want, "seeds")


def test_compacted_changelog_gives_the_same_current_values(spark, sf001, scratch):
    feed = tables.submitted_ratings(spark, sf001)
    landing, first, second = f"{scratch}/landing", f"{scratch}/changes-1", f"{scratch}/changes-2"
    land(feed.filter(F.col("recipe_id") % 2 == 0), landing, 2)
    totals = streams.recipe_submission_totals(streams.read_stream(spark, landing, SUBMITTED_RATINGS, 1))
    streams.run([streams.to_changelog(totals, first, f"{scratch}/ckpt")])
    streams.compact_changelog(spark, first, ["recipe_id"], f"{scratch}/snapshot")
    land(feed.filter(F.col("recipe_id") % 2 == 1).unionByName(feed.limit(40)), landing, 2)
    totals = streams.recipe_submission_totals(streams.read_stream(spark, landing, SUBMITTED_RATINGS, 1))
    streams.run([streams.to_changelog(totals, second, f"{scratch}/ckpt")])

    compacted = streams.current_values(spark, [f"{scratch}/snapshot", second], ["recipe_id"])
    full = streams.current_values(spark, [first, second], ["recipe_id"])
    assert_same_rows(compacted.collect(), full.select(*compacted.columns).collect(), "compacted")
    want = onboarding.distinct_submissions(feed).groupBy("recipe_id").agg(F.count(F.lit(1)).alias("n"))
    assert compacted.count() == want.count()


def test_recommendation_stream_serves_each_batch(spark, sf0001, scratch):
    from forkcast.sources.rating_log import RatingLog

    requests = tables.user_requests(spark, sf0001)
    landing = f"{scratch}/landing"
    land(requests, landing, 2)
    log = RatingLog((tables.table_path(sf0001, "rating_log"),))
    stream = streams.read_stream(spark, landing, USER_REQUESTS, 1)
    query = streams.recommendation_stream(
        stream, log, tables.starter_recipes(spark, sf0001), tables.recipe_catalog(spark, sf0001),
        f"{scratch}/work",
    )
    streams.run([query])
    recs = spark.read.parquet(f"{scratch}/work/recommendations/batch-*")
    routed = onboarding.route_requests(requests).select("request_id")
    assert recs.join(routed, "request_id", "left_anti").count() == 0
    assert recs.select("batch_id").distinct().count() <= 2
    assert recs.groupBy("request_id").count().filter("count > 20").count() == 0
    # every new user with a popular seed recipe has factors in their own batch, unless the filters leave nothing
    free = requests.filter("cook_time = 3 and spicy_pref = 1").select("request_id", "user_id")
    seeded = onboarding.seed_ratings(requests, tables.starter_recipes(spark, sf0001)).filter("rating is not null")
    often = seeded.groupBy("request_id").count().filter("count >= 10").join(free, "request_id", "left_semi")
    assert often.join(recs, "request_id", "left_anti").count() == 0


def test_young_logs_are_served_without_recommendations(spark, sf0001, scratch):
    from forkcast.sources.rating_log import RatingLog

    tables.rating_log(spark, sf0001).limit(3).write.parquet(f"{scratch}/log")
    requests, starter = tables.user_requests(spark, sf0001), tables.starter_recipes(spark, sf0001)
    land(requests, f"{scratch}/landing", 2)
    stream = streams.read_stream(spark, f"{scratch}/landing", USER_REQUESTS, 1)
    log, catalog = RatingLog((f"{scratch}/log",)), tables.recipe_catalog(spark, sf0001)
    streams.run([streams.recommendation_stream(stream, log, starter.limit(0), catalog, f"{scratch}/work")])
    assert spark.read.parquet(f"{scratch}/work/recommendations/batch-*").count() == 0


def after_requests(requests, feed):
    """Requests with their users' distinct submissions of the next seven days, as a batch join."""
    rated = onboarding.distinct_submissions(feed)
    near = F.expr("submitted_at BETWEEN requested_at AND requested_at + INTERVAL 7 DAYS")
    return requests.select("request_id", "user_id", "requested_at").join(rated, "user_id").filter(near)


def test_requests_meet_later_ratings_across_restarts(spark, sf001, scratch):
    requests = tables.user_requests(spark, sf001)
    first = F.expr("requested_at + make_interval(0, 0, 0, CAST(request_id % 9 AS INT))").alias("submitted_at")
    feed = requests.select(  # a rating 0 to 8 days after each request, so that both ends of the week occur
        F.col("request_id").alias("submission_id"), "user_id", F.lit(7).alias("recipe_id"), F.lit(3.0).cast("float").alias("rating"), first
    )
    early, late = F.col("submission_id") % 2 == 0, F.col("submission_id") % 2 == 1
    steps = [(feed.filter(early), requests.filter("request_id % 3 = 0")), (feed.filter(late).unionByName(feed.limit(30)), requests.filter("request_id % 3 > 0"))]
    for rated, asked in steps:
        land(rated, f"{scratch}/ratings", 2)
        land(asked, f"{scratch}/requests", 2)
        matches = streams.ratings_after_requests(
            streams.read_stream(spark, f"{scratch}/requests", USER_REQUESTS, 1),
            streams.read_stream(spark, f"{scratch}/ratings", SUBMITTED_RATINGS, 1),
        )
        streams.run([streams.to_file_sink(matches, f"{scratch}/matches", f"{scratch}/ckpt")])
    got = spark.read.schema(matches.schema).parquet(f"{scratch}/matches")
    want = after_requests(requests, feed).select(*got.columns)
    assert want.count() > 50
    assert_same_rows(got.collect(), want.collect(), "matches")


def test_streamed_user_factors_equal_the_batch_result(spark, sf001, scratch):
    log, feed = tables.rating_log(spark, sf001), tables.submitted_ratings(spark, sf001)
    ids = log.select("recipe_id").distinct()
    weights = F.array(*[(F.pmod(F.xxhash64("recipe_id", F.lit(i)), F.lit(100)) / 60).cast("float") for i in range(3)])
    recipes = ids.select("recipe_id", weights.alias("features")).checkpoint()
    for part in (feed.filter("submission_id % 2 = 0"), feed.filter("submission_id % 2 = 1").unionByName(feed.limit(40))):
        land(part, f"{scratch}/landing", 2)
        stream = streams.read_stream(spark, f"{scratch}/landing", SUBMITTED_RATINGS, 1)
        streams.run([streams.user_factor_stream(stream, log, recipes, 3, f"{scratch}/work")])
    rated = log.unionByName(onboarding.submitted_log_rows(feed))
    want = fold_in.solve_factors(fold_in.rating_sums(rated, recipes, 3, "user_id"), 3, "user_id")
    got = {r.user_id: r.features for r in streams.current_user_factors(spark, f"{scratch}/work").collect()}
    want = {r.user_id: r.features for r in want.collect()}
    assert got.keys() == want.keys()
    assert all(got[user] == pytest.approx(features, abs=1e-5) for user, features in want.items())
