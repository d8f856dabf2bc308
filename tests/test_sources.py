"""CSV export round trips and rating-log appends on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from forkcast.operators import onboarding
from forkcast.sources.csv import read_csv, write_csv
from forkcast.sources.rating_log import RatingLog, append_log, read_log_location
from forkcast.sources.schemas import RAW_RATINGS, STARTER_RECIPES, USER_REQUESTS
from tests.helpers import assert_same_rows

# Made-up review texts for the test, with the characters that break naive CSV handling.
ODD_ROWS = [
    ("1", "10", "2020-01-01", "5", 'Said "wow", twice.\nSecond line'),
    ("2", "11", None, "4.5", ""),
    ("", "12", "", "", None),
    (" 3 ", "13 ", "01/02/2003", " 4 ", "  padded  "),
    ("user_id", "recipe_id", "date", "rating", "review"),
    ("4", "14", "2021-03-04", "3", "emoji 😋 and ünïcödé, and a\r\nwindows break"),
    (None, None, None, None, None),
    ("5", "15", "2022-05-06", "2", 'only a quote " here'),
]


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, RAW_RATINGS).repartition(3)
    write_csv(df, f"{scratch}/export")
    back = read_csv(spark, f"{scratch}/export", RAW_RATINGS, multiline=True)
    assert_same_rows(back.collect(), ODD_ROWS, "csv")


def test_line_by_line_read_splits_multi_line_reviews(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, RAW_RATINGS).coalesce(1)
    write_csv(df, f"{scratch}/export")
    back = read_csv(spark, f"{scratch}/export", RAW_RATINGS, multiline=False)
    assert back.count() > len(ODD_ROWS)


def test_append_conforms_types_and_keeps_old_rows(spark, scratch):
    base = f"{scratch}/base"
    spark.createDataFrame([(1, 10, 4.0), (1, 10, 4.0)], "user_id int, recipe_id int, rating float").write.parquet(base)
    log = RatingLog((base,), append_to=f"{scratch}/appends")
    wide = spark.createDataFrame([(2, 2**31 - 1, 9.35)], "user_id long, recipe_id long, rating double")
    grown = log.append(wide).append(wide)
    rows = grown.read(spark)
    assert rows.dtypes == [("user_id", "int"), ("recipe_id", "int"), ("rating", "float")]
    assert rows.count() == 4 and rows.filter(F.col("user_id") == 1).count() == 2


def test_seed_append_reads_back_with_int_recipe_ids(spark, scratch):
    starter = spark.createDataFrame([(409127, "thai", 4.7), (11, "thai", None)], STARTER_RECIPES)
    requests = spark.createDataFrame([(1, 77, "new", 1, 1, "11", None)], USER_REQUESTS)
    append_log(onboarding.seed_log_rows(requests, starter), f"{scratch}/log")
    rows = sorted(read_log_location(spark, f"{scratch}/log").collect(), key=lambda r: r.recipe_id)
    assert [(r.user_id, r.recipe_id) for r in rows] == [(77, 11), (77, 409127)]
    assert rows[0].rating is None and abs(rows[1].rating - 4.7) < 1e-6


def test_measured_sides_never_go_stale_after_an_append(spark, scratch):
    from forkcast.operators import stats

    base = f"{scratch}/base"
    spark.createDataFrame([(u, 10, 4.0) for u in range(4)], "user_id int, recipe_id int, rating float").write.parquet(base)
    log = RatingLog((base,), append_to=f"{scratch}/appends")
    before = stats.popular_rating_rows(log.append(spark.createDataFrame([], "user_id int, recipe_id int, rating float")).read(spark))
    assert before.count() == 0
    grown = log.append(spark.createDataFrame([(9, 10, 5.0)], "user_id int, recipe_id int, rating float"))
    assert stats.popular_rating_rows(grown.read(spark)).count() == 5
