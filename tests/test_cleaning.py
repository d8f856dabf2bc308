"""Cleaning rules on small rows built here, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from forkcast.operators import cleaning
from forkcast.sources.schemas import RAW_RATINGS


def raw(spark, rows):
    return spark.createDataFrame([(u, r, None, t, None) for u, r, t in rows], RAW_RATINGS)


CASES = [
    # (user_id, recipe_id, rating) -> cleaned row or None
    (("1", "10", "5"), (1, 10, 5.0)),
    (("1", "10", "4.5"), (1, 10, 4.5)),
    (("2", "10", "0"), None),
    (("2", "10", "0.0"), None),
    (("2", "10", "9"), (2, 10, 9.0)),
    (("2", "10", "NaN"), None),
    (("2", "10", "tasty"), None),
    (("2", "10", "4,5"), None),
    (("2", "10", ""), None),
    (("2", "10", None), None),
    (("2", "10", " 4 "), (2, 10, 4.0)),
    (("2", "10", "-1"), (2, 10, -1.0)),
    (("2", "10", "1e1"), (2, 10, 10.0)),
    (("2", "10", "4.5f"), None),
    (("2", "10", "0x1p3"), None),
    (("2", "10", "Infinity"), (2, 10, math.inf)),
    (("-3", "10", "4"), (-3, 10, 4.0)),
    ((" 12 ", "10", "4"), (12, 10, 4.0)),
    (("+5", "007", "4"), (5, 7, 4.0)),
    (("4.5", "10", "4"), None),
    (("12.0", "10", "4"), None),
    (("", "10", "4"), None),
    (("99999999999", "10", "4"), None),
    (("2147483647", "-2147483648", "4"), (2147483647, -2147483648, 4.0)),
    (("2147483648", "10", "4"), None),
    ((None, "10", "4"), None),
    (("\t7", "10", "4"), None),
    (("7\n", "10", "4"), None),
    (("loved it", "10", "4"), None),
]


def test_cleaning_rules(spark):
    df = raw(spark, [c[0] for c in CASES])
    got = sorted(cleaning.clean_ratings(df).collect(), key=lambda r: (r[0], r[1], r[2]))
    want = sorted([c[1] for c in CASES if c[1] is not None])
    assert [tuple(r) for r in got] == want


def test_null_date_and_review_never_drop_a_row(spark):
    df = raw(spark, [("1", "10", "5")])
    assert df.filter(F.col("date").isNull() & F.col("review").isNull()).count() == 1
    assert cleaning.clean_ratings(df).count() == 1


def test_repeats_stay_repeated(spark):
    df = raw(spark, [("1", "10", "5")] * 3)
    assert cleaning.clean_ratings(df).count() == 3


def test_kept_and_dropped_rows_cover_the_input(spark):
    df = raw(spark, [c[0] for c in CASES])
    kept = cleaning.clean_ratings(df).count()
    dropped = cleaning.dropped_ratings(df)
    assert kept + dropped.count() == df.count()
    reasons = {tuple(r[:2]) + (r[3],): r["reason"] for r in dropped.collect()}
    assert reasons[("4.5", "10", "4")] == "bad_user_id"
    assert reasons[(None, "10", "4")] == "bad_user_id"
    assert reasons[("2", "10", "NaN")] == "bad_rating"
    assert reasons[("2", "10", "0")] == "zero_rating"


def test_first_reason_wins(spark):
    df = raw(spark, [("x", "y", "0"), ("1", "y", "NaN"), ("1", "2", "nope")])
    reasons = sorted(r["reason"] for r in cleaning.dropped_ratings(df).collect())
    assert reasons == ["bad_rating", "bad_recipe_id", "bad_user_id"]


def test_typed_rows_keep_nan_and_zero(spark):
    df = raw(spark, [("1", "2", "NaN"), ("1", "2", "0"), ("a", "2", "5")])
    rows = cleaning.type_ratings(df).collect()
    assert len(rows) == 3
    assert math.isnan(rows[0]["rating"]) and rows[1]["rating"] == 0.0 and rows[2]["user_id"] is None


@pytest.mark.parametrize(
    "text, digits",
    [("123", True), ("", True), (" 1", False), ("-1", False), ("4.5", False), ("١٢", False), (None, False)],
)
def test_digit_filter(spark, text, digits):
    df = raw(spark, [(text, "1", "5")])
    assert (cleaning.digit_id_rows(df).count() == 1) == digits


def test_audit_counts(spark):
    rows = [("1", "10", "5"), ("1", "10", "4.5"), ("1", "10", ""), ("1", "10", None), ("-1", "10", "x")]
    audit = cleaning.raw_rating_audit(raw(spark, rows)).collect()[0]
    assert (audit.raw_rows, audit.digit_id_rows, audit.non_digit_ratings, audit.has_non_digit_rating) == (
        5,
        4,
        1,
        True,
    )
    assert cleaning.has_non_digit_rating(raw(spark, [])).collect()[0].flag is False


def test_cleaning_is_idempotent(spark):
    df = raw(spark, [c[0] for c in CASES])
    once = cleaning.clean_ratings(df)
    as_text = once.select(*[F.col(c).cast("string").alias(c) for c in once.columns])
    again = cleaning.clean_ratings(as_text.withColumn("date", F.lit(None).cast("string")).withColumn(
        "review", F.lit(None).cast("string")
    ))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect()))


def test_cleaning_plan_has_no_shuffle_and_no_python(spark):
    df = raw(spark, [c[0] for c in CASES])
    plan = cleaning.clean_ratings(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
