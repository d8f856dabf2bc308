"""Declared schemas of every table the jobs read or write.

Every reader in the package passes one of these schemas, so no job pays for
schema inference and a file with drifting types fails at the scan instead of
deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ratings export as it arrives: every column is text.
RAW_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("recipe_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("review", T.StringType()),
    ]
)

# The typed rating log: one row per rating, repeats allowed, no key.
RATING_LOG = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("recipe_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
    ]
)

RECIPE_CATALOG = T.StructType(
    [
        T.StructField("recipe_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("recipe_url", T.StringType()),
        T.StructField("time_to_cook", T.StringType()),
        T.StructField("spicy_or_no", T.StringType()),
    ]
)

# Onboarding picks: one row per recipe and cuisine, with the rating a new user
# who picks that cuisine starts with.
STARTER_RECIPES = T.StructType(
    [
        T.StructField("recipe_id", T.LongType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("sum_of_average_rating", T.DoubleType()),
    ]
)

# Questionnaire answers, one row per answer.
USER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("cook_time", T.IntegerType()),
        T.StructField("spicy_pref", T.IntegerType()),
        T.StructField("cuisine_codes", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Ratings typed by returning users, delivered at least once.
SUBMITTED_RATINGS = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("recipe_id", T.IntegerType()),
        T.StructField("rating", T.FloatType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

# When each row of the two feeds arrived; a redelivered submission has a row for each delivery.
REQUEST_ARRIVALS = T.StructType(
    [T.StructField("request_id", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
)
SUBMISSION_ARRIVALS = T.StructType(
    [T.StructField("submission_id", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
)

TABLE_SCHEMAS = {
    "raw_ratings": RAW_RATINGS,
    "rating_log": RATING_LOG,
    "recipe_catalog": RECIPE_CATALOG,
    "starter_recipes": STARTER_RECIPES,
    "user_requests": USER_REQUESTS,
    "submitted_ratings": SUBMITTED_RATINGS,
    "request_arrivals": REQUEST_ARRIVALS,
    "submission_arrivals": SUBMISSION_ARRIVALS,
}

LOG_COLUMNS = tuple(RATING_LOG.fieldNames())
RAW_COLUMNS = tuple(RAW_RATINGS.fieldNames())
