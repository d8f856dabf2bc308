"""Cleaning the raw ratings export into the typed rating log.

The cleaning is one narrow stage: project, parse, filter. There is no
shuffle, so it scales with the number of input splits and works unchanged on
a streaming frame.

Rules. ``date`` and ``review`` play no part, so a NULL there never drops a
row. A row is kept when both ids are valid 32-bit integers after trimming
spaces and the rating is a number other than NaN and zero. The rating range
is deliberately not checked and repeated rows stay repeated.

The digit-only audits (``digit_id_rows`` and friends) answer a separate
question about the export and never feed the cleaned log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.parsing import digits_only, float_or_null, has_non_digit, int32_or_null
from forkcast.sources.schemas import RAW_COLUMNS

UNUSED_COLUMNS = ("review", "date")


def drop_unused(raw: DataFrame, cols: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Remove columns that must not influence the completeness check."""
    return raw.drop(*cols)


def type_ratings(raw: DataFrame) -> DataFrame:
    """Every raw row typed: ids to int, rating to float, NULL where text is invalid."""
    return raw.select(
        int32_or_null("user_id").alias("user_id"),
        int32_or_null("recipe_id").alias("recipe_id"),
        float_or_null("rating").alias("rating"),
    )


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Drop rows with a NULL in any column or a NaN rating."""
    rating = F.col("rating")
    keep = ~F.isnan(rating)
    for c in typed.columns:
        keep = keep & F.col(c).isNotNull()
    return typed.filter(keep)


def drop_unrated(typed: DataFrame) -> DataFrame:
    """Drop reviews without stars (rating 0) and nothing else; the range is unchecked."""
    return typed.filter(F.col("rating") != 0)


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Raw export rows -> rating log rows ``(user_id int, recipe_id int, rating float)``."""
    return drop_unrated(drop_incomplete(type_ratings(drop_unused(raw))))


def drop_reason(raw: DataFrame) -> F.Column:
    """The first rule a raw row breaks, or NULL when cleaning keeps it."""
    user = int32_or_null("user_id")
    recipe = int32_or_null("recipe_id")
    rating = float_or_null("rating")
    return (
        F.when(user.isNull(), F.lit("bad_user_id"))
        .when(recipe.isNull(), F.lit("bad_recipe_id"))
        .when(rating.isNull() | F.isnan(rating), F.lit("bad_rating"))
        .when(rating == 0, F.lit("zero_rating"))
    )


def dropped_ratings(raw: DataFrame) -> DataFrame:
    """Quarantine: raw rows the cleaning removes, unchanged, with the first reason."""
    return (
        raw.select(*RAW_COLUMNS, drop_reason(raw).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def digit_id_rows(raw: DataFrame, cols: Sequence[str] = ("user_id", "recipe_id")) -> DataFrame:
    """Raw rows whose listed columns are non-NULL and hold ASCII digits only."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & digits_only(c)
    return raw.filter(keep)


def non_digit_rows(df: DataFrame, col: str = "rating") -> DataFrame:
    """Rows whose ``col`` is non-NULL and has a character outside 0-9."""
    return df.filter(has_non_digit(col))


def non_digit_rating_rows(raw: DataFrame) -> DataFrame:
    """Digit-id rows whose rating text has a character outside 0-9 ('4.5', ' 4 ', 'NaN')."""
    return non_digit_rows(digit_id_rows(raw), "rating")


def has_non_digit_rating(raw: DataFrame) -> DataFrame:
    """One row, one flag: does any digit-id row carry a rating with a non-digit?"""
    hit = digits_only("user_id") & digits_only("recipe_id") & has_non_digit("rating")
    return raw.agg((F.count_if(hit) > 0).alias("flag"))


def raw_rating_audit(raw: DataFrame) -> DataFrame:
    """Data-quality audit of the export in one aggregate over one scan."""
    digit_ids = digits_only("user_id") & digits_only("recipe_id")
    non_digit = digit_ids & has_non_digit("rating")
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(digit_ids).alias("digit_id_rows"),
        F.count_if(non_digit).alias("non_digit_ratings"),
    ).withColumn("has_non_digit_rating", F.col("non_digit_ratings") > 0)


ISO_DATE = r"^([0-9]{4})-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{2}/[0-9]{2}/([0-9]{4})$"


def rating_year(date: str = "date") -> F.Column:
    """The year of a rating day written YYYY-MM-DD or MM/DD/YYYY, else NULL."""
    text = F.col(date)
    iso = F.when(text.rlike(ISO_DATE), F.regexp_extract(text, ISO_DATE, 1))
    us = F.when(text.rlike(US_DATE), F.regexp_extract(text, US_DATE, 1))
    return F.coalesce(iso, us).cast("int")


def raw_ratings_by_year(raw: DataFrame) -> DataFrame:
    """Raw export rows per rating year, and how many of them the cleaning keeps.

    Rows whose date is missing or in another format (broken rows among them)
    fall in the NULL year.
    """
    kept = drop_reason(raw).isNull()
    return raw.groupBy(rating_year().alias("year")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(kept).alias("kept_rows")
    )


# Reference SQL for the cleaning rules (DuckDB dialect), over a view raw_ratings.
_ID_SQL = (
    "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
    "THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"
)
_RATING_SQL = r"""CASE
  WHEN regexp_full_match(trim(rating, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trim(rating, ' ') AS FLOAT)
  WHEN lower(trim(rating, ' ')) IN ('nan', '+nan', '-nan') THEN CAST('nan' AS FLOAT)
  WHEN lower(trim(rating, ' ')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS FLOAT)
  WHEN lower(trim(rating, ' ')) IN ('-inf', '-infinity') THEN CAST('-inf' AS FLOAT)
END"""

TYPED_RAW_RATINGS_SQL = f"""
SELECT {_ID_SQL.format(c="user_id")} AS user_id,
       {_ID_SQL.format(c="recipe_id")} AS recipe_id,
       {_RATING_SQL} AS rating
FROM raw_ratings
"""

CLEAN_RATINGS_SQL = f"""
SELECT user_id, recipe_id, rating FROM ({TYPED_RAW_RATINGS_SQL}) AS typed
WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating <> 0
"""

DROPPED_RATINGS_SQL = f"""
SELECT user_id, recipe_id, date, rating, review, reason FROM (
  SELECT *,
    CASE WHEN {_ID_SQL.format(c="user_id")} IS NULL THEN 'bad_user_id'
         WHEN {_ID_SQL.format(c="recipe_id")} IS NULL THEN 'bad_recipe_id'
         WHEN ({_RATING_SQL}) IS NULL OR isnan({_RATING_SQL}) THEN 'bad_rating'
         WHEN ({_RATING_SQL}) = 0 THEN 'zero_rating' END AS reason
  FROM raw_ratings) AS checked
WHERE reason IS NOT NULL
"""

RAW_RATINGS_BY_YEAR_SQL = f"""
SELECT year, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS kept_rows FROM (
  SELECT CAST(coalesce(
           CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN substr(date, 1, 4) END,
           CASE WHEN regexp_full_match(date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN substr(date, 7, 4) END)
         AS INTEGER) AS year,
    CASE WHEN {_ID_SQL.format(c="user_id")} IS NULL THEN 'bad_user_id'
         WHEN {_ID_SQL.format(c="recipe_id")} IS NULL THEN 'bad_recipe_id'
         WHEN ({_RATING_SQL}) IS NULL OR isnan({_RATING_SQL}) THEN 'bad_rating'
         WHEN ({_RATING_SQL}) = 0 THEN 'zero_rating' END AS reason
  FROM raw_ratings) AS dated
GROUP BY year
"""

_DIGITS = "({c} IS NOT NULL AND NOT regexp_matches({c}, '[^0-9]'))"
_DIGIT_IDS = _DIGITS.format(c="user_id") + " AND " + _DIGITS.format(c="recipe_id")
_NON_DIGIT_RATING = "(rating IS NOT NULL AND regexp_matches(rating, '[^0-9]'))"

DIGIT_ID_ROWS_SQL = f"SELECT * FROM raw_ratings WHERE {_DIGIT_IDS}"

NON_DIGIT_RATING_ROWS_SQL = f"SELECT * FROM raw_ratings WHERE {_DIGIT_IDS} AND {_NON_DIGIT_RATING}"

HAS_NON_DIGIT_RATING_SQL = (
    f"SELECT count(*) FILTER (WHERE {_DIGIT_IDS} AND {_NON_DIGIT_RATING}) > 0 AS flag FROM raw_ratings"
)

RAW_RATING_AUDIT_SQL = f"""
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE {_DIGIT_IDS}) AS digit_id_rows,
       count(*) FILTER (WHERE {_DIGIT_IDS} AND {_NON_DIGIT_RATING}) AS non_digit_ratings,
       count(*) FILTER (WHERE {_DIGIT_IDS} AND {_NON_DIGIT_RATING}) > 0 AS has_non_digit_rating
FROM raw_ratings
"""
