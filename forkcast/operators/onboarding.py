"""Questionnaire answers as a table: routing, cuisines, cold-start seeds.

One row of ``user_requests`` is one answer. Instead of branching in Python
per user, every operator here handles the whole table at once, so one job
can route, seed and serve any number of users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.functions.cuisines import cuisine_names, cuisine_table
from forkcast.operators.joins import join_checked
from forkcast.sources.rating_log import conform_to_log
from forkcast.vocabulary import CUISINE_CODES, K_NEW, K_RETURNING, USER_NEW, USER_RETURNING


def request_kind() -> F.Column:
    """The request type lower-cased but not trimmed (' new' is not a new user)."""
    return F.lower(F.col("user_type"))


def route_requests(
    requests: DataFrame,
    k_new: int = K_NEW,
    k_returning: int = K_RETURNING,
    with_cuisines: bool = False,
) -> DataFrame:
    """Requests of type new or returning, with the candidate depth ``k`` each gets.

    Any other answer ('guest', empty, NULL, ' new') yields no row. With
    ``with_cuisines`` the parsed cuisine names of each request are attached.
    """
    kind = request_kind()
    columns = [
        "request_id",
        "user_id",
        kind.alias("user_type"),
        F.when(kind == USER_NEW, F.lit(k_new)).otherwise(F.lit(k_returning)).cast("int").alias("k"),
        "cook_time",
        "spicy_pref",
    ]
    if with_cuisines:
        columns.append(cuisine_names("cuisine_codes").alias("cuisines"))
    return requests.filter(kind.isin(USER_NEW, USER_RETURNING)).select(*columns)


def parse_cuisines(requests: DataFrame) -> DataFrame:
    """Each request's cuisine codes as the list of cuisine names, order and repeats kept."""
    return requests.select("request_id", "user_id", cuisine_names("cuisine_codes").alias("cuisines"))


def starter_seeds(starter: DataFrame) -> DataFrame:
    """Starter rows as (cuisine, recipe_id int, rating float): the rating a new user starts with."""
    return starter.select(
        "cuisine",
        F.col("recipe_id").cast("int").alias("recipe_id"),
        F.col("sum_of_average_rating").cast("float").alias("rating"),
    )


def filter_cuisines(starter: DataFrame, cuisines: list[str]) -> DataFrame:
    """Starter rows of the named cuisines; names match exactly and an empty list keeps none."""
    if not cuisines:
        return starter.limit(0)
    return starter.filter(F.col("cuisine").isin(*cuisines))


def chosen_cuisines(requests: DataFrame) -> DataFrame:
    """Each cuisine that a new user's request names, once."""
    return requests.filter(request_kind() == USER_NEW).select(
        "request_id",
        "user_id",
        F.explode(F.array_distinct(cuisine_names("cuisine_codes"))).alias("cuisine"),
    )


def seed_ratings(requests: DataFrame, starter: DataFrame) -> DataFrame:
    """Cold start: one rating per starter recipe of each cuisine a new user chose.

    The chosen names are made distinct first, so a repeated code does not
    repeat rows; a recipe listed under two chosen cuisines gives two rows.
    Cuisine names match exactly. The starter list is a reference table and
    is broadcast once its size check passes; on a stream it joins as a
    static table.
    """
    seeds = starter_seeds(starter)
    return join_checked(chosen_cuisines(requests), seeds, "cuisine").select("request_id", "user_id", "recipe_id", "rating")


def seed_log_rows(requests: DataFrame, starter: DataFrame) -> DataFrame:
    """Seed ratings in the log's own schema, ready to append."""
    return conform_to_log(seed_ratings(requests, starter))


def distinct_submissions(submitted: DataFrame) -> DataFrame:
    """One row per submission id: redelivered copies of a submission count once."""
    return submitted.dropDuplicates(["submission_id"])


def submitted_log_rows(submitted: DataFrame) -> DataFrame:
    """Submitted ratings conformed to the log schema, one per submission, unvalidated."""
    return conform_to_log(distinct_submissions(submitted))


def starter_ratings_by_cuisine(starter: DataFrame, log: DataFrame) -> DataFrame:
    """Per starter cuisine: how its recipes are rated in the log, next to the seed rating new users get.

    Cuisine labels are reported exactly as listed, so variant spellings show
    up as cuisines of their own. A recipe listed under two cuisines counts in
    both.
    """
    listed = starter.select(F.col("recipe_id").cast("int").alias("recipe_id"), "cuisine").distinct()
    seed = F.col("sum_of_average_rating")
    seeds = starter.groupBy("cuisine").agg(
        F.count_distinct("recipe_id").alias("starter_recipes"),
        # Summed as exact decimals, so the mean does not depend on summation order.
        F.try_divide(F.sum(seed.cast("decimal(38,12)")).cast("double"), F.count(seed)).alias("mean_seed_rating"),
    )
    rated = (
        join_checked(log.select("recipe_id", "rating"), listed, "recipe_id")
        .groupBy("cuisine")
        .agg(F.count("rating").alias("log_ratings"), F.avg(F.col("rating").cast("double")).alias("mean_log_rating"))
    )
    return seeds.join(rated, "cuisine", "left").select(
        "cuisine",
        "starter_recipes",
        F.coalesce("log_ratings", F.lit(0)).cast("bigint").alias("log_ratings"),
        "mean_log_rating",
        "mean_seed_rating",
    )


def redelivered_submissions(submitted: DataFrame) -> DataFrame:
    """Submission ids the feed delivered more than once, with the number of copies."""
    return (
        submitted.groupBy("submission_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("submitted_at").alias("submitted_at"))
        .filter(F.col("copies") > 1)
    )


def repeated_request_users(requests: DataFrame) -> DataFrame:
    """Users with more than one request, and the id of their earliest request."""
    return (
        requests.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min_by("request_id", F.struct("requested_at", "request_id")).alias("first_request_id"),
        )
        .filter(F.col("requests") > 1)
    )


def cuisine_demand(requests: DataFrame) -> DataFrame:
    """For each of the twelve cuisines, how many new-user requests chose it."""
    chosen = (
        requests.filter(request_kind() == USER_NEW)
        .select(F.explode(F.array_distinct(cuisine_names("cuisine_codes"))).alias("cuisine"))
        .groupBy("cuisine")
        .agg(F.count(F.lit(1)).alias("new_requests"))
    )
    codes = cuisine_table(requests.sparkSession)
    return codes.join(chosen, "cuisine", "left").select(
        "code", "cuisine", F.coalesce("new_requests", F.lit(0)).cast("bigint").alias("new_requests")
    )


def rejected_requests(
    requests: DataFrame, starter: DataFrame, log: DataFrame, submitted: DataFrame
) -> DataFrame:
    """Requests that can get no recommendation for a reason visible in the inputs.

    Reasons, first that applies: ``bad_user_type`` (not routed), ``no_seeds``
    (a new user with no seed row and no rating in the log), ``unknown_user``
    (a returning user found neither in the log nor among submissions).
    """
    kind = request_kind()
    offered = F.broadcast(starter.select("cuisine").distinct().filter(F.col("cuisine").isin(*CUISINE_CODES.values())))
    chosen = requests.filter(kind == USER_NEW).select("request_id", F.explode(cuisine_names("cuisine_codes")).alias("cuisine"))
    seeded = chosen.join(offered, "cuisine", "left_semi").select("request_id").distinct().withColumn("seeded", F.lit(True))
    rated = log.select("user_id", F.lit(True).alias("in_log"), F.lit(False).alias("submitted")).unionByName(
        submitted.select("user_id", F.lit(False).alias("in_log"), F.lit(True).alias("submitted"))
    )
    known = (
        join_checked(rated, requests.select("user_id").distinct(), "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.max("in_log").alias("in_log"), F.max("submitted").alias("submitted"))
    )
    answers = requests.select("request_id", "user_id", kind.alias("kind")).join(seeded, "request_id", "left")
    flagged = join_checked(answers, known, "user_id", "left")
    in_log = F.coalesce(F.col("in_log"), F.lit(False))
    reason = (
        F.when(~F.coalesce(F.col("kind").isin(USER_NEW, USER_RETURNING), F.lit(False)), F.lit("bad_user_type"))
        .when((F.col("kind") == USER_NEW) & F.col("seeded").isNull() & ~in_log, F.lit("no_seeds"))
        .when(
            (F.col("kind") == USER_RETURNING) & ~in_log & ~F.coalesce(F.col("submitted"), F.lit(False)),
            F.lit("unknown_user"),
        )
    )
    return flagged.select("request_id", "user_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


# Reference SQL (DuckDB dialect) over views user_requests and starter_recipes.
_CUISINE_MAP_SQL = (
    "MAP {'1': 'american', '2': 'asian', '3': 'italian', '4': 'mexican', '5': 'barbecue', "
    "'6': 'indian', '7': 'african', '8': 'greek', '9': 'french', '10': 'german', '11': 'thai', "
    "'12': 'middle-eastern'}"
)
_CUISINES_SQL = (
    "list_filter(list_transform(string_split(coalesce(cuisine_codes, ''), ','), "
    f"lambda p: element_at({_CUISINE_MAP_SQL}, regexp_replace(p, '^\\s+|\\s+$', '', 'g'))[1]), "
    "lambda x: x IS NOT NULL)"
)

ROUTE_REQUESTS_SQL = """
SELECT request_id, user_id, lower(user_type) AS user_type,
       CAST(CASE WHEN lower(user_type) = 'new' THEN 50 ELSE 20 END AS INTEGER) AS k,
       cook_time, spicy_pref
FROM user_requests WHERE lower(user_type) IN ('new', 'returning')
"""

PARSE_CUISINES_SQL = f"SELECT request_id, user_id, {_CUISINES_SQL} AS cuisines FROM user_requests"

ROUTE_WITH_CUISINES_SQL = f"""
SELECT request_id, user_id, lower(user_type) AS user_type,
       CAST(CASE WHEN lower(user_type) = 'new' THEN 50 ELSE 20 END AS INTEGER) AS k,
       cook_time, spicy_pref, {_CUISINES_SQL} AS cuisines
FROM user_requests WHERE lower(user_type) IN ('new', 'returning')
"""

SEED_RATINGS_SQL = f"""
SELECT r.request_id, r.user_id, CAST(s.recipe_id AS INTEGER) AS recipe_id,
       CAST(s.sum_of_average_rating AS FLOAT) AS rating
FROM (SELECT request_id, user_id, unnest(list_distinct({_CUISINES_SQL})) AS cuisine
      FROM user_requests WHERE lower(user_type) = 'new') AS r
JOIN starter_recipes AS s ON s.cuisine = r.cuisine
"""

STARTER_RATINGS_BY_CUISINE_SQL = """
WITH listed AS (SELECT DISTINCT CAST(recipe_id AS INTEGER) AS recipe_id, cuisine FROM starter_recipes),
seeds AS (SELECT cuisine, count(DISTINCT recipe_id) AS starter_recipes,
                 CASE WHEN count(sum_of_average_rating) > 0
                      THEN CAST(sum(CAST(sum_of_average_rating AS DECIMAL(38, 12))) AS DOUBLE)
                           / count(sum_of_average_rating) END AS mean_seed_rating
          FROM starter_recipes GROUP BY cuisine),
rated AS (SELECT listed.cuisine, count(l.rating) AS log_ratings, avg(CAST(l.rating AS DOUBLE)) AS mean_log_rating
          FROM rating_log AS l JOIN listed ON l.recipe_id = listed.recipe_id GROUP BY listed.cuisine)
SELECT seeds.cuisine, starter_recipes, CAST(coalesce(log_ratings, 0) AS BIGINT) AS log_ratings,
       mean_log_rating, mean_seed_rating
FROM seeds LEFT JOIN rated ON rated.cuisine = seeds.cuisine
"""

REDELIVERED_SUBMISSIONS_SQL = """
SELECT submission_id, count(*) AS copies, CAST(min(submitted_at) AS TIMESTAMP) AS submitted_at
FROM submitted_ratings GROUP BY submission_id HAVING count(*) > 1
"""

REPEATED_REQUEST_USERS_SQL = """
SELECT user_id, count(*) AS requests, arg_min(request_id, (requested_at, request_id)) AS first_request_id
FROM user_requests GROUP BY user_id HAVING count(*) > 1
"""

CUISINE_DEMAND_SQL = f"""
WITH codes AS (SELECT CAST(k AS INTEGER) AS code, v AS cuisine
               FROM (SELECT unnest(map_keys({_CUISINE_MAP_SQL})) AS k, unnest(map_values({_CUISINE_MAP_SQL})) AS v)),
chosen AS (SELECT unnest(list_distinct({_CUISINES_SQL})) AS cuisine
           FROM user_requests WHERE lower(user_type) = 'new')
SELECT code, codes.cuisine, CAST(count(chosen.cuisine) AS BIGINT) AS new_requests
FROM codes LEFT JOIN chosen ON chosen.cuisine = codes.cuisine
GROUP BY code, codes.cuisine
"""

REJECTED_REQUESTS_SQL = f"""
WITH seeded AS (SELECT DISTINCT request_id FROM ({SEED_RATINGS_SQL})),
log_users AS (SELECT DISTINCT user_id FROM rating_log),
submitters AS (SELECT DISTINCT user_id FROM submitted_ratings)
SELECT request_id, user_id, reason FROM (
  SELECT q.request_id, q.user_id,
    CASE WHEN lower(q.user_type) IS NULL OR lower(q.user_type) NOT IN ('new', 'returning') THEN 'bad_user_type'
         WHEN lower(q.user_type) = 'new' AND q.request_id NOT IN (SELECT request_id FROM seeded)
              AND q.user_id NOT IN (SELECT user_id FROM log_users) THEN 'no_seeds'
         WHEN lower(q.user_type) = 'returning' AND q.user_id NOT IN (SELECT user_id FROM log_users)
              AND q.user_id NOT IN (SELECT user_id FROM submitters) THEN 'unknown_user' END AS reason
  FROM user_requests AS q) AS checked
WHERE reason IS NOT NULL
"""
