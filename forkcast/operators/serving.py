"""Everything after the model: cut, enrich, filter by preference, rank.

Order matters and is kept: candidates are cut at each request's depth
*before* the catalog join and the preference filters, and the final top 20
is taken *after* them, so a strict preference can leave a request with
fewer rows or none.

Every window is partitioned by request, and a request holds at most its
candidate depth times the catalog's copies of a recipe, so no window
partition grows with the data. The catalog is a reference table and is
broadcast once its size check passes; otherwise the join shuffles and
adaptive execution splits the hot recipes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkcast.functions.preferences import fits_cook_time, fits_spice
from forkcast.operators.joins import join_checked
from forkcast.vocabulary import COOK_TIME_30, COOK_TIME_60, NO_SPICY, TOP_N

RESULT_COLUMNS = (
    "request_id",
    "rank",
    "user_id",
    "recipe_id",
    "rating",
    "name",
    "recipe_url",
    "time_to_cook",
    "spicy_or_no",
)


def catalog_fields(catalog: DataFrame) -> DataFrame:
    """Catalog rows keyed by a 64-bit ``recipe_key`` for the join."""
    return catalog.select(
        F.col("recipe_id").alias("recipe_key"), "name", "recipe_url", "time_to_cook", "spicy_or_no"
    )


#: Stands for all answers that filter nothing.
ANY_ANSWER = 0

ANSWER_COLUMNS = ("k", "cook_time", "spicy_pref")


def per_request(*order) -> Window:
    """A window over one request's rows.

    Partitioned by user and request: a request belongs to one user, so rows
    already partitioned by user need no further shuffle.
    """
    return Window.partitionBy("user_id", "request_id").orderBy(*order)


def cut_candidates(candidates: DataFrame, routed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each request's first ``k`` candidates by score descending, then smaller recipe id.

    ``candidates``: ``(request_id, user_id, recipe_id, rating)``; ``routed``
    supplies ``k``, ``cook_time`` and ``spicy_pref`` per request. Candidates
    that already carry the answers and their model ``rank`` (as the serving
    jobs produce them) are cut by that rank without a join or a window.
    """
    needed = set(ANSWER_COLUMNS) | set(carry) | {"rank"}
    if needed <= set(candidates.columns):
        return candidates.filter(F.col("rank") <= F.col("k")).drop("rank")
    answers = routed.select("request_id", *ANSWER_COLUMNS, *carry)
    return (
        candidates.select("request_id", "user_id", "recipe_id", "rating")
        .join(answers, "request_id")
        .withColumn("depth", F.row_number().over(per_request(F.desc("rating"), F.asc("recipe_id"))))
        .filter(F.col("depth") <= F.col("k"))
        .drop("depth")
    )


def filter_cook_time(recs: DataFrame, cook_time, include_15_min: bool = False) -> DataFrame:
    """Rows whose ``time_to_cook`` fits the cook-time answer (a value or a column)."""
    answer = cook_time if isinstance(cook_time, (str, F.Column)) else F.lit(cook_time)
    return recs.filter(fits_cook_time(answer, "time_to_cook", include_15_min))


def filter_spicy(recs: DataFrame, spicy_pref) -> DataFrame:
    """Rows whose ``spicy_or_no`` fits the spice answer (a value or a column)."""
    answer = spicy_pref if isinstance(spicy_pref, (str, F.Column)) else F.lit(spicy_pref)
    return recs.filter(fits_spice(answer, "spicy_or_no"))


def for_users(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Keep only the rows of users listed in ``users`` (one column ``user_id``)."""
    return recs.join(users.select("user_id").distinct(), "user_id", "left_semi")


def attach_catalog(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add catalog fields by recipe id: absent recipes vanish, repeated catalog rows multiply."""
    keyed = recs.withColumn("recipe_key", F.col("recipe_id").cast("bigint"))
    return join_checked(keyed, catalog_fields(catalog), "recipe_key").drop("recipe_key")


def rank_recommendations(recs: DataFrame, n: int = TOP_N) -> DataFrame:
    """The best ``n`` rows per request by score, ties by recipe id and catalog fields (NULLs first)."""
    order = per_request(
        F.desc("rating"),
        F.asc("recipe_id"),
        F.asc_nulls_first("name"),
        F.asc_nulls_first("recipe_url"),
        F.asc_nulls_first("time_to_cook"),
        F.asc_nulls_first("spicy_or_no"),
    )
    return recs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def personalize(
    candidates: DataFrame,
    routed: DataFrame,
    catalog: DataFrame,
    n: int = TOP_N,
    include_15_min: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Cut at depth, attach catalog fields, apply time and spice answers, keep the best ``n``.

    A recipe missing from the catalog disappears; a recipe the catalog
    repeats gives one row per catalog row. Ranking: score descending, then
    recipe id, name, url, time label, spice label ascending (NULLs first).
    ``carry`` names extra ``routed`` columns to keep, placed after ``user_id``.
    """
    joined = attach_catalog(cut_candidates(candidates, routed, carry), catalog)
    kept = joined.filter(
        fits_cook_time("cook_time", "time_to_cook", include_15_min) & fits_spice("spicy_pref", "spicy_or_no")
    )
    ranked = rank_recommendations(kept, n)
    columns = list(RESULT_COLUMNS)
    columns[3:3] = carry
    return ranked.select(*columns)


def popular_by_answers(
    popular: DataFrame, catalog: DataFrame, n: int = TOP_N, include_15_min: bool = False
) -> DataFrame:
    """The ``n`` most rated recipes for each pair of answers that filter differently, as one list a row.

    ``popular``: ``(recipe_id, num_reviews)``. A recipe that fits with several
    catalog rows is listed with the first of them. The answers are
    ``cook_time`` and ``spicy_pref`` as ``filtering_answers`` gives them, so
    there are six rows at most.
    """
    answers = F.array(
        *[
            F.struct(F.lit(time).alias("cook_time"), F.lit(spice).alias("spicy_pref"))
            for time in (COOK_TIME_30, COOK_TIME_60, ANY_ANSWER)
            for spice in (NO_SPICY, ANY_ANSWER)
        ]
    )
    counts = popular.select(F.col("recipe_id").cast("bigint").alias("recipe_key"), "recipe_id", "num_reviews")
    offered = join_checked(catalog_fields(catalog), counts, "recipe_key").select("*", F.explode(answers).alias("answer"))
    fitting = offered.filter(
        fits_cook_time("answer.cook_time", "time_to_cook", include_15_min)
        & fits_spice("answer.spicy_pref", "spicy_or_no")
    )
    first_row = F.min(F.struct("name", "recipe_url", "time_to_cook", "spicy_or_no")).alias("fields")
    recipes = fitting.groupBy("answer", "recipe_id", "num_reviews").agg(first_row)
    # only the first n of each task's recipes are shuffled for this window
    most_rated = Window.partitionBy("answer").orderBy(F.desc("num_reviews"), F.asc("recipe_id"))
    best = recipes.withColumn("place", F.row_number().over(most_rated)).filter(F.col("place") <= n)
    lists = best.groupBy("answer").agg(F.array_sort(F.collect_list(F.struct("place", "recipe_id", "fields"))).alias("fillers"))
    return lists.select("answer.*", "fillers")


def filtering_answers() -> tuple[Column, Column]:
    """``cook_time`` and ``spicy_pref`` with every answer that filters nothing as ``ANY_ANSWER``."""
    time, spice = F.col("cook_time"), F.col("spicy_pref")
    return (
        F.when(time.isin(COOK_TIME_30, COOK_TIME_60), time).otherwise(ANY_ANSWER).alias("cook_time"),
        F.when(spice == NO_SPICY, spice).otherwise(ANY_ANSWER).alias("spicy_pref"),
    )


def fill_lists(
    served: DataFrame,
    routed: DataFrame,
    popular: DataFrame,
    catalog: DataFrame,
    n: int = TOP_N,
    include_15_min: bool = False,
) -> DataFrame:
    """Served lists filled up to ``n`` rows with the most rated recipes that fit the request's answers.

    ``served`` rows stay as they are, with ``source`` 'model'. Fillers have
    ``source`` 'popular' and no rating, come after them, and repeat no recipe
    of the list. A routed request without any row gets fillers only. A list
    lacks at most ``n`` recipes less those it holds, so the ``n`` most rated ones
    for its answers always hold enough to choose from.
    """
    held = served.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.collect_set("recipe_id").alias("held")
    )
    lists = routed.select("request_id", "user_id", "user_type", *filtering_answers()).join(held, "request_id", "left")
    short = lists.withColumn("length", F.coalesce("length", F.lit(0))).filter(F.col("length") < n)
    # six rows of at most n recipes each
    fillers = F.broadcast(popular_by_answers(popular, catalog, n, include_15_min))
    unused = F.filter("fillers", lambda f: ~F.coalesce(F.array_contains("held", f["recipe_id"]), F.lit(False)))
    added = (
        short.join(fillers, ["cook_time", "spicy_pref"])
        .select("*", F.posexplode(F.slice(unused, F.lit(1), F.lit(n) - F.col("length"))).alias("pos", "filler"))
        .select(
            "request_id",
            (F.col("length") + F.col("pos") + 1).cast("int").alias("rank"),
            "user_id",
            "user_type",
            "filler.recipe_id",
            F.lit(None).cast("float").alias("rating"),
            "filler.fields.*",
            F.lit("popular").alias("source"),
        )
    )
    return served.withColumn("source", F.lit("model")).unionByName(added)


def flatten_recommendations(lists: DataFrame) -> DataFrame:
    """Nested ``(user_id, recommendations array<struct<recipe_id, rating>>)`` as one row per element.

    ``position`` is the 1-based place in the list; an empty list gives no row.
    """
    return lists.select("user_id", F.posexplode("recommendations").alias("pos", "rec")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("rec.recipe_id").alias("recipe_id"),
        F.col("rec.rating").alias("rating"),
    )


def catalog_coverage(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    """How much of the catalog the served lists reach, and how concentrated they are.

    One row: served requests and rows, distinct recipes served, distinct
    catalog recipes, the covered share, and the share of rows taken by the
    most served recipe.
    """
    catalog_recipes = catalog.select(F.count_distinct("recipe_id")).scalar()
    served_requests = recs.select(F.count_distinct("request_id")).scalar()
    per_recipe = recs.groupBy("recipe_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_recipe.agg(
        served_requests.alias("served_requests"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("served_rows"),
        F.count(F.lit(1)).alias("distinct_recipes"),
        catalog_recipes.alias("catalog_recipes"),
        F.try_divide(F.count(F.lit(1)), catalog_recipes).cast("double").alias("coverage"),
        F.try_divide(F.max("rows"), F.sum("rows")).cast("double").alias("top_recipe_share"),
    )
